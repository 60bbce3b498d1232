"""Governance tables stored alongside the run journal: lineage, quality log and data catalog."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.operators.lineage import run_steps
from broadsheet.operators.quality_history import latest_entries
from broadsheet.operators.runs import STAGES
from broadsheet.session import configure_session
from broadsheet.sources.journal import RunJournal
from broadsheet.sources.table import Table
from broadsheet.workspace import materialize


@dataclass(frozen=True)
class LineageStep:
    """The input, output and record count of one pipeline stage."""

    layer: str
    input_ref: str
    output_ref: str
    record_count: int
    metadata: Mapping[str, object] = field(default_factory=dict)


class LineageLog:
    """A log with one event per completed stage of a run, linking its input dataset to its output dataset."""

    def __init__(self, spark: SparkSession, root: str):
        self.events = Table(
            configure_session(spark),
            f"{root}/governance/lineage_events",
            schemas.LINEAGE_EVENT,
        )

    def log(self, run_id: str, steps: Sequence[LineageStep]) -> None:
        """Log completed steps in a single write, with timestamps one microsecond apart to preserve their order."""
        now = datetime.now(UTC)
        events = [
            vars(step)
            | {
                "event_id": f"{run_id}/{step.layer}",
                "run_id": run_id,
                "logged_at": now + timedelta(microseconds=index),
                "operation": STAGES[step.layer],
                "metadata": json.dumps(step.metadata),
            }
            for index, step in enumerate(steps)
        ]
        self.events.append(self.events.literal_rows(events))

    def steps(self, run_id: str | None = None) -> DataFrame:
        """Return the ordered steps of one run, or of all runs if `run_id` is None."""
        return run_steps(self.events.read(), run_id)

    def finished_stages(self, run_id: str) -> dict[str, int]:
        """Return the record count of each stage logged for a run."""
        events_df = self.events.read().filter(
            (F.col("run_id") == run_id) & F.col("layer").isin(*STAGES)
        )
        return dict(events_df.groupBy("layer").max("record_count").collect())


class QualityLog:
    """A log of each run's data quality summary, with the details stored as JSON."""

    def __init__(self, spark: SparkSession, root: str):
        self.entries = Table(
            configure_session(spark),
            f"{root}/governance/quality_log",
            schemas.QUALITY_LOG,
        )

    def log(self, run_id: str, report_df: DataFrame) -> None:
        """Append a quality report unless one with the same `run_id` and `checked_at` already exists."""
        summary = F.struct(
            *("total", "passed", "failed", "duplicates", "score"),
            *("completeness_failures", "validity_failures", "checked_at"),
            F.struct("completeness", "validity", "coherence").alias("dimensions"),
        )
        entry_df = report_df.withColumns(
            {
                "log_id": F.concat_ws("/", F.lit(run_id), F.unix_micros("checked_at")),
                "run_id": F.lit(run_id),
                "report_json": F.to_json(F.struct(summary.alias("summary"))),
            }
        )
        self.entries.insert_missing(
            entry_df, ["log_id"], among=F.col("run_id") == run_id
        )

    def history(self, limit: int = 10) -> DataFrame:
        """Return the most recent entries, newest first."""
        return latest_entries(self.entries.read(), limit)


def _catalog_entry(
    dataset_id: str, name: str, description: str, schema: schemas.Schema, tags: str
) -> dict[str, str]:
    layer = dataset_id.partition("_")[0]
    return {
        "dataset_id": dataset_id,
        "name": name,
        "layer": layer,
        "description": description,
        "schema_json": json.dumps(schema),
        "owner": "analytics" if layer == "gold" else "data-engineering",
        "tags": tags,
    }


DATASETS = (
    _catalog_entry(
        "bronze_articles",
        "Raw articles",
        "Every scraped record, unchanged, by source and day of ingestion.",
        schemas.RAW_ARTICLE,
        "bronze,raw,scraping",
    ),
    _catalog_entry(
        "silver_articles",
        "Clean articles",
        "The first valid copy of each article, with plain text, an ISO date and a detected language.",
        schemas.SILVER,
        "silver,cleaned,normalized",
    ),
    _catalog_entry(
        "gold_articles_per_source",
        "Articles per source",
        "How many clean articles each source published.",
        schemas.GOLD["articles_per_source"],
        "gold,aggregation,source",
    ),
    _catalog_entry(
        "gold_top_keywords",
        "Top keywords",
        "The keywords that lead the most articles.",
        schemas.GOLD["top_keywords"],
        "gold,nlp,keywords,trends",
    ),
    _catalog_entry(
        "gold_news_trends",
        "News trends",
        "The busiest categories, with example titles and the sources covering them.",
        schemas.GOLD["news_trends"],
        "gold,trends,news",
    ),
)


class Catalog:
    """A data catalog with the metadata and latest record count of each published dataset."""

    def __init__(self, spark: SparkSession, root: str):
        self.entries = Table(
            configure_session(spark),
            f"{root}/governance/data_catalog",
            schemas.CATALOG_ENTRY,
        )

    def seed(self, timestamp: datetime) -> int:
        """Insert any standard datasets that are missing from the catalog."""
        entries_df = self.entries.literal_rows(DATASETS).withColumns(
            {"created_at": F.lit(timestamp), "updated_at": F.lit(timestamp)}
        )
        return self.entries.insert_missing(entries_df, ["dataset_id"])

    def update_counts(self, counts: Mapping[str, int], timestamp: datetime) -> None:
        """Set the record counts of the given datasets. Unknown ids are ignored."""
        entries_df = self.entries.read()
        for dataset_id, count in counts.items():
            is_target = F.col("dataset_id") == dataset_id
            entries_df = entries_df.withColumns(
                {
                    "record_count": F.when(is_target, count).otherwise(
                        F.col("record_count")
                    ),
                    "updated_at": F.when(is_target, F.lit(timestamp)).otherwise(
                        F.col("updated_at")
                    ),
                }
            )
        self.entries.replace(materialize(entries_df))

    def datasets(self) -> DataFrame:
        """Return all entries, ordered by layer and name."""
        return self.entries.read().orderBy("layer", "name")

    def dataset(self, dataset_id: str) -> Row | None:
        """Return the entry for a dataset, or None if the id is unknown."""
        return self.entries.read().filter(F.col("dataset_id") == dataset_id).first()


def register_views(spark: SparkSession, root: str) -> None:
    """Register the governance tables as temporary views."""
    tables = {
        "pipeline_runs": RunJournal(spark, root).runs,
        "lineage_events": LineageLog(spark, root).events,
        "quality_log": QualityLog(spark, root).entries,
        "data_catalog": Catalog(spark, root).entries,
    }
    for name, table in tables.items():
        table.read().createOrReplaceTempView(name)
