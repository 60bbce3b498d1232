"""Ingest raw articles in batch mode, streaming mode or both, and backfill from the lake."""

from dataclasses import dataclass
from datetime import datetime
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.enrichment import enrich
from broadsheet.operators.joins import prefilter_by_keys
from broadsheet.operators.silver import deduplicate_articles, clean_articles
from broadsheet.session import run_concurrently
from broadsheet.sources import lake_objects
from broadsheet.sources.lake import RawLake
from broadsheet.sources.topic import Topic
from broadsheet.sources.warehouse import LoadReport, Warehouse
from broadsheet.workspace import materialize_with_count

Mode = Literal["batch", "streaming", "both"]
BACKFILL_LOAD_ID = "backfill"


@dataclass(frozen=True)
class IngestReport:
    """Result of each ingestion mode. A field is None if its mode was not selected."""

    landing_path: str | None
    published: int | None


def ingest(
    raw: DataFrame, lake: RawLake, topic: Topic, mode: Mode = "both"
) -> IngestReport:
    """Write a raw batch to the landing zone, publish it to the topic, or both, without validating or deduplicating."""
    if mode not in get_args(Mode):
        raise ValueError(f"mode must be one of {get_args(Mode)}, not {mode!r}")
    landing_path, published_count = run_concurrently(
        raw.sparkSession,
        lambda: lake.land(raw) if mode != "streaming" else None,
        lambda: topic.publish(raw) if mode != "batch" else None,
    )
    return IngestReport(landing_path, published_count)


def backfill(
    objects: DataFrame, warehouse: Warehouse, report_dir: str, loaded_at: datetime
) -> LoadReport:
    """Replay bronze files, oldest first, and load the articles missing from the warehouse."""
    return _replay(_read_bronze_history(objects, report_dir), warehouse, loaded_at)


def backfill_languages(
    objects: DataFrame, warehouse: Warehouse, report_dir: str
) -> int:
    """Fill missing fact languages from each article's first valid bronze record; return the number of facts updated."""
    article_ids, count = materialize_with_count(
        warehouse.facts.read().filter(F.isnull("language_id")).select("article_id")
    )
    candidates = prefilter_by_keys(
        _read_bronze_history(objects, report_dir), article_ids, count, ["article_id"]
    )
    return warehouse.fill_languages(deduplicate_articles(clean_articles(candidates)))


def replay_bronze(
    lake: RawLake, warehouse: Warehouse, loaded_at: datetime
) -> LoadReport:
    """Backfill the warehouse in batch order from the bronze table written by this library's runs."""
    return _replay(
        lake.bronze.read().withColumn("ingest_seq", F.struct("batch_at", "ingest_seq")),
        warehouse,
        loaded_at,
    )


def _read_bronze_history(objects: DataFrame, report_dir: str) -> DataFrame:
    records = lake_objects.explode_records(
        lake_objects.parse_and_report(objects, report_dir)
    )
    return records.withColumn(
        "ingest_seq", F.struct("written_at", "object_key", "position")
    )


def _replay(raw: DataFrame, warehouse: Warehouse, loaded_at: datetime) -> LoadReport:
    return warehouse.load_articles(
        deduplicate_articles(enrich(clean_articles(raw))),
        BACKFILL_LOAD_ID,
        F.lit(loaded_at),
    )
