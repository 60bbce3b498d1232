"""Clean, aggregate, score and load each hourly batch independently.

A range of batches is processed without looping. The batch timestamp is part of every grouping key, so a backlog
of any size takes the same few Spark jobs as one batch and gives the same result as running them oldest first.
"""

import logging
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.operators import gold, quality
from broadsheet.operators.enrichment import enrich
from broadsheet.operators.joins import prefilter_complement, prefilter_by_keys
from broadsheet.operators.ranking import with_running_total
from broadsheet.operators.silver import silver_articles, clean_articles
from broadsheet.plans.layers import compute_gold, get_gold_tables
from broadsheet.session import configure_session, run_concurrently
from broadsheet.sources.lake import RawLake, repartition_for_write
from broadsheet.sources.table import Table
from broadsheet.sources.topic import FolderTopic, Topic
from broadsheet.sources.warehouse import Warehouse
from broadsheet.workspace import (
    materialize,
    materialize_with_count,
    materialize_measured,
)

log = logging.getLogger(__name__)

HOURLY_LOAD_PREFIX = "hourly-"
# A batch timestamp takes 8 bytes, and this limit covers more than a century of hourly batches.
MAX_BROADCAST_BATCHES = 1_000_000


def _micros_to_datetime(microseconds: int) -> datetime:
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=microseconds)


def _load_id(batch_at: Column) -> Column:
    """Build a load id shared by all batches of a day, so that fact reads can prune other days."""
    return F.concat(F.lit(HOURLY_LOAD_PREFIX), F.date_format(batch_at, "yyyy-MM-dd"))


@dataclass(frozen=True)
class _Backlog:
    """The pending batches for one run.

    `resuming` is true if an earlier run started some of them, and `has_gaps` if one started other batches in the range.
    """

    batches: DataFrame
    count: int
    raw_count: int
    first: datetime
    last: datetime
    resuming: bool
    has_gaps: bool

    def rows_of(self, df: DataFrame, time_col: str = "batch_at") -> DataFrame:
        """Filter `df` to these batches, with a range predicate that lets the scan skip older files."""
        batch_times = self.batches.select(F.col("batch_at").alias(time_col))
        if self.count <= MAX_BROADCAST_BATCHES:
            batch_times = F.broadcast(batch_times)
        return self._in_span(df, time_col).join(batch_times, time_col, "left_semi")

    def stored_rows(self, df: DataFrame, time_col: str) -> DataFrame:
        """Filter job output to these batches. Only started batches have output, so a join is only needed for gaps."""
        return (
            self.rows_of(df, time_col) if self.has_gaps else self._in_span(df, time_col)
        )

    def store(self, table: Table, df: DataFrame, time_col: str, key: str) -> DataFrame:
        """Append these batches' rows, skipping any already written by a failed run, and read them back."""
        if self.resuming:
            df = df.join(
                self.stored_rows(table.read(), time_col), [time_col, key], "left_anti"
            )
        table.append(df)
        return self.stored_rows(table.read(), time_col)

    def _in_span(self, df: DataFrame, time_col: str) -> DataFrame:
        if "batch_day" in df.columns:
            df = df.filter(
                F.col("batch_day").between(
                    F.to_date(F.lit(self.first)), F.to_date(F.lit(self.last))
                )
            )
        return df.filter(F.col(time_col).between(self.first, self.last))


class HourlyBatches:
    """Job that a scheduler runs every hour, or once to catch up on a missed range."""

    def __init__(self, spark: SparkSession, root: str, topic: Topic | None = None):
        self.spark = configure_session(spark)
        self.lake = RawLake(spark, root)
        self.topic = topic or FolderTopic(spark, root)
        self.warehouse = Warehouse(spark, root)

        hourly_dir = f"{root}/hourly"
        batch_schema = {"batch_at": "timestamp", "batch_day": "date"}
        make_table = partial(Table, spark, partition_by=["batch_day"], holds_text=True)
        self.silver = make_table(f"{hourly_dir}/silver", schemas.SILVER | batch_schema)
        self.enriched = make_table(
            f"{hourly_dir}/enriched", schemas.ENRICHED | batch_schema
        )
        self.gold = get_gold_tables(spark, f"{hourly_dir}/gold")
        self.started = Table(spark, f"{hourly_dir}/started", {"batch_at": "timestamp"})
        self.outcomes = Table(spark, f"{hourly_dir}/outcomes", schemas.BATCH_OUTCOME)

    def run(
        self,
        raw: DataFrame,
        sites: DataFrame,
        first: datetime | None = None,
        last: datetime | None = None,
    ) -> DataFrame:
        """Process the pending batches from `first` to `last` and return the outcomes for that range."""
        batch_at = F.col("batch_at")
        in_range = batch_at.between(first or batch_at, last or batch_at)
        if backlog := self._begin(raw.filter(in_range)):
            pending_rows = backlog.rows_of(raw)
            # On resume, the join against partial output may change the partitioning, so each write handles its own.
            is_first_attempt = not backlog.resuming
            by_day = (
                repartition_for_write(pending_rows, backlog.raw_count)
                if is_first_attempt
                else pending_rows
            )
            scores, *_ = run_concurrently(
                self.spark,
                lambda: self._refine(
                    backlog, self._store_silver(backlog, pending_rows, by_day), sites
                ),
                lambda: self.lake.land(
                    by_day, backlog.resuming, arranged=is_first_attempt
                ),
                lambda: self.lake.store_bronze(
                    by_day, backlog.resuming, arranged=is_first_attempt
                ),
                lambda: self.topic.publish(by_day, backlog.resuming),
            )
            self._finish(backlog, scores)
        return self.outcomes.read().filter(in_range)

    def _begin(self, raw: DataFrame) -> _Backlog | None:
        batch_counts = raw.groupBy("batch_at").agg(F.count("*").alias("raw_count"))
        pending = batch_counts.join(self.outcomes.read(), "batch_at", "left_anti")
        time_bounds = [F.unix_micros(agg_fn("batch_at")) for agg_fn in (F.min, F.max)]
        metrics = F.count("*"), F.sum("raw_count"), *time_bounds
        batches, (count, raw_count, first, last) = materialize_measured(
            pending, *metrics
        )
        if count == 0:
            return None
        first = _micros_to_datetime(first)
        last = _micros_to_datetime(last)
        resuming = self.started.insert_missing(batches, ["batch_at"]) < count
        has_gaps = (
            self.started.read().filter(F.col("batch_at").between(first, last)).count()
            > count
        )
        return _Backlog(batches, count, raw_count, first, last, resuming, has_gaps)

    def _store_silver(
        self, backlog: _Backlog, raw: DataFrame, by_day: DataFrame
    ) -> DataFrame:
        """Write each batch's silver rows and read them back. `by_day` holds the same articles as `raw`.

        Deduplication only shuffles rows whose id is duplicated within a batch, so other text is not moved.
        Duplicate ids are looked up in `raw`, where the scan can prune the text columns.
        """
        key = ["batch_at", "article_id"]
        metadata_cols = {
            "processed_at": F.col("batch_at"),
            "batch_day": F.to_date("batch_at"),
        }
        duplicate_keys, count = materialize_with_count(
            raw.groupBy(*key).count().filter(F.col("count") > 1)
        )
        unique_rows = clean_articles(
            prefilter_complement(by_day, duplicate_keys, count, key)
        ).withColumns(metadata_cols)
        deduplicated = silver_articles(
            prefilter_by_keys(by_day, duplicate_keys, count, key), within=["batch_at"]
        ).withColumns(metadata_cols)

        spans_days = backlog.last - backlog.first > timedelta(days=1)
        if spans_days and not backlog.resuming:
            deduplicated = deduplicated.hint("rebalance", "batch_day")
        table = replace(self.silver, gather=spans_days and backlog.resuming)
        return backlog.store(
            table, unique_rows.unionByName(deduplicated), "batch_at", "ingest_seq"
        )

    def _refine(
        self, backlog: _Backlog, silver: DataFrame, sites: DataFrame
    ) -> DataFrame:
        """Write enriched and gold rows, load the warehouse and return each batch's quality summary."""
        transformed = enrich(silver).withColumn("transformed_at", F.col("batch_at"))
        enriched = backlog.store(self.enriched, transformed, "batch_at", "ingest_seq")

        with_batch_seq = enriched.withColumn(
            "ingest_seq", F.struct("batch_at", "ingest_seq")
        )
        checked = quality.with_checks(enriched, sites, now=F.col("batch_at"))
        scores, *_ = run_concurrently(
            self.spark,
            lambda: materialize(quality.summary(checked, within=["batch_at"])),
            lambda: self.warehouse.load_articles(
                with_batch_seq, _load_id(F.col("batch_at")), F.col("batch_at")
            ),
            lambda: self._snapshot_gold(backlog, enriched),
        )
        return scores

    def _snapshot_gold(self, backlog: _Backlog, enriched: DataFrame) -> None:
        snapshots = {}

        def write_snapshot(name: str, df: DataFrame) -> None:
            snapshot = df.withColumnRenamed("batch_at", "computed_at")
            snapshots[name] = backlog.store(
                self.gold[name], snapshot, "computed_at", gold.entity_column(name)
            )

        compute_gold(enriched, write_snapshot, within=["batch_at"])
        self.warehouse.load_snapshots(snapshots)

    def _finish(self, backlog: _Backlog, scores: DataFrame) -> None:
        """Record the outcomes, marking the batches as complete. New facts are counted from the stored fact table."""
        facts = self.warehouse.facts.read()
        load_id = F.col("load_id")
        in_date_range = load_id.between(
            _load_id(F.lit(backlog.first)), _load_id(F.lit(backlog.last))
        )
        fact_counts = (
            backlog.stored_rows(facts.filter(in_date_range), "loaded_at")
            .groupBy(F.col("loaded_at").alias("batch_at"))
            .agg(F.count("*").alias("new_facts"))
        )
        batch_scores = scores.selectExpr(
            "batch_at", "total as silver_count", "score as quality_score"
        )
        joined = (
            backlog.batches.join(batch_scores, "batch_at", "left")
            .join(fact_counts, "batch_at", "left")
            .fillna(0)
        )
        is_below_threshold = F.col("quality_score") < quality.QUALITY_THRESHOLD
        batch_metrics, (low_score_count,) = materialize_measured(
            joined, F.count_if(is_below_threshold)
        )

        outcomes = with_running_total(
            batch_metrics, "added_so_far", F.col("new_facts"), ["batch_at"]
        )
        # Reuse the fact counts in completed batches' outcomes instead of recounting their facts.
        previous_total = self.outcomes.read().agg(F.sum("new_facts")).first()[0] or 0
        total_facts = (
            F.col("added_so_far")
            + previous_total
            + facts.filter(~load_id.startswith(HOURLY_LOAD_PREFIX)).count()
        )
        self.outcomes.append(
            outcomes.withColumns(
                {"total_facts": total_facts, "below_threshold": is_below_threshold}
            )
        )
        if low_score_count:
            log.warning(
                "%d batches scored under %d; see %s",
                low_score_count,
                quality.QUALITY_THRESHOLD,
                self.outcomes.path,
            )
