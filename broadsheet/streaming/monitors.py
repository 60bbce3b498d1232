"""Streaming ingestion monitors: hourly quality, batch/stream reconciliation, new bronze files and run events."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators import quality
from broadsheet.operators.silver import clean_fields, reject_reason
from broadsheet.schemas import MESSAGE_ORDER
from broadsheet.session import configure_session
from broadsheet.sources import lake_objects
from broadsheet.sources.journal import RunJournal
from broadsheet.sources.table import Table
from broadsheet.sources.topic import decode
from broadsheet.streaming.arrivals import deduplicate_stream, table_partitioned_by_load
from broadsheet.streaming.runner import run_stream
from broadsheet.streaming.totals import RunningTotals

log = logging.getLogger(__name__)


class HourlyQualityMonitor:
    """Computes hourly quality scores for topic messages by event time (`sent_at`), including all late data."""

    _COUNTS = ("messages", "undecodable", "passed")

    def __init__(self, spark: SparkSession, root: str):
        self.folder = f"{root}/streams/hourly_quality"
        schema = {"hour_start": "timestamp", **dict.fromkeys(self._COUNTS, "bigint")}
        self._totals = RunningTotals(
            configure_session(spark), self.folder, schema, self._sum_by_hour
        )
        self.scores = Table(
            spark,
            f"{self.folder}/current",
            schema | {"score": "double", "below_threshold": "boolean"},
        )

    def run(
        self, messages: DataFrame, sites: DataFrame, every: str | None = None
    ) -> None:
        """Update `scores`. Each message is validated once, using its `sent_at` as the current time."""
        checked_df = quality.with_checks(decode(messages), sites, now=F.col("sent_at"))
        hour = F.date_trunc("hour", "sent_at").alias("hour_start")
        check_results = deduplicate_stream(
            checked_df.select(*MESSAGE_ORDER, hour, "is_valid", "failed_checks")
        )
        run_stream(check_results, self.folder, self._update, every)

    def _sum_by_hour(self, deltas: DataFrame) -> DataFrame:
        return deltas.groupBy("hour_start").agg(
            *[F.sum(name).alias(name) for name in self._COUNTS]
        )

    def _update(self, check_results: DataFrame, batch_id: int) -> None:
        deltas = check_results.selectExpr(
            "hour_start",
            "1L as messages",
            "bigint(not is_valid) as undecodable",
            "bigint(failed_checks = 0) as passed",
        )
        self.scores.replace(
            quality.with_quality_score(self._totals.add(deltas, batch_id), "messages")
        )
        failing_hours = self.scores.read().filter("below_threshold")
        count, latest_hour = failing_hours.agg(
            F.count("*"), F.max("hour_start").cast("string")
        ).first()
        if count:
            log.warning(
                "%d hours score under %d, the latest at %s UTC",
                count,
                quality.QUALITY_THRESHOLD,
                latest_hour,
            )


class RouteReconciler:
    """Counts topic messages per article id to reconcile streaming and batch ingestion."""

    def __init__(self, spark: SparkSession, root: str):
        self.folder = f"{root}/streams/reconciler"
        schema = {
            "article_id": "string",
            "stream_copies": "bigint",
            "first_sent_at": "timestamp",
        }
        self._per_load = table_partitioned_by_load(
            configure_session(spark), f"{self.folder}/per_load", schema
        )

    def run(self, messages: DataFrame, every: str | None = None) -> None:
        """Deduplicate incoming messages and count them by the article id in their payload."""

        def write_counts(batch_df: DataFrame, _: int) -> None:
            self._per_load.replace_partitions(
                batch_df.filter(F.isnotnull("article_id"))
                .groupBy("load_id", "article_id")
                .agg(
                    F.count("*").alias("stream_copies"),
                    F.min("sent_at").alias("first_sent_at"),
                )
            )

        deduplicated_df = deduplicate_stream(
            decode(messages).select(*MESSAGE_ORDER, "sent_at", "article_id")
        )
        run_stream(deduplicated_df, self.folder, write_counts, every)

    def compare(self, raw_df: DataFrame) -> DataFrame:
        """Return each article id with its record count and earliest timestamp in the batch and streaming paths."""
        batch_articles = raw_df.filter(F.isnotnull("article_id")).select(
            "article_id", "batch_at"
        )
        presence = (
            F.when(F.col("stream_copies") == 0, "batch_only")
            .when(F.col("batch_copies") == 0, "stream_only")
            .otherwise("both")
        )
        comparison_df = (
            batch_articles.unionByName(self._per_load.read(), allowMissingColumns=True)
            .groupBy("article_id")
            .agg(
                F.count("batch_at").alias("batch_copies"),
                F.coalesce(F.sum("stream_copies"), F.lit(0)).alias("stream_copies"),
                F.min("batch_at").alias("first_batch_at"),
                F.min("first_sent_at").alias("first_sent_at"),
            )
        )
        return comparison_df.select(
            "article_id",
            "batch_copies",
            "stream_copies",
            presence.alias("presence"),
            "first_batch_at",
            "first_sent_at",
        )


class BronzeIntakeMonitor:
    """Maintains running totals per source as bronze files arrive. Unreadable files are ignored."""

    def __init__(self, spark: SparkSession, root: str):
        self.folder = f"{root}/streams/bronze_intake"
        count_fields = dict.fromkeys(("files", "records", "usable"), "bigint")
        schema = {"source": "string", **count_fields, "last_written_at": "timestamp"}
        self.totals = Table(configure_session(spark), f"{self.folder}/current", schema)

    def run(self, objects: DataFrame, every: str | None = None) -> None:
        """Count the files in a stream of lake objects, such as one returned by `lake_objects.stream_folder`."""
        # Streaming doesn't support distinct counts, so count files by adding one marker row per source in each file.
        explode_expr = """
            inline_outer(concat(
                transform(records,
                          r -> struct(nvl(r.source, 'unknown') as source, r.title, r.content, false as is_mark)),
                transform(array_distinct(transform(records, r -> nvl(r.source, 'unknown'))),
                          name -> struct(name as source, null as title, null as content, true as is_mark))
            ))
        """
        df = (
            lake_objects.with_records(objects)
            .selectExpr("written_at", explode_expr)
            .filter("is_mark is not null")
        )
        totals = (
            clean_fields(df, ("title", "content"))
            .groupBy("source")
            .agg(
                F.count_if("is_mark").alias("files"),
                F.count_if(~F.col("is_mark")).alias("records"),
                F.count_if(reject_reason().isNull()).alias("usable"),
                F.max("written_at").alias("last_written_at"),
            )
        )
        run_stream(
            totals,
            self.folder,
            lambda batch_df, _: self.totals.replace(batch_df),
            every,
            mode="complete",
        )


def stream_to_journal(
    events: DataFrame, journal: RunJournal, every: str | None = None
) -> None:
    """Apply a stream of run events to a journal. Replaying a micro-batch after a crash creates no duplicates."""
    run_stream(
        events,
        f"{journal.folder}/event_stream",
        lambda batch_df, _: journal.apply(batch_df),
        every,
        "append",
    )
