"""The run journal: an event log and the current record of each run, both hash-bucketed by run id."""

import time
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.operators.ranking import deduplicate_by_key
from broadsheet.operators.runs import MAX_ERROR_LENGTH, build_run_records
from broadsheet.session import configure_session
from broadsheet.sources.table import Table
from broadsheet.workspace import materialize_measured

NUM_BUCKETS = 16


def _bucket_id(run_id: Column) -> Column:
    return F.pmod(F.xxhash64(run_id), F.lit(NUM_BUCKETS)).cast("int")


class RunRecords:
    """Double-buffered run records.

    Writes to a bucket alternate between two partitions, so an interrupted update leaves the previous revision intact.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = {**schemas.RUN, "revision": "bigint", "bucket": "int", "side": "int"}
        self.table = Table(spark, path, schema, partition_by=["bucket", "side"])

    def read(self) -> DataFrame:
        """Return the latest record for each registered run."""
        return deduplicate_by_key(
            self.table.read(), ["run_id"], [F.desc("revision")]
        ).select(*schemas.RUN)

    def replace_buckets(self, records_df: DataFrame, buckets: Sequence[int]) -> None:
        """Write all records of the given buckets as a new revision. Other buckets are neither read nor written."""
        latest_revisions = dict(
            self.table.read_partitions(buckets)
            .groupBy("bucket")
            .max("revision")
            .collect()
        )
        next_revisions_sql = ", ".join(
            str(latest_revisions.get(bucket, 0) + 1) for bucket in range(NUM_BUCKETS)
        )
        revision = F.expr(f"array({next_revisions_sql})[bucket]")
        bucketed_df = records_df.withColumn(
            "bucket", _bucket_id(F.col("run_id"))
        ).repartition(len(buckets), "bucket")
        self.table.replace_partitions(
            bucketed_df.withColumns({"revision": revision, "side": revision % 2})
        )


class RunJournal:
    """An append-only event log from which `runs` is derived. A run's events take effect only once it has started."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.folder = f"{root}/governance"
        event_schema = {**schemas.RUN_EVENT, "bucket": "int"}
        self.events = Table(
            spark, f"{self.folder}/run_events", event_schema, partition_by=["bucket"]
        )
        self.runs = RunRecords(spark, f"{self.folder}/pipeline_runs")

    def apply(self, events_df: DataFrame) -> None:
        """Append events, in any order, and rebuild the affected buckets. Events already stored are skipped."""
        bucketed_df = events_df.withColumn("bucket", _bucket_id(F.col("run_id")))
        bucketed_df, (buckets,) = materialize_measured(
            bucketed_df, F.collect_set("bucket")
        )
        if buckets:
            self.events.append(
                bucketed_df.join(
                    self.events.read_partitions(buckets),
                    ["run_id", "event_seq"],
                    "left_anti",
                )
            )
            self.runs.replace_buckets(
                build_run_records(self.events.read_partitions(buckets)), buckets
            )

    def knows(self, run_id: str) -> bool:
        """Return whether the run has been attempted before."""
        in_bucket = F.col("bucket") == _bucket_id(F.lit(run_id))
        return (
            not self.events.read()
            .filter(in_bucket & (F.col("run_id") == run_id))
            .isEmpty()
        )

    def start(self, run_id: str, dag_id: str) -> None:
        """Register a run under its DAG id. Starting it again leaves its record unchanged."""
        self._record(run_id, "running", dag_id=dag_id)

    def succeed(
        self, run_id: str, articles_in: int, articles_out: int, notes: str
    ) -> None:
        self._record(
            run_id,
            "success",
            articles_in=articles_in,
            articles_out=articles_out,
            notes=notes,
        )

    def fail(self, run_id: str, error: BaseException) -> None:
        """Mark a run as failed and store the truncated error message in its notes."""
        self._record(run_id, "failed", notes=str(error)[:MAX_ERROR_LENGTH])

    def _record(self, run_id: str, status: str, **extra_fields: object) -> None:
        event = {
            "event_seq": time.time_ns(),
            "run_id": run_id,
            "event_at": datetime.now(UTC),
            "status": status,
        }
        self.apply(self.events.literal_rows([event | extra_fields]))
