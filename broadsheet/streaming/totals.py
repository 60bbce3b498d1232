"""Running totals that persist across micro-batches and stay correct after a crash or replay."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.schemas import Schema
from broadsheet.sources import files
from broadsheet.sources.table import Table

NO_BATCH_ID = -1
FOLD_EVERY = 16


class MicroBatchSnapshot:
    """Stores the rows saved by one micro-batch until a later one overwrites them."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.table = Table(
            spark,
            path,
            {**schema, "micro_batch": "bigint"},
            partition_by=["micro_batch"],
        )

    def saved_by(self) -> int:
        """Return the id of the micro-batch that wrote the snapshot, or `NO_BATCH_ID` if it is empty."""
        entries = [
            name.partition("=")
            for name in files.list_dir(self.table.spark, self.table.path)
        ]
        return next(
            (int(value) for name, _, value in entries if name == "micro_batch"),
            NO_BATCH_ID,
        )

    def save(self, df: DataFrame, micro_batch: int) -> DataFrame:
        """Overwrite the snapshot with `df` and return the rows read back from storage."""
        self.table.replace(df.withColumn("micro_batch", F.lit(micro_batch)))
        return self.read()

    def read(self) -> DataFrame:
        return self.table.read().drop("micro_batch")


class RunningTotals:
    """Maintains running totals using `combine`, which aggregates rows into totals with the same schema.

    Each micro-batch writes deltas only for the keys it changes. Every `FOLD_EVERY` micro-batches, the deltas are
    compacted into the totals, which alternate between two tables so that a replay can still read its starting state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._copies = [
            MicroBatchSnapshot(spark, f"{folder}/totals_{suffix}", schema)
            for suffix in "ab"
        ]
        self._changes = [
            MicroBatchSnapshot(spark, f"{folder}/changes_{slot}", schema)
            for slot in range(FOLD_EVERY)
        ]
        self._columns = list(schema)
        self._combine = combine

    def add(self, deltas: DataFrame, micro_batch: int) -> DataFrame:
        """Add a micro-batch's deltas to the previous totals and return the updated totals."""
        standby, latest = self._spare_and_latest(micro_batch)
        base_batch_id = (
            latest.saved_by() if latest.saved_by() < micro_batch else NO_BATCH_ID
        )
        batch_ids = range(
            base_batch_id + 1, min(micro_batch, base_batch_id + FOLD_EVERY)
        )
        prior_deltas = [
            snapshot
            for i in batch_ids
            if (snapshot := self._changes[i % FOLD_EVERY]).saved_by() == i
        ]
        prior_dfs = [
            snapshot.read()
            for snapshot in ([latest] if base_batch_id != NO_BATCH_ID else [])
            + prior_deltas
        ]
        deltas = deltas.select(*self._columns)
        if micro_batch - base_batch_id >= FOLD_EVERY:
            return standby.save(
                self._combine(reduce(DataFrame.union, prior_dfs, deltas)), micro_batch
            )
        saved_deltas = self._changes[micro_batch % FOLD_EVERY].save(
            self._combine(deltas), micro_batch
        )
        return self._combine(reduce(DataFrame.union, prior_dfs, saved_deltas))

    def restart(self, deltas: DataFrame, micro_batch: int) -> DataFrame:
        """Reset the totals to the aggregate of `deltas` and return them."""
        standby, _ = self._spare_and_latest(micro_batch)
        return standby.save(self._combine(deltas), micro_batch)

    def _spare_and_latest(self, micro_batch: int) -> list[MicroBatchSnapshot]:
        # A snapshot from a previous attempt at this micro-batch is stale and can be overwritten.
        return sorted(
            self._copies,
            key=lambda snapshot: (
                snapshot.saved_by() < micro_batch,
                snapshot.saved_by(),
            ),
        )
