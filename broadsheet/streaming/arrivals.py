"""Exact deduplication of an unbounded stream, with cost proportional to the micro-batch rather than the history.

No watermark is used, so duplicates are detected however late they arrive. The state store holds a few numeric
values per key and no payloads. State is kept in an aggregation because `dropDuplicates` would send all rows
for a hot key to one task, whereas partial aggregation combines them before the shuffle.

Each micro-batch has a `load_id` derived from its start time, which Spark checkpoints and reuses on replay. Sinks
partition by load id, so a replayed micro-batch overwrites its own output. Start times must be strictly
increasing, so don't restart a stream on a machine whose clock is behind the last micro-batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators.ranking import deduplicate_by_key
from broadsheet.schemas import MESSAGE, MESSAGE_ORDER, Schema
from broadsheet.sources.table import Table


def _track_key_batches(
    stream: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Track each key's `_first` and `_last` micro-batch timestamps, and derive `load_id` from the first."""
    return (
        stream.withColumn("_stamp", F.unix_millis(F.current_timestamp()))
        .groupBy(*key_cols)
        .agg(
            F.min("_stamp").alias("_first"), F.max("_stamp").alias("_last"), *aggregates
        )
        .withColumn("load_id", F.concat(F.lit("stream-"), "_first"))
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a narrow stream on first occurrence, with that micro-batch's `load_id`."""
    return (
        _track_key_batches(stream, stream.columns)
        .filter("_first = _last")
        .select(*stream.columns, "load_id")
    )


def earliest_messages(articles: DataFrame, num_buckets: int) -> DataFrame:
    """Emit the offset, partition and `intake` of each article id's earliest message when that message arrives.

    Topic partitions advance unevenly, so a later micro-batch may contain an earlier message. It supersedes the
    previous one and is flagged with `displaces`. The `load_id` never changes: it identifies the micro-batch where
    the article id first appeared, suffixed with the id's hash bucket.
    """
    state = _track_key_batches(
        articles,
        ["article_id"],
        F.min(F.struct(*MESSAGE_ORDER, "_stamp", "intake")).alias("earliest"),
    )
    return state.filter("earliest._stamp = _last").selectExpr(
        *[f"earliest.{name}" for name in (*MESSAGE_ORDER, "intake")],
        "article_id as chosen_for",
        "_first != _last as displaces",
        f"concat(load_id, '-', pmod(xxhash64(article_id), {num_buckets})) as load_id",
    )


class MessageBuffer:
    """Joins selected messages back to their payloads, which bypass the state store.

    `selected` is a stream of message identifiers with a `load_id`. It is unioned with `messages`, and each
    micro-batch of the union is written to a staging table that downstream steps can read repeatedly.
    """

    def __init__(self, messages: DataFrame, selected: DataFrame, folder: str):
        self.stream = messages.unionByName(selected, allowMissingColumns=True)
        self._chosen_columns = selected.columns
        self._table = Table(
            messages.sparkSession, f"{folder}/inbox", dict(self.stream.dtypes)
        )

    def receive(self, batch_df: DataFrame) -> None:
        """Overwrite the buffer with a micro-batch of `stream`."""
        self._table.replace(batch_df)

    def chosen(self) -> DataFrame:
        """Return the current micro-batch's rows from the `selected` stream."""
        return (
            self._table.read()
            .filter(F.isnotnull("load_id"))
            .select(*self._chosen_columns)
        )

    def with_values(self, selected: DataFrame) -> DataFrame:
        """Join the selected rows of the current micro-batch to their full messages."""
        messages = self._table.read().filter(F.isnull("load_id")).select(*MESSAGE)
        return deduplicate_by_key(messages, list(MESSAGE_ORDER), ["sent_at"]).join(
            selected, list(MESSAGE_ORDER)
        )


def table_partitioned_by_load(spark: SparkSession, path: str, schema: Schema) -> Table:
    """Return a table partitioned by `load_id`."""
    return Table(spark, path, {**schema, "load_id": "string"}, partition_by=["load_id"])
