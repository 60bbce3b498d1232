"""Consumer groups: each topic message is decoded and processed once per group.

Spark reads a stream in whole micro-batches. A run that reaches its message limit mid-batch saves its position
and leaves the remaining messages in the group's buffer, where the next run resumes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators.ranking import with_row_number
from broadsheet.schemas import DECODED_MESSAGE, MESSAGE, MESSAGE_ORDER, Schema
from broadsheet.session import configure_session, run_concurrently
from broadsheet.sources.table import Table
from broadsheet.sources.topic import decode
from broadsheet.streaming.arrivals import MessageBuffer, deduplicate_stream
from broadsheet.streaming.runner import run_stream

ArticleHandler = Callable[[DataFrame, str], object]

_BOOKMARK_SCHEMA = dict.fromkeys(("micro_batch", "handled", "size"), "bigint")


class IdempotentSink:
    """A handler that overwrites one partition per delivery, so retries don't create duplicates."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: Schema = DECODED_MESSAGE
    ):
        self._schema = schema
        self.table = Table(
            spark, folder, {**schema, "delivery": "string"}, partition_by=["delivery"]
        )

    def __call__(self, df: DataFrame, delivery: str) -> int:
        return Table(
            self.table.spark, f"{self.table.path}/delivery={delivery}", self._schema
        ).replace(df)


class Consumer:
    """Reads the topic for one consumer group, starting from its checkpoint or else the earliest message."""

    def __init__(self, spark: SparkSession, root: str, group: str = "silver-processor"):
        self.spark = configure_session(spark)
        self.folder = f"{root}/streams/consumers/{group}"
        self.quarantine = IdempotentSink(spark, f"{self.folder}/quarantine", MESSAGE)
        self._bookmarks = Table(spark, f"{self.folder}/bookmarks", _BOOKMARK_SCHEMA)

    def consume(
        self,
        messages: DataFrame,
        handler: ArticleHandler,
        max_messages: int | None = None,
        every: str | None = None,
    ) -> int:
        """Pass valid messages to `handler`, quarantine invalid ones, and return the total number consumed.

        The handler receives the decoded articles and a delivery id. After a crash a delivery may be retried with
        the same id, so the handler should overwrite its previous output for that id, as `IdempotentSink` does.
        If `max_messages` is set, the run stops after exactly that many messages.
        """
        buffer = MessageBuffer(
            messages, deduplicate_stream(messages.select(*MESSAGE_ORDER)), self.folder
        )
        saved_batch_id, saved_position, saved_batch_size = self._last_bookmark()
        consumed = 0

        def drain_buffer(batch_id: int) -> None:
            nonlocal consumed, saved_position
            batch_size = buffer.chosen().count()
            start = saved_position if batch_id == saved_batch_id else 0
            end = (
                batch_size
                if max_messages is None
                else min(batch_size, start + max_messages - consumed)
            )
            if end == start:
                return
            selected = (
                buffer.chosen()
                if end - start == batch_size
                else _places(buffer.chosen(), start, end)
            )
            self._deliver(
                buffer.with_values(selected).select(*MESSAGE),
                handler,
                f"{batch_id}-{start}",
            )
            consumed += end - start
            if end - start < batch_size:
                bookmark = {"micro_batch": batch_id, "handled": end, "size": batch_size}
                self._bookmarks.append(self._bookmarks.literal_rows([bookmark]))
                saved_position = end

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            buffer.receive(batch_df)
            drain_buffer(batch_id)

        if saved_position < saved_batch_size:
            drain_buffer(saved_batch_id)
        if consumed != max_messages:
            run_stream(
                buffer.stream,
                self.folder,
                process_batch,
                every,
                until=lambda: consumed == max_messages,
            )
        return consumed

    def _last_bookmark(self) -> tuple[int, int, int]:
        """Return the id, processed message count and size of the last micro-batch that was split across runs."""
        if not self._bookmarks.exists():
            return 0, 0, 0
        return self._bookmarks.read().agg(F.max(F.struct(*_BOOKMARK_SCHEMA))).first()[
            0
        ] or (0, 0, 0)

    def _deliver(
        self, messages: DataFrame, handler: ArticleHandler, delivery: str
    ) -> None:
        decoded = (
            decode(messages)
            .withColumn("msg_value", F.when(~F.col("is_valid"), F.col("msg_value")))
            .persist()
        )
        try:
            run_concurrently(
                self.spark,
                lambda: handler(
                    decoded.filter("is_valid").select(*DECODED_MESSAGE), delivery
                ),
                lambda: self.quarantine(decoded.filter("not is_valid"), delivery),
            )
        finally:
            decoded.unpersist()


def _places(messages: DataFrame, start: int, end: int) -> DataFrame:
    """Return the `[start:end]` slice of the messages, ordered by offset and then partition."""
    return with_row_number(messages, list(MESSAGE_ORDER)).filter(
        F.col("position").between(start + 1, end)
    )
