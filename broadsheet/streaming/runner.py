"""Run checkpointed streaming queries with a `foreachBatch` handler."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, int], object]

POLL_INTERVAL_SECONDS = 0.1
STOP_TIMEOUT_MILLISECONDS = 600_000


@contextmanager
def running(
    stream: DataFrame,
    folder: str,
    handle: BatchHandler,
    every: str | None = None,
    mode: str = "update",
) -> Iterator[StreamingQuery]:
    """Start a streaming query from the checkpoint in `folder`, and stop it when the context exits."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{folder}/progress"
    )
    query = writer.foreachBatch(handle).trigger(**trigger).start()
    try:
        yield query
    finally:
        query.stop()


def run_stream(
    stream: DataFrame,
    folder: str,
    handle: BatchHandler,
    every: str | None = None,
    mode: str = "update",
    until: Callable[[], bool] = lambda: False,
    fed_by: StreamingQuery | None = None,
) -> None:
    """Process all data available since the checkpoint in `folder`, then return.

    If `every` is set (e.g. "1 minute"), keep running with that trigger interval. In either case the query stops
    early if `until` returns true after a micro-batch. The upstream query `fed_by` is awaited first, or runs
    concurrently if `every` is set; its failure also ends this run.
    """
    stop_requested = threading.Event()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handle(batch_df, batch_id)
        if until():
            stop_requested.set()
            # Block the stream thread until `stop` interrupts it, so that no further micro-batch can start.
            with suppress(Py4JJavaError):
                stream.sparkSession._jvm.java.lang.Thread.sleep(
                    STOP_TIMEOUT_MILLISECONDS
                )

    if fed_by and not every:
        fed_by.awaitTermination()
    with running(stream, folder, process_batch, every, mode) as query:
        while not (
            query.awaitTermination(POLL_INTERVAL_SECONDS) or stop_requested.is_set()
        ):
            if fed_by and (upstream_error := fed_by.exception()):
                raise upstream_error
