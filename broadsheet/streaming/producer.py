"""Publish a stream of raw articles to the topic."""

import logging

from pyspark.sql import DataFrame

from broadsheet.sources import files
from broadsheet.sources.topic import Topic
from broadsheet.streaming.runner import run_stream

log = logging.getLogger(__name__)


def publish_stream(
    raw_df: DataFrame, topic: Topic, root: str, every: str | None = None
) -> int:
    """Publish all rows not published by a previous run and return their count."""
    folder = f"{root}/streams/producer"
    published_count, last_started_batch = 0, files.Bookmark(
        raw_df.sparkSession, f"{folder}/begun"
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal published_count
        # Only a replayed micro-batch can be partially published, so only replays are checked against the topic.
        is_replay = last_started_batch.get() == batch_id
        if not is_replay:
            last_started_batch.set(batch_id)
        published_count += topic.publish(batch_df, resume=is_replay)
        log.info("Published %d messages so far", published_count)

    run_stream(raw_df, folder, publish_batch, every, mode="append")
    return published_count
