"""Stream the topic into the silver table and propagate changes to its subscribers.

One query reads, decodes and cleans each message once, and stages the valid ones. A second reads only their ids,
tracks the earliest message per id in its state, and writes those messages to silver. Each article belongs to a load:
one hash bucket of the micro-batch where its id first appeared. When an earlier message arrives late and supersedes
the article, only that load's partition is rewritten, and subscribers receive the changes.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators.ranking import deduplicate_by_key
from broadsheet.operators.silver import clean_articles
from broadsheet.schemas import CLEAN_ARTICLE, MESSAGE_ORDER, to_ddl
from broadsheet.session import configure_session, run_concurrently
from broadsheet.sources.files import Bookmark
from broadsheet.sources.inputs import file_stream
from broadsheet.sources.table import Table
from broadsheet.sources.topic import decode
from broadsheet.streaming.arrivals import earliest_messages, table_partitioned_by_load
from broadsheet.streaming.runner import run_stream, running
from broadsheet.streaming.totals import MicroBatchSnapshot
from broadsheet.workspace import materialize_measured

NUM_BUCKETS = 8
_CLEANED_SCHEMA = {**MESSAGE_ORDER, **CLEAN_ARTICLE, "intake": "bigint"}


@dataclass(frozen=True)
class SilverUpdate:
    """A micro-batch's changes: the `added` and `removed` rows, and all `articles` now in the affected `loads`."""

    loads: Sequence[str]
    articles: DataFrame
    added: DataFrame
    removed: DataFrame | None


class SilverSubscriber(ABC):
    """A dataset derived from the streaming silver table. It is fully rebuilt if it misses a micro-batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self._followed = Bookmark(spark, f"{folder}/followed")

    @abstractmethod
    def apply(self, update: SilverUpdate, batch_id: int) -> bool:
        """Apply an update, which may be a replay. Return False if an exact result requires a rebuild."""

    @abstractmethod
    def rebuild(self, articles: DataFrame, batch_id: int) -> None:
        """Recompute the dataset from all articles as of this micro-batch."""

    def follow(
        self,
        batch_id: int,
        update: SilverUpdate | None,
        read_articles: Callable[[], DataFrame],
    ) -> None:
        """Process a micro-batch, rebuilding if needed. `update` is None if the micro-batch changed nothing."""
        is_next_batch = self._followed.get() == (batch_id - 1 if batch_id else None)
        if is_next_batch and (update is None or self.apply(update, batch_id)):
            self._followed.set(batch_id)
        self.catch_up(batch_id, read_articles)

    def catch_up(self, batch_id: int, read_articles: Callable[[], DataFrame]) -> None:
        """Rebuild unless this micro-batch is the last one processed."""
        if self._followed.get() != batch_id:
            self.rebuild(read_articles(), batch_id)
            self._followed.set(batch_id)


class SilverStream:
    """Maintains one row per article id in `articles`, using its first valid message by offset and then partition.

    Choose `buckets` so that each bucket of a micro-batch is small enough to rewrite, and never change it.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = NUM_BUCKETS):
        self.spark = configure_session(spark)
        self.buckets = buckets
        self.folder = f"{root}/streams/silver"
        schema = {**MESSAGE_ORDER, **CLEAN_ARTICLE, "processed_at": "timestamp"}
        self.articles = table_partitioned_by_load(
            spark, f"{self.folder}/articles", schema
        )
        self._before_rewrite = MicroBatchSnapshot(
            spark, f"{self.folder}/before_rewrite", self.articles.schema
        )
        self._finished = Bookmark(spark, f"{self.folder}/finished")

    def run(
        self,
        messages: DataFrame,
        subscribers: Sequence[SilverSubscriber] = (),
        every: str | None = None,
    ) -> None:
        """Process the available messages. Subscribers that missed earlier runs catch up first."""
        if (last_batch_id := self._finished.get()) is not None:
            run_concurrently(
                self.spark,
                *[
                    partial(sub.catch_up, last_batch_id, self._all_articles)
                    for sub in subscribers
                ],
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._finished.set(None)
            update = self._store(batch_df, batch_id)
            run_concurrently(
                self.spark,
                *[
                    partial(sub.follow, batch_id, update, self._all_articles)
                    for sub in subscribers
                ],
            )
            self._finished.set(batch_id)

        cleaned_df = clean_articles(decode(messages)).select(
            *MESSAGE_ORDER, *CLEAN_ARTICLE
        )
        ids = file_stream(
            self.spark,
            {
                name: _CLEANED_SCHEMA[name]
                for name in (*MESSAGE_ORDER, "article_id", "intake")
            },
        )
        selected = earliest_messages(ids.parquet(self._intake("*")), self.buckets)
        with running(
            cleaned_df, f"{self.folder}/cleaning", self._keep_cleaned, every, "append"
        ) as cleaning_query:
            run_stream(
                selected, self.folder, process_batch, every, fed_by=cleaning_query
            )

    def _intake(self, batch_id: int | str) -> str:
        return f"{self.folder}/cleaning/intakes/{batch_id}"

    def _keep_cleaned(self, df: DataFrame, batch_id: int) -> None:
        # A replay appends its messages again; they are deduplicated downstream like any other duplicates.
        Table(self.spark, self._intake(batch_id), _CLEANED_SCHEMA).append(
            df.withColumn("intake", F.lit(batch_id))
        )

    def _all_articles(self) -> DataFrame:
        return _with_ingest_seq(self.articles.read())

    def _store(self, selected: DataFrame, batch_id: int) -> SilverUpdate | None:
        rewrite_load_id = F.when(F.col("displaces"), F.col("load_id"))
        selected, (intake_ids, load_ids, rewrite_load_ids) = materialize_measured(
            selected,
            F.collect_set("intake"),
            F.collect_set("load_id"),
            F.collect_set(rewrite_load_id),
        )
        if not load_ids:
            return None
        keys = list(MESSAGE_ORDER)
        cleaned_df = self.spark.read.schema(to_ddl(_CLEANED_SCHEMA)).parquet(
            *map(self._intake, intake_ids)
        )
        earliest_df = deduplicate_by_key(cleaned_df, keys, ["intake"]).join(
            selected.select(*keys, "load_id"), keys
        )
        output_df = earliest_df.withColumn(
            "processed_at", F.current_timestamp()
        ).select(*self.articles.schema)

        ids = selected.select("chosen_for")
        join_cond = F.col("article_id").eqNullSafe(F.col("chosen_for"))
        removed = None
        if rewrite_load_ids:
            existing_df = self._rows_before_rewrite(rewrite_load_ids, batch_id)
            output_df = output_df.unionByName(
                existing_df.join(ids, join_cond, "left_anti")
            )
            removed = _with_ingest_seq(existing_df.join(ids, join_cond, "left_semi"))
        self.articles.replace_partitions(output_df.hint("rebalance", "load_id"))
        articles = _with_ingest_seq(self.articles.read_partitions(load_ids))
        added = (
            articles.join(ids, join_cond, "left_semi") if rewrite_load_ids else articles
        )
        return SilverUpdate(sorted(load_ids), articles, added, removed)

    def _rows_before_rewrite(self, load_ids: Sequence[str], batch_id: int) -> DataFrame:
        """Back up and return the loads' existing rows, since a crash during the rewrite may leave a partition empty."""
        backup = self._before_rewrite
        if backup.saved_by() == batch_id and backup.table.is_committed():
            return backup.read()
        return backup.save(self.articles.read_partitions(load_ids), batch_id)


def _with_ingest_seq(articles: DataFrame) -> DataFrame:
    return articles.withColumn("ingest_seq", F.struct(*MESSAGE_ORDER))
