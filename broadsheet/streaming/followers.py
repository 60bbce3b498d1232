"""Subscribers to the streaming silver table: gold counts, the keyword ranking and the warehouse."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators import gold, keywords
from broadsheet.operators.enrichment import enrich
from broadsheet.schemas import MESSAGE_ORDER, Schema, to_ddl
from broadsheet.sources.table import Table
from broadsheet.sources.warehouse import Warehouse
from broadsheet.streaming.silver import SilverSubscriber, SilverUpdate
from broadsheet.streaming.totals import RunningTotals


class StreamingAggregate(SilverSubscriber):
    """Maintains an aggregate of all streamed articles in `current`, adding new rows and retracting superseded ones."""

    def __init__(
        self, spark: SparkSession, folder: str, totals_schema: Schema, schema: Schema
    ):
        super().__init__(spark, folder)
        self.current = Table(spark, f"{folder}/current", schema)
        self._totals = RunningTotals(spark, folder, totals_schema, self.combine)

    @abstractmethod
    def tally(self, articles: DataFrame, sign: int) -> DataFrame:
        """Compute deltas for added (`sign` = 1) or removed (`sign` = -1) articles."""

    @abstractmethod
    def combine(self, deltas: DataFrame) -> DataFrame:
        """Merge deltas or partial totals into totals."""

    @abstractmethod
    def present(self, totals: DataFrame) -> DataFrame:
        """Build the rows of `current` from the totals."""

    def can_present(self, totals: DataFrame) -> bool:
        """Return whether `current` can still be derived exactly from the totals after a retraction."""
        return True

    def apply(self, update: SilverUpdate, batch_id: int) -> bool:
        deltas = self.tally(update.added, 1)
        if update.removed:
            deltas = deltas.unionByName(self.tally(update.removed, -1))
        totals = self._totals.add(deltas, batch_id)
        if update.removed and not self.can_present(totals):
            return False
        self.current.replace(self.present(totals))
        return True

    def rebuild(self, articles: DataFrame, batch_id: int) -> None:
        self.current.replace(
            self.present(self._totals.restart(self.tally(articles, 1), batch_id))
        )


class StreamingCounts(StreamingAggregate):
    """Maintains the gold article counts per source, day, category, country and language."""

    def __init__(self, spark: SparkSession, root: str):
        schema = {"gold_table": "string", "entity": "string", "article_count": "bigint"}
        super().__init__(spark, f"{root}/streams/gold_counts", schema, schema)

    def tally(self, articles: DataFrame, sign: int) -> DataFrame:
        return gold.entity_counts(articles).withColumn(
            "article_count", sign * F.col("article_count")
        )

    def combine(self, deltas: DataFrame) -> DataFrame:
        return deltas.groupBy("gold_table", "entity").agg(
            F.sum("article_count").alias("article_count")
        )

    def present(self, totals: DataFrame) -> DataFrame:
        return totals.filter("article_count > 0")


class StreamingKeywords(StreamingAggregate):
    """Maintains the top keyword ranking from exact counts of all keywords.

    Ties are broken by first occurrence. If the article containing that occurrence is superseded, `stands` becomes
    false and `first_seen` is only a lower bound. In the rare case that this leaves a tie unresolved, the aggregate
    is fully recomputed.
    """

    def __init__(self, spark: SparkSession, root: str):
        base_schema = {"keyword": "string", "frequency": "bigint"}
        first_seen = {
            "first_seen": f"struct<ingest_seq struct<{to_ddl(MESSAGE_ORDER)}>, place int, stands boolean>"
        }
        super().__init__(
            spark,
            f"{root}/streams/keywords",
            base_schema | first_seen,
            base_schema | {"position": "int"},
        )

    def tally(self, articles: DataFrame, sign: int) -> DataFrame:
        signed_cols = {
            "frequency": sign * F.col("frequency"),
            "first_seen": F.col("first_seen").withField("stands", F.lit(sign > 0)),
        }
        return keywords.keyword_frequencies(
            keywords.with_keywords(articles)
        ).withColumns(signed_cols)

    def combine(self, deltas: DataFrame) -> DataFrame:
        return deltas.groupBy("keyword").agg(
            F.sum("frequency").alias("frequency"),
            F.min("first_seen").alias("first_seen"),
        )

    def present(self, totals: DataFrame) -> DataFrame:
        return keywords.rank_keywords(totals.filter("frequency > 0"))

    def can_present(self, totals: DataFrame) -> bool:
        active_keywords = totals.filter("frequency > 0 and keyword is not null")
        top_rows = active_keywords.orderBy(F.desc("frequency"), "first_seen").take(
            keywords.TOP_KEYWORDS + 1
        )
        frequencies = [row.frequency for row in top_rows]
        return all(
            row.first_seen.stands or frequencies.count(row.frequency) == 1
            for row in top_rows
        )


class WarehouseSink(SilverSubscriber):
    """Loads streamed articles into the fact table, skipping those already stored by another load."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, f"{warehouse.path}/stream_feed")
        self.warehouse = warehouse

    def apply(self, update: SilverUpdate, batch_id: int) -> bool:
        self.warehouse.redo_loads(_enrich_for_load(update.articles), update.loads)
        return True

    def rebuild(self, articles: DataFrame, batch_id: int) -> None:
        if load_ids := articles.agg(F.collect_set("load_id")).first()[0]:
            self.warehouse.redo_loads(_enrich_for_load(articles), load_ids)


def _enrich_for_load(articles: DataFrame) -> DataFrame:
    return enrich(articles).withColumn("loaded_at", F.col("processed_at"))
