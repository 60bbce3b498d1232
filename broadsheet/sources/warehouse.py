"""Star-schema warehouse stored as Parquet tables under one directory.

Parquet does not enforce unique keys, so each load checks the existing data and inserts only missing rows. This
also makes loads idempotent, even after a partial failure. Only one job may write to a warehouse at a time.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.functions.dates import date_to_id, id_to_date
from broadsheet.operators import gold, star
from broadsheet.operators.joins import broadcast_if_small, filter_new_records
from broadsheet.operators.silver import deduplicate_articles
from broadsheet.session import configure_session, run_concurrently
from broadsheet.sources.table import RewritableTable, Table
from broadsheet.workspace import (
    materialize,
    materialize_with_count,
    materialize_measured,
)

log = logging.getLogger(__name__)

ADOPTED_LOAD_ID = "adopted"
SNAPSHOT_TABLES = (
    "articles_per_source",
    "articles_per_day",
    "articles_per_category",
    "top_keywords",
    "news_trends",
)
# Facts with no publication date, or one more than this many days from the scrape time, go to a fallback partition.
# Otherwise a few outlier dates per load would create small files in dozens of month partitions.
MAX_DAYS_FROM_SCRAPE = 31
FALLBACK_MONTH = 0
_SNAPSHOT_KEY = ["gold_table", "entity", "computed_at"]


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load: input articles with a non-null id (`offered`) and facts written (`added`)."""

    offered: int
    added: int


class Warehouse:
    """Reads and loads the fact table, dimensions and gold history.

    Facts are partitioned by `load_id`, so each load can be reprocessed independently, and by `pub_month` (YYYYMM).
    The gold history is partitioned by `computed_day`, which is null for imported snapshots.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.path = f"{root}/warehouse"
        fact_schema = {
            **schemas.FACT,
            "dangling_ids": "map<string, bigint>",
            "load_id": "string",
            "pub_month": "int",
        }
        self.facts = RewritableTable(
            spark,
            f"{self.path}/fact_articles",
            fact_schema,
            partition_by=["load_id", "pub_month"],
        )
        self.sources = Table(spark, f"{self.path}/dim_source", schemas.DIM_SOURCE)
        self.categories = Table(
            spark, f"{self.path}/dim_category", schemas.DIM_CATEGORY
        )
        self.dates = Table(spark, f"{self.path}/dim_date", schemas.DIM_DATE)
        self.languages = Table(spark, f"{self.path}/dim_language", schemas.DIM_LANGUAGE)
        snapshot_schema = {**schemas.GOLD_SNAPSHOT, "computed_day": "date"}
        self.snapshots = Table(
            spark,
            f"{self.path}/gold_snapshots",
            snapshot_schema,
            partition_by=["computed_day"],
        )
        self.named_dimensions = {"source": self.sources, "category": self.categories}

    def star(self) -> star.Star:
        """Return the current fact and dimension tables."""
        dimensions = (self.sources, self.categories, self.dates, self.languages)
        return star.Star(
            star.nullify_dangling_ids(self.facts.read()),
            *[table.read() for table in dimensions],
        )

    def facts_published(self, start_date: date, end_date: date) -> DataFrame:
        """Return facts published in the inclusive date range, pruning partitions by month."""
        start_id = date_to_id(F.lit(start_date))
        end_id = date_to_id(F.lit(end_date))
        month = F.col("pub_month")
        partition_filter = month.between(_month_id(start_id), _month_id(end_id)) | (
            month == FALLBACK_MONTH
        )
        return self.star().fact_articles.filter(
            partition_filter & F.col("date_id").between(start_id, end_id)
        )

    def snapshots_of_days(self, start_date: date, end_date: date) -> DataFrame:
        """Return gold snapshots computed in the inclusive date range, pruning partitions by day."""
        partition_filter = F.col("computed_day").between(
            start_date, end_date
        ) | F.isnull("computed_day")
        return self.snapshots.read().filter(
            partition_filter & F.to_date("computed_at").between(start_date, end_date)
        )

    def sql(self, text: str, **parameters: object) -> DataFrame:
        """Run SQL against the star schema's tables and views, exposing each gold table's history as `gold_<table>`."""
        snapshots = self.snapshots.read()
        for name in schemas.GOLD:
            gold.get_table_history(name, snapshots).createOrReplaceTempView(
                f"gold_{name}"
            )
        return self.star().sql(text, **parameters)

    def adopt(
        self, facts: DataFrame, sources: DataFrame, categories: DataFrame
    ) -> None:
        """Import the tables of an existing warehouse as is, preserving their ids."""
        self.facts.finish_rewrite()
        imported_df = star.with_dangling_ids(facts, sources, categories).withColumn(
            "load_id", F.lit(ADOPTED_LOAD_ID)
        )
        run_concurrently(
            self.spark,
            lambda: self.facts.insert_missing(
                _with_pub_month(imported_df), ["article_id"]
            ),
            lambda: self.sources.insert_missing(sources, ["source_id"]),
            lambda: self.categories.insert_missing(categories, ["category_id"]),
            lambda: self.dates.insert_missing(
                star.build_date_dimension_from_facts(facts), ["date_id"]
            ),
        )

    def adopt_snapshots(self, snapshots: DataFrame) -> None:
        """Import an existing gold history as is."""
        self.snapshots.insert_missing(
            snapshots.withColumn("computed_day", F.lit(None)), _SNAPSHOT_KEY
        )

    def merge_names(self, dimension: str, incoming_df: DataFrame) -> DataFrame:
        """Insert new names into the `source` or `category` dimension and return the full dimension."""
        table = self.named_dimensions[dimension]
        _append_members(
            table, star.new_dimension_members(incoming_df, table.read(), dimension)
        )
        return table.read()

    def merge_dates(self, df: DataFrame, date_col: Column) -> DataFrame:
        """Insert new dates from `df` into the date dimension and return the full dimension."""
        new_dates = star.build_date_dimension(df, date_col).join(
            self.dates.read(), "date_id", "left_anti"
        )
        _append_members(self.dates, materialize(new_dates))
        return self.dates.read()

    def load_articles(
        self, enriched_df: DataFrame, load_id: Column | str, loaded_at: Column
    ) -> LoadReport:
        """Insert the first record for each new article id. Existing facts are never updated."""
        self.facts.finish_rewrite()
        load_df = enriched_df.withColumns(
            {"load_id": F.lit(load_id), "loaded_at": loaded_at}
        )
        input_count, facts = self._new_facts(load_df, self.facts.read())
        report = LoadReport(input_count, self.facts.append(facts))
        log.info(
            "Load %s offered %d facts and added %d",
            load_id,
            report.offered,
            report.added,
        )
        return report

    def redo_loads(self, enriched_df: DataFrame, load_ids: Sequence[str]) -> LoadReport:
        """Overwrite the given loads with these articles, which must include `load_id` and `loaded_at`.

        Articles already stored by another load are skipped.
        """
        self.facts.finish_rewrite()
        input_count, facts = self._new_facts(
            enriched_df, self.facts.read().filter(~F.col("load_id").isin(*load_ids))
        )
        if self.facts.read_partitions(load_ids).isEmpty():
            return LoadReport(input_count, self.facts.append(facts))

        # Overwrite all of a load's month partitions, since some of them may no longer have any facts.
        facts = materialize(facts)
        load_schema = {
            name: dtype
            for name, dtype in self.facts.schema.items()
            if name != "load_id"
        }

        def overwrite(load_id: str) -> int:
            table = Table(
                self.spark,
                f"{self.facts.path}/load_id={load_id}",
                load_schema,
                partition_by=["pub_month"],
            )
            return table.replace(facts.filter(F.col("load_id") == load_id))

        return LoadReport(
            input_count,
            sum(
                run_concurrently(
                    self.spark, *[partial(overwrite, load) for load in load_ids]
                )
            ),
        )

    def fill_languages(self, articles: DataFrame) -> int:
        """Backfill null language ids from the cleaned articles and return the number of facts updated.

        Only affected partitions are rewritten. If interrupted, readers still see every fact exactly once.
        """
        self.facts.finish_rewrite()
        facts = self.facts.read()
        partition_cols = list(self.facts.partition_by)
        language_lookup = articles.select(
            "article_id", star.language_id().alias("found_id")
        )
        missing_language_df = facts.filter(F.isnull("language_id")).select(
            "article_id", *partition_cols
        )
        updates, count = materialize_with_count(
            missing_language_df.join(language_lookup, "article_id")
        )
        self._seed_languages()
        if count:
            affected = facts.join(
                broadcast_if_small(updates.select(*partition_cols).distinct()),
                partition_cols,
                "left_semi",
            )
            joined = affected.join(updates.drop(*partition_cols), "article_id", "left")
            self.facts.rewrite_partitions(
                joined.withColumn("language_id", F.coalesce("language_id", "found_id"))
            )
        return count

    def load_snapshots(
        self, tables: Mapping[str, DataFrame], kept: Collection[str] = SNAPSHOT_TABLES
    ) -> int:
        """Append the timestamped gold tables listed in `kept` to the history, skipping existing rows."""
        entity_dfs = [
            gold.to_entity_rows(name, table)
            for name, table in tables.items()
            if name in kept
        ]
        if not entity_dfs:
            return 0
        df = reduce(DataFrame.unionByName, entity_dfs).withColumn(
            "computed_day", F.to_date("computed_at")
        )
        metrics = F.count("*"), F.min("computed_day"), F.max("computed_day")
        df, (count, *date_range) = materialize_measured(df.hint("rebalance"), *metrics)
        return self.snapshots.append(
            filter_new_records(
                df, count, self.snapshots_of_days(*date_range), _SNAPSHOT_KEY
            )
        )

    def _new_facts(
        self, enriched_df: DataFrame, existing_df: DataFrame
    ) -> tuple[int, DataFrame]:
        """Write the required dimension members first, then return the input count and facts not in `existing_df`."""
        lookup_cols = ("full_date", "source_name", "category_name", "language_id")
        df = star.to_fact_rows(enriched_df).select(
            *schemas.FACT_VALUES, *lookup_cols, "ingest_seq", "loaded_at", "load_id"
        )
        incoming_df, (count,) = materialize_measured(df, F.count("article_id"))
        source_ids, category_ids, *_ = run_concurrently(
            self.spark,
            lambda: self._ids_by_name("source", incoming_df),
            lambda: self._ids_by_name("category", incoming_df),
            lambda: self.merge_dates(incoming_df, F.col("full_date")),
            self._seed_languages,
            self.snapshots.create,
        )
        new_df = filter_new_records(
            incoming_df.filter(F.isnotnull("article_id")),
            count,
            existing_df,
            ["article_id"],
        )
        facts = (
            deduplicate_articles(new_df)
            .join(source_ids, "source_name")
            .join(category_ids, "category_name")
        )
        return count, _with_pub_month(facts).withColumn("dangling_ids", F.lit(None))

    def _seed_languages(self) -> None:
        if not self.languages.is_committed():
            self.languages.insert_missing(
                star.build_language_dimension(self.spark).coalesce(1), ["language_id"]
            )

    def _ids_by_name(self, dimension: str, incoming_df: DataFrame) -> DataFrame:
        # Spark broadcasts this lookup while it is small. For larger lookups, materializing lets Spark split
        # a skewed join key across tasks, which it can't do directly after an aggregation.
        name_col = f"{dimension}_name"
        id_col = f"{dimension}_id"
        return materialize(
            self.merge_names(dimension, incoming_df)
            .groupBy(name_col)
            .agg(F.min(id_col).alias(id_col))
        )


def _month_id(date_id: Column) -> Column:
    return (date_id / 100).cast("int")


def _with_pub_month(facts: DataFrame) -> DataFrame:
    is_in_range = (
        F.abs(F.date_diff("scraped_at", id_to_date(F.col("date_id"))))
        <= MAX_DAYS_FROM_SCRAPE
    )
    return facts.withColumn(
        "pub_month",
        F.when(is_in_range, _month_id(F.col("date_id"))).otherwise(FALLBACK_MONTH),
    )


def _append_members(dimension: Table, members: DataFrame) -> None:
    """Append materialized dimension members. Most loads have none, and an empty append would still write a file."""
    if not dimension.exists() or not members.isEmpty():
        dimension.append(members)
