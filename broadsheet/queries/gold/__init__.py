"""Queries for the gold tables, the partitioned archive and its exported aggregates."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators import gold, keywords
from broadsheet.plans import archive
from broadsheet.plans.layers import Layers
from broadsheet.queries.common import (
    AS_OF,
    read_raw,
    read_silver,
    read_with_keywords,
    write_gold,
)
from broadsheet.sources.table import Table
from broadsheet.workspace import materialize, new_workspace_path


def _count_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return gold.count_tables(read_silver(spark, data_dir), [name])[name]


def articles_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources by silver article count."""
    return _count_table(spark, data_dir, "articles_per_source")


def articles_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver articles per publication date (or scrape date if missing), latest first."""
    return _count_table(spark, data_dir, "articles_per_day")


def articles_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank editorial categories by silver article count."""
    return _count_table(spark, data_dir, "articles_per_category")


def articles_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank publishing countries by silver article count."""
    return _count_table(spark, data_dir, "articles_per_country")


def language_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank detected languages by silver article count, with each language's share of the total."""
    return _count_table(spark, data_dir, "language_distribution")


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 keywords by document frequency, counting only each article's top 20."""
    return keywords.rank_keywords(
        keywords.keyword_frequencies(read_with_keywords(spark, data_dir))
    )


def news_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by article count, each with its first three titles and its sources."""
    articles = read_silver(spark, data_dir).select(
        "ingest_seq", "category", "source", "title"
    )
    return gold.news_trends(materialize(articles))


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all seven gold tables and return the entity, count and position of each row."""
    layers = write_gold(spark, data_dir, new_workspace_path(spark, "gold"))
    gold_dfs = [
        gold.to_entity_rows(name, table.read()) for name, table in layers.gold.items()
    ]
    return reduce(DataFrame.unionByName, gold_dfs).select(
        "gold_table", "entity", "item_count", "position"
    )


def _build_archive(spark: SparkSession, data_dir: str, folder: str) -> Table:
    layers = Layers(spark, folder, silver_format="json")
    layers.write_silver(read_raw(spark, data_dir), AS_OF)
    return archive.build_archive(spark, layers.silver.path, folder, AS_OF)


def partitioned_enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archive from silver JSON, partitioned by year, month and source, and return its article metrics."""
    archived = _build_archive(
        spark, data_dir, new_workspace_path(spark, "archive")
    ).read()
    return archived.select(
        *("ingest_seq", "article_id", "source", "category", "language"),
        *("word_count", "reading_time_min", "is_long_form"),
        *("published_at_ts", "pub_year", "pub_month", "pub_day", "pub_weekday"),
    )


def sql_aggregates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive's aggregates by source, day, category and language, and return their union."""
    folder = new_workspace_path(spark, "aggregates")
    exports = archive.export_aggregates(
        spark, _build_archive(spark, data_dir, folder).path, f"{folder}/aggregates"
    )
    aggregate_dfs = [
        table.read()
        .withColumnRenamed(next(iter(table.schema)), "entity")
        .withColumn("table_name", F.lit(name))
        for name, table in exports.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), aggregate_dfs
    ).select(
        "table_name",
        "entity",
        "article_count",
        "avg_word_count",
        "source_count",
        "percentage",
    )
