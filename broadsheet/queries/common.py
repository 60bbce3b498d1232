"""Shared query helpers: the as-of timestamp and common readers for a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators.enrichment import enrich
from broadsheet.operators.keywords import MAX_ARTICLE_KEYWORDS, with_keywords
from broadsheet.operators.silver import deduplicate_articles, clean_articles
from broadsheet.operators.star import DENORMALIZED_FACT_COLUMNS
from broadsheet.plans.layers import Layers
from broadsheet.sources.inputs import read_table, read_text_table
from broadsheet.sources.journal import RunJournal
from broadsheet.sources.warehouse import ADOPTED_LOAD_ID, Warehouse
from broadsheet.workspace import materialize

# Fixed reference time for the queries. Jobs take theirs as an argument.
AS_OF = datetime(2026, 1, 19, tzinfo=UTC)


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "raw_articles")


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_sites")


def read_crawl(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the fetched pages and news sites."""
    return read_text_table(spark, data_dir, "fetched_pages"), read_sites(
        spark, data_dir
    )


def read_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid raw articles, cleaned but not deduplicated."""
    return clean_articles(read_raw(spark, data_dir))


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver articles, computing text-derived columns first so the text can be pruned before the shuffle."""
    return deduplicate_articles(read_cleaned(spark, data_dir))


def read_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver articles with their metrics and date parts."""
    return deduplicate_articles(enrich(read_cleaned(spark, data_dir)))


def read_with_keywords(
    spark: SparkSession, data_dir: str, limit: int = MAX_ARTICLE_KEYWORDS
) -> DataFrame:
    """Return silver articles with their top keywords."""
    return deduplicate_articles(with_keywords(read_cleaned(spark, data_dir), limit))


def write_gold(spark: SparkSession, data_dir: str, output_dir: str) -> Layers:
    """Write the seven gold tables directly from raw articles, reading the text once without persisting it."""
    attributes = (
        "source",
        "category",
        "country",
        "language",
        "published_at",
        "scraped_at",
    )
    articles = read_with_keywords(spark, data_dir).select(
        "ingest_seq", "title", "keywords", *attributes
    )
    layers = Layers(spark, output_dir)
    layers.write_gold(materialize(articles), AS_OF)
    return layers


def read_warehouse_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the fact, source and category tables written by earlier runs."""
    return [
        read_table(spark, data_dir, f"stored_{name}")
        for name in ("facts", "sources", "categories")
    ]


def open_existing_warehouse(spark: SparkSession, data_dir: str, root: str) -> Warehouse:
    """Initialize a warehouse under `root` from the stored tables, which are never modified."""
    warehouse = Warehouse(spark, root)
    warehouse.adopt(*read_warehouse_tables(spark, data_dir))
    return warehouse


def added_facts(warehouse: Warehouse) -> DataFrame:
    """Return the facts loaded since the warehouse was initialized, with their dimension member names."""
    return (
        warehouse.star()
        .named_facts()
        .filter(F.col("load_id") != ADOPTED_LOAD_ID)
        .select(*DENORMALIZED_FACT_COLUMNS)
    )


def read_run_records(journal: RunJournal) -> DataFrame:
    """Read the journal's run records, casting article counts to 32-bit ints to match the events in a data directory."""
    return journal.runs.read().withColumns(
        {name: F.col(name).cast("int") for name in ("articles_in", "articles_out")}
    )
