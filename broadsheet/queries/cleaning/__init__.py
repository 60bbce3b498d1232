"""Queries for raw article cleaning, the silver and enriched layers, and rejected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions import dates, language
from broadsheet.operators import enrichment, silver
from broadsheet.plans.layers import Layers
from broadsheet.queries.common import AS_OF, read_raw
from broadsheet.schemas import DATE_PARTS, MEASURES
from broadsheet.sources.inputs import read_table
from broadsheet.workspace import new_workspace_path


def clean_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw article's title, author, category and content as normalized plain text."""
    return silver.clean_fields(read_raw(spark, data_dir)).select(
        "ingest_seq", *silver.TEXT_FIELDS
    )


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each raw article's language from its script and marker words, falling back to the declared language."""
    detected = language.detect_language(F.col("content"), F.col("language"))
    return silver.clean_fields(read_raw(spark, data_dir), ["content"]).select(
        "ingest_seq", detected.alias("language")
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize publication dates to ISO strings, leaving unrecognized formats unchanged."""
    raw_date = F.col("published_at")
    return read_table(spark, data_dir, "raw_articles").select(
        "ingest_seq",
        dates.normalize_date(raw_date).alias("published_at"),
        dates.normalize_site_date(raw_date).isNotNull().alias("is_parsed"),
    )


def publication_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each publication date into a timestamp and date parts, all null if parsing fails."""
    parsed_dates = enrichment.with_date_parts(normalize_dates(spark, data_dir))
    return parsed_dates.select("ingest_seq", "published_ts", *DATE_PARTS)


def silver_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver table, which holds the first valid record for each article after cleaning."""
    layers = Layers(spark, new_workspace_path(spark, "silver"))
    layers.write_silver(read_raw(spark, data_dir), AS_OF)
    return layers.silver.read().drop("processed_at")


def enrich_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched table and return each article's metrics and date parts."""
    layers = Layers(spark, new_workspace_path(spark, "enriched"))
    articles = silver.silver_articles(read_raw(spark, data_dir))
    layers.write_enriched(articles.withColumn("processed_at", F.lit(AS_OF)), AS_OF)
    return layers.enriched.read().select("ingest_seq", "article_id", *MEASURES)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows excluded from silver; return each rejection reason and the record kept instead."""
    layers = Layers(spark, new_workspace_path(spark, "rejects"))
    layers.write_rejects(read_raw(spark, data_dir))
    return layers.rejects.read().select(
        "ingest_seq", "article_id", "url", "reason", "kept_seq"
    )


def silver_funnel_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows per source that were kept, rejected or dropped as duplicates."""
    return silver.funnel_by_source(read_raw(spark, data_dir))


def article_rescrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles scraped more than once and how often their text changed, which deduplication hides."""
    return silver.find_duplicate_ids(read_raw(spark, data_dir))


def article_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw articles whose id does not match the hash of their URL."""
    return silver.find_id_mismatches(read_table(spark, data_dir, "raw_articles"))
