"""Content and publisher analytics: keywords, trends, source profiles, approximate aggregates and ML predictions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import classifiers, estimates, insights, keywords, topics
from broadsheet.operators.silver import silver_articles
from broadsheet.queries.common import (
    AS_OF,
    read_enriched,
    read_raw,
    read_silver,
    read_warehouse_tables,
    read_cleaned,
    read_with_keywords,
)
from broadsheet.sources.inputs import read_table

# Classifiers are trained on batches before this timestamp and tested on the rest.
TEST_SPLIT_START = datetime(2026, 1, 10, tzinfo=UTC)


def keyword_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term and document frequency of each keyword in the cleaned articles."""
    return keywords.vocabulary(silver_articles(read_raw(spark, data_dir)))


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 keywords for each cleaned article."""
    return keywords.explode_keywords(read_with_keywords(spark, data_dir, limit=10))


def daily_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 keywords per day and language."""
    return keywords.top_daily_keywords(read_with_keywords(spark, data_dir))


def rising_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 keywords per week with the largest week-over-week increase in article count."""
    return keywords.weekly_trending_keywords(read_with_keywords(spark, data_dir))


def recent_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last seven days with the previous seven for each category."""
    return insights.recent_category_trends(read_silver(spark, data_dir), AS_OF.date())


def declared_language_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's declared language with the language detected in its articles."""
    return insights.declared_vs_detected_language(read_silver(spark, data_dir))


def publishing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate article volume and length by country, publication weekday and hour."""
    return insights.publishing_hours(read_enriched(spark, data_dir))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each source's volume, authors, article length, top category and median publish-to-scrape latency."""
    return insights.source_profile(read_enriched(spark, data_dir))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct article, source and author counts per category over the full raw history."""
    return estimates.category_cardinalities(read_table(spark, data_dir, "raw_articles"))


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that are a top keyword in at least 1% of articles, using a fixed-size sketch."""
    return estimates.frequent_keywords(read_with_keywords(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of article length for each source in the warehouse."""
    facts, sources, _ = read_warehouse_tables(spark, data_dir)
    return estimates.length_quantiles(facts, sources)


def learned_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each article's language with a classifier that, unlike rule-based detection, covers Spanish and German."""
    return classifiers.classify_languages(
        read_cleaned(spark, data_dir), TEST_SPLIT_START
    )


def learned_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labeled articles and predict a category for every article, mainly to label the unclassified ones."""
    return classifiers.classify_categories(
        read_cleaned(spark, data_dir), TEST_SPLIT_START
    )


def learned_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster article keywords and return the main topics with their sizes."""
    return topics.discover_topics(read_with_keywords(spark, data_dir))
