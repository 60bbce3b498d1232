"""Editorial reports on cleaned articles by source, category, publication time and language."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.common import coalesce_unknown
from broadsheet.functions.dates import article_date, iso_reading
from broadsheet.operators.ranking import (
    deduplicate_by_key,
    with_row_number,
    with_running_total,
)
from broadsheet.workspace import materialize


def recent_category_trends(articles: DataFrame, today: date) -> DataFrame:
    """Compare each category's article count in the seven days before `today` with the previous seven days."""
    days_ago = F.col("days_ago")
    weekly_counts = (
        articles.select(
            "category", F.date_diff(F.lit(today), article_date()).alias("days_ago")
        )
        .filter(days_ago.between(1, 14))
        .groupBy("category")
        .agg(
            F.count_if(days_ago <= 7).alias("recent_count"),
            F.count_if(days_ago > 7).alias("previous_count"),
        )
        .withColumn("change", F.col("recent_count") - F.col("previous_count"))
    )
    ranked = with_row_number(weekly_counts, [F.desc("recent_count"), "category"])
    return ranked.withColumn("position", F.col("position").cast("int"))


def declared_vs_detected_language(articles: DataFrame) -> DataFrame:
    """Return each source's article distribution by declared and detected language."""
    pair_counts = materialize(
        articles.groupBy(
            coalesce_unknown("source").alias("source"),
            F.col("declared_language").alias("declared"),
            F.col("language").alias("detected"),
        ).agg(F.count("*").alias("article_count"))
    )
    totals = pair_counts.groupBy("source").agg(F.sum("article_count").alias("total"))
    return pair_counts.join(totals, "source").select(
        *pair_counts.columns,
        (F.col("declared") == F.col("detected")).alias("agrees"),
        (100 * F.col("article_count") / F.col("total")).alias("source_pct"),
    )


def publishing_hours(enriched: DataFrame) -> DataFrame:
    """Aggregate article volume and length by country, weekday and hour, in site-reported wall-clock time."""
    return (
        enriched.filter(F.isnotnull("pub_hour"))
        .groupBy(
            coalesce_unknown("country").alias("country"), "pub_weekday", "pub_hour"
        )
        .agg(
            F.count("*").alias("article_count"),
            F.count_if("is_long_form").alias("long_form_count"),
            F.avg("word_count").alias("avg_word_count"),
        )
    )


def source_profile(enriched: DataFrame) -> DataFrame:
    """Summarize each source's volume, authors, article length, main category and median publish-to-scrape delay."""
    delay = F.unix_seconds(iso_reading("scraped_at")) - F.unix_seconds(
        iso_reading("published_at")
    )
    source = coalesce_unknown("source").alias("source")
    articles = materialize(
        enriched.select(
            source,
            "author",
            "category",
            "word_count",
            "is_long_form",
            delay.alias("delay"),
        )
    )
    source_stats = articles.groupBy("source").agg(
        F.count("*").alias("article_count"),
        F.count_distinct("author").alias("author_count"),
        F.count_if("is_long_form").alias("long_form_count"),
        F.avg("word_count").alias("avg_word_count"),
    )
    category_counts = articles.groupBy(
        "source", F.col("category").alias("main_category")
    ).count()
    main_categories = deduplicate_by_key(
        category_counts, ["source"], [F.desc("count"), "main_category"]
    ).drop("count")
    median_delays = exact_median(articles, "source", "delay").withColumnRenamed(
        "median", "median_delay_seconds"
    )
    return source_stats.join(main_categories, "source").join(
        median_delays, "source", "left"
    )


def exact_median(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute the exact median of each group's non-null values.

    Spark's `median` holds all of a group's values in one task's memory. This uses a running total over a sorted
    histogram instead: it starts at minus the group size and adds two per value, so it crosses zero at the median.
    """
    # The subtotal row holds the group size and has a null value, so it sorts first.
    histogram = (
        df.filter(F.isnotnull(value_col))
        .groupingSets([[key_col, value_col], [key_col]], key_col, value_col)
        .count()
    )
    delta = F.col("count") * F.when(F.isnull(value_col), -1).otherwise(2)
    lower, upper = (
        F.min(F.when(F.col("balance") >= threshold, F.col(value_col)))
        for threshold in (0, 1)
    )
    cumulative = with_running_total(histogram, "balance", delta, [value_col], [key_col])
    return cumulative.groupBy(key_col).agg(((lower + upper) / 2).alias("median"))
