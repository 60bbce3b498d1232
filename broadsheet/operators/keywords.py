"""Keyword extraction from cleaned articles, and keyword rankings across articles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.dates import article_date
from broadsheet.functions.words import keyword_counts
from broadsheet.operators.ranking import top_n_rows

# Maximum keywords an article contributes to rankings, and the size of each ranking.
MAX_ARTICLE_KEYWORDS = 20
TOP_KEYWORDS = 30
TOP_DAILY_KEYWORDS = 10


def with_keywords(
    articles: DataFrame, limit: int | None = MAX_ARTICLE_KEYWORDS
) -> DataFrame:
    """Add the top `keywords` from each cleaned article's title and content, and their `occurrences`.

    Keywords are ranked by term frequency, then by first appearance. If `limit` is None, all are included.
    """
    counts = keyword_counts(
        F.concat_ws(" ", "title", "content"), F.col("language"), limit
    )
    with_counts = articles.withColumn("_counts", counts)
    return with_counts.selectExpr(
        "* except (_counts)", "_counts.keyword as keywords", "_counts.occurrences"
    )


def explode_keywords(articles: DataFrame) -> DataFrame:
    """Return one row per article and keyword, with the keyword's rank in that article."""
    entries = F.posexplode(F.arrays_zip("keywords", "occurrences")).alias(
        "place", "entry"
    )
    return articles.select("ingest_seq", entries).selectExpr(
        "ingest_seq",
        "place + 1 as keyword_rank",
        "entry.keywords as keyword",
        "entry.occurrences",
    )


def vocabulary(articles: DataFrame) -> DataFrame:
    """Return every keyword in the cleaned articles with its total occurrences and article count."""
    return (
        explode_keywords(with_keywords(articles, limit=None))
        .groupBy("keyword")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count("*").alias("article_count"),
        )
    )


def keyword_frequencies(articles: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count the articles that have each term as a top keyword, and record where it was `first_seen`.

    Articles without any keyword are counted under the null keyword.
    """
    exploded_keywords = F.posexplode_outer("keywords").alias("place", "keyword")
    # Two numeric aggregates allow hash aggregation, whereas `min` of a struct would force a sort aggregation.
    first_seen = F.struct(
        F.min("ingest_seq").alias("ingest_seq"),
        F.min_by("place", "ingest_seq").alias("place"),
    )
    return (
        articles.select(*within, "ingest_seq", exploded_keywords)
        .groupBy(*within, "keyword")
        .agg(F.count("*").alias("frequency"), first_seen.alias("first_seen"))
    )


def rank_keywords(frequencies: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the most frequent keywords, breaking ties by first appearance."""
    order_by = [F.desc("frequency"), "first_seen"]
    ranked = top_n_rows(
        frequencies.filter(F.isnotnull("keyword")), TOP_KEYWORDS, order_by, within
    )
    return ranked.select(*within, "keyword", "frequency", "position")


def _keyword_counts_by_period(articles: DataFrame, **group_cols: Column) -> DataFrame:
    return (
        articles.withColumns(group_cols)
        .dropna(subset=list(group_cols))
        .select(*group_cols, F.explode("keywords").alias("keyword"))
        .groupBy(*group_cols, "keyword")
        .agg(F.count("*").alias("frequency"))
    )


def top_daily_keywords(articles: DataFrame) -> DataFrame:
    """Return the top ten keywords by article count for each calendar day and language."""
    daily_counts = _keyword_counts_by_period(
        articles, day=article_date(), language=F.col("language")
    )
    ranked = top_n_rows(
        daily_counts,
        TOP_DAILY_KEYWORDS,
        [F.desc("frequency"), "keyword"],
        ["day", "language"],
    )
    return ranked.select("day", "language", "position", "keyword", "frequency")


def weekly_trending_keywords(articles: DataFrame) -> DataFrame:
    """Return each week's top keywords by week-over-week gain in article count. Weeks start on Monday."""
    weekly_counts = _keyword_counts_by_period(
        articles, week_start=F.trunc(article_date(), "week")
    )
    # A keyword has at most one row per week, so the time range bounds the window partition size.
    previous_week = (
        Window.partitionBy("keyword")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    gains = (
        weekly_counts.withColumn(
            "previous_frequency",
            F.coalesce(F.sum("frequency").over(previous_week), F.lit(0)),
        )
        .withColumn("gain", F.col("frequency") - F.col("previous_frequency"))
        .filter(F.col("gain") > 0)
    )
    ranked = top_n_rows(
        gains, TOP_KEYWORDS, [F.desc("gain"), "keyword"], ["week_start"]
    )
    return ranked.select(
        "week_start", "position", "keyword", "frequency", "previous_frequency", "gain"
    )
