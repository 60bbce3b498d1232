"""Approximate aggregations using mergeable sketches, whose size and shuffle cost don't grow with the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.common import UNCLASSIFIED, coalesce_unknown
from broadsheet.operators.keywords import MAX_ARTICLE_KEYWORDS
from broadsheet.operators.silver import clean_fields

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
HLL_REGISTER_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50_words": 0.5, "p90_words": 0.9, "p99_words": 0.99}
# The sketch overcounts by at most 3.5 / 32768 of its input: 0.22% of the article count at 20 keywords per article.
TRACKED_KEYWORDS = 24576
SKETCH_MERGE_GROUPS = 64


def category_cardinalities(raw: DataFrame) -> DataFrame:
    """Return the exact raw row count and approximate distinct ids, sources and authors per cleaned category."""

    def approx_distinct(col_name: str) -> Column:
        # The sketch ignores empty strings, so add a prefix to count them like any other value.
        sketch = F.hll_sketch_agg(F.concat(F.lit("="), col_name), HLL_REGISTER_BITS)
        # An unmerged sketch's estimate depends on row order; a self-union makes it use only the registers.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    return (
        clean_fields(raw, ("category", "author"))
        .groupBy(F.coalesce("category", F.lit(UNCLASSIFIED)).alias("category"))
        .agg(
            F.count("*").alias("row_count"),
            approx_distinct("article_id").alias("approx_articles"),
            approx_distinct("source").alias("approx_sources"),
            approx_distinct("author").alias("approx_authors"),
        )
    )


def length_quantiles(facts: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the number of non-null word counts and their approximate p50, p90 and p99 per source."""
    percentiles = F.percentile_approx(
        "word_count", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        facts.filter(F.isnotnull("word_count"))
        .join(sources, "source_id", "left")
        .groupBy(coalesce_unknown("source_name").alias("source_name"))
        .agg(
            F.count("*").alias("article_count"),
            *[percentiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def frequent_keywords(articles: DataFrame) -> DataFrame:
    """Find terms that are top keywords in at least 1% of articles, without counting the whole vocabulary.

    The sketch never undercounts, so there are no false negatives; a few keywords just under 1% may be included.
    """
    exploded = articles.select(
        (F.spark_partition_id() % SKETCH_MERGE_GROUPS).alias("merger"),
        F.posexplode_outer("keywords").alias("place", "keyword"),
    )
    # Merge the per-task sketches in two stages so that no single task receives all of them.
    sketches = exploded.groupBy("merger").agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("articles"),
        F.expr(f"approx_top_k_accumulate(keyword, {TRACKED_KEYWORDS})").alias("sketch"),
    )
    # Grouping skips the merge on empty input, which `approx_top_k_combine` can't handle.
    merged = sketches.groupBy(F.col("articles") > 0).agg(
        F.sum("articles").alias("articles"),
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_KEYWORDS})").alias("sketch"),
    )
    # k is an upper bound on how many terms can each be a top keyword in even 0.5% of articles.
    candidates = F.expr(
        f"approx_top_k_estimate(sketch, {MAX_ARTICLE_KEYWORDS * 200 + 1})"
    )
    return (
        merged.select("articles", F.inline(candidates))
        .filter(F.isnotnull("item") & (F.col("count") * 100 >= F.col("articles")))
        .select(
            F.col("item").alias("keyword"), F.col("count").alias("approx_frequency")
        )
    )
