"""Discover news topics across editorial categories.

Articles are clustered per language by cosine similarity of their keyword vectors (spherical k-means), and similar
clusters are merged. Keywords are weighted by inverse document frequency and by how evenly they span categories,
so that section-specific jargon does not form a topic. Initial centroids are selected by keyword hash and updated
from counts, so the result is independent of partitioning. Only the centroids, which are bounded in size, are collected.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.common import coalesce_unknown
from broadsheet.operators.ranking import top_n_rows
from broadsheet.workspace import materialize

# Pickle this module by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_TOPICS = 20
TOPIC_KEYWORDS = 10
# The most frequent languages are clustered separately; the rest are clustered as one group.
LANGUAGES, OTHER_LANGUAGES = 20, "other"
MAX_CENTROID_KEYWORDS = 200
CANDIDATES_PER_TOPIC = 10
# Cosine similarity thresholds for rejecting a candidate initial centroid and for merging two centroids.
ALIKE_AT_START, ALIKE = 0.15, 0.5
MIN_SPREAD = 0.1
NUM_ITERATIONS = 8
NO_CLUSTER = -1

# A unit vector of keyword weights.
Centroid = dict[str, float]


def with_clusters(articles: DataFrame, num_topics: int = NUM_TOPICS) -> DataFrame:
    """Assign each article a `cluster` within its `language`, or `NO_CLUSTER` if no centroid shares any keyword."""
    articles = materialize(
        articles.withColumn("language", coalesce_unknown("language"))
    )
    top_languages = (
        articles.groupBy("language")
        .count()
        .orderBy(F.desc("count"), "language")
        .take(LANGUAGES)
    )
    is_top_language = F.col("language").isin([row.language for row in top_languages])
    articles = articles.withColumn(
        "language",
        F.when(is_top_language, F.col("language")).otherwise(OTHER_LANGUAGES),
    )
    weights = materialize(_keyword_weights(articles))

    keyword_lists = articles.select("language", "keywords").distinct()
    candidates = top_n_rows(
        keyword_lists,
        CANDIDATES_PER_TOPIC * num_topics,
        [F.xxhash64("keywords"), "keywords"],
        ["language"],
    )
    centroids = _compute_centroids(
        candidates.withColumnRenamed("position", "cluster"),
        weights,
        num_topics,
        ALIKE_AT_START,
    )
    for _ in range(NUM_ITERATIONS):
        previous = centroids
        centroids = _compute_centroids(
            articles.withColumn("cluster", _nearest_centroid(centroids)),
            weights,
            num_topics,
            ALIKE,
        )
        if centroids == previous:
            break
    return articles.withColumn("cluster", _nearest_centroid(centroids))


def discover_topics(articles: DataFrame, num_topics: int = NUM_TOPICS) -> DataFrame:
    """Return up to `num_topics` topics per language, largest first, with distinctive keywords and category stats.

    Each article is counted once. Unassigned articles form one extra topic per language, with no keywords.
    """
    clustered = materialize(
        with_clusters(articles.select("language", "category", "keywords"), num_topics)
    )
    cluster_stats = (
        clustered.groupBy("language", "cluster", "category")
        .count()
        .groupBy("language", "cluster")
        .agg(
            F.sum("count").alias("article_count"),
            F.count("*").alias("category_count"),
            F.min_by("category", F.struct(-F.col("count"), "category")).alias(
                "main_category"
            ),
        )
    )
    topic_summaries = cluster_stats.join(
        _distinctive_keywords(clustered), ["language", "cluster"], "left"
    )
    order_by = [F.desc("article_count"), "language", "cluster"]
    return top_n_rows(
        topic_summaries, (LANGUAGES + 1) * (num_topics + 1), order_by
    ).select(
        F.col("position").alias("topic"),
        "language",
        F.coalesce("keywords", F.array()).alias("keywords"),
        "article_count",
        "category_count",
        "main_category",
    )


def _keyword_counts(articles: DataFrame, group_col: str) -> DataFrame:
    occurrences = articles.select(
        "language", group_col, F.explode("keywords").alias("keyword")
    )
    return occurrences.groupBy("language", group_col, "keyword").count()


def _keyword_weights(articles: DataFrame) -> DataFrame:
    """Compute the `weight` of each keyword that appears in at least two articles of the same language."""
    language_counts = articles.groupBy("language").count().collect()
    count_by_language = F.create_map(
        *[F.lit(value) for row in language_counts for value in row]
    ).cast("map<string, double>")
    count = F.col("count").cast("decimal(18, 0)")
    by_keyword = _keyword_counts(articles, "category").groupBy("language", "keyword")
    totals = by_keyword.agg(
        F.sum("count").alias("uses"),
        F.sum(count * count).cast("double").alias("squares"),
    )
    # The probability that two random articles with this keyword belong to different categories.
    gini_impurity = 1 - F.col("squares") / F.col("uses") / F.col("uses")
    weight = F.log1p(count_by_language[F.col("language")] / F.col("uses")) * (
        MIN_SPREAD + gini_impurity
    )
    return totals.filter("uses > 1").select(
        "language", "keyword", weight.alias("weight")
    )


def _compute_centroids(
    clustered: DataFrame, weights: DataFrame, num_topics: int, threshold: float
) -> dict[str, list[Centroid]]:
    """Compute up to `num_topics` centroids per language, in cluster order.

    A centroid is dropped if its cosine similarity to an already selected one is at least `threshold`.
    """
    counts = _keyword_counts(clustered, "cluster").filter(
        F.col("cluster") != NO_CLUSTER
    )
    weighted = counts.join(weights, ["language", "keyword"]).withColumn(
        "weight", F.col("count") * F.col("weight")
    )
    top_keywords = top_n_rows(
        weighted,
        MAX_CENTROID_KEYWORDS,
        [F.desc("weight"), "keyword"],
        ["language", "cluster"],
    )
    vectors = defaultdict(lambda: defaultdict(dict))
    for row in sorted(
        top_keywords.select("language", "cluster", "keyword", "weight").collect()
    ):
        vectors[row.language][row.cluster][row.keyword] = row.weight
    return {
        language: _drop_similar_centroids(clusters.values(), threshold)[:num_topics]
        for language, clusters in vectors.items()
    }


def _drop_similar_centroids(
    vectors: Iterable[dict[str, float]], threshold: float
) -> list[Centroid]:
    selected = []
    for vector in vectors:
        norm = math.hypot(*vector.values())
        centroid = {keyword: weight / norm for keyword, weight in vector.items()}
        if all(
            sum(weight * other.get(keyword, 0) for keyword, weight in centroid.items())
            < threshold
            for other in selected
        ):
            selected.append(centroid)
    return selected


def _nearest_centroid(centroids_by_language: dict[str, list[Centroid]]) -> Column:
    """Return the index of the centroid with the highest total weight for each row's `keywords`."""

    @F.arrow_udf("bigint")
    def assign_clusters(languages: pa.Array, keywords: pa.Array) -> pa.Array:
        cluster_ids = np.full(len(keywords), NO_CLUSTER)
        for language, centroids in centroids_by_language.items():
            vocabulary = sorted(set().union(*centroids))
            weight_matrix = np.array(
                [
                    [centroid.get(keyword, 0) for centroid in centroids]
                    for keyword in [*vocabulary, None]
                ]
            )
            language_mask = pc.equal(languages, language)
            keyword_lists = keywords.filter(language_mask)
            vocab_indices = pc.index_in(
                keyword_lists.flatten(), pa.array(vocabulary)
            ).fill_null(len(vocabulary))
            scores = np.zeros((len(keyword_lists), len(centroids)))
            np.add.at(
                scores,
                pc.list_parent_indices(keyword_lists).to_numpy(),
                weight_matrix[vocab_indices.to_numpy()],
            )
            cluster_ids[np.asarray(language_mask)] = np.where(
                scores.any(axis=1), scores.argmax(axis=1), NO_CLUSTER
            )
        return pa.array(cluster_ids)

    # Mark the UDF as nondeterministic so that the optimizer does not duplicate it in downstream filters.
    return assign_clusters.asNondeterministic()("language", "keywords")


def _distinctive_keywords(clustered: DataFrame) -> DataFrame:
    """Return each cluster's top keywords, favoring those that are frequent in it and rare in other clusters."""
    # Each keyword has at most one row per cluster, so the window partitions are bounded in size.
    share = F.col("count") / F.sum("count").over(
        Window.partitionBy("language", "keyword")
    )
    scored = _keyword_counts(clustered, "cluster").withColumn(
        "score", F.col("count") * share * share
    )
    assigned = scored.filter(F.col("cluster") != NO_CLUSTER)
    return (
        top_n_rows(
            assigned,
            TOPIC_KEYWORDS,
            [F.desc("score"), "keyword"],
            ["language", "cluster"],
        )
        .groupBy("language", "cluster")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "keyword")))[
                "keyword"
            ].alias("keywords")
        )
    )
