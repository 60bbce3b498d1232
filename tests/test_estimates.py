"""Check that sketch estimates are within their documented error bounds of the exact values."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from broadsheet.operators import estimates
from broadsheet.queries import insights
from broadsheet.queries.common import read_with_keywords
from tests.helpers import (
    assert_same_rows,
    get_expected_rows,
    read_input_rows,
    rows_of,
    values,
)


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_distinct_count_close(estimate, exact_count):
    assert abs(estimate - exact_count) <= (
        max(0.05 * exact_count, 2) if exact_count else 0
    )


def assert_frequent_keywords(result_df, exact_counts, article_count):
    approx_counts = dict(values(result_df, "keyword", "approx_frequency"))
    assert {
        word for word in exact_counts if exact_counts[word] >= 0.01 * article_count
    } <= set(approx_counts)
    for word, estimate in approx_counts.items():
        assert (
            exact_counts[word] >= 0.005 * article_count
            and abs(estimate - exact_counts[word]) <= 0.005 * article_count
        )


def assert_quantiles(row, lengths):
    assert row["article_count"] == len(lengths)
    for name, quantile in estimates.QUANTILES.items():
        min_rank = max(math.floor((quantile - 0.01) * len(lengths)), 1)
        assert (
            row[name]
            in sorted(lengths)[
                min_rank - 1 : math.ceil((quantile + 0.01) * len(lengths))
            ]
        )


def test_category_cardinalities(spark, data_dir):
    raw_by_seq = {
        row["ingest_seq"]: row for row in read_input_rows(data_dir, "raw_articles")
    }
    by_category = defaultdict(list)
    for cleaned_row in get_expected_rows(data_dir, "clean_text_fields"):
        by_category[cleaned_row["category"] or "Non classé"].append(
            raw_by_seq[cleaned_row["ingest_seq"]] | cleaned_row
        )
    result = rows_of(insights.approx_category_reach(spark, data_dir))
    assert values(result, "category", "row_count") == sorted(
        (name, len(rows)) for name, rows in by_category.items()
    )
    for row in result:
        for name, column in {
            "articles": "article_id",
            "sources": "source",
            "authors": "author",
        }.items():
            distinct_values = {
                article[column] for article in by_category[row["category"]]
            } - {None}
            assert_distinct_count_close(row[f"approx_{name}"], len(distinct_values))


def test_large_category_cardinalities_ignore_duplicates_and_row_order(spark):
    raw_df = spark.range(60_000, numPartitions=1).selectExpr(
        "'Sport' as category",
        "string(id) as article_id",
        "'' as source",
        "string(id % 9000) as author",
    )
    [row] = rows_of(estimates.category_cardinalities(raw_df).drop("row_count"))
    assert_distinct_count_close(row["approx_articles"], 60_000)
    assert_distinct_count_close(row["approx_authors"], 9000)
    assert row["approx_sources"] == 1
    assert_same_rows(
        estimates.category_cardinalities(raw_df.union(raw_df).repartition(5)).drop(
            "row_count"
        ),
        [row],
    )


def test_frequent_keywords(spark, data_dir):
    keyword_lists = values(
        read_with_keywords(spark, data_dir).select("keywords"), "keywords"
    )
    exact_counts = Counter(word for words in keyword_lists for word in words)
    assert_frequent_keywords(
        insights.approx_top_keywords(spark, data_dir), exact_counts, len(keyword_lists)
    )


def test_frequent_keywords_when_vocabulary_exceeds_sketch_capacity(spark):
    common_expr = "array(concat('just', id % 100), concat('under', id % 201), 'always')"
    rare_expr = "transform(sequence(1, 17), n -> concat(id, '-', n))"
    articles_df = spark.range(20_000).select(
        F.expr(f"concat({rare_expr}, {common_expr})").alias("keywords")
    )
    exact_counts = Counter(
        word for words in values(articles_df, "keywords") for word in words
    )
    assert len(exact_counts) > 10 * estimates.TRACKED_KEYWORDS
    assert_frequent_keywords(
        estimates.frequent_keywords(articles_df), exact_counts, 20_000
    )


def test_length_quantiles(spark, data_dir):
    source_names = dict(
        values(read_input_rows(data_dir, "stored_sources"), "source_id", "source_name")
    )
    lengths_by_source = defaultdict(list)
    for fact in read_input_rows(data_dir, "stored_facts"):
        if fact["word_count"] is not None:
            lengths_by_source[source_names.get(fact["source_id"], "unknown")].append(
                fact["word_count"]
            )
    result = rows_of(insights.approx_length_quantiles(spark, data_dir))
    assert values(result, "source_name") == sorted(lengths_by_source)
    for row in result:
        assert_quantiles(row, lengths_by_source[row["source_name"]])


def test_length_quantiles_of_a_large_source(spark):
    facts_df = spark.range(100_000).selectExpr(
        "1L as source_id", "int(id * 7919 % 100000) as word_count"
    )
    [row] = rows_of(
        estimates.length_quantiles(
            facts_df, spark.sql("SELECT 1L AS source_id, 'Herald' AS source_name")
        )
    )
    assert_quantiles(row, range(100_000))
