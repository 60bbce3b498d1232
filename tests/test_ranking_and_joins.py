"""Check that ranking, join and median operators return the same rows on their small- and large-data code paths."""

import random
from functools import partial
from itertools import accumulate
from statistics import median

import pytest
from pyspark.sql import functions as F

from broadsheet.operators import joins, ranking
from broadsheet.operators.insights import exact_median
from broadsheet.queries.index import all_queries
from broadsheet.session import run_concurrently
from tests.helpers import assert_same_rows, get_expected_rows, get_physical_plan, values


@pytest.fixture(params=["one_window", "slices"])
def either_path(request, monkeypatch, settings):
    if request.param == "slices":
        monkeypatch.setattr(ranking, "MAX_ROWS_IN_ONE_WINDOW", 0)
        settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_running_total_per_group_with_skewed_key(spark, either_path):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaaaabcd"), sort_key, rng.randrange(-5, 9))
        for sort_key in rng.sample(range(10_000), 600)
    ]
    df = spark.createDataFrame(rows, "key string, place int, amount int")
    expected = []
    for key in "abcd":
        group = sorted(row for row in rows if row[0] == key)
        expected += [
            (key, row[1], total)
            for row, total in zip(group, accumulate(row[2] for row in group))
        ]
    totals_df = ranking.with_running_total(
        df, "total", F.col("amount"), ["place"], ["key"]
    )
    assert values(totals_df, "key", "place", "total") == expected


def test_row_number_respects_descending_and_null_ordering(spark, either_path):
    df = spark.range(300).selectExpr("id", "nullif(id % 3, 0) as score")
    expected_ids = sorted(range(300), key=lambda id_: (-(id_ % 3), id_))
    numbered_df = ranking.with_row_number(df, [F.desc("score"), "id"])
    assert values(numbered_df, "position", "id") == list(
        enumerate(expected_ids, start=1)
    )


def test_row_number_preserves_null_partition_keys(spark, either_path):
    numbered_df = ranking.with_row_number(
        spark.range(200).selectExpr("id", "nullif(id % 2, 0) as key"), ["id"], ["key"]
    )
    assert values(numbered_df, "id", "key", "position") == [
        (id_, id_ % 2 or None, id_ // 2 + 1) for id_ in range(200)
    ]


@pytest.mark.parametrize(
    "count", [ranking.MAX_ROWS_IN_ONE_WINDOW, ranking.MAX_ROWS_IN_ONE_WINDOW + 1]
)
def test_row_number_preserves_null_partition_keys_at_and_above_window_limit(
    spark, count
):
    numbered_df = ranking.with_row_number(
        spark.range(count).selectExpr("id", "nullif(id % 2, 0) as key"), ["id"], ["key"]
    )
    assert numbered_df.filter("position = id div 2 + 1").count() == count


def test_row_number_queries_match_reference_sql_on_large_data_path(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(ranking, "MAX_ROWS_IN_ONE_WINDOW", 0)
    query_names = (
        "gold_refresh",
        "dim_source_merge",
        "recent_category_trends",
        "run_lineage",
        "stream_stop_and_resume",
    )

    def assert_matches_sql(name):
        assert_same_rows(
            all_queries()[name](spark.newSession(), awkward_data),
            get_expected_rows(awkward_data, name),
        )

    run_concurrently(
        spark, *[partial(assert_matches_sql, name) for name in query_names]
    )


def test_row_number_avoids_single_partition_window_for_large_input(spark):
    row_count = ranking.MAX_ROWS_IN_ONE_WINDOW + 1
    numbered_df = ranking.with_row_number(spark.range(row_count), ["id"])
    assert "windowspecdefinition(_slice" in get_physical_plan(
        numbered_df
    ) and "windowspecdefinition(id" not in get_physical_plan(numbered_df)
    assert numbered_df.filter("position = id + 1").count() == row_count


def test_top_n_rows_applies_partial_limit_before_shuffle(spark):
    top_df = ranking.top_n_rows(
        spark.range(100).selectExpr("id", "nullif(id % 2, 0) as key"),
        2,
        [F.desc("id")],
        ["key"],
    )
    assert values(top_df, "key", "position", "id") == [
        (None, 1, 98),
        (None, 2, 96),
        (1, 1, 99),
        (1, 2, 97),
    ]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_salted_join_distributes_skewed_key_and_is_null_safe(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    skewed_df = spark.range(4000).selectExpr(
        "id", "case id when 0 then null when 1 then 'absent' else 'hot' end as key"
    )
    lookup_df = spark.createDataFrame(
        [("hot", 1), (None, 2), ("unused", 3)], "key string, found int"
    )
    joined_df = joins.salted_join(
        skewed_df, lookup_df, ["key"], spread_by="id", how="left"
    )
    assert values(joined_df, "id", "found") == [
        (0, 2),
        (1, None),
        *[(id_, 1) for id_ in range(2, 4000)],
    ]
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < 1000
    )


@pytest.mark.parametrize("row_count", [3, joins.MAX_BROADCAST_HASHES + 1])
def test_filter_new_records_excludes_existing_keys_and_broadcasts_only_small_key_sets(
    spark, settings, row_count
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    new_df = joins.filter_new_records(
        spark.range(9, 12), row_count, spark.range(10).union(spark.range(10)), ["id"]
    )
    assert values(new_df, "id") == [10, 11]
    assert ("Broadcast" in get_physical_plan(new_df)) == (row_count == 3)


@pytest.mark.parametrize(
    ("rows", "width", "is_broadcast"), [(10, 10, True), (11, 1, False), (2, 600, False)]
)
def test_lookup_table_is_broadcast_only_within_row_and_byte_limits(
    spark, settings, monkeypatch, rows, width, is_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    lookup_df = joins.broadcast_if_small(
        spark.range(rows).withColumn("name", F.lit("x" * width))
    )
    assert (
        "Broadcast" in get_physical_plan(spark.range(100).join(lookup_df, "id"))
    ) == is_broadcast


def test_exact_median_per_group(spark, either_path):
    rng = random.Random(1)
    groups = {
        size: rng.choices(range(-40, 40), k=size) for size in (1, 2, 3, 4, 400, 401)
    }
    rows = [
        (size, value) for size, group in groups.items() for value in [*group, None]
    ] + [(0, None)]
    medians_df = exact_median(
        spark.createDataFrame(rows, "size int, value bigint"), "size", "value"
    )
    assert values(medians_df, "size", "median") == [
        (size, median(group)) for size, group in groups.items()
    ]
