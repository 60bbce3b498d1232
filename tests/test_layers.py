from dataclasses import replace
from pathlib import Path

import pytest

from broadsheet.operators import gold, ranking
from broadsheet.plans import archive
from broadsheet.plans.layers import Layers, compute_gold
from tests.helpers import NOW, article, assert_same_rows, create_input_df, values


def test_silver_keeps_valid_duplicate_when_first_record_is_rejected(spark, root):
    rows = [article(seq, article_id="same") for seq in (3, 2)] + [
        article(1, article_id="same", title="<b>Hi</b>")
    ]
    rows += [
        article(4, article_id=None),
        article(5, article_id=None),
        article(6, article_id=""),
    ]
    raw_df = create_input_df(
        spark, "raw_articles", [*rows, article(7, content="Brief.")]
    )
    layers = Layers(spark, root)
    report = layers.write_silver(raw_df, NOW)
    assert (report.read, report.kept, report.dropped, layers.write_rejects(raw_df)) == (
        7,
        3,
        4,
        4,
    )
    assert values(layers.silver.read(), "ingest_seq", "processed_at") == [
        (2, NOW),
        (4, NOW),
        (6, NOW),
    ]
    assert values(
        layers.rejects.read(), "ingest_seq", "title", "reason", "kept_seq"
    ) == [
        (1, "<b>Hi</b>", "no_title", 2),
        (3, "Story 3", "duplicate", 2),
        (5, "Story 5", "duplicate", 4),
        (7, "Story 7", "content_too_short", None),
    ]


def test_rerun_overwrites_all_layers_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    layers = Layers(spark, str(tmp_path))
    for row in (article(1), article(2, source="Courier", content="word " * 801)):
        layers.write_silver(create_input_df(spark, "raw_articles", [row]), NOW)
        layers.write_enriched(layers.silver.read(), NOW)
        layers.write_gold(layers.enriched.read(), NOW)
    enriched_columns = (
        "word_count",
        "reading_time_min",
        "is_long_form",
        "pub_weekday",
        "transformed_at",
    )
    assert values(layers.enriched.read(), *enriched_columns) == [
        (801, 4.0, True, "Saturday", NOW)
    ]
    assert values(
        layers.gold["articles_per_source"].read(), "source", "computed_at"
    ) == [("Courier", NOW)]
    assert values(layers.gold["top_keywords"].read(), "position", "keyword") == [
        (1, "word"),
        (2, "story"),
    ]
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("window_rows", [0, 100])
def test_counts_and_trends_handle_null_and_empty_keys_differently(
    spark, monkeypatch, window_rows
):
    monkeypatch.setattr(ranking, "MAX_ROWS_IN_ONE_WINDOW", window_rows)
    rows = [
        article(seq, category=None, published_at=None, scraped_at=None, content=None)
        for seq in (1, 2, 3)
    ]
    rows += [
        article(4, source=None, title=None),
        *[article(5, source="")] * 2,
        article(6, category="unknown"),
    ]
    articles_df = create_input_df(spark, "raw_articles", rows)
    tables = {}
    compute_gold(articles_df, tables.__setitem__)

    def get_ranked_counts(name):
        return values(
            tables[name], "position", gold.entity_column(name), "article_count"
        )

    assert get_ranked_counts("articles_per_source") == [
        (1, "Herald", 4),
        (2, "", 2),
        (3, "unknown", 1),
    ]
    assert get_ranked_counts("articles_per_category") == [
        (1, "unknown", 4),
        (2, "Politics", 3),
    ]
    assert get_ranked_counts("articles_per_day") == [(1, "2026-01-10", 4)]
    assert get_ranked_counts("news_trends") == [(2, "Politics", 3), (3, "unknown", 1)]
    assert values(tables["news_trends"], "position", "sources", "sample_titles") == [
        (2, [], [None, "Story 5", "Story 5"]),
        (3, ["Herald"], ["Story 6"]),
    ]
    assert_same_rows(gold.news_trends(articles_df), tables["news_trends"])


def test_archive_is_fully_overwritten_and_parquet_and_json_aggregates_match(
    spark, root
):
    layers = Layers(spark, root, silver_format="json")
    for rows in (
        [article(1, source="Old")],
        [article(2), article(3, published_at="soon", source=None)],
    ):
        layers.write_silver(create_input_df(spark, "raw_articles", rows), NOW)
        archive_table = archive.build_archive(spark, layers.silver.path, root, NOW)
    assert values(archive_table.read(), "ingest_seq", "pub_year", "source") == [
        (2, 2026, "Herald"),
        (3, None, None),
    ]
    assert Path(archive_table.path, "pub_year=2026/pub_month=1/source=Herald").is_dir()

    json_table = replace(
        archive_table, path=f"{root}/articles.json", format="json", partition_by=()
    )
    json_table.replace(archive_table.read().selectExpr("*", "null as full_source"))
    parquet_aggregates = archive.export_aggregates(
        spark, archive_table.path, f"{root}/a"
    )
    json_aggregates = archive.export_aggregates(spark, json_table.path, f"{root}/b")
    for name in archive.AGGREGATES:
        assert_same_rows(json_aggregates[name].read(), parquet_aggregates[name].read())
    assert values(
        json_aggregates["articles_per_day"].read(), "day", "article_count"
    ) == [("2026-01-10", 1)]


def test_archive_preserves_source_exceeding_directory_name_limit(spark, root):
    layers = Layers(spark, root, silver_format="json")
    source = "Très/long " * 30
    layers.write_silver(
        create_input_df(spark, "raw_articles", [article(1, source=source)]), NOW
    )
    archive_table = archive.build_archive(spark, layers.silver.path, root, NOW)
    exported_table = archive.export_aggregates(
        spark, archive_table.path, f"{root}/exports"
    )["articles_per_source"]
    assert (
        values(archive_table.read(), "source")
        == values(exported_table.read(), "source")
        == [source]
    )
