"""Tests for data quality scores, gold tables and dashboard panels, using inputs small enough to verify by hand."""

from datetime import timedelta

from pyspark.sql import functions as F

from broadsheet.operators import dashboard, gold, intake, keywords, quality
from broadsheet.operators.enrichment import enrich
from broadsheet.operators.silver import silver_articles
from tests.helpers import NOW, article, create_input_df, rows_of, make_site, values


def silver(spark, rows):
    return silver_articles(create_input_df(spark, "raw_articles", rows))


def test_quality_report_for_valid_invalid_and_duplicate_articles(spark):
    empty_fields = dict.fromkeys(
        ("title", "published_at", "scraped_at", "language"), ""
    )
    invalid_row = article(
        2, **empty_fields, content="Brief.", url="herald", source="Blog"
    )
    duplicate_row = invalid_row | {
        "ingest_seq": 3,
        "article_id": article(1)["article_id"],
    }
    raw_df = create_input_df(
        spark, "raw_articles", [article(1), invalid_row, duplicate_row]
    )
    sites_df = create_input_df(spark, "news_sites", [make_site()])
    checked_df = quality.with_checks(raw_df, sites_df, F.lit(NOW))

    [report] = rows_of(
        quality.report(quality.summary(checked_df), quality.anomalies(checked_df))
    )
    assert [
        report[name]
        for name in ("total", "passed", "failed", "duplicates", "anomaly_count")
    ] == [3, 1, 2, 1, 7]
    assert [
        report[name] for name in ("score", "completeness", "validity", "coherence")
    ] == [33.3, 72.2, 83.3, 66.7]
    assert report["preview"] == [
        "[completeness] title: MISSING_TITLE | ",
        "[completeness] content: CONTENT_TOO_SHORT (< 100 chars) | ",
        "[completeness] date: MISSING_DATE | ",
        "[completeness] url: INVALID_URL: herald | ",
        "[completeness] language: MISSING_LANGUAGE | ",
        "[validity] known_source: UNKNOWN_SOURCE: Blog | ",
        "[coherence] duplicate: DUPLICATE_ARTICLE_ID | ",
    ]


def test_enrich_computes_reading_time_and_long_form_flag(spark):
    rows = [
        article(word_count, content="word " * word_count)
        for word_count in (50, 70, 90, 350, 800, 801)
    ]
    assert values(
        enrich(silver(spark, rows)), "word_count", "reading_time_min", "is_long_form"
    ) == [
        (50, 0.2, False),
        (70, 0.3, False),
        (90, 0.5, False),
        (350, 1.8, False),
        (800, 4.0, False),
        (801, 4.0, True),
    ]


def test_count_tables_break_ties_by_ingest_order_and_sort_days_lexicographically(spark):
    rows = [
        article(1, source="Zephyr", content="ميناء " * 30),
        article(2, source=None, published_at="2 hours ago"),
    ]
    tables = gold.count_tables(
        silver(spark, [*rows, article(3, content="le port " * 20, published_at=None)])
    )
    assert values(tables["articles_per_source"], "position", "source") == [
        (1, "Zephyr"),
        (2, "unknown"),
        (3, "Herald"),
    ]
    daily_counts = values(
        tables["articles_per_day"], "position", "day", "article_count"
    )
    assert daily_counts == [(1, "2026-01-10", 2), (2, "2 hours ag", 1)]
    language_shares = values(
        tables["language_distribution"], "position", "language", "percentage"
    )
    assert language_shares == [(1, "ar", 33.33), (2, "en", 33.33), (3, "fr", 33.33)]


def test_keywords_are_counted_once_per_article_with_language_specific_stop_words(spark):
    english_row = article(
        1, title="Tides", content="The tides with dans " + "quay " * 40
    )
    french_row = article(2, title="Tides", content="Le port de dans with " + "x " * 60)
    articles_df = keywords.with_keywords(silver(spark, [english_row, french_row]))
    ranked_df = keywords.rank_keywords(keywords.keyword_frequencies(articles_df))
    assert values(ranked_df, "position", "keyword", "frequency") == [
        (1, "tides", 2),
        (2, "quay", 1),
        (3, "dans", 1),
        (4, "port", 1),
        (5, "with", 1),
    ]


def test_dashboard_uses_latest_snapshot_per_entity(spark):
    history = [
        ("Herald", 2, 90),
        ("Herald", 1, 4),
        ("Retired", 5, 7),
        ("Blank", 2, 3),
        ("Blank", 1, None),
    ]
    rows = [
        {
            "gold_table": "articles_per_source",
            "entity": name,
            "computed_at": NOW - timedelta(age_days),
            "item_count": count,
        }
        for name, age_days, count in history
    ]
    snapshots_df = create_input_df(spark, "gold_snapshots", rows)
    panel_rows = values(
        dashboard.build_panels(snapshots_df), "position", "entity", "item_count"
    )
    assert panel_rows == [(1, "Retired", 7), (2, "Herald", 4), (3, "Blank", 0)]
    assert values(
        dashboard.build_summary_metrics(snapshots_df), "total_articles", "total_sources"
    ) == [(11, 3)]


def test_ingestion_gap_requires_24_consecutive_hours_without_articles(spark):
    batch_hours_by_source = {"Herald": (0, 24, 49), "Stopped": (25,)}
    rows = [
        article(1, source=source, batch_at=NOW + timedelta(hours=hour))
        for source, hours in batch_hours_by_source.items()
        for hour in hours
    ]
    gaps = values(
        intake.find_ingestion_gaps(create_input_df(spark, "raw_articles", rows)),
        "source",
        "silent_hours",
        "resumed_at",
    )
    assert gaps == [("Herald", 24, NOW + timedelta(hours=49)), ("Stopped", 24, None)]
