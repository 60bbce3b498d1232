"""Test report queries against hand-calculated results on small synthetic datasets with ties and nulls."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest

from broadsheet.queries.index import all_queries
from tests.helpers import (
    NOW,
    SAMPLE_ARTICLE_TEXT,
    article,
    assert_same_rows,
    make_site,
    write_tables,
)

BATCH_TIME = datetime(2026, 1, 10, 9, tzinfo=UTC)
FRENCH_TEXT = (
    "Le conseil de la ville est dans une salle pour les débats et des votes sur le pont. "
    * 2
)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and asserts its rows, as tuples in column order."""

    def assert_query_result(query_name, expected, **tables):
        result_df = all_queries()[query_name](spark, write_tables(tmp_path, **tables))
        assert_same_rows(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        )

    return assert_query_result


def make_article_with_keywords(number, keywords, day, **overrides):
    """Build an article that contains only the given keywords."""
    text_fields = {
        "title": "on the way",
        "content": f"{keywords} {'it is of the ' * 10}",
    }
    return article(
        number, **text_fields, published_at=day and f"{day}T08:00:00", **overrides
    )


def make_run_event(event_seq, run_id, status, offset_seconds, **extra_fields):
    event_at = BATCH_TIME + timedelta(seconds=offset_seconds)
    return {
        "event_seq": event_seq,
        "run_id": run_id,
        "status": status,
        "event_at": event_at,
        **extra_fields,
    }


def test_quarterly_report(check):
    columns = (
        "article_id",
        "date_id",
        "source_id",
        "category_id",
        "word_count",
        "reading_time",
        "is_long_form",
    )
    facts = [
        ("a", 20250331, 1, 5, 900, 4.5, True),
        ("b", 20250101, 1, 5, None, None, None),
        ("c", 20250401, 1, 6, 100, 0.5, False),
        ("d", 20250231, 9, None, 10, None, False),
        ("e", None, None, 6, 20, None, False),
    ]
    check(
        "warehouse_sql_report",
        [
            (2025, 1, "Herald", "Sport", 2, 1, 900, 4.5),
            (2025, 2, "Herald", "Non classé", 1, 0, 100, 0.5),
            (0, 0, "unknown", "Non classé", 2, 0, 30, None),
        ],
        stored_facts=[dict(zip(columns, fact, strict=True)) for fact in facts],
        stored_sources=[{"source_id": 1, "source_name": "Herald"}],
        stored_categories=[{"category_id": 5, "category_name": "Sport"}],
    )


def test_ignored_rows(check):
    check(
        "warehouse_ignored_rows",
        [
            ("a", "story 1", "Story 1", True, 5, NOW),
            ("b", "Story 3", "Story 3", False, None, None),
        ],
        raw_articles=[
            article(n, article_id=id_)
            for n, id_ in enumerate(["a", "a", "b", "C", None], 1)
        ],
        stored_facts=[
            {"article_id": "a", "title": "story 1", "word_count": 40, "loaded_at": NOW},
            {"article_id": "b", "title": "Story 3"},
            {"article_id": "c", "title": "Story 4"},
        ],
    )


def test_rising_keywords(check):
    first_week = date(2026, 1, 5)
    second_week = date(2026, 1, 12)
    check(
        "rising_keywords",
        [
            (first_week, 1, "flood", 1, 0, 1),
            (first_week, 2, "vote", 1, 0, 1),
            (second_week, 1, "strike", 2, 0, 2),
            (second_week, 2, "flood", 2, 1, 1),
        ],
        raw_articles=[
            make_article_with_keywords(1, "vote flood", "2026-01-11"),
            make_article_with_keywords(2, "Flood strike vote", "2026-01-12"),
            make_article_with_keywords(3, "flood strike strike", "2026-01-18"),
            make_article_with_keywords(4, "undated", None, scraped_at=None),
        ],
    )


def test_daily_top_keywords(check):
    day = date(2026, 1, 3)
    scrape_day = date(2026, 1, 10)
    top_keywords = [
        (day, "en", 1, "vote", 2),
        (day, "en", 2, "bank", 1),
        (day, "en", 3, "zone", 1),
    ]
    check(
        "daily_top_keywords",
        [*top_keywords, (scrape_day, "en", 1, "tide", 1)],
        raw_articles=[
            make_article_with_keywords(1, "zone zone VOTE", day),
            make_article_with_keywords(2, "vote bank", day),
            make_article_with_keywords(3, "tide", None),
        ],
    )


def test_recent_category_trends(check):
    days_by_category = {
        "b": ["01-12", "01-11", "01-05"],
        "a": ["01-18", "01-19"],
        None: ["01-06"],
        "old": ["01-04"],
    }
    category_day_pairs = [
        (category, day)
        for category in days_by_category
        for day in days_by_category[category]
    ]
    check(
        "recent_category_trends",
        [("a", 1, 0, 1, 1), ("b", 1, 2, -1, 2), ("Non classé", 0, 1, -1, 3)],
        raw_articles=[
            make_article_with_keywords(n, "news", f"2026-{day}", category=category)
            for n, (category, day) in enumerate(category_day_pairs)
        ],
    )


def test_source_profile(check):
    check(
        "source_profile",
        [
            ("Herald", 2, 1, 1, 427.5, "Arts", 600.0),
            ("unknown", 1, 0, 0, 45.0, "Politics", None),
        ],
        raw_articles=[
            article(1, author=" Some  Writer"),
            article(
                2,
                category="Arts",
                content=SAMPLE_ARTICLE_TEXT * 18,
                published_at="2026-01-10T08:40:00",
            ),
            article(3, source=None, author=None, published_at="soon"),
        ],
    )


def test_publishing_hours(check):
    check(
        "publishing_hours",
        [("GB", "Saturday", 8, 2, 1, 427.5), ("unknown", "Sunday", 0, 1, 0, 45.0)],
        raw_articles=[
            article(1),
            article(
                2,
                content=SAMPLE_ARTICLE_TEXT * 18,
                published_at="2026-01-10T08:59:59+05:00",
            ),
            article(3, country=None, published_at="11/01/2026"),
            article(4, published_at=None),
        ],
    )


def test_declared_language_mismatch(check):
    check(
        "declared_language_mismatch",
        [
            ("Herald", "en", "en", 2, True, 50.0),
            ("Herald", "FR", "fr", 1, False, 25.0),
            ("Herald", "unknown", "en", 1, False, 25.0),
            ("unknown", "en", "fr", 1, False, 100.0),
        ],
        raw_articles=[
            *map(article, (1, 2)),
            article(3, language="FR", content=FRENCH_TEXT),
            article(4, language=""),
            article(5, source=None, content=FRENCH_TEXT),
        ],
    )


def test_article_rescrapes(check):
    check(
        "article_rescrapes",
        [("a", 3, 2, BATCH_TIME, NOW, 2, None)],
        raw_articles=[
            article(1, article_id="a", title="Same story", batch_at=NOW),
            article(2, article_id="a", title="<b>Same</b>  story"),
            article(3, article_id="a", title=" "),
            *[article(n, article_id=id_) for n, id_ in enumerate(["A", None, None], 4)],
        ],
    )


def test_article_id_audit(check):
    url_hash = "0cc175b9c0f1b6a831c399e269772661"
    id_url_pairs = [(url_hash, "a"), (url_hash.upper(), "a"), ("", "a"), (None, "")]
    check(
        "article_id_audit",
        [
            (1, url_hash.upper(), "a", url_hash, "mismatch"),
            (2, "", "a", url_hash, "no_id"),
            (3, None, "", None, "no_url"),
        ],
        raw_articles=[
            article(n, article_id=id_, url=url)
            for n, (id_, url) in enumerate(id_url_pairs)
        ],
    )


def test_silver_funnel(check):
    check(
        "silver_funnel_by_source",
        [
            ("Herald", 4, 1, 2, 1, 0, 25.0),
            ("unknown", 1, 0, 0, 0, 1, 0.0),
            ("", 1, 1, 0, 0, 0, 100.0),
        ],
        raw_articles=[
            article(1, article_id="a", title="No"),
            article(2, article_id="a"),
            article(3, article_id="a", source=None),
            article(4, content="Brief."),
            article(5, title=None, content=None),
            article(6, source=""),
        ],
    )


def test_quality_gate_by_source(check):
    check(
        "quality_gate_by_source",
        [
            ("Herald", BATCH_TIME.date(), 4, 2, 50.0, True, "date"),
            ("Herald", NOW.date(), 1, 1, 100.0, False, None),
            ("unknown", BATCH_TIME.date(), 1, 0, 0.0, True, "source"),
        ],
        raw_articles=[
            *map(article, (1, 2)),
            article(3, url="herald"),
            article(4, published_at=None, scraped_at=None),
            article(5, batch_at=NOW),
            article(6, source=None),
        ],
        news_sites=[make_site()],
    )


def test_bronze_inventory(check):
    bodies_by_key = {
        "bronze/source=É/source=B/year=2025/month=03/day=x/a.tmp": '[{"a":"é"},{}]',
        "bronze/year=20255/hour=0/b.json": "[]",
        "bronze/source=/c.json": None,
        "Bronze/d.json": "[]",
    }
    first_key, second_key, third_key, _ = bodies_by_key
    check(
        "bronze_inventory",
        [
            (first_key, "É", 2025, 3, None, None, 15, 2),
            (second_key, *[None] * 4, 0, 2, 0),
            (third_key, "", *[None] * 6),
        ],
        lake_objects=[
            {"object_key": key, "body": body} for key, body in bodies_by_key.items()
        ],
    )


def test_run_health(check):
    check(
        "run_health_daily",
        [
            (BATCH_TIME.date(), "hourly", 3, 2, 1, 0, 15.25, 7, 5),
            (BATCH_TIME.date(), "unknown", 1, 0, 0, 1, None, 0, 0),
        ],
        run_events=[
            *[
                make_run_event(event_seq, run_id, "running", 0, dag_id="hourly")
                for event_seq, run_id in enumerate("abc")
            ],
            make_run_event(3, "a", "success", 10, articles_in=7, articles_out=5),
            make_run_event(4, "b", "success", 20.5),
            make_run_event(5, "c", "success", 5, articles_in=100, articles_out=100),
            make_run_event(6, "c", "failed", 5),
            make_run_event(7, "d", "success", 0),
            make_run_event(8, "d", "running", 0),
            make_run_event(9, "never started", "failed", 1),
        ],
    )


def test_lineage_impact(check):
    edges = [
        "bad x b",
        "poor y a",
        "good a c",
        "good b c",
        "good c d",
        "good d c",
        "good d d",
        "good x e",
    ]
    columns = ("run_id", "input_ref", "output_ref")
    check(
        "lineage_impact",
        [("a", "a", 0), ("b", "b", 0), ("c", "a", 1), ("d", "a", 2)],
        run_events=[
            make_run_event(1, "bad", "running", 0),
            make_run_event(2, "bad", "failed", 1),
        ],
        quality_log=[
            {"run_id": "poor", "score": 69.9},
            {"run_id": "good", "score": 70.0},
            {"score": 0.0},
        ],
        lineage_events=[
            *(dict(zip(columns, edge.split(), strict=True)) for edge in edges),
            {"output_ref": "f"},
        ],
    )


def test_unparsed_date_patterns(check):
    check(
        "unreadable_date_shapes",
        [
            ("9 a a", 2, 2, "2 hours ago", NOW),
            ("9/9/9", 1, 1, "31/02/2026", BATCH_TIME),
        ],
        raw_articles=[
            article(1, published_at="2 hours ago", batch_at=NOW),
            article(2, published_at=" 15  jours déjà", source=None),
            *[
                article(n, published_at=text)
                for n, text in enumerate(["31/02/2026", "28/02/2026", "", None], 3)
            ],
        ],
    )


def test_quality_failure_trend_includes_reports_with_duplicate_json_keys(check):
    duplicate_key_json = '{"summary":{"total":1,"total":1,"validity_failures":{"a":2}}}'
    unique_key_json = json.dumps(
        {"summary": {"score": 12.5, "validity_failures": {"a": 3, "b": 1.0}}}
    )
    check(
        "quality_failure_trend",
        [(NOW.date(), "validity", "a", 5, 2)],
        quality_log=[
            {"checked_at": NOW, "report_json": report}
            for report in (duplicate_key_json, unique_key_json, None)
        ],
    )
