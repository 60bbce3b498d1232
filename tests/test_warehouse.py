import json
import re
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from broadsheet.operators.enrichment import enrich
from broadsheet.operators.silver import silver_articles
from broadsheet.plans.layers import Layers, read_gold_folder
from broadsheet.queries.common import open_existing_warehouse
from broadsheet.queries.warehouse import warehouse_incremental_load
from broadsheet.schemas import FACT, GOLD
from broadsheet.sources.table import Table
from broadsheet.sources.warehouse import SNAPSHOT_TABLES, LoadReport, Warehouse
from broadsheet.workspace import materialize
from tests.helpers import (
    NOW,
    Crash,
    article,
    create_input_df,
    get_physical_plan,
    values,
    write_tables,
)

ONE_HOUR_LATER = NOW + timedelta(hours=1)
SOURCE_COUNTS_SCHEMA = (
    "source string, article_count bigint, position int, computed_at timestamp"
)


def enriched(spark, *rows):
    return materialize(
        enrich(silver_articles(create_input_df(spark, "raw_articles", rows)))
    )


def test_loads_insert_only_new_facts_and_dimension_members(spark, root):
    warehouse = Warehouse(spark, root)
    first_df = enriched(
        spark,
        article(1, source="Zephyr"),
        article(2),
        article(3, article_id=None, source="Nameless"),
    )
    second_df = enriched(
        spark,
        article(2, title="Edited"),
        article(4, source=None, published_at="2026-02-01T99:00"),
    )
    assert warehouse.load_articles(first_df, "a", F.lit(NOW)) == LoadReport(
        offered=2, added=2
    )
    assert warehouse.load_articles(second_df, "b", F.lit(ONE_HOUR_LATER)) == LoadReport(
        offered=2, added=1
    )
    dimension_files = set(Path(warehouse.path).glob("dim_*/*"))
    assert warehouse.load_articles(second_df, "c", F.lit(ONE_HOUR_LATER)) == LoadReport(
        offered=2, added=0
    )
    assert set(Path(warehouse.path).glob("dim_*/*")) == dimension_files

    assert values(
        warehouse.facts.read(), "title", "source_id", "date_id", "loaded_at"
    ) == [
        ("Story 1", 1, 20260110, NOW),
        ("Story 2", 2, 20260110, NOW),
        ("Story 4", 4, 20260201, ONE_HOUR_LATER),
    ]
    assert values(
        warehouse.sources.read(), "source_id", "source_name", "created_at"
    ) == [
        (1, "Zephyr", NOW),
        (2, "Herald", NOW),
        (3, "Nameless", NOW),
        (4, "unknown", ONE_HOUR_LATER),
    ]
    assert values(warehouse.dates.read(), "date_id") == [20260110, 20260201]
    assert values(warehouse.languages.read(), "language_id") == [1, 2, 3, 4, 5, 6]
    assert (
        values(warehouse.star().integrity(), "matched_count", "orphan_count")
        == [(3, 0)] * 4
    )

    assert values(
        warehouse.sql("TABLE v_language_distribution"), "language_name", "percentage"
    ) == [("English", 100.0)]
    daily_df = warehouse.sql(
        "SELECT * FROM v_articles_daily_by_source WHERE source_name = :name",
        name="Zephyr",
    )
    assert values(daily_df, "article_count", "avg_words") == [(1, 45.0)]


def test_surrogate_keys_continue_from_max_imported_id(spark, root):
    warehouse = Warehouse(spark, root)
    existing_dfs = (
        create_input_df(
            spark,
            "stored_facts",
            [
                {
                    "article_id": "old",
                    "title": "Old",
                    "source_id": 7,
                    "date_id": 20250101,
                }
            ],
        ),
        create_input_df(
            spark, "stored_sources", [{"source_id": 7, "source_name": "Retired"}]
        ),
        create_input_df(
            spark,
            "stored_categories",
            [{"category_id": 40, "category_name": "Politics"}],
        ),
    )
    warehouse.adopt(*existing_dfs)
    warehouse.adopt(*existing_dfs)
    warehouse.load_articles(
        enriched(spark, article(1), article(2, article_id="old")), "a", F.lit(NOW)
    )
    assert values(warehouse.facts.read(), "title", "source_id", "category_id") == [
        ("Old", 7, None),
        ("Story 1", 8, 40),
    ]
    assert values(warehouse.dates.read(), "date_id") == [20250101, 20260110]


def test_gold_snapshot_load_is_idempotent(spark, root):
    warehouse = Warehouse(spark, root)
    layers = Layers(spark, root)
    assert warehouse.load_snapshots(read_gold_folder(spark, layers.gold_folder)) == 0
    layers.write_gold(enriched(spark, article(1)), NOW)
    gold_tables = read_gold_folder(spark, layers.gold_folder)
    assert warehouse.load_snapshots(gold_tables) > 0
    assert warehouse.load_snapshots(gold_tables) == 0
    assert set(values(warehouse.snapshots.read(), "gold_table")) == set(SNAPSHOT_TABLES)
    assert warehouse.load_snapshots(gold_tables, kept=GOLD) == 2
    daily_df = warehouse.sql("TABLE gold_articles_per_day")
    assert values(daily_df, "date", "article_count", "computed_at") == [
        ("2026-01-10", 1, NOW)
    ]
    assert values(warehouse.sql("TABLE gold_news_trends"), "category", "sources") == [
        ("Politics", '["Herald"]')
    ]


def test_loads_gold_tables_from_json_files(spark, tmp_path):
    row = {"source": "Herald", "keyword": "bridge", "computed_at": NOW.isoformat()}
    (tmp_path / "articles_per_source.json").write_text(
        json.dumps([row | {"article_count": 3}], indent=2)
    )
    (tmp_path / "top_keywords.json").write_text("[]")
    (tmp_path / "weather.json").write_text(json.dumps([row]))
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    warehouse.load_snapshots(read_gold_folder(spark, str(tmp_path)))
    assert values(
        warehouse.snapshots.read(), "entity", "item_count", "computed_at"
    ) == [("Herald", 3, NOW)]


def test_orphan_facts_do_not_join_to_new_dimension_members(spark, root, tmp_path):
    facts = [
        {
            "article_id": "orphan",
            "title": "Orphan",
            "source_id": 8,
            "category_id": 41,
            "date_id": 20250101,
        },
        {
            "article_id": "old",
            "title": "Old",
            "source_id": 7,
            "category_id": 40,
            "language_id": 9,
        },
    ]
    data_dir = write_tables(
        tmp_path,
        raw_articles=[
            article(1, category="Sport"),
            article(2, article_id="old"),
            article(3, article_id=None),
        ],
        stored_facts=facts,
        stored_sources=[{"source_id": 7, "source_name": "Retired"}],
        stored_categories=[{"category_id": 40, "category_name": "Politics"}],
    )
    loaded_df = warehouse_incremental_load(spark, data_dir)
    assert values(
        loaded_df, "title", "source_name", "category_name", "language_code", "is_new"
    ) == [
        ("Old", "Retired", "Politics", None, False),
        ("Orphan", None, None, None, False),
        ("Story 1", "Herald", "Sport", "en", True),
    ]

    warehouse = open_existing_warehouse(spark, data_dir, root)
    warehouse.load_articles(
        enriched(spark, article(1, category="Sport")), "a", F.lit(NOW)
    )
    assert values(warehouse.sources.read(), "source_id") == [7, 8]
    assert values(
        warehouse.facts.read().filter("title = 'Orphan'"), "source_id", "category_id"
    ) == [(8, 41)]
    assert values(warehouse.sql("TABLE v_articles_daily_by_source"), "full_date") == [
        date(2026, 1, 10)
    ]
    integrity_df = warehouse.star().integrity().filter("reference = 'source_id'")
    assert values(integrity_df, "null_count", "matched_count", "orphan_count") == [
        (0, 2, 1)
    ]


def test_date_range_reads_prune_partitions_without_dropping_rows(spark, root):
    warehouse = Warehouse(spark, root)
    days = ["2026-01-10", "2025-12-30", "2019-05-01", "soon"]
    late_article = article(
        9, published_at="2025-12-01T08:00:00", scraped_at="2026-03-01T08:00:00"
    )
    rows = [
        article(seq, published_at=f"{day}T08:00:00") for seq, day in enumerate(days)
    ]
    warehouse.load_articles(enriched(spark, *rows, late_article), "a", F.lit(NOW))
    month_partitions = sorted(
        folder.name for folder in Path(warehouse.facts.path).glob("load_id=a/*")
    )
    assert month_partitions == ["pub_month=0", "pub_month=202512", "pub_month=202601"]
    december_df = warehouse.facts_published(date(2025, 12, 1), date(2025, 12, 31))
    assert values(december_df, "date_id") == [20251201, 20251230]
    assert re.search(
        r"PartitionFilters: .*pub_month#\d+ >= 202512", get_physical_plan(december_df)
    )

    gold_df = spark.createDataFrame(
        [("Herald", 1, 1, NOW), ("Herald", 2, 1, NOW + timedelta(days=1))],
        SOURCE_COUNTS_SCHEMA,
    )
    existing_snapshot = {
        "gold_table": "articles_per_source",
        "entity": "Herald",
        "computed_at": NOW,
    }
    warehouse.adopt_snapshots(
        create_input_df(spark, "gold_snapshots", [existing_snapshot])
    )
    assert warehouse.load_snapshots({"articles_per_source": gold_df}) == 1
    assert re.search(
        r"PartitionFilters: .*computed_day",
        get_physical_plan(warehouse.snapshots_of_days(NOW.date(), NOW.date())),
    )


def test_reload_removes_stale_rows_from_previous_month_partition(spark, root):
    warehouse = Warehouse(spark, root)
    audit_columns = {"load_id": F.lit("a"), "loaded_at": F.lit(NOW)}
    for day in ("2025-12-30", "2026-01-10"):
        warehouse.redo_loads(
            enriched(spark, article(1, published_at=f"{day}T08:00:00")).withColumns(
                audit_columns
            ),
            ["a"],
        )
    assert values(warehouse.facts.read(), "date_id") == [20260110]


def test_interrupted_language_backfill_does_not_lose_or_duplicate_facts(
    spark, root, tmp_path, monkeypatch
):
    facts = [
        {"article_id": name, "title": name, "language_id": language_id}
        for name, language_id in zip("abc", [None, 1, None])
    ]
    warehouse = open_existing_warehouse(
        spark, write_tables(tmp_path, stored_facts=facts), root
    )
    warehouse.load_articles(
        enriched(spark, article(1, article_id="d")), "later", F.lit(NOW)
    )
    backfill_df = enriched(
        spark, article(1, article_id="a"), article(2, article_id="b")
    )

    def truncate_partition_and_crash(table, _):
        Table(spark, f"{table.path}/load_id=adopted/pub_month=0", FACT).replace(
            table.literal_rows([])
        )
        raise Crash

    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Table, "replace_partitions", truncate_partition_and_crash)
        warehouse.fill_languages(backfill_df)
    expected = [("a", 2), ("b", 1), ("c", None), ("d", 2)]
    assert values(warehouse.facts.read(), "article_id", "language_id") == expected
    assert warehouse.fill_languages(backfill_df) == 0
    assert (
        values(spark.read.parquet(warehouse.facts.path), "article_id", "language_id")
        == expected
    )
    languages_df = warehouse.sql("TABLE v_language_distribution")
    assert values(languages_df, "language_code", "article_count") == [
        ("en", 2),
        ("fr", 1),
    ]
