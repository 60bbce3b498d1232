"""Tests for the raw data lake and message topic. The corrupt files are synthetic test data."""

import json
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from broadsheet.plans.compaction import BronzeArchive
from broadsheet.plans.ingestion import backfill, ingest, replay_bronze
from broadsheet.queries.lake import bronze_round_trip
from broadsheet.schemas import ARTICLE, RAW_ARTICLE
from broadsheet.sources import lake_objects
from broadsheet.sources.inputs import read_table
from broadsheet.sources.lake import RawLake
from broadsheet.sources.listing import list_files
from broadsheet.sources.table import Table
from broadsheet.sources.topic import FolderTopic, KafkaTopic, decode
from broadsheet.sources.warehouse import LoadReport, Warehouse
from broadsheet.streaming.monitors import BronzeIntakeMonitor
from broadsheet.workspace import materialize
from tests.helpers import (
    NOW,
    Crash,
    article,
    assert_same_rows,
    crash_once,
    create_input_df,
    read_input_rows,
    rows_of,
    values,
    write_lake_file,
)


def test_raw_articles_round_trip_unchanged(spark, root, awkward_data):
    raw_df = read_table(spark, awkward_data, "raw_articles")
    lake = RawLake(spark, root)
    lake.land(raw_df)
    lake.store_bronze(raw_df)
    assert_same_rows(lake.landing.read().select(*RAW_ARTICLE), raw_df)
    assert_same_rows(lake.bronze.read().select(*RAW_ARTICLE), raw_df)


def test_batches_are_appended_as_partitioned_json(spark, root):
    lake = RawLake(spark, root)
    paths = {}
    for row in (
        article(1, source="A B", author=None),
        article(2, source="24/7", batch_at=NOW),
    ):
        landing_path, bronze_paths_df = (
            store(create_input_df(spark, "raw_articles", [row]))
            for store in (lake.land, lake.store_bronze)
        )
        paths |= dict(bronze_paths_df.collect())
    assert sorted(paths) == ["24/7", "A_B"]
    for partition_dir in (
        f"{landing_path}/year=2026/month=1/day=10/hour=9",
        f"{paths['A_B']}/year=2026/month=1/day=10",
    ):
        [record] = [
            json.loads(file.read_text(encoding="utf-8"))
            for file in Path(partition_dir).iterdir()
        ]
        assert (list(record), record["source"], record["author"]) == (
            list(RAW_ARTICLE),
            "A B",
            None,
        )


def test_resumed_write_appends_only_missing_rows(spark, root):
    lake = RawLake(spark, root)
    topic = FolderTopic(spark, root)
    rows = [
        article(1),
        article(2),
        article(3, batch_at=datetime(2026, 2, 1, tzinfo=UTC)),
    ]
    for store in (lake.land, lake.store_bronze, topic.publish):
        store(create_input_df(spark, "raw_articles", rows[1:]))
        store(create_input_df(spark, "raw_articles", rows), resume=True)
        store(create_input_df(spark, "raw_articles", []), resume=True)
    assert (
        values(lake.landing.read(), "ingest_seq")
        == values(lake.bronze.read(), "ingest_seq")
        == [1, 2, 3]
    )
    assert values(topic.messages.read(), "msg_offset") == [1, 2, 3]


def test_ingest_reports_only_sinks_for_selected_mode(spark, root):
    raw_df = create_input_df(spark, "raw_articles", [article(1)])
    lake = RawLake(spark, root)
    topic = FolderTopic(spark, root)
    with pytest.raises(ValueError, match="mode"):
        ingest(raw_df, lake, topic, "either")
    assert vars(ingest(raw_df, lake, topic, "streaming")) == {
        "landing_path": None,
        "published": 1,
    }
    assert not lake.landing.exists()
    next_batch_df = create_input_df(spark, "raw_articles", [article(2)])
    assert vars(ingest(next_batch_df, lake, topic)) == {
        "landing_path": lake.landing.path,
        "published": 1,
    }


@pytest.fixture
def lake_folder(tmp_path):
    lake_dir = tmp_path / "old lake"
    write_lake_file(
        lake_dir, "bronze/source=L'Écho 50%/year=2025/a.json", [article(1), article(2)]
    )
    write_lake_file(
        lake_dir, "bronze/year=2025/hour=03/b.json", [article(2), article(3, title="")]
    )
    write_lake_file(lake_dir, "bronze/year=2025/cut.json", '[{"title": "Whole"}, {"tit')
    write_lake_file(lake_dir, "bronze/year=2025/single.json", "{}")
    write_lake_file(lake_dir, "bronze/year=2025/c.json.tmp", [article(4)])
    write_lake_file(lake_dir, "silver/d.json", [article(5)])
    return str(lake_dir)


def test_lake_files_are_filtered_by_key_prefix(spark, lake_folder):
    objects_df = lake_objects.read_folder(spark, lake_folder)
    assert values(lake_objects.read_records(objects_df), "title") == [
        "",
        "Story 1",
        "Story 2",
        "Story 2",
    ]
    key = "bronze/source=L'Écho 50%/year=2025/a.json"
    assert values(
        lake_objects.read_records(objects_df, "bronze/source"), "object_key", "position"
    ) == [(key, 1), (key, 2)]
    assert values(lake_objects.unreadable_files(objects_df), "problem") == [
        "malformed",
        "not_an_array",
    ]


def test_read_folder_includes_empty_and_hidden_files_but_skips_uncommitted(
    spark, tmp_path
):
    bodies = {
        "ok.json": [article(1)],
        "_b.json": [article(2)],
        "empty.json": "",
        "_temporary/0/c.json": [article(3)],
    }
    for name, body in bodies.items():
        write_lake_file(tmp_path, f"bronze/{name}", body)
    objects_df = materialize(lake_objects.read_folder(spark, str(tmp_path)))
    assert values(lake_objects.read_records(objects_df), "title") == [
        "Story 1",
        "Story 2",
    ]
    assert values(
        lake_objects.unreadable_files(objects_df), "object_key", "problem"
    ) == [("bronze/empty.json", "empty")]
    assert values(lake_objects.inventory(objects_df), "article_count") == [None, 1, 1]


def test_listing_is_pruned_by_prefix_or_key(spark, lake_folder):
    # The symlink loop makes the listing fail if this directory is scanned.
    Path(lake_folder, "bronze/source=L'Écho 50%/loop").symlink_to("loop")
    listed_keys = values(
        list_files(spark, lake_folder, "bronze/year=2025/c"), "object_key"
    )
    assert listed_keys == ["bronze/year=2025/c.json.tmp", "bronze/year=2025/cut.json"]
    assert values(
        lake_objects.read_object(spark, lake_folder, "bronze/year=2025/single.json"),
        "body",
    ) == ["{}"]
    for missing_key in ("bronze/year=2025/c.json", "bronze/year=1999/a.json"):
        assert lake_objects.read_object(spark, lake_folder, missing_key).isEmpty()


def test_bronze_output_can_be_listed_read_and_streamed(spark, root):
    sources = [
        "x" * 300,
        "é/%41+ " * 40,
        "A B+50%/'[x]'",
        "__HIVE_DEFAULT_PARTITION__",
        "a\0b",
        "007",
        None,
    ]
    rows = [
        article(seq, source=source, content="a\n\r\u2028b")
        for seq, source in enumerate(sources)
    ]
    lake = RawLake(spark, root)
    paths = dict(
        lake.store_bronze(create_input_df(spark, "raw_articles", rows)).collect()
    )
    expected_folders = sorted(
        (source or "unknown").replace(" ", "_") for source in sources
    )
    assert (
        sorted(paths) == values(lake.read_bronze(), "source_folder") == expected_folders
    )
    assert all(Path(path).is_dir() for path in paths.values())

    objects_df = materialize(lake_objects.read_folder(spark, root))
    assert (
        values(
            lake_objects.inventory(objects_df).filter("article_count = 1 and day = 10"),
            "source_folder",
        )
        == expected_folders
    )
    assert lake_objects.unreadable_files(objects_df).isEmpty()
    monitor = BronzeIntakeMonitor(spark, root)
    monitor.run(lake_objects.stream_folder(spark, root))
    assert values(monitor.totals.read(), "records") == [1] * len(sources)


def test_external_json_lines_files_are_reported_as_unreadable(spark):
    objects_df = create_input_df(
        spark,
        "lake_objects",
        [{"object_key": "bronze/source=x/a.json", "body": "{}\n{}\n"}],
    )
    assert values(lake_objects.unreadable_files(objects_df), "problem") == [
        "not_an_array"
    ]


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_bronze_round_trip_returns_all_records_with_partition_values(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    actual = rows_of(bronze_round_trip(spark, data_dir))
    assert all(
        re.fullmatch(r"(?s)bronze/.*\.json", row.pop("object_key")) for row in actual
    )
    expected = [
        {name: row[name] for name in ARTICLE}
        | {part: getattr(row["batch_at"], part) for part in ("year", "month", "day")}
        | {"source_folder": (row["source"] or "unknown").replace(" ", "_")}
        for row in read_input_rows(data_dir, "raw_articles")
    ]
    assert_same_rows(actual, expected)


def test_compaction_merges_new_files_exactly_once_after_crash(
    spark, root, lake_folder, monkeypatch
):
    archive = BronzeArchive(spark, root)
    read_objects = lambda: materialize(lake_objects.read_folder(spark, lake_folder))
    assert archive.compact(read_objects()) == 2
    unchanged_files = set(
        Path(archive.records.path).glob("source_group=L*/**/*.parquet")
    )
    write_lake_file(Path(lake_folder), "bronze/year=2025/cut.json", [article(6)])
    crash_once(
        monkeypatch, Table, "append", before=lambda table, _: table == archive.merged
    )
    with pytest.raises(Crash):
        archive.compact(read_objects())
    assert [archive.compact(read_objects()) for _ in range(2)] == [1, 0]

    counts = values(
        archive.summary(),
        "source_folder",
        "files_merged",
        "files_skipped",
        "record_count",
        "origin_files",
    )
    assert counts == [(None, 2, 1, 3, 2), ("L'Écho 50%", 1, 0, 2, 1)]
    archive_files = set(Path(archive.records.path).glob("**/*.parquet"))
    assert len(archive_files) == 2 and len(unchanged_files & archive_files) == 1


def test_backfill_logs_unreadable_files_and_is_idempotent(
    spark, root, lake_folder, caplog
):
    objects_df = lake_objects.read_folder(spark, lake_folder)
    warehouse = Warehouse(spark, root)
    assert backfill(objects_df, warehouse, root, NOW) == LoadReport(offered=2, added=2)
    assert "Skipping 2 unreadable files" in caplog.text
    assert backfill(objects_df, warehouse, root, NOW) == LoadReport(offered=2, added=0)


def test_replay_bronze_loads_oldest_batch_first(spark, root):
    lake = RawLake(spark, root)
    warehouse = Warehouse(spark, root)
    versions = [
        article(1, article_id="same", batch_at=NOW),
        article(2, article_id="same"),
    ]
    lake.store_bronze(create_input_df(spark, "raw_articles", versions))
    assert replay_bronze(lake, warehouse, NOW) == LoadReport(offered=1, added=1)
    assert values(warehouse.facts.read(), "title") == ["Story 2"]


def test_articles_round_trip_through_kafka_records(spark, monkeypatch):
    # No broker is available, so mock the connector to return the written records on read.
    captured = {}

    def mock_save(writer, **options):
        captured.update(written=options, records=rows_of(writer._df))

    def mock_load(_, **options):
        captured.update(read=options)
        return spark.createDataFrame(captured["records"]).selectExpr(
            "binary(key) as key",
            "binary(value) as value",
            "2 as partition",
            "7L as offset",
            "now() as timestamp",
        )

    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    monkeypatch.setattr(DataStreamReader, "load", mock_load)
    topic = KafkaTopic(spark, "broker.example:9092")
    assert (
        topic.publish(
            create_input_df(
                spark, "raw_articles", [article(1, article_id="a", title="Café 📰")]
            )
        )
        == 1
    )
    columns = ("topic_partition", "msg_offset", "msg_key", "title")
    assert values(decode(topic.stream()), *columns) == [(2, 7, "a", "Café 📰")]
    assert captured["written"]["topic"] == captured["read"]["subscribe"]
    assert (captured["written"]["kafka.acks"], captured["read"]["startingOffsets"]) == (
        "all",
        "earliest",
    )
