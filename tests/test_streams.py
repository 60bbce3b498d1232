"""Streaming results must match a single pass over the data, regardless of micro-batch boundaries and restarts."""

import os
import random
import threading
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from broadsheet.queries import streams
from broadsheet.queries.common import added_facts, open_existing_warehouse, read_sites
from broadsheet.schemas import ARTICLE, INPUT_TABLES, MESSAGE
from broadsheet.sources import lake_objects
from broadsheet.sources.inputs import read_table, stream_parquet
from broadsheet.sources.journal import RunJournal
from broadsheet.sources.table import Table
from broadsheet.sources.topic import FolderTopic
from broadsheet.streaming import totals
from broadsheet.streaming.consumer import Consumer, IdempotentSink
from broadsheet.streaming.followers import (
    StreamingCounts,
    StreamingKeywords,
    WarehouseSink,
)
from broadsheet.streaming.monitors import (
    BronzeIntakeMonitor,
    HourlyQualityMonitor,
    RouteReconciler,
    stream_to_journal,
)
from broadsheet.streaming.producer import publish_stream
from broadsheet.streaming.silver import SilverSubscriber, SilverStream
from tests.helpers import (
    Crash,
    create_arrow_table,
    article,
    assert_same_rows,
    crash_once,
    get_expected_rows,
    create_input_df,
    read_input_rows,
    rows_of,
    values,
    write_lake_file,
)


class MicroBatchSource:
    """File source that shuffles an input table and splits it into three files, one per micro-batch."""

    def __init__(self, spark, data_dir, name, folder):
        rows = read_input_rows(data_dir, name)
        random.Random(1).shuffle(rows)
        self.rows = rows
        self.name = name
        self.folder = folder
        folder.mkdir()
        self.stream = stream_parquet(
            spark, str(folder), INPUT_TABLES[name], max_files=1
        )

    def arrive(self, *parts):
        batch_size = len(self.rows) // 3 + 1
        for part in parts:
            staging_path = self.folder / f".{part}"
            pq.write_table(
                create_arrow_table(
                    self.name, self.rows[part * batch_size : (part + 1) * batch_size]
                ),
                staging_path,
            )
            os.utime(staging_path, (1_000_000 + part, 1_000_000 + part))
            staging_path.rename(self.folder / f"{part}.parquet")
        return self.stream


class UpdateSpy(SilverSubscriber):
    """Record each update's micro-batch ID and whether it removed articles. Raise on update `crash_in` (1-based)."""

    def __init__(self, spark, root, crash_in):
        super().__init__(spark, f"{root}/witness")
        self.updates, self.crash_in = [], crash_in

    def apply(self, update, batch_id):
        self.updates.append((batch_id, update.removed is not None))
        if len(self.updates) == self.crash_in:
            raise Crash
        return True

    def rebuild(self, articles_df, batch_id):
        self.updates.append((batch_id, "rebuilt"))


@pytest.fixture
def topic(spark, awkward_data, tmp_path):
    return MicroBatchSource(spark, awkward_data, "topic_messages", tmp_path / "topic")


@pytest.fixture
def consumer(spark, root):
    return Consumer(spark, root)


@pytest.fixture
def store(spark, root):
    return IdempotentSink(spark, f"{root}/articles")


def assert_each_message_stored_once(consumer, sink, data_dir):
    expected = get_expected_rows(data_dir, "stream_consume")
    valid_df = sink.table.read().drop("delivery").selectExpr("*", "true as is_valid")
    assert_same_rows(valid_df, [row for row in expected if row["is_valid"]])
    sent_messages = {
        (row["msg_offset"], row["topic_partition"]): row
        for row in read_input_rows(data_dir, "topic_messages")
    }
    invalid_messages = [
        sent_messages[row["msg_offset"], row["topic_partition"]]
        for row in expected
        if not row["is_valid"]
    ]
    assert_same_rows(
        consumer.quarantine.table.read().select(*MESSAGE), invalid_messages
    )


def test_in_order_updates_are_append_only_and_replay_is_idempotent(
    spark, root, awkward_data, topic
):
    topic.rows.sort(key=lambda row: (row["msg_offset"], row["topic_partition"]))
    silver = SilverStream(spark, root)
    counts = StreamingCounts(spark, root)
    keywords = StreamingKeywords(spark, root)
    spy = UpdateSpy(spark, root, crash_in=2)
    silver.run(topic.arrive(0, 1), [counts, keywords, spy])
    with pytest.raises(StreamingQueryException):
        silver.run(topic.arrive(2), [counts, keywords, spy])
    silver.run(topic.stream, [counts, keywords, spy])
    assert spy.updates == [(0, False), (1, False), (1, False)]
    assert_same_rows(
        counts.current.read(), get_expected_rows(awkward_data, "stream_gold_counts")
    )
    assert_same_rows(
        keywords.current.read(), get_expected_rows(awkward_data, "stream_top_keywords")
    )


def test_late_or_paused_subscribers_catch_up(spark, root, awkward_data, topic):
    silver = SilverStream(spark, root)
    counts = StreamingCounts(spark, root)
    keywords = StreamingKeywords(spark, root)
    warehouse = open_existing_warehouse(spark, awkward_data, root)
    silver.run(topic.arrive(0, 1), [keywords])
    silver.run(topic.arrive(2), [counts])
    silver.run(topic.stream, [keywords, WarehouseSink(warehouse)])
    assert_same_rows(
        counts.current.read(), get_expected_rows(awkward_data, "stream_gold_counts")
    )
    assert_same_rows(
        keywords.current.read(), get_expected_rows(awkward_data, "stream_top_keywords")
    )
    assert_same_rows(
        added_facts(warehouse), get_expected_rows(awkward_data, "stream_to_warehouse")
    )


def test_messages_are_read_once_and_late_message_rewrites_one_bucket(spark, root):
    topic = FolderTopic(spark, root)
    silver = SilverStream(spark, root)
    read_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    def publish_and_process(*rows):
        topic.publish(create_input_df(spark, "raw_articles", rows))
        silver.run(topic.stream().mapInArrow(count_rows, topic.stream().schema))
        return set(Path(silver.articles.path).glob("*/*.parquet"))

    files_before = publish_and_process(
        *[article(offset, article_id=str(offset)) for offset in range(10, 110)]
    )
    files_after = publish_and_process(
        article(1, article_id="50", title="The earlier one")
    )
    assert read_count.value == 101
    assert (
        len({file.parent for file in files_before}) == silver.buckets
        and len({f.parent for f in files_before ^ files_after}) == 1
    )
    assert values(silver.articles.read().filter("article_id = '50'"), "title") == [
        "The earlier one"
    ]


def test_long_running_stream_notifies_subscribers_and_propagates_failures(
    spark, root, topic
):
    spy = UpdateSpy(spark, root, crash_in=1)
    with pytest.raises(StreamingQueryException, match="Crash"):
        SilverStream(spark, root).run(topic.arrive(0), [spy], every="100 milliseconds")
    failing_df = topic.stream.filter(
        F.raise_error(F.concat(F.lit("unreadable "), "msg_offset")).isNull()
    )
    with pytest.raises(StreamingQueryException, match="unreadable"):
        SilverStream(spark, f"{root}/other").run(failing_df, every="100 milliseconds")


def test_totals_store_deltas_between_compactions_and_are_idempotent(
    spark, root, monkeypatch
):
    monkeypatch.setattr(totals, "FOLD_EVERY", 3)

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("count").alias("count"))

    running_totals = totals.RunningTotals(
        spark, root, {"key": "bigint", "count": "bigint"}, sum_by_key
    )
    for batch_id in (0, 1, 2, 2, 3, 3, 5, 9):
        totals_df = running_totals.add(
            spark.range(batch_id, batch_id + 2).selectExpr("id as key", "1L as count"),
            batch_id,
        )
        if batch_id == 3:
            assert values(spark.read.parquet(f"{root}/changes_0"), "key") == [3, 4]
    assert dict(totals_df.collect()) == {
        0: 1,
        1: 2,
        2: 2,
        3: 2,
        4: 1,
        5: 1,
        6: 1,
        9: 1,
        10: 1,
    }


def test_consumer_stops_at_message_limit_and_resumes(
    awkward_data, topic, consumer, store
):
    messages_df = topic.arrive(0, 1, 2)
    total = len(get_expected_rows(awkward_data, "stream_consume"))
    consumed_counts = [
        consumer.consume(messages_df, store, limit)
        for limit in (0, 10, 5, 110, None, None)
    ]
    assert consumed_counts == [0, 10, 5, 110, total - 125, 0]
    assert_each_message_stored_once(consumer, store, awkward_data)


def test_redelivery_after_crash_is_idempotent(awkward_data, topic, consumer, store):
    def store_and_crash(articles_df, delivery_id):
        store(articles_df, delivery_id)
        raise Crash

    with pytest.raises(StreamingQueryException):
        consumer.consume(topic.arrive(0, 1, 2), store_and_crash)
    consumer.consume(topic.stream, store, max_messages=1)
    consumer.consume(topic.stream, store)
    assert_each_message_stored_once(consumer, store, awkward_data)


def test_consumer_groups_track_progress_independently_and_can_wait_for_messages(
    spark, root, topic, consumer, store
):
    available_count = consumer.consume(topic.arrive(0), store)
    publish_timer = threading.Timer(5, topic.arrive, [1])
    publish_timer.start()
    audit_consumer = Consumer(spark, root, "auditors")
    assert (
        audit_consumer.consume(
            topic.stream, lambda *_: None, available_count + 1, every="200 milliseconds"
        )
        == available_count + 1
    )
    publish_timer.join()


def test_hourly_quality_does_not_double_count_after_crash(
    spark, root, awkward_data, topic, monkeypatch, caplog
):
    monitor = HourlyQualityMonitor(spark, root)
    sites_df = read_sites(spark, awkward_data)
    monitor.run(topic.arrive(0), sites_df)
    crash_once(
        monkeypatch, Table, "replace", before=lambda table, _: table == monitor.scores
    )
    with pytest.raises(StreamingQueryException):
        monitor.run(topic.arrive(1, 2), sites_df)
    monitor.run(topic.stream, sites_df)
    assert_same_rows(
        monitor.scores.read(), get_expected_rows(awkward_data, "stream_quality_hourly")
    )
    assert "hours score under 70" in caplog.text


def test_stream_and_batch_are_reconciled_across_runs(spark, root, awkward_data, topic):
    reconciler = RouteReconciler(spark, root)
    reconciler.run(topic.arrive(2))
    reconciler.run(topic.arrive(0, 1))
    reconciliation_df = reconciler.compare(
        read_table(spark, awkward_data, "raw_articles")
    )
    assert_same_rows(
        reconciliation_df, get_expected_rows(awkward_data, "stream_batch_reconcile")
    )


def test_bronze_intake_reads_only_new_files_and_skips_corrupt_files(
    spark, root, tmp_path
):
    lake_dir = tmp_path / "lake"
    monitor = BronzeIntakeMonitor(spark, root)
    write_lake_file(
        lake_dir,
        "bronze/day=1/a.json",
        [article(1), article(2, title=""), article(3, source=None)],
    )
    monitor.run(lake_objects.stream_folder(spark, str(lake_dir)))
    # Simulate a file truncated by an interrupted write.
    write_lake_file(lake_dir, "bronze/day=2/cut.json", '[{"source": "Herald"}, {')
    write_lake_file(lake_dir, "bronze/source=x/day=2/b.json", [article(1)])
    monitor.run(lake_objects.stream_folder(spark, str(lake_dir)))
    source_counts = values(
        monitor.totals.read(), "source", "files", "records", "usable"
    )
    assert source_counts == [("Herald", 2, 3, 2), ("unknown", 1, 1, 1)]


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_published_articles_round_trip(spark, request, data):
    data_dir = request.getfixturevalue(data)
    received = rows_of(streams.stream_publish(spark, data_dir))
    assert all(datetime.fromisoformat(row.pop("ingested_at")) for row in received)
    special_keys = {None: "unknown", "": None}
    expected = [
        {name: row[name] for name in ARTICLE}
        | {
            "msg_key": special_keys.get(row["article_id"], row["article_id"]),
            "ingestion_mode": "streaming",
        }
        for row in read_input_rows(data_dir, "raw_articles")
    ]
    assert_same_rows(received, expected)


def test_restarted_producer_does_not_publish_duplicates(
    spark, root, awkward_data, tmp_path
):
    class CrashingTopic(FolderTopic):
        def publish(self, raw_df, resume=False):
            super().publish(raw_df.limit(40), resume)
            raise Crash

    source = MicroBatchSource(spark, awkward_data, "raw_articles", tmp_path / "raw")
    topic = FolderTopic(spark, root)
    with pytest.raises(StreamingQueryException):
        publish_stream(source.arrive(0), CrashingTopic(spark, root), root)
    assert publish_stream(source.arrive(1, 2), topic, root) == len(source.rows) - 40
    assert publish_stream(source.stream, topic, root) == 0
    assert values(topic.messages.read(), "msg_offset") == values(
        source.rows, "ingest_seq"
    )


def test_clean_producer_restart_does_not_scan_topic(
    spark, root, awkward_data, tmp_path, monkeypatch
):
    source = MicroBatchSource(spark, awkward_data, "raw_articles", tmp_path / "raw")
    topic = FolderTopic(spark, root)
    monkeypatch.delattr(Table, "read")
    assert sum(
        publish_stream(source.arrive(*parts), topic, root) for parts in ([0], [1, 2])
    ) == len(source.rows)


def test_journal_is_unaffected_by_batch_boundaries_and_replays(
    spark, root, awkward_data, tmp_path, monkeypatch
):
    source = MicroBatchSource(spark, awkward_data, "run_events", tmp_path / "events")
    journal = RunJournal(spark, root)
    stream_to_journal(source.arrive(0), journal)
    crash_once(monkeypatch, Table, "replace_partitions", before=lambda *_: True)
    with pytest.raises(StreamingQueryException):
        stream_to_journal(source.arrive(1, 2), journal)
    stream_to_journal(source.stream, journal)
    assert journal.events.read().count() == len(source.rows)
    assert_same_rows(journal.runs.read(), get_expected_rows(awkward_data, "run_status"))
