"""Queries that run a streaming job to completion over an input table and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators.runs import event_counts
from broadsheet.queries.common import (
    added_facts,
    open_existing_warehouse,
    read_sites,
    read_run_records,
)
from broadsheet.schemas import ARTICLE, CLEAN_ARTICLE, MESSAGE_ORDER, MESSAGE_VALUE
from broadsheet.sources.inputs import read_table, stream_table
from broadsheet.sources.journal import RunJournal
from broadsheet.sources.topic import FolderTopic, decode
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
from broadsheet.streaming.silver import SilverStream
from broadsheet.workspace import new_workspace_path


def _read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages")


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every raw article as a keyed JSON message and return the decoded messages."""
    root = new_workspace_path(spark, "publish")
    topic = FolderTopic(spark, root)
    publish_stream(stream_table(spark, data_dir, "raw_articles"), topic, root)
    return decode(topic.messages.read()).select(
        "msg_key", *ARTICLE, "ingestion_mode", "ingested_at"
    )


def _read_consumed_messages(consumer: Consumer, sink: IdempotentSink) -> DataFrame:
    """Union the processed and quarantined messages, with an `is_valid` flag."""
    valid = sink.table.read().withColumn("is_valid", F.lit(True))
    invalid = consumer.quarantine.table.read().withColumn("is_valid", F.lit(False))
    return valid.unionByName(invalid, allowMissingColumns=True).select(
        "topic_partition",
        "msg_offset",
        "sent_at",
        "msg_key",
        "is_valid",
        *MESSAGE_VALUE,
    )


def stream_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offset and return each message once, decoded if valid."""
    root = new_workspace_path(spark, "consume")
    consumer = Consumer(spark, root)
    sink = IdempotentSink(spark, f"{root}/articles")
    consumer.consume(_read_topic_stream(spark, data_dir), sink)
    return _read_consumed_messages(consumer, sink)


def stream_stop_and_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume half the topic, resume, rerun with no new messages, and return per-partition counts and offset ranges."""
    root = new_workspace_path(spark, "resume")
    consumer = Consumer(spark, root)
    sink = IdempotentSink(spark, f"{root}/articles")
    half_count = (
        read_table(spark, data_dir, "topic_messages")
        .select(*MESSAGE_ORDER)
        .distinct()
        .count()
        // 2
    )
    for limit in (half_count, None, None):
        consumer.consume(_read_topic_stream(spark, data_dir), sink, max_messages=limit)
    consumed = _read_consumed_messages(consumer, sink)
    return consumed.groupBy("topic_partition").agg(
        F.count("*").alias("messages"),
        F.count_if("is_valid").alias("valid_messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into silver, keeping the first valid message per article, and return the cleaned articles."""
    silver = SilverStream(spark, new_workspace_path(spark, "live-silver"))
    silver.run(_read_topic_stream(spark, data_dir))
    return silver.articles.read().select(
        "topic_partition", "msg_offset", *CLEAN_ARTICLE
    )


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update counts per source, day, category, country and language, and return the final counts."""
    root = new_workspace_path(spark, "live-counts")
    counts_sink = StreamingCounts(spark, root)
    SilverStream(spark, root).run(_read_topic_stream(spark, data_dir), [counts_sink])
    return counts_sink.current.read()


def stream_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the top 30 keywords and return the final ranking."""
    root = new_workspace_path(spark, "live-keywords")
    keywords_sink = StreamingKeywords(spark, root)
    SilverStream(spark, root).run(_read_topic_stream(spark, data_dir), [keywords_sink])
    return keywords_sink.current.read()


def stream_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic's articles into the existing warehouse and return the inserted fact rows."""
    root = new_workspace_path(spark, "live-warehouse")
    warehouse = open_existing_warehouse(spark, data_dir, root)
    SilverStream(spark, root).run(
        _read_topic_stream(spark, data_dir), [WarehouseSink(warehouse)]
    )
    return added_facts(warehouse)


def stream_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly quality scores for the topic's messages and flag hours that score below 70."""
    monitor = HourlyQualityMonitor(spark, new_workspace_path(spark, "live-quality"))
    monitor.run(_read_topic_stream(spark, data_dir), read_sites(spark, data_dir))
    return monitor.scores.read()


def stream_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process bronze files as they arrive and return ingestion totals per source."""
    monitor = BronzeIntakeMonitor(spark, new_workspace_path(spark, "intake"))
    monitor.run(stream_table(spark, data_dir, "lake_objects"))
    return monitor.totals.read()


def stream_batch_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each article ID was ingested via streaming, batch or both."""
    reconciler = RouteReconciler(spark, new_workspace_path(spark, "reconcile"))
    reconciler.run(_read_topic_stream(spark, data_dir))
    return reconciler.compare(read_table(spark, data_dir, "raw_articles"))


def stream_run_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into the run journal and return each run with its applied and unapplied event counts."""
    journal = RunJournal(spark, new_workspace_path(spark, "live-journal"))
    stream_to_journal(stream_table(spark, data_dir, "run_events"), journal)
    runs = read_run_records(journal)
    runs_with_counts = event_counts(journal.events.read()).join(runs, "run_id", "left")
    is_registered = F.isnotnull("status").alias("is_registered")
    return runs_with_counts.select(
        "run_id", is_registered, *runs.columns[1:], "applied_events", "unapplied_events"
    )
