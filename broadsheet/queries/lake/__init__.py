"""Queries that write raw articles to the data lake and read the stored files back."""

from datetime import UTC, datetime
from functools import partial, reduce
from typing import get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.plans.compaction import BronzeArchive
from broadsheet.plans.ingestion import Mode, backfill, ingest
from broadsheet.queries.common import AS_OF, added_facts, open_existing_warehouse
from broadsheet.session import run_concurrently
from broadsheet.sources import lake_objects
from broadsheet.sources.inputs import read_table, read_text_table
from broadsheet.sources.lake import RawLake
from broadsheet.sources.topic import FolderTopic, decode
from broadsheet.workspace import materialize, new_workspace_path

# Split at midday so that both round-trip loads write to the same partitions.
SECOND_LOAD_START = datetime(2026, 1, 1, 12, tzinfo=UTC)


def _content_chars() -> Column:
    return F.sum(F.coalesce(F.length("content"), F.lit(0))).alias("content_chars")


def landing_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw batches to the landing zone, partitioned by ingestion hour, and return per-partition statistics."""
    lake = RawLake(spark, new_workspace_path(spark, "landing"))
    lake.land(read_table(spark, data_dir, "raw_articles"))
    by_partition = lake.landing.read().groupBy(*lake.landing.partition_by)
    return by_partition.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("article_id").alias("distinct_ids"),
        F.count_if(F.isnull("content")).alias("null_contents"),
        _content_chars(),
    )


def bronze_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw history to bronze, partitioned by source and ingestion date, and return per-partition statistics."""
    lake = RawLake(spark, new_workspace_path(spark, "bronze"))
    lake.store_bronze(read_table(spark, data_dir, "raw_articles"))
    by_partition = lake.read_bronze().groupBy(*lake.bronze.partition_by)
    return by_partition.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("source").alias("source_spellings"),
        _content_chars(),
    )


def ingest_both_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw articles in each of the three modes and count the records in the landing zone and the topic."""
    raw = read_table(spark, data_dir, "raw_articles")

    def ingest_and_count(mode: Mode) -> DataFrame:
        root = new_workspace_path(spark, f"ingest-{mode}")
        lake = RawLake(spark, root)
        topic = FolderTopic(spark, root)
        ingest(raw, lake, topic, mode)
        agg_exprs = (F.lit(mode), F.count("*"), F.count_distinct("article_id"))
        sink_counts = []
        if lake.landing.exists():
            sink_counts.append(
                lake.landing.read()
                .agg(*agg_exprs)
                .toDF("mode", "landed_rows", "landed_ids")
            )
        if topic.messages.exists():
            published = decode(topic.messages.read())
            sink_counts.append(
                published.agg(*agg_exprs).toDF(
                    "mode", "published_messages", "published_ids"
                )
            )
        return _union_by_name(sink_counts)

    counts = _union_by_name(
        run_concurrently(
            spark, *[partial(ingest_and_count, mode) for mode in get_args(Mode)]
        )
    )
    return counts.groupBy("mode").agg(
        *[F.max(name).alias(name) for name in counts.columns[1:]]
    )


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def bronze_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read articles from the lake's bronze files. Unreadable files are reported and skipped."""
    objects = read_text_table(spark, data_dir, "lake_objects")
    parsed = lake_objects.parse_and_report(
        objects, new_workspace_path(spark, "bronze-read")
    )
    return lake_objects.explode_records(parsed).drop("written_at")


def bronze_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw articles to bronze in two loads, then list and read the files back as regular lake objects."""
    raw = read_table(spark, data_dir, "raw_articles")
    lake = RawLake(spark, new_workspace_path(spark, "round-trip"))
    is_first_load = F.col("batch_at") < SECOND_LOAD_START
    for load_filter in (is_first_load, ~is_first_load):
        lake.store_bronze(raw.filter(load_filter))
    objects = materialize(lake_objects.read_folder(spark, lake.root))
    partition_values = lake_objects.inventory(objects).select(
        "object_key", *lake.bronze.partition_by
    )
    return partition_values.join(
        lake_objects.read_records(objects).drop("written_at", "position"), "object_key"
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake's small files into an archive by source and month, and return a summary of each group."""
    archive = BronzeArchive(spark, new_workspace_path(spark, "compaction"))
    archive.compact(read_text_table(spark, data_dir, "lake_objects"))
    return archive.summary()


def bronze_unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bronze files skipped on read, with the reason for each, so that they can be restored."""
    return lake_objects.unreadable_files(read_table(spark, data_dir, "lake_objects"))


def bronze_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every object under the bronze prefix with its partition values, size and article count."""
    return lake_objects.inventory(read_table(spark, data_dir, "lake_objects"))


def bronze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the existing warehouse from the bronze history and return the inserted fact rows."""
    root = new_workspace_path(spark, "backfill")
    warehouse = open_existing_warehouse(spark, data_dir, root)
    backfill(read_text_table(spark, data_dir, "lake_objects"), warehouse, root, AS_OF)
    return added_facts(warehouse)
