"""The raw lake: unmodified batches in JSON Lines, partitioned by hour (landing) and by source and day (bronze)."""

import logging
from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.folders import (
    escape_partition_value,
    safe_partition_value,
    source_folder,
)
from broadsheet.schemas import RAW_ARTICLE, Schema
from broadsheet.session import configure_session
from broadsheet.sources.table import Table
from broadsheet.workspace import reuse_shuffle

log = logging.getLogger(__name__)

# Shuffle partition size: enough to justify a task and its files, yet sortable in memory at a few KB per article.
MIN_SLICE_ARTICLES = 1_000
MAX_SLICE_ARTICLES = 50_000
_DAY_PARTITIONS = {"year": "int", "month": "int", "day": "int"}


def repartition_for_write(
    raw_df: DataFrame, count: int, num_tasks: int = 0
) -> DataFrame:
    """Range-partition `count` raw articles evenly by day and source, in one shuffle that later writes reuse.

    Each partition covers few directories of a date-partitioned table, and a skewed day or source is split across
    many partitions. Given enough articles, there is at least one partition per core, or `num_tasks` if greater.
    """
    num_tasks = max(num_tasks, raw_df.sparkSession.sparkContext.defaultParallelism)
    num_partitions = max(
        ceil(count / MAX_SLICE_ARTICLES), min(num_tasks, count // MIN_SLICE_ARTICLES), 1
    )
    return reuse_shuffle(
        raw_df.repartitionByRange(
            num_partitions, F.to_date("batch_at"), "source", "ingest_seq"
        )
    )


class RawLake:
    """The append-only landing and bronze tables. Pass `resume` when retrying a batch that may be partially written.

    Writes shuffle by the partition columns. Pass `arranged` to skip this for the output of `repartition_for_write`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.root = root
        self.landing = self._area(f"{root}/landing", {**_DAY_PARTITIONS, "hour": "int"})
        self.bronze = self._area(
            f"{root}/bronze", {"source_folder": "string", **_DAY_PARTITIONS}
        )

    def _area(self, path: str, partition_schema: Schema) -> Table:
        return Table(
            self.spark,
            path,
            {**RAW_ARTICLE, **partition_schema},
            "json",
            list(partition_schema),
            gather=True,
        )

    def land(
        self, raw_df: DataFrame, resume: bool = False, arranged: bool = False
    ) -> str:
        """Write raw articles partitioned by batch hour and return the landing path. A single hour needs no shuffle."""
        hour = F.date_trunc("hour", "batch_at")
        table = replace(
            self.landing,
            gather=not arranged
            and bool(raw_df.agg(F.min(hour) != F.max(hour)).first()[0]),
        )
        self._store(table, raw_df.withColumn("hour", F.hour("batch_at")), resume)
        return self.landing.path

    def store_bronze(
        self, raw_df: DataFrame, resume: bool = False, arranged: bool = False
    ) -> DataFrame:
        """Write raw articles partitioned by source and batch date, and return each source's partition path."""
        source_partition = source_folder(F.col("source"))
        table = replace(self.bronze, gather=not arranged)
        self._store(
            table,
            raw_df.withColumn("source_folder", safe_partition_value(source_partition)),
            resume,
        )
        path = F.concat(
            F.lit(f"{self.bronze.path}/source_folder="),
            escape_partition_value(safe_partition_value(F.col("source_folder"))),
        )
        return (
            raw_df.select(source_partition.alias("source_folder"))
            .distinct()
            .withColumn("path", path)
        )

    def read_bronze(self) -> DataFrame:
        """Read the bronze articles, restoring the full `source_folder` value where the directory name is a digest."""
        return self.bronze.read().withColumn(
            "source_folder", source_folder(F.col("source"))
        )

    def _store(self, table: Table, raw_df: DataFrame, resume: bool) -> None:
        df = raw_df.withColumns(
            {
                "year": F.year("batch_at"),
                "month": F.month("batch_at"),
                "day": F.day("batch_at"),
            }
        )
        if resume:
            batch_date = F.make_date(*_DAY_PARTITIONS)
            min_date, max_date = df.agg(F.min(batch_date), F.max(batch_date)).first()
            rows_written = table.insert_missing(
                df,
                ["batch_at", "ingest_seq"],
                among=batch_date.between(min_date, max_date),
            )
        else:
            rows_written = table.append(df)
        log.info("Stored %d raw articles under %s", rows_written, table.path)
