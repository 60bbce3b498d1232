"""Compact the lake's small files into an archive partitioned by source and month, tracking each record's input file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.common import empty_to_null
from broadsheet.functions.folders import safe_partition_value
from broadsheet.operators.joins import broadcast_if_small, prefilter_by_keys
from broadsheet.schemas import ARTICLE
from broadsheet.session import configure_session
from broadsheet.sources import lake_objects
from broadsheet.sources.table import RewritableTable, Table
from broadsheet.workspace import materialize, materialize_with_count

GROUP_SCHEMA = {"source_folder": "string", "year": "int", "month": "int"}
_PARTITION_COLUMNS = ["source_group", "year", "month"]


class BronzeArchive:
    """Compacted bronze data. `records` holds the unmodified articles; `merged` lists the files verified as archived."""

    def __init__(self, spark: SparkSession, root: str):
        self.folder = f"{root}/bronze_archive"
        record_schema = {
            "object_key": "string",
            "position": "int",
            **ARTICLE,
            **GROUP_SCHEMA,
            "source_group": "string",
        }
        self.records = RewritableTable(
            configure_session(spark),
            f"{self.folder}/records",
            record_schema,
            "parquet",
            _PARTITION_COLUMNS,
            True,
        )
        manifest_schema = {
            "object_key": "string",
            **GROUP_SCHEMA,
            "record_count": "int",
        }
        self.merged = Table(
            spark, f"{self.folder}/merged_files", manifest_schema, gather=True
        )
        self.skipped = Table(
            spark, f"{self.folder}/skipped_files", manifest_schema, gather=True
        )

    def compact(self, objects: DataFrame) -> int:
        """Merge new readable files into the archive and return the number of files merged.

        Only partitions with new records are rewritten, each into as few files as its size allows. Input files
        are left unchanged, and unreadable ones are retried on the next run. Safe to rerun after an interruption.
        """
        self.records.finish_rewrite()
        parsed = lake_objects.parse_and_report(self._unmerged(objects), self.folder)
        with_counts = _with_partition_columns(
            parsed, F.get("records.source", 0)
        ).withColumn("record_count", F.array_size("records"))
        manifest = materialize(with_counts.select(*self.merged.schema, "source_group"))
        readable_files = manifest.filter(F.isnotnull("record_count"))
        partitions = broadcast_if_small(
            materialize(
                manifest.filter("record_count > 0")
                .select(*_PARTITION_COLUMNS)
                .distinct()
            )
        )

        def read_affected_partitions() -> DataFrame:
            existing = self.records.read()
            return existing.join(
                partitions,
                [
                    existing[name].eqNullSafe(partitions[name])
                    for name in _PARTITION_COLUMNS
                ],
                "left_semi",
            )

        new_records = _with_partition_columns(
            lake_objects.explode_records(parsed), F.col("source")
        ).select(*self.records.schema)
        if self.records.exists():
            retained_records = read_affected_partitions().join(
                readable_files, "object_key", "left_anti"
            )
            self.records.rewrite_partitions(retained_records.unionByName(new_records))
        else:
            self.records.append(new_records)

        record_counts = readable_files.join(
            read_affected_partitions().groupBy("object_key").count(),
            "object_key",
            "left",
        )
        if mismatch := record_counts.filter(
            "record_count != coalesce(count, 0)"
        ).first():
            raise RuntimeError(
                f"The archive doesn't hold the {mismatch.record_count} records of {mismatch.object_key}."
            )
        self.skipped.replace(manifest.filter(F.isnull("record_count")))
        return 0 if readable_files.isEmpty() else self.merged.append(readable_files)

    def summary(self) -> DataFrame:
        """Return merged and skipped file counts and archived record statistics per source and month."""
        manifest = self.merged.read().unionByName(self.skipped.read())
        file_stats = manifest.groupBy(*GROUP_SCHEMA).agg(
            F.count("record_count").alias("files_merged"),
            F.count_if(F.isnull("record_count")).alias("files_skipped"),
        )
        grouped_records = self.records.read().groupBy(*GROUP_SCHEMA)
        record_stats = grouped_records.agg(
            F.count("*").alias("record_count"),
            F.count_distinct("object_key").alias("origin_files"),
            F.sum(F.length("content")).alias("content_chars"),
        )
        stats = file_stats.unionByName(record_stats, allowMissingColumns=True)
        totals = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in stats.columns
            if name not in GROUP_SCHEMA
        ]
        return stats.groupBy(*GROUP_SCHEMA).agg(*totals)

    def _unmerged(self, objects: DataFrame) -> DataFrame:
        if not self.merged.exists():
            return objects
        unmerged_keys = objects.select("object_key").join(
            self.merged.read(), "object_key", "left_anti"
        )
        keys, count = materialize_with_count(unmerged_keys)
        return prefilter_by_keys(objects, keys, count, ["object_key"]).join(
            keys, "object_key", "left_semi"
        )


def _with_partition_columns(df: DataFrame, source: Column) -> DataFrame:
    with_partition_values = df.withColumns(lake_objects.parse_partition_values(source))
    return with_partition_values.withColumn(
        "source_group", empty_to_null(safe_partition_value(F.col("source_folder")))
    )
