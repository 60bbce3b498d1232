"""Fixed-schema tables backed by a directory of Parquet or JSON files, and their read and write operations."""

import json
import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.dates import ISO_MICROSECONDS
from broadsheet.schemas import Schema, to_ddl
from broadsheet.sources import files

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false", "timestampFormat": f"{ISO_MICROSECONDS}XXX"},
}
# On a local file system Hadoop would write a hidden checksum file for each data file, doubling the file count.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class Table:
    """A file-backed table that reads as empty until first written. Writes return the number of rows written.

    Set `gather` when a write spans many partitions. Rows are then rebalanced by the partition columns first,
    so each partition gets a few well-sized files and skewed partitions are split across tasks.
    Set `holds_text` for text-heavy rows. Parquet files then use Zstandard compression and are a third smaller.
    """

    spark: SparkSession
    path: str
    schema: Schema
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    gather: bool = False
    holds_text: bool = False

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def is_committed(self) -> bool:
        """Return whether `_SUCCESS` exists, meaning an `append` or `replace` completed since the last replace began."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def read(self) -> DataFrame:
        return self._read([self.path])

    def read_partitions(self, values: Sequence[object]) -> DataFrame:
        """Read the rows with the given values of the first partition column, without listing other partitions."""
        partition_paths = (
            [f"{self.path}/{self.partition_by[0]}={value}" for value in values]
            if self.exists()
            else []
        )
        return self._read(partition_paths, basePath=self.path)

    def literal_rows(self, rows: Sequence[Mapping[str, Any]]) -> DataFrame:
        """Build a small DataFrame, such as a log entry, with this table's schema. Missing columns are null."""
        rows_json = json.dumps(list(rows), default=datetime.isoformat)
        records = F.from_json(
            F.lit(rows_json),
            f"array<struct<{to_ddl(self.schema)}>>",
            {"mode": "FAILFAST"},
        )
        return self.spark.range(0, 1, numPartitions=1).select(F.inline(records))

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            self.append(self.read())

    def append(self, df: DataFrame) -> int:
        return self._write(df, "append")

    def insert_missing(
        self, df: DataFrame, key_cols: Sequence[str], among: Column | None = None
    ) -> int:
        """Append the rows whose key isn't in the table yet. `among` filters the existing rows to compare against."""
        if not self.exists():
            return self.append(df)
        existing_df = self.read() if among is None else self.read().filter(among)
        return self.append(
            df.join(existing_df.select(*key_cols), list(key_cols), "left_anti")
        )

    def replace(self, df: DataFrame) -> int:
        return self._write(df, "overwrite", partitionOverwriteMode="static")

    def replace_partitions(self, df: DataFrame) -> int:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        return self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def _read(self, paths: Sequence[str], **options: str) -> DataFrame:
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if not existing_paths:
            return self.literal_rows([]).limit(0)
        df = self.spark.read.load(
            existing_paths, self.format, to_ddl(self.schema), **options
        )
        return self._in_schema(df) if self.partition_by else df

    def _in_schema(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *[
                f"cast(`{name}` as {data_type}) `{name}`"
                for name, data_type in self.schema.items()
            ]
        )

    def _write(self, df: DataFrame, mode: str, **options: str) -> int:
        df = self._in_schema(df)
        if self.gather:
            df = df.hint("rebalance", *self.partition_by)
        options |= _FORMAT_OPTIONS[self.format] | _NO_CHECKSUM_OPTIONS
        if self.holds_text and self.format == "parquet":
            options["compression"] = "zstd"
        # Use a unique staging directory. With the shared default, this write would also commit a killed job's output.
        options["mapreduce.job.application.attempt.id"] = str(secrets.randbits(31))
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write
        writer.save(
            self.path, self.format, mode, list(self.partition_by) or None, **options
        )
        return observation.get["rows"]


class RewritableTable(Table):
    """A partitioned table whose partitions can be atomically rewritten from their own rows.

    New rows are staged next to the table, then committed by setting a bookmark. From then on, `read` serves those
    partitions from staging until the overwrite completes. Call `finish_rewrite` before any other write.
    """

    @property
    def _staged(self) -> Table:
        return Table(self.spark, f"{self.path}.rewrite/rows", self.schema, self.format)

    @property
    def _staged_rows(self) -> files.Bookmark:
        return files.Bookmark(self.spark, f"{self.path}.rewrite/pending")

    def read(self) -> DataFrame:
        existing_df = super().read()
        if not self._staged_rows.get():
            return existing_df
        staged_df = self._staged.read()
        partition_key = F.struct(*self.partition_by)
        staged_keys_df = staged_df.select(partition_key.alias("_partition")).distinct()
        return existing_df.join(
            staged_keys_df, partition_key == F.col("_partition"), "left_anti"
        ).unionByName(staged_df)

    def rewrite_partitions(self, df: DataFrame) -> int:
        """Overwrite partitions like `replace_partitions`, staging `df` first so it can read from those partitions."""
        row_count = self._staged.replace(df)
        self._staged_rows.set(row_count)
        self.finish_rewrite()
        return row_count

    def finish_rewrite(self) -> None:
        """Complete any pending or interrupted rewrite by applying the staged rows."""
        if self._staged_rows.get():
            self.replace_partitions(self._staged.read())
            self._staged_rows.set(None)
            self._staged.replace(self.literal_rows([]))
