"""List and read all files under a key prefix, distributed across the executors.

Spark's built-in readers skip empty files and names that start with `_` or `.`, and keep the whole listing on the
driver. This module uses PyArrow file systems (local, HDFS, S3 and GCS) instead, which resolve their own credentials.
"""

import re
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.session import configure_session
from broadsheet.sources import files

# Pickle this module by value so that the package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of directory levels redistributed across tasks. At the last level, each task lists its subtrees recursively.
SHARED_LEVELS = 3
ENTRIES_PER_BATCH = 10_000
# Prefixes of the staging directories where Spark writes uncommitted output.
_UNCOMMITTED_MARKERS = ("_temporary/", ".spark-staging-")
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"object_key": pa.string(), "written_at": pa.timestamp("us", "UTC")}
)
_ENTRY_DDL = "object_key string, written_at timestamp"


def list_files(spark: SparkSession, directory: str, prefix: str = "") -> DataFrame:
    """Return `object_key` (the path relative to `directory`) and `written_at` for every file under a key prefix."""
    root = _to_arrow_uri(spark, directory)
    num_cores = spark.sparkContext.defaultParallelism
    start_dir = prefix[: prefix.rfind("/") + 1] or "/"
    entries_df = spark.range(0, 1, numPartitions=1).select(
        F.lit(start_dir).alias("object_key"),
        F.lit(None).cast("timestamp").alias("written_at"),
    )
    for level in range(1, SHARED_LEVELS + 1):
        expand_level = partial(_expand_folders, root, prefix, level == SHARED_LEVELS)
        entries_df = entries_df.mapInArrow(expand_level, _ENTRY_DDL).repartition(
            num_cores, "object_key"
        )
    return entries_df


def with_bodies(files_df: DataFrame, directory: str) -> DataFrame:
    """Add each file's contents as `body`, which is null if the file was deleted after it was listed."""
    read_files = partial(_read, _to_arrow_uri(files_df.sparkSession, directory))
    return files_df.mapInArrow(read_files, f"{_ENTRY_DDL}, body binary").withColumn(
        "body", F.col("body").cast("string")
    )


def _to_arrow_uri(spark: SparkSession, directory: str) -> str:
    """Convert a Hadoop path to a PyArrow URI: drop the `file:` scheme and map `s3a` and `s3n` to `s3`."""
    return re.sub(
        "^s3[an]:",
        "s3:",
        files.qualify_path(configure_session(spark), directory).removeprefix("file:"),
    )


def _expand_folders(
    root: str, prefix: str, to_the_end: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each directory entry (a key ending in a slash) with its children that match `prefix`.

    Lists recursively if `to_the_end` is set. File entries pass through unchanged.
    """
    file_system, base_path = fs.FileSystem.from_uri(root)

    def list_children(directory: str) -> Iterator[dict]:
        directory = directory.lstrip("/")
        for file_info in file_system.get_file_info(
            fs.FileSelector(f"{base_path}/{directory}", allow_not_found=True)
        ):
            name = (
                file_info.base_name if file_info.is_file else f"{file_info.base_name}/"
            )
            if not (directory + name).startswith(prefix) or name.startswith(
                _UNCOMMITTED_MARKERS
            ):
                continue
            if to_the_end and not file_info.is_file:
                yield from list_children(directory + name)
            else:
                yield {"object_key": directory + name, "written_at": file_info.mtime}

    def expand_entry(entry: dict) -> Iterable[dict]:
        return (
            list_children(entry["object_key"])
            if entry["object_key"].endswith("/")
            else [entry]
        )

    entries = (
        child
        for batch in batches
        for entry in batch.to_pylist()
        for child in expand_entry(entry)
    )
    while chunk := list(islice(entries, ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _ENTRY_ARROW_SCHEMA)


def _read(root: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_system, base_path = fs.FileSystem.from_uri(root)
    for batch in batches:
        for row_index, key in enumerate(batch["object_key"].to_pylist()):
            try:
                with file_system.open_input_stream(
                    f"{base_path}/{key}", compression=None
                ) as stream:
                    body = stream.read()
            except FileNotFoundError:
                body = None
            yield batch.slice(row_index, 1).append_column(
                "body", pa.array([body], pa.binary())
            )
