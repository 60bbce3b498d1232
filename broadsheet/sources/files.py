"""Hadoop FileSystem utilities and file-backed bookmarks."""

from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    # Dotted attribute access would make one JVM call for each segment of the class name.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority, as Spark reports it for input files."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def is_smaller_than(
    spark: SparkSession, path: str, budget_bytes: int, open_cost_bytes: int
) -> bool:
    """Return whether the files under a path total less than `budget_bytes`, adding `open_cost_bytes` per file.

    Empty files are ignored. Listing stops once the budget is exhausted, so the check is cheap even for huge tables.
    """
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    pending_paths = [hadoop_path]
    while pending_paths and budget_bytes > 0:
        entries = file_system.listStatusIterator(pending_paths.pop())
        while budget_bytes > 0 and entries.hasNext():
            entry = entries.next()
            if entry.isDirectory():
                pending_paths.append(entry.getPath())
            elif file_size := entry.getLen():
                budget_bytes -= file_size + open_cost_bytes
    return budget_bytes > 0


@dataclass(frozen=True)
class Bookmark:
    """A single integer persisted to a file. Reads as None unless a value was completely written."""

    spark: SparkSession
    path: str

    def get(self) -> int | None:
        file_system, hadoop_path = _get_fs_and_path(self.spark, self.path)
        if (
            not file_system.exists(hadoop_path)
            or not file_system.getFileStatus(hadoop_path).getLen()
        ):
            return None
        with closing(file_system.open(hadoop_path)) as stream:
            return stream.readLong()

    def set(self, value: int | None) -> None:
        file_system, hadoop_path = _get_fs_and_path(self.spark, self.path)
        with closing(file_system.create(hadoop_path, True)) as stream:
            if value is not None:
                stream.writeLong(value)
