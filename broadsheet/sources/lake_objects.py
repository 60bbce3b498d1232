"""Read bronze files as rows of `object_key`, `written_at` and `body`, and parse the articles they contain.

Each file contains one JSON array of articles, except for files written by `RawLake`, which use JSON Lines and are
identified by their key pattern. In both formats, parsing is all-or-nothing per file.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.common import let
from broadsheet.functions.folders import (
    DIGEST_PREFIX,
    source_folder,
    unescape_partition_value,
)
from broadsheet.functions.strict_json import parse_json_array
from broadsheet.schemas import ARTICLE, Schema
from broadsheet.sources import files
from broadsheet.sources.inputs import file_stream
from broadsheet.sources.listing import list_files, with_bodies
from broadsheet.sources.table import Table
from broadsheet.workspace import materialize

log = logging.getLogger(__name__)

BRONZE_PREFIX = "bronze/"
UNREADABLE_FILE = {
    "object_key": "string",
    "written_at": "timestamp",
    "size_bytes": "bigint",
    "problem": "string",
}
_BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}
_BRONZE_PART_FILE_PATTERN = r"^bronze/source_folder=([^/]+)/year=\d+/month=\d+/day=\d+/part-\d+-[0-9a-f-]{36}\.c\d+\.json\z"


def read_folder(
    spark: SparkSession, root: str, prefix: str = BRONZE_PREFIX
) -> DataFrame:
    """Read every file whose key (its path relative to `root`) starts with `prefix`. No other files are opened."""
    return with_bodies(list_files(spark, root, prefix), root)


def read_object(spark: SparkSession, root: str, key: str) -> DataFrame:
    """Read the file with exactly this key, or return an empty DataFrame if it doesn't exist."""
    return with_bodies(
        list_files(spark, root, key).filter(F.col("object_key") == key), root
    )


def stream_folder(spark: SparkSession, root: str) -> DataFrame:
    """Stream the files that arrive under `bronze/`. Spark ignores names that start with `_` or `.`."""
    files_df = file_stream(spark, _BINARY_FILE_SCHEMA).load(
        f"{root}/{BRONZE_PREFIX}", "binaryFile", recursiveFileLookup=True
    )
    return files_df.select(
        F.substr("path", F.lit(len(files.qualify_path(spark, root)) + 2)).alias(
            "object_key"
        ),
        F.col("modificationTime").alias("written_at"),
        F.col("content").cast("string").alias("body"),
    )


def with_records(
    objects: DataFrame, prefix: str = BRONZE_PREFIX, members: Schema = ARTICLE
) -> DataFrame:
    """Parse the JSON files under a key prefix, replacing `body` with `records` and setting `problem` on failure."""
    key, body = F.col("object_key"), F.col("body")
    failure_reason = (
        F.when(F.isnotnull("records"), None)
        .when(body.isNull(), "missing")
        .when(~body.rlike(r"\S"), "empty")
        .when(
            ~body.rlike(r"^\s*\[") & ~key.rlike(_BRONZE_PART_FILE_PATTERN),
            "not_an_array",
        )
        .otherwise("malformed")
    )
    parsed_df = objects.filter(
        key.startswith(prefix) & key.endswith(".json")
    ).withColumn("records", _parse_records(members))
    return parsed_df.select(
        "object_key",
        "written_at",
        _size_bytes(),
        "records",
        failure_reason.alias("problem"),
    )


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode the output of `with_records` into one row per article, with its 1-based `position` in the file.

    Unreadable files produce no rows.
    """
    # With a non-outer explode, Spark would infer a filter that parses every file a second time.
    exploded = F.posexplode_outer("records").alias("place", "record")
    return (
        parsed_df.select("object_key", "written_at", exploded)
        .filter(F.isnotnull("place"))
        .selectExpr(
            "object_key",
            "written_at",
            "place + 1 as position",
            *[f"record.{name}" for name in ARTICLE],
        )
    )


def read_records(objects: DataFrame, prefix: str = BRONZE_PREFIX) -> DataFrame:
    """Parse the files under a key prefix into one row per article. See `explode_records`."""
    return explode_records(with_records(objects, prefix))


def unreadable_files(objects: DataFrame, prefix: str = BRONZE_PREFIX) -> DataFrame:
    """Return the files that `read_records` cannot parse, with the failure reason for each."""
    parsed_df = with_records(objects, prefix, {"article_id": "string"})
    # Drop readable files with explode, because a filter would be pushed down and repeat the parsing.
    return parsed_df.withColumn(
        "problem", F.explode(F.array_compact(F.array("problem")))
    ).select(*UNREADABLE_FILE)


def parse_and_report(
    objects: DataFrame, report_dir: str, prefix: str = BRONZE_PREFIX
) -> DataFrame:
    """Materialize and return `with_records`. Report unreadable files under `report_dir` and log a warning if any."""
    parsed_df = materialize(with_records(objects, prefix))
    table = Table(
        objects.sparkSession,
        f"{report_dir}/unreadable_files",
        UNREADABLE_FILE,
        gather=True,
    )
    if unreadable_count := table.replace(parsed_df.filter(F.isnotnull("problem"))):
        log.warning(
            "Skipping %d unreadable files, listed in %s", unreadable_count, table.path
        )
    return parsed_df


def parse_partition_values(first_source: Column) -> dict[str, Column]:
    """Extract the partition values from `object_key`. A source stored as a digest is recovered from `first_source`."""

    def extract_segment(pattern: str) -> Column:
        return F.get(F.regexp_extract_all("object_key", F.lit(pattern)), 0)

    def extract_int(name: str) -> Column:
        return F.regexp_extract(
            extract_segment(f"(?:^|/){name}=([^/]*)"), r"^\d{1,4}\z", 0
        ).try_cast("int")

    source_segment = extract_segment(_BRONZE_PART_FILE_PATTERN)
    recovered_source = F.when(
        source_segment.startswith(DIGEST_PREFIX) & first_source.isNotNull(),
        source_folder(first_source),
    )
    source = F.coalesce(
        recovered_source,
        unescape_partition_value(source_segment),
        extract_segment("(?:^|/)source=([^/]*)"),
    )
    return {"source_folder": source} | {
        name: extract_int(name) for name in ("year", "month", "day", "hour")
    }


def inventory(objects: DataFrame, prefix: str = BRONZE_PREFIX) -> DataFrame:
    """List every object under a key prefix with its partition values, size and article count."""
    parsed_df = objects.filter(F.col("object_key").startswith(prefix)).withColumn(
        "records", _parse_records({"source": "string"})
    )
    partition_cols = [
        value.alias(name)
        for name, value in parse_partition_values(F.get("records.source", 0)).items()
    ]
    return parsed_df.select(
        "object_key",
        *partition_cols,
        _size_bytes(),
        F.array_size("records").alias("article_count"),
    )


def _size_bytes() -> Column:
    return F.octet_length("body").cast("bigint").alias("size_bytes")


def _parse_records(members: Schema) -> Column:
    body = F.col("body")
    # Newlines inside JSON values are always escaped, so any literal newline is a record delimiter.
    as_array = F.concat(
        F.lit("["),
        F.replace(F.btrim(body, F.lit("\n")), F.lit("\n"), F.lit(",")),
        F.lit("]"),
    )
    is_json_lines = F.col("object_key").rlike(
        _BRONZE_PART_FILE_PATTERN
    ) & body.startswith("{")
    return let(
        F.when(is_json_lines, as_array).otherwise(body),
        lambda text: parse_json_array(text, members),
    )
