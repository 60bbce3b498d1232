"""Readers for the input tables, each stored in the data directory as a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from broadsheet.schemas import INPUT_TABLES, Schema, to_ddl
from broadsheet.session import configure_session
from broadsheet.sources import files

# Tasks read whole row groups, so a table with fewer bytes per core than this may leave most cores idle.
SMALL_TABLE_BYTES_PER_CORE = 8 << 20
# Spark's estimated cost of opening a file, used when packing files into tasks.
FILE_COST_BYTES = 4 << 20
MICRO_BATCH_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    return (
        configure_session(spark)
        .read.schema(to_ddl(INPUT_TABLES[name]))
        .parquet(table_path(data_dir, name))
    )


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table for parsing or cleaning, repartitioning it across all cores if it is small."""
    return repartition_if_small(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream. This is the streaming equivalent of `read_text_table`."""
    path = table_path(data_dir, name)
    return repartition_if_small(stream_parquet(spark, path, INPUT_TABLES[name]), path)


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small table across all cores by its first column. Larger tables are not shuffled."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    is_small = files.is_smaller_than(
        spark, path, num_cores * SMALL_TABLE_BYTES_PER_CORE, FILE_COST_BYTES
    )
    return df.repartition(num_cores, df.columns[0]) if is_small else df


def file_stream(
    spark: SparkSession, schema: Schema, max_files: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes files oldest first, in micro-batches limited by size or `max_files`."""
    # By default Spark skips late-arriving files that are more than a week older than the newest file.
    reader = (
        configure_session(spark)
        .readStream.schema(to_ddl(schema))
        .option("maxFileAge", "36500d")
    )
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option(
        "maxBytesPerTrigger",
        spark.sparkContext.defaultParallelism * MICRO_BATCH_BYTES_PER_CORE,
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: Schema, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a stream."""
    # The file source requires a directory or a glob, and this glob also matches a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return file_stream(spark, schema, max_files).parquet(
        f"{parent}{separator}{{{name}}}"
    )
