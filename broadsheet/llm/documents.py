"""Table schemas, readers, and text and join helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.schemas import to_ddl
from broadsheet.session import configure_session
from broadsheet.sources.inputs import repartition_if_small, table_path
from broadsheet.workspace import materialize_measured

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
TABLE_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}
MAX_BROADCAST_BYTES = 32 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its predefined schema."""
    return (
        configure_session(spark)
        .read.schema(to_ddl(TABLE_SCHEMAS[name]))
        .parquet(table_path(data_dir, name))
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning if the input files are too small to use every core."""
    return repartition_if_small(
        read_table(spark, data_dir, "documents"), table_path(data_dir, "documents")
    )


def select_document_columns(docs: DataFrame) -> DataFrame:
    """Select and cast the `documents` columns, dropping extras that could collide with an operator's own columns."""
    return docs.select(
        *[
            F.col(name).cast(dtype).alias(name)
            for name, dtype in DOCUMENT_SCHEMA.items()
        ]
    )


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by the empty string and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def row_key() -> Column:
    """Build a composite key that handles null and duplicate ids. Only rows with the same id and text share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise one side of a join and add a broadcast hint if its measured size is within `MAX_BROADCAST_BYTES`."""
    materialized, (size_bytes,) = materialize_measured(
        df, F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))
    )
    return (
        F.broadcast(materialized)
        if (size_bytes or 0) <= MAX_BROADCAST_BYTES
        else materialized
    )


def anti_join_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose `key` is not in the single-column `excluded_keys`.

    No text is shuffled if the keys are small enough to broadcast.
    """
    return docs.join(
        broadcast_if_small(excluded_keys.toDF("_unwanted")),
        key == F.col("_unwanted"),
        "left_anti",
    )
