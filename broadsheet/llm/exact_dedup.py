"""Incremental exact deduplication of a document directory, using stateful streaming with only DataFrame operations.

The first stream reads each new file once and records a digest and a locator (file and row) per document. The second
keeps one state entry per digest in RocksDB: the id and locator of the first document with that digest, and a count.
There is no watermark, so state never expires. When a later document matches an entry, both texts are fetched by
locator and compared byte for byte to rule out a hash collision. No text is kept in the state store.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from broadsheet.llm.documents import (
    DOCUMENT_SCHEMA,
    select_document_columns,
    anti_join_keys,
)
from broadsheet.operators.joins import prefilter_by_keys, salted_join
from broadsheet.schemas import to_ddl
from broadsheet.sources.inputs import stream_parquet
from broadsheet.sources.table import Table
from broadsheet.streaming.runner import run_stream
from broadsheet.workspace import materialize, materialize_with_count, new_workspace_path

TEXT_SCHEMA = {"doc_id": "bigint", "text": "string"}
_LOCATOR_TYPE = "struct<file: string, row: bigint>"
# `variant` is set only on a hash collision. It holds normalised text that differs from the digest's first document.
INDEX_ENTRY_SCHEMA = {
    "doc_id": "bigint",
    "locator": _LOCATOR_TYPE,
    "digest": "string",
    "first_id": "bigint",
    "first_locator": _LOCATOR_TYPE,
    "variant": "string",
    "batch": "bigint",
}
# Duplicates of a text are compared in buckets of about this size, with the first text replicated to each bucket.
DUPLICATES_PER_BUCKET = 64
MAX_BUCKETS = 1 << 16


def normalised_text() -> Column:
    """Collapse ASCII whitespace runs in `text` to one space and treat null as empty. The regex skips single spaces."""
    return F.regexp_replace(F.coalesce("text", F.lit("")), r"\s(?:\s+|(?<! ))", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def row_locator() -> Column:
    """Return the source file path and row index of a row read from Parquet."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


@dataclass(frozen=True)
class DedupIndex:
    """Persistent index of duplicate documents, stored with the streaming state in `folder`.

    Ingested files must stay in place, since they are re-read to verify later hash matches. After a crash,
    `catch_up` resumes from its checkpoints without writing duplicate entries.
    """

    spark: SparkSession
    folder: str
    digest: Callable[[Column], Column] = sha256

    @property
    def entries(self) -> Table:
        """One row per document, with the stable id and locator of the first document with the same digest."""
        return Table(
            self.spark,
            f"{self.folder}/entries",
            INDEX_ENTRY_SCHEMA,
            partition_by=["batch"],
        )

    def catch_up(self, documents_path: str) -> None:
        """Ingest the Parquet files (`doc_id`, `text`) added to `documents_path` since the last call."""
        digests = stream_parquet(self.spark, documents_path, TEXT_SCHEMA).select(
            self.digest(normalised_text()).alias("digest"),
            F.current_timestamp().alias("seen_at"),
            "doc_id",
            row_locator().alias("locator"),
        )
        writer = digests.writeStream.option(
            "checkpointLocation", f"{self.folder}/reading"
        ).trigger(availableNow=True)
        writer.start(f"{self.folder}/sightings", "parquet").awaitTermination()

        digest_stream = self.spark.readStream.schema(digests.schema).option(
            "maxFileAge", "36500d"
        )
        digest_stream = digest_stream.parquet(f"{self.folder}/sightings")
        first_seen = F.min(F.struct("seen_at", "doc_id", "locator"))
        state = digest_stream.groupBy("digest").agg(
            first_seen.alias("first"), F.count("*").alias("copies")
        )
        run_stream(
            digest_stream.unionByName(state, allowMissingColumns=True),
            self.folder,
            self._record,
        )

    def verdicts(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `locator` for every ingested row.

        Among identical texts of any length, the row with the lowest id is kept, regardless of arrival order. Null
        texts equal empty ones, and null ids sort last. For duplicate rows, only the first in file order is kept.
        """
        entries = self.entries.read()
        group_keys = ["first_locator", "variant"]
        canonical_row = F.min(F.struct(F.isnull("doc_id"), "doc_id", "locator"))
        groups = entries.groupBy(*group_keys).agg(
            canonical_row.alias("keeper"), F.count("*").alias("group_size")
        )
        return salted_join(entries, groups, group_keys, "locator", "inner").selectExpr(
            "doc_id",
            "keeper.doc_id as keep_id",
            "group_size",
            "locator = keeper.locator as kept",
            "digest",
            "locator",
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write index entries for a micro-batch of new digest records and the state rows they updated."""
        batch_df = materialize(batch_df)
        new_rows = batch_df.filter("copies is null").select(
            "digest", "doc_id", "locator"
        )
        state_updates = batch_df.filter("copies is not null").selectExpr(
            "digest",
            "first.doc_id as first_id",
            "first.locator as first_locator",
            "copies",
        )
        matched = materialize(
            salted_join(new_rows, state_updates, ["digest"], "locator", "inner")
        )
        is_first = F.col("locator") == F.col("first_locator")
        verified = matched.filter(is_first).unionByName(
            _verify_hash_matches(matched.filter(~is_first)), allowMissingColumns=True
        )
        self.entries.replace_partitions(verified.withColumn("batch", F.lit(batch_id)))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs`, returning the rows that `DedupIndex.verdicts` marks as kept. Extra columns are dropped.

    Locators refer to files, so the documents are first staged in the shared workspace.
    """
    spark = docs.sparkSession
    work_dir = new_workspace_path(spark, "exact-dedup")
    staging_table = Table(spark, f"{work_dir}/texts", DOCUMENT_SCHEMA)
    index = DedupIndex(spark, work_dir)
    staging_table.append(select_document_columns(docs))
    index.catch_up(staging_table.path)
    return anti_join_keys(
        staging_table.read(),
        row_locator(),
        index.verdicts().filter("not kept").select("locator"),
    )


def _verify_hash_matches(matches: DataFrame) -> DataFrame:
    """Add `variant` to each hash match by comparing its text with the first document that has the same digest."""
    bucket_count = F.least(
        F.ceil(F.col("copies") / DUPLICATES_PER_BUCKET), F.lit(MAX_BUCKETS)
    )
    matches = matches.withColumn("lot", F.pmod(F.xxhash64("locator"), bucket_count))
    first_docs = matches.selectExpr(
        "first_locator as locator", "first_locator", "lot"
    ).distinct()
    lookups, lookup_count = materialize_with_count(
        matches.unionByName(first_docs, allowMissingColumns=True)
    )
    if not lookup_count:
        return matches.withColumn("variant", F.lit(None))

    texts = prefilter_by_keys(
        _read_located_texts(lookups), lookups, lookup_count, ["locator"]
    ).withColumn("text", normalised_text())
    missing_error = F.raise_error(
        F.concat(F.lit("A document is no longer at its place in "), "locator.file")
    )
    fetched = lookups.join(texts, "locator", "left").withColumn(
        "text", F.coalesce("text", missing_error)
    )
    is_candidate = F.col("locator") != F.col("first_locator")
    bucket_spec = Window.partitionBy("first_locator", "lot").orderBy(is_candidate)
    first_text = F.first("text").over(
        bucket_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    return fetched.withColumn(
        "variant", F.when(F.col("text") != first_text, F.col("text"))
    ).filter(is_candidate)


def _read_located_texts(lookups: DataFrame) -> DataFrame:
    """Read `locator` and `text` from only the files referenced by the locators in `lookups`."""
    files = lookups.select("locator.file").distinct().collect()
    # Spark reports files as URIs but treats input paths as globs, so decode and escape them.
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(row.file)) for row in files]
    return (
        lookups.sparkSession.read.schema(to_ddl(TEXT_SCHEMA))
        .parquet(*paths)
        .select(row_locator().alias("locator"), "text")
    )
