"""Convert raw documents to token ids: language filtering, exact and near deduplication, decontamination, tokenization.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last return
the `documents` columns unchanged and drop any extra columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm.decontamination import drop_contaminated
from broadsheet.llm.documents import read_documents, read_table
from broadsheet.llm.exact_dedup import drop_exact_duplicates
from broadsheet.llm.language_id import fit_language_model, filter_by_language
from broadsheet.llm.piece_model import load_piece_model
from broadsheet.llm.pieces import encode_documents
from broadsheet.llm.queries import (
    MAX_DIFFERING_BITS,
    PIECE_MODEL,
    SHINGLE_WORDS,
    tokenizer_file,
)
from broadsheet.llm.simhash import drop_near_duplicates
from broadsheet.session import STARTUP_SETTINGS
from broadsheet.workspace import new_workspace_path


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the `lang` column and keep the documents it classifies confidently.

    Texts that are null, empty or contain no letters are dropped. Documents with a null `lang` are excluded from
    training but are still classified.
    """
    return filter_by_language(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the lowest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per SimHash cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece `ids`, token count and SHA-256 of the decoded text. Null text yields no ids."""
    model = load_piece_model(tokenizer_file(PIECE_MODEL))
    encoded_df = encode_documents(
        docs, model, carry=["doc_id", "lang", "source"], with_decoded=True
    )
    summary_columns = {
        "n_tokens": F.size("ids").cast("bigint"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded_df.withColumns(summary_columns).drop("decoded")


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage's output is written as Parquet under `out` and read back. `out` defaults to a new path in the shared
    directory.
    """
    out = out or new_workspace_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus of documents into token ids for training."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the output of each stage")
    arguments = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus pipeline")
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    run(session, arguments.data, arguments.out).agg(
        F.count("*").alias("documents"), F.sum("n_tokens")
    ).show()
