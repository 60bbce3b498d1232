"""Queries that run each corpus operator on the full tables in a data directory. Each takes `(spark, data_dir)`.

Classifiers train on 80% of the documents and flag the rest as `held_out` for evaluation. Tokenizer files are
loaded from the directory set in the `TOKENIZER_DIR` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm.decontamination import detect_contamination
from broadsheet.llm.documents import read_documents, read_table
from broadsheet.llm.exact_dedup import DedupIndex
from broadsheet.llm.language_id import fit_language_model, identify_languages
from broadsheet.llm.licenses import join_distinct_labels, scan_licenses
from broadsheet.llm.piece_model import load_piece_model
from broadsheet.llm.pieces import encode_documents
from broadsheet.llm.quality import fit_quality_model, score_quality
from broadsheet.llm.simhash import near_duplicate_groups
from broadsheet.llm.token_shards import read_token_shards, write_token_shards
from broadsheet.llm.toxicity import fit_toxicity_model, score_toxicity
from broadsheet.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_rule_table
from broadsheet.sources.inputs import table_path
from broadsheet.workspace import new_workspace_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_ID = 1
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 3
MIN_QUALITY, MIN_TOXICITY = 0.3, 0.5
# Maps phrases to labels. Every occurrence is reported, regardless of context.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest id in its connected component of near duplicates."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token ids and decoded text."""
    model = load_piece_model(tokenizer_file(PIECE_MODEL))
    return encode_documents(
        read_documents(spark, data_dir), model, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality. `predicted` is 1 at or above `MIN_QUALITY`."""
    docs = read_documents(spark, data_dir)
    model = fit_quality_model(docs, _read_training_labels(spark, data_dir, "quality"))
    return _with_prediction(score_quality(docs, model), MIN_QUALITY)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with altered numbers, names and units."""
    return detect_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to Huffman-coded shards, then read them back for each document's offset and checksum."""
    shard_dir = new_workspace_path(spark, "token-shards")
    write_token_shards(
        read_documents(spark, data_dir),
        shard_dir,
        tokenizer_file(WORD_TOKENIZER),
        EOS_ID,
    )
    return read_token_shards(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where `BASE_PHRASES` occur in each document, with the labels of matching phrases and signature rules."""
    return scan_licenses(read_documents(spark, data_dir), phrases=BASE_PHRASES).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        join_distinct_labels("phrases.label").alias("base_labels"),
        join_distinct_labels("phrases.label", "detections.label").alias("labels"),
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic. `predicted` is 1 at or above `MIN_TOXICITY`."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic"), may_teach=~_is_held_out()
    )
    return _with_prediction(score_toxicity(docs, model), MIN_TOXICITY)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page, propagating blocks through redirects and canonical links."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and size of each document's exact-duplicate group, ignoring whitespace differences."""
    dedup_index = DedupIndex(spark, new_workspace_path(spark, "exact-dedup"))
    dedup_index.catch_up(table_path(data_dir, "documents"))
    return dedup_index.verdicts().select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _read_training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", F.col(name).alias("label"))
    )


def _with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
