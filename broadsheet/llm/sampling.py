"""Bounded, deterministic sampling of labelled rows for classifier training."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.batches import ComputeColumns, map_texts
from broadsheet.operators.ranking import deduplicate_by_key, top_n_rows
from broadsheet.schemas import Schema

MAX_CLASSES = 1000
_HASH_BUCKETS = 1 << 40


def class_sizes(df: DataFrame) -> dict:
    """Return the row count for each `label`, ordered by label."""
    sizes = df.groupBy("label").count().orderBy("label").take(MAX_CLASSES + 1)
    if len(sizes) > MAX_CLASSES:
        raise ValueError(
            f"A classifier tells at most {MAX_CLASSES} classes apart, but the labels have more."
        )
    return dict(sizes)


def stratified_sample(
    df: DataFrame, sizes: dict, per_class: int, spare: float = 0
) -> DataFrame:
    """Sample up to `per_class` distinct rows per `label` by hash, so the result is independent of partitioning.

    Each class is prefiltered to about `per_class + spare` rows, so only the sample is shuffled. Duplicate rows
    pass or fail the filter together; use `balanced_sample` if `sizes` would include many duplicates.
    """
    if not sizes:
        return df
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_BUCKETS))
    thresholds = [
        F.lit(value)
        for label, size in sizes.items()
        for value in (label, _HASH_BUCKETS * (per_class + spare) / size)
    ]
    candidates = df.filter(
        row_hash < F.create_map(*thresholds)[F.col("label")]
    ).distinct()
    return top_n_rows(candidates, per_class, [row_hash, *df.columns], ["label"]).drop(
        "position"
    )


def balanced_sample(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample an equal share of `sample_size` distinct rows per `label`, or all available, regardless of duplicates."""
    sizes = class_sizes(df.select("label", F.xxhash64(*df.columns)).distinct())
    per_class = max(sample_size // max(len(sizes), 1), 1)
    # This margin keeps the probability of the prefilter undersampling a class below one in a billion.
    return stratified_sample(df, sizes, per_class, spare=8 * per_class**0.5 + 32)


def binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`. Nulls and other values are ignored, and conflicts resolve to 1."""
    int_labels = labels.select("doc_id", F.col("label").try_cast("int").alias("label"))
    return (
        int_labels.filter("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def join_texts(sample: DataFrame, docs: DataFrame, join_key: str) -> DataFrame:
    """Join `text` onto a broadcast sample, bounded by `stratified_sample`, keeping the minimum text per key."""
    return deduplicate_by_key(
        docs.select(join_key, "text").join(F.broadcast(sample), join_key),
        [join_key],
        ["text"],
    )


def featurize_sample(
    sample: DataFrame, featurize: ComputeColumns, schema: Schema, carry: Sequence[str]
) -> DataFrame:
    """Return a sample's `carry` columns and features, with a content hash (`lot`) for deterministic ordering.

    Examples are deduplicated first, so a heavily repeated text neither skews one task nor dominates training.
    """
    columns = list(dict.fromkeys(["text", *carry]))
    distinct = (
        sample.select(*columns).distinct().withColumn("lot", F.xxhash64(*columns))
    )
    repartitioned = distinct.repartition(
        sample.sparkSession.sparkContext.defaultParallelism, "lot"
    )
    return map_texts(repartitioned, featurize, schema, ["lot", *carry])


def collect_examples(
    sample: DataFrame, featurize: ComputeColumns, schema: Schema, carry: Sequence[str]
) -> pa.Table:
    """Collect the output of `featurize_sample` as an Arrow table sorted by content hash."""
    return featurize_sample(sample, featurize, schema, carry).toArrow().sort_by("lot")


def class_prior_weights(classes: np.ndarray, sizes: dict) -> np.ndarray:
    """Return sample weights with mean 1 that restore the class proportions from before sampling."""
    labels, label_indices, counts = np.unique(
        classes, return_inverse=True, return_counts=True
    )
    totals = np.array([sizes[label] for label in labels.tolist()])
    return (totals / counts * len(classes) / max(totals.sum(), 1))[label_indices]
