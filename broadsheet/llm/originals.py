"""Deduplicate labelled texts so that repeated content doesn't skew statistics.

Near duplicates are identified by SimHash, at a Hamming distance too large for the bucketing in `simhash`. Candidate
pairs come from shared MinHash LSH bands instead, which keeps the cost linear. A text is dropped only if it is a
confirmed duplicate; the rare pair that is never compared counts as two texts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.batches import map_texts
from broadsheet.llm.documents import broadcast_if_small, row_key
from broadsheet.llm.features import MIX_64, hash_words
from broadsheet.llm.simhash import compute_fingerprints
from broadsheet.operators.joins import salted_join
from broadsheet.operators.ranking import deduplicate_by_key, top_n_rows
from broadsheet.workspace import materialize

SHINGLE_WORDS = 3
# Texts with a shingle Jaccard similarity of 0.7 share at least one band with 99.5% probability.
BANDS, HASHES_PER_BAND = 8, 2
# Each text is compared with at most this many representatives per LSH bucket.
MAX_REPRESENTATIVES = 32


def deduplicate_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_distance: int
) -> DataFrame:
    """Return `text` and `label` for the documents in `labels` (one row per `doc_id`), deduplicated per label.

    When same-label texts are found within a SimHash distance of `max_distance` bits, a hash decides which to keep.
    """
    docs = docs.select("doc_id", "text", row_key().alias("row_key"))
    texts = docs.join(broadcast_if_small(labels), "doc_id").withColumn(
        "lot", F.xxhash64("text", "label")
    )
    sketches = map_texts(
        texts,
        _compute_sketches,
        {"fingerprint": "long", "bands": "array<long>"},
        ["row_key", "label", "lot"],
    )
    distinct = materialize(
        deduplicate_by_key(
            sketches.groupBy(*sketches.columns).count(), ["lot"], ["row_key"]
        )
    )
    retained = distinct.join(
        _find_near_duplicates(distinct, max_distance), "lot", "left_anti"
    ).select("row_key", "label", "count")

    # Only rows with the same id and text still need a shuffle to deduplicate.
    retained_docs = docs.join(broadcast_if_small(retained), "row_key")
    deduplicated = deduplicate_by_key(
        retained_docs.filter("count > 1"), ["row_key"], ["label"]
    )
    return (
        retained_docs.filter("count = 1")
        .unionByName(deduplicated)
        .select("text", "label")
    )


def _find_near_duplicates(sketches: DataFrame, max_distance: int) -> DataFrame:
    """Return the content hash (`lot`) of each text within `max_distance` of a representative with a lower hash."""

    def is_duplicate_of(representative: Column) -> Column:
        distance = F.bit_count(
            representative["fingerprint"].bitwiseXOR(F.col("fingerprint"))
        )
        return (representative["lot"] < F.col("lot")) & (distance <= max_distance)

    bands = F.transform("bands", lambda band: F.xxhash64(band, "label"))
    banded = sketches.select("lot", "fingerprint", F.explode(bands).alias("band"))
    top_by_band = top_n_rows(banded, MAX_REPRESENTATIVES, ["lot"], ["band"]).groupBy(
        "band"
    )
    representatives = top_by_band.agg(
        F.collect_list(F.struct("lot", "fingerprint")).alias("leaders")
    ).filter("size(leaders) > 1")
    candidates = salted_join(banded, representatives, ["band"], "lot", "inner")
    return candidates.filter(F.exists("leaders", is_duplicate_of)).select("lot")


def _compute_sketches(texts: pa.Array) -> list[pa.Array]:
    """Compute the SimHash fingerprint and MinHash bands of each text."""
    rows, word_hashes = hash_words(pc.utf8_lower(texts))
    shingles = word_hashes.copy()
    for offset in range(1, SHINGLE_WORDS):
        shingles *= MIX_64
        shingles[:-offset] += word_hashes[offset:] * (rows[offset:] == rows[:-offset])
    nonempty_rows, row_starts = np.unique(rows, return_index=True)
    bands = np.zeros((len(texts), BANDS), np.uint64)
    for band in np.repeat(np.arange(BANDS), HASHES_PER_BAND):
        shingles = (shingles ^ shingles >> 32) * MIX_64
        bands[nonempty_rows, band] = bands[
            nonempty_rows, band
        ] * MIX_64 + np.minimum.reduceat(shingles, row_starts)
    band_lists = pa.FixedSizeListArray.from_arrays(bands.view(np.int64).ravel(), BANDS)
    return [compute_fingerprints(texts, SHINGLE_WORDS), band_lists]
