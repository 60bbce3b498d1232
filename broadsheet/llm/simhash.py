"""Near-duplicate detection with SimHash, using an exact, tiled Hamming distance comparison.

Fingerprints are sorted by popcount and split into tiles. Two tiles are compared pairwise with XOR and popcount,
unless their popcounts differ by more than the radius, in which case no pair can match and they are skipped.

Comparing all tile pairs would still be quadratic in the corpus size, so distinct fingerprints are first bucketed
under several bit masks, such that any two within the radius share at least one bucket. Bucket size stays constant
as the corpus grows. Oversized buckets are split by popcount into panels, and panel pairs run in separate tasks.
No matches are lost, and each task returns a spanning forest instead of its full edge list.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from broadsheet.llm.batches import map_texts
from broadsheet.llm.components import connected_components
from broadsheet.llm.documents import (
    DOCUMENT_SCHEMA,
    select_document_columns,
    broadcast_if_small,
    row_key,
    anti_join_keys,
)
from broadsheet.operators.joins import salted_join
from broadsheet.operators.ranking import deduplicate_by_key
from broadsheet.workspace import (
    materialize,
    materialize_with_count,
    materialize_measured,
)

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 15
# The XOR of two tiles fits in the CPU cache. The average bucket is half the size of a panel.
TILE_ROWS = 256
PANEL_ROWS = 4096


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of its XXH64 shingle hashes, counting duplicates.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than `shingle_words` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    return pa.array(
        [
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        pa.int64(),
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    ).astype(">u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for offset in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[offset : offset + SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    panel_rows: int = PANEL_ROWS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `radius`.

    Returns one row per input row: `doc_id`, `fingerprint` (signed), `component_id` (the group's minimum id),
    `leads` (whether this row is that representative) and `row_key`. Only `doc_id` and the full `text` are read.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Null ids sort last. Rows that
    share an id are grouped by their own texts; within a group, ties are broken by text hash, so only exact
    duplicates can both have `leads` set. `panel_rows` limits the work per task and does not affect the result.
    """
    keyed = docs.select(row_key().alias("row_key"), "text")
    fingerprints = map_texts(
        keyed,
        lambda texts: [compute_fingerprints(texts, shingle_words)],
        {"fingerprint": "long"},
        ["row_key"],
    )
    fingerprints = materialize(fingerprints)
    sort_key = F.struct(
        F.isnull("row_key.doc_id").alias("nameless"),
        "row_key.doc_id",
        "row_key.text_hash",
    )
    nodes, num_nodes = materialize_with_count(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("node"))
    )

    def build_forest(panel_pair: pa.Table) -> pa.Table:
        return _spanning_forest(panel_pair, radius)

    panel_pairs = _assign_panel_pairs(
        _assign_buckets(nodes, math.ceil(2 * max(num_nodes, 1) / panel_rows), radius),
        radius,
        panel_rows,
    )
    edge_schema = nodes.selectExpr("node", "node as root").schema
    edges = panel_pairs.groupBy("shelf", "lower_panel", "upper_panel").applyInArrow(
        build_forest, edge_schema
    )
    representatives = nodes.join(connected_components(edges), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("leader")
    )
    return salted_join(
        fingerprints, representatives, ["fingerprint"], "row_key", "inner"
    ).select(
        "row_key.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("leads"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep one representative row per group from `near_duplicate_groups`, even if it has exact duplicates.

    Extra columns are dropped.
    """
    docs = select_document_columns(docs)
    key_counts = (
        near_duplicate_groups(docs, shingle_words, radius)
        .groupBy("row_key", "leads")
        .count()
    )
    duplicate_keys, (num_duplicated_representatives,) = materialize_measured(
        key_counts.filter("not leads or count > 1"), F.count_if("leads")
    )
    unique_docs = anti_join_keys(docs, row_key(), duplicate_keys.select("row_key"))
    if not num_duplicated_representatives:
        return unique_docs
    duplicated_representatives = docs.withColumn("row_key", row_key()).join(
        broadcast_if_small(duplicate_keys.filter("leads")), "row_key", "left_semi"
    )
    return unique_docs.unionByName(
        deduplicate_by_key(
            duplicated_representatives, ["row_key"], list(DOCUMENT_SCHEMA)
        ).drop("row_key")
    )


def bucket_masks(num_buckets: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius are equal under at least one mask.

    The bits are split into blocks. `radius` differing bits affect at most `radius` blocks, so each mask covers one
    combination of all but `radius` blocks. The block count grows until a mask is wide enough to fill buckets evenly.
    """
    if not 0 <= radius < FINGERPRINT_BITS // 2:
        raise ValueError(
            f"The radius must lie between 0 and {FINGERPRINT_BITS // 2 - 1}."
        )
    num_blocks = radius + 1
    while (
        num_blocks < FINGERPRINT_BITS
        and FINGERPRINT_BITS * (num_blocks - radius) // num_blocks
        < num_buckets.bit_length() + 3
    ):
        num_blocks += 1
    block_masks = [
        (1 << FINGERPRINT_BITS * (block + 1) // num_blocks)
        - (1 << FINGERPRINT_BITS * block // num_blocks)
        for block in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(block_masks, num_blocks - radius)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _assign_buckets(nodes: DataFrame, num_buckets: int, radius: int) -> DataFrame:
    """Emit one row per fingerprint and mask, with its bucket id (`shelf`) and popcount (`ones`)."""
    bucket_ids = [
        F.pmod(
            F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit(mask))), F.lit(num_buckets)
        )
        + mask_index * num_buckets
        for mask_index, mask in enumerate(bucket_masks(num_buckets, radius))
    ]
    return nodes.select(
        "*",
        F.explode(F.array(*bucket_ids)).alias("shelf"),
        F.bit_count("fingerprint").alias("ones"),
    )


def _assign_panel_pairs(bucketed: DataFrame, radius: int, panel_rows: int) -> DataFrame:
    """Assign each fingerprint to a panel and pair it with every panel that has popcounts within the radius.

    Only oversized buckets are split. Any other bucket is a single panel that is compared with itself.
    """
    bucket_window = Window.partitionBy("shelf")
    cumulative_counts = {
        name: F.sum("count").over(
            bucket_window.orderBy("ones").rangeBetween(
                Window.unboundedPreceding, upper_bound
            )
        )
        for name, upper_bound in (
            ("out_of_reach", -radius - 1),
            ("lighter", -1),
            ("in_reach", radius),
            ("on_shelf", FINGERPRINT_BITS),
        )
    }
    layout = (
        bucketed.groupBy("shelf", "ones")
        .count()
        .withColumns(cumulative_counts)
        .filter(F.col("on_shelf") > panel_rows)
    )
    single_panel_defaults = {"out_of_reach": 0, "lighter": 0, "in_reach": 1, "count": 1}
    with_layout = bucketed.join(
        broadcast_if_small(layout), ["shelf", "ones"], "left"
    ).fillna(single_panel_defaults)
    with_panels = with_layout.selectExpr(
        "shelf",
        "fingerprint",
        "node",
        f"(lighter + pmod(xxhash64(fingerprint, shelf), count)) div {panel_rows} as panel",
        f"explode(sequence(out_of_reach div {panel_rows}, (in_reach - 1) div {panel_rows})) as partner",
    )
    pair_columns = {
        "lower_panel": F.least("panel", "partner"),
        "upper_panel": F.greatest("panel", "partner"),
    }
    return with_panels.withColumns(pair_columns).drop("partner")


def _spanning_forest(panel_pair: pa.Table, radius: int) -> pa.Table:
    """Compare two panels, or one with itself, and link each node to the minimum node of its local component."""
    panel_pair = panel_pair.sort_by("node")
    fingerprints = panel_pair["fingerprint"].to_numpy().view(np.uint64)
    panels = panel_pair["panel"].to_numpy()
    lower = panel_pair["lower_panel"][0].as_py()
    upper = panel_pair["upper_panel"][0].as_py()
    roots = np.arange(len(fingerprints))
    for left, right in tile_pairs(
        np.bitwise_count(fingerprints), panels == lower, panels == upper, radius
    ):
        matches = np.flatnonzero(
            np.bitwise_count(fingerprints[left, None] ^ fingerprints[right]) <= radius
        )
        _union_sets(roots, left[matches // len(right)], right[matches % len(right)])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {
            "node": panel_pair["node"].take(non_roots),
            "root": panel_pair["node"].take(roots[non_roots]),
        }
    )


def tile_pairs(
    popcounts: np.ndarray, left_mask: np.ndarray, right_mask: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each (left, right) tile pair whose popcount ranges are within the radius."""
    order = np.argsort(popcounts, kind="stable")
    popcounts = popcounts.astype(np.int64)
    left_tiles, right_tiles = (
        [rows[start : start + TILE_ROWS] for start in range(0, len(rows), TILE_ROWS)]
        for rows in (order[left_mask[order]], order[right_mask[order]])
    )
    is_self_comparison = np.array_equal(left_mask, right_mask)
    for tile_index, left in enumerate(left_tiles):
        for right in right_tiles[tile_index if is_self_comparison else 0 :]:
            if (
                max(
                    popcounts[right[0]] - popcounts[left[-1]],
                    popcounts[left[0]] - popcounts[right[-1]],
                )
                <= radius
            ):
                yield left, right


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each row pair in place. On entry and exit, `roots` maps each row to its set's minimum row."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
