"""Join optimizations: broadcasting small lookup tables, salting skewed keys and prefiltering large tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 1024
MAX_BROADCAST_BYTES = 32 << 20
MAX_BROADCAST_ROWS = 100_000
# A key hash takes 8 bytes regardless of key length.
MAX_BROADCAST_HASHES = MAX_BROADCAST_BYTES // 8


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup table is within the size limits; larger tables use a shuffle join.

    Without the hint, Spark shuffles the other side whenever it has no statistics, as for data created in Python.
    """
    sizes = lookup.selectExpr("octet_length(to_json(struct(*))) as bytes").take(
        MAX_BROADCAST_ROWS + 1
    )
    is_small = (
        len(sizes) <= MAX_BROADCAST_ROWS
        and sum(row.bytes for row in sizes) <= MAX_BROADCAST_BYTES
    )
    return F.broadcast(lookup) if is_small else lookup


def salted_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], spread_by: str, how: str
) -> DataFrame:
    """Join `df` to `lookup` on a salted, null-safe join key. `lookup` must have one row per key.

    The salt is derived from a hash of the `spread_by` column. Each lookup row is replicated only to the salts
    its key uses, so a rare key costs one copy. `df` is scanned twice; pass it materialized.
    """
    salt = F.pmod(F.xxhash64(spread_by), F.lit(SALT_BUCKETS))
    salted = df.withColumns({"_key": F.struct(*key), "_salt": salt})
    keyed_lookup = lookup.withColumn("_key", F.struct(*key)).drop(*key)
    replicated_lookup = (
        salted.select("_key", "_salt").distinct().join(keyed_lookup, "_key")
    )
    return salted.join(replicated_lookup, ["_key", "_salt"], how).drop("_key", "_salt")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, row_count: int, key: Sequence[str]
) -> DataFrame:
    """Filter `df` to rows that may match `keys_df`, which must be materialized and have `row_count` rows.

    A plain join shuffles all of `df`, however small `keys_df` is. If the key hashes fit the broadcast limit,
    they are broadcast to filter the scan; otherwise `df` is returned unchanged.
    """
    if row_count > MAX_BROADCAST_HASHES:
        return df
    return _join_by_hash(df, keys_df, key, "left_semi")


def prefilter_complement(
    df: DataFrame, keys_df: DataFrame, row_count: int, key: Sequence[str]
) -> DataFrame:
    """Return the rows that `prefilter_by_keys` excludes, also without a shuffle. None has a key in `keys_df`."""
    if row_count > MAX_BROADCAST_HASHES:
        return df.limit(0)
    return _join_by_hash(df, keys_df, key, "left_anti")


def _join_by_hash(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    hashes = F.broadcast(keys_df.select(F.xxhash64(*key).alias("_hash")))
    return df.join(hashes, F.xxhash64(*key) == F.col("_hash"), how)


def filter_new_records(
    incoming: DataFrame, row_count: int, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of `incoming` whose key is not in `existing`. `incoming` must be materialized."""
    return incoming.join(
        prefilter_by_keys(existing.select(*key), incoming, row_count, key),
        list(key),
        "left_anti",
    )
