"""Skew-tolerant ranking, row numbering and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from broadsheet.workspace import materialize, materialize_with_count

Order = Sequence[Column | str]

MAX_ROWS_IN_ONE_WINDOW = 100_000


def top_n_rows(
    df: DataFrame, limit: int, order_by: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top `limit` rows of each group, or of the whole DataFrame, with a 1-based `position`.

    In both cases Spark applies the limit in each task before the shuffle, so for a skewed group the
    reducer reads at most `limit` rows per map task rather than the entire group.
    """
    if not within:
        df = df.orderBy(*order_by).limit(limit)
    position = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def deduplicate_by_key(df: DataFrame, key: Sequence[str], order_by: Order) -> DataFrame:
    """Keep the first row per key in sort order. Null keys are treated as equal."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def with_running_total(
    df: DataFrame,
    name: str,
    amount: Column,
    order_by: Order,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of `amount` per group, including the current row. Null keys form their own group.

    A plain window processes each group in a single task, so it is only used when the row count is small.
    """
    materialized_df, row_count = materialize_with_count(df)
    if row_count <= MAX_ROWS_IN_ONE_WINDOW:
        return materialized_df.withColumn(
            name, F.sum(amount).over(_cumulative_window(within, order_by))
        )
    return _with_partitioned_running_total(
        materialized_df, name, amount, order_by, within
    )


def with_row_number(
    df: DataFrame, order_by: Order, within: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Add a 1-based bigint row number within each group. Scales to groups of any size."""
    return with_running_total(df, name, F.lit(1), order_by, within)


def _cumulative_window(within: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _with_partitioned_running_total(
    df: DataFrame, name: str, amount: Column, order_by: Order, within: Sequence[str]
) -> DataFrame:
    """Compute running totals per range partition, then offset them by the totals of preceding partitions."""
    # Range boundaries are sampled, so materialize to ensure both reads see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    group_cols = [*within, "_slice"]
    offset = F.sum("_total").over(_cumulative_window(within, ["_slice"])) - F.col(
        "_total"
    )
    # Struct equality treats null fields as equal, which makes this join key null-safe.
    join_key = F.struct(*group_cols).alias("_slice")
    offsets = (
        partitioned.groupBy(*group_cols)
        .agg(F.sum(amount).alias("_total"))
        .select(join_key, offset.alias("_carried"))
    )
    total = F.sum(amount).over(_cumulative_window(["_slice"], order_by)) + F.col(
        "_carried"
    )
    return (
        partitioned.select(*df.columns, join_key)
        .join(offsets, "_slice")
        .select(*df.columns, total.alias(name))
    )
