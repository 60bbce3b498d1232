"""Helpers for running NumPy and Arrow code on size-bounded record batches and aggregating counts across tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from broadsheet.llm.documents import sanitized_text
from broadsheet.schemas import Schema, to_ddl
from broadsheet.session import configure_session

# Small enough that the arrays derived from a slice fit in the CPU cache.
SLICE_BYTES = 256 << 10
# A slice has at most 2 ** ROW_BITS rows.
ROW_BITS = 12
ACCUMULATOR_BLOCK_SIZE = 8192
BLOCKS_PER_SUM = 1024

ComputeColumns = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `slice_bytes` bytes of `column`. An oversized value is never split."""
    for batch in filter(len, batches):
        row_costs = pc.binary_length(batch[column]).to_numpy() + (
            slice_bytes >> ROW_BITS
        )
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(row_costs, dtype=np.int64) // slice_bytes))
            + 1
        )
        for begin, end in pairwise([0, *boundaries, len(batch)]):
            yield batch.slice(begin, end - begin)


def map_texts(
    docs_df: DataFrame,
    compute: ComputeColumns,
    result_schema: Schema,
    passthrough_cols: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `compute` to full texts, returning one row per document: `passthrough_cols`, then `result_schema`.

    A result column replaces a passthrough column of the same name. All other columns are pruned.
    """
    configure_session(docs_df.sparkSession)
    retained_cols = [name for name in passthrough_cols if name not in result_schema]
    schema = StructType(
        [
            *docs_df.select(*retained_cols).schema,
            *StructType.fromDDL(to_ddl(result_schema)),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "_text", slice_bytes):
            yield pa.record_batch(
                [*batch.columns[:-1], *compute(batch["_text"])], schema=arrow_schema
            )

    return docs_df.select(*retained_cols, sanitized_text().alias("_text")).mapInArrow(
        process_partition, schema
    )


def aggregate_counts(
    values_df: DataFrame,
    update_counts: Callable[[np.ndarray, pa.Array], None],
    size: int,
) -> np.ndarray:
    """Aggregate a single-column DataFrame into an array of `size` counters, which `update_counts` updates in place.

    Each task fills its own array. These are summed block by block in two stages, so that group sizes grow with
    at most a thousandth of the task count, and only the final array is collected to the driver.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for batch in slice_batches(batches, "value"):
            update_counts(totals, batch["value"])
        blocks = {
            begin: totals[begin : begin + ACCUMULATOR_BLOCK_SIZE]
            for begin in range(0, size, ACCUMULATOR_BLOCK_SIZE)
        }
        if nonzero_blocks := [
            {"begin": begin, "cells": counts.tobytes()}
            for begin, counts in blocks.items()
            if counts.any()
        ]:
            yield pa.RecordBatch.from_pylist(nonzero_blocks)

    def sum_blocks(blocks: pa.Table) -> pa.Table:
        counts = sum(
            np.frombuffer(block.as_py(), np.int64) for block in blocks["cells"]
        )
        return pa.table({"begin": blocks["begin"][:1], "cells": [counts.tobytes()]})

    configure_session(values_df.sparkSession)
    schema = "begin bigint, cells binary"
    partial_counts_df = values_df.toDF("value").mapInArrow(count_partition, schema)
    bucketed_df = partial_counts_df.withColumn(
        "team", F.floor(F.spark_partition_id() / BLOCKS_PER_SUM)
    )
    subtotals_df = bucketed_df.groupBy("begin", "team").applyInArrow(sum_blocks, schema)
    result = np.zeros(size, np.int64)
    for begin, counts in (
        subtotals_df.groupBy("begin").applyInArrow(sum_blocks, schema).collect()
    ):
        result[begin : begin + ACCUMULATOR_BLOCK_SIZE] = np.frombuffer(counts, np.int64)
    return result


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of a list array and the offsets of each list."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value for each segment of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
