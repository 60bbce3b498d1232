"""Write and read shards of token ids, Huffman-coded using corpus-wide token frequencies.

The output folder contains three Parquet tables, so Spark commits each as a unit and readers can skip by `doc_id`:

- `code`: the code `length` of every `id` that occurs, which is enough to rebuild the canonical Huffman code.
- `shards`: one file per shard, with one row per document in ascending `doc_id` order. Each row has `n_tokens`, its
  token `offset` within the shard, and the `checkpoints` and `payload` described in `huffman`.
- `index`: the global token offset (`shard_start`) of each `shard`. It is written last and marks the output complete.
"""

import math
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from broadsheet.llm.batches import (
    to_binary_array,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    slice_batches,
    aggregate_counts,
)
from broadsheet.llm.huffman import HuffmanCode, code_lengths
from broadsheet.operators.joins import broadcast_if_small
from broadsheet.operators.ranking import with_running_total
from broadsheet.session import configure_session
from broadsheet.workspace import new_workspace_path

SHARD_SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens bigint, checkpoints array<bigint>, payload binary"
TEXT_SLICE_BYTES = 4 << 20
PAYLOAD_SLICE_BYTES = 2 << 20
# Max entries and word length of each worker's token cache. It keeps the first words seen, which are mostly frequent.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 1 << 20, 24
# Packed ids rarely repeat, so Parquet dictionary encoding would be wasted work.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}
# A tokenizer is treated as whitespace-insensitive if these texts give the same ids whole and word by word.
_WHITESPACE_PROBES = (
    " Two  words,\tin the\nlines of it.\r\n",
    "New York's 12 345 ( a\x0bb\x0cc ) e \u0301 ",
)


class _PackingTokenizer:
    """Tokenizes texts into packed ids. With a whitespace-insensitive tokenizer, each distinct word is encoded once."""

    def __init__(self, spark: SparkSession, path: str, eos_id: int):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._end_id = eos_id
        self.id_count = max(*tokenizer.get_vocab().values(), eos_id) + 1
        self.id_type = np.dtype(np.uint16 if self.id_count <= 1 << 16 else np.uint32)
        pack = self._packer(tokenizer)
        self._by_word = all(
            pack(probe) == b"".join(map(pack, probe.split()))
            for probe in _WHITESPACE_PROBES
        )
        # Python workers reuse their copy of a broadcast variable, so the word cache persists across tasks.
        self._per_worker = spark.sparkContext.broadcast((tokenizer, {}))

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        tokenizer, cache = self._per_worker.value
        pack = self._packer(tokenizer)

        def pack_and_cache(word: str) -> bytes:
            ids = pack(word)
            if len(cache) < REMEMBERED_WORDS and len(word) <= REMEMBERED_LENGTH:
                cache[word] = ids
            return ids

        if self._by_word:
            words = pc.ascii_split_whitespace(texts)
            encoded_words = words.flatten().dictionary_encode()
            distinct_words = encoded_words.dictionary.to_numpy(
                zero_copy_only=False
            ).tolist()
            packed_words = [
                cache.get(word) or pack_and_cache(word) for word in distinct_words
            ]
            data, offsets = flatten_bytes(
                pa.array(packed_words, pa.binary()).take(encoded_words.indices)
            )
            offsets = offsets[words.offsets]
        else:
            data, offsets = flatten_bytes(
                pa.array(map(pack, texts.to_pylist()), pa.binary())
            )
        offsets //= self.id_type.itemsize
        ids_with_eos = np.insert(data.view(self.id_type), offsets[1:], self._end_id)
        return [to_binary_array(ids_with_eos, offsets + np.arange(len(offsets)))]

    def _packer(self, tokenizer: Tokenizer) -> Callable[[str], bytes]:
        encode = tokenizer.encode
        typecode = self.id_type.char
        return lambda text: array(
            typecode, encode(text, add_special_tokens=False).ids
        ).tobytes()


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    ids_per_shard: int = 1 << 24,
    max_code_bits: int = 18,
) -> None:
    """Tokenize each full `text` using a `tokenizers` file, append `eos_id`, and write the shards to a new folder.

    Only `doc_id` and `text` are read. A null or empty text yields only `eos_id`, and documents are never split
    across shards. Null ids sort first, duplicate rows are preserved, and rows that share an id are ordered by token
    hash. Empty input produces empty tables. Raises an error if the folder already contains output.
    """
    spark = docs.sparkSession
    tokenizer = _PackingTokenizer(spark, tokenizer_path, eos_id)
    id_type = tokenizer.id_type
    # The Huffman code needs counts over all ids, and staging them is much cheaper than tokenizing twice.
    staging_path = new_workspace_path(spark, "token-ids")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    tokenized = map_texts(
        texts, tokenizer, {"ids": "binary"}, ["doc_id"], TEXT_SLICE_BYTES
    )
    tokenized.write.options(**_NO_DICTIONARY_OPTIONS).parquet(
        staging_path, compression="zstd"
    )
    staged = spark.read.schema(tokenized.schema).parquet(staging_path)

    def count_ids(counts: np.ndarray, packed: pa.Array) -> None:
        counts += np.bincount(
            flatten_bytes(packed)[0].view(id_type), minlength=len(counts)
        )

    counts = aggregate_counts(staged.select("ids"), count_ids, tokenizer.id_count)
    lengths = code_lengths(counts, max_code_bits)
    code = HuffmanCode(lengths)
    used_ids = np.flatnonzero(lengths)
    code_table = pa.table({"id": used_ids, "length": lengths[used_ids].astype(np.int8)})
    spark.createDataFrame(code_table).coalesce(1).write.parquet(f"{folder}/code")

    def pack_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in slice_batches(batches, "ids"):
            data, offsets = flatten_bytes(batch["ids"])
            offsets //= id_type.itemsize
            checkpoints, payload = code.pack(data.view(id_type), offsets)
            position_columns = {
                "shard": np.full(len(batch), shard, np.int32),
                "offset": tokens_written + offsets[:-1],
            }
            token_columns = {
                "n_tokens": np.diff(offsets),
                "checkpoints": checkpoints,
                "payload": payload,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **position_columns, **token_columns}
            )
            tokens_written += offsets[-1]

    sort_keys = ["doc_id", F.xxhash64("ids")]
    partitioned = staged.repartitionByRange(
        math.ceil(max(counts.sum(), 1) / ids_per_shard), *sort_keys
    )
    shards = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        pack_shard, SHARD_SCHEMA
    )
    shards.write.options(**_NO_DICTIONARY_OPTIONS).parquet(f"{folder}/shards")

    shard_sizes = (
        _read_shard_rows(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    index = with_running_total(shard_sizes, "end", F.col("size"), ["shard"])
    index.selectExpr("shard", "end - size as shard_start").write.parquet(
        f"{folder}/index"
    )


def read_token_shards(
    spark: SparkSession, folder: str, predicate: Column | None = None
) -> DataFrame:
    """Return `doc_id`, `start` (global token offset), `n_tokens` and decoded `ids` for each stored document.

    `ids` holds little-endian unsigned 32-bit integers, ready for `numpy.frombuffer`. A `predicate` on
    `doc_id` or `shard` is pushed down to the scan, so only matching rows are decoded.
    """
    code_table = configure_session(spark).read.parquet(f"{folder}/code").toArrow()
    used_ids = code_table["id"].to_numpy()
    lengths = np.zeros(used_ids.max(initial=0) + 1, np.uint8)
    lengths[used_ids] = code_table["length"].to_numpy()
    code = HuffmanCode(lengths)

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "payload", PAYLOAD_SLICE_BYTES):
            counts = batch["n_tokens"].to_numpy()
            ids = code.unpack(counts, batch["checkpoints"], batch["payload"]).astype(
                "<u4", copy=False
            )
            metadata = batch.select(["doc_id", "start", "n_tokens"])
            yield metadata.append_column(
                "ids", to_binary_array(ids, lengths_to_offsets(counts))
            )

    rows = _read_shard_rows(spark, folder).filter(
        F.lit(True) if predicate is None else predicate
    )
    rows = rows.join(broadcast_if_small(spark.read.parquet(f"{folder}/index")), "shard")
    rows = rows.selectExpr(
        "doc_id", "shard_start + offset as start", "n_tokens", "checkpoints", "payload"
    )
    return rows.mapInArrow(
        unpack, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_shard_rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards")
