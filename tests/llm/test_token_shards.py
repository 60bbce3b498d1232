import zlib
from collections import Counter
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from broadsheet.llm import queries
from broadsheet.llm.batches import lengths_to_offsets
from broadsheet.llm.huffman import BLOCK_IDS, HuffmanCode, code_lengths
from broadsheet.llm.token_shards import read_token_shards, write_token_shards
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_input_df, read_rows


def reference_token_ids(tokenizer, text, end_id):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 200), min_size=1, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_length_limit(counts, limit):
    lengths = code_lengths(np.array(counts), limit)
    candidates = np.array(list(product(range(1, limit + 1), repeat=len(counts))))
    decodable = candidates[(0.5**candidates).sum(axis=1) <= 1]
    assert lengths.tolist() in decodable.tolist()
    assert lengths.astype(int) @ counts == (decodable @ counts).min()


def test_rejects_vocabulary_too_large_for_length_limit():
    with pytest.raises(ValueError, match="can't be coded"):
        code_lengths(np.ones(9, int), 3)


def test_codes_are_canonical():
    """Token IDs 0 to 3 are encoded as 10, 0, 110 and 111."""
    checkpoints, payloads = HuffmanCode(np.array([2, 1, 3, 3])).pack(
        np.array([0, 1, 2, 3, 3]), np.array([0, 4, 5])
    )
    assert payloads.to_pylist() == [
        bytes([0b10_0_110_11, 0b1_0000000]),
        bytes([0b111_00000]),
    ]
    assert checkpoints.to_pylist() == [[0], [0]]


@pytest.mark.parametrize("limit", [10, 18, 24])
def test_documents_round_trip_and_blocks_decode_independently(limit):
    counts = np.array([1, BLOCK_IDS, 0, BLOCK_IDS + 1, 5 * BLOCK_IDS - 1, 3])
    ids = np.random.default_rng(0).integers(1000, size=counts.sum())
    lengths = code_lengths(
        np.maximum(1 << 50 >> np.arange(1000).clip(max=50), 1), limit
    )
    code = HuffmanCode(lengths)
    checkpoints, payloads = code.pack(ids, lengths_to_offsets(counts))
    assert lengths.max() == limit
    assert code.unpack(counts, checkpoints, payloads).tolist() == ids.tolist()

    third_block = code.unpack(
        np.array([BLOCK_IDS]), pa.array([checkpoints[4].as_py()[2:3]]), payloads[4:5]
    )
    assert (
        third_block.tolist()
        == ids[counts[:4].sum() + 2 * BLOCK_IDS :][:BLOCK_IDS].tolist()
    )


@pytest.mark.parametrize(
    ("name", "end_id"), [(queries.WORD_TOKENIZER, 1), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_documents_round_trip_in_order_across_shards(
    spark, root, name, end_id
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (3, "It's e\u0301 \u0301 ΟΔΟΣ a\xa0b\x1c😀 <|endoftext|>x\r\n"),
        (-4, "  Two  spaces "),
    ]
    tokenizer_path = queries.tokenizer_file(name)
    docs_df = create_input_df(spark, "documents", rows[::-1])
    write_token_shards(docs_df, root, tokenizer_path, end_id, ids_per_shard=80_000)

    result = read_token_shards(spark, root).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter(
        (doc_id, tuple(reference_token_ids(tokenizer, text, end_id)))
        for doc_id, text, *_ in rows
    )
    assert (
        Counter(
            (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist()))
            for row in result
        )
        == expected
    )
    assert [row.start for row in result] == list(
        accumulate((row.n_tokens for row in result[:-1]), initial=0)
    )

    shard_files = sorted(Path(root, "shards").glob("*.parquet"))
    stored_doc_ids = [
        doc_id
        for file in shard_files
        for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert (
        stored_doc_ids
        == [row.doc_id for row in result]
        == [None, *sorted(row[0] for row in rows if row[0])]
    )
    assert len(shard_files) > 1
    assert read_token_shards(spark, root, F.col("doc_id") == 3).collect() == [
        row for row in result if row.doc_id == 3
    ]


def test_existing_output_is_not_overwritten(spark, root):
    Path(root, "code").mkdir(parents=True)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(
            create_input_df(spark, "documents", []),
            root,
            queries.tokenizer_file(queries.WORD_TOKENIZER),
            1,
        )


def test_query_matches_reference_tokenizer(spark, sample_data):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER))
    start = 0
    expected = []
    for row in sorted(
        read_rows(sample_data, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = reference_token_ids(tokenizer, row["text"], 1)
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_shards(spark, sample_data).collect()))
        == expected
    )
