import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from broadsheet.llm import pieces, queries
from broadsheet.llm.piece_model import load_piece_model
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_input_df, read_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    " " * 19,
    "▁",
    "a",
    "the",
    "er",
    "\n",
    "\t",
    "é",
    "😀",
    "漢",
    "<s>",
    "\0",
    "�",
    "1",
    ".",
]


@pytest.fixture(scope="module")
def model():
    return load_piece_model(queries.tokenizer_file(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=queries.tokenizer_file(queries.PIECE_MODEL)
    )


def assert_same_as_library(model, library, texts):
    ids = pieces.encode(model, pa.array(texts, pa.string()))
    expected = library.encode(texts, num_threads=1)
    assert ids.to_pylist() == expected
    assert pieces.decode(model, ids).to_pylist() == [
        library.decode(expected_ids) for expected_ids in expected
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_sentencepiece(model, library, texts):
    assert_same_as_library(model, library, texts)


@pytest.mark.parametrize(
    "length",
    [pieces.MAX_VECTORIZED_WORD_LENGTH - 1, pieces.MAX_VECTORIZED_WORD_LENGTH, 30_000],
)
def test_vectorized_and_heap_merges_match_sentencepiece_on_ties_and_long_words(
    model, library, length
):
    letters = "".join(random.Random(1).choices("etaoin", k=length))
    assert_same_as_library(
        model,
        library,
        ["a" * length, " " * length, "=" * length, "ab" * (length // 2), letters],
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(model, library):
    rng = random.Random(2)
    edge_case_ids = [0, 1, 2, *library.encode("😀 \0 漢  a")]
    sequences = [
        rng.choices([*edge_case_ids, rng.randrange(259), rng.randrange(32000)], k=5)
        for _ in range(3000)
    ]
    assert pieces.decode(model, pa.array(sequences)).to_pylist() == [
        library.decode(ids) for ids in sequences
    ]


def test_edge_case_documents_round_trip(spark, model, library):
    encoded_df = pieces.encode_documents(
        create_input_df(spark, "documents", EDGE_CASE_DOCUMENTS),
        model,
        carry=["doc_id", "ids"],
    )
    result = encoded_df.withColumn(
        "text", pieces.decoded_text(F.col("ids"), model)
    ).collect()
    expected = [
        (doc_id, tuple(library.encode(text or "")), text or "")
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in result
    ) == Counter(expected)
    assert (
        spark.range(1)
        .select(pieces.decoded_text(F.lit(None).cast("array<int>"), model))
        .first()[0]
        == ""
    )


def test_query_matches_sentencepiece(spark, sample_data, library):
    def build_expected_row(row):
        ids = library.encode(row["text"])
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        ]
        return row["doc_id"], len(ids), *digests

    result = queries.piece_round_trip(spark, sample_data).collect()
    assert sorted(map(tuple, result)) == sorted(
        map(build_expected_row, read_rows(sample_data, "documents"))
    )
