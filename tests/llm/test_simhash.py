import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from broadsheet.llm import queries, simhash
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    create_input_df,
    prose,
    read_rows,
)
from tests.llm.test_components import reference_connected_components


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_simhash_groups(texts, radius):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    groups = reference_connected_components(similar_pairs)
    return {
        doc_id: (f"{fingerprint:016x}", groups.get(doc_id, doc_id))
        for doc_id, fingerprint in fingerprints.items()
    }


def generate_near_duplicate_chain(seed, count):
    """Yield texts that each differ from the previous text by one word."""
    rng = random.Random(seed)
    words = prose(seed, 400).split()
    for _ in range(count):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
        yield " ".join(words)


def test_fingerprints_match_reference_implementation():
    texts = [
        "",
        " \x0b",
        "One",
        "a b",
        "A\tb\x0cc",
        "É é\xa0x \x1c y z",
        "x x x x x y",
        prose(1),
        LONG_TEXT,
    ]
    fingerprints = (
        simhash.compute_fingerprints(pa.array(texts), 3).to_numpy().view(np.uint64)
    )
    assert fingerprints.tolist() == [reference_simhash(text) for text in texts]


def test_query_matches_brute_force(spark, sample_data):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_data, "documents")}
    result = queries.simhash_groups(spark, sample_data).collect()
    assert {
        row.doc_id: (row.fingerprint, row.component_id) for row in result
    } == reference_simhash_groups(texts, 3)
    assert len(result) == len(texts)


@pytest.mark.parametrize(("radius", "panel_rows"), [(3, 4096), (3, 6), (5, 16)])
def test_bucketing_and_bucket_splitting_preserve_groups(spark, radius, panel_rows):
    corpus = [
        *generate_near_duplicate_chain(1, 150),
        *generate_near_duplicate_chain(2, 30),
        *map(prose, range(100)),
    ]
    texts = dict(
        zip(random.Random(0).sample(range(1000), len(corpus)), corpus, strict=True)
    )
    result_df = simhash.near_duplicate_groups(
        create_input_df(spark, "documents", texts.items()), 3, radius, panel_rows
    )
    expected = {
        doc_id: group
        for doc_id, (_, group) in reference_simhash_groups(texts, radius).items()
    }
    assert {row.doc_id: row.component_id for row in result_df.collect()} == expected
    assert max(Counter(expected.values()).values()) > 5


@pytest.mark.parametrize("shelves", [1, 10**4, 10**7, 10**9])
def test_similar_fingerprints_share_a_bucket_at_any_scale(shelves):
    masks = np.array(simhash.bucket_masks(shelves, 3)).view(np.uint64)
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)],
        np.uint64,
    )
    assert (differences[:, None] & masks == 0).any(axis=1).all()
    assert 1 << int(np.bitwise_count(masks).min()) > shelves


def test_tile_pairs_are_pruned_only_beyond_hamming_radius():
    popcounts = np.random.default_rng(0).integers(10, 50, 2000)
    all_rows_mask = np.ones(2000, bool)
    compared = np.zeros((2000, 2000), bool)
    for left, right in simhash.tile_pairs(popcounts, all_rows_mask, all_rows_mask, 3):
        compared[np.ix_(left, right)] = compared[np.ix_(right, left)] = True
    assert compared[np.abs(popcounts[:, None] - popcounts) <= 3].all()
    assert compared.mean() < 0.5


def test_edge_case_documents_are_grouped_by_text(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (None, prose("twice").upper())]
    result_df = simhash.near_duplicate_groups(
        create_input_df(spark, "documents", rows)
    ).select("doc_id", "component_id", "leads")
    assert Counter(map(tuple, result_df.collect())) == {
        (901, 901, True): 1,
        (902, 901, False): 1,
        (903, 901, False): 1,
        (904, 904, True): 1,
        (905, 905, True): 1,
        (906, 906, True): 2,
        (None, 906, False): 1,
        (907, 907, True): 2,
        (None, None, True): 1,
    }
