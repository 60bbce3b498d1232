from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from broadsheet.llm import queries, statements
from broadsheet.llm.exact_dedup import DedupIndex
from broadsheet.sources.table import Table
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCUMENTS, run_sql, table


@pytest.fixture
def arrive(tmp_path):
    input_dir = tmp_path / "new docs"
    input_dir.mkdir()

    def add_file(rows):
        pq.write_table(
            table("documents", rows),
            input_dir / f"part [{len(list(input_dir.iterdir()))}] 5%.parquet",
        )
        return str(input_dir)

    return add_file


def verdicts(index):
    return Counter(
        map(
            tuple,
            index.verdicts()
            .select("doc_id", "keep_id", "group_size", "kept")
            .collect(),
        )
    )


def test_exact_dedup_query_matches_sql(spark, sample_data):
    result_df = queries.exact_copies(spark, sample_data)
    assert Counter(map(tuple, result_df.collect())) == run_sql(
        sample_data, statements.EXACT_DUPLICATES_SQL
    )


def test_state_persists_across_restarts_and_crash(
    spark, root, arrive, tmp_path, monkeypatch
):
    DedupIndex(spark, root).catch_up(arrive([(5, "a b"), (6, "other")]))
    input_dir = arrive([(2, "a \n\t b"), (7, "a b "), (8, "A b"), (9, "a\x0bb")])
    original_replace = Table.replace_partitions

    def write_and_crash(target_table, df):
        raise OSError(f"lost after writing {original_replace(target_table, df)} rows")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="writing 4 rows"
    ):
        patched.setattr(Table, "replace_partitions", write_and_crash)
        DedupIndex(spark, root).catch_up(input_dir)
    index = DedupIndex(spark, root)
    index.catch_up(input_dir)

    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (6, 7, 8)]
    assert verdicts(index) == Counter(
        [(2, 2, 3, True), (5, 2, 3, False), (9, 2, 3, False), *unique_rows]
    )
    assert {
        row.first_id
        for row in index.entries.read().filter("doc_id in (2, 5, 9)").collect()
    } == {5}
    assert list(tmp_path.glob("out/progress/state/**/*.changelog"))


def test_hash_collisions_are_resolved_by_byte_comparison(spark, root, arrive):
    index = DedupIndex(spark, root, digest=lambda text: F.length(text).cast("string"))
    hot_key_docs = [(doc_id, "hot") for doc_id in range(100, 400)]
    long_docs = [(1, LONG_TEXT + "a"), (2, LONG_TEXT + "b")]
    index.catch_up(
        arrive([*hot_key_docs, (500, "cat"), (501, "cat"), (502, "dog"), *long_docs])
    )
    expected = [(doc_id, 100, 300, doc_id == 100) for doc_id, _ in hot_key_docs]
    expected += [
        (500, 500, 2, True),
        (501, 500, 2, False),
        (502, 502, 1, True),
        (1, 1, 1, True),
        (2, 2, 1, True),
    ]
    assert verdicts(index) == Counter(expected)


def test_deduplicates_edge_case_documents(spark, root, arrive):
    index = DedupIndex(spark, root)
    index.catch_up(arrive([*EDGE_CASE_DOCUMENTS, (None, " ")]))
    assert verdicts(index) == {
        (901, 901, 2, True): 1,
        (902, 901, 2, False): 1,
        (903, 903, 2, True): 1,
        (None, 903, 2, False): 1,
        (904, 904, 1, True): 1,
        (905, 905, 1, True): 1,
        (906, 906, 2, True): 1,
        (906, 906, 2, False): 1,
        (907, 907, 1, True): 2,
        (None, None, 1, True): 1,
    }
