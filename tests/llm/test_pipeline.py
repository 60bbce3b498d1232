import inspect
from collections import Counter

import pytest

import corpus_pipeline
from broadsheet.llm import queries
from broadsheet.llm.documents import DOCUMENT_SCHEMA
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_input_df, prose, write_corpus

BENCHMARK_ITEM = prose("item", 30)
RETAINED_EDGE_CASE_IDS = {
    "language_id": [905, 906, 906, 907, 907, None],
    "exact_dedup": [901, 903, 904, 905, 906, 907, 907, None],
    "near_dedup": [901, 904, 905, 906, 907, 907, None],
    "decontamination": [901, 902, 903, 904, 905, 906, 906, 907, None],
    "tokenization": [row[0] for row in EDGE_CASE_DOCUMENTS],
}
QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
]


def test_each_filter_stage_removes_its_target_document(spark, tmp_path, root):
    clean_rows = [
        (seed, prose(seed, 900, lang), lang)
        for seed, lang in enumerate(["en", "fr", "de"] * 10)
    ]
    bad_rows = [
        (100, "1234 5678", "en"),
        (101, clean_rows[0][1].replace(" ", " \n"), "en"),
        (102, f"{clean_rows[1][1]} oui", "fr"),
        (103, f"{prose(103)} {BENCHMARK_ITEM}", "en"),
    ]
    data_dir = write_corpus(
        tmp_path / "data",
        documents=clean_rows + bad_rows,
        benchmark=[(1, BENCHMARK_ITEM)],
    )
    result = corpus_pipeline.run(spark, data_dir, root).collect()

    for removed_count, (name, _) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        stage_df = spark.read.parquet(f"{root}/{name}")
        assert dict(stage_df.dtypes) == DOCUMENT_SCHEMA
        assert (
            sorted(row[:3] for row in stage_df.collect())
            == clean_rows + bad_rows[removed_count:]
        )
    assert sorted(row.doc_id for row in result) == list(range(30))
    assert all(row.n_tokens == len(row.ids) > 900 for row in result)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_column_name_collisions(
    spark, tmp_path, name, stage
):
    data_dir = write_corpus(tmp_path, benchmark=[(1, prose("one id")), (None, None)])
    result_df = stage(
        spark,
        create_input_df(
            spark, "documents", [*EDGE_CASE_DOCUMENTS, (1, prose(1, lang="fr"), "fr")]
        ),
        data_dir,
    )
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(
        [1, *RETAINED_EDGE_CASE_IDS[name]]
    )
    assert name == "tokenization" or result_df.columns == list(DOCUMENT_SCHEMA)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
