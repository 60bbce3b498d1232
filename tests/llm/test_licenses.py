import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm import queries, statements
from broadsheet.llm.licenses import Rule, load_rules, scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    create_input_df,
    read_rows,
    run_sql,
    write_corpus,
)

LICENSE_NOTICE_CASES = {
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Under the GNU Lesser General Public License, version 3.": ["lgpl-3.0"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "See https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "Either the MIT License or the Apache License, Version 2.0.": ["mit", "apache-2.0"],
    "Permission is hereby granted, free of\n * charge, to any person obtaining a copy of this software": [
        "mit"
    ],
    "© 2021 Tous droits réservés.": ["copyright", "reserved"],
    "This is not licensed under the GPL v3.": [],
    "The MIT Press took artistic license with an Apache helicopter.": [],
    "Submit licenses to the small rights reserved desk.": [],
    f"{LONG_TEXT} BSD 3-Clause": ["bsd-3-clause"],
}


def test_notices_get_their_most_specific_label(spark):
    result = (
        scan_licenses(
            create_input_df(spark, "documents", enumerate(LICENSE_NOTICE_CASES))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [
        [detection.label for detection in row.detections] for row in result
    ] == list(LICENSE_NOTICE_CASES.values())
    assert [row.score > 0 for row in result] == [
        bool(labels) for labels in LICENSE_NOTICE_CASES.values()
    ]


def test_enclosing_match_takes_precedence_over_rule_priority(spark):
    patterns = ["b c", "c d e", "b c", "x b c", "e f"]
    rules = [
        Rule(f"rule {index}", pattern[-1], pattern)
        for index, pattern in enumerate(patterns)
    ]
    docs_df = create_input_df(
        spark, "documents", enumerate(["a b c d e f", "x b c", "c d e f"])
    )
    result = scan_licenses(docs_df, rules).orderBy("doc_id").collect()
    assert [[detection[:3] for detection in row.detections] for row in result] == [
        [("rule 0", 1, 3), ("rule 4", 4, 6)],
        [("rule 3", 0, 3)],
        [("rule 1", 0, 3)],
    ]


def test_finds_overlapping_phrase_matches(spark):
    (row,) = scan_licenses(
        create_input_df(spark, "documents", [(1, "As is, as is, as is ask")]),
        [],
        {"as is as": "x"},
    ).collect()
    assert [match.start for match in row.phrases] == [0, 2]


def test_keyword_prefilter_has_no_false_negatives():
    rules = load_rules()
    assert len(rules) > 250
    for rule in rules:

        @settings(max_examples=8, deadline=None, database=None)
        @given(
            st.just(rule.keyword),
            st.from_regex(re.sub(r"\\S\+|\\d", "7", rule.pattern), fullmatch=True),
        )
        def assert_contains_keyword(keyword, match):
            assert keyword in match.split()

        assert_contains_keyword()


def test_edge_case_documents_have_no_detections(spark):
    result = scan_licenses(
        create_input_df(spark, "documents", EDGE_CASE_DOCUMENTS),
        carry=["doc_id", "score"],
    ).collect()
    expected = Counter(
        (doc_id, len(re.findall(r"\w+", text or "")), 0, 0)
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )
    assert (
        Counter(
            (row.doc_id, row.n_words, len(row.detections), row.score) for row in result
        )
        == expected
    )


def test_base_phrases_match_sql_and_are_never_suppressed(spark, sample_data, tmp_path):
    edge_case_texts = [
        None,
        "",
        "CC_BY cc by\0cc\nBy",
        "écc by, cc byé",
        "Lesser General Public License",
        "cc by " * 20_000,
    ]
    rows = [tuple(row.values()) for row in read_rows(sample_data, "documents")]
    data_dir = write_corpus(
        tmp_path,
        documents=rows
        + [(-index, text) for index, text in enumerate(edge_case_texts, 1)],
    )
    result = queries.license_scan(spark, data_dir).collect()
    assert Counter(row[:6] for row in result) == run_sql(
        data_dir, statements.BASE_PHRASE_POSITIONS_SQL
    )
    assert [(row.labels, row.score) for row in result if row.doc_id == -5] == [
        ("gpl,lgpl", 0.8)
    ]
