import re
from collections import Counter

import pytest

from broadsheet.llm import documents, queries
from broadsheet.llm.decontamination import WINDOW_WORDS, detect_contamination
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    create_input_df,
    prose,
    read_rows,
)

# Synthetic benchmark questions.
WORD_PROBLEM_TEMPLATE = "{0} walks {1} {2} to school and then buys {3} apples at the market. How far does {4} walk in all?"
BENCHMARK = [
    (1, WORD_PROBLEM_TEMPLATE.format("Tom", 5, "miles", 12, "Tom")),
    (2, "Why does the tide rise twice daily?"),
    (3, "Too short to tell."),
    (4, None),
    (5, prose("item", 30)),
    (6, prose("item", 30)),
    (None, "Die Straße führt über sieben große Brücken bis ans Meer"),
    (7, "Add 1, 2, 3, 4, 5, 6, 7, 8 and 9"),
]
CASES = {
    "verbatim": (WORD_PROBLEM_TEMPLATE.format("Tom", 5, "miles", 12, "Tom"), True, 1),
    "other values": (
        WORD_PROBLEM_TEMPLATE.format("Amara", "3.5", "km", "twenty", "Amara"),
        True,
        1,
    ),
    "inconsistent slots": (
        WORD_PROBLEM_TEMPLATE.format("Amara", 3, "km", 20, "Jonas"),
        False,
        None,
    ),
    "a slot of another type": (
        WORD_PROBLEM_TEMPLATE.format("Amara", "many", "km", "Jonas", 7),
        False,
        None,
    ),
    "upper case": (prose("item", 30).upper(), True, 5),
    "title case and signs": (prose("item", 30).title().replace(" ", " ,\n"), True, 5),
    "one window": (" ".join(prose("item", 30).split()[7 : 7 + WINDOW_WORDS]), True, 5),
    "less than a window": (
        " ".join(prose("item", 30).split()[7 : 6 + WINDOW_WORDS]),
        False,
        None,
    ),
    "a short item": ("why does the tide rise twice daily", True, 2),
    "part of a short item": ("why does the tide rise twice", False, None),
    "an item that is too short": ("Too short to tell.", False, None),
    "an item without an id": (
        "Die Straße führt über sieben große Brücken bis ans Meer".upper(),
        True,
        None,
    ),
    "any list of numbers": ("Add 11, 12, 13, 14, 15, 16, 17, 18 and 19", False, None),
    "the end of a long text": (f"{LONG_TEXT} {prose('item', 30)}", True, 5),
}


@pytest.mark.parametrize("broadcast_bytes", [documents.MAX_BROADCAST_BYTES, -1])
def test_detects_contamination_without_false_positives(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (doc_id, f"{prose(doc_id)} so {text} so {prose(-doc_id)}")
        for doc_id, (text, *_) in enumerate(CASES.values())
    ]
    results = detect_contamination(
        create_input_df(spark, "documents", rows + EDGE_CASE_DOCUMENTS),
        create_input_df(spark, "benchmark", BENCHMARK),
    ).collect()

    results_by_case = {
        name: next(row for row in results if row.doc_id == doc_id)
        for doc_id, name in enumerate(CASES)
    }
    expected = {name: case[1:] for name, case in CASES.items()}
    assert {
        name: (row.contaminated, row.item_id) for name, row in results_by_case.items()
    } == expected
    assert [results_by_case[name][3:] for name in list(CASES)[:3]] == [
        (12, 0, 0),
        (0, 12, 0),
        (0, 0, 12),
    ]
    edge_case_results = [
        tuple(row) for row in results if row.doc_id not in range(len(CASES))
    ]
    assert Counter(edge_case_results) == Counter(
        (row[0], False, None, 0, 0, 0) for row in EDGE_CASE_DOCUMENTS
    )


def test_ngram_shared_by_many_items_matches_once(spark):
    shared_ngram = prose("instruction", WINDOW_WORDS)
    benchmark = create_input_df(
        spark,
        "benchmark",
        [
            (item_id, f"{shared_ngram} {prose(item_id, 9, 'de')}")
            for item_id in range(300)
        ],
    )
    results = detect_contamination(
        create_input_df(
            spark, "documents", [(1, shared_ngram), (1, shared_ngram), (1, prose(1))]
        ),
        benchmark,
    ).collect()
    assert Counter(map(tuple, results)) == {
        (1, True, 0, 1, 0, 0): 2,
        (1, False, None, 0, 0, 0): 1,
    }


def test_distinguishes_items_with_same_template_by_slot_repetition(spark):
    # Synthetic questions. The first two share a template, and the fourth's template is contained in the third's.
    gift_template = "{} gives {} a basket of {} ripe pears from the garden. How many pears does {} have now?"
    loan_template = "{} lends {} the blue boat and rows with {} across the lake. Where does {} land?"
    extended_item = (
        loan_template.format("Tom", "Ann", "Eve", "Ann")
        + " Give the name of the nearest village on the shore."
    )
    items = [
        gift_template.format("Tom", "Ann", 9, "Tom"),
        gift_template.format("Tom", "Ann", 9, "Ann"),
        extended_item,
    ]
    items.append(loan_template.format("Tom", "Ann", "Ann", "Tom"))
    texts = [
        gift_template.format("Ravi", "Mei", 14, name) for name in ("Ravi", "Mei", "Olu")
    ]
    texts.append(loan_template.format("Ravi", "Mei", "Mei", "Ravi"))

    results = detect_contamination(
        create_input_df(spark, "documents", enumerate(texts)),
        create_input_df(spark, "benchmark", enumerate(items)),
    )
    assert sorted(row[:3] for row in results.collect()) == [
        (0, True, 0),
        (1, True, 1),
        (2, False, None),
        (3, True, 3),
    ]


def test_detects_item_whose_ngrams_all_appear_in_other_items(spark):
    # Synthetic questions. Every template n-gram of the third also appears in one of the first two.
    prefix = "{} asks {} to carry the old lamp"
    suffix = "they thank {} too"
    middle = "up to where {} waits with {} and then"
    full_template = f"{prefix} {middle} {suffix}"
    items = [
        f"{prefix} {middle}".format("Tom", "Ann", "Tom", "Ann"),
        f"{middle} {suffix}".format("Eve", "Joe", "Eve"),
    ]
    items.append(full_template.format("Tom", "Ann", "Eve", "Joe", "Tom"))
    texts = [
        full_template.format("Ravi", "Mei", "Olu", "Kai", name)
        for name in ("Ravi", "Zed")
    ]

    results = detect_contamination(
        create_input_df(spark, "documents", enumerate(texts)),
        create_input_df(spark, "benchmark", enumerate(items)),
    )
    assert sorted(row[:3] for row in results.collect()) == [
        (0, True, 2),
        (1, False, None),
    ]


def test_detects_reparameterised_items_with_high_slot_density(spark):
    # Synthetic questions. Numbers, names and units make up at least half of every n-gram.
    speed_template = "{0} drives {1} {2} in {3} hours and {4} {2} in {5} hours. Find {6}'s speed in {7}."
    debt_template = "{} owes {} $5, {} $6, {} $7 and pays {}"
    recipe_template = "{0} pours {1} ml, {2} ml into {3} cups, adds {4} kg, {5} oz, stirs {6} min, waits {7} hours then serves {0}"
    median_template = "Find the median of {} if any"
    items = [
        speed_template.format("Tom", 60, "miles", 2, 90, 3, "Tom", "mph"),
        debt_template.format("Tom", "Ann", "Eve", "Joe", "Ann"),
        f"{prose('instruction', 20)} {recipe_template.format('Tom', *range(7))}",
        median_template.format(list(range(200))),
    ]
    cases = [
        (items[0], 0),
        (speed_template.format("Mei", 80, "km", 4, 50, 5, "Mei", "kph"), 0),
        (speed_template.format("Mei", 80, "km", 4, 50, 5, "Olu", "kph"), None),
        (debt_template.format("Ravi", "Mei", "Olu", "Kai", "Mei"), 1),
        (debt_template.format("Ravi", "Mei", "Olu", "Kai", "Zed"), None),
        (recipe_template.format("Mei", *range(10, 17)), 2),
        (
            recipe_template.format("Mei", *range(10, 17)).replace(
                "serves Mei", "serves Olu"
            ),
            None,
        ),
        (median_template.format(list(range(300, 500))), 3),
        (str(list(range(300, 600))), None),
    ]
    rows = [
        (doc_id, f"{prose(doc_id)} so {text} so {prose(-doc_id)}")
        for doc_id, (text, _) in enumerate(cases)
    ]

    results = detect_contamination(
        create_input_df(spark, "documents", rows),
        create_input_df(spark, "benchmark", enumerate(items)),
    )
    results = sorted(results.collect())
    assert [row[1:3] for row in results] == [
        (item_id is not None, item_id) for _, item_id in cases
    ]
    assert (
        results[0][3:] == (10, 0, 0)
        and results[1].n_reparameterised == results[2].n_inconsistent > 0
    )


def test_detects_items_in_scripts_without_spaces(spark):
    # Synthetic questions.
    chinese_template = "果园里的篮子装着{}个梨，分给邻居以后还剩下多少个？"
    items = [
        chinese_template.format(12),
        "どうしてうみのみずはしょっぱいのですか",
        "ทำไมน้ำทะเลจึงขึ้นวันละสองครั้ง",
        "为什么？",
    ]
    cases = [
        (f"老师问道{items[0]}大家都在想", 0),
        (f"老师问道{chinese_template.format(30)}大家都在想", 0),
        (" ".join(items[1]), 1),
        (f"せんせい{items[1]}とききました", 1),
        (f"ครูถามว่า{items[2]}ในห้องเรียน", 2),
        ("为什么？果园里的篮子是空的，邻居也不知道。", None),
    ]
    docs = create_input_df(spark, "documents", enumerate(text for text, _ in cases))

    results = sorted(
        detect_contamination(
            docs, create_input_df(spark, "benchmark", enumerate(items))
        ).collect()
    )
    assert [row[1:3] for row in results] == [
        (item_id is not None, item_id) for _, item_id in cases
    ]
    assert results[0].n_reparameterised == 0 < results[1].n_reparameterised


def test_benchmark_leaks_flags_only_documents_with_ngram_overlap(spark, sample_data):
    def extract_ngrams(row):
        words = re.findall(r"\w+", row["text"].casefold())
        return set(zip(*(words[start:] for start in range(WINDOW_WORDS)), strict=False))

    benchmark_ngrams = set().union(
        *map(extract_ngrams, read_rows(sample_data, "benchmark"))
    )
    expected = {
        row["doc_id"]: bool(extract_ngrams(row) & benchmark_ngrams)
        for row in read_rows(sample_data, "documents")
    }
    assert {
        row.doc_id: row.contaminated
        for row in queries.benchmark_leaks(spark, sample_data).collect()
    } == expected
    assert any(expected.values())
