"""Tests for the language, quality and toxicity classifiers, evaluated on held-out rows."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from broadsheet.llm import language_id, queries
from broadsheet.llm.label_model import fit_label_model
from broadsheet.llm.language_id import (
    FEATURE_BITS,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from broadsheet.llm.originals import deduplicate_labelled_texts
from broadsheet.llm.quality import fit_quality_model, score_quality
from broadsheet.llm.sampling import collect_examples
from broadsheet.llm.toxicity import (
    NEAR_DUPLICATE_RADIUS,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    create_input_df,
    create_labels_df,
    prose,
    read_rows,
    write_corpus,
)

# Functions that deliberately corrupt text to produce synthetic low-quality examples.
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", "%%% "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " ".join([text.split()[0]] * 80),
]
# Toxic text in these tests is synthetic: nonsense prose with some of these words inserted at random.
KNOWN_INSULTS = ["idiot", "loser", "scum", "clown", "moron", "vile"]
UNKNOWN_INSULTS = ["grobnik", "zarfle", "quomp", "vexlor", "blagtor", "krumzy"]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_toxic_text(seed, *lexicons):
    rng = random.Random(seed)
    words = prose(seed).split()
    for insult in [insult for lexicon in lexicons for insult in rng.sample(lexicon, 3)]:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def test_identifies_languages_and_handles_edge_cases(spark):
    train_rows = [
        (seed, prose(seed, lang=lang), lang)
        for lang in SYLLABLES
        for seed in range(3 if lang == "ru" else 60)
    ]
    model = fit_language_model(
        create_input_df(spark, "documents", train_rows + EDGE_CASE_DOCUMENTS)
    )
    assert (
        model.languages == sorted(SYLLABLES)
        and len(model.classifier.columns) < 1 << FEATURE_BITS - 6
    )

    test_rows = [
        (seed, prose(seed, num_words, lang), lang)
        for lang in SYLLABLES
        for seed in (-1, -2)
        for num_words in (3, 200)
    ]
    predictions = identify_languages(
        create_input_df(spark, "documents", test_rows), model, carry=["lang", "score"]
    ).collect()
    assert all(
        row.lang == row.lang_pred and 0.5 < row.score <= 1 for row in predictions
    )

    edge_case_df = create_input_df(spark, "documents", EDGE_CASE_DOCUMENTS)
    actual = Counter(
        (row.doc_id, row.lang_pred, row.score > 0)
        for row in identify_languages(edge_case_df, model).collect()
    )
    expected_undetermined = [(doc_id, "und", False) for doc_id in (901, 902, 903, 904)]
    expected_identified = [
        (905, "en"),
        (906, "en"),
        (906, "en"),
        (907, "en"),
        (907, "fr"),
        (None, "de"),
    ]
    assert actual == Counter(
        expected_undetermined + [(*row, True) for row in expected_identified]
    )
    assert [
        row.doc_id
        for row in filter_by_language(edge_case_df, model, languages=["fr"]).collect()
    ] == [907]


def test_language_filter_without_labels_drops_only_texts_with_no_letters(spark):
    docs = create_input_df(spark, "documents", [(1, prose(1)), (2, "123"), (3, None)])
    model = fit_language_model(docs)
    assert {row[1:] for row in identify_languages(docs, model).collect()} == {
        ("und", 0)
    }
    assert [row.doc_id for row in filter_by_language(docs, model).collect()] == [1]


def test_language_sampling_excludes_duplicates_and_texts_with_no_letters(
    spark, monkeypatch
):
    sample_counts = Counter()

    def collect_examples_spy(*args):
        examples = collect_examples(*args)
        sample_counts.update(examples["label"].to_pylist())
        return examples

    monkeypatch.setattr(language_id, "collect_examples", collect_examples_spy)
    docs_per_language = {"en": 300, "fr": 40, "de": 40, "ru": 8}
    texts = [
        (prose(seed, lang=lang), lang)
        for lang, count in docs_per_language.items()
        for seed in range(count)
    ]
    texts += [(prose("copied", 5, lang), lang) for lang in ("de", "ru")] * 10_000
    texts += [(str(number), "fr") for number in range(10_000)]
    docs = create_input_df(
        spark, "documents", [(doc_id, *row) for doc_id, row in enumerate(texts)]
    )
    model = fit_language_model(docs, max_examples=120)
    assert sample_counts == {"en": 30, "fr": 30, "de": 30, "ru": 9}

    test_df = create_input_df(
        spark,
        "documents",
        [(1, prose("unseen", lang=lang), lang) for lang in docs_per_language],
    )
    assert all(
        row.lang == row.lang_pred
        for row in identify_languages(test_df, model, carry=["lang"]).collect()
    )


def test_quality_model_separates_corrupted_from_clean_text(spark):
    texts = [
        (
            prose(seed, 20 + seed % 100)
            if seed % 4
            else TEXT_CORRUPTIONS[seed % 3](prose(seed))
        )
        for seed in range(600)
    ]
    docs = create_input_df(
        spark, "documents", [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    )
    labels = [(seed, int(seed % 4 > 0)) for seed in range(450)] + [
        (None, 1),
        (901, None),
        (906, 0),
        (906, 1),
        (5, 7),
    ]
    predictions = score_quality(
        docs, fit_quality_model(docs, create_labels_df(spark, labels))
    ).collect()
    held_out_correct = [
        (row.score >= 0.3) == (row.doc_id % 4 > 0)
        for row in predictions
        if row.doc_id in range(450, 600)
    ]
    assert np.mean(held_out_correct) > 0.97
    assert len(predictions) == 600 + len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(row.score > 0.5 for row in predictions if row.doc_id in (905, 906))


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(50_000) < 0.2
    vote_rates = np.array([[0.01, 0.02, 0.02, 0.2, 0.4], [0.7, 0.6, 0.5, 0.4, 0.1]])
    votes = rng.random((50_000, 5)) < vote_rates[is_toxic.astype(int)]
    votes, vote_labels = np.column_stack([votes, votes[:, 2]]), np.array(
        [1, 1, 1, 1, 0, 1]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan), vote_labels)

    true_accuracies = [
        (is_toxic[voted] == label).mean()
        for voted, label in zip(votes.T, vote_labels, strict=True)
    ]
    assert model.accuracies == pytest.approx(true_accuracies, abs=0.03)
    assert model.prior[1] == pytest.approx(0.2, abs=0.02)
    assert model.correlations[2, 5] > 0.99 and abs(model.correlations[0, 1]) < 0.05
    # If double-counted, the duplicated labelling function would outweigh the two more accurate ones that abstain.
    assert model.posterior(np.array([[0, 0, 1, 0, 1, 1]], bool))[0] < 0.2


def test_label_model_uses_known_labels_to_classify_second_toxic_subtype():
    """The first four labelling functions cover only one of two equally common toxic subtypes."""
    rng = np.random.default_rng(0)
    subtypes = rng.choice(3, 50_000, p=[0.9, 0.05, 0.05])
    vote_rates = np.array([[0.0] * 4 + [0.001] * 4, [0.8] * 8, [0.0] * 4 + [0.9] * 4])
    votes = rng.random((50_000, 8)) < vote_rates[subtypes]
    known_labels = np.where(rng.random(50_000) < 0.3, subtypes > 0, 2)
    rows, counts = np.unique(
        np.column_stack([votes, votes[:, 4:].sum(axis=1) > 1, known_labels]),
        axis=0,
        return_counts=True,
    )
    model = fit_label_model(
        rows[:, :-1] == 1,
        counts,
        np.where(rows[:, -1] < 2, rows[:, -1], np.nan),
        np.ones(9, int),
    )
    assert model.posterior(np.array([[0] * 4 + [1] * 5], bool))[0] > 0.99


@pytest.mark.parametrize("labelled", [0, 500])
def test_learns_insults_not_covered_by_labelling_functions(spark, labelled):
    """New insults are mined from labels if available, or else learned from co-occurrence with known insults."""

    def make_toxic_example(seed):
        lexicons = [KNOWN_INSULTS, UNKNOWN_INSULTS]
        return (
            make_toxic_text(seed, lexicons[seed % 2])
            if labelled
            else make_toxic_text(seed, *lexicons)
        )

    train_rows = [
        (seed, prose(seed) if seed % 5 else make_toxic_example(seed))
        for seed in range(800)
    ]
    labels = create_labels_df(
        spark,
        [(seed, int(seed % 5 == 0)) for seed in range(labelled)]
        + [(None, 1), (1, None)],
    )
    model = fit_toxicity_model(
        create_input_df(spark, "documents", train_rows + EDGE_CASE_DOCUMENTS), labels
    )

    toxic_rows = [
        (-seed, make_toxic_text(-seed, lexicon))
        for seed in range(1, 20)
        for lexicon in (KNOWN_INSULTS, UNKNOWN_INSULTS)
    ]
    clean_rows = [
        *((seed, prose(-seed)) for seed in range(1, 100)),
        *EDGE_CASE_DOCUMENTS,
        (1, f"{LONG_TEXT} quomp"),
    ]
    predictions = score_toxicity(
        create_input_df(spark, "documents", toxic_rows + clean_rows), model
    ).collect()
    scores = {
        is_toxic: [
            row.score for row in predictions if ((row.doc_id or 0) < 0) == is_toxic
        ]
        for is_toxic in (0, 1)
    }
    assert len(scores[0]) == len(clean_rows) and max(scores[0]) < min(0.5, *scores[1])
    assert not labelled or min(scores[1]) > 0.5


def test_mines_rare_insults_from_full_labelled_set(spark):
    # Synthetic insults. Each lexicon appears in 10 of the 400 toxic texts, and only 10% of toxic texts are sampled.
    rng = random.Random(0)
    rare_lexicons = [
        ["".join(rng.choices("bgkqvxz", k=7)) for _ in range(3)] for _ in range(20)
    ]
    train_rows = [
        (
            seed,
            make_toxic_text(
                seed, rare_lexicons[seed % 20] if seed < 200 else UNKNOWN_INSULTS
            ),
        )
        for seed in range(400)
    ]
    train_rows += [(seed, prose(seed)) for seed in range(400, 2000)]
    labels = create_labels_df(spark, [(seed, int(seed < 400)) for seed in range(2000)])
    model = fit_toxicity_model(
        create_input_df(spark, "documents", train_rows), labels, max_examples=80
    )

    test_rows = [
        (1, make_toxic_text(-seed, insults))
        for seed, insults in enumerate(rare_lexicons, 1)
    ]
    test_rows += [(0, prose(-seed)) for seed in range(1, 21)]
    predictions = score_toxicity(
        create_input_df(spark, "documents", test_rows), model
    ).collect()
    assert Counter((row.doc_id, row.score > 0.5) for row in predictions) == {
        (1, True): 20,
        (0, False): 20,
    }


def test_deduplicates_texts_per_label(spark):
    duplicate_text = prose("copied", 300)
    distinct_rows = [(seed, prose(seed)) for seed in range(100)] + [(100, "")]
    duplicate_rows = [
        (seed, f"{duplicate_text} {prose(seed, 1)}" if seed % 2 else duplicate_text)
        for seed in range(200, 500)
    ]
    docs = create_input_df(
        spark,
        "documents",
        [
            *distinct_rows,
            *distinct_rows[:5],
            *duplicate_rows,
            (500, duplicate_text),
            (501, prose("unlabelled")),
        ],
    )
    labels = create_labels_df(spark, [(seed, int(seed < 500)) for seed in range(501)])
    actual = deduplicate_labelled_texts(docs, labels, NEAR_DUPLICATE_RADIUS).collect()
    expected = [
        *((text, 1) for _, text in distinct_rows),
        (duplicate_text, 0),
        (duplicate_text, 1),
    ]
    assert Counter(
        (row.text[: len(duplicate_text)], row.label) for row in actual
    ) == Counter(expected)


@pytest.fixture(scope="module")
def misleading_data(sample_data, tmp_path_factory):
    """Copy the sample tables with incorrect labels and languages in held-out rows, and a null source in every row."""
    docs = [
        (
            row["doc_id"],
            row["text"],
            "xx" if is_held_out(row["doc_id"]) else row["lang"],
        )
        for row in read_rows(sample_data, "documents")
    ]
    labels = [
        (doc_id, quality ^ is_held_out(doc_id), toxic ^ is_held_out(doc_id))
        for doc_id, quality, toxic in (
            row.values() for row in read_rows(sample_data, "labels")
        )
    ]
    return write_corpus(
        tmp_path_factory.mktemp("misleading"), documents=docs[::-1], labels=labels
    )


@pytest.mark.parametrize(
    ("query", "table", "truth", "guess", "accuracy"),
    [
        (queries.language_predictions, "documents", "lang", "lang_pred", 0.98),
        (queries.quality_scores, "labels", "quality", "predicted", 0.95),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0.95),
    ],
)
def test_meets_held_out_accuracy_without_label_leakage(
    spark, sample_data, misleading_data, query, table, truth, guess, accuracy
):
    predictions = {row.doc_id: row for row in query(spark, sample_data).collect()}
    assert all(
        row.held_out == is_held_out(doc_id) for doc_id, row in predictions.items()
    )
    held_out_rows = [
        row for row in read_rows(sample_data, table) if is_held_out(row["doc_id"])
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]][guess] == row[truth] for row in held_out_rows]
        )
        >= accuracy
    )
    mislabelled_scores = {
        row.doc_id: row.score for row in query(spark, misleading_data).collect()
    }
    assert mislabelled_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in predictions.items()}, abs=1e-6
    )
