"""Test language detection and keyword extraction against pure Python reference implementations."""

from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from broadsheet.functions.language import (
    ENGLISH_MARKER_WORDS,
    FRENCH_MARKER_WORDS,
    detect_language,
)
from broadsheet.functions.words import STOP_WORDS, keyword_counts
from tests.helpers import evaluate_column_function, generate_random_texts

SEPARATORS = [" "] * 12 + [
    ", ",
    "'",
    "-",
    "×",
    "\n",
    "📰",
    "\N{COMBINING ACUTE ACCENT}",
]
FILLER = "." * 30


def split_words(text):
    groups = groupby(
        text.lower(), lambda character: character.isalnum() or character == "_"
    )
    return ["".join(group) for is_word, group in groups if is_word]


def count_keywords(text, stop_words):
    def is_letter(character):
        return (
            "a" <= character <= "z"
            or "À" <= character <= "ÿ"
            or "ء" <= character <= "ي"
        )

    counts = Counter(
        w
        for w in split_words(text)
        if len(w) >= 4 and all(map(is_letter, w)) and w not in stop_words
    )
    return [
        {"keyword": word, "occurrences": counts[word]}
        for word in sorted(counts, key=lambda word: -counts[word])
    ]


def detect_languages(spark, texts, declared="de"):
    return evaluate_column_function(
        spark, lambda text: detect_language(text, F.lit(declared).cast("string")), texts
    )


def test_language_detection_counts_distinct_markers_and_prefers_english_on_ties(spark):
    texts = ["LE maire de the", "le le le the", "le the", "lest dansk", "l'a"]
    assert detect_languages(spark, [text + FILLER for text in texts]) == [
        "fr",
        "en",
        "en",
        "de",
        "en",
    ]


def test_marker_matching_is_limited_to_first_100_words(spark):
    texts = [
        "x " * 99 + "the",
        "x " * 100 + "the",
        "x-" * 100 + "the",
        "- " * 200 + "the",
    ]
    assert detect_languages(spark, texts) == ["en", "de", "de", "en"]


def test_detects_arabic_when_over_20_percent_of_all_characters(spark):
    assert detect_languages(
        spark, ["x" * 800 + "ب" * 200, "the " * 200 + "ب" * 201]
    ) == ["de", "ar"]


@pytest.mark.parametrize(
    ("declared", "expected"), [("fr-MA", "fr-MA"), ("", "unknown"), (None, "unknown")]
)
def test_short_or_null_text_falls_back_to_declared_language(spark, declared, expected):
    assert detect_languages(spark, [None, "the".ljust(29, ".")], declared) == [
        expected,
        expected,
    ]


def test_language_detection_matches_reference_on_random_texts(spark):
    def detect_expected_language(text):
        leading_words = set(split_words(text)[:100])
        fr_count, en_count = (
            len(leading_words.intersection(markers))
            for markers in (FRENCH_MARKER_WORDS, ENGLISH_MARKER_WORDS)
        )
        return "fr" if fr_count > en_count else "en" if en_count else "de"

    non_markers = ["harbour", "x", "é", "_", "7", "²", "İ", "S"] * 12
    tokens = [
        *FRENCH_MARKER_WORDS,
        *ENGLISH_MARKER_WORDS,
        "DANS",
        "The",
        *non_markers,
        *SEPARATORS * 6,
    ]
    texts = [
        text + FILLER for text in generate_random_texts(tokens, count=600, longest=700)
    ]
    assert detect_languages(spark, texts) == [
        detect_expected_language(text) for text in texts
    ]


def test_keywords_are_whole_words_of_supported_letters(spark):
    [actual] = evaluate_column_function(
        spark,
        lambda text: keyword_counts(text, F.lit("en")),
        ["Été_1 sœur port7 two ÎLOT, îlot; With"],
    )
    assert actual == [{"keyword": "îlot", "occurrences": 2}]


@pytest.mark.parametrize(
    ("language", "limit"), [("fr", None), ("en", 3), ("ar", 1), ("es", 20), (None, 5)]
)
def test_keyword_counts_match_reference_on_random_texts(
    spark, settings, language, limit
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    words = [
        "Port",
        "port",
        "ÉTÉS",
        "dans",
        "With",
        "التي",
        "ميناء",
        "straße",
        "ab",
        "œ",
        "7",
        "_",
        "İ",
        "Ÿ",
    ]
    texts = generate_random_texts(words + SEPARATORS, count=300, longest=120)
    stop_words = STOP_WORDS.get(language, " ".join(STOP_WORDS.values())).split()
    actual = evaluate_column_function(
        spark,
        lambda text: keyword_counts(text, F.lit(language).cast("string"), limit),
        texts,
    )
    assert actual == [count_keywords(text, stop_words)[:limit] for text in texts]


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_texts_without_keywords_return_empty_arrays(spark, settings, large_types):
    settings({"spark.sql.execution.arrow.useLargeVarTypes": large_types})
    assert (
        evaluate_column_function(
            spark,
            lambda text: keyword_counts(text, F.lit("en"), 20),
            [None, "", " ", "a b"],
        )
        == [[]] * 4
    )


def test_keyword_counts_does_not_truncate_long_text(spark):
    [actual] = evaluate_column_function(
        spark,
        lambda text: keyword_counts(text, F.lit("en"), 1),
        ["early " * 70_000 + "late " * 70_001],
    )
    assert actual == [{"keyword": "late", "occurrences": 70_001}]
