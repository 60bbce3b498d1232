"""Tests for strict JSON parsing, which never returns partial results. Malformed inputs are synthetic."""

from pyspark.sql import functions as F

from broadsheet.functions.strict_json import parse_json_object, parse_json_array
from tests.helpers import evaluate_column_function

JSON_FIELD_TYPES = {"title": "string"}


def test_fields_are_matched_by_exact_name(spark):
    inputs = [
        r' {"title": "café\n"} ',
        '{"title": 7}',
        '{"title": [true]}',
        '{"Title": "x", "a": {"title": "y"}}',
    ]
    parsed = evaluate_column_function(
        spark, lambda col: parse_json_object(col, JSON_FIELD_TYPES), inputs
    )
    assert [record["title"] for record in parsed] == ["café\n", "7", "[true]", None]


def test_returns_null_unless_input_is_single_valid_object(spark):
    valid_json = '{"title": "x", "tags": [1, {"a": "]"}]}'
    inputs = [valid_json[:end] for end in range(len(valid_json))]
    inputs += [
        None,
        "null",
        "1",
        '"x"',
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{'title': 'x'}",
        '{},{"_seal": "0"}]',
    ]
    assert evaluate_column_function(
        spark, lambda col: parse_json_object(col, JSON_FIELD_TYPES), inputs
    ) == [None] * len(inputs)


def test_array_of_objects_is_fully_parsed_or_null(spark):
    valid_json = '[\n  {"title": "x"},\n  {}\n]'
    invalid_inputs = [valid_json[:end] for end in range(len(valid_json))] + [
        None,
        "{}",
        "[{}, 1]",
        "[null]",
        "[[]]",
        "[{}],[{}]",
    ]
    parsed = evaluate_column_function(
        spark,
        lambda col: parse_json_array(col, JSON_FIELD_TYPES),
        [valid_json, "[]", *invalid_inputs],
    )
    assert parsed == [
        [{"title": "x"}, {"title": None}],
        [],
        *[None] * len(invalid_inputs),
    ]


def test_parses_very_long_strings(spark):
    json_col = F.to_json(
        F.struct(F.repeat(F.col("id").cast("string"), 21_000_000).alias("title"))
    )
    assert (
        spark.range(1)
        .select(F.length(parse_json_object(json_col, JSON_FIELD_TYPES)["title"]))
        .first()[0]
        == 21_000_000
    )


def test_numeric_literals_are_preserved_verbatim(spark):
    literals = [
        "12.50",
        "20260105.103000",
        "0.12345678901234567890123",
        "1e400",
        "-0",
        "-1E2",
        '[1.0,"2.5]",{"a":3e0}]',
    ]
    inputs = [f'{{"note": "a \\": 1.5,", "title" : {value} }}' for value in literals]
    assert [
        record["title"]
        for record in evaluate_column_function(
            spark, lambda col: parse_json_object(col, JSON_FIELD_TYPES), inputs
        )
    ] == literals
    [records] = evaluate_column_function(
        spark,
        lambda col: parse_json_array(col, JSON_FIELD_TYPES),
        [f"[{', '.join(inputs)}]"],
    )
    assert [record["title"] for record in records] == literals


def test_number_handling_rejects_malformed_json_and_preserves_strings(spark):
    inputs = [
        '{"title": "at: 1.50,", "n": 1.5}',
        '{"title": 01.5}',
        '{"title": 1.}',
        '{"n": 1.5, 2.5: 1}',
        '{"n": 1.5,',
    ]
    assert evaluate_column_function(
        spark, lambda col: parse_json_object(col, JSON_FIELD_TYPES), inputs
    ) == [{"title": "at: 1.50,"}, *[None] * 4]
