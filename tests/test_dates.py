from datetime import UTC, date, datetime

from broadsheet.functions.dates import (
    exact_iso_time,
    id_to_date,
    iso_reading,
    normalize_date,
)
from tests.helpers import evaluate_column_function

KNOWN_FORMATS = {
    "2026-03-04T10:20:30": "2026-03-04T10:20:30",
    "2026-3-4t1:2:3z": "2026-03-04T01:02:03",
    "2026-03-04T23:00:00-05:00": "2026-03-04T23:00:00",
    "2026-03-04T10:00:00+0200": "2026-03-04T10:00:00",
    "2026-03-04T10:00:00+02:00 and more": "2026-03-04T10:00:00",
    " 2026-03-04 \t 10:20:30 ": "2026-03-04T10:20:30",
    "4/3/2026 7:05": "2026-03-04T07:05:00",
    "29/02/2024": "2024-02-29T00:00:00",
    "MARCH 4, 2026": "2026-03-04T00:00:00",
}
PASSTHROUGH_DATES = [
    *(
        " ",
        "yesterday",
        "2026-03-04",
        "2026-03-04T10:20:30.123",
        "2026-03-04 10:20:30Z",
        "Mar 4, 2026",
    ),
    *(
        "29/02/2026",
        "3/25/2026",
        "2026-03-04T24:00:00",
        "2026-03-04T10:20:60",
        "0999-01-01T00:00:00",
    ),
]
DATE_PARSING_CASES = {
    "20260304": datetime(2026, 3, 4, tzinfo=UTC),
    "2026-03-04": datetime(2026, 3, 4, tzinfo=UTC),
    "2026-03-04 10:20": datetime(2026, 3, 4, 10, 20, tzinfo=UTC),
    "2026-03-04T10:20:30.999+09:00": datetime(2026, 3, 4, 10, 20, 30, tzinfo=UTC),
    "0001-01-01": datetime(1, 1, 1, tzinfo=UTC),
    **dict.fromkeys(
        [
            None,
            "",
            "0000-01-01",
            "2026-02-30",
            "2026-3-4",
            " 2026-03-04",
            "2026-03-04T10",
        ]
    ),
    **dict.fromkeys(["2026-03-04T10:20Z", "2026-03-04\n", "today", "epoch"]),
}


def test_normalizes_known_formats_to_iso_ignoring_utc_offset(spark):
    assert evaluate_column_function(spark, normalize_date, list(KNOWN_FORMATS)) == list(
        KNOWN_FORMATS.values()
    )


def test_unrecognized_dates_pass_through_and_empty_values_become_null(spark):
    assert evaluate_column_function(
        spark, normalize_date, [*PASSTHROUGH_DATES, "", None]
    ) == [*PASSTHROUGH_DATES, None, None]


def test_parses_iso_dates_and_timestamps(spark):
    assert (
        dict(
            zip(
                DATE_PARSING_CASES,
                evaluate_column_function(spark, iso_reading, list(DATE_PARSING_CASES)),
            )
        )
        == DATE_PARSING_CASES
    )


def test_exact_iso_time_requires_full_match(spark):
    texts = ["2026-03-04T10:20:30", "2026-03-04T10:20:30.5", "2026-03-04"]
    assert evaluate_column_function(spark, exact_iso_time, texts) == [
        datetime(2026, 3, 4, 10, 20, 30, tzinfo=UTC),
        None,
        None,
    ]


def test_id_to_date_requires_valid_eight_digit_date(spark):
    ids = [20240229, 20260229, 2026011, 202601011, -2026011, 0, None]
    assert evaluate_column_function(spark, id_to_date, ids, "int") == [
        date(2024, 2, 29),
        *[None] * 6,
    ]
