"""Date parsing for news site formats. Unparseable text yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.functions.common import empty_to_null
from broadsheet.functions.text import collapse_whitespace

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"
ISO_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

SITE_DATE_LENGTH = 25
_YEAR = r"[1-9]\d{3}"

# The sites' publication date formats, each mapped to a regex for the text it applies to.
# Matching the regex first is far cheaper than letting the date parser fail.
SITE_FORMATS = {
    "yyyy-M-d'T'H:m:s": rf"{_YEAR}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?(?=(?:Z|[+-]\d\d:?\d\d)?\z)",
    "yyyy-M-d H:m:s": rf"{_YEAR}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z",
    "d/M/yyyy[ H:m]": rf"\d\d?/\d\d?/{_YEAR}(?: \d\d?:\d\d?)?\z",
    "MMMM d, yyyy": rf"[a-z]+ \d\d?, {_YEAR}\z",
}


def normalize_site_date(text: Column) -> Column:
    """Convert a date in a known site format to an ISO string, else null. Any UTC offset is dropped, not applied."""
    patterns = "|".join(SITE_FORMATS.values())
    formats = "".join(f"[{fmt}]" for fmt in SITE_FORMATS)
    date_text = collapse_whitespace(F.substring(text, 1, SITE_DATE_LENGTH))
    matched = F.regexp_substr(date_text, F.lit(f"(?i)^(?:{patterns})"))
    return F.date_format(F.try_to_timestamp(matched, F.lit(formats)), ISO_SECONDS)


def normalize_date(text: Column) -> Column:
    """Return an ISO string if the format is known, otherwise the original text, or null if it is empty."""
    return F.coalesce(normalize_site_date(text), empty_to_null(text))


def iso_reading(text: Column | str) -> Column:
    """Parse the first 19 characters as a UTC timestamp (YYYYMMDD or YYYY-MM-DD[ hh:mm[:ss]]), or return null."""
    iso_text = F.regexp_replace(
        F.substring(text, 1, 19), r"^(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3"
    )
    return _parse_strict_timestamp(iso_text, r"(?:[T ]\d\d:\d\d(?::\d\d)?)?")


def exact_iso_time(text: Column) -> Column:
    """Parse a timestamp that exactly matches YYYY-MM-DDThh:mm:ss, or return null."""
    return _parse_strict_timestamp(text, r"T\d\d:\d\d:\d\d")


def parse_iso_date(text: Column) -> Column:
    """Parse a date that exactly matches YYYY-MM-DD, or return null."""
    return _parse_strict_timestamp(text, "").cast("date")


def _parse_strict_timestamp(text: Column, time_pattern: str) -> Column:
    return F.regexp_extract(
        text, rf"^(?!0000)\d{{4}}-\d\d-\d\d{time_pattern}\z", 0
    ).try_cast("timestamp")


def weekday_name(timestamp: Column | str) -> Column:
    return F.date_format(timestamp, "EEEE")


def publication_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the date parts of a publication timestamp, keyed by column name."""
    return {
        "pub_year": F.year(timestamp),
        "pub_month": F.month(timestamp),
        "pub_day": F.day(timestamp),
        "pub_weekday": weekday_name(timestamp),
        "pub_hour": F.hour(timestamp),
    }


def article_date() -> Column:
    """Return a cleaned article's publication date, falling back to its scrape date if that can't be parsed."""
    return F.coalesce(iso_reading("published_at"), iso_reading("scraped_at")).cast(
        "date"
    )


def date_to_id(date: Column) -> Column:
    """Convert a date to its date dimension key, the integer YYYYMMDD."""
    return F.date_format(date, "yyyyMMdd").cast("int")


def id_to_date(date_id: Column) -> Column:
    """Convert an eight-digit YYYYMMDD key to a date, or null if it is not a valid date."""
    return iso_reading(date_id.cast("string")).cast("date")
