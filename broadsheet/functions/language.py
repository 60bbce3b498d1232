"""Language detection for Arabic, French and English, based on script and common marker words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.functions.common import empty_to_null, let, coalesce_unknown
from broadsheet.functions.text import WORD_CHARS

# Frequent words that identify a language. Each must be plain ASCII and appear in only one list.
FRENCH_MARKER_WORDS = "le la les de du en est une que pour dans".split()
ENGLISH_MARKER_WORDS = "the a an is was are for in of and to".split()

MARKER_WINDOW_WORDS = 100
MIN_TEXT_LENGTH = 30
ARABIC_RATIO_THRESHOLD = 0.2


def detect_language(cleaned_text: Column, declared: Column) -> Column:
    """Detect 'ar', 'fr' or 'en' from cleaned text, falling back to the declared language, then 'unknown'."""
    candidate = F.when(_exceeds_arabic_threshold(cleaned_text), "ar").otherwise(
        let(_match_marker_words(cleaned_text), _pick_majority_language)
    )
    detected = F.when(F.length(cleaned_text) >= MIN_TEXT_LENGTH, candidate)
    return F.coalesce(detected, declared_language(declared))


def declared_language(declared: Column) -> Column:
    """Return the language declared by the site, or 'unknown' if it is null or empty."""
    return coalesce_unknown(empty_to_null(declared))


def _exceeds_arabic_threshold(text: Column) -> Column:
    length = F.length(text)
    arabic_count = length - F.length(
        F.regexp_replace(text, r"[\x{0600}-\x{06ff}]+", "")
    )
    # Arabic letters take two bytes in UTF-8, so the byte length rules out Latin text without a regex pass.
    extra_bytes = F.octet_length(text) - length
    return (extra_bytes / length > ARABIC_RATIO_THRESHOLD) & (
        arabic_count / length > ARABIC_RATIO_THRESHOLD
    )


def _match_marker_words(text: Column) -> Column:
    """Encode the markers found in the leading words as '<French> <English>', one letter per distinct marker.

    A single regex match scans the words and captures the last letter of each marker, which avoids building
    an array of words.
    """
    markers = FRENCH_MARKER_WORDS + ENGLISH_MARKER_WORDS
    marker_pattern = "|".join(
        f"{marker[:-1]}(?<{marker}>{marker[-1]})" for marker in markers
    )
    long_word_pattern = rf"\p{{L}}{{{max(map(len, markers)) + 1},}} "
    word_pattern = (
        f"[^{WORD_CHARS}]*(?:(?:{marker_pattern})(?![{WORD_CHARS}])|[{WORD_CHARS}]+) ?"
    )
    pattern = (
        f"(?is)^(?>{long_word_pattern}|{word_pattern}){{0,{MARKER_WINDOW_WORDS}}}.*"
    )
    marks = " ".join(
        "".join(f"${{{marker}}}" for marker in words)
        for words in (FRENCH_MARKER_WORDS, ENGLISH_MARKER_WORDS)
    )
    # Markers are ASCII, so case-insensitive matching is enough, except that a dotted I lowercases to two characters.
    return F.regexp_replace(
        F.when(text.contains("İ"), F.lower(text)).otherwise(text), pattern, marks
    )


def _pick_majority_language(marks: Column) -> Column:
    french_count, english_count = (
        F.length(F.substring_index(marks, " ", side)) for side in (1, -1)
    )
    return F.when(french_count > english_count, "fr").when(english_count > 0, "en")
