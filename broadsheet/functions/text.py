"""Text cleaning and word counting. Everything runs in the JVM, in time linear in the text length."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.functions.common import empty_to_null

# Bodies of regex character classes. Java's \s and \w match only ASCII.
WHITESPACE_CHARS = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"
WORD_CHARS = r"\p{L}\p{N}_"

# The HTML entities decoded during cleaning, in replacement order.
HTML_ENTITIES = {
    "&amp;": "&",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&apos;": "'",
}


def clean_text(text: Column) -> Column:
    """Strip tags, decode entities, normalize to NFC and collapse whitespace. Return null if the result is empty."""
    has_markup = text.contains(">") | text.contains("&")
    plain_text = F.when(has_markup, decode_entities(strip_tags(text))).otherwise(text)
    return empty_to_null(collapse_whitespace(normalize_unicode(plain_text)))


def strip_tags(text: Column) -> Column:
    """Replace every HTML tag with a space."""
    # No tag starts after the last '>'. Skip that tail, which the regex would rescan from each '<' it contains.
    tail = F.substring_index(text, ">", -1)
    head = F.left(text, F.length(text) - F.length(tail))
    return F.concat(F.regexp_replace(head, "<[^>]++>", " "), tail)


def decode_entities(text: Column) -> Column:
    """Decode HTML entities sequentially, so that double-escaped '&amp;lt;' becomes '<'."""
    for entity, char in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def normalize_unicode(text: Column) -> Column:
    """Normalize text to Unicode NFC, treating null as an empty string.

    Spark has no built-in for this but bundles ICU, and calling it avoids a Python UDF. The optimizer never
    duplicates the call, so filtering on cleaned text doesn't clean it twice. However, the call also blocks
    predicate pushdown, so filter out unwanted rows before cleaning.
    """
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    return F.java_method(
        normalizer, F.lit("compose"), F.coalesce(text, F.lit("")), F.lit(False)
    )


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of Unicode whitespace with one space and trim both ends."""
    # The pattern skips single spaces, which account for nearly all runs and need no replacement.
    return F.trim(
        F.regexp_replace(
            text, f"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]++|(?<! ))", " "
        )
    )


def trim_whitespace(text: Column) -> Column:
    """Trim Unicode whitespace from both ends."""
    return F.regexp_replace(
        text,
        rf"^[{WHITESPACE_CHARS}]++|(?<![{WHITESPACE_CHARS}])[{WHITESPACE_CHARS}]++\z",
        "",
    )


def count_words(cleaned_text: Column) -> Column:
    """Count the words in cleaned text, assuming they are separated by exactly one space."""
    return (
        F.octet_length(cleaned_text)
        - F.octet_length(F.replace(cleaned_text, F.lit(" ")))
        + 1
    )


def has_min_words(text: Column, min_words: int) -> Column:
    """Check whether raw text contains at least `min_words` whitespace-separated tokens."""
    return text.rlike(
        f"^[{WHITESPACE_CHARS}]*+(?:[^{WHITESPACE_CHARS}]++[{WHITESPACE_CHARS}]++){{{min_words - 1}}}[^{WHITESPACE_CHARS}]"
    )
