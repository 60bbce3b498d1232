"""Enrich cleaned articles with length metrics and date parts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.common import round_exact
from broadsheet.functions.dates import exact_iso_time, iso_reading, publication_parts
from broadsheet.functions.text import count_words

WORDS_PER_MINUTE = 200
LONG_FORM_WORDS = 800


def _with_length_metrics(articles: DataFrame) -> DataFrame:
    word_count = F.col("word_count")
    return articles.withColumn("word_count", count_words(F.col("content"))).withColumns(
        {
            "reading_time_min": word_count / WORDS_PER_MINUTE,
            "is_long_form": word_count > LONG_FORM_WORDS,
        }
    )


def with_date_parts(articles: DataFrame) -> DataFrame:
    """Parse the normalised `published_at` into `published_ts` and add its date parts."""
    parsed = articles.withColumn("published_ts", iso_reading("published_at"))
    return parsed.withColumns(publication_parts("published_ts"))


def enrich(articles: DataFrame) -> DataFrame:
    """Add word and character counts, reading time to one decimal, the long-form flag and date parts."""
    return with_date_parts(_with_length_metrics(articles)).withColumns(
        {
            "char_count": F.col("content_length"),
            "title_word_count": count_words(F.col("title")),
            "reading_time_min": round_exact(F.col("reading_time_min"), 1),
        }
    )


def enrich_for_archive(articles: DataFrame) -> DataFrame:
    """Add archive metrics and date parts. Reading time is unrounded, and only complete ISO timestamps are parsed."""
    parsed = _with_length_metrics(articles).withColumn(
        "published_at_ts", exact_iso_time(F.col("published_at"))
    )
    return parsed.withColumns(publication_parts("published_at_ts"))
