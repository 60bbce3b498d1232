"""Silver layer: clean, validate and deduplicate raw articles, keeping the earliest valid record per ID.

`ingest_seq` defines ingestion order. It can be any sortable type, such as a struct of offset and partition.

Cleaning and deduplication are separate steps so that callers can compute text metrics in between:
`deduplicate_articles(enrich(clean_articles(raw)))` shuffles word counts, and only shuffles text if it is selected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.common import (
    UNCLASSIFIED,
    built_once,
    empty_to_null,
    is_missing,
    coalesce_unknown,
)
from broadsheet.functions.dates import normalize_date
from broadsheet.functions.language import declared_language, detect_language
from broadsheet.functions.text import clean_text
from broadsheet.operators.joins import prefilter_by_keys, salted_join
from broadsheet.operators.ranking import deduplicate_by_key
from broadsheet.workspace import materialize, materialize_with_count

TEXT_FIELDS = ("title", "author", "category", "content")
MIN_TITLE_LENGTH = 5
MIN_CONTENT_LENGTH = 100


@built_once
def _clean_column(name: str) -> Column:
    return clean_text(F.col(name))


def clean_fields(raw: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Convert the given columns to normalized plain text."""
    return raw.withColumns({name: _clean_column(name) for name in fields})


@built_once
def reject_reason() -> Column:
    """Return an article's rejection reason, or null if it is valid. Expects a cleaned title and content."""

    def is_null_or_too_short(name: str, min_length: int) -> Column:
        return F.isnull(name) | (F.length(name) < min_length)

    title_check = F.when(is_null_or_too_short("title", MIN_TITLE_LENGTH), "no_title")
    return title_check.when(
        is_null_or_too_short("content", MIN_CONTENT_LENGTH), "content_too_short"
    )


@built_once
def _derived_columns() -> dict[str, Column]:
    return {
        "category": F.coalesce("category", F.lit(UNCLASSIFIED)),
        "published_at": normalize_date(F.col("published_at")),
        "language": detect_language(F.col("content"), F.col("language")),
        "declared_language": declared_language(F.col("language")),
        "content_length": F.length("content"),
        "layer": F.lit("silver"),
    }


def _clean_and_validate(raw: DataFrame) -> DataFrame:
    return clean_fields(raw).filter(reject_reason().isNull())


def clean_articles(raw: DataFrame, only: Column | str = "true") -> DataFrame:
    """Convert valid rows, including duplicates, to the silver schema. Other columns pass through. Does not shuffle.

    `only` is a predicate on the raw columns. Unlike a filter on the result, it is pushed down to the scan, so
    excluded rows are never cleaned.
    """
    return _clean_and_validate(raw.filter(only)).withColumns(_derived_columns())


def deduplicate_articles(articles: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the earliest row for each article ID. Null IDs are treated as equal."""
    return deduplicate_by_key(articles, [*within, "article_id"], ["ingest_seq"])


def silver_articles(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Clean and deduplicate articles, for callers that retain the text.

    Equivalent to `deduplicate_articles(clean_articles(raw))`, but skips language detection on duplicates.
    """
    return deduplicate_articles(_clean_and_validate(raw), within).withColumns(
        _derived_columns()
    )


def _with_reject_reason(raw: DataFrame) -> DataFrame:
    return clean_fields(raw, ("title", "content")).withColumn("reason", reject_reason())


def rejected_articles(raw: DataFrame) -> DataFrame:
    """Return the unmodified raw rows excluded from silver, with `reason` and the retained record's `kept_seq`."""
    validation_results = materialize(
        _with_reject_reason(raw).select("ingest_seq", "article_id", "reason")
    )
    valid_rows = validation_results.filter(F.isnull("reason"))
    earliest_valid = valid_rows.groupBy("article_id").agg(
        F.min("ingest_seq").alias("kept_seq")
    )
    rejected, rejected_count = materialize_with_count(
        salted_join(
            validation_results,
            earliest_valid,
            ["article_id"],
            spread_by="ingest_seq",
            how="left",
        )
        .filter(~F.col("ingest_seq").eqNullSafe(F.col("kept_seq")))
        .select(
            "ingest_seq",
            F.coalesce("reason", F.lit("duplicate")).alias("reason"),
            "kept_seq",
        )
    )
    return prefilter_by_keys(raw, rejected, rejected_count, ["ingest_seq"]).join(
        rejected, "ingest_seq"
    )


def funnel_by_source(raw: DataFrame) -> DataFrame:
    """Count the raw rows per source that were kept, rejected for each reason, or dropped as duplicates."""
    reason = F.col("reason")
    per_id_and_source = (
        _with_reject_reason(raw)
        .groupBy("article_id", coalesce_unknown("source").alias("source"))
        .agg(
            F.count("*").alias("raw_count"),
            F.count_if(reason == "no_title").alias("no_title"),
            F.count_if(reason == "content_too_short").alias("content_too_short"),
            F.min(F.when(reason.isNull(), F.col("ingest_seq"))).alias("ingest_seq"),
        )
    )
    counts = materialize(per_id_and_source)
    deduplicated = deduplicate_articles(
        counts.filter(F.isnotnull("ingest_seq"))
    ).select("source", F.lit(1).alias("kept"))
    return (
        counts.unionByName(deduplicated, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("raw_count").alias("raw_count"),
            F.count("kept").alias("kept"),
            F.sum("no_title").alias("no_title"),
            F.sum("content_too_short").alias("content_too_short"),
        )
        .withColumn(
            "duplicates", F.expr("raw_count - kept - no_title - content_too_short")
        )
        .withColumn("kept_pct", 100 * F.col("kept") / F.col("raw_count"))
    )


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return the article IDs ingested more than once, with the number of distinct text versions of each."""
    # Compare versions by hash to avoid shuffling the full text.
    # Cleaned text is never empty and contains no newlines, so the concatenation is unambiguous.
    text = F.array_join(F.array("title", "content"), "\n", null_replacement="")
    return (
        clean_fields(raw.filter(F.isnotnull("article_id")), ("title", "content"))
        .withColumn("version", F.sha2(text, 256))
        .groupBy("article_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("batch_at").alias("batches"),
            F.min("batch_at").alias("first_batch_at"),
            F.max("batch_at").alias("last_batch_at"),
            F.count_distinct("version").alias("versions"),
            F.max_by("title", "ingest_seq").alias("latest_title"),
        )
        .filter(F.col("copies") > 1)
    )


def find_id_mismatches(raw: DataFrame) -> DataFrame:
    """Return the raw rows whose ID is not the MD5 of their URL. Deduplication cannot match these rows."""
    finding = (
        F.when(F.isnull("expected_id"), "no_url")
        .when(is_missing("article_id"), "no_id")
        .when(F.col("article_id") != F.col("expected_id"), "mismatch")
    )
    return (
        raw.select(
            "ingest_seq",
            "article_id",
            "url",
            F.md5(empty_to_null("url")).alias("expected_id"),
        )
        .withColumn("finding", finding)
        .filter(F.isnotnull("finding"))
    )
