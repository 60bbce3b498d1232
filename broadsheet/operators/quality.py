"""Data quality checks for raw or cleaned articles: completeness, validity and coherence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.common import (
    UNKNOWN,
    built_once,
    is_missing,
    coalesce_unknown,
    round_exact,
)
from broadsheet.functions.dates import iso_reading
from broadsheet.functions.text import WHITESPACE_CHARS, has_min_words, trim_whitespace
from broadsheet.operators.joins import broadcast_if_small
from broadsheet.operators.ranking import top_n_rows
from broadsheet.schemas import QUALITY_SCORES

# Checks per quality dimension, in report order.
DIMENSIONS = {
    "completeness": ("title", "content", "date", "url", "source", "language"),
    "validity": ("date_not_future", "known_source"),
}
CHECKS = tuple(name for names in DIMENSIONS.values() for name in names)

MIN_TITLE_LENGTH = 3
MIN_CONTENT_LENGTH = 100
MIN_CONTENT_WORDS = 30
VALID_URL_PATTERN = (
    rf"^https?://[^{WHITESPACE_CHARS}/$.?#][^\n][^{WHITESPACE_CHARS}]*\z"
)
QUALITY_THRESHOLD = 70
MAX_PREVIEW_ANOMALIES = 20


def _check_messages() -> dict[str, Column]:
    """Return each check's failure message expression, which is null when the check passes."""
    title, content, url, source = (
        F.coalesce(name, F.lit("")) for name in ("title", "content", "url", "source")
    )
    published = F.col("published_at")

    def format_error(message: str, value: Column) -> Column:
        return F.concat(F.lit(f"{message}: "), value)

    return {
        "title": F.when(
            F.length(trim_whitespace(title)) < MIN_TITLE_LENGTH, "MISSING_TITLE"
        ),
        "content": (
            F.when(
                F.length(content) < MIN_CONTENT_LENGTH,
                f"CONTENT_TOO_SHORT (< {MIN_CONTENT_LENGTH} chars)",
            ).when(
                ~has_min_words(content, MIN_CONTENT_WORDS),
                f"CONTENT_TOO_SHORT (< {MIN_CONTENT_WORDS} words)",
            )
        ),
        "date": F.when(
            is_missing(published) & is_missing("scraped_at"), "MISSING_DATE"
        ),
        "url": (
            F.when(url == "", "MISSING_URL").when(
                ~url.rlike(VALID_URL_PATTERN),
                format_error("INVALID_URL", F.substring(url, 1, 80)),
            )
        ),
        "source": F.when(source == "", "MISSING_SOURCE"),
        "language": F.when(
            coalesce_unknown("language").isin("", UNKNOWN), "MISSING_LANGUAGE"
        ),
        "date_not_future": (
            F.when(
                ~is_missing(published) & F.isnull("_published"),
                format_error("INVALID_DATE_FORMAT", published),
            ).when(
                F.col("_published") > F.col("_now"),
                format_error("FUTURE_DATE", published),
            )
        ),
        "known_source": F.when(
            F.isnull("_is_known"), format_error("UNKNOWN_SOURCE", source)
        ),
    }


@built_once
def _checks_struct() -> Column:
    return F.struct(
        *[message.alias(name) for name, message in _check_messages().items()]
    )


def with_checks(articles: DataFrame, sites: DataFrame, now: Column) -> DataFrame:
    """Add `checks`, a struct of failure messages, and `failed_checks`, a bitmask with one bit per check.

    Aggregations shuffle the bitmask rather than the messages. `articles` may be a streaming DataFrame.
    """
    known_sources = broadcast_if_small(
        sites.filter("is_known").selectExpr("source", "is_known as _is_known")
    )
    bitmask_sql = " + ".join(
        f"if(checks.{name} is null, 0, {1 << bit})" for bit, name in enumerate(CHECKS)
    )
    return (
        articles.join(known_sources, "source", "left")
        .withColumns({"_published": iso_reading("published_at"), "_now": now})
        .withColumn("checks", _checks_struct())
        .withColumn("failed_checks", F.expr(bitmask_sql))
        .drop("_is_known", "_published", "_now")
    )


def _dedup_key() -> Column:
    """Return the key used to identify duplicate articles."""
    return F.coalesce("article_id", "url", F.lit(""))


def _failure_count(check: str) -> Column:
    return F.count_if(F.expr(f"getbit(failed_checks, {CHECKS.index(check)}) = 1"))


def _passed_count() -> Column:
    return F.count_if(F.col("failed_checks") == 0)


def with_quality_score(df: DataFrame, total_col: str) -> DataFrame:
    """Add the unrounded `score` (`passed` as a percentage of `total_col`) and the `below_threshold` flag."""
    passed = F.col("passed") * 100
    return df.withColumns(
        {
            "score": passed / F.col(total_col),
            "below_threshold": passed < F.col(total_col) * QUALITY_THRESHOLD,
        }
    )


def anomalies(checked: DataFrame) -> DataFrame:
    """Return one row per failed check on an article's first occurrence, and one per later duplicate."""

    def make_anomaly(dimension: str, check: str, message: Column) -> Column:
        return F.struct(
            F.lit(check).alias("check_name"),
            F.lit(dimension).alias("dimension"),
            message.alias("message"),
        )

    results = [
        make_anomaly(dim, name, F.col("checks")[name])
        for dim, names in DIMENSIONS.items()
        for name in names
    ]
    failures = F.when(
        F.col("is_first"),
        F.filter(F.array(*results), lambda a: a["message"].isNotNull()),
    ).otherwise(
        F.array(make_anomaly("coherence", "duplicate", F.lit("DUPLICATE_ARTICLE_ID")))
    )
    # Join on the unique ingest_seq rather than the dedup key to avoid skew from heavily duplicated articles.
    first_seqs = checked.groupBy(_dedup_key()).agg(
        F.min("ingest_seq").alias("ingest_seq")
    )
    return (
        checked.join(
            first_seqs.select("ingest_seq", F.lit(True).alias("is_first")),
            "ingest_seq",
            "left",
        )
        .select(
            "ingest_seq",
            _dedup_key().alias("article_id"),
            F.coalesce(F.substring("title", 1, 60), F.lit("")).alias("title"),
            F.inline(failures),
        )
        .select(
            "ingest_seq", "check_name", "article_id", "title", "dimension", "message"
        )
    )


def summary(checked: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute totals, scores to one decimal and failures per check, as one row overall or per `within` group."""
    deduplicated = checked.groupBy(*within, _dedup_key()).agg(
        F.count("*").alias("copies"),
        F.min_by("failed_checks", "ingest_seq").alias("failed_checks"),
    )
    counts = deduplicated.groupBy(*within).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("total"),
        F.count("*").alias("articles"),
        _passed_count().alias("passed"),
        *[_failure_count(name).alias(f"failed_{name}") for name in CHECKS],
    )
    total = F.col("total")
    duplicates = total - F.col("articles")

    def to_score(ratio: Column) -> Column:
        return F.when(total > 0, round_exact(ratio * 100, 1)).otherwise(0.0)

    def score_dimension(names: Sequence[str]) -> Column:
        return to_score(
            1 - sum(F.col(f"failed_{name}") for name in names) / (total * len(names))
        )

    return counts.withColumns(
        {
            "failed": total - F.col("passed"),
            "duplicates": duplicates,
            "score": to_score(F.col("passed") / total),
            **{
                dimension: score_dimension(names)
                for dimension, names in DIMENSIONS.items()
            },
            "coherence": to_score(1 - duplicates / total),
        }
    ).select(*within, *QUALITY_SCORES, *[f"failed_{name}" for name in CHECKS])


def report(scores: DataFrame, anomalies_df: DataFrame) -> DataFrame:
    """Extend a one-row `summary` with the quality gate flag, failure count maps and a preview of the first anomalies."""

    def build_failure_map(names: Sequence[str]) -> Column:
        counts = F.map_from_arrays(
            F.lit(list(names)), F.array(*[f"failed_{name}" for name in names])
        )
        return F.map_filter(counts, lambda _, count: count > 0)

    check_order = F.array_position(F.lit(list(CHECKS)), F.col("check_name"))
    line = F.format_string(
        "[%s] %s: %s | %s", "dimension", "check_name", "message", "title"
    ).alias("line")
    preview = top_n_rows(
        anomalies_df, MAX_PREVIEW_ANOMALIES, ["ingest_seq", check_order]
    ).agg(F.sort_array(F.collect_list(F.struct("position", line)))["line"])
    anomaly_count = sum(
        (F.col(f"failed_{name}") for name in CHECKS), F.col("duplicates")
    )
    return scores.select(
        *QUALITY_SCORES,
        (F.col("score") < QUALITY_THRESHOLD).alias("below_threshold"),
        anomaly_count.alias("anomaly_count"),
        preview.scalar().alias("preview"),
        F.greatest(anomaly_count - MAX_PREVIEW_ANOMALIES, F.lit(0)).alias(
            "more_anomalies"
        ),
        *[
            build_failure_map(names).alias(f"{dimension}_failures")
            for dimension, names in DIMENSIONS.items()
        ],
    )


def daily_quality_by_source(checked: DataFrame) -> DataFrame:
    """Return the quality score and most frequently failed check per source and ingestion day."""
    counts = checked.groupBy(
        coalesce_unknown("source").alias("source"),
        F.to_date("batch_at").alias("batch_day"),
    ).agg(
        F.count("*").alias("total"),
        _passed_count().alias("passed"),
        F.array(*map(_failure_count, CHECKS)).alias("failures"),
    )
    worst_check = F.lit(list(CHECKS))[
        F.array_position("failures", F.array_max("failures")) - 1
    ]
    scored = with_quality_score(counts, "total")
    return scored.withColumn(
        "worst_check", F.when(F.col("passed") < F.col("total"), worst_check)
    ).drop("failures")
