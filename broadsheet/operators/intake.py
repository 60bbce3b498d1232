"""Scraper health checks on raw articles: ingestion gaps and unparseable dates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.common import coalesce_unknown
from broadsheet.functions.dates import iso_reading, normalize_date
from broadsheet.functions.text import collapse_whitespace
from broadsheet.workspace import materialize

MIN_GAP_HOURS = 24


def find_ingestion_gaps(
    raw: DataFrame, min_gap_hours: int = MIN_GAP_HOURS
) -> DataFrame:
    """Find gaps of at least `min_gap_hours` clock hours in which a previously active source delivered no rows.

    A failing scraper doesn't stop the others, so nothing else reports it. A gap that is still open at the
    latest batch has a null `resumed_at`.
    """
    batch_hour = F.date_trunc("hour", "batch_at").alias("last_seen_at")
    active_hours = materialize(
        raw.select(coalesce_unknown("source").alias("source"), batch_hour).distinct()
    )
    end_of_data = active_hours.agg(F.max("last_seen_at")).scalar() + F.expr(
        "interval 1 hour"
    )
    # A source has at most one row per hour, so the time range bounds the window partition size.
    next_hour = F.lead("last_seen_at").over(
        Window.partitionBy("source").orderBy("last_seen_at")
    )
    return (
        active_hours.withColumn("resumed_at", next_hour)
        .withColumn(
            "silent_hours",
            F.timestamp_diff(
                "hour", "last_seen_at", F.coalesce("resumed_at", end_of_data)
            )
            - 1,
        )
        .filter(F.col("silent_hours") >= min_gap_hours)
    )


def unreadable_date_shapes(raw: DataFrame) -> DataFrame:
    """Group unparseable publication dates by pattern to show which format to support next.

    The pattern (`shape`) replaces each run of digits with '9' and of letters with 'a': '2 hours ago' becomes '9 a a'.
    """
    raw_date = F.col("published_at")
    pattern = F.regexp_replace(
        F.regexp_replace(collapse_whitespace(raw_date), r"[\p{L}\p{M}]+", "a"),
        r"\p{N}+",
        "9",
    )
    return (
        raw.filter((raw_date != "") & iso_reading(normalize_date(raw_date)).isNull())
        .groupBy(pattern.alias("shape"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(coalesce_unknown("source")).alias("source_count"),
            F.min_by("published_at", "ingest_seq").alias("first_example"),
            F.max("batch_at").alias("last_batch_at"),
        )
    )
