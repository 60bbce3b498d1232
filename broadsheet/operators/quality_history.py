"""Queries over the data quality log written by previous runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.strict_json import parse_json_object
from broadsheet.operators.quality import DIMENSIONS
from broadsheet.operators.ranking import top_n_rows


def latest_entries(quality_log: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recent log entries, newest first, without the `report_json` column."""
    return top_n_rows(
        quality_log.drop("report_json"),
        limit,
        [F.desc_nulls_last("checked_at"), "log_id"],
    )


def daily_failures(quality_log: DataFrame) -> DataFrame:
    """Sum failures per day and check, skipping reports that are not valid JSON objects."""

    # Variants preserve the JSON type of each count, which distinguishes "3" and 3.0 from 3.
    def failure_map(dimension: str) -> Column:
        return F.try_variant_get(
            "summary", f"$.{dimension}_failures", "map<string,variant>"
        ).alias(dimension)

    summary = parse_json_object(F.col("report_json"), {"summary": "variant"})["summary"]
    return (
        quality_log.filter(F.isnotnull("checked_at"))
        .select(F.to_date("checked_at").alias("day"), summary.alias("summary"))
        .select("day", *map(failure_map, DIMENSIONS))
        .unpivot("day", list(DIMENSIONS), "dimension", "counts")
        .select("day", "dimension", F.explode("counts").alias("check_name", "count"))
        .filter(F.schema_of_variant("count") == "BIGINT")
        .groupBy("day", "dimension", "check_name")
        .agg(
            F.sum(F.col("count").cast("bigint")).alias("failures"),
            F.count("*").alias("reports"),
        )
    )
