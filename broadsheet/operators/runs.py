"""Pipeline run status and health metrics, derived from the run event log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.common import coalesce_unknown
from broadsheet.operators.joins import salted_join

# The layer and operation logged by each stage of a full run, in execution order.
STAGES = {
    "scraping": "web_scrape",
    "ingestion": "batch_store",
    "bronze": "store_raw",
    "silver": "clean_transform",
    "transformation": "enrich",
    "gold": "aggregate",
    "warehouse": "load",
}
SCRAPE_ONLY_NOTE = "scrape-only mode"
MAX_ERROR_LENGTH = 500


def build_run_records(events: DataFrame) -> DataFrame:
    """Build the current record for every run that has started.

    Each record depends on only three events: the first start, the last end, and the last success, whose counts
    are retained after a later failure. End events before the start are ignored. This avoids collecting
    a run's full event history.
    """

    def event_struct(statuses: list[str], *columns: str) -> Column:
        sort_key = F.struct("event_at", "event_seq").alias("order")
        return F.when(F.col("status").isin(statuses), F.struct(sort_key, *columns))

    def keep_if_after_start(name: str) -> Column:
        return F.when(F.col(name)["order"] > F.col("start.order"), F.col(name))

    run_events = events.groupBy("run_id").agg(
        F.min(event_struct(["running"], "dag_id")).alias("start"),
        F.max(event_struct(["success", "failed"], "status", "notes")).alias("end"),
        F.max(event_struct(["success"], "articles_in", "articles_out")).alias(
            "success"
        ),
    )
    error = F.when(
        F.col("end.status") == "failed", F.substring("end.notes", 1, MAX_ERROR_LENGTH)
    )
    return (
        run_events.filter(F.isnotnull("start"))
        .withColumns(
            {
                "end": keep_if_after_start("end"),
                "success": keep_if_after_start("success"),
            }
        )
        .select(
            "run_id",
            "start.dag_id",
            F.col("start.order.event_at").alias("start_time"),
            F.col("end.order.event_at").alias("end_time"),
            F.coalesce("end.status", F.lit("running")).alias("status"),
            "success.articles_in",
            "success.articles_out",
            error.otherwise(F.col("end.notes")).alias("notes"),
        )
    )


def event_counts(events: DataFrame) -> DataFrame:
    """Count applied and unapplied events per run. Only the first start and subsequent end events are applied."""
    sort_key = F.struct("event_at", "event_seq")
    starts = (
        events.filter(F.col("status") == "running")
        .groupBy("run_id")
        .agg(F.min(sort_key).alias("start"))
    )
    is_end_after_start = F.col("status").isin("success", "failed") & (
        sort_key > F.col("start")
    )
    applied_count = F.count_if((sort_key == F.col("start")) | is_end_after_start)
    events_with_start = salted_join(
        events, starts, ["run_id"], spread_by="event_seq", how="left"
    )
    return events_with_start.groupBy("run_id").agg(
        applied_count.alias("applied_events"),
        (F.count("*") - applied_count).alias("unapplied_events"),
    )


def daily_health(runs: DataFrame) -> DataFrame:
    """Count run outcomes per day and DAG, with the average duration and article totals of successful runs."""
    status = F.col("status")
    succeeded = status == "success"
    duration_seconds = (F.unix_micros("end_time") - F.unix_micros("start_time")) / 1e6

    def sum_if_succeeded(name: str) -> Column:
        return F.coalesce(F.sum(F.when(succeeded, F.col(name))), F.lit(0)).alias(name)

    return runs.groupBy(
        F.to_date("start_time").alias("day"), coalesce_unknown("dag_id").alias("dag_id")
    ).agg(
        F.count("*").alias("runs"),
        F.count_if(succeeded).alias("succeeded"),
        F.count_if(status == "failed").alias("failed"),
        F.count_if(status == "running").alias("still_running"),
        F.avg(F.when(succeeded, duration_seconds)).alias("avg_seconds"),
        sum_if_succeeded("articles_in"),
        sum_if_succeeded("articles_out"),
    )


def audit_runs(
    runs: DataFrame, lineage: DataFrame, quality_log: DataFrame
) -> DataFrame:
    """Reconcile each successful full run against its lineage events and quality log entries."""
    layer = F.col("layer")
    expected_layers = F.lit(list(STAGES))
    load_event = F.when(
        layer == "warehouse", F.struct("logged_at", "event_id", "record_count")
    )
    lineage_summary = lineage.groupBy("run_id").agg(
        F.collect_set(F.when(layer.isin(*STAGES), layer)).alias("logged_layers"),
        F.max(load_event)["record_count"].alias("loaded_count"),
    )
    quality_summary = quality_log.groupBy("run_id").agg(
        F.count("*").alias("quality_entries"), F.min("score").alias("lowest_score")
    )
    return (
        runs.filter(
            (F.col("status") == "success")
            & ~F.col("notes").eqNullSafe(SCRAPE_ONLY_NOTE)
        )
        .join(lineage_summary, "run_id", "left")
        .join(quality_summary, "run_id", "left")
        .select(
            "run_id",
            F.coalesce(
                F.array_except(expected_layers, "logged_layers"), expected_layers
            ).alias("missing_layers"),
            "articles_out",
            "loaded_count",
            F.coalesce(
                F.col("articles_out") == F.col("loaded_count"), F.lit(False)
            ).alias("counts_agree"),
            F.coalesce("quality_entries", F.lit(0)).alias("quality_entries"),
            "lowest_score",
        )
    )
