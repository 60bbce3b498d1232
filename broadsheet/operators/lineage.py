"""Lineage events as the ordered steps of each run, and as a graph of datasets across runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.graph import nearest_seeds
from broadsheet.operators.quality import QUALITY_THRESHOLD
from broadsheet.operators.ranking import with_row_number
from broadsheet.workspace import materialize


def run_steps(events: DataFrame, run_id: str | None = None) -> DataFrame:
    """Return the numbered steps of all runs, or of `run_id`, with the change in record count between steps."""
    run_filter = F.isnotnull("run_id") if run_id is None else F.col("run_id") == run_id
    cols = [
        "event_id",
        "logged_at",
        "layer",
        "operation",
        "input_ref",
        "output_ref",
        "record_count",
    ]
    steps = with_row_number(
        events.filter(run_filter).select("run_id", *cols),
        ["logged_at", "event_id"],
        ["run_id"],
        "step",
    )
    # Self-join on the step number instead of using `lag`, which would send a whole run through one task.
    previous_steps = steps.selectExpr(
        "run_id", "step + 1 as step", "bigint(record_count) as previous_count"
    )
    return steps.join(previous_steps, ["run_id", "step"], "left").selectExpr(
        "run_id",
        "int(step) as step",
        *cols,
        "record_count - previous_count as count_change"
    )


def _edges(events: DataFrame) -> DataFrame:
    return events.selectExpr("input_ref as parent", "output_ref as node").dropna()


def find_root_datasets(events: DataFrame) -> DataFrame:
    """Find each dataset's nearest root (a dataset with no other dataset upstream), or null if no root reaches it."""
    edges = _edges(events)
    endpoints = edges.selectExpr(
        "stack(2, parent, false, node, parent != node) as (node, is_fed)"
    )
    datasets = endpoints.groupBy("node").agg(F.bool_or("is_fed").alias("is_fed"))
    nearest_roots = nearest_seeds(edges, datasets.filter("not is_fed").select("node"))
    return datasets.join(nearest_roots, "node", "left").selectExpr(
        "node as dataset_ref", "seed as origin_ref", "int(hops) as hops"
    )


def find_impacted_datasets(
    events: DataFrame, runs: DataFrame, quality_log: DataFrame
) -> DataFrame:
    """Find the datasets written by failed or low-quality runs, and all datasets downstream of them."""
    failed_runs = runs.filter(F.col("status") == "failed").select("run_id")
    low_quality_runs = quality_log.filter(F.col("score") < QUALITY_THRESHOLD).select(
        "run_id"
    )
    outputs = events.selectExpr("run_id", "output_ref as node").dropna()
    # Materialize first: Spark can't split a skewed run_id if the other join side comes directly from an aggregation.
    suspect_runs = materialize(failed_runs.union(low_quality_runs).distinct())
    seeds = outputs.join(suspect_runs, "run_id", "left_semi").select("node")
    return nearest_seeds(_edges(events), seeds).selectExpr(
        "node as dataset_ref", "seed as seed_ref", "int(hops) as hops"
    )
