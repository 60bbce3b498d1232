"""Queries that run the batch job end to end and report on its persisted output."""

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.plans.batch_run import BatchRun
from broadsheet.plans.hourly import HourlyBatches
from broadsheet.queries.common import (
    AS_OF,
    added_facts,
    open_existing_warehouse,
    read_crawl,
    read_raw,
    read_sites,
)
from broadsheet.sources.table import Table
from broadsheet.workspace import materialize, new_workspace_path


class InjectedFailure(RuntimeError):
    """Raised deliberately to test recovery from a failed run."""


def _label_stored_rows(tables_by_label: dict[str, list[Table]]) -> DataFrame:
    """Return one row per stored row across all tables, with the table's label in the `name` column."""
    dfs = [
        table.read().select(F.lit(label).alias("name"))
        for label, tables in tables_by_label.items()
        for table in tables
    ]
    return reduce(DataFrame.union, dfs)


def full_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job on the raw articles and return its lineage joined with stored row counts and the run record."""
    run = BatchRun(
        read_raw(spark, data_dir),
        read_sites(spark, data_dir),
        new_workspace_path(spark, "run"),
        AS_OF,
    )
    run.attempt()
    tables_by_layer = {
        "ingestion": [run.lake.landing],
        "bronze": [run.lake.bronze],
        "silver": [run.layers.silver],
        "transformation": [run.layers.enriched],
        "gold": list(run.layers.gold.values()),
        "warehouse": [run.warehouse.facts],
    }
    row_counts = (
        _label_stored_rows(tables_by_layer)
        .groupBy(F.col("name").alias("layer"))
        .count()
    )
    return (
        run.lineage.steps(run.run_id)
        .join(row_counts, "layer", "left")
        .join(run.journal.runs.read(), "run_id")
        .join(run.quality_log.entries.read(), "run_id")
        .select(
            F.col("step").alias("position"),
            "layer",
            "operation",
            "record_count",
            F.when(
                F.col("layer").isin(*tables_by_layer), F.coalesce("count", F.lit(0))
            ).alias("stored_rows"),
            "status",
            "articles_in",
            "articles_out",
            F.col("score").alias("quality_score"),
        )
    )


def failed_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test failure recovery: fail a run before gold, then between the fact and snapshot loads, then let it finish.

    Returns the run's recorded status and the stored row counts after each of the three attempts.
    """
    raw = read_raw(spark, data_dir)
    sites = read_sites(spark, data_dir)
    root = new_workspace_path(spark, "restart")

    def inject_failure(failing_step: str | None, step: str) -> None:
        if step == failing_step:
            raise InjectedFailure(f"restart drill: stopped before {step}")

    results = []
    for attempt, failing_step in enumerate(("gold", "snapshots", None), start=1):
        run = BatchRun(
            raw, sites, root, AS_OF, on_step=partial(inject_failure, failing_step)
        )
        with suppress(InjectedFailure):
            run.attempt()
        output_tables = {
            "bronze_rows": [run.lake.bronze],
            "silver_rows": [run.layers.silver],
            "fact_rows": [run.warehouse.facts],
            "snapshot_rows": [run.warehouse.snapshots],
            "quality_entries": [run.quality_log.entries],
        }
        counts = _label_stored_rows(output_tables).agg(
            *[F.count_if(F.col("name") == name).alias(name) for name in output_tables]
        )
        status = run.journal.runs.read().first().status
        results.append(
            materialize(
                counts.select(
                    F.lit(attempt).alias("attempt"), F.lit(status).alias("status"), "*"
                )
            )
        )
    return reduce(DataFrame.union, results)


def scrape_only_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the scraping stage on the fetched pages and return the raw batch that it saved."""
    run = BatchRun(
        *read_crawl(spark, data_dir), new_workspace_path(spark, "scrape"), AS_OF
    )
    run.attempt(scrape_only=True)
    return run.scraped.read().drop("ingest_seq", "batch_at")


def pages_to_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job from fetched HTML and return the inserted fact rows."""
    run = BatchRun(
        *read_crawl(spark, data_dir), new_workspace_path(spark, "pages"), AS_OF
    )
    run.attempt()
    return added_facts(run.warehouse)


def hourly_batch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every hourly batch into the existing warehouse and return per-batch counts and quality scores."""
    root = new_workspace_path(spark, "hourly")
    open_existing_warehouse(spark, data_dir, root)
    return HourlyBatches(spark, root).run(
        read_raw(spark, data_dir), read_sites(spark, data_dir)
    )
