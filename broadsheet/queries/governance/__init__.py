"""Queries for pipeline runs, data lineage and the data catalog."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import lineage, runs
from broadsheet.queries.common import AS_OF, read_silver, read_run_records
from broadsheet.session import run_concurrently
from broadsheet.sources.governance import Catalog
from broadsheet.sources.inputs import read_table
from broadsheet.sources.journal import RunJournal
from broadsheet.workspace import new_workspace_path


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.build_run_records(read_table(spark, data_dir, "run_events"))


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all start, success and failure events to a run journal and return each run's record."""
    journal = RunJournal(spark, new_workspace_path(spark, "journal"))
    journal.apply(read_table(spark, data_dir, "run_events"))
    return read_run_records(journal)


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run outcomes, durations and article counts by day and DAG."""
    return runs.daily_health(_read_runs(spark, data_dir))


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each successful full run against its lineage events and quality log."""
    logs = [
        read_table(spark, data_dir, name) for name in ("lineage_events", "quality_log")
    ]
    return runs.audit_runs(_read_runs(spark, data_dir), *logs)


def run_lineage(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Return lineage steps with the record count change between steps, optionally filtered by `run_id`."""
    return lineage.run_steps(read_table(spark, data_dir, "lineage_events"), run_id)


def lineage_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each dataset upstream to its nearest root dataset, across runs and replays."""
    return lineage.find_root_datasets(read_table(spark, data_dir, "lineage_events"))


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets that need rebuilding because they are downstream of a failed or low-quality run."""
    events, quality_log = (
        read_table(spark, data_dir, name) for name in ("lineage_events", "quality_log")
    )
    return lineage.find_impacted_datasets(
        events, _read_runs(spark, data_dir), quality_log
    )


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a catalog, update bronze and silver record counts, reseed to simulate a later run, and list the datasets."""
    catalog = Catalog(spark, new_workspace_path(spark, "catalog"))
    raw = read_table(spark, data_dir, "raw_articles")
    silver = read_silver(spark, data_dir)
    raw_count, silver_count, _ = run_concurrently(
        spark, raw.count, silver.count, lambda: catalog.seed(AS_OF)
    )
    catalog.update_counts(
        {"bronze_articles": raw_count, "silver_articles": silver_count}, AS_OF
    )
    catalog.seed(AS_OF)
    return catalog.datasets().select(
        "dataset_id", "layer", "tags", "record_count", "schema_json"
    )
