"""Data quality queries over raw articles, cleaned articles and the historical quality log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators import intake, quality
from broadsheet.operators.quality_history import daily_failures, latest_entries
from broadsheet.operators.silver import deduplicate_articles
from broadsheet.plans.quality_report import QualityReport
from broadsheet.queries.common import AS_OF, read_sites, read_cleaned
from broadsheet.sources.governance import QualityLog
from broadsheet.sources.inputs import read_table
from broadsheet.workspace import new_workspace_path


def _checked_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.with_checks(
        read_table(spark, data_dir, "raw_articles"),
        read_sites(spark, data_dir),
        F.lit(AS_OF),
    )


def _checked_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_articles(
        quality.with_checks(
            read_cleaned(spark, data_dir), read_sites(spark, data_dir), F.lit(AS_OF)
        )
    )


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight quality checks on each raw article. Each yields a failure message, or null if it passes."""
    return _checked_raw(spark, data_dir).select("ingest_seq", "checks.*")


def quality_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all raw article anomalies: duplicates, and failed checks on first occurrences."""
    table = QualityReport(spark, new_workspace_path(spark, "anomalies")).anomalies
    table.replace(quality.anomalies(_checked_raw(spark, data_dir)))
    return table.read()


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw article quality in one row: overall and per-dimension scores, and failure counts per check."""
    return quality.summary(_checked_raw(spark, data_dir))


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the cleaned batch, write and log its quality report, and return the report's scores and preview."""
    root = new_workspace_path(spark, "quality")
    job = QualityReport(spark, root)
    job.write(_checked_silver(spark, data_dir), AS_OF)
    job.publish(QualityLog(spark, root), "quality-report")
    return job.report.read().drop(
        "completeness_failures", "validity_failures", "checked_at"
    )


def quality_gate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the cleaned articles by source and ingestion date, and report the most frequently failed check."""
    return quality.daily_quality_by_source(_checked_silver(spark, data_dir))


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most recent quality log entries."""
    return latest_entries(read_table(spark, data_dir, "quality_log"))


def quality_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts per day and check, parsed from the logged JSON reports."""
    return daily_failures(read_table(spark, data_dir, "quality_log"))


def source_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-source ingestion gaps of at least one day, which suggest a broken scraper."""
    return intake.find_ingestion_gaps(read_table(spark, data_dir, "raw_articles"))


def unreadable_date_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patterns of publication dates that match no known format, each with its frequency and an example."""
    return intake.unreadable_date_shapes(read_table(spark, data_dir, "raw_articles"))
