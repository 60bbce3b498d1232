"""Data quality job: check a batch, write its anomalies and report, log the run and warn on a low score."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators import quality
from broadsheet.schemas import ANOMALY, QUALITY_REPORT
from broadsheet.session import configure_session
from broadsheet.sources.governance import QualityLog
from broadsheet.sources.table import Table
from broadsheet.workspace import materialize

log = logging.getLogger(__name__)


class QualityReport:
    """The `anomalies` table and single-row `report` table for one batch. Each write overwrites both."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.anomalies = Table(
            configure_session(spark), f"{output_dir}/quality/anomalies", ANOMALY
        )
        self.report = Table(
            spark, f"{output_dir}/quality/report", QUALITY_REPORT, "json"
        )

    def write(self, checked: DataFrame, checked_at: datetime) -> None:
        """Write the anomalies and report from the output of `quality.with_checks`."""
        results = materialize(
            checked.select(
                "ingest_seq", "article_id", "url", "title", "checks", "failed_checks"
            )
        )
        self.anomalies.replace(quality.anomalies(results))
        report = quality.report(quality.summary(results), self.anomalies.read())
        self.report.replace(report.withColumn("checked_at", F.lit(checked_at)))

    def publish(self, quality_log: QualityLog, run_id: str) -> float:
        """Log the stored report for a run and return its score. A low score logs a warning but never fails the run."""
        report = self.report.read()
        quality_log.log(run_id, report)
        score, below_threshold = report.select("score", "below_threshold").first()
        if below_threshold:
            log.warning(
                "Run %s has a quality score of %s, under %d",
                run_id,
                score,
                quality.QUALITY_THRESHOLD,
            )
        return score
