"""Jobs that each write one layer to a named table in an output directory. A rerun overwrites that table."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.operators import gold, keywords
from broadsheet.operators.enrichment import enrich
from broadsheet.operators.silver import rejected_articles, silver_articles
from broadsheet.session import configure_session, run_concurrently
from broadsheet.sources import files
from broadsheet.sources.table import Table
from broadsheet.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverReport:
    """Input and output row counts for the silver job."""

    read: int
    kept: int

    @property
    def dropped(self) -> int:
        return self.read - self.kept


class Layers:
    """The silver, reject, enriched and gold tables for one batch."""

    def __init__(
        self, spark: SparkSession, output_dir: str, silver_format: str = "parquet"
    ):
        self.spark = configure_session(spark)
        self.silver = Table(
            spark,
            f"{output_dir}/silver",
            schemas.SILVER,
            silver_format,
            holds_text=True,
        )
        self.rejects = Table(spark, f"{output_dir}/rejects", schemas.REJECT)
        self.enriched = Table(
            spark, f"{output_dir}/enriched", schemas.ENRICHED, holds_text=True
        )
        self.gold_folder = f"{output_dir}/gold"
        self.gold = get_gold_tables(spark, self.gold_folder)

    def write_silver(
        self, raw: DataFrame, processed_at: datetime, raw_count: int | None = None
    ) -> SilverReport:
        """Clean and write the first valid record for each article. Pass `raw_count` to skip counting the input."""
        articles = silver_articles(raw).withColumn("processed_at", F.lit(processed_at))
        count_raw = raw.count if raw_count is None else lambda: raw_count
        report = SilverReport(
            *run_concurrently(
                self.spark, count_raw, lambda: self.silver.replace(articles)
            )
        )
        log.info(
            "Silver read %d rows, kept %d and dropped %d",
            report.read,
            report.kept,
            report.dropped,
        )
        return report

    def write_rejects(self, raw: DataFrame) -> int:
        """Quarantine the raw rows excluded from silver, each with its rejection reason."""
        return self.rejects.replace(rejected_articles(raw))

    def write_enriched(self, silver: DataFrame, transformed_at: datetime) -> int:
        """Enrich silver articles with metrics and date parts and write them to the enriched table."""
        return self.enriched.replace(
            enrich(silver).withColumn("transformed_at", F.lit(transformed_at))
        )

    def write_gold(self, articles: DataFrame, computed_at: datetime) -> None:
        """Write the seven gold tables with a `computed_at` timestamp. `articles` should be stored or materialized."""
        compute_gold(
            articles,
            lambda name, df: self.gold[name].replace(
                df.withColumn("computed_at", F.lit(computed_at))
            ),
        )


def get_gold_tables(spark: SparkSession, gold_dir: str) -> dict[str, Table]:
    """Return the seven gold tables under `gold_dir`, keyed by name."""
    return {
        name: Table(spark, f"{gold_dir}/{name}", schema)
        for name, schema in schemas.GOLD.items()
    }


def compute_gold(
    articles: DataFrame,
    write_table: Callable[[str, DataFrame], object],
    within: Sequence[str] = (),
) -> None:
    """Compute the seven gold tables concurrently and call `write_table(name, df)` for each.

    `articles` is scanned separately for counts, sample titles and keywords, so it should be stored or materialized.
    Only the keyword ranking reads the article text, and only if there is no precomputed `keywords` column.
    """
    spark = articles.sparkSession

    def write_counts_and_trends() -> None:
        counts = materialize(
            gold.entity_counts(articles, [*gold.COUNT_TABLES, gold.TREND_TABLE], within)
        )
        tables = gold.count_tables(articles, within=within, counts=counts)
        tables[gold.TREND_TABLE] = gold.news_trends(articles, within, counts)
        run_concurrently(
            spark, *[partial(write_table, name, df) for name, df in tables.items()]
        )

    def write_keywords() -> None:
        article_keywords = (
            articles
            if "keywords" in articles.columns
            else keywords.with_keywords(articles)
        )
        write_table(
            "top_keywords",
            keywords.rank_keywords(
                keywords.keyword_frequencies(article_keywords, within), within
            ),
        )

    run_concurrently(spark, write_counts_and_trends, write_keywords)


def read_gold_folder(spark: SparkSession, gold_dir: str) -> dict[str, DataFrame]:
    """Read the gold tables in `gold_dir`, keyed by name. Each is a Parquet directory or a single-array `.json` file."""
    tables = {}
    for entry in files.list_dir(configure_session(spark), gold_dir):
        name, _, extension = entry.partition(".")
        if name in schemas.GOLD and extension in ("", "parquet", "json"):
            schema = schemas.to_ddl(schemas.GOLD[name])
            tables[name] = spark.read.load(
                f"{gold_dir}/{entry}", extension or "parquet", schema, multiLine=True
            )
    return tables
