"""Queries for warehouse loads, analyst reports and the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators import dashboard, star
from broadsheet.plans.ingestion import backfill_languages
from broadsheet.plans.layers import read_gold_folder
from broadsheet.queries.common import (
    AS_OF,
    added_facts,
    open_existing_warehouse,
    read_enriched,
    read_silver,
    read_warehouse_tables,
    write_gold,
)
from broadsheet.session import run_concurrently
from broadsheet.sources.inputs import read_table, read_text_table
from broadsheet.sources.warehouse import ADOPTED_LOAD_ID, Warehouse
from broadsheet.workspace import new_workspace_path

QUARTERLY_READING_LOAD_SQL = """
    WITH per_id AS (
        SELECT date_id, source_id, category_id, count(*) AS facts, count_if(is_long_form) AS long_forms,
               sum(word_count) AS words, sum(reading_time) AS minutes, count(reading_time) AS timed
        FROM fact_articles
        GROUP BY ALL
    )
    SELECT coalesce(year, 0) AS year, coalesce(quarter, 0) AS quarter,
           coalesce(source_name, 'unknown') AS source_name,
           coalesce(category_name, 'Non classé') AS category_name,
           sum(facts) AS article_count, sum(long_forms) AS long_form_count,
           coalesce(sum(words), 0) AS total_words, sum(minutes) / sum(timed) AS avg_reading_time
    FROM per_id
    LEFT JOIN dim_date USING (date_id)
    LEFT JOIN dim_source USING (source_id)
    LEFT JOIN dim_category USING (category_id)
    GROUP BY ALL
"""


def warehouse_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the enriched articles into an empty warehouse and return the fact rows with their dimension names."""
    warehouse = Warehouse(spark, new_workspace_path(spark, "first-load"))
    warehouse.load_articles(read_enriched(spark, data_dir), "first", F.lit(AS_OF))
    return added_facts(warehouse)


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batch into the existing warehouse and return all fact rows with an `is_new` flag."""
    warehouse = open_existing_warehouse(
        spark, data_dir, new_workspace_path(spark, "incremental-load")
    )
    warehouse.load_articles(read_enriched(spark, data_dir), "incremental", F.lit(AS_OF))
    return (
        warehouse.star()
        .named_facts()
        .select(
            *star.DENORMALIZED_FACT_COLUMNS,
            (F.col("load_id") != ADOPTED_LOAD_ID).alias("is_new"),
        )
    )


def warehouse_language_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing languages in the fact table from the bronze history and return the outcome for each row."""
    root = new_workspace_path(spark, "language-backfill")
    warehouse = open_existing_warehouse(spark, data_dir, root)
    backfill_languages(
        read_text_table(spark, data_dir, "lake_objects"), warehouse, root
    )
    original_languages = read_table(spark, data_dir, "stored_facts").selectExpr(
        "article_id", "language_id as stored_id"
    )
    outcome = (
        F.when(F.isnotnull("stored_id"), "kept")
        .when(F.isnull("language_id"), "no_text")
        .otherwise("filled")
    )
    facts = warehouse.facts.read().join(original_languages, "article_id")
    return facts.select(
        "article_id", "title", "language_id", "loaded_at", outcome.alias("outcome")
    )


def warehouse_ignored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles that would be skipped as already loaded, and how they differ from the existing fact rows."""
    return star.already_loaded_articles(
        read_enriched(spark, data_dir), read_table(spark, data_dir, "stored_facts")
    )


def _merge_dimension(
    spark: SparkSession, data_dir: str, dimension: str, stored_table: str
) -> DataFrame:
    existing = read_table(spark, data_dir, stored_table)
    warehouse = Warehouse(spark, new_workspace_path(spark, f"dim-{dimension}"))
    warehouse.named_dimensions[dimension].append(existing)
    incoming = star.to_fact_rows(read_enriched(spark, data_dir)).withColumn(
        "loaded_at", F.lit(AS_OF)
    )
    join_key = f"{dimension}_id"
    existing_keys = existing.select(join_key, F.lit(False).alias("is_new"))
    return (
        warehouse.merge_names(dimension, incoming)
        .join(existing_keys, join_key, "left")
        .fillna({"is_new": True})
    )


def dim_source_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the batch's new sources into the source dimension and return all members with an `is_new` flag."""
    return _merge_dimension(spark, data_dir, "source", "stored_sources")


def dim_category_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the batch's new categories into the category dimension and return all members with an `is_new` flag."""
    return _merge_dimension(spark, data_dir, "category", "stored_categories")


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the date dimension for the batch's publication dates."""
    warehouse = Warehouse(spark, new_workspace_path(spark, "dim-date"))
    return warehouse.merge_dates(read_silver(spark, data_dir), star.publication_day())


def gold_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a run's gold output to the warehouse snapshot table and return all snapshots."""
    root = new_workspace_path(spark, "snapshots")
    warehouse = Warehouse(spark, root)
    layers, _ = run_concurrently(
        spark,
        lambda: write_gold(spark, data_dir, root),
        lambda: warehouse.adopt_snapshots(
            read_table(spark, data_dir, "gold_snapshots")
        ),
    )
    warehouse.load_snapshots(read_gold_folder(spark, layers.gold_folder))
    return warehouse.snapshots.read().drop("computed_day")


def _read_star_schema(spark: SparkSession, data_dir: str) -> star.Star:
    return star.Star.around(*read_warehouse_tables(spark, data_dir))


def view_daily_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the warehouse view of article count and mean length per publication date and source."""
    return _read_star_schema(spark, data_dir).sql("TABLE v_articles_daily_by_source")


def view_language_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the warehouse view of article count and share per language."""
    return _read_star_schema(spark, data_dir).sql("TABLE v_language_distribution")


def warehouse_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL report on the star schema: article volume and reading time per quarter, source and category."""
    return _read_star_schema(spark, data_dir).sql(QUARTERLY_READING_LOAD_SQL)


def warehouse_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows with null, valid and orphaned foreign keys for each of the four dimensions."""
    return _read_star_schema(spark, data_dir).integrity()


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows for the dashboard's source, keyword, category and timeline panels."""
    return dashboard.build_panels(read_table(spark, data_dir, "gold_snapshots"))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's summary metrics."""
    return dashboard.build_summary_metrics(
        read_table(spark, data_dir, "gold_snapshots")
    )
