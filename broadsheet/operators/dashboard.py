"""Dashboard panels and summary metrics, built from the gold snapshot history in the warehouse."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.dates import parse_iso_date
from broadsheet.operators.ranking import top_n_rows, with_row_number
from broadsheet.workspace import materialize

PANEL_SOURCES = 20
PANEL_KEYWORDS = 20
TIMELINE_DAYS = 30
CHART_CATEGORIES = 8


def get_latest_counts(snapshots: DataFrame) -> DataFrame:
    """Return each entity's count from its latest snapshot. Summing snapshots would double-count articles."""
    return snapshots.groupBy("gold_table", "entity").agg(
        F.coalesce(F.max_by("item_count", "computed_at"), F.lit(0))
        .cast("bigint")
        .alias("item_count"),
        F.max("computed_at").alias("computed_at"),
    )


def _filter_by_table(counts: DataFrame, gold_table: str) -> DataFrame:
    return counts.filter(F.col("gold_table") == gold_table).select(
        "entity", "item_count"
    )


def _count_desc_order() -> list[Column]:
    return [F.desc("item_count"), F.asc("entity")]


def build_panels(snapshots: DataFrame) -> DataFrame:
    """Build the source, keyword, category and timeline panel rows with their display positions."""
    latest = materialize(get_latest_counts(snapshots))
    daily_counts = _filter_by_table(latest, "articles_per_day").filter(
        parse_iso_date(F.col("entity")).isNotNull()
    )
    latest_days = daily_counts.orderBy(F.desc("entity")).limit(TIMELINE_DAYS)
    panels = {
        "sources": top_n_rows(
            _filter_by_table(latest, "articles_per_source"),
            PANEL_SOURCES,
            _count_desc_order(),
        ),
        "keywords": top_n_rows(
            _filter_by_table(latest, "top_keywords"),
            PANEL_KEYWORDS,
            _count_desc_order(),
        ),
        "categories": with_row_number(
            _filter_by_table(latest, "articles_per_category"), _count_desc_order()
        ),
        "timeline": top_n_rows(latest_days, TIMELINE_DAYS, ["entity"]),
    }
    combined = reduce(
        DataFrame.unionByName,
        [panel.withColumn("panel", F.lit(name)) for name, panel in panels.items()],
    )
    in_chart = (F.col("panel") != "categories") | (
        F.col("position") <= CHART_CATEGORIES
    )
    return combined.select(
        "panel",
        "entity",
        "item_count",
        F.col("position").cast("int"),
        in_chart.alias("in_chart"),
    )


def build_summary_metrics(snapshots: DataFrame) -> DataFrame:
    """Return one row of article and source totals (source panel and overall), category count and last refresh time."""
    latest = materialize(get_latest_counts(snapshots))
    top_sources = (
        _filter_by_table(latest, "articles_per_source")
        .orderBy(*_count_desc_order())
        .limit(PANEL_SOURCES)
    )
    combined = latest.unionByName(
        top_sources.withColumn("is_shown", F.lit(True)), allowMissingColumns=True
    )
    is_source = F.col("gold_table") == "articles_per_source"

    def sum_article_counts(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("item_count"))), F.lit(0))

    return combined.agg(
        sum_article_counts(F.col("is_shown")).alias("total_articles"),
        F.count("is_shown").alias("total_sources"),
        F.count_if(F.col("gold_table") == "articles_per_category").alias(
            "total_categories"
        ),
        sum_article_counts(is_source).alias("all_articles"),
        F.count_if(is_source).alias("all_sources"),
        F.max("computed_at").alias("last_computed_at"),
    )
