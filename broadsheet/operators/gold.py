"""Gold tables: article counts by five dimensions, and category trends.

`within` lists additional grouping columns, such as the hourly batch. Tables are computed separately per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.common import empty_to_null, coalesce_unknown, round_exact
from broadsheet.operators.ranking import top_n_rows, with_row_number
from broadsheet.schemas import GOLD
from broadsheet.workspace import materialize

COUNT_TABLES = (
    "articles_per_source",
    "articles_per_day",
    "articles_per_category",
    "articles_per_country",
    "language_distribution",
)
TREND_TABLE = "news_trends"
LIST_COLUMNS = ("sample_titles", "sources")
TREND_CATEGORIES = 10
TREND_TITLES = 3


def _entity_expr(table: str) -> Column:
    """Return a table's grouping key expression. Count tables exclude articles with a null key."""
    if table == TREND_TABLE:
        return F.col("category")
    if table == "articles_per_day":
        return empty_to_null(
            F.substring(F.coalesce("published_at", "scraped_at"), 1, 10)
        )
    return coalesce_unknown(entity_column(table))


def entity_column(table: str) -> str:
    """Return the name of a gold table's entity (grouping key) column."""
    return list(GOLD[table])[0]


def count_column(table: str) -> str:
    """Return the name of a gold table's count column."""
    return list(GOLD[table])[1]


def entity_counts(
    articles: DataFrame,
    tables: Sequence[str] = COUNT_TABLES,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute counts for several tables in one pass, as rows of `gold_table`, `entity` and `article_count`.

    If `tables` includes the trend table, its categories are counted per source and a `source` column is added.
    """
    id_cols = [*within, "ingest_seq"]
    group_cols = [*within, "gold_table", "entity"]
    is_trend = F.col("gold_table") == TREND_TABLE
    if TREND_TABLE in tables:
        id_cols.append("source")
        group_cols.append(F.when(is_trend, empty_to_null("source")).alias("source"))
    return (
        articles.select(
            *id_cols, *[_entity_expr(table).alias(table) for table in tables]
        )
        .unpivot(id_cols, list(tables), "gold_table", "entity")
        .filter(F.isnotnull("entity") | is_trend)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("article_count"), F.min("ingest_seq").alias("first_seen")
        )
    )


def count_tables(
    articles: DataFrame,
    tables: Sequence[str] = COUNT_TABLES,
    within: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the count tables, keyed by name. Days rank latest first, others by count and then ingestion order.

    Pass precomputed `entity_counts` as `counts` to reuse them.
    """
    if counts is None:
        counts = entity_counts(articles, tables, within)
    day_desc = F.when(F.col("gold_table") == "articles_per_day", F.col("entity")).desc()
    order_by = [day_desc, F.desc("article_count"), "first_seen"]
    group_cols = [*within, "gold_table"]
    subset = counts.filter(F.col("gold_table").isin(*tables)).select(
        *group_cols, "entity", "article_count", "first_seen"
    )
    ranked = with_row_number(subset, order_by, group_cols)
    if len(tables) > 1:
        # Avoid recomputing the ranking for each table.
        ranked = materialize(ranked)

    def build_table(name: str) -> DataFrame:
        df = ranked.filter(F.col("gold_table") == name)
        measures = [F.col("article_count")]
        if "percentage" in GOLD[name]:
            df = df.join(
                df.groupBy(*group_cols).agg(F.sum("article_count").alias("total")),
                group_cols,
            )
            measures.append(
                round_exact(F.col("article_count") / F.col("total") * 100, 2).alias(
                    "percentage"
                )
            )
        entity = F.col("entity").alias(entity_column(name))
        return df.select(*within, entity, *measures, F.col("position").cast("int"))

    return {name: build_table(name) for name in tables}


def news_trends(
    articles: DataFrame, within: Sequence[str] = (), counts: DataFrame | None = None
) -> DataFrame:
    """Return the top categories by article count, with their first ingested titles and their sources.

    `articles` is scanned twice, or once if `counts` holds its materialized `entity_counts` for the trend table.
    """
    if counts is None:
        counts = materialize(entity_counts(articles, [TREND_TABLE], within))
    group_cols = [*within, "category"]
    source_counts = counts.filter(F.col("gold_table") == TREND_TABLE).withColumnRenamed(
        "entity", "category"
    )
    category_counts = source_counts.groupBy(*group_cols).agg(
        F.sum("article_count").alias("article_count"),
        F.min("first_seen").alias("first_seen"),
    )
    trends = (
        top_n_rows(
            category_counts,
            TREND_CATEGORIES,
            [F.desc("article_count"), "first_seen"],
            within,
        )
        .join(source_counts.select(*group_cols, "source"), group_cols)
        .groupBy(*group_cols, "article_count", "position")
        .agg(F.sort_array(F.collect_list("source")).alias("sources"))
    )
    titles = (
        top_n_rows(
            articles.select(*group_cols, "ingest_seq", "title"),
            TREND_TITLES,
            ["ingest_seq"],
            group_cols,
        )
        .groupBy(*group_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "title")))["title"].alias(
                "sample_titles"
            )
        )
    )
    return trends.join(titles, group_cols).select(
        *group_cols, "article_count", "sample_titles", "sources", "position"
    )


def to_entity_rows(table_name: str, df: DataFrame) -> DataFrame:
    """Convert a stored gold table to the common entity schema, serializing list columns as JSON."""

    def serialize_list(column: str) -> Column:
        return (
            F.to_json(column)
            if column in GOLD[table_name]
            else F.lit(None).cast("string")
        ).alias(column)

    return df.select(
        F.lit(table_name).alias("gold_table"),
        F.col(entity_column(table_name)).alias("entity"),
        F.col(count_column(table_name)).alias("item_count"),
        "position",
        "computed_at",
        *map(serialize_list, LIST_COLUMNS),
    )


def get_table_history(table_name: str, snapshots: DataFrame) -> DataFrame:
    """Return all snapshots of a gold table, using its table-specific entity and count column names."""
    return snapshots.filter(F.col("gold_table") == table_name).select(
        F.col("entity").alias(
            "date" if table_name == "articles_per_day" else entity_column(table_name)
        ),
        F.col("item_count").alias(count_column(table_name)),
        *[column for column in LIST_COLUMNS if column in GOLD[table_name]],
        "computed_at",
    )
