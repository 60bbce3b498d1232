"""Build the article archive for analysts, partitioned by publication month and source, and export SQL aggregates."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.folders import safe_partition_value
from broadsheet.operators.enrichment import enrich_for_archive
from broadsheet.schemas import ARCHIVE, SILVER, to_ddl
from broadsheet.session import configure_session, run_concurrently
from broadsheet.sources.table import Table

_STORAGE_SCHEMA = {**ARCHIVE, "full_source": "string"}
AGGREGATES = {
    "articles_per_source": """
        SELECT source, count(*) AS article_count, avg(word_count) AS avg_word_count
        FROM articles GROUP BY ALL
    """,
    "articles_per_day": """
        SELECT date_format(published_at_ts, 'yyyy-MM-dd') AS day, count(*) AS article_count
        FROM articles WHERE published_at_ts IS NOT NULL GROUP BY ALL
    """,
    "articles_per_category": """
        SELECT category, count(*) AS article_count, count(DISTINCT source) AS source_count
        FROM articles GROUP BY ALL
    """,
    "articles_per_language": """
        WITH counts AS (SELECT language, count(*) AS article_count FROM articles GROUP BY ALL)
        SELECT *, double(round(100.0 * article_count / (SELECT sum(article_count) FROM counts), 2)) AS percentage
        FROM counts
    """,
}


class Archive(Table):
    """Archive table. A `source` that is not a valid directory name is hashed, with the original in `full_source`."""

    def read(self) -> DataFrame:
        return _with_full_source(super().read())


def build_archive(
    spark: SparkSession, silver_path: str, output_dir: str, transformed_at: datetime
) -> Archive:
    """Read silver JSON, add the archive metrics and overwrite `articles.parquet` in the output directory."""
    silver = configure_session(spark).read.json(silver_path, to_ddl(SILVER))
    partition_cols = ["pub_year", "pub_month", "source"]
    archive = Archive(
        spark,
        f"{output_dir}/articles.parquet",
        _STORAGE_SCHEMA,
        partition_by=partition_cols,
        gather=True,
    )
    source = F.col("source")
    safe_source = safe_partition_value(F.col("source"))
    storage_cols = {
        "transformed_at": F.lit(transformed_at),
        "source": safe_source,
        "full_source": F.when(safe_source != source, source),
    }
    archive.replace(enrich_for_archive(silver).withColumns(storage_cols))
    return archive


def _with_full_source(df: DataFrame) -> DataFrame:
    return df.withColumn("source", F.coalesce("full_source", "source")).drop(
        "full_source"
    )


def export_aggregates(
    spark: SparkSession, articles_path: str, output_dir: str
) -> dict[str, Table]:
    """Export each SQL aggregate to a JSON directory. Reads Parquet if the input path ends in `.parquet`, else JSON."""
    input_format = (
        "parquet" if articles_path.rstrip("/").endswith(".parquet") else "json"
    )
    articles = configure_session(spark).read.load(
        articles_path, input_format, to_ddl(_STORAGE_SCHEMA)
    )
    _with_full_source(articles).createOrReplaceTempView("articles")
    results = {name: spark.sql(query) for name, query in AGGREGATES.items()}
    exports = {
        name: Table(spark, f"{output_dir}/{name}", dict(df.dtypes), "json")
        for name, df in results.items()
    }
    run_concurrently(
        spark, *[partial(exports[name].replace, df) for name, df in results.items()]
    )
    return exports
