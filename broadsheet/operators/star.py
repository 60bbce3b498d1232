"""Star schema: build fact and dimension rows from articles, and query the resulting tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.common import UNKNOWN, coalesce_unknown
from broadsheet.functions.dates import date_to_id, id_to_date, iso_reading, weekday_name
from broadsheet.operators.ranking import with_row_number
from broadsheet.schemas import FACT_VALUES

# Language dimension members. IDs are assigned in this order, starting at 1.
LANGUAGES = {
    "fr": "Français",
    "en": "English",
    "ar": "العربية",
    "es": "Español",
    "de": "Deutsch",
    UNKNOWN: "Unknown",
}
DENORMALIZED_FACT_COLUMNS = (
    *FACT_VALUES,
    "source_name",
    "category_name",
    "language_code",
)

# Both views pre-aggregate by foreign key and join the small result, which avoids joining the full fact table.
VIEWS = {
    "v_articles_daily_by_source": """
        WITH per_id AS (
            SELECT date_id, source_id, count(*) AS facts, sum(word_count) AS words, count(word_count) AS measured
            FROM fact_articles
            GROUP BY ALL
        )
        SELECT full_date, source_name, sum(facts) AS article_count, sum(words) / sum(measured) AS avg_words
        FROM per_id JOIN dim_date USING (date_id) JOIN dim_source USING (source_id)
        GROUP BY ALL
    """,
    "v_language_distribution": """
        WITH per_id AS (SELECT language_id, count(*) AS article_count FROM fact_articles GROUP BY ALL)
        SELECT language_code, language_name, article_count,
               double(round(100.0 * article_count / sum(article_count) OVER (), 2)) AS percentage
        FROM per_id JOIN dim_language USING (language_id)
    """,
}


def build_language_dimension(spark: SparkSession) -> DataFrame:
    """Build the language dimension from `LANGUAGES`."""
    rows = ", ".join(
        f"({lang_id}, '{code}', '{name}')"
        for lang_id, (code, name) in enumerate(LANGUAGES.items(), 1)
    )
    return spark.sql(
        f"VALUES {rows} AS languages (language_id, language_code, language_name)"
    )


def publication_day() -> Column:
    """Parse a cleaned article's publication date, which may be valid even when the time component is not."""
    return iso_reading(F.substring("published_at", 1, 10)).cast("date")


def build_date_dimension(df: DataFrame, day: Column) -> DataFrame:
    """Build date dimension rows for the distinct non-null dates in a DataFrame."""
    dates = df.select(day.alias("full_date")).distinct().dropna()
    return dates.select(
        date_to_id(F.col("full_date")).alias("date_id"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.day("full_date").alias("day"),
        weekday_name("full_date").alias("weekday"),
        F.quarter("full_date").alias("quarter"),
    )


def build_date_dimension_from_facts(facts: DataFrame) -> DataFrame:
    """Build the date dimension for the date IDs referenced by the fact table."""
    return build_date_dimension(
        facts.select("date_id").distinct(), id_to_date(F.col("date_id"))
    )


def language_id() -> Column:
    """Look up the dimension ID for a cleaned article's `language`, falling back to the 'unknown' member."""
    matched_id = F.nullif(
        F.array_position(F.lit(list(LANGUAGES)), F.col("language")), F.lit(0)
    )
    return F.coalesce(matched_id, F.lit(len(LANGUAGES)))


def to_fact_rows(enriched: DataFrame) -> DataFrame:
    """Add fact columns to enriched articles. Source and category names are resolved to IDs later."""
    return enriched.withColumn("full_date", publication_day()).withColumns(
        {
            "reading_time": F.col("reading_time_min"),
            "published_at": iso_reading("published_at"),
            "scraped_at": iso_reading("scraped_at"),
            "date_id": date_to_id(F.col("full_date")),
            "source_name": coalesce_unknown("source"),
            "category_name": F.col("category"),
            "language_id": language_id(),
        }
    )


def new_dimension_members(
    offered: DataFrame, existing: DataFrame, dimension: str
) -> DataFrame:
    """Build `source` or `category` dimension rows for the names in `offered` that are not in `existing`.

    Surrogate keys continue from the maximum existing ID, ordered by each name's earliest `ingest_seq`.
    `created_at` is set to that row's `loaded_at`.
    """
    name_col = f"{dimension}_name"
    id_col = f"{dimension}_id"
    new_names = (
        offered.groupBy(name_col)
        .agg(
            F.min("ingest_seq").alias("first_seen"),
            F.min_by("loaded_at", "ingest_seq").alias("created_at"),
        )
        .join(existing, name_col, "left_anti")
    )
    max_id = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    members = with_row_number(new_names, ["first_seen"]).select(
        (max_id + F.col("position")).alias(id_col), name_col, "created_at"
    )
    return existing.limit(0).unionByName(members, allowMissingColumns=True)


def with_dangling_ids(
    facts: DataFrame, sources: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add `dangling_ids`, mapping column names to orphaned foreign keys that a new member could be assigned."""
    entries = []
    for key, dimension in (("source_id", sources), ("category_id", categories)):
        max_id = dimension.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
        entries.append(
            F.when(
                F.col(key) > max_id,
                F.struct(F.lit(key).alias("key"), F.col(key).alias("id")),
            )
        )
    return facts.withColumn(
        "dangling_ids", F.map_from_entries(F.array_compact(F.array(*entries)))
    )


def nullify_dangling_ids(facts: DataFrame) -> DataFrame:
    """Set dangling IDs to null so that old facts cannot join to unrelated new dimension members."""
    foreign_keys = ("source_id", "category_id")
    return facts.withColumns(
        {
            key: F.when(F.col("dangling_ids")[key].isNull(), F.col(key))
            for key in foreign_keys
        }
    )


def already_loaded_articles(enriched: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the articles whose ID is already in the fact table, with title and word count differences."""
    incoming = enriched.selectExpr(
        "article_id", "title as incoming_title", "bigint(word_count) as incoming_words"
    )
    return incoming.join(facts, "article_id").selectExpr(
        "article_id",
        "title as stored_title",
        "incoming_title",
        "title != incoming_title as title_changed",
        "incoming_words - word_count as word_count_change",
        "loaded_at",
    )


@dataclass(frozen=True)
class Star:
    """The fact table and its four dimensions. Field names are used as the SQL table names."""

    fact_articles: DataFrame
    dim_source: DataFrame
    dim_category: DataFrame
    dim_date: DataFrame
    dim_language: DataFrame

    @classmethod
    def around(
        cls, facts: DataFrame, sources: DataFrame, categories: DataFrame
    ) -> "Star":
        """Build a star schema from facts, sources and categories, generating the date and language dimensions."""
        return cls(
            facts,
            sources,
            categories,
            build_date_dimension_from_facts(facts),
            build_language_dimension(facts.sparkSession),
        )

    def sql(self, text: str, **parameters: object) -> DataFrame:
        """Run a SQL query against the five tables and two views, binding `parameters` to `:name` placeholders."""
        spark = self.fact_articles.sparkSession
        for name, table in vars(self).items():
            table.createOrReplaceTempView(name)
        for name, view_sql in VIEWS.items():
            spark.sql(view_sql).createOrReplaceTempView(name)
        return spark.sql(text, args=parameters)

    def named_facts(self) -> DataFrame:
        """Denormalize facts with source name, category name and language code. Unmatched keys yield nulls."""
        return (
            self.fact_articles.join(
                self.dim_source.select("source_id", "source_name"), "source_id", "left"
            )
            .join(
                self.dim_category.select("category_id", "category_name"),
                "category_id",
                "left",
            )
            .join(
                self.dim_language.select("language_id", "language_code"),
                "language_id",
                "left",
            )
        )

    def integrity(self) -> DataFrame:
        """Check referential integrity by counting null, matched and orphaned fact rows for each foreign key."""
        dimensions = {
            "source_id": self.dim_source,
            "category_id": self.dim_category,
            "language_id": self.dim_language,
            "date_id": self.dim_date,
        }
        dangling_cols = [
            name for name in self.fact_articles.columns if name == "dangling_ids"
        ]
        dangling_expr = "dangling_ids[reference]" if dangling_cols else "null"
        rows = self.fact_articles.unpivot(
            dangling_cols, list(dimensions), "reference", "id"
        )
        rows = rows.selectExpr(
            "reference",
            "id",
            f"bigint({dangling_expr}) as dangling",
            "1 as facts",
            "false as is_member",
        )
        # Union in the dimension members with a fact count of zero, plus one placeholder row per foreign key
        # so that all four appear in the result even when the fact table is empty.
        placeholder = rows.sparkSession.range(0, 1, numPartitions=1)
        for key, dimension in dimensions.items():
            rows = rows.union(
                dimension.selectExpr(f"'{key}'", key, "null", "0", "true")
            )
            rows = rows.union(
                placeholder.selectExpr(f"'{key}'", "null", "null", "0", "false")
            )
        counts_by_id = rows.groupBy("reference", "id", "dangling").agg(
            F.sum("facts").alias("facts"), F.bool_or("is_member").alias("is_member")
        )
        is_orphan = F.coalesce("id", "dangling").isNotNull() & ~F.col("is_member")

        def count_facts(condition: Column) -> Column:
            return F.sum(F.when(condition, F.col("facts")).otherwise(0))

        return counts_by_id.groupBy("reference").agg(
            count_facts(F.isnull("id") & ~is_orphan).alias("null_count"),
            count_facts(F.col("is_member")).alias("matched_count"),
            count_facts(is_orphan).alias("orphan_count"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
