"""Explicit schemas for all inputs and stored tables. Schema inference is never used."""

Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _string_fields(*names: str) -> Schema:
    return dict.fromkeys(names, "string")


# Articles, from scraped to enriched.

ARTICLE = _string_fields(
    "article_id",
    "title",
    "author",
    "published_at",
    "category",
    "content",
    "source",
    "url",
    "language",
    "scraped_at",
    "country",
)
RAW_ARTICLE = {"ingest_seq": "bigint", "batch_at": "timestamp", **ARTICLE}
CLEAN_ARTICLE = {
    **_string_fields(
        "article_id", "title", "author", "published_at", "category", "content"
    ),
    "content_length": "int",
    **_string_fields("source", "url", "language", "country", "scraped_at", "layer"),
}
SILVER = {"ingest_seq": "bigint", **CLEAN_ARTICLE, "processed_at": "timestamp"}
REJECT = {**RAW_ARTICLE, "reason": "string", "kept_seq": "bigint"}
DATE_PARTS = {
    "pub_year": "int",
    "pub_month": "int",
    "pub_day": "int",
    "pub_weekday": "string",
    "pub_hour": "int",
}
MEASURES = {
    "word_count": "int",
    "char_count": "int",
    "title_word_count": "int",
    "reading_time_min": "double",
    "is_long_form": "boolean",
    **DATE_PARTS,
}
ENRICHED = {**SILVER, **MEASURES, "transformed_at": "timestamp"}
ARCHIVE = {
    **SILVER,
    "word_count": "int",
    "reading_time_min": "float",
    "is_long_form": "boolean",
    "published_at_ts": "timestamp",
    **{name: data_type for name, data_type in DATE_PARTS.items() if name != "pub_hour"},
    "transformed_at": "timestamp",
}

# Pages, lake files and messages.

SITE = {
    **_string_fields("source", "base_url", "country", "language", "layout"),
    "is_known": "boolean",
}
PAGE = {
    "page_id": "bigint",
    "crawl_id": "bigint",
    **_string_fields("source", "page_kind", "url"),
    "fetched_at": "timestamp",
    "http_status": "int",
    "html": "string",
}
SCRAPED = {
    "listing_page_id": "bigint",
    "link_rank": "int",
    "page_id": "bigint",
    **RAW_ARTICLE,
}
LAKE_OBJECT = {"object_key": "string", "written_at": "timestamp", "body": "string"}
MESSAGE_ORDER = {"msg_offset": "bigint", "topic_partition": "int"}
MESSAGE = {
    **MESSAGE_ORDER,
    "sent_at": "timestamp",
    **_string_fields("msg_key", "msg_value"),
}
MESSAGE_VALUE = {**ARTICLE, **_string_fields("ingested_at", "ingestion_mode")}
DECODED_MESSAGE = {
    **MESSAGE_ORDER,
    "sent_at": "timestamp",
    "msg_key": "string",
    **MESSAGE_VALUE,
}

# Gold tables. In each, the first column is the grouping key and the second is its count.

_RANKED = {"position": "int", "computed_at": "timestamp"}
GOLD = {
    "articles_per_source": {"source": "string", "article_count": "bigint", **_RANKED},
    "articles_per_day": {"day": "string", "article_count": "bigint", **_RANKED},
    "articles_per_category": {
        "category": "string",
        "article_count": "bigint",
        **_RANKED,
    },
    "articles_per_country": {"country": "string", "article_count": "bigint", **_RANKED},
    "language_distribution": {
        "language": "string",
        "article_count": "bigint",
        "percentage": "double",
        **_RANKED,
    },
    "top_keywords": {"keyword": "string", "frequency": "bigint", **_RANKED},
    "news_trends": {
        "category": "string",
        "article_count": "bigint",
        "sample_titles": "array<string>",
        "sources": "array<string>",
        **_RANKED,
    },
}

# Warehouse tables.

FACT_VALUES = {
    **_string_fields("article_id", "title", "author", "url"),
    "content_length": "int",
    "word_count": "int",
    "reading_time": "double",
    "is_long_form": "boolean",
    "published_at": "timestamp",
    "scraped_at": "timestamp",
    "date_id": "int",
}
FACT = {
    **FACT_VALUES,
    "source_id": "bigint",
    "category_id": "bigint",
    "language_id": "int",
    "loaded_at": "timestamp",
}
DIM_SOURCE = {
    "source_id": "bigint",
    **_string_fields("source_name", "country", "language"),
    "created_at": "timestamp",
}
DIM_CATEGORY = {
    "category_id": "bigint",
    "category_name": "string",
    "created_at": "timestamp",
}
DIM_LANGUAGE = {
    "language_id": "int",
    **_string_fields("language_code", "language_name"),
}
DIM_DATE = {
    "date_id": "int",
    "full_date": "date",
    "year": "int",
    "month": "int",
    "day": "int",
    "weekday": "string",
    "quarter": "int",
}
GOLD_SNAPSHOT = {
    **_string_fields("gold_table", "entity"),
    "computed_at": "timestamp",
    "item_count": "bigint",
    **_string_fields("sample_titles", "sources"),
}

# Quality and governance.

ANOMALY = {
    "ingest_seq": "bigint",
    **_string_fields("check_name", "article_id", "title", "dimension", "message"),
}
QUALITY_SCORES = {
    **dict.fromkeys(("total", "passed", "failed", "duplicates"), "bigint"),
    **dict.fromkeys(("score", "completeness", "validity", "coherence"), "double"),
}
QUALITY_REPORT = {
    **QUALITY_SCORES,
    "below_threshold": "boolean",
    "anomaly_count": "bigint",
    "preview": "array<string>",
    "more_anomalies": "bigint",
    "completeness_failures": "map<string,bigint>",
    "validity_failures": "map<string,bigint>",
    "checked_at": "timestamp",
}
QUALITY_LOG = {
    **_string_fields("log_id", "run_id"),
    "checked_at": "timestamp",
    "total": "bigint",
    "passed": "bigint",
    "score": "double",
    "report_json": "string",
}
_RUN_OUTCOME = {"articles_in": "bigint", "articles_out": "bigint", "notes": "string"}
RUN_EVENT = {
    "event_seq": "bigint",
    "run_id": "string",
    "event_at": "timestamp",
    **_string_fields("status", "dag_id"),
    **_RUN_OUTCOME,
}
RUN = {
    **_string_fields("run_id", "dag_id"),
    "start_time": "timestamp",
    "end_time": "timestamp",
    "status": "string",
    **_RUN_OUTCOME,
}
LINEAGE_EVENT = {
    **_string_fields("event_id", "run_id"),
    "logged_at": "timestamp",
    **_string_fields("layer", "operation", "input_ref", "output_ref"),
    "record_count": "bigint",
    "metadata": "string",
}
CATALOG_ENTRY = {
    **_string_fields(
        "dataset_id", "name", "layer", "description", "schema_json", "owner"
    ),
    "created_at": "timestamp",
    "updated_at": "timestamp",
    "record_count": "bigint",
    "tags": "string",
}
BATCH_OUTCOME = {
    "batch_at": "timestamp",
    **dict.fromkeys(
        ("raw_count", "silver_count", "new_facts", "total_facts"), "bigint"
    ),
    "quality_score": "double",
    "below_threshold": "boolean",
}

# Input tables in a data directory. Input logs use 32-bit counts; logs written by this library use 64-bit counts.
INPUT_TABLES = {
    "raw_articles": RAW_ARTICLE,
    "topic_messages": MESSAGE,
    "lake_objects": LAKE_OBJECT,
    "fetched_pages": PAGE,
    "news_sites": SITE,
    "stored_facts": FACT,
    "stored_sources": DIM_SOURCE,
    "stored_categories": DIM_CATEGORY,
    "gold_snapshots": {**GOLD_SNAPSHOT, "item_count": "int"},
    "run_events": {**RUN_EVENT, "articles_in": "int", "articles_out": "int"},
    "lineage_events": {**LINEAGE_EVENT, "record_count": "int"},
    "quality_log": {**QUALITY_LOG, "total": "int", "passed": "int"},
}
