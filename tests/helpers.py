"""Helpers for building small test tables and comparing results."""

import hashlib
import io
import json
import random
from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from broadsheet.queries import statements
from broadsheet.schemas import ARTICLE, INPUT_TABLES

NOW = datetime(2026, 1, 19, tzinfo=UTC)
SAMPLE_ARTICLE_TEXT = (
    "The council of the harbour town is meeting to discuss the budget for a bridge. "
    * 3
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def create_arrow_table(table_name, rows):
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in INPUT_TABLES[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_input_df(spark, table_name, rows):
    """Create a DataFrame with an input table's schema, filling missing columns with nulls."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def write_tables(data_dir, **tables):
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for table_name in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            Path(data_dir) / f"{table_name}.parquet",
        )
    return str(data_dir)


def article(ingest_seq, **changes):
    """Build a synthetic raw article whose default values pass all validation checks."""
    url = f"https://herald.example/{ingest_seq}"
    return {
        "ingest_seq": ingest_seq,
        "batch_at": datetime(2026, 1, 10, 9, tzinfo=UTC),
        "article_id": hashlib.md5(url.encode()).hexdigest(),
        "title": f"Story {ingest_seq}",
        "author": "Some Writer",
        "published_at": "2026-01-10T08:00:00",
        "category": "Politics",
        "content": SAMPLE_ARTICLE_TEXT,
        "source": "Herald",
        "url": url,
        "language": "en",
        "scraped_at": "2026-01-10T08:30:00.000000",
        "country": "GB",
    } | changes


def make_site(source="Herald", **changes):
    defaults = {
        "base_url": "https://herald.example",
        "country": "GB",
        "language": "en",
        "is_known": True,
    }
    return {"source": source, **defaults, **changes}


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value


def rows_of(result):
    return result if isinstance(result, list) else result.toArrow().to_pylist()


def values(result, *columns):
    """Return the given columns as sorted tuples, or as sorted values for a single column."""
    selected_rows = [tuple(row[name] for name in columns) for row in rows_of(result)]
    selected_rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in selected_rows] if len(columns) == 1 else selected_rows


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists of dicts have the same rows, ignoring order but counting duplicates."""

    def to_multiset(result):
        return Counter(
            tuple((k, _normalize_value(row[k])) for k in sorted(row))
            for row in rows_of(result)
        )

    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = sorted(actual_rows - expected_rows, key=repr)
    missing = sorted(expected_rows - actual_rows, key=repr)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"


def run_duckdb(data_dir, statement):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(statement)).to_pylist()


def evaluate_column_function(spark, function, inputs, data_type="string"):
    """Apply a single-argument Column function to the inputs and return the results in input order."""
    table = pa.table(
        {
            "place": range(len(inputs)),
            "input": pa.array(inputs, _ARROW_TYPES[data_type]),
        }
    )
    result_df = spark.createDataFrame(table).select(
        "place", function(F.col("input")).alias("output")
    )
    return [
        row["output"]
        for row in sorted(rows_of(result_df), key=lambda row: row["place"])
    ]


def generate_random_texts(fragments, count, longest, seed=1):
    """Generate `count` strings, each a concatenation of up to `longest` random fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(longest + 1)))
        for _ in range(count)
    ]


def get_expected_rows(data_dir, query_name):
    """Run a query's reference SQL in DuckDB and return the rows."""
    return run_duckdb(data_dir, statements.statement(query_name))


def read_input_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def track_column_evaluations(df, column):
    """Wrap a column in an identity UDF and return the DataFrame with an accumulator that counts its evaluations."""
    evaluation_count = df.sparkSession.sparkContext.accumulator(0)

    @F.udf(df.schema[column].dataType)
    def count_evaluation(value):
        evaluation_count.add(1)
        return value

    return df.withColumn(column, count_evaluation(column)), evaluation_count


def write_lake_file(lake_dir, object_key, body):
    """Write a list of articles as an indented JSON array, or a string verbatim."""
    if isinstance(body, list):
        body = json.dumps(
            [{name: row[name] for name in ARTICLE} for row in body],
            indent=2,
            ensure_ascii=False,
        )
    (lake_dir / object_key).parent.mkdir(parents=True, exist_ok=True)
    (lake_dir / object_key).write_text(body, encoding="utf-8")


class Crash(Exception):
    """A failure injected by a test."""


def crash_once(monkeypatch, target, method_name, before):
    """Patch a method to raise `Crash` instead of running the first call whose arguments satisfy `before`."""
    original = getattr(target, method_name)

    def crash_on_match(*args):
        if before(*args):
            monkeypatch.setattr(target, method_name, original)
            raise Crash
        return original(*args)

    monkeypatch.setattr(target, method_name, crash_on_match)
