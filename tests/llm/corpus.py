"""Small test corpora. All text is synthetic, with words built from random syllables."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from broadsheet.llm.documents import TABLE_SCHEMAS

SYLLABLES = {
    "en": "th ing wh sh ea ly nd ou ed he".split(),
    "fr": "eau oi que ç è ai eux ment ré ille".split(),
    "de": "sch ung keit ß ü ei pf tz ach ö".split(),
    "ru": "да ни ст ов ко ры ще ля мо жи".split(),
}
# Output and intermediate column names used by the operators, for testing name collisions.
CLASHING_COLUMNS = (
    "score label fingerprint row_key locator digest words template start ids kept lang_pred item_id rule verdict "
    "count _text _key _salt _unwanted"
).split()
_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def prose(seed, words=80, lang="en"):
    rng = random.Random(f"{seed} {lang}")
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(words)
        )
        + "."
    )


def table(table_name, rows):
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from the rows, adding any `CLASHING_COLUMNS` not in the table's schema."""
    arrow_table = table(table_name, rows)
    for column in sorted(set(CLASHING_COLUMNS) - set(TABLE_SCHEMAS[table_name])):
        arrow_table = arrow_table.append_column(
            column, pa.repeat("extra", len(arrow_table))
        )
    return spark.createDataFrame(arrow_table)


def write_corpus(data_dir, **tables):
    """Write all corpus tables to `data_dir` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            table(table_name, tables.get(table_name, [])),
            f"{data_dir}/{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, statement):
    """Run a SQL statement in DuckDB and return a Counter of the result rows."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return Counter(connection.sql(statement).fetchall())


def create_labels_df(spark, labels):
    return spark.createDataFrame(table("labels", labels)).selectExpr(
        "doc_id", "quality as label"
    )


LONG_TEXT = prose("long", 120_000)
# Covers nulls in every column; blank, non-alphabetic and very long texts; a duplicate row; and a duplicate id.
EDGE_CASE_DOCUMENTS = [
    (901, None, "en", "a", 0),
    (902, "", None, None, None),
    (903, " \t\n", "fr", "a", 3),
    (904, "12 34 !!", "de", "a", 8),
    (905, LONG_TEXT, "en", "a", len(LONG_TEXT)),
    (906, prose("twice"), "en", "a", 1),
    (906, prose("twice"), "en", "a", 1),
    (907, prose("one id"), "en", None, 1),
    (907, prose("same id", lang="fr"), None, "a", 1),
    (None, prose("no id", lang="de"), "de", "a", 1),
]
