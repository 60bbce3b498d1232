from pathlib import Path

import pytest

from broadsheet.sources.table import Table
from tests.helpers import NOW, rows_of, values


@pytest.fixture
def table(spark, root):
    return Table(
        spark,
        root,
        {"day": "string", "count": "bigint", "at": "timestamp"},
        "json",
        partition_by=["day"],
    )


def test_unwritten_table_reads_as_empty_with_declared_schema(table):
    assert rows_of(table.read()) == rows_of(table.read_partitions(["01"])) == []
    assert dict(table.read().dtypes) == table.schema


def test_partitions_are_overwritten_and_read_independently(table):
    assert (
        table.append(
            table.literal_rows([{"day": "01", "count": 1}, {"day": "02", "count": 2}])
        )
        == 2
    )
    assert table.replace_partitions(table.literal_rows([{"day": "02", "at": NOW}])) == 1
    assert values(table.read(), "day", "count") == [("01", 1), ("02", None)]
    assert rows_of(table.read_partitions(["02", "03"])) == [
        {"day": "02", "count": None, "at": NOW}
    ]


def test_uncommitted_output_from_killed_job_is_excluded(table):
    task_output_dir = Path(
        table.path, "_temporary/0/task_202601190000_0001_m_000000/day=01"
    )
    task_output_dir.mkdir(parents=True)
    (task_output_dir / "part-00000.json").write_text('{"count": 1}\n')
    table.insert_missing(table.literal_rows([{"day": "01", "count": 1}]), ["day"])
    assert values(table.read(), "day", "count") == [("01", 1)]
