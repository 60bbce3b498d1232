import json
from datetime import timedelta
from pathlib import Path

import pytest

from broadsheet import schemas
from broadsheet.queries import governance
from broadsheet.sources.governance import Catalog, LineageLog, LineageStep
from broadsheet.sources.inputs import read_table
from broadsheet.sources.journal import RunJournal
from broadsheet.sources.table import Table
from tests.helpers import (
    NOW,
    Crash,
    assert_same_rows,
    get_expected_rows,
    read_input_rows,
    rows_of,
    values,
)


def test_late_arriving_events_update_stored_runs(spark, root, awkward_data):
    journal = RunJournal(spark, root)
    events_df = read_table(spark, awkward_data, "run_events")
    journal.apply(events_df.filter("event_seq >= 80"))
    journal.apply(events_df.filter("event_seq < 80"))
    assert_same_rows(journal.runs.read(), get_expected_rows(awkward_data, "run_status"))


def test_single_event_writes_one_bucket_and_failed_write_preserves_records(
    spark, root, awkward_data, monkeypatch
):
    journal = RunJournal(spark, root)
    events_df = read_table(spark, awkward_data, "run_events")
    journal.apply(events_df)
    files_before = set(Path(root).glob("**/*.parquet"))
    journal.start("new", "manual")
    files_after = set(Path(root).glob("**/*.parquet"))
    assert (
        files_before < files_after
        and len(
            {
                part
                for file in files_after - files_before
                for part in file.parts
                if "bucket=" in part
            }
        )
        == 1
    )

    def truncate_partitions_and_crash(table, df):
        for bucket, side in df.select("bucket", "side").distinct().collect():
            Table(
                spark, f"{table.path}/bucket={bucket}/side={side}", schemas.RUN
            ).replace(table.literal_rows([]))
        raise Crash

    runs_before_crash = rows_of(journal.runs.read())
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Table, "replace_partitions", truncate_partitions_and_crash)
        journal.succeed("new", 3, 2, "done")
    assert_same_rows(journal.runs.read(), runs_before_crash)

    journal.apply(journal.events.read())
    assert journal.events.read().count() == events_df.count() + 2
    assert values(
        journal.runs.read().filter("run_id = 'new'"), "status", "articles_out"
    ) == [("success", 2)]


def test_lineage_preserves_step_order_within_run(spark, root):
    lineage = LineageLog(spark, root)
    lineage.log(
        "one",
        [
            LineageStep("silver", "a", "b", 5_000_000_000),
            LineageStep("gold", "b", "c", 7, {"note": "é"}),
        ],
    )
    lineage.log("other", [LineageStep("bronze", "x", "y", 1)])
    steps = values(lineage.steps("one"), "step", "layer", "count_change")
    assert steps == [(1, "silver", None), (2, "gold", -4_999_999_993)]
    assert lineage.finished_stages("other") == {"bronze": 1}


def test_update_counts_modifies_only_matching_dataset(spark, root):
    catalog = Catalog(spark, root)
    updated_at = NOW + timedelta(days=1)
    assert catalog.seed(NOW) == 5
    rows_before = rows_of(catalog.datasets())
    catalog.update_counts({"silver_articles": 12, "unheard_of": 1}, updated_at)
    assert catalog.seed(updated_at) == 0
    updated_fields = {"record_count": 12, "updated_at": updated_at}
    assert rows_of(catalog.datasets()) == [
        row | updated_fields if row["layer"] == "silver" else row for row in rows_before
    ]
    assert json.loads(catalog.dataset("silver_articles").schema_json) == schemas.SILVER
    assert catalog.dataset("unheard_of") is None


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_catalog_refresh_counts_raw_and_clean_articles(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert values(
        governance.catalog_refresh(spark, data_dir),
        "dataset_id",
        "layer",
        "record_count",
    ) == [
        ("bronze_articles", "bronze", len(read_input_rows(data_dir, "raw_articles"))),
        ("gold_articles_per_source", "gold", None),
        ("gold_news_trends", "gold", None),
        ("gold_top_keywords", "gold", None),
        (
            "silver_articles",
            "silver",
            len(get_expected_rows(data_dir, "silver_articles")),
        ),
    ]
