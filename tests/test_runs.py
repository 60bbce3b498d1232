"""Tests for failure recovery, retries and CLI invocation of batch runs and hourly batches."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException

from broadsheet.commands import main
from broadsheet.operators.quality_history import daily_failures
from broadsheet.operators.runs import STAGES
from broadsheet.plans.batch_run import BatchRun, RunResult
from broadsheet.plans.hourly import HourlyBatches
from broadsheet.plans.quality_report import QualityReport
from broadsheet.sources.governance import LineageLog
from broadsheet.sources.table import Table
from broadsheet.sources.warehouse import Warehouse
from tests.helpers import (
    NOW,
    Crash,
    article,
    assert_same_rows,
    crash_once,
    create_input_df,
    rows_of,
    make_site,
    values,
    write_lake_file,
    write_tables,
)

BATCH = [
    article(1),
    article(2, source="Blog"),
    article(3, article_id=article(1)["article_id"]),
]
BATCH_TIMES = [NOW + timedelta(hours=hours) for hours in (0, 1, 30)]
HOURLY_ARTICLES = [
    article(9, batch_at=BATCH_TIMES[0], article_id="running story"),
    article(1, batch_at=BATCH_TIMES[1], article_id="running story", category="Live"),
    article(2, batch_at=BATCH_TIMES[1], source="Blog"),
    article(3, batch_at=BATCH_TIMES[2], title=None),
]


@pytest.fixture
def sites(spark):
    return create_input_df(spark, "news_sites", [make_site()])


def run_with_failure_at(failing_step, *run_args):
    def fail(step):
        if step == failing_step:
            raise Crash

    with pytest.raises(Crash):
        BatchRun(*run_args, on_step=fail).attempt()


def test_retry_resumes_at_failed_stage_and_records_run_metadata(
    spark, root, sites, caplog
):
    steps = []

    def fail_once_at_gold(step):
        steps.append(step)
        if steps.count("gold") == 1:
            raise Crash

    run = BatchRun(
        create_input_df(spark, "raw_articles", BATCH),
        sites,
        root,
        NOW,
        schedule="daily",
        on_step=fail_once_at_gold,
    )
    assert run.run(delay_seconds=0) == RunResult(
        articles_in=3, articles_out=2, quality_score=50.0
    )
    assert [step for step in steps if steps.count(step) > 1] == ["gold", "gold"]
    assert "quality score of 50.0, under 70" in caplog.text

    assert values(run.journal.runs.read(), "dag_id", "status", "articles_in") == [
        ("daily", "success", 3)
    ]
    assert values(run.lineage.steps(), "step", "layer") == list(
        enumerate(STAGES, start=1)
    )
    assert values(run.catalog.datasets(), "record_count") == [None, None, None, 2, 3]
    [entry] = rows_of(run.quality_log.entries.read())
    assert json.loads(entry["report_json"])["summary"]["dimensions"]["validity"] == 75.0
    assert values(
        daily_failures(run.quality_log.entries.read()), "check_name", "failures"
    ) == [("known_source", 1)]
    assert values(run.quality_log.history(), "run_id", "score") == [(run.run_id, 50.0)]


@pytest.mark.parametrize(
    ("rows", "result", "facts"),
    [
        (
            [*BATCH, article(4, article_id=None), article(5, content=None)],
            (5, 3, 66.7),
            2,
        ),
        ([], (0, 0, 0.0), 0),
    ],
)
def test_retry_reuses_existing_facts_and_quality_report(
    spark, root, sites, monkeypatch, rows, result, facts
):
    run_args = create_input_df(spark, "raw_articles", rows), sites, root, NOW
    run_with_failure_at("snapshots", *run_args)
    crash_once(monkeypatch, Warehouse, "load_articles", before=lambda *_: True)
    crash_once(monkeypatch, QualityReport, "write", before=lambda *_: True)

    run = BatchRun(*run_args)
    assert run.attempt() == RunResult(*result)
    assert (
        run.warehouse.facts.read().count(),
        run.warehouse.snapshots.read().isEmpty(),
    ) == (facts, not rows)
    assert values(run.quality_log.entries.read(), "total", "score") == [result[1:]]
    [load_metadata] = values(
        run.lineage.events.read().filter("layer = 'warehouse'"), "metadata"
    )
    assert json.loads(load_metadata) == {"facts_added": facts}


def test_retry_recomputes_outputs_when_articles_or_run_time_change(
    spark, root, sites, monkeypatch
):
    raw_df = create_input_df(spark, "raw_articles", BATCH)
    with monkeypatch.context() as patch:
        patch.setattr(LineageLog, "log", lambda *_: None)
        run_with_failure_at(
            "snapshots", raw_df.filter("ingest_seq = 1"), sites, root, NOW, "nightly"
        )
    run_with_failure_at("snapshots", raw_df, sites, root, NOW, "nightly")

    later_run = BatchRun(raw_df, sites, root, BATCH_TIMES[1], "nightly")
    assert values(later_run.warehouse.facts.read(), "title") == ["Story 1", "Story 2"]
    assert values(later_run.quality.report.read(), "total", "checked_at") == [(2, NOW)]
    later_run.attempt()
    assert values(later_run.quality_log.entries.read(), "total", "checked_at") == [
        (2, BATCH_TIMES[1])
    ]


def test_run_records_and_raises_error_after_exhausting_retries(spark, root, sites):
    attempts = []

    def fail(step):
        attempts.append(step)
        raise Crash("x" * 600)

    run = BatchRun(
        create_input_df(spark, "raw_articles", BATCH), sites, root, NOW, on_step=fail
    )
    with pytest.raises(Crash):
        run.run(delay_seconds=0)
    [record] = rows_of(run.journal.runs.read())
    assert (len(attempts), record["status"], record["notes"]) == (
        3,
        "failed",
        "x" * 500,
    )
    assert record["end_time"] > record["start_time"]


def test_rerunning_stages_without_lineage_entries_is_idempotent(
    spark, root, sites, monkeypatch
):
    run = BatchRun(create_input_df(spark, "raw_articles", BATCH), sites, root, NOW)
    with monkeypatch.context() as patch:
        patch.setattr(LineageLog, "log", lambda *_: None)
        run.attempt()
    tables = (
        run.lake.landing,
        run.lake.bronze,
        run.warehouse.facts,
        run.warehouse.snapshots,
        run.quality_log.entries,
    )
    rows_before = [rows_of(table.read()) for table in tables]
    run.attempt()
    for table, rows in zip(tables, rows_before):
        assert rows
        assert_same_rows(table.read(), rows)


def test_scrape_only_run_skips_downstream_layers(spark, root, sites):
    run = BatchRun(create_input_df(spark, "fetched_pages", []), sites, root, NOW)
    assert run.attempt(scrape_only=True) == RunResult(0, 0, None)
    assert values(run.journal.runs.read(), "status", "notes") == [
        ("success", "scrape-only mode")
    ]
    assert values(run.lineage.events.read(), "layer") == ["scraping"]
    assert not any(
        table.exists()
        for table in (run.lake.landing, run.layers.silver, run.warehouse.facts)
    )


def test_backlog_resumed_after_crash_matches_sequential_batches(
    spark, tmp_path, sites, monkeypatch, caplog
):
    raw_df = create_input_df(spark, "raw_articles", HOURLY_ARTICLES)
    sequential_job, backlog_job = (
        HourlyBatches(spark, str(tmp_path / name)) for name in ("singly", "together")
    )
    for batch_time in BATCH_TIMES:
        assert values(
            sequential_job.run(raw_df, sites, batch_time, batch_time), "batch_at"
        ) == [batch_time]

    crash_once(
        monkeypatch,
        Table,
        "append",
        before=lambda table, _: table == backlog_job.outcomes,
    )
    with pytest.raises(Crash):
        backlog_job.run(raw_df, sites)
    backlog_job.run(raw_df, sites)
    outcomes_df = backlog_job.run(raw_df, sites)

    assert values(
        outcomes_df,
        "batch_at",
        "silver_count",
        "new_facts",
        "total_facts",
        "quality_score",
    ) == [
        (BATCH_TIMES[0], 1, 1, 1, 100.0),
        (BATCH_TIMES[1], 2, 1, 2, 50.0),
        (BATCH_TIMES[2], 0, 0, 2, 0.0),
    ]
    assert "2 batches scored under 70" in caplog.text
    assert backlog_job.topic.messages.read().count() == len(HOURLY_ARTICLES)

    def get_output_tables(job):
        warehouse_tables = (
            job.warehouse.facts,
            job.warehouse.sources,
            job.warehouse.categories,
            job.warehouse.snapshots,
        )
        return (
            job.lake.landing,
            job.lake.bronze,
            job.silver,
            job.enriched,
            *job.gold.values(),
            *warehouse_tables,
            job.outcomes,
        )

    for actual, expected in zip(
        get_output_tables(backlog_job), get_output_tables(sequential_job)
    ):
        assert_same_rows(actual.read(), expected.read())


def test_backlog_preserves_output_of_excluded_intermediate_batch(
    spark, root, sites, monkeypatch
):
    raw_df = create_input_df(spark, "raw_articles", HOURLY_ARTICLES)
    job = HourlyBatches(spark, root)
    crash_once(
        monkeypatch, Table, "append", before=lambda table, _: table == job.enriched
    )
    with pytest.raises(Crash):
        job.run(raw_df, sites, BATCH_TIMES[1], BATCH_TIMES[1])
    outcomes_df = job.run(raw_df.filter(raw_df.batch_at != BATCH_TIMES[1]), sites)
    assert values(outcomes_df, "batch_at", "silver_count", "total_facts") == [
        (BATCH_TIMES[0], 1, 1),
        (BATCH_TIMES[2], 0, 1),
    ]
    assert values(job.silver.read(), "ingest_seq") == [1, 2, 9]
    assert values(job.enriched.read(), "ingest_seq") == [9]
    assert values(job.warehouse.facts.read(), "title") == ["Story 9"]


def test_cli_ingests_streams_and_queries_articles(spark, root, tmp_path, capsys):
    data_dir = write_tables(tmp_path, raw_articles=BATCH, news_sites=[make_site()])
    output_path = str(tmp_path / "saved")
    main(["ingest", data_dir, root, "--mode", "streaming"])
    main(["stream", root])
    assert values(Warehouse(spark, root).facts.read(), "title") == [
        "Story 1",
        "Story 2",
    ]

    main(
        [
            "run",
            data_dir,
            root,
            "--scrape-only",
            "--at",
            "2026-01-19T02:00+02:00",
            "--retries",
            "0",
        ]
    )
    main(
        [
            "sql",
            root,
            "SELECT run_id, (SELECT count(*) FROM fact_articles) AS n FROM pipeline_runs",
        ]
    )
    assert "|run-20260119T000000|  2|" in capsys.readouterr().out

    main(["query", "articles_per_source", data_dir, "--save", output_path])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["query", "normalize_dates", data_dir, "--save", output_path])
    assert values(spark.read.parquet(output_path), "position", "source") == [
        (1, "Herald"),
        (2, "Blog"),
    ]


def test_cli_runs_hourly_range_and_backfills_from_lakes(spark, root, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, raw_articles=HOURLY_ARTICLES, news_sites=[make_site()]
    )
    write_lake_file(tmp_path / "lake", "bronze/old.json", [article(7)])
    main(["hourly", data_dir, root, "--last", BATCH_TIMES[0].isoformat()])
    main(["backfill", root])
    assert "LoadReport(offered=1, added=0)" in capsys.readouterr().out
    main(["backfill", root, "--lake", str(tmp_path / "lake")])
    assert values(Warehouse(spark, root).facts.read(), "title") == [
        "Story 7",
        "Story 9",
    ]
