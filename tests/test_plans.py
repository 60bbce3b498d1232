"""Check physical plans and Spark settings to verify that jobs run efficiently and safely on a cluster."""

import json
import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from broadsheet import workspace
from broadsheet.operators import gold, joins, keywords, scraping
from broadsheet.operators.enrichment import enrich
from broadsheet.operators.silver import (
    deduplicate_articles,
    silver_articles,
    clean_articles,
)
from broadsheet.plans import hourly
from broadsheet.plans.batch_run import BatchRun
from broadsheet.plans.layers import compute_gold
from broadsheet.schemas import CLEAN_ARTICLE, RAW_ARTICLE
from broadsheet.session import configure_session, run_concurrently
from broadsheet.sources import inputs, lake, lake_objects
from broadsheet.sources.inputs import read_table
from broadsheet.sources.lake import RawLake
from broadsheet.sources.topic import decode
from tests.helpers import (
    NOW,
    Crash,
    article,
    assert_same_rows,
    track_column_evaluations,
    create_input_df,
    get_physical_plan,
    rows_of,
    make_site,
    values,
)


@pytest.fixture
def raw(spark, sample_data):
    return read_table(spark, sample_data, "raw_articles")


@pytest.fixture
def backlog(spark):
    """Return two batches on different days. Only the first has duplicate IDs: null, and one whose first row is invalid."""
    duplicate_rows = [
        article(1, article_id="live", title=None),
        article(2, article_id="live"),
        article(3, article_id="live"),
    ]
    null_id_rows = [article(4, article_id=None), article(5, article_id=None)]
    second_batch = [
        article(7, article_id="live", batch_at=NOW),
        article(8, article_id=None, batch_at=NOW),
    ]
    return create_input_df(
        spark,
        "raw_articles",
        [*duplicate_rows, *null_id_rows, article(6, source="Blog"), *second_batch],
    )


def get_shuffle_columns(df):
    """Return the set of input column names for each shuffle in the physical plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_silver_cleans_each_text_column_once_in_jvm_and_shuffles_once(raw):
    silver_df = silver_articles(raw)
    plan = get_physical_plan(silver_df)
    assert plan.count("Normalizer") == 4 and "Python" not in plan
    assert (
        len(get_shuffle_columns(silver_df)) == 1 and "row_number(), 1, Partial" in plan
    )


def test_enrichment_prunes_columns_and_does_not_shuffle_text(raw):
    word_counts_df = deduplicate_articles(enrich(clean_articles(raw))).select(
        "word_count"
    )
    assert (
        "struct<ingest_seq:bigint,article_id:string,title:string,content:string>"
        in get_physical_plan(word_counts_df)
    )
    assert get_shuffle_columns(word_counts_df) == [
        {"ingest_seq", "article_id", "word_count"}
    ]


def test_keyword_ranking_counts_once_without_text_shuffle_or_full_sort(raw):
    articles_df = deduplicate_articles(keywords.with_keywords(clean_articles(raw)))
    ranked_df = keywords.rank_keywords(keywords.keyword_frequencies(articles_df))
    plan = get_physical_plan(ranked_df)
    assert (
        plan.count("count_keywords") == 1
        and "SortAggregate" not in plan
        and "TakeOrderedAndProject" in plan
    )
    assert [
        {"title", "content"} & columns for columns in get_shuffle_columns(ranked_df)
    ] == [set(), set()]


@pytest.mark.parametrize("read", [scraping.extract_articles, scraping.discover_links])
def test_scraping_pushes_down_filters_and_parses_once_without_shuffle(
    spark, sample_data, read
):
    result_df = read(
        read_table(spark, sample_data, "fetched_pages"),
        read_table(spark, sample_data, "news_sites"),
    )
    plan = get_physical_plan(result_df)
    assert "EqualTo(page_kind," in plan and "LessThan(http_status,400)" in plan
    assert plan.count("_in_pages(") == 1 and not get_shuffle_columns(result_df)


def test_json_is_parsed_once(spark, sample_data):
    records_df = lake_objects.read_records(
        read_table(spark, sample_data, "lake_objects")
    )
    articles_df = clean_articles(
        decode(read_table(spark, sample_data, "topic_messages"))
    )
    assert [
        get_physical_plan(df).count("from_json(") for df in (records_df, articles_df)
    ] == [1, 1]


def test_filter_before_cleaning_is_pushed_down(raw):
    plan = get_physical_plan(
        clean_articles(raw, only="source = 'Herald' and batch_at >= '2026-01-10'")
    )
    assert "EqualTo(source,Herald)" in plan and "GreaterThanOrEqual(batch_at," in plan


def test_records_and_parse_errors_share_one_json_parse(spark, sample_data, root):
    objects_df = read_table(spark, sample_data, "lake_objects")
    readers = (
        lake_objects.with_records,
        lake_objects.unreadable_files,
        lake_objects.inventory,
    )
    assert [
        get_physical_plan(read(objects_df)).count("from_json(") for read in readers
    ] == [1, 1, 1]
    assert "from_json(" not in get_physical_plan(
        lake_objects.explode_records(lake_objects.parse_and_report(objects_df, root))
    )


def test_single_hour_landing_write_avoids_shuffle(spark, raw, root, monkeypatch):
    shuffle_counts = []
    original_save = DataFrameWriter.save

    def save_and_count_shuffles(writer, *args, **options):
        shuffle_counts.append(len(get_shuffle_columns(writer._df)))
        original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", save_and_count_shuffles)
    batch_times = values(raw.select("batch_at").distinct(), "batch_at")
    for batch_count in (1, 2):
        RawLake(spark, root).land(
            raw.filter(raw.batch_at.isin(batch_times[:batch_count]))
        )
    assert shuffle_counts == [0, 1]


def test_backlog_reshuffles_only_ids_duplicated_within_batch(
    spark, backlog, root, monkeypatch
):
    shuffles_by_path = {}
    dedup_input_seqs = []
    original_save = DataFrameWriter.save

    def save_and_capture_shuffles(writer, path, *args, **options):
        shuffles_by_path[path] = get_shuffle_columns(writer._df)
        original_save(writer, path, *args, **options)

    def capture_and_deduplicate(df, within):
        dedup_input_seqs.extend(values(df, "ingest_seq"))
        return silver_articles(df, within)

    monkeypatch.setattr(DataFrameWriter, "save", save_and_capture_shuffles)
    monkeypatch.setattr(hourly, "silver_articles", capture_and_deduplicate)
    job = hourly.HourlyBatches(spark, root)
    job.run(backlog, create_input_df(spark, "news_sites", [make_site()]))

    for zone in (job.lake.landing, job.lake.bronze):
        assert shuffles_by_path[zone.path] == []
        assert_same_rows(zone.read().select(*RAW_ARTICLE), backlog)
    assert dedup_input_seqs == [1, 2, 3, 4, 5]
    assert values(job.silver.read(), "ingest_seq") == [2, 4, 6, 7, 8]
    expected_df = silver_articles(backlog, within=["batch_at"])
    assert_same_rows(
        job.silver.read().select(*CLEAN_ARTICLE), expected_df.select(*CLEAN_ARTICLE)
    )
    for table in (job.topic.messages, job.silver, job.enriched):
        footers = [
            pq.read_metadata(file) for file in Path(table.path).rglob("*.parquet")
        ]
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}


def test_backlog_scans_input_text_once_and_reads_output_without_join(
    spark, backlog, root, monkeypatch
):
    plans_by_path = {}
    original_save = DataFrameWriter.save

    def save_and_capture_plan(writer, path, *args, **options):
        plans_by_path[path] = get_physical_plan(writer._df)
        original_save(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", save_and_capture_plan)
    tracked_df, eval_count = track_column_evaluations(backlog, "content")
    job = hourly.HourlyBatches(spark, root)
    job.run(tracked_df, create_input_df(spark, "news_sites", [make_site()]))
    assert eval_count.value == backlog.count()
    assert (
        "Join"
        not in plans_by_path[job.enriched.path]
        + plans_by_path[job.gold["top_keywords"].path]
    )
    assert values(job.topic.messages.read(), "msg_offset") == values(
        backlog, "ingest_seq"
    )


def run_up_to_silver(spark, raw_df, root, on_step=lambda step: None):
    def stop_after_silver(step):
        if step == "transformation":
            raise Crash
        on_step(step)

    run = BatchRun(
        raw_df,
        create_input_df(spark, "news_sites", [make_site()]),
        root,
        NOW,
        on_step=stop_after_silver,
    )
    with pytest.raises(Crash):
        run.attempt()
    return run


@pytest.mark.parametrize(
    ("wanted", "kept", "dropped"), [("true", [2, 4, 6], 13), ("ingest_seq < 0", [], 0)]
)
def test_batch_run_builds_and_counts_silver_without_rescanning_input(
    spark, backlog, root, wanted, kept, dropped
):
    tracked_df, eval_count = track_column_evaluations(
        backlog.union(backlog), "ingest_seq"
    )
    evals_before_step = {}
    raw_df = tracked_df.filter("ingest_seq is not null").filter(wanted)
    run = run_up_to_silver(
        spark,
        raw_df,
        root,
        lambda step: evals_before_step.update({step: eval_count.value}),
    )
    assert eval_count.value == evals_before_step["silver"] > 0
    assert values(run.layers.silver.read(), "ingest_seq") == kept
    assert values(run.lineage.events.read().filter("layer = 'silver'"), "metadata") == [
        json.dumps({"dropped": dropped})
    ]


def test_batch_run_writes_at_least_as_many_files_as_input_partitions(
    spark, root, monkeypatch
):
    monkeypatch.setattr(lake, "MIN_SLICE_ARTICLES", 1)
    num_partitions = spark.sparkContext.defaultParallelism + 2
    columns = {name: F.lit(value) for name, value in article(0).items()} | {
        "ingest_seq": F.col("id")
    }
    run = run_up_to_silver(
        spark,
        spark.range(0, 3 * num_partitions, numPartitions=num_partitions).withColumns(
            columns
        ),
        root,
    )
    assert [
        len(file.read_text().splitlines())
        for file in Path(run.lake.bronze.path).rglob("*.json")
    ] == [3] * num_partitions


def test_gold_tables_share_one_aggregation_and_ranking(backlog):
    articles_df = workspace.materialize(silver_articles(backlog))
    tables = {}
    tracked_df, eval_count = track_column_evaluations(articles_df, "source")
    compute_gold(tracked_df, tables.__setitem__)
    assert all(rows_of(df) for df in tables.values())
    assert eval_count.value == articles_df.count()
    assert not any(
        "Window" in get_physical_plan(tables[name]) for name in gold.COUNT_TABLES
    )


def test_reuse_shuffle_respects_session_config(spark, settings):
    settings({"spark.sql.mapKeyDedupPolicy": "LAST_WIN"})
    df = spark.range(4).selectExpr(
        "id", "to_json(str_to_map(concat('a:x,a:', id))) as text"
    )
    reused_df = workspace.reuse_shuffle(df.repartitionByRange(2, "id"))
    assert values(reused_df, "text") == [f'{{"a":"{i}"}}' for i in range(4)]


@pytest.mark.parametrize(("limit", "rest"), [(2, [6, 7, 8]), (1, [])])
def test_prefilter_and_complement_preserve_all_rows_with_or_without_broadcast(
    backlog, monkeypatch, limit, rest
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", limit)
    args = (
        backlog,
        workspace.materialize(backlog.filter("ingest_seq in (1, 4)")),
        2,
        ["batch_at", "article_id"],
    )
    assert values(joins.prefilter_complement(*args), "ingest_seq") == rest
    assert_same_rows(
        joins.prefilter_complement(*args).union(joins.prefilter_by_keys(*args)), backlog
    )


def test_repartition_for_write_avoids_rescan_and_splits_skewed_source(
    spark, root, monkeypatch
):
    monkeypatch.setattr(lake, "MAX_SLICE_ARTICLES", 10)
    eval_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_evaluations(text):
        eval_count.add(1)
        return text

    rows = [article(seq, batch_at=NOW + timedelta(days=seq % 2)) for seq in range(40)]
    repartitioned_df = lake.repartition_for_write(
        create_input_df(spark, "raw_articles", rows).withColumn(
            "content", count_evaluations("content")
        ),
        len(rows),
    )
    evals_before_write = eval_count.value
    raw_lake = RawLake(spark, root)
    raw_lake.land(repartitioned_df, arranged=True)
    raw_lake.store_bronze(repartitioned_df, arranged=True)
    assert eval_count.value == evals_before_write
    for zone in (raw_lake.landing, raw_lake.bronze):
        assert [
            len(file.read_text().splitlines())
            for file in Path(zone.path).rglob("*.json")
        ] == [10] * 4


def test_read_text_table_repartitions_only_small_tables(
    spark, sample_data, monkeypatch
):
    assert (
        len(
            get_shuffle_columns(
                inputs.read_text_table(spark, sample_data, "raw_articles")
            )
        )
        == 1
    )
    monkeypatch.setattr(inputs, "SMALL_TABLE_BYTES_PER_CORE", 1000)
    assert not get_shuffle_columns(
        inputs.read_text_table(spark, sample_data, "raw_articles")
    )


def test_workspace_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    conf = {}
    monkeypatch.setattr(spark.conf, "get", conf.get)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_workspace_path(spark, "job")
    conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert workspace.new_workspace_path(spark, "job").startswith(
        "hdfs:///shared/broadsheet/job-"
    )


def test_configure_session_preserves_shuffle_partitions_and_sets_utc(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "77")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    configure_session(session)
    assert [
        session.conf.get(f"spark.sql.{key}")
        for key in ("shuffle.partitions", "session.timeZone")
    ] == ["77", "UTC"]


def test_concurrent_steps_complete_when_one_fails(spark):
    results = []

    def fail():
        raise Crash

    with pytest.raises(Crash):
        run_concurrently(spark, fail, lambda: results.append(spark.range(3).count()))
    assert results == [3]
