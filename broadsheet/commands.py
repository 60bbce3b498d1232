"""Load news articles from fetched pages, raw batches or a topic into a lake, a warehouse and reports."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from broadsheet.plans import batch_run, ingestion
from broadsheet.plans.compaction import BronzeArchive
from broadsheet.plans.hourly import HourlyBatches
from broadsheet.queries.index import all_queries
from broadsheet.session import STARTUP_SETTINGS
from broadsheet.sources import governance, lake_objects
from broadsheet.sources.inputs import read_table, read_text_table
from broadsheet.sources.lake import RawLake
from broadsheet.sources.topic import FolderTopic, KafkaTopic, Topic
from broadsheet.sources.warehouse import Warehouse
from broadsheet.streaming.followers import (
    StreamingCounts,
    StreamingKeywords,
    WarehouseSink,
)
from broadsheet.streaming.silver import SilverStream


def run(spark: SparkSession, given: Namespace) -> None:
    """Run the full batch job once, with retries."""
    batch_df = read_text_table(
        spark, given.data, "fetched_pages" if given.pages else "raw_articles"
    )
    job = batch_run.BatchRun(
        batch_df, read_table(spark, given.data, "news_sites"), given.root, given.at
    )
    print(job.run(given.scrape_only, given.retries))


def hourly(spark: SparkSession, given: Namespace) -> DataFrame:
    """Process the pending hourly batches."""
    raw_df = read_text_table(spark, given.data, "raw_articles")
    sites_df = read_table(spark, given.data, "news_sites")
    results_df = HourlyBatches(spark, given.root, _create_topic(spark, given)).run(
        raw_df, sites_df, given.first, given.last
    )
    return results_df.orderBy("batch_at", ascending=False)


def ingest(spark: SparkSession, given: Namespace) -> None:
    """Write the raw articles to the lake, publish them to the topic, or both."""
    raw_df = read_table(spark, given.data, "raw_articles")
    print(
        ingestion.ingest(
            raw_df, RawLake(spark, given.root), _create_topic(spark, given), given.mode
        )
    )


def backfill(spark: SparkSession, given: Namespace) -> None:
    """Replay the bronze history and load the articles missing from the warehouse."""
    warehouse = Warehouse(spark, given.root)
    if given.lake:
        print(
            ingestion.backfill(
                lake_objects.read_folder(spark, given.lake),
                warehouse,
                given.root,
                given.at,
            )
        )
    else:
        print(ingestion.replay_bronze(RawLake(spark, given.root), warehouse, given.at))


def fill_languages(spark: SparkSession, given: Namespace) -> None:
    """Backfill missing languages in the warehouse facts from the bronze history."""
    objects_df = lake_objects.read_folder(spark, given.lake or given.root)
    print(
        f"Filled {ingestion.backfill_languages(objects_df, Warehouse(spark, given.root), given.root)} facts"
    )


def inventory(spark: SparkSession, given: Namespace) -> DataFrame:
    """List the bronze files with their partition values, sizes and article counts."""
    return lake_objects.inventory(
        lake_objects.read_folder(spark, given.root, given.prefix), given.prefix
    )


def compact(spark: SparkSession, given: Namespace) -> DataFrame:
    """Compact new bronze files into the archive by source and month."""
    archive = BronzeArchive(spark, given.root)
    archive.compact(
        lake_objects.read_folder(spark, given.lake or given.root, given.prefix)
    )
    return archive.summary()


def stream(spark: SparkSession, given: Namespace) -> None:
    """Stream the topic into silver, the live counts and keywords, and the warehouse."""
    root = given.root
    sinks = [
        StreamingCounts(spark, root),
        StreamingKeywords(spark, root),
        WarehouseSink(Warehouse(spark, root)),
    ]
    SilverStream(spark, root).run(
        _create_topic(spark, given).stream(), sinks, given.every
    )


def sql(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run SQL over the warehouse's tables and views and the governance tables."""
    governance.register_views(spark, given.root)
    return Warehouse(spark, given.root).sql(given.statement)


def query(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run one of the predefined queries."""
    return all_queries()[given.name](spark, given.data)


def _create_topic(spark: SparkSession, given: Namespace) -> Topic:
    return (
        KafkaTopic(spark, given.kafka)
        if given.kafka
        else FolderTopic(spark, given.root)
    )


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp or 'now', assuming UTC if there is no offset."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_ARGUMENTS = {
    "data": {"help": "folder of input tables"},
    "root": {"help": "folder that holds the lake, the warehouse and the logs"},
    "statement": {"help": "Spark SQL text"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "--at": {
        "type": utc_time,
        "default": "now",
        "help": "the job's time; repeat a failed run's to resume it",
    },
    "--pages": {
        "action": "store_true",
        "help": "start from fetched_pages and not from raw_articles",
    },
    "--scrape-only": {
        "action": "store_true",
        "help": "stop once the raw batch is saved",
    },
    "--retries": {
        "type": int,
        "default": batch_run.MAX_RETRIES,
        "help": "further attempts after a failure",
    },
    "--first": {"type": utc_time, "help": "earliest batch time"},
    "--last": {"type": utc_time, "help": "latest batch time"},
    "--lake": {
        "metavar": "FOLDER",
        "help": "read this folder's bronze/ tree and not the root's",
    },
    "--prefix": {
        "default": lake_objects.BRONZE_PREFIX,
        "help": "touch only the files whose keys start so",
    },
    "--mode": {"choices": get_args(ingestion.Mode), "default": "both"},
    "--kafka": {
        "metavar": "SERVERS",
        "help": "keep the topic on Kafka and not in a folder under the root",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running and look for messages this often, such as '1 minute'",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write the whole result as Parquet to a new folder",
    },
    "--show": {
        "type": int,
        "default": 50,
        "metavar": "ROWS",
        "help": "how many rows to print otherwise",
    },
}
_COMMANDS: dict[
    Callable[[SparkSession, Namespace], DataFrame | None], tuple[str, ...]
] = {
    run: ("data", "root", "--at", "--pages", "--scrape-only", "--retries"),
    hourly: ("data", "root", "--first", "--last", "--kafka", "--save", "--show"),
    ingest: ("data", "root", "--mode", "--kafka"),
    backfill: ("root", "--lake", "--at"),
    fill_languages: ("root", "--lake"),
    inventory: ("root", "--prefix", "--save", "--show"),
    compact: ("root", "--lake", "--prefix", "--save", "--show"),
    stream: ("root", "--every", "--kafka"),
    sql: ("root", "statement", "--save", "--show"),
    query: ("name", "data", "--save", "--show"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="broadsheet", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    given = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("broadsheet").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("broadsheet")
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    result_df = given.command(spark, given)
    if result_df is None:
        return
    if given.save:
        result_df.write.parquet(given.save, mode="errorifexists")
    else:
        result_df.show(given.show, truncate=80)
