"""End-to-end batch pipeline that loads raw articles or fetched pages into the warehouse and records governance metadata.

Under the output directory, the lake, the warehouse and the governance tables are shared by all runs, while
`runs/<run id>` holds a single run's layers and quality report.

The lineage log also tracks progress: a stage is logged once its output is written, and a retry with the
same run id resumes from the first unlogged stage. The fact load and the quality report have no lineage event
of their own, so their completion is tracked by bookmarks in the run directory.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators import quality, scraping
from broadsheet.operators.ranking import with_row_number
from broadsheet.operators.runs import SCRAPE_ONLY_NOTE
from broadsheet.plans.layers import Layers, read_gold_folder
from broadsheet.plans.quality_report import QualityReport
from broadsheet.schemas import RAW_ARTICLE, SCRAPED
from broadsheet.session import configure_session, run_concurrently
from broadsheet.sources.files import Bookmark
from broadsheet.sources.governance import Catalog, LineageLog, QualityLog, LineageStep
from broadsheet.sources.journal import RunJournal
from broadsheet.sources.lake import RawLake, repartition_for_write
from broadsheet.sources.table import Table
from broadsheet.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

WEB_ORIGIN = "web:news_sites"
MAX_RETRIES = 2
RETRY_DELAY_SECONDS = 300


@dataclass(frozen=True)
class RunResult:
    """Raw and enriched article counts for a run. `quality_score` is None for scrape-only runs."""

    articles_in: int
    articles_out: int
    quality_score: float | None


class BatchRun:
    """A single pipeline run over `batch`, which contains either raw articles or fetched pages.

    `run_at` is the logical run time: it timestamps every output and determines the default `run_id`.
    `on_step` is called with the name of each step before it starts; if it raises, the attempt fails.
    """

    def __init__(
        self,
        batch: DataFrame,
        sites: DataFrame,
        root: str,
        run_at: datetime,
        run_id: str | None = None,
        schedule: str = "manual",
        links_per_site: int = scraping.LINKS_PER_SITE,
        on_step: Callable[[str], None] = partial(log.info, "Starting %s"),
    ):
        self.spark = spark = configure_session(batch.sparkSession)
        self.batch = batch
        self.sites = sites
        self.run_at = run_at
        self.schedule = schedule
        self.links_per_site = links_per_site
        self.on_step = on_step
        self.run_id = run_id or f"run-{run_at.astimezone(UTC):%Y%m%dT%H%M%S}"
        self.from_pages = "html" in batch.columns

        run_dir = f"{root}/runs/{self.run_id}"
        self.scraped = Table(spark, f"{run_dir}/scraped", SCRAPED, "json")
        self.layers = Layers(spark, run_dir)
        self.quality = QualityReport(spark, run_dir)
        self.lake = RawLake(spark, root)
        self.warehouse = Warehouse(spark, root)
        self.journal = RunJournal(spark, root)
        self.lineage = LineageLog(spark, root)
        self.quality_log = QualityLog(spark, root)
        self.catalog = Catalog(spark, root)

        self._raw_ref = self.scraped.path if self.from_pages else f"batch:{self.run_id}"
        self._facts_added = Bookmark(spark, f"{run_dir}/progress/facts_added")
        self._checked_at = Bookmark(spark, f"{run_dir}/progress/checked_at")
        self._counts: dict[str, int] = {}
        self._input_tasks = 0
        self._resuming = False

    def run(
        self,
        scrape_only: bool = False,
        retries: int = MAX_RETRIES,
        delay_seconds: float = RETRY_DELAY_SECONDS,
    ) -> RunResult:
        """Run the pipeline, retrying up to `retries` times on failure."""
        for _ in range(retries):
            try:
                return self.attempt(scrape_only)
            except Exception:
                log.exception(
                    "Run %s failed and is retried in %s seconds",
                    self.run_id,
                    delay_seconds,
                )
                time.sleep(delay_seconds)
        return self.attempt(scrape_only)

    def attempt(self, scrape_only: bool = False) -> RunResult:
        """Run the remaining stages once. Errors are recorded in the journal and re-raised."""
        self._resuming = self.journal.knows(self.run_id)
        self.journal.start(self.run_id, self.schedule)
        try:
            self._counts = (
                self.lineage.finished_stages(self.run_id) if self._resuming else {}
            )
            self._stages(scraping=self._scrape)
            scraped_count = self._counts["scraping"]
            result = (
                RunResult(scraped_count, scraped_count, None)
                if scrape_only
                else self._process()
            )
        except Exception as error:
            self.journal.fail(self.run_id, error)
            raise
        notes = (
            SCRAPE_ONLY_NOTE if scrape_only else f"quality score {result.quality_score}"
        )
        self.journal.succeed(
            self.run_id, result.articles_in, result.articles_out, notes
        )
        return result

    def _process(self) -> RunResult:
        # The silver stage sorts within partitions, so keep them as small as the input partitions.
        raw = (
            self._raw()
            if self._resuming
            else repartition_for_write(
                self._raw(), self._counts["scraping"], self._input_tasks
            )
        )
        land, store_bronze, clean = (
            partial(stage, raw)
            for stage in (self._land, self._store_bronze, self._clean)
        )
        self._stages(ingestion=land, bronze=store_bronze, silver=clean)
        self._stages(transformation=self._enrich)
        self._stages(gold=self._aggregate)
        run_concurrently(
            self.spark, lambda: self._stages(warehouse=self._load), self._check_quality
        )
        self.on_step("records")
        publish_quality = partial(self.quality.publish, self.quality_log, self.run_id)
        score, _ = run_concurrently(self.spark, publish_quality, self._update_catalog)
        return RunResult(
            self._counts["scraping"], self._counts["transformation"], score
        )

    def _stages(self, **stages: Callable[[], LineageStep]) -> None:
        """Run independent stages concurrently, skipping completed ones, and log lineage for those that succeed."""
        pending = [layer for layer in stages if layer not in self._counts]
        completed: dict[str, LineageStep] = {}

        def run_stage(layer: str) -> None:
            self.on_step(layer)
            completed[layer] = stages[layer]()
            self._counts[layer] = completed[layer].record_count

        try:
            run_concurrently(
                self.spark, *[partial(run_stage, layer) for layer in pending]
            )
        finally:
            if completed:
                self.lineage.log(
                    self.run_id,
                    [completed[layer] for layer in pending if layer in completed],
                )

    def _raw(self) -> DataFrame:
        return (self.scraped.read() if self.from_pages else self.batch).select(
            *RAW_ARTICLE
        )

    def _scrape(self) -> LineageStep:
        if not self.from_pages:
            partition_ids = self.batch.select(F.spark_partition_id().alias("task"))
            count, self._input_tasks = partition_ids.agg(
                F.count("*"), F.size(F.collect_set("task"))
            ).first()
            return LineageStep("scraping", WEB_ORIGIN, self._raw_ref, count)
        links = scraping.discover_links(self.batch, self.sites, self.links_per_site)
        numbered_links = with_row_number(
            links, ["page_id", "link_rank"], name="ingest_seq"
        )
        articles = scraping.join_links_to_articles(
            numbered_links, scraping.extract_articles(self.batch, self.sites)
        )
        count = self.scraped.replace(
            articles.withColumn("batch_at", F.lit(self.run_at))
        )
        self._input_tasks = self.scraped.read().rdd.getNumPartitions()
        return LineageStep("scraping", WEB_ORIGIN, self._raw_ref, count)

    def _land(self, raw: DataFrame) -> LineageStep:
        path = self.lake.land(raw, self._resuming, arranged=not self._resuming)
        return LineageStep("ingestion", self._raw_ref, path, self._counts["scraping"])

    def _store_bronze(self, raw: DataFrame) -> LineageStep:
        self.lake.store_bronze(raw, self._resuming, arranged=not self._resuming)
        return LineageStep(
            "bronze", self._raw_ref, self.lake.bronze.path, self._counts["scraping"]
        )

    def _clean(self, raw: DataFrame) -> LineageStep:
        report = self.layers.write_silver(raw, self.run_at, self._counts["scraping"])
        return LineageStep(
            "silver",
            self._raw_ref,
            self.layers.silver.path,
            report.kept,
            {"dropped": report.dropped},
        )

    def _enrich(self) -> LineageStep:
        # Reset the bookmarks, which are only valid for the articles about to be overwritten.
        self._facts_added.set(None)
        self._checked_at.set(None)
        count = self.layers.write_enriched(self.layers.silver.read(), self.run_at)
        return LineageStep(
            "transformation", self.layers.silver.path, self.layers.enriched.path, count
        )

    def _aggregate(self) -> LineageStep:
        self.layers.write_gold(self.layers.enriched.read(), self.run_at)
        return LineageStep(
            "gold",
            self.layers.enriched.path,
            self.layers.gold_folder,
            self._counts["transformation"],
        )

    def _load(self) -> LineageStep:
        added = self._facts_added.get()
        if added is None:
            added = self.warehouse.load_articles(
                self.layers.enriched.read(), self.run_id, F.lit(self.run_at)
            ).added
            self._facts_added.set(added)
        self.on_step("snapshots")
        self.warehouse.load_snapshots(
            read_gold_folder(self.spark, self.layers.gold_folder)
        )
        count = self._counts["transformation"]
        return LineageStep(
            "warehouse",
            self.layers.gold_folder,
            self.warehouse.path,
            count,
            {"facts_added": added},
        )

    def _check_quality(self) -> None:
        # The checks depend on `run_at`, which can differ between attempts with the same run id.
        run_at_micros = round(self.run_at.timestamp() * 1_000_000)
        if self._checked_at.get() == run_at_micros:
            return
        self.on_step("quality")
        self._checked_at.set(None)
        checked = quality.with_checks(
            self.layers.enriched.read(), self.sites, F.lit(self.run_at)
        )
        self.quality.write(checked, self.run_at)
        self._checked_at.set(run_at_micros)

    def _update_catalog(self) -> None:
        self.catalog.seed(self.run_at)
        counts = {
            "bronze_articles": self._counts["bronze"],
            "silver_articles": self._counts["silver"],
        }
        self.catalog.update_counts(counts, self.run_at)
