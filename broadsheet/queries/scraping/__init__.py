"""Queries that extract articles and links from fetched pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators import scraping
from broadsheet.queries.common import read_crawl


def _extract_layout_fields(
    spark: SparkSession, data_dir: str, layout: str
) -> DataFrame:
    pages, sites = read_crawl(spark, data_dir)
    return scraping.extract_page_fields(
        pages, sites.filter(F.col("layout") == layout)
    ).select("page_id", *scraping.PAGE_FIELDS)


def page_fields_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, author, date, category and text from article pages with the `card` layout."""
    return _extract_layout_fields(spark, data_dir, "card")


def page_fields_crumb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract article fields for the `crumb` layout, where the category is the last breadcrumb."""
    return _extract_layout_fields(spark, data_dir, "crumb")


def page_fields_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract article fields for the `block` layout, which consists of tagged text blocks."""
    return _extract_layout_fields(spark, data_dir, "block")


def page_fields_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract article fields for the `topic` layout, where the category is a topic link."""
    return _extract_layout_fields(spark, data_dir, "topic")


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a raw article from each fetched article page that has a title and body text."""
    return scraping.extract_articles(*read_crawl(spark, data_dir)).drop("crawl_id")


def rejected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article pages that failed extraction, with the reason: missing title, missing text or malformed page."""
    return scraping.rejected_pages(*read_crawl(spark, data_dir))


def discover_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the absolute article URLs to crawl from each listing page, deduplicated and ranked in page order."""
    return scraping.discover_links(*read_crawl(spark, data_dir)).select(
        "page_id", "link_rank", "source", "url"
    )


def unfetched_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discovered links that have never been fetched successfully."""
    return scraping.unfetched_links(*read_crawl(spark, data_dir))


def scrape_yield_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many fetched pages yielded articles and which fields were missing, per site."""
    return scraping.yield_by_source(*read_crawl(spark, data_dir))
