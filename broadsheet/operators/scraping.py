"""Parse fetched HTML into raw articles: link discovery, field extraction and crawl reports."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.common import built_once, empty_to_null, let
from broadsheet.functions.dates import ISO_MICROSECONDS
from broadsheet.functions.markup import extract_links, extract_texts
from broadsheet.operators.joins import broadcast_if_small, salted_join
from broadsheet.operators.ranking import deduplicate_by_key
from broadsheet.schemas import ARTICLE
from broadsheet.workspace import materialize

PAGE_FIELDS = ("title", "author", "published_at", "category", "content")
MIN_CONTENT_LENGTH = 50
# Unclosed paragraph tags nest and duplicate text. A page that would grow by more than this is considered malformed.
MAX_CONTENT_GROWTH_BYTES = 64 << 20
# Maximum number of article links a crawl follows per site, split evenly across the site's listing pages.
LINKS_PER_SITE = 20


@dataclass(frozen=True)
class Layout:
    """Extraction config for sites that share a layout. Each article field lists CSS selectors in priority order."""

    title: tuple[str, ...]
    author: tuple[str, ...]
    published_at: tuple[str, ...]
    category: tuple[str, ...]
    content: tuple[str, ...]
    default_category: str | None = None
    reads_date_text: bool = True
    links: str = "a"
    link_rule: str = "true"
    links_are_relative: bool = False
    listing_pages: int = 1


# Selectors by site layout. `link_rule` is a SQL predicate on a link's `href` and its absolute `url`.
LAYOUTS = {
    "card": Layout(
        title=("h1.post-title", "h1"),
        author=("span.author", "a[rel='author']"),
        published_at=("time", "span.date"),
        category=("span.cat-links a", "a.cat-link"),
        content=("div.post-content p", "article p"),
        links="h3.card-title a",
        links_are_relative=True,
        listing_pages=3,
    ),
    "crumb": Layout(
        title=("h1", ".article-title"),
        author=(".author-name", ".author"),
        published_at=("time", ".date"),
        category=(".breadcrumb li:last-child",),
        content=(".article-body p", "article p"),
        link_rule="contains(href, '/news/')",
    ),
    "block": Layout(
        title=("h1[id='main-heading']", "h1"),
        author=("div[data-component='byline-block']", ".ssrcss-1i69lhj-Contributor"),
        published_at=("time",),
        category=(),
        content=("div[data-component='text-block'] p",),
        default_category="World News",
        reads_date_text=False,
        links="a[data-testid='internal-link']",
        link_rule="contains(href, '/news/articles/') or contains(href, '/news/world')",
    ),
    "topic": Layout(
        title=("h1",),
        author=(".article-author-name", "a[rel='author']"),
        published_at=("time", ".date-simple"),
        category=(".article-topic a", "nav a.topic"),
        content=(".wysiwyg p", "article p"),
        default_category="News",
        link_rule="contains(href, '/news/') and length(href) > 10 and contains(url, '/news/20')",
    ),
}


def _select_by_layout(exprs_by_layout: dict[str, Column]) -> Column:
    return F.coalesce(
        *[
            F.when(F.expr(f"layout = '{name}'"), expr)
            for name, expr in exprs_by_layout.items()
        ]
    )


@built_once
def _layout_setting(name: str) -> Column:
    """Look up the named `Layout` field for each row's layout."""
    settings = {layout: getattr(LAYOUTS[layout], name) for layout in LAYOUTS}
    return _select_by_layout(
        {
            layout: F.lit(list(v) if isinstance(v, tuple) else v)
            for layout, v in settings.items()
        }
    )


def _was_fetched() -> Column:
    return (
        F.isnotnull("html") & F.isnotnull("http_status") & (F.col("http_status") < 400)
    )


def filter_usable_pages(
    pages: DataFrame, sites: DataFrame, page_kind: str
) -> DataFrame:
    """Join successfully fetched pages of the given kind to their sites, excluding sites with an unknown layout."""
    fetched = pages.filter((F.col("page_kind") == page_kind) & _was_fetched())
    return fetched.join(
        broadcast_if_small(sites.filter(F.col("layout").isin(*LAYOUTS))), "source"
    )


def _selector_matches(field: str, matches_col: str) -> Column:
    """Look up a field's selectors in the `matches_col` map and return the matches in priority order."""
    return F.array_compact(
        F.transform(
            _layout_setting(field), lambda selector: F.col(matches_col)[selector]
        )
    )


def _is_oversized() -> Column:
    """Check whether the content exceeds the growth limit, using span offsets to avoid building the string."""
    size = F.aggregate(
        "_found.spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.begin + 1,
    )
    return size - F.length("_found.text") > MAX_CONTENT_GROWTH_BYTES


@built_once
def _field_expressions() -> dict[str, Column]:
    def first_nonempty_text(field: str) -> Column:
        return F.get(
            F.array_remove(_selector_matches(field, "_found.first")["text"], ""), 0
        )

    date_match = F.get(_selector_matches("published_at", "_found.first"), 0)
    date_text = F.when(_layout_setting("reads_date_text"), date_match["text"])
    paragraphs = F.transform(
        "_found.spans",
        lambda span: F.substr("_found.text", span.begin + 1, span.end - span.begin),
    )
    return {
        "title": first_nonempty_text("title"),
        "author": first_nonempty_text("author"),
        "published_at": F.coalesce(
            empty_to_null(date_match["datetime"]), empty_to_null(date_text)
        ),
        "category": F.coalesce(
            first_nonempty_text("category"), _layout_setting("default_category")
        ),
        "content": F.when(
            ~_is_oversized(),
            let(F.array_join(paragraphs.cast("array<string>"), " "), empty_to_null),
        ),
        "is_oversized": _is_oversized(),
    }


def extract_page_fields(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Extract the fields of every usable article page. Missing or empty fields are null.

    Content is also null for pages flagged `is_oversized`. Text is never truncated.
    """
    scalar_selectors = F.array_distinct(
        F.concat(
            *[_layout_setting(field) for field in PAGE_FIELDS if field != "content"]
        )
    )
    return (
        filter_usable_pages(pages, sites, "article")
        .withColumn(
            "_found",
            extract_texts(
                F.col("html"),
                first_of=scalar_selectors,
                all_of=_layout_setting("content"),
            ),
        )
        .withColumns(_field_expressions())
        .drop("_found", "html")
    )


def _is_article() -> Column:
    return F.isnotnull("title") & (F.length("content") >= MIN_CONTENT_LENGTH)


def extract_articles(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Extract a raw article, with `page_id` and `crawl_id`, from every page with a title and enough content."""
    return (
        extract_page_fields(pages, sites)
        .filter(_is_article())
        .withColumns(
            {
                "article_id": F.md5("url"),
                "scraped_at": F.date_format("fetched_at", ISO_MICROSECONDS),
            }
        )
        .select("page_id", "crawl_id", *ARTICLE)
    )


def rejected_pages(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the usable article pages that yield no article, with the rejection `reason`."""
    reason = F.when(F.col("is_oversized"), "content_too_large").when(
        F.isnull("title"), "no_title"
    )
    rejected = extract_page_fields(pages, sites).filter(
        ~F.coalesce(_is_article(), F.lit(False))
    )
    return rejected.select(
        "page_id",
        "source",
        "url",
        reason.otherwise("content_too_short").alias("reason"),
    )


def discover_links(
    pages: DataFrame, sites: DataFrame, links_per_site: int = LINKS_PER_SITE
) -> DataFrame:
    """Return the distinct article URLs to follow from each listing page, ranked in page order. Does not shuffle."""

    def resolve_url(href: Column) -> Column:
        is_relative = _layout_setting("links_are_relative") | ~href.startswith("http")
        return F.when(is_relative, F.concat("base_url", href)).otherwise(href)

    def filter_urls(layout: Layout) -> Column:
        return F.expr(
            f"array_compact(zip_with(hrefs, urls, (href, url) -> if({layout.link_rule}, url, null)))"
        )

    article_urls = F.array_distinct(
        _select_by_layout(
            {name: filter_urls(layout) for name, layout in LAYOUTS.items()}
        )
    )
    urls_to_follow = F.slice(
        article_urls,
        1,
        F.floor(links_per_site / _layout_setting("listing_pages")).cast("int"),
    )
    return (
        filter_usable_pages(pages, sites, "listing")
        .withColumn("hrefs", extract_links(F.col("html"), _layout_setting("links")))
        .withColumn("urls", F.transform("hrefs", resolve_url))
        .select(
            "page_id",
            "crawl_id",
            "source",
            "fetched_at",
            F.posexplode(urls_to_follow).alias("link_rank", "url"),
        )
        .withColumn("link_rank", F.col("link_rank") + 1)
    )


def join_links_to_articles(links: DataFrame, articles: DataFrame) -> DataFrame:
    """Join each discovered link to the first article extracted from its URL in the same crawl."""
    first_fetches = deduplicate_by_key(articles, ["crawl_id", "url"], ["page_id"])
    listing_links = materialize(
        links.withColumnRenamed("page_id", "listing_page_id").drop(
            "source", "fetched_at"
        )
    )
    # Salt the join to handle skew: a pinned story may be linked from every listing page in its crawl.
    return salted_join(
        listing_links,
        first_fetches,
        ["crawl_id", "url"],
        spread_by="listing_page_id",
        how="inner",
    )


def unfetched_links(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the crawl frontier: discovered URLs that no crawl has fetched successfully."""
    links = discover_links(pages, sites)
    fetches = pages.filter(F.col("page_kind") == "article")
    link_stats = links.groupBy("url").agg(
        F.count("*").alias("times_listed"),
        F.min("fetched_at").alias("first_listed_at"),
        F.max("fetched_at").alias("last_listed_at"),
    )
    fetch_stats = fetches.groupBy("url").agg(
        F.count("*").alias("failed_fetches"), F.bool_or(_was_fetched()).alias("fetched")
    )
    return (
        link_stats.join(fetch_stats, "url", "left")
        .fillna({"failed_fetches": 0, "fetched": False})
        .filter(~F.col("fetched"))
        .drop("fetched")
    )


def yield_by_source(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the article extraction rate and missing-field counts for each source."""
    page_counts = (
        pages.filter(F.col("page_kind") == "article")
        .groupBy("source")
        .agg(F.count("*").alias("pages"))
    )
    null_checks = {
        "no_author": "author",
        "no_date": "published_at",
        "no_category": "category",
    }
    page_fields = extract_page_fields(pages, sites)
    extraction_counts = page_fields.groupBy("source").agg(
        F.count("*").alias("usable"),
        F.count_if(_is_article()).alias("extracted"),
        *[
            F.count_if(_is_article() & F.isnull(field)).alias(name)
            for name, field in null_checks.items()
        ],
    )
    counts = page_counts.join(extraction_counts, "source", "left").fillna(0)
    return counts.withColumn("yield_pct", 100 * F.col("extracted") / F.col("pages"))
