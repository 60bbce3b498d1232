"""Compare the scraping queries with a pure-Python reference implementation. Edge-case pages are synthetic."""

import hashlib
import random
from collections import defaultdict
from datetime import timedelta
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.functions.markup import HtmlPage
from broadsheet.operators import scraping as operators
from broadsheet.operators.scraping import LAYOUTS, PAGE_FIELDS
from broadsheet.queries import runs, scraping
from tests import page_tree
from tests.helpers import (
    NOW,
    SAMPLE_ARTICLE_TEXT,
    assert_same_rows,
    get_expected_rows,
    create_input_df,
    read_input_rows,
    make_site,
    values,
    write_tables,
)

OPENING_TAGS = """
    h1|H1 class="x post-title"|h1 id='main-heading'|span class=author|a rel="author"|div class="Author"|p|P|p|article
    time|time datetime=""|time class='a>b' datetime="2026-01-05"|span class="date date-simple"|span class="cat-links"
    a class="cat-link topic"|div class="post-content article-body wysiwyg"|div data-component='text-block'|nav|li
    ul class="breadcrumb"|div class="article-title"|div class="post-content-ad"|h3 class="card-title"|a|a href=""
    a href="/news/2026"|a href="/news/2026/a?b=1&amp;c=2"|a data-href="/news/2026/lazy"|A HREF='/News/2026/x'
    a data-testid="internal-link" href="https://x.example/news/world-1"|a href="/news/articles/2" data-testid=other
"""
HTML_FRAGMENTS = [
    f"<{tag}>"
    for line in OPENING_TAGS.strip().splitlines()
    for tag in line.strip().split("|")
]
HTML_FRAGMENTS += [
    f"</{tag}>" for tag in "h1 span a a div div p P article time nav ul li h3".split()
]
HTML_FRAGMENTS += [
    "<br>",
    "<p/>",
    "<img alt='x'>",
    "<!-- <h1>draft</h1> -->",
    "<script>'<p>ad'</script>",
    "<style>p>a</style>",
]
HTML_FRAGMENTS += [
    " ",
    "\n Title&nbsp;text ",
    "caf&eacute; &#8230;",
    "1 < 2",
    "📰",
    SAMPLE_ARTICLE_TEXT,
    SAMPLE_ARTICLE_TEXT,
]
SELECTORS = [
    css
    for layout in LAYOUTS.values()
    for name in PAGE_FIELDS
    for css in getattr(layout, name)
]


@pytest.fixture(scope="module")
def odd_crawl(tmp_path_factory):
    rng = random.Random(1)
    sites = [make_site(layout, layout=layout) for layout in LAYOUTS] + [
        make_site("bare"),
        make_site("other", layout="grid"),
    ]
    urls = [
        "https://herald.example/news/2026/a?b=1&c=2",
        "https://x.example/news/world-1",
        "",
        "é",
    ]
    pages = [
        {
            "page_id": page_id,
            "crawl_id": rng.randrange(12),
            "source": rng.choice([*LAYOUTS, *LAYOUTS, "bare", "other", "unlisted"]),
            "page_kind": rng.choice(["article", "article", "listing", "Article"]),
            "url": rng.choice(urls),
            "fetched_at": NOW - timedelta(seconds=rng.randrange(10) / 4),
            "http_status": rng.choice([200] * 8 + [399, 400, None]),
            "html": (
                "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(150)))
                if page_id % 20
                else None
            ),
        }
        for page_id in rng.sample(range(10_000), 600)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crawl"), fetched_pages=pages, news_sites=sites
    )


@pytest.fixture(params=["sample_data", "odd_crawl", "empty_data"])
def crawl(request):
    return request.getfixturevalue(request.param)


def succeeded(page):
    return (
        page["html"] is not None
        and page["http_status"] is not None
        and page["http_status"] < 400
    )


@cache
def usable(data_dir, kind):
    sites = {
        row["source"]: row
        for row in read_input_rows(data_dir, "news_sites")
        if row["layout"] in LAYOUTS
    }
    pages = [
        page
        for page in read_input_rows(data_dir, "fetched_pages")
        if page["page_kind"] == kind and succeeded(page)
    ]
    return [
        p | sites[p["source"]] | {"tree": page_tree.parse(p["html"])}
        for p in pages
        if p["source"] in sites
    ]


def extract_page_fields(page):
    layout = LAYOUTS[page["layout"]]
    matches = {
        name: list(filter(None, map(page["tree"].select, getattr(layout, name))))
        for name in PAGE_FIELDS
    }
    fields = {
        name: next(filter(None, (nodes[0].text() for nodes in matches[name])), None)
        for name in PAGE_FIELDS
    }
    if matches["published_at"]:
        node = matches["published_at"][0][0]
        fields["published_at"] = (
            node.attributes.get("datetime")
            or (page["layout"] != "block" and node.text())
            or None
        )
    if matches["content"]:
        fields["content"] = (
            " ".join(node.text() for node in matches["content"][0]) or None
        )
    fields["category"] = fields["category"] or {
        "block": "World News",
        "topic": "News",
    }.get(page["layout"])
    return {"page_id": page["page_id"], **fields}


@cache
def articles_of(data_dir):
    articles = []
    for page in usable(data_dir, "article"):
        record = extract_page_fields(page) | {
            name: page[name] for name in ("source", "url", "language", "country")
        }
        record["article_id"] = hashlib.md5(page["url"].encode()).hexdigest()
        record["scraped_at"] = f"{page['fetched_at']:%Y-%m-%dT%H:%M:%S.%f}"
        if record["title"] and len(record["content"] or "") >= 50:
            articles.append((page, record))
    return articles


@cache
def links_of(data_dir):
    links = []
    for page in usable(data_dir, "listing"):
        urls, card_anchors = [], page["tree"].select("h3.card-title a")
        for anchor in page["tree"].select("a"):
            href = anchor.attributes.get("href") or ""
            url = (
                href
                if href.startswith("http") and page["layout"] != "card"
                else page["base_url"] + href
            )
            is_internal = anchor.attributes.get("data-testid") == "internal-link"
            is_article_link = {
                "card": anchor in card_anchors,
                "crumb": "/news/" in href,
                "block": is_internal
                and any(part in href for part in ("/news/articles/", "/news/world")),
                "topic": "/news/" in href and len(href) > 10 and "/news/20" in url,
            }
            if href and is_article_link[page["layout"]] and url not in urls:
                urls.append(url)
        links += [
            (page, rank, url)
            for rank, url in enumerate(urls[: 6 if page["layout"] == "card" else 20], 1)
        ]
    return links


def get_followed_links(data_dir):
    articles_desc = sorted(articles_of(data_dir), key=lambda pair: -pair[0]["page_id"])
    first_article_by_key = {
        (page["crawl_id"], page["url"]): record for page, record in articles_desc
    }
    return [
        {
            "listing_page_id": page["page_id"],
            "link_rank": rank,
            **first_article_by_key[page["crawl_id"], url],
        }
        for page, rank, url in links_of(data_dir)
        if (page["crawl_id"], url) in first_article_by_key
    ]


def get_article_fetches_by(data_dir, column):
    fetches = defaultdict(list)
    for page in read_input_rows(data_dir, "fetched_pages"):
        if page["page_kind"] == "article":
            fetches[page[column]].append(page)
    return fetches


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_css_selection_matches_reference_parser(html):
    page, tree = HtmlPage(html), page_tree.parse(html)
    for selector in SELECTORS:
        expected = [
            (node.text(), node.attributes.get("datetime"))
            for node in tree.select(selector)
        ]
        assert [
            (page.text(element), element.attribute("datetime"))
            for element in page.select(selector)
        ] == expected


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.text("<>/!-=\"'&#;x9 aph1?[", max_size=60))
def test_parser_tolerates_malformed_html(html):
    page = HtmlPage(f"<h1>Title</h1>{html}")
    assert page.text(page.select("h1")[0]) == "Title"


@pytest.mark.parametrize(
    "damage",
    ["<p>" * 200_000, "<a " * 200_000, "</b>" * 200_000, "&#" + "9" * 5000 + ";"],
    ids=["deep_nesting", "endless_tag", "stray_end_tags", "endless_entity"],
)
def test_parser_does_not_fail_or_hang_on_large_malformed_html(damage):
    page = HtmlPage(f"<article><p>Lead</p>{damage}")
    assert "".join(map(page.text, page.select("article p"))) == "Lead"


def test_url_parameters_are_not_decoded_as_html_entities():
    [link] = HtmlPage('<a href="/caf&eacute;?a=1&amp;b=2&section=3&copy=4">').select(
        "a"
    )
    assert link.attribute("href") == "/café?a=1&b=2&section=3&copy=4"


@pytest.mark.parametrize("layout", LAYOUTS)
def test_page_fields(spark, crawl, layout):
    expected = [
        extract_page_fields(page)
        for page in usable(crawl, "article")
        if page["layout"] == layout
    ]
    assert_same_rows(getattr(scraping, f"page_fields_{layout}")(spark, crawl), expected)


def test_extracted_articles(spark, crawl):
    assert_same_rows(
        scraping.extract_articles(spark, crawl),
        [record for _, record in articles_of(crawl)],
    )


def test_discovered_links(spark, crawl):
    expected = [
        (page["page_id"], rank, page["source"], url)
        for page, rank, url in links_of(crawl)
    ]
    assert values(
        scraping.discover_links(spark, crawl), "page_id", "link_rank", "source", "url"
    ) == sorted(expected)


def test_unfetched_links(spark, crawl):
    listing_times = defaultdict(list)
    fetches = get_article_fetches_by(crawl, "url")
    for page, _, url in links_of(crawl):
        listing_times[url].append(page["fetched_at"])
    expected = [
        (url, len(times), min(times), max(times), len(fetches[url]))
        for url, times in sorted(listing_times.items())
        if not any(map(succeeded, fetches[url]))
    ]
    columns = (
        "url",
        "times_listed",
        "first_listed_at",
        "last_listed_at",
        "failed_fetches",
    )
    assert values(scraping.unfetched_links(spark, crawl), *columns) == expected


def test_yield_by_source(spark, crawl):
    expected = []
    for source, pages in get_article_fetches_by(crawl, "source").items():
        records = [
            record for _, record in articles_of(crawl) if record["source"] == source
        ]
        null_count_columns = {
            "no_author": "author",
            "no_date": "published_at",
            "no_category": "category",
        }
        expected.append(
            {"source": source, "pages": len(pages), "extracted": len(records)}
            | {
                "usable": sum(
                    page["source"] == source for page in usable(crawl, "article")
                )
            }
            | {
                name: sum(record[column] is None for record in records)
                for name, column in null_count_columns.items()
            }
            | {"yield_pct": 100 * len(records) / len(pages)}
        )
    assert_same_rows(scraping.scrape_yield_by_source(spark, crawl), expected)


def test_scrape_follows_links_within_same_crawl(spark, crawl):
    assert_same_rows(runs.scrape_only_run(spark, crawl), get_followed_links(crawl))


@pytest.mark.parametrize("crawl", ["sample_data", "odd_crawl"], indirect=True)
def test_warehouse_load_from_pages_matches_raw_batch_load(spark, crawl, tmp_path):
    ordered_articles = sorted(
        get_followed_links(crawl),
        key=lambda row: (row["listing_page_id"], row["link_rank"]),
    )
    raw_rows = [
        row | {"ingest_seq": seq, "batch_at": NOW}
        for seq, row in enumerate(ordered_articles)
    ]
    expected = get_expected_rows(
        write_tables(tmp_path, raw_articles=raw_rows), "warehouse_first_load"
    )
    assert expected
    assert_same_rows(runs.pages_to_warehouse_run(spark, crawl), expected)


def test_site_link_limit_is_split_across_listing_pages(spark):
    html = "".join(
        f"<h3 class='card-title'><a href='/news/{number}'>x</a></h3>"
        for number in range(30)
    )
    listing = {"page_kind": "listing", "http_status": 200, "html": html}
    pages_df = create_input_df(
        spark,
        "fetched_pages",
        [listing | {"source": "card"}, listing | {"source": "crumb"}],
    )
    sites_df = create_input_df(
        spark,
        "news_sites",
        [make_site("card", layout="card"), make_site("crumb", layout="crumb")],
    )
    links_df = operators.discover_links(pages_df, sites_df, links_per_site=15)
    assert values(links_df.groupBy("source").count(), "source", "count") == [
        ("card", 5),
        ("crumb", 15),
    ]


def test_malformed_page_does_not_affect_other_pages(spark, tmp_path):
    valid_content = "x" * 99
    unclosed_html = (
        "<article>" + "<p>one two three four five six seven eight nine ten" * 20_000
    )
    bodies = [
        f"<div class='post-content'><p>{valid_content}</p></div>{unclosed_html}",
        unclosed_html,
        "<article><p>é</p>",
        unclosed_html[:111],
    ]
    base_page = {
        "crawl_id": 1,
        "source": "Herald",
        "page_kind": "article",
        "fetched_at": NOW,
        "http_status": 200,
    }
    pages = [
        base_page | {"page_id": n, "url": str(n), "html": f"<h1>Title</h1>{body}"}
        for n, body in enumerate(bodies)
    ]
    data_dir = write_tables(
        tmp_path, fetched_pages=pages, news_sites=[make_site(layout="card")]
    )
    line = "one two three four five six seven eight nine ten"
    articles = values(scraping.extract_articles(spark, data_dir), "page_id", "content")
    assert articles == [(0, valid_content), (3, f"{line}{line} {line}")]
    rejected = values(scraping.rejected_pages(spark, data_dir), "page_id", "reason")
    assert rejected == [(1, "content_too_large"), (2, "content_too_short")]


def test_every_usable_page_is_extracted_or_rejected(spark, crawl):
    page_ids = [
        values(query(spark, crawl), "page_id")
        for query in (scraping.extract_articles, scraping.rejected_pages)
    ]
    assert sorted(page_ids[0] + page_ids[1]) == sorted(
        page["page_id"] for page in usable(crawl, "article")
    )
