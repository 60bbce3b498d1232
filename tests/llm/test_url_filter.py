from collections import Counter
from urllib.parse import urljoin

from pyspark.sql import functions as F

from broadsheet.llm import queries, statements, urls
from broadsheet.llm.url_filter import apply_url_rules, build_rule_table
from tests.llm.corpus import create_input_df, read_rows, run_sql, write_corpus

# All URLs and pages in this module are synthetic test data.
BLOCKED_URL = "https://bad.example.com/de/1"


def make_canonical_link_html(target_url):
    return f'<html><head><link href="{target_url}" rel="canonical"></head>'


def test_query_matches_reference_sql_on_sample_and_edge_case_urls(
    spark, sample_data, tmp_path
):
    edge_case_urls = [
        None,
        "",
        "org/en",
        "http://org",
        "http://org/",
        "x://A.ORG/É",
        "http://borg/",
        "http://a.org?x=/es/",
        "://",
    ]
    edge_case_urls += [
        "http://example.org/en/12#a",
        "http://myexample.org/es/",
        "http://a.com:80/de/",
        "a://b://c.com/de/\n",
    ]
    edge_case_urls += ["http://" + "a." * 20_000 + "com/de/" + "b" * 100_000]
    pages = [tuple(row.values()) for row in read_rows(sample_data, "pages")]
    data_dir = write_corpus(
        tmp_path,
        pages=pages
        + [(-index, url, None) for index, url in enumerate(edge_case_urls, 1)],
    )
    result_df = queries.url_verdicts(spark, data_dir).drop("blocked_alias")
    assert Counter(map(tuple, result_df.collect())) == run_sql(
        data_dir, statements.URL_RULE_VERDICTS_SQL
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    ignored_links_html = f"<!-- {make_canonical_link_html(BLOCKED_URL)} --><script>'{make_canonical_link_html(BLOCKED_URL)}'</script><link rel=next href={BLOCKED_URL}>"
    cases = [
        (
            BLOCKED_URL,
            make_canonical_link_html("//target.example.net/"),
            "com/de/",
            "block",
            None,
        ),
        ("http://target.example.net", None, None, "block", BLOCKED_URL),
        (
            "http://a.example.net/1",
            make_canonical_link_html(f"{BLOCKED_URL}?utm_source=x#top"),
            None,
            "block",
            BLOCKED_URL,
        ),
        (
            "http://a.example.net/x/2",
            "<META HTTP-EQUIV=Refresh content='0; URL=../1'>",
            None,
            "block",
            BLOCKED_URL,
        ),
        ("http://short.example.net/s", "", None, "block", BLOCKED_URL),
        (
            "http://good.example.org/",
            make_canonical_link_html(BLOCKED_URL),
            "org/",
            "allow",
            None,
        ),
        (
            "http://b.example.net/",
            make_canonical_link_html("http://c.example.com/de/"),
            None,
            "block",
            "http://c.example.com/de/",
        ),
        (
            "http://loop.example.net/1",
            make_canonical_link_html("/2"),
            None,
            "allow",
            None,
        ),
        (
            "http://loop.example.net/2",
            make_canonical_link_html("1"),
            None,
            "allow",
            None,
        ),
        (
            "http://hidden.example.net/",
            ignored_links_html + "<link " * 50_000,
            None,
            "allow",
            None,
        ),
        (None, make_canonical_link_html(BLOCKED_URL), None, "allow", None),
        *[
            (
                f"http://hub.example.net/{index}",
                make_canonical_link_html(BLOCKED_URL),
                None,
                "block",
                BLOCKED_URL,
            )
            for index in range(300)
        ],
    ]
    cases_with_ids = [*enumerate(cases), (1, cases[1]), (None, cases[2])]
    redirects = [
        ("http://short.example.net/s", "/unfetched"),
        ("https://short.example.net:443/unfetched", BLOCKED_URL),
    ]
    result_df = apply_url_rules(
        create_input_df(
            spark, "pages", [(page_id, *case[:2]) for page_id, case in cases_with_ids]
        ),
        build_rule_table(spark, queries.URL_RULES),
        spark.createDataFrame([*redirects, (None, None)], "url string, target string"),
    )
    expected = Counter((page_id, *case[2:]) for page_id, case in cases_with_ids)
    assert Counter(map(tuple, result_df.drop("host", "path").collect())) == expected


def test_allow_takes_precedence_among_equal_length_rules(spark):
    rules = build_rule_table(
        spark,
        {"a.net/x": "block", "net/xyz": "allow", "B.net/": "block", "b.net/": "allow"},
    )
    pages_df = create_input_df(
        spark,
        "pages",
        enumerate(["http://a.net/xyz", "http://a.net/xy", "http://b.net/"]),
    )
    result = (
        apply_url_rules(pages_df, rules)
        .orderBy("page_id")
        .select("rule", "verdict")
        .collect()
    )
    assert result == [("net/xyz", "allow"), ("a.net/x", "block"), ("b.net/", "allow")]


def test_url_resolution_matches_urljoin(spark):
    base_url = "http://a.example/b/c/d?q"
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//g/h",
        "?y",
        "g?y/../x#s",
        ".",
        "..",
        "../..",
        "../../../g",
        "https://x/y",
    ]
    resolved = F.transform(
        F.lit([*references, "mailto:x"]),
        lambda reference: urls.resolve_url(F.lit(base_url), reference),
    )
    assert spark.range(1).select(resolved).first()[0] == [
        *(urljoin(base_url, reference) for reference in references),
        None,
    ]
