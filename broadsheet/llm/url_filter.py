"""Apply URL allow and block rules and propagate blocks to aliases, using only DataFrame operations.

Redirects and canonical links are edges between URLs of the same page. Each connected component is a group of
aliases, and a block on any member propagates to every member that is not explicitly allowed by a rule.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm.components import connected_components
from broadsheet.llm.documents import broadcast_if_small
from broadsheet.llm.urls import (
    normalize_url,
    extract_alias_targets,
    extract_host,
    extract_path,
    resolve_url,
)
from broadsheet.operators.joins import salted_join
from broadsheet.workspace import materialize, materialize_measured

ALLOW, BLOCK = "allow", "block"


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build the rule table for `apply_url_rules` from a small mapping such as `{"example.org/ads/": "block"}`."""
    rule_map = F.create_map(
        *[F.lit(text) for entry in verdicts.items() for text in entry]
    ).cast("map<string, string>")
    return spark.range(0, 1, numPartitions=1).select(
        F.explode(rule_map).alias("rule", "verdict")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign a verdict to every row of `pages` (`page_id`, `url`, `html`), including duplicates.

    Other columns are ignored. `rules` has any number of rows with `rule` (a host followed by a path prefix) and
    `verdict`. A rule matches URLs on its host or any subdomain whose path starts with the prefix. The longest rule
    takes precedence, and ties resolve to allow. Alias edges come from the pages' HTML and from the crawler's
    `redirects` (`url`, `target`), and may pass through URLs that were never fetched.

    Returns `page_id`, `host`, `path`, the best matching `rule` or null, `verdict`, and `blocked_alias`. A page that
    matches a rule gets its verdict. An unmatched page is allowed unless a rule blocks one of its aliases, in which
    case `blocked_alias` is the minimum such URL. A URL that is null or lacks `://` has an empty host and path, no
    rule and no alias. Null HTML produces no edges.
    """
    url = F.col("url")
    pages = pages.select(
        "page_id",
        url.cast("string"),
        extract_alias_targets(F.col("html").cast("string")).alias("targets"),
    )
    pages = materialize(pages.withColumn("address", normalize_url(url)))
    edges = pages.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        edges = edges.unionByName(redirects.select("url", "target"))
    edges = materialize(edges.withColumn("target", resolve_url(url, F.col("target"))))

    urls = (
        pages.select("url")
        .union(edges.select(F.explode(F.array("url", "target"))))
        .distinct()
    )
    rule_matches = materialize(_best_matching_rules(urls, rules))
    propagated_blocks = _blocked_addresses(
        rule_matches.filter(F.col("verdict") == BLOCK), edges
    )

    with_rule = materialize(
        salted_join(pages.drop("targets"), rule_matches, ["url"], "page_id", "left")
    )
    return salted_join(
        with_rule, propagated_blocks, ["address"], "page_id", "left"
    ).select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "rule",
        F.coalesce(
            "verdict", F.when(F.isnull("blocked_alias"), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        F.when(F.isnull("rule"), F.col("blocked_alias")).alias("blocked_alias"),
    )


def _best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `rule` and its `verdict` for each `url` that matches at least one rule.

    Each path is truncated to every prefix length found in its domains' rules and used as an equi-join key. A URL
    therefore joins only to matching rules, even when one host has millions.
    """
    rule_url = F.concat(F.lit("://"), "rule")
    invalid_verdict_error = F.raise_error(
        F.lit(f"A rule's verdict is '{ALLOW}' or '{BLOCK}'.")
    )
    is_allow = F.when(
        F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict") == ALLOW
    ).otherwise(invalid_verdict_error)
    rules = rules.groupBy(
        extract_host(rule_url).alias("domain"), extract_path(rule_url).alias("prefix")
    )
    rules, (max_domain_labels,) = materialize_measured(
        rules.agg(F.max(is_allow).alias("allows")).filter("domain != ''"),
        F.max(F.size(F.split("domain", r"\."))),
    )
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )

    domains = [
        F.substring_index("host", ".", -num_labels)
        for num_labels in range(1, (max_domain_labels or 1) + 1)
    ]
    rule = F.concat("domain", "prefix")
    return (
        urls.withColumns(
            {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
        )
        .withColumn("domain", F.explode(F.array_distinct(F.array(*domains))))
        .join(broadcast_if_small(prefix_lengths), "domain")
        .withColumn("length", F.explode("lengths"))
        .select("url", "domain", F.left("path", "length").alias("prefix"))
        .join(broadcast_if_small(rules), ["domain", "prefix"])
        .groupBy("url")
        .agg(
            F.max(F.struct(F.length(rule), "allows", rule.alias("rule"))).alias("best")
        )
        .select(
            "url",
            "best.rule",
            F.when(F.col("best.allows"), ALLOW).otherwise(BLOCK).alias("verdict"),
        )
    )


def _blocked_addresses(blocked_urls: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `address` in a component with a blocked `url`, and the minimum such URL as `blocked_alias`."""
    min_blocked_alias = F.min("blocked_alias").alias("blocked_alias")
    direct_blocks = blocked_urls.select(
        normalize_url(F.col("url")).alias("node"), F.col("url").alias("blocked_alias")
    )
    direct_blocks = direct_blocks.groupBy("node").agg(min_blocked_alias)
    components = materialize(
        connected_components(
            edges.select(normalize_url(F.col("url")), normalize_url(F.col("target")))
        )
    )
    blocked_components = (
        components.join(direct_blocks, "node")
        .groupBy("component")
        .agg(min_blocked_alias)
    )
    aliases = salted_join(
        components, blocked_components, ["component"], "node", "inner"
    ).drop("component")
    return (
        direct_blocks.unionByName(aliases)
        .groupBy(F.col("node").alias("address"))
        .agg(min_blocked_alias)
    )
