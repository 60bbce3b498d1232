"""Column expressions for parsing, normalizing and resolving URLs and extracting redirect targets."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
_TRACKING_PARAMETER = r"(?<=[?&])(?:utm_\w+|gclid|fbclid)=[^&]*&?"
# Match comments and scripts in full so that tags inside them are skipped.
_LINK_OR_META = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET = r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text between the first `://` and the next `/`, `?` or `#`, or an empty string."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the text between the host and the next `?` or `#`, or an empty string."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL to a page key by removing the scheme, port 80 or 443, tracking parameters and fragment.

    Returns null if the URL has no host.
    """
    host = F.nullif(
        F.regexp_replace(extract_host(url), r":(?:80|443)\z", ""), F.lit("")
    )
    query = F.regexp_replace(
        F.regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAMETER, ""),
        r"[?&]\z",
        "",
    )
    return F.concat(host, F.regexp_replace(extract_path(url), r"^\z", "/"), query)


def extract_alias_targets(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(?<!\S)canonical(?!\S)"
        )
        is_refresh = tag.ilike("meta%") & _extract_attribute(tag, "http-equiv").ilike(
            "refresh"
        )
        refresh_target = F.regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET, 1
        )
        raw_target = F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_target
        )
        return F.replace(
            F.btrim(raw_target, F.lit(" \t\r\n")), F.lit("&amp;"), F.lit("&")
        )

    tags = F.regexp_extract_all(html, F.lit(_LINK_OR_META), 1)
    return F.filter(
        F.transform(tags, extract_target), lambda reference: reference != ""
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve `reference` against the `base` URL. Returns null for schemes without a host, such as `mailto:`."""
    origin = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    base_dir = F.regexp_replace(extract_path(base), r"^\z|/[^/]*\z", "/")
    path, query_and_fragment = (
        F.regexp_extract(reference, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    absolute_path = F.when(path.startswith("/"), path).otherwise(
        F.concat(base_dir, path)
    )
    return (
        F.when(reference.rlike(r"^[A-Za-z][\w+.-]*://"), reference)
        .when(reference.rlike(r"^[A-Za-z][\w+.-]*:"), None)
        .when(
            reference.startswith("//"),
            F.concat(F.substring_index(origin, "//", 1), reference),
        )
        .when(reference.startswith("#"), base)
        .when(
            reference.startswith("?"), F.concat(origin, extract_path(base), reference)
        )
        .otherwise(
            F.concat(origin, _remove_dot_segments(absolute_path), query_and_fragment)
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    terminated_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = F.regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", 1
    )
    return F.regexp_replace(raw_value, r"""^["']|["']\z""", "")


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group)
