"""HTML parsing and element selection, since Spark's built-in functions can't handle nested markup.

Per-site selectors, match precedence and post-processing are all handled in Spark, by
`broadsheet.operators.scraping`.
"""

import re
import sys
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_BODY = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: (script|style)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
            | (/?[a-z][^\s/>]*+) ({_TAG_BODY}) (?:>|\Z)
            | !-- .*? (?:-->|\Z)
            | [!?/][^>]*+ (?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# In an attribute, '&section=2' is a URL parameter and must not be decoded as the entity '&sect'.
_BEFORE_URL_PARAMETER = re.compile(r"&(?=\w+=)", re.ASCII)
_SELECTOR_STEP = re.compile(
    r"(\w+)?(?:\.([\w-]+))?(?:\[([\w-]+)='([^']*)'\])?(:last-child)?"
)


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Treat a numeric character reference that exceeds `int`'s digit limit like any other out-of-range code point.
        return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))


@dataclass(slots=True)
class Element:
    """An HTML element spanning the page's tags from index `start` to `end`, including the text between them."""

    tag: str
    written_attributes: str
    parent: "Element | None"
    start: int
    end: int
    last_child_start: int = -1

    def attribute(self, name: str) -> str | None:
        """Return an attribute's decoded value, or None if it is absent. `name` must be lowercase."""
        if name in self.written_attributes.lower():
            for raw_name, *value_groups in _ATTRIBUTE.findall(self.written_attributes):
                if raw_name.lower() == name:
                    return _unescape_html(
                        _BEFORE_URL_PARAMETER.sub("&amp;", "".join(value_groups))
                    )
        return None


class HtmlPage:
    """A parsed page's elements and text. Malformed HTML is tolerated: an unclosed element ends with its parent."""

    def __init__(self, html: str):
        tokens = _MARKUP.split(html)
        text_nodes = [
            (_unescape_html(node) if "&" in node else node).strip().encode()
            for node in tokens[4::4]
        ]
        self.all_text = b"".join(text_nodes)
        self._text_before_tag = list(accumulate(map(len, text_nodes), initial=0))
        self._elements = _build_element_tree(tokens[2::4], tokens[3::4])

    def span(self, element: Element) -> tuple[int, int]:
        """Return the start and end byte offsets of the element's text in `all_text`."""
        return self._text_before_tag[element.start], self._text_before_tag[element.end]

    def text(self, element: Element) -> str:
        """Concatenate the element's decoded, trimmed text nodes, excluding comments, scripts and styles."""
        return self.all_text[slice(*self.span(element))].decode()

    def select(self, selector: str) -> list[Element]:
        """Return the elements matching a CSS selector, in document order.

        A selector is a chain of descendants, each `tag.class[name='value']:last-child` with all parts optional.
        """
        ancestor_selector, _, step = selector.rpartition(" ")
        tag, css_class, attribute, value, last_child = _SELECTOR_STEP.fullmatch(
            step
        ).groups()
        matches = [e for e in self._elements if e.tag == tag] if tag else self._elements
        if css_class:
            candidates = [
                e
                for e in matches
                if css_class in e.written_attributes or "&" in e.written_attributes
            ]
            matches = [
                e
                for e in candidates
                if css_class in (e.attribute("class") or "").split()
            ]
        if attribute:
            matches = [e for e in matches if e.attribute(attribute) == value]
        if last_child:
            matches = [e for e in matches if e.parent.last_child_start == e.start]
        if ancestor_selector and matches:
            descendant_indices, max_end = set(), 0
            for ancestor in self.select(ancestor_selector):
                descendant_indices.update(
                    range(max(ancestor.start + 1, max_end), ancestor.end)
                )
                max_end = max(max_end, ancestor.end)
            matches = [e for e in matches if e.start in descendant_indices]
        return matches


def _build_element_tree(
    tag_names: list[str | None], attributes: list[str | None]
) -> list[Element]:
    """Build elements from a page's tags. Comments, scripts and styles have no name, and end tags start with '/'."""
    elements, open_tags = [], defaultdict(int)
    current = Element("", "", None, 0, 0)
    for index, (name, raw_attributes) in enumerate(zip(tag_names, attributes)):
        if name is None:
            continue
        tag = name.lower().lstrip("/")
        if name[0] != "/":
            is_empty = tag in VOID_TAGS or raw_attributes[-2:] in (
                "/",
                " /",
                '"/',
                "'/",
            )
            elements.append(
                Element(
                    tag,
                    raw_attributes,
                    current,
                    index,
                    index if is_empty else len(tag_names),
                )
            )
            current.last_child_start = index
            if not is_empty:
                current = elements[-1]
                open_tags[tag] += 1
        elif open_count := open_tags[tag]:
            while open_tags[tag] == open_count:
                open_tags[current.tag] -= 1
                current.end = index
                current = current.parent
    return elements


def extract_texts(html: Column, first_of: Column, all_of: Column) -> Column:
    """Extract text from a page using two arrays of selectors.

    `first` maps each matching selector in `first_of` to the text and `datetime` of its first match. `spans` holds
    byte offsets into `text` for all matches of the first matching selector in `all_of`. Nested matches duplicate
    each other's text, so offsets are returned to keep the result bounded by the page size.
    """
    first_type = pa.map_(
        pa.string(), pa.struct({"text": pa.string(), "datetime": pa.string()})
    )
    span_type = pa.struct({"begin": pa.int32(), "end": pa.int32()})
    result_type = pa.struct(
        {"first": first_type, "text": pa.binary(), "spans": pa.list_(span_type)}
    )

    def extract_from_page(
        page: HtmlPage, first_of: list[str], all_of: list[str]
    ) -> tuple[list, bytes, list]:
        first_matches = [
            (css, (page.text(e), e.attribute("datetime")))
            for css in first_of
            for e in page.select(css)[:1]
        ]
        return (
            first_matches,
            page.all_text,
            list(map(page.span, next(filter(None, map(page.select, all_of)), []))),
        )

    @F.arrow_udf(from_arrow_type(result_type))
    def find_texts_in_pages(
        pages: pa.Array, first_of: pa.Array, all_of: pa.Array
    ) -> pa.Array:
        results = map(
            extract_from_page,
            map(HtmlPage, pages.to_pylist()),
            first_of.to_pylist(),
            all_of.to_pylist(),
        )
        return pa.array(list(results), result_type)

    # Nondeterministic so the optimizer doesn't inline the UDF into later filters and parse each page twice.
    return find_texts_in_pages.asNondeterministic()(html, first_of, all_of)


def extract_links(html: Column, selector: Column) -> Column:
    """Return the non-empty `href` values of the elements matching a selector, in document order."""

    @F.arrow_udf("array<string>")
    def find_links_in_pages(pages: pa.Array, selectors: pa.Array) -> pa.Array:
        matches = map(
            HtmlPage.select, map(HtmlPage, pages.to_pylist()), selectors.to_pylist()
        )
        hrefs = [
            [href for e in elements if (href := e.attribute("href"))]
            for elements in matches
        ]
        return pa.array(hrefs, pa.list_(pa.string()))

    return find_links_in_pages.asNondeterministic()(html, selector)
