"""Detect licences in documents using the ordered signature rules in `license_rules.txt`.

Each text is tokenized, and a rule runs only if its keyword is among the words, so most texts skip regex matching
entirely. A match that contains another takes precedence, and partial overlaps are resolved by rule order. This
keeps "GNU Lesser General Public License" from also matching the GPL, and "CC BY-NC" from also matching CC BY.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.batches import map_texts

RULES_FILE = Path(__file__).with_name("license_rules.txt")
SCAN_SCHEMA = {
    "n_words": "bigint",
    "phrases": "array<struct<label: string, start: bigint>>",
    "detections": "array<struct<label: string, start: bigint, end: bigint, evidence: string, confidence: double>>",
}
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZE_BYTES_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()


class Rule(NamedTuple):
    """A licence signature rule. Rules with confidence 0 only suppress other matches."""

    label: str
    keyword: str
    pattern: str
    evidence: str = "name"
    confidence: float = 1.0


class _Match(NamedTuple):
    """A match over the word range [`start`, `end`). `number` is the rule's index, which is also its priority."""

    start: int
    end: int
    number: int


def load_rules(path: Path = RULES_FILE) -> list[Rule]:
    """Load rules from a file in priority order."""
    rules = []
    for line in path.read_text(encoding="utf-8").splitlines():
        if line.startswith("["):
            evidence, confidence = line.strip("[]").split()
        elif line and not line.startswith("#"):
            rules.append(Rule(*line.split(maxsplit=2), evidence, float(confidence)))
    return rules


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] | None = None,
    phrases: Mapping[str, str] | None = None,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan the full `text` of every row, including duplicates, and return the results with the `carry` columns.

    `detections` holds the unsuppressed matches in text order, with zero-based word offsets. `score` is their
    highest confidence, or 0 if there are none. `phrases` holds every occurrence of the given lowercase phrases
    with its label; these are never suppressed. Null or empty text yields zero words and empty lists.
    """
    rule_matcher = _RuleMatcher(load_rules() if rules is None else rules)
    phrase_matcher = _RuleMatcher(
        [_phrase_rule(phrase, label) for phrase, label in (phrases or {}).items()]
    )

    def scan_text(text: bytes) -> tuple[int, list, list]:
        words = text.translate(_NORMALIZE_BYTES_TABLE).split()
        phrase_matches = [
            (phrase_matcher.rules[i].label, start)
            for start, _, i in sorted(phrase_matcher.find(words))
        ]
        matches = (
            (rule_matcher.rules[i], start, end)
            for start, end, i in _suppress_overlaps(rule_matcher.find(words))
        )
        detections = [
            (rule.label, *span, rule.evidence, rule.confidence)
            for rule, *span in matches
            if rule.confidence
        ]
        return len(words), phrase_matches, detections

    def scan_batch(texts: pa.Array) -> list[Sequence]:
        return list(
            zip(*map(scan_text, texts.cast(pa.binary()).to_pylist()), strict=True)
        )

    scanned = map_texts(docs, scan_batch, SCAN_SCHEMA, carry)
    return scanned.withColumn(
        "score", F.coalesce(F.array_max("detections.confidence"), F.lit(0.0))
    )


def join_distinct_labels(*label_columns: str) -> Column:
    """Combine the distinct labels from the given array columns into a sorted, comma-separated string."""
    return F.array_join(F.array_sort(F.array_distinct(F.concat(*label_columns))), ",")


def _phrase_rule(phrase: str, label: str) -> Rule:
    """Build a rule that consumes only the phrase's first word, so overlapping occurrences are all found."""
    first_word = phrase.split()[0]
    return Rule(
        label,
        first_word,
        f"{re.escape(first_word)}(?={re.escape(phrase.removeprefix(first_word))} )",
    )


class _RuleMatcher:
    """Matches ordered rules using a keyword prefilter."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = list(rules)
        self._gated: dict[bytes, list[tuple[int, re.Pattern]]] = {}
        for rule_index, rule in enumerate(rules):
            pattern = re.compile(f" (?:{rule.pattern})(?= )".encode())
            self._gated.setdefault(rule.keyword.encode(), []).append(
                (rule_index, pattern)
            )
        self._keywords = frozenset(self._gated)

    def find(self, words: list[bytes]) -> Iterator[_Match]:
        keywords = self._keywords.intersection(words)
        line = b" %b " % b" ".join(words) if keywords else b""
        for rule_index, pattern in (
            entry for keyword in keywords for entry in self._gated[keyword]
        ):
            byte_offset = start = 0
            for match in pattern.finditer(line):
                start += line.count(b" ", byte_offset, match.start())
                byte_offset = match.start()
                yield _Match(start, start + match[0].count(b" "), rule_index)


def _suppress_overlaps(matches: Iterable[_Match]) -> list[_Match]:
    """Drop nested matches, then drop those that overlap a remaining higher-priority match."""
    outermost, max_end = [], 0
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, match.number)
    ):
        if match.end > max_end:
            outermost.append(match)
            max_end = match.end
    covered, selected = bytearray(max_end), []
    for match in sorted(outermost, key=lambda match: (match.number, match.start)):
        if not any(covered[match.start : match.end]):
            covered[match.start : match.end] = b"\1" * (match.end - match.start)
            selected.append(match)
    return sorted(selected)
