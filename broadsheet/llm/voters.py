"""Toxicity labelling functions (voters): hand-written lexicons and patterns, and lexicons mined from labelled data.

Individual voters can be noisy, since the label model estimates the reliability of each one.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.features import SparseRows, hash_words, word_counts
from broadsheet.workspace import materialize_measured

# Regexes that indicate toxic text, matched case-insensitively on word boundaries.
TOXIC_PATTERNS = {
    "stupidity": r"idiot(?:s|ic)?|moron(?:s|ic)?|stupid|imbeciles?|cretins?|dumb(?:ass)?|dimwits?|halfwits?|brainless",
    "contempt": r"losers?|pathetic|worthless|useless|lowlifes?|spineless|despicable|good.for.nothing|degenerates?",
    "disgust": r"scum(?:bags?)?|trash|garbage|filth|disgusting|vile|repulsive|vermin|parasites?|subhumans?|maggots?",
    "mockery": r"clowns?|buffoons?|fools?|jerks?|freaks?|creeps?|weirdos?|laughing.?stock|nitwits?|numbskulls?",
    "profanity": r"(?:mother)?fuck\w*|(?:bull)?shit\w*|bitch(?:es)?|bastards?|a(?:ss|rse)holes?|cunts?|dickheads?",
    "foreign insults": (
        r"connards?|connasses?|salopes?|salauds?|abrutie?s?|crétins?|ordures?|arschloch|dummkopf|vollidiot|"
        r"abschaum|mistkerl|trottel|idiotas?|imbécil(?:es)?|estúpid[oa]s?|gilipollas|pendej[oa]s?|cabrón"
    ),
    "masked words": r"f[*#@]+c?k\w*|sh[*!1]t|b[*!1]tch|a[*$]{2}hole|[i1]d[1!][o0]t|idi0t|m0r[o0]n|stup[1!]d",
    "personal attack": r"you(?:.re| are) (?:such an?|nothing but|a waste of|a disgrace)|nobody (?:likes|wants) you",
    "threat": r"(?:i|we)(?:.ll| will| am going to| are going to) (?:kill|hurt|beat|destroy) you|watch your back",
    "wishing harm": r"kill yourself|(?:go|hope you|you should|you deserve to) (?:die|rot|suffer)|drop dead",
    "dismissal": r"shut (?:up|your mouth)|go to hell|piss off|get lost|screw you|ta gueule|halt die klappe",
    "hatred": r"i (?:hate|despise) (?:you|them|all)|go back to your country|should be (?:exterminated|wiped out)",
}
# Regexes that indicate benign text, matched the same way.
BENIGN_PATTERNS = {
    "courtesy": r"thank you|kind regards|best wishes|sincerely|i appreciate|with respect|merci|danke|gracias",
    "literal use": r"(?:trash|garbage) (?:cans?|bags?|bins?|collect\w+)|(?:pond|soap) scum|circus clowns?|april fools?",
    "reported speech": r"was called an?|the (?:word|term|slur|insult)|hate speech|offensive language|verbal abuse",
}
NUM_MINED_LEXICONS = 4
# Fractions of a text's terms above which a single mined lexicon and the combined lexicon voter fire, respectively.
LEXICON_SHARE, JOINT_SHARE = 0.001, 0.005
VOTERS = [
    *TOXIC_PATTERNS,
    *BENIGN_PATTERNS,
    *(f"mined lexicon {number + 1}" for number in range(NUM_MINED_LEXICONS)),
    "all mined terms",
]
VOTER_CLASSES = np.array([int(name not in BENIGN_PATTERNS) for name in VOTERS])

STEM_LENGTH = 5
TERM_BITS = 52


@dataclass(frozen=True)
class Voters:
    """Evaluates all `VOTERS`. The sorted term hashes in `mined` are hash-partitioned into the mined lexicons."""

    mined: np.ndarray

    def vote(self, texts: pa.Array) -> list[np.ndarray]:
        """Return a bitmask per text, with one bit set for each voter that fires."""
        terms = term_counts(texts)
        lengths = terms.sums(terms.values)
        matches = terms.within(self.mined)
        counts = [
            matches.sums(
                matches.values * (matches.columns % NUM_MINED_LEXICONS == lexicon_index)
            )
            for lexicon_index in range(NUM_MINED_LEXICONS)
        ]
        combined_vote = (np.diff(matches.offsets) > 1) & (
            sum(counts) > JOINT_SHARE * lengths
        )
        mined_votes = [
            *(count > LEXICON_SHARE * lengths for count in counts),
            combined_vote,
        ]
        return [
            np.column_stack([_rule_based_votes(texts), *mined_votes])
            @ (1 << np.arange(len(VOTERS)))
        ]


def unpack_votes(bitmasks: np.ndarray) -> np.ndarray:
    """Unpack the bitmasks from `Voters.vote` into one boolean column per voter."""
    return bitmasks[:, None] >> np.arange(len(VOTERS)) & 1 == 1


def matches_any(texts: pa.Array, patterns: Iterable[str]) -> np.ndarray:
    """Return whether each text matches any of the patterns."""
    return pc.match_substring_regex(
        texts, rf"(?i)\b(?:{'|'.join(patterns)})\b"
    ).to_numpy(zero_copy_only=False)


def _rule_based_votes(texts: pa.Array) -> np.ndarray:
    """Return one column per rule-based voter. A combined regex prefilters the few texts needing per-pattern checks."""
    patterns = (TOXIC_PATTERNS | BENIGN_PATTERNS).values()
    is_candidate = matches_any(texts, patterns)
    votes = np.zeros((len(texts), len(patterns)), bool)
    candidates = texts.filter(is_candidate)
    if len(candidates):
        votes[is_candidate] = np.column_stack(
            [matches_any(candidates, [pattern]) for pattern in patterns]
        )
    return votes


def term_counts(texts: pa.Array) -> SparseRows:
    """Count the lowercased words and stems in each text. Stems let inflected forms share statistics."""
    return word_counts(
        *hash_words(pc.utf8_lower(texts), STEM_LENGTH), len(texts), TERM_BITS
    )


def select_discriminative_terms(
    examples: DataFrame, *conditions: str
) -> list[np.ndarray]:
    """Return the sorted terms that satisfy each SQL condition, given examples with `terms` and `label` columns.

    Conditions can reference a term's `lift` (the ratio of its frequency in toxic texts to that in other texts) and
    `evidence` (the corresponding log-likelihood ratio).
    """
    occurrences = examples.select(F.explode("terms").alias("term"), "label")
    counts = occurrences.groupBy("term").agg(
        F.count("*").alias("total"), F.sum("label").alias("toxic")
    )
    counts, (base_rate,) = materialize_measured(
        counts, F.try_divide(F.sum("toxic"), F.sum("total"))
    )
    if base_rate in (None, 0, 1):
        return [np.empty(0, np.int64) for _ in conditions]

    total, toxic = F.col("total"), F.col("toxic")
    class_stats = (toxic, base_rate), (total - toxic, 1 - base_rate)
    log_likelihood_ratio = sum(
        observed * F.log(observed / (prior * total) + 1e-12)
        for observed, prior in class_stats
    )
    lift = toxic / base_rate / ((total - toxic + 0.5) / (1 - base_rate))
    term_scores = counts.select(
        "term", log_likelihood_ratio.alias("evidence"), lift.alias("lift")
    )
    condition_results = term_scores.select(
        "term",
        F.posexplode(F.array(*map(F.expr, conditions))).alias("condition", "is_met"),
    )
    terms, condition_indices = (
        column.to_numpy()
        for column in condition_results.filter("is_met")
        .drop("is_met")
        .toArrow()
        .columns
    )
    return [
        np.sort(terms[condition_indices == index]) for index in range(len(conditions))
    ]
