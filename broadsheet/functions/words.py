"""Per-row keyword counting, which avoids shuffling every word in the corpus.

Spark has no built-in for array element frequencies, and building one from its higher-order functions
takes about three times the CPU of these Arrow and NumPy calls, which are vectorized over a batch of rows.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stop words by language. Shorter ones are omitted because keywords have at least four letters.
STOP_WORDS = {
    "fr": "dans pour avec leur leurs elle elles nous vous mais donc plus très bien tout aussi comme même",
    "en": (
        "with were been being have does will would could should might shall "
        "this that these those they what which when where from"
    ),
    "ar": "التي الذي",
}
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}_]+"
KEYWORD_PATTERN = "^[a-zÀ-ÿء-ي]{4,}$"

_LOW_32_MASK = (1 << 32) - 1


def keyword_counts(text: Column, language: Column, limit: int | None = None) -> Column:
    """Return all keywords, or the top `limit`, with their counts, ordered by count descending, then first occurrence.

    A keyword is a lowercased word of four or more Latin-1 or Arabic letters that is not a stop word in the
    given language. Languages without their own stop word list use all lists combined.
    """

    @F.arrow_udf("array<struct<keyword string, occurrences bigint>>")
    def count_keywords(texts: pa.Array, languages: pa.Array) -> pa.Array:
        vocabulary, row_ids, word_ids = _tokenize(texts)
        language_ids = (
            pc.index_in(languages, pa.array(list(STOP_WORDS)))
            .fill_null(len(STOP_WORDS))
            .to_numpy()
        )
        is_keyword = _build_keyword_masks(vocabulary)[language_ids[row_ids], word_ids]
        row_ids, word_ids, counts = _rank_words(
            row_ids[is_keyword], word_ids[is_keyword], limit
        )
        entries = pa.StructArray.from_arrays(
            [vocabulary.take(word_ids), counts], ["keyword", "occurrences"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row_ids, np.arange(len(texts) + 1)), entries
        )

    # Nondeterministic so the optimizer doesn't inline the UDF into later filters and process each text twice.
    return count_keywords.asNondeterministic()(text, language)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercase vocabulary, plus the row index and vocabulary index of each word in text order."""
    # Splitting on whitespace is cheap and tokens repeat, so apply the Unicode rules once per distinct token.
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = tokens.flatten().dictionary_encode()
    # Unicode lowercases a dotted capital I to two characters, a special case that Arrow doesn't handle.
    lowercased = pc.utf8_lower(
        pc.replace_substring(encoded_tokens.dictionary, "İ", "İ".lower())
    )
    token_words = pc.split_pattern_regex(lowercased, WORD_SEPARATOR_PATTERN)
    encoded_words = token_words.flatten().dictionary_encode()
    word_ids = pa.ListArray.from_arrays(
        token_words.offsets, encoded_words.indices
    ).take(encoded_tokens.indices)
    row_ids = pc.list_parent_indices(tokens).take(pc.list_parent_indices(word_ids))
    return encoded_words.dictionary, row_ids.to_numpy(), word_ids.flatten().to_numpy()


def _build_keyword_masks(vocabulary: pa.Array) -> np.ndarray:
    """Build a keyword mask over the vocabulary for each stop word list, plus a final one for all lists combined."""
    matches_pattern = pc.match_substring_regex(vocabulary, KEYWORD_PATTERN)
    stop_word_lists = [*STOP_WORDS.values(), " ".join(STOP_WORDS.values())]
    return np.stack(
        [
            pc.and_not(matches_pattern, pc.is_in(vocabulary, pa.array(words.split())))
            for words in stop_word_lists
        ]
    )


def _rank_words(
    row_ids: np.ndarray, word_ids: np.ndarray, limit: int | None
) -> tuple[np.ndarray, ...]:
    """Aggregate occurrences in text order into the row IDs, word IDs and counts of each row's top words, by rank."""
    # Sorting by word, then position, groups a word's occurrences in each row into a run, earliest first.
    positions = (
        np.sort(word_ids.astype(np.int64) << 32 | np.arange(len(word_ids)))
        & _LOW_32_MASK
    )
    run_starts = np.flatnonzero(
        np.diff(word_ids[positions], prepend=-1)
        | np.diff(row_ids[positions], prepend=-1)
    )
    counts = np.zeros(len(word_ids), np.int64)
    counts[positions[run_starts]] = np.diff(run_starts, append=len(word_ids))

    first_positions = np.flatnonzero(counts)
    ranked = first_positions[
        np.argsort(
            (row_ids[first_positions] << 32) - counts[first_positions], kind="stable"
        )
    ]
    if limit is not None:
        # An entry is in its row's top `limit` if the entry `limit` positions earlier belongs to another row.
        ranked = ranked[
            row_ids[ranked]
            != np.concatenate([np.full(limit, -1), row_ids[ranked]])[: len(ranked)]
        ]
    return row_ids[ranked], word_ids[ranked], counts[ranked]
