"""Feature hashing of words and character n-grams, converting text batches to sparse matrices for the classifiers."""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from broadsheet.llm.batches import flatten_lists, lengths_to_offsets

SPACE, LETTER, DIGIT, SIGN = range(4)
# Keyed by the first letter of the Unicode category. Marks count as letters and control characters as separators.
_CHAR_CLASSES = {
    "Z": SPACE,
    "C": SPACE,
    "L": LETTER,
    "M": LETTER,
    "N": DIGIT,
    "P": SIGN,
    "S": SIGN,
}
# Very long texts are processed in chunks of about this many characters.
CHUNK_SIZE = 1 << 19

# Odd multipliers with well-mixed bits: the 32-bit and 64-bit golden ratio constants.
_MIX_32 = np.uint32(0x9E3779B1)
MIX_64 = np.uint64(0x9E3779B97F4A7C15)
_UNMIX_64 = np.uint64(pow(int(MIX_64), -1, 1 << 64))


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row `i` is stored in `columns` and `values` from `offsets[i]` to `offsets[i + 1]`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, columns: pa.Array, values: pa.Array) -> Self:
        flat_columns, offsets = flatten_lists(columns)
        return cls(offsets, flat_columns, flatten_lists(values)[0])

    def to_arrow(self) -> list[pa.Array]:
        return [
            pa.ListArray.from_arrays(self.offsets, entries)
            for entries in (self.columns, self.values)
        ]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Broadcast one value per row to all of that row's entries."""
        return np.repeat(row_values, np.diff(self.offsets))

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row."""
        is_nonempty = np.diff(self.offsets) > 0
        totals = np.zeros(len(self))
        totals[is_nonempty] = np.add.reduceat(
            entry_values, self.offsets[:-1][is_nonempty]
        )
        return totals

    def within(self, columns: np.ndarray) -> Self:
        """Return the same rows with only the entries in `columns`, which must be sorted."""
        indices = np.flatnonzero(
            np.append(columns, -1)[np.searchsorted(columns, self.columns)]
            == self.columns
        )
        return type(self)(
            np.searchsorted(indices, self.offsets),
            self.columns[indices],
            self.values[indices],
        )

    def take(self, rows: np.ndarray) -> Self:
        """Select rows by index."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        offsets = lengths_to_offsets(lengths)
        indices = np.arange(offsets[-1]) + np.repeat(
            self.offsets[rows] - offsets[:-1], lengths
        )
        return type(self)(offsets, self.columns[indices], self.values[indices])


def ngram_counts(texts: pa.Array, hash_bits: int) -> SparseRows:
    """Count the lowercase character 1- to 3-grams in each text, hashed to `hash_bits` bits (at most 20).

    Non-letters are treated as word boundaries, which an n-gram may include at either end.
    """

    def iter_keys() -> Iterator[np.ndarray]:
        for code_points, rows in _iter_code_point_chunks(pc.utf8_lower(texts)):
            is_letter = _classify_code_points(code_points) == LETTER
            symbols = code_points * is_letter + np.uint32(1)
            unigrams = symbols * _MIX_32
            bigrams = (unigrams[:-1] + symbols[1:]) * _MIX_32
            trigrams = (bigrams[:-1] + symbols[2:]) * _MIX_32
            rows <<= hash_bits
            orders = (
                (unigrams[:-1], is_letter[:-1]),
                (bigrams, is_letter[:-1] | is_letter[1:]),
                (trigrams, is_letter[1:-1]),
            )
            yield np.concatenate(
                [
                    (rows[: len(hashes)] | hashes >> (32 - hash_bits))[mask]
                    for hashes, mask in orders
                ]
            )

    return _count_keys(iter_keys(), len(texts), hash_bits)


def hash_words(texts: pa.Array, stem_length: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of every word, in text order.

    A word is a run of one character class: letters, digits, or punctuation and symbols. If `stem_length` is set,
    each longer word also contributes its prefix of that length, appended after all the full words.
    """
    words, stems = [], []
    for code_points, rows in _iter_code_point_chunks(texts):
        char_classes = _classify_code_points(code_points)
        boundaries = np.flatnonzero(char_classes[1:] != char_classes[:-1])
        is_word = char_classes[boundaries[1:]] != SPACE
        before_start = boundaries[:-1][is_word]
        word_end = boundaries[1:][is_word]
        # Polynomial rolling hash: a word's hash is the difference of two prefix sums, shifted back to position 0.
        prefix_sums = np.cumsum(
            np.cumprod(np.full(len(code_points), MIX_64)) * code_points
        )
        shift = np.cumprod(np.full(len(code_points), _UNMIX_64))[before_start]
        words.append(
            (
                rows[word_end],
                (prefix_sums[word_end] - prefix_sums[before_start]) * shift,
            )
        )
        if stem_length:
            has_stem = word_end - before_start > stem_length
            before_start = before_start[has_stem]
            stems.append(
                (
                    rows[before_start + 1],
                    ~(
                        (
                            prefix_sums[before_start + stem_length]
                            - prefix_sums[before_start]
                        )
                        * shift[has_stem]
                    ),
                )
            )
    rows, hashes = map(np.concatenate, zip(*words, *stems, strict=True))
    return rows, (hashes ^ hashes >> 32) * MIX_64


def word_counts(
    rows: np.ndarray, hashes: np.ndarray, row_count: int, hash_bits: int
) -> SparseRows:
    """Count the hashes from `hash_words` per row, bucketed by their top `hash_bits` bits (at most 52)."""
    return _count_keys(
        [rows.astype(np.uint64) << hash_bits | hashes >> (64 - hash_bits)],
        row_count,
        hash_bits,
    )


def _iter_code_point_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of code points that start and end with a space, with row indices for all but the last code point."""
    joined = " ".join(["", *texts.to_pylist(), ""])
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    start, last_index = 0, len(joined) - 1
    while start < last_index:
        end = joined.index(" ", min(start + CHUNK_SIZE, last_index))
        rows = np.repeat(
            np.arange(len(texts), dtype=np.uint32), np.diff(offsets.clip(start, end))
        )
        yield np.frombuffer(
            joined[start : end + 1].encode("utf-32-le"), np.uint32
        ), rows
        start = end


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    alphabet = np.union1d(np.arange(128), code_points[code_points >= 128])
    lookup = np.zeros(alphabet[-1] + 1, np.uint8)
    lookup[alphabet] = [
        _CHAR_CLASSES[unicodedata.category(chr(code_point))[0]]
        for code_point in alphabet.tolist()
    ]
    return lookup.take(code_points)


def _count_keys(
    chunks: Iterable[np.ndarray], row_count: int, hash_bits: int
) -> SparseRows:
    """Count keys packed as `row << hash_bits | column`. Each chunk is aggregated before the next is generated."""
    (keys, counts), *rest = [np.unique(chunk, return_counts=True) for chunk in chunks]
    if rest:
        keys, counts = map(np.concatenate, zip((keys, counts), *rest, strict=True))
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts)
    offsets = np.searchsorted(
        keys >> hash_bits, np.arange(row_count + 1, dtype=keys.dtype)
    )
    return SparseRows(
        offsets,
        (keys & ((1 << hash_bits) - 1)).astype(np.int64),
        counts.astype(np.float32),
    )
