"""SentencePiece encoding and decoding using vectorised merge rounds, matching the library's output.

The distinct words in a batch of documents are stored in one flat symbol array. Each round uses a segmented minimum
to find every word's leftmost best-ranked pair, merges those pairs at once, and compacts the array to the words that
are still active. Merging stops when no mergeable pair remains. The library is only used to read the model file.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    map_texts,
    lengths_to_offsets,
)
from broadsheet.llm.piece_model import CONTROL_BYTE, SPACE_MARK, PieceModel

# Larger slices benefit more from word deduplication but use more memory.
SLICE_BYTES = 2 << 20
# Vectorised merging takes one round per merge, so its cost is quadratic in word length. Longer words use a heap.
MAX_VECTORIZED_WORD_LENGTH = 512
_TOMBSTONE = -1
# Translation table for surrogate-escaped bytes: drop control pieces and replace the rest with U+FFFD.
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�") | {
    0xDC00 + CONTROL_BYTE[0]: None
}


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    carry: Sequence[str] = ("doc_id",),
    with_decoded: bool = False,
) -> DataFrame:
    """Encode the full `text` of every row, including duplicates, and return its `ids` with the `carry` columns.

    No BOS or EOS id is added, and null or empty text yields no ids. Ties between pairs merge leftmost first.
    `with_decoded` also decodes the ids into a `decoded` column in the same pass.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = encode(model, texts)
        return [ids, decode(model, ids)] if with_decoded else [ids]

    output_schema = (
        {"ids": "array<int>", "decoded": "string"}
        if with_decoded
        else {"ids": "array<int>"}
    )
    return map_texts(docs, encode_batch, output_schema, carry, SLICE_BYTES)


def decoded_text(ids: Column, model: PieceModel) -> Column:
    """Decode a column of id arrays. Null decodes to an empty string, and out-of-vocabulary ids raise an error."""

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return decode(model, id_lists.fill_null([]))

    return decode_ids(ids)


def encode(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Encode each text as a list of token ids."""
    words, text_offsets = _split_into_words(texts)
    words = words.dictionary_encode()
    symbols, offsets = _initial_symbols(model, words.dictionary)

    # A merge can't span two characters that are never adjacent in a piece, so words can be split there too.
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = (
        model.neighbours.find(symbols[:-1], symbols[1:]) == model.neighbours.absent
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    lengths = np.diff(boundaries)
    is_vectorized = (lengths > 1) & (lengths <= MAX_VECTORIZED_WORD_LENGTH)
    _merge_in_rounds(
        model,
        symbols,
        np.flatnonzero(np.repeat(is_vectorized, lengths)),
        lengths[is_vectorized],
    )
    if long_words := [
        symbols[boundaries[i] : boundaries[i + 1]]
        for i in np.flatnonzero(lengths > MAX_VECTORIZED_WORD_LENGTH)
    ]:
        _merge_with_heaps(model, long_words)

    keep_mask = symbols != _TOMBSTONE
    encoded_words = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets], symbols[keep_mask]
    ).take(words.indices)
    return pa.ListArray.from_arrays(
        encoded_words.offsets.take(text_offsets), encoded_words.values
    )


def decode(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    """Decode each list of token ids, removing the leading space added during encoding."""
    ids, offsets = flatten_lists(id_lists)
    data, byte_offsets = flatten_bytes(model.surfaces.take(ids))
    non_control_idx = np.append(np.flatnonzero(~model.is_control.take(ids)), len(ids))
    first_idx = non_control_idx[np.searchsorted(non_control_idx, offsets[:-1])]
    first_idx = first_idx[first_idx < offsets[1:]]
    added_spaces = byte_offsets[first_idx[model.starts_word[ids[first_idx]]]]
    texts = to_binary_array(
        np.delete(data, added_spaces),
        byte_offsets[offsets] - np.searchsorted(added_spaces, byte_offsets[offsets]),
    )
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="surrogateescape").translate(_ESCAPED_BYTES)
                for text in texts.to_pylist()
            ]
        )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words, including their leading spaces, and each text's offset into it."""
    texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
    data, offsets = flatten_bytes(
        pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    )
    is_space = data == ord(" ")
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _initial_symbols(
    model: PieceModel, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of character ids, with byte fallback for unknown ones, and each word's offset into it."""
    data, offsets = flatten_bytes(words)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    is_char_start = data & 0xC0 != 0x80
    symbols = model.character_ids.take(code_points, mode="clip")[
        np.cumsum(is_char_start) - 1
    ]
    needs_fallback = symbols < 0
    symbols[needs_fallback] = model.byte_ids[data[needs_fallback]]
    keep_mask = is_char_start | needs_fallback
    return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def _merge_in_rounds(
    model: PieceModel, result: np.ndarray, result_idx: np.ndarray, lengths: np.ndarray
) -> None:
    """Apply merges in place to `result[result_idx]`, split into words by `lengths`. Removed symbols become `_TOMBSTONE`."""
    symbols = result[result_idx]
    no_merge = model.merges.absent
    merges = model.merges.find(symbols, np.roll(symbols, -1))
    offsets = lengths_to_offsets(lengths)
    merges[offsets[1:] - 1] = no_merge
    # Pack the position into the low 32 bits so each word's minimum is its leftmost best-ranked pair.
    priorities = model.ranks << 32
    positions = np.arange(len(symbols))
    while len(lengths):
        best = np.minimum.reduceat(
            priorities.take(merges) | positions[: len(merges)], offsets[:-1]
        )
        is_active = best < priorities[no_merge]
        merge_idx = best[is_active] & 0xFFFFFFFF
        result[result_idx[merge_idx]] = symbols[merge_idx] = model.merged.take(
            merges[merge_idx]
        )
        result[result_idx[merge_idx + 1]] = _TOMBSTONE

        keep_mask = np.repeat(is_active, lengths)
        keep_mask[merge_idx + 1] = False
        keep_idx = np.flatnonzero(keep_mask)
        symbols = symbols[keep_idx]
        merges = merges[keep_idx]
        result_idx = result_idx[keep_idx]
        idx_in_word = merge_idx - offsets[:-1][is_active]
        lengths = lengths[is_active] - 1
        offsets = lengths_to_offsets(lengths)

        merge_idx = offsets[:-1] + idx_in_word
        merges[merge_idx] = no_merge
        changed_idx = np.concatenate(
            [merge_idx[idx_in_word > 0] - 1, merge_idx[idx_in_word < lengths - 1]]
        )
        merges[changed_idx] = model.merges.find(
            symbols[changed_idx], symbols[changed_idx + 1]
        )


def _merge_with_heaps(model: PieceModel, words: list[np.ndarray]) -> None:
    """Apply merges in place to very long words using a heap, in the same order as `_merge_in_rounds`."""
    merge_results = zip(model.ranks[:-1].tolist(), model.merged.tolist(), strict=True)
    merge_table = dict(
        zip(map(tuple, model.pairs.tolist()), merge_results, strict=True)
    )
    for word in words:
        symbols = [*word.tolist(), _TOMBSTONE]
        prev_idx, next_idx = (
            memoryview(np.arange(len(symbols)) + step) for step in (-1, 1)
        )
        merges = model.merges.find(word[:-1], word[1:])
        mergeable = np.flatnonzero(merges != model.merges.absent)
        heap = np.sort(model.ranks[merges[mergeable]] << 32 | mergeable).tolist()
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            right = next_idx[left]
            current_rank, merged = merge_table.get(
                (symbols[left], symbols[right]), (None, None)
            )
            if current_rank != rank:
                continue
            symbols[left], symbols[right] = merged, _TOMBSTONE
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for start, end in ((prev_idx[left], left), (left, next_idx[left])):
                if merge_result := merge_table.get((symbols[start], symbols[end])):
                    heapq.heappush(heap, merge_result[0] << 32 | start)
        word[:] = symbols[:-1]
