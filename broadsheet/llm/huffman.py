"""Canonical, length-limited Huffman coding of token ids, with batch encoding and decoding of documents.

Each document's codes are packed most significant bit first and zero-padded to a byte boundary. A checkpoint stores
the starting bit offset of each block of `BLOCK_IDS` ids, so that blocks can be decoded independently.
"""

import numpy as np
import pyarrow as pa

from broadsheet.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
)

BLOCK_IDS = 256
# A code must fit in a byte-aligned 32-bit window. Decode table entries are packed as `id << _LENGTH_BITS | length`.
MAX_CODE_BITS = 24
_LENGTH_BITS = 5


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute the optimal code length for each id, limited to `max_bits`. Unused ids get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). When frequencies tie, the lower id never
    gets the shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids can't be coded within {max_bits} bits, of which {MAX_CODE_BITS} are allowed."
        )
    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_frequency]
    packages = counts[:0]
    levels = []
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        packages = items[order[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    selected_count = max(2 * len(leaves) - 2, len(leaves))
    for is_leaf in reversed(levels):
        leaf_count = is_leaf[:selected_count].sum()
        lengths[ids_by_frequency[:leaf_count]] += 1
        selected_count = 2 * (selected_count - leaf_count)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths. Codes are assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths.astype(np.uint8)
        self._longest = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        sorted_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        spans = 1 << (self._longest - lengths[sorted_ids].astype(np.int64))
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[sorted_ids] = lengths_to_offsets(spans)[:-1].astype(np.uint64) << (
            64 - self._longest
        )
        # The decode table maps every `_longest`-bit pattern to the id and length of the code it starts with.
        entries = (sorted_ids << _LENGTH_BITS | lengths[sorted_ids]).astype(np.uint32)
        self._table = np.resize(np.repeat(entries, spans), 1 << self._longest)

    def pack(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Encode `ids`, split into documents by `offsets`, and return each document's checkpoints and payload."""
        ids = ids.astype(np.int64)
        lengths = self._lengths[ids]
        token_counts = np.diff(offsets)
        if not lengths.all():
            raise ValueError("An id has no code, as it wasn't counted.")
        bit_offsets = lengths_to_offsets(lengths)
        start_bits = bit_offsets[offsets[:-1]]
        byte_offsets = lengths_to_offsets(-(-np.diff(bit_offsets[offsets]) // 8))

        block_offsets, doc_indices, token_offsets = _block_layout(token_counts)
        checkpoints = (
            bit_offsets[offsets[doc_indices] + token_offsets] - start_bits[doc_indices]
        )

        # Write each code to a 64-bit buffer starting at its 32-bit word. Codes never overlap, so addition acts as OR.
        bit_positions = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - start_bits, token_counts
        )
        buffers = np.zeros(byte_offsets[-1] // 4 + 2, np.uint64)
        np.add.at(
            buffers,
            bit_positions >> 5,
            self._codes[ids] >> (bit_positions & 31).view(np.uint64),
        )
        words = (buffers >> 32 | np.roll(buffers, 1)).astype(">u4")
        return pa.ListArray.from_arrays(block_offsets, checkpoints), to_binary_array(
            words.view(np.uint8), byte_offsets
        )

    def unpack(
        self, token_counts: np.ndarray, checkpoints: pa.Array, payloads: pa.Array
    ) -> np.ndarray:
        """Decode all documents to a flat array of ids. Blocks are decoded in lockstep, with one table lookup per id."""
        data, byte_offsets = flatten_bytes(payloads)
        _, doc_indices, token_offsets = _block_layout(token_counts)
        bit_positions = 8 * byte_offsets[doc_indices] + flatten_lists(checkpoints)[0]
        block_sizes = np.minimum(token_counts[doc_indices] - token_offsets, BLOCK_IDS)

        # Short blocks read past their end into the next block or this padding. The extra ids are discarded.
        padded = np.concatenate([data, np.zeros(4 * BLOCK_IDS, np.uint8)])
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        entries = np.empty((block_sizes.max(initial=0), len(bit_positions)), np.uint32)
        for step_entries in entries:
            lookahead = windows[bit_positions >> 3] << (bit_positions & 7).astype(
                np.uint32
            )
            step_entries[:] = self._table.take(lookahead >> (32 - self._longest))
            bit_positions += step_entries & ((1 << _LENGTH_BITS) - 1)
        return entries.T[np.arange(len(entries)) < block_sizes[:, None]] >> _LENGTH_BITS


def _block_layout(
    token_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the documents' block offsets, each block's document index, and its token offset within that document."""
    blocks_per_doc = -(-token_counts // BLOCK_IDS)
    block_offsets = lengths_to_offsets(blocks_per_doc)
    doc_indices = np.repeat(np.arange(len(token_counts)), blocks_per_doc)
    return (
        block_offsets,
        doc_indices,
        (np.arange(len(doc_indices)) - block_offsets[doc_indices]) * BLOCK_IDS,
    )
