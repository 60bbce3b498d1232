"""A SentencePiece BPE vocabulary stored as flat arrays for vectorised symbol-pair lookups."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from broadsheet.llm.features import MIX_64

SPACE_MARK = "▁"
# Neither byte occurs in valid UTF-8. When decoding, 0xFF marks a control piece and 0xFE stands for either raw byte.
CONTROL_BYTE, INVALID_BYTE = b"\xff", b"\xfe"
_BUCKET_BITS = 18


class PairIndex:
    """A hash index from id pairs to their positions in `pairs`. Missing pairs map to `len(pairs)`."""

    def __init__(self, pairs: list[tuple[int, int]]):
        keys = self._keys(*np.array(pairs, np.int64).reshape(-1, 2).T)
        self.absent = len(pairs)
        self._places = np.append(np.argsort(keys), self.absent).astype(np.int32)
        self._sorted = np.append(np.sort(keys), ~np.uint64(0))
        buckets = np.arange(1 << _BUCKET_BITS, dtype=np.uint64) << (64 - _BUCKET_BITS)
        self._bucket_starts = np.searchsorted(self._sorted, buckets).astype(np.int32)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._keys(left, right)
        slots = self._bucket_starts.take(
            (keys >> (64 - _BUCKET_BITS)).view(np.int64)
        ).astype(np.int64)
        pending = np.flatnonzero(self._sorted[slots] < keys)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._sorted[slots[pending]] < keys[pending]]
        return np.where(self._sorted[slots] == keys, self._places[slots], self.absent)

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Hash pairs to unique, evenly distributed keys, so bucket collisions are rare."""
        return (left.astype(np.int64) << 32 | right).view(np.uint64) * MIX_64


@dataclass(frozen=True)
class PieceModel:
    """BPE tables where merge `i` maps `pairs[i]` to `merged[i]`. Lower `ranks` merge first; equal scores share a rank.

    `ranks` ends with a sentinel for unmergeable pairs. `neighbours` indexes character pairs that are adjacent in
    any piece, `character_ids` is -1 for characters that use byte fallback, and `surfaces` holds each piece's bytes.
    """

    pairs: np.ndarray
    merges: PairIndex
    merged: np.ndarray
    ranks: np.ndarray
    neighbours: PairIndex
    character_ids: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array
    is_control: np.ndarray
    starts_word: np.ndarray


def load_piece_model(path: str) -> PieceModel:
    """Load a `.model` file. It must be a BPE model with byte fallback and no text normalisation."""
    processor = SentencePieceProcessor(model_file=path)
    all_ids = list(range(processor.get_piece_size()))
    pieces = processor.id_to_piece(all_ids)
    is_control = np.array(processor.is_control(all_ids))
    is_text = ~(
        is_control
        | np.array(processor.is_byte(all_ids))
        | np.array(processor.is_unknown(all_ids))
    )
    vocab = {
        pieces[piece_id].replace(SPACE_MARK, " "): piece_id
        for piece_id in np.flatnonzero(is_text).tolist()
    }
    byte_ids = processor.piece_to_id([f"<0x{value:02X}>" for value in range(256)])
    _check_supported(processor, vocab, byte_ids)

    merges = {
        (vocab[piece[:split]], vocab[piece[split:]]): piece_id
        for piece, piece_id in vocab.items()
        for split in range(1, len(piece))
        if piece[:split] in vocab and piece[split:] in vocab
    }
    _, ranks = np.unique(
        [-score for score in processor.get_score(list(merges.values()))] + [np.inf],
        return_inverse=True,
    )

    code_point_to_id = {
        ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
    }
    character_ids = np.full(max(code_point_to_id) + 2, -1, np.int32)
    character_ids[list(code_point_to_id)] = list(code_point_to_id.values())

    surfaces = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
    surfaces |= {
        byte_id: bytes([value]).replace(CONTROL_BYTE, INVALID_BYTE)
        for value, byte_id in enumerate(byte_ids)
    }
    surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
    return PieceModel(
        pairs=np.array(list(merges), np.int32),
        merges=PairIndex(list(merges)),
        merged=np.array(list(merges.values()), np.int32),
        ranks=ranks,
        neighbours=PairIndex(
            sorted(
                {
                    (vocab[left], vocab[right])
                    for piece in vocab
                    for left, right in pairwise(piece)
                }
            )
        ),
        character_ids=character_ids,
        byte_ids=np.array(byte_ids, np.int32),
        surfaces=pa.array(
            [surfaces.get(piece_id, CONTROL_BYTE) for piece_id in all_ids]
        ),
        is_control=is_control,
        starts_word=is_text
        & np.array([piece.startswith(SPACE_MARK) for piece in pieces]),
    )


def _check_supported(
    processor: SentencePieceProcessor, vocab: dict[str, int], byte_ids: list[int]
) -> None:
    piece_ids = list(vocab.values())
    requirements = {
        "scores that are merge ranks": all(
            score.is_integer() for score in processor.get_score(piece_ids)
        ),
        "byte fallback": all(processor.is_byte(byte_ids)),
        "no normalisation but a leading space": processor.normalize("  ﬁ\tA ")
        == "   ﬁ\tA ".replace(" ", SPACE_MARK),
        "no piece that spans two words": not any(
            " " in piece.lstrip(" ") for piece in vocab
        ),
        "a piece for each character of a piece": set("".join(vocab)) <= set(vocab),
        "no unused pieces": not any(processor.is_unused(piece_ids)),
        "no user-defined pieces": processor.get_score(piece_ids).count(0) <= 1,
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The model must have {' and '.join(unmet)}.")
