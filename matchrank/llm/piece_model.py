"""Load a SentencePiece vocabulary and split text into words at boundaries that no piece crosses."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from matchrank.filesystem import PathLike
from matchrank.llm import arrays
from matchrank.llm.texts import slice_batches

# SentencePiece's whitespace marker, and the penalty it subtracts from the minimum score for unknown characters.
SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0

_PAIR_SLOTS = 1 << 22

# Split texts in slices small enough to fit in the CPU cache.
_SPLIT_BYTES = 1 << 17


@dataclass(frozen=True)
class PieceModel:
    """The SentencePiece model data needed for encoding and decoding.

    ``pieces`` has columns ``piece``, ``id`` and ``score``. Unigram scores are log probabilities. BPE scores are
    integers that define the merge order.
    """

    proto: bytes
    pieces: pa.Table
    unknown_id: int
    unknown_score: float
    byte_ids: tuple[int, ...]
    surfaces: pa.Array
    adds_space: bool
    is_bpe: bool

    @classmethod
    def load(cls, model_file: PathLike) -> PieceModel:
        """Read a ``.model`` file."""
        proto = Path(model_file).read_bytes()
        model = SentencePieceProcessor(model_proto=proto)
        ids = range(model.get_piece_size())
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_token_checks)
        ]
        scores = [model.get_score(piece_id) for piece_id in normal_ids]
        byte_ids = tuple(model.piece_to_id(f"<0x{value:02X}>") for value in range(256))
        return cls(
            proto,
            pa.table(
                {
                    "piece": model.id_to_piece(normal_ids),
                    "id": pa.array(normal_ids, pa.int32()),
                    "score": scores,
                }
            ),
            model.unk_id(),
            min(scores) - _UNKNOWN_PENALTY,
            byte_ids if all(map(model.is_byte, byte_ids)) else (),
            pa.array([_id_to_bytes(model, piece_id) for piece_id in ids], pa.binary()),
            model.normalize("a").startswith(SPACE_MARK),
            all(score.is_integer() for score in scores),
        )

    def joined_pairs(self) -> np.ndarray:
        """Return a mask, indexed by :func:`_pair_slots`, of character pairs that may be adjacent within a piece."""
        pairs = {
            pair
            for piece in self.pieces["piece"].to_pylist()
            for pair in pairwise(map(ord, piece))
        }
        mask = np.zeros(_PAIR_SLOTS, bool)
        mask[_pair_slots(*np.array(list(pairs), np.uint32).reshape(-1, 2).T)] = True
        return mask


class WordSplitter:
    """Applies the model's normalisation and splits text between characters that are never adjacent in a piece.

    No lattice edge crosses such a boundary, so concatenating the words' best paths gives the text's best path.
    """

    def __init__(self, proto: bytes, joined_pairs: np.ndarray) -> None:
        self._model = SentencePieceProcessor(model_proto=proto)
        self._joined_pairs = joined_pairs

    def split(self, column: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Split each text into words, returning the per-text offsets and the flattened word array."""
        results = [
            self._split(batch["text"])
            for batch in slice_batches(
                [pa.record_batch([column], ["text"])], _SPLIT_BYTES
            )
        ]
        counts, words = zip(*results, strict=True)
        return arrays.sizes_to_offsets(np.concatenate(counts)), pa.concat_arrays(words)

    def _split(self, column: pa.Array) -> tuple[np.ndarray, pa.Array]:
        raw_texts = column.cast(pa.binary()).fill_null(b"").to_pylist()
        normalised = [
            self._model.normalize(text.decode(errors="replace")) for text in raw_texts
        ]
        text_offsets = arrays.sizes_to_offsets([len(text) for text in normalised])
        concatenated = "".join(normalised)
        code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._joined_pairs.take(
            _pair_slots(code_points[:-1], code_points[1:])
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        data = np.frombuffer(concatenated.encode() + b" ", np.uint8)
        words = arrays.binary_array(
            np.flatnonzero(data & 0xC0 != 0x80)[boundaries], data
        )
        return np.diff(np.searchsorted(boundaries, text_offsets)), words.view(
            pa.string()
        )


def _pair_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # Hash collisions are harmless: they only cause a valid split point to be skipped.
    return (left * np.uint32(2053) + right) & np.uint32(_PAIR_SLOTS - 1)


def _id_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    """Return the bytes that ``piece_id`` decodes to."""
    if model.is_byte(piece_id):
        return bytes([int(model.id_to_piece(piece_id)[1:-1], 16)])
    if model.is_control(piece_id) or model.is_unknown(piece_id):
        return model.decode([piece_id]).encode()
    return model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
