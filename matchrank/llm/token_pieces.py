"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from matchrank.filesystem import PathLike
from matchrank.llm import arrays
from matchrank.llm.documents import select_id_and_text
from matchrank.llm.texts import SLICE_BYTES, TextBuffer, slice_batches

ID_TYPE = "<u4"

_PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_MAX_CACHED_WORDS = 700_000
_SPACING_PROBE = " It's  two\twords,\n\nor 12 (é) .\v\f\r x "
_LETTERS = "".join(
    letter for letter in map(chr, range(0x180)) if letter.lower().isalpha()
)
_ONLY_LETTERS = re.compile(f"[{_LETTERS}]+")
_PUNCTUATION = b'.,;:!?")]#$%&*'


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: PathLike, max_length: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into chunks of ``max_length``; only the last may be shorter.

    Each chunk has a zero-based ``piece`` index, the ``start`` and ``length`` of its ids, and the ``ids`` as little-endian
    32-bit integers. A null or empty text yields one chunk containing only ``end_id``. ``tokenizer_file`` is in the
    ``tokenizers`` library's format; it is read on the driver and broadcast to the executors.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    return select_id_and_text(docs).mapInArrow(
        partial(_chunk_batches, definition, max_length, end_id), _PIECES_SCHEMA
    )


class _Encoder:
    """A tokenizer wrapper with two fast paths, each enabled only if it reproduces the tokenizer's ids on probe inputs.

    If whitespace only separates words, each distinct word is encoded once and cached. If runs of Latin letters are
    normalized per character and split from trailing punctuation, they are passed directly to the tokenizer's model.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self._words: dict[bytes, bytes] = {}
        self._is_wordwise = b"".join(
            map(self._in_full, _SPACING_PROBE.split())
        ) == self._in_full(_SPACING_PROBE)
        self._spelling = self._letter_spelling() if self._is_wordwise else {}
        probes = [
            _LETTERS,
            *(f"Word{char}{_PUNCTUATION.decode()}" for char in _PUNCTUATION.decode()),
        ]
        probes += [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if any(
            self._encode_word(probe.encode()) != self._in_full(probe)
            for probe in probes
        ):
            self._spelling, self._words = {}, {}

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize a text column and return the per-text offsets and flattened token ids."""
        if not self._is_wordwise:
            ids = pa.array(
                [self._in_full(text or "") for text in column.to_pylist()], pa.binary()
            )
            return arrays.binary_values(ids, ID_TYPE)
        if len(self._words) > _MAX_CACHED_WORDS:
            self._words.clear()
        words = TextBuffer(column).words()
        dict_encoded = pc.dictionary_encode(words.values())
        get_cached = self._words.get
        ids = [
            get_cached(word) or self._encode_word(word)
            for word in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        offsets, ids = arrays.binary_values(
            pa.array(ids, pa.binary()).take(dict_encoded.indices), ID_TYPE
        )
        return offsets[words.offsets], ids

    def _in_full(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_word(self, word: bytes) -> bytes:
        stripped = word.rstrip(_PUNCTUATION)
        stripped_text = stripped.decode(errors="replace")
        if not (self._spelling and _ONLY_LETTERS.fullmatch(stripped_text)):
            ids = self._in_full(word.decode(errors="replace"))
        elif len(stripped) < len(word):
            ids = b"".join(
                self._words.get(part) or self._encode_word(part)
                for part in (stripped, word[len(stripped) :])
            )
        else:
            ids = _pack_ids(
                [
                    token.id
                    for token in self._tokenize(stripped_text.translate(self._spelling))
                ]
            )
        self._words[word] = ids
        return ids

    def _letter_spelling(self) -> dict[int, str]:
        """Build a translation table from each letter to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return {}
        parts_by_letter = {
            letter: pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter))
            for letter in _LETTERS
        }
        return {
            ord(letter): "".join(part for part, _ in parts)
            for letter, parts in parts_by_letter.items()
        }


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _chunk_batches(
    definition: Broadcast,
    max_length: int,
    end_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in slice_batches(batches, 2 * SLICE_BYTES):
        encoder = encoder or _Encoder(definition.value)
        offsets, ids = encoder.encode(batch["text"])
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // max_length)
        doc_indices = arrays.sizes_to_run_ids(chunk_counts)
        chunk_indices = arrays.concat_ranges(0, chunk_counts)
        chunk_lengths = np.minimum(
            token_counts[doc_indices] - chunk_indices * max_length, max_length
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * max_length,
                "length": chunk_lengths,
                "ids": arrays.binary_array(
                    arrays.sizes_to_offsets(chunk_lengths),
                    np.insert(ids, offsets[1:], end_id),
                ),
            }
        )
