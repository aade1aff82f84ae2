"""Surface-level text statistics that need no vocabulary, so they generalize across languages."""

import numpy as np
import pyarrow as pa

from matchrank.llm import arrays
from matchrank.llm.quality_rules import (
    EXCLAMATIONS,
    LOWER_CASE,
    SYMBOLS,
    UPPER_CASE,
    count_repeated_ngram_words,
)
from matchrank.llm.texts import ALPHANUMERIC, TextBuffer, byte_class

_DIGITS, _STOPS, _COMMAS = map(byte_class, (b"0123456789", b".", b",;"))


def compute_text_statistics(column: pa.Array) -> np.ndarray:
    """Return one feature row per text. Ratios are square-root transformed to stabilize their variance."""
    texts = TextBuffer(column)
    words, lines = texts.words(), texts.lines()
    hashes = words.hashes()
    text_indices = words.owners
    word_lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.diff(texts.offsets)
    is_alphanumeric = texts.mask(ALPHANUMERIC)

    def count_bytes(lookup_table: bytes) -> np.ndarray:
        return arrays.count_true_by_segment(texts.mask(lookup_table), texts.offsets)

    def compute_word_ratio(mask: np.ndarray) -> np.ndarray:
        return arrays.count_true_by_segment(mask, words.offsets) / n_words

    n_uppercase = count_bytes(UPPER_CASE)
    repeated_line_bytes = arrays.is_repeated(
        lines.hashes() + lines.owners.view(np.uint64)
    ) * (lines.ends - lines.starts)
    ratios = [
        count_bytes(SYMBOLS) / n_words,
        count_bytes(EXCLAMATIONS) / n_words,
        count_bytes(_STOPS) / n_words,
        count_bytes(_COMMAS) / n_words,
        count_bytes(_DIGITS) / n_bytes,
        n_uppercase / (n_uppercase + count_bytes(LOWER_CASE) + 1),
        compute_word_ratio(~is_alphanumeric[words.starts]),
        compute_word_ratio(~is_alphanumeric[words.ends - 1]),
        compute_word_ratio(word_lengths == 1),
        compute_word_ratio(word_lengths > 25),
        compute_word_ratio(~arrays.run_start_mask(hashes, text_indices)),
        count_repeated_ngram_words(words, hashes) / n_words,
        np.bincount(lines.owners, repeated_line_bytes, len(texts)) / n_bytes,
        lines.counts / n_words,
        words.counts == 0,
    ]
    log_features = [np.log(n_words) / 20, np.log(n_bytes / n_words) / 5]
    return np.column_stack([*np.sqrt(np.minimum(ratios, 1)), *log_features]).astype(
        np.float32
    )
