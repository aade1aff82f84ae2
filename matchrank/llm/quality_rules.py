"""Rule-based quality filtering: remove lines that violate a rule, then reject documents that lose too many words.

Each document is evaluated independently, so this runs in a single pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchrank.llm import arrays
from matchrank.llm.documents import select_id_and_text, restore_columns
from matchrank.llm.texts import (
    CONTINUATION,
    Spans,
    TextBuffer,
    byte_class,
    derive_columns,
    window_hashes,
)

SYMBOLS = byte_class(b"#*$%&|<>")
UPPER_CASE = byte_class(range(ord("A"), ord("Z") + 1))
LOWER_CASE = byte_class(range(ord("a"), ord("z") + 1))
EXCLAMATIONS = byte_class(b"!?")

# Patterns for sentence endings, menu separators, standalone menu items and web page boilerplate.
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？।؟]|:\s*$"""
_MENU_SEPARATOR = r"[|•·›]|\s(>+|»|/|::)\s"
_MENU_ITEM = (
    r"(?i)^\W*(home|menu|search|next|previous|(next|previous) page|back to top|skip to (main )?content|read more"
    r"|log ?(in|out)|sign (in|up|out)|register|about us|contact us|share( this)?|page \d+( of \d+)?)\W*$"
)
_NOTICE = (
    r"(?i)all rights reserved|privacy policy|cookie policy|terms of (use|service)|uses? cookies|enable javascript"
    r"|javascript (is|must be) (disabled|required|enabled)|lorem ipsum|subscribe to our|follow us on|click here"
    r"|add to cart|^\W*(powered by|copyright\W+(c\W+)?\d{4})"
)

_REPORT_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, "
    "base_failed BOOLEAN, kept BOOLEAN, n_punctuation_lines BIGINT, n_navigation_lines BIGINT, "
    "n_boilerplate_lines BIGINT, lost_share DOUBLE, clean_text STRING"
)


@dataclass(frozen=True)
class QualityRules:
    """Document-level and line-level thresholds. Lines with no words never violate a rule.

    * Punctuation: a line has no sentence ending, has more than ``max_marks_per_word`` symbols, ``!`` or ``?`` per
      word (and at least three), or has at least twelve letters and an uppercase ratio above ``max_upper_share``.
    * Navigation: a line is a standalone menu item, or has at least one separator per ``menu_item_words`` words.
    * Boilerplate: a line duplicates an earlier one, or is a standard notice of at most ``max_notice_words`` words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3
    max_marks_per_word: float = 0.5
    max_upper_share: float = 0.7
    menu_item_words: int = 4
    max_notice_words: int = 30


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's metrics, removed line counts by rule category, ``kept`` flag and ``clean_text``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by a repeated trigram.
    ``base_failed`` flags texts that are too short or too repetitive, including null and empty ones. All others
    are ``kept`` unless ``lost_share``, the fraction of their words in removed lines, exceeds the threshold.
    """
    return derive_columns(
        select_id_and_text(docs), partial(_evaluate_batch, rules), _REPORT_SCHEMA
    )


def filter_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns preserved and violating lines removed."""
    evaluated_df = derive_columns(
        select_id_and_text(docs, carry=True),
        partial(_evaluate_batch, rules),
        _REPORT_SCHEMA,
    )
    return restore_columns(evaluated_df.filter("kept"), docs, col("clean_text"))


def count_repeated_ngram_words(
    words: Spans, hashes: np.ndarray, ngram_size: int = 3
) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring at least twice in that text."""
    doc_indices = words.owners
    ngram_hashes = window_hashes(hashes, ngram_size)
    valid_starts = np.flatnonzero(
        doc_indices[: len(ngram_hashes)] == doc_indices[ngram_size - 1 :]
    )
    repeat_starts = valid_starts[
        arrays.is_repeated(
            ngram_hashes[valid_starts] + doc_indices[valid_starts].view(np.uint64)
        )
    ]
    is_covered = np.zeros(len(doc_indices), bool)
    for offset in range(ngram_size):
        is_covered[repeat_starts + offset] = True
    return arrays.count_true_by_segment(is_covered, words.offsets)


def _evaluate_batch(rules: QualityRules, batch: pa.RecordBatch) -> dict:
    texts = TextBuffer(batch["text"])
    words, lines = texts.words(), texts.lines()
    words_per_line = np.diff(
        np.searchsorted(words.starts, np.append(lines.starts, len(texts.data)))
    )
    is_duplicate = _is_duplicate_line(lines) & (words_per_line > 0)
    violations = _find_rule_violations(rules, texts, lines, words_per_line)
    violations["boilerplate"] |= is_duplicate
    is_removed = np.logical_or.reduce(list(violations.values()))

    n_words = words.counts
    n_repeat_words = count_repeated_ngram_words(words, words.hashes())
    word_bytes = np.diff(
        arrays.sizes_to_offsets(words.ends - words.starts)[words.offsets]
    )
    removed_fraction = np.bincount(
        lines.owners, words_per_line * is_removed, len(texts)
    ) / np.maximum(n_words, 1)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    retained_offsets = arrays.sizes_to_offsets(
        arrays.count_true_by_segment(~is_removed, lines.offsets)
    )
    clean_text = pc.binary_join(
        arrays.list_array(retained_offsets, lines.values().filter(~is_removed)), b"\n"
    )
    return {
        "n_words": n_words,
        "word_chars": word_bytes
        - arrays.count_true_by_segment(texts.mask(CONTINUATION), texts.offsets),
        "n_symbols": arrays.count_true_by_segment(texts.mask(SYMBOLS), texts.offsets),
        "n_dup_lines": arrays.count_true_by_segment(is_duplicate, lines.offsets),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (removed_fraction <= rules.max_lost_share),
        **{
            f"n_{category}_lines": arrays.count_true_by_segment(mask, lines.offsets)
            for category, mask in violations.items()
        },
        "lost_share": removed_fraction,
        "clean_text": clean_text.view(pa.string()),
    }


def _find_rule_violations(
    rules: QualityRules, texts: TextBuffer, lines: Spans, words_per_line: np.ndarray
) -> dict[str, np.ndarray]:
    """Return a boolean mask of violating lines for each rule category."""
    line_strings = lines.values().view(pa.string())
    line_offsets = np.append(lines.starts, len(texts.data))

    def count_per_line(lookup_table: bytes) -> np.ndarray:
        return arrays.count_true_by_segment(texts.mask(lookup_table), line_offsets)

    def matches(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(line_strings, pattern).to_numpy(
            zero_copy_only=False
        )

    n_marks = count_per_line(SYMBOLS) + count_per_line(EXCLAMATIONS)
    n_uppercase = count_per_line(UPPER_CASE)
    n_letters = n_uppercase + count_per_line(LOWER_CASE)
    is_noisy = (n_marks >= 3) & (n_marks > rules.max_marks_per_word * words_per_line)
    is_mostly_uppercase = (n_letters >= 12) & (
        n_uppercase > rules.max_upper_share * n_letters
    )
    n_separators = pc.count_substring_regex(line_strings, _MENU_SEPARATOR).to_numpy()
    violations = {
        "punctuation": ~matches(_SENTENCE_END) | is_noisy | is_mostly_uppercase,
        "navigation": matches(_MENU_ITEM)
        | (n_separators * rules.menu_item_words >= words_per_line - n_separators),
        "boilerplate": matches(_NOTICE) & (words_per_line <= rules.max_notice_words),
    }
    return {
        category: mask & (words_per_line > 0) for category, mask in violations.items()
    }


def _is_duplicate_line(lines: Spans) -> np.ndarray:
    codes = pc.dictionary_encode(lines.values()).indices.to_numpy()
    is_duplicate = np.ones(len(codes), bool)
    is_duplicate[np.unique(lines.owners * len(codes) + codes, return_index=True)[1]] = (
        False
    )
    return is_duplicate
