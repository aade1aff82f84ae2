"""Template-based license detection. A license is detected when its required text matches word for word."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    lit,
    size,
    sort_array,
)

from matchrank.llm import arrays
from matchrank.llm.documents import select_id_and_text
from matchrank.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from matchrank.llm.texts import ALPHANUMERIC, TextBuffer, derive_columns
from matchrank.llm.token_automata import TokenAutomaton

Templates = Sequence[tuple[str, str]]

_MATCHES_SCHEMA = "matches ARRAY<STRUCT<label: STRING, template: BIGINT, start: BIGINT, end: BIGINT, fixed_words: BIGINT>>"

# Number of matched literal words that halves the remaining uncertainty (1 - score).
_WORDS_PER_HALVING = 2


def match_templates(docs: DataFrame, templates: Templates) -> DataFrame:
    """Return each row's ``n_words`` and all ``matches`` of the ``(label, markup)`` templates, sorted by start.

    Words are runs of ASCII letters, digits and any non-ASCII characters; only A to Z are lower-cased. Each match has
    its template's label and index, its zero-based word offsets ``start`` and ``end`` (exclusive), and its count of
    literal words. Null or empty texts have no matches. The scan runs in a single pass without a shuffle.
    """
    vocabulary: dict[bytes, int] = {}
    automata = [TokenAutomaton.compile(markup, vocabulary) for _, markup in templates]
    scan = partial(
        _scan_batch, automata, [label for label, _ in templates], list(vocabulary)
    )
    return derive_columns(
        select_id_and_text(docs), scan, f"n_words BIGINT, {_MATCHES_SCHEMA}"
    )


def scan_licenses(
    docs: DataFrame,
    phrases: Templates = LICENSE_PHRASES,
    templates: Templates = LICENSE_TEMPLATES,
) -> DataFrame:
    """Detect the licenses in the text of each row of ``docs``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` summarise the matches of the plain ``phrases``.
    ``labels`` also includes matches of ``templates``. Both label lists are sorted and comma-separated, and empty if
    nothing matches. ``score`` rises from 0 towards 1 with the highest literal word count of any match.
    """
    scanned = match_templates(docs, [*phrases, *templates])
    scanned = scanned.withColumn(
        "base", F.filter("matches", lambda match: match["template"] < len(phrases))
    )
    max_fixed_words = coalesce(array_max("matches.fixed_words"), lit(0))
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _join_labels("base").alias("base_labels"),
        _join_labels("matches").alias("labels"),
        (1 - F.pow(0.5, max_fixed_words / _WORDS_PER_HALVING)).alias("score"),
    )


def _join_labels(matches_col: str) -> Column:
    return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")


def _scan_batch(
    automata: list[TokenAutomaton],
    labels: list[str],
    vocabulary: list[bytes],
    batch: pa.RecordBatch,
) -> dict:
    words = TextBuffer(batch["text"], lower=True).words(ALPHANUMERIC)
    token_ids = (
        pc.index_in(words.values(), pa.array(vocabulary, pa.binary()))
        .fill_null(len(vocabulary))
        .to_numpy()
    )
    spans_by_template = [
        automaton.run(token_ids, words.offsets[1:]) for automaton in automata
    ]
    all_spans = np.concatenate([np.empty((0, 3), np.int64), *spans_by_template])
    order = np.argsort(all_spans[:, 0], kind="stable")
    template_ids = arrays.sizes_to_run_ids(
        np.array([len(spans) for spans in spans_by_template], np.int64)
    )[order]
    start, end, fixed_words = all_spans[order].T
    offsets = np.searchsorted(start, words.offsets)
    text_start = np.repeat(words.offsets[:-1], np.diff(offsets))
    matches = pa.StructArray.from_arrays(
        [
            pa.array(labels, pa.string()).take(template_ids),
            template_ids,
            start - text_start,
            end - text_start,
            fixed_words,
        ],
        ["label", "template", "start", "end", "fixed_words"],
    )
    return {"n_words": words.counts, "matches": arrays.list_array(offsets, matches)}
