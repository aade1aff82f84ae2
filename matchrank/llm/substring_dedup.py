"""Exact substring deduplication across documents using a suffix array (based on Lee et al., 2022).

A window is a substring of ``min_bytes`` bytes. Equal windows are adjacent in suffix order, so comparing adjacent
prefixes finds all duplicates. Within each run of equal windows, only the earliest document keeps its occurrences.

Sorting is expensive, so two lossless prefilters run first. Identical texts are deduplicated so that only the first
is sorted, and a window is skipped if its anchor (a content-defined substring) is not an anchor of any other text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, isnotnull, when, xxhash64

from matchrank.llm import arrays
from matchrank.llm.blocks import (
    Block,
    Columns,
    merge_responses,
    block_to_batch,
    block_schema,
    read_blocks,
)
from matchrank.llm.documents import (
    ROW_KEY,
    join_results,
    select_id_and_text,
    restore_columns,
    with_text_hash,
)
from matchrank.llm.exchange import find_shared_key_positions, min_byte_width
from matchrank.llm.staging import StagedTable, discard, stage
from matchrank.llm.suffix_array import SuffixVisitor, byte_positions, visit_suffixes
from matchrank.llm.texts import (
    TextBuffer,
    byte_window_hashes,
    derive_columns,
    eight_byte_view,
    slice_batches,
)

MIN_BYTES = 50

_BLOCK_BYTES = 400_000
_BLOCK_COLUMNS = ("text", "wanted", "regions")

# A text region within a block: the source text's hash, its document ordinal ("turn"), and the byte range in that text.
_REGION_DTYPE = np.dtype(
    [("text_hash", "<i8"), ("turn", "<u8"), ("start", "<i8"), ("length", "<i8")]
)

# An anchor run is encoded as its first window's offset times this, plus the number of additional windows in the run.
_ANCHOR_RUN = 256

# Bit flags per suffix: its window occurs in an earlier document; it is in the bucket's first run; in its last run.
_IS_REPEAT, _IN_FIRST_RUN, _IN_LAST_RUN = 1, 2, 4


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return ``n_bytes``, the removed UTF-8 byte ``spans`` and the ``kept`` bytes for each row of ``docs``.

    A byte is removed if it is covered by a substring of ``min_bytes`` bytes that also occurs in a document with a
    smaller id. Spans are maximal, ascending and end-exclusive. Null and empty texts have no spans. Rows with the
    same id are not deduplicated against each other, and null ids sort last.
    """
    annotated_df = _with_spans(select_id_and_text(docs), min_bytes).select(
        "doc_id", "n_bytes", "spans", "text"
    )
    return derive_columns(
        annotated_df,
        lambda batch: {
            "kept": [b"".join(segments) for segments in _iter_retained_segments(batch)]
        },
        "kept BINARY",
    )


def strip_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return all rows and columns of ``docs``, with the spans found by :func:`remove_repeats` removed from each text.

    Partially removed multi-byte characters are dropped entirely. A text can become empty, and null texts stay null.
    """

    def build_retained_text(batch: pa.RecordBatch) -> dict:
        return {
            "kept": [
                "".join(segment.decode(errors="ignore") for segment in segments)
                for segments in _iter_retained_segments(batch)
            ]
        }

    annotated_df = _with_spans(select_id_and_text(docs, carry=True), min_bytes)
    annotated_df = annotated_df.select(
        "carried", "spans", "text", isnotnull("text").alias("has_text")
    )
    stripped_df = derive_columns(
        annotated_df, build_retained_text, "kept STRING", drop=("text", "spans")
    )
    return restore_columns(stripped_df, docs, when(col("has_text"), col("kept")))


@dataclass(frozen=True)
class _DocIdOrdinals:
    """An order-preserving mapping from document ids to small unsigned ordinals (``turns``), with nulls last."""

    lowest_id: int
    of_null: int

    def of(self, ids: pa.Array) -> np.ndarray:
        """Convert document ids to ordinals."""
        ordinals = (ids.fill_null(self.lowest_id).to_numpy() - self.lowest_id).view(
            np.uint64
        )
        return np.where(
            ids.is_null().to_numpy(zero_copy_only=False),
            np.uint64(self.of_null),
            ordinals,
        )

    def ids(self, turns: np.ndarray) -> pa.Array:
        """Convert ordinals back to document ids."""
        return pa.array(
            turns.astype(np.int64) + self.lowest_id, mask=turns == self.of_null
        )


def _with_spans(df: DataFrame, min_bytes: int) -> DataFrame:
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    df = df.withColumn("n_bytes", expr("bigint(ifnull(octet_length(text), 0))"))
    texts = df.select("doc_id", "text", "n_bytes").filter(col("n_bytes") >= min_bytes)
    grouped_by_text = with_text_hash(texts).groupBy(
        "text_hash", "n_bytes", xxhash64("n_bytes", "text").alias("digest")
    )
    unique_docs = stage(
        grouped_by_text.agg(F.min("doc_id").alias("doc_id")).drop("digest"),
        n_bytes="ifnull(sum(n_bytes), 0)",
        lowest="ifnull(min(doc_id), 0)",
        highest="ifnull(max(doc_id), 0)",
    )
    id_ordinals = _DocIdOrdinals(
        unique_docs.totals["lowest"],
        unique_docs.totals["highest"] - unique_docs.totals["lowest"] + 1,
    )
    blocks = _build_candidate_blocks(texts, unique_docs, id_ordinals, min_bytes)
    blocks = _mark_repeated_windows(blocks, id_ordinals, min_bytes)

    repeated_spans = blocks.rows.mapInArrow(
        partial(_extract_repeated_spans, id_ordinals, min_bytes),
        "doc_id BIGINT, text_hash BIGINT, start BIGINT, end BIGINT",
    )
    spans_by_doc = repeated_spans.unionByName(
        unique_docs.rows.select(*ROW_KEY), allowMissingColumns=True
    ).groupBy(*ROW_KEY)
    spans_by_doc = spans_by_doc.agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    merged_spans = stage(
        derive_columns(
            spans_by_doc,
            _merge_spans,
            "spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>",
            ("starts", "ends"),
        )
    )
    discard(blocks, unique_docs)
    # An unmatched text of at least min_bytes is an exact duplicate of an earlier one, so it is removed in full.
    full_span_sql = f"filter(array(named_struct('start', 0L, 'end', n_bytes)), span -> span.end >= {min_bytes})"
    return join_results(df, merged_spans.rows).withColumn(
        "spans", expr(f"ifnull(spans, {full_span_sql})")
    )


def _build_candidate_blocks(
    texts: DataFrame, unique_docs: StagedTable, turns: _DocIdOrdinals, min_bytes: int
) -> StagedTable:
    """Build blocks from the regions of ``unique_docs`` that share an anchor with another text."""
    expected_anchors = unique_docs.totals["n_bytes"] * 5 / (min_bytes + 3)
    keyed_texts = texts.withColumn("owner", xxhash64("text"))
    shared_runs = find_shared_key_positions(
        keyed_texts, partial(_extract_anchor_runs, min_bytes), expected_anchors
    ).toDF("text_hash", "places")
    candidates = stage(unique_docs.rows.select(*ROW_KEY).join(shared_runs, "text_hash"))
    blocks_df = join_results(
        texts.drop("n_bytes"), candidates.rows, "inner"
    ).mapInArrow(
        partial(_split_into_blocks, turns, min_bytes), block_schema(_BLOCK_COLUMNS)
    )
    blocks = stage(blocks_df, n_bytes="ifnull(sum(length(text)), 0)")
    candidates.discard()
    return blocks


def _extract_anchor_runs(
    min_bytes: int, column: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, anchor hash and encoded position of each run of windows sharing an anchor."""
    texts = TextBuffer(column)
    anchor_starts, anchor_bytes = _pick_anchors(texts.data, min_bytes)
    is_run_start = arrays.run_start_mask(anchor_starts)
    first_windows = texts.offsets[:-1]
    last_windows = texts.offsets[1:] - min_bytes
    n_splits = -(-np.maximum(last_windows - first_windows, 0) // _ANCHOR_RUN)
    is_run_start[
        np.repeat(first_windows, n_splits)
        + _ANCHOR_RUN * arrays.concat_ranges(0, n_splits)
    ] = True
    starts = np.flatnonzero(is_run_start)
    doc_indices = arrays.sizes_to_run_ids(
        np.diff(np.searchsorted(starts, texts.offsets))
    )
    extra_windows = (
        np.minimum(np.append(starts[1:], len(is_run_start)), last_windows[doc_indices])
        - starts
        - 1
    )
    starts, doc_indices, extra_windows = (
        values[extra_windows >= 0] for values in (starts, doc_indices, extra_windows)
    )
    anchor_hashes = byte_window_hashes(texts.data, anchor_bytes, anchor_starts[starts])
    return (
        doc_indices,
        anchor_hashes,
        (starts - first_windows[doc_indices]) * _ANCHOR_RUN + extra_windows,
    )


def _pick_anchors(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, int]:
    """Return the start offset of each window's anchor, and the anchor length.

    Uses the mod-minimizer (Groot Koerkamp and Pibiri, 2024): the offset of the window's short seed with the lowest
    hash, modulo the number of candidate anchors. Adjacent windows usually share an anchor even though anchors are long.
    """
    n_candidates = max(1, (min_bytes - 5) // 3)
    window_starts = np.arange(max(len(data) - min_bytes + 1, 0), dtype=np.uint32)
    if n_candidates == 1:
        return window_starts, min_bytes
    seed_bytes = min_bytes - 3 * n_candidates + 1
    n_covered = 1
    min_hashes = (
        eight_byte_view(data) << np.uint64(64 - 8 * seed_bytes)
    ) * arrays.GOLDEN_RATIO_64
    min_hashes.view("<u4")[0::2] = np.arange(len(min_hashes), dtype=np.uint32)
    while n_covered < 3 * n_candidates:
        step = min(n_covered, 3 * n_candidates - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    seed_starts = min_hashes[: len(window_starts)].astype(np.uint32)
    return (
        seed_starts
        - (seed_starts - window_starts)
        // np.uint32(n_candidates)
        * np.uint32(n_candidates),
        min_bytes - n_candidates + 1,
    )


def _split_into_blocks(
    turns: _DocIdOrdinals, min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_id = TaskContext.get().partitionId() << 32
    for batch in slice_batches(batches, 16 * _BLOCK_BYTES):
        texts = TextBuffer(batch["text"])
        encoded_runs = batch["places"]
        doc_indices = encoded_runs.value_parent_indices().to_numpy()
        run_starts, extra_windows = np.divmod(
            encoded_runs.flatten().to_numpy(), _ANCHOR_RUN
        )
        run_starts = run_starts + texts.offsets[doc_indices]
        run_ends = np.minimum(
            run_starts + extra_windows + 1, texts.offsets[doc_indices + 1] - min_bytes
        )
        starts, ends = arrays.merge_intervals(
            run_starts[run_starts < run_ends], run_ends[run_starts < run_ends]
        )
        # Split oversized regions into chunks that overlap by min_bytes - 1 bytes.
        n_chunks = -(-(ends - starts) // _BLOCK_BYTES)
        starts = np.repeat(starts, n_chunks) + _BLOCK_BYTES * arrays.concat_ranges(
            0, n_chunks
        )
        lengths = (
            np.minimum(np.repeat(ends, n_chunks) - starts, _BLOCK_BYTES) + min_bytes - 1
        )
        doc_indices = np.searchsorted(texts.offsets, starts, "right") - 1
        doc_keys = [
            batch["text_hash"].to_numpy()[doc_indices],
            turns.of(batch["doc_id"])[doc_indices],
        ]
        regions = np.rec.fromarrays(
            [*doc_keys, starts - texts.offsets[doc_indices], lengths], _REGION_DTYPE
        )
        block_starts = np.flatnonzero(
            arrays.run_start_mask(arrays.sizes_to_offsets(lengths)[:-1] // _BLOCK_BYTES)
        )
        for region_indices in np.split(np.arange(len(starts)), block_starts)[1:]:
            positions = arrays.concat_ranges(
                starts[region_indices], lengths[region_indices]
            )
            is_window_start = positions + min_bytes <= np.repeat(
                starts[region_indices] + lengths[region_indices],
                lengths[region_indices],
            )
            columns = {
                "text": texts.data[positions],
                "wanted": np.packbits(is_window_start),
                "regions": regions[region_indices],
            }
            block_id += 1
            yield block_to_batch({"block": block_id, **columns}, _BLOCK_COLUMNS)


def _mark_repeated_windows(
    blocks: StagedTable, turns: _DocIdOrdinals, min_bytes: int
) -> StagedTable:
    """Return blocks with a ``repeats`` bitmap marking each byte that starts a window found in an earlier document.

    Prefixes are shuffled to their suffix array bucket as 64-bit hashes. Only adjacent suffixes are compared, so the
    collision probability is 2 ** -64 per suffix regardless of corpus size.
    """

    def build_payload(block: Block, positions: np.ndarray) -> Columns:
        regions = block["regions"].view(_REGION_DTYPE)
        ordinal_by_byte = np.repeat(
            regions["turn"].astype(np.min_scalar_type(turns.of_null)), regions["length"]
        )
        return [
            byte_window_hashes(block["text"], min_bytes, positions),
            ordinal_by_byte.take(positions),
        ]

    def build_repeat_bitmap(
        block: Block, elements: np.ndarray, bucket_ids: np.ndarray, flags: np.ndarray
    ) -> np.ndarray:
        is_repeat = flags & _IS_REPEAT > 0
        n_bytes = block["regions"].view(_REGION_DTYPE)["length"].sum()
        positions = byte_positions(n_bytes, elements)
        regions = block["regions"].view(_REGION_DTYPE)
        for side, flag in enumerate((_IN_FIRST_RUN, _IN_LAST_RUN)):
            boundary_indices = np.flatnonzero(flags & flag > 0)
            ordinals = regions["turn"][
                np.searchsorted(
                    np.cumsum(regions["length"]), positions[boundary_indices], "right"
                )
            ]
            is_repeat[boundary_indices] |= (
                ordinals > min_ordinals[bucket_ids[boundary_indices], side]
            )
        byte_mask = np.zeros(n_bytes, bool)
        byte_mask[positions] = is_repeat
        return np.packbits(byte_mask)

    visitor = SuffixVisitor(
        (8, min_byte_width(turns.of_null)), build_payload, _flag_repeats_in_runs, "u1"
    )
    blocks, responses = visit_suffixes(
        blocks, blocks.totals["n_bytes"], min_bytes, visitor
    )
    min_ordinals = _min_boundary_ordinals(responses.notes, responses.inquiry.buckets)
    return merge_responses(
        blocks, responses, ["regions"], "repeats", build_repeat_bitmap
    )


def _flag_repeats_in_runs(suffixes: Columns) -> tuple[np.ndarray, list[int]]:
    """Return a bucket's per-suffix flags, plus the prefix hash and minimum ordinal of its first and last runs."""
    prefixes, ordinals = suffixes
    is_run_start = arrays.run_start_mask(prefixes)
    run_ids = np.cumsum(is_run_start) - 1
    min_ordinals = ordinals.take(np.flatnonzero(is_run_start))
    np.minimum.at(min_ordinals, run_ids, ordinals)
    flags = (ordinals > min_ordinals.take(run_ids)) * np.uint8(_IS_REPEAT)
    flags[run_ids == 0] |= _IN_FIRST_RUN
    flags[run_ids == run_ids[-1]] |= _IN_LAST_RUN
    return flags, [prefixes[0], min_ordinals[0], prefixes[-1], min_ordinals[-1]]


def _min_boundary_ordinals(
    summaries: dict[int, list[int]], n_buckets: int
) -> np.ndarray:
    """Return the minimum ordinal of each bucket's first and last runs, which may span several buckets."""
    boundaries = [
        (*summary[2 * side : 2 * side + 2], bucket, side)
        for bucket, summary in summaries.items()
        for side in (0, 1)
    ]
    min_ordinals = np.zeros((n_buckets, 2), np.uint64)
    for _, run in groupby(boundaries, key=lambda boundary: boundary[0]):
        _, ordinals, bucket_ids, sides = zip(*run, strict=True)
        min_ordinals[bucket_ids, sides] = min(ordinals)
    return min_ordinals


def _extract_repeated_spans(
    turns: _DocIdOrdinals, min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in read_blocks(batches):
        regions = block["regions"].view(_REGION_DTYPE)
        offsets = arrays.sizes_to_offsets(regions["length"])
        starts, ends = arrays.find_true_runs(np.unpackbits(block["repeats"]).view(bool))
        region_indices = np.searchsorted(offsets, starts, "right") - 1
        shift = regions["start"][region_indices] - offsets[region_indices]
        yield pa.record_batch(
            {
                "doc_id": turns.ids(regions["turn"][region_indices]),
                "text_hash": regions["text_hash"][region_indices],
                "start": starts + shift,
                "end": ends + shift + min_bytes - 1,
            }
        )


def _merge_spans(batch: pa.RecordBatch) -> dict:
    """Merge each text's overlapping or adjacent spans. The row index in the upper 32 bits keeps texts separate."""
    row_bits = batch["starts"].value_parent_indices().to_numpy().astype(np.int64) << 32
    endpoints = (
        np.sort(batch[name].flatten().to_numpy() + row_bits)
        for name in ("starts", "ends")
    )
    starts, ends = arrays.merge_intervals(*endpoints)
    spans = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    return {
        "spans": arrays.list_array(
            np.searchsorted(starts >> 32, np.arange(batch.num_rows + 1)), spans
        )
    }


def _iter_retained_segments(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    """Yield the byte segments of each text that lie outside its removed spans."""
    spans = batch["spans"].flatten()
    starts = spans.field("start").to_numpy().tolist()
    ends = spans.field("end").to_numpy().tolist()
    offsets = arrays.sizes_to_offsets(
        batch["spans"].value_lengths().to_numpy()
    ).tolist()
    for row, text in enumerate(
        batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
    ):
        row_slice = slice(offsets[row], offsets[row + 1])
        yield [
            text[start:end]
            for start, end in zip(
                [0, *ends[row_slice]], [*starts[row_slice], len(text)], strict=True
            )
        ]
