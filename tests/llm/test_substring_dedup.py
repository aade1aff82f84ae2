"""Test the suffix array and substring deduplication against a brute-force reference."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from matchrank.llm.arrays import sizes_to_offsets
from matchrank.llm.blocks import merge_responses, block_to_batch, read_blocks
from matchrank.llm.staging import stage
from matchrank.llm.substring_dedup import remove_repeats, strip_repeats
from matchrank.llm.suffix_array import SuffixVisitor, byte_positions, visit_suffixes
from tests.compare import collect_rows
from tests.llm.corpus import LONG_TEXT, generate_text, table


def brute_force(rows, min_bytes):
    """Return ``(doc_id, n_bytes, spans, kept)`` per row, removing every byte window seen in an earlier document."""
    seen_windows, results = set(), []
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    for doc_id, group in itertools.groupby(sorted_rows, key=lambda row: row[0]):
        texts = [(text or "").encode() for _, text in group]
        windows = [
            [text[i : i + min_bytes] for i in range(len(text) - min_bytes + 1)]
            for text in texts
        ]
        for text, doc_windows in zip(texts, windows, strict=True):
            is_removed = np.zeros(len(text), bool)
            for i, window in enumerate(doc_windows):
                if window in seen_windows:
                    is_removed[i : i + min_bytes] = True
            spans = (
                np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            )
            results.append(
                (
                    doc_id,
                    len(text),
                    spans,
                    np.frombuffer(text, np.uint8)[~is_removed].tobytes(),
                )
            )
        seen_windows.update(*windows)
    return sorted(results, key=repr)


def run_substring_dedup(spark, rows, min_bytes):
    deduped_rows = collect_rows(remove_repeats(table(spark, rows), min_bytes))
    results = [
        (
            r["doc_id"],
            r["n_bytes"],
            [list(span.values()) for span in r["spans"]],
            r["kept"],
        )
        for r in deduped_rows
    ]
    return sorted(results, key=repr)


@pytest.mark.parametrize("depth", [5, 70])
def test_suffixes_are_ranked_in_order_across_blocks(spark, small_buckets, depth):
    rng = np.random.default_rng(depth)
    texts = [
        rng.choice([0, 97, 255], size, p=[0.05, 0.9, 0.05])
        for size in (depth, 700, 1001, 2003)
    ]
    texts += [np.tile([97, 98], 600), rng.integers(256, size=900)]
    batches = []
    for block_id, text in enumerate(texts):
        suffix_mask = (np.arange(len(text)) + depth <= len(text)) & (
            rng.random(len(text)) < 0.9
        )
        columns = {"text": text.astype(np.uint8), "wanted": np.packbits(suffix_mask)}
        batches.append(block_to_batch({"block": block_id, **columns}, columns))
    visitor = SuffixVisitor(
        (1,),
        lambda _, pos: [pos],
        lambda arrays: (np.arange(len(arrays[0])), [len(arrays[0])]),
        "<u4",
    )
    blocks = stage(spark.createDataFrame(pa.Table.from_batches(batches)))
    blocks, responses = visit_suffixes(blocks, sum(map(len, texts)), depth, visitor)
    bucket_offsets = sizes_to_offsets(
        [
            responses.notes.get(bucket, [0])[0]
            for bucket in range(responses.inquiry.buckets)
        ]
    )

    def compute_ranks_and_positions(block, elements, buckets, local_ranks):
        return np.column_stack(
            [
                bucket_offsets[buckets] + local_ranks,
                byte_positions(len(block["text"]), elements),
            ]
        )

    suffixes = []
    ranked = merge_responses(
        blocks, responses, ["text", "wanted"], "found", compute_ranks_and_positions
    )
    for block in read_blocks(ranked.rows.toArrow().to_batches()):
        rank_position_pairs = block["found"].view(np.int64).reshape(-1, 2)
        assert sorted(rank_position_pairs[:, 1]) == list(
            np.flatnonzero(np.unpackbits(block["wanted"]))
        )
        suffixes += [
            (rank, block["text"][pos : pos + depth].tobytes())
            for rank, pos in rank_position_pairs.tolist()
        ]
    ranks, prefixes = map(list, zip(*sorted(suffixes), strict=True))
    assert ranks == list(range(len(ranks))) and prefixes == sorted(prefixes)


def test_samples_and_edge_cases_match_brute_force(spark, sample_rows):
    rows = [
        *sample_rows,
        (2**41, LONG_TEXT[1000:900_000]),
        (None, generate_text(2, 70)),
        (9007, "a" * 50),
        (9008, "a" * 49),
    ]
    assert run_substring_dedup(spark, rows, 50) == brute_force(rows, 50)


def test_deduplicates_frequent_substring_spanning_buckets(spark, small_buckets):
    rng = random.Random(0)
    passage = generate_text(10, 9)
    doc_ids = rng.sample(range(10_000), 1600)
    rows = [
        (doc_id, generate_text(doc_id, 2) + passage + generate_text(-doc_id, 1))
        for doc_id in doc_ids[:1200]
    ]
    rows += [
        (doc_id, "".join(rng.choices("ab", [30, 1], k=rng.randint(40, 90))))
        for doc_id in doc_ids[1200:]
    ]
    assert run_substring_dedup(spark, rows, 50) == brute_force(rows, 50)


def test_strip_repeats_preserves_schema_and_utf8_boundaries(spark):
    # The two accented letters share their first UTF-8 byte, so the duplicate span ends mid-character.
    docs_df = table(
        spark,
        [(1, "shared é one"), (2, "two shared è!"), (3, None), (4, "shared é one")],
    )
    stripped_df = strip_repeats(docs_df, min_bytes=6)
    assert stripped_df.dtypes == docs_df.dtypes
    actual = {
        row["doc_id"]: (row["text"], row["n_chars"], row["spans"])
        for row in collect_rows(stripped_df)
    }
    expected = {1: ("shared é one", 12), 2: ("two !", 5), 3: (None, None), 4: ("", 0)}
    assert actual == {doc_id: (*values, "spans") for doc_id, values in expected.items()}


def test_empty_table(spark):
    assert remove_repeats(table(spark, [])).count() == 0
