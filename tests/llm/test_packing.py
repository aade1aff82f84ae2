"""Tests for tokenization, packing plans and sequence packing, using round trips and simple bounds."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchrank.llm.packing import assemble_sequences, pack_documents, pack_pieces
from matchrank.llm.packing_plan import (
    PackingPattern,
    best_fit_decreasing,
    plan_sequences,
)
from matchrank.llm.queries import PACKING_TOKENIZER, tokenizer_file
from matchrank.llm.token_pieces import tokenize_and_chunk
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, table

LENGTHS = st.lists(st.integers(1, 40), max_size=80)


def reference_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def sequence_count(patterns):
    return sum(pattern.repeats for pattern in patterns)


@given(LENGTHS)
def test_plan_assigns_each_chunk_exactly_once(lengths):
    patterns = plan_sequences(Counter(lengths), 40)
    assert all(
        sum(pattern.lengths) <= 40 and pattern.repeats > 0 for pattern in patterns
    )
    assert sorted(
        length for sizes, repeats in patterns for length in sizes * repeats
    ) == sorted(lengths)


@given(LENGTHS)
def test_histogram_best_fit_matches_per_chunk_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 40), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    patterns = best_fit_decreasing(Counter(lengths), 40)
    assert sorted(
        sum(sizes) for sizes, repeats in patterns for _ in range(repeats)
    ) == sorted(loads)


def test_exact_complements_use_fewer_sequences_than_best_fit():
    counts = dict.fromkeys((51, 27, 26), 6 * 10**9) | {23: 12 * 10**9}
    assert plan_sequences(counts, 100) == [
        PackingPattern((51, 26, 23), 6 * 10**9),
        PackingPattern((27, 27, 23, 23), 3 * 10**9),
    ]
    assert sequence_count(best_fit_decreasing(counts, 100)) == 11 * 10**9


@pytest.mark.parametrize("pieces", [300, 100_000])
def test_plans_are_close_to_the_lower_bound(pieces):
    rng = random.Random(pieces)
    lengths = [int(rng.lognormvariate(6.3, 0.9)) % 2048 + 1 for _ in range(pieces)]
    assert (
        sequence_count(plan_sequences(Counter(lengths), 2048))
        <= math.ceil(sum(lengths) / 2048 * 1.001) + 1
    )


def test_documents_round_trip_through_packed_sequences(spark, as_if_large, sample_rows):
    packed = pack_documents(
        table(spark, sample_rows), tokenizer_file(PACKING_TOKENIZER)
    )
    expected = reference_pieces(sample_rows, PACKING_TOKENIZER, 2048)
    assert_rows(
        packed.drop("sequence_id", "offset"),
        [(*chunk, zlib.crc32(chunk[-1])) for chunk in expected],
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(packed))
    }
    assert max(map(len, sequences.values())) <= 4 * 2048
    assert len(sequences) <= math.ceil(sum(chunk[3] for chunk in expected) / 2048) + 1
    for row in collect_rows(packed):
        assert sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])


def test_fast_path_token_ids_match_reference_tokenizer(spark):
    rng = random.Random(0)
    fragments = [*map(chr, range(0x190)), *"  ..,'!\u0301\u030c\u2003Σǰ漢😀" * 9]
    fragments += ["'s", "<|endoftext|>", *["Word", "the"] * 60]
    rows = [(doc_id, "".join(rng.choices(fragments, k=200))) for doc_id in range(400)]
    chunks = tokenize_and_chunk(
        table(spark, rows), tokenizer_file(PACKING_TOKENIZER), 2048
    )
    assert_rows(chunks, reference_pieces(rows, PACKING_TOKENIZER, 2048))


def test_whitespace_preserving_tokenizer(spark):
    chunks = tokenize_and_chunk(
        table(spark, EDGE_CASE_ROWS[:-1]), tokenizer_file("byte_bpe_50k.json"), 16
    )
    assert_rows(chunks, reference_pieces(EDGE_CASE_ROWS[:-1], "byte_bpe_50k.json", 16))


def test_duplicate_chunks_get_distinct_positions(spark):
    chunks = spark.createDataFrame(
        [(1, 0, 3, "stale")] * 7,
        "doc_id BIGINT, piece INT, length BIGINT, offset STRING",
    )
    assert_rows(
        pack_pieces(chunks, 10).select("sequence_id", "offset"),
        [(n // 3, n % 3 * 3) for n in range(7)],
    )
    with pytest.raises(ValueError, match="from 1 to 2 tokens"):
        pack_pieces(chunks, 2)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_table_and_null_text(spark, rows):
    packed = pack_documents(
        table(spark, rows), tokenizer_file(PACKING_TOKENIZER), keep_ids=False
    )
    assert_rows(packed, [(None, 0, 0, 1, zlib.crc32(bytes(4)), 0, 0)] * len(rows))
