"""Tests for bottom-k fingerprints, validated against exact shingle sets."""

import pytest

from matchrank.llm.fingerprints import (
    BottomK,
    fingerprint_documents,
    merge_fingerprints,
)
from tests.compare import collect_rows
from tests.llm.corpus import generate_text, shingles, table


def estimate_similarities(spark, pairs, sketch):
    texts = spark.createDataFrame(
        [(index, *pair) for index, pair in enumerate(pairs)],
        "n INT, a STRING, b STRING",
    )
    sketches = texts.select(
        "n", sketch.of("a").alias("a"), sketch.of("b").alias("b")
    ).orderBy("n")
    return [
        tuple(row)
        for row in sketches.select(
            sketch.resemblance("a", "b"), sketch.containment("a", "b")
        ).collect()
    ]


def make_overlapping_pairs(num_words):
    words = generate_text(30, 2 * num_words).split()
    return [
        (" ".join(words[:num_words]), " ".join(words[int(num_words * shift) :]))
        for shift in (0, 0.2, 0.5, 0.8, 1)
    ]


@pytest.mark.parametrize(("words", "tolerance"), [(100, 1e-12), (5000, 0.1)])
def test_resemblance_and_containment(spark, words, tolerance):
    pairs = make_overlapping_pairs(words)
    for pair, estimate in zip(
        pairs, estimate_similarities(spark, pairs, BottomK(k=256)), strict=True
    ):
        left, right = (shingles(text, 5) for text in pair)
        overlap = len(left & right)
        assert estimate == pytest.approx(
            (overlap / len(left | right), overlap / len(left)), abs=tolerance
        )


def test_similarity_of_empty_and_short_texts(spark):
    pairs = [
        (None, ""),
        ("", "word"),
        ("word", None),
        ("Two  words", "two\nWORDS"),
        ("word", generate_text(31, 9000)),
    ]
    assert estimate_similarities(spark, pairs, BottomK(k=4)) == [
        (1, 1),
        (0, 1),
        (0, 0),
        (1, 1),
        (0, None),
    ]


def test_estimates_distinct_shingle_counts_on_sample_and_edge_cases(spark, sample_rows):
    actual = collect_rows(fingerprint_documents(table(spark, sample_rows)))
    for row, (doc_id, text) in zip(actual, sample_rows, strict=True):
        count = len(shingles(text, 5))
        assert row["doc_id"] == doc_id and len(row["fingerprint"]) == min(count, 128)
        assert row["n_shingles"] == pytest.approx(count, rel=0 if count < 128 else 0.35)


def test_merged_chunk_fingerprints_match_full_document(spark):
    sketch = BottomK()
    words = generate_text(32, 3000).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 3000, 100)
    ]
    docs = table(spark, [*chunks, *chunks[:3], (2, " ".join(words)), (None, None)])
    merged = dict(merge_fingerprints(fingerprint_documents(docs), ["doc_id"]).collect())
    assert merged[1] == merged[2] and len(merged[1]) == sketch.k and merged[None] == []


def test_empty_table(spark):
    assert merge_fingerprints(
        fingerprint_documents(table(spark, [])), ["doc_id"]
    ).isEmpty()
