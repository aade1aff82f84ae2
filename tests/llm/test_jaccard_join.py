"""Tests for the Jaccard similarity join, validated against a brute-force comparison of all pairs."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from matchrank.llm.arrays import mix64
from matchrank.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from matchrank.llm.universe_partition import UniversePartition
from tests.compare import assert_rows
from tests.llm.corpus import LONG_TEXT, generate_text, shingles, table


def brute_force(rows, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= similarity.percent * (
            len(left) + len(right) - overlap
        ):
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    min_ids = [
        min((rows[n][0] for n in cluster if rows[n][0] is not None), default=None)
        for cluster in clusters
    ]
    return list(
        zip(
            [doc_id for doc_id, _ in rows],
            map(len, shingle_sets),
            min_ids,
            map(len, clusters),
            strict=True,
        )
    )


def make_near_duplicates(seed):
    """Generate edited, truncated and chained copies of varying length, so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    for base_index, size in enumerate([*range(1, 40), *range(40, 400, 9)]):
        variants = [generate_text(1000 * seed + base_index, size).split()]
        for _ in range(150 if size == 130 else 5):
            words = list(rng.choice(variants[:1] if size == 130 else variants))
            for _ in range(rng.randint(0, 1 + size // 30)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
            variants.append(
                words[
                    : max(1, len(words) - rng.choice([0, 0, 1, size // 10, size // 5]))
                ]
            )
        texts += [" ".join(words) for words in variants]
    return list(zip(rng.sample(range(5000), len(texts)), texts, strict=True))


@given(
    st.integers(1, 300),
    st.integers(0, 100),
    st.integers(50, 100),
    st.integers(0, 2**40),
)
def test_similar_sets_share_a_subset_for_any_allocation(overlap, split, percent, seed):
    num_differing = overlap * (100 - percent) // percent
    tokens = mix64(np.arange(overlap + num_differing) + seed + 1)
    left = tokens[: overlap + num_differing * split // 100]
    right = tokens[num_differing * split // 100 :]
    partition = UniversePartition(percent)
    sizes = np.array([len(left), len(right)])
    segments = partition.split(
        np.array([0, sizes[0], sizes.sum()]), np.concatenate([left, right])
    )
    band = np.searchsorted(partition.band_limits, sizes.max())
    keys = [
        segments.keys[(segments.owners == set_index) & (segments.bands == band)]
        for set_index in (0, 1)
    ]
    assert (
        np.sum(keys[0] != keys[1])
        < partition.units(sizes, np.array([band, band])).min()
    )


def test_components_match_brute_force_on_sample_and_edge_cases(spark, sample_rows):
    rows = [
        *sample_rows,
        *make_near_duplicates(1),
        (2**41, LONG_TEXT[20_000:]),
        (7000, "ONE"),
        (7001, generate_text(1, 80)),
    ]
    assert_rows(
        jaccard_components(table(spark, rows), SimilarityConfig(3, 90)),
        brute_force(rows, SimilarityConfig(3, 90)),
    )


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SimilarityConfig(1, 60)])
def test_components_match_brute_force_near_threshold(spark, small_buckets, similarity):
    rows = make_near_duplicates(2)
    assert_rows(
        jaccard_components(table(spark, rows), similarity),
        brute_force(rows, similarity),
    )


def test_pairs_and_neighbour_counts_match_brute_force(spark):
    rows = [*make_near_duplicates(3), (6000, None), (6001, "")]
    edges, members = jaccard_pairs(table(spark, rows))
    digests = dict(members.select("doc_id", "digest").collect())
    expected = set()
    counts = Counter()
    for (left_id, left), (right_id, right) in itertools.combinations(
        [(i, shingles(text, 5)) for i, text in rows], 2
    ):
        if (overlap := len(left & right)) and 100 * overlap >= 80 * len(left | right):
            counts.update([left_id, right_id])
            expected.add(
                (
                    *sorted([digests[left_id], digests[right_id]]),
                    overlap / len(left | right),
                )
            )
    assert_rows(edges, [edge for edge in expected if edge[2] < 1])
    assert_rows(
        members.drop("digest"), [(doc_id, counts[doc_id]) for doc_id, _ in rows]
    )


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(40, 300)
    other_text = generate_text(41, 300)
    near_duplicates = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
    ]
    docs = table(spark, [*near_duplicates, (4, other_text), (6, None), (7, "")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(3, text + " more"), (4, other_text), (6, None), (7, "")],
    )


def test_empty_table(spark):
    assert jaccard_components(table(spark, [])).isEmpty()
