"""Exact Jaccard similarity self-join on word shingles, and connected components of the matching pairs.

Signatures come from :mod:`matchrank.llm.universe_partition`. Candidates are pruned in stages, none of which
introduces false negatives:

1. Prune sets that can allocate all their units to subsets no other set has. These cannot match, and are the majority.
2. Treat each remaining distinct set as a *node*, and index its subsets and their one-deletion neighbourhoods.
3. Allocate each node's units to the segments with the shortest posting lists, and probe those lists.
4. Verify candidates on the actual shingles. Each node is first compared with the pivot (the most representative
   member) of each list, and takes the best matching pivot as its leader. After that, only pairs with different
   leaders can change the components, so a large near-duplicate cluster costs one verification per member.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
)

from matchrank.llm import arrays
from matchrank.llm.documents import (
    ROW_KEY,
    join_results,
    select_id_and_text,
    restore_columns,
    join_sparse_results,
    with_text_hash,
)
from matchrank.llm.exchange import find_shared_key_positions
from matchrank.llm.staging import StagedTable, discard, stage
from matchrank.llm.texts import derive_columns, shingle_sets, slice_batches
from matchrank.llm.universe_partition import UniversePartition
from matchrank.scaling.components import component_labels
from matchrank.scaling.joins import lookup

# Bitmap size in 64-bit words. Each token flips one bit, so Hamming distance is a lower bound on symmetric difference.
_BITMAP_WORDS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in lower-cased words (``shingle_words``) and minimum Jaccard similarity to match (``percent``)."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the similarity must be from 50 to 100 percent"
            )


def jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``n_shingles``, with the smallest id and the row count of its connected component.

    Words are split on ASCII whitespace. A text shorter than a shingle is treated as a single shingle of all its
    words. A text that is null or has no words never matches. Rows are distinguished by text, not by id;
    ``component_id`` is null only if every id in the component is null.
    """
    return _assign_components(select_id_and_text(docs), similarity).selectExpr(
        "doc_id",
        "n_shingles",
        "ifnull(first.doc_id, doc_id) AS component_id",
        "ifnull(members, 1L) AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id per component of :func:`jaccard_components`, preserving all columns.

    Rows with the same id and text are deduplicated even if the text has no words.
    """
    df = select_id_and_text(docs, carry=True)
    is_canonical = (
        "first IS NULL OR first.doc_id <=> doc_id AND first.text_hash = text_hash"
    )
    canonical_keys = stage(
        _assign_components(df.drop("carried"), similarity)
        .filter(is_canonical)
        .select(*ROW_KEY)
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy(*ROW_KEY).orderBy(col("carried").cast("string"), "text")
    )
    deduplicated = (
        join_results(df, canonical_keys.rows, "left_semi")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return restore_columns(deduplicated, docs, col("text"))


def jaccard_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a mapping from each row of ``docs`` to its set.

    Sets are identified by digest. The pairs have ``one``, ``other`` and their exact ``jaccard``, with the smaller
    digest first. The mapping has ``doc_id``, ``digest`` and ``n_links``, the number of other rows that the row
    matches. A near-duplicate cluster produces a quadratic number of pairs, which :func:`jaccard_components` avoids.
    """
    sets, nodes = _build_sets_and_nodes(select_id_and_text(docs), similarity)
    probes, postings = _build_inverted_index(nodes.rows, similarity)
    singletons = nodes.rows.selectExpr("node", "node AS leader", "n_shingles", "bitmap")
    verified = _verify_pairs(
        _find_cross_component_candidates(
            probes.rows, postings.rows, singletons, similarity.percent
        ),
        nodes.rows,
        similarity,
    )
    node_digests = nodes.rows.select("node", "digest")
    digest_pairs = lookup(
        stage(verified.filter("is_linked")).rows,
        node_digests,
        ["node"],
        {"a_": ["node"], "b_": ["other"]},
    )
    ordered_pairs = digest_pairs.selectExpr(
        "least(a_digest, b_digest) AS one",
        "greatest(a_digest, b_digest) AS other",
        "jaccard",
    )
    edges = stage(ordered_pairs).rows
    discard(nodes, probes, postings)
    digest_counts = stage(
        sets.rows.filter("n_shingles > 0").groupBy("digest").count()
    ).rows
    neighbours = edges.selectExpr(
        "stack(2, one, other, other, one) AS (own, digest)"
    ).join(digest_counts, "digest")
    match_counts = (
        digest_counts.selectExpr("digest", "count - 1 AS n")
        .union(neighbours.select("own", "count"))
        .groupBy("digest")
    )
    docs_with_counts = lookup(
        sets.rows, stage(match_counts.agg(F.sum("n").alias("n"))).rows, ["digest"]
    )
    return edges, docs_with_counts.selectExpr(
        "doc_id", "digest", "ifnull(n, 0) AS n_links"
    )


def _assign_components(df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key and ``n_shingles``; rows with words also get their component's ``first`` and ``members``."""
    sets, nodes = _build_sets_and_nodes(df, similarity)
    labels = _label_components(nodes.rows, similarity)
    # Identify each component by the digest of its label node.
    node_digests = nodes.rows.select("node", "digest")
    components = stage(
        lookup(labels, node_digests, ["node"], {"group_": ["label"]})
        .join(node_digests, "node")
        .drop("node", "label")
    )
    members = stage(
        lookup(sets.rows.drop("band", "spare"), components.rows, ["digest"]).selectExpr(
            *ROW_KEY, "n_shingles", "ifnull(group_digest, digest) AS group"
        )
    )
    min_key = F.min(struct(isnull("doc_id").alias("is_last"), *ROW_KEY)).alias("first")
    component_stats = stage(
        members.rows.filter("n_shingles > 0")
        .groupBy("group")
        .agg(min_key, count("*").alias("members"))
    )
    discard(sets, nodes, components)
    return lookup(members.rows, component_stats.rows, ["group"])


def _describe_sets(
    width: int, partition: UniversePartition, batch: pa.RecordBatch
) -> dict:
    """Compute each set's size, 128-bit digest and primary band, and its spare segment count in each of its bands."""
    offsets, hashes = shingle_sets(batch["text"], width)
    sizes = np.diff(offsets)
    set_indices, bands = partition.memberships(sizes)
    spare_segments = partition.segment_counts[bands] - partition.units(
        sizes[set_indices], bands
    )
    return {
        "n_shingles": sizes,
        "digest": [
            xxhash.xxh3_128_digest(set_hashes)
            for set_hashes in np.split(hashes, offsets[1:-1])
        ],
        "band": np.searchsorted(partition.band_limits, sizes),
        "spare": arrays.list_array(
            np.searchsorted(set_indices, np.arange(len(offsets))), spare_segments
        ),
    }


def _build_sets_and_nodes(
    df: DataFrame, similarity: SimilarityConfig
) -> tuple[StagedTable, StagedTable]:
    """Stage per-row set metadata, and a node (id and text) per distinct set with more shared subsets than spare segments."""
    partition = UniversePartition(similarity.percent)

    def extract_subset_keys(
        column: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        segments = partition.split(*shingle_sets(column, similarity.shingle_words))
        return (
            segments.owners,
            arrays.mix64(segments.keys),
            (segments.bands << 32) + segments.numbers,
        )

    describe = partial(_describe_sets, similarity.shingle_words, partition)
    sets = stage(
        derive_columns(
            with_text_hash(df),
            describe,
            "n_shingles BIGINT, digest BINARY, band BIGINT, spare ARRAY<BIGINT>",
        ),
        shingles="ifnull(sum(n_shingles), 0)",
    )
    expected_subsets = (
        sets.totals["shingles"]
        * 5
        * (101 - similarity.percent)
        / (100 + similarity.percent)
    )
    shared_counts = (
        find_shared_key_positions(
            df.withColumn("owner", xxhash64("text")),
            extract_subset_keys,
            expected_subsets,
        )
        .selectExpr("owner AS text_hash", "explode(places) AS place")
        .groupBy("text_hash", shiftright("place", 32).alias("shared_band"))
        .agg(count("*").alias("shared"))
    )
    candidates = stage(
        sets.rows.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(struct(*ROW_KEY, "n_shingles", "band", "spare")).alias("one"))
        .select("digest", "one.*")
        .join(shared_counts, "text_hash")
        .filter("shared > get(spare, int(shared_band - band))")
        .select(*ROW_KEY, "digest", "n_shingles")
        .distinct()
    )
    texts = (
        join_sparse_results(df, candidates.rows)
        .dropDuplicates(["digest"])
        .select("digest", "n_shingles", "text")
    )
    with_bitmaps = derive_columns(
        texts,
        partial(_compute_bitmaps, similarity.shingle_words),
        "bitmap ARRAY<BIGINT>",
        drop=(),
    )
    nodes = stage(with_bitmaps.withColumn("node", monotonically_increasing_id()))
    candidates.discard()
    return sets, nodes


def _compute_bitmaps(width: int, batch: pa.RecordBatch) -> dict:
    offsets, hashes = shingle_sets(batch["text"], width)
    n_bits = 64 * _BITMAP_WORDS
    bit_indices = arrays.sizes_to_run_ids(np.diff(offsets)) * n_bits + (
        hashes % np.uint64(n_bits)
    ).view(np.int64)
    bitmap_words = np.packbits(
        np.bincount(bit_indices, minlength=batch.num_rows * n_bits) & 1
    ).view(np.int64)
    return {
        "bitmap": arrays.list_array(
            np.arange(batch.num_rows + 1) * _BITMAP_WORDS, bitmap_words
        )
    }


def _build_inverted_index(
    nodes: DataFrame, similarity: SimilarityConfig
) -> tuple[StagedTable, StagedTable]:
    """Return the posting lists that each ``node`` probes, and the nodes in each probed ``list``."""
    index = _index(nodes, similarity)
    probes = stage(_allocate_probes(index.rows))
    entries = index.rows.selectExpr("key ^ bigint(is_deletion) AS list", "node")
    # A node with no probes cannot match any other node.
    for join_key in ("list", "node"):
        entries = entries.join(probes.rows.select(join_key).distinct(), join_key)
    postings = stage(entries)
    index.discard()
    return probes, postings


def _label_components(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` that has at least one match."""
    probes, postings = _build_inverted_index(nodes, similarity)
    # A higher total probe cost means the node is more representative of its cluster.
    weights = stage(probes.rows.groupBy("node").agg(F.sum("cost").alias("weight")))
    pivots = (
        postings.rows.join(weights.rows, "node")
        .groupBy("list")
        .agg(expr("max(struct(weight, node)) AS pivot"))
    )
    pivot_pairs = probes.rows.join(pivots, "list").selectExpr(
        "node", "pivot.node AS other", "pivot"
    )
    pivot_results = stage(
        _verify_pairs(pivot_pairs.filter("node != other").distinct(), nodes, similarity)
    )
    leaders = stage(
        weights.rows.selectExpr("node", "struct(weight, node) AS pivot")
        .union(pivot_results.rows.filter("is_linked").select("node", "pivot"))
        .groupBy("node")
        .agg(F.max("pivot").alias("leader"))
        .join(nodes.select("node", "n_shingles", "bitmap"), "node")
    )
    candidates = _find_cross_component_candidates(
        probes.rows, postings.rows, leaders.rows, similarity.percent
    )
    verified = _verify_pairs(
        candidates.join(pivot_results.rows, ["node", "other"], "left_anti"),
        nodes,
        similarity,
    )
    edges = stage(
        verified.unionByName(pivot_results.rows.drop("pivot"))
        .filter("is_linked")
        .select("node", "other")
    )
    labels = component_labels(edges.rows)
    discard(probes, weights, postings, pivot_results, leaders, edges)
    return labels


def _index(nodes: DataFrame, similarity: SimilarityConfig) -> StagedTable:
    """Index the subset and deletion signatures that can match another, with the count of each kind per ``key``."""

    def build_entries(are_deletions: bool) -> DataFrame:
        signatures = nodes.select("node", "text").mapInArrow(
            partial(
                _generate_signatures,
                similarity.shingle_words,
                UniversePartition(similarity.percent),
                are_deletions,
            ),
            "key BIGINT, node BIGINT, band BIGINT, segment BIGINT, spare_units BIGINT",
        )
        return signatures.withColumn("is_deletion", lit(are_deletions))

    subsets = stage(build_entries(False))
    deletions = stage(
        build_entries(True).join(
            subsets.rows.select("key").distinct(), "key", "left_semi"
        )
    )
    entries = subsets.rows.unionByName(deletions.rows)
    count_exprs = expr("count_if(NOT is_deletion) AS subsets"), expr(
        "count_if(is_deletion) AS deletions"
    )
    key_counts = stage(
        entries.groupBy("key").agg(*count_exprs).filter("subsets + deletions > 1")
    )
    index = stage(lookup(entries, key_counts.rows, ["key"], how="inner"))
    discard(subsets, deletions, key_counts)
    return index


def _generate_signatures(
    width: int,
    partition: UniversePartition,
    are_deletions: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        offsets, hashes = shingle_sets(batch["text"], width)
        segments = partition.split(offsets, hashes)
        required_units = partition.units(
            np.diff(offsets)[segments.owners], segments.bands
        )
        subsets = pa.record_batch(
            {
                "node": batch["node"].take(segments.owners),
                "band": segments.bands,
                "segment": segments.numbers,
                "spare_units": 2 * partition.segment_counts[segments.bands]
                - required_units,
            }
        )
        if are_deletions:
            yield subsets.take(segments.token_subsets).add_column(
                0, "key", segments.deletion_keys().view(np.int64)
            )
        else:
            yield subsets.add_column(0, "key", segments.keys.view(np.int64))


def _allocate_probes(index: DataFrame) -> DataFrame:
    """Greedily allocate units to minimise cost, and return the ``list`` and ``cost`` of each probe per ``node``.

    The cost of a segment's first unit is the number of other identical subsets. The cost of its second is the number
    of deletions equal to its subset plus subsets equal to one of its deletions. Each node skips its ``spare_units``
    most expensive units; zero-cost units need no probe.
    """
    costs = index.groupBy("node", "band", "spare_units", "segment").agg(
        expr("sum(if(is_deletion, 0, subsets - 1)) AS equal"),
        expr("sum(if(is_deletion, subsets, deletions)) AS one_off"),
    )
    units = costs.selectExpr(
        "*", "stack(2, 1, equal, 2, greatest(equal, one_off)) AS (unit, cost)"
    ).filter("cost > 0")
    cost_desc_window = Window.partitionBy("node", "band").orderBy(
        desc("cost"), desc("unit"), "segment"
    )
    allocations = (
        units.withColumn("place", F.row_number().over(cost_desc_window))
        .filter("place > spare_units")
        .groupBy("node", "band", "segment")
        .agg(F.max("unit").alias("units"))
    )
    probes_expr = """stack(2,
        key, if(is_deletion, if(units = 2, subsets, 0), subsets - 1),
        key ^ 1L, if(is_deletion OR units = 1, 0, deletions)) AS (list, cost)"""
    return (
        index.join(allocations, ["node", "band", "segment"])
        .selectExpr("node", probes_expr)
        .filter("cost > 0")
    )


def _find_cross_component_candidates(
    probes: DataFrame, postings: DataFrame, leaders: DataFrame, percent: int
) -> DataFrame:
    """Return candidate pairs ``(node, other)`` that have different leaders and pass the size and bitmap filters.

    A match can be found from either side, so only the side with the smaller leader needs to probe.
    """
    postings = postings.select("list", "node").join(leaders, "node")
    max_leaders = postings.groupBy("list").agg(F.max("leader").alias("greatest"))
    active_probes = (
        probes.join(leaders, "node")
        .join(max_leaders, "list")
        .filter("leader < greatest")
    )
    hamming_distance = " + ".join(
        f"bit_count(own.bitmap[{word}] ^ other.bitmap[{word}])"
        for word in range(_BITMAP_WORDS)
    )
    is_candidate = expr(f"""own.list = other.list AND own.leader < other.leader
        AND greatest({hamming_distance}, abs(own.n_shingles - other.n_shingles)) * {100 + percent}
            <= (own.n_shingles + other.n_shingles) * {100 - percent}""")
    pairs = active_probes.alias("own").join(postings.alias("other"), is_candidate)
    return pairs.selectExpr("own.node AS node", "other.node AS other").distinct()


def _verify_pairs(
    pairs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``is_linked`` and ``jaccard`` to pairs ``(node, other)``."""
    texts = nodes.select("node", "text")
    text_pairs = pairs.join(texts, "node").join(
        texts.toDF("other", "other_text"), "other"
    )
    compare = partial(_compare_texts, similarity)
    return derive_columns(
        text_pairs,
        compare,
        "is_linked BOOLEAN, jaccard DOUBLE",
        drop=("text", "other_text"),
    )


def _compare_texts(similarity: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    @lru_cache(maxsize=4)
    def extract_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(similarity.shingle_words, len(words)))
                ),
                strict=False,
            )
        )

    shingle_columns = (
        map(extract_shingles, batch[name].cast(pa.binary()).to_pylist())
        for name in ("text", "other_text")
    )
    overlap, total = np.array(
        [
            (len(left & right), len(left) + len(right))
            for left, right in zip(*shingle_columns, strict=True)
        ]
    ).T
    return {
        "is_linked": 100 * overlap >= similarity.percent * (total - overlap),
        "jaccard": overlap / (total - overlap),
    }
