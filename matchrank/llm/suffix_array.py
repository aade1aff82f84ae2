"""Distributed suffix sorting using the difference cover {1, 2} modulo 3.

This is DC3 (Kärkkäinen and Sanders, 2003) using sample sort throughout, following Kulla and Sanders (2007):

1. Sort the symbol triples at positions 1 and 2 modulo 3, and use each triple's rank as its lexicographic name.
2. Recursively sort the suffixes of the string of names. These correspond to the sample suffixes.
3. Merge in the non-sample suffixes. Any two suffixes both reach sample positions within two symbols.

A level's names cover three times as many bytes as its parent's, so the recursion ends as soon as a triple covers
the requested depth. A first-level symbol is two bytes, which saves a level: the suffixes at even and odd byte
offsets form two strings that are sorted together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa

from matchrank.llm import arrays
from matchrank.llm.blocks import (
    BucketResponses,
    Block,
    Columns,
    BucketQuery,
    merge_responses,
    query_buckets,
    get_query_bucket_count,
    read_blocks,
)
from matchrank.llm.exchange import RecordLayout, unpack_messages, min_byte_width
from matchrank.llm.staging import StagedTable

_SAMPLES_PER_BUCKET = 32

# Minimum number of files to sample splitters from. Blocks are hash-partitioned, so any file is representative.
_SAMPLED_FILES = 8

# Above this bucket count, buckets are processed in shards with about this many record bytes per byte of text.
_BUCKET_COUNT_THRESHOLD = 128
_SHARD_SIZE_FACTOR = 8.5


@dataclass(frozen=True)
class SuffixVisitor:
    """Callbacks that process the suffix array.

    ``payload`` returns columns of the given ``widths`` for the suffixes at given byte offsets in a block. ``visit``
    receives them for one sorted range of the suffix array and returns a response per suffix and the range's metadata.
    """

    widths: tuple[int, ...]
    payload: Callable[[Block, np.ndarray], Columns]
    visit: Callable[[Columns], tuple[np.ndarray, Sequence[int]]]
    answer_type: str


def visit_suffixes(
    blocks: StagedTable, n_bytes: int, depth: int, visitor: SuffixVisitor
) -> tuple[StagedTable, BucketResponses]:
    """Sort the suffixes of ``blocks``, which hold ``n_bytes`` of ``text``, and apply ``visitor`` to them.

    The ``wanted`` bitmask selects the suffixes to sort; each must have ``depth`` bytes within its block. The order of
    suffixes with the same first ``depth`` bytes is unspecified. The returned blocks supersede the input. Response
    buckets are consecutive ranges of the suffix array, and :func:`byte_positions` maps element indices to byte offsets.
    """
    # A very short block can contain more padding than data.
    top_level = _RecursionLevel(
        n_bytes, rank_bytes=min_byte_width(max(2 * n_bytes, 1 << 24))
    )
    blocks = _rank_samples(blocks, top_level, depth)
    return blocks, _merge_suffixes(blocks, top_level, visitor)


def byte_positions(text_length: int, element_indices: np.ndarray) -> np.ndarray:
    """Map the final merge's ``element_indices`` to suffix start offsets in a text of ``text_length`` bytes."""
    even, odd = (np.arange(start, text_length, 2, dtype=np.int32) for start in (0, 1))
    return _split_by_residue([even, odd]).take(element_indices)


@dataclass(frozen=True)
class _RecursionLevel:
    """The string at one recursion level, represented in each block as three rows, one per position modulo 3.

    As long as three symbols fit into one integer, that integer is the triple's name and nothing has to be stored.
    Otherwise the names are stored in the blocks' ``column``.
    """

    n_bytes: int
    rank_bytes: int
    number: int = 0
    symbol_bytes: int = 2
    above: _RecursionLevel | None = None
    column: str = "text"

    @property
    def length(self) -> int:
        """The approximate number of symbols across all blocks."""
        return math.ceil(self.n_bytes * (2 / 3) ** self.number)

    def below(self, symbol_bytes: int, column: str = "text") -> _RecursionLevel:
        """Return the next level, whose string is the names of the triples at 1 modulo 3 followed by those at 2."""
        return replace(
            self,
            number=self.number + 1,
            symbol_bytes=symbol_bytes,
            above=self,
            column=column,
        )

    def symbols(self, block: Block) -> np.ndarray:
        """Return the block's symbols at this level."""
        if self.column != "text":
            return _split_by_residue(
                RecordLayout((self.symbol_bytes,)).unpack(block[self.column])
            )
        if self.above:
            names, *remaining_columns = self.above.triples(block, (1, 2))
            names = names.astype(np.uint64)
            for symbols in remaining_columns:
                names <<= np.uint64(8 * self.above.symbol_bytes)
                names |= symbols
            return _split_by_residue([names])
        pairs = block["text"].astype(np.uint16) << 8
        pairs[:-1] |= block["text"][1:]
        return _split_by_residue([pairs[0::2], pairs[1::2]])

    def triples(self, block: Block, residues: Sequence[int]) -> Columns:
        """Return the symbol triple starting at each position with one of the given ``residues``."""
        symbols = self.symbols(block)
        return [
            np.concatenate(
                [_row_at_offset(symbols, residue + step) for residue in residues]
            )
            for step in range(3)
        ]

    def wanted(self, block: Block) -> np.ndarray:
        """Return a mask of the suffixes that need a rank."""
        if self.above:
            return _split_by_residue(self.above.wanted_samples(block))
        is_selected = np.unpackbits(block["wanted"], count=len(block["text"])).view(
            bool
        )
        return _split_by_residue([is_selected[0::2], is_selected[1::2]])

    def wanted_samples(self, block: Block) -> np.ndarray:
        """Return a mask of the sample suffixes that need a rank: those up to two symbols after a selected suffix."""
        mask0, mask1, mask2 = self.wanted(block)
        return np.stack([np.roll(mask2, 1) | mask0 | mask1, mask0 | mask1 | mask2])

    def sample_ranks(self, block: Block) -> np.ndarray:
        """Return the ranks that the next level assigned to the suffixes at 1 and 2 modulo 3."""
        is_ranked, (stored_ranks,) = self.wanted_samples(block), RecordLayout(
            (self.rank_bytes,)
        ).unpack(block["ranks"])
        ranks = np.zeros(is_ranked.shape, stored_ranks.dtype)
        ranks[is_ranked] = stored_ranks
        return ranks


def _split_by_residue(parts: Columns) -> np.ndarray:
    """Concatenate and zero-pad ``parts``, then split the result into one row per position modulo 3."""
    padding = np.zeros(-sum(map(len, parts)) % 3 + 3, parts[0].dtype)
    return np.ascontiguousarray(np.concatenate([*parts, padding]).reshape(-1, 3).T)


def _row_at_offset(rows: np.ndarray, offset: int) -> np.ndarray:
    """Return the values ``offset`` positions after each multiple of three."""
    return rows[offset] if offset < 3 else np.roll(rows[offset - 3], -1)


def _rank_samples(
    blocks: StagedTable, level: _RecursionLevel, depth: int
) -> StagedTable:
    """Add the ``ranks`` of the sample suffixes of ``level`` to the blocks by naming their triples and sorting the names."""
    if 3 * level.symbol_bytes <= 8:
        next_level = level.below(3 * level.symbol_bytes)
    else:
        next_level = level.below(level.rank_bytes, f"names{level.number}")
        blocks = _name_triples(blocks, level, next_level.column)
    if 2 * 3 ** (next_level.number + 1) >= depth:
        # Three names cover the depth, so sorting their triples also sorts the suffixes.
        responses = _sort_triples(
            blocks,
            next_level,
            (0, 1, 2),
            next_level.wanted,
            lambda keys: _ranks_from_order(arrays.radix_argsort(*keys)),
        )
    else:
        blocks = _rank_samples(blocks, next_level, depth)
        responses = _merge_suffixes(blocks, next_level)
    bucket_offsets = arrays.sizes_to_offsets(
        [
            responses.notes.get(bucket, [0])[0]
            for bucket in range(responses.inquiry.buckets)
        ]
    )

    def pack_global_ranks(
        block: Block,
        element_indices: np.ndarray,
        buckets: np.ndarray,
        local_ranks: np.ndarray,
    ) -> np.ndarray:
        is_selected = next_level.wanted(block)
        global_ranks = np.empty(
            is_selected.shape, np.min_scalar_type(bucket_offsets[-1])
        )
        global_ranks.put(element_indices, bucket_offsets.take(buckets) + local_ranks)
        return RecordLayout((level.rank_bytes,)).pack(
            [np.column_stack(global_ranks)[np.column_stack(is_selected)]]
        )

    excluded_columns = {"block", "ranks", next_level.column} - {"text"}
    return merge_responses(
        blocks,
        responses,
        [name for name in blocks.rows.columns if name not in excluded_columns],
        "ranks",
        pack_global_ranks,
    )


def _name_triples(
    blocks: StagedTable, level: _RecursionLevel, column: str
) -> StagedTable:
    """Store each sample triple's lexicographic name (its dense rank) in ``column``."""

    def assign_local_names(triples: Columns) -> tuple[np.ndarray, list[int]]:
        order = arrays.radix_argsort(*triples)
        local_names = np.empty(len(triples[0]), np.uint32)
        local_names[order] = (
            np.cumsum(
                arrays.run_start_mask(*(symbols.take(order) for symbols in triples))
            )
            - 1
        )
        return local_names, [
            local_names[order[-1]] + 1,
            *(symbols[row] for row in order[[0, -1]] for symbols in triples),
        ]

    def pack_global_names(
        _block: Block,
        element_indices: np.ndarray,
        buckets: np.ndarray,
        local_names: np.ndarray,
    ) -> np.ndarray:
        global_names = np.empty(len(element_indices), np.min_scalar_type(n_names))
        global_names[element_indices] = bucket_offsets.take(buckets) + local_names
        return RecordLayout((level.rank_bytes,)).pack([global_names])

    responses = _sort_triples(blocks, level, (1, 2), None, assign_local_names)
    bucket_offsets, n_names, previous_max = (
        np.zeros(responses.inquiry.buckets, np.int64),
        0,
        None,
    )
    for bucket, (count, *boundary_symbols) in responses.notes.items():
        # A very frequent triple can span buckets and must get the same name in each.
        bucket_offsets[bucket] = n_names - (boundary_symbols[:3] == previous_max)
        n_names, previous_max = (
            int(bucket_offsets[bucket]) + count,
            boundary_symbols[3:],
        )
    return merge_responses(
        blocks, responses, blocks.rows.columns[1:], column, pack_global_names
    )


def _sort_triples(
    blocks: StagedTable,
    level: _RecursionLevel,
    residues: Sequence[int],
    get_mask: Callable | None,
    process_bucket: Callable,
) -> BucketResponses:
    """Range-partition the selected triples and process each bucket. Block ids break ties so hot keys can be split."""

    def get_sort_keys(block: Block) -> tuple[Columns, np.ndarray]:
        triples = level.triples(block, residues)
        is_selected = (
            get_mask(block).ravel() if get_mask else np.ones(len(triples[0]), bool)
        )
        return [
            *triples,
            np.broadcast_to(np.uint64(block["block"]), len(is_selected)),
        ], is_selected

    def partition_block(
        block: Block, shard: range
    ) -> tuple[np.ndarray, np.ndarray, Columns]:
        columns, is_selected = get_sort_keys(block)
        is_routed, indices, buckets = _route_to_buckets(
            splitters, columns, is_selected, shard
        )
        return is_routed, buckets, [symbols.take(indices) for symbols in columns[:3]]

    n_records = level.length * len(residues) // 3
    splitters = _compute_splitters(blocks, n_records, get_sort_keys, 4)
    layout = RecordLayout((level.symbol_bytes,) * 3)
    return query_buckets(
        blocks,
        BucketQuery(
            len(splitters[0]) + 1,
            _shard_count(level, splitters, n_records, layout),
            layout,
            partition_block,
            process_bucket,
        ),
    )


def _merge_suffixes(
    blocks: StagedTable, level: _RecursionLevel, visitor: SuffixVisitor | None = None
) -> BucketResponses:
    """Merge the sample and non-sample suffixes. Return the visitor's responses, or per-bucket ranks without a visitor.

    The splitters are suffixes at 1 modulo 3. Sample suffixes are compared with them by rank, and non-sample
    suffixes by their first symbol and the rank of the following suffix.
    """

    def get_splitter_keys(block: Block) -> tuple[Columns, np.ndarray]:
        ranks1, ranks2 = level.sample_ranks(block)
        return [ranks1, level.symbols(block)[1], ranks2], level.wanted(block)[1]

    def partition_block(
        block: Block, shard: range
    ) -> tuple[np.ndarray, np.ndarray, Columns]:
        symbols, is_selected, (ranks1, ranks2) = (
            level.symbols(block),
            level.wanted(block),
            level.sample_ranks(block),
        )
        routed = []
        for residue, (first_rank, second_rank) in enumerate(
            [(ranks1, ranks2), (ranks1, ranks2), (ranks2, np.roll(ranks1, -1))]
        ):
            splitters, keys = (
                ([rank_splitters], [first_rank])
                if residue
                else (symbol_splitters, [symbols[0], first_rank])
            )
            is_routed, indices, buckets = _route_to_buckets(
                splitters, keys, is_selected[residue], shard
            )
            second_symbol = (
                np.zeros(len(indices), symbols.dtype)
                if residue == 1
                else _row_at_offset(symbols, residue + 1).take(indices)
            )
            columns = (
                second_symbol,
                symbols[residue].take(indices),
                first_rank.take(indices),
                second_rank.take(indices),
            )
            routed.append(
                (is_routed, buckets, np.full(len(indices), residue, np.uint8), *columns)
            )
        is_routed, buckets, *columns = map(np.concatenate, zip(*routed, strict=True))
        payload = (
            visitor.payload(
                block, byte_positions(len(block["text"]), np.flatnonzero(is_routed))
            )
            if visitor
            else []
        )
        return is_routed, buckets, [*columns, *payload]

    def process_bucket(records: Columns) -> tuple[np.ndarray, Sequence[int]]:
        order = _merged_order(*records[:5])
        if not visitor:
            return _ranks_from_order(order)
        responses = np.empty(len(order), visitor.answer_type)
        responses[order], metadata = visitor.visit(
            [column.take(order) for column in records[5:]]
        )
        return responses, metadata

    rank_splitters, *symbol_and_rank = _compute_splitters(
        blocks, level.length, get_splitter_keys, 3
    )
    symbol_splitters = _sorted_rows(symbol_and_rank)
    widths = (
        1,
        level.symbol_bytes,
        level.symbol_bytes,
        level.rank_bytes,
        level.rank_bytes,
    )
    layout = RecordLayout((*widths, *visitor.widths) if visitor else widths)
    n_shards = _shard_count(level, symbol_splitters, level.length, layout)
    response_dtype = visitor.answer_type if visitor else "<u4"
    return query_buckets(
        blocks,
        BucketQuery(
            len(rank_splitters) + 1,
            n_shards,
            layout,
            partition_block,
            process_bucket,
            response_dtype,
        ),
    )


def _merged_order(
    residue: np.ndarray,
    second_symbol: np.ndarray,
    first_symbol: np.ndarray,
    first_rank: np.ndarray,
    second_rank: np.ndarray,
) -> np.ndarray:
    """Argsort a bucket's suffixes using their first two symbols and the ranks at their first two sample positions."""
    mod0, mod1, mod2 = (np.flatnonzero(residue == value) for value in range(3))
    mod01 = np.append(mod0, mod1)
    mod02 = np.append(mod0, mod2)
    mod12 = np.append(mod1, mod2)
    order01 = arrays.radix_argsort(
        first_symbol.take(mod01),
        np.append(first_rank.take(mod0), second_rank.take(mod1)),
    )
    order02 = arrays.radix_argsort(
        first_symbol.take(mod02), second_symbol.take(mod02), second_rank.take(mod02)
    )
    samples_before = np.zeros(len(mod0), np.int64)
    for order in (order02, order01):
        positions = np.flatnonzero(order < len(mod0))
        order0 = order.take(positions)
        samples_before[order0] += positions - np.arange(len(mod0))
    # Suffixes that are equal up to the full depth may compare either way, so the counts may not be monotonic.
    positions = np.maximum.accumulate(samples_before.take(order0)) + np.arange(
        len(mod0)
    )
    merged = np.empty(len(residue), np.int64)
    is_free = np.ones(len(residue), bool)
    merged[positions], is_free[positions] = mod0.take(order0), False
    merged[np.flatnonzero(is_free)] = mod12.take(
        arrays.radix_argsort(first_rank.take(mod12))
    )
    return merged


def _ranks_from_order(order: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Build a bucket response: each record's rank in ``order``, with the record count as metadata."""
    ranks = np.empty(len(order), np.uint32)
    ranks[order] = np.arange(len(order), dtype=np.uint32)
    return ranks, [len(order)]


def _shard_count(
    level: _RecursionLevel, splitters: Columns, n_records: int, layout: RecordLayout
) -> int:
    if len(splitters[0]) < _BUCKET_COUNT_THRESHOLD:
        return 1
    return math.ceil(
        n_records * layout.dtype.itemsize / (_SHARD_SIZE_FACTOR * level.n_bytes)
    )


def _compute_splitters(
    blocks: StagedTable, n_records: int, keys: Callable, key_count: int
) -> Columns:
    """Return sorted boundaries that split the selected ``keys`` into even buckets. Sampling affects only load balance."""
    n_buckets = get_query_bucket_count(blocks, n_records)
    layout = RecordLayout((8,) * key_count)
    if n_buckets == 1:
        return [np.empty(0, np.uint64)] * key_count
    files = sorted(blocks.rows.inputFiles())
    sampled_files = files[
        :: min(len(files) // _SAMPLED_FILES or 1, _SAMPLES_PER_BUCKET)
    ]
    rate = min(
        1.0,
        3
        * _SAMPLES_PER_BUCKET
        * n_buckets
        * len(files)
        / (len(sampled_files) * n_records),
    )
    sampled_blocks = blocks.rows.sparkSession.read.schema(blocks.rows.schema).parquet(
        *sampled_files
    )
    sampled_keys = sampled_blocks.mapInArrow(
        partial(_sample_keys, keys, layout, rate), "records BINARY"
    )
    sample = _sorted_rows(unpack_messages(sampled_keys.toArrow(), layout))
    split_indices = np.flatnonzero(
        np.diff(np.arange(len(sample[0])) * n_buckets // max(len(sample[0]), 1))
    )
    return [column[split_indices] for column in sample]


def _sample_keys(
    keys: Callable, layout: RecordLayout, rate: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in read_blocks(batches):
        (columns, is_selected), rng = keys(block), np.random.default_rng(block["block"])
        indices = rng.choice(len(is_selected), rng.binomial(len(is_selected), rate))
        packed_keys = layout.pack(
            [column[indices[is_selected[indices]]] for column in columns]
        )
        yield pa.record_batch({"records": [packed_keys.tobytes()]})


def _sorted_rows(columns: Columns) -> Columns:
    order = arrays.radix_argsort(*columns)
    return [column[order] for column in columns]


def _route_to_buckets(
    splitters: Columns, keys: Columns, is_selected: np.ndarray, shard: range
) -> tuple[np.ndarray, ...]:
    """Return the mask, indices and buckets of the selected rows of ``keys`` whose bucket is in ``shard``."""
    lower_bound, upper_bound = np.concatenate(
        [np.uint64([0]), splitters[0], ~np.uint64([0])]
    )[[shard.start, shard.stop]]
    is_routed = (
        is_selected & (keys[0] >= int(lower_bound)) & (keys[0] <= int(upper_bound))
    )
    indices = np.flatnonzero(is_routed)
    buckets = _count_below(splitters, keys, indices)
    is_outside = (buckets < shard.start) | (buckets >= shard.stop)
    if not is_outside.any():
        return is_routed, indices, buckets
    is_routed[indices[is_outside]] = False
    return is_routed, indices[~is_outside], buckets[~is_outside]


def _count_below(splitters: Columns, keys: Columns, indices: np.ndarray) -> np.ndarray:
    """Count the sorted ``splitters`` that are smaller than each row of ``keys`` at ``indices``.

    Uses a vectorized binary search on the first column, then a second search that breaks ties on the other columns.
    """
    leading_keys = keys[0].take(indices)
    n_steps = len(splitters[0]).bit_length()
    bounds = np.full(1 << n_steps, np.iinfo(leading_keys.dtype).max, leading_keys.dtype)
    bounds[: len(splitters[0])] = splitters[0]
    counts = np.zeros(len(indices), np.int64)
    for step in reversed(range(n_steps)):
        is_above = bounds[(1 << step) - 1 :: 2 << step].take(counts) < leading_keys
        counts += counts
        counts += is_above
    if len(keys) == 1:
        return counts
    tied = np.flatnonzero(
        (bounds.take(counts) == leading_keys) & (counts < len(splitters[0]))
    )
    low = counts[tied]
    high = np.searchsorted(splitters[0], splitters[0], "right")[low]
    while len(tied):
        middle = (low + high) >> 1
        rows = indices[tied]
        is_smaller = np.zeros(len(tied), bool)
        for splitter_column, key_column in zip(
            splitters[:0:-1], keys[:0:-1], strict=True
        ):
            splitter = splitter_column[middle]
            key = key_column[rows]
            is_smaller = (splitter < key) | ((splitter == key) & is_smaller)
        low = np.where(is_smaller, middle + 1, low)
        high = np.where(is_smaller, high, middle)
        counts[tied] = low
        unresolved = np.flatnonzero(low < high)
        tied = tied[unresolved]
        low = low[unresolved]
        high = high[unresolved]
    return counts
