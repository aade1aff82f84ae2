"""Shuffle billions of small records by packing each batch's records into a single row per bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchrank.llm import arrays
from matchrank.llm.texts import slice_batches

# The number of records that a task sorts at a time.
BUCKET_ROWS_SETTING = "spark.matchrank.bucketRows"
DEFAULT_BUCKET_ROWS = 500_000

# Maps a text column to parallel arrays of (row index, key, position).
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class RecordLayout:
    """Binary layout for records of unsigned integers, each truncated to a fixed byte width."""

    widths: tuple[int, ...]

    @cached_property
    def dtype(self) -> np.dtype:
        """The structured dtype of one record. A column whose width is not a power of two spans several fields."""
        return np.dtype(
            [(name, f"<u{size}") for fields in self._parts for name, size, _ in fields]
        )

    def pack(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Pack each row of ``columns`` into an opaque binary record."""
        records = np.empty(len(columns[0]), self.dtype)
        for column, fields in zip(columns, self._parts, strict=True):
            for name, _, shift in fields:
                records[name] = column >> shift if shift else column
        return records.view(f"V{self.dtype.itemsize}")

    def unpack(self, data: np.ndarray) -> list[np.ndarray]:
        """Unpack the record bytes in ``data`` into columns, each with the smallest dtype that fits its width."""
        records, columns = data.view(self.dtype), []
        for width, ((low_field, _, _), *high_fields) in zip(
            self.widths, self._parts, strict=True
        ):
            columns.append(
                records[low_field].astype(np.min_scalar_type(256**width - 1))
            )
            for name, _, shift in high_fields:
                columns[-1] |= records[name].astype(columns[-1].dtype) << shift
        return columns

    @cached_property
    def _parts(self) -> list[list[tuple[str, int, int]]]:
        """The (name, byte size, bit offset) of each column's fields."""
        return [
            [
                (f"{column_index}.{size}", size, 8 * (width % size))
                for size in (1, 2, 4, 8)
                if width & size
            ]
            for column_index, width in enumerate(self.widths)
        ]


def min_byte_width(max_value: int) -> int:
    """Return the number of bytes needed to store integers up to ``max_value``."""
    return max(1, -(-int(max_value).bit_length() // 8))


def bucket_count(df: DataFrame, num_records: float) -> int:
    """Return the bucket count for ``num_records`` records, using the bucket size configured in ``df``'s session."""
    return (
        int(
            num_records
            // int(
                df.sparkSession.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS))
            )
        )
        + 1
    )


def argsort_buckets(buckets: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``buckets``. Downcasting to the smallest dtype lets NumPy use radix sort."""
    return np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )


def pack_messages(buckets: np.ndarray, records: np.ndarray) -> dict[str, pa.Array]:
    """Build the ``bucket`` and ``records`` columns with one row per bucket. ``buckets`` must be sorted ascending."""
    starts = np.flatnonzero(arrays.run_start_mask(buckets))
    packed = arrays.binary_array(np.append(starts, len(buckets)), records)
    return {"bucket": pa.array(buckets[starts].astype(np.int64)), "records": packed}


def unpack_messages(bucket: pa.Table, layout: RecordLayout) -> list[np.ndarray]:
    """Unpack all ``records`` received by a bucket into columns."""
    return layout.unpack(arrays.binary_values(bucket["records"].combine_chunks())[1])


def find_shared_key_positions(
    texts_df: DataFrame, sign: KeyExtractor, expected_keys: float
) -> DataFrame:
    """Return, per ``owner``, the sorted positions (``places``) of keys that also occur in another owner's ``text``.

    ``sign`` extracts the keys. Rows with the same owner must have the same keys, and positions must fit in 40 bits.
    There are no false negatives. Keys are truncated for the shuffle, so about one in several thousand unshared
    keys is a false positive.
    """
    num_buckets = bucket_count(texts_df, expected_keys)
    occurrences_df = texts_df.select("owner", "text").mapInArrow(
        partial(_partition_keys, sign, num_buckets), _MESSAGE_SCHEMA
    )
    shared_df = occurrences_df.groupBy("bucket").applyInArrow(
        lambda bucket: _find_shared_occurrences(bucket, num_buckets), _MESSAGE_SCHEMA
    )
    return shared_df.groupBy("bucket").applyInArrow(
        _group_positions_by_owner, "owner BIGINT, places ARRAY<BIGINT>"
    )


_MESSAGE_SCHEMA = "bucket BIGINT, records BINARY"

# Layouts for a key occurrence (low key bits, position, known-shared flag, owner) and a match (position, owner).
_SIGHTING = RecordLayout((4, 5, 1, 8))
_HIT = RecordLayout((5, 8))

# Extract keys in slices small enough to fit in the CPU cache.
_KEY_SLICE_BYTES = 96 << 10


def _partition_keys(
    sign: KeyExtractor, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending, seen_owners = [], set()
    for batch in slice_batches(batches, _KEY_SLICE_BYTES):
        new_owner_rows = {
            owner: row
            for row, owner in enumerate(batch["owner"].to_pylist())
            if owner not in seen_owners
        }
        seen_owners.update(new_owner_rows)
        row_indices, keys, positions = sign(
            batch["text"].take(np.fromiter(new_owner_rows.values(), np.int64))
        )
        pending.append(
            (
                keys,
                positions,
                np.fromiter(new_owner_rows, np.int64).view(np.uint64)[row_indices],
            )
        )
        if (
            sum(len(keys) for keys, _, _ in pending) + len(seen_owners)
            >= DEFAULT_BUCKET_ROWS
        ):
            yield _pack_occurrences(
                *map(np.concatenate, zip(*pending, strict=True)), buckets
            )
            pending, seen_owners = [], set()
    if pending:
        yield _pack_occurrences(
            *map(np.concatenate, zip(*pending, strict=True)), buckets
        )


def _pack_occurrences(
    keys: np.ndarray, positions: np.ndarray, owners: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack key occurrences into messages, hash-partitioned by key.

    If a key is shared within the batch, one flagged occurrence is sent to its bucket. The rest are already known
    to be shared, so their keys are salted to keep a hot key from skewing a bucket.
    """
    order, is_group_start, is_shared = _group_by_key(
        keys, owners, np.zeros(len(keys), bool)
    )
    known_shared = np.zeros(len(keys), bool)
    known_shared[order[is_shared]] = True
    salted_indices = order[is_shared & ~is_group_start]
    keys[salted_indices] = arrays.mix64(keys[salted_indices] ^ owners[salted_indices])
    return pa.record_batch(
        _partition_by_hash(
            keys, _SIGHTING.pack([keys, positions, known_shared, owners]), buckets
        )
    )


def _find_shared_occurrences(bucket: pa.Table, buckets: int) -> pa.Table:
    """Return the deduplicated occurrences of shared keys as messages partitioned by owner."""
    keys, positions, known_shared, owners = unpack_messages(bucket, _SIGHTING)
    order, _, is_shared = _group_by_key(keys, owners, known_shared > 0)
    owners, positions = _distinct_rows(
        owners[order[is_shared]], positions[order[is_shared]]
    )
    return pa.table(_partition_by_hash(owners, _HIT.pack([positions, owners]), buckets))


def _group_positions_by_owner(bucket: pa.Table) -> pa.Table:
    owners, positions = _distinct_rows(*reversed(unpack_messages(bucket, _HIT)))
    starts = np.flatnonzero(arrays.run_start_mask(owners))
    position_lists = arrays.list_array(
        np.append(starts, len(owners)), positions.view(np.int64)
    )
    return pa.table({"owner": owners[starts].view(np.int64), "places": position_lists})


def _partition_by_hash(
    hashes: np.ndarray, records: np.ndarray, buckets: int
) -> dict[str, pa.Array]:
    bucket_ids = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    order = argsort_buckets(bucket_ids)
    return pack_messages(bucket_ids[order], records.take(order))


def _distinct_rows(*columns: np.ndarray) -> list[np.ndarray]:
    order = arrays.radix_argsort(*columns)
    distinct_indices = order[
        arrays.run_start_mask(*(column[order] for column in columns))
    ]
    return [column[distinct_indices] for column in columns]


def _group_by_key(
    keys: np.ndarray, owners: np.ndarray, known_shared: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group occurrences by key, keeping those that have a duplicate key or are already known to be shared.

    Return their indices in key order, a mask marking the start of each group, and a mask of shared occurrences.
    """
    order = arrays.radix_argsort(keys)
    is_group_start = arrays.run_start_mask(keys[order])
    is_candidate = ~(is_group_start & np.roll(is_group_start, -1)) | known_shared[order]
    order = order[is_candidate]
    is_group_start = is_group_start[is_candidate]
    group_ids = np.cumsum(is_group_start) - 1
    is_shared = np.zeros(len(order), bool)
    is_shared[
        group_ids[
            known_shared[order]
            | (arrays.run_start_mask(owners[order]) & ~is_group_start)
        ]
    ] = True
    return order, is_group_start, is_shared[group_ids]
