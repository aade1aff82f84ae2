"""Vectorized extraction of words, lines and shingles from the raw bytes of an Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchrank.llm import arrays

# Process about this much text at a time to keep temporary arrays small.
SLICE_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_HASH_BYTES = 48


def byte_class(members: Iterable[int], negate: bool = False) -> bytes:
    """Build a lookup table that maps bytes in ``members`` to 1 and all others to 0, inverted if ``negate`` is set."""
    member_set = set(members)
    return bytes((value in member_set) != negate for value in range(256))


NOT_SPACE = byte_class(b" \t\n\v\f\r", negate=True)
ALPHANUMERIC = byte_class(
    value for value in range(256) if value > 127 or chr(value).isalnum()
)
CONTINUATION = byte_class(range(0x80, 0xC0))


@dataclass(frozen=True)
class Spans:
    """Ordered ranges of a byte array. Text ``i`` contains the spans from ``offsets[i]`` up to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each span."""
        return arrays.sizes_to_run_ids(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        return hash_spans(self.data, self.starts, self.ends)

    def values(self) -> pa.BinaryArray:
        """Return the bytes of each span."""
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return arrays.binary_array(boundaries, self.data).take(
            np.arange(1, len(boundaries), 2)
        )


class TextBuffer:
    """A text column stored as one contiguous buffer of newline-terminated texts. Nulls are treated as empty."""

    def __init__(self, column: pa.Array, lower: bool = False) -> None:
        """Build the buffer, lowercasing ASCII letters if ``lower`` is set."""
        terminated = pc.binary_join_element_wise(
            column.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.offsets, data = arrays.binary_values(terminated)
        self._raw = data.tobytes().lower() if lower else data.tobytes()
        self.data = np.frombuffer(self._raw, np.uint8)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def mask(self, lookup_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that belong to the given :func:`byte_class`."""
        return np.frombuffer(self._raw.translate(lookup_table), bool)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Group the given byte ranges by text."""
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def words(self, lookup_table: bytes = NOT_SPACE) -> Spans:
        """Split the texts into words, defined as maximal runs of bytes in the given :func:`byte_class`."""
        return self.spans(*arrays.find_true_runs(self.mask(lookup_table)))

    def lines(self) -> Spans:
        """Split the texts on line feeds, keeping empty lines."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return self.spans(np.concatenate([[0], ends + 1])[:-1], ends)


def eight_byte_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian integer, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``. Short spans use a vectorized path, eight bytes at a time."""
    chunks = eight_byte_view(data)
    lengths = ends - starts
    hashes = arrays.mix64(
        (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * arrays.GOLDEN_RATIO_64
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORIZED_HASH_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        hashes[pending] = arrays.mix64(
            hashes[pending]
            + (
                chunks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
        )
        pending = pending[remaining_bytes > 8]
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]]) for i in pending),
        np.uint64,
    )
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive ``hashes``."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for step in range(1, width):
        combined *= arrays.GOLDEN_RATIO_64
        combined += hashes[step : step + n_windows]
    return arrays.mix64(combined)


def byte_window_hashes(data: np.ndarray, width: int, starts: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the ``width``-byte window at each offset in ``starts``."""
    chunks = eight_byte_view(data) & _LOW_BYTE_MASKS[min(width, 8)]
    starts = starts.astype(np.int64)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in sorted({*range(0, width - 7, 8), max(width - 8, 0)}):
        hashes += chunks[offset:].take(starts)
        hashes = arrays.mix64(hashes)
    return hashes


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and sorted hashes of each text's distinct shingles of ``width`` lowercased words.

    A text with fewer than ``width`` words yields a single shingle of all its words; a text without words yields none.
    """
    words = TextBuffer(column, lower=True).words()
    word_counts = words.counts
    padded_offsets = arrays.sizes_to_offsets(np.maximum(word_counts, width))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = (
        words.hashes()
    )
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    shingles = window_hashes(padded_hashes, width)[
        arrays.concat_ranges(padded_offsets[:-1], shingle_counts)
    ]
    offsets = arrays.sizes_to_offsets(shingle_counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_distinct = arrays.run_start_mask(
        shingles, arrays.sizes_to_run_ids(shingle_counts)
    )
    return (
        arrays.sizes_to_offsets(arrays.count_true_by_segment(is_distinct, offsets)),
        shingles[is_distinct],
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` at row boundaries into slices of about ``target_size`` text bytes or list items."""
    arrays.enable_memory_reuse()
    for batch in batches:
        row_sizes = np.full(batch.num_rows, 16, np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
            elif pa.types.is_list(column.type):
                row_sizes += pc.list_value_length(column).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            arrays.run_start_mask(np.cumsum(row_sizes) // target_size)
        )
        for start, length in zip(
            starts, np.diff(starts, append=batch.num_rows), strict=True
        ):
            yield batch.slice(start, length)


def derive_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], dict],
    schema: str,
    drop: Iterable[str] = ("text",),
) -> DataFrame:
    """Apply ``compute`` to each slice of ``df``, appending the columns in ``schema`` and removing those in ``drop``."""
    added_schema = StructType.fromDDL(schema)
    passthrough_fields = [field for field in df.schema if field.name not in drop]
    map_partition = partial(
        _derive_slices,
        compute,
        [field.name for field in passthrough_fields],
        to_arrow_schema(added_schema),
    )
    return df.mapInArrow(
        map_partition, StructType([*passthrough_fields, *added_schema])
    )


def _derive_slices(
    compute: Callable[[pa.RecordBatch], dict],
    kept: list[str],
    added: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        columns = pa.RecordBatch.from_pydict(compute(batch), added).columns
        yield pa.record_batch(
            [*batch.select(kept).columns, *columns], [*kept, *added.names]
        )
