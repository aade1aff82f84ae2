"""Large arrays stored as a table of blocks, and the request/response exchange used to sort their elements.

Each block partitions its records into buckets, each bucket computes one response per record, and the responses
are sent back to the blocks. Both directions are shuffles, and a task holds one block or one bucket at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from matchrank.llm import arrays
from matchrank.llm.exchange import (
    RecordLayout,
    bucket_count,
    argsort_buckets,
    pack_messages,
    unpack_messages,
)
from matchrank.llm.staging import StagedTable, discard, stage

# One row of a block table: the block id under "block", and a byte array for every other column.
Block = dict[str, np.ndarray]

# Bounds the size of splitters and summaries, which take a few numbers per bucket. Past this limit, buckets get larger.
MAX_BUCKETS = 1 << 18

Columns = Sequence[np.ndarray]
ColumnBuilder = Callable[[Block, np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_MESSAGE_SCHEMA = "bucket BIGINT, records BINARY, block BIGINT"


@dataclass(frozen=True)
class BucketQuery:
    """Defines the requests that blocks send and how buckets respond to them.

    ``deal`` takes a block and a bucket range. It returns a mask of the elements routed to that range, plus their
    bucket ids and record columns. ``answer`` maps a bucket's columns to one numeric response per record and a short
    list of numbers, the bucket summary. Buckets are processed in ``shares`` passes, with only one on disk at a time.
    """

    buckets: int
    shares: int
    layout: RecordLayout
    deal: Callable[[Block, range], tuple[np.ndarray, np.ndarray, Columns]]
    answer: Callable[[Columns], tuple[np.ndarray, Sequence[int]]]
    answer_type: str = "<u4"

    def share(self, pass_index: int) -> range:
        """Return the range of buckets processed in the given pass."""
        return range(
            self.buckets * pass_index // self.shares,
            self.buckets * (pass_index + 1) // self.shares,
        )


@dataclass(frozen=True)
class BucketResponses:
    """The staged responses to a query, and the summaries (``notes``) of non-empty buckets in bucket order."""

    inquiry: BucketQuery
    tables: list[StagedTable]
    notes: dict[int, list[int]]


def get_query_bucket_count(blocks: StagedTable, num_records: int) -> int:
    """Return the bucket count for a query with ``num_records`` records, capped at ``MAX_BUCKETS``."""
    return min(bucket_count(blocks.rows, num_records), MAX_BUCKETS)


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Yield one block for each row in ``batches``."""
    arrays.enable_memory_reuse()
    for batch in batches:
        data_cols = [name for name in batch.column_names if name != "block"]
        for row, block_id in enumerate(batch["block"].to_numpy()):
            yield {
                "block": block_id,
                **{
                    name: np.frombuffer(batch[name][row].as_buffer(), np.uint8)
                    for name in data_cols
                },
            }


def block_to_batch(block: Block, columns: Iterable[str]) -> pa.RecordBatch:
    """Serialise a block as a single-row batch with the given binary ``columns``."""
    binary_arrays = {
        name: pa.array([block[name].tobytes()], pa.binary()) for name in columns
    }
    return pa.record_batch(
        {"block": pa.array([block["block"]], pa.int64()), **binary_arrays}
    )


def block_schema(columns: Iterable[str]) -> str:
    """Return the DDL schema of a block table with the given binary ``columns``."""
    return ", ".join(["block BIGINT", *[f"{name} BINARY" for name in columns]])


def query_buckets(blocks: StagedTable, inquiry: BucketQuery) -> BucketResponses:
    """Shuffle all records to their buckets and stage the responses."""
    tables = []
    for bucket_range in map(inquiry.share, range(inquiry.shares)):
        requests_df = blocks.rows.mapInArrow(
            partial(_emit_requests, inquiry, bucket_range), _MESSAGE_SCHEMA
        )
        responses_df = requests_df.groupBy("bucket").applyInArrow(
            lambda own: _process_bucket(inquiry, own), f"{_MESSAGE_SCHEMA}, note BINARY"
        )
        tables.append(stage(responses_df, notes="collect_list(note)"))
    summaries = sorted(
        np.frombuffer(summary, "<u8").tolist()
        for table in tables
        for summary in table.totals["notes"]
    )
    return BucketResponses(
        inquiry, tables, {bucket_id: summary for bucket_id, *summary in summaries}
    )


def merge_responses(
    blocks: StagedTable,
    responses: BucketResponses,
    keep_cols: Sequence[str],
    column: str,
    fill: ColumnBuilder,
) -> StagedTable:
    """Stage new blocks with ``keep_cols`` and an added ``column``, then discard the old blocks and the responses.

    ``fill`` computes the new column from the retained ones and each record's element index, bucket id and response.
    """
    response_dfs = [
        table.rows.drop("note").withColumn("share", lit(pass_index))
        for pass_index, table in enumerate(responses.tables)
    ]
    responses_by_block = reduce(DataFrame.union, response_dfs).groupBy("block")
    cogrouped = (
        blocks.rows.select("block", *keep_cols)
        .groupBy("block")
        .cogroup(responses_by_block)
    )
    merge_block = partial(_merge_block_responses, responses.inquiry, column, fill)
    staged = stage(
        cogrouped.applyInArrow(
            lambda row, own: merge_block(row, own), block_schema([*keep_cols, column])
        )
    )
    discard(blocks, *responses.tables)
    return staged


def _emit_requests(
    inquiry: BucketQuery, share: range, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's request messages, plus its element-to-bucket routing metadata under negative bucket ids."""
    for block in read_blocks(batches):
        is_sent, bucket_ids, columns = inquiry.deal(block, share)
        local_bucket_ids = (bucket_ids - share.start).astype(
            np.min_scalar_type(len(share))
        )
        order = argsort_buckets(local_bucket_ids)
        routing_metadata = {
            "bucket": pa.array(
                [-2 * block["block"] - 2, -2 * block["block"] - 1], pa.int64()
            ),
            "records": [np.packbits(is_sent).tobytes(), local_bucket_ids.tobytes()],
        }
        for messages in (
            routing_metadata,
            pack_messages(
                bucket_ids.take(order), inquiry.layout.pack(columns).take(order)
            ),
        ):
            yield pa.record_batch(
                {**messages, "block": np.full(len(messages["bucket"]), block["block"])}
            )


def _process_bucket(inquiry: BucketQuery, bucket: pa.Table) -> pa.Table:
    bucket_id = bucket["bucket"][0].as_py()
    summaries = [None] * len(bucket)
    if bucket_id >= 0:
        responses, summary = inquiry.answer(unpack_messages(bucket, inquiry.layout))
        offsets = (
            arrays.sizes_to_offsets(pc.binary_length(bucket["records"]).to_numpy())
            // inquiry.layout.dtype.itemsize
        )
        packed = arrays.binary_array(
            offsets, responses.astype(inquiry.answer_type, copy=False)
        )
        bucket, summaries[0] = (
            bucket.set_column(1, "records", packed),
            np.array([bucket_id, *summary], "<u8").tobytes(),
        )
    return bucket.append_column("note", pa.array(summaries, pa.binary()))


def _merge_block_responses(
    inquiry: BucketQuery, column: str, fill: ColumnBuilder, row: pa.Table, own: pa.Table
) -> pa.Table:
    (block,), pass_results = read_blocks(row.to_batches()), []
    own = own.sort_by([("share", "ascending"), ("bucket", "ascending")])
    payloads = own["records"].combine_chunks()
    pass_offsets = np.searchsorted(own["share"], range(inquiry.shares + 1))
    for pass_index, (start, end) in enumerate(pairwise(pass_offsets)):
        bucket_range, (sent_bitmap, local_bucket_ids) = (
            inquiry.share(pass_index),
            payloads[start : start + 2].to_pylist(),
        )
        local_bucket_ids = np.frombuffer(
            local_bucket_ids, np.min_scalar_type(len(bucket_range))
        )
        element_indices = np.flatnonzero(
            np.unpackbits(np.frombuffer(sent_bitmap, np.uint8)).view(bool)
        )
        order = argsort_buckets(local_bucket_ids)
        responses = arrays.binary_values(
            payloads[start + 2 : end], inquiry.answer_type
        )[1]
        pass_results.append(
            (
                element_indices.take(order),
                local_bucket_ids.take(order).astype(np.int64) + bucket_range.start,
                responses,
            )
        )
    column_values = fill(block, *map(np.concatenate, zip(*pass_results, strict=True)))
    return row.append_column(column, pa.array([column_values.tobytes()], pa.binary()))
