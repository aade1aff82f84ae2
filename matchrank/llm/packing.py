"""Pack document chunks into as few training sequences as possible, without splitting them further."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    crc32,
    expr,
    sort_array,
    struct,
)

from matchrank.filesystem import PathLike
from matchrank.llm.packing_plan import PackingPattern, plan_sequences
from matchrank.llm.staging import stage
from matchrank.llm.token_pieces import tokenize_and_chunk
from matchrank.scaling.ordering import number_rows
from matchrank.sources.tables import create_small_df

SEQUENCE_TOKENS = 2048

_SLOTS_SCHEMA = "length BIGINT, slots ARRAY<STRUCT<first: BIGINT, sequence: BIGINT, offset: BIGINT, each: BIGINT>>"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: PathLike,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize ``docs``, split those longer than ``capacity``, and assign every chunk to a sequence.

    Returns the columns of :func:`tokenize_and_chunk` and :func:`pack_pieces`, plus ``ids_crc32``, a checksum of the
    token ids. The ids themselves are dropped if ``keep_ids`` is false. A null or empty text produces a single
    one-token chunk, and duplicate rows are packed once per occurrence.
    """
    chunks = tokenize_and_chunk(
        docs, tokenizer_file, capacity, eos_token_id
    ).withColumn("ids_crc32", crc32("ids"))
    return pack_pieces(chunks if keep_ids else chunks.drop("ids"), capacity)


def pack_pieces(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add zero-based ``sequence_id`` and ``offset`` columns to rows with ``doc_id``, ``piece`` and ``length``.

    The plan is built from a length histogram with at most ``capacity`` entries. Its size depends only on
    ``capacity``, so it is broadcast. Each chunk is assigned a slot by its row number among chunks of the same length,
    ordered by ``doc_id`` and ``piece``. Row numbers come from a range sort, so any skew in the lengths is tolerated.
    """
    staged = stage(chunks.drop("sequence_id", "offset"))
    length_counts = dict(
        staged.rows.groupBy(expr(f"least(ifnull(length, 0), {capacity + 1})"))
        .count()
        .collect()
    )
    slots = create_small_df(
        chunks.sparkSession,
        _slots_by_length(plan_sequences(length_counts, capacity)),
        _SLOTS_SCHEMA,
    )
    nested = staged.rows.select("length", "doc_id", "piece", struct("*").alias("row"))
    numbered = number_rows(nested, "number", ["doc_id", "piece"], by=["length"])
    staged.discard()
    assigned = (
        numbered.join(broadcast(slots), "length")
        .withColumn(
            "slot", expr("element_at(filter(slots, slot -> slot.first <= number), -1)")
        )
        .withColumn("place", expr("number - slot.first"))
    )
    return assigned.selectExpr(
        "row.*",
        "slot.sequence + place DIV slot.each AS sequence_id",
        "slot.offset + place % slot.each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the chunks' token ``ids`` per ``sequence_id``, and collect their ``offsets`` and ``doc_ids``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids)) AS ids",
            "pieces.offset AS offsets",
            "pieces.doc_id AS doc_ids",
        )
    )


def _slots_by_length(patterns: list[PackingPattern]) -> list[tuple[int, list[dict]]]:
    """Build the slots for each length. A slot takes ``each`` chunks per sequence, starting at row number ``first``."""
    slots = defaultdict(list)
    assigned_counts = Counter()
    sequence_id = 0
    for lengths, repeats in patterns:
        offset = 0
        for length, run in groupby(lengths):
            per_sequence = len(list(run))
            slots[length].append(
                {
                    "first": assigned_counts[length] + 1,
                    "sequence": sequence_id,
                    "offset": offset,
                    "each": per_sequence,
                }
            )
            assigned_counts[length] += per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats
    return list(slots.items())
