"""SentencePiece encoding using a relational lattice (based on Kudo, 2018), and decoding.

Each distinct word in the corpus is segmented once, in SQL: its substrings are joined to the piece table, the edges
are grouped by word, and ``aggregate`` runs Viterbi over them. The token ids are then mapped back to the documents.
Ids for the most frequent words are broadcast, up to a size limit, and the rest are looked up with a join.

A BPE model has no likelihoods to sum. Instead, :mod:`matchrank.llm.piece_merges` determines which transitions are
valid, and the longest valid edge is selected at each position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, sha2, struct

from matchrank.llm import arrays
from matchrank.llm.documents import (
    ROW_KEY,
    join_results,
    select_id_and_text,
    with_text_hash,
)
from matchrank.llm.piece_merges import merge_conditions
from matchrank.llm.piece_model import PieceModel, WordSplitter
from matchrank.llm.staging import StagedTable, settings, stage
from matchrank.llm.texts import SLICE_BYTES, derive_columns, slice_batches

DICTIONARY_BYTES = 32_000_000

_WORDS_PER_TASK = 30_000
_MAX_BUFFERED_WORDS = 1_000_000

# Each edge is packed into a BIGINT, which Spark groups, sorts and aggregates much faster than a struct. Layout from
# the high bits: end position (9 bits), cost (28), 64 minus length (6), piece id (20, all ones if there is no id).
_STOP = 54
_COST = 26
_LENGTH = 20
_NO_ID = (1 << 20) - 1
_COST_UNITS = 1 << 16

# The Viterbi fold is quadratic in word length, so longer words are processed in windows of this many characters.
# Windows overlap by the maximum edge lookback, and each inherits the overlapping states from the previous window.
_WINDOW, _CARRIED = 511, 64
_STRIDE = _WINDOW + 1 - _CARRIED

# Edges are sorted by end position. ``best[n]`` is the last edge of the lowest-cost path to n, with the path cost
# replacing the end and cost fields. Each edge either appends the next position or is a candidate for the current one.
_PREVIOUS_STATE = (
    f"best[int(shiftright(edge, {_STOP}) + (shiftright(edge, {_LENGTH}) & 63)) - 64]"
)
_CANDIDATE_STATE = (
    f"({_PREVIOUS_STATE} & {-1 << _COST}L) + (edge & {(1 << _STOP) - 1}L)"
)
_VITERBI = f"""aggregate({{steps}}, {{start}}, (best, edge) -> CASE
    WHEN size(best) = shiftright(edge, {_STOP}) THEN array_append(best, {_CANDIDATE_STATE})
    WHEN {_CANDIDATE_STATE} < element_at(best, -1) THEN array_append(slice(best, 1, size(best) - 1), {_CANDIDATE_STATE})
    ELSE best END)"""

# A BPE edge stores its length and piece number in the cost field. Its guard is packed to sort in the same order:
# end position (9 bits), length (8), lookback distance (6), and the size (20) and start (20) of the piece number range.
_GUARD_LENGTH, _BACK, _RANGE = 46, 40, 20
_ZIPPED_STEPS = "cast(arrays_zip({steps}.edges, {steps}.guards) AS ARRAY<STRUCT<edges: BIGINT, guards: BIGINT>>)"
_LOOKBACK_STATE = f"element_at(best, -1 - int(shiftright(step.guards, {_BACK}) & 63))"
_GUARDED_VITERBI = f"""aggregate({{steps}}, {{start}}, (best, step) -> CASE
    WHEN size(best) = shiftright(step.edges, {_STOP}) THEN array_append(best, step.edges)
    WHEN ((shiftright({_LOOKBACK_STATE}, {_COST}) - step.guards) & {_NO_ID})
        <= (shiftright(step.guards, {_RANGE}) & {_NO_ID}) THEN array_append(slice(best, 1, size(best) - 1), step.edges)
    ELSE best END)"""

# Costs carried into the next window are rebased to their minimum, so they cannot overflow however long the word is.
_LAST_STATES = f"slice(element_at(folded, -1), {_STRIDE + 1}, {_CARRIED})"
_REBASED_STATES = f"transform({_LAST_STATES}, state -> state - (array_min({_LAST_STATES}) & {-1 << _COST}L))"
_WINDOWED_VITERBI = """aggregate(
    parts, cast(array() AS ARRAY<ARRAY<BIGINT>>), (folded, part) -> array_append(folded, {fold})
)"""

# A path is an array of the current backtracking position followed by the token ids from that position onward.
_BACKTRACK = f"""aggregate(
    sequence(size({{best}}) - 1, {{first}}, -1),
    array({{last}}),
    (path, stop) -> if(
        stop = path[0],
        flatten(array(
            array(stop + int(shiftright({{best}}[stop], {_LENGTH}) & 63) - 64),
            if({{best}}[stop] & {_NO_ID} = {_NO_ID}, {{unknown}}, array(int({{best}}[stop] & {_NO_ID}))),
            slice(path, 2, size(path))
        )),
        path
    )
)"""

# Backtrack through the windows in reverse order, resuming in each at the position where the later window left off.
_WINDOWED_BACKTRACK = f"""aggregate(
    sequence(size(bests) - 1, 0, -1),
    array(array(size(element_at(bests, -1)) - 1 - {_STRIDE})),
    (paths, _part) -> array_prepend(paths, {{path}}),
    paths -> flatten(transform(paths, path -> slice(path, 2, size(path))))
)"""
_FIRST_STOP = f"if(_part = 0, 1, {_CARRIED})"

_BYTE_FALLBACK = """transform(
    regexp_extract_all(hex(substr({word}, stop, 1)), '..', 0), byte -> array({byte_ids})[int(conv(byte, 16, 10))]
)"""


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return the distinct rows of ``words`` that have a non-empty ``word``, with its token ``ids`` added.

    A BPE model applies its merges. A unigram model selects the most likely segmentation: scores are rounded to 16
    fractional bits, and ties go to the path with the longer last piece. Out-of-vocabulary characters fall back to
    byte ids, or to the unknown id if the model has none. Words can be any length, but all edges of a word are
    collected into one row. The broadcast piece table is as large as the model file.
    """
    longest = pc.max(pc.utf8_length(model.pieces["piece"])).as_py()
    if longest > 64 or len(model.surfaces) > _NO_ID:
        raise ValueError("The model's pieces or ids do not fit into an edge")
    pieces, of_unknown = (
        _build_bpe_edges(model) if model.is_bpe else _build_unigram_edges(model)
    )
    build_lattices = partial(
        _build_lattices, words.sparkSession.createDataFrame(pieces), of_unknown, longest
    )
    short_words = (
        build_lattices(words.filter(F.length("word").between(1, _WINDOW)), "1")
        .withColumn("best", expr(_viterbi_sql(model, "steps", "array(0L)")))
        .withColumn(
            "_path", expr(_backtrack_sql(model, "word", "best", "1", "size(best) - 1"))
        )
        .selectExpr(*words.columns, "slice(_path, 2, size(_path)) AS ids")
    )
    return short_words.unionByName(
        _segment_in_windows(
            words.filter(F.length("word") > _WINDOW), model, build_lattices
        )
    )


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    dictionary_bytes: int = DICTIONARY_BYTES,
    verify: bool = False,
) -> DataFrame:
    """Encode the full text of each row of ``docs`` as token ``ids``. Null or empty text gives an empty array.

    If ``verify`` is set, the ids are decoded in the same pass and ``round_trip`` reports whether the result matches
    the input; otherwise it is null. ``dictionary_bytes`` limits the broadcast size and does not affect the result.
    """
    texts = select_id_and_text(docs)
    sc = docs.sparkSession.sparkContext
    rules = sc.broadcast((model.proto, model.joined_pairs()))
    lexicon = _build_lexicon(texts, model, rules)
    dictionary = sc.broadcast(_serialize_frequent_words(lexicon.rows, dictionary_bytes))
    rare_words = with_text_hash(texts).mapInArrow(
        partial(_extract_rare_words, rules, dictionary),
        "doc_id BIGINT, text_hash BIGINT, place BIGINT, word STRING",
    )
    ordered_ids = expr("sort_array(collect_set(struct(place, ids))).ids AS rare")
    rare_ids = stage(
        rare_words.join(lexicon.rows, "word").groupBy(*ROW_KEY).agg(ordered_ids)
    )
    lexicon.discard()
    assemble = partial(
        _assemble_token_ids, rules, dictionary, _make_decoder(model) if verify else None
    )
    return join_results(texts, rare_ids.rows).mapInArrow(
        assemble, "doc_id BIGINT, ids ARRAY<INT>, round_trip BOOLEAN"
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` and add the result as ``text``, which is the original text after model normalisation.

    Null or empty ids decode to an empty string, and null elements are skipped. Invalid UTF-8 becomes U+FFFD.
    An id outside the model's vocabulary raises an error.
    """
    decode = _make_decoder(model)
    return derive_columns(
        encoded, lambda batch: {"text": decode(batch["ids"])}, "text STRING"
    )


def _build_lattices(
    pieces: DataFrame,
    of_unknown: dict[str, int],
    longest: int,
    words: DataFrame,
    first: str,
) -> DataFrame:
    """Return the distinct rows of ``words`` with ``steps``, the sorted edges ending at or after position ``first``."""
    agg_exprs = [
        expr(
            f"sort_array(collect_list(shiftleft(bigint(_stop), {_STOP}) | ifnull({name}, {value}L))) AS {name}s"
        )
        for name, value in of_unknown.items()
    ]
    return (
        words.withColumn("_stop", expr(f"explode(sequence({first}, length(word)))"))
        .withColumn("_tail", expr(f"right(left(word, _stop), {longest})"))
        .withColumn("_first", expr(f"explode(sequence(1, least(_stop, {longest})))"))
        .join(broadcast(pieces), expr("substr(_tail, _first) = piece"), "left")
        .filter(f"edge IS NOT NULL OR _first = least(_stop, {longest})")
        .groupBy(*words.columns)
        .agg(struct(*agg_exprs).alias("steps"))
    )


def _viterbi_sql(model: PieceModel, steps: str, initial_states: str) -> str:
    """Build SQL that extends ``initial_states`` with the best edge to each position reached by ``steps``."""
    if model.is_bpe:
        return _GUARDED_VITERBI.format(
            steps=_ZIPPED_STEPS.format(steps=steps), start=initial_states
        )
    return _VITERBI.format(steps=f"{steps}.edges", start=initial_states)


def _backtrack_sql(
    model: PieceModel, word: str, best: str, first: str, last: str
) -> str:
    """Build SQL that backtracks from position ``last`` to a position before ``first``."""
    byte_ids = ", ".join(map(str, model.byte_ids))
    fallback_sql = (
        _BYTE_FALLBACK.format(word=word, byte_ids=byte_ids)
        if byte_ids
        else f"array({model.unknown_id})"
    )
    return _BACKTRACK.format(best=best, first=first, last=last, unknown=fallback_sql)


def _segment_in_windows(
    words: DataFrame, model: PieceModel, build_lattices: Callable
) -> DataFrame:
    """Segment long words for :func:`segment_words`, building window lattices in parallel and folding them in order."""
    keyed_words = words.distinct().withColumn("_key", sha2("word", 256))
    windows_sql = f"transform(blocks, (block, at) -> block || ifnull(left(get(blocks, at + 1), {_CARRIED - 1}), ''))"
    windows = (
        keyed_words.selectExpr(
            "_key", f"regexp_extract_all(word, '(?s).{{1,{_STRIDE}}}', 0) AS blocks"
        )
        .selectExpr("_key", f"posexplode({windows_sql}) AS (_part, word)")
        .filter(F.length("word") >= _CARRIED)
        .repartition("_key", "_part")
        .distinct()
    )
    initial_states = f"if(part._part = 0, array(0L), {_LAST_STATES if model.is_bpe else _REBASED_STATES})"
    path_sql = _backtrack_sql(
        model,
        "parts[_part].word",
        "bests[_part]",
        _FIRST_STOP,
        f"paths[0][0] + {_STRIDE}",
    )
    segmented = (
        build_lattices(windows, _FIRST_STOP)
        .groupBy("_key")
        .agg(expr("sort_array(collect_list(struct(_part, word, steps))) AS parts"))
        .withColumn(
            "bests",
            expr(
                _WINDOWED_VITERBI.format(
                    fold=_viterbi_sql(model, "part.steps", initial_states)
                )
            ),
        )
        .selectExpr("_key", f"{_WINDOWED_BACKTRACK.format(path=path_sql)} AS ids")
    )
    return keyed_words.join(segmented, "_key").drop("_key")


def _pack_edge(
    cost: np.ndarray | int, length: np.ndarray | int, piece_id: np.ndarray | int
) -> np.ndarray:
    return np.int64(cost) << _COST | (64 - length) << _LENGTH | piece_id


def _build_unigram_edges(model: PieceModel) -> tuple[pa.Table, dict[str, int]]:
    """Return the packed ``edge`` for each unigram ``piece``, and the default edge for unknown characters."""
    lengths = pc.utf8_length(model.pieces["piece"]).to_numpy()
    scores = model.pieces["score"].to_numpy()
    if not -4000 < model.unknown_score < scores.max() <= 0:
        raise ValueError("The model's scores do not fit into an edge")
    edges = _pack_edge(
        np.rint(-scores * _COST_UNITS), lengths, model.pieces["id"].to_numpy()
    )
    unknown_edge = _pack_edge(round(-model.unknown_score * _COST_UNITS), 1, _NO_ID)
    return pa.table({"piece": model.pieces["piece"], "edge": edges}), {
        "edge": unknown_edge
    }


def _build_bpe_edges(model: PieceModel) -> tuple[pa.Table, dict[str, int]]:
    """Return the packed ``edge`` and ``guard`` for each BPE ``piece``, and the defaults for unknown characters."""
    vocab, ids, scores = (
        model.pieces[name].to_pylist() for name in ("piece", "id", "score")
    )
    pieces, *conditions = zip(
        *merge_conditions(dict(zip(vocab, scores, strict=True))), strict=True
    )
    lengths, numbers, lookback, low, high = np.array(
        [list(map(len, pieces)), *conditions], np.int64
    )
    piece_to_id = dict(zip(vocab, ids, strict=True))
    edges = _pack_edge(
        lengths << _LENGTH | numbers,
        lengths,
        np.array([piece_to_id.get(piece, _NO_ID) for piece in pieces]),
    )
    guards = lengths << _GUARD_LENGTH | lookback << _BACK | (high - low) << _RANGE | low
    return pa.table({"piece": pieces, "edge": edges, "guard": guards}), {
        "edge": _pack_edge(0, 1, _NO_ID),
        "guard": 0,
    }


def _build_lexicon(
    texts: DataFrame, model: PieceModel, rules: Broadcast
) -> StagedTable:
    """Stage a table of each distinct ``word`` with its ``count`` and token ``ids``."""
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_words, rules), "word STRING, count BIGINT"
    )
    word_counts = stage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        words="count(*)",
    )
    # Keep partitions small enough that edges are grouped by hash aggregation, with no shuffle or sort-based fallback.
    repartitioned = word_counts.rows.repartition(
        word_counts.totals["words"] // _WORDS_PER_TASK + 1, "word"
    )
    hash_agg_conf = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            2 * _WORDS_PER_TASK
        )
    }
    with settings(texts.sparkSession, hash_agg_conf):
        lexicon = stage(segment_words(repartitioned, model))
    word_counts.discard()
    return lexicon


def _count_words(
    rules: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    splitter, buffer = WordSplitter(*rules.value), []

    def flush_counts() -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(buffer)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        buffer.clear()
        return totals.rename_columns(
            {"values": "word", "counts_sum": "count"}
        ).to_batches()

    for batch in slice_batches(batches):
        buffer.append(
            pa.RecordBatch.from_struct_array(
                pc.value_counts(splitter.split(batch["text"])[1])
            )
        )
        if sum(map(len, buffer)) > _MAX_BUFFERED_WORDS:
            yield from flush_counts()
    if buffer:
        yield from flush_counts()


def _serialize_frequent_words(lexicon: DataFrame, max_bytes: int) -> bytes:
    """Serialise the most frequent words and their ``ids`` to compressed Arrow, up to ``max_bytes`` uncompressed."""
    bucket = expr("floor(4 * log2(count))")
    size_bytes = expr("sum(octet_length(word) + 4 * size(ids) + 8)")
    bucket_sizes = np.array(
        sorted(lexicon.groupBy(bucket).agg(size_bytes).collect(), reverse=True),
        np.int64,
    ).reshape(-1, 2)
    selected_buckets = bucket_sizes[
        np.cumsum(bucket_sizes[:, 1]) <= max_bytes, 0
    ].tolist()
    frequent_words = (
        lexicon.filter(bucket.isin(selected_buckets)).select("word", "ids").toArrow()
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, frequent_words.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(
            pa.record_batch(
                [column.combine_chunks() for column in frequent_words],
                frequent_words.schema,
            )
        )
    return sink.getvalue().to_pybytes()


def _lookup_words(
    rules: Broadcast, dictionary: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.DictionaryArray, pa.ListArray]]:
    """Yield each batch slice with its word offsets, its words, and the ids of each distinct word (null if rare)."""
    splitter = WordSplitter(*rules.value)
    frequent_words = pa.ipc.open_stream(dictionary.value).read_next_batch()
    for batch in slice_batches(batches, 3 * SLICE_BYTES):
        offsets, words = splitter.split(batch["text"])
        encoded_words = pc.dictionary_encode(words)
        codes = (
            pc.index_in(frequent_words["word"], encoded_words.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        lookup_indices = np.full(len(encoded_words.dictionary), -1)
        matched_indices = np.flatnonzero(codes >= 0)
        lookup_indices[codes.take(matched_indices)] = matched_indices
        yield batch, offsets, encoded_words, frequent_words["ids"].take(
            pa.array(lookup_indices, mask=lookup_indices < 0)
        )


def _rare_word_positions(
    words: pa.DictionaryArray, frequent_ids: pa.ListArray
) -> np.ndarray:
    return np.flatnonzero(
        frequent_ids.is_null().to_numpy(zero_copy_only=False).take(words.indices)
    )


def _extract_rare_words(
    rules: Broadcast, dictionary: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets, words, frequent_ids in _lookup_words(
        rules, dictionary, batches
    ):
        positions = _rare_word_positions(words, frequent_ids)
        row_indices = np.searchsorted(offsets, positions, "right") - 1
        keys = {name: batch[name].take(row_indices) for name in ROW_KEY}
        yield pa.record_batch(
            {
                **keys,
                "place": positions - offsets[row_indices],
                "word": words.take(positions).dictionary_decode(),
            }
        )


def _assemble_token_ids(
    rules: Broadcast,
    dictionary: Broadcast,
    decode: Callable | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, offsets, words, frequent_ids in _lookup_words(
        rules, dictionary, batches
    ):
        rare_ids = batch["rare"].flatten()
        all_ids = pa.concat_arrays([frequent_ids, rare_ids.cast(frequent_ids.type)])
        codes = np.array(words.indices)
        codes[_rare_word_positions(words, frequent_ids)] = len(
            frequent_ids
        ) + np.arange(len(rare_ids))
        ids_per_word = arrays.binary_array(
            all_ids.offsets.to_numpy(), all_ids.values.to_numpy()
        ).take(codes)
        word_offsets, values = arrays.binary_values(ids_per_word, np.int32)
        ids = arrays.list_array(word_offsets[offsets], values)
        round_trip = pa.nulls(len(batch), pa.bool_())
        if decode:
            round_trip = pc.equal(decode(ids), batch["text"].fill_null(""))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}
        )


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    """Return a function that decodes a column of token id lists to text."""
    surfaces = model.surfaces
    dummy_prefix = b" " * model.adds_space

    def decode(ids: pa.Array) -> pa.Array:
        offsets = arrays.sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        byte_offsets, data = arrays.binary_values(surfaces.take(ids.flatten()))
        raw_texts = arrays.binary_array(byte_offsets[offsets], data).to_pylist()
        return pa.array(
            [
                text.removeprefix(dummy_prefix).decode(errors="replace")
                for text in raw_texts
            ],
            pa.string(),
        )

    return decode
