"""Block-partitioned graph that shuffles only numeric arrays, for jobs with many iterations or values per team.

Teams are hash-partitioned into blocks, and edges into a 2D grid of cells, with the row determined by the team and
the column by the opponent. A team's value is therefore sent to one column of cells and its sum is aggregated from
one row, regardless of its degree, and the edges of a high-degree team are spread across that row. Routing tables
fix the team order between cells and blocks once. Later iterations shuffle only plain arrays, while the edges and
team state stay in their cached partitions.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, to_json, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from matchrank.scaling.graph import EDGE
from matchrank.scaling.scratch import materialize, shared_folder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Arrays = dict[Hashable, Any]
TeamTransform = Callable[[Arrays], Arrays]

_MIN_CELL_BYTES = 1_000_000
_MAX_CELL_BYTES = 300_000_000
_MIN_CELLS = 4
_BATCHES_PER_CHUNK = 50
_ROWS_PER_CHUNK = 20_000
_STEPS_PER_CHECKPOINT = 8


class Edges:
    """The edges of one cell. Index by name for an edge column; use ``own`` and ``other`` for endpoint values."""

    def __init__(self, arrays: Arrays) -> None:
        self._arrays = arrays

    def __getitem__(self, name: Hashable) -> np.ndarray:
        return self._arrays[name]

    def own(self, name: Hashable) -> np.ndarray:
        """Return the team's value for each edge."""
        return self._received("team_id", name)

    def other(self, name: Hashable) -> np.ndarray:
        """Return the opponent's value for each edge, or 0 if the opponent is not a known team."""
        return self._received("opponent_id", name)

    def _received(self, side: str, name: Hashable) -> np.ndarray:
        values = [
            self._arrays["values", side, block][name]
            for block in self._arrays["keys", side]
        ]
        return np.concatenate([np.zeros(0), *values])[self._arrays["slots", side]]


class BlockGraph:
    """A graph of numeric ``edges`` ``(team_id, opponent_id, ...)`` and ``teams`` state with one row per team.

    Both inputs must be deterministic. List columns are flattened into a single array. ``salt`` offsets an
    edge's cell index to spread out team pairs with very many edges. Lost cache blocks are recomputed from
    the inputs and the last checkpoint. Use the graph as a context manager to unpersist its caches on exit.
    """

    def __init__(
        self, edges: DataFrame, teams: DataFrame, salt: Column | int = 0
    ) -> None:
        self._spark = edges.sparkSession
        shared_folder(self._spark)
        size_bytes = edges.count() * 8 * len(edges.columns)
        cores = self._spark.sparkContext.defaultParallelism
        target_cells = max(
            _MIN_CELLS,
            min(cores, size_bytes // _MIN_CELL_BYTES),
            size_bytes // _MAX_CELL_BYTES,
        )
        grid_width = math.isqrt(target_cells)
        self._parts = target_cells // grid_width * grid_width
        self._id_type = teams.schema["team_id"].dataType
        to_key = to_json if isinstance(self._id_type, StructType) else col
        block_cols = {
            f"{side}_block": pmod(xxhash64(side), lit(self._parts)).cast("int")
            for side in EDGE
        }
        cell = (
            expr(
                f"team_id_block div {grid_width} * {grid_width} + opponent_id_block % {grid_width}"
            )
            + salt
        )
        keyed_edges = edges.withColumns(block_cols).withColumns(
            {side: to_key(side) for side in EDGE}
        )
        self._shuffles: list[RDD] = []
        self._edges = _map_and_persist(
            self._dealt(keyed_edges, cell % self._parts), _build_cell
        )
        teams_rdd = self._dealt(
            teams.withColumn("_key", to_key("team_id")), block_cols["team_id_block"]
        )
        self._state = _map_and_persist(
            teams_rdd.union(self._sent(self._edges, _request_team_keys)), _build_block
        )
        self._reweighed: RDD | None = None
        self._steps = 0

    def __enter__(self) -> BlockGraph:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for cached_rdd in filter(None, (self._edges, self._reweighed, self._state)):
            cached_rdd.unpersist()

    def step(
        self,
        send: TeamTransform | None,
        terms: Callable[[Edges], Iterable[tuple[Hashable, np.ndarray]]],
        update: Callable[[Arrays, Arrays], Arrays],
        metrics_fn: TeamTransform | None = None,
        *,
        prepare: TeamTransform | None = None,
        sides: Sequence[str] = ("opponent_id",),
        edges: RDD | None = None,
    ) -> Arrays:
        """Run one iteration and return the ``metrics_fn`` results for the new state, one element per block.

        ``prepare`` first transforms the team columns. ``send`` then produces the values passed to each edge
        from the endpoints listed in ``sides``. ``terms`` yields named per-edge values, which are summed by team,
        and ``update`` computes new columns from the state and those sums. ``edges`` may come from :meth:`reweigh`.
        """
        cells = self._with_values(edges or self._edges, prepare, send, sides)
        sums = self._sent(cells, partial(_sum_terms, terms))
        prev_state, self._state = self._state, _map_and_persist(
            self._state.union(sums), partial(_update_block, prepare, update)
        )
        self._steps += 1
        if self._steps % _STEPS_PER_CHECKPOINT == 0:
            self._state.checkpoint()
        try:
            return self._measured(self._state, metrics_fn or (lambda _teams: {}))
        finally:
            prev_state.unpersist()

    def reweigh(
        self, columns: Callable[[Edges], Arrays], send: TeamTransform | None = None
    ) -> RDD:
        """Return edges with new ``columns`` based on both endpoints' ``send`` values, cached until the next call."""
        if self._reweighed:
            self._reweighed.unpersist()
        self._reweighed = _map_and_persist(
            self._with_values(self._edges, None, send, EDGE),
            partial(_reweight_cell, columns),
        )
        return self._reweighed

    def measure_edges(
        self, send: TeamTransform, metrics_fn: Callable[[Edges], Arrays]
    ) -> Arrays:
        """Compute edge metrics using both endpoints' ``send`` values, returning one element per cell."""
        return self._measured(
            self._with_values(self._edges, None, send, EDGE),
            lambda cell: metrics_fn(Edges(cell)),
        )

    def table(self, columns: str) -> DataFrame:
        """Materialize ``team_id`` and the state ``columns``, given as a DDL schema string."""
        schema = StructType(
            [StructField("team_id", self._id_type), *StructType.fromDDL(columns)]
        )
        arrow_schema = to_arrow_schema(schema)

        def serialize(_block: int, teams: Arrays) -> Iterator[tuple[bytes]]:
            arrow_table = pa.table(
                {name: teams[name] for name in arrow_schema.names}
            ).cast(arrow_schema)
            return (
                (batch.serialize().to_pybytes(),)
                for batch in arrow_table.to_batches(_ROWS_PER_CHUNK)
            )

        def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pa.ipc.read_record_batch(chunk.as_py(), arrow_schema)
                for batch in batches
                for chunk in batch[0]
            )

        chunks_df = self._spark.createDataFrame(
            _map_partitions(self._state, serialize), "piece BINARY"
        )
        return materialize(chunks_df.mapInArrow(deserialize, schema))

    def _with_values(
        self,
        edges: RDD,
        prepare: TeamTransform | None,
        send: TeamTransform | None,
        sides: Sequence[str],
    ) -> RDD:
        return (
            edges.union(
                self._sent(self._state, partial(_send_values, prepare, send, sides))
            )
            if send
            else edges
        )

    def _dealt(self, df: DataFrame, partition_col: Column) -> RDD:
        """Shuffle ``df`` as compressed columnar chunks into one Arrow table per partition, named ``rows``."""
        empty_table = to_arrow_schema(df.schema).empty_table()

        def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            while batch_group := list(islice(batches, _BATCHES_PER_CHUNK)):
                table = pa.Table.from_batches(batch_group).combine_chunks()
                for number, indices in _indices_by_value(
                    table["_part"].to_numpy()
                ).items():
                    chunk = _serialize_compressed(
                        table.drop_columns("_part").take(indices)
                    )
                    yield pa.record_batch({"part": [number], "piece": [chunk]})

        def deserialize(
            number: int, chunks: Iterator[tuple[int, bytes]]
        ) -> Iterator[tuple]:
            options = pa.ipc.IpcReadOptions(use_threads=False)
            tables = [
                pa.ipc.open_stream(chunk, options=options).read_all()
                for _, chunk in chunks
            ]
            yield number, ("rows", pa.concat_tables(tables or [empty_table]))

        chunks = (
            df.withColumn("_part", partition_col)
            .mapInArrow(serialize, "part BIGINT, piece BINARY")
            .rdd
        )
        return self._shuffled(chunks).mapPartitionsWithIndex(
            deserialize, preservesPartitioning=True
        )

    def _sent(self, rdd: RDD, func: Callable[[int, Arrays], Iterable[tuple]]) -> RDD:
        return self._shuffled(_map_partitions(rdd, func))

    def _shuffled(self, rdd: RDD) -> RDD:
        """Partition ``rdd`` by key, so a union with a co-partitioned RDD merges partitions without another shuffle."""
        shuffled_rdd = rdd.partitionBy(self._parts)
        # Both serializers read pickled lists. Unless they match, every union starts a worker to reserialize the data.
        shuffled_rdd._jrdd_deserializer = rdd.context.serializer
        self._shuffles.append(shuffled_rdd)
        return shuffled_rdd

    def _measured(self, rdd: RDD, metrics_fn: TeamTransform) -> Arrays:
        partition_metrics = _map_partitions(
            rdd, lambda _number, arrays: [metrics_fn(arrays)]
        ).collect()
        while self._shuffles:
            self._shuffles.pop().cleanShuffleDependencies(blocking=True)
        return {
            name: np.array([metrics[name] for metrics in partition_metrics])
            for name in partition_metrics[0]
        }


def _map_partitions(
    rdd: RDD,
    func: Callable[[int, Arrays], Iterable],
    preserves_partitioning: bool = False,
) -> RDD:
    """Call ``func`` with each partition's index and a dict built from its ``(number, (name, array))`` records."""

    def process_partition(number: int, records: Iterator[tuple]) -> list:
        # Let infinities and NaNs propagate without warnings, as they do in SQL.
        with np.errstate(all="ignore"):
            return list(func(number, dict(item for _, item in records)))

    return rdd.mapPartitionsWithIndex(process_partition, preserves_partitioning)


def _map_and_persist(rdd: RDD, func: Callable[[Arrays], Arrays]) -> RDD:
    mapped_rdd = _map_partitions(
        rdd,
        lambda number, arrays: [(number, item) for item in func(arrays).items()],
        True,
    )
    return mapped_rdd.persist(StorageLevel.MEMORY_AND_DISK)


def _serialize_compressed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    counts = np.bincount(values)
    order = np.argsort(values.astype(np.min_scalar_type(len(counts))), kind="stable")
    return {
        value: indices
        for value, indices in enumerate(np.split(order, np.cumsum(counts)))
        if len(indices)
    }


def _to_numpy_arrays(table: pa.Table) -> Arrays:
    flattened = (
        pc.list_flatten(column) if pa.types.is_list(column.type) else column
        for column in table.columns
    )
    return {
        name: column.to_numpy()
        for name, column in zip(table.column_names, flattened, strict=True)
    }


def _build_cell(cell: Arrays) -> Arrays:
    """Dictionary-encode both id columns. Keys are sorted so that a recomputed cell gets the same encoding."""
    table, layout = cell.pop("rows"), {}
    for side in EDGE:
        encoded = pc.dictionary_encode(
            table[side].combine_chunks(), null_encoding="encode"
        )
        codes = encoded.indices.to_numpy()
        blocks = np.zeros(len(encoded.dictionary), np.int32)
        blocks[codes] = table[f"{side}_block"].to_numpy()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        order = order[np.argsort(blocks[order], kind="stable")]
        by_block = _indices_by_value(blocks[order])
        layout["keys", side] = {
            block: encoded.dictionary.take(order[indices])
            for block, indices in by_block.items()
        }
        layout["slots", side] = np.argsort(order).astype(np.int32)[codes]
        table = table.drop_columns([side, f"{side}_block"])
    return _to_numpy_arrays(table) | layout


def _request_team_keys(number: int, cell: Arrays) -> list[tuple]:
    return [
        (block, ((side, number), keys))
        for side in EDGE
        for block, keys in cell["keys", side].items()
    ]


def _build_block(block: Arrays) -> Arrays:
    """Sort teams by key and build routing tables of the team indices each cell needs, with -1 for unknown teams."""
    table = block.pop("rows").sort_by("_key")
    routes = {("routes", side): {} for side in EDGE}
    for (side, cell), keys in sorted(block.items()):
        routes["routes", side][cell] = (
            pc.index_in(keys, value_set=table["_key"]).fill_null(-1).to_numpy()
        )
    return (
        {"team_id": table["team_id"]}
        | _to_numpy_arrays(table.drop_columns(["team_id", "_key"]))
        | routes
    )


def _apply_prepare(prepare: TeamTransform | None, teams: Arrays) -> Arrays:
    return teams | prepare(teams) if prepare else teams


def _send_values(
    prepare: TeamTransform | None,
    send: TeamTransform,
    sides: Sequence[str],
    block: int,
    teams: Arrays,
) -> list:
    values = {
        name: np.append(column, 0)
        for name, column in send(_apply_prepare(prepare, teams)).items()
    }
    return [
        (
            cell,
            (
                ("values", side, block),
                {name: column[indices] for name, column in values.items()},
            ),
        )
        for side in sides
        for cell, indices in teams["routes", side].items()
    ]


def _reweight_cell(columns: Callable[[Edges], Arrays], cell: Arrays) -> Arrays:
    return columns(Edges(cell)) | {
        (kind, side): cell[kind, side] for kind in ("keys", "slots") for side in EDGE
    }


def _sum_terms(
    terms: Callable[[Edges], Iterable], number: int, cell: Arrays
) -> Iterator[tuple]:
    team_indices, offset = cell["slots", "team_id"].astype(np.intp), 0
    sums = {
        name: np.bincount(team_indices, values) for name, values in terms(Edges(cell))
    }
    for block, keys in cell["keys", "team_id"].items():
        yield block, (
            ("sums", number),
            {
                name: column[offset : offset + len(keys)]
                for name, column in sums.items()
            },
        )
        offset += len(keys)


def _update_block(
    prepare: TeamTransform | None,
    update: Callable[[Arrays, Arrays], Arrays],
    teams: Arrays,
) -> Arrays:
    sums = defaultdict(partial(np.zeros, len(teams["team_id"])))
    for cell, indices in teams["routes", "team_id"].items():
        is_known = indices >= 0
        for name, column in teams.pop(("sums", cell)).items():
            sums[name][indices[is_known]] += column[is_known]
    teams = _apply_prepare(prepare, teams)
    return teams | update(teams, sums)
