"""Repeated aggregation over each team's opponents, shared by all iterative ratings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from matchrank.scaling.joins import JoinStrategy, estimated_bytes, shuffle_partitions

EDGE = ("team_id", "opponent_id")

_MIN_PARTITION_BYTES = 200_000


class Graph:
    """Materialized edges ``(*scope, team_id, opponent_id, ...)``, partitioned and cached once for many iterations.

    ``teams`` is the initial state of all teams, read from a materialized table so that its size is known.

    * If it can be broadcast, the edges are partitioned by team and an iteration needs no shuffle.
      No team has more edges than there are teams, so no group is larger than that table.
    * Otherwise the edges are salted and partitioned by opponent, and an iteration shuffles only the
      team values and the partial sums.

    Lost cache blocks are recomputed from the materialized edges. Use the graph as a context manager
    to unpersist the cache on exit.
    """

    def __init__(
        self, edges: DataFrame, teams: DataFrame, scope: Sequence[str] = ()
    ) -> None:
        self._scope = list(scope)
        self._team = [*scope, "team_id"]
        self._opponent = [*scope, "opponent_id"]
        self._strategy = JoinStrategy.choose(edges, teams, self._opponent)
        self._edges = (
            self._by_team(edges, teams)
            if self._strategy.broadcast
            else self._by_opponent(edges)
        )

    def __enter__(self) -> Graph:
        self._edges.persist()
        if not self._strategy.broadcast:
            # The planner uses a cache's partitioning only after the cache is populated.
            self._edges.count()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._edges.unpersist()

    def gather(
        self,
        state: DataFrame,
        message_exprs: Sequence[str],
        sum_exprs: Mapping[str, str],
    ) -> DataFrame:
        """Sum ``sum_exprs`` over each team's edges and add the results to ``state``, which has one row per team.

        ``message_exprs`` are SQL expressions evaluated on the opponent's row of ``state``. Each of ``sum_exprs``
        is an edge column, optionally multiplied by a message value. Sums are 0 for teams without edges.
        """
        messages = state.selectExpr(
            *self._scope, "team_id AS opponent_id", *message_exprs
        )
        agg_exprs = [expr(f"sum({term}) AS {name}") for name, term in sum_exprs.items()]
        if self._strategy.broadcast:
            sums_df = (
                self._edges.join(broadcast(messages), self._opponent)
                .groupBy(*self._team)
                .agg(*agg_exprs)
            )
            joined_df = sums_df.join(broadcast(state), self._team)
        else:
            messages = messages.withColumn(
                "_salt", self._strategy.salting.every_salt(self._opponent)
            )
            sums_df = (
                self._edges.join(messages, self._salted_opponent)
                .groupBy(*self._team)
                .agg(*agg_exprs)
            )
            joined_df = state.join(sums_df, self._team, "left")
        return joined_df.selectExpr(
            *state.columns, *[f"coalesce({name}, 0) AS {name}" for name in sum_exprs]
        )

    @property
    def _salted_opponent(self) -> list[str]:
        return (
            [*self._opponent, "_salt"]
            if self._strategy.salting.hot_hashes
            else self._opponent
        )

    def _by_team(self, edges: DataFrame, teams: DataFrame) -> DataFrame:
        num_partitions = min(
            shuffle_partitions(edges),
            max(2, estimated_bytes(edges) // _MIN_PARTITION_BYTES),
        )
        # Add null-valued self-loops so that teams without edges remain in the result.
        self_loops = teams.selectExpr(*self._team, "team_id AS opponent_id")
        edges = edges.unionByName(self_loops, allowMissingColumns=True)
        return edges.repartition(num_partitions, *self._team).sortWithinPartitions(
            *self._team
        )

    def _by_opponent(self, edges: DataFrame) -> DataFrame:
        edges = edges.withColumn(
            "_salt", self._strategy.salting.one_salt(edges, self._opponent)
        )
        partitioned_edges = edges.repartition(
            shuffle_partitions(edges), *self._salted_opponent
        )
        return partitioned_edges.sortWithinPartitions(*self._salted_opponent)
