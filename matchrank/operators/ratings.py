"""Shrunk and schedule-adjusted ratings.

``rating_shrunk`` is ``n / (n + alpha)`` times a team's mean margin over its ``n`` games, which shrinks
teams with few games towards 0. It is the initial value of ``rating_sos``. Each pass then updates all teams
simultaneously to their shrunk rating plus ``sos_weight`` times their game-weighted mean opponent rating.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    try_divide,
    when,
)

from matchrank.functions.numbers import null_as_zero, sql_double
from matchrank.operators.sides import (
    explode_sides,
    game_sides,
    is_keyed_by_id,
    team_key,
)
from matchrank.operators.teams import team_aggregates, team_totals, with_averages
from matchrank.options import ALPHA, SOS_ITERS, SOS_WEIGHT, RatingSpec
from matchrank.scaling.block_graph import Arrays, BlockGraph, Edges, TeamTransform
from matchrank.scaling.graph import EDGE, Graph
from matchrank.scaling.joins import JoinStrategy, estimated_bytes, lookup
from matchrank.scaling.scratch import materialize, materialize_all, save_step

# Minimum materialized schedule size, counting both edge directions, that justifies building a block graph.
BLOCK_GRAPH_SETTING = "spark.matchrank.blockGraphBytes"
DEFAULT_BLOCK_GRAPH_BYTES = 6_000_000

# With this many passes or fewer remaining, running them all is cheaper than checking for convergence.
_CONVERGENCE_CHECK_THRESHOLD = 5


def shrunk_rating(alpha: float = ALPHA) -> Column:
    """Return the shrunk rating expression over team statistics; null if ``games_played`` and ``alpha`` are both 0."""
    shrinkage = sql_double(RatingSpec.shrunk(alpha).alpha)
    return expr(f"try_divide(games_played, games_played + {shrinkage}) * avg_margin")


def rate_totals(totals: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add the win-loss record, scoring averages and ``rating_shrunk`` to each row of team totals."""
    return with_averages(totals).withColumn("rating_shrunk", shrunk_rating(alpha))


def team_ratings(
    games: DataFrame,
    alpha: float = ALPHA,
    sos_weight: float = SOS_WEIGHT,
    sos_iters: int = SOS_ITERS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build the full team table: the aggregates plus ``rating``, ``rating_shrunk`` and ``rating_sos``."""
    specs = {
        "rating_shrunk": RatingSpec.shrunk(alpha),
        "rating_sos": RatingSpec(alpha, sos_weight, sos_iters),
    }
    return add_ratings(
        team_aggregates(games, scope).withColumn("rating", col("avg_margin")),
        games,
        specs,
        scope,
    )


def rate_teams(
    games: DataFrame, specs: Mapping[str, RatingSpec], scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the record, scoring and ratings in ``specs`` per team key, for jobs that need no names or venues."""
    return add_ratings(with_averages(team_totals(games, scope)), games, specs, scope)


def add_ratings(
    stats: DataFrame,
    games: DataFrame,
    specs: Mapping[str, RatingSpec],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Materialize the team statistics ``stats`` and add one rating column per entry of ``specs``.

    All schedule-adjusted ratings share the same passes over the graph of ``games``. The graph is
    not built if no rating needs it.
    """
    shrunk_cols = {name: shrunk_rating(spec.alpha) for name, spec in specs.items()}
    sos_specs = {name: spec for name, spec in specs.items() if spec.passes}
    if not sos_specs:
        return materialize(stats).withColumns(shrunk_cols)
    stats, pairings = materialize_all(stats, schedule_graph(games, scope))
    rated = stats.withColumns(shrunk_cols)
    edges = to_bidirectional_edges(pairings, scope)
    keys = [*scope, "team_id"]
    initial_ratings = rated.filter("team_id IS NOT NULL").select(*keys, *sos_specs)
    state = initial_ratings.selectExpr(
        "*", *[f"{name} AS {name}_base" for name in sos_specs]
    )
    threshold_bytes = int(
        games.sparkSession.conf.get(BLOCK_GRAPH_SETTING, str(DEFAULT_BLOCK_GRAPH_BYTES))
    )
    if not scope and 2 * estimated_bytes(pairings) >= threshold_bytes:
        return materialize(
            _with_updated_values(
                rated,
                _adjust_ratings_in_blocks(edges, state, sos_specs),
                keys,
                list(sos_specs),
            )
        )
    with Graph(edges, state, scope) as graph:
        active = sos_specs
        for step in itertools.count():
            # A pass that changes no value has reached a fixed point, so later passes can be skipped.
            monitored = [
                name
                for name, spec in active.items()
                if spec.passes - step > _CONVERGENCE_CHECK_THRESHOLD
            ]
            previous_state = state.withColumns(
                {f"{name}_before": col(name) for name in monitored}
            )
            state = _schedule_pass(graph, previous_state, active)
            active = {
                name: spec for name, spec in active.items() if step + 1 < spec.passes
            }
            if active:
                change_exprs = {
                    name: f"count_if(NOT {name} <=> {name}_before)"
                    for name in monitored
                }
                state, change_counts = save_step(state, step, **change_exprs)
                active = {
                    name: spec
                    for name, spec in active.items()
                    if change_counts.get(name) != 0
                }
            if not active:
                break
        return materialize(_with_updated_values(rated, state, keys, list(sos_specs)))


def schedule_graph(games: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build one edge per pair of teams, from the lower key to the higher, with their number of ``meetings``.

    Games against a side without an id are counted in ``unidentified`` on a self-loop, which avoids
    null join keys. They contribute a strength of 0 to the team's opponent mean.
    """
    home = team_key(games, "home")
    away = team_key(games, "away")
    has_both_keys = home.isNotNull() & away.isNotNull()
    return (
        games.filter(home.isNotNull() | away.isNotNull())
        .groupBy(
            *scope,
            least(home, away).alias("team_id"),
            greatest(home, away).alias("opponent_id"),
        )
        .agg(
            count_if(has_both_keys).alias("meetings"),
            count_if(~has_both_keys & is_keyed_by_id(games)).alias("unidentified"),
        )
    )


def to_bidirectional_edges(pairings: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Expand a :func:`schedule_graph` to one edge per team and opponent. Self-loop meetings count twice."""
    endpoints = {
        "team_id": ("team_id", "opponent_id"),
        "opponent_id": ("opponent_id", "team_id"),
    }
    return (
        explode_sides(pairings, *scope, "meetings", "unidentified", **endpoints)
        .filter("NOT is_away OR team_id != opponent_id")
        .selectExpr(
            *scope,
            *EDGE,
            "if(team_id = opponent_id, 2, 1) * meetings AS meetings",
            "unidentified",
        )
    )


def opponent_strength(games: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Compute each team's game count, distinct opponent count and game-weighted mean opponent shrunk rating."""
    ratings = rate_teams(games, {"strength": RatingSpec.shrunk(alpha)}).select(
        "team_id", "strength"
    )
    sides = game_sides(games).filter("team_id IS NOT NULL")
    strategy = JoinStrategy.choose(sides, ratings, ["opponent_id"])
    rated_games = F.sum(when(col("strength").isNotNull(), col("count")))
    return (
        lookup(
            sides.groupBy(*EDGE).count(),
            ratings,
            ["team_id"],
            {"": ["opponent_id"]},
            strategy=strategy,
        )
        .groupBy("team_id")
        .agg(
            F.sum("count").alias("games_played"),
            count("opponent_id").alias("opponents"),
            null_as_zero(try_divide(expr("sum(count * strength)"), rated_games)).alias(
                "opponent_strength"
            ),
        )
    )


def converged_ratings(
    games: DataFrame, spec: RatingSpec, tolerance: float = 5e-10
) -> DataFrame:
    """Compute ``rating_shrunk``, ``rating_sos`` and ``rating_limit``, the fixed point of the schedule adjustment.

    The limit is computed alongside the standard passes by second-order Richardson iteration, which needs
    a third fewer passes. If a standard pass changes no rating by more than ``d``, the error after it is
    at most ``d * w / (1 - w)``; iteration stops once this bound is within ``tolerance``.
    """
    weight = abs(spec.sos_weight)
    if weight >= 1:
        raise ValueError(
            f"ratings settle only for a sos_weight between -1 and 1, not {spec.sos_weight!r}"
        )
    relaxation_factor = 2 / (1 + math.sqrt(1 - weight**2))
    shrunk = rate_totals(team_totals(games), spec.alpha).select(
        "team_id", "rating_shrunk"
    )
    initial_ratings, pairings = materialize_all(
        shrunk.filter("team_id IS NOT NULL"), schedule_graph(games)
    )
    state_cols = (
        "rating_sos",
        "rating_sos_base",
        "rating_limit",
        "rating_limit_base",
        "guess",
        "earlier_guess",
    )
    state = initial_ratings.selectExpr(
        "*", *[f"rating_shrunk AS {name}" for name in state_cols]
    )

    def extrapolate(teams: Arrays) -> Arrays:
        estimate = teams["earlier_guess"] + relaxation_factor * (
            teams["rating_limit"] - teams["earlier_guess"]
        )
        return {
            "rating_limit": estimate,
            "guess": estimate,
            "earlier_guess": teams["guess"],
        }

    def measure_residual(teams: Arrays) -> Arrays:
        # Double precision cannot meet the tolerance for very large ratings, so ignore rounding error.
        roundoff = 1e-12 * (
            np.abs(teams["rating_limit"]) + np.abs(teams["rating_shrunk"])
        )
        return {
            "moved": np.fmax.reduce(
                np.abs(teams["rating_limit"] - teams["guess"]) - roundoff, initial=0
            )
        }

    with BlockGraph(to_bidirectional_edges(pairings), state) as graph:
        for step in itertools.count():
            active = {"rating_limit": spec} | (
                {"rating_sos": spec} if step < spec.passes else {}
            )
            residual = _schedule_pass_in_blocks(
                graph, active, step, measure_residual, extrapolate if step else None
            )["moved"].max()
            if step + 1 >= spec.passes and residual * weight <= tolerance * (
                1 - weight
            ):
                return graph.table(
                    "rating_shrunk DOUBLE, rating_sos DOUBLE, rating_limit DOUBLE"
                )


def _adjust_ratings_in_blocks(
    edges: DataFrame, state: DataFrame, specs: Mapping[str, RatingSpec]
) -> DataFrame:
    """Run the passes for each rating in ``specs`` on a block graph, stopping early if a pass changes no value."""
    monitored = [
        name
        for name, spec in specs.items()
        if spec.passes > _CONVERGENCE_CHECK_THRESHOLD
    ]

    def snapshot_ratings(teams: Arrays) -> Arrays:
        return {("before", name): teams[name] for name in monitored}

    def check_convergence(teams: Arrays) -> Arrays:
        return {
            name: np.array_equal(teams[name], teams["before", name], equal_nan=True)
            for name in monitored
        }

    with BlockGraph(edges, state) as graph:
        active = specs
        for step in itertools.count():
            metrics = _schedule_pass_in_blocks(
                graph, active, step, check_convergence, snapshot_ratings
            )
            converged = {name for name in monitored if metrics[name].all()}
            active = {
                name: spec for name, spec in active.items() if step + 1 < spec.passes
            }
            active = {
                name: spec for name, spec in active.items() if name not in converged
            }
            if not active:
                return graph.table(", ".join(f"{name} DOUBLE" for name in specs))


def _schedule_pass_in_blocks(
    graph: BlockGraph,
    specs: Mapping[str, RatingSpec],
    step: int,
    measure: TeamTransform,
    prepare: TeamTransform | None,
) -> Arrays:
    """Run the block graph equivalent of :func:`_schedule_pass`. Game counts are computed once, in ``step`` 0."""
    params = {name: (spec.alpha, spec.sos_weight) for name, spec in specs.items()}
    count_cols = () if step else ("meetings", "unidentified")

    def emit_terms(edges: Edges) -> Iterator[tuple[tuple[str, str], np.ndarray]]:
        yield from ((("count", name), edges[name]) for name in count_cols)
        yield from (
            (("sum", name), edges["meetings"] * edges.other(name)) for name in params
        )

    def update(teams: Arrays, sums: Arrays) -> Arrays:
        columns = teams | {("count", name): sums["count", name] for name in count_cols}
        for name, (alpha, weight) in params.items():
            games = columns["count", "meetings"] + (
                columns["count", "unidentified"] if alpha > 0 else 0
            )
            columns[name] = teams[f"{name}_base"] + weight * (
                sums["sum", name] / np.maximum(games, 1)
            )
        return columns

    return graph.step(
        lambda teams: {name: teams[name] for name in params},
        emit_terms,
        update,
        measure,
        prepare=prepare,
    )


def _schedule_pass(
    graph: Graph, state: DataFrame, specs: Mapping[str, RatingSpec]
) -> DataFrame:
    """Run one adjustment pass for each column in ``specs``, reading its shrunk rating from ``<column>_base``."""
    sums = {f"{name}_sum": f"meetings * {name}" for name in specs}
    aggregated = graph.gather(
        state,
        list(specs),
        sums | {"meetings": "meetings", "unidentified": "unidentified"},
    )
    update_exprs = {}
    for name, spec in specs.items():
        # Without shrinkage, the null-id team has no rating and is excluded from the mean.
        game_count = "meetings + unidentified" if spec.alpha > 0 else "meetings"
        opponent_mean = f"{name}_sum / greatest({game_count}, 1)"
        update_exprs[name] = (
            f"{name}_base + {sql_double(spec.sos_weight)} * ({opponent_mean}) AS {name}"
        )
    return aggregated.selectExpr(
        *[update_exprs.get(name, name) for name in state.columns]
    )


def _with_updated_values(
    teams: DataFrame, state: DataFrame, keys: list[str], names: list[str]
) -> DataFrame:
    updates = state.selectExpr(*keys, *[f"{name} AS {name}_new" for name in names])
    merged_cols = {name: coalesce(f"{name}_new", name) for name in names}
    return (
        teams.join(updates, keys, "left")
        .withColumns(merged_cols)
        .select(*teams.columns)
    )
