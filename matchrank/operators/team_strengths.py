"""Rating models that jointly fit one coefficient per team over all clean games."""

import math
import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from matchrank.functions.numbers import sql_double
from matchrank.operators.conjugate_gradient import ConvergenceError, solve_on_graph
from matchrank.operators.network import win_records
from matchrank.operators.sides import game_sides
from matchrank.options import ALPHA
from matchrank.scaling.block_graph import Arrays, BlockGraph, Edges
from matchrank.scaling.graph import EDGE
from matchrank.scaling.scratch import materialize, materialize_with_metrics

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_NEWTON_STEPS = 200
_MAX_STEP_HALVINGS = 20


def least_squares_ratings(
    games: DataFrame, penalty: float = ALPHA, tolerance: float = 5e-7
) -> DataFrame:
    """Fit a ``rating`` per team and a global ``home_edge`` to all game margins by ridge regression.

    The unpenalised home advantage equals the mean residual. Substituting it leaves a linear system in the
    ratings alone: the schedule's graph Laplacian plus the penalty, minus a rank-one term for home/away imbalance.
    """
    edges = materialize(
        game_sides(games)
        .groupBy(*EDGE)
        .agg(
            expr("count(*) AS weight"),
            expr("sum(margin) AS net"),
            expr("sum(if(is_away, 0D, margin)) AS home_net"),
            expr("sum(if(is_away, -1, 1)) AS home_surplus"),
        )
    )
    agg_exprs = [
        F.sum(name).alias(name) for name in ("net", "home_net", "home_surplus")
    ]
    teams, totals = materialize_with_metrics(
        edges.groupBy("team_id").agg(F.sum("weight").alias("games_played"), *agg_exprs),
        games="greatest(sum(games_played) div 2, 1)",
        home_net="coalesce(sum(home_net), 0D)",
    )
    mean_margin = totals["home_net"] / totals["games"]
    system = teams.selectExpr(
        "team_id",
        "games_played",
        f"games_played + {sql_double(penalty)} AS diagonal",
        f"home_surplus / sqrt({totals['games']}) AS tilt",
        f"net - home_surplus * {sql_double(mean_margin)} AS residual",
    )
    with BlockGraph(edges.select(*EDGE, "weight"), system) as graph:
        solve_on_graph(graph, penalty * tolerance)
        solution = graph.table("games_played BIGINT, tilt DOUBLE, solution DOUBLE")
    explained_margin = solution.selectExpr(
        f"coalesce(sum(tilt * solution), 0D) / sqrt({totals['games']})"
    ).first()[0]
    home_edge = lit(mean_margin - explained_margin).alias("home_edge")
    return solution.select(
        "team_id", "games_played", col("solution").alias("rating"), home_edge
    )


def paired_comparison_ratings(games: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """Compute ``wins``, ``defeats`` and the Bradley-Terry ``strength`` per team, excluding drawn games.

    Log-strengths have a standard normal prior and are estimated by Newton's method. The prior's
    curvature bounds each estimate's error by the largest absolute gradient, so iteration stops once
    that is within ``tolerance``. A backtracking line search halves any step that overshoots.
    """
    records = materialize(win_records(games.filter("home_score != away_score")))
    teams = records.groupBy("team_id").agg(
        F.sum("wins").alias("wins"), F.sum("defeats").alias("defeats")
    )
    with BlockGraph(
        records, teams.selectExpr("*", "0D AS skill", "0D AS solution", "0D AS tilt")
    ) as graph:
        metrics = _build_newton_system(graph, 0.0)
        for _ in range(_MAX_NEWTON_STEPS):
            if metrics["steepest"] <= tolerance:
                skills = graph.table("wins BIGINT, defeats BIGINT, skill DOUBLE")
                return skills.selectExpr(
                    "team_id", "wins", "defeats", "exp(skill) AS strength"
                )
            weighted_edges, previous_metrics = (
                graph.reweigh(
                    lambda edges: {
                        "weight": _hessian_weight(edges, _win_probability(edges))
                    },
                    _skill,
                ),
                metrics,
            )
            # Far from the optimum, an inexact Newton direction is sufficient.
            solve_on_graph(
                graph, tolerance / 2, min(0.2, metrics["typical"]), weighted_edges
            )
            for halvings in range(_MAX_STEP_HALVINGS):
                metrics = _build_newton_system(
                    graph, -(0.5**halvings) if halvings else 1.0
                )
                # Near the optimum, changes in the loss are lost to rounding, so also check the gradient norm.
                if (
                    metrics["loss"] < previous_metrics["loss"]
                    or metrics["typical"] < previous_metrics["typical"] / 2
                ):
                    break
    raise ConvergenceError(
        f"a gradient is still {metrics['steepest']} after {_MAX_NEWTON_STEPS} Newton steps"
    )


def _build_newton_system(graph: BlockGraph, step_size: float) -> dict[str, float]:
    """Add ``step_size`` times the last solution to the skills, build the Newton system and return convergence metrics."""
    block_metrics = graph.step(
        _skill,
        _likelihood_terms,
        lambda teams, sums: {
            "diagonal": sums["weight"] + 1,
            "residual": sums["gradient"] - teams["skill"],
            "loss": teams["skill"] ** 2 / 2 - sums["likelihood"],
        },
        lambda teams: {
            "teams": len(teams["skill"]),
            "steepest": np.abs(teams["residual"]).max(initial=0),
            "norm": np.sum(teams["residual"] / teams["diagonal"] * teams["residual"]),
            "loss": teams["loss"].sum(),
        },
        prepare=lambda teams: {"skill": teams["skill"] + step_size * teams["solution"]},
        sides=EDGE,
    )
    scaled_gradient_rms = math.sqrt(
        block_metrics["norm"].sum() / max(block_metrics["teams"].sum(), 1)
    )
    return {
        "steepest": block_metrics["steepest"].max(),
        "typical": scaled_gradient_rms,
        "loss": block_metrics["loss"].sum(),
    }


def _skill(teams: Arrays) -> Arrays:
    return {"skill": teams["skill"]}


def _win_probability(records: Edges) -> np.ndarray:
    return 1 / (1 + np.exp(records.other("skill") - records.own("skill")))


def _hessian_weight(records: Edges, win_prob: np.ndarray) -> np.ndarray:
    return (records["wins"] + records["defeats"]) * win_prob * (1 - win_prob)


def _likelihood_terms(records: Edges) -> Iterator[tuple[str, np.ndarray]]:
    win_prob = _win_probability(records)
    yield "weight", _hessian_weight(records, win_prob)
    yield "gradient", records["wins"] * (1 - win_prob) - records["defeats"] * win_prob
    yield "likelihood", records["wins"] * np.log(np.maximum(win_prob, 1e-300))
