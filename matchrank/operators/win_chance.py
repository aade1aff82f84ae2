"""Estimate win probabilities with a logistic regression on the pregame rating difference."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchrank.functions.numbers import logistic, sql_double
from matchrank.operators.conjugate_gradient import ConvergenceError
from matchrank.operators.features import matchup_features
from matchrank.scaling.scratch import materialize

_MAX_ITERATIONS = 200
# Newton's method converges quadratically, so the error after a step this small is negligible.
_STEP_TOLERANCE = 1e-7


@dataclass(frozen=True)
class WinModel:
    """Logistic model in which the log-odds of a home win are ``home_edge + slope * rating_diff``."""

    home_edge: float
    slope: float


def fit_win_model(pregame: DataFrame) -> WinModel:
    """Fit the win model with a standard normal prior on both coefficients, excluding drawn games.

    MLlib does not regularize the intercept, so this uses Newton's method directly. It needs only about
    six iterations, each a partial aggregation over two materialized columns.
    """
    train_df = materialize(
        pregame.filter("margin != 0").selectExpr(
            "rating_diff AS x", "signum(margin) AS y"
        )
    )
    weights = np.zeros(2)
    loss, gradient, hessian = _loss_with_derivatives(train_df, weights)
    step = np.linalg.solve(hessian, -gradient)
    for _ in range(_MAX_ITERATIONS):
        if (
            np.all(np.abs(step) <= _STEP_TOLERANCE * np.abs(weights))
            or -gradient @ step <= _STEP_TOLERANCE**2
        ):
            return WinModel(*(weights + step).tolist())
        new_loss, new_gradient, hessian = _loss_with_derivatives(
            train_df, weights + step
        )
        if new_loss <= loss * (1 + 1e-12):
            weights = weights + step
            loss = new_loss
            gradient = new_gradient
            step = np.linalg.solve(hessian, -gradient)
        else:
            step = step / 2
    raise ConvergenceError(
        f"the win model has not settled after {_MAX_ITERATIONS} passes"
    )


def win_probabilities(
    matchups: DataFrame, stats: DataFrame, model: WinModel
) -> DataFrame:
    """Add ``team1_win_prob`` to each matchup. Venues are neutral, so home advantage is omitted."""
    return matchup_features(matchups, stats).withColumn(
        "team1_win_prob", logistic(model.slope * col("rating_diff"))
    )


def _loss_with_derivatives(
    train_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the L2-regularized negative log-likelihood, its gradient and its Hessian at ``weights``."""
    home_edge, slope = map(sql_double, weights)
    loss, grad_intercept, grad_slope, hess_intercept, hess_cross, hess_slope = (
        value or 0.0
        for value in train_df.selectExpr(
            "*", f"y * ({home_edge} + {slope} * x) AS log_odds"
        )
        .selectExpr("*", "1 / (1 + exp(log_odds)) AS miss")
        .selectExpr(
            "sum(log1p(exp(-abs(log_odds))) - least(log_odds, 0D))",
            "sum(-y * miss)",
            "sum(-y * miss * x)",
            "sum(miss * (1 - miss))",
            "sum(miss * (1 - miss) * x)",
            "sum(miss * (1 - miss) * x * x)",
        )
        .first()
    )
    hessian = np.array(
        [[hess_intercept, hess_cross], [hess_cross, hess_slope]]
    ) + np.eye(2)
    return (
        loss + weights @ weights / 2,
        np.array([grad_intercept, grad_slope]) + weights,
        hessian,
    )
