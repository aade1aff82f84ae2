"""Predicted winners and margins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from matchrank.functions.numbers import two_decimals
from matchrank.operators.features import (
    with_baseline_differences,
    with_model_differences,
)
from matchrank.operators.ridge import RidgeFit

OUTCOME_COLUMNS = ("PredictedWinner", "PredictedMargin", "Team1_WinMargin")

_PUBLISHED_NAMES = {"match_id": "GameID", "team1": "Team1", "team2": "Team2"}


def predict_baseline(
    matchups: DataFrame,
    stats: DataFrame,
    rating_col: str = "rating_shrunk",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Predict each matchup from its teams' rating difference, assuming a neutral site."""
    features = with_baseline_differences(
        matchups, stats, {"_difference": rating_col}, scope
    )
    return with_outcome(features, col("_difference")).drop("_difference")


def predict_linear(
    matchups: DataFrame,
    stats: DataFrame,
    model: RidgeFit,
    rating_col: str = "rating_shrunk",
) -> DataFrame:
    """Predict each matchup with a ridge model. Swapping the sides does not simply negate the margin."""
    features = with_model_differences(matchups, stats, {"_difference": rating_col})
    return with_outcome(features, model.predict(col("_difference"))).drop("_difference")


def with_outcome(matchups: DataFrame, margin: Column) -> DataFrame:
    """Add the three prediction columns from team 1's unrounded ``margin``; a tie goes to team 1."""
    return matchups.drop(*OUTCOME_COLUMNS).withColumns(
        {
            "PredictedWinner": when(margin >= 0, col("team1")).otherwise(col("team2")),
            "PredictedMargin": two_decimals(F.abs(margin)),
            "Team1_WinMargin": two_decimals(margin),
        }
    )


def with_signed_margin(picks: DataFrame) -> DataFrame:
    """Derive ``Team1_WinMargin`` from ``PredictedWinner`` and ``PredictedMargin``.

    Any existing value is overwritten. If both sides share a name, the winner is ambiguous and team 1
    is assumed to win, unless the existing value is exactly ``-PredictedMargin``.
    """
    if missing := [
        name
        for name in ("PredictedWinner", "PredictedMargin")
        if name not in picks.columns
    ]:
        raise ValueError(
            f"picks lack the columns {missing}; columns found: {picks.columns}"
        )
    team1_wins = "PredictedWinner <=> team1"
    if {"team2", "Team1_WinMargin"} <= set(picks.columns):
        team1_wins += " AND NOT (team1 <=> team2 AND try_cast(Team1_WinMargin AS DOUBLE) <=> -PredictedMargin)"
    return picks.withColumn(
        "Team1_WinMargin",
        expr(f"if({team1_wins}, PredictedMargin, 0 - PredictedMargin)"),
    )


def prediction_report(
    predictions: DataFrame, before: Sequence[str] = (), after: Sequence[str] = ()
) -> DataFrame:
    """Select the published prediction columns between the ``before`` and ``after`` columns.

    ``GameID`` is omitted if the input has no ``match_id`` column.
    """
    renamed = [
        col(source).alias(target)
        for source, target in _PUBLISHED_NAMES.items()
        if source in predictions.columns
    ]
    return with_signed_margin(predictions).select(
        *before, *renamed, *OUTCOME_COLUMNS, *after
    )
