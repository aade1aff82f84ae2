"""A margin model based on ratings, recent form, rest and head-to-head record.

Every feature is computed from strictly earlier days. Mistyped scores would dominate both the features
and a least-squares fit, so margins are clipped to a plausible range for both.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lag, least, lit

from matchrank.filesystem import PathLike, join_path
from matchrank.functions.numbers import null_as_zero
from matchrank.operators.bayes import MarginScale
from matchrank.operators.pairings import PAIR_KEYS, unordered_pair
from matchrank.operators.pregame import (
    FORM_GAMES,
    TEAM_DAY_KEYS,
    join_team_days,
    prior_days_window,
)
from matchrank.operators.ridge import LinearModel, fit_linear
from matchrank.operators.sides import game_sides
from matchrank.options import ALPHA
from matchrank.scaling.joins import lookup
from matchrank.scaling.scratch import materialize_all
from matchrank.sources.tables import create_small_df, store

TEAM_FEATURES = ("rating", "steady_rating", "form", "long_form", "rest")
FEATURES = (*[f"{name}_diff" for name in TEAM_FEATURES], "head_to_head")

_LONG_FORM_DAYS = 20
_FULLY_RESTED_DAYS = 14
_MODEL_SCHEMA = "centre DOUBLE, deviation DOUBLE, coefficients MAP<STRING, DOUBLE>, intercept DOUBLE"


def margin_features(games: DataFrame, scale: MarginScale) -> DataFrame:
    """Compute :data:`FEATURES` and the label ``steady_margin`` for each materialized clean game.

    ``steady_rating`` is the shrunk rating on clipped margins with home advantage removed. ``form`` and
    ``long_form`` are the same measure over the last 5 and 20 game days, and ``head_to_head`` over the
    two teams' previous meetings. ``rest`` is the number of days since the last game, capped at 14.
    """
    steady_margin = expr(scale.plausible_margin()).alias("steady_margin")
    games = games.select("*", steady_margin, *unordered_pair("home_id", "away_id"))
    team_days, pair_days = materialize_all(
        _daily_team_features(games), _daily_head_to_head(games)
    )
    # Join the single head-to-head column first to minimize shuffles of the wider team features.
    with_head_to_head = lookup(games, pair_days, [*PAIR_KEYS, "played_on"]).drop(
        *PAIR_KEYS
    )
    return join_team_days(with_head_to_head, team_days, base=games).selectExpr(
        "game_id",
        "played_on",
        "home_score - away_score AS margin",
        "steady_margin",
        *[f"home_{name} - away_{name} AS {name}_diff" for name in TEAM_FEATURES],
        "coalesce(if(home_id <= away_id, low_lead, -low_lead), 0D) AS head_to_head",
    )


@dataclass(frozen=True)
class MarginModel:
    """A linear model on :func:`margin_features`, with the scale required to build those features."""

    scale: MarginScale
    linear: LinearModel

    @classmethod
    def fit(cls, features: DataFrame, scale: MarginScale) -> MarginModel:
        """Fit a ridge model of the home margin, falling back to the rating difference without training data."""
        result = fit_linear(features, FEATURES, col("steady_margin") + scale.centre)
        return cls(
            scale,
            LinearModel({"rating_diff": 1.0}, 0.0) if result is None else result[0],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> MarginModel:
        """Load a model written by :meth:`save`."""
        centre, deviation, coefficients, intercept = (
            spark.read.schema(_MODEL_SCHEMA).parquet(join_path(path)).first()
        )
        return cls(MarginScale(centre, deviation), LinearModel(coefficients, intercept))

    def save(self, spark: SparkSession, path: PathLike) -> None:
        """Write the model as a single-row table."""
        store(
            create_small_df(
                spark, [(*astuple(self.scale), *astuple(self.linear))], _MODEL_SCHEMA
            ),
            path,
        )


def _daily_team_features(games: DataFrame) -> DataFrame:
    """Compute :data:`TEAM_FEATURES` for each team as of the start of each game day."""
    rest_days = datediff(
        "played_on",
        lag("played_on").over(Window.partitionBy("team_id").orderBy("played_on")),
    )
    return (
        game_sides(games, ["played_on", "steady_margin"])
        .groupBy(*TEAM_DAY_KEYS)
        .agg(
            expr("count(*) AS games"),
            expr("sum(margin) AS net"),
            expr("sum(if(is_away, -steady_margin, steady_margin)) AS steady_net"),
        )
        .select(
            *TEAM_DAY_KEYS,
            _shrunk_mean("net", prior_days_window()).alias("rating"),
            _shrunk_mean("steady_net", prior_days_window()).alias("steady_rating"),
            _shrunk_mean("steady_net", prior_days_window(count=FORM_GAMES)).alias(
                "form"
            ),
            _shrunk_mean("steady_net", prior_days_window(count=_LONG_FORM_DAYS)).alias(
                "long_form"
            ),
            least(rest_days, lit(_FULLY_RESTED_DAYS)).cast("double").alias("rest"),
        )
    )


def _daily_head_to_head(games: DataFrame) -> DataFrame:
    """Compute the lower id's shrunk mean margin over the higher id before each day they met, omitting zeros."""
    return (
        games.groupBy(*PAIR_KEYS, "played_on")
        .agg(
            expr("count(*) AS games"),
            expr("sum(if(home_id = low_id, steady_margin, -steady_margin)) AS net"),
        )
        .select(
            *PAIR_KEYS,
            "played_on",
            _shrunk_mean("net", prior_days_window(PAIR_KEYS)).alias("low_lead"),
        )
        .filter("low_lead != 0")
    )


def _shrunk_mean(total_col: str, window: WindowSpec) -> Column:
    return null_as_zero(
        F.sum(total_col).over(window) / (F.sum("games").over(window) + ALPHA)
    )
