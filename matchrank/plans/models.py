"""Jobs that fit margin and win probability models."""

import logging
from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matchrank.filesystem import join_path
from matchrank.operators import margin_model, ridge, win_chance
from matchrank.operators.bayes import MarginScale
from matchrank.operators.evaluation import TEST_FROM, split_by_date
from matchrank.operators.features import (
    GAME_SIDES,
    home_margin,
    model_difference,
    training_features,
)
from matchrank.operators.pregame import pregame_ratings
from matchrank.operators.ratings import rate_teams
from matchrank.operators.sides import join_teams_to_games
from matchrank.operators.teams import team_totals
from matchrank.operators.title_odds import title_odds
from matchrank.options import (
    DEFAULT_OPTIONS,
    DEFAULT_RATINGS,
    ForecastOptions,
    RatingSpec,
)
from matchrank.plans.inputs import materialize_clean_games
from matchrank.scaling.scratch import materialize
from matchrank.sources.tables import (
    load_games,
    load_matchups,
    resolve_output_dir,
    create_small_df,
    store,
)

logger = logging.getLogger(__name__)

TEAM_STAT_FEATURES = (
    "rating_shrunk",
    "rating_sos",
    "win_pct",
    "avg_points_for",
    "avg_points_against",
)


def fit_ridge(
    spark: SparkSession, tables_dir: str, options: ForecastOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Fit a ridge regression of margin on rating difference for both ratings, and report in-sample metrics."""
    games = load_games(spark, tables_dir)
    fits = ridge.fit_ratings(
        games, rate_teams(games, options.ratings), list(options.ratings)
    )
    rows = [(name, *astuple(fit)) for name, fit in fits.items()]
    return create_small_df(spark, rows, f"rating_col STRING, {ridge.FIT_SCHEMA}")


def fit_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the in-sample RMSE and R squared of the default linear model, skipping the schedule adjustment."""
    games = load_games(spark, tables_dir)
    features = training_features(
        games, rate_teams(games, {"rating_shrunk": RatingSpec.shrunk()})
    )
    return ridge.fit_ridge(features).select("games_used", "rmse", "r2")


def fit_ridge_multi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a ridge model on the differences in five correlated team statistics and return its coefficients."""
    games = load_games(spark, tables_dir)
    games_with_stats = join_teams_to_games(
        games, rate_teams(games, DEFAULT_RATINGS).select("team_id", *TEAM_STAT_FEATURES)
    )
    features = games_with_stats.withColumns(
        {name: model_difference(name, GAME_SIDES) for name in TEAM_STAT_FEATURES}
    )
    rows = []
    if fit := ridge.fit_linear(features, TEAM_STAT_FEATURES, home_margin()):
        model, rmse = fit
        rows = [(*term, rmse) for term in model.terms()]
    return create_small_df(spark, rows, "term STRING, coefficient DOUBLE, rmse DOUBLE")


def win_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict team 1's win probability for each matchup from historical rating differences and outcomes."""
    probabilities, model = _predict_win_probabilities(spark, tables_dir)
    return probabilities.select(
        "match_id",
        "team1_win_prob",
        lit(model.slope).alias("slope"),
        lit(model.home_edge).alias("home_edge"),
    )


def conference_title_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each team's probability of winning its conference, given the matchup win probabilities."""
    return title_odds(
        _predict_win_probabilities(spark, tables_dir)[0],
        team_totals(load_games(spark, tables_dir)),
    )


def feature_margin_model(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train on rating, form, rest and head-to-head features before ``test_from``, and predict the holdout games.

    Writes the ``model``, the ``predictions``, and an ``errors`` table with the mean absolute error of both the
    model and the rating difference baseline.
    """
    games = materialize_clean_games(spark, tables_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    scale = MarginScale.of(split_by_date(games, test_from)[0])
    train, test = split_by_date(
        materialize(margin_model.margin_features(games, scale)), test_from
    )
    model = margin_model.MarginModel.fit(train, scale)
    model.save(spark, join_path(out_dir, "model"))
    test_predictions = test.select(
        "game_id",
        "margin",
        "rating_diff",
        model.linear.predict().alias("predicted_margin"),
    )
    predictions = store(test_predictions, join_path(out_dir, "predictions"))
    metrics = predictions.selectExpr(
        "count(*) AS test_games",
        "avg(abs(margin - predicted_margin)) AS model_mae",
        "avg(abs(margin - rating_diff)) AS rating_diff_mae",
    )
    logger.info(
        "Held-out errors of the margin model: %s",
        store(metrics, join_path(out_dir, "errors")).first().asDict(),
    )
    return predictions


def _predict_win_probabilities(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, win_chance.WinModel]:
    games = materialize_clean_games(spark, tables_dir)
    model = win_chance.fit_win_model(pregame_ratings(games))
    stats = rate_teams(games, {"rating_shrunk": RatingSpec.shrunk()})
    return (
        win_chance.win_probabilities(load_matchups(spark, tables_dir), stats, model),
        model,
    )
