"""Streaming jobs that use frozen ratings: matchup prediction, error monitoring and ridge refitting."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import astuple
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from matchrank.filesystem import PathLike, join_path
from matchrank.functions.calendar import utc_day
from matchrank.functions.numbers import sql_double
from matchrank.operators.features import (
    GAME_SIDES,
    baseline_difference,
    home_margin,
    model_difference,
)
from matchrank.operators.forecast import Forecast
from matchrank.operators.prediction import predict_linear, prediction_report
from matchrank.operators.ratings import rate_teams
from matchrank.operators.reports import valid_reports
from matchrank.operators.ridge import FIT_SCHEMA, RidgeFit, fit_ratings, moments
from matchrank.operators.sides import join_teams_to_games
from matchrank.operators.validation import with_scores
from matchrank.options import DEFAULT_OPTIONS, RIDGE_PENALTY, RatingSpec
from matchrank.scaling.joins import (
    JoinStrategy,
    fits_broadcast,
    lookup,
    materialize_if_large,
)
from matchrank.scaling.scratch import materialize
from matchrank.sources.conform import conform_matchups
from matchrank.sources.incremental import AppendTable, SortedTable
from matchrank.sources.tables import create_small_df, store
from matchrank.streaming.job import StreamJob
from matchrank.streaming.reports import deduplicate_reports


class FrozenModel:
    """Team ratings and an optional ridge fit, persisted at ``path`` for reuse across runs."""

    def __init__(self, spark: SparkSession, path: PathLike) -> None:
        self._spark = spark
        self._path = path

    def store_ratings(
        self, games: DataFrame, spec: RatingSpec = DEFAULT_OPTIONS.rating
    ) -> FrozenModel:
        """Compute and persist a rating for each team id in ``games``."""
        ratings = rate_teams(games, {"rating": spec}).select("team_id", "rating")
        store(ratings, join_path(self._path, "ratings"))
        return self

    def store_fit(self, games: DataFrame) -> FrozenModel:
        """Fit the ridge model on ``games`` using the stored ratings, and persist it."""
        return self._store_fit(fit_ratings(games, self.ratings(), ["rating"])["rating"])

    def store_forecast(self, forecast: Forecast) -> FrozenModel:
        """Persist a forecast's ratings and its fit, if any. The forecast's games must have team ids."""
        ratings = forecast.team_stats.select(
            "team_id", col(forecast.options.rating_col).alias("rating")
        )
        store(ratings, join_path(self._path, "ratings"))
        return self._store_fit(forecast.fit) if forecast.fit else self

    def _store_fit(self, fit: RidgeFit) -> FrozenModel:
        store(
            create_small_df(self._spark, [astuple(fit)], FIT_SCHEMA),
            join_path(self._path, "fit"),
        )
        return self

    def ratings(self) -> DataFrame:
        """Read the stored ``team_id`` and ``rating`` columns."""
        return self._spark.read.schema("team_id BIGINT, rating DOUBLE").parquet(
            join_path(self._path, "ratings")
        )

    def ratings_for(self, batch_df: DataFrame, *id_columns: str) -> DataFrame:
        """Return ratings for at least the batch's teams, pruning a large table to avoid shuffling it per batch."""
        ratings = self.ratings()
        if fits_broadcast(ratings):
            return ratings
        team_ids = materialize(
            batch_df.select(explode(array(*id_columns)).alias("team_id")).distinct()
        )
        return materialize(lookup(ratings, team_ids, ["team_id"], how="inner"))

    def fit(self) -> RidgeFit:
        """Load the stored ridge model."""
        return RidgeFit(
            *self._spark.read.schema(FIT_SCHEMA)
            .parquet(join_path(self._path, "fit"))
            .first()
        )


class PredictionStream(StreamJob):
    """Append the ridge model's prediction for each matchup as it arrives."""

    table = "matchups"

    def __init__(
        self, spark: SparkSession, out_dir: PathLike, model: FrozenModel
    ) -> None:
        super().__init__(spark, out_dir)
        schema = (
            "GameID BIGINT, Team1 STRING, Team2 STRING, "
            "PredictedWinner STRING, PredictedMargin DOUBLE, Team1_WinMargin DOUBLE"
        )
        self._predictions = AppendTable(
            spark, join_path(out_dir, "predictions"), schema
        )
        self._model = model
        self._fit = model.fit()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return conform_matchups(stream_df).select(
            "match_id", "team1_id", "team1", "team2_id", "team2"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        ratings = self._model.ratings_for(batch_df, "team1_id", "team2_id")
        self._predictions.write(
            prediction_report(predict_linear(batch_df, ratings, self._fit, "rating")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._predictions.read()


class _RunningStatsStream(StreamJob):
    """Base class for running statistics over the results of games outside the rated ``games``.

    Each scored result counts once. Corrections count as additional results, and cancellations do not retract
    earlier ones. The state has at most one row per day, so every batch writes a full snapshot to ``history``.
    The rated game ids are written once, sorted, so that a batch reads only the id ranges it references.
    """

    table = "result_feed"

    # The state table's schema, and the subset of its columns returned by result().
    _schema: ClassVar[str]
    _figures: ClassVar[tuple[str, ...]]

    def __init__(
        self,
        spark: SparkSession,
        out_dir: PathLike,
        model: FrozenModel,
        games: DataFrame,
    ) -> None:
        super().__init__(spark, out_dir)
        self._model = model
        self._rated_games = SortedTable(
            spark, join_path(out_dir, "rated_games"), "game_id BIGINT", "game_id"
        )
        self._rated_games.write(games.select("game_id").dropna().distinct(), 0)
        self.history = AppendTable(spark, join_path(out_dir, "history"), self._schema)

    @abstractmethod
    def _updated(self, state_df: DataFrame, results: DataFrame) -> DataFrame:
        """Return ``state_df`` updated with new ``results``, which include ``home_rating`` and ``away_rating``."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        results = with_scores(
            valid_reports(stream_df).filter("kind = 'result'")
        ).filter(home_margin().isNotNull())
        side_columns = ["home_id", "home_score", "away_id", "away_score"]
        return deduplicate_reports(
            results.select("report_id", "game_id", "reported_at", *side_columns)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        reports = materialize(batch_df)
        ratings = self._model.ratings_for(reports, "home_id", "away_id").filter(
            "team_id IS NOT NULL"
        )
        strategy = JoinStrategy.choose(reports, ratings, ["home_id"], ["away_id"])
        results = join_teams_to_games(
            self.of_new_games(reports), ratings, strategy=strategy
        )
        self.history.write(
            self._updated(
                self.history.read_batches([batch_id - 1] if batch_id else []), results
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.history.read_batches(self.history.batches()[-1:]).select(
            *self._figures
        )

    def of_new_games(self, reports: DataFrame) -> DataFrame:
        """Anti-join the materialized ``reports`` against the rated game ids."""
        reported_ids = materialize_if_large(reports.select("game_id").distinct())
        rated_ids = self._rated_games.read(0, only=reported_ids).selectExpr(
            "game_id", "true AS is_rated"
        )
        # rated_ids is a subset of reported_ids, so use the latter's size to choose the join strategy.
        strategy = JoinStrategy.choose(reports, reported_ids, ["game_id"])
        return lookup(reports, rated_ids, ["game_id"], strategy=strategy).filter(
            "is_rated IS NULL"
        )


class ForecastErrorStream(_RunningStatsStream):
    """Track the error between rating differences and the margins of new results, per UTC report day.

    Late reports always count toward the day they were sent, so daily aggregates are never finalized.
    """

    _schema = (
        "report_day DATE, reports BIGINT, bias DOUBLE, mae DOUBLE, rmse DOUBLE, "
        "errors DOUBLE, absolute_errors DOUBLE, squared_errors DOUBLE"
    )
    _figures = ("report_day", "reports", "bias", "mae", "rmse")

    def _updated(self, state_df: DataFrame, results: DataFrame) -> DataFrame:
        error = home_margin() - baseline_difference("rating", GAME_SIDES)
        terms = {
            "reports": lit(1),
            "errors": error,
            "absolute_errors": F.abs(error),
            "squared_errors": error * error,
        }
        return (
            state_df.select("report_day", *terms)
            .union(results.select(utc_day("reported_at"), *terms.values()))
            .groupBy("report_day")
            .agg(*[F.sum(name).alias(name) for name in terms])
            .selectExpr(
                "*",
                "errors / reports AS bias",
                "absolute_errors / reports AS mae",
                "sqrt(squared_errors / reports) AS rmse",
            )
        )


class RidgeRefitStream(_RunningStatsStream):
    """Refit the ridge model after every batch on all new results received so far.

    The state holds the means and centred moments. Each batch is merged in using the method of Chan et al. (1979).
    """

    _schema = "reports BIGINT, slope DOUBLE, intercept DOUBLE, mean_x DOUBLE, mean_y DOUBLE, sxx DOUBLE, sxy DOUBLE"
    _figures = ("reports", "slope", "intercept")

    def _updated(self, state_df: DataFrame, results: DataFrame) -> DataFrame:
        points = results.select(
            model_difference("rating", GAME_SIDES).alias("x"), home_margin().alias("y")
        )
        batch_stats = points.agg(moments("x", "y").alias("m")).select(
            "m.n", "m.mean_x", "m.mean_y", "m.sxx", "m.sxy"
        )
        # For two rows, twice the sample covariance equals the product of their deltas.
        weight = "try_divide(2D * min(reports) * max(reports), sum(reports))"
        return (
            state_df.select("reports", "mean_x", "mean_y", "sxx", "sxy")
            .union(batch_stats)
            .filter("reports > 0")
            .selectExpr(
                "ifnull(sum(reports), 0) AS reports",
                *[
                    f"try_divide(sum(reports * mean_{v}), sum(reports)) AS mean_{v}"
                    for v in "xy"
                ],
                *[
                    f"sum(sx{v}) + ifnull({weight} * covar_samp(mean_x, mean_{v}), 0) AS sx{v}"
                    for v in "xy"
                ],
            )
            .withColumn("slope", expr(f"sxy / (sxx + {sql_double(RIDGE_PENALTY)})"))
            .withColumn("intercept", expr("mean_y - slope * mean_x"))
        )

    def result(self) -> DataFrame:
        if self.history.batches():
            return super().result()
        return create_small_df(
            self._spark,
            [(0, None, None)],
            "reports BIGINT, slope DOUBLE, intercept DOUBLE",
        )
