"""End-to-end forecast pipeline on DataFrames: rate the teams, rank them and predict the matchups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType

from matchrank.operators.features import (
    with_baseline_differences,
    with_model_differences,
)
from matchrank.operators.hooks import GamesHook, MatchupsHook
from matchrank.operators.prediction import (
    predict_baseline,
    predict_linear,
    with_outcome,
)
from matchrank.operators.ranking import rank_by_columns, rank_teams
from matchrank.operators.ratings import add_ratings
from matchrank.operators.ridge import RidgeFit, fit_ratings
from matchrank.operators.sides import with_hashed_name_keys
from matchrank.operators.teams import (
    summarise_team_sums,
    aggregate_team_sums,
    team_aggregates,
)
from matchrank.options import DEFAULT_OPTIONS, ForecastOptions, RatingSpec
from matchrank.scaling.scratch import materialize
from matchrank.sources.roles import ENTRY_ORDER, GAME_ROLES


@dataclass(frozen=True)
class Forecast:
    """The result of :func:`forecast`.

    ``games`` holds the games used for rating, with every column the games hook returned. ``predictions`` holds
    the matchups with three columns added.
    """

    options: ForecastOptions
    games: DataFrame
    game_count: int
    team_stats: DataFrame
    predictions: DataFrame
    fit: RidgeFit | None

    @cached_property
    def rankings(self) -> DataFrame:
        """All teams ranked by the forecast's rating."""
        return rank_teams(self.team_stats, self.options.rating_col)


def forecast(
    games: DataFrame,
    matchups: DataFrame,
    options: ForecastOptions = DEFAULT_OPTIONS,
    games_hook: GamesHook | None = None,
    matchups_hook: MatchupsHook | None = None,
    *,
    is_stored: bool = False,
) -> Forecast:
    """Forecast canonical ``matchups`` from canonical ``games``.

    The schedule adjustment is computed only if ``options`` require it. Games with a missing score count towards
    the ratings but are excluded from a linear model's fit. Games that are scanned more than once are materialized
    to scratch storage first, unless they are read directly from a table (``is_stored``) and no hook modifies them.
    """
    games = preprocessed_games = games_hook(games) if games_hook else games
    rescans_games = options.model_type == "linear" or options.rating.passes > 0
    if rescans_games and (games_hook or not is_stored):
        games = _materialize_games(games)
    observation = Observation()
    team_sums = aggregate_team_sums(games).observe(
        observation, expr("coalesce(sum(home_games), 0) AS games")
    )
    specs = {
        "rating_shrunk": RatingSpec.shrunk(options.alpha),
        options.rating_col: options.rating,
    }
    teams = summarise_team_sums(team_sums).withColumn("rating", col("avg_margin"))
    use_hashed_keys = rescans_games and isinstance(
        teams.schema["team_id"].dataType, StringType
    )
    if use_hashed_keys:
        games, teams = with_hashed_name_keys(games, materialize(teams))
    teams = add_ratings(teams, games, specs)
    stats = teams.withColumn("team_id", col("team")) if use_hashed_keys else teams
    matchups = (
        matchups_hook(matchups, stats, options.rating_col)
        if matchups_hook
        else matchups
    )
    if options.model_type == "linear":
        fit = fit_ratings(games, teams, [options.rating_col])[options.rating_col]
        predictions = predict_linear(matchups, stats, fit, options.rating_col)
    else:
        fit = None
        predictions = predict_baseline(matchups, stats, options.rating_col)
    return Forecast(
        options, preprocessed_games, observation.get["games"], stats, predictions, fit
    )


class ForecastVariants:
    """Multiple forecasts from the same games, sharing every scan of games and matchups.

    Each distinct rating is one column of a shared team table, and each distinct (model, rating) pair is one
    margin column, so duplicate options add no work. See :func:`forecast` for ``is_stored``.
    """

    def __init__(
        self,
        games: DataFrame,
        variants: Iterable[ForecastOptions],
        *,
        is_stored: bool = False,
    ) -> None:
        self._variants = list(variants)
        specs = dict.fromkeys(options.rating for options in self._variants)
        self._columns = {spec: f"rating{index}" for index, spec in enumerate(specs)}
        games = games if is_stored else _materialize_games(games)
        ratings = {name: spec for spec, name in self._columns.items()}
        self.team_stats = add_ratings(team_aggregates(games), games, ratings)
        cols_to_fit = list(self._margin_sources(self._variants, "linear").values())
        self._fits = (
            fit_ratings(games, self.team_stats, cols_to_fit) if cols_to_fit else {}
        )

    def rating_column(self, options: ForecastOptions) -> str:
        """Return the name of the ``team_stats`` column holding the rating for ``options``."""
        return self._columns[options.rating]

    def margin_column(self, options: ForecastOptions) -> str:
        """Return the name of the :meth:`margins` column holding team 1's unrounded margin for ``options``."""
        return f"{options.model_type}_{self.rating_column(options)}"

    def can_predict(self, options: ForecastOptions) -> bool:
        """Return True unless ``options`` selects a linear model that had no training games."""
        return (
            options.model_type == "baseline"
            or self._fits[self.rating_column(options)].games_used > 0
        )

    def margins(self, matchups: DataFrame) -> DataFrame:
        """Return ``matchups`` with a margin column for every variant."""
        return self._margins(matchups, self._variants)

    def predictions(self, matchups: DataFrame) -> DataFrame:
        """Return one prediction per matchup for each variant that can predict, identified by ``margin_column``."""
        variants = [options for options in self._variants if self.can_predict(options)]
        margin_cols = sorted({self.margin_column(options) for options in variants})
        unpivoted_df = self._margins(matchups, variants).unpivot(
            ["match_id", "team1", "team2"], margin_cols, "margin_column", "m"
        )
        return with_outcome(unpivoted_df, col("m")).drop("m")

    def rankings(self) -> DataFrame:
        """Return one ranking per distinct rating, identified by ``rating_column``."""
        return rank_by_columns(
            self.team_stats, list(self._columns.values()), "rating_column"
        )

    def _margins(
        self, matchups: DataFrame, variants: Sequence[ForecastOptions]
    ) -> DataFrame:
        baseline_cols = self._margin_sources(variants, "baseline")
        linear_cols = self._margin_sources(variants, "linear")
        baseline_df = with_baseline_differences(
            matchups, self.team_stats, baseline_cols
        )
        linear_margins = {
            name: self._fits[rating_col].predict(col(name))
            for name, rating_col in linear_cols.items()
        }
        return with_model_differences(
            baseline_df, self.team_stats, linear_cols, base=matchups
        ).withColumns(linear_margins)

    def _margin_sources(
        self, variants: Sequence[ForecastOptions], model_type: str
    ) -> dict[str, str]:
        """Map each margin column of ``model_type`` to its source rating column."""
        model_variants = [
            options for options in variants if options.model_type == model_type
        ]
        return {
            self.margin_column(options): self.rating_column(options)
            for options in model_variants
        }


def _materialize_games(games: DataFrame) -> DataFrame:
    """Materialize only the columns that ratings need, so later passes do not re-parse the source."""
    required_cols = {ENTRY_ORDER, "game_id", *(role.name for role in GAME_ROLES)}
    return materialize(
        games.select(*[name for name in games.columns if name in required_cols])
    )
