"""The two extension points for running custom code in a forecast, and some built-in hooks."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from matchrank.operators.features import join_stats_for_model

# Receives the loaded games before ratings are computed, and returns the games to use.
GamesHook = Callable[[DataFrame], DataFrame]
# Receives the matchups, the team statistics and the active rating column name, and returns the matchups.
MatchupsHook = Callable[[DataFrame, DataFrame, str], DataFrame]


def scored_games_only(games: DataFrame) -> DataFrame:
    """Games hook: filter out games with a missing score, rather than counting them as losses for both sides."""
    return games.filter("home_score IS NOT NULL AND away_score IS NOT NULL")


def describe_cells(games: DataFrame) -> DataFrame:
    """Games hook: add ``score_state`` and ``same_conference``. Requires ``HomePts`` and ``AwayPts`` columns.

    ``score_state`` indicates whether a game has both scores, an unparseable value such as "forfeit", or an empty cell.
    """
    score_state_expr = """CASE
        WHEN home_score IS NOT NULL AND away_score IS NOT NULL THEN 'scored'
        WHEN HomePts IS NOT NULL AND home_score IS NULL OR AwayPts IS NOT NULL AND away_score IS NULL THEN 'junk'
        ELSE 'empty' END AS score_state"""
    return games.selectExpr(
        "*", score_state_expr, "home_conf = away_conf AS same_conference"
    )


def add_win_pcts(matchups: DataFrame, stats: DataFrame, _rating_col: str) -> DataFrame:
    """Matchups hook: add ``team1_win_pct`` and ``team2_win_pct``, which are null for unknown teams."""
    return join_stats_for_model(
        matchups, stats.filter("team_id IS NOT NULL"), ["win_pct"]
    )
