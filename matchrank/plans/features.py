"""Jobs that compute game and matchup features, home advantage and conference strength."""

from pyspark.sql import DataFrame, SparkSession

from matchrank.operators import features, pairings, pregame, standings
from matchrank.operators.ratings import rate_teams
from matchrank.options import RatingSpec
from matchrank.plans.inputs import (
    load_clean_games,
    materialize_clean_games,
    materialize_team_stats,
)
from matchrank.sources.tables import load_games, load_matchups


def training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the ridge model's training set: the rating difference and margin for each row of the games table."""
    games = load_games(spark, tables_dir)
    stats = rate_teams(games, {"rating_shrunk": RatingSpec.shrunk()})
    return features.training_features(games, stats).select(
        "game_id", "home_id", "away_id", "rating_diff", "margin"
    )


def lookup_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each matchup's team names and shrunk ratings, looked up by name as in the baseline model."""
    stats = materialize_team_stats(spark, tables_dir, "rating_shrunk")
    rated = features.lookup_ratings(load_matchups(spark, tables_dir), stats)
    return rated.select("match_id", "team1", "team1_rating", "team2", "team2_rating")


def matchup_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return both teams' ratings joined by name (baseline model) and their difference joined by ID (ridge model)."""
    stats = materialize_team_stats(spark, tables_dir, "rating_shrunk")
    matchups = load_matchups(spark, tables_dir)
    rated = features.matchup_features(
        features.lookup_ratings(matchups, stats), stats, base=matchups
    )
    return rated.select("match_id", "team1_rating", "team2_rating", "rating_diff")


def pregame_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a training set of point-in-time ratings per clean game, using only earlier dates to avoid leakage."""
    return pregame.pregame_ratings(materialize_clean_games(spark, tables_dir)).select(
        "game_id",
        "played_on",
        "home_prior",
        "away_prior",
        "home_rating",
        "away_rating",
        "rating_diff",
        "margin",
    )


def rest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each team's rest days before each clean game."""
    return pregame.rest_days(materialize_clean_games(spark, tables_dir))


def recent_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each team's last five results and current win streak before each clean game."""
    return pregame.recent_form(materialize_clean_games(spark, tables_dir))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the head-to-head record of the two teams in each matchup."""
    return pairings.head_to_head(
        load_matchups(spark, tables_dir), load_clean_games(spark, tables_dir)
    )


def common_opponents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return both teams' performance against common opponents for each matchup."""
    return pairings.common_opponents(
        load_matchups(spark, tables_dir), load_clean_games(spark, tables_dir)
    )


def home_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute home advantage by season and conference, with season-level and overall rollups."""
    return standings.home_advantage(load_clean_games(spark, tables_dir, "home_conf"))


def conference_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate each conference's results against every other conference it has played."""
    return standings.conference_strength(
        load_clean_games(spark, tables_dir, "home_conf", "away_conf")
    )
