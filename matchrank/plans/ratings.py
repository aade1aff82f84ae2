"""Team statistics and the standard ratings, computed from the unfiltered games table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchrank.operators import ratings, teams
from matchrank.operators.sides import game_sides, without_team_ids
from matchrank.options import DEFAULT_OPTIONS, ForecastOptions
from matchrank.sources.tables import load_games


def schedule_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a home row and an away row per game, forming the team game logs and the schedule graph's edge list."""
    sides = game_sides(load_games(spark, tables_dir), ["game_id"])
    return sides.select(
        "game_id",
        "is_away",
        "team_id",
        "team",
        "opponent_id",
        "points_for",
        "points_against",
    )


def team_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each team's name, win-loss record, scoring averages and home/away splits."""
    return teams.team_aggregates(load_games(spark, tables_dir))


def teams_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a lookup table mapping each team id to the name used in its first home game."""
    return team_aggregates(spark, tables_dir).select("team_id", "team")


def teams_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a lookup table of distinct non-blank team names, for use when ids are unreliable."""
    return teams.team_aggregates(
        without_team_ids(load_games(spark, tables_dir))
    ).select("team_id", "team")


def team_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each team's games played, wins, losses and win percentage."""
    return _team_averages(spark, tables_dir).select("team_id", *teams.RECORD_COLUMNS)


def team_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each team's average points scored, points conceded and margin per game."""
    return _team_averages(spark, tables_dir).select("team_id", *teams.SCORING_COLUMNS)


def venue_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each team's game count and mean margin, split by home and away."""
    return teams.venue_splits(load_games(spark, tables_dir))


def shrunk_rating(
    spark: SparkSession, tables_dir: str, options: ForecastOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each team's mean margin, both raw and shrunk towards 0. Fewer games mean stronger shrinkage."""
    rating_columns = col("avg_margin").alias("rating"), ratings.shrunk_rating(
        options.alpha
    ).alias("rating_shrunk")
    return _team_averages(spark, tables_dir).select(
        "team_id", "games_played", *rating_columns
    )


def sos_rating(
    spark: SparkSession, tables_dir: str, options: ForecastOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each team's shrunk rating before and after the strength-of-schedule adjustment."""
    return ratings.rate_teams(load_games(spark, tables_dir), options.ratings).select(
        "team_id", *options.ratings
    )


def team_ratings(
    spark: SparkSession, tables_dir: str, options: ForecastOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the full team table: aggregates plus the raw, shrunk and schedule-adjusted ratings."""
    return ratings.team_ratings(
        load_games(spark, tables_dir), **vars(options.ratings["rating_sos"])
    )


def team_ratings_by_name(
    spark: SparkSession, tables_dir: str, options: ForecastOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the full team table keyed by team name, as for a results file without ids."""
    return ratings.team_ratings(
        without_team_ids(load_games(spark, tables_dir)),
        **vars(options.ratings["rating_sos"])
    )


def opponent_strength(
    spark: SparkSession, tables_dir: str, options: ForecastOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each team's strength of schedule: the mean shrunk rating of its opponents."""
    return ratings.opponent_strength(load_games(spark, tables_dir), options.alpha)


def sos_converged(
    spark: SparkSession, tables_dir: str, options: ForecastOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return schedule-adjusted ratings with their converged values, to show the error left after five iterations."""
    return ratings.converged_ratings(
        load_games(spark, tables_dir), options.ratings["rating_sos"]
    )


def _team_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return teams.with_averages(teams.team_totals(load_games(spark, tables_dir)))
