"""Data quality checks for game results, team names and schedule structure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchrank.filesystem import join_path
from matchrank.operators import identity, network, score_checks, standings, validation
from matchrank.operators.teams import team_aggregates
from matchrank.plans.inputs import CLEAN_GAMES, load_clean_games
from matchrank.scaling.concurrency import run_concurrently
from matchrank.scaling.scratch import materialize
from matchrank.sources.tables import (
    load_games,
    load_matchups,
    resolve_output_dir,
    read_table,
    store,
)


def validate_games(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated clean games, quarantine rejected rows, and return each game's validation status."""
    raw_games, out_dir = read_table(spark, tables_dir, "games"), resolve_output_dir(
        spark, out_dir
    )
    validated_games = materialize(validation.validate_games(raw_games))
    clean_games = validated_games.filter(col("status") == validation.CLEAN).select(
        *validation.CLEAN_COLUMNS
    )
    run_concurrently(
        spark,
        lambda: store(clean_games, join_path(out_dir, CLEAN_GAMES)),
        lambda: store(
            validation.rejected_rows(raw_games, validated_games),
            join_path(out_dir, "quarantine"),
        ),
    )
    return validated_games.select("game_id", "copies", "status", "played_on")


def parsed_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each row's raw and parsed scores. Malformed scores parse to null."""
    games = validation.with_empty_as_null(read_table(spark, tables_dir, "games"))
    return validation.with_scores(games).select(
        "game_id", "home_pts", "home_score", "away_pts", "away_score"
    )


def suspect_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find parsed scores that are negative or implausibly high, with their effect on the team's mean margin."""
    return score_checks.find_score_outliers(read_table(spark, tables_dir, "games"))


def team_identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find team ids that map to multiple names and names that map to multiple ids."""
    return identity.identity_conflicts(load_games(spark, tables_dir))


def matchup_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag matchup sides whose rating would silently default to 0, or whose name and id lookups disagree."""
    return identity.matchup_coverage(
        load_matchups(spark, tables_dir), team_aggregates(load_games(spark, tables_dir))
    )


def suggest_team_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest team ids for matchup sides that the baseline cannot match, by comparing normalized names."""
    return identity.suggest_team_ids(
        load_matchups(spark, tables_dir), team_aggregates(load_games(spark, tables_dir))
    )


def schedule_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the connected components of the schedule graph. Ratings are only comparable within a component."""
    return network.schedule_components(load_games(spark, tables_dir))


def approx_schedule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return approximate distinct counts of teams and pairings per month, per season and overall."""
    return standings.schedule_coverage(load_clean_games(spark, tables_dir))
