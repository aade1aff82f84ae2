"""Input loaders shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from matchrank.filesystem import join_path, get_modification_time
from matchrank.operators.ratings import add_ratings
from matchrank.operators.teams import team_aggregates
from matchrank.operators.validation import RESULT_COLUMNS, clean_games
from matchrank.options import DEFAULT_OPTIONS, ForecastOptions
from matchrank.scaling.scratch import materialize
from matchrank.sources.tables import load_games, read_table

CLEAN_GAMES = "clean_games"


def load_clean_games(
    spark: SparkSession, tables_dir: str, *extra_cols: str
) -> DataFrame:
    """Load the dates, IDs, scores and any ``extra_cols`` of the clean games, for jobs that scan them once.

    Reuses the output of ``validate_games`` in ``tables_dir`` if it is newer than the games table.
    """
    columns = [*RESULT_COLUMNS, *extra_cols]
    if _has_clean_games(spark, tables_dir):
        return spark.read.parquet(join_path(tables_dir, CLEAN_GAMES)).select(*columns)
    return clean_games(read_table(spark, tables_dir, "games"), columns)


def materialize_clean_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return materialized clean games so that jobs that scan them repeatedly run validation only once."""
    games = load_clean_games(spark, tables_dir)
    return games if _has_clean_games(spark, tables_dir) else materialize(games)


def materialize_team_stats(
    spark: SparkSession,
    tables_dir: str,
    *rating_cols: str,
    options: ForecastOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Aggregate all rows of the games table by team and add ``rating_cols`` as configured in ``options``."""
    games = load_games(spark, tables_dir)
    return add_ratings(
        team_aggregates(games),
        games,
        {name: options.ratings[name] for name in rating_cols},
    )


def _has_clean_games(spark: SparkSession, tables_dir: str) -> bool:
    validated_at = get_modification_time(
        spark, join_path(tables_dir, CLEAN_GAMES, "_SUCCESS")
    )
    return validated_at > 0 and validated_at > get_modification_time(
        spark, join_path(tables_dir, "games.parquet")
    )
