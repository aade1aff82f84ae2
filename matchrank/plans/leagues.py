"""Jobs that process uploaded league folders. Each league is processed independently."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchrank.filesystem import PathLike, join_path
from matchrank.operators.elo import league_elo
from matchrank.operators.features import training_features
from matchrank.operators.prediction import predict_baseline, prediction_report
from matchrank.operators.ranking import rank_teams
from matchrank.operators.ratings import rate_teams, team_ratings
from matchrank.operators.ridge import fit_ridge, with_residual_rmse
from matchrank.options import RatingSpec
from matchrank.scaling.concurrency import run_concurrently
from matchrank.scaling.scratch import materialize
from matchrank.sources.league_files import (
    validate_league_folders,
    resolve_header_roles,
    parse_league_games,
    parse_league_matchups,
)
from matchrank.sources.tables import resolve_output_dir, read_table, store

logger = logging.getLogger(__name__)

LEAGUE_KEYS = ("league_id",)


def resolve_file_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map the header columns of each uploaded results or matchup file to their roles."""
    return resolve_header_roles(_read_league_files(spark, tables_dir))


def check_league_folders(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each folder's forecast inputs. The ``folders`` output table also explains how to fix failures."""
    folders = _report_folders(
        _read_league_files(spark, tables_dir), resolve_output_dir(spark, out_dir)
    )
    return folders.drop("reason")


def conform_games(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all leagues' results to one typed table, and report files that are missing a required column."""
    files = _read_league_files(spark, tables_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    errors = validate_league_folders(files).select("league_id", "results_problem.*")
    _write_folder_report(
        errors.filter("missing_role IS NOT NULL"), join_path(out_dir, "skipped_results")
    )
    side_columns = [
        f"{side}_{name}"
        for side in ("home", "away")
        for name in ("id", "team", "score")
    ]
    return store(
        parse_league_games(files).select("league_id", "row_no", *side_columns),
        join_path(out_dir, "games"),
    )


def conform_matchups(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all leagues' matchups to one typed table, and report leagues without a valid matchup file."""
    files = _read_league_files(spark, tables_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    errors = validate_league_folders(files).select(
        "league_id", "matchup_file", "matchups_problem.*"
    )
    _write_folder_report(
        errors.filter("status IS NOT NULL"), join_path(out_dir, "skipped_matchups")
    )
    columns = [
        "league_id",
        "row_no",
        "file_name",
        "match_id",
        "team1_id",
        "team1",
        "team2_id",
        "team2",
    ]
    return store(
        parse_league_matchups(files).select(*columns), join_path(out_dir, "matchups")
    )


def forecast_league_folders(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the default forecast for every valid folder. Invalid folders are reported in ``folders``."""
    out_dir = resolve_output_dir(spark, out_dir)
    files = _read_valid_folder_files(spark, tables_dir, out_dir)
    stats, matchups = run_concurrently(
        spark,
        lambda: team_ratings(parse_league_games(files), sos_iters=0, scope=LEAGUE_KEYS),
        lambda: materialize(parse_league_matchups(files)),
    )
    report = prediction_report(
        predict_baseline(matchups, stats, scope=LEAGUE_KEYS),
        before=[*LEAGUE_KEYS, "row_no"],
    )
    predictions, _ = run_concurrently(
        spark,
        lambda: _write_by_league(report, join_path(out_dir, "predictions")),
        lambda: _write_by_league(
            rank_teams(stats, scope=LEAGUE_KEYS).drop("team_id"),
            join_path(out_dir, "rankings"),
        ),
    )
    return predictions


def rank_league_folders(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each league's rankings by schedule-adjusted rating, computed directly from its results file."""
    out_dir = resolve_output_dir(spark, out_dir)
    games = materialize(
        parse_league_games(_read_valid_folder_files(spark, tables_dir, out_dir))
    )
    rankings = rank_teams(
        team_ratings(games, scope=LEAGUE_KEYS), "rating_sos", LEAGUE_KEYS
    )
    return _write_by_league(rankings.drop("team_id"), join_path(out_dir, "rankings"))


def fit_league_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a separate ridge model for each league with a scored game, and report its in-sample RMSE."""
    games = materialize(parse_league_games(_read_league_files(spark, tables_dir)))
    stats = rate_teams(games, {"rating_shrunk": RatingSpec.shrunk()}, LEAGUE_KEYS)
    features = materialize(
        training_features(games, stats, scope=LEAGUE_KEYS).select(
            *LEAGUE_KEYS, "rating_diff", "margin"
        )
    )
    fits = materialize(fit_ridge(features, LEAGUE_KEYS).filter("games_used > 0"))
    return with_residual_rmse(fits, features, LEAGUE_KEYS).select(
        *LEAGUE_KEYS, "games_used", "slope", "intercept", "rmse"
    )


def league_elo_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute standard game-by-game Elo ratings for each league, in the row order of its results file."""
    return league_elo(parse_league_games(_read_league_files(spark, tables_dir)))


def read_league(spark: SparkSession, table: PathLike, league_id: int) -> DataFrame:
    """Read one league's rows from a table written by these jobs."""
    return spark.read.parquet(join_path(table)).filter(col("league_id") == league_id)


def _read_league_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "league_files")


def _read_valid_folder_files(
    spark: SparkSession, tables_dir: str, out_dir: str
) -> DataFrame:
    files = _read_league_files(spark, tables_dir)
    return files.join(
        _report_folders(files, out_dir).filter("status = 'ok'"),
        "league_id",
        "left_semi",
    )


def _report_folders(files: DataFrame, out_dir: str) -> DataFrame:
    folders = validate_league_folders(files).select(
        "league_id", "matchup_file", "status", "missing_role", "key_mode", "reason"
    )
    return _write_folder_report(folders, join_path(out_dir, "folders"))


def _write_folder_report(folders: DataFrame, path: str) -> DataFrame:
    report = store(folders, path)
    if failed_count := report.filter("status != 'ok'").count():
        logger.warning(
            "%d league folders have a problem; the reasons are in %s",
            failed_count,
            path,
        )
    return report


def _write_by_league(rows: DataFrame, path: str) -> DataFrame:
    """Write files sorted by league for data skipping; partitioning by league would create millions of small files."""
    return store(
        rows.hint("rebalance", "league_id").sortWithinPartitions(*rows.columns[:2]),
        path,
    )
