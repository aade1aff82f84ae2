"""Jobs that run forecasts from CSV files, tables or a queue of run requests."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, expr, greatest, least

from matchrank.filesystem import PathLike, join_path
from matchrank.functions.numbers import two_decimals
from matchrank.operators import prediction
from matchrank.operators.forecast import Forecast, ForecastVariants, forecast
from matchrank.operators.hooks import (
    GamesHook,
    MatchupsHook,
    add_win_pcts,
    describe_cells,
    scored_games_only,
)
from matchrank.operators.ratings import rate_teams
from matchrank.operators.requests import options_from_request, resolve_requests
from matchrank.operators.ridge import RidgeFit
from matchrank.operators.sides import join_teams_to_games
from matchrank.options import (
    DEFAULT_OPTIONS,
    MODEL_TYPES,
    RATING_COLUMNS,
    ForecastOptions,
)
from matchrank.scaling.concurrency import run_concurrently
from matchrank.scaling.scratch import materialize, scratch_scope
from matchrank.sources.csv_files import find_matchup_file, read_games, read_matchups
from matchrank.sources.outputs import (
    RequestArchive,
    RunArchive,
    current_stamp,
    read_predictions,
    write_predictions,
)
from matchrank.sources.roles import RESULTS_FILE
from matchrank.sources.tables import (
    load_games,
    load_matchups,
    resolve_output_dir,
    read_table,
    create_small_df,
    store,
)

logger = logging.getLogger(__name__)

# Requests are batched to share passes over the data; the batch size bounds the team table's column count.
_REQUESTS_PER_GROUP = 16


@dataclass(frozen=True)
class RunSummary:
    """Timestamp, row counts and model fit of a published run."""

    stamp: str
    games: int
    matchups: int
    teams_ranked: int
    fit: RidgeFit | None


def run_forecast(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike,
    options: ForecastOptions = DEFAULT_OPTIONS,
    *,
    results_file: str | None = None,
    matchup_file: str | None = None,
    games_hook: GamesHook | None = None,
    matchups_hook: MatchupsHook | None = None,
    stamp: str | None = None,
) -> RunSummary:
    """Run a forecast on the CSV files in ``data_dir`` and publish it to the :class:`RunArchive` in ``out_dir``.

    A missing file or required column fails the run before any ratings are computed. To complete an
    interrupted run, rerun it with the same ``stamp``.
    """
    with scratch_scope(spark):
        games, matchups = run_concurrently(
            spark,
            lambda: read_games(
                spark, join_path(data_dir, results_file or RESULTS_FILE)
            ),
            lambda: read_matchups(
                spark, find_matchup_file(spark, data_dir, matchup_file)
            ),
        )
        result = forecast(games, matchups, options, games_hook, matchups_hook)
        return publish(result, RunArchive(spark, out_dir), stamp)


def enrich_games(
    spark: SparkSession,
    results_path: PathLike,
    out_dir: PathLike | None = None,
    games_hook: GamesHook = describe_cells,
    options: ForecastOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write the games from a results file with their source, canonical and hook columns and both teams' ratings.

    As in a forecast, ratings are computed from the output of ``games_hook``. Unmatched teams get a rating of 0.
    """
    path = join_path(resolve_output_dir(spark, out_dir), "enriched_games")
    with scratch_scope(spark):
        games = materialize(games_hook(read_games(spark, results_path)))
        ratings = rate_teams(games, {"rating": options.rating}).select(
            "team_id", "rating"
        )
        return store(
            join_teams_to_games(games, ratings).fillna(
                {"home_rating": 0.0, "away_rating": 0.0}
            ),
            path,
        )


def publish(
    result: Forecast, archive: RunArchive, stamp: str | None = None
) -> RunSummary:
    """Write a forecast's predictions, rankings and summary under ``stamp``, which defaults to the current time."""
    stamp = stamp or current_stamp()
    num_matchups, num_teams = archive.publish(
        stamp, prediction.prediction_report(result.predictions), result.rankings
    )
    summary = RunSummary(stamp, result.game_count, num_matchups, num_teams, result.fit)
    archive.write_summary(stamp, asdict(summary))
    logger.info("Published %s", summary)
    return summary


def forecast_tables(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    options: ForecastOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Publish a forecast from the games and matchups tables and return the latest predictions."""
    archive = RunArchive(spark, resolve_output_dir(spark, out_dir))
    with scratch_scope(spark):
        publish(_forecast(spark, tables_dir, options), archive)
    return archive.predictions(id_type="BIGINT")


def predict_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the matchups with winners and margins predicted from the shrunk rating difference."""
    return _forecast(spark, tables_dir).predictions


def predict_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the matchups with winners and margins predicted by the ridge model."""
    return _forecast(spark, tables_dir, ForecastOptions("linear")).predictions


def prediction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview the default predictions in the published format without writing output."""
    return prediction.prediction_report(predict_baseline(spark, tables_dir))


def export_predictions(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the default predictions as CSV with a header, without ranking teams or archiving a run."""
    path = join_path(resolve_output_dir(spark, out_dir), "predictions")
    write_predictions(prediction_report(spark, tables_dir), path)
    return read_predictions(spark, path, id_type="BIGINT")


def feature_hooks(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    games_hook: GamesHook = scored_games_only,
    matchups_hook: MatchupsHook = add_win_pcts,
) -> DataFrame:
    """Run the default forecast with hooks, which by default drop games with missing scores and add win percentages.

    Columns added by ``matchups_hook`` are returned, but only the standard prediction columns are written.
    """
    games = load_games(spark, tables_dir)
    matchups = load_matchups(spark, tables_dir)
    predictions = forecast(
        games, matchups, DEFAULT_OPTIONS, games_hook, matchups_hook
    ).predictions
    hook_columns = predictions.drop(
        *matchups.columns, *prediction.OUTCOME_COLUMNS
    ).columns
    report = materialize(prediction.prediction_report(predictions, after=hook_columns))
    write_predictions(
        report, join_path(resolve_output_dir(spark, out_dir), "predictions")
    )
    return report


def compare_forecast_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return team 1's predicted margin for each model and rating combination, flagging disagreements on the winner."""
    variants = {
        f"{model}_{rating.removeprefix('rating_')}": ForecastOptions(model, rating)
        for model in MODEL_TYPES
        for rating in RATING_COLUMNS
    }
    forecasts = ForecastVariants(
        load_games(spark, tables_dir), variants.values(), is_stored=True
    )
    margins = [
        two_decimals(col(forecasts.margin_column(options))).alias(name)
        for name, options in variants.items()
    ]
    max_margin = greatest(*variants)
    min_margin = least(*variants)
    return (
        forecasts.margins(load_matchups(spark, tables_dir))
        .select("match_id", *margins)
        .withColumns(
            {
                "spread": max_margin - min_margin,
                "is_contested": (max_margin > 0) & (min_margin < 0),
            }
        )
    )


def validate_run_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each run request with defaults applied, its run timestamp and its validation status."""
    return resolve_requests(read_table(spark, tables_dir, "run_requests"))


def forecast_requested_runs(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every valid request and write its predictions and rankings under its run ID and timestamp.

    The ``requests`` output table records each request's status. A request that is invalid, or whose model
    cannot be fitted, does not block the others.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    archive = RequestArchive(spark, out_dir)
    requests = validate_run_options(spark, tables_dir)
    games = load_games(spark, tables_dir)
    matchups = load_matchups(spark, tables_dir)
    has_scored_games = True
    for batch in batch_valid_requests(requests):
        with scratch_scope(spark):
            has_scored_games &= _run_request_batch(batch, games, matchups, archive)
    if not has_scored_games:
        requests = requests.withColumn(
            "status",
            expr(
                "if(status = 'ok' AND model_type = 'linear', 'no_scored_games', status)"
            ),
        )
    return archive.predictions(
        report_requests(requests, out_dir).filter("status = 'ok'")
    )


def batch_valid_requests(requests: DataFrame) -> Iterator[list[Row]]:
    """Yield the valid rows of the resolved ``requests`` in batches of up to ``_REQUESTS_PER_GROUP``."""
    row_iter = (
        requests.filter("status = 'ok'")
        .sortWithinPartitions(*vars(DEFAULT_OPTIONS))
        .toLocalIterator()
    )
    while batch := list(islice(row_iter, _REQUESTS_PER_GROUP)):
        yield batch


def report_requests(requests: DataFrame, out_dir: str) -> DataFrame:
    """Write the ``requests`` with their status and log warnings for those that were skipped."""
    outcomes = store(requests, join_path(out_dir, "requests"))
    for status, count in (
        outcomes.filter("status != 'ok'").groupBy("status").count().collect()
    ):
        logger.warning(
            "%d requests were not run: %s; see %s",
            count,
            status,
            join_path(out_dir, "requests"),
        )
    return outcomes


def _forecast(
    spark: SparkSession, tables_dir: str, options: ForecastOptions = DEFAULT_OPTIONS
) -> Forecast:
    return forecast(
        load_games(spark, tables_dir),
        load_matchups(spark, tables_dir),
        options,
        is_stored=True,
    )


def _run_request_batch(
    requests: Sequence[Row],
    games: DataFrame,
    matchups: DataFrame,
    archive: RequestArchive,
) -> bool:
    """Run forecasts for a batch of valid requests. Return False if a linear model had no training data."""
    requested = {
        (row.run_id, row.run_stamp): options_from_request(row) for row in requests
    }
    variants = ForecastVariants(games, requested.values(), is_stored=True)
    runnable = {
        run: options
        for run, options in requested.items()
        if variants.can_predict(options)
    }
    if runnable:
        rows = [
            (
                *k,
                variants.margin_column(runnable[k]),
                variants.rating_column(runnable[k]),
            )
            for k in runnable
        ]
        schema = "run_id BIGINT, run_stamp STRING, margin_column STRING, rating_column STRING"
        # Safe to broadcast: holds at most one batch of requests.
        runs = broadcast(create_small_df(games.sparkSession, rows, schema))
        predictions = variants.predictions(matchups).join(runs, "margin_column")
        archive.write(
            prediction.prediction_report(predictions, before=RequestArchive.RUN),
            variants.rankings().join(runs, "rating_column"),
        )
    return len(runnable) == len(requested)
