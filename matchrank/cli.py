"""Command-line interface for running forecasts from CSV files, batch jobs on tables, and streaming jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from matchrank import streaming
from matchrank.filesystem import join_path
from matchrank.options import (
    DEFAULT_OPTIONS,
    MODEL_TYPES,
    RATING_COLUMNS,
    ForecastOptions,
)
from matchrank.plans import (
    evaluation,
    features,
    feed,
    forecasts,
    leagues,
    models,
    promotion,
    quality,
    rankings,
    rating_systems,
    ratings,
)
from matchrank.scaling.scratch import scratch_folder, scratch_scope
from matchrank.session import build_session
from matchrank.sources.csv_files import import_tables
from matchrank.sources.roles import MATCHUP_FILES, RESULTS_FILE
from matchrank.sources.tables import load_games, read_table, store

_CORE_PLAN_MODULES = (forecasts, promotion, ratings, rankings, leagues, feed)
_ANALYSIS_PLAN_MODULES = (quality, features, models, evaluation, rating_systems)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _CORE_PLAN_MODULES + _ANALYSIS_PLAN_MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__
    and name[0] != "_"
    and "tables_dir" in inspect.signature(job).parameters
}

# Each stream's class and the flags it requires in addition to --inbox and --out-dir.
STREAMS = {
    "ingest_reports": (streaming.ReportIngestStream, ()),
    "team_ratings": (streaming.TeamRatingsStream, ()),
    "corrected_ratings": (streaming.CorrectedRatingsStream, ("--tables-dir",)),
    "predictions": (streaming.PredictionStream, ("--model-dir",)),
    "forecast_error": (streaming.ForecastErrorStream, ("--model-dir", "--tables-dir")),
    "ridge_refit": (streaming.RidgeRefitStream, ("--model-dir", "--tables-dir")),
}

_DIR_ARG_HELP = {
    "--data-dir": "the folder with the results file and the matchup file",
    "--tables-dir": "the folder with games.parquet and the other input tables",
    "--model-dir": "the folder of the frozen ratings and ridge model",
    "--inbox": "the folder in which Parquet files arrive",
    "--out-dir": "the folder to write to",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("matchrank").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"matchrank: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matchrank", description="Team ratings, rankings and forecasts on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    forecast_parser = _add_subcommand(
        subparsers, "forecast", _forecast.__doc__, _forecast, "--data-dir", "--out-dir"
    )
    forecast_parser.add_argument("--results-file", help=f"default: {RESULTS_FILE}")
    forecast_parser.add_argument(
        "--matchup-file", help=f"default: the first of {', '.join(MATCHUP_FILES)}"
    )
    forecast_parser.add_argument(
        "--stamp",
        help="YYYYMMDD_HHMMSS; give a stopped run's stamp to finish it (default: now)",
    )
    _add_forecast_args(forecast_parser)

    _add_subcommand(
        subparsers, "import", _import.__doc__, _import, "--data-dir", "--tables-dir"
    )

    job_subparsers = subparsers.add_parser("job", help=_job.__doc__).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in sorted(JOBS.items()):
        job_parser = _add_subcommand(
            job_subparsers, name, job.__doc__, _job, "--out-dir"
        )
        job_parser.set_defaults(job=job)
        _add_source_args(job_parser)
        if "options" in inspect.signature(job).parameters:
            _add_forecast_args(job_parser)

    freeze_parser = _add_subcommand(
        subparsers, "freeze", _freeze.__doc__, _freeze, "--model-dir"
    )
    _add_source_args(freeze_parser)
    _add_forecast_args(freeze_parser)

    stream_subparsers = subparsers.add_parser(
        "stream", help=_stream.__doc__
    ).add_subparsers(required=True, metavar="STREAM")
    for name, (job, extra_flags) in STREAMS.items():
        stream_parser = _add_subcommand(
            stream_subparsers,
            name,
            job.__doc__,
            _stream,
            "--inbox",
            "--out-dir",
            *extra_flags,
        )
        stream_parser.add_argument(
            "--every",
            help="keep running at this interval, such as '1 minute' (default: catch up)",
        )
        stream_parser.add_argument(
            "--files-per-batch", type=int, help="default: all that have arrived"
        )
        stream_parser.set_defaults(job=job)
    return parser


def _add_subcommand(
    subparsers, name: str, doc: str, handler: Callable, *dir_flags: str
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(name, help=doc.splitlines()[0].replace("%", "%%"))
    for flag in dir_flags:
        parser.add_argument(flag, required=True, help=_DIR_ARG_HELP[flag])
    parser.set_defaults(run=handler)
    return parser


def _add_source_args(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    for flag in ("--tables-dir", "--data-dir"):
        source_group.add_argument(flag, help=_DIR_ARG_HELP[flag])


def _add_forecast_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--model-type",
        choices=MODEL_TYPES,
        help="where one model is used (default: %(default)s)",
    )
    parser.add_argument(
        "--rating-col",
        choices=RATING_COLUMNS,
        help="where one rating is used (default: %(default)s)",
    )
    parser.add_argument(
        "--alpha",
        type=float,
        help="shrinkage towards 0, in games (default: %(default)s)",
    )
    parser.add_argument(
        "--sos-weight",
        type=float,
        help="weight of the opponents' strength (default: %(default)s)",
    )
    parser.add_argument(
        "--sos-iters",
        type=int,
        help="passes of the schedule adjustment (default: %(default)s)",
    )
    parser.set_defaults(**asdict(DEFAULT_OPTIONS))


def _options_from_args(args: argparse.Namespace) -> ForecastOptions:
    return ForecastOptions(
        **{name: getattr(args, name) for name in asdict(DEFAULT_OPTIONS)}
    )


def _resolve_tables_dir(spark: SparkSession, args: argparse.Namespace) -> str:
    """Return ``--tables-dir`` if set; otherwise import the CSV files into a scratch directory and return that."""
    if args.tables_dir:
        return args.tables_dir
    tables_dir = scratch_folder(spark, "tables")
    import_tables(spark, args.data_dir, tables_dir)
    return tables_dir


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rate and rank the teams in a results file, and predict the games in a matchup file."""
    summary = forecasts.run_forecast(
        spark,
        args.data_dir,
        args.out_dir,
        _options_from_args(args),
        results_file=args.results_file,
        matchup_file=args.matchup_file,
        stamp=args.stamp,
    )
    print(json.dumps(asdict(summary)))


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import a results file and an optional matchup file as input tables for the batch jobs."""
    import_tables(spark, args.data_dir, args.tables_dir)
    print(
        f"{read_table(spark, args.tables_dir, 'games').count()} games in {args.tables_dir}"
    )


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a batch job on tables or CSV files and write its output to OUT_DIR/result."""
    job_params = inspect.signature(args.job).parameters
    job_kwargs = {"out_dir": args.out_dir} if "out_dir" in job_params else {}
    job_kwargs |= (
        {"options": _options_from_args(args)} if "options" in job_params else {}
    )
    path = join_path(args.out_dir, "result")
    print(
        f"{store(args.job(spark, _resolve_tables_dir(spark, args), **job_kwargs), path).count()} rows in {path}"
    )


def _freeze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the ratings and ridge model used for streaming predictions."""
    games = load_games(spark, _resolve_tables_dir(spark, args))
    model = (
        streaming.FrozenModel(spark, args.model_dir)
        .store_ratings(games, _options_from_args(args).rating)
        .store_fit(games)
    )
    print(json.dumps(asdict(model.fit())))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process incoming files, resuming from the last run with the same OUT_DIR."""
    dependencies = []
    if "model_dir" in args:
        dependencies.append(streaming.FrozenModel(spark, args.model_dir))
    if "tables_dir" in args:
        dependencies.append(read_table(spark, args.tables_dir, "games"))
    job = args.job(spark, args.out_dir, *dependencies)
    job.start(
        job.watch(args.inbox, args.files_per_batch), args.every
    ).awaitTermination()
