"""Read and write predictions and rankings, and archive published runs."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql.functions import col, count, lit

from matchrank.filesystem import (
    PathLike,
    join_path,
    exists,
    list_completed_partitions,
    rename,
)
from matchrank.scaling.concurrency import run_concurrently
from matchrank.scaling.joins import lookup
from matchrank.sources.csv_files import (
    READ_OPTIONS,
    WRITE_OPTIONS,
    read_headers,
    write_csv,
)
from matchrank.sources.tables import create_small_df, store

# Schemas of the two published tables, in column order.
PREDICTION_TYPES = {
    "GameID": "STRING",
    "Team1": "STRING",
    "Team2": "STRING",
    "PredictedWinner": "STRING",
    "PredictedMargin": "DOUBLE",
    "Team1_WinMargin": "DOUBLE",
}
RANKING_TYPES = {"Rank": "BIGINT", "Team": "STRING", "Rating": "DOUBLE"}

LATEST = "latest"
# The staging directory for the next run, and the temporary location of the previous run during the swap.
_STANDBY, _OUTGOING = "standby", "outgoing"
STAMP_FORMAT = "%Y%m%d_%H%M%S"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32


def write_predictions(predictions: DataFrame, path: PathLike) -> None:
    """Overwrite ``path`` with the standard prediction columns as CSV with a header; ``GameID`` is optional."""
    columns = [
        name
        for name in PREDICTION_TYPES
        if name != "GameID" or name in predictions.columns
    ]
    write_csv(predictions.select(*columns), path)


def read_predictions(
    spark: SparkSession, path: PathLike, id_type: str = "STRING"
) -> DataFrame:
    """Read predictions with an explicit schema. The match id is read as ``id_type``, a string by default."""
    types = PREDICTION_TYPES | {"GameID": id_type}
    return _csv_reader(
        spark, {name: types[name] for name in read_headers(spark, path)}
    ).csv(join_path(path))


def write_rankings(rankings: DataFrame, path: PathLike, as_csv: bool = False) -> None:
    """Overwrite ``path`` with ``Rank``, ``Team`` and ``Rating`` as Parquet, or as CSV for spreadsheets."""
    output_df = rankings.select(
        *[col(name).cast(sql_type) for name, sql_type in RANKING_TYPES.items()]
    )
    if as_csv:
        write_csv(output_df, path)
    else:
        store(output_df, path)


def read_rankings(
    spark: SparkSession, path: PathLike, as_csv: bool = False
) -> DataFrame:
    """Read rankings written by :func:`write_rankings`."""
    if as_csv:
        return _csv_reader(spark, RANKING_TYPES).csv(join_path(path))
    return spark.read.schema(_schema(RANKING_TYPES)).parquet(join_path(path))


def current_stamp() -> str:
    """Return the current UTC time formatted as a run timestamp."""
    return datetime.now(timezone.utc).strftime(STAMP_FORMAT)


class RunArchive:
    """An archive of outputs partitioned by run timestamp, with a copy of the newest run in ``latest``::

        <path>/history/predictions/run_stamp=20250520_080000/
        <path>/history/rankings/run_stamp=20250520_080000/
        <path>/history/summary/run_stamp=20250520_080000/
        <path>/latest/predictions/
        <path>/latest/rankings/

    Each write overwrites one directory, so an interrupted run can be republished under the same timestamp without
    duplicating rows or affecting other runs. New outputs are staged in ``<path>/standby/`` and swapped with
    ``latest`` by renaming, so readers get both outputs from the same run even if publishing is interrupted.
    """

    def __init__(self, spark: SparkSession, path: PathLike) -> None:
        self._spark = spark
        self._path = path

    def publish(
        self, stamp: str, predictions: DataFrame, rankings: DataFrame
    ) -> tuple[int, int]:
        """Archive a run, promote it to ``latest`` unless a newer run exists, and return both row counts."""
        self._finish_switch()
        predictions_path = self.folder("predictions", stamp)
        rankings_path = self.folder("rankings", stamp)
        prediction_count, ranking_count = run_concurrently(
            self._spark,
            lambda: _write_and_count(write_predictions, predictions, predictions_path),
            lambda: _write_and_count(write_rankings, rankings, rankings_path),
        )
        if stamp >= max(self.stamps(), default=stamp):
            string_types = {
                name: "STRING"
                for name in PREDICTION_TYPES
                if name in predictions.columns
            }
            archived_predictions = _csv_reader(self._spark, string_types).csv(
                predictions_path
            )
            run_concurrently(
                self._spark,
                lambda: write_predictions(
                    archived_predictions, join_path(self._path, _STANDBY, "predictions")
                ),
                lambda: write_rankings(
                    self.rankings(stamp), join_path(self._path, _STANDBY, "rankings")
                ),
            )
            if self._has(LATEST):
                self._rename(LATEST, _OUTGOING)
            self._rename(_STANDBY, LATEST)
            self._finish_switch()
        return prediction_count, ranking_count

    def write_summary(self, stamp: str, summary: Mapping[str, Any]) -> None:
        """Write a run's counts and model fit alongside its outputs, as one line of JSON."""
        summary_df = create_small_df(
            self._spark, [(json.dumps(summary),)], "value STRING"
        )
        summary_df.write.mode("overwrite").text(self.folder("summary", stamp))

    def summaries(self) -> DataFrame:
        """Return one row per run that has a summary."""
        return self._spark.read.json(join_path(self._path, "history", "summary")).drop(
            "run_stamp"
        )

    def stamps(self) -> list[str]:
        """Return the timestamps of completed runs, oldest first."""
        prediction_stamps, ranking_stamps = (
            list_completed_partitions(
                self._spark, join_path(self._path, "history", dataset), "run_stamp"
            )
            for dataset in ("predictions", "rankings")
        )
        return sorted(set(prediction_stamps) & set(ranking_stamps))

    def predictions(self, stamp: str = LATEST, id_type: str = "STRING") -> DataFrame:
        """Read the predictions for one run."""
        return read_predictions(self._spark, self.folder("predictions", stamp), id_type)

    def rankings(self, stamp: str = LATEST) -> DataFrame:
        """Read the rankings for one run."""
        return read_rankings(self._spark, self.folder("rankings", stamp))

    def contents(self) -> DataFrame:
        """Union all archived predictions and rankings into one schema for auditing. Match ids must be numeric."""
        schema = "stored_as STRING, dataset STRING, row_key BIGINT, team STRING, points DOUBLE"
        audit_df = create_small_df(self._spark, [], schema)
        for stamp in [*self.stamps(), LATEST]:
            predictions = self.predictions(stamp, "BIGINT").select(
                "GameID", "PredictedWinner", "Team1_WinMargin"
            )
            for dataset, df in (
                ("predictions", predictions),
                ("rankings", self.rankings(stamp)),
            ):
                audit_df = audit_df.union(df.select(lit(stamp), lit(dataset), "*"))
        return audit_df

    def folder(self, dataset: str, stamp: str = LATEST) -> str:
        """Return the directory for a run's ``predictions``, ``rankings`` or ``summary``."""
        if stamp == LATEST:
            is_swapping = not self._has(LATEST) and self._has(_OUTGOING)
            return join_path(self._path, _OUTGOING if is_swapping else LATEST, dataset)
        if not re.fullmatch(r"\d{8}_\d{6}", stamp):
            raise ValueError(f"a run stamp has the form YYYYMMDD_HHMMSS, not {stamp!r}")
        return join_path(self._path, "history", dataset, f"run_stamp={stamp}")

    def _finish_switch(self) -> None:
        """Complete any pending directory swap, including one left by an interrupted run."""
        if self._has(_OUTGOING):
            if not self._has(LATEST):
                self._rename(_STANDBY, LATEST)
            self._rename(_OUTGOING, _STANDBY)

    def _has(self, name: str) -> bool:
        return exists(self._spark, join_path(self._path, name))

    def _rename(self, name: str, new_name: str) -> None:
        rename(
            self._spark, join_path(self._path, name), join_path(self._path, new_name)
        )


class RequestArchive:
    """The outputs of requested runs, as ``<path>/<dataset>/run_id=7/run_stamp=20250520_080000/``."""

    RUN = ("run_id", "run_stamp")

    def __init__(self, spark: SparkSession, path: PathLike) -> None:
        self._spark = spark
        self._path = path

    def write(self, predictions: DataFrame, rankings: DataFrame) -> None:
        """Write the outputs of multiple runs, overwriting only those runs' partitions."""

        def build_writer(rows: DataFrame, columns: Iterable[str]) -> DataFrameWriter:
            writer = rows.select(*self.RUN, *columns).write.partitionBy(*self.RUN)
            return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")

        csv_writer = build_writer(predictions, PREDICTION_TYPES).options(
            **WRITE_OPTIONS
        )
        with _concurrent_output_writers(self._spark):
            run_concurrently(
                self._spark,
                lambda: csv_writer.csv(join_path(self._path, "predictions")),
                lambda: build_writer(rankings, RANKING_TYPES).parquet(
                    join_path(self._path, "rankings")
                ),
            )

    def predictions(self, runs: DataFrame) -> DataFrame:
        """Read the archived predictions for ``runs``, a DataFrame of run ids and timestamps."""
        path = join_path(self._path, "predictions")
        types = PREDICTION_TYPES | {
            "GameID": "BIGINT",
            "run_id": "BIGINT",
            "run_stamp": "STRING",
        }
        if exists(self._spark, path):
            archived_df = lookup(
                _csv_reader(self._spark, types).csv(path),
                runs.select(*self.RUN),
                self.RUN,
                how="inner",
            )
        else:
            archived_df = create_small_df(self._spark, [], _schema(types))
        return archived_df.select("run_id", *PREDICTION_TYPES)

    def rankings(self, run_id: int, stamp: str) -> DataFrame:
        """Read the archived rankings for one run."""
        return read_rankings(
            self._spark,
            join_path(self._path, "rankings", f"run_id={run_id}", f"run_stamp={stamp}"),
        )


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers to avoid sorting, and spilling, all rows by run before writing.

    A task with more runs than the open file limit falls back to sorting the remaining rows.
    """
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, int(previous_limit) or _MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


def _write_and_count(
    write_fn: Callable[[DataFrame, str], None], rows: DataFrame, path: str
) -> int:
    observation = Observation()
    write_fn(rows.observe(observation, count("*").alias("rows")), path)
    return observation.get["rows"]


def _schema(types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())


def _csv_reader(spark: SparkSession, types: Mapping[str, str]) -> DataFrameReader:
    return spark.read.options(**READ_OPTIONS).schema(_schema(types))
