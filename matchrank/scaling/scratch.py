"""Store intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matchrank.filesystem import join_path, hadoop_path
from matchrank.scaling.concurrency import run_concurrently

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_STEPS_PER_TABLE = 8

_folders_in_scope: ContextVar[list[str] | None] = ContextVar(
    "folders_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="matchrank-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    path = join_path(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")
    if (folders := _folders_in_scope.get()) is not None:
        folders.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders created within this scope.

    DataFrames built within the scope cannot be used afterwards, so write out results before exiting.
    """
    folders: list[str] = []
    token = _folders_in_scope.set(folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in folders:
            file_system, path = hadoop_path(spark, folder)
            file_system.delete(path, True)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage and gives downstream joins accurate size statistics.
    """
    path = scratch_folder(rows.sparkSession, "table")
    if partition_by is None:
        rows.write.parquet(path)
    else:
        rows.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(
            path
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` concurrently on several independent DataFrames."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: Column | str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and also return aggregate metrics observed during the write."""
    return _measured(materialize, rows, metric_exprs)


def save_step(
    state: DataFrame, step: int, **metric_exprs: Column | str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``state`` after the zero-based iteration ``step`` and return it with the observed metrics.

    A reliable checkpoint is cheapest, but it inherits its plan's size estimate, whose digit count doubles
    with every self-join. Materializing to a table every few steps resets the estimate.
    """
    shared_folder(state.sparkSession)
    should_materialize = (step + 1) % _STEPS_PER_TABLE == 0
    return _measured(
        materialize if should_materialize else lambda rows: rows.checkpoint(),
        state,
        metric_exprs,
    )


def _measured(
    save_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    metric_exprs: dict[str, Column | str],
) -> tuple[DataFrame, dict[str, Any]]:
    if not metric_exprs:
        return save_fn(rows), {}
    observation = Observation()
    metrics = [
        (F.expr(expr) if isinstance(expr, str) else expr).alias(name)
        for name, expr in metric_exprs.items()
    ]
    return save_fn(rows.observe(observation, *metrics)), observation.get
