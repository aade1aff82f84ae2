"""Materialise intermediate tables while minimising disk usage on the cluster.

Tables are written to the shared checkpoint directory, so losing an executor only reruns its in-flight tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from matchrank.filesystem import hadoop_path
from matchrank.scaling.scratch import scratch_folder

_WRITE_CONF = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Some tasks pack their rows by batch. If a retry batches them differently, downstream tasks must rerun too.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Staged tables are only read in one or two full scans, and a single value can be several megabytes.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 4,
}


@dataclass(frozen=True)
class StagedTable:
    """A table written by :func:`stage`, with the aggregates observed during the write."""

    rows: DataFrame
    totals: dict[str, Any]
    _path: str

    def discard(self) -> None:
        """Delete the table's files. DataFrames derived from ``rows`` cannot be evaluated afterwards."""
        file_system, path = hadoop_path(self.rows.sparkSession, self._path)
        file_system.delete(path, True)


def stage(df: DataFrame, **aggregates: str) -> StagedTable:
    """Write ``df`` to a new scratch table, computing the SQL ``aggregates`` in the same pass."""
    spark = df.sparkSession
    observation = Observation()
    path = scratch_folder(spark, "table")
    metrics = [expr(sql).alias(name) for name, sql in aggregates.items()]
    with settings(spark, _WRITE_CONF):
        (df.observe(observation, *metrics) if aggregates else df).write.options(
            **_PARQUET_OPTIONS
        ).parquet(path)
    return StagedTable(
        spark.read.schema(df.schema).parquet(path),
        observation.get if aggregates else {},
        path,
    )


def discard(*tables: StagedTable) -> None:
    """Delete the given staged tables."""
    for table in tables:
        table.discard()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
