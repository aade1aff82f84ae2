"""Path utilities for any Hadoop-compatible file system the cluster can access."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

PathLike = str | os.PathLike

# Glob matching the entries Spark writes to a table directory.
_TABLE_FILES_GLOB = "{_SUCCESS,_temporary,part-*,*=*,.*.crc,.spark-staging-*}"


def join_path(base_path: PathLike, *parts: str) -> str:
    """Join ``parts`` onto ``base_path``. Unlike ``pathlib``, this preserves a URI's ``//``."""
    return "/".join([os.fspath(base_path).rstrip("/"), *parts])


def hadoop_path(spark: SparkSession, path: PathLike):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(path))
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def exists(spark: SparkSession, path: PathLike) -> bool:
    """Return whether ``path`` exists as a file or directory."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def check_safe_to_overwrite(spark: SparkSession, path: PathLike) -> str:
    """Return ``path``, or raise ``FileExistsError`` if it contains anything other than a Spark-written table."""
    fs, jvm_path = hadoop_path(spark, path)
    if fs.exists(jvm_path):
        table_files = fs.globStatus(jvm_path.suffix(f"/{_TABLE_FILES_GLOB}")) or []
        if len(table_files) < len(fs.listStatus(jvm_path)):
            raise FileExistsError(
                f"{join_path(path)} is not a table that Spark has written, so it is not replaced"
            )
    return join_path(path)


def list_completed_partitions(
    spark: SparkSession, table_path: PathLike, partition_col: str
) -> list[str]:
    """Return the sorted values ``v`` for which ``table_path/partition_col=v`` has a ``_SUCCESS`` marker."""
    fs, marker_glob = hadoop_path(
        spark, join_path(table_path, f"{partition_col}=*", "_SUCCESS")
    )
    partition_dirs = (
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(marker_glob) or []
    )
    return sorted(dir_name.partition("=")[2] for dir_name in partition_dirs)


def rename(spark: SparkSession, path: PathLike, new_path: PathLike) -> None:
    """Rename ``path`` to ``new_path``, which must not already exist."""
    fs, jvm_path = hadoop_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        jvm_path, hadoop_path(spark, new_path)[1]
    ):
        raise FileExistsError(
            f"{join_path(path)} cannot be renamed to {join_path(new_path)}"
        )


def get_modification_time(spark: SparkSession, path: PathLike) -> int:
    """Return the modification time in milliseconds of a file or a directory's newest entry, or 0 if there is none."""
    fs, jvm_path = hadoop_path(spark, path)
    entries = fs.listStatus(jvm_path) if fs.exists(jvm_path) else []
    return max((entry.getModificationTime() for entry in entries), default=0)
