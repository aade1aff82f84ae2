"""Parquet tables that are written incrementally, one batch at a time.

Each batch has its own directory and is committed once Spark writes its ``_SUCCESS`` marker. Rewriting a batch
overwrites that directory, so writes are idempotent and an interrupted job can resume without duplicating rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from matchrank.filesystem import PathLike, join_path, exists, list_completed_partitions
from matchrank.scaling.joins import fits_broadcast, split_by_keys
from matchrank.scaling.ordering import count_below
from matchrank.sources.tables import create_small_df

# Maximum rows per file in a sorted table. A file is the smallest unit that a lookup reads.
FILE_ROWS_SETTING = "spark.matchrank.sortedFileRows"
DEFAULT_FILE_ROWS = 1_000_000

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class AppendTable:
    """An append-only table partitioned by batch id."""

    def __init__(self, spark: SparkSession, path: PathLike, schema: str) -> None:
        self._spark = spark
        self._path = join_path(path)
        self._schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._known: set[int] = set()

    def write(self, df: DataFrame, batch_id: int, **options: str) -> None:
        """Write ``df`` to the partition for ``batch_id``, overwriting any previous attempt."""
        writer = (
            df.select(*self.columns)
            .write.mode("overwrite")
            .options(**_SUCCESS_MARKER_OPTIONS, **options)
        )
        writer.parquet(self._folder(batch_id))
        if self._known:
            self._known.add(batch_id)

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order. The listing is cached until the next id appears."""
        if not self._known or self.has(max(self._known) + 1):
            self._known = set(
                map(int, list_completed_partitions(self._spark, self._path, "batch"))
            )
        return sorted(self._known)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return batch_id in self._known or exists(
            self._spark, join_path(self._folder(batch_id), "_SUCCESS")
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batches()).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch id in the ``batch`` column."""
        schema = f"{self._schema}, batch BIGINT"
        if not batch_ids:
            return create_small_df(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return reader.parquet(*map(self._folder, batch_ids))

    def read_files(self, batch_id: int, file_names: Sequence[str]) -> DataFrame:
        """Read only the given files of one batch, with the same schema as :meth:`read_batches`."""
        if not file_names:
            return self.read_batches([])
        df = self._spark.read.schema(self._schema).parquet(
            *[join_path(self._folder(batch_id), name) for name in file_names]
        )
        return df.withColumn("batch", lit(batch_id).cast("bigint"))

    def _folder(self, batch_id: int) -> str:
        return join_path(self._path, f"batch={batch_id}")


class SortedTable:
    """A table whose batches are sorted by a BIGINT ``key``, with a per-file min/max index for data skipping.

    A lookup opens only the files whose key range contains a requested key, regardless of batch size.
    """

    def __init__(
        self, spark: SparkSession, path: PathLike, schema: str, key: str
    ) -> None:
        self._rows = AppendTable(spark, path, schema)
        self._index = AppendTable(
            spark,
            f"{join_path(path)}_index",
            "highest BIGINT, lowest BIGINT, file STRING",
        )
        self._ranges: dict[int, list] = {}
        self._key = key

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write and index a batch unless it is already committed. Keys must be unique and non-null."""
        if self.has(batch_id):
            return
        max_rows_per_file = df.sparkSession.conf.get(
            FILE_ROWS_SETTING, str(DEFAULT_FILE_ROWS)
        )
        self._rows.write(
            df.orderBy(self._key), batch_id, maxRecordsPerFile=max_rows_per_file
        )
        by_file = self._rows.read_batches([batch_id]).groupBy(
            col("_metadata.file_name").alias("file")
        )
        self._index.write(
            by_file.agg(
                F.max(self._key).alias("highest"), F.min(self._key).alias("lowest")
            ),
            batch_id,
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return batch_id in self._ranges or self._index.has(batch_id)

    def read(self, batch_id: int, only: DataFrame | None = None) -> DataFrame:
        """Read a batch, with its id in ``batch``, optionally filtered to the keys in materialised table ``only``."""
        if not self.has(batch_id):
            return self._rows.read_batches([])
        if only is None:
            return self._rows.read_batches([batch_id])
        if batch_id not in self._ranges:
            self._ranges[batch_id] = sorted(
                self._index.read_batches([batch_id]).collect()
            )
        file_stats = self._ranges[batch_id]
        if len(file_stats) > 1:
            # Collect at most one row per file: the largest requested key that does not exceed the file's maximum.
            file_index = count_below([stats.highest for stats in file_stats], self._key)
            max_keys = only.groupBy(file_index).agg(F.max(self._key)).dropna().collect()
            file_stats = [
                file_stats[i]
                for i, key in max_keys
                if i < len(file_stats) and key >= file_stats[i].lowest
            ]
        df = self._rows.read_files(batch_id, [stats.file for stats in file_stats])
        return df.join(only.select(self._key), self._key, "left_semi")


class UpsertTable:
    """A merge-on-read table with one row per non-null BIGINT ``key``. Each batch writes only its changed rows.

    Reads merge the changes into an immutable base snapshot. Every ``fold_every`` batches, recent changes are
    compacted into one sorted segment, and segments covering equally many batches are merged, like carries in a
    binary counter. This keeps both write and read amplification logarithmic. Cleanup of superseded directories
    is left to the storage retention policy. To delete a row, write a tombstone: a version of the row that
    fails the ``keep`` predicate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        schema: str,
        key: str,
        keep: str = "true",
        fold_every: int = 20,
    ) -> None:
        self._start = SortedTable(spark, join_path(path, "start"), schema, key)
        self._changes = AppendTable(spark, join_path(path, "changes"), schema)
        self._folded = SortedTable(spark, join_path(path, "folded"), schema, key)
        self._key = key
        self._keep = keep
        self._fold_every = fold_every

    def create(self, df: DataFrame) -> None:
        """Write the base snapshot as batch 0, unless the table is already initialised."""
        if self.last_batch() is None:
            self._start.write(df, 0)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch of changes, at most one row per key, and run compaction if it is due."""
        self._changes.write(df, batch_id)
        if batch_id > 0 and batch_id % self._fold_every == 0:
            self._folded.write(
                self._newest_changes(self._before_fold(batch_id), batch_id), batch_id
            )

    def last_batch(self) -> int | None:
        """Return the id of the last committed batch, or ``None`` if there is none."""
        return max(self._changes.batches(), default=0 if self._start.has(0) else None)

    def changes(self, batch_id: int) -> DataFrame:
        """Read the changes written by one batch."""
        return self._changes.read_batches([batch_id]).drop("batch")

    def read(
        self, as_of: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot after batch ``as_of``.

        ``only`` is a materialised table of distinct keys to look up. Files in the base snapshot and compacted
        segments that cannot contain those keys are skipped.
        """
        changes = self.changed_rows(as_of, only)
        base_df = self._start.read(0, only).drop("batch")
        changed_keys = changes.select(self._key)
        if only is None and not fits_broadcast(changed_keys):
            # Avoid shuffling base rows that cannot match a changed key.
            candidate_df, unmatched_df = split_by_keys(base_df, changed_keys, self._key)
            unchanged_df = candidate_df.join(
                changed_keys, self._key, "left_anti"
            ).unionByName(unmatched_df)
        else:
            unchanged_df = base_df.join(changed_keys, self._key, "left_anti")
        return (
            unchanged_df.unionByName(changes)
            .select(*self._changes.columns)
            .filter(self._keep)
        )

    def changed_rows(
        self, as_of: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest version of each upserted row, without reading the base snapshot."""
        last_batch_id = max(self._changes.batches(), default=-1)
        return self._newest_changes(
            -1, last_batch_id if as_of is None else min(as_of, last_batch_id), only
        )

    def _before_fold(self, batch_id: int) -> int:
        """Return the id of the last batch preceding the segment compacted at ``batch_id``."""
        compaction_count = batch_id // self._fold_every
        return (compaction_count & (compaction_count - 1)) * self._fold_every or -1

    def _newest_changes(
        self, after_batch_id: int, batch_id: int, only: DataFrame | None = None
    ) -> DataFrame:
        committed_ids = set(self._changes.batches())
        segments = []
        uncompacted_ids = []
        while batch_id > after_batch_id:
            if (
                batch_id > 0
                and batch_id % self._fold_every == 0
                and self._folded.has(batch_id)
            ):
                segments.append(self._folded.read(batch_id, only))
                batch_id = self._before_fold(batch_id)
            else:
                uncompacted_ids += [batch_id] if batch_id in committed_ids else []
                batch_id -= 1
        changes = self._changes.read_batches(uncompacted_ids)
        if only is not None:
            changes = changes.join(only.select(self._key), self._key, "left_semi")
        changes = reduce(DataFrame.unionByName, segments, changes)
        if len(segments + uncompacted_ids) > 1:
            latest_row = max_by(struct(*changes.drop(self._key).columns), "batch")
            changes = (
                changes.groupBy(self._key)
                .agg(latest_row.alias("newest"))
                .select(self._key, "newest.*")
            )
        return changes.drop("batch")
