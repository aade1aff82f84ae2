"""Base class for streaming jobs with a declared input schema, a checkpoint and an idempotent sink."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchrank.filesystem import PathLike, join_path
from matchrank.scaling.scratch import scratch_scope
from matchrank.sources.tables import SCHEMAS


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables in ``out_dir``.

    Spark replays the last micro-batch if the query stopped before committing it. Every
    :meth:`write_batch` implementation must be idempotent, so that a job restarted with the same
    ``out_dir`` has exactly-once semantics.
    """

    table: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, out_dir: PathLike) -> None:
        self._spark = spark
        self._checkpoint = join_path(out_dir, "checkpoint")

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, with state stored in the checkpoint."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of :meth:`transform`'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def watch(
        self, input_dir: PathLike, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read Parquet files arriving in ``input_dir`` as a stream with this job's input schema."""
        reader = self._spark.readStream.schema(SCHEMAS[self.table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(join_path(input_dir))

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as ``"1 minute"``, or with ``availableNow`` if omitted."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self._spark):
                self.write_batch(batch_df, batch_id)

        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(process_batch)
            .start()
        )

    def catch_up(
        self, input_dir: PathLike, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process the files added to ``input_dir`` since the last run, and return :meth:`result`."""
        self.start(self.watch(input_dir, files_per_batch)).awaitTermination()
        return self.result()
