"""Streaming ingestion of the live result feed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matchrank.filesystem import PathLike, join_path
from matchrank.operators.reports import (
    QUARANTINE_SCHEMA,
    TYPED_REPORT_SCHEMA,
    typed_reports,
    invalid_reports,
    valid_reports,
)
from matchrank.scaling.scratch import materialize
from matchrank.sources.incremental import AppendTable
from matchrank.streaming.job import StreamJob


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports by ``report_id``.

    Reports and their duplicates can arrive arbitrarily late, and a watermark would drop them, so the state keeps
    every report id and nothing else. Streaming ``dropDuplicates`` does no partial aggregation before its shuffle,
    so a burst of redeliveries would all go to one task. To limit this skew, rows are deduplicated map-side first.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["report_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return reports.mapInArrow(
        deduplicate_within_batches, reports.schema
    ).dropDuplicates(["report_id"])


class ReportIngestStream(StreamJob):
    """Append valid reports to a typed table, flagging late arrivals, and quarantine invalid reports."""

    table = "result_feed"

    def __init__(self, spark: SparkSession, out_dir: PathLike) -> None:
        super().__init__(spark, out_dir)
        self._reports = AppendTable(
            spark, join_path(out_dir, "reports"), TYPED_REPORT_SCHEMA
        )
        self.quarantine = AppendTable(
            spark, join_path(out_dir, "quarantine"), QUARANTINE_SCHEMA
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_reports(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that the two writes do not run the stateful deduplication twice.
        reports = materialize(batch_df)
        self._reports.write(typed_reports(valid_reports(reports)), batch_id)
        self.quarantine.write(invalid_reports(reports), batch_id)

    def result(self) -> DataFrame:
        return self._reports.read()
