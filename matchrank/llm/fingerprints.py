"""Bottom-k fingerprints (Broder, 1997): the k smallest hashes of a text's distinct word shingles.

The k smallest hashes of a union are contained in the fingerprints of its inputs, so fingerprints can be merged
without the original texts. The result is a uniform sample of the union, used to estimate overlap and cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    collect_list,
    explode_outer,
    get,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from matchrank.llm import arrays
from matchrank.llm.documents import select_id_and_text
from matchrank.llm.texts import shingle_sets, slice_batches
from matchrank.scaling.ordering import top_rows

_HASH_RANGE = 2.0**63


@dataclass(frozen=True)
class BottomK:
    """Column expressions for bottom-k fingerprints: ascending arrays of at most ``k`` non-negative BIGINTs.

    Estimates are exact for fewer than ``k`` shingles. Otherwise, ratios have an error of about ``0.5 / sqrt(k)``.
    """

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError(
                "A fingerprint needs at least two hashes and one word a shingle"
            )

    def of(self, text: Column | str) -> Column:
        """Compute the fingerprint of a text. The result is empty if the text is null or has no words."""

        def fingerprint(column: pa.Array) -> pa.Array:
            chunks = [
                self._smallest_hashes(batch["text"])
                for batch in slice_batches([pa.record_batch([column], ["text"])])
            ]
            return pa.chunked_array(chunks, pa.list_(pa.int64())).combine_chunks()

        return arrow_udf(fingerprint, "ARRAY<BIGINT>")(text)

    def merge(self, left: Column | str, right: Column | str) -> Column:
        """Return the fingerprint of the union of both shingle sets."""
        return F.slice(sort_array(array_union(left, right)), 1, self.k)

    def resemblance(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity. Two empty fingerprints have a similarity of 1."""
        sample = self.merge(left, right)
        return _sample_fraction(
            array_intersect(sample, array_intersect(left, right)), sample
        )

    def containment(self, query: Column | str, reference: Column | str) -> Column:
        """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

        Only hashes within the range covered by ``reference`` can be compared. Returns 1 for an empty query, and
        null if the query is so much smaller than the reference that none of its hashes fall in that range.
        """
        sample = F.filter(
            query,
            lambda value: coalesce(value <= get(reference, self.k - 1), lit(True)),
        )
        return when(
            (size(sample) > 0) | (size(query) == 0),
            _sample_fraction(array_intersect(sample, reference), sample),
        )

    def distinct_shingles(self, fingerprint: Column | str) -> Column:
        """Return an unbiased estimate of the number of distinct shingles (Beyer et al., 2007)."""
        return coalesce(
            (self.k - 1) * _HASH_RANGE / get(fingerprint, self.k - 1), size(fingerprint)
        )

    def _smallest_hashes(self, column: pa.Array) -> pa.ListArray:
        offsets, hashes = shingle_sets(column, self.shingle_words)
        sizes = np.minimum(np.diff(offsets), self.k)
        min_hashes = hashes[arrays.concat_ranges(offsets[:-1], sizes)] >> np.uint64(1)
        return arrays.list_array(
            arrays.sizes_to_offsets(sizes), min_hashes.view(np.int64)
        )


def fingerprint_documents(docs: DataFrame, sketch: BottomK = BottomK()) -> DataFrame:
    """Return each row's ``fingerprint`` and estimated ``n_shingles`` (empty and 0 if the text has no words)."""
    fingerprints = select_id_and_text(docs).select(
        "doc_id", sketch.of("text").alias("fingerprint")
    )
    return fingerprints.withColumn(
        "n_shingles", sketch.distinct_shingles("fingerprint")
    )


def merge_fingerprints(
    fingerprints: DataFrame, by: Sequence[str], sketch: BottomK = BottomK()
) -> DataFrame:
    """Merge fingerprints into one ``fingerprint`` per group, such as a book's chapters or a source's documents.

    Merging chunks of a text that overlap by ``shingle_words - 1`` words gives exactly the full text's fingerprint.
    Null fingerprints are treated as empty. Each task emits at most ``k`` hashes per group, so groups can be any size.
    """
    hashes = fingerprints.select(
        struct(*by).alias("group"), explode_outer("fingerprint").alias("hash")
    ).distinct()
    min_hashes = top_rows(
        hashes, sketch.k, "place", [asc_nulls_last("hash")], ["group"]
    )
    merged = min_hashes.groupBy("group").agg(
        sort_array(collect_list("hash")).alias("fingerprint")
    )
    return merged.select("group.*", "fingerprint")


def _sample_fraction(matched: Column, sample: Column) -> Column:
    return coalesce(try_divide(size(matched), size(sample)), lit(1.0))
