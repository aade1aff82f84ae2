"""Classifier training utilities: bounded samples, holdout folds and gradient descent."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, expr, xxhash64


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold_index``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold_index)


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for ids whose 0/1 values in ``label_col`` all agree. Nulls are ignored."""
    typed_df = labels.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        col(label_col).cast("int").alias("label"),
    )
    by_id = typed_df.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id")
    return by_id.agg(
        expr("if(min(label) = max(label), max(label), NULL) AS label")
    ).dropna()


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the first ``max_rows`` rows in row-hash order, so the sample is independent of partitioning."""
    return df.orderBy(xxhash64(*df.columns)).limit(max_rows)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def nesterov_descent(
    initial_params: np.ndarray,
    gradient_step: Callable[[np.ndarray], np.ndarray],
    num_steps: int,
) -> np.ndarray:
    """Run Nesterov accelerated gradient descent, restarting whenever momentum opposes the descent direction."""
    params = initial_params
    lookahead = initial_params
    momentum_steps = 0
    for _ in range(num_steps):
        next_params = gradient_step(lookahead)
        momentum_steps = (
            0
            if np.sum((next_params - lookahead) * (next_params - params)) < 0
            else momentum_steps + 1
        )
        params, lookahead = next_params, next_params + momentum_steps / (
            momentum_steps + 3
        ) * (next_params - params)
    return params
