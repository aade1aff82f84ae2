"""Document quality classifier trained without negative examples, using positive-unlabelled learning (Kiryo et al., 2017).

Given the class ``prior`` (the fraction of high-quality documents in the corpus), the risk on negatives equals the risk
of labelling the whole corpus negative, minus ``prior`` times the risk of labelling the trusted documents negative.
This estimator is unbiased, and it is constrained to be non-negative because only overfitting could take it below zero.

The prior is estimated first with best bin estimation (Garg et al., 2021): the top-scoring documents are assumed to
contain no negatives, so the prior is the fraction of the corpus in that bin divided by the trusted fraction in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, floor, lit

from matchrank.llm import arrays
from matchrank.llm.documents import select_id_and_text
from matchrank.llm.staging import stage
from matchrank.llm.text_statistics import compute_text_statistics
from matchrank.llm.texts import derive_columns
from matchrank.llm.training_sample import bounded_sample, nesterov_descent, sigmoid

_SCORE_BINS = 1000

# Failure probability of the upper confidence bound on the prior. The best bin minimises that bound.
_BOUND_DELTA = 0.1

# Rescan the corpus once the root mean square change in its logits exceeds this radius. Within the radius, the
# Taylor approximation has an error of less than 0.0005 in the mean score.
_TRUST_RADIUS = 0.1


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings. The model is fitted on at most ``most_documents`` trusted documents and all unlabelled ones.

    An unlabelled sample with the same size limit is used only to initialise the weights.
    """

    most_documents: int = 30_000
    l2_penalty: float = 0.01
    steps: int = 600


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model over :func:`quality_features`, with the class prior used to fit it."""

    weights: tuple[float, ...] = ()
    bias: float = 0.0
    prior: float = 0.5

    def score(self) -> Column:
        """Return the probability that a row is high quality, computed from its ``features`` column."""
        terms = (
            col("features")[index] * weight for index, weight in enumerate(self.weights)
        )
        return 1 / (1 + exp(-sum(terms, lit(self.bias))))


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> DataFrame:
    """Return each document's ``score`` and the corpus ``prior``, using the ``doc_id`` values in ``trusted`` as positives.

    Null and empty texts are scored like any other. Null, duplicate and unknown trusted ids are ignored. If there
    are no trusted documents, every score is 0.5.
    """
    features = stage(quality_features(docs)).rows
    positives = stage(
        features.join(trusted.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    model = train_quality(positives.rows, features, config)
    positives.discard()
    return features.select(
        "doc_id", model.score().alias("score"), lit(model.prior).alias("prior")
    )


def quality_features(docs: DataFrame) -> DataFrame:
    """Compute a ``features`` vector from the full text of each row in ``docs``."""

    def extract_features(batch: pa.RecordBatch) -> dict:
        matrix = compute_text_statistics(batch["text"])
        return {
            "features": arrays.list_array(
                np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
            )
        }

    return derive_columns(
        select_id_and_text(docs), extract_features, "features ARRAY<FLOAT>"
    )


def train_quality(
    positives: DataFrame,
    unlabelled: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train on two :func:`quality_features` tables. The prior uses all rows of both; the risk uses all unlabelled rows."""
    samples = (
        bounded_sample(df, config.most_documents) for df in (positives, unlabelled)
    )
    x_pos, x_unl = (sample.toArrow()["features"].to_numpy() for sample in samples)
    if not len(x_pos) or not len(x_unl):
        return QualityModel()
    x_pos = np.stack(x_pos).astype(np.float64)
    x_unl = np.stack(x_unl).astype(np.float64)
    corpus_df = unlabelled if len(x_unl) == config.most_documents else None
    prior = _estimate_best_bin_prior(
        positives, unlabelled, _fit(x_pos, x_unl, corpus_df, None, config)
    )
    return _fit(x_pos, x_unl, corpus_df, prior, config)


def _fit(
    x_pos: np.ndarray,
    x_unl: np.ndarray,
    corpus_df: DataFrame | None,
    prior: float | None,
    config: QualityTrainingConfig,
) -> QualityModel:
    """Minimise the non-negative risk under logistic loss. Without a prior, classify positive vs. unlabelled instead.

    If ``x_unl`` is only a sample of the unlabelled data, training continues on the full ``corpus_df``.
    """
    centre = x_unl.mean(axis=0)
    x_pos, x_unl = _design_matrix(x_pos, centre), _design_matrix(x_unl, centre)
    penalty = np.append(
        np.full(len(centre), config.l2_penalty / np.sqrt(len(x_pos))), 0
    )

    def optimise(
        initial_weights: np.ndarray, unlabelled_risk_fn: Callable, moments: np.ndarray
    ) -> np.ndarray:
        # The Hessian of the logistic loss is bounded by a quarter of the features' second moments.
        preconditioner = np.linalg.inv(
            (x_pos.T @ x_pos / len(x_pos) + moments) / 4 + np.diag(penalty + 1e-3)
        )

        def gradient_step(weights: np.ndarray) -> np.ndarray:
            (risk_pos_as_neg, grad_pos_as_neg), (risk_unl_as_neg, grad_unl_as_neg) = (
                _negative_class_risk(x_pos, weights),
                unlabelled_risk_fn(weights),
            )
            grad_pos_as_pos = grad_pos_as_neg - x_pos.mean(axis=0)
            if prior is None:
                gradient = grad_pos_as_pos + grad_unl_as_neg
            elif risk_unl_as_neg >= prior * risk_pos_as_neg:
                gradient = (
                    prior * grad_pos_as_pos + grad_unl_as_neg - prior * grad_pos_as_neg
                )
            else:
                gradient = prior * grad_pos_as_neg - grad_unl_as_neg
            return weights - preconditioner @ (gradient + penalty * weights)

        return nesterov_descent(initial_weights, gradient_step, config.steps)

    coefficients = optimise(
        np.zeros(len(penalty)),
        partial(_negative_class_risk, x_unl),
        x_unl.T @ x_unl / len(x_unl),
    )
    if corpus_df is not None:
        corpus_risk = _CorpusRisk(corpus_df, centre)
        coefficients = optimise(coefficients, corpus_risk.at, corpus_risk.moments)
    *weights, bias = coefficients.tolist()
    return QualityModel(
        tuple(weights), float(bias - centre @ weights), 0.5 if prior is None else prior
    )


def _design_matrix(features: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.column_stack([features - centre, np.ones(len(features))])


def _negative_class_risk(
    rows: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss of labelling ``rows`` negative, and its gradient."""
    logits = rows @ weights
    return np.logaddexp(0, logits).mean(), sigmoid(logits) @ rows / len(rows)


class _CorpusRisk:
    """Evaluates :func:`_negative_class_risk` over a full feature DataFrame.

    Each pass caches the risk, gradient and Hessian, so steps within :data:`_TRUST_RADIUS` of it need no new scan.
    """

    def __init__(self, rows: DataFrame, centre: np.ndarray) -> None:
        self._rows = rows.select("features")
        self._centre = centre
        self._passes = []
        self.moments = 4 * self._pass_at(np.zeros(len(centre) + 1))[-1]

    def at(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the risk and its gradient at ``weights``, using a second-order Taylor approximation."""
        squared_distances = [
            (weights - cached_weights) @ self.moments @ (weights - cached_weights)
            for cached_weights, *_ in self._passes
        ]
        in_trust_region = min(squared_distances) <= _TRUST_RADIUS**2
        cached_weights, risk, gradient, hessian = (
            self._passes[np.argmin(squared_distances)]
            if in_trust_region
            else self._pass_at(weights)
        )
        delta = weights - cached_weights
        return (
            risk + delta @ (gradient + hessian @ delta / 2),
            gradient + hessian @ delta,
        )

    def _pass_at(
        self, weights: np.ndarray
    ) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
        partial_sums = self._rows.mapInArrow(
            partial(_sum_risk, self._centre, weights), "place BIGINT, total DOUBLE"
        )
        sums = np.array(sorted(partial_sums.groupBy("place").sum("total").collect()))[
            :, 1
        ]
        risk, gradient, hessian = np.split(sums[1:] / sums[0], [1, 1 + len(weights)])
        self._passes.append(
            (weights, risk[0], gradient, hessian.reshape(len(weights), -1))
        )
        return self._passes[-1]


def _sum_risk(
    centre: np.ndarray, weights: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's row count, followed by the sums of its risk, gradient and Hessian."""
    sums = np.zeros(2 + len(weights) + len(weights) ** 2)
    for batch in filter(len, batches):
        rows = _design_matrix(
            batch["features"].flatten().to_numpy().reshape(len(batch), -1), centre
        )
        (risk, gradient), scores = _negative_class_risk(rows, weights), sigmoid(
            rows @ weights
        )
        hessian = (rows.T * scores * (1 - scores)) @ rows
        sums += np.append(len(rows) * np.append([1, risk], gradient), hessian)
    yield pa.record_batch({"place": np.arange(len(sums)), "total": sums})


def _estimate_best_bin_prior(
    positives: DataFrame, unlabelled: DataFrame, model: QualityModel
) -> float:
    """Return the ratio of unlabelled to positive fractions above the threshold minimising its upper confidence bound."""
    tail_fractions, margin = [], 0.0
    for df in (positives, unlabelled):
        counts = dict(df.groupBy(floor(model.score() * _SCORE_BINS)).count().collect())
        tail_counts = np.cumsum(
            [counts.get(score_bin, 0) for score_bin in range(_SCORE_BINS, -1, -1)]
        )
        tail_fractions.append(tail_counts / tail_counts[-1])
        margin += np.sqrt(np.log(4 / _BOUND_DELTA) / (2 * tail_counts[-1]))
    tail_pos, tail_unl = (
        fractions[tail_fractions[0] > 0] for fractions in tail_fractions
    )
    best_bin = np.argmin((tail_unl + margin) / tail_pos)
    return float(min(tail_unl[best_bin] / tail_pos[best_bin], 1))
