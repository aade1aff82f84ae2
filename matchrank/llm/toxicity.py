"""Toxicity classification by multiple-instance learning: a document is toxic if any of its sentences is.

Sentence probabilities come from a logistic model over hashed words and word prefixes. The document probability is
their noisy-OR, ``1 - prod(1 - p)``. The sentence model is trained on document labels only, and can then locate the
toxic spans. Weights are non-negative, so padding a sentence with benign words cannot lower its score.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length

from matchrank.llm import arrays
from matchrank.llm.documents import (
    ROW_KEY,
    join_results,
    select_id_and_text,
    with_text_hash,
)
from matchrank.llm.texts import (
    ALPHANUMERIC,
    CONTINUATION,
    Spans,
    TextBuffer,
    byte_class,
    derive_columns,
    eight_byte_view,
    slice_batches,
)
from matchrank.llm.training_sample import (
    get_consistent_labels,
    bounded_sample,
    nesterov_descent,
    sigmoid,
)

_FEATURE_BITS = 21
_STEM_BYTES = (4, 6)
_SENTENCE_TERMINATORS = byte_class(b".!?\n")
_INITIAL_BIAS = -8.0
_SMOOTHING = 0.01


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. The sample is capped at ``most_documents`` documents and ``most_bytes`` of text in total."""

    most_documents: int = 8_000
    most_bytes: int = 16_000_000
    l1_penalty: float = 0.02
    l2_penalty: float = 0.03
    steps: int = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model: the logit is ``bias`` plus the ``weights`` of the hashed word ``features``."""

    bias: float
    features: np.ndarray
    weights: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on the 0/1 ``label_col`` of ``labels``, joined to ``docs`` on ``doc_id``.

    Null, conflicting and unmatched labels are ignored, and texts are deduplicated. If there are no toxic examples,
    the model scores every document 0.
    """
    texts_df = select_id_and_text(docs)
    sizes_df = with_text_hash(texts_df).select(
        *ROW_KEY, octet_length("text").alias("size")
    )
    labelled_df = sizes_df.filter(col("size").between(1, training.most_bytes)).join(
        get_consistent_labels(labels, label_col), "doc_id"
    )
    sample_keys = bounded_sample(
        labelled_df.distinct(), training.most_documents
    ).toArrow()
    sample_keys = sample_keys.filter(
        np.cumsum(sample_keys["size"].to_numpy(), dtype=np.int64) <= training.most_bytes
    )
    sample_keys_df = broadcast(docs.sparkSession.createDataFrame(sample_keys))
    sample = (
        join_results(texts_df, sample_keys_df, "inner")
        .dropDuplicates(["text_hash", "label"])
        .toArrow()
    )
    return fit_noisy_or(
        sample.sort_by([("text_hash", "ascending"), ("label", "ascending")]), training
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return each document's ``score`` and ``offences``, the sentences scoring at least ``sentence_threshold``.

    A sentence spans from its first word's ``start`` to its last word's ``end`` (exclusive), in code points.
    A text that is null or has no words scores 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.bias, model.features, model.weights)
    )
    schema = "score DOUBLE, offences ARRAY<STRUCT<start: BIGINT, end: BIGINT, score: DOUBLE>>"
    return derive_columns(
        select_id_and_text(docs),
        partial(_score, broadcast_model, sentence_threshold),
        schema,
    )


def fit_noisy_or(sample: pa.Table, training: ToxicityTrainingConfig) -> ToxicityModel:
    """Maximise the regularised likelihood of ``label`` given ``text`` using projected gradient descent."""
    batches = [_Sentences.of(b["text"]) for b in slice_batches(sample.to_batches())]
    is_toxic = sample["label"].to_numpy() == 1
    doc_indices = arrays.sizes_to_run_ids(
        np.concatenate([[], *(np.diff(batch.offsets) for batch in batches)]).astype(int)
    )
    if not is_toxic[doc_indices].any():
        return ToxicityModel(-np.inf, np.empty(0, np.int32), np.empty(0))
    features, sentence_indices, feature_indices, toxic_fraction = _candidate_features(
        batches, is_toxic[doc_indices]
    )
    prior_weights = _compute_prior_weights(
        doc_indices[sentence_indices], feature_indices, is_toxic, toxic_fraction
    )
    # The bias is the last parameter. Parameters that occur in more sentences get smaller learning rates.
    learning_rates = 1 / np.append(4 + np.bincount(feature_indices), 2 * is_toxic.sum())

    def gradient_step(params: np.ndarray) -> np.ndarray:
        logits = params[-1] + np.bincount(
            sentence_indices, params[feature_indices], len(doc_indices)
        )
        hazard = np.bincount(doc_indices, np.logaddexp(0, logits), len(is_toxic))
        logit_grads = (
            sigmoid(logits)
            * np.where(is_toxic, -1 / np.expm1(np.clip(hazard, 1e-12, 50)), 1)[
                doc_indices
            ]
        )
        penalty_grads = training.l1_penalty + training.l2_penalty * (
            params[:-1] - prior_weights
        )
        weight_grads = (
            np.bincount(feature_indices, logit_grads[sentence_indices], len(features))
            + penalty_grads
        )
        updated_params = params - learning_rates * np.append(
            weight_grads, logit_grads.sum()
        )
        return np.append(np.maximum(updated_params[:-1], 0), updated_params[-1])

    fitted_params = nesterov_descent(
        np.append(prior_weights, _INITIAL_BIAS), gradient_step, training.steps
    )
    is_active = fitted_params[:-1] > 0
    return ToxicityModel(
        float(fitted_params[-1]), features[is_active], fitted_params[:-1][is_active]
    )


def _candidate_features(batches: list[_Sentences], in_toxic_doc: np.ndarray) -> tuple:
    """Select features at least twice as frequent in toxic documents; the other weights would stay at zero.

    Return the features, the sentence index and feature index of each occurrence, and the toxic fraction of words.
    """
    sentence_lengths = np.concatenate([batch.lengths for batch in batches])
    word_features, in_toxic_doc = np.concatenate(
        [batch.features() for batch in batches]
    ), np.repeat(in_toxic_doc, sentence_lengths)
    toxic_counts, clean_counts = (
        sum(
            np.bincount(feature_ids[class_mask], minlength=1 << _FEATURE_BITS)
            for feature_ids in word_features.T
        )
        for class_mask in (in_toxic_doc, ~in_toxic_doc)
    )
    toxic_fraction = in_toxic_doc.sum() / (len(in_toxic_doc) + 1)
    is_candidate = (toxic_counts > 1) & (
        toxic_counts * (1 - toxic_fraction) >= 2 * clean_counts * toxic_fraction
    )
    is_candidate[0] = False
    features, (word_indices, feature_types) = np.flatnonzero(is_candidate), np.nonzero(
        is_candidate[word_features]
    )
    sentence_indices = np.searchsorted(
        np.cumsum(sentence_lengths), word_indices, "right"
    )
    return (
        features,
        sentence_indices,
        np.searchsorted(features, word_features[word_indices, feature_types]),
        toxic_fraction,
    )


def _compute_prior_weights(
    doc_indices: np.ndarray,
    feature_indices: np.ndarray,
    is_toxic: np.ndarray,
    toxic_fraction: float,
) -> np.ndarray:
    """Return each weight's prior mean: the feature's log odds ratio, capped by its evidence beyond chance.

    One sentence is enough to explain a toxic document. Regularising towards zero would therefore keep only
    the smallest set of toxic terms that covers the sample and drop the rest.
    """
    feature_indices, doc_indices = np.divmod(
        np.unique(feature_indices * len(is_toxic) + doc_indices), len(is_toxic)
    )
    n_toxic, n_clean = (
        np.bincount(feature_indices, class_mask[doc_indices]) + _SMOOTHING
        for class_mask in (is_toxic, ~is_toxic)
    )
    toxic_lift = np.log(n_toxic / (n_toxic + n_clean) / toxic_fraction)
    clean_lift = np.log(n_clean / (n_toxic + n_clean) / (1 - toxic_fraction))
    significance = (
        n_toxic * toxic_lift + n_clean * clean_lift - np.log1p(len(feature_indices))
    )
    return np.maximum(np.minimum(toxic_lift - clean_lift, significance), 0)


@dataclass(frozen=True)
class _Sentences:
    """Sentence boundaries for a batch. A sentence ends at a newline, or at ., ! or ? followed by a space."""

    texts: TextBuffer
    words: Spans
    first_words: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> _Sentences:
        """Split a text column into sentences."""
        texts = TextBuffer(column, lower=True)
        words = texts.words(ALPHANUMERIC)
        terminators = np.flatnonzero(texts.mask(_SENTENCE_TERMINATORS))
        ends = terminators[
            (texts.data[terminators] == ord("\n"))
            | (texts.data.take(terminators + 1, mode="clip") == ord(" "))
        ]
        boundaries = np.append(0, np.searchsorted(words.starts, ends))
        boundaries = boundaries[arrays.run_start_mask(boundaries)]
        return cls(
            texts,
            words,
            boundaries[:-1],
            np.diff(boundaries),
            np.searchsorted(boundaries, words.offsets),
        )

    def features(self) -> np.ndarray:
        """Return one row of hashed feature ids per word: the word and its prefixes (0 if the word is too short)."""
        word_sizes = self.words.ends - self.words.starts
        leading_bytes = eight_byte_view(self.texts.data)[self.words.starts]
        stem_hashes = [
            arrays.mix64(leading_bytes << np.uint64(64 - 8 * size))
            * (word_sizes > size)
            for size in _STEM_BYTES
        ]
        shift = np.uint64(64 - _FEATURE_BITS)
        return np.column_stack(
            [
                (hashes >> shift).astype(np.int32)
                for hashes in (self.words.hashes(), *stem_hashes)
            ]
        )


def _score(shared: Broadcast, threshold: float, batch: pa.RecordBatch) -> dict:
    bias, features, weights = shared.value
    dense_weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    dense_weights[features] = weights
    sentences = _Sentences.of(batch["text"])
    word_weights = sum(
        dense_weights[feature_ids] for feature_ids in sentences.features().T
    )
    logits = bias + np.add.reduceat(
        word_weights, sentences.first_words, dtype=np.float64
    )
    doc_indices = arrays.sizes_to_run_ids(np.diff(sentences.offsets))
    probabilities = sigmoid(logits)

    flagged = np.flatnonzero(probabilities >= threshold)
    first_words = sentences.first_words[flagged]
    continuations = np.flatnonzero(sentences.texts.mask(CONTINUATION))
    byte_offsets = (
        sentences.texts.offsets[doc_indices[flagged]],
        sentences.words.starts[first_words],
        sentences.words.ends[first_words + sentences.lengths[flagged] - 1],
    )
    doc_start, start, end = (
        offset - np.searchsorted(continuations, offset) for offset in byte_offsets
    )
    toxic_spans = pa.StructArray.from_arrays(
        [start - doc_start, end - doc_start, probabilities[flagged]],
        ["start", "end", "score"],
    )
    return {
        "score": 1
        - np.exp(-np.bincount(doc_indices, np.logaddexp(0, logits), batch.num_rows)),
        "offences": arrays.list_array(
            np.searchsorted(flagged, sentences.offsets), toxic_spans
        ),
    }
