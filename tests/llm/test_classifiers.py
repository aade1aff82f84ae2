"""Held-out accuracy tests for the toxicity and quality classifiers. All insults are invented words."""

import random

import pytest

from matchrank.llm import queries
from matchrank.llm.quality_classifier import (
    QualityTrainingConfig,
    classify_quality,
    train_quality,
)
from matchrank.llm.toxicity import (
    ToxicityTrainingConfig,
    score_toxicity,
    train_toxicity,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table

INSULTS = ("grobnax", "flurg", "wizzlewort")


def held_out_accuracy_by_label(spark, query, tables_dir, column):
    """Return the prediction accuracy on held-out documents for each label."""
    eval_df = (
        query(spark, tables_dir)
        .filter("held_out")
        .join(queries.read_labels(spark, tables_dir), "doc_id")
    )
    return dict(
        eval_df.selectExpr(column, f"int(predicted = {column}) AS hit")
        .groupBy(column)
        .avg("hit")
        .collect()
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")


def test_locates_toxic_sentences_from_document_labels(spark):
    offences = {n: f"Ébaka {INSULTS[n % 3]} lomi" for n in range(0, 400, 4)}
    rows = [
        (
            n,
            f"{generate_text(n, 40)} {offences.get(n, 'Ébaka lomi')}! {generate_text(n + 400, 30)}",
        )
        for n in range(400)
    ]
    edge_case_labels = [
        (0, 1),
        (None, 1),
        (1, None),
        (2, 1),
        (9001, 1),
        (9003, 1),
        (77_777, 0),
    ]
    labels = make_labels_df(
        spark, [(n, int(n in offences)) for n in range(300)] + edge_case_labels
    )
    docs = table(spark, rows + EDGE_CASE_ROWS)
    scored = collect_rows(score_toxicity(docs, train_toxicity(docs, labels)))
    assert len(scored) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row["score"] <= 1 for row in scored
    )
    for row, (doc_id, text) in zip(scored[300:400], rows[300:], strict=True):
        sentences = [
            text[offence["start"] : offence["end"]] for offence in row["offences"]
        ]
        assert sentences == ([offences[doc_id]] if doc_id in offences else [])
        assert (row["score"] >= 0.7) == (doc_id in offences)
    assert [row["score"] for row in scored[400:403]] == [0, 0, 0]


def test_toxicity_accuracy_on_held_out_documents(spark, test_data):
    accuracy = held_out_accuracy_by_label(
        spark, queries.toxicity, test_data / "sf0.1", "toxic"
    )
    assert accuracy[0] >= 0.99 and accuracy[1] >= 0.8


def test_training_sample_is_bounded_and_deterministic(spark):
    rows = [(n, f"{generate_text(n, 30)} {'Flurg.' * (n % 2)}") for n in range(200)]
    labels = make_labels_df(spark, [(n, n % 2) for n in range(200)])
    config = ToxicityTrainingConfig(most_documents=40)
    model_a, model_b = (
        train_toxicity(table(spark, data), labels, training=config)
        for data in (rows, rows[::-1])
    )
    assert (
        model_a.bias == model_b.bias != train_toxicity(table(spark, rows), labels).bias
    )
    assert not len(
        train_toxicity(
            table(spark, rows), labels, training=ToxicityTrainingConfig(most_bytes=10)
        ).weights
    )


def test_estimates_prior_and_classifies_without_negative_labels(spark):
    rng = random.Random(0)
    # Synthetic corruptions that produce low-quality text.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ## "),
        lambda text: text[:40] * 12,
    ]
    is_clean = [rng.random() < 0.6 for _ in range(1500)]
    rows = [
        (
            n,
            (
                generate_text(n, 80)
                if clean
                else rng.choice(corruptions)(generate_text(n, 80))
            ),
        )
        for n, clean in enumerate(is_clean)
    ]
    trusted_ids = spark.createDataFrame(
        [(n,) for n in range(700) if is_clean[n]] * 2 + [(None,)], "doc_id BIGINT"
    )
    scored = collect_rows(
        classify_quality(
            table(spark, rows + EDGE_CASE_ROWS),
            trusted_ids,
            QualityTrainingConfig(most_documents=1000),
        )
    )
    assert len(scored) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row["score"] <= 1 for row in scored
    )
    assert scored[0]["prior"] == pytest.approx(sum(is_clean) / 1500, abs=0.03)
    correct = [
        (row["score"] >= 0.5) == is_clean[row["doc_id"]]
        for row in scored
        if row["doc_id"] in range(700, 1500)
    ]
    assert sum(correct) >= 0.99 * 800


def test_quality_weights_are_fit_on_all_unlabelled_rows(spark, request):
    rng = random.Random(0)

    def make_features_df(means):
        rows = [
            (n, [rng.gauss(mean, 1), rng.gauss(0, 1)]) for n, mean in enumerate(means)
        ]
        return (
            spark.createDataFrame(rows, "doc_id BIGINT, features ARRAY<FLOAT>")
            .coalesce(2)
            .cache()
        )

    positives = make_features_df([1] * 200)
    unlabelled = make_features_df([1, -1] * 2000)
    request.addfinalizer(positives.unpersist)
    request.addfinalizer(unlabelled.unpersist)
    sampled_model, full_model = (
        train_quality(positives, unlabelled, QualityTrainingConfig(most_documents=n))
        for n in (200, 5000)
    )
    assert sampled_model.prior == pytest.approx(full_model.prior, abs=0.002)
    assert unlabelled.filter(
        ~(sampled_model.score() - full_model.score()).between(-0.01, 0.01)
    ).isEmpty()


def test_quality_accuracy_on_held_out_documents(spark, test_data):
    accuracy = held_out_accuracy_by_label(
        spark, queries.quality_classifier, test_data / "sf0.1", "quality"
    )
    assert accuracy[1] >= 0.98 and accuracy[0] >= 0.9


@pytest.mark.parametrize("rows", [[], [(1, "Some words.")]])
def test_returns_default_scores_without_labels(spark, rows):
    docs = table(spark, rows)
    labels = make_labels_df(spark, [])
    assert_rows(
        score_toxicity(docs, train_toxicity(docs, labels)), [(1, 0.0, [])] * len(rows)
    )
    assert_rows(classify_quality(docs, labels), [(1, 0.5, 0.5)] * len(rows))
