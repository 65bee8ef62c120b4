"""Test the quality classifier's scoring formula, held-out accuracy and edge cases."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from reelyard.llm import queries
from reelyard.llm.labelled import sample_training_texts
from reelyard.llm.quality import fit_quality, extract_features
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    get_executed_plan,
    generate_text,
)
from tests.llm.held_out import compute_held_out_recalls, with_held_out_labels_flipped


def examples(count: int, seed: int) -> list[tuple[str, int]]:
    """Generate synthetic (text, label) pairs, with every third text corrupted and labelled 0."""
    rng = random.Random(seed)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: f"{text.split()[0]} " * 60,
    ]
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(count)]
    return [
        (text, 1) if i % 3 else (rng.choice(corruptions)(text), 0)
        for i, text in enumerate(texts)
    ]


def fit_quality_model(spark, rows, **kwargs):
    texts = [text for text, _ in rows]
    targets = [label for _, label in rows]
    return fit_quality(
        documents(spark, enumerate(texts)), labels(spark, enumerate(targets)), **kwargs
    )


def test_scores_match_regularized_discriminant_formula(spark):
    rng = random.Random(0)
    rows = [(text, rng.randint(0, 1)) for text, _ in examples(80, seed=1)]
    texts = pa.array([text for text, _ in rows])
    targets = np.array([label for _, label in rows])
    features = extract_features(texts)
    class_covs = [np.cov(features[targets == label].T, bias=True) for label in (0, 1)]
    priors = np.bincount(targets) / len(targets)
    pooled_cov = priors[0] * class_covs[0] + priors[1] * class_covs[1]
    diagonal_cov = np.diag(np.maximum(features.var(axis=0), 1e-4))
    densities = []
    for label in (0, 1):
        covariance = (
            0.8 * (0.7 * class_covs[label] + 0.3 * pooled_cov) + 0.2 * diagonal_cov
        )
        deviations = features - features[targets == label].mean(axis=0)
        distances = (deviations @ np.linalg.inv(covariance) * deviations).sum(axis=1)
        densities.append(
            priors[label] * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )
    scores = fit_quality_model(spark, rows, pooling=0.3, shrinkage=0.2).score_texts(
        texts
    )
    assert scores.to_numpy() == pytest.approx(densities[1] / sum(densities), abs=1e-7)


def test_filter_preserves_high_quality_rows_without_shuffle(spark):
    model = fit_quality_model(spark, examples(150, seed=1))
    held_out = examples(60, seed=2)
    docs = documents(
        spark,
        [
            (label, text)
            for text, label in [*held_out, held_out[1], (None, 0), (" ", 0)]
        ],
    )
    filtered_df = model.keep_good(docs, 0.7)
    assert get_executed_plan(filtered_df).count("Exchange") == get_executed_plan(
        docs
    ).count("Exchange")
    assert_same_rows(filtered_df, docs.filter("doc_id = 1"))


def test_edge_case_scores_are_independent_of_batching(spark):
    model = fit_quality_model(spark, examples(60, seed=1))
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "y" * 3_000_000,
        generate_text(rng, 3_000) + " SPAM!!" * 100_000,
    ]
    scores = dict(
        documents(spark, enumerate(texts)).select("doc_id", model.score()).collect()
    )
    unbatched = [model.score_texts(pa.array([text or ""]))[0].as_py() for text in texts]
    assert [scores[doc_id] for doc_id in range(len(texts))] == pytest.approx(unbatched)
    assert (
        all(0 <= score <= 1 for score in unbatched)
        and unbatched[:3] == [0, 0, 0]
        and unbatched[-1] < 0.01
    )


@pytest.mark.parametrize(
    ("rows", "score"),
    [
        ([], 1.0),
        ([("fine", None)], 1.0),
        ([("fine", 1)], 1.0),
        ([("junk", 0)], 0.0),
        ([(None, 0), (None, 1)], 0.5),
    ],
)
def test_score_is_defined_with_insufficient_training_data(spark, rows, score):
    assert fit_quality_model(spark, rows).score_texts(
        pa.array(["any text"])
    ).to_pylist() == pytest.approx([score])


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = documents(spark, [(n, str(n)) for n in range(500)])
    labels_df = labels(spark, [(n, n % 2) for n in range(500)])
    sample = sample_training_texts(docs, labels_df, max_rows=40).collect()
    assert len(sample) == 40
    assert_same_rows(
        sample_training_texts(docs, labels_df.repartition(5), max_rows=40), sample
    )


def test_query_is_accurate_on_held_out_data_without_label_leakage(
    spark, data_dir, tmp_path
):
    scores = queries.quality_scores(spark, data_dir).collect()
    assert all(row.predicted == (row.score >= 0.7) for row in scores)
    low_quality_recall, high_quality_recall = compute_held_out_recalls(
        scores, data_dir, "quality", folds=4, held_out=2
    )
    assert low_quality_recall >= 0.95 and high_quality_recall >= 0.98
    assert_same_rows(
        queries.quality_scores(
            spark, with_held_out_labels_flipped(scores, data_dir, tmp_path)
        ),
        scores,
    )
