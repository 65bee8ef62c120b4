"""A document quality classifier using regularised quadratic discriminant analysis over text statistics.

Good and bad documents are each modelled as a Gaussian. Both covariances are shrunk towards the pooled covariance and
then towards a diagonal (Friedman, "Regularized discriminant analysis", 1989), which keeps the fit stable with few
examples or constant features. Their Cholesky factors are inverted once at fit time, so scoring a batch takes one
matrix multiplication per class.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from reelyard.llm.arrays import reduce_lists, run_start_mask
from reelyard.llm.labelled import MAX_TRAINING_ROWS, sample_training_texts
from reelyard.llm.texts import Words, code_points, map_texts, iter_text_slices
from reelyard.session import register_module_by_value

register_module_by_value(__name__)

_SENTENCE_MARKS = ".,;:?'\"()-–—…‘’“”«»¿。、，"
# Ratios are noisy for short texts, so they are smoothed with a pseudocount of this many neutral words.
_PRIOR_WORDS = 5


def extract_features(texts: pa.StringArray) -> np.ndarray:
    """Return one feature row per text. Counts and lengths are log-scaled; ratios use the arcsine square root."""
    words = Words.split(texts)
    char_counts = _count_character_classes(words.vocabulary)
    letters, uppercase, digits, punctuation, symbols = char_counts.T
    lengths = letters + digits + punctuation + symbols
    distinct, frequencies = words.distinct()
    repeats_previous = ~run_start_mask(words.ids)
    repeats_previous[words.offsets[:-1][words.counts > 0]] = False
    line_lists = pc.split_pattern(texts, "\n")
    lines = Words.of(line_lists.values, line_lists.offsets.to_numpy())

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return reduce_lists(word_values[distinct.ids] * frequencies, distinct.offsets)

    def scaled_ratio(count: np.ndarray, total: np.ndarray = words.counts) -> np.ndarray:
        return np.arcsin(
            np.sqrt(
                count
                / np.maximum(total, 1)
                * words.counts
                / (words.counts + _PRIOR_WORDS)
            )
        )

    num_chars = sum_per_text(lengths)
    features = {
        "words": np.log1p(words.counts),
        "words per line": np.log1p(words.counts / lines.counts),
        "word length": np.log1p(num_chars / np.maximum(words.counts, 1)),
        "capitals": scaled_ratio(sum_per_text(uppercase), num_chars),
        "digits": scaled_ratio(sum_per_text(digits), num_chars),
        "sentence marks": scaled_ratio(sum_per_text(punctuation), num_chars),
        "symbols": scaled_ratio(sum_per_text(symbols), num_chars),
        "words without a letter": scaled_ratio(sum_per_text(letters == 0)),
        "short words": scaled_ratio(sum_per_text((letters > 0) & (lengths <= 3))),
        "repeated words": scaled_ratio(words.counts - distinct.counts),
        "repeats of the commonest word": scaled_ratio(
            reduce_lists(frequencies - 1, distinct.offsets, np.maximum)
        ),
        "immediate repeats": scaled_ratio(
            reduce_lists(repeats_previous, words.offsets)
        ),
        "repeated lines": scaled_ratio(
            lines.counts - lines.distinct()[0].counts, lines.counts
        ),
    }
    return np.column_stack(list(features.values()))


def _count_character_classes(words: pa.StringArray) -> np.ndarray:
    """Count the letters (any case), uppercase letters, digits, punctuation marks and other symbols in each word."""
    codes, offsets = code_points(words)
    occurrences = np.bincount(codes)
    lookup = np.zeros((len(occurrences), 5), np.int32)
    for code in np.flatnonzero(occurrences):
        category = unicodedata.category(chr(code))
        is_letter = category[0] in "LM"
        is_digit = category[0] == "N"
        is_punct = chr(code) in _SENTENCE_MARKS
        lookup[code] = (
            is_letter,
            category == "Lu",
            is_digit,
            is_punct,
            not (is_letter or is_digit or is_punct),
        )
    return reduce_lists(lookup[codes], offsets)


@dataclass(frozen=True)
class Gaussian:
    """A class's mean, inverse Cholesky factor of its covariance, and log prior minus half the log-determinant."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis_squared = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_weight - mahalanobis_squared / 2


@dataclass(frozen=True)
class QualityModel:
    """Predict the probability that a text is good quality. A class with no training examples is ``None``."""

    bad: Gaussian | None
    good: Gaussian | None

    def score(self, text: Column | str = "text") -> Column:
        """Score each text as a double from 0 to 1, without truncation. Identical texts get identical scores.

        Null, empty and blank texts score 0. If training had no bad examples, all other texts score 1, so nothing is
        rejected without evidence; if it had only bad examples, they score 0.
        """
        return map_texts(text, lambda: self.score_texts, "double")

    def keep_good(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter ``docs`` to rows scoring at least ``min_score``. Keeps duplicates and does not shuffle."""
        return docs.filter(self.score() >= min_score)

    def score_texts(self, texts: pa.StringArray) -> pa.DoubleArray:
        features = extract_features(texts)
        if self.bad and self.good:
            log_odds = self.good.log_density(features) - self.bad.log_density(features)
            scores = np.exp(-np.logaddexp(0, -log_odds))
        else:
            scores = 0.0 if self.bad else 1.0
        has_words = features[:, 0] > 0
        return pa.array(np.where(has_words, scores, 0.0))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.05,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit a model on at most ``max_training_rows`` of ``labels`` ``(doc_id, label)``, where 1 is good and 0 is bad.

    ``pooling`` shrinks each covariance towards the pooled covariance, and ``shrinkage`` then towards the diagonal of
    the overall variances. Tasks emit only per-class sufficient statistics (sums and sums of products).
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling and shrinkage must lie between 0 and 1, and shrinkage above 0"
        )
    examples = sample_training_texts(docs, labels, max_training_rows)
    partial_moments = examples.mapInArrow(
        _compute_moments, "label int, row int, column int, moment double"
    )
    totals = partial_moments.groupBy("label", "row", "column").sum("moment").collect()
    if not totals:
        return QualityModel(None, None)
    size = max(entry["row"] for entry in totals) + 1
    moments = np.zeros((2, size, size))
    for label, row, column, moment in totals:
        moments[label, row, column] = moment
    return QualityModel(*_fit_gaussians(moments, pooling, shrinkage))


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the entries of each class's Gram matrix ``[1, x]' [1, x]``: its count, sums and sums of products."""
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            features, labels = (
                np.insert(extract_features(texts), 0, 1, axis=1),
                batch["label"][rows].to_numpy(),
            )
            moments = np.stack(
                [
                    features[labels == label].T @ features[labels == label]
                    for label in (0, 1)
                ]
            )
            indices = np.indices(moments.shape, np.int32).reshape(3, -1)
            yield pa.record_batch(
                [*indices, moments.ravel()], names=["label", "row", "column", "moment"]
            )


def _fit_gaussians(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> list[Gaussian | None]:
    def mean_and_covariance(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        averaged = gram / max(gram[0, 0], 1)
        return averaged[0, 1:], averaged[1:, 1:] - np.outer(
            averaged[0, 1:], averaged[0, 1:]
        )

    priors = moments[:, 0, 0] / moments[:, 0, 0].sum()
    means, covariances = map(np.array, zip(*map(mean_and_covariance, moments)))
    pooled = np.tensordot(priors, covariances, 1)
    variances = np.maximum(np.diag(mean_and_covariance(moments.sum(axis=0))[1]), 1e-4)
    regularised = (1 - shrinkage) * (
        (1 - pooling) * covariances + pooling * pooled
    ) + shrinkage * np.diag(variances)
    return [
        Gaussian.of(mean, cov, prior) if prior else None
        for mean, cov, prior in zip(means, regularised, priors)
    ]
