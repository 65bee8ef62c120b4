"""A toxicity classifier that handles obfuscated spellings.

Text is first deobfuscated by noisy-channel decoding (see ``deobfuscation``), then scored by a noisy-OR model over
*cues*: word and word-stem features learnt from labelled data. Each distinct word that matches a cue has an independent
probability of making the text toxic, so benign words do not dilute the score, regardless of document length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from reelyard.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    reduce_lists,
)
from reelyard.llm.character_model import CharacterModel, fit_character_model
from reelyard.llm.deobfuscation import Deobfuscator, deobfuscate_text
from reelyard.llm.labelled import MAX_TRAINING_ROWS, sample_training_texts
from reelyard.llm.texts import ArrayFunction, Words, map_texts, iter_text_slices
from reelyard.session import materialize, register_module_by_value

register_module_by_value(__name__)

_STEM_LENGTHS = (4, 5, 6)
_MIN_TOXIC_TEXTS = 3
_MIN_STANDARD_DEVIATIONS = 3.5
# L1 penalty, applied as a pseudo-count of clean texts for every cue. It drives most weights to zero.
_PENALTY = 1.5
_MAX_SWEEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model where ``P(clean) = exp(-background - sum of cue weights over the text's distinct words)``.

    Cues with a trailing space match whole words; all others match word prefixes.
    """

    characters: CharacterModel
    cues: dict[str, float]
    background: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that each text is toxic. Scoring is deterministic and never truncates the text.

        Null or empty text matches no cues and gets the minimum score, the background probability.
        """
        return map_texts(text, self._scorer, "double")

    def _scorer(self) -> ArrayFunction:
        deobfuscate = Deobfuscator(self.characters)
        vocabulary = pa.array(self.cues, pa.string())
        weights = np.array(list(self.cues.values()))

        def score(texts: pa.StringArray) -> pa.DoubleArray:
            matches = _extract_cues(deobfuscate(texts), vocabulary)
            return pa.array(
                1
                - np.exp(
                    -self.background
                    - reduce_lists(weights[matches.ids], matches.offsets)
                )
            )

        return score


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the cue weights on ``labels`` (``doc_id``, ``label``; 1 is toxic).

    At most ``max_training_rows`` labelled rows are used. Spark counts every word and stem in them; those significantly
    associated with the toxic class are collected to the driver for fitting. With no toxic examples, all texts score 0.
    """
    character_model = fit_character_model(docs)
    labelled = sample_training_texts(docs, labels, max_training_rows)
    examples = materialize(
        labelled.select(
            deobfuscate_text("text", character_model).alias("text"), "label"
        )
    )
    class_counts = dict(examples.groupBy("label").count().collect())
    if 1 not in class_counts:
        return ToxicityModel(character_model, {}, 0.0)
    candidates = _select_candidate_cues(
        examples, class_counts[1] / sum(class_counts.values())
    )
    vocabulary = candidates["cue"].combine_chunks()

    def extract_cue_ids(texts: pa.StringArray) -> pa.ListArray:
        matches = _extract_cues(texts, vocabulary)
        return to_list_array(matches.ids, matches.offsets)

    toxic_cue_ids = examples.filter(col("label") == 1).select(
        map_texts("text", lambda: extract_cue_ids, "array<int>")
    )
    clean_counts = np.append(candidates["clean"].to_numpy(), class_counts.get(0, 0))
    *weights, background = fit_noisy_or(
        toxic_cue_ids.toArrow().column(0).combine_chunks(), clean_counts
    ).tolist()
    cue_weights = {
        cue: weight for cue, weight in zip(vocabulary.to_pylist(), weights) if weight
    }
    return ToxicityModel(character_model, cue_weights, background)


def _extract_cues(
    texts: pa.StringArray, vocabulary: pa.StringArray | None = None
) -> Words:
    """Extract cues from the distinct words of each deobfuscated text, restricted to ``vocabulary`` if given."""
    words, _ = Words.split(texts).distinct()
    word_cues = pc.binary_join_element_wise(words.vocabulary, " ", "")
    all_cues = pa.concat_arrays(
        [
            word_cues,
            *(
                pc.utf8_slice_codeunits(word_cues, 0, length)
                for length in _STEM_LENGTHS
            ),
        ]
    )
    vocabulary = all_cues.unique() if vocabulary is None else vocabulary
    cue_ids = (
        pc.index_in(all_cues, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_STEM_LENGTHS), len(word_cues))
        .T
    )
    is_match = (cue_ids >= 0) & (
        pc.utf8_length(words.vocabulary).to_numpy()[:, None] >= [0, *_STEM_LENGTHS]
    )
    matches = words.expand(
        to_list_array(cue_ids[is_match], lengths_to_offsets(is_match.sum(axis=1)))
    )
    return Words(vocabulary, matches.values.to_numpy(), matches.offsets.to_numpy())


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per cue: occurrences in clean texts and document frequency in toxic texts."""
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            matches, counts = _extract_cues(texts).distinct()
            is_toxic = (
                batch["label"][rows].to_numpy()[parent_indices(matches.offsets)] == 1
            )
            clean, toxic = (
                np.bincount(matches.ids, weights).astype(np.int64)
                for weights in (counts * ~is_toxic, is_toxic)
            )
            yield pa.record_batch(
                {"cue": matches.vocabulary, "clean": clean, "toxic": toxic}
            )


def _select_candidate_cues(examples: DataFrame, toxic_rate: float) -> pa.Table:
    """Return ``(cue, clean)`` for cues significantly overrepresented in toxic texts, most significant first."""
    partial_counts = examples.mapInArrow(
        _count_cues, "cue string, clean bigint, toxic bigint"
    )
    counts = partial_counts.groupBy("cue").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    total = col("clean") + col("toxic")
    test_statistic = (col("toxic") - toxic_rate * total) / sqrt(total)
    threshold = _MIN_STANDARD_DEVIATIONS * math.sqrt(toxic_rate * (1 - toxic_rate))
    candidates = counts.filter(
        (col("toxic") >= _MIN_TOXIC_TEXTS) & (test_statistic > threshold)
    )
    return (
        candidates.orderBy(test_statistic.desc(), F.length("cue").desc(), "cue")
        .drop("toxic")
        .toArrow()
    )


def fit_noisy_or(toxic_cue_ids: pa.ListArray, clean_counts: np.ndarray) -> np.ndarray:
    """Maximise the penalised likelihood by coordinate ascent. Return the cue weights, then the background weight.

    ``toxic_cue_ids`` lists the cues in each toxic text, once per matching word. Clean texts contribute only through
    ``clean_counts``: the occurrences of each cue, followed by the number of clean texts. The log-likelihood is concave.
    """
    cue_ids = toxic_cue_ids.flatten().to_numpy()
    text_indices = pc.list_parent_indices(toxic_cue_ids).to_numpy()
    end_offsets = np.cumsum(np.bincount(cue_ids, minlength=len(clean_counts) - 1))
    occurrences = [
        *np.split(text_indices[np.argsort(cue_ids)], end_offsets)[:-1],
        np.arange(len(toxic_cue_ids)),
    ]
    inverted_index = [np.unique(rows, return_counts=True) for rows in occurrences]
    weights = np.zeros(len(clean_counts))
    weights[-1] = len(toxic_cue_ids) / (len(toxic_cue_ids) + clean_counts[-1])
    weight_sums = np.full(len(toxic_cue_ids), weights[-1])
    for _ in range(_MAX_SWEEPS):
        previous_weights = weights.copy()
        for cue_id, (rows, counts) in enumerate(inverted_index):
            other_weight_sums = np.maximum(
                weight_sums[rows] - counts * weights[cue_id], 1e-12
            )
            weights[cue_id] = _optimise_weight(
                counts, other_weight_sums, clean_counts[cue_id] + _PENALTY
            )
            weight_sums[rows] = other_weight_sums + counts * weights[cue_id]
        if np.abs(weights - previous_weights).max() < 1e-3:
            break
    return weights


def _optimise_weight(
    counts: np.ndarray, other_weight_sums: np.ndarray, clean_cost: float
) -> float:
    """Find one cue's optimal non-negative weight by bisection, holding the other weights fixed.

    Solves for the weight at which the log-likelihood gradient on toxic texts equals ``clean_cost``.
    """

    def toxic_gradient(weight: float) -> float:
        clean_prob = np.exp(-other_weight_sums - counts * weight)
        return counts @ (clean_prob / (1 - clean_prob))

    if toxic_gradient(0.0) <= clean_cost:
        return 0.0
    low = 0.0
    high = np.log1p(len(other_weight_sums) / clean_cost)
    for _ in range(20):
        mid = (low + high) / 2
        low, high = (mid, high) if toxic_gradient(mid) > clean_cost else (low, mid)
    return high
