"""A character n-gram language model of words, with corpus-wide counts stored in a fixed-size hash table."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelyard.llm.arrays import HASH_MULTIPLIER, concat_ranges
from reelyard.llm.texts import (
    Words,
    code_points,
    select_ids_and_texts,
    iter_text_slices,
)
from reelyard.session import register_module_by_value

register_module_by_value(__name__)

WORD_END = ord(" ")
HISTORY_BITS = 48

_LETTER_BITS = 12
_HISTORY_LENGTHS = (0, 2, 4)
_SLOT_BITS = 21
_BACK_OFF_COUNT = 10.0
_ALPHABET_SIZE = 100

_OPENING_MARKS = "\"'([{‘“«¿¡"
_CLOSING_MARKS = "\"')]}’”».,;:?!…"


def bare(words: pa.StringArray) -> pa.StringArray:
    """Lowercase words and strip common leading and trailing punctuation."""
    return pc.utf8_rtrim(
        pc.utf8_ltrim(pc.utf8_lower(words), _OPENING_MARKS), _CLOSING_MARKS
    )


def advance_histories(histories: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Append a letter to each history. A history bit-packs the last four letters and is 0 at the start of a word."""
    extended = (
        histories << np.uint64(_LETTER_BITS) | _encode_letters(letters)
    ) & np.uint64((1 << HISTORY_BITS) - 1)
    return np.where(letters == WORD_END, np.uint64(0), extended)


@dataclass(frozen=True)
class CharacterModel:
    """Interpolated 1-, 3- and 5-gram model that predicts the next letter or the end of a word.

    ``counts`` is an 8 MB hash table regardless of corpus size, so it is small enough to send to every task.
    """

    counts: np.ndarray

    def costs(self, histories: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each letter given its history."""
        probabilities = np.full(len(letters), 1 / _ALPHABET_SIZE)
        for context_slots, ngram_slots in _iter_ngram_slots(histories, letters):
            context_counts = self.counts[context_slots]
            ngram_counts = np.minimum(self.counts[ngram_slots], context_counts)
            probabilities = (ngram_counts + _BACK_OFF_COUNT * probabilities) / (
                context_counts + _BACK_OFF_COUNT
            )
        return -np.log(probabilities)


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit the model by counting character n-grams in all purely alphabetic words. Training is unsupervised."""
    partial_counts = (
        select_ids_and_texts(docs)
        .select("text")
        .mapInArrow(_count, "slot int, count bigint")
    )
    slots, totals = partial_counts.groupBy("slot").sum("count").toArrow().columns
    counts = np.zeros(1 << _SLOT_BITS, np.float32)
    counts[slots.to_numpy()] = totals.to_numpy()
    return CharacterModel(counts)


def _encode_letters(letters: np.ndarray) -> np.ndarray:
    return (letters % ((1 << _LETTER_BITS) - 1) + 1).astype(np.uint64)


def _iter_ngram_slots(
    histories: np.ndarray, letters: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash table slots of the contexts and their n-grams, from the shortest context to the longest."""
    codes = _encode_letters(letters)
    for length in _HISTORY_LENGTHS:
        suffixes = histories & np.uint64((1 << length * _LETTER_BITS) - 1)
        context_keys = (suffixes | np.uint64(length << HISTORY_BITS)) << np.uint64(
            _LETTER_BITS
        )
        yield _hash_to_slot(context_keys), _hash_to_slot(context_keys | codes)


def _hash_to_slot(keys: np.ndarray) -> np.ndarray:
    return (keys * HASH_MULTIPLIER >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _SLOT_BITS, np.int64)
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"]):
            words = Words.split(texts)
            vocab = bare(words.vocabulary)
            is_alpha = pc.utf8_is_alpha(vocab).to_numpy(zero_copy_only=False)
            letters, offsets = code_points(
                pc.binary_join_element_wise(vocab.filter(is_alpha), chr(WORD_END), "")
            )
            weights = np.repeat(np.bincount(words.ids)[is_alpha], np.diff(offsets))
            for context_slots, ngram_slots in _iter_ngram_slots(
                _build_histories(letters, np.diff(offsets)), letters
            ):
                np.add.at(counts, context_slots, weights)
                np.add.at(counts, ngram_slots, weights)
    slots = np.flatnonzero(counts)
    yield pa.record_batch({"slot": slots.astype(np.int32), "count": counts[slots]})


def _build_histories(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build the history preceding each letter in a flat array of concatenated words."""
    codes = _encode_letters(letters)
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    histories = np.zeros(len(letters), np.uint64)
    for lag in range(max(_HISTORY_LENGTHS), 0, -1):
        histories = histories << np.uint64(_LETTER_BITS) | np.roll(codes, lag) * (
            positions >= lag
        )
    return histories
