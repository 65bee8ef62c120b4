"""Restore words obfuscated by leetspeak, spacing or repetition: ``1d10t``, ``i d i o t``, ``idiooot``.

The input is modelled as the output of a noisy channel. Each input character has a few *arcs*: candidate letters, a
word boundary, or epsilon (no output). Viterbi decoding finds the path through this lattice that minimises the sum of
the channel cost and the character language model cost.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from reelyard.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    run_start_mask,
)
from reelyard.llm.character_model import (
    HISTORY_BITS,
    WORD_END,
    CharacterModel,
    advance_histories,
    bare,
)
from reelyard.llm.texts import WordCache, Words, code_points, map_texts
from reelyard.session import register_module_by_value

register_module_by_value(__name__)

EPSILON = 0

# Maps each Latin letter to the digits, symbols and Cyrillic or Greek homoglyphs substituted for it.
_SUBSTITUTIONS = {
    "a": "4@аα",
    "b": "86",
    "c": "(<¢с",
    "e": "3€еε",
    "g": "96",
    "h": "#",
    "i": "1!|іι",
    "k": "кκ",
    "l": "1|£",
    "o": "0оο",
    "p": "рρ",
    "s": "5$§ѕ",
    "t": "7+τ",
    "u": "µυ",
    "x": "х",
    "y": "¥у",
    "z": "2",
}
_MASK, _MASKED = "*", "aeiou"

# Channel costs, as negative log probabilities.
_SUBSTITUTION_COST = 1.0
_MASK_COST = 2.0
_SEPARATOR_COSTS = {WORD_END: 0.5, EPSILON: 1.0}
_UNUSED_SUBSTITUTION_COSTS = {WORD_END: 4.0, EPSILON: 5.0}
_REPEAT_COSTS = {2: 6.0, 3: 0.3}

_MIN_SPACED_LETTERS = 3
_MAX_LATTICE_CHARACTERS = 64
_LATTICE_BATCH_SIZE = 2_048


def deobfuscate_text(text: Column | str, model: CharacterModel) -> Column:
    """Return the deobfuscated words, lower-cased and joined by single spaces. Null input returns an empty string."""
    return map_texts(text, lambda: Deobfuscator(model), "string")


class Deobfuscator:
    """Deobfuscate batches of texts within one task, decoding each distinct spelling once.

    A lattice covers one word, or three or more consecutive single characters. Lattices longer than 64 characters are
    decoded in chunks of that length. Tokens with no letters, such as numbers, are left unchanged.
    """

    def __init__(self, model: CharacterModel):
        self._restore = WordCache(
            lambda spellings: deobfuscate_spellings(spellings, model)
        )

    def __call__(self, texts: pa.StringArray) -> pa.StringArray:
        spellings = _extract_spellings(Words.split(texts))
        restored = self._restore(spellings.vocabulary).take(spellings.ids)
        non_empty = pc.binary_length(restored).to_numpy() > 0
        return pc.binary_join(
            to_list_array(
                restored.filter(non_empty),
                lengths_to_offsets(non_empty)[spellings.offsets],
            ),
            " ",
        )


def _extract_spellings(words: Words) -> Words:
    """Normalise words with ``bare`` and merge each run of spaced-out characters into one token."""
    vocabulary = bare(words.vocabulary)
    single_char_indices = np.flatnonzero(
        (pc.utf8_length(vocabulary).to_numpy() == 1)[words.ids]
    )
    text_indices = np.searchsorted(words.offsets, single_char_indices, "right")
    run_starts = np.flatnonzero(
        run_start_mask(
            single_char_indices - np.arange(len(single_char_indices)) + text_indices
        )
    )
    lengths = np.diff(run_starts, append=len(single_char_indices))
    starts = single_char_indices[run_starts[lengths >= _MIN_SPACED_LETTERS]]
    lengths = lengths[lengths >= _MIN_SPACED_LETTERS]
    runs = pc.binary_join(
        to_list_array(
            vocabulary.take(words.ids[concat_ranges(starts, lengths)]),
            lengths_to_offsets(lengths),
        ),
        " ",
    )

    ids = words.ids.copy()
    keep_mask = np.ones(len(words.ids), bool)
    ids[starts] = len(vocabulary) + np.arange(len(starts))
    keep_mask[concat_ranges(starts + 1, lengths - 1)] = False
    encoded = pa.concat_arrays([vocabulary, runs]).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy()[ids[keep_mask]],
        lengths_to_offsets(keep_mask)[words.offsets],
    )


def get_arc_costs(
    character: str, repeats: int, between_letters: bool
) -> dict[int, float]:
    """Map each candidate decoding of an input character to its channel cost.

    ``repeats`` is 0 unless the character repeats the previous one; then it is 2 in a pair and 3 in a longer run.
    """
    arcs = {
        ord(letter): _SUBSTITUTION_COST
        for letter, substitutes in _SUBSTITUTIONS.items()
        if character in substitutes
    }
    if _is_letter(character):
        arcs[ord(character)] = 0.0
    else:
        arcs |= _UNUSED_SUBSTITUTION_COSTS if arcs else _SEPARATOR_COSTS
    if character == _MASK and between_letters:
        arcs |= {ord(letter): _MASK_COST for letter in _MASKED}
    if repeats:
        arcs[EPSILON] = min(_REPEAT_COSTS[repeats], arcs.get(EPSILON, np.inf))
    return arcs


def deobfuscate_spellings(
    spellings: pa.StringArray, model: CharacterModel
) -> pa.StringArray:
    """Return the most likely decoding of each spelling. Unambiguous spellings are returned unchanged."""
    points, offsets = code_points(spellings)
    lattice = _Lattice(points, offsets)
    is_ambiguous = (reduce_lists(lattice.arc_counts > 1, offsets) > 0) & (
        reduce_lists(lattice.is_letter, offsets) > 0
    )
    starts = offsets[:-1][is_ambiguous]
    lengths = np.diff(offsets)[is_ambiguous]

    chunk_offsets = lengths_to_offsets(-(-lengths // _MAX_LATTICE_CHARACTERS))
    spelling_indices = parent_indices(chunk_offsets)
    relative_starts = (
        np.arange(len(spelling_indices)) - chunk_offsets[spelling_indices]
    ) * _MAX_LATTICE_CHARACTERS
    chunk_starts = starts[spelling_indices] + relative_starts
    chunk_lengths = np.minimum(
        lengths[spelling_indices] - relative_starts, _MAX_LATTICE_CHARACTERS
    )
    decoded_points = np.zeros(len(points), "<u4")
    length_order = np.argsort(chunk_lengths)
    for batch_start in range(0, len(length_order), _LATTICE_BATCH_SIZE):
        batch = length_order[batch_start : batch_start + _LATTICE_BATCH_SIZE]
        _viterbi(
            lattice, model, chunk_starts[batch], chunk_lengths[batch], decoded_points
        )

    lines = np.insert(
        decoded_points[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths)[1:],
        ord("\n"),
    )
    decoded = lines[lines != EPSILON].tobytes().decode("utf-32-le").split("\n")[:-1]
    return pc.replace_with_mask(
        spellings,
        is_ambiguous,
        pc.ascii_trim_whitespace(pa.array(decoded, pa.string())),
    )


def _is_letter(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


class _Lattice:
    """Per-character arcs for a batch of spellings. ``first_arcs`` and ``arc_counts`` slice ``letters`` and ``costs``."""

    def __init__(self, points: np.ndarray, offsets: np.ndarray):
        alphabet = np.flatnonzero(np.bincount(points))
        char_ids = np.searchsorted(alphabet, points)
        self.is_letter = np.array([_is_letter(chr(point)) for point in alphabet], bool)[
            char_ids
        ]
        is_spelling_start = run_start_mask(parent_indices(offsets))
        is_run_start = run_start_mask(points) | is_spelling_start
        run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(points))
        repeats = np.repeat(np.minimum(run_lengths, 3), run_lengths) * ~is_run_start
        between_letters = (
            np.roll(self.is_letter, 1)
            & ~is_spelling_start
            & np.roll(self.is_letter & ~is_spelling_start, -1)
        )

        context_codes = char_ids * 8 + repeats * 2 + between_letters
        unique_codes = np.flatnonzero(np.bincount(context_codes))
        arcs = [
            get_arc_costs(chr(alphabet[code // 8]), code // 2 % 4, bool(code % 2))
            for code in unique_codes.tolist()
        ]
        counts = np.zeros(8 * len(alphabet), np.int64)
        counts[unique_codes] = [len(arc_costs) for arc_costs in arcs]
        self.arc_counts = counts[context_codes]
        self.first_arcs = lengths_to_offsets(counts)[context_codes]
        self.letters = np.array(
            [letter for arc_costs in arcs for letter in arc_costs], np.uint32
        )
        self.costs = np.array(
            [cost for arc_costs in arcs for cost in arc_costs.values()]
        )


def _viterbi(
    lattice: _Lattice,
    model: CharacterModel,
    starts: np.ndarray,
    lengths: np.ndarray,
    out: np.ndarray,
):
    """Decode a batch of lattice chunks and write each character's decoded code point to ``out``.

    When several paths reach the same history at the same position, only the lowest-cost path is kept.
    """
    chunk_ids = np.arange(len(starts))
    histories = np.zeros(len(starts), np.uint64)
    costs = np.zeros(len(starts))
    backpointers = []
    for step in range(lengths.max()):
        active_paths = np.flatnonzero(lengths[chunk_ids] > step)
        positions = starts[chunk_ids[active_paths]] + step
        parents = np.repeat(active_paths, lattice.arc_counts[positions])
        arcs = concat_ranges(
            lattice.first_arcs[positions], lattice.arc_counts[positions]
        )
        chunk_ids = chunk_ids[parents]
        letters, histories, costs = _extend_paths(
            model, lattice.letters[arcs], histories[parents], costs[parents]
        )
        end_symbols = np.where(lengths[chunk_ids] == step + 1, WORD_END, EPSILON)
        _, histories, costs = _extend_paths(
            model, end_symbols, histories, costs + lattice.costs[arcs]
        )

        states = chunk_ids.astype(np.uint64) << np.uint64(HISTORY_BITS) | histories
        order = np.lexsort((costs, states))
        best = order[run_start_mask(states[order])]
        chunk_ids = chunk_ids[best]
        histories = histories[best]
        costs = costs[best]
        backpointers.append(
            (chunk_ids.astype(np.int16), parents[best].astype(np.int32), letters[best])
        )

    paths = np.empty(0, np.int64)
    for step, (chunk_ids, parents, letters) in reversed(list(enumerate(backpointers))):
        paths = np.append(paths, np.flatnonzero(lengths[chunk_ids] == step + 1))
        out[starts[chunk_ids[paths]] + step] = letters[paths]
        paths = parents[paths]


def _extend_paths(
    model: CharacterModel, letters: np.ndarray, histories: np.ndarray, costs: np.ndarray
) -> tuple:
    """Extend each path by its letter, in place. ``WORD_END`` on an empty history is treated as ``EPSILON``."""
    letters = np.where((letters == WORD_END) & (histories == 0), EPSILON, letters)
    emitting = np.flatnonzero(letters != EPSILON)
    costs[emitting] += model.costs(histories[emitting], letters[emitting])
    histories[emitting] = advance_histories(histories[emitting], letters[emitting])
    return letters, histories, costs
