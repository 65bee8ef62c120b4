"""SentencePiece encoding and decoding, using batched Viterbi search in NumPy.

Texts are split into words at boundaries that no piece can span. Uncached words are sorted by length and processed as
a batch, one character per step. Substring hashes are looked up in the sorted piece keys to find the pieces ending at
each character, and one vectorised argmax per step sets the backpointers. Very long words, such as gene sequences or
horizontal rules, are split into chunks that are also processed as a batch.

For a unigram model, the best path maximises the sum of scores. BPE scores are merge ranks, so their sum is
meaningless. However, a segmentation matches the BPE output if and only if every adjacent pair of pieces is what BPE
produces for that pair's characters alone. The search disallows all other transitions, so it yields the ids that the
model was trained with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from reelyard.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    to_list_array,
    bounded_slices,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
)
from reelyard.llm.piece_model import BLANK_MARK, NO_PIECE, PieceModel
from reelyard.llm.texts import (
    SLICE_BYTES,
    WordCache,
    Words,
    code_points,
    select_ids_and_texts,
    map_texts,
    iter_text_slices,
)
from reelyard.session import register_module_by_value

register_module_by_value(__name__)

_PAIR_SLOT_BITS = 20
# Chunk size for long words, as a multiple of the maximum piece length.
_STRETCH_PIECES = 8
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_column(text: Column | str, model: PieceModel) -> Column:
    """Encode each full text as token ids, without BOS or EOS. Null or empty text yields an empty array."""
    return map_texts(text, lambda: Encoder(model), "array<int>")


def decode_column(ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of token id arrays to text. See ``decode`` for edge cases."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in bounded_slices(
                4 * pc.list_value_length(batch).fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield decode(batch[row_slice], model)

    return arrow_udf(decode_batches, "string")(ids)


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, token_ids, round_trip)`` for each row, including duplicate rows and null ids.

    ``round_trip`` indicates whether decoding the ids reproduces the text. It is false only for text containing U+2581,
    which SentencePiece treats as a space. Null text is treated as empty and has no tokens; empty input yields an empty
    result. No shuffle is required.
    """

    def encode_and_verify(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                ids = encoder(texts)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                        "token_ids": ids,
                        "round_trip": pc.equal(decode(ids, model), texts),
                    }
                )

    schema = "doc_id bigint, n_tokens bigint, token_ids array<int>, round_trip boolean"
    return select_ids_and_texts(docs).mapInArrow(encode_and_verify, schema)


def decode(ids: pa.ListArray, model: PieceModel) -> pa.StringArray:
    """Decode each list of token ids to text.

    Null lists and control ids decode to an empty string. Null or out-of-vocabulary ids decode to the unknown piece,
    and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    pieces = ids.flatten().fill_null(NO_PIECE).to_numpy()
    pieces = np.where(
        (pieces >= 0) & (pieces < len(model.surfaces)), pieces, model.unknown
    )
    data, piece_offsets = from_binary_array(model.surfaces.take(pieces))
    offsets = piece_offsets[
        lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    ]
    if model.leading_blank:
        starts = offsets[:-1][np.diff(offsets) > 0]
        first_pieces = pieces[np.searchsorted(piece_offsets, starts, "right") - 1]
        dummy_prefix_positions = starts[
            (data[starts] == ord(" "))
            & ~np.isin(first_pieces, [model.unknown, model.byte_pieces[ord(" ")]])
        ]
        data = np.delete(data, dummy_prefix_positions)
        offsets = offsets - np.searchsorted(dummy_prefix_positions, offsets)
    raw = to_binary_array(data, offsets)
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="surrogateescape").translate(_ESCAPED_BYTES)
                for text in raw.to_pylist()
            ]
        )


@dataclass(frozen=True)
class _Trellis:
    """Viterbi tables: the pieces ending at each position, and the score and last piece of the best path to it."""

    lattice: np.ndarray
    best: np.ndarray
    backpointers: np.ndarray

    def state(self, position: int) -> bytes:
        """Serialise the backpointers and relative scores that the search after ``position`` depends on."""
        lookback = slice(position + 1 - self.lattice.shape[1], position + 1)
        return (
            self.backpointers[lookback].tobytes()
            + (self.best[lookback] - self.best[position]).tobytes()
        )


class Encoder:
    """Encodes text slices within one task, using bounded caches for words and piece pairs."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._stretch = _STRETCH_PIECES * int(model.lengths.max())
        self._segment = WordCache(self._segment_words)
        self._pairs = np.full(1 << _PAIR_SLOT_BITS, -1, np.int64)

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        words = self._words(texts)
        return words.expand(self._segment(words.vocabulary))

    def _words(self, texts: pa.StringArray) -> Words:
        texts = pc.replace_substring(texts, BLANK_MARK, " ")
        if self._model.leading_blank:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        data, offsets = from_binary_array(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._model.joinable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Words.of(
            to_binary_array(data, boundaries).view(pa.string()),
            np.searchsorted(boundaries, offsets),
        )

    def _segment_words(self, words: pa.StringArray) -> pa.ListArray:
        char_codes, offsets = code_points(words)
        # Prefix each word with a 0 sentinel; characters are stored as their code point plus one.
        characters = np.insert(char_codes.astype(np.uint64) + 1, offsets[:-1], 0)
        padded_offsets = offsets + np.arange(len(offsets))
        word_starts = padded_offsets[:-1]
        lengths = np.diff(offsets)

        backpointers = np.full(len(characters), self._model.unknown, np.int32)
        trellis = _Trellis(
            self._pieces_ending(characters), np.zeros(len(characters)), backpointers
        )
        self._viterbi(trellis, word_starts, np.minimum(lengths, self._stretch))
        self._finish_long_words(trellis, word_starts, lengths)
        on_path = self._trace_back(backpointers, word_starts, lengths)
        return self._spell_unknown(
            backpointers[on_path],
            characters[on_path] - 1,
            lengths_to_offsets(on_path)[padded_offsets],
        )

    def _pieces_ending(self, characters: np.ndarray) -> np.ndarray:
        """Build the lattice, where entry ``[i, k]`` is the piece of ``k + 1`` characters ending at position ``i``."""
        model = self._model
        padded = np.append(characters, np.uint64(0))
        lattice = np.full(
            (len(characters), model.lengths.max()),
            NO_PIECE,
            np.min_scalar_type(-len(model.scores)),
        )
        ends = np.flatnonzero(characters)
        hashes = characters[ends]
        for column in range(lattice.shape[1]):
            is_prefix, lattice[ends, column] = model.probe(hashes)
            can_extend = is_prefix & (padded[ends + 1] != 0)
            ends = ends[can_extend] + 1
            hashes = hashes[can_extend] * HASH_MULTIPLIER + characters[ends]
        lattice[lattice[:, 0] == NO_PIECE, 0] = model.unknown
        return lattice

    def _viterbi(
        self, trellis: _Trellis, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Run a batched Viterbi forward pass over the ``lengths`` characters after each position in ``starts``."""
        model = self._model
        best_scores = trellis.best
        backpointers = trellis.backpointers
        longest_first = np.argsort(-lengths, kind="stable")
        starts = starts[longest_first]
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        for step, n_active in enumerate(active_counts, 1):
            ends = starts[:n_active] + step
            candidates = trellis.lattice[ends]
            rows, columns = np.nonzero(candidates != NO_PIECE)
            pieces = candidates[rows, columns]
            prev_ends = ends[rows] - columns - 1
            path_scores = np.full((n_active, columns.max() + 1), -np.inf)
            if model.left:
                path_scores[rows, columns] = self._may_follow(
                    backpointers[prev_ends], pieces
                )
            else:
                path_scores[rows, columns] = (
                    best_scores[prev_ends] + model.scores[pieces]
                )
                best_scores[ends] = path_scores.max(axis=1)
            backpointers[ends] = candidates[
                np.arange(n_active), path_scores.argmax(axis=1)
            ]

    def _finish_long_words(
        self, trellis: _Trellis, word_starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Run Viterbi on all but the first chunk of each word, with the same result as a sequential pass.

        Paths converge quickly regardless of their initial state, so one batched pass gives nearly every chunk the
        correct initial state for a second pass. The remaining chunks are recomputed. This happens where a short
        pattern repeats, so results are cached by initial state and lattice.
        """
        chunk_counts = np.maximum(lengths - 1, 0) // self._stretch
        chunk_offsets = self._stretch * concat_ranges(
            np.ones_like(chunk_counts), chunk_counts
        )
        starts = np.repeat(word_starts, chunk_counts) + chunk_offsets
        sizes = np.minimum(
            np.repeat(lengths, chunk_counts) - chunk_offsets, self._stretch
        )
        self._viterbi(trellis, starts, sizes)
        predicted_states = [trellis.state(start) for start in starts]
        self._viterbi(trellis, starts, sizes)

        cache = {}
        for start, size, predicted_state in zip(starts, sizes, predicted_states):
            if trellis.state(start) == predicted_state:
                continue
            chunk_slice = slice(start + 1, start + size + 1)
            cache_key = trellis.state(start), trellis.lattice[chunk_slice].tobytes()
            if cache_key not in cache:
                self._viterbi(trellis, np.array([start]), np.array([size]))
                cache[cache_key] = chunk_slice
            trellis.best[chunk_slice] = trellis.best[cache[cache_key]]
            trellis.backpointers[chunk_slice] = trellis.backpointers[cache[cache_key]]

    def _trace_back(
        self, backpointers: np.ndarray, word_starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the piece end positions on each word's best path, using pointer doubling."""
        jumps = np.arange(len(backpointers)) - self._model.lengths[backpointers]
        jumps[word_starts] = word_starts
        on_path = np.zeros(len(backpointers), bool)
        on_path[word_starts + lengths] = True
        while not on_path[word_starts].all():
            on_path[jumps[on_path]] = True
            jumps = jumps[jumps]
        on_path[word_starts] = False
        return on_path

    def _may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Check BPE transitions, caching ``PieceModel.stay_apart``. Entries pack a pair and its result (low bit)."""
        pairs = left_ids.astype(np.int64) << 31 | right_ids
        slots = (
            pairs.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - _PAIR_SLOT_BITS)
        ).view(np.int64)
        entries = self._pairs[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            left_ids = left_ids[misses]
            right_ids = right_ids[misses]
            unknown_id = self._model.unknown
            is_allowed = (
                self._model.stay_apart(left_ids, right_ids)
                | (left_ids == unknown_id)
                | (right_ids == unknown_id)
            )
            self._pairs[slots[misses]] = entries[misses] = (
                pairs[misses] << 1 | is_allowed
            )
        return entries & 1 == 1

    def _spell_unknown(
        self, pieces: np.ndarray, last_char_codes: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Apply byte fallback: replace each unknown character with the pieces for its UTF-8 bytes."""
        is_unknown = pieces == self._model.unknown
        char_codes = last_char_codes[is_unknown].astype("<u4")
        token_counts = np.ones(len(pieces), np.int64)
        token_counts[is_unknown] += np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES, char_codes, "right"
        )
        token_ids = np.repeat(pieces, token_counts)
        utf8_bytes = np.frombuffer(
            char_codes.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        token_ids[token_ids == self._model.unknown] = self._model.byte_pieces[
            utf8_bytes
        ]
        return to_list_array(token_ids, lengths_to_offsets(token_counts)[offsets])
