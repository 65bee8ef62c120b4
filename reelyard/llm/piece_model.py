"""A SentencePiece model stored as sorted hash lookup tables for batched Viterbi search."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from reelyard.llm.arrays import HASH_MULTIPLIER, lengths_to_offsets
from reelyard.session import register_module_by_value

register_module_by_value(__name__)

BLANK_MARK = "▁"
NO_PIECE = -1


@dataclass(frozen=True)
class BoundarySymbols:
    """The successive symbols at one boundary of each piece as byte-pair encoding (BPE) merges its characters.

    The symbols for piece ``p`` start at offset ``firsts[p]``. Each has a hash, the multiplier needed to append it to
    another hash, and the minimum score of any merge applied while it is the boundary symbol.
    """

    firsts: np.ndarray
    hashes: np.ndarray
    factors: np.ndarray
    lowest_scores: np.ndarray

    @classmethod
    def of(cls, traces: list[dict[str, float]]) -> BoundarySymbols:
        symbols = [symbol for trace in traces for symbol in trace]
        hashed = {
            symbol: (
                _polynomial_hash(symbol),
                pow(int(HASH_MULTIPLIER), len(symbol), 2**64),
            )
            for symbol in set(symbols)
        }
        hashes, factors = np.array(
            [hashed[symbol] for symbol in symbols], np.uint64
        ).T.copy()
        min_scores = np.array(
            [score for trace in traces for score in trace.values()], np.float32
        )
        return cls(
            lengths_to_offsets(np.array([len(trace) for trace in traces])),
            hashes,
            factors,
            min_scores,
        )


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with word boundary markers replaced by spaces.

    ``keys`` holds the sorted hashes of all piece prefixes, and ``key_pieces`` the id of each one's exact match, if any.
    ``scores`` and ``lengths`` end with a sentinel entry, indexed by ``NO_PIECE``. ``joinable`` flags the byte pairs
    that can be adjacent within a piece. The ``left`` and ``right`` boundary symbols are set only for BPE models.
    """

    keys: np.ndarray
    key_pieces: np.ndarray
    scores: np.ndarray
    lengths: np.ndarray
    joinable: np.ndarray
    surfaces: pa.BinaryArray
    byte_pieces: np.ndarray
    unknown: int
    leading_blank: bool
    left: BoundarySymbols | None
    right: BoundarySymbols | None

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each hash matches a piece prefix, and the id of its exact match or ``NO_PIECE``."""
        indices = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        found = self.keys[indices] == hashes
        return found, np.where(found, self.key_pieces[indices], NO_PIECE)

    def stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes the concatenation of each pair of pieces as those same two pieces.

        This holds unless, at some step, the symbols on either side of the boundary form a piece that outranks the
        pending merges on both sides. Score ties are broken in favour of the leftmost merge.
        """
        is_valid = np.ones(len(left_ids), bool)
        pairs = np.arange(len(left_ids))
        ends = self.right.firsts[left_ids]
        starts = self.left.firsts[right_ids]
        while len(pairs):
            _, merged_ids = self.probe(
                self.right.hashes[ends] * self.left.factors[starts]
                + self.left.hashes[starts]
            )
            left_min = self.right.lowest_scores[ends]
            right_min = self.left.lowest_scores[starts]
            merges_across = (self.scores[merged_ids] > left_min) & (
                self.scores[merged_ids] >= right_min
            )
            is_valid[pairs[merges_across]] = False
            active = ~merges_across & (np.maximum(left_min, right_min) > -math.inf)
            pairs = pairs[active]
            ends = (ends + (left_min >= right_min))[active]
            starts = (starts + (left_min < right_min))[active]
        return is_valid


def parse_model(serialized: bytes) -> PieceModel:
    """Parse a unigram or BPE model. It must be lossless: byte fallback enabled, no normalisation or custom symbols."""
    proto = ModelProto.FromString(serialized)
    _require_lossless(proto)
    types = ModelProto.SentencePiece
    texts = [
        entry.piece.replace(BLANK_MARK, " ") if entry.type == types.NORMAL else ""
        for entry in proto.pieces
    ]
    ids = {text: piece_id for piece_id, text in enumerate(texts) if text}
    piece_scores = {
        text: proto.pieces[piece_id].score for text, piece_id in ids.items()
    }
    byte_ids = {
        int(entry.piece[1:-1], 16): i
        for i, entry in enumerate(proto.pieces)
        if entry.type == types.BYTE
    }
    unk_id = next(
        piece_id
        for piece_id, entry in enumerate(proto.pieces)
        if entry.type == types.UNKNOWN
    )

    left = right = None
    if proto.trainer_spec.model_type == TrainerSpec.BPE:
        left_traces, right_traces = zip(
            *(_trace_merges(text, piece_scores) for text in texts)
        )
        left = BoundarySymbols.of(left_traces)
        right = BoundarySymbols.of(right_traces)
        ids = {
            text: piece_id
            for text, piece_id in ids.items()
            if text in left_traces[piece_id]
        }

    prefixes = {text[:length] for text in ids for length in range(1, len(text) + 1)}
    keys, key_pieces = zip(
        *sorted((_polynomial_hash(text), ids.get(text, NO_PIECE)) for text in prefixes)
    )
    scores = np.array([*(entry.score for entry in proto.pieces), -math.inf], np.float32)
    scores[unk_id] = min(piece_scores.values()) - 10
    surfaces = dict(enumerate(text.encode() for text in texts))
    joinable = np.zeros((256, 256), bool)
    joinable[
        tuple(
            zip(*{pair for surface in surfaces.values() for pair in pairwise(surface)})
        )
    ] = True
    joinable[:, 0x80:0xC0] = True
    surfaces |= {piece_id: bytes([byte]) for byte, piece_id in byte_ids.items()}
    surfaces[unk_id] = proto.trainer_spec.unk_surface.encode()
    return PieceModel(
        keys=np.array(keys, np.uint64),
        key_pieces=np.array(key_pieces, np.int32),
        scores=scores,
        lengths=np.array([max(len(text), 1) for text in [*texts, ""]]),
        joinable=joinable,
        surfaces=pa.array(surfaces.values(), pa.binary()),
        byte_pieces=np.array([byte_ids[byte] for byte in range(256)], np.int32),
        unknown=unk_id,
        leading_blank=proto.normalizer_spec.add_dummy_prefix,
        left=left,
        right=right,
    )


def _require_lossless(proto: ModelProto) -> None:
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    types = ModelProto.SentencePiece
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or not trainer.byte_fallback
    ):
        raise ValueError("only unigram and BPE models with byte fallback are supported")
    if (
        normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or trainer.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "models that normalise text or move white space are not supported"
        )
    if any(entry.type in (types.USER_DEFINED, types.UNUSED) for entry in proto.pieces):
        raise ValueError("models with user-defined or unused pieces are not supported")


def _polynomial_hash(text: str) -> int:
    """Compute a polynomial hash of the code points, each plus one. Hashes can be combined under concatenation."""
    value, multiplier = 0, int(HASH_MULTIPLIER)
    for char in text:
        value = (value * multiplier + ord(char) + 1) % 2**64
    return value


def _trace_merges(
    text: str, piece_scores: Mapping[str, float]
) -> tuple[dict[str, float], dict[str, float]]:
    """Run BPE on ``text``, mapping each left and right boundary symbol to the minimum merge score in its lifetime."""
    symbols, left, right = list(text) or [""], {}, {}
    while len(symbols) > 1:
        scores = [
            piece_scores.get(first + second, -math.inf)
            for first, second in pairwise(symbols)
        ]
        best_score = max(scores)
        if best_score == -math.inf:
            break
        left[symbols[0]] = min(best_score, left.get(symbols[0], math.inf))
        right[symbols[-1]] = min(best_score, right.get(symbols[-1], math.inf))
        index = scores.index(best_score)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return left | {symbols[0]: -math.inf}, right | {symbols[-1]: -math.inf}
