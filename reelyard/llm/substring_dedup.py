"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes of each text. In every window of ``MAX_CHUNK_WORDS`` consecutive words,
a chunk boundary is placed after the word whose last byte has the lowest hash. Boundaries therefore depend only on
local content: an insertion shifts nearby boundaries, and all other chunks keep their digests.

A single chunk is only a few words long and can recur by chance in a large corpus. A chunk therefore counts as a
duplicate only within a *run* of chunks, at least ``min_words`` words long, whose digests occurred earlier in the same
order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelyard.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    run_start_mask,
    hash_uint64,
)
from reelyard.llm.tally import (
    DocumentBatch,
    KeyAggregator,
    TotalsLookup,
    map_with_totals,
)
from reelyard.llm.texts import Words, iter_text_slices
from reelyard.session import register_module_by_value

register_module_by_value(__name__)

MAX_CHUNK_WORDS = 8
_GEAR_BYTES = 16
_WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# A pseudorandom value for each byte. All whitespace shares one value, so rewrapping lines does not move boundaries.
_GEAR = (
    hash_uint64(np.where(_WHITE_SPACE, 256, np.arange(256)).astype(np.uint64) + 1)
    >> np.uint64(48)
).astype(np.uint16)

_SPAN = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
_SCHEMA = """doc_id bigint, text string, n_chunks bigint, removed_chunks bigint, removed_words bigint,
    removed_spans array<struct<start: bigint, stop: bigint>>"""


def remove_repeated_passages(docs: DataFrame, min_words: int = 28) -> DataFrame:
    """Return ``(doc_id, text, n_chunks, removed_chunks, removed_words, removed_spans)`` for each document.

    The first occurrence of a passage, ordered by id and then position, is kept. All others are removed from ``text``
    along with their trailing whitespace. Passages shorter than ``min_words`` are never removed. An exact duplicate of
    ``min_words + 22`` words (50 by default) is always detected, but words before its first chunk boundary and after
    its last may remain. ``removed_spans`` lists the half-open character ranges removed from the original text.

    Null text is treated as empty, and empty text has no chunks. Rows are deduplicated by id, keeping the text that
    sorts last. Rows with a null id are dropped, and empty input yields an empty result.
    """
    if min_words < 1:
        raise ValueError("a passage needs at least one word")

    def emit_run_doc_ids(batch: DocumentBatch) -> tuple[np.ndarray, np.ndarray]:
        chunks = Chunks.cut(batch.texts)
        digests, run_starts, _ = chunks.runs(min_words)
        return digests, batch.ids[parent_indices(chunks.offsets)[run_starts]]

    def deduplicate_batch(
        batch: DocumentBatch, lookup_min_doc_ids: TotalsLookup
    ) -> pa.Table:
        chunks = Chunks.cut(batch.texts)
        digests, run_starts, run_lengths = chunks.runs(min_words)
        is_first_in_batch = np.zeros(len(digests), bool)
        is_first_in_batch[np.unique(digests, return_index=True)[1]] = True
        is_duplicate = ~is_first_in_batch | (
            lookup_min_doc_ids(digests)
            != batch.ids[parent_indices(chunks.offsets)[run_starts]]
        )
        is_removed = np.zeros(len(chunks.digests), bool)
        is_removed[
            concat_ranges(run_starts[is_duplicate], run_lengths[is_duplicate])
        ] = True
        return _remove_chunks(batch, chunks, is_removed)

    return map_with_totals(
        docs,
        KeyAggregator(np.minimum, np.int64),
        emit_run_doc_ids,
        deduplicate_batch,
        _SCHEMA,
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling ``hash = (hash << 1) + gear[byte]`` at every byte. Each pass doubles the window."""
    hashes, window_size = _GEAR[data], 1
    while window_size < _GEAR_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


@dataclass(frozen=True)
class Chunks:
    """Chunks for a batch of texts. The chunks of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    digests: np.ndarray
    word_counts: np.ndarray
    first_bytes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(cls, texts: pa.StringArray) -> Chunks:
        *columns, chunk_counts = map(
            np.concatenate,
            zip(
                *(_chunk_slice(text_slice) for _, text_slice in iter_text_slices(texts))
            ),
        )
        return cls(*columns, lengths_to_offsets(chunk_counts))

    def runs(self, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the shortest runs of at least ``min_words`` words that start or end at each chunk.

        Returns each run's digest, first chunk index and length in chunks.
        """
        word_offsets = lengths_to_offsets(self.word_counts)
        run_stops = np.searchsorted(word_offsets, word_offsets + min_words)
        # A chunk also starts the runs that end between the end of its shortest run and that of the next chunk's.
        run_counts = np.maximum(np.diff(run_stops), 1)
        run_starts = parent_indices(lengths_to_offsets(run_counts))
        run_stops = concat_ranges(run_stops[:-1], run_counts)
        within_text = (
            run_stops <= self.offsets[1:][parent_indices(self.offsets)][run_starts]
        )
        run_starts, run_lengths = (
            run_starts[within_text],
            (run_stops - run_starts)[within_text],
        )
        digests = np.zeros(len(run_starts), np.uint64)
        for step in range(run_lengths.max(initial=0)):
            active = np.flatnonzero(run_lengths > step)
            digests[active] = hash_uint64(
                digests[active] + self.digests[run_starts[active] + step]
            )
        return digests, run_starts, run_lengths


def _chunk_slice(texts: pa.StringArray) -> tuple[np.ndarray, ...]:
    """Return each chunk's digest, word count and starting byte offset, and the number of chunks per text."""
    words = Words.split(texts)
    # Pad with spaces to separate the texts and flush the previous text out of the rolling hash.
    data, byte_offsets = from_binary_array(texts)
    data = np.insert(data, np.repeat(byte_offsets, _GEAR_BYTES), ord(" "))
    text_starts = byte_offsets + _GEAR_BYTES * np.arange(1, len(byte_offsets) + 1)
    word_starts, word_stops = (
        (np.flatnonzero(np.diff(_WHITE_SPACE[data])) + 1).reshape(-1, 2).T
    )

    # Pack the word index into the low bits to break ties and recover the position of each window's minimum.
    packed_hashes = gear_hashes(data)[word_stops - 1].astype(
        np.int64
    ) << 32 | np.arange(len(word_stops))
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - MAX_CHUNK_WORDS + 1, 0)
    )
    window_mins = packed_hashes.copy()
    for shift in range(1, MAX_CHUNK_WORDS):
        np.minimum(
            window_mins[:-shift], packed_hashes[shift:], out=window_mins[:-shift]
        )
    is_boundary = np.zeros(len(packed_hashes) + 1, bool)
    is_boundary[(window_mins[window_starts] & 0xFFFFFFFF) + 1] = is_boundary[
        words.offsets
    ] = True

    boundaries = np.flatnonzero(is_boundary)
    word_counts = np.diff(boundaries)
    chunk_offsets = np.searchsorted(boundaries, words.offsets)
    positions_in_chunk = concat_ranges(np.zeros_like(word_counts), word_counts).astype(
        np.uint64
    )
    digests = reduce_lists(hash_uint64(words.hashes() + positions_in_chunk), boundaries)
    return (
        digests,
        word_counts,
        word_starts[boundaries[:-1]] - text_starts[parent_indices(chunk_offsets)],
        np.diff(chunk_offsets),
    )


def _remove_chunks(
    batch: DocumentBatch, chunks: Chunks, is_removed: np.ndarray
) -> pa.Table:
    texts = batch.texts.to_pylist()
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    removed_chunks = reduce_lists(is_removed, chunks.offsets)
    for row in np.flatnonzero(removed_chunks):
        doc_slice = slice(chunks.offsets[row], chunks.offsets[row + 1])
        split_offsets = chunks.first_bytes[doc_slice][
            run_start_mask(np.append(False, is_removed[doc_slice]))[1:]
        ].tolist()
        data = texts[row].encode()
        # Kept and removed segments alternate, starting with a kept segment that may be empty.
        segments = [
            data[start:stop].decode()
            for start, stop in zip([0, *split_offsets], [*split_offsets, None])
        ]
        ends = np.cumsum([len(segment) for segment in segments]).tolist()
        texts[row], spans[row] = "".join(segments[::2]), list(
            zip(ends[::2], ends[1::2])
        )
    return pa.table(
        {
            "doc_id": batch.ids,
            "text": pa.array(texts, pa.string()),
            "n_chunks": np.diff(chunks.offsets),
            "removed_chunks": removed_chunks,
            "removed_words": reduce_lists(
                chunks.word_counts * is_removed, chunks.offsets
            ),
            "removed_spans": pa.array(spans, pa.list_(_SPAN)),
        }
    )
