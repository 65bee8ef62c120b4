"""Document shingling and prefix filtering for the Jaccard similarity join."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from reelyard.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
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

_SCHEMA = """doc_id bigint, n_shingles bigint, n_shared bigint, typicality double, digest binary,
    prefix array<bigint>, shingles binary"""


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, similarity: Fraction
) -> DataFrame:
    """Return ``(doc_id, n_shingles, n_shared, typicality, digest, prefix, shingles)`` for each document.

    Shingles are ordered by ascending document frequency; ``n_shared`` counts those that also occur in another
    document. Two sets that meet the ``similarity`` threshold must overlap within the first
    ``n - ceil(similarity * n) + 1`` shingles of each, and ``prefix`` holds the shared shingles in that range.
    ``shingles`` holds the sorted 64-bit hashes and ``digest`` a hash of the whole set. Both are null when the prefix
    is empty, which is the common case and means the document has no match.

    Frequencies may be overestimated, which adds work but never causes a false negative. Among near-duplicates,
    ``typicality`` is highest for the document whose shingles are most widely shared.
    """

    def emit_shingle_counts(batch: DocumentBatch) -> tuple[np.ndarray, np.ndarray]:
        hashes, _ = hash_shingles(batch.texts, shingle_size)
        return hashes, np.ones(len(hashes), np.uint8)

    def build_shingle_table(
        batch: DocumentBatch, lookup_doc_freqs: TotalsLookup
    ) -> pa.Table:
        hashes, offsets = hash_shingles(batch.texts, shingle_size)
        sizes = np.diff(offsets)
        doc_freqs = lookup_doc_freqs(hashes)
        prefixes = _shared_prefixes(hashes, offsets, doc_freqs, similarity)
        has_prefix = pc.list_value_length(prefixes).to_numpy() > 0
        digests = [
            xxhash.xxh3_128_digest(hashes[start:stop])
            for start, stop in pairwise(offsets)
        ]
        return pa.table(
            {
                "doc_id": batch.ids,
                "n_shingles": sizes,
                "n_shared": reduce_lists(doc_freqs > 1, offsets),
                "typicality": reduce_lists(np.log(doc_freqs), offsets)
                / np.sqrt(np.maximum(sizes, 1)),
                "digest": pa.array(digests, pa.binary(), mask=~has_prefix),
                "prefix": prefixes,
                "shingles": to_binary_array(
                    hashes[np.repeat(has_prefix, sizes)],
                    lengths_to_offsets(sizes * has_prefix),
                ),
            }
        )

    return map_with_totals(
        docs,
        KeyAggregator(np.add, np.int64, key_type=np.uint32),
        emit_shingle_counts,
        build_shingle_table,
        _SCHEMA,
    )


def hash_shingles(
    texts: pa.StringArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    hashes, sizes = zip(
        *(
            _hash_slice(text_slice, shingle_size)
            for _, text_slice in iter_text_slices(texts)
        )
    )
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(sizes))


def _hash_slice(
    texts: pa.StringArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than the shingle size still yields a single shingle.
    padded_offsets = lengths_to_offsets(words.counts + shingle_size)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    window_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        window_hashes = hash_uint64(
            window_hashes + padded[shift : shift + len(window_hashes)]
        )

    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    hashes = window_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets):
        hashes[start:stop].sort()
    is_first = run_start_mask(hashes)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_first], reduce_lists(is_first, offsets)


def _shared_prefixes(
    hashes: np.ndarray, offsets: np.ndarray, doc_freqs: np.ndarray, similarity: Fraction
) -> pa.ListArray:
    sizes = np.diff(offsets)
    max_unmatched = (
        sizes
        * (similarity.denominator - similarity.numerator)
        // similarity.denominator
    )
    n_unshared = reduce_lists(doc_freqs == 1, offsets)
    prefix_lengths = np.maximum(np.minimum(max_unmatched + 1, sizes) - n_unshared, 0)
    prefix_offsets = lengths_to_offsets(prefix_lengths)
    prefixes = np.empty(prefix_offsets[-1], np.uint64)
    for row in np.flatnonzero(prefix_lengths):
        doc_slice = slice(offsets[row], offsets[row + 1])
        prefix_indices = np.argsort(doc_freqs[doc_slice], kind="stable")[
            n_unshared[row] :
        ][: prefix_lengths[row]]
        prefixes[prefix_offsets[row] : prefix_offsets[row + 1]] = hashes[doc_slice][
            prefix_indices
        ]
    return to_list_array(prefixes.view(np.int64), prefix_offsets)
