"""Utilities for batch text processing within a task, using size-bounded slices and per-word caching."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)

from reelyard.llm.arrays import (
    to_list_array,
    bounded_slices,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
)
from reelyard.session import register_module_by_value

register_module_by_value(__name__)

SLICE_BYTES = 2 << 20
_REMEMBERED_BYTES = 48 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

ArrayFunction = Callable[[pa.Array], pa.Array]


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD, as tasks expect."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and ``text`` columns to send to Python workers.

    Arrow batches (64 MB by default) are held in several off-heap copies, so this sets the session's batch size limit
    to ``2 * SLICE_BYTES`` unless one is already configured. Plans are lazy, so the setting cannot be restored
    afterwards.
    """
    if docs.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def corpus_bytes(docs: DataFrame, row_overhead_bytes: int = 64) -> int:
    """Return the total text size in bytes, plus a fixed per-row overhead so that empty texts also count."""
    row_bytes = coalesce(octet_length("text").cast("long"), lit(0)) + row_overhead_bytes
    return docs.agg(F.sum(row_bytes)).first()[0] or 0


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.StringArray]]:
    """Yield consecutive ``(row_slice, texts)`` pairs of about ``SLICE_BYTES`` each, without splitting any text."""
    for row_slice in bounded_slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
        yield row_slice, texts[row_slice].cast(pa.string())
    pa.default_memory_pool().release_unused()


def map_texts(
    text: Column | str, transform_factory: Callable[[], ArrayFunction], result_type: str
) -> Column:
    """Transform a text column in slices. ``transform_factory`` is called once per task to create the transform."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                yield transform(texts)

    return arrow_udf(transform_batches, result_type)(text_or_empty(text))


def code_points(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of all strings as a flat array with per-string offsets."""
    joined = pc.binary_join(to_list_array(strings, np.array([0, len(strings)])), "")[
        0
    ].as_py()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. Text ``i`` is ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.StringArray, offsets: np.ndarray) -> Words:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.StringArray) -> Words:
        """Split texts on ASCII whitespace (U+0009 to U+000D and U+0020)."""
        word_lists = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.binary_length(word_lists.values).to_numpy() > 0
        return cls.of(
            word_lists.values.filter(is_nonempty),
            lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word in each text."""
        distinct_words = self.vocabulary.view(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.ids]

    def distinct(self) -> tuple[Words, np.ndarray]:
        """Return each text's distinct words and their term frequencies."""
        vocab_size = max(len(self.vocabulary), 1)
        text_word_keys = np.sort(parent_indices(self.offsets) * vocab_size + self.ids)
        is_first = run_start_mask(text_word_keys)
        frequencies = np.diff(np.flatnonzero(is_first), append=len(text_word_keys))
        return (
            Words(
                self.vocabulary,
                text_word_keys[is_first] % vocab_size,
                lengths_to_offsets(is_first)[self.offsets],
            ),
            frequencies,
        )

    def expand(self, vocab_lists: pa.ListArray) -> pa.ListArray:
        """Given one list per vocabulary entry, concatenate the lists for the words of each text."""
        gathered = vocab_lists.take(self.ids)
        return to_list_array(gathered.values, gathered.offsets.to_numpy()[self.offsets])


class WordCache:
    """Caches the results of an expensive function over distinct words. Resets when it exceeds its size limit."""

    def __init__(self, function: ArrayFunction):
        self._function = function
        self._words = self._results = None

    def __call__(self, words: pa.StringArray) -> pa.Array:
        if (
            self._words is None
            or self._words.nbytes + self._results.nbytes > _REMEMBERED_BYTES
        ):
            self._words, self._results = words, self._function(words)
            return self._results
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._results = pa.concat_arrays(
            [self._results, self._function(uncached_words)]
        )
        return self._results.take(cache_indices)
