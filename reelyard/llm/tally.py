"""Aggregate values by hash key (such as a shingle hash) across the corpus and join the totals back to each document.

Each document has hundreds of keys, too many to explode into one row per key. Instead, documents are hash-partitioned
into groups, and keys into the same number of buckets. Each group sends each bucket one packed row of distinct keys and
partial aggregates, and receives the totals in the same order, without the keys. However frequent a key is, its bucket
receives it at most once per group.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from reelyard.llm.arrays import to_binary_array, from_binary_array, run_start_mask
from reelyard.llm.identity import deduplicate_by_id
from reelyard.llm.texts import corpus_bytes, select_ids_and_texts
from reelyard.session import register_module_by_value, get_shuffle_partitions

register_module_by_value(__name__)

_GROUP_BYTES = 6 << 20

TotalsLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class DocumentBatch:
    """A group of documents, sorted by id."""

    ids: np.ndarray
    texts: pa.StringArray

    @classmethod
    def of(cls, table: pa.Table) -> DocumentBatch:
        table = table.sort_by("doc_id")
        return cls(
            table["doc_id"].to_numpy(), table["text"].combine_chunks().cast(pa.string())
        )


@dataclass(frozen=True)
class KeyAggregator:
    """Aggregates values by key in two phases: partially per group, then globally per bucket.

    With a uint32 ``key_type``, only half of each key is shuffled, and about one key in four thousand collides with
    another key in its bucket and shares its total.
    """

    operation: np.ufunc
    value_type: type
    key_type: type = np.uint64

    def _addresses(
        self, keys: np.ndarray, buckets: int
    ) -> tuple[np.ndarray, np.uint64]:
        """Return the keys mapped into contiguous bucket ranges, and the range width, which fits in ``key_type``."""
        bucket_width = min(int(np.iinfo(self.key_type).max), (2**64 - 1) // buckets)
        return keys % np.uint64(bucket_width * buckets), np.uint64(bucket_width)

    def requests(
        self, asker: pa.Scalar, keys: np.ndarray, values: np.ndarray, buckets: int
    ) -> pa.Table:
        """Build one request row per bucket with the sorted, distinct keys and partial aggregates of group ``asker``."""
        mapped_keys, bucket_width = self._addresses(keys, buckets)
        order, starts = _sort_and_group_keys(mapped_keys)
        distinct_keys = mapped_keys[order[starts]]
        bucket_starts = np.flatnonzero(run_start_mask(distinct_keys // bucket_width))
        offsets = np.append(bucket_starts, len(distinct_keys))
        return pa.table(
            {
                "asker": pa.repeat(asker, len(bucket_starts)),
                "bucket": (distinct_keys[bucket_starts] // bucket_width).astype(
                    np.int32
                ),
                "keys": to_binary_array(distinct_keys.astype(self.key_type), offsets),
                "values": to_binary_array(
                    self.operation.reduceat(
                        values[order], starts, dtype=self.value_type
                    ),
                    offsets,
                ),
            }
        )

    def replies(self, requests: pa.Table) -> pa.Table:
        """Merge a bucket's partial aggregates and return the totals for each request's keys."""
        keys, offsets = _unpack_binary_column(requests["keys"], self.key_type)
        values, _ = _unpack_binary_column(requests["values"], self.value_type)
        order, starts = _sort_and_group_keys(keys)
        totals = _expand_to_input_order(
            self.operation.reduceat(values[order], starts, dtype=self.value_type),
            order,
            starts,
        )
        return requests.select(["asker", "bucket"]).append_column(
            "totals", to_binary_array(totals, offsets)
        )

    def totals(self, replies: pa.Table, keys: np.ndarray, buckets: int) -> np.ndarray:
        """Return the total for each key. ``keys`` must be the keys used to build the group's requests."""
        totals, _ = _unpack_binary_column(
            replies.sort_by("bucket")["totals"], self.value_type
        )
        return _expand_to_input_order(
            totals, *_sort_and_group_keys(self._addresses(keys, buckets)[0])
        )


def map_with_totals(
    docs: DataFrame,
    aggregator: KeyAggregator,
    emit_key_values: Callable[[DocumentBatch], tuple[np.ndarray, np.ndarray]],
    transform_batch: Callable[[DocumentBatch, TotalsLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``transform_batch`` to each group of documents, with access to corpus-wide totals.

    ``emit_key_values`` returns a group's uint64 keys (duplicates allowed) and a value for each. ``transform_batch``
    receives a function that maps those same keys to their totals. Rows are deduplicated by id, keeping the text that
    sorts last; rows with a null id are dropped.
    """
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_groups = n_partitions * max(
        1, math.ceil(corpus_bytes(docs) / _GROUP_BYTES / n_partitions)
    )

    def build_requests(table: pa.Table) -> pa.Table:
        return aggregator.requests(
            table["group"][0], *emit_key_values(DocumentBatch.of(table)), n_groups
        )

    def build_replies(requests: pa.Table) -> pa.Table:
        return aggregator.replies(requests)

    def transform_group(table: pa.Table, replies: pa.Table) -> pa.Table:
        return transform_batch(
            DocumentBatch.of(table),
            lambda keys: aggregator.totals(replies, keys, n_groups),
        )

    def repartition_and_group(df: DataFrame, column: str):
        return df.repartitionById(n_partitions, column).groupBy(column)

    docs_with_group = select_ids_and_texts(deduplicate_by_id(docs)).withColumn(
        "group", pmod(F.hash("doc_id"), lit(n_groups))
    )
    requests = repartition_and_group(docs_with_group, "group").applyInArrow(
        build_requests, "asker int, bucket int, keys binary, values binary"
    )
    replies = repartition_and_group(requests, "bucket").applyInArrow(
        build_replies, "asker int, bucket int, totals binary"
    )
    return (
        repartition_and_group(docs_with_group, "group")
        .cogroup(repartition_and_group(replies, "asker"))
        .applyInArrow(transform_group, schema)
    )


def _unpack_binary_column(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    return from_binary_array(column.combine_chunks().cast(pa.binary()), dtype)


def _sort_and_group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys and the start position of each distinct key in sorted order."""
    order = np.argsort(keys)
    return order, np.flatnonzero(run_start_mask(keys[order]))


def _expand_to_input_order(
    aggregates: np.ndarray, order: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    expanded = np.empty(len(order), aggregates.dtype)
    expanded[order] = np.repeat(aggregates, np.diff(starts, append=len(order)))
    return expanded
