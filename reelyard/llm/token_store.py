"""Store a tokenised corpus as bit-packed files with random access by document id or token offset.

Directory layout::

    blocks/         Parquet files, one per shard, in ascending order of doc_id
    manifest.json   bit width, vocabulary size, end-of-document token id, and the global token offset of each shard

Each row is a block: the packed token ids of consecutive documents, each terminated by the end token, along with the
document ids, the document offsets and the block's offset within its shard. Parquet is only the container format; it
lets Spark write to any file system and skip blocks using column statistics. The manifest is written last and acts as
the commit marker: a store without one is incomplete.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from reelyard.llm.arrays import to_list_array, bounded_slices
from reelyard.llm.bit_packing import required_bit_width, pack_ids, unpack
from reelyard.llm.texts import corpus_bytes, select_ids_and_texts, iter_text_slices
from reelyard.llm.tokenizing import make_text_encoder
from reelyard.paths import LakePath, escape_glob
from reelyard.session import register_module_by_value

register_module_by_value(__name__)

_SHARD_TEXT_BYTES = 96 << 20
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
}

_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "position": pa.int64(),
        "n_tokens": pa.int64(),
        "min_doc_id": pa.int64(),
        "max_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "offsets": pa.list_(pa.int64()),
        "packed": pa.binary(),
    }
)
_BLOCK_SPARK_SCHEMA = """shard int, position bigint, n_tokens bigint, min_doc_id bigint, max_doc_id bigint,
    doc_ids array<bigint>, offsets array<bigint>, packed binary"""


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    by_word: bool = False,
    block_tokens: int = 32_768,
) -> TokenStore:
    """Tokenise each document in full with a ``tokenizers`` tokenizer and write the ids to a new store at ``path``.

    No special tokens are added other than ``end_id``. Set ``by_word`` if the tokenizer discards whitespace and encodes
    words independently: each distinct word is then encoded once per shard, giving the same ids several times faster.

    Every row is stored. Null or empty text is stored as just ``end_id``. Rows with duplicate document ids are ordered
    deterministically, and null ids sort last. Documents are never split across blocks, so a block can exceed
    ``block_tokens``. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    store_dir = LakePath(spark, path)
    if store_dir.exists():
        raise FileExistsError(f"{store_dir} already exists")
    vocabulary_size = (
        max(*Tokenizer.from_str(tokenizer_json).get_vocab().values(), end_id) + 1
    )
    bits = required_bit_width(vocabulary_size)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_text_encoder(tokenizer_json, by_word)
        position = 0
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                blocks = list(
                    _blocks(
                        batch["doc_id"][rows].to_pylist(),
                        encode(texts),
                        end_id,
                        bits,
                        block_tokens,
                    )
                )
                for block in blocks:
                    block.update(shard=batch["shard"][0].as_py(), position=position)
                    position += block["n_tokens"]
                yield pa.RecordBatch.from_pylist(blocks, _BLOCK_ARROW_SCHEMA)

    num_shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(corpus_bytes(docs) / _SHARD_TEXT_BYTES),
    )
    sort_keys = [asc_nulls_last("doc_id"), "tie"]
    partitioned = (
        select_ids_and_texts(docs)
        .withColumn("tie", xxhash64("text"))
        .repartitionByRange(num_shards, *sort_keys)
    )
    sharded = partitioned.sortWithinPartitions(*sort_keys).select(
        "doc_id", "text", spark_partition_id().alias("shard")
    )
    sharded.mapInArrow(pack_shard, _BLOCK_SPARK_SCHEMA).write.options(
        **_FILE_OPTIONS
    ).parquet(str(store_dir / "blocks"))

    shard_sizes = dict(
        _read_blocks(spark, store_dir).groupBy("shard").sum("n_tokens").collect()
    )
    shard_starts = list(
        accumulate(
            (
                shard_sizes.get(shard, 0)
                for shard in range(max(shard_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    manifest = {
        "bits": bits,
        "vocabulary_size": vocabulary_size,
        "end_id": end_id,
        "shard_starts": shard_starts,
    }
    (store_dir / "manifest.json").write_text(json.dumps(manifest))
    return TokenStore(spark, path)


class TokenStore:
    """Reader for a committed token store. Does not require a tokenizer."""

    def __init__(self, spark: SparkSession, path: str):
        store_dir = LakePath(spark, path)
        if not (store_dir / "manifest.json").exists():
            raise FileNotFoundError(f"{store_dir} holds no finished token store")
        manifest = json.loads((store_dir / "manifest.json").read_text())
        self.bits: int = manifest["bits"]
        self.n_tokens: int = manifest["shard_starts"][-1]
        self._shard_starts = np.array(manifest["shard_starts"])
        self._blocks = _read_blocks(spark, store_dir)

    def documents(
        self, id_range: tuple[int, int] | None = None, with_ids: bool = True
    ) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids_crc32, token_ids)`` for all documents, or those in ``id_range``.

        ``id_range`` is inclusive. ``start`` is the document's global token offset. The checksum is computed over the
        unpacked ids, including the end token, as little-endian 32-bit integers. ``token_ids`` is omitted when
        ``with_ids`` is false.
        """
        bits, shard_starts = self.bits, self._shard_starts

        def unpack_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                ids, offsets = unpack(
                    block["packed"], bits, 0, block["n_tokens"]
                ), np.array(block["offsets"])
                columns = {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": shard_starts[block["shard"]]
                    + block["position"]
                    + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [
                        zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)
                    ],
                }
                yield pa.record_batch(
                    columns
                    | (
                        {"token_ids": to_list_array(ids.view("<i4"), offsets)}
                        if with_ids
                        else {}
                    )
                )

        schema = (
            "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
            + with_ids * ", token_ids array<int>"
        )
        if id_range is None:
            return self._blocks.mapInArrow(unpack_documents, schema)
        min_id, max_id = id_range
        matching_blocks = self._blocks.filter(
            (col("max_doc_id") >= min_id) & (col("min_doc_id") <= max_id)
        )
        return matching_blocks.mapInArrow(unpack_documents, schema).filter(
            col("doc_id").between(min_id, max_id)
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return ``(start, token_ids)`` for the global token range ``[start, stop)``, one row per block."""
        bits, shard_starts = self.bits, self._shard_starts

        def unpack_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                block_start = int(shard_starts[block["shard"]]) + block["position"]
                ids = unpack(
                    block["packed"],
                    bits,
                    max(start - block_start, 0),
                    min(stop - block_start, block["n_tokens"]),
                )
                yield pa.record_batch(
                    {"start": [max(start, block_start)], "token_ids": [ids.view("<i4")]}
                )

        return self._blocks.filter(self._overlaps(start, stop)).mapInArrow(
            unpack_tokens, "start bigint, token_ids array<int>"
        )

    def _overlaps(self, start: int, stop: int) -> Column:
        """Build a predicate for blocks overlapping ``[start, stop)`` that can be pushed down to the scan."""
        start = max(start, 0)
        stop = min(stop, self.n_tokens)
        if start >= stop:
            return lit(False)
        first_shard, last_shard = (
            np.searchsorted(self._shard_starts, [start, stop - 1], "right") - 1
        ).tolist()
        shard = col("shard")
        position = col("position")
        ends_after_start = (shard > first_shard) | (
            position + col("n_tokens") > start - int(self._shard_starts[first_shard])
        )
        starts_before_stop = (shard < last_shard) | (
            position < stop - int(self._shard_starts[last_shard])
        )
        return (
            shard.between(first_shard, last_shard)
            & ends_after_start
            & starts_before_stop
        )


def _read_blocks(spark: SparkSession, store_dir: LakePath) -> DataFrame:
    return spark.read.schema(_BLOCK_SPARK_SCHEMA).parquet(
        escape_glob(str(store_dir / "blocks"))
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _blocks(
    doc_ids: list, encoded: pa.ListArray, end_id: int, bits: int, block_tokens: int
) -> Iterator[dict]:
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    for rows in bounded_slices(np.diff(offsets), block_tokens):
        doc_offsets = offsets[rows.start : rows.stop + 1]
        non_null_doc_ids = [doc_id for doc_id in doc_ids[rows] if doc_id is not None]
        yield {
            "n_tokens": int(doc_offsets[-1] - doc_offsets[0]),
            "min_doc_id": min(non_null_doc_ids, default=None),
            "max_doc_id": max(non_null_doc_ids, default=None),
            "doc_ids": doc_ids[rows],
            "offsets": doc_offsets - doc_offsets[0],
            "packed": pack_ids(ids[doc_offsets[0] : doc_offsets[-1]], bits),
        }
