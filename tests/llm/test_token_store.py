"""Test bit packing, and compare the token store with per-document encoding by the tokenizers library."""

from __future__ import annotations

import random
import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reelyard.llm import queries
from reelyard.llm.bit_packing import required_bit_width, pack_ids, unpack
from reelyard.llm.datasets import load, resolve_tokenizer_path
from reelyard.llm.token_store import TokenStore, write_tokens
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

WORD_TOKENIZER = resolve_tokenizer_path("word_bpe_49k.json").read_text()


def expected_rows(rows, tokenizer_json: str, end_id: int) -> list[tuple]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    offset = 0
    expected = []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append(
            (
                doc_id,
                offset,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
                ids,
            )
        )
        offset += len(ids)
    return expected


def make_synthetic_rows() -> list[tuple]:
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, size) for size in range(80)),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [*rows, rows[20], (None, "no id"), (2**63 - 1, "last")]


@pytest.mark.parametrize("bits", range(1, 33))
def test_packing_is_little_endian_and_supports_random_access(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 1 << bits, 36), (1 << bits) - 1
    )
    packed = pack_ids(ids, bits)
    packed_int = sum(int(value) << i * bits for i, value in enumerate(ids))
    assert packed == packed_int.to_bytes(-(-37 * bits // 8), "little")
    for start, stop in [(0, 37), (5, 6), (11, 30), (37, 37)]:
        assert unpack(packed, bits, start, stop).tolist() == ids[start:stop].tolist()


def test_bit_width_is_minimal_and_overflow_raises():
    assert [required_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError):
        pack_ids(np.array([8]), 3)


@pytest.mark.parametrize(
    ("name", "by_word", "end_id", "bits"),
    [("word_bpe_49k.json", True, 2, 16), ("byte_bpe_50k.json", False, 70_000, 17)],
)
def test_store_round_trips_documents_and_token_ranges(
    spark, tmp_path, name, by_word, end_id, bits
):
    rows = make_synthetic_rows()
    tokenizer_json = resolve_tokenizer_path(name).read_text()
    path = str(tmp_path / "token store")
    write_tokens(
        documents(spark, rows), path, tokenizer_json, end_id, by_word, block_tokens=200
    )
    store = TokenStore(spark, path)
    expected = expected_rows(rows, tokenizer_json, end_id)
    stream = [value for row in expected for value in row[-1]]
    assert (store.bits, store.n_tokens) == (bits, len(stream))
    blocks = pq.read_table(f"{path}/blocks").to_pylist()
    assert all(
        len(block["packed"]) == -(-block["n_tokens"] * bits // 8) for block in blocks
    )
    assert [doc_id for block in blocks for doc_id in block["doc_ids"]] == [
        row[0] for row in expected
    ]

    assert_same_rows(store.documents(), expected)
    assert_same_rows(
        store.documents((-40, 90)),
        [row for row in expected[:-1] if -40 <= row[0] <= 90],
    )
    for start, stop in [(0, 1), (777, 779), (1_001, len(stream) + 5), (9, 9)]:
        assert [
            value
            for _, ids in sorted(store.tokens(start, stop).collect())
            for value in ids
        ] == stream[start:stop]


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "store")
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, path)
    store = write_tokens(documents(spark, []), path, WORD_TOKENIZER, 2)
    assert (
        store.n_tokens == store.documents().count() == store.tokens(0, 9).count() == 0
    )
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, [(1, "a")]), path, WORD_TOKENIZER, 2)


def test_query_matches_reference_tokenizer(spark, data_dir):
    rows = load(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = [row[:-1] for row in expected_rows(rows, WORD_TOKENIZER, 2)]
    assert_same_rows(queries.packed_token_index(spark, data_dir), expected)
