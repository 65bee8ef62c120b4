"""Test that substring deduplication finds every long repeat and only removes text that occurred earlier."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from reelyard.llm import queries, substring_dedup, tally, texts
from reelyard.llm.datasets import load
from reelyard.llm.substring_dedup import (
    MAX_CHUNK_WORDS,
    Chunks,
    gear_hashes,
    remove_repeated_passages,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words


def repeats(texts_by_id: dict[int, str | None], length: int) -> dict[int, list[int]]:
    """Return, for each document, the word offsets at which a previously seen n-gram of ``length`` words starts."""
    seen = set()
    offsets = {doc_id: [] for doc_id in texts_by_id}
    for doc_id in sorted(texts_by_id):
        words = split_words(texts_by_id[doc_id])
        for start in range(len(words) - length + 1):
            ngram_hash = hash(tuple(words[start : start + length]))
            if ngram_hash in seen:
                offsets[doc_id].append(start)
            seen.add(ngram_hash)
    return offsets


def assert_agrees_with_brute_force(rows, texts_by_id):
    allowed_removals = repeats(texts_by_id, 28)
    required_removals = repeats(texts_by_id, 50)
    assert sorted(row.doc_id for row in rows) == sorted(texts_by_id)
    for row in rows:
        text = texts_by_id[row.doc_id] or ""
        removed_mask = np.zeros(len(text), bool)
        for start, stop in row.removed_spans:
            removed_mask[start:stop] = True
        assert row.text == "".join(
            character
            for character, is_removed in zip(text, removed_mask)
            if not is_removed
        )
        removed_indices = {
            i
            for i, word in enumerate(re.finditer(r"[^ \t-\r]+", text))
            if removed_mask[word.start()]
        }
        assert (
            len(removed_indices)
            == row.removed_words
            == len(split_words(text)) - len(split_words(row.text))
        )
        assert removed_indices <= {
            start + offset
            for start in allowed_removals[row.doc_id]
            for offset in range(28)
        }
        assert removed_indices >= {
            start + offset
            for start in required_removals[row.doc_id]
            for offset in range(15, 43)
        }


def test_removes_injected_passages_except_first_occurrence(spark, monkeypatch):
    monkeypatch.setattr(tally, "_GROUP_BYTES", 20_000)
    monkeypatch.setattr(texts, "SLICE_BYTES", 2_000)
    rng = random.Random(2)
    passages = [
        generate_text(rng, 50),
        generate_text(rng, 120).replace("a", "ä"),
        " ".join(rng.choices("abcdefgh", k=50)),
    ]
    short_passage = generate_text(rng, 27)
    inputs = [
        f"{generate_text(rng, size)} {passages[size % 3]}\n{generate_text(rng, size % 7)}"
        for size in range(90)
    ]
    inputs += [f"{i} {short_passage} -{i}" for i in range(10)]
    inputs += [
        f"{generate_text(rng, 100_000)} {passages[0]}",
        "spam " * 500,
        *[generate_text(rng, 70)] * 40,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts_by_id = dict(zip(rng.sample(range(-(2**62), 0), len(inputs)), inputs))
    assert_agrees_with_brute_force(
        remove_repeated_passages(documents(spark, texts_by_id.items())).collect(),
        texts_by_id,
    )


def test_query_matches_brute_force(spark, data_dir):
    texts_by_id = dict(
        load(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert_agrees_with_brute_force(
        queries.texts_without_repeats(spark, data_dir).collect(), texts_by_id
    )


def test_duplicate_rows_do_not_self_match_and_duplicate_documents_are_emptied(spark):
    text = generate_text(random.Random(0), 80)
    result_df = remove_repeated_passages(
        documents(spark, [(1, text), (1, text), (1, None), (2, text), (None, text)])
    )
    assert_same_rows(result_df.select("doc_id", "text"), [(1, text), (2, "")])


def test_handles_input_without_chunks(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    assert_same_rows(
        remove_repeated_passages(documents(spark, [(1, None)])), [(1, "", 0, 0, 0, [])]
    )


def test_gear_hashes_match_bytewise_rolling_hash():
    data = np.frombuffer(random.Random(0).randbytes(200), np.uint8)
    state = 0
    expected = []
    for byte in data:
        expected.append(state := (2 * state + int(substring_dedup._GEAR[byte])) % 2**16)
    assert gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    words = generate_text(random.Random(4), 2_000).split()
    before, after = (
        Chunks.cut(pa.array([" ".join(text)]))
        for text in (words, [*words[:900], "new", *words[900:]])
    )
    assert set(before.word_counts) == set(range(1, MAX_CHUNK_WORDS + 1))
    assert len(set(before.digests) - set(after.digests)) <= 6
