"""Test encoding and decoding against the sentencepiece library and an exhaustive segmentation search."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from reelyard.llm import queries, texts
from reelyard.llm.datasets import load, resolve_tokenizer_path
from reelyard.llm.piece_model import parse_model
from reelyard.llm.sentence_pieces import (
    Encoder,
    decode,
    decode_column,
    encode_documents,
    encode_column,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

SERIALIZED_MODEL = resolve_tokenizer_path("piece_bpe_32k.model").read_bytes()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=SERIALIZED_MODEL)


@pytest.fixture(scope="module")
def model():
    return parse_model(SERIALIZED_MODEL)


def test_query_ids_match_reference_and_round_trip(spark, data_dir):
    rows = load(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, len(ids := REFERENCE_TOKENIZER.encode(text)), ids, True)
        for doc_id, text in rows
    ]
    assert_same_rows(queries.piece_encodings(spark, data_dir), expected)


def test_encodes_edge_cases_long_texts_and_duplicate_ids(spark, model):
    inputs = [
        *EDGE_CASE_TEXTS,
        " " * 100,
        "a" * 5_000,
        generate_text(random.Random(0), 500_000),
        "word▁mark",
    ]
    rows = [*enumerate(inputs), (3, "x"), (None, "no id")]
    expected = [
        (
            i,
            len(ids := REFERENCE_TOKENIZER.encode(text or "")),
            ids,
            "▁" not in (text or ""),
        )
        for i, text in rows
    ]
    assert_same_rows(encode_documents(documents(spark, rows), model), expected)
    assert encode_documents(documents(spark, []), model).count() == 0


def test_column_functions_round_trip(spark, model):
    result_df = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", decode_column(encode_column("text", model), model)
    )
    assert_same_rows(
        result_df, [(doc_id, text or "") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    )


def test_merges_match_reference_for_random_piece_sequences(model, monkeypatch):
    monkeypatch.setattr(texts, "_REMEMBERED_BYTES", 200_000)
    rng, encode = random.Random(1), Encoder(model)
    pieces = [
        REFERENCE_TOKENIZER.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, 32_000)
    ] + [" ", "\n"] * 500
    for _ in range(10):
        inputs = [
            "".join(rng.choices(pieces, k=rng.randint(0, 8))) for _ in range(2_000)
        ]
        assert (
            encode(pa.array(inputs)).to_pylist()
            == encode(pa.array(inputs)).to_pylist()
            == REFERENCE_TOKENIZER.encode(inputs)
        )


def test_encoding_matches_reference_for_long_words(model):
    rng = random.Random(3)
    patterns = ["a", " ", "-", "=", "ha", "abc", "the", "ing", "的", "ого"]
    inputs = [
        pattern * count
        for pattern in patterns
        for count in (*range(125, 131), 255, 256, 257, 3_000)
    ]
    inputs += [
        "".join(rng.choices(letters, k=5_000))
        for letters in ("acgt", "ab", "etaoinshr", "-=*")
    ]
    inputs += [
        "".join(rng.choice(patterns) * rng.randint(1, 200) for _ in range(10))
        for _ in range(10)
    ]
    assert Encoder(model)(pa.array(inputs)).to_pylist() == REFERENCE_TOKENIZER.encode(
        inputs
    )


@pytest.mark.parametrize("letters", ["a", " ", "acgt"])
def test_very_long_word_needs_few_viterbi_steps(model, monkeypatch, letters):
    word = "".join(random.Random(4).choices(letters, k=200_000))
    encode = Encoder(model)
    step_counts = []
    original_viterbi = encode._viterbi

    def viterbi_spy(trellis, starts, lengths):
        step_counts.append(lengths.max())
        original_viterbi(trellis, starts, lengths)

    monkeypatch.setattr(encode, "_viterbi", viterbi_spy)
    assert encode(pa.array([word])).to_pylist() == REFERENCE_TOKENIZER.encode([word])
    assert sum(step_counts) < len(word) / 100


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1))
def test_encoding_matches_reference_for_arbitrary_text(model, inputs):
    assert Encoder(model)(pa.array(inputs)).to_pylist() == REFERENCE_TOKENIZER.encode(
        inputs
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 400) | st.integers(0, 31_999)), min_size=1))
def test_decoding_matches_reference_for_arbitrary_ids(model, ids):
    assert decode(pa.array(ids, pa.list_(pa.int32())), model).to_pylist() == [
        REFERENCE_TOKENIZER.decode(row) for row in ids
    ]


def test_null_and_out_of_range_ids_decode_as_unknown(model):
    unknown = REFERENCE_TOKENIZER.decode([0])
    assert decode(pa.array([None, [None], [-5, 32_000]]), model).to_pylist() == [
        "",
        unknown,
        unknown * 2,
    ]


def test_unigram_model_selects_highest_scoring_segmentation():
    # Build a synthetic model in which every string of up to three letters is a piece with a random score.
    rng = random.Random(2)
    proto = ModelProto.FromString(SERIALIZED_MODEL)
    scores = {
        "".join(piece): -rng.uniform(1, 9)
        for length in (1, 2, 3)
        for piece in product("abc", repeat=length)
    }
    del proto.pieces[259:]
    for piece, score in scores.items():
        proto.pieces.add(piece=piece, score=score)
    proto.trainer_spec.model_type, proto.normalizer_spec.add_dummy_prefix = (
        TrainerSpec.UNIGRAM,
        False,
    )

    def compute_best_score(word: str) -> float:
        prefix_scores = [0.0]
        for end in range(1, len(word) + 1):
            prefix_scores.append(
                max(
                    prefix_scores[start] + scores[word[start:end]]
                    for start in range(max(end - 3, 0), end)
                )
            )
        return prefix_scores[-1]

    words = [
        "".join(rng.choices("abc", k=rng.randint(1, max_length)))
        for max_length in [10] * 200 + [2_000] * 20
    ]
    words += [pattern * 500 for pattern in ("a", "ab", "abc", "aabcb")]
    for word, ids in zip(
        words,
        Encoder(parse_model(proto.SerializeToString()))(pa.array(words)).to_pylist(),
    ):
        pieces = [proto.pieces[piece_id].piece for piece_id in ids]
        assert "".join(pieces) == word and sum(
            map(scores.get, pieces)
        ) == pytest.approx(compute_best_score(word))


def test_rejects_model_with_lossy_normalization():
    proto = ModelProto.FromString(SERIALIZED_MODEL)
    proto.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="not supported"):
        parse_model(proto.SerializeToString())
