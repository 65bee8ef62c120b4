"""Test per-word encoding against full-text encoding by the tokenizers library. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from reelyard.llm.datasets import resolve_tokenizer_path
from reelyard.llm.tokenizing import make_text_encoder
from tests.llm.corpus import EDGE_CASE_TEXTS

CHARACTERS = "    \n.,;:!?'~-7éÉJIsΣ\u030c\u0307\u00a0"
FRAGMENTS = [*CHARACTERS, "The", "word", "RE", "ll", "<|endoftext|>", "<|ENDOFTEXT|>"]
TOKENIZER_VARIANTS = {
    "as published": lambda tokenizer: None,
    "keeps case": lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
    "keeps marks on words": lambda tokenizer: setattr(
        tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
    ),
    "has an added word": lambda tokenizer: tokenizer.add_special_tokens(["The"]),
}


@pytest.mark.parametrize("variant", TOKENIZER_VARIANTS)
def test_per_word_encoding_matches_full_text_encoding(variant):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("word_bpe_49k.json")))
    rng = random.Random(0)
    TOKENIZER_VARIANTS[variant](tokenizer)
    encode = make_text_encoder(tokenizer.to_str(), by_word=True)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(6_000)
    ]
    for texts in (
        [""],
        EDGE_CASE_TEXTS[1:],
        ["only letters"],
        random_texts[:3_000],
        random_texts,
        random_texts,
    ):
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert encode(pa.array(texts)).to_pylist() == expected
