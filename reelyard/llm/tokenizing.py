"""Encode text inside Spark tasks with the ``tokenizers`` library, once per distinct word where possible."""

from __future__ import annotations

import os
import re
import string
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from reelyard.llm.arrays import to_list_array, lengths_to_offsets
from reelyard.llm.texts import ArrayFunction, WordCache, Words
from reelyard.session import register_module_by_value

register_module_by_value(__name__)

_WORDS_PER_CALL = 256
_WORD_SEPARATOR = " ~ "
_PUNCTUATION = ".,;:!?"


def make_text_encoder(tokenizer_json: str, by_word: bool) -> ArrayFunction:
    """Return a function that encodes texts as token ids, without special tokens, truncation or padding.

    Only set ``by_word`` if the tokenizer discards whitespace and encodes each word independently.
    """
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not by_word:
        return lambda texts: _encode_each(tokenizer, texts.to_pylist())
    if _supports_ascii_fast_path(tokenizer):
        encode_words = _make_ascii_word_encoder(tokenizer)
    else:
        encode_words = WordCache(partial(_encode_words, tokenizer))

    def encode(texts: pa.StringArray) -> pa.ListArray:
        words = Words.split(texts)
        return words.expand(encode_words(words.vocabulary))

    return encode


def _supports_ascii_fast_path(tokenizer: Tokenizer) -> bool:
    """Check that preprocessing only lowercases alphabetic ASCII words and splits off their trailing punctuation."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    if any(
        re.fullmatch(f"[A-Za-z{_PUNCTUATION}]+", content) for content in added_tokens
    ):
        return False

    def pre_tokenize(word: str) -> list[str]:
        return [
            part
            for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(word)
            )
        ]

    letters = string.ascii_letters * 2
    return all(
        pre_tokenize(letters + suffix) == [letters.lower(), suffix]
        for suffix in [*_PUNCTUATION, _PUNCTUATION * 2]
    )


def _make_ascii_word_encoder(tokenizer: Tokenizer) -> ArrayFunction:
    """Build an encoder that passes alphabetic ASCII words directly to the tokenizer's model.

    This skips normalisation and pre-tokenisation, which cost more than the subword merges.
    """
    model_only_tokenizer = Tokenizer(tokenizer.model)
    model_only_tokenizer.pre_tokenizer = WhitespaceSplit()

    @WordCache
    def encode_parts(parts: pa.StringArray) -> pa.ListArray:
        is_alpha = pc.ascii_is_alpha(parts).to_numpy(zero_copy_only=False)
        ids = [
            _encode_words(model_only_tokenizer, parts.filter(is_alpha)),
            _encode_words(tokenizer, parts.filter(~is_alpha)),
        ]
        return pa.concat_arrays(ids).take(
            np.where(
                is_alpha, np.cumsum(is_alpha), is_alpha.sum() + np.cumsum(~is_alpha)
            )
            - 1
        )

    def encode(words: pa.StringArray) -> pa.ListArray:
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        suffixes = pc.ascii_ltrim(words, string.ascii_letters)
        normalized = pc.binary_join_element_wise(pc.ascii_lower(stems), suffixes, " ")
        parts = Words.split(pc.if_else(pc.ascii_is_alpha(stems), normalized, words))
        return parts.expand(encode_parts(parts.vocabulary))

    return encode


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    id_lists = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    lengths = np.fromiter(map(len, id_lists), np.int64)
    return to_list_array(
        np.fromiter(chain.from_iterable(id_lists), np.int32),
        lengths_to_offsets(lengths),
    )


def _encode_words(tokenizer: Tokenizer, words: pa.StringArray) -> pa.ListArray:
    """Encode words in batches joined by a single-token separator, since the library is slow on tiny inputs.

    If a word also produces the separator's token id, its batch falls back to encoding each word individually.
    """
    separator_ids = tokenizer.encode(_WORD_SEPARATOR, add_special_tokens=False).ids
    chunks = [_encode_each(tokenizer, [])]
    for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
        ids = _encode_each(
            tokenizer, [_WORD_SEPARATOR.join([*batch, ""])]
        ).values.to_numpy()
        word_ends = (
            np.flatnonzero(ids == separator_ids) if len(separator_ids) == 1 else []
        )
        if len(word_ends) == len(batch):
            chunks.append(
                to_list_array(
                    np.delete(ids, word_ends),
                    np.append(0, word_ends - np.arange(len(word_ends))),
                )
            )
        else:
            chunks.append(_encode_each(tokenizer, list(batch)))
    return pa.concat_arrays(chunks)
