"""Tests that the fast path for alphabetic words returns the same IDs as the full tokenizer."""

import os
from itertools import product

import pyarrow as pa
import pytest
from tokenizers import Regex, normalizers, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS
from tickwatch.llm.tokenizer import encode_words, load_tokenizer

LATIN = [chr(code) for code in range(0x20, 0x100)]
WORDS = [
    *filter(None, EDGE_CASE_TEXTS),
    "",
    "Straße",
    "ÉTÉ",
    "camelCase",
    "word\n",
    "it's",
    "unbelievable",
]


def assert_matches_tokenizer(tokenizer, words):
    expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert encode_words(tokenizer, pa.array(words, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encodes_edge_case_words_and_all_latin_character_pairs(file):
    tokenizer = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], file))
    assert_matches_tokenizer(
        tokenizer, [*WORDS, *map("".join, product(LATIN, repeat=2))]
    )


@pytest.mark.parametrize("words", [[], ["letters"], ["42"]])
def test_encodes_empty_alphabetic_only_and_numeric_only_batches(tokenizer, words):
    assert_matches_tokenizer(tokenizer, words)


def test_matches_tokenizers_that_split_or_prefix_alphabetic_words():
    with_added_tokens, with_case_split, with_prefix_space = (
        load_tokenizer() for _ in range(3)
    )
    with_added_tokens.add_tokens(["believ"])
    with_case_split.normalizer = normalizers.NFC()
    with_case_split.pre_tokenizer = pre_tokenizers.Split(
        Regex(r"\p{Lu}\p{Ll}*"), "isolated"
    )
    with_prefix_space.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    for tokenizer in (with_added_tokens, with_case_split, with_prefix_space):
        assert_matches_tokenizer(tokenizer, WORDS)
