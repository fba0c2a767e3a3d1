"""Test that the fast path for plain words yields the same token IDs as the full tokenizer."""

import itertools
import re
from unittest.mock import Mock

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from citeweave.llm import queries, tokens
from citeweave.llm.batches import TokenizedTexts


@pytest.fixture
def tokenizer():
    return Tokenizer.from_file(tokens.resolve_vocabulary_path(queries.VOCABULARY_FILE))


def assert_same_ids(cache, tokenizer, words):
    ids, lengths = cache.encode(TokenizedTexts.split(pa.array(words)))
    expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert lengths.tolist() == [len(token_ids) for token_ids in expected]
    assert ids.tolist() == [
        token_id for token_ids in expected for token_id in token_ids
    ]


def test_only_non_plain_words_fall_back_to_full_tokenizer(tokenizer):
    plain_words = [
        "".join(chars)
        for chars in itertools.product("AbÉж", "aeiou", "nrst", "y", ".,")
    ]
    words = [word * 2 for word in plain_words[:10]] + [
        prefix + word for prefix in "vwxyz" for word in plain_words
    ]
    cache = tokens._WordCache(tokenizer)
    cache.tokenizer = Mock(wraps=tokenizer)
    assert_same_ids(cache, tokenizer, words)
    assert cache.tokenizer.encode_batch_fast.call_count == 1


def test_fast_path_matches_tokenizer_for_all_letter_and_punctuation_pairs(tokenizer):
    letters = [
        chr(code)
        for code in range(0x3000)
        if re.fullmatch(tokens.PLAIN_WORD_PATTERN, chr(code))
    ]
    words = [
        first + second
        for first in letters
        for second in (*letters, *tokens.PUNCTUATION_MARKS, "")
    ]
    assert_same_ids(tokens._WordCache(tokenizer), tokenizer, words)


@pytest.mark.parametrize("change", ["keeps case", "added word"])
def test_unsupported_tokenizers_bypass_fast_path(tokenizer, change):
    if change == "keeps case":
        tokenizer.normalizer = normalizers.NFC()
    else:
        tokenizer.add_tokens(["qzxv"])
    assert_same_ids(tokens._WordCache(tokenizer), tokenizer, ["Graph", "aqzxvb."])
