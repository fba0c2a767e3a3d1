"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers
from xxhash import xxh3_128_digest

from citeweave.llm.batches import (
    TokenizedTexts,
    kept_while_used,
    lengths_to_offsets,
    concat_ranges,
)

ID_TYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 96 * 2**20
WORDS_PER_CALL = 256
SEPARATOR = " \x01 "
SPACING_PROBE = " Two words,\tthen  more\n\nlines: it's 3 o'clock. "

# A plain word consists of Latin, Greek or Cyrillic letters that are unchanged by NFC and have a
# context-independent lowercase form, optionally followed by one punctuation mark.
PUNCTUATION_MARKS = ".,;:!?"
PLAIN_WORD_PATTERN = f"[A-Za-zÀ-ÖØ-öø-ÿά-ώЀ-џ]+[{PUNCTUATION_MARKS}]?"
PLAIN_TEXT_PATTERN = re.compile(f"(?:{PLAIN_WORD_PATTERN} )+")

# The CLIP-style preprocessing steps. They only lowercase a plain word and split off punctuation.
PLAIN_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PLAIN_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": PLAIN_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def resolve_vocabulary_path(name: str) -> str:
    """Return the vocabulary path, resolving a bare file name against ``TOKENIZER_DIR``."""
    if os.path.dirname(name):
        return name
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR, or give the whole path of {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TextEncoder:
    """Encodes texts without adding special tokens, and appends ``end_id`` to each.

    ``path`` must be readable from every executor. ``by_word`` enables a per-worker word cache and
    requires a tokenizer that discards whitespace, so that a text's token ids are the concatenation
    of its words' ids. Caching gives identical output at a fraction of the cost.
    """

    path: str
    end_id: int
    by_word: bool = False

    def __post_init__(self) -> None:
        if self.by_word:
            per_word_ids = [
                token for word in SPACING_PROBE.split() for token in self._ids(word)
            ]
            if per_word_ids != self._ids(SPACING_PROBE):
                raise ValueError(
                    f"{self.path} encodes white space and cannot be used by word"
                )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self.by_word:
            ids, lengths = _get_word_cache(self.path).encode(
                TokenizedTexts.split(texts)
            )
        else:
            ids_per_text = [
                np.array(self._ids(text.as_py()), ID_TYPE) for text in texts
            ]
            ids = np.concatenate(ids_per_text)
            lengths = np.array([len(text_ids) for text_ids in ids_per_text])
        return np.insert(ids, np.cumsum(lengths), self.end_id), lengths + 1

    def _ids(self, text: str) -> list[int]:
        return _load_tokenizer(self.path).encode(text, add_special_tokens=False).ids


class _PlainWordEncoder:
    """Fast path that passes plain words directly to the tokenizer's model, halving their cost."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.for_ascii = Tokenizer(tokenizer.model)
        self.for_others = Tokenizer(tokenizer.model)
        space_splitter = pre_tokenizers.CharDelimiterSplit(" ")
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.for_ascii.pre_tokenizer = space_splitter
        self.for_others.pre_tokenizer = pre_tokenizers.Sequence(
            [space_splitter, byte_level]
        )
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self.ends_piece, self.is_mark = np.zeros(
            (2, max(vocabulary.values()) + 1), bool
        )
        self.ends_piece[
            [i for token, i in vocabulary.items() if token.endswith(suffix)]
        ] = True
        self.is_mark[[vocabulary[mark + suffix] for mark in PUNCTUATION_MARKS]] = True

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether the fast path is guaranteed to match ``tokenizer`` on plain words."""

        def get_steps(stage: object, key: str) -> list | None:
            return None if stage is None else json.loads(stage.__getstate__()).get(key)

        suffix = "</w>"
        alphabet = pre_tokenizers.ByteLevel.alphabet()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            get_steps(tokenizer.normalizer, "normalizers") == PLAIN_NORMALIZERS
            and get_steps(tokenizer.pre_tokenizer, "pretokenizers")
            == PLAIN_PRE_TOKENIZERS
            and getattr(tokenizer.model, "end_of_word_suffix", None) == suffix
            and all(
                tokenizer.token_to_id(char + suffix) is not None for char in alphabet
            )
            and all("<" in token.content for token in added_tokens)
        )

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word token counts for text matching ``PLAIN_TEXT_PATTERN``."""
        text = text.lower()
        for mark in PUNCTUATION_MARKS:
            text = text.replace(mark, f" {mark}")
        ids = _encode_text(self.for_ascii if text.isascii() else self.for_others, text)
        is_word_end = self.ends_piece.take(ids)
        is_word_end[:-1] &= ~self.is_mark.take(ids[1:])
        return ids, np.diff(np.flatnonzero(is_word_end), prepend=-1)


class _WordCache:
    """Cache of token ids per word, backed by flat arrays and cleared when full.

    Words are keyed by a 128-bit hash. The first 64 bits are stored in the sorted ``keys`` array.
    A binary search on it gives the entry in ``slots``, which indexes the append-only ``checks``
    (the other 64 bits) and the offsets of the word's token ids.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.separator = _encode_text(tokenizer, SEPARATOR)
        self.plain = (
            _PlainWordEncoder(tokenizer) if _PlainWordEncoder.suits(tokenizer) else None
        )
        self._clear()

    def encode(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        slots = self._find_or_add(words.distinct)
        offsets = np.frombuffer(self.offsets, np.int64)
        token_counts = offsets[slots + 1] - offsets[slots]
        ids = np.frombuffer(self.ids, ID_TYPE)[
            concat_ranges(offsets[slots], token_counts)
        ]
        starts = lengths_to_offsets(token_counts)[words.index]
        lengths = token_counts[words.index]
        return ids[concat_ranges(starts, lengths)], words.totals(lengths)

    def _find_or_add(self, words: pa.Array) -> np.ndarray:
        buffers = (self.keys, self.slots, self.checks, self.offsets, self.ids)
        if sum(memoryview(buffer).nbytes for buffer in buffers) > MAX_CACHE_BYTES:
            self._clear()
        digests = map(
            xxh3_128_digest, words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        keys, checks = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        sort_order = np.argsort(keys)
        positions = np.searchsorted(self.keys, keys[sort_order])
        slots = np.empty(len(words), np.intp)
        slots[sort_order] = self.slots.take(positions, mode="clip")

        is_miss = (np.frombuffer(self.checks, np.int64)[slots] != checks)[sort_order]
        if is_miss.any():
            miss_indices = sort_order[is_miss]
            positions = positions[is_miss]
            append_order = miss_indices[
                _order_plain_words_first(words.take(miss_indices))
            ]
            slots[append_order] = len(self.keys) + np.arange(len(append_order))
            self._append_ids(words.take(append_order))
            self.checks += checks[append_order].tobytes()
            self.keys = np.insert(self.keys, positions, keys[miss_indices])
            self.slots = np.insert(self.slots, positions, slots[miss_indices])
        return slots

    def _append_ids(self, words: pa.Array) -> None:
        for start in range(0, len(words), WORDS_PER_CALL):
            chunk = (
                words[start : start + WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids, token_counts = self._encode_words(chunk)
            self.offsets += (
                len(self.ids) // ID_TYPE.itemsize + lengths_to_offsets(token_counts)[1:]
            ).tobytes()
            self.ids += ids.tobytes()

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in one call, or one at a time if the separator token is ambiguous."""
        if self.plain and PLAIN_TEXT_PATTERN.fullmatch(text := " ".join([*words, ""])):
            return self.plain.encode(text)
        ids = _encode_text(self.tokenizer, SEPARATOR.join([*words, ""]))
        is_separator = (ids == self.separator[:, None]).any(axis=0)
        if is_separator.sum() == len(words):
            return (
                ids[~is_separator],
                np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
            )
        ids_per_word = [_encode_text(self.tokenizer, word) for word in words]
        return np.concatenate(ids_per_word), np.array(
            [len(word_ids) for word_ids in ids_per_word]
        )

    def _clear(self) -> None:
        """Reset the cache to a single entry for the empty string, which has no tokens."""
        key, check = np.frombuffer(xxh3_128_digest(b""), np.int64)
        self.keys, self.slots = np.array([key]), np.zeros(1, np.int32)
        self.checks = bytearray(check.tobytes())
        self.ids, self.offsets = bytearray(), bytearray(np.zeros(2, np.int64).tobytes())


def _order_plain_words_first(words: pa.Array) -> np.ndarray:
    """Return sort indices that put plain ASCII words first, then other plain words."""
    is_plain = pc.match_substring_regex(words, f"^{PLAIN_WORD_PATTERN}$").to_numpy(
        zero_copy_only=False
    )
    return np.lexsort(
        [~pc.string_is_ascii(words).to_numpy(zero_copy_only=False), ~is_plain]
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoded,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoded.ids, ID_TYPE)


@kept_while_used
def _load_tokenizer(path: str) -> Tokenizer:
    # Disable tokenizer parallelism because each Spark task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@kept_while_used
def _get_word_cache(path: str) -> _WordCache:
    return _WordCache(_load_tokenizer(path))
