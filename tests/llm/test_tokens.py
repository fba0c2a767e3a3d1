"""Test encoding, grammar compression, token storage and packing against a reference tokenizer."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from citeweave.llm import queries, tokens
from citeweave.llm.batches import TokenizedTexts
from citeweave.llm.grammar import MIN_PAIR_FREQUENCY, Grammar, _sort_with_indices
from citeweave.llm.packing import SequencePacker
from citeweave.llm.token_shards import TokenStore
from citeweave.llm.tokens import TextEncoder, resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    decode_token_ids,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "\t",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    "\u0301",
    "'s",
    "Σ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(
        resolve_vocabulary_path(queries.VOCABULARY_FILE), end_id=2, by_word=True
    )


@pytest.fixture(scope="module")
def plain_ids(encoder):
    tokenizer = Tokenizer.from_file(encoder.path)
    return lambda text, end=2: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end,
    ]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=5)), min_size=1
    )
)
def test_encoding_by_word_matches_reference_tokenizer(
    encoder, plain_ids, fragment_lists
):
    texts = ["".join(fragments) for fragments in fragment_lists]
    ids, lengths = encoder.encode(pa.array(texts))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == [plain_ids(text) for text in texts]


def test_words_containing_separator_encode_correctly(encoder, plain_ids):
    text = f"before{tokens.SEPARATOR}after inside{tokens.SEPARATOR.strip()}word"
    assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_encoding_is_correct_after_full_word_cache_resets(
    encoder, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "MAX_CACHE_BYTES", 500)
    for text in (generate_text(seed % 2, 50) for seed in range(4)):
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_cached_words_are_not_reencoded(encoder, plain_ids, monkeypatch):
    cache = tokens._WordCache(Tokenizer.from_file(encoder.path))
    encoded_words = []
    original_encode = cache._encode_words
    monkeypatch.setattr(
        cache,
        "_encode_words",
        lambda words: encoded_words.extend(words) or original_encode(words),
    )
    texts = [generate_text(seed % 5, 2_000) for seed in range(8)]
    for text in texts:
        assert (
            cache.encode(TokenizedTexts.split(pa.array([text])))[0].tolist()
            == plain_ids(text)[:-1]
        )
    assert sorted(encoded_words) == sorted(
        {word for text in texts for word in text.split()}
    )


def test_word_cache_handles_partial_hash_collisions(encoder, plain_ids, monkeypatch):
    original_digest = tokens.xxh3_128_digest
    monkeypatch.setattr(
        tokens, "xxh3_128_digest", lambda word: bytes(8) + original_digest(word)[8:]
    )
    cache = tokens._WordCache(Tokenizer.from_file(encoder.path))
    for text in (generate_text(seed % 2, 50) for seed in range(4)):
        assert (
            cache.encode(TokenizedTexts.split(pa.array([text])))[0].tolist()
            == plain_ids(text)[:-1]
        )


def test_whitespace_preserving_vocabulary_requires_whole_text_encoding():
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(path, end_id=0, by_word=True)
    ids, _ = TextEncoder(path, end_id=0).encode(pa.array([" a  b\n"]))
    assert Tokenizer.from_file(path).decode(ids[:-1].tolist()) == " a  b\n"


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 7, 70_000]), max_size=40),
    st.integers(1, 30),
    st.data(),
)
def test_grammar_round_trips_any_range(pattern, repeats, data):
    ids = np.array(pattern * repeats, "<u4")
    grammar = Grammar.from_bytes(Grammar.compress(ids).to_bytes())
    start, stop = (data.draw(st.integers(0, len(ids) + 1)) for _ in range(2))
    assert grammar.decode().tolist() == ids.tolist()
    assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()


def test_repeats_and_runs_compress_to_nested_rules():
    passage = np.random.default_rng(0).integers(0, 50_000, 500)
    for ids in (np.tile(passage, 200), np.full(100_000, 3)):
        grammar = Grammar.compress(ids)
        assert len(grammar.sequence) + len(grammar.rules) < len(ids) / 50
        child_length_sums = grammar.lengths[grammar.rules].reshape(-1, 2).sum(axis=1)
        assert (grammar.lengths[len(grammar.alphabet) :] == child_length_sums).all()


def test_repeated_passage_compresses_to_one_symbol_in_mostly_unique_input():
    passage = np.arange(500)
    fillers = np.split(np.arange(500, 100_500), 4)
    ids = np.concatenate([part for filler in fillers for part in (passage, filler)])
    grammar = Grammar.compress(ids)
    assert len(grammar.sequence) == 100_000 + 4
    assert grammar.decode().tolist() == ids.tolist()


@settings(deadline=None, database=None)
@given(st.integers(0, 10**6), st.integers(1, 12), st.integers(0, 3_000))
def test_compression_leaves_no_frequent_pairs(seed, alphabet_size, length):
    ids = np.random.default_rng(seed).integers(0, alphabet_size, length)
    grammar = Grammar.compress(ids)
    pair_counts = Counter()
    last_end = {}
    for i, pair in enumerate(itertools.pairwise(grammar.sequence.tolist())):
        if last_end.get(pair) != i:
            pair_counts[pair], last_end[pair] = pair_counts[pair] + 1, i + 1
    assert max(pair_counts.values(), default=0) < MIN_PAIR_FREQUENCY
    assert grammar.decode().tolist() == ids.tolist()


def test_sort_handles_keys_too_wide_to_bit_pack():
    keys, indices = _sort_with_indices(np.array([2**62, 5, 2**61]), 2**62 + 1)
    assert (keys.tolist(), indices.tolist()) == ([5, 2**61, 2**62], [1, 2, 0])


def test_sample_documents_are_read_back_in_order(spark, medium_dir, plain_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_rows(medium_dir, "documents", "doc_id", "text")
    ):
        ids = plain_ids(text)
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert sorted(queries.token_shards(spark, medium_dir).collect()) == expected


@pytest.mark.usefixtures("cluster_paths")
def test_token_store_supports_random_access_with_edge_case_rows(
    spark, tmp_path, encoder, plain_ids
):
    rows = [
        *EDGE_CASE_ROWS,
        *((3 * i, generate_text(i, 30)) for i in range(200, 0, -1)),
    ]
    store = TokenStore.write(
        documents(spark, rows), str(tmp_path), encoder, shard_tokens=500
    )
    stored_rows = store.documents().orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(r[0] for r in rows if r[0]),
    ]
    expected_starts = itertools.accumulate(
        (row.n_tokens for row in stored_rows[:-1]), initial=0
    )
    assert [row.start for row in stored_rows] == list(expected_starts)
    assert Counter(
        (row.doc_id, *decode_token_ids(row.ids)) for row in stored_rows
    ) == Counter((doc_id, *plain_ids(text)) for doc_id, text in rows)
    for low, high in [(100, 170), (33, 33), (34, 35), (-(2**63), 3)]:
        expected = [row for row in stored_rows[2:] if low <= row.doc_id <= high]
        assert store.documents((low, high)).orderBy("start").collect() == expected
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(documents(spark, []), str(tmp_path), encoder)


def test_store_and_packer_handle_empty_input(spark, tmp_path, encoder):
    empty_df = documents(spark, [])
    assert (
        TokenStore.write(empty_df, str(tmp_path), encoder).documents().collect() == []
    )
    assert SequencePacker().pack(empty_df, encoder).collect() == []


def assert_contiguous_packing(segments, capacity):
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert (
            segment.offset == sequence_lengths[segment.sequence_id]
            and segment.length > 0
        )
        sequence_lengths[segment.sequence_id] += segment.length
    assert max(sequence_lengths.values()) <= capacity
    return sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


def test_sample_documents_are_fully_packed_with_little_padding(
    spark, medium_dir, plain_ids
):
    rows = read_sample_rows(medium_dir, "documents", "doc_id", "text")
    ids_by_doc = {doc_id: plain_ids(text, end=1) for doc_id, text in rows}
    packed_df = queries.packed_sequences(spark, medium_dir)
    segments = sorted(packed_df.collect())
    packed_counts = Counter()
    for segment in segments:
        token_ids = ids_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == checksum(
            token_ids[segment.start : segment.start + segment.length]
        )
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert assert_contiguous_packing(
        segments, 2048
    ) > 0.99 and "Exchange" not in get_physical_plan(packed_df)


def test_segments_are_placed_longest_first_in_lowest_cost_sequence_that_fits():
    packer = SequencePacker(capacity=100, attention_scale=20)
    rng = random.Random(0)
    lengths = [rng.choice([2, 3, 10, 30, 30, 60, 99]) for _ in range(300)]
    sequences = [[] for _ in range(-(-sum(lengths) // 100))]
    expected = []
    for doc_index in sorted(range(300), key=lambda doc_index: -lengths[doc_index]):
        candidates = [
            s
            for s, segment_lengths in enumerate(sequences)
            if sum(segment_lengths) + lengths[doc_index] <= 100
        ]
        if candidates:
            best = min(
                candidates,
                key=lambda s: packer.cost(np.array([0, *sequences[s]])).cumsum()[-1],
            )
            expected.append(
                [doc_index, 0, lengths[doc_index], best, sum(sequences[best])]
            )
            sequences[best].append(lengths[doc_index])
    placements = packer.place(lengths).tolist()
    assert len(expected) > 280 and all(segment in placements for segment in expected)


@pytest.mark.usefixtures("cluster_paths")
def test_edge_case_rows_are_packed_into_padded_sequences(spark, encoder, plain_ids):
    rows = [*EDGE_CASE_ROWS, *((i, generate_text(i % 5, 12)) for i in range(150))]
    packer = SequencePacker(capacity=100, pool_tokens=1_000)
    segments_df = packer.pack(documents(spark, rows), encoder)
    assert_contiguous_packing(segments_df.collect(), 100)
    token_counts = Counter()
    for sequence in packer.sequences(segments_df, pad_id=70_000).collect():
        ids = decode_token_ids(sequence.ids)
        num_tokens = sum(sequence.lengths)
        assert ids[num_tokens:] == [70_000] * (100 - num_tokens)
        token_counts.update(ids[:num_tokens])
    assert token_counts == Counter(
        token for _, text in rows for token in plain_ids(text)
    )
