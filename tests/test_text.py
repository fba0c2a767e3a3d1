import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import NGram, StopWordsRemover

from citeweave.functions import multisets, text
from citeweave.sources.tables import create_local_df

TEXT_STRATEGY = st.text("ab AB,.\t\né𝒩", max_size=30)


def apply(spark, function, value, data_type="string"):
    return (
        create_local_df(spark, [(value,)], f"x {data_type}")
        .select(function("x"))
        .first()[0]
    )


def compare(spark, text_pairs):
    encoded_df = create_local_df(spark, text_pairs, "a string, b string").select(
        *(
            multisets.encode_multiset(text.word_tokens(side)).alias(f"tokens_{side}")
            for side in "ab"
        ),
        *(multisets.encode_character_counts(side).alias(side) for side in "ab"),
    )
    return encoded_df.select(
        multisets.multiset_intersection_size("tokens_a", "tokens_b"),
        multisets.character_jaccard("a", "b"),
    ).collect()


@pytest.mark.parametrize(
    ("function", "value", "expected"),
    [
        (text.word_tokens, " a  b\x0b\tc ", ["", "a", "b", "c", ""]),
        (text.word_tokens, "a\xa0b", ["a\xa0b"]),
        (text.word_tokens, "", [""]),
        (text.word_tokens, None, []),
        (text.author_tokens, "A, B,", ["A", " B", ""]),
        (text.author_names, " Ann ,,BOB, ", ["ann", "bob"]),
        (
            text.terms,
            "The Graph's x1-y, graph; 圖論",
            ["graph", "x1", "y", "graph", "圖論"],
        ),
        (text.terms, None, []),
    ],
)
def test_tokenisers(spark, function, value, expected):
    assert apply(spark, function, value) == expected


def test_stop_words_match_mllib(spark):
    assert list(text.STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_stop_word_removal_matches_whole_tokens_only(spark):
    tokens = ["The", "Graph", "of", "the,", "", " and"]
    filtered_tokens = apply(spark, text.without_stop_words, tokens, "array<string>")
    assert filtered_tokens == ["Graph", "the,", "", " and"]


@pytest.mark.parametrize("n", [1, 2, 3])
def test_ngrams_match_mllib(spark, n):
    tokens_df = create_local_df(
        spark, [([],), (["a"],), (["a", "", "b", "a"],)], "x array<string>"
    )
    ngrams_df = NGram(n=n, inputCol="x", outputCol="expected").transform(tokens_df)
    for actual, expected in ngrams_df.select(text.ngrams("x", n), "expected").collect():
        assert actual == expected


def test_character_jaccard_counts_repeated_characters(spark):
    results = compare(spark, [("context", "contact"), ("", "a"), (None, "a")])
    assert [jaccard for _, jaccard in results] == [5 / 9, None, None]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), min_size=40, max_size=40))
def test_overlap_and_jaccard_match_python_counter(spark, text_pairs):
    for (a, b), (overlap, jaccard) in zip(
        text_pairs, compare(spark, text_pairs), strict=True
    ):
        tokens_a, tokens_b = (
            Counter(re.split(text.WHITESPACE_PATTERN, side)) for side in (a, b)
        )
        assert overlap == (tokens_a & tokens_b).total()
        intersection = Counter(a) & Counter(b)
        union = Counter(a) | Counter(b)
        assert jaccard == (intersection.total() / union.total() if a and b else None)


def test_long_texts_are_not_truncated(spark):
    long_text = " ".join(f"W{i % 5_000}" for i in range(100_000)) + " end"
    ((overlap, jaccard),) = compare(spark, [(long_text, "W7 W7 end")])
    assert (overlap, jaccard) == (3, 9 / len(long_text))
