import itertools
import random
import re
from collections import defaultdict

import pytest

from citeweave.llm import decontamination, queries
from citeweave.llm.decontamination import SpacedSeedMatcher
from citeweave.llm.tables import lookup
from citeweave.sources.tables import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    uses_python_workers,
    read_sample_rows,
    with_conflicting_columns,
)


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id bigint, text string")
    )


def split_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def brute_force_overlaps(texts, items):
    starts_by_alignment = defaultdict(list)
    for (doc_id, text), (item_id, item) in itertools.product(
        enumerate(texts), enumerate(items)
    ):
        text, item = split_words(text), split_words(item)
        for doc_pos, item_pos in itertools.product(
            range(len(text) - 12), range(len(item) - 12)
        ):
            if (
                sum(
                    a != b
                    for a, b in zip(text[doc_pos : doc_pos + 13], item[item_pos:])
                )
                <= 2
            ):
                starts_by_alignment[doc_id, item_id, doc_pos - item_pos].append(doc_pos)
    return sorted(
        (doc_id, item_id, starts[0], starts[0] - offset, starts[-1] + 13 - starts[0])
        for (doc_id, item_id, offset), starts in starts_by_alignment.items()
    )


def brute_force_matches(texts, items):
    first_match_by_window = {}
    for (doc_id, text), (item_id, item) in itertools.product(
        enumerate(texts), enumerate(items)
    ):
        text, item = split_words(text), split_words(item)
        width, max_mismatches = (
            (13, 2) if len(item) >= 13 else (len(item), int(len(item) >= 8))
        )
        positions = itertools.product(
            range(len(text) - width + 1), range(len(item) - width + 1)
        )
        for doc_pos, item_pos in positions:
            if (
                sum(
                    a != b
                    for a, b in zip(text[doc_pos : doc_pos + width], item[item_pos:])
                )
                <= max_mismatches
            ):
                first_match_by_window.setdefault(
                    (doc_id, doc_pos, width), (item_id, item_pos)
                )
    return sorted(window + match for window, match in first_match_by_window.items())


def test_matches_up_to_two_substitutions_but_not_three(spark):
    item = generate_text(1, 13).split()
    substitutions = [
        c for count in (0, 1, 2, 3) for c in itertools.combinations(range(13), count)
    ]
    texts = [
        " ".join("other" if i in c else word for i, word in enumerate(item))
        for c in substitutions
    ]
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(item))])
    report_df = SpacedSeedMatcher().report(
        documents(spark, enumerate(texts)), benchmark_df
    )
    assert [row.contaminated for row in sorted(report_df.collect())] == [
        len(c) < 3 for c in substitutions
    ]


@pytest.mark.parametrize("crowd_rows", [0, 64])
def test_short_items_match_in_full_allowing_one_substitution_from_eight_words(
    spark, crowd_rows
):
    # Synthetic items with disjoint vocabularies, quoted with up to two word substitutions.
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(1, 13)}
    texts = []
    expected = []
    for (size, item), count in itertools.product(items.items(), range(3)):
        for positions in itertools.combinations(range(size), count):
            quote = " ".join(
                "other" if i in positions else word for i, word in enumerate(item)
            )
            texts += [
                quote,
                f"{generate_text(size, 9)} {quote} {generate_text(count, 9)}",
            ]
            expected += [size if count <= (size >= 8) else 0] * 2
    benchmark_df = make_benchmark_df(
        spark, [(size, " ".join(item)) for size, item in items.items()]
    )
    report_df = SpacedSeedMatcher(crowd_rows=crowd_rows).report(
        documents(spark, enumerate(texts)), benchmark_df
    )
    assert [row.longest_overlap for row in sorted(report_df.collect())] == expected


@pytest.mark.usefixtures("cluster_paths")
def test_overlaps_match_brute_force_with_saturated_filter(spark):
    rng = random.Random(0)
    items = [generate_text(seed, 30) for seed in range(4)] + [
        " ".join(rng.choices("ab", k=20))
    ]
    texts = [" ".join(rng.choices("ab", k=40)) for _ in range(5)] + [items[0]] * 15
    for seed in range(100, 130):
        noisy_words = [
            w if rng.random() < 0.85 else "other" for w in rng.choice(items).split()
        ]
        texts.append(
            f"{generate_text(seed, seed % 7)} {' - '.join(noisy_words[seed % 5 :]).upper()}"
        )
    overlaps_df = SpacedSeedMatcher(filter_slots=2).overlaps(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, enumerate(items))
    )
    assert sorted(overlaps_df.collect()) == brute_force_overlaps(texts, items)


@pytest.mark.usefixtures("cluster_paths")
@pytest.mark.parametrize("crowd_rows", [0, 3, 10**6])
def test_windows_map_to_first_matching_item_regardless_of_seed_skew(spark, crowd_rows):
    rng = random.Random(1)
    template = generate_text(20, 11)
    items = [f"{template} {generate_text(seed, seed % 6)}" for seed in range(31, 40)]
    items += [" ".join(rng.choices("ab", k=size)) for size in (8, 12, 13, 20, 3, 7)]
    texts = [" ".join(rng.choices("ab", k=40)) for _ in range(5)] + items
    for seed in range(100, 130):
        noisy_words = [
            w if rng.random() < 0.85 else "other" for w in rng.choice(items).split()
        ]
        texts.append(
            f"{generate_text(seed, seed % 4)} {' '.join(noisy_words)} {generate_text(seed, seed % 3)}"
        )
    matches_df = SpacedSeedMatcher(crowd_rows=crowd_rows).matches(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, enumerate(items))
    )
    assert sorted(matches_df.collect()) == brute_force_matches(texts, items)


def test_shared_template_does_not_cause_join_explosion(spark, monkeypatch):
    template = generate_text(21, 15)
    join_row_counts = []

    def counting_lookup(*args):
        joined_df = lookup(*args)
        join_row_counts[-1] += joined_df.count()
        return joined_df

    monkeypatch.setattr(decontamination, "lookup", counting_lookup)
    for count in (100, 200):
        join_row_counts.append(0)
        rows = [
            (i, f"{template} {generate_text(1000 + i, 6)}") for i in range(2 * count)
        ]
        docs_df = documents(spark, rows[:count])
        benchmark_df = make_benchmark_df(spark, rows[count:])
        assert (
            SpacedSeedMatcher()
            .report(docs_df, benchmark_df)
            .filter("contaminated")
            .count()
            == count
        )
    assert join_row_counts[1] < 2.5 * join_row_counts[0]


def test_flags_sample_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        " ".join(split_words(text))
        for (text,) in read_sample_rows(medium_dir, "benchmark", "text")
    ]
    rows = read_sample_rows(medium_dir, "documents", "doc_id", "text")
    normalized_texts = {doc_id: " ".join(split_words(text)) for doc_id, text in rows}
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in normalized_texts.items()
    }
    report_df = queries.benchmark_contamination(spark, medium_dir)
    assert dict(report_df.select("doc_id", "contaminated").collect()) == expected
    assert any(expected.values()) and not uses_python_workers(report_df)


def test_handles_edge_case_rows_and_short_items(spark):
    item = generate_text(11, 20)
    short_item = generate_text(12, 9)
    tiny_item = generate_text(13, 7)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (2, item),
            (1, item),
            (1, item),
            (None, short_item),
            (3, tiny_item),
            (4, None),
            (5, ""),
        ],
    )
    contaminated_docs = [
        (1, f"{LONG_TEXT} {item}"),
        (2, f"So {short_item}"),
        (2, "clean"),
        (None, item),
    ]
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, *contaminated_docs, (3, tiny_item), (4, f"x{short_item}")],
    )
    matcher = SpacedSeedMatcher()
    overlaps = matcher.overlaps(docs_df, benchmark_df).orderBy("doc_id").collect()
    assert overlaps[:3] == [
        (None, 1, 0, 0, 20),
        (1, 1, 150_000, 0, 20),
        (2, None, 1, 0, 9),
    ]
    assert overlaps[3:] == [(3, 3, 0, 0, 7), (4, None, 0, 0, 9)]
    filtered_df = matcher.remove_contaminated(docs_df, benchmark_df)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.count() == len(EDGE_CASE_ROWS) + 1
    )


def test_handles_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        SpacedSeedMatcher()
        .report(documents(spark, []), make_benchmark_df(spark, rows))
        .collect()
        == []
    )
    report_df = SpacedSeedMatcher().report(
        documents(spark, rows), make_benchmark_df(spark, [])
    )
    assert report_df.collect() == [(1, False, 0, 0)]


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="no mask finds"):
        SpacedSeedMatcher(masks=("111111",))
