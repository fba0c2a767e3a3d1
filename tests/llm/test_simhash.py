import itertools
import random
import re
import string

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from citeweave.llm import buckets, queries
from citeweave.llm.simhash import SimHash
from citeweave.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    components,
    documents,
    generate_text,
    read_sample_rows,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force_groups(fingerprints, distance=3):
    pairs = itertools.combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]
    return components(fingerprints, edges)


def generate_near_duplicate_chain(seed, count):
    """Yield texts that each differ from the previous one by one word, forming a long chain."""
    rng = random.Random(seed)
    words = generate_text(seed, 400).split()
    for _ in range(count):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
        yield " ".join(words)


def test_sample_documents_match_brute_force(spark, medium_dir):
    rows = read_sample_rows(medium_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    expected = brute_force_groups(fingerprints)
    assert len(set(expected.values())) < len(fingerprints)
    assert sorted(queries.simhash_duplicates(spark, medium_dir).collect()) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", group, doc_id == group)
        for doc_id, group in expected.items()
    )


@pytest.mark.usefixtures("cluster_paths")
@pytest.mark.parametrize(("distance", "blocks"), [(3, 6), (5, 6)])
def test_chains_and_skewed_buckets_match_brute_force(spark, distance, blocks):
    texts = [
        *generate_near_duplicate_chain(1, 120),
        *generate_near_duplicate_chain(2, 40),
        *[generate_text(3, 30)] * 80,
    ]
    random.Random(0).shuffle(texts)
    simhash = SimHash(max_distance=distance, blocks=blocks, part_rows=3)
    groups_df = simhash.groups(documents(spark, enumerate(texts))).select(
        "doc_id", "component_id"
    )
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    assert dict(groups_df.collect()) == brute_force_groups(fingerprints, distance)


def generate_sparse_fingerprints(count, num_high_bits, num_set_bits):
    """Return distinct fingerprints, each with ``num_set_bits`` of its top ``num_high_bits`` set."""
    rng, fingerprints = random.Random(0), set()
    while len(fingerprints) < count:
        fingerprints.add(
            sum(
                1 << bit
                for bit in rng.sample(range(64 - num_high_bits, 64), num_set_bits)
            )
        )
    return sorted(fingerprints)


def make_fingerprint_df(spark, fingerprints):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return create_local_df(spark, enumerate(signed), "id bigint, fingerprint bigint")


@pytest.mark.parametrize(("distance", "max_parts"), [(3, 0), (3, 2), (2, 1)])
def test_bit_flipping_in_skewed_buckets_matches_brute_force(spark, distance, max_parts):
    fingerprints = [
        *generate_sparse_fingerprints(70, 30, 4),
        *generate_sparse_fingerprints(70, 30, 5),
    ]
    simhash = SimHash(max_distance=distance, part_rows=4, max_parts=max_parts)
    edges = simhash.links(make_fingerprint_df(spark, fingerprints)).collect()
    if max_parts == 0:
        assert all(
            (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
            for a, b in edges
        )
    expected = brute_force_groups(dict(enumerate(fingerprints)), distance)
    assert (
        components(range(140), edges) == expected
        and 1 < len(set(expected.values())) < 140
    )


def test_bucket_exceeding_max_parts_is_not_tiled(spark, monkeypatch):
    tiled_rows = []
    original_map_tiles = buckets.map_tiles

    def spy_map_tiles(members_df, *args):
        tiled_rows.extend(members_df.collect())
        return original_map_tiles(members_df, *args)

    monkeypatch.setattr(buckets, "map_tiles", spy_map_tiles)
    texts = [
        *generate_near_duplicate_chain(1, 120),
        *generate_near_duplicate_chain(2, 6),
    ]
    groups_df = SimHash(part_rows=3, max_parts=2).groups(
        documents(spark, enumerate(texts))
    )
    expected = brute_force_groups(dict(enumerate(map(fingerprint, texts))), 3)
    assert dict(groups_df.select("doc_id", "component_id").collect()) == expected
    assert max(row.partners for row in tiled_rows) == 2


def test_groups_handles_edge_case_rows(spark):
    rows_by_id = {
        row.doc_id: row
        for row in SimHash().groups(documents(spark, EDGE_CASE_ROWS)).collect()
    }
    assert rows_by_id.keys() == {doc_id for doc_id, _ in EDGE_CASE_ROWS} - {None}
    for doc_id, row in rows_by_id.items():
        fingerprints = np.array(
            [fingerprint(text) for key, text in EDGE_CASE_ROWS if key == doc_id],
            np.uint64,
        )
        assert (row.fingerprint, row.n_rows) == (
            fingerprints.view(np.int64).min(),
            len(fingerprints),
        )
        assert row.component_id == (9001 if doc_id in (9002, 9003) else doc_id)


def test_deduplicate_keeps_one_full_row_per_group(spark):
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (7, generate_text(7, 80)), (5, generate_text(7, 80).upper())],
    )
    deduplicated_df = SimHash().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    ids = sorted((row.doc_id for row in deduplicated_df.collect()), key=str)
    assert ids == sorted(
        [None, None, 5, 9001, 9004, 9005, 9006, -(2**63), 2**63 - 1], key=str
    )


def test_empty_input_returns_no_groups(spark):
    assert SimHash().groups(documents(spark, [])).collect() == []


def test_skewed_bucket_is_split_into_small_tiles(spark):
    def select_tile_ids(tiles):
        yield tiles.select(["tile"])

    members_df = spark.range(2_000).selectExpr("id", "id * 0 AS bucket")
    tiles_df = buckets.map_tiles(
        buckets.find_candidate_buckets(members_df, 100), select_tile_ids, "tile bigint"
    )
    sizes = [size for _, size in tiles_df.groupBy("tile").count().collect()]
    assert len(sizes) == 20 * 21 // 2 and max(sizes) < 300


def test_blocks_must_exceed_max_distance():
    with pytest.raises(ValueError, match="blocks"):
        SimHash(max_distance=4, blocks=4)
