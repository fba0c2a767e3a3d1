"""Test the set operators against brute force, with hubs, duplicates and skewed set sizes."""

import itertools
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from citeweave.functions.minhash import LshBanding
from citeweave.operators import similarity_join
from citeweave.operators.sets import PackedSets
from citeweave.operators.similarity_keys import minhash_keys
from citeweave.plans import unsupervised
from citeweave.runtime import settings
from citeweave.runtime.skew import HotKeys
from citeweave.sources.tables import CANDIDATE_PAIRS_SCHEMA, create_local_df
from tests.support import run_reference_sql, rows_of, session_settings


def entries(spark, sets):
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    return create_local_df(spark, rows, "id bigint, member bigint")


def generate_random_sets(seed, count, max_size, vocabulary):
    """Generate sets of Zipf-distributed members, each followed by a perturbed copy."""
    rng = random.Random(seed)
    members = [rng.getrandbits(64) - 2**63 for _ in range(vocabulary)]
    weights = [1 / rank for rank in range(1, vocabulary + 1)]
    sets = {}
    for set_id in range(0, count, 2):
        sets[set_id] = set(rng.choices(members, weights, k=rng.randint(1, max_size)))
        sampled = {member for member in sets[set_id] if rng.random() < 0.75}
        sets[set_id + 1] = sampled | set(rng.choices(members, k=1 + len(sampled) // 3))
    return sets


def brute_force_similar_pairs(sets, threshold, min_size):
    eligible_ids = sorted(
        set_id for set_id, members in sets.items() if len(members) >= min_size
    )
    scored_pairs = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(eligible_ids, 2)
    )
    return {pair for pair in scored_pairs if pair[2] >= threshold}


def test_large_set_is_split_into_bounded_chunks(spark):
    df = spark.range(20_000).selectExpr("if(id < 19000, 0, id) AS id", "id AS member")
    packed = PackedSets.pack(df)
    unioned = PackedSets.unite(df.selectExpr("id", "array(member, 1L) AS members"))
    for sets in (packed, unioned):
        max_chunk_size = sets.chunks.agg(F.max(F.size("members"))).first()[0]
        assert max_chunk_size < 2 * settings.get_chunk_size(spark)
        assert sets.entries.filter("id = 0").count() == 19_000


@pytest.mark.usefixtures("tight_limits")
def test_shared_member_weights_map_to_correct_endpoint(spark):
    sizes = {0: 40, 1: 25, 2: 6, 3: 2}
    weights = {
        i: {member: 100 * i + member for member in range(n)} for i, n in sizes.items()
    }
    rows = [(i, *entry) for i, members in weights.items() for entry in members.items()]
    sets = PackedSets.pack(
        create_local_df(spark, rows, "id bigint, member bigint, weight bigint")
    )
    pairs = create_local_df(
        spark, itertools.product([*sizes, 9], repeat=2), CANDIDATE_PAIRS_SCHEMA
    )
    assert sorted(sets.list_shared(pairs, HotKeys({0: 5, 2: 5})).collect()) == [
        (a, b, member, weights[a][member], weights[b][member])
        for a, b in itertools.product(sizes, repeat=2)
        for member in range(min(sizes[a], sizes[b]))
    ]


def generate_skewed_citations(spark, num_papers):
    """Generate a graph where all papers cite two hubs and 1% also cite the next 300 papers."""
    cited = (
        "concat(array(-1L, -2L), if(id % 100 = 0, sequence(id + 1, id + 300), array()))"
    )
    links = spark.range(num_papers).selectExpr("id AS src", f"explode({cited}) AS dst")
    arcs = links.selectExpr("stack(2, src, dst, dst, src) AS (id, member)")
    return arcs, arcs


def generate_common_word_titles(spark, num_papers):
    """Generate titles with 14 or 15 of 15 common words, plus a rare word shared by a few titles."""
    words = (
        "array_append(filter(sequence(-15L, -1L), word -> word <> -(id % 3)), id div 4)"
    )
    return spark.range(num_papers).selectExpr("id", f"explode({words}) AS member"), None


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize(
    ("threshold", "min_size", "key_width"), [(0.3, 1, 2), (0.6, 3, 3)]
)
def test_exact_similarity_join_matches_brute_force(
    spark, threshold, min_size, key_width
):
    sets = generate_random_sets(3, count=160, max_size=70, vocabulary=150)
    for set_id in range(200, 200 + 2 * (similarity_join.MAX_UNGROUPED_DUPLICATES + 2)):
        sets[set_id] = {1, 2, 3, 4, 5 + set_id % 2}
    packed = PackedSets.pack(entries(spark, sets))
    actual = similarity_join.find_similar_sets(packed, threshold, min_size, key_width)
    assert sorted(actual.collect()) == sorted(
        brute_force_similar_pairs(sets, threshold, min_size)
    )


def test_minhash_has_high_recall_across_sharded_and_unsharded_sets(spark):
    sets = generate_random_sets(5, count=300, max_size=120, vocabulary=5_000)
    with session_settings(spark, {settings.CHUNK_SIZE_CONF: "40"}):
        packed = PackedSets.pack(entries(spark, sets))
        actual = rows_of(similarity_join.find_similar_sets_approx(packed, 0.5, 10))
    expected = brute_force_similar_pairs(sets, 0.5, 10)
    assert (
        set(actual) <= expected
        and actual.total() == len(actual) >= 0.9 * len(expected) > 50
    )


def test_boilerplate_does_not_skew_lsh_buckets_or_reduce_recall(spark):
    rng = random.Random(2)
    boilerplate = {rng.getrandbits(63) for _ in range(24)}
    sets = {
        i: boilerplate | {rng.getrandbits(63) for _ in range(16)} for i in range(1_500)
    }
    for i in range(100):
        sets[-1 - i] = set(rng.sample(sorted(sets[i]), 34))
    packed = PackedSets.pack(entries(spark, sets))

    keys = minhash_keys(
        packed, packed.summaries.drop("content"), Fraction(1, 2), 3, recall=0.97
    )
    max_bucket_size = (
        keys.filter("as_smaller").groupBy("key").count().agg(F.max("count")).first()[0]
    )
    assert max_bucket_size < 2 * settings.get_chunk_size(spark)
    actual = similarity_join.find_similar_sets_approx(packed, 0.5, 10)
    assert sorted(actual.collect()) == sorted(brute_force_similar_pairs(sets, 0.5, 10))


def test_larger_band_width_uses_more_bands_to_preserve_recall():
    narrow, wide = (LshBanding.choose(width, 0.5, 0.97) for width in (3, 7))
    assert narrow.bands < wide.bands
    for banding in (narrow, wide):
        assert 1 - (1 - 0.5**banding.width) ** banding.bands >= 0.97


@pytest.mark.parametrize(
    ("folder", "options"),
    [("medium_dir", {}), ("awkward_dir", {}), ("medium_dir", {"band_width": 7})],
)
def test_approx_similar_abstracts_have_high_recall(spark, request, folder, options):
    folder = request.getfixturevalue(folder)
    actual = rows_of(
        unsupervised.approx_similar_abstract_links(spark, folder, **options)
    )
    expected = set(
        run_reference_sql(folder, "all_similar_abstracts").itertuples(index=False)
    )
    assert (
        set(actual) <= expected
        and actual.total() == len(actual) >= 0.9 * len(expected) > 0
    )
