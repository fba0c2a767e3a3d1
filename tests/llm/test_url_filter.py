"""Tests for URL filtering and rule mining. All URLs in this file are synthetic."""

import itertools
import random
import re
from collections import Counter

import pytest

from citeweave.llm import queries
from citeweave.llm.url_filter import RuleMiner, classify_urls
from citeweave.sources.tables import create_local_df
from tests.llm.support import (
    uses_python_workers,
    read_sample_rows,
    with_conflicting_columns,
)

SITES_SCHEMA = "host string, path string, verdict string"


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, url string")
    )


def make_labeled_urls_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "url string, verdict string")
    )


def expected_site_verdict(url, site_rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(site + prefix), site + prefix, verdict)
        for site, prefix, verdict in site_rules
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def generate_shop_urls(seed, count):
    """Yield labeled URLs where "cheap pills" and "free casino" are spam, but no word alone is."""
    rng = random.Random(seed)
    for number in range(count):
        host_word = rng.choice(["cheap", "free", "city"])
        path_word = rng.choice(["pills", "casino", "news"])
        is_spam = (host_word, path_word) in [("cheap", "pills"), ("free", "casino")]
        yield f"http://{host_word}.test/{path_word}/{seed}x{number}", (
            "block" if is_spam else "allow"
        )


def test_sample_page_verdicts_match_site_rules(spark, medium_dir):
    site_rules = spark.sql(queries.SITE_RULES_SQL).collect()
    result_df = queries.url_verdicts(spark, medium_dir)
    urls = sorted(read_sample_rows(medium_dir, "pages", "page_id", "url"))
    for row, (page_id, url) in zip(sorted(result_df.collect()), urls, strict=True):
        *expected_fields, verdict = expected_site_verdict(url, site_rules)
        assert row[:4] == (page_id, *expected_fields) and row.verdict in (
            "allow",
            "block",
        )
        assert row.verdict == verdict or (row.rule is None and row.confidence >= 0.9)
    assert not uses_python_workers(result_df)


def test_unlisted_mirrors_do_not_lower_confidence_of_mined_block_rules(spark, tmp_path):
    expected_by_site = {
        "shop.example.com/en/casino": ("example.com/en/", "block"),
        "www.example.com/en/news": ("www.example.com/en/", "allow"),
        "mirror.test/en/casino": (None, "block"),
        "mirror.test/en/news": (None, "allow"),
    }
    urls = [
        f"http://{site}/{number}" for site in expected_by_site for number in range(20)
    ]
    pages_df = make_pages_df(spark, enumerate(urls)).selectExpr(
        "page_id", "url", "'' AS html"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    actual = sorted(queries.url_verdicts(spark, str(tmp_path)).collect())
    expected = [outcome for outcome in expected_by_site.values() for _ in range(20)]
    assert [(row.rule, row.verdict) for row in actual] == expected


def test_classifies_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "a://com",
        "a://com/",
        "a://xcom/",
        "a://x.com:80/",
    ]
    urls += [
        "a://WWW.Example.COM/en/x?y#z",
        "a://a.www.example.com/en/",
        "a://example.com/EN/",
    ]
    urls += ["a://É.example.com/en/", "a://example.com/en", "a://x.net?b://y.net/es/"]
    urls += ["a://.net/fr/", "a://x.net#/es/", "a\n://x\n.net/es/\n"]
    urls += ["a://" + "x." * 50_000 + "net/es" + "/y" * 50_000]
    rows = [*enumerate(urls), (None, urls[5]), (0, urls[5])]
    site_rules_df = spark.sql(queries.SITE_RULES_SQL)
    actual = classify_urls(make_pages_df(spark, rows * 2), site_rules_df).collect()
    site_rules = site_rules_df.collect()
    assert Counter(row[:6] for row in actual) == Counter(
        (page_id, url, *expected_site_verdict(url, site_rules)) for page_id, url in rows
    )


def test_handles_edge_case_site_rules(spark):
    site_rules = [
        ("A.test", None, "block"),
        ("b.test", "/ad", "block"),
        ("b.test", "/ad", "allow"),
    ]
    site_rules += [(None, "/", "block"), ("", "", "block"), ("c.test", "/", None)]
    urls = ["x://a.test", "x://b.test/ads/1", "x://b.test/a", "x://c.test/", None]
    result_df = classify_urls(
        make_pages_df(spark, enumerate(urls)),
        create_local_df(spark, site_rules, SITES_SCHEMA),
    )
    verdicts = [
        (row.rule, row.verdict) for row in result_df.orderBy("page_id").collect()
    ]
    assert verdicts == [
        ("a.test", "block"),
        ("b.test/ad", "block"),
        *[(None, "allow")] * 3,
    ]


@pytest.mark.usefixtures("cluster_paths")
@pytest.mark.parametrize("basket_tokens", [12, 2])
def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark, basket_tokens):
    labeled_urls = [*generate_shop_urls(0, 300), ("http://cheap.test/pills/", "allow")]
    noise = [(None, None), ("http://city.test/", "maybe"), *[labeled_urls[0]] * 200]
    mined_rules_df = RuleMiner(basket_tokens=basket_tokens).mine(
        make_labeled_urls_df(spark, labeled_urls + noise)
    )

    rule_counts = Counter()
    antecedent_counts = Counter()
    for url, verdict in labeled_urls:
        host_word, path_word = re.match(r"http://(\w+)\.test/(\w+)", url).groups()
        tokens = sorted([f"host:{host_word}", "host:test", f"path:{path_word}"])
        for antecedent in (
            c for size in (1, 2, 3) for c in itertools.combinations(tokens, size)
        ):
            rule_counts[antecedent, verdict] += 1
            antecedent_counts[antecedent] += 1
    strong_rules = {
        rule: n
        for rule, n in rule_counts.items()
        if n >= 5 and n / antecedent_counts[rule[0]] >= 0.9
    }
    assert {
        (tuple(r.needs), r.verdict): (r.support, r.confidence)
        for r in mined_rules_df.collect()
    } == {
        (antecedent, verdict): (n, n / antecedent_counts[antecedent])
        for (antecedent, verdict), n in strong_rules.items()
        if not any(
            set(other) < set(antecedent) and verdict == other_verdict
            for other, other_verdict in strong_rules
        )
    }

    unseen_urls = dict(generate_shop_urls(1, 100)) | {
        "http://free.test/casino/licensed": "allow"
    }
    site_rules_df = create_local_df(
        spark, [("free.test", "/casino/licensed", "allow")], SITES_SCHEMA
    )
    result_df = classify_urls(
        make_pages_df(spark, enumerate(unseen_urls)),
        site_rules_df,
        mined_rules_df,
        default="unknown",
    )
    assert dict(result_df.select("url", "verdict").collect()) == unseen_urls


def test_frequent_url_with_many_tokens_does_not_cause_itemset_explosion(spark):
    template = "http://spam.test/" + "/".join(f"w{i}" for i in range(60))
    labeled_urls = [(f"{template}?n={i}", "block") for i in range(50)] + list(
        generate_shop_urls(2, 100)
    )
    mined_rules_df = RuleMiner().mine(make_labeled_urls_df(spark, labeled_urls))
    result_df = classify_urls(
        make_pages_df(spark, [(1, template)]),
        create_local_df(spark, [], SITES_SCHEMA),
        mined_rules_df,
    )
    assert result_df.first().verdict == "block"


def test_mines_rules_with_support_split_across_long_and_short_urls(spark):
    # No single token is predictive: the verdict depends on whether the two digits match.
    filler = "/".join(f"w{i}" for i in range(13))
    labeled_urls = []
    for first, second, number in itertools.product(range(2), range(2), range(5)):
        path = filler if number <= 2 * first + second else ""
        url = f"http://x.test/a{first}/b{second}/{path}?{first}{second}{number}"
        labeled_urls.append((url, "block" if first == second else "allow"))
    mined_rules = RuleMiner().mine(make_labeled_urls_df(spark, labeled_urls)).collect()
    assert {(*rule.needs, rule.verdict, rule.support) for rule in mined_rules} == {
        (
            f"path:a{first}",
            f"path:b{second}",
            "block" if first == second else "allow",
            5,
        )
        for first, second in itertools.product(range(2), repeat=2)
    }


def test_handles_empty_input(spark):
    mined_rules_df = RuleMiner().mine(make_labeled_urls_df(spark, []))
    assert mined_rules_df.isEmpty()
    assert classify_urls(
        make_pages_df(spark, []),
        create_local_df(spark, [], SITES_SCHEMA),
        mined_rules_df,
    ).isEmpty()
