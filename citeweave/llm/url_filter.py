"""Classify URLs as allowed or blocked using a site list and mined association rules.

Implemented entirely with DataFrame expressions and Spark's built-in FP-growth.
"""

import functools
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.expressions import ColumnOrName
from citeweave.llm.tables import lookup, sanitize_text
from citeweave.runtime.sizes import repartition_if_small, estimate_task_count
from citeweave.runtime.workspace import materialize

ALLOW, BLOCK = "allow", "block"
URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
URL_COMPONENTS = ("host", "path", "query")
RULE_COLUMNS = ["needs", "verdict"]


def extract_url_component(component: str) -> Column:
    """Extract the ``host``, ``path`` or ``query``; empty if ``url`` is null or has no ``://``."""
    extracted = F.regexp_extract(
        sanitize_text("url"), URL_PATTERN, 1 + URL_COMPONENTS.index(component)
    )
    return _ascii_lower(extracted) if component == "host" else extracted


def tokenize_url() -> Column:
    """Split ``url`` into distinct alphanumeric tokens prefixed by component (``path:casino``)."""

    def tokenize_component(component: str) -> Column:
        words = F.regexp_extract_all(
            _ascii_lower(extract_url_component(component)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    return F.array_distinct(F.concat(*map(tokenize_component, URL_COMPONENTS)))


@dataclass(frozen=True)
class RuleMiner:
    """Mine association rules that predict a verdict from up to ``max_tokens`` URL tokens.

    A rule must correctly classify at least a ``min_support`` fraction and ``min_count`` of the
    labelled URLs, and at least a ``min_confidence`` fraction of the URLs it matches. It is pruned
    as redundant if a proper subset of its tokens forms a qualifying rule with the same verdict.

    FP-growth cannot limit itemset size, and a common URL with n tokens has 2**n frequent itemsets.
    URLs with more than ``basket_tokens`` frequent tokens are therefore mined level-wise, adding one
    token at a time. All candidates are then evaluated on all URLs, so this threshold does not
    affect the result.
    """

    min_support: float = 0.01
    min_count: int = 5
    min_confidence: float = 0.9
    max_tokens: int = 3
    basket_tokens: int = 12

    def mine(self, labelled_df: DataFrame) -> DataFrame:
        """Mine and materialize rules from ``url, verdict`` rows.

        Returns ``needs, verdict, key, support, confidence``, where ``needs`` holds the tokens that
        a URL must contain and ``key`` is the rarest of them, used as the join key. Input rows are
        deduplicated, verdicts other than allow and block are ignored, and empty input yields no
        rules.
        """
        baskets = materialize(
            labelled_df.filter(F.col("verdict").isin(ALLOW, BLOCK))
            .select(sanitize_text("url"), F.col("verdict").alias("label"))
            .distinct()
            .withColumn("tokens", tokenize_url())
        )
        total_count = baskets.count()
        min_count = max(self.min_count, self.min_support * total_count)
        url_tokens = baskets.select("url", "label", F.explode("tokens").alias("token"))
        frequent_tokens = materialize(
            url_tokens.groupBy("token")
            .agg(F.expr("count(*) urls"))
            .filter(F.col("urls") >= min_count)
        )
        transactions = materialize(
            lookup(url_tokens, frequent_tokens, ["token"], "left")
            .groupBy("url", "label")
            .agg(
                F.expr(
                    "sort_array(collect_list(if(urls IS NULL, NULL, token))) AS tokens"
                )
            )
            .drop("url")
        )
        rules = self._rules(transactions, total_count, frequent_tokens, min_count)
        subset_matches = _join_matching_rules(
            rules.selectExpr("needs AS tokens", "verdict AS label"), rules
        )
        redundant_rules = subset_matches.filter(
            "label = verdict AND size(needs) < size(tokens)"
        )
        redundant_rules = redundant_rules.select("tokens", "label").toDF(*RULE_COLUMNS)
        return materialize(rules.join(redundant_rules, RULE_COLUMNS, "left_anti"))

    def _rules(
        self,
        transactions: DataFrame,
        total_count: int,
        frequent_tokens: DataFrame,
        min_count: float,
    ) -> DataFrame:
        """Materialize qualifying rules, including all minimal ones and possibly redundant ones."""
        # Aggregate URLs that differ only in rare tokens, since they match the same rules.
        baskets = repartition_if_small(transactions.groupBy("label", "tokens").count())
        filter_candidates = functools.partial(
            self._passing, baskets, frequent_tokens, min_count
        )
        is_long = F.size("tokens") > self.basket_tokens
        long_url_count = transactions.filter(is_long).count()
        half_min_count = min_count / 2
        # A qualifying rule gets at least half its required support from either short or long URLs.
        min_support = (min_count - min(long_url_count, half_min_count) - 0.5) / max(
            total_count - long_url_count, 1
        )
        rules = filter_candidates(
            self._propose(
                transactions.filter(~is_long), min(1.0, max(0.0, min_support))
            )
        )
        if long_url_count <= half_min_count:
            return rules
        long_url_rules = self._grown_rules(
            baskets.filter(is_long), half_min_count, filter_candidates
        )
        return materialize(
            functools.reduce(DataFrame.union, long_url_rules, rules).distinct()
        )

    def _propose(self, transactions: DataFrame, min_support: float) -> DataFrame:
        """Generate candidate rules with FP-growth, treating the verdict as an ordinary item."""
        fp_growth = FPGrowth(
            minSupport=min_support, numPartitions=estimate_task_count(transactions)
        )
        verdicts = F.array(F.lit(ALLOW), F.lit(BLOCK))
        return (
            fp_growth.fit(
                transactions.selectExpr("array_append(tokens, label) AS items")
            )
            .freqItemsets.filter(F.size("items") <= self.max_tokens + 1)
            .select(
                F.sort_array(F.array_except("items", verdicts)).alias("needs"),
                F.explode(F.array_intersect("items", verdicts)).alias("verdict"),
            )
        )

    def _grown_rules(
        self,
        baskets: DataFrame,
        min_count: float,
        filter_candidates: Callable[[DataFrame], DataFrame],
    ) -> Iterator[DataFrame]:
        """Yield rules by increasing size, extending only frequent itemsets that are not rules."""
        frontier = baskets.selectExpr(
            "label verdict", "count", "tokens", "array() AS needs"
        )
        for _ in range(self.max_tokens):
            extended = frontier.selectExpr(
                "*", "posexplode(tokens) AS (place, token)"
            ).selectExpr(
                "verdict",
                "count",
                "slice(tokens, place + 2, size(tokens)) AS tokens",
                "concat(needs, array(token)) AS needs",
            )
            counts = extended.groupBy(*RULE_COLUMNS).agg(F.sum("count").alias("count"))
            candidates = materialize(
                counts.filter(F.col("count") >= min_count).select(*RULE_COLUMNS)
            )
            rules = filter_candidates(candidates)
            yield rules
            remaining_candidates = materialize(
                candidates.join(rules, RULE_COLUMNS, "left_anti")
            )
            frontier = lookup(extended, remaining_candidates, RULE_COLUMNS, "left_semi")

    def _passing(
        self,
        baskets: DataFrame,
        frequent_tokens: DataFrame,
        min_count: float,
        candidates: DataFrame,
    ) -> DataFrame:
        """Materialize the candidates with enough support and confidence across all baskets."""
        keyed_candidates = materialize(
            lookup(
                candidates.withColumn("token", F.explode("needs")),
                frequent_tokens,
                ["token"],
            )
            .groupBy(*RULE_COLUMNS)
            .agg(F.expr("min((urls, token)).token AS key"))
        )
        return materialize(
            _join_matching_rules(baskets, keyed_candidates)
            .groupBy(*keyed_candidates.columns)
            .agg(
                F.expr("sum(if(label = verdict, count, 0)) AS support"),
                F.expr("sum(if(label = verdict, count, 0)) / sum(count) AS confidence"),
            )
            .filter(
                (F.col("support") >= min_count)
                & (F.col("confidence") >= self.min_confidence)
            )
        )


def classify_urls(
    pages: DataFrame,
    site_rules: DataFrame,
    mined_rules: DataFrame | None = None,
    default: str = ALLOW,
) -> DataFrame:
    """Assign a verdict to each distinct page id and URL.

    Returns ``page_id, url, host, path, rule, verdict, mined_rule, confidence``.

    A ``host, path, verdict`` row in ``site_rules`` matches URLs on that host or its subdomains
    whose path starts with the rule's path. The longest matching site ``rule`` takes precedence,
    then the highest-confidence match in ``mined_rules``, then ``default``. Ties resolve to block.
    A null URL, or one without ``://``, has an empty host and path and matches nothing. Site rules
    without a host or verdict are ignored, and those without a path match every path.

    Both rule types share one inverted index, so each URL is compared only with rules that share
    one of its join keys.
    """
    valid_site_rules = site_rules.filter("host <> '' AND verdict IS NOT NULL").select(
        _ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    max_depths = valid_site_rules.selectExpr(
        "max(regexp_count(host, '[.]'))", "max(regexp_count(prefix, '/'))"
    )
    join_keys = _site_join_keys(*(depth or 0 for depth in max_depths.first()))
    rule_index = valid_site_rules.selectExpr(
        "'/' || host || regexp_extract(prefix, '(?s)^.*/', 0) AS key",
        "prefix",
        "verdict",
        "host || prefix AS rule",
        "CAST(NULL AS array<string>) AS needs",
        "double(NULL) AS confidence",
    )
    if mined_rules is not None:
        rule_index = rule_index.unionByName(
            mined_rules.drop("support"), allowMissingColumns=True
        )
        join_keys = F.concat(join_keys, "tokens")

    urls = pages.select(
        "page_id",
        "url",
        *(extract_url_component(name).alias(name) for name in ("host", "path")),
    ).withColumn("tokens", tokenize_url())
    joined_df = lookup(
        urls.withColumn("key", F.explode_outer(join_keys)),
        materialize(rule_index),
        ["key"],
        "left",
    )
    matches_prefix = F.startswith("path", "prefix")
    matches_tokens = _has_all_tokens()
    return (
        joined_df.groupBy("page_id", "url", "host", "path")
        .agg(
            F.max(
                F.when(matches_prefix, F.struct(F.length("rule"), "verdict", "rule"))
            ).alias("site"),
            F.max(
                F.when(matches_tokens, F.struct("confidence", "verdict", "needs"))
            ).alias("mined"),
        )
        .select(
            "page_id",
            "url",
            "host",
            "path",
            "site.rule",
            F.coalesce("site.verdict", "mined.verdict", F.lit(default)).alias(
                "verdict"
            ),
            F.array_join("mined.needs", " & ").alias("mined_rule"),
            "mined.confidence",
        )
    )


def _site_join_keys(max_host_depth: int, max_path_depth: int) -> Column:
    """Build join keys from each domain suffix and path prefix, up to the deepest site rule."""
    domains = [
        f"substring_index(host, '.', -{n + 1})" for n in range(max_host_depth + 1)
    ]
    prefixes = [
        "''",
        *(f"substring_index(path, '/', {n + 1}) || '/'" for n in range(max_path_depth)),
    ]
    keys = (
        F.expr(f"'/' || {domain} || {prefix}")
        for domain in domains
        for prefix in prefixes
    )
    return F.array_distinct(F.array(*keys))


def _join_matching_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose required tokens all appear in its ``tokens``."""
    keyed_baskets = baskets.withColumn("key", F.explode("tokens"))
    return lookup(keyed_baskets, rules, ["key"]).filter(_has_all_tokens())


def _has_all_tokens() -> Column:
    return F.size(F.array_intersect("tokens", "needs")) == F.array_size("needs")


def _ascii_lower(text: ColumnOrName) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
