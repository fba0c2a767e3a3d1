"""Detect benchmark contamination in training texts with spaced seeds (Ma, Tromp and Li, 2002).

A mask such as ``1011000111`` hashes the words at its ones and ignores those at its zeros, so a seed
tolerates substitutions that would break every contiguous n-gram of the same weight. This module
uses only native DataFrame expressions, and the search never shuffles the training texts.
"""

import itertools
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.llm.tables import lookup, sanitize_text, exclude_doc_ids
from citeweave.runtime.sizes import repartition_if_small
from citeweave.runtime.workspace import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
MATCH_COLUMNS = ("doc_id", "doc_start", "width", "item_id", "item_start")

# Each seed sets three bits in one 64-bit slot of a Bloom filter.
BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (40, 46, 52)
)


@dataclass(frozen=True)
class SpacedSeedMatcher:
    """Flags a text as contaminated if ``window`` consecutive words match a benchmark item.

    Up to ``substitutions`` of these words may differ; case, punctuation and whitespace are ignored.
    The ``masks`` must cover every placement of the substitutions, so no overlap is missed. An item
    shorter than the window must match in full: with at most one substitution if it has at least
    ``min_words`` words, and exactly otherwise. A single-word item therefore matches every text
    containing that word.

    The benchmark's seeds are broadcast as a Bloom filter of at most ``filter_slots`` 64-bit rows,
    regardless of benchmark size. With one slot per eight seeds, about 4% of the corpus's seeds pass
    the filter and reach the join. Hot seeds, which occur more than ``crowd_rows`` times in the
    benchmark (e.g. in a question template), are verified by hashing instead of item-by-item
    comparison. That threshold does not affect results.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111101", "1011000111")
    min_words: int = 8
    filter_slots: int = 2**22
    crowd_rows: int = 64

    def __post_init__(self) -> None:
        if not max(2, self._shortest_mask) <= self.min_words <= self.window <= 32:
            raise ValueError(
                "expected 2 and the shortest mask <= min_words <= window <= 32"
            )
        for substituted in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(self._avoids(mask, substituted) for mask in self.masks):
                raise ValueError(
                    f"no mask finds a window with substitutions at {substituted}"
                )

    def overlaps(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id, item_id, doc_start, item_start, words`` for each matching alignment.

        Positions are zero-based word offsets. An overlap spans the first to the last matching
        window of its alignment. Items with identical words are reported under their smallest
        ``item_id``. Unlike ``matches``, this lists a passage once for each item that contains it.
        """
        hits, item_seeds, _ = self._hits_and_seeds(documents, benchmark)
        return _merge_aligned_windows(self._compared_windows(hits, item_seeds))

    def matches(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id, doc_start, width, item_id, item_start`` for each matching window.

        A window is attributed to the smallest matching ``item_id``, then the earliest position in
        that item. The cost per window does not grow with the number of items that share its words.
        """
        hits, item_seeds, widths = self._hits_and_seeds(documents, benchmark)
        hot_seeds = materialize(
            item_seeds.groupBy("seed").count().filter(f"count > {self.crowd_rows}")
        )
        if hot_seeds.isEmpty():
            windows = self._compared_windows(hits, item_seeds)
        else:
            rare_seeds = materialize(
                lookup(item_seeds, hot_seeds, ["seed"], "left_anti")
            )
            hot_dfs = (
                lookup(df, hot_seeds, ["seed"], "left_semi")
                for df in (hits, item_seeds)
            )
            hot_windows = self._hashed_windows(*hot_dfs, widths)
            windows = self._compared_windows(hits, rare_seeds).union(hot_windows)
        return _first_item_per_key(windows, "doc_id", "doc_start", "width")

    def report(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one ``doc_id, contaminated, n_items, longest_overlap`` row per document id.

        Rows that share an id count as one document, and rows with a null id are dropped. Null and
        empty texts are never contaminated, and an empty benchmark flags nothing. ``n_items`` counts
        the items to which ``matches`` attributes the document's windows.
        """
        overlap_stats = (
            _merge_aligned_windows(self.matches(documents, benchmark))
            .groupBy("doc_id")
            .agg(
                F.countDistinct("item_id").alias("n_items"),
                F.max("words").alias("words"),
            )
        )
        doc_ids = documents.select("doc_id").filter("doc_id IS NOT NULL").distinct()
        return doc_ids.join(overlap_stats, "doc_id", "left").selectExpr(
            "doc_id",
            "words IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "coalesce(words, 0) AS longest_overlap",
        )

    def remove_contaminated(
        self, documents: DataFrame, benchmark: DataFrame
    ) -> DataFrame:
        """Drop all rows of contaminated documents, keeping all columns and rows with a null id."""
        contaminated_ids = (
            self.matches(documents, benchmark).select("doc_id").distinct()
        )
        return exclude_doc_ids(documents, contaminated_ids)

    @property
    def _shortest_mask(self) -> int:
        return min(map(len, self.masks))

    @property
    def _reach(self) -> int:
        """The maximum offset of a seed from the start of a window that contains it."""
        return self.window - self._shortest_mask

    @property
    def _slot(self) -> Column:
        return F.expr(f"pmod(seed, {self.filter_slots})").alias("slot")

    def _avoids(self, mask: str, substituted: tuple[int, ...]) -> bool:
        starts = range(self.window - len(mask) + 1)
        return any(
            all(start + i not in substituted for i in _set_bit_positions(mask))
            for start in starts
        )

    def _allowed(self, width: int) -> int:
        """Return the number of substitutions allowed in a window of ``width`` words."""
        if width == self.window:
            return self.substitutions
        return min(self.substitutions, 1) if width >= self.min_words else 0

    def _seeding(self, widths: list[int]) -> list[tuple[str, str]]:
        """Return the masks for these widths, each with a SQL predicate for applying it to items."""
        seed_rules = [(mask, f"size(words) >= {self.window}") for mask in self.masks]
        if any(self.min_words <= width < self.window for width in widths):
            # A single substitution leaves either the even or the odd leading words intact.
            is_short = f"size(words) BETWEEN {self.min_words} AND {self.window - 1}"
            seed_rules.append(
                ("0".join("1" * (self.min_words // 2)), f"{is_short} AND place < 2")
            )
        return seed_rules + [
            ("1" * n, f"size(words) = {n}") for n in widths if n < self.min_words
        ]

    def _hits_and_seeds(
        self, documents: DataFrame, benchmark: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[int]]:
        """Return document seeds that pass the Bloom filter, all benchmark seeds, and the widths.

        Both DataFrames are materialized with each seed's context words. The widths to search for
        are the lengths of items shorter than the window, plus the window size itself.
        """
        items = materialize(
            benchmark.select("item_id", _word_hashes())
            .filter("size(words) > 0")
            .groupBy("words")
            .agg(F.min("item_id").alias("item_id"))
        )
        short_widths = (
            items.selectExpr("size(words) AS width")
            .filter(f"width < {self.window}")
            .distinct()
        )
        widths = [*sorted(row.width for row in short_widths.collect()), self.window]
        seed_rules = self._seeding(widths)
        item_seeds = materialize(
            self._with_context(self._seeds(items, seed_rules), "item")
        )
        bloom = item_seeds.groupBy(self._slot).agg(
            F.expr(f"bit_or({BLOOM_MASK_EXPR}) AS bits")
        )
        texts = documents.select("doc_id", _word_hashes())
        doc_seeds = self._seeds(
            texts, ((mask, "true") for mask, _ in seed_rules)
        ).select("*", self._slot)
        hits = doc_seeds.join(F.broadcast(bloom), "slot").filter(
            f"({BLOOM_MASK_EXPR}) & ~bits = 0"
        )
        return materialize(self._with_context(hits, "doc")), item_seeds, widths

    def _seeds(
        self, texts: DataFrame, seed_rules: Iterable[tuple[str, str]]
    ) -> DataFrame:
        """Explode texts into one ``seed`` hash per word offset (``place``) and applicable mask."""

        def build_seed_expr(mask_index: int, mask: str, predicate: str) -> str:
            selected_words = ", ".join(
                f"words[place + {i}]" for i in _set_bit_positions(mask)
            )
            in_bounds = f"place + {len(mask)} <= size(words)"
            return f"if({predicate} AND {in_bounds}, xxhash64({mask_index}, {selected_words}), NULL)"

        seed_exprs = ", ".join(
            build_seed_expr(i, *rule) for i, rule in enumerate(seed_rules)
        )
        return (
            texts.selectExpr("*", "explode(sequence(0, size(words))) AS place")
            .selectExpr("*", f"explode(array({seed_exprs})) AS seed")
            .filter("seed IS NOT NULL")
        )

    def _with_context(self, seeds: DataFrame, prefix: str) -> DataFrame:
        """Replace each seed's full text with the words of all windows that can contain the seed."""
        context = ", ".join(
            f"get(words, place + {i})" for i in range(-self._reach, self.window)
        )
        return seeds.selectExpr(
            "seed",
            f"{prefix}_id",
            f"place - {self._reach} AS {prefix}_start",
            f"size(words) AS {prefix}_words",
            f"array({context}) AS {prefix}_context",
        )

    def _compared_windows(self, hits: DataFrame, item_seeds: DataFrame) -> DataFrame:
        """Return the windows around each hit that fit both texts and the substitution limit."""
        mismatch_bits = " + ".join(
            f"if(doc_context[{i}] = item_context[{i}], 0L, {1 << i}L)"
            for i in range(self._reach + self.window)
        )
        mismatch_count = (
            "bit_count(shiftright(differences, step) & (shiftleft(1L, width) - 1))"
        )
        limits_by_width = ", ".join(
            str(self._allowed(width)) for width in range(self.window + 1)
        )
        return (
            lookup(hits, item_seeds, ["seed"])
            .withColumn("differences", F.expr(mismatch_bits))
            .withColumn("width", F.least("item_words", F.lit(self.window)))
            .withColumn("step", F.expr(f"explode(sequence(0, {self._reach}))"))
            .withColumn("doc_start", F.expr("doc_start + step"))
            .withColumn("item_start", F.expr("item_start + step"))
            .filter("doc_start BETWEEN 0 AND doc_words - width")
            .filter("item_start BETWEEN 0 AND item_words - width")
            .filter(f"{mismatch_count} <= array({limits_by_width})[width]")
            .select(*MATCH_COLUMNS)
        )

    def _hashed_windows(
        self, hits: DataFrame, item_seeds: DataFrame, widths: list[int]
    ) -> DataFrame:
        """Match the windows around each hit by hash key, keeping the first item per key."""
        is_full_width = f"width = least(item_words, {self.window})"
        item_keys = self._window_keys(item_seeds, "item", widths).filter(is_full_width)
        items = materialize(_first_item_per_key(item_keys, "key"))
        return lookup(self._window_keys(hits, "doc", widths), items, ["key"]).select(
            *MATCH_COLUMNS
        )

    def _window_keys(
        self, seeds: DataFrame, prefix: str, widths: list[int]
    ) -> DataFrame:
        """Hash the windows around each seed so that two match if and only if they share a ``key``.

        One mask is generated for each width and each placement of its allowed substitutions.
        """
        masks = [
            (width, 2**width - 1 - sum(2**i for i in substituted))
            for width in widths
            for substituted in itertools.combinations(
                range(width), self._allowed(width)
            )
        ]
        mask_literals = ", ".join(f"({width}, {mask}L)" for width, mask in masks)
        windows = seeds.selectExpr(
            "*", f"explode(sequence(0, {self._reach})) AS step"
        ).selectExpr(
            f"{prefix}_id",
            f"{prefix}_words",
            f"{prefix}_start + step AS {prefix}_start",
            f"array_compact(slice({prefix}_context, step + 1, {self.window})) AS words",
        )
        key_expr = "xxhash64(width, mask, filter(words, (word, place) -> bit_get(mask, place) = 1))"
        return (
            repartition_if_small(
                materialize(windows.filter(f"{prefix}_start >= 0").distinct())
            )
            .selectExpr("*", f"inline(array({mask_literals})) AS (width, mask)")
            .filter("width <= size(words)")
            .withColumn("key", F.expr(key_expr))
        )


def _first_item_per_key(windows: DataFrame, *keys: str) -> DataFrame:
    first_items = windows.groupBy(*keys).agg(
        F.expr("min((item_id, item_start)) AS item")
    )
    return first_items.select(*keys, "item.*")


def _merge_aligned_windows(windows: DataFrame) -> DataFrame:
    """Merge windows that share the same document, item and alignment offset."""
    return (
        windows.groupBy(
            "doc_id", "item_id", F.expr("doc_start - item_start").alias("shift")
        )
        .agg(
            F.min("doc_start").alias("doc_start"),
            F.min("item_start").alias("item_start"),
            F.expr("max(doc_start + width) - min(doc_start) AS words"),
        )
        .drop("shift")
    )


def _word_hashes() -> Column:
    words = F.regexp_extract_all(F.lower(sanitize_text()), F.lit(WORD_PATTERN), 0)
    return F.transform(words, lambda word: F.hash(word)).alias("words")


def _set_bit_positions(mask: str) -> list[int]:
    return [i for i, bit in enumerate(mask) if bit == "1"]
