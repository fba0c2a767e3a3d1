"""Compute the ten link prediction features for pairs of papers.

The features are four token overlaps, the year distance, four character similarities and the common
neighbour count. Text is tokenised and counted once per paper, then compared for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions import multisets, packing, signatures, text
from citeweave.graph.multigraph import (
    count_hub_common_neighbours,
    neighbour_multisets,
    unsharded_adjacency_lists,
)
from citeweave.operators import cleaning
from citeweave.operators.copies import (
    MAX_COPIES_PER_CHUNK,
    deduplicate_with_counts,
    merge_duplicate_counts,
    apply_to_distinct_rows,
    unfold_copies,
)
from citeweave.operators.pairs import (
    ENDPOINT_COLUMNS,
    ENDPOINT_SUFFIXES,
    join_on_both_endpoints,
    distinct_endpoint_ids,
    filter_incident_pairs,
    filter_binary_labels,
    year_distance,
)
from citeweave.operators.sets import MAX_BROADCAST_BYTES, PackedSets
from citeweave.runtime.clustering import IdFilter, materialize_clustered
from citeweave.runtime.concurrency import run_concurrently
from citeweave.runtime.sizes import estimate_size_bytes, repartition_if_small
from citeweave.runtime.skew import HotKeys
from citeweave.runtime.workspace import freeing_shuffles, materialize

INTERSECTION_FEATURES = (
    "titles_intersection",
    "authors_intersection",
    "journal_intersection",
    "abstract_intersection",
)
JACCARD_FEATURES = (
    "titles_jaccard",
    "authors_jaccard",
    "journal_jaccard",
    "abstract_jaccard",
)
PAPER_FEATURES = (*INTERSECTION_FEATURES, "time_dist", *JACCARD_FEATURES)

# This order determines each feature's index (slot) in feature vectors.
FEATURES = (*PAPER_FEATURES, "common_neighbours")
TRIANGLE_FEATURES = ("triangles_count_from", "triangles_count_to")
FEATURE_SCHEMA = ", ".join(
    [
        f"{name} {'double' if name in JACCARD_FEATURES else 'int'}"
        for name in PAPER_FEATURES
    ]
    + ["common_neighbours bigint"]
)

NUM_TEXT_FIELDS = len(cleaning.TEXT_FIELDS)
NUM_BIT_PLANE_LISTS = 2 * NUM_TEXT_FIELDS
SALT_COLUMNS = ("_pair_salt", "_paper_salt")


@dataclass(frozen=True)
class PaperProfiles:
    """The ``year`` and the encoded tokens and characters of each paper row.

    ``items`` holds the tokens of each text field, followed by each field's rare characters.
    ``counts`` holds each field's rare character count, followed by each field's two bit plane
    lists, packed with ``packing.pack_lists``.

    ``facts`` optionally holds extra columns, one row per ``id``, to join to both pair endpoints.
    """

    rows: DataFrame
    repeated_ids: HotKeys
    names: Sequence[str] = PAPER_FEATURES
    facts: DataFrame | None = None

    @classmethod
    def of(
        cls, papers: DataFrame, feature_names: Sequence[str] = PAPER_FEATURES
    ) -> PaperProfiles:
        """Build paper profiles for the given features, imputing missing text from the title."""
        tokens = F.transform(
            tokens_without_stop_words(),
            lambda words, field: multisets.encode_multiset(words, field),
        )
        characters = F.transform(
            F.array(*cleaning.TEXT_FIELDS),
            lambda value, field: multisets.encode_character_counts(
                value, field + NUM_TEXT_FIELDS
            ),
        )
        if set(feature_names).isdisjoint(INTERSECTION_FEATURES):
            tokens = F.array_repeat(F.array().cast("array<bigint>"), NUM_TEXT_FIELDS)
        if set(feature_names).isdisjoint(JACCARD_FEATURES):
            characters = F.array_repeat(
                multisets.encode_character_counts(F.lit("")), NUM_TEXT_FIELDS
            )
        planes_expr = "flatten(transform(chars, c -> array(c.common, c.occasional)))"
        packed_planes = packing.pack_lists(
            f"transform({planes_expr}, p -> coalesce(p, array(0)))"
        )
        items = F.expr(
            "concat(tokens, transform(chars, c -> coalesce(c.rare, array())))"
        )
        rows = (
            cleaning.impute_from_title(repartition_if_small(papers))
            .select("id", "pub_year", tokens.alias("tokens"), characters.alias("chars"))
            .select(
                "id",
                F.col("pub_year").alias("year"),
                items.alias("items"),
                F.concat("chars.rare_count", packed_planes).alias("counts"),
            )
        )
        return cls(rows, HotKeys.find(papers, "id"), feature_names)

    def fact_columns(self, ends: Sequence[str] = ENDPOINT_COLUMNS) -> list[str]:
        """Return the ``facts`` column names, suffixed for each of the given endpoints."""
        names = [] if self.facts is None else self.facts.drop("id").columns
        return [
            name + ENDPOINT_SUFFIXES[endpoint] for name in names for endpoint in ends
        ]

    def compare(
        self,
        pairs: DataFrame,
        hot_keys: HotKeys,
        adjacency_lists: DataFrame | None = None,
        fold: bool = False,
    ) -> DataFrame:
        """Add the paper-based features to distinct pair rows.

        Full profiles are never shuffled with a pair. Each pair joins to ``dst`` for its signature,
        to ``src`` for the items that pass that signature, and to ``dst`` again for the exact
        comparison. ``adjacency_lists`` (one ``id, members, weights`` row per id) are prefiltered
        the same way to compute ``list_overlap``. With ``fold``, duplicate rows are allowed and
        their ``copies`` are summed in the shuffle to ``dst``.
        """
        papers, join_keys = self._dealt(hot_keys, adjacency_lists)

        def add_salts(rows: DataFrame, endpoint: str) -> DataFrame:
            pair_salt, paper_salt = (
                name + ENDPOINT_SUFFIXES[endpoint] for name in SALT_COLUMNS
            )
            return self.repeated_ids.repeat(
                hot_keys.split(rows, endpoint, pair_salt), endpoint, paper_salt
            )

        def join_endpoint(
            rows: DataFrame, facts: DataFrame, endpoint: str, how: str = "inner"
        ) -> DataFrame:
            aliases = {
                name: endpoint if name == "id" else name + ENDPOINT_SUFFIXES[endpoint]
                for name in facts.columns
            }
            return rows.join(
                facts.toDF(*aliases.values()), [aliases[key] for key in join_keys], how
            )

        salted_pairs = add_salts(pairs, "dst")
        dst_salt_cols = [f"{salt}_to" for salt in join_keys[1:]]
        if fold:
            salted_pairs = merge_duplicate_counts(salted_pairs, ["dst", *dst_salt_cols])
        with_signature = join_endpoint(
            salted_pairs, self._signatures(papers, join_keys), "dst", "left"
        )
        probes = with_signature.withColumn(
            "wanted", F.coalesce("signature_to", signatures.match_all_signature())
        )
        src_profiles = papers.withColumn("items", F.flatten("items"))
        filtered_cols = {}
        for name in ("items",) if adjacency_lists is None else ("members", "items"):
            src_profiles = src_profiles.withColumn(
                f"{name}_marks", signatures.item_bit_masks(name)
            )
            filtered_cols[f"{name}_sent"] = signatures.admitted(
                f"{name}_from", F.col(f"{name}_marks_from"), F.col("wanted")
            )
        shuffle_cols = [*pairs.columns, *dst_salt_cols]
        overlap_cols = []
        if adjacency_lists is not None:
            weights = signatures.select_member_weights(
                "members_sent", "members_from", "weights_from"
            )
            shuffle_cols.append(weights.alias("weights_from"))
            overlap_inputs = ("items_from", "weights_from", "members_to", "weights_to")
            overlap_cols.append(
                signatures.weighted_intersection_size(*overlap_inputs).alias(
                    "list_overlap"
                )
            )
        packed_items = packing.split_longs(
            f"concat({', '.join(f'ifnull({x}, array())' for x in filtered_cols)})"
        )
        payload = (
            F.concat("counts_from", packed_items)
            if self._has_characters
            else packed_items
        )
        shuffle_cols += [
            *self.fact_columns(["src"]),
            "year_from",
            payload.alias("counts_from"),
        ]
        src_joined = join_endpoint(
            add_salts(probes, "src"), src_profiles, "src"
        ).withColumns(filtered_cols)
        joined = join_endpoint(
            src_joined.select(*shuffle_cols), self._with_planes(papers), "dst"
        )
        joined = self._with_planes(joined, "_from").withColumn(
            "items_from", packing.combine_longs("counts_from", "counted_from")
        )
        added_cols = [
            *_paper_feature_columns(self.names),
            *overlap_cols,
            *self.fact_columns(),
        ]
        return joined.select(*pairs.columns, *added_cols)

    @property
    def _has_characters(self) -> bool:
        return not set(self.names).isdisjoint(JACCARD_FEATURES)

    def _with_planes(self, rows: DataFrame, suffix: str = "") -> DataFrame:
        """Unpack ``planes`` from ``counts`` and add ``counted``, the offset of any trailing items."""
        if not self._has_characters:
            return rows.withColumn(f"counted{suffix}", F.lit(0))
        packed_col = f"counts{suffix}"
        temp_cols = {
            "_ends": packing.list_end_indices(packed_col),
            "_numbers": packing.clear_end_markers(packed_col),
        }
        unpacked_cols = {
            f"planes{suffix}": packing.unpack_lists(
                "_numbers", "_ends", NUM_TEXT_FIELDS, NUM_BIT_PLANE_LISTS
            ),
            f"counted{suffix}": F.col("_ends")[NUM_BIT_PLANE_LISTS - 1] + 1,
        }
        return rows.withColumns(temp_cols).withColumns(unpacked_cols).drop(*temp_cols)

    def _dealt(
        self, hot_keys: HotKeys, adjacency_lists: DataFrame | None
    ) -> tuple[DataFrame, list[str]]:
        """Return the salted profiles, joined to any adjacency lists and facts, and their join keys.

        The profiles are repartitioned once so that all joins reuse the same shuffle.
        """
        pair_salt, paper_salt = SALT_COLUMNS
        rows = self.repeated_ids.split(
            self.rows.filter("id IS NOT NULL"), "id", paper_salt
        )
        rows = hot_keys.repeat(rows, "id", pair_salt)
        join_keys = ["id", *(salt for salt in SALT_COLUMNS if salt in rows.columns)]
        rows = rows.repartition(*join_keys)
        for table in (adjacency_lists, self.facts):
            if table is not None:
                replicated = hot_keys.repeat(
                    self.repeated_ids.repeat(table, "id", paper_salt), "id", pair_salt
                )
                rows = rows.join(replicated, join_keys, "left")
        return rows, join_keys

    def _signatures(self, papers: DataFrame, join_keys: list[str]) -> DataFrame:
        """Compute the ``signature`` of each id whose rows are identical and not split across salts."""
        items = F.flatten("items")
        if "members" in papers.columns:
            items = F.concat(items, F.coalesce("members", F.array()))
        is_uniform = F.min("content") == F.max("content")
        if self.repeated_ids.ids:
            is_uniform &= self.repeated_ids.parts("id") == 1
        # Read exactly the columns that the later joins read, so all three reuse one shuffle.
        if "time_dist" not in self.names:
            papers = papers.drop("year")
        if not self._has_characters:
            papers = papers.drop("counts")
        row_signatures = papers.select(
            *join_keys,
            F.xxhash64(*papers.columns).alias("content"),
            signatures.signature(items).alias("signature"),
        )
        return row_signatures.groupBy(*join_keys).agg(
            F.when(is_uniform, F.first("signature")).alias("signature")
        )


@dataclass(frozen=True)
class Featurizer:
    """Computes link features for any pairs from prepared paper profiles and adjacency lists."""

    profiles: PaperProfiles
    neighbours: PackedSets

    @classmethod
    def prepare(cls, papers: DataFrame, edges: DataFrame) -> Featurizer:
        """Build the paper profiles and the multigraph used to count common neighbours."""
        tasks = [lambda: PaperProfiles.of(papers), lambda: neighbour_multisets(edges)]
        return cls(*run_concurrently(papers.sparkSession, tasks))

    def with_facts(self, facts: DataFrame | None) -> Featurizer:
        """Also join ``facts`` to both endpoints, which saves two shuffles of the output rows.

        ``facts`` must have at most one row per ``id``. Its columns are suffixed ``_from`` and
        ``_to``, and are null for unmatched ids.
        """
        return replace(self, profiles=replace(self.profiles, facts=facts))

    def clustered(self) -> Featurizer:
        """Materialize profiles and adjacency lists sorted by id, for repeated ``narrowed_to`` calls."""
        profiles = replace(self.profiles, rows=materialize(self.profiles.rows))
        featurizer = replace(self, profiles=profiles)
        return featurizer._with_tables(
            lambda table, _: materialize_clustered(table, "id")
        )

    def narrowed_to(self, pairs: DataFrame) -> Featurizer:
        """Filter the profiles and adjacency lists to the endpoints of the materialized ``pairs``.

        With few endpoints, only their pages are read, and only once. Filtering is skipped if the
        pairs are too large to broadcast, since it would need the shuffle it is meant to avoid.
        """
        if estimate_size_bytes(pairs) > MAX_BROADCAST_BYTES:
            return self
        ids = distinct_endpoint_ids(pairs)
        id_filter = replace(IdFilter.of(ids), ids=F.broadcast(ids))

        def filter_table(table: DataFrame, hot_keys: HotKeys) -> DataFrame:
            rows = id_filter.rows_of(table, "id", hot_keys)
            return rows if id_filter.listed is None else materialize(rows)

        return self._with_tables(filter_table)

    def features(self, pairs: DataFrame, whole_graph: bool = False) -> DataFrame:
        """Add the features, returning one row per pair row and combination of matching paper rows.

        See ``count_hub_common_neighbours`` for ``whole_graph``; do not set it after ``narrowed_to``.
        """
        hot_keys, has_hot_row = HotKeys.find_with_copies(pairs, *ENDPOINT_COLUMNS)
        if has_hot_row:
            return unfold_copies(
                self.features_of_distinct(deduplicate_with_counts(pairs), hot_keys)
            )
        regular_pairs, hub_pairs = self.neighbours.divide(pairs, hot_keys)
        with_copies = regular_pairs.withColumn("copies", F.expr("1L"))
        rows = self._compare(
            with_copies,
            deduplicate_with_counts(hub_pairs),
            hot_keys,
            fold=True,
            whole_graph=whole_graph,
        )
        return unfold_copies(rows, rebalance=False)

    def features_of_each(self, *tables: DataFrame) -> list[DataFrame]:
        """Materialize ``features`` for several pair tables in a single pass over the papers."""
        tagged = (
            pairs.withColumn("_table", F.lit(index))
            for index, pairs in enumerate(tables)
        )
        all_pairs = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged
        )
        with freeing_shuffles(all_pairs.sparkSession):
            rows = materialize(self.features(all_pairs))
        return [
            rows.filter(f"_table = {index}").select(*pairs.columns, *self._added)
            for index, pairs in enumerate(tables)
        ]

    def features_of_distinct(self, pairs: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Like ``features``, for deduplicated rows whose hot keys are already known."""
        return self._compare(*self.neighbours.divide(pairs, hot_keys), hot_keys)

    @property
    def _added(self) -> list[str]:
        return [*FEATURES, *self.profiles.fact_columns()]

    def _compare(
        self,
        regular_pairs: DataFrame,
        hub_pairs: DataFrame,
        hot_keys: HotKeys,
        fold: bool = False,
        whole_graph: bool = False,
    ) -> DataFrame:
        """Compute features for regular pairs and for distinct pairs with a sharded (hub) endpoint."""
        hub_counts = count_hub_common_neighbours(
            hub_pairs, self.neighbours, hot_keys, whole_graph
        )
        rows = regular_pairs.unionByName(hub_counts, allowMissingColumns=True)
        return (
            self.profiles.compare(
                rows, hot_keys, unsharded_adjacency_lists(self.neighbours), fold
            )
            .withColumn(
                "common_neighbours", F.coalesce("common_neighbours", "list_overlap")
            )
            .select(*regular_pairs.columns, *self._added)
        )

    def _with_tables(
        self, transform: Callable[[DataFrame, HotKeys], DataFrame]
    ) -> Featurizer:
        """Apply ``transform`` to the profiles and the adjacency lists, each with its hot keys."""
        rows, chunks = run_concurrently(
            self.profiles.rows.sparkSession,
            [
                partial(transform, self.profiles.rows, self.profiles.repeated_ids),
                partial(transform, self.neighbours.chunks, self.neighbours.huge),
            ],
        )
        neighbours = replace(self.neighbours, chunks=chunks)
        return Featurizer(replace(self.profiles, rows=rows), neighbours)


def link_features(
    pairs: DataFrame,
    papers: DataFrame,
    edges: DataFrame | None = None,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Add the ten features to ``pairs``, dropping pairs that reference an unknown paper.

    Common neighbours are counted in ``edges``, which defaults to ``pairs``. Any ``facts`` are
    joined as in ``Featurizer.with_facts``.
    """
    edges = pairs if edges is None else edges
    whole_graph = estimate_size_bytes(pairs) >= estimate_size_bytes(edges)
    return (
        Featurizer.prepare(papers, edges).with_facts(facts).features(pairs, whole_graph)
    )


def with_paper_features(
    pairs: DataFrame, papers: DataFrame, feature_names: Sequence[str] = PAPER_FEATURES
) -> DataFrame:
    """Add the nine non-graph features, or the given subset of them, to ``pairs``."""
    profiles = PaperProfiles.of(papers, feature_names)
    return apply_to_distinct_rows(
        pairs,
        lambda rows, hot_keys: profiles.compare(repartition_if_small(rows), hot_keys),
    )


def complete_features(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Return the ``link_features`` rows that have no null features."""
    return link_features(pairs, cleaning.filter_complete_papers(papers))


def labeled_examples(
    pairs: DataFrame, papers: DataFrame, facts: DataFrame | None = None
) -> DataFrame:
    """Return the ``link_features`` rows a classifier can use: label 0 or 1 and no null features."""
    return link_features(
        filter_binary_labels(pairs),
        cleaning.filter_complete_papers(papers),
        pairs,
        facts,
    )


def subset_link_features(
    pairs: DataFrame, papers: DataFrame, paper_limit: int
) -> DataFrame:
    """Compute ``link_features`` for pairs among the lowest-id papers, using the full graph."""
    return link_features(*subset_inputs(pairs, papers, pairs, paper_limit))


def subset_inputs(
    pairs: DataFrame, papers: DataFrame, edges: DataFrame, paper_limit: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the pairs among the lowest-id papers, those papers, and all their incident edges."""
    paper_subset = materialize(cleaning.limit_papers(papers, paper_limit))
    ids = paper_subset.select("id").distinct()
    hot_keys = HotKeys.find(edges, *ENDPOINT_COLUMNS)
    return (
        join_on_both_endpoints(pairs, ids, hot_keys),
        paper_subset,
        materialize(filter_incident_pairs(edges, ids, hot_keys)),
    )


def legacy_link_features(
    pairs: DataFrame, papers: DataFrame, edges: DataFrame | None = None
) -> DataFrame:
    """Compute features for labelled pairs under two legacy rules, for comparison with older tables.

    The journal is replaced by the abstract, and each row of a pair that occurs k times is emitted
    k times.
    """
    legacy_copies = F.expr("copies * sum(copies) OVER (PARTITION BY src, dst)")
    weighted_pairs = materialize(
        deduplicate_with_counts(pairs).withColumn("copies", legacy_copies)
    )
    has_hot_row = not weighted_pairs.filter(
        f"copies > {MAX_COPIES_PER_CHUNK}"
    ).isEmpty()
    papers = cleaning.replace_journal_with_abstract(papers)
    featurizer = Featurizer.prepare(papers, pairs if edges is None else edges)
    rows = featurizer.features_of_distinct(
        weighted_pairs, HotKeys.find(pairs, *ENDPOINT_COLUMNS)
    )
    return unfold_copies(rows, rebalance=has_hot_row)


def tokens_without_stop_words() -> Column:
    """Return one token array per text field, with stop words removed."""
    tokens = F.array(*map(cleaning.field_tokens, cleaning.TEXT_FIELDS))
    return F.transform(tokens, text.without_stop_words)


def has_all_features() -> Column:
    """Return a predicate that is true for rows with no null features."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in FEATURES))


def _paper_feature_columns(feature_names: Sequence[str]) -> list[Column]:
    """Build the given ``PAPER_FEATURES`` from the ``dst`` profile and the prefiltered ``src`` one."""

    def char_counts_expr(suffix: str, field: int, rare: str) -> str:
        common, occasional = (
            f"planes{suffix}[{2 * field + group}]" for group in (0, 1)
        )
        return f"""struct(counts{suffix}[{field}] AS rare_count, {common} AS common,
            {occasional} AS occasional, {rare} AS rare)"""

    features = {"time_dist": year_distance()}
    for field, (overlap, similarity) in enumerate(
        zip(INTERSECTION_FEATURES, JACCARD_FEATURES, strict=True)
    ):
        features[overlap] = multisets.multiset_intersection_size(
            f"items_to[{field}]", "items_from"
        )
        features[similarity] = multisets.character_jaccard(
            char_counts_expr("_to", field, f"items_to[{NUM_TEXT_FIELDS + field}]"),
            char_counts_expr("_from", field, "items_from"),
        )
    return [
        features[name].alias(name) for name in PAPER_FEATURES if name in feature_names
    ]
