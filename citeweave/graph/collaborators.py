"""Link prediction in the social network of authors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions import text
from citeweave.graph.structure import citation_links
from citeweave.operators.pairs import ENDPOINT_COLUMNS, join_on_both_endpoints
from citeweave.operators.sets import PackedSets
from citeweave.operators.windows import top_n_per_group
from citeweave.runtime.concurrency import run_concurrently
from citeweave.runtime.sizes import repartition_if_small
from citeweave.runtime.skew import HotKeys
from citeweave.runtime.workspace import materialize


def suggest_collaborators(
    papers: DataFrame, pairs: DataFrame, k: int = 10
) -> DataFrame:
    """Return each author's top ``k`` non-co-authors, ranked by total mutual citations.

    Ties are broken by name in ascending order. Co-author pairs are never enumerated: paper sets
    are intersected only for authors who cite each other.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    authorships = materialize(
        papers.filter("id IS NOT NULL")
        .select("id", F.explode(text.author_names("authors")).alias("name"))
        .distinct()
        .withColumn("member", F.xxhash64("name"))
    )
    mutual_citations, papers_by_author = run_concurrently(
        papers.sparkSession,
        [
            lambda: _mutual_citations(
                materialize(citation_links(pairs)), authorships.drop("name")
            ),
            lambda: PackedSets.pack(
                authorships.selectExpr("member AS id", "id AS member")
            ),
        ],
    )
    hot_keys = HotKeys.find(mutual_citations, *ENDPOINT_COLUMNS)
    non_coauthors = papers_by_author.count_shared(
        mutual_citations, hot_keys, "together"
    ).filter("together = 0")
    name_lookup = authorships.selectExpr("member AS id", "name").distinct()
    candidates = join_on_both_endpoints(
        non_coauthors, name_lookup, hot_keys
    ).selectExpr(
        "stack(2, name_from, name_to, forth, back, name_to, name_from, back, forth)"
        " AS (author, suggested_author, citations_given, citations_received)"
    )
    rank_window = Window.partitionBy("author").orderBy(
        F.expr("citations_given + citations_received").desc(), "suggested_author"
    )
    return top_n_per_group(candidates, rank_window, k, "suggestion_rank")


def _mutual_citations(links: DataFrame, authorships: DataFrame) -> DataFrame:
    """Return ``src, dst, forth, back`` for authors who cite each other, with ``src < dst``."""
    author_sets = PackedSets.pack(authorships)
    # Pre-aggregate by citing author to avoid a cross product of two long author lists per link.
    citation_counts = materialize(
        author_sets.list_members(links.toDF("id", "cited"), HotKeys.find(links, "src"))
        .groupBy(F.col("member").alias("citer"), F.col("cited").alias("id"))
        .agg(F.count("*").alias("links"))
    )
    return materialize(
        author_sets.list_members(
            repartition_if_small(citation_counts), HotKeys.find(citation_counts, "id")
        )
        .groupBy(
            F.expr("least(citer, member) AS src"),
            F.expr("greatest(citer, member) AS dst"),
        )
        .agg(
            F.expr("sum(if(citer < member, links, 0)) AS forth"),
            F.expr("sum(if(citer > member, links, 0)) AS back"),
        )
        .filter("forth > 0 AND back > 0")
    )
