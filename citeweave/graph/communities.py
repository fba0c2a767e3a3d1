"""Community detection by modularity-based label propagation (Barber and Clark, 2009)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.expressions import uniform
from citeweave.graph.components import label_groups_by_min_id
from citeweave.graph.structure import Graph
from citeweave.runtime.skew import HotKeys
from citeweave.runtime.workspace import IterationState

# If all vertices were updated at once, neighbours could oscillate between communities forever.
MOVE_PROBABILITY = 0.8

# Modularity gains are quantised to this fraction of an edge, and ties go to the larger community.
# This lets communities grow in a few iterations rather than one vertex at a time.
GAIN_STEP = 0.1


def detect_communities(graph: Graph, num_iterations: int = 7) -> DataFrame:
    """Return ``id, community, community_size``, labelling each community by its minimum id.

    In each iteration, a vertex joins the neighbouring community with the highest modularity gain
    (actual minus expected edges). Plain label propagation lacks this correction, so one highly
    cited paper can merge the whole graph into one community. Labels only propagate along edges, so
    no community spans multiple connected components.
    """
    total_degree = 2 * graph.edges.count()
    vertices = graph.degrees.withColumn("label", F.col("id"))
    iteration_state = IterationState()
    for iteration in range(num_iterations):
        vertices = iteration_state.store(
            _move_vertices(graph, vertices, total_degree, iteration)
        )
    return label_groups_by_min_id(vertices.select("id", "label"), "community")


def _move_vertices(
    graph: Graph, vertices: DataFrame, total_degree: int, iteration: int
) -> DataFrame:
    volumes = vertices.groupBy("label").agg(F.sum("degree").alias("volume"))
    candidate_labels = (
        graph.from_neighbours(vertices.select("id", "label"))
        .filter(uniform("id", F.lit(str(iteration))) < MOVE_PROBABILITY)
        .selectExpr("id", "label", "1 AS edges")
        .union(vertices.selectExpr("id", "label", "0"))
        .groupBy("id", "label")
        .agg(F.sum("edges").alias("edges"))
    )
    candidate_labels = HotKeys.from_counts(volumes, of=graph.edges).lookup(
        candidate_labels, volumes, "label"
    )
    candidate_labels = graph.hubs.lookup(
        candidate_labels, vertices.withColumnRenamed("label", "current"), "id"
    )
    volume_excluding_self = "volume - if(label = current, degree, 0)"
    gain = f"ceil((edges - degree / {total_degree} * ({volume_excluding_self})) / {GAIN_STEP}D)"
    tie_break = (F.expr(volume_excluding_self) + uniform("label")) / max(
        total_degree, 1
    )
    best_label = F.max_by("label", F.expr(gain) + tie_break)
    return candidate_labels.groupBy("id", "degree").agg(best_label.alias("label"))
