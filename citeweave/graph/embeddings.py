"""Vertex embeddings by iterated random projection (FastRP; Chen et al., 2019)."""

from pyspark.sql import DataFrame

from citeweave.graph.structure import Graph


def embed_vertices(
    graph: Graph, dimensions: int = 32, steps: int = 4, seed: int = 42
) -> DataFrame:
    """Return ``id, embedding``, where vertices with similar neighbourhoods get close unit vectors.

    Each vertex starts with a random vector, which is repeatedly replaced by the normalised sum of
    its own and its neighbours' vectors. Each step is one join and one aggregation, so no model has
    to fit on a single machine. Normalising after each step stops hubs from dominating their
    neighbours.
    """
    if dimensions < 1 or steps < 1:
        raise ValueError("dimensions and steps must be at least 1")
    vector_cols = [f"x{i}" for i in range(dimensions)]
    norm_expr = f"sqrt({' + '.join(f'{col} * {col}' for col in vector_cols)})"
    arcs = graph.arcs.union(graph.degrees.select("id", "id")).toDF("receiver", "id")
    vectors = graph.degrees.selectExpr(
        "id", *(f"float(hash({seed}, '{col}', id)) AS {col}" for col in vector_cols)
    )
    for _ in range(steps):
        sums = (
            graph.hubs.lookup(arcs, vectors, "id").groupBy("receiver").sum(*vector_cols)
        )
        vectors = (
            sums.toDF("id", *vector_cols)
            .selectExpr("*", f"{norm_expr} AS norm")
            .selectExpr("id", *(f"float({col} / norm) AS {col}" for col in vector_cols))
        )
    return vectors.selectExpr(
        "id", f"CAST(array({', '.join(vector_cols)}) AS array<double>) AS embedding"
    )
