"""Connected components by randomised contraction.

Implements the algorithm from Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.scratch import materialize

# Reuse the seed across passes: with the same hash, a hub takes the ID of its lowest-hash neighbour in one pass and
# all its other neighbours merge into it in the next.
PASSES_PER_SEED = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another node with its ``component``, identified by one member's ID.

    ``edges`` has two columns of node IDs. Each pass merges every node into the neighbour with the lowest
    hash, which shrinks the graph by a constant factor regardless of topology. The number of passes is therefore
    logarithmic in the size of the largest component, and converged components drop out of later passes.
    Neighbours are aggregated rather than collected into lists, so high-degree nodes are safe.
    """
    edges = edges.toDF("node", "neighbour")
    components = edges.select("node", F.col("node").alias("component")).limit(0)
    merge_mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        merge_mappings.append(
            _find_merge_targets(edges, seed=len(merge_mappings) // PASSES_PER_SEED)
        )
        edges = _normalize_edges(_contract_edges(edges, merge_mappings[-1]))
    for mapping in reversed(merge_mappings):
        components = mapping.join(
            components.withColumnRenamed("node", "target"), "target", "left"
        ).select("node", F.coalesce("component", "target").alias("component"))
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    node_cols = ("node", "neighbour")
    non_loop_edges = edges.where(F.col("node") != F.col("neighbour"))
    return materialize(
        non_loop_edges.select(F.least(*node_cols), F.greatest(*node_cols))
        .toDF(*node_cols)
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours."""
    hashed_nodes = [
        F.struct(F.xxhash64(F.lit(seed), col).alias("hash"), F.col(col).alias("id"))
        for col in ("node", "neighbour")
    ]
    candidates = edges.select(
        F.explode(F.array("node", "neighbour")).alias("node"),
        F.least(*hashed_nodes).alias("offer"),
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("offer")["id"].alias("target"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for col in ("node", "neighbour"):
        edges = (
            edges.join(mapping.toDF(col, "target"), col)
            .drop(col)
            .withColumnRenamed("target", col)
        )
    return edges
