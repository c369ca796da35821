"""Link group members that satisfy a pairwise predicate, without materializing all pairs in a group.

Each member is first compared with its group's leader, which resolves a cluster of duplicates in linear time. If many
members remain unresolved, they are compared with one block of resolved members, which is also linear. Resolved
members (flagged ``settled``) are already connected to each other. All remaining pairs are split into tiles (block
pairs) of bounded size and distributed across executors. Each tile skips pairs it has already connected and emits at
most one edge per member.

When groups overlap, the same dense cluster would be resolved again in every group. Dense clusters (identified by the
``crowd`` column) are therefore detected up front from a few of their groups and collapsed to one member in all groups.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import find_run_boundaries, expand_ranges
from larder.llm.tasks import Batches, map_batches
from larder.llm.workspace import Workspace
from larder.operators.components import connected_components

# Takes a column of payloads and returns a vectorized predicate over pairs of its row indices.
PairPredicate = Callable[
    [pa.ChunkedArray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

BLOCK_BYTES = 4 << 20
BLOCK_MEMBERS = 512
MIN_DENSE_CLUSTER_SIZE = 32


def find_spanning_edges(
    members: DataFrame, payloads: DataFrame, test: PairPredicate, workspace: Workspace
) -> DataFrame:
    """Return (``node``, ``neighbour``) edges with the same connected components as all within-group matching pairs.

    ``members`` has one row per (``group``, ``node``), and the node with the lowest ``priority`` is the group's leader.
    ``payloads`` holds the binary ``payload`` of each ``node``, which ``test`` uses to decide whether a pair matches.
    """
    followers, matches = _compare_to_leaders(members, payloads, test, workspace)
    resolved = matches.withColumn("settled", F.lit(True)).hint("shuffle_hash")
    flagged = followers.where(F.col("size") > 2).join(
        resolved, ["node", "leader"], "left"
    )
    flagged = flagged.select(
        "group", "node", "leader", F.col("settled").isNotNull().alias("settled")
    )
    return matches.toDF("node", "neighbour").union(
        _find_unresolved_edges(flagged, payloads, test, workspace, mutual=True)
    )


def find_dense_clusters(
    members: DataFrame, payloads: DataFrame, test: PairPredicate, workspace: Workspace
) -> DataFrame:
    """Find large clusters using only leader comparisons. Return each ``node`` and its representative, ``crowd``."""
    prioritized = members.withColumn("priority", F.xxhash64("group", "node"))
    _, matches = _compare_to_leaders(
        prioritized, payloads, test, workspace, smallest=MIN_DENSE_CLUSTER_SIZE
    )
    components = workspace.save(connected_components(matches).toDF("node", "crowd"))
    dense = (
        components.groupBy("crowd")
        .count()
        .where(F.col("count") >= MIN_DENSE_CLUSTER_SIZE)
    )
    return workspace.save(
        components.join(dense.hint("shuffle_hash"), "crowd", "left_semi").select(
            "node", "crowd"
        )
    )


def find_edges_with_clusters(
    members: DataFrame,
    clusters: DataFrame,
    payloads: DataFrame,
    test: PairPredicate,
    workspace: Workspace,
) -> DataFrame:
    """Like :func:`find_spanning_edges`, but for ``members`` with each of ``clusters`` collapsed to its representative.

    A node that shares any group with a cluster is compared with the whole cluster, once. A matching pair may
    therefore be linked even if it shares no group.
    """
    members = members.withColumn("priority", F.lit(0))
    if clusters.isEmpty():
        return find_spanning_edges(members, payloads, test, workspace)
    roots = clusters.where("node = crowd").hint("shuffle_hash")
    unclustered_edges = find_spanning_edges(
        members.join(roots, "node", "left_anti"), payloads, test, workspace
    )
    cluster_groups = (
        members.join(roots, "node").select("group", "crowd").hint("shuffle_hash")
    )
    candidates = (
        members.join(cluster_groups, "group")
        .where("node != crowd")
        .select("node", "crowd")
        .distinct()
    )
    # Compare each pair of clusters only once: the nodes of the one with the higher id probe the other.
    probes = candidates.join(
        clusters.toDF("member", "node").hint("merge"), "node", "left"
    )
    probes = probes.where("member IS NULL OR node > crowd").selectExpr(
        "coalesce(member, node)", "crowd", "false"
    )
    followers = clusters.selectExpr("node", "crowd AS leader", "true AS settled").union(
        probes
    )
    followers = followers.withColumn("group", F.col("leader"))
    return unclustered_edges.union(clusters).union(
        _find_unresolved_edges(followers, payloads, test, workspace, mutual=False)
    )


def _compare_to_leaders(
    members: DataFrame,
    payloads: DataFrame,
    test: PairPredicate,
    workspace: Workspace,
    smallest: int = 2,
) -> tuple[DataFrame, DataFrame]:
    """Return non-leader members with their ``leader``, and the (``node``, ``leader``) pairs that match.

    Groups with fewer than ``smallest`` members are skipped.
    """
    leaders = members.groupBy("group").agg(
        F.min(F.struct("priority", "node"))["node"].alias("leader"), F.count("*")
    )
    leaders = workspace.save(
        leaders.toDF("group", "leader", "size").where(F.col("size") >= smallest)
    )
    followers = members.join(leaders.hint("shuffle_hash"), "group").where(
        F.col("node") != F.col("leader")
    )
    pairs = followers.select("node", "leader").distinct()
    for join_key in ("node", "leader"):
        pairs = pairs.join(
            payloads.toDF(join_key, f"{join_key}_payload").hint("merge"), join_key
        )
    return followers, workspace.save(
        map_batches(
            pairs, partial(_filter_matching_pairs, test), "node long, leader long"
        )
    )


def _find_unresolved_edges(
    followers: DataFrame,
    payloads: DataFrame,
    test: PairPredicate,
    workspace: Workspace,
    mutual: bool,
) -> DataFrame:
    """Return edges from unresolved followers to resolved ones and, if ``mutual``, between unresolved followers."""
    block_fraction = F.greatest(
        F.octet_length("payload") / BLOCK_BYTES, F.lit(1 / BLOCK_MEMBERS)
    ).alias("share")
    members = followers.join(
        payloads.select("node", block_fraction).hint("shuffle_hash"), "node"
    )
    members = workspace.save(
        members.withColumn("seat", F.monotonically_increasing_id())
    )

    def find_edges(placed: DataFrame, partners: str, name: str) -> DataFrame:
        tiles = _tiles(
            placed,
            payloads,
            F.expr(f"if(settled, sequence(0, open - 1), {partners})"),
            name,
        )
        return map_batches(
            tiles, partial(_compare_tiles, test), "node long, neighbour long"
        )

    layouts = workspace.save(_compute_block_layouts(members))
    leader_edges = members.select("node", "leader").limit(0)
    if not (large_groups := layouts.where("open > 1 AND closed > 0")).isEmpty():
        # A "seat" id is specific to one group, so any edge from an unresolved row leads to a resolved row of that group.
        probe_edges = find_edges(
            _assign_blocks(members, large_groups).where("block <= open"),
            "array(open)",
            "seat",
        )
        matched = probe_edges.select(
            F.explode(F.array("node", "neighbour")).alias("seat"),
            F.lit(True).alias("reached"),
        )
        members = members.join(matched.distinct().hint("shuffle_hash"), "seat", "left")
        members = workspace.save(
            members.withColumn("settled", F.expr("settled OR reached IS NOT NULL"))
        )
        layouts = workspace.save(_compute_block_layouts(members))
        leader_edges = members.where("reached").select("node", "leader")
    partners = f"sequence({'0' if mutual else 'open'}, open + closed - 1)"
    return find_edges(_assign_blocks(members, layouts), partners, "node").union(
        leader_edges
    )


def _compute_block_layouts(members: DataFrame) -> DataFrame:
    """Count the unresolved (``open``) and resolved (``closed``) blocks of each group that has unresolved members."""

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("share")).otherwise(0)))

    resolved = F.col("settled")
    layouts = members.groupBy("group").agg(
        count_blocks(~resolved).alias("open"), count_blocks(resolved).alias("closed")
    )
    return layouts.where(F.col("open") > 0)


def _assign_blocks(members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Hash each member of the groups in ``layouts`` to a ``block``. Unresolved blocks are numbered first."""
    node_hash = F.xxhash64("node")
    block = F.when(
        F.col("settled"), F.col("open") + F.pmod(node_hash, "closed")
    ).otherwise(F.pmod(node_hash, "open"))
    return members.join(layouts.hint("shuffle_hash"), "group").withColumn(
        "block", block
    )


def _tiles(
    placed: DataFrame, payloads: DataFrame, partners: Column, name: str
) -> DataFrame:
    """Pair each block with each of its ``partners`` to form tiles, using column ``name`` as the node id."""
    block, other = F.col("block"), F.col("other")
    return (
        placed.join(payloads.hint("merge"), "node")
        .withColumn("other", F.explode(partners))
        .select(
            F.xxhash64("group", F.least(block, other), F.greatest(block, other)).alias(
                "tile"
            ),
            F.signum(block - other).cast("byte").alias("side"),
            F.col(name).alias("node"),
            "payload",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "side", "node")
    )


def _filter_matching_pairs(test: PairPredicate, batches: Batches) -> Batches:
    for batch in batches:
        row_idx = np.arange(len(batch))
        predicate = test(
            pa.chunked_array([batch["node_payload"], batch["leader_payload"]])
        )
        yield batch.select(["node", "leader"]).filter(
            predicate(row_idx, row_idx + len(batch))
        )


def _compare_tiles(test: PairPredicate, batches: Batches) -> Batches:
    """Yield edges, vectorized across tiles: step n compares each tile's n-th left member with all to its right."""
    for table in _rebatch_by_tile(batches):
        predicate = test(table["payload"])
        side = table["side"].to_numpy()
        nodes, node_idx = np.unique(table["node"].to_numpy(), return_inverse=True)
        bounds = find_run_boundaries(table["tile"].to_numpy())
        roots = np.arange(len(nodes))
        current, stops = bounds[:-1], bounds[1:]
        right_starts = current + np.add.reduceat(side < 0, current)
        while len(
            current := current[
                (is_active := (side[current] <= 0) & (current + 1 < stops))
            ]
        ):
            right_starts = np.maximum(right_starts[is_active], current + 1)
            stops = stops[is_active]
            left = np.repeat(current, stops - right_starts)
            right = expand_ranges(right_starts, stops - right_starts)
            is_disconnected = roots[node_idx[left]] != roots[node_idx[right]]
            left = left[is_disconnected]
            right = right[is_disconnected]
            is_match = predicate(left, right)
            roots = _union_components(
                roots, node_idx[left[is_match]], node_idx[right[is_match]]
            )
            current = current + 1
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes[non_roots], "neighbour": nodes[roots[non_roots]]}
        )


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile is split across tables."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if last_tile_start := find_run_boundaries(batch["tile"].to_numpy())[-2]:
            yield pa.Table.from_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _union_components(
    roots: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each element's root, the smallest element in its component."""
    while (roots[first] != roots[second]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[first], roots[second]),
            np.minimum(roots[first], roots[second]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
