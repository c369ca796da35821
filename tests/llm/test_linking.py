"""Tests on synthetic 1-D points that linking finds all components and scales linearly with cluster size."""

import numpy as np
import pytest

from larder.llm import linking
from larder.llm.arrays import from_binary
from larder.llm.workspace import Workspace


def make_distance_predicate(max_distance):
    def build_predicate(payloads):
        positions = from_binary(payloads, np.int64)[0]
        return (
            lambda left, right: abs(positions[left] - positions[right]) <= max_distance
        )

    return build_predicate


def make_points(spark, positions):
    rows = [
        (node, np.int64(position).tobytes()) for node, position in enumerate(positions)
    ]
    return spark.createDataFrame(rows, "node long, payload binary").coalesce(2)


def reference_components(edges_df):
    components = []
    for edge in map(set, edges_df.collect()):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return sorted(map(sorted, components))


@pytest.fixture
def tile_rows(monkeypatch):
    """The row count of each ``linking._tiles`` result, recorded with the block size set to eight."""
    row_counts, original_tiles = [], linking._tiles

    def counting_tiles(*args):
        tiles_df = original_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 8)
    monkeypatch.setattr(linking, "_tiles", counting_tiles)
    return row_counts


def test_cluster_far_from_leader_avoids_all_pairs_comparison(spark, tile_rows):
    positions = [0] + [10] * 100 + [20] * 300 + [30, 40, 100, 105, 200]
    payloads_df = make_points(spark, positions)
    with Workspace() as workspace:
        members_df = payloads_df.selectExpr("0L AS group", "node", "node AS priority")
        edges_df = linking.find_spanning_edges(
            members_df, payloads_df, make_distance_predicate(10), workspace
        )
        assert reference_components(edges_df) == [list(range(403)), [403, 404]]
    assert sum(tile_rows) < 5 * len(positions)
