"""Tests that a near-duplicate cluster is indexed as one entry without losing edges. All data is synthetic."""

from larder.llm import linking, near_duplicates
from larder.llm.workspace import Workspace
from tests.comparing import values
from tests.llm.samples import make_corpus, random_words
from tests.llm.test_linking import (
    reference_components,
    make_points,
    make_distance_predicate,
)


def test_cluster_members_are_not_indexed_under_every_key(spark, monkeypatch):
    index_row_counts = []
    original_save = Workspace.save

    def counting_save(workspace, df):
        saved_df = original_save(workspace, df)
        if "group" in saved_df.columns:
            index_row_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(Workspace, "save", counting_save)
    words = random_words(7, 300)
    texts = [" ".join([*words[:i], f"edit{i}", *words[i + 1 :]]) for i in range(300)]
    components_df = near_duplicates.find_near_duplicate_components(
        make_corpus(spark, list(enumerate(texts)))
    )
    assert values(components_df, "component_id") == [0] * 300
    assert max(index_row_counts) < 20 * 300


def test_finds_edges_to_any_cluster_member(spark):
    payloads_df = make_points(spark, [0, 10, 20, 30, 40, 50, -10, 500, 505, 900, 910])
    rows = [(0, 1), (1, 1), (2, 1), (3, 5), (4, 5), (5, 5), (9, 9), (10, 9)]
    clusters_df = spark.createDataFrame(rows, "node long, crowd long")
    members_df = spark.createDataFrame(
        [(0, node) for node in (1, 5, 6, 7, 8, 9)], "group long, node long"
    )
    with Workspace() as workspace:
        edges_df = linking.find_edges_with_clusters(
            members_df, clusters_df, payloads_df, make_distance_predicate(10), workspace
        )
        assert reference_components(edges_df) == [list(range(7)), [7, 8], [9, 10]]
