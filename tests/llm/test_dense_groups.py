import numpy as np
import pytest

from tallymart.llm import dense_groups
from tallymart.workspace import WorkingTables
from tests.support import rows


def generate_cluster(seed, size, noise, length=16):
    rng = np.random.default_rng(seed)
    return rng.normal(size=length) + noise * rng.normal(size=(size, length))


def members(spark, groups):
    records = [
        (component_id, 1000 * component_id + index, 1 + index % 3, vector)
        for component_id, points in enumerate(groups)
        for index, vector in enumerate(points.tolist())
    ]
    schema = "component_id long, node long, copies long, vector array<double>"
    return spark.createDataFrame(records, schema).coalesce(2)


def brute_force_near_duplicates(groups, threshold):
    for component_id, points in enumerate(groups):
        unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        np.fill_diagonal(adjacency, False)
        counts = adjacency @ (1 + np.arange(len(points)) % 3)
        yield from enumerate(counts.tolist(), 1000 * component_id)


@pytest.mark.parametrize("threshold", [0.98, -0.5])
def test_link_counts_match_brute_force_for_any_core_fraction(spark, threshold):
    groups = [
        generate_cluster(seed, 90, noise) for seed, noise in enumerate([0.01, 0.1, 0.2])
    ]
    groups += [
        np.array([[1.0, 0.0], [-1.0, 0.0]]),
        generate_cluster(9, 1, 0.0, length=3),
    ]
    with WorkingTables() as working_tables:
        link_counts_df = dense_groups.count_links(
            members(spark, groups), threshold, 16, working_tables
        )
        assert rows(link_counts_df.groupBy("node").sum("links")) == list(
            brute_force_near_duplicates(groups, threshold)
        )


def test_core_nodes_are_compared_only_with_non_core_nodes(spark):
    tight_cluster = generate_cluster(1, 400, 0.01)
    members_df = members(
        spark, [tight_cluster, np.vstack([tight_cluster, tight_cluster[:1] + 0.3])]
    )
    flagged_df = dense_groups._with_core_flag(members_df, 0.98, block_nodes=20)
    tiles_df = dense_groups._assign_tiles(
        flagged_df.join(dense_groups._summarize_groups(flagged_df, 20), "component_id")
    )
    assert rows(tiles_df.filter("asking").groupBy("component_id").count()) == [
        (1, 400 + 21)
    ]
