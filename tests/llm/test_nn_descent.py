import numpy as np
import pytest

from tallymart.llm import jobs, nn_descent
from tallymart.llm.nn_descent import SearchConfig, find_near_duplicates
from tallymart.workspace import WorkingTables
from tests.llm.corpus import (
    smallest_reachable,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import create_df, rows

RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def create_embeddings_df(spark, records):
    return spark.createDataFrame(
        records, "vec_id long, embedding array<double>, label int"
    )


def brute_force_components(points, labels, threshold):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & np.equal.outer(
        labels, labels
    )
    np.fill_diagonal(adjacency, False)
    component_ids = smallest_reachable(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
        for n in range(len(points))
    ]


def make_clustered_points(sizes, noise, seed=1):
    rng = np.random.default_rng(seed)
    centres = np.repeat(rng.normal(size=(len(sizes), 32)), sizes, axis=0)
    return centres + noise * rng.normal(size=centres.shape)


def test_links_match_brute_force_across_cluster_sizes(spark):
    points = make_clustered_points(
        [1] * 600 + [2] * 60 + [3, 5, 9, 20, 40, 250], noise=0.125
    )
    points = np.random.default_rng(2).permutation(
        np.vstack([points, points[-30:], points[:5]])
    )
    labels = (points[:, 0] > 0).astype(int)
    embeddings_df = create_embeddings_df(
        spark, list(zip(range(len(points)), points.tolist(), labels.tolist()))
    )
    result_df = find_near_duplicates(
        embeddings_df, SearchConfig(threshold=0.98, block_nodes=100), within="label"
    )
    assert rows(result_df.select(RESULT_COLUMNS)) == brute_force_components(
        points, labels, 0.98
    )
    assert result_df.first().audit_recall >= 0.99


def test_dense_groups_bridged_by_single_link_form_one_component(spark):
    # Even and odd ids form separate groups, bridged only by the link between 198 and 199.
    angles = np.array([0.0, 0.49] * 99 + [0.15, 0.34]) + 1e-5 * np.arange(200)
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    embeddings_df = create_embeddings_df(
        spark, [(n, point, 0) for n, point in enumerate(points.tolist())]
    )
    actual = rows(
        find_near_duplicates(embeddings_df, SearchConfig(threshold=0.98)).select(
            RESULT_COLUMNS
        )
    )
    assert actual == brute_force_components(points, np.zeros(200), 0.98)
    assert actual[-2:] == [(198, 100, 0, False), (199, 100, 0, False)]


def test_finds_single_links_to_and_near_dense_group_in_skewed_cells(spark):
    def make_vectors_at_angle(angle, directions):
        return np.column_stack(
            [np.full(len(directions), np.cos(angle)), np.sin(angle) * directions]
        )

    directions = np.random.default_rng(3).normal(size=(840, 63))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    dense_group = make_vectors_at_angle(0.09, directions[:800])
    outer_points = make_vectors_at_angle(0.285, directions[760:800])
    points = np.vstack(
        [
            dense_group,
            outer_points,
            make_vectors_at_angle(0.25, directions[800:]),
            make_vectors_at_angle(0.26, directions[800:]),
        ]
    )
    embeddings_df = create_embeddings_df(
        spark, [(n, point, 0) for n, point in enumerate(points.tolist())]
    )
    result_df = find_near_duplicates(
        embeddings_df, SearchConfig(threshold=0.98, block_nodes=50)
    )
    assert rows(result_df.select(RESULT_COLUMNS)) == brute_force_components(
        points, np.zeros(len(points)), 0.98
    )
    assert result_df.first().audit_recall == 1


def test_compares_all_pairs_in_multi_block_cell(spark):
    config = SearchConfig(threshold=0.98, block_nodes=8)
    records = list(enumerate(make_clustered_points([2] * 30, noise=0.01).tolist()))
    nodes_df = spark.createDataFrame(records, "node long, vector array<double>")
    with WorkingTables() as working_tables:
        edges_df = nn_descent._compare_within_cells(
            nodes_df.selectExpr("0L AS cell", "node"), nodes_df, config, working_tables
        )
        links_df = (
            edges_df.filter("cosine >= 0.98").select("node", "neighbour").distinct()
        )
        assert rows(links_df) == [(n, n ^ 1) for n in range(60)]


def test_recall_estimate_detects_missing_links_beyond_neighbour_list_limit(spark):
    records = list(enumerate(make_clustered_points([101], noise=0.01).tolist()))
    nodes_df = spark.createDataFrame(records, "node long, vector array<double>")
    nodes_df = nodes_df.selectExpr("*", "0L AS space", "2L AS copies")
    link_counts_df = nodes_df.selectExpr(
        "node", "copies", "80L + copies - 1 AS n_links"
    )
    assert nn_descent._estimate_link_count_recall(
        link_counts_df, nodes_df, SearchConfig(threshold=0.98), 0
    ) == pytest.approx(0.4)


def test_nn_descent_expands_path_to_complete_graph_with_full_recall(spark):
    config = SearchConfig(threshold=0.98, list_size=2)
    records = list(enumerate(make_clustered_points([12], noise=0.01).tolist()))
    nodes_df = spark.createDataFrame(records, "node long, vector array<double>")
    nodes_df = nodes_df.selectExpr("*", "0L AS space")
    path_edges = [(n, n + 1, 0.99, True) for n in range(11)]
    path_df = create_df(
        spark,
        "node bigint, neighbour bigint, cosine double, is_new boolean",
        *path_edges
    )
    assert nn_descent._estimate_graph_recall(
        path_df, nodes_df, config, 0
    ) == pytest.approx(1 / 12)
    with WorkingTables() as working_tables:
        graph_df = nn_descent._run_nn_descent(
            path_df.selectExpr("*", "false is_full"), nodes_df, config, working_tables
        )
        assert (
            graph_df.count() == 12 * 11
            and nn_descent._estimate_graph_recall(graph_df, nodes_df, config, 0) == 1
        )


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    records = [
        *((n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)),
        *[(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)],
        *[(23, [1.0, 1.0, 0.0], 1), (None, [1.0, 1.0], 1)],
        *[
            (30, [1.0, 1.0], 1),
            (30, [1.0, 1.0], 1),
            (31, [1e300, 1e300], 1),
            (32, [1e-300] * 2, 1),
        ],
    ]
    result_df = find_near_duplicates(
        with_conflicting_columns(create_embeddings_df(spark, records)), within="label"
    )
    singletons = [(n, 0, n, True) for n in [*range(12), 20, 21, 22, 23]]
    assert rows(result_df.select(RESULT_COLUMNS)) == singletons + [
        (n, 2, 30, n == 30) for n in (30, 31, 32)
    ]


def test_cosine_threshold_is_inclusive(spark):
    embeddings_df = create_embeddings_df(
        spark, [(1, [1.0, 0.0], 1), (2, [4.0, 3.0], 2), (3, [4.0, -3.001], None)]
    )
    result_df = find_near_duplicates(embeddings_df, SearchConfig(threshold=0.8))
    assert rows(result_df.select(RESULT_COLUMNS)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_embeddings_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, small_dir):
    records = sorted(
        read_parquet_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    points, labels = (
        np.array([row[name] for row in records]) for name in ("embedding", "label")
    )
    result_df = jobs.near_vector_groups(spark, small_dir).select(RESULT_COLUMNS)
    assert rows(result_df) == brute_force_components(points, labels, 0.98)
