from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fraudsieve.errors import InputError
from fraudsieve.operators import neighbor_tasks
from fraudsieve.operators.approximate_neighbors import neighbor_graph
from fraudsieve.operators.neighbors import NeighborSearch, nearest_neighbors
from fraudsieve.plans.preparation import minority_knn_approx
from fraudsieve.storage.scratch import stage
from tests.support import (
    make_examples_df,
    collect_sorted_rows,
    standardise_features,
    brute_force_neighbors,
    load_valid_payments,
)

RANDOM = np.random.default_rng(3)
CLUSTERS = RANDOM.normal(0, 10, (12, 6)).repeat(100, axis=0) + RANDOM.normal(
    size=(1_200, 6)
)
POINT_SETS = {
    "clusters and a far outlier": np.r_[CLUSTERS, np.full((1, 6), 1e6)],
    "a third are copies": np.r_[
        RANDOM.normal(size=(800, 29)), np.ones((400, 29)), np.zeros((6, 29))
    ],
    "a grid full of ties": RANDOM.integers(0, 9, (1_000, 3)),
    "nearly identical": np.r_[
        5 + 1e-9 * RANDOM.normal(size=(500, 4)), RANDOM.normal(size=(500, 4))
    ],
}
MANY_BLOCKS = NeighborSearch(block_rows=100)


def collect_neighbors(df):
    neighbors = defaultdict(list)
    for row in sorted(df.collect()):
        neighbors[row.txn_id].append((row.distance, row.neighbor_id))
        assert row.neighbor_rank == len(neighbors[row.txn_id])
    return dict(neighbors)


def compute_recall(actual, expected):
    return np.mean(
        [
            distance <= expected[txn_id][-1][0] + 1e-9
            for txn_id in actual
            for distance, _ in actual[txn_id]
        ]
    )


@pytest.mark.parametrize(
    "search", [NeighborSearch(), MANY_BLOCKS], ids=["one block", "many blocks"]
)
@pytest.mark.parametrize("name", POINT_SETS)
def test_exact_search_matches_brute_force(spark, name, search):
    points = POINT_SETS[name]
    ids = np.random.default_rng(4).permutation(len(points)) * 7 - 900
    actual = collect_neighbors(
        nearest_neighbors(make_examples_df(spark, points, ids=ids), search)
    )
    assert actual == brute_force_neighbors(ids, points)


def test_filter_restricts_queries_but_not_candidates(spark, as_if_large):
    points = POINT_SETS["a third are copies"]
    actual = collect_neighbors(
        nearest_neighbors(
            make_examples_df(spark, points), MANY_BLOCKS, wanted="txn_id % 7 = 0"
        )
    )
    assert actual == {
        txn_id: neighbors
        for txn_id, neighbors in brute_force_neighbors(
            range(len(points)), points
        ).items()
        if txn_id % 7 == 0
    }


def test_each_block_pair_is_searched_once(spark, monkeypatch):
    search_tile = neighbor_tasks.search_tile
    n_tiles = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        neighbor_tasks,
        "search_tile",
        lambda tile, k: n_tiles.add(1) or search_tile(tile, k),
    )
    assert (
        len(nearest_neighbors(make_examples_df(spark, CLUSTERS), MANY_BLOCKS).collect())
        == 5 * 1_200
    )
    assert n_tiles.value == 12 * 13 // 2


@pytest.mark.parametrize("recall", [None, 0.9])
@pytest.mark.parametrize("n_points", [0, 1, 2, 6])
def test_small_input_returns_all_other_points_as_neighbors(spark, n_points, recall):
    points = np.arange(2.0 * n_points).reshape(n_points, 2)
    result_df = nearest_neighbors(
        make_examples_df(spark, points), NeighborSearch(recall=recall)
    )
    assert result_df.count() == n_points * max(n_points - 1, 0)


def test_approximate_search_reaches_target_recall_without_exhaustive_search(spark):
    points = np.random.default_rng(5).normal(size=(4_000, 29))
    points_df = make_examples_df(spark, points)
    search = NeighborSearch(recall=0.95, leaf_rows=400, block_rows=500)
    result_df = nearest_neighbors(points_df, search)
    actual = collect_neighbors(result_df)

    assert (
        0.92
        <= compute_recall(actual, brute_force_neighbors(range(len(points)), points))
        < 1
    )
    assert len(actual) == len(points)
    for txn_id, neighbors in actual.items():
        distances, neighbor_ids = zip(*neighbors)
        assert len({txn_id, *neighbor_ids}) == 6 and neighbors == sorted(neighbors)
        np.testing.assert_allclose(
            distances,
            np.linalg.norm(points[list(neighbor_ids)] - points[txn_id], axis=1),
        )
    assert collect_sorted_rows(
        nearest_neighbors(points_df.repartition(3), search)
    ) == collect_sorted_rows(result_df)


def test_comparisons_per_point_stay_stable_when_input_quadruples(spark):
    def compute_avg_comparisons(n_points):
        points_df = make_examples_df(
            spark, np.random.default_rng(6).normal(size=(n_points, 6))
        ).drop("class_label")
        graph_df = neighbor_graph(
            points_df, k=5, recall=0.9, leaf_rows=200, block_rows=5_000, seed=1
        )
        return graph_df.selectExpr("avg(n_compared)").first()[0]

    assert (
        compute_avg_comparisons(16_000) <= 1.2 * compute_avg_comparisons(4_000) < 2_400
    )


def test_default_scan_rate_decreases_with_input_size_in_29_dimensions(spark):
    def compute_scan_rate(n_points):
        points = np.random.default_rng(7).normal(size=(n_points, 29))
        search = NeighborSearch(recall=0.9)
        df = stage(
            spark.createDataFrame(
                pa.table({"txn_id": range(n_points), "features": list(points)})
            )
        )
        graph = neighbor_graph(
            df, search.k, search.recall, search.leaf_rows, search.block_rows, seed=1
        ).toPandas()
        sample = graph[graph.txn_id < 500]
        kth_distances = [
            np.partition(np.linalg.norm(points - points[txn_id], axis=1), 5)[5]
            for txn_id in sample.txn_id
        ]
        assert (
            np.stack(sample.distances).T <= np.add(kth_distances, 1e-9)
        ).mean() >= 0.9
        return (graph.n_compared.mean() + 2 * n_points / search.leaf_rows) / n_points

    assert compute_scan_rate(60_000) < 0.7 * compute_scan_rate(15_000) < 0.35


@pytest.mark.parametrize("name", POINT_SETS)
def test_approximate_search_applies_query_filter_across_shards(spark, name):
    points = POINT_SETS[name]
    search = NeighborSearch(recall=0.9, leaf_rows=16, block_rows=160)
    actual = collect_neighbors(
        nearest_neighbors(
            make_examples_df(spark, points), search, wanted="txn_id % 3 = 0"
        )
    )
    assert {
        txn_id: len(set(neighbors)) for txn_id, neighbors in actual.items()
    } == dict.fromkeys(range(0, len(points), 3), 5)
    expected = brute_force_neighbors(range(len(points)), points)
    assert (
        np.mean(
            [
                distance <= expected[txn_id][-1][0]
                for txn_id in actual
                for distance, _ in actual[txn_id]
            ]
        )
        >= 0.9
    )


def test_approximate_search_handles_duplicates(spark):
    points = POINT_SETS["a third are copies"]
    actual = collect_neighbors(
        nearest_neighbors(make_examples_df(spark, points), NeighborSearch(recall=0.9))
    )
    assert [len(neighbors) for neighbors in actual.values()] == [5] * len(points)
    assert (
        compute_recall(actual, brute_force_neighbors(range(len(points)), points)) >= 0.9
    )


def test_approximate_minority_neighbors(spark, any_dir):
    valid_payments = load_valid_payments(any_dir)
    minority = standardise_features(valid_payments)[valid_payments.class_label == 1]
    actual = collect_neighbors(minority_knn_approx(spark, any_dir))
    assert set(actual) == set(minority.index) and {
        len(neighbors) for neighbors in actual.values()
    } == {5}
    assert (
        compute_recall(actual, brute_force_neighbors(minority.index, minority)) >= 0.9
    )


@pytest.mark.parametrize("options", [{"k": 0}, {"recall": 0}, {"recall": 95}])
def test_rejects_invalid_search_options(options):
    with pytest.raises(InputError):
        NeighborSearch(**options)


@pytest.mark.parametrize("n_copies", [7, 32, 33])
def test_duplicates_have_same_neighbors_with_or_without_deduplication(spark, n_copies):
    points = np.random.default_rng(8).normal(size=(200, 3))
    points[: 3 * n_copies : 3] = points[0]
    actual = collect_neighbors(nearest_neighbors(make_examples_df(spark, points)))
    expected = brute_force_neighbors(range(200), points)
    assert {
        txn_id: [neighbor_id for _, neighbor_id in neighbors]
        for txn_id, neighbors in actual.items()
    } == {
        txn_id: [neighbor_id for _, neighbor_id in neighbors]
        for txn_id, neighbors in expected.items()
    }
