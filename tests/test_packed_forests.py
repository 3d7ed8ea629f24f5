import pickle
import tracemalloc

import numpy as np
import pyarrow as pa

from fraudsieve.operators.scaling import Scaler
from fraudsieve.operators.tree_model import TreeModel
from fraudsieve.operators.tree_tasks import add_leaf_shares

N_TREES, N_SPLITS = 64, 2**13 - 1
TREE_NODES = 2 * N_SPLITS + 1


def make_large_forest(spark):
    """Build a forest of full single-feature trees with pseudorandom thresholds and fraud in every third leaf."""
    nodes_df = spark.range(N_TREES * TREE_NODES).selectExpr(
        f"int(id DIV {TREE_NODES} + 1) AS tree_no",
        f"id % {TREE_NODES} AS node_no",
        f"if(node_no < {N_SPLITS}, 1, -1) AS feature_no",
        "sin(id) AS threshold",
        "if(feature_no > 0, 2 * node_no + 1, -1) AS left_no",
        "if(feature_no > 0, 2 * node_no + 2, -1) AS right_no",
        "if(feature_no > 0, abs(cos(id)), double(id % 3 = 0)) AS fraud_share",
    )
    return TreeModel("large", Scaler(("amount",), (0.0,), (1.0,)), nodes_df)


def votes_by_hand(value):
    root_offsets = np.arange(N_TREES) * TREE_NODES
    current_nodes = np.zeros(N_TREES, int)
    while current_nodes[0] < N_SPLITS:
        current_nodes = (
            2 * current_nodes + 1 + (value > np.sin(root_offsets + current_nodes))
        )
    return np.count_nonzero((root_offsets + current_nodes) % 3 == 0)


def test_task_scores_without_fully_unpacking_large_forest(spark):
    (tree_group,), values = make_large_forest(spark)._groups, [-0.7, 0.1, 0.6]
    serialized_group = pickle.dumps(tree_group.value)
    tracemalloc.start()
    try:
        votes = add_leaf_shares(
            pa.array([[value] for value in values]),
            pa.array([0.0] * 3),
            pickle.loads(serialized_group),
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert votes.to_pylist() == list(map(votes_by_hand, values))
    assert peak_bytes < 20 * N_TREES * TREE_NODES


def test_scoring_collects_only_a_few_bytes_per_node(spark, monkeypatch):
    forest = make_large_forest(spark)
    collected_bytes = []

    def with_size_tracking(fetch):
        def fetch_and_measure(df):
            collected_bytes.append(len(pickle.dumps(result := fetch(df))))
            return result

        return fetch_and_measure

    for method_name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(
            type(forest.nodes),
            method_name,
            with_size_tracking(getattr(type(forest.nodes), method_name)),
        )
    scored_df = forest.score(spark.sql("SELECT array(0.1D) AS features"))
    assert scored_df.first().probability == votes_by_hand(0.1) / N_TREES
    assert sum(collected_bytes) < 8 * N_TREES * TREE_NODES
