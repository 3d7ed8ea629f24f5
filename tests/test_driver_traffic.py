from dataclasses import replace

import numpy as np

from fraudsieve.operators import smote
from fraudsieve.operators.neighbors import EXACT
from tests.support import make_examples_df


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_large_neighbor_graph_produces_same_samples_without_broadcast(spark, capsys):
    examples_df = make_examples_df(
        spark, np.random.default_rng(1).normal(size=(2_000, 29)), [1] * 2_000
    )
    graph = smote.NeighborGraph.find(
        examples_df, {0: 5_000, 1: 2_000}, 29, 42, EXACT, 3_000
    ).staged()
    shuffled_df = graph.samples(3_000)
    broadcast_df = replace(graph, n_bytes=0).samples(3_000)
    assert "Broadcast" not in get_query_plan(
        shuffled_df, capsys
    ) and "Broadcast" in get_query_plan(broadcast_df, capsys)
    samples = sorted(shuffled_df.collect())
    assert len(samples) == 3_000 and samples == sorted(broadcast_df.collect())
