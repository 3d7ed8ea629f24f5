import tracemalloc

import numpy as np
import pyarrow as pa

from fraudsieve.operators.gini import SplitParams
from fraudsieve.operators.growth_tasks import grow_subtrees

N_FEATURES, BATCH_ROWS = 100, 1_000
BATCH_BYTES = 8 * N_FEATURES * BATCH_ROWS


def noise_batch(seed):
    """Build a batch of root-node rows with random labels, so about half of all split points are candidates."""
    rng = np.random.default_rng(seed)
    columns = {
        name: np.full(BATCH_ROWS, value)
        for name, value in {"tree_no": 1, "node_no": 0, "depth": 0}.items()
    }
    columns["features"] = list(rng.normal(size=(BATCH_ROWS, N_FEATURES)))
    return pa.record_batch(
        columns
        | {"class_label": rng.integers(0, 2, BATCH_ROWS), "weights": [[1]] * BATCH_ROWS}
    )


def measure_peak_bytes(table, rule):
    tracemalloc.start()
    try:
        grow_subtrees(table, rule)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_peak_memory_does_not_scale_with_features_per_split():
    table = pa.Table.from_batches(map(noise_batch, range(20)))
    assert measure_peak_bytes(table, SplitParams(2)) < 1.2 * measure_peak_bytes(
        table, SplitParams(2, features_per_split=2)
    )


def test_task_peak_memory_is_below_input_size():
    table = pa.Table.from_batches(map(noise_batch, range(40)))
    assert (
        measure_peak_bytes(table, SplitParams(2, features_per_split=10))
        < 40 * BATCH_BYTES
    )


def test_batches_are_released_incrementally_and_yield_same_tree_as_full_table():
    rule = SplitParams(4, 10, features_per_split=10)
    allocated_bytes = []

    def generate_batches():
        for seed in range(20):
            allocated_bytes.append(pa.total_allocated_bytes())
            yield noise_batch(seed)

    nodes = grow_subtrees(generate_batches(), rule)
    assert max(allocated_bytes) - allocated_bytes[0] < 3 * BATCH_BYTES
    assert nodes.equals(
        grow_subtrees(pa.Table.from_batches(generate_batches()).combine_chunks(), rule)
    )
