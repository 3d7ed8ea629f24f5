import numpy as np

from fraudsieve.operators import exact_splits, scan_tasks, tree_growth
from fraudsieve.operators.gini import SplitParams
from tests.test_tree_growth import (
    collect_sorted_nodes,
    grow_trees_from_points,
    reference_tree,
)


def reference_unweighted_tree(points, labels, rule):
    return reference_tree(
        [(values, label, 1) for values, label in zip(points.tolist(), labels.tolist())],
        rule,
    )


def test_batched_range_scans_find_exact_splits_without_exploding_rows(
    spark, monkeypatch, capsys
):
    original_tally = exact_splits._tally

    def tally_and_explain(*args):
        (ranges_df := original_tally(*args)).explain()
        return ranges_df

    monkeypatch.setattr(exact_splits, "_tally", tally_and_explain)
    monkeypatch.setattr(exact_splits, "_RANGES_PER_SCAN", 2)
    rng = np.random.default_rng(5)
    rule = SplitParams(max_depth=2)
    points = np.column_stack(
        [rng.normal(size=(200, 3)) / 1e3, rng.choice([-0.0, 0.0, 1e-300, -1e300], 200)]
    )
    labels = rng.integers(0, 2, 200)
    assert collect_sorted_nodes(
        grow_trees_from_points(spark, points, labels, rule, task_rows=1)
    ) == reference_unweighted_tree(points, labels, rule)
    plan_text = capsys.readouterr().out
    assert (
        "HashAggregate" in plan_text
        and "Generate" not in plan_text
        and "Join" not in plan_text
    )


def test_small_nodes_at_all_depths_share_one_file_scan(spark, monkeypatch, capsys):
    original_finish = tree_growth._finish
    depths = set()

    def explain_and_finish(df, *args):
        df.explain()
        depths.update(row.depth for row in df.collect())
        return original_finish(df, *args)

    monkeypatch.setattr(tree_growth, "_finish", explain_and_finish)
    # Each feature isolates ten rows, eight of them fraud, so every level splits off one small node.
    points = (np.arange(200)[:, None] // 10 == np.arange(3)).astype(float)
    labels = ((np.arange(200) < 30) & (np.arange(200) % 5 > 0)).astype(int)
    rule = SplitParams(15, 10)
    assert collect_sorted_nodes(
        grow_trees_from_points(spark, points, labels, rule, task_rows=20)
    ) == reference_unweighted_tree(points, labels, rule)
    assert depths == {1, 2, 3} and capsys.readouterr().out.count("FileScan") == 1


def test_single_refinement_scan_finds_split_and_reads_only_candidate_feature(
    spark, monkeypatch, capsys
):
    original_tally = exact_splits._tally
    features_read_per_scan = []

    def tally_and_explain(*args):
        (ranges_df := original_tally(*args)).explain("formatted")
        (schema,) = (
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("ReadSchema")
        )
        features_read_per_scan.append(schema.count("feature"))
        return ranges_df

    monkeypatch.setattr(exact_splits, "_tally", tally_and_explain)
    rng = np.random.default_rng(6)
    rule = SplitParams(max_depth=1)
    points = np.column_stack(
        [rng.integers(0, 9, (20_000, 5)), rng.normal(1e6, 3_000, 20_000)]
    )
    labels = (points[:, 5] > 1e6).astype(int)
    assert collect_sorted_nodes(
        grow_trees_from_points(spark, points, labels, rule, task_rows=1)
    ) == collect_sorted_nodes(grow_trees_from_points(spark, points, labels, rule))
    assert features_read_per_scan == [0, 1]


def test_bands_cover_all_finite_doubles_and_include_their_bounds():
    bands = np.arange(-(2**15), 2**15)
    low, high = scan_tasks._band_bounds(bands)
    assert (scan_tasks._assign_bands(low) == bands).all() and (
        scan_tasks._assign_bands(high) == bands
    ).all()
    assert (np.nextafter(high[:-1], np.inf) == low[1:]).all() and -low[0] == high[
        -1
    ] == np.finfo(float).max
