"""Exact split finding for nodes too large for a single task, without sorting or shuffling their rows.

The first scan builds a histogram of each candidate feature. The boundaries of its value ranges give the best split so
far, and an upper bound on the gain prunes nearly every range. Later scans refine the remaining (open) ranges until
none is left, reading only the remaining candidate features and those needed to route rows to the nodes. Only
aggregates are shuffled, and equal values form a single range regardless of their row count.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import count
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from fraudsieve.operators import growth_tasks, scan_tasks
from fraudsieve.operators.gini import SplitParams
from fraudsieve.operators.scan_tasks import Node, Splits
from fraudsieve.storage.scratch import stage, temporary_tables

NODE_KEY = ["tree_no", "node_no"]

# Ranges with up to this many rows are divided into distinct values, and larger ones into this many equal parts. If
# fewer than half this many ranges are open, each gets proportionally more parts, which usually saves a scan.
_PARTS = 1_024
# Approximate cap on the ranges refined per scan, since they are sent to its tasks. The rest are deferred.
_RANGES_PER_SCAN = 250_000


def split_nodes(
    rows: DataFrame,
    splits: Splits,
    nodes: Sequence[Node],
    depth: int,
    rule: SplitParams,
    n_features: int,
) -> list[Row]:
    """Return each of ``nodes`` with its split, plus its two children as leaves. Nodes of identical rows are omitted.

    ``rows`` is the output of ``scan_tasks.pack_rows``, and ``splits`` routes those rows to the nodes.
    """
    find_splits = partial(_split_on_candidates, rows, splits, depth=depth, rule=rule)
    candidates = {
        node: rule.candidates(node[0], np.array([node[1]]), n_features)[0]
        for node in nodes
    }
    results = find_splits(candidates)
    unsplit = candidates.keys() - {(node.tree_no, node.node_no) for node in results}
    # Fall back to all features if a node's sampled features are all constant.
    fallback_candidates = {
        node: np.arange(n_features)
        for node in unsplit
        if len(candidates[node]) < n_features
    }
    return (
        results + find_splits(fallback_candidates) if fallback_candidates else results
    )


@temporary_tables()
def _split_on_candidates(
    rows: DataFrame,
    splits: Splits,
    candidates: Mapping[Node, np.ndarray],
    depth: int,
    rule: SplitParams,
) -> list[Row]:
    ranges = _tally(rows, splits, candidates)
    evaluated_schema = ranges.selectExpr(
        "*", "true AS is_open", "true AS goes_left"
    ).schema.toNullable()
    for scan_no in count():
        evaluated = stage(
            ranges.groupBy(NODE_KEY).applyInArrow(
                growth_tasks.review_ranges, evaluated_schema
            )
        )
        if not (n_open := evaluated.where("is_open").count()):
            break
        bucket = pmod(
            xxhash64(*NODE_KEY, "position", "low", lit(scan_no)),
            ceil(n_open / _RANGES_PER_SCAN),
        )
        should_refine = col("is_open") & (bucket == 0)
        ranges_to_refine = _group_by_node_and_feature(evaluated.where(should_refine))
        refined = _tally(
            rows, splits, ranges_to_refine, max(_PARTS, _PARTS**2 // (2 * n_open))
        )
        ranges = evaluated.where(~should_refine).select(refined.columns).union(refined)
    nodes = evaluated.groupBy(NODE_KEY).applyInArrow(
        lambda node_ranges: growth_tasks.split_between_ranges(node_ranges, rule, depth),
        growth_tasks.NODE_SCHEMA,
    )
    return nodes.collect()


def _group_by_node_and_feature(ranges: DataFrame) -> dict[Node, dict[int, np.ndarray]]:
    """Collect the ranges' lower bounds, upper bounds and row counts by node and feature, in ascending order."""
    stat_cols = ["low", "high", "n_rows"]
    ranges_by_node = defaultdict(dict)
    ranges_pdf = (
        ranges.select(*NODE_KEY, "position", *stat_cols)
        .toArrow()
        .to_pandas()
        .sort_values("low")
    )
    for (tree_no, node_no, position), group in ranges_pdf.groupby(
        [*NODE_KEY, "position"]
    ):
        ranges_by_node[int(tree_no), int(node_no)][int(position)] = (
            group[stat_cols].to_numpy().T
        )
    return dict(ranges_by_node)


def _ancestor_splits(nodes: Iterable[Node], splits: Splits) -> Splits:
    """Return the splits of the ancestors of ``nodes``, parents first."""
    on_path = set(nodes)
    for (tree_no, node_no), (_, _, *children) in reversed(splits.items()):
        if any((tree_no, child) in on_path for child in children):
            on_path.add((tree_no, node_no))
    return {node: split for node, split in splits.items() if node in on_path}


def _tally(
    rows: DataFrame,
    splits: Splits,
    wanted: Mapping[Node, Iterable[int]],
    n_parts: int = 0,
) -> DataFrame:
    """Build histograms of each node's ``wanted`` features in one scan: by band, or with ``n_parts`` per given range."""
    path_splits = _ancestor_splits(wanted, splits)
    routing_features = {position for position, *_ in path_splits.values()}
    if n_parts:
        compute_stats = partial(
            scan_tasks.tally_parts, splits=path_splits, cut=wanted, n_parts=n_parts
        )
        rows = rows.select(
            scan_tasks.packed_columns(routing_features.union(*wanted.values()))
        )
    else:
        compute_stats = partial(
            scan_tasks.tally_bands, splits=path_splits, candidates=wanted
        )
        rows = rows.select(
            *scan_tasks.packed_columns(routing_features), scan_tasks.BANDS
        )
    partial_stats = rows.mapInArrow(
        lambda batches: scan_tasks.merge_range_stats(compute_stats(batches)),
        scan_tasks.RANGE_SCHEMA,
    )
    agg_exprs = (
        expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in scan_tasks.RANGE_AGGREGATES.items()
    )
    ranges = (
        partial_stats.groupBy(scan_tasks.RANGE_KEY).agg(*agg_exprs).drop("band", "part")
    )
    return ranges.withColumn("is_band", lit(not n_parts))
