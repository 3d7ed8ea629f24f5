"""Ordered window operations on groups too large for a single task.

A window partitioned by class or by model is skewed: most of the table goes to one task. These helpers split the
sort order into slices, run the window within each slice and add offsets from the preceding slices.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, spark_partition_id

from fraudsieve.frames import NARROW_ROW_BYTES, broadcast_if_small, join_on_groups
from fraudsieve.storage.scratch import stage

SLICE = "slice_no"
SLICE_ROWS = 65_536


def over(group_cols: Sequence[str], order_by: str | None = None) -> str:
    """Build a SQL OVER clause."""
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    return (
        f"OVER ({partition_clause} ORDER BY {order_by})"
        if order_by
        else f"OVER ({partition_clause})"
    )


def with_quantile_slices(df: DataFrame, order_by: str) -> DataFrame:
    """Stage ``df`` and add ``slice_no``, the ascending quantile bucket of the numeric expression ``order_by``.

    The boundaries are computed once and then applied as an expression, so no rows are shuffled yet. Data written by
    a single task forms a single slice.
    """
    df, n_slices = stage(df), _n_shuffle_partitions(df)
    if len(df.inputFiles()) <= 1 or n_slices == 1:
        return df.withColumn(SLICE, lit(0))
    probabilities = lit(np.arange(1, n_slices) / n_slices)
    (boundaries,) = df.select(
        percentile_approx(F.expr(f"double({order_by})"), probabilities, 20 * n_slices)
    ).first()
    with_boundaries_df = df.withColumn("cuts", lit(np.array(boundaries, float)))
    return with_bucket_index(
        with_boundaries_df,
        SLICE,
        n_slices - 1,
        lambda edge_idx: f"{order_by} > cuts[{edge_idx} - 1]",
    ).drop("cuts")


def with_range_slices(df: DataFrame, order_by: str) -> DataFrame:
    """Add ``slice_no`` like ``with_quantile_slices``, but for a sort key of any type, at the cost of a shuffle."""
    return stage(
        df.repartitionByRange(F.expr(order_by)).withColumn(SLICE, spark_partition_id())
    )


def repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Repartition by slice id for a window. Hash partitioning would give some tasks several slices and others none."""
    return sliced_df.repartitionById(_n_shuffle_partitions(sliced_df), SLICE)


def _n_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_totals(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    sum_exprs: Mapping[str, str],
    lead_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals to ``with_quantile_slices`` output in ascending ``order_by``, which must be unique per group.

    For each ``name: expr`` in ``sum_exprs`` this adds ``name``, the cumulative sum including the current
    row, and ``name_total``, the sum over the group. For each entry in ``lead_exprs`` it adds ``name``, the
    value in the group's next row. The input is read several times, so it should be staged.
    """
    lead_exprs = lead_exprs or {}
    if len(sliced_df.inputFiles()) <= 1:
        # A single task wrote all the rows, so no cross-slice offsets are needed.
        group_totals = (
            f"sum({expr}) {over(group_cols)} AS {name}_total"
            for name, expr in sum_exprs.items()
        )
        return sliced_df.selectExpr(
            "*",
            *_window_exprs(over(group_cols, order_by), sum_exprs, lead_exprs),
            *group_totals,
        )

    windowed_df = repartition_by_slice(sliced_df).selectExpr(
        "*", *_window_exprs(over([*group_cols, SLICE], order_by), sum_exprs, lead_exprs)
    )
    offsets_df = _slice_offsets(sliced_df, group_cols, order_by, sum_exprs, lead_exprs)
    return join_on_groups(windowed_df, offsets_df, [*group_cols, SLICE]).selectExpr(
        *sliced_df.columns,
        *(f"{name}_before + {name} AS {name}" for name in sum_exprs),
        *(f"coalesce({name}, {name}_after) AS {name}" for name in lead_exprs),
        *(f"{name}_total" for name in sum_exprs),
    )


def _window_exprs(
    window: str, sum_exprs: Mapping[str, str], lead_exprs: Mapping[str, str]
) -> list[str]:
    return [
        *(f"sum({expr}) {window} AS {name}" for name, expr in sum_exprs.items()),
        *(f"lead({expr}) {window} AS {name}" for name, expr in lead_exprs.items()),
    ]


def _slice_offsets(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    sum_exprs: Mapping[str, str],
    lead_exprs: Mapping[str, str],
) -> DataFrame:
    """For each group and slice, return the preceding slices' sums, group totals and the next slice's first values."""
    slice_stats_df = sliced_df.groupBy(*group_cols, SLICE).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()),
        *(
            F.expr(f"min_by({expr}, {order_by}) AS {name}")
            for name, expr in lead_exprs.items()
        ),
    )
    slice_window = over(group_cols, SLICE)
    offsets_df = slice_stats_df.selectExpr(
        *group_cols,
        SLICE,
        *(
            f"sum({name}) {slice_window} - {name} AS {name}_before"
            for name in sum_exprs
        ),
        *(f"sum({name}) {over(group_cols)} AS {name}_total" for name in sum_exprs),
        *(f"lead({name}) {slice_window} AS {name}_after" for name in lead_exprs),
    )
    return broadcast_if_small(offsets_df, slice_stats_df.count() * NARROW_ROW_BYTES)


def with_dense_index(
    df: DataFrame, key: str, n_rows: int, output_col: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Add a row index 0..n_rows-1 in a deterministic order that depends only on the rows' unique keys."""
    n_slices = math.ceil(n_rows / slice_rows)
    if n_slices <= 1:
        return df.withColumn(
            output_col, F.expr(f"row_number() OVER (ORDER BY {key}) - 1L")
        )
    sliced_df = df.withColumn(SLICE, F.expr(f"pmod(xxhash64({key}), {n_slices})"))
    sizes_df = sliced_df.groupBy(SLICE).agg(F.expr("count(*) AS size"))
    offsets_df = sizes_df.selectExpr(
        SLICE, f"sum(size) OVER (ORDER BY {SLICE}) - size AS slice_start"
    )
    return sliced_df.join(
        broadcast_if_small(offsets_df, n_slices * NARROW_ROW_BYTES), SLICE
    ).selectExpr(
        *df.columns,
        f"slice_start + row_number() {over([SLICE], key)} - 1 AS {output_col}",
    )


def with_bucket_index(
    df: DataFrame, output_col: str, n_edges: int, predicate: Callable[[str], str]
) -> DataFrame:
    """Add a bucket index, the number of edges 1..n_edges satisfying ``predicate``, by binary search in compiled SQL.

    ``predicate`` maps an edge index expression to a SQL condition that is true up to some edge and false after it.
    Comparing against the edges directly puts a value that lies exactly on one in the right bucket, which dividing by
    the bucket width does not.
    """
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range(n_edges.bit_length())):
        edge_idx = f"least({output_col} + {2**power}, {n_edges})"
        df = df.withColumn(
            output_col, F.expr(f"if({predicate(edge_idx)}, {edge_idx}, {output_col})")
        )
    return df
