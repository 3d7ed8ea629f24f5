"""General DataFrame helpers: small local DataFrames, column validation and lookup joins."""

from collections.abc import Iterable, Sequence
from heapq import nlargest
from itertools import batched, chain, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudsieve.errors import InputError

# Maximum in-memory size of a broadcast lookup table.
BROADCAST_BYTES = 128 * 2**20

# Conservative size estimate for a row of about 12 numeric columns in a broadcast hash table.
NARROW_ROW_BYTES = 200

# Maximum number of ranges in a pushed-down filter.
MAX_RANGES = 64


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, e.g. one per feature. Uses Arrow to avoid a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def require_columns(
    df: DataFrame, names: Iterable[str], table_description: str
) -> None:
    """Raise an ``InputError`` listing any columns missing from ``df``. Matching is case-insensitive, as in Spark."""
    existing = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in existing]
    if missing:
        raise InputError(
            f"{table_description} lacks the column(s) {', '.join(missing)}."
        )


def filter_by_key_ranges(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a stored table to a few ranges covering every ``key`` in ``batch``, for Parquet predicate pushdown.

    Keys are bucketed by the logarithm of their distance from the median, and adjacent buckets are merged except
    across the widest gaps. An outlier key therefore gets its own range, however extreme it is.
    """
    (median,) = batch.selectExpr(f"percentile_approx({key}, 0.5, 100)").first()
    if median is None:
        return df.where("false")
    distance = f"(double({key}) - {median}D)"
    buckets = batch.groupBy(
        expr(f"signum({distance}) * ceil(32 * log1p(abs({distance}))) AS bucket")
    )
    ranges = sorted(
        buckets.agg(F.min(key), F.max(key)).dropna().drop("bucket").collect()
    )
    gaps = [(end, next_start) for (_, end), (next_start, _) in pairwise(ranges)]
    widest_gaps = sorted(
        nlargest(MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [
        ranges[0][0],
        *chain.from_iterable(gap for gap in widest_gaps if gap[1] - gap[0] > 1),
        ranges[-1][1],
    ]
    return df.where(
        " OR ".join(
            f"{key} BETWEEN {low}L AND {high}L" for low, high in batched(bounds, 2)
        )
    )


def broadcast_if_small(
    lookup: DataFrame, n_bytes: int, max_bytes: int | None = None
) -> DataFrame:
    """Add a broadcast hint to a lookup table if ``n_bytes`` is at most ``max_bytes`` (default ``BROADCAST_BYTES``).

    If the table is larger, or the session has broadcast joins disabled, hint a sort-merge join instead,
    where adaptive query execution (AQE) splits skewed partitions.
    """
    broadcast_disabled = lookup.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    max_bytes = BROADCAST_BYTES if max_bytes is None else max_bytes
    return (
        lookup.hint("merge")
        if broadcast_disabled or n_bytes > max_bytes
        else broadcast(lookup)
    )


def join_on_groups(
    rows: DataFrame, lookup: DataFrame, groups: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on the ``groups`` columns. Null-safe, like ``groupBy``; column types must match.

    The join key is a hash of the columns, for two reasons. Spark probes a broadcast table several times
    faster with a single long than with a composite key. It also skips skew join optimization if a later step could
    reuse the join's partitioning, which the hash rules out. ``least`` keeps the exact comparison out of the join key.
    """
    aliases = {name: f"lookup_{name}" for name in groups}
    same_hash = (
        f"xxhash64({', '.join(aliases)}) = xxhash64({', '.join(aliases.values())})"
    )
    same_group = f"least(true, {', '.join(f'{name} <=> {alias}' for name, alias in aliases.items())})"
    joined = rows.join(
        lookup.withColumnsRenamed(aliases), expr(f"{same_hash} AND {same_group}"), how
    )
    return joined.drop(*aliases.values())
