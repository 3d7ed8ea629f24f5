"""k-nearest-neighbour search over a DataFrame, either exact or approximate with a target recall.

The method depends only on whether a recall is set, never on table size. Among duplicate points only the first k + 1
can be neighbours, so when hash counts show heavy duplication, only those are searched.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, expr, row_number, when, xxhash64

from fraudsieve.errors import InputError
from fraudsieve.frames import NARROW_ROW_BYTES, broadcast_if_small, join_on_groups
from fraudsieve.operators.approximate_neighbors import neighbor_graph
from fraudsieve.operators.exact_neighbors import exact_neighbors
from fraudsieve.schema import DEFAULT_SEED, KEY, VECTOR
from fraudsieve.storage.scratch import stage

logger = logging.getLogger(__name__)

_LARGE_SEARCH_PAIRS = 10**14
# Up to this many duplicates of a point are cheaper to search than to filter out. Exact results are the same either way.
_DUPLICATE_THRESHOLD = 32


@dataclass(frozen=True)
class NeighborSearch:
    """Search settings: the number of neighbours and the target recall (``None`` for an exact search).

    A task holds one or two blocks of about ``block_rows`` points. A leaf of the approximate search rarely exceeds
    ``max(leaf_rows, sqrt(n_points) / 2)`` points, and holds half as many on average.
    """

    k: int = 5
    recall: float | None = None
    leaf_rows: int = 256
    block_rows: int = 32_768

    def __post_init__(self) -> None:
        if self.k < 1:
            raise InputError(f"A search needs at least one neighbour, not {self.k}.")
        if self.recall is not None and not 0 < self.recall <= 1:
            raise InputError(
                f"The neighbour recall must lie in (0, 1], not {self.recall}."
            )


EXACT = NeighborSearch()
APPROXIMATE = NeighborSearch(recall=0.95)


def nearest_neighbors(
    points: DataFrame,
    search: NeighborSearch = EXACT,
    seed: int = DEFAULT_SEED,
    wanted: str = "true",
) -> DataFrame:
    """Return rows of txn_id, neighbor_rank, neighbor_id and Euclidean distance, breaking ties by smaller id.

    ``points`` must have a unique ``txn_id`` and finite ``features``. Each point matching the SQL predicate ``wanted``
    gets k neighbours, or all other points if there are fewer.
    """
    points = stage(
        points.selectExpr(f"bigint({KEY}) AS {KEY}", VECTOR, f"{wanted} AS wanted")
    )
    n_wanted, n_others, max_duplicates = _count_points(points)
    if max_duplicates <= max(_DUPLICATE_THRESHOLD, search.k + 1):
        return _search(points, n_wanted, n_others, search, seed)

    capped_df = stage(_limit_duplicates(points, search.k))
    n_wanted, n_others, n_duplicate_groups, n_features = capped_df.selectExpr(
        "count_if(wanted)",
        "count_if(NOT wanted)",
        "count(first_copies)",
        f"max(size({VECTOR}))",
    ).first()
    neighbors_df = _search(
        capped_df.drop("first_copies"), n_wanted, n_others, search, seed
    )
    duplicate_groups_bytes = n_duplicate_groups * (NARROW_ROW_BYTES + 16 * n_features)
    return neighbors_df.unionByName(
        _excess_duplicate_neighbors(
            points.filter("wanted"), capped_df, duplicate_groups_bytes
        )
    )


def _count_points(points: DataFrame) -> tuple[int, ...]:
    """Count the ``wanted`` points, the other points and the largest hash group, without shuffling any vectors."""
    hash_counts = points.groupBy(xxhash64(VECTOR)).agg(
        expr("count(*) AS n"), expr("count_if(wanted) AS n_wanted")
    )
    return tuple(
        count or 0
        for count in hash_counts.selectExpr(
            "sum(n_wanted)", "sum(n - n_wanted)", "max(n)"
        ).first()
    )


def _limit_duplicates(points: DataFrame, k: int) -> DataFrame:
    """Keep the first k + 1 rows per distinct vector. Row k + 1 lists the preceding ids in ``first_copies``.

    Spark also applies the limit before the shuffle, so a huge group of duplicates never lands in a single task.
    """
    window = Window.partitionBy(xxhash64(VECTOR), VECTOR).orderBy(KEY)
    preceding_ids = collect_list(KEY).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        points.select("*", row_number().over(window).alias("copy_no"))
        .filter(col("copy_no") <= k + 1)
        .select(
            *points.columns,
            when(col("copy_no") == k + 1, preceding_ids).alias("first_copies"),
        )
    )


def _excess_duplicate_neighbors(
    points: DataFrame, capped_df: DataFrame, duplicate_groups_bytes: int
) -> DataFrame:
    """Return neighbours for duplicates excluded from the search: the first k rows of their group, at distance 0."""
    duplicate_groups = capped_df.filter("first_copies IS NOT NULL").withColumnRenamed(
        KEY, "last_searched"
    )
    return (
        join_on_groups(
            points,
            broadcast_if_small(duplicate_groups, duplicate_groups_bytes),
            [VECTOR],
        )
        .filter(f"{KEY} > last_searched")
        .selectExpr(KEY, "posexplode(first_copies) AS (position, neighbor_id)")
        .selectExpr(
            KEY, "position + 1 AS neighbor_rank", "neighbor_id", "0D AS distance"
        )
    )


def _search(
    points: DataFrame, n_wanted: int, n_others: int, search: NeighborSearch, seed: int
) -> DataFrame:
    if search.recall is None:
        if n_wanted * (n_wanted + n_others) > _LARGE_SEARCH_PAIRS:
            logger.warning(
                "An exact search for %d points may be very slow; consider setting a recall",
                n_wanted,
            )
        return exact_neighbors(points, n_wanted, n_others, search.k, search.block_rows)

    graph = neighbor_graph(
        points, search.k, search.recall, search.leaf_rows, search.block_rows, seed
    )
    ranked_df = graph.selectExpr(
        "*", "posexplode(neighbor_ids) AS (position, neighbor_id)"
    )
    return ranked_df.selectExpr(
        KEY,
        "position + 1 AS neighbor_rank",
        "neighbor_id",
        "distances[position] AS distance",
    )
