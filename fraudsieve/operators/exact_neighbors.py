"""Exact k-nearest-neighbour search by blocked brute force.

Points are hashed into blocks, and each pair of blocks (a tile) is compared once, covering both directions. A tile
returns at most k rows per point, so the full set of point pairs is never materialised as rows. The cost is
O(query points * all points), as it is for any exact method on high-dimensional data.
"""

from math import ceil, isqrt

from pyspark.sql import DataFrame

from fraudsieve.operators import neighbor_tasks
from fraudsieve.schema import KEY

_MIN_BLOCK_ROWS = 2_048


def exact_neighbors(
    points: DataFrame, n_wanted: int, n_others: int, k: int, block_rows: int
) -> DataFrame:
    """Return txn_id, neighbor_rank, neighbor_id and distance for the query points, i.e. those flagged ``wanted``."""
    n_cores = points.sparkSession.sparkContext.defaultParallelism
    # Use smaller blocks for small inputs, aiming for one tile per core.
    n_query_blocks = max(
        ceil(n_wanted / block_rows),
        min(n_wanted // _MIN_BLOCK_ROWS, isqrt(2 * n_cores)),
        1,
    )
    n_other_blocks = ceil(n_others / block_rows)
    n_tiles = (
        n_query_blocks * (n_query_blocks + 1) // 2 + n_query_blocks * n_other_blocks
    )

    block = f"if(wanted, pmod(xxhash64({KEY}), {n_query_blocks}), {n_query_blocks} + pmod(xxhash64({KEY}), {max(n_other_blocks, 1)}))"
    paired_blocks = f"explode(sequence(0L, if(wanted, {n_query_blocks + n_other_blocks - 1}L, {n_query_blocks - 1}L)))"
    tiled = points.selectExpr(
        "*", f"{block} AS block", f"{paired_blocks} AS partner"
    ).selectExpr(
        "* EXCEPT (partner)",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )
    # Tiles are compute-heavy for their size, so assign them round-robin instead of hashing and coalescing by size.
    width = f"least(high, {n_query_blocks})"
    numbered = tiled.selectExpr(
        "*",
        f"int({width} * ({width} + 1) DIV 2 + (high - {width}) * {width} + low) AS tile",
    )
    tiles = numbered.repartitionById(min(n_tiles, 16 * n_cores), "tile").groupBy("tile")
    candidates = tiles.applyInArrow(
        lambda tile: neighbor_tasks.search_tile(tile, k),
        f"{KEY} bigint, neighbor_id bigint, distance double",
    )
    rank = f"row_number() OVER (PARTITION BY {KEY} ORDER BY distance, neighbor_id)"
    ranked = candidates.selectExpr(
        KEY, f"{rank} AS neighbor_rank", "neighbor_id", "distance"
    )
    return ranked.filter(f"neighbor_rank <= {k}")
