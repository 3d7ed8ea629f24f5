"""Embedding table preparation and edge-case handling shared by the vector search operators.

* Only ``vec_id`` (an integer), ``embedding`` and, where needed, ``label`` are read. Other columns may have any names.
* Each component x is quantised to floor(scale * x), so scores are integers and reproducible across machines. Norms
  large enough to overflow a 64-bit score raise an ``InputError``.
* A row is dropped if its id or vector is null, or if any component is null, NaN or infinite.
* Vectors with fewer dimensions than others are zero-padded; an empty vector scores 0 against everything.
* Duplicate ids and rows are allowed. Each row is treated independently and can match its own duplicates.
* An empty table produces an empty result with the usual schema.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, pmod, row_number, xxhash64

from fraudsieve.errors import InputError
from fraudsieve.functions.values import double, all_elements_finite
from fraudsieve.llm.corpus import select_columns, stage_with_row_ids

DEFAULT_SCALE = 256

_MAX_VECTOR_NORM = 3e9
_TILE_KEY = ("block", "query_block")


@dataclass(frozen=True)
class Tiling:
    """Tile sizing: a task compares a query block with a candidate block, each of about ``block_values`` components."""

    block_values: int = 2**20

    def n_blocks(self, n_rows: int, n_dims: int) -> int:
        return max(ceil(n_rows * max(n_dims, 16) / self.block_values), 1)


def quantise(
    embeddings: DataFrame, scale: float, query_predicate: str, *required_cols: str
) -> DataFrame:
    """Quantise and stage valid rows as row_no, vec_id, ``required_cols``, is_query, vector and length (L2 norm)."""
    rows = select_columns(embeddings, "vec_id", "embedding", *required_cols).withColumn(
        "vec_id", col("vec_id").cast("long")
    )
    rows = rows.withColumn("embedding", col("embedding").cast("array<double>")).dropna(
        subset=["vec_id", *required_cols]
    )
    vectors = rows.filter(
        f"array_size(embedding) = 0 OR {all_elements_finite('embedding')}"
    ).selectExpr(
        "* EXCEPT (embedding)",
        f"({query_predicate}) IS TRUE AS is_query",
        f"transform(embedding, x -> floor({double(scale)} * x)) AS vector",
    )
    return stage_with_row_ids(
        vectors.selectExpr(
            "*", "sqrt(aggregate(vector, 0D, (s, x) -> s + double(x) * x)) AS length"
        )
    )


def check_score_overflow(max_norm: float) -> None:
    if max_norm > _MAX_VECTOR_NORM:
        raise InputError(
            f"A scaled vector is {max_norm:.3g} long, so scores could pass 64 bits; use a smaller scale."
        )


def assign_block(n_blocks: Column | int, salt: str) -> Column:
    """Assign each row a block by hashing ``row_no``, so duplicates and hot labels do not cause skew."""
    return pmod(xxhash64(lit(salt), "row_no"), lit(n_blocks))


def search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    n_query_blocks: int,
    search_fn: Callable[[pa.Table, pa.Table], tuple],
    query_cols: list[str],
) -> DataFrame:
    """Run ``search_fn`` on the queries and candidates of each ``block``, one query block at a time.

    ``search_fn`` returns query indices, candidate indices and scores. Each match becomes a row with the query's
    ``query_cols``, the candidate's ``vec_id`` and the ``score``.
    """
    schema = queries.selectExpr(
        *query_cols, "0L AS vec_id", "0L AS score"
    ).schema.toNullable()

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        result = (
            search_fn(query_block, candidate_block)
            if len(query_block) and len(candidate_block)
            else ([], [], [])
        )
        query_indices, candidate_indices, scores = (
            pa.array(values, pa.int64()) for values in result
        )
        matches = (
            query_block.select(query_cols)
            .take(query_indices)
            .append_column("vec_id", candidate_block["vec_id"].take(candidate_indices))
        )
        return matches.append_column("score", scores)

    tiled_queries = queries.withColumn(
        "query_block", assign_block(n_query_blocks, "queries")
    )
    tiled_candidates = candidates.withColumn(
        "query_block", expr(f"explode(sequence(0L, {n_query_blocks - 1}L))")
    )
    return (
        tiled_queries.groupBy(*_TILE_KEY)
        .cogroup(tiled_candidates.toDF(*tiled_candidates.columns).groupBy(*_TILE_KEY))
        .applyInArrow(search_tile, schema)
    )


def top_k_matches(matches: DataFrame, query_cols: list[str], k: int) -> DataFrame:
    """Return each query's k highest-scoring matches with their ``rank``, breaking ties by the smaller id.

    Each task applies the limit before the shuffle.
    """
    window = Window.partitionBy(*query_cols).orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )
