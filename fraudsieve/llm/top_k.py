"""Exact top-k inner-product search over vectors bucketed by norm.

Buckets are searched in rounds of increasing size, largest norms first. After each round, a query's k-th best score
becomes its lower bound (``floor``). The query skips buckets whose norms are too small to reach that bound. Within the
other buckets it prunes by norm or by coordinates, depending on its local cosine threshold. The remaining candidates
are scored exactly.

Bucket size is bounded however many vectors share a norm, and neither buckets nor queries are broadcast.
See ``vectors`` for the handling of nulls, duplicates and empty tables.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from fraudsieve.errors import InputError
from fraudsieve.functions.values import array_of, double
from fraudsieve.llm import vectors
from fraudsieve.llm.kernels.norm_buckets import BucketSearch
from fraudsieve.llm.kernels.scores import MIN_SCORE
from fraudsieve.storage.scratch import stage

# Norms within a band differ by at most 9%. The norms that 64-bit scores allow span at most 253 bands.
_NORM_BUCKET_EXPR = "int(round(8 * log2(greatest(length, 1))))"
_WAVE_GROWTH = 16
_QUERY_COLUMNS = ["row_no", "query_id"]


class _LengthBand(NamedTuple):
    """Vectors of similar norm, hash-partitioned into buckets ``first`` to ``end`` (exclusive)."""

    number: int
    longest: float
    first: int
    end: int


def top_k(
    embeddings: DataFrame,
    k: int = 5,
    queries: str = "true",
    scale: float = vectors.DEFAULT_SCALE,
    tiling: vectors.Tiling = vectors.Tiling(),
) -> DataFrame:
    """Find the k highest-scoring other rows for each row matching ``queries``, a SQL predicate on ``vec_id``.

    Returns query_id, rank (1-based), vec_id and score. Ties are broken by the smaller id. If there are fewer than k
    other rows, all of them are returned.
    """
    if k < 1:
        raise InputError(f"A search needs at least one result, not {k}.")
    rows = vectors.quantise(embeddings, scale, queries).withColumn(
        "band", expr(_NORM_BUCKET_EXPR)
    )
    bands, n_dims, n_queries = _plan_buckets(rows, tiling)
    bucketed = rows.select(
        "row_no", "vec_id", "vector", "length", _bucket_id(bands).alias("block")
    )
    query_rows = rows.filter("is_query").selectExpr(
        "row_no", "vec_id AS query_id", "vector", "length"
    )

    def search_buckets(bounded_queries: DataFrame, start: int, stop: int) -> DataFrame:
        return vectors.search_tiles(
            _replicate_to_buckets(bounded_queries, bands, start, stop),
            bucketed.filter(f"block >= {start} AND block < {stop}"),
            tiling.n_blocks(n_queries, n_dims),
            lambda query_block, candidate_block: BucketSearch(
                query_block, candidate_block, n_dims, k
            ).finds(),
            _QUERY_COLUMNS,
        )

    top_matches = vectors.top_k_matches(
        search_buckets(query_rows.withColumn("floor", lit(MIN_SCORE)), 0, 1),
        _QUERY_COLUMNS,
        k,
    )
    n_searched = 1
    while n_searched < bands[-1].end:
        top_matches = stage(top_matches)
        lower_bounds = top_matches.filter(f"rank = {k}").selectExpr(
            "row_no", "score AS floor"
        )
        bounded_queries = query_rows.join(lower_bounds, "row_no", "left").withColumn(
            "floor", coalesce("floor", lit(MIN_SCORE))
        )
        matches = search_buckets(bounded_queries, n_searched, n_searched * _WAVE_GROWTH)
        top_matches = vectors.top_k_matches(
            top_matches.drop("rank").union(matches), _QUERY_COLUMNS, k
        )
        n_searched = n_searched * _WAVE_GROWTH
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _plan_buckets(
    rows: DataFrame, tiling: vectors.Tiling
) -> tuple[list[_LengthBand], int, int]:
    """Return the bands in descending norm order, the maximum vector dimension, and the number of queries."""
    agg_exprs = (
        "count(*) AS n_rows",
        "count_if(is_query) AS n_queries",
        "max(length) AS longest",
        "max(size(vector))",
    )
    band_stats = sorted(
        rows.groupBy("band").agg(*map(expr, agg_exprs)).collect(), reverse=True
    )
    n_dims = max([1, *(band[-1] for band in band_stats)])
    bands = []
    n_buckets = 0
    for band in band_stats:
        vectors.check_score_overflow(band.longest)
        bands.append(
            _LengthBand(
                band.band,
                band.longest,
                n_buckets,
                n_buckets + tiling.n_blocks(band.n_rows, n_dims),
            )
        )
        n_buckets = bands[-1].end
    return (
        bands or [_LengthBand(0, 0, 0, 1)],
        n_dims,
        sum(band.n_queries for band in band_stats),
    )


def _bucket_id(bands: list[_LengthBand]) -> Column:
    map_entries = ", ".join(
        f"{band.number}, array({band.first}L, {band.end - band.first}L)"
        for band in bands
    )
    bucket_range = expr(f"map({map_entries})[band]")
    return bucket_range[0] + vectors.assign_block(bucket_range[1], "buckets")


def _replicate_to_buckets(
    bounded_queries: DataFrame, bands: list[_LengthBand], start: int, stop: int
) -> DataFrame:
    """Replicate each query to the buckets in [start, stop) whose norms are large enough to reach its lower bound."""
    end_exprs = (
        f"if(length * {double(band.longest * (1 + 1e-9))} >= floor, {band.end}L, 0L)"
        for band in bands
    )
    active_queries = bounded_queries.withColumn(
        "end", expr(f"least(array_max({array_of(end_exprs)}), {stop}L)")
    ).filter(f"end > {start}")
    return active_queries.selectExpr(
        "* EXCEPT (end)", f"explode(sequence({start}L, end - 1)) AS block"
    )
