"""Approximate k-nearest-neighbour search using an inverted file (IVF) index.

Points are clustered into small leaves with k-means, and each point probes only the leaves with the nearest centroids.
Probe limits are calibrated against the exact neighbours of a bounded sample, so a single search reaches the target
recall and easy datasets need few probes.

Nearby leaves are grouped into shards of bounded size. Each point searches its own shard first, then every other shard
containing a leaf it probes. The local result provides a distance bound that prunes most pairs in those shards.
"""

import logging
from functools import partial
from math import ceil, isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr, isnull

from fraudsieve.frames import BROADCAST_BYTES, create_small_dataframe
from fraudsieve.functions.draws import uniform
from fraudsieve.operators import leaf_tasks
from fraudsieve.operators.exact_neighbors import exact_neighbors
from fraudsieve.operators.leaf_index import Centroids, LeafIndex, ProbeLimits
from fraudsieve.operators.neighbor_tasks import as_matrix
from fraudsieve.parallel import run_concurrently
from fraudsieve.schema import KEY, VECTOR
from fraudsieve.storage.scratch import stage, staged_result

logger = logging.getLogger(__name__)

CALIBRATION_POINTS = 1_000

_KMEANS_STEPS = 2
_KMEANS_ROWS_PER_LEAF = 64
_MIN_SHARD_ROWS = 2_048
_RESULT_SCHEMA = f"{KEY} bigint, neighbor_ids array<bigint>, distances array<double>, n_compared bigint"
_LEAF_POINT_SCHEMA = "point binary, shard int, leaf bigint"
_PROBE_SCHEMA = f"{_RESULT_SCHEMA}, {_LEAF_POINT_SCHEMA}, radius double, probes binary"


@staged_result
def neighbor_graph(
    points: DataFrame, k: int, recall: float, leaf_rows: int, block_rows: int, seed: int
) -> DataFrame:
    """Return k ``neighbor_ids`` and ``distances``, nearest first, and ``n_compared`` for each staged point.

    ``n_compared`` is the number of points it was compared with, excluding centroids. If a ``wanted`` column exists,
    only the flagged points are returned. If there are at most k other points, all of them are neighbours.
    """
    points = points.selectExpr(
        KEY, VECTOR, "wanted" if "wanted" in points.columns else "true AS wanted"
    )
    n_points, n_wanted, n_features = points.selectExpr(
        "count(*)", "count_if(wanted)", f"max(size({VECTOR}))"
    ).first()
    if not n_wanted:
        return create_small_dataframe(points.sparkSession, [], _RESULT_SCHEMA)
    # Cap the leaf count at a small multiple of sqrt(n); beyond that, selecting leaves costs more than searching them.
    n_leaves = min(
        ceil(2 * n_points / leaf_rows),
        4 * isqrt(n_points),
        BROADCAST_BYTES // (8 * n_features + 32),
    )
    (centres, assigned, leaf_sizes), ground_truth = run_concurrently(
        points.sparkSession,
        [
            partial(_assign_to_leaves, points, n_points, n_leaves, seed),
            partial(
                _sample_exact_neighbors, points, n_points, n_wanted, k, block_rows, seed
            ),
        ],
    )
    probe_limits = _calibrate_probe_limits(centres, assigned, ground_truth, recall)
    rows_per_core = n_points // points.sparkSession.sparkContext.defaultParallelism
    shard_rows = max(min(block_rows, max(rows_per_core, _MIN_SHARD_ROWS)), 32 * k)
    index = LeafIndex.plan(centres, leaf_sizes, probe_limits, shard_rows, k)
    logger.info(
        "Searching %d leaves in %d shards with %s",
        len(leaf_sizes),
        index.n_shards,
        probe_limits,
    )
    return _search(assigned, index, k, leaf_rows)


def _assign_to_leaves(
    points: DataFrame, n_points: int, n_leaves: int, seed: int
) -> tuple[Centroids, DataFrame, np.ndarray]:
    """Run k-means and return the centroids, the staged points with their nearest ``centre``, and the cluster sizes."""
    sc = points.sparkSession.sparkContext
    sample_key = expr(f"{uniform(KEY, seed, 'centres')} * {n_points}")
    initial_points = (
        points.filter(sample_key < 2 * n_leaves + 50)
        .orderBy(sample_key, KEY)
        .limit(n_leaves)
    )
    centres = Centroids.at(as_matrix(initial_points.toArrow()[VECTOR]))
    sample = points.filter(sample_key < _KMEANS_ROWS_PER_LEAF * n_leaves).select(VECTOR)
    for _ in range(_KMEANS_STEPS):
        sum_partition = partial(leaf_tasks.sum_by_centre, centres=sc.broadcast(centres))
        sums = (
            sample.mapInArrow(sum_partition, "place bigint, part bigint")
            .groupBy("place")
            .sum("part")
            .toArrow()
        )
        centres = centres.moved_to_means(sums[0].to_numpy(), sums[1].to_numpy())

    centres_bc = sc.broadcast(centres)

    @arrow_udf("bigint")
    def nearest_centre(vectors: pa.Array) -> pa.Array:
        return pa.array(centres_bc.value.nearest(as_matrix(vectors)))

    assigned = stage(points.withColumn("centre", nearest_centre(VECTOR)))
    counts = assigned.groupBy("centre").count().toArrow()
    leaf_sizes = np.zeros(len(centres), np.int64)
    leaf_sizes[counts["centre"].to_numpy()] = counts["count"].to_numpy()
    return centres, assigned, leaf_sizes


def _sample_exact_neighbors(
    points: DataFrame, n_points: int, n_wanted: int, k: int, block_rows: int, seed: int
) -> DataFrame:
    """Compute the exact neighbours of a bounded sample of the query points."""
    is_sampled = expr(
        f"wanted AND {uniform(KEY, seed, 'calibration')} * {n_wanted} < {CALIBRATION_POINTS}"
    )
    flagged = points.withColumn("wanted", is_sampled)
    n_sampled = points.filter(is_sampled).count()
    return stage(
        exact_neighbors(flagged, n_sampled, n_points - n_sampled, k, block_rows)
    )


def _calibrate_probe_limits(
    centres: Centroids, assigned: DataFrame, ground_truth: DataFrame, recall: float
) -> ProbeLimits:
    """Return the smallest probe limits that reach ``recall`` plus two standard errors on the sample."""
    neighbors = assigned.selectExpr(f"{KEY} AS neighbor_id", "centre").join(
        broadcast(ground_truth), "neighbor_id"
    )
    pairs = assigned.select(KEY, VECTOR).join(broadcast(neighbors), KEY).toArrow()
    if not len(pairs):
        return ProbeLimits(1, 0)
    target_recall = min(
        recall + 2 * sqrt(recall * (1 - recall) / len(pairs[KEY].unique())), 1
    )
    points = as_matrix(pairs[VECTOR])
    centre_ids = pairs["centre"].to_numpy()
    max_rank = min(
        2
        * int(
            np.quantile(
                centres.places(points, centre_ids), target_recall, method="higher"
            )
        ),
        len(centres),
    )
    return ProbeLimits(
        max_rank,
        float(
            np.quantile(
                centres.remoteness(points, centre_ids, max_rank),
                target_recall,
                method="higher",
            )
        ),
    )


def _search(assigned: DataFrame, index: LeafIndex, k: int, leaf_rows: int) -> DataFrame:
    index_bc = assigned.sparkSession.sparkContext.broadcast(index)

    @arrow_udf("struct<leaf: bigint, shard: int>")
    def assign_shard(ids: pa.Array, centres: pa.Array) -> pa.Array:
        leaves = index_bc.value.homes(ids.to_numpy(), centres.to_numpy())
        return pa.StructArray.from_arrays(
            [leaves, index_bc.value.shard_of[leaves]], ["leaf", "shard"]
        )

    sharded = assigned.withColumn("home", assign_shard(KEY, "centre")).select(
        KEY, VECTOR, "wanted", "home.*"
    )
    # Shards are compute-heavy relative to their size, so give each one its own partition.
    by_shard = sharded.repartitionById(index.n_shards, "shard").groupBy("shard")
    probes = by_shard.applyInArrow(
        lambda shard: leaf_tasks.search_local_shard(
            shard, index_bc.value, k, leaf_rows
        ),
        _PROBE_SCHEMA,
    )
    shuffled_probes = probes.repartitionById(
        index.n_shards, "shard"
    ).sortWithinPartitions("shard", isnull("leaf"))
    candidates = shuffled_probes.mapInArrow(
        partial(leaf_tasks.receive_visitors, k=k), _RESULT_SCHEMA
    )
    by_point = candidates.withColumn(
        "group", expr(f"pmod(xxhash64({KEY}), {8 * index.n_shards})")
    ).groupBy("group")
    return by_point.applyInArrow(
        lambda group: leaf_tasks.merge_neighbors(group, k), _RESULT_SCHEMA
    )
