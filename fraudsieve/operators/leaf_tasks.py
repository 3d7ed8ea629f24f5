"""Executor-side tasks for approximate neighbour search. Each handles one bounded-size shard or a stream of batches."""

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle

from fraudsieve.operators.leaf_index import LeafIndex
from fraudsieve.operators.neighbor_tasks import (
    as_matrix,
    left_distance_factor,
    right_distance_factor,
    squared_norms,
)
from fraudsieve.schema import KEY, VECTOR

# Pickle this module by value, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIRS_PER_BATCH = 2**17
_POINTS_PER_BATCH = 8_192
_RESULT_COLUMNS = [KEY, "neighbor_ids", "distances", "n_compared"]

Batches = Iterator[pa.RecordBatch]


class _NeighborPairs(NamedTuple):
    """Parallel arrays of point indices within a batch, neighbour ids and distances."""

    points: np.ndarray
    neighbor_ids: np.ndarray
    distances: np.ndarray


_EMPTY_PAIRS = _NeighborPairs(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


def sum_by_centre(batches: Batches, centres: Broadcast) -> Batches:
    """Yield this partition's per-centroid coordinate sums and counts for ``Centroids.moved_to_means``."""
    sums = np.zeros((len(centres.value), len(centres.value.origin) + 1), np.int64)
    for batch in batches:
        points = as_matrix(batch[VECTOR])
        coords_with_count = np.column_stack(
            [centres.value.snap(points), np.ones(len(points))]
        ).astype(np.int64)
        np.add.at(sums, centres.value.nearest(points), coords_with_count)
    yield pa.record_batch({"place": np.flatnonzero(sums), "part": sums[sums != 0]})


def search_local_shard(
    shard_table: pa.Table, index: LeafIndex, k: int, leaf_rows: int
) -> pa.Table:
    """Return each point with its ``leaf`` and local neighbours, plus probe requests (null leaf) for other shards."""
    shard_table = shard_table.sort_by([("leaf", "ascending"), (KEY, "ascending")])
    vectors = as_matrix(shard_table[VECTOR])
    packed = _packed(vectors.ravel(), np.arange(len(vectors) + 1) * vectors.shape[1])
    shard_table = shard_table.drop_columns(VECTOR).append_column("point", packed)
    shard = _Shard(shard_table, k)
    shard_id = shard_table["shard"][0].as_py()
    parts = []
    for rows in np.array_split(
        np.arange(len(shard_table)),
        -(-len(shard_table) // max(_POINTS_PER_BATCH, 4 * k)),
    ):
        batch, ids, points = shard_table.take(rows), shard.ids[rows], shard.points[rows]
        wanted_idx = np.flatnonzero(is_wanted := batch["wanted"].to_numpy())
        query_idx, leaves = index.probes(points[wanted_idx])
        query_idx = wanted_idx[query_idx]
        is_local = index.shard_of[leaves] == shard_id

        initial, n_initial = shard.first_finds(rows, max(leaf_rows, k + 1))
        refined = shard.search(
            ids,
            points,
            _kth_neighbor_distances(initial, len(rows), k),
            query_idx[is_local],
            leaves[is_local],
        )
        nearest = _select_k_nearest([initial, refined], k)
        n_compared = n_initial + np.bincount(
            query_idx, index.leaf_sizes[leaves], len(rows)
        ).astype(np.int64)
        local_results = _to_result_columns(
            ids, nearest, pa.array(n_compared, mask=~is_wanted)
        )
        parts.append(
            pa.table(
                local_results
                | {name: batch[name] for name in ("point", "shard", "leaf")}
            )
        )
        parts.append(
            _build_probe_requests(
                batch,
                _kth_neighbor_distances(nearest, len(rows), k),
                query_idx[~is_local],
                leaves[~is_local],
                index,
            )
        )
    return pa.concat_tables(parts, promote_options="default")


def receive_visitors(batches: Batches, k: int) -> Batches:
    """Emit each shard's local results and answer the probe requests, unbounded in number, that follow its points."""
    results = []
    for (_, is_request), group in groupby(
        _split_batches_by_shard(batches),
        lambda batch: (batch["shard"][0], batch["leaf"].null_count > 0),
    ):
        if not is_request:
            shard_table = pa.Table.from_batches(group).sort_by("leaf")
            shard = _Shard(shard_table, k)
            results += shard_table.select(_RESULT_COLUMNS).drop_null().to_batches()
            continue
        for requests in group:
            ids = requests[KEY].to_numpy()
            leaves = _unpack_array(requests["probes"], np.int32)
            query_idx = np.arange(len(ids)).repeat(
                pc.binary_length(requests["probes"]).to_numpy() // leaves.itemsize
            )
            nearest = shard.search(
                ids,
                _unpack_points(requests["point"]),
                requests["radius"].to_numpy(),
                query_idx,
                leaves,
            )
            results.append(
                pa.record_batch(
                    _to_result_columns(ids, nearest, np.zeros_like(ids))
                ).take(np.unique(nearest.points))
            )
    yield from results


def merge_neighbors(partial_results: pa.Table, k: int) -> pa.Table:
    """Merge all partial results for a set of points into one row per point with its k nearest neighbours."""
    ids, point_idx = np.unique(partial_results[KEY].to_numpy(), return_inverse=True)
    pair_point_idx = point_idx.repeat(
        pc.list_value_length(partial_results["neighbor_ids"]).to_numpy()
    )
    pairs = _NeighborPairs(
        pair_point_idx,
        *(
            pc.list_flatten(partial_results[name]).to_numpy()
            for name in ("neighbor_ids", "distances")
        ),
    )
    n_compared = np.bincount(
        point_idx, partial_results["n_compared"].to_numpy()
    ).astype(np.int64)
    return pa.table(_to_result_columns(ids, _select_k_nearest([pairs], k), n_compared))


class _Shard:
    """A shard's points, sorted by leaf. Pairs are prefiltered in float32, then distances are computed directly."""

    def __init__(self, shard_table: pa.Table, k: int) -> None:
        self.k = k
        self.ids = shard_table[KEY].to_numpy()
        self.leaves = shard_table["leaf"].to_numpy()
        self.points = _unpack_points(shard_table["point"].combine_chunks())
        self.origin = np.median(self.points[:: len(self.ids) // 256 + 1], axis=0)
        # Reducing both squared norms by this fraction more than offsets the matrix product's rounding error.
        self.slack = (self.points.shape[1] + 8) * 2.0**-22
        targets = right_distance_factor(self.points - self.origin).T
        targets[:, -2] *= 1 - self.slack
        self.targets = np.ascontiguousarray(targets, np.float32)

    def first_finds(
        self, rows: np.ndarray, chunk_rows: int
    ) -> tuple[_NeighborPairs, int]:
        """Return up to k initial neighbours per row from its chunk of adjacent rows, along with the chunk size."""
        chunks = np.array_split(np.arange(len(rows)), max(len(rows) // chunk_rows, 1))
        candidates = [_EMPTY_PAIRS]
        for chunk in chunks:
            points = (
                self.points[rows[chunk]] - self.points[rows[chunk[len(chunk) // 2]]]
            )
            sq_distances = left_distance_factor(points) @ right_distance_factor(points)
            k = min(self.k, len(chunk) - 1)
            np.fill_diagonal(sq_distances, np.inf)
            neighbor_rows = rows[
                chunk[sq_distances.argpartition(k, axis=1)[:, :k].ravel()]
            ]
            distances = self._distances(
                self.points[rows[chunk.repeat(k)]], neighbor_rows
            )
            candidates.append(
                _NeighborPairs(chunk.repeat(k), self.ids[neighbor_rows], distances)
            )
        return _select_k_nearest(candidates, self.k), len(chunks[0])

    def search(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        radii: np.ndarray,
        query_idx: np.ndarray,
        leaves: np.ndarray,
    ) -> _NeighborPairs:
        """Return each query point's k nearest neighbours within its radius, from the leaves that it probes."""
        query_factor = left_distance_factor(points - self.origin)
        query_factor[:, -1] = query_factor[:, -1] * (1 - self.slack) - np.square(
            radii
        ) * (1 + self.slack)
        candidates, n_candidates = [_EMPTY_PAIRS], 0
        with np.errstate(over="ignore", invalid="ignore"):
            query_factor = query_factor.astype(np.float32)
            for query_batch, start, end in self._meetings(query_idx, leaves):
                beyond_radius = (
                    self.targets[start:end] @ query_factor.take(query_batch, axis=0).T
                )
                matched_idx = np.flatnonzero(beyond_radius.min(axis=0) <= 0)
                neighbor_rows, query_rows = np.divmod(
                    np.flatnonzero(beyond_radius.take(matched_idx, axis=1) <= 0),
                    len(matched_idx),
                )
                query_rows, neighbor_rows = (
                    query_batch[matched_idx[query_rows]],
                    start + neighbor_rows,
                )
                query_rows, neighbor_rows = (
                    rows[ids[query_rows] != self.ids[neighbor_rows]]
                    for rows in (query_rows, neighbor_rows)
                )
                candidates.append(
                    _NeighborPairs(
                        query_rows,
                        self.ids[neighbor_rows],
                        self._distances(points.take(query_rows, axis=0), neighbor_rows),
                    )
                )
                if (
                    n_candidates := n_candidates + len(query_rows)
                ) > 8 * _PAIRS_PER_BATCH:
                    candidates, n_candidates = [
                        _select_k_nearest(candidates, self.k)
                    ], 0
        return _select_k_nearest(candidates, self.k)

    def _meetings(
        self, query_idx: np.ndarray, leaves: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, int]]:
        """Yield batches of query indices for each probed leaf, with the leaf's start and end row offsets."""
        keys = np.sort(leaves.astype(np.int64) << 32 | query_idx)
        query_idx, leaves = keys & 2**32 - 1, keys >> 32
        for first, last in pairwise(
            [*np.flatnonzero(np.diff(leaves, prepend=-1)).tolist(), len(leaves)]
        ):
            start, end = self.leaves.searchsorted(
                [leaves[first], leaves[first] + 1]
            ).tolist()
            batch_size = _PAIRS_PER_BATCH // max(end - start, 1) + 1
            yield from (
                (query_idx[i : min(i + batch_size, last)], start, end)
                for i in range(first, last, batch_size)
            )

    def _distances(self, points: np.ndarray, neighbor_rows: np.ndarray) -> np.ndarray:
        return np.sqrt(squared_norms(points - self.points.take(neighbor_rows, axis=0)))


def _build_probe_requests(
    points: pa.Table,
    radii: np.ndarray,
    query_idx: np.ndarray,
    leaves: np.ndarray,
    index: LeafIndex,
) -> pa.Table:
    """Build one request row per query point and target shard, listing the leaves to search in ``probes``."""
    request_keys, leaves = np.divmod(
        np.sort(
            (query_idx * index.n_shards + index.shard_of[leaves]) * len(index.shard_of)
            + leaves
        ),
        len(index.shard_of),
    )
    offsets = np.flatnonzero(np.diff(request_keys, prepend=-1))
    query_rows, shards = np.divmod(request_keys[offsets], index.n_shards)
    probes = _packed(leaves.astype(np.int32), np.append(offsets, len(leaves)))
    # Use empty neighbour lists rather than nulls: Spark is very slow to transfer long runs of null lists.
    columns = _to_result_columns(
        points[KEY].to_numpy()[query_rows], _EMPTY_PAIRS, np.zeros_like(query_rows)
    )
    columns |= {
        "point": points["point"].take(query_rows),
        "shard": shards.astype(np.int32),
    }
    return pa.table(columns | {"radius": radii[query_rows], "probes": probes})


def _split_batches_by_shard(batches: Batches) -> Batches:
    """Split batches wherever the shard changes or its probe requests begin."""
    for batch in batches:
        group_keys = 2 * batch["shard"].to_numpy() + batch["leaf"].is_null().to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(group_keys, prepend=-1)), len(batch)]
        ):
            yield batch[start:end]


def _select_k_nearest(candidates: list[_NeighborPairs], k: int) -> _NeighborPairs:
    """Return each point's k nearest distinct neighbours, sorted by distance, then id. Input pairs may occur twice."""
    points, ids, distances = map(np.concatenate, zip(*candidates))
    # Sorting integer keys is far faster than a multi-column sort, so prune most pairs by truncated distance first.
    keys = points << 32 | distances.view(np.int64) >> 31
    sorted_keys = np.sort(keys)
    counts = np.bincount(points)
    shortlist = np.flatnonzero(
        keys <= sorted_keys[counts.cumsum() - 1 - np.maximum(counts - 2 * k, 0)][points]
    )
    order = shortlist[
        np.lexsort((ids[shortlist], distances[shortlist], points[shortlist]))
    ]
    order = order[
        (np.diff(points[order], prepend=-1) != 0)
        | (ids[order] != np.roll(ids[order], 1))
    ]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(points[order], points[order]) < k
    ]
    return _NeighborPairs(points[top_k], ids[top_k], distances[top_k])


def _kth_neighbor_distances(
    nearest: _NeighborPairs, n_points: int, k: int
) -> np.ndarray:
    """Return the distance to each point's k-th neighbour, or infinity if it has fewer than k."""
    counts = np.bincount(nearest.points, minlength=n_points)
    return np.where(
        counts == k, np.append(np.inf, nearest.distances)[counts.cumsum()], np.inf
    )


def _to_result_columns(
    ids: np.ndarray, nearest: _NeighborPairs, n_compared: np.ndarray | pa.Array
) -> dict[str, pa.Array]:
    offsets = np.searchsorted(nearest.points, np.arange(len(ids) + 1)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(offsets, values) for values in nearest[1:]]
    return dict(zip(_RESULT_COLUMNS, [ids, *lists, n_compared]))


def _packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack slices of ``values`` into a binary column, which Spark transfers several times faster than arrays."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_array(packed: pa.Array, dtype: type) -> np.ndarray:
    _, offsets, data = (large_binary := packed.cast(pa.large_binary())).buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [large_binary.offset, large_binary.offset + len(large_binary)]
    ]
    return np.frombuffer(data[start:end], dtype)


def _unpack_points(packed: pa.Array) -> np.ndarray:
    return _unpack_array(packed, float).reshape(len(packed), -1)
