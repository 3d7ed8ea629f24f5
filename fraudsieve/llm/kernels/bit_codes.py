"""Binary quantization of rotated vectors, with bounds on their scores (based on Gao and Long, SIGMOD 2024).

A code stores the sign bits of a randomly rotated unit vector. That vector decomposes into ``alignment`` times the
normalized code plus an orthogonal residual. The code's dot product with a query is computed with popcounts, and the
residual's is bounded by the Cauchy-Schwarz inequality, so the resulting interval always contains the exact score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fraudsieve.llm.kernels.arrays import binary_array, flatten_texts
from fraudsieve.llm.kernels.scores import (
    directions,
    keep_top_k,
    to_padded_matrix,
    compute_dot_products,
    select_top_k_candidates,
)

_QUERY_BITS = 4
_ROTATION_STEPS = 2
_ANCHOR_BATCH_SIZE = 64
_CANDIDATE_BATCH_SIZE = 1_024
# Safety margin added to intervals, well above the floating-point error of a cosine.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Codebook:
    """Matrix-free rotation of ``width``-dimensional vectors using random sign flips and Hadamard transforms."""

    width: int
    seed: int

    @property
    def n_bits(self) -> int:
        return max(64, 1 << (self.width - 1).bit_length())

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(
            np.pad(vectors, ((0, 0), (0, self.n_bits - self.width))).T
        )
        for signs in np.random.default_rng(self.seed % 2**64).choice(
            [-1, 1], (_ROTATION_STEPS, self.n_bits, 1)
        ):
            columns *= signs / np.sqrt(self.n_bits)
            for level in range(self.n_bits.bit_length() - 1):
                halves = columns.reshape(2**level, 2, columns.size >> level + 1)
                halves[:, 0], halves[:, 1] = (
                    halves[:, 0] + halves[:, 1],
                    halves[:, 0] - halves[:, 1],
                )
        return np.ascontiguousarray(columns.T)

    def encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Quantize the ``vector`` column and append ``code`` and ``alignment`` columns."""
        rotated = self.rotate(
            directions(
                to_padded_matrix(batch["vector"], self.width),
                batch["length"].to_numpy(),
            )
        )
        codes = binary_array(
            np.packbits(rotated > 0), np.arange(len(batch) + 1) * self.n_bits // 8
        )
        alignment = np.minimum(np.abs(rotated).sum(axis=1) / np.sqrt(self.n_bits), 1)
        return batch.append_column("code", codes.cast(pa.binary())).append_column(
            "alignment", pa.array(alignment)
        )


class QueryBitPlanes:
    """Rotated unit query vectors, quantized to a few bits per component and stored as one plane per bit position."""

    def __init__(self, rotated: np.ndarray):
        self.n_bits = rotated.shape[1]
        self.base = rotated.min(axis=1, keepdims=True)
        self.step = np.maximum(np.ptp(rotated, axis=1, keepdims=True), _TOLERANCE) / (
            2**_QUERY_BITS - 1
        )
        levels = np.rint((rotated - self.base) / self.step).astype(np.uint8)
        rounded = self.base + self.step * levels
        self.sums = rounded.sum(axis=1, keepdims=True)
        self.errors = np.linalg.norm(rotated - rounded, axis=1)[:, None]
        self.planes = [
            np.packbits(levels >> bit & 1, axis=1).view(np.uint64)
            for bit in range(_QUERY_BITS)
        ]

    def cosine_intervals(
        self, codes: np.ndarray, alignment: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the center and radius of the cosine similarity interval for each query and encoded vector."""
        popcounts = np.zeros((len(self.base), len(codes)), np.int32)
        for plane in reversed(self.planes):
            popcounts *= 2
            for query_word, code_word in zip(plane.T, codes.T):
                popcounts += np.bitwise_count(query_word[:, None] & code_word)
        n_ones = np.bitwise_count(codes).sum(axis=1)
        scale = 2 / np.sqrt(self.n_bits)
        projection = (
            scale * self.step * popcounts
            + scale * self.base * n_ones
            - scale * self.sums / 2
        )
        min_projection = np.clip(np.abs(projection) - self.errors, 0, 1)
        residual_bound = np.sqrt((1 - alignment**2) * (1 - min_projection**2))
        return alignment * projection, residual_bound + (self.errors + _TOLERANCE)


class ScoreRangeSearch:
    """Find the top k candidates scoring between ``floor`` and ``cap``, inclusive, for each row of ``windows``.

    Estimates and scores are shared across an anchor's windows. Candidates must match the anchor's label if
    ``same_label`` is set, and differ from it otherwise. Once a window has k matches, its floor is raised to the k-th
    score. ``n_estimated`` counts the pairs given a score interval, and ``n_survived`` those kept for exact scoring.
    """

    def __init__(
        self,
        windows: pa.Table,
        candidates: pa.Table,
        codebook: Codebook,
        k: int,
        same_label: bool,
    ):
        self.codebook = codebook
        self.k = k
        self.same_label = same_label
        self.n_estimated = 0
        self.n_survived = 0
        self.floors = windows["floor"].to_numpy().copy()
        self.caps = windows["cap"].to_numpy()
        self.own_rows, first_idx, self.anchor_of = np.unique(
            windows["row_no"], return_index=True, return_inverse=True
        )
        anchors = windows.take(first_idx)
        self.anchors = to_padded_matrix(anchors["vector"], codebook.width)
        self.own_lengths = anchors["length"].to_numpy()

        self.vectors = to_padded_matrix(candidates["vector"], codebook.width)
        columns = (
            candidates[name].to_numpy()
            for name in ("row_no", "vec_id", "length", "alignment")
        )
        self.rows, self.ids, self.lengths, self.alignment = columns
        self.codes = (
            flatten_texts(candidates["code"].combine_chunks())[0]
            .view(np.uint64)
            .reshape(len(candidates), -1)
        )
        labels = pa.concat_arrays(
            [*anchors["label"].chunks, *candidates["label"].chunks]
        ).dictionary_encode()
        self.own_labels, self.labels = np.split(
            labels.indices.to_numpy(), [len(anchors)]
        )

    def finds(self) -> np.ndarray:
        """Return one (window index, candidate index, score) column per match. Indices refer to the input tables."""
        # Sort by label so that, in most chunks, either all pairs or none pass the label filter.
        anchors = np.argsort(self.own_labels)
        candidates = np.argsort(self.labels)
        chunks = _split_into_chunks(candidates, _CANDIDATE_BATCH_SIZE)
        return np.hstack(
            [
                self._search(batch, chunks)
                for batch in _split_into_chunks(anchors, _ANCHOR_BATCH_SIZE)
            ]
        )

    def _search(
        self, anchors: np.ndarray, candidate_chunks: list[np.ndarray]
    ) -> np.ndarray:
        anchors = np.sort(anchors)
        planes = QueryBitPlanes(
            self.codebook.rotate(
                directions(self.anchors[anchors], self.own_lengths[anchors])
            )
        )
        windows = np.flatnonzero(np.isin(self.anchor_of, anchors))
        windows = windows[np.argsort(self.anchor_of[windows])]
        _, first_idx, anchor_idx = np.unique(
            self.anchor_of[windows], return_index=True, return_inverse=True
        )
        top_k = np.empty((3, 0), np.int64)
        for chunk in candidate_chunks:
            floors = self.floors[windows, None]
            caps = self.caps[windows, None]
            score_ranges = np.minimum.reduceat(floors, first_idx), np.maximum.reduceat(
                caps, first_idx
            )
            may_match = self._screen(anchors, planes, chunk, *score_ranges)
            if not (needs_scoring := may_match.any(axis=0)).any():
                continue
            chunk, score_bound = (
                chunk[needs_scoring],
                self.own_lengths[anchors].max() * self.lengths[chunk].max(),
            )
            scores = compute_dot_products(
                self.anchors[anchors], self.vectors[chunk], score_bound
            )[anchor_idx]
            is_eligible = (
                may_match[:, needs_scoring][anchor_idx]
                & (floors <= scores)
                & (scores <= caps)
            )
            window_idx, candidate_idx = select_top_k_candidates(
                scores, is_eligible, self.k
            )
            top_k = np.hstack(
                [
                    top_k,
                    [
                        windows[window_idx],
                        chunk[candidate_idx],
                        scores[window_idx, candidate_idx],
                    ],
                ]
            )
            top_k = keep_top_k(top_k, self.ids, self.k)
            full_windows, _, kth_scores = top_k[
                :,
                np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
                == self.k - 1,
            ]
            self.floors[full_windows] = kth_scores
        return top_k

    def _screen(
        self,
        anchors: np.ndarray,
        planes: QueryBitPlanes,
        chunk: np.ndarray,
        floors: np.ndarray,
        caps: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of pairs that pass the label filter and whose interval overlaps the anchor's score range."""
        is_eligible = (
            self.own_labels[anchors, None] == self.labels[chunk]
        ) == self.same_label
        is_eligible &= self.own_rows[anchors, None] != self.rows[chunk]
        if not is_eligible.any():
            return is_eligible
        center, radius = planes.cosine_intervals(
            self.codes[chunk], self.alignment[chunk]
        )
        scale = self.own_lengths[anchors, None] * self.lengths[chunk]
        may_match = (
            is_eligible
            & ((center + radius) * scale >= floors)
            & ((center - radius) * scale <= caps)
        )
        self.n_estimated += np.count_nonzero(is_eligible)
        self.n_survived += np.count_nonzero(may_match)
        return may_match


def _split_into_chunks(indices: np.ndarray, size: int) -> list[np.ndarray]:
    return [indices[start : start + size] for start in range(0, len(indices), size)]
