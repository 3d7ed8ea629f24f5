"""A binary fuse filter (Graf and Lemire, ACM JEA 27, 2022) over one shard of 64-bit keys.

Each key maps to three slots in consecutive segments, whose values XOR to the key's 16-bit fingerprint. A large
filter uses 18 bits per key, with no false negatives and a false positive rate of 1 in 65,536.
"""

import math
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np

from fraudsieve.llm.kernels.arrays import mix64

_ARITY = 3


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment_length: int
    values: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build a filter from unsigned keys. Duplicates and key order do not affect the result."""
        keys = np.unique(keys)
        # Sizing formulas from the paper for three slots per key.
        log_n_keys = math.log(max(len(keys), 2))
        segment_length = 2 ** min(int(log_n_keys / math.log(3.33) + 2.25), 18)
        capacity = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_n_keys)
        for seed in count():
            n_segments = max(math.ceil(capacity / segment_length), _ARITY) + seed // 4
            fuse_filter = cls(
                seed, segment_length, np.zeros(n_segments * segment_length, "<u2")
            )
            if fuse_filter._solve(keys):
                return fuse_filter

    def contains(self, keys: np.ndarray) -> np.ndarray:
        slots, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.values[slots]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(mix64(keys) + np.uint64(self.seed))
        n_starts = len(self.values) // self.segment_length - _ARITY + 1
        first_segment = (
            ((hashes >> np.uint64(32)) * np.uint64(n_starts)) >> np.uint64(32)
        ).view(np.int64)
        segment_offsets = np.arange(_ARITY)[:, None]
        slot_offsets = (mix64(hashes).view(np.int64) >> (20 * segment_offsets)) & (
            self.segment_length - 1
        )
        return (
            first_segment + segment_offsets
        ) * self.segment_length + slot_offsets, hashes.astype("<u2")

    def _solve(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots in rounds, then assign those slots in reverse. Return False on failure."""
        slots, fingerprints = self._locate(keys)
        key_counts = np.bincount(slots.ravel(), minlength=len(self.values))
        # When only one key remains in a slot, the sum of key indices equals that key's index.
        key_index_sums = np.zeros(len(self.values), np.int64)
        np.add.at(key_index_sums, slots.ravel(), np.tile(np.arange(len(keys)), _ARITY))

        rounds = []
        singleton_slots = np.flatnonzero(key_counts == 1)
        while len(singleton_slots):
            peeled, first_idx = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            rounds.append((peeled, singleton_slots[first_idx]))
            affected_slots = slots[:, peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, np.tile(peeled, _ARITY))
            singleton_slots = affected_slots[key_counts[affected_slots] == 1]
        if key_counts.any():
            return False
        for peeled, assigned_slots in reversed(rounds):
            self.values[assigned_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.values[slots[:, peeled]]
            )
        return True
