"""Counting quotient filters for phrases of word ids (Pandey et al., SIGMOD 2017).

A phrase's ids are bit-packed and invertibly hashed, so keys are uniformly distributed and can be decoded back to ids.
A filter stores a key's high bits (the quotient) implicitly as a bitmap position, and the other bits as the remainder.
Keys are never truncated, so counts are exact. Filters are built in bulk from sorted keys and have no empty slots.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np

from fraudsieve.llm.kernels.arrays import mix64

# SplitMix64 multipliers. Any odd constants with well-mixed bits would work.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_OVERFLOW_COUNT = 255


@dataclass(frozen=True)
class KeyLayout:
    """Key layout for phrases of ``n_words`` ids: one column per key and one row per limb of up to 64 bits."""

    n_words: int
    id_bits: int

    @cached_property
    def limbs(self) -> list[range]:
        """The range of word positions stored in each limb."""
        ids_per_limb = 64 // self.id_bits
        return [
            range(start, min(start + ids_per_limb, self.n_words))
            for start in range(0, self.n_words, ids_per_limb)
        ]

    @cached_property
    def widths(self) -> list[int]:
        return [len(words) * self.id_bits for words in self.limbs]

    def pack(self, ids: np.ndarray) -> np.ndarray:
        """Pack ids (one row per word position) into keys. The first limb is hashed so that it depends on every id."""
        keys = np.zeros((len(self.limbs), ids.shape[1]), np.uint64)
        for limb, words in zip(keys, self.limbs):
            for word in words:
                limb <<= self.id_bits
                limb |= ids[word]
        keys[0] = self._permute(keys[0] ^ _hash_limbs(keys[1:]), *_MULTIPLIERS)
        return keys

    def unpack(self, keys: np.ndarray) -> np.ndarray:
        inverses = (pow(multiplier, -1, 2**64) for multiplier in reversed(_MULTIPLIERS))
        limbs = [self._permute(keys[0], *inverses) ^ _hash_limbs(keys[1:]), *keys[1:]]
        shifted = [
            limb >> self.id_bits * (words[-1] - word)
            for limb, words in zip(limbs, self.limbs)
            for word in words
        ]
        return np.array(shifted) & 2**self.id_bits - 1

    def _permute(
        self, values: np.ndarray, first_multiplier: int, second_multiplier: int
    ) -> np.ndarray:
        """Apply an invertible hash: odd multipliers have modular inverses, and the xorshift is its own inverse."""
        mask = np.uint64(2 ** self.widths[0] - 1)
        values = values * np.uint64(first_multiplier) & mask
        return (values ^ values >> (self.widths[0] + 1) // 2) * np.uint64(
            second_multiplier
        ) & mask


class QuotientFilter(NamedTuple):
    """A counting quotient filter in which each slot holds a remainder and a one-byte counter.

    The ``occupied`` bitmap marks the quotients in use, starting at ``first_quotient``, and ``run_ends`` marks the last
    slot of each quotient's run. Counts that overflow the counter are stored in ``large_counts``, in slot order.
    """

    first_quotient: int
    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    remainders: list[bytes]
    counters: bytes
    large_counts: bytes

    @classmethod
    def build(
        cls, layout: KeyLayout, keys: np.ndarray, counts: np.ndarray
    ) -> QuotientFilter:
        """Build a filter with about one quotient per key. ``keys`` must be non-empty, distinct and sorted."""
        remainder_bits = min(
            max((int(keys[0, -1] - keys[0, 0]) // len(counts)).bit_length(), 1), 63
        )
        quotients = (keys[0] >> remainder_bits).astype(np.int64)
        occupied = np.zeros(quotients[-1] - quotients[0] + 1, bool)
        occupied[quotients - quotients[0]] = True
        run_ends = np.append(quotients[1:] != quotients[:-1], True)
        limbs = zip(
            [keys[0] & 2**remainder_bits - 1, *keys[1:]],
            [remainder_bits, *layout.widths[1:]],
        )
        return cls(
            int(quotients[0]),
            remainder_bits,
            np.packbits(occupied).tobytes(),
            np.packbits(run_ends).tobytes(),
            [
                limb.astype("<u8")
                .view(np.uint8)
                .reshape(-1, 8)[:, : (bits + 7) // 8]
                .tobytes()
                for limb, bits in limbs
            ],
            np.minimum(counts, _OVERFLOW_COUNT).astype(np.uint8).tobytes(),
            counts[counts >= _OVERFLOW_COUNT].astype("<i8").tobytes(),
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Decode the filter into its sorted keys and their counts."""
        counts = np.frombuffer(self.counters, np.uint8).astype(np.int64)
        counts[counts == _OVERFLOW_COUNT] = np.frombuffer(self.large_counts, "<i8")
        padded = np.zeros((len(self.remainders), len(counts), 8), np.uint8)
        for limb, limb_bytes in zip(padded, self.remainders):
            limb[:, : len(limb_bytes) // len(counts)] = np.frombuffer(
                limb_bytes, np.uint8
            ).reshape(len(counts), -1)
        keys = padded.view("<u8")[:, :, 0]
        quotients = np.repeat(
            _find_set_bits(self.occupied),
            np.diff(_find_set_bits(self.run_ends), prepend=-1),
        )
        keys[0] |= (quotients + self.first_quotient).astype(
            np.uint64
        ) << self.remainder_bits
        return keys, counts


def count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their occurrence counts."""
    keys = np.sort(keys) if len(keys) == 1 else keys[:, np.lexsort(keys[::-1])]
    run_starts = _find_run_starts(keys)
    return keys[:, run_starts], np.diff(run_starts, append=keys.shape[1])


def merge(filters: Iterable[QuotientFilter]) -> tuple[np.ndarray, np.ndarray]:
    """Merge filters into sorted distinct keys and summed counts. The stable sort only has to merge presorted runs."""
    keys, counts = map(
        np.hstack, zip(*(quotient_filter.entries() for quotient_filter in filters))
    )
    order = np.lexsort(keys[::-1])
    keys = keys[:, order]
    run_starts = _find_run_starts(keys)
    return keys[:, run_starts], np.add.reduceat(counts[order], run_starts)


def _find_run_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))


def _find_set_bits(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool))


def _hash_limbs(limbs: np.ndarray) -> np.ndarray:
    return reduce(lambda digest, limb: mix64(digest ^ limb), limbs, np.uint64(0))
