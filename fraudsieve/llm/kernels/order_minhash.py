"""Order MinHash sketches (Marçais, DeBlasio, Pandey and Kingsford, Bioinformatics 35, 2019)."""

import numpy as np

from fraudsieve.llm.kernels.arrays import distinct_per_segment, mix64, spread

_POSITION_MASK = np.uint64(2**32 - 1)
_SELECTED_SENTINEL = np.uint64(2**64 - 1)


def compute_sketch(
    kmers: np.ndarray, bounds: np.ndarray, n_keys: int, kmers_per_key: int
) -> np.ndarray:
    """Compute ``n_keys`` sketch keys per text from its k-mer hashes. Every text must have at least one k-mer.

    Each key hashes, in text order, the lowest-ranked k-mers under one random permutation. Two texts share a key only
    if both contain those k-mers with the same occurrence numbers and in the same order.
    """
    occurrence_hashes = label_occurrences(kmers, bounds)
    positions = np.arange(len(kmers), dtype=np.uint64)
    seeds = mix64(np.arange(1, n_keys + 1, dtype=np.uint64)) | np.uint64(1)
    keys = np.tile(seeds, (len(bounds) - 1, 1))
    for key_idx, seed in enumerate(seeds):
        # Store each k-mer's position in the low bits of its rank, so the minimum also gives the argmin.
        ranks = occurrence_hashes * seed
        ranks &= ~_POSITION_MASK
        ranks |= positions
        selected_positions = []
        for _ in range(kmers_per_key):
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            # A text with fewer than kmers_per_key k-mers repeats its last one.
            selected_positions.append(
                np.minimum((min_ranks & _POSITION_MASK).view(np.int64), bounds[1:] - 1)
            )
            ranks[selected_positions[-1]] = _SELECTED_SENTINEL
        for kmer_idx in np.sort(selected_positions, axis=0):
            keys[:, key_idx] = mix64(keys[:, key_idx] + occurrence_hashes[kmer_idx])
    return keys


def label_occurrences(kmers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash each k-mer with its occurrence number, so that duplicates within a text get distinct hashes."""
    labelled = kmers.copy()
    _, distinct_bounds = distinct_per_segment(kmers, bounds)
    for text_idx in np.flatnonzero(np.diff(distinct_bounds) < np.diff(bounds)):
        text_kmers = labelled[bounds[text_idx] : bounds[text_idx + 1]]
        order = np.argsort(text_kmers, kind="stable")
        _, occurrences = spread(np.unique(text_kmers, return_counts=True)[1])
        text_kmers[order] += occurrences.view(np.uint64)
    return mix64(labelled)
