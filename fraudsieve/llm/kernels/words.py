"""Vectorised word splitting and hashing for a batch of texts, without allocating a Python object per word."""

import string

import numpy as np
import pyarrow as pa

from fraudsieve.llm.kernels.arrays import sizes_to_bounds, mix64, spread, flatten_texts

_SPACE = ord(" ")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordBatch:
    """The words of a batch of texts in flat arrays, split the same way as by ``corpus.extract_words``.

    ``data`` holds the lower-cased texts with separators replaced by spaces, and text t starts at ``text_starts[t]``.
    Word w is ``data[starts[w]:ends[w]]``. Text t spans word indices ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array):
        raw, text_bounds = flatten_texts(texts)
        delimited = np.insert(raw, text_bounds[:-1], _SPACE).tobytes()
        self.data = np.frombuffer(
            delimited.translate(_NORMALISATION_TABLE) + b" " * 8, np.uint8
        )
        self.text_starts = text_bounds + np.arange(1, len(text_bounds) + 1)

        in_word = self.data != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = edges[0::2] + 1
        self.ends = edges[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.hashes = self.hash_ranges(self.starts, self.ends)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def are_among(self, vocabulary: str) -> np.ndarray:
        """Return a boolean mask of the words that appear in ``vocabulary``."""
        return np.isin(self.hashes, WordBatch(pa.array([vocabulary])).hashes)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's ``size``-word shingles as a flat array with per-text offsets."""
        is_valid_start = np.ones(len(self.hashes), bool)
        for offset in range(1, size):
            is_valid_start[self.bounds[1:][self.counts >= offset] - offset] = False
        hashes = rolling_hashes(self.hashes, size)
        return hashes[is_valid_start[: len(hashes)]], sizes_to_bounds(
            np.maximum(self.counts - size + 1, 0)
        )

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute 64-bit hashes of byte ranges of ``data``, reading eight bytes at a time."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = ends - starts
        hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_ranges = np.flatnonzero(lengths > 8)
        if len(long_ranges):
            n_tail_blocks = (lengths[long_ranges] - 1) // 8
            range_idx, block_idx = spread(n_tail_blocks)
            offsets = starts[long_ranges][range_idx] + 8 * (block_idx + 1)
            tail_blocks = (
                blocks[offsets]
                & _LOW_BYTE_MASKS[np.minimum(ends[long_ranges][range_idx] - offsets, 8)]
            )
            hashes[long_ranges] += np.add.reduceat(
                mix64(mix64(tail_blocks) + block_idx.view(np.uint64)),
                sizes_to_bounds(n_tail_blocks)[:-1],
            )
        return hashes

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return byte ranges of ``data`` as an Arrow string array."""
        data = self.data.tobytes()
        return pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.string(),
        )


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute an order-sensitive hash for each sliding window of ``size`` hashes."""
    n_windows = max(len(hashes) - size + 1, 0)
    combined = hashes[:n_windows].astype(np.uint64)
    for offset in range(1, size):
        combined *= _ODD_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)
