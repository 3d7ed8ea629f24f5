"""Size-bounded Bloom filters, built per task during a table scan and merged by segment.

The filters are only an optimization: every match is verified exactly afterwards. An undersized filter
produces more false positives but never changes a result.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

MAX_FILTER_BYTES = 64 * 2**20

_BYTES_PER_KEY = 4
_BITS_PER_KEY = 4
_SEGMENT_BYTES = 2**18
_SEGMENT_WORDS = _SEGMENT_BYTES // 8
_SEGMENT_SCHEMA = "segment long, once binary, twice binary"

HashSource = Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter of uint64 hashes. All bits for a hash are in one word, so a probe is one memory read."""

    words: np.ndarray

    def add(self, hashes: np.ndarray) -> None:
        np.bitwise_or.at(self.words, *self._bits(hashes))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        word_indices, masks = self._bits(hashes)
        return (self.words[word_indices] & masks) == masks

    def _bits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        word_indices = (
            (hashes >> np.uint64(32)) * np.uint64(len(self.words))
        ) >> np.uint64(32)
        masks = np.zeros_like(hashes)
        for bit in range(_BITS_PER_KEY):
            masks |= np.uint64(1) << ((hashes >> np.uint64(6 * bit)) & np.uint64(63))
        return word_indices.view(np.int64), masks


@dataclass(frozen=True)
class BroadcastBloomFilter:
    """Read-only Bloom filter, broadcast once to each executor."""

    words: Broadcast[np.ndarray]

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        return BloomFilter(self.words.value).contains(hashes)


def build_bloom_filter(staged_df: DataFrame, column: str) -> BroadcastBloomFilter:
    """Build a Bloom filter from the hashes in a bigint column."""

    def extract_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (batch[column].to_numpy().view(np.uint64) for batch in batches)

    return _build_broadcast_filter(
        staged_df.select(column),
        extract_hashes,
        min(staged_df.count() * _BYTES_PER_KEY, MAX_FILTER_BYTES),
        "once",
    )


def filter_of_repeats(
    df: DataFrame,
    hashes_of: HashSource,
    n_hashes: int,
    max_bytes: int = MAX_FILTER_BYTES,
) -> BroadcastBloomFilter:
    """Build a Bloom filter of the hashes that ``hashes_of`` yields at least twice, within or across tasks."""
    return _build_broadcast_filter(
        df, hashes_of, min(n_hashes * _BYTES_PER_KEY, max_bytes), "twice"
    )


def _build_broadcast_filter(
    df: DataFrame, hashes_of: HashSource, n_bytes: int, wanted: str
) -> BroadcastBloomFilter:
    n_segments = max(1, math.ceil(n_bytes / _SEGMENT_BYTES))
    partial_filters = df.mapInArrow(
        partial(_build_partial_filters, hashes_of=hashes_of, n_segments=n_segments),
        _SEGMENT_SCHEMA,
    )
    merged = partial_filters.repartition("segment").mapInArrow(
        _merge_partial_filters, _SEGMENT_SCHEMA
    )
    words = np.zeros((n_segments, _SEGMENT_WORDS), np.uint64)
    for segment, compressed in merged.select("segment", wanted).collect():
        words[segment] = _decompress_segment(compressed)
    return BroadcastBloomFilter(df.sparkSession.sparkContext.broadcast(words.ravel()))


def _build_partial_filters(
    batches: Iterable[pa.RecordBatch], hashes_of: HashSource, n_segments: int
) -> Iterator[pa.RecordBatch]:
    """Build one task's filters: every hash is added to ``seen``, and repeated hashes also to ``duplicates``."""
    words = np.zeros((2, n_segments, _SEGMENT_WORDS), np.uint64)
    seen = BloomFilter(words[0].ravel())
    duplicates = BloomFilter(words[1].ravel())
    for hashes in hashes_of(batches):
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        duplicates.add(unique_hashes[(counts > 1) | seen.contains(unique_hashes)])
        seen.add(unique_hashes)
    for segment in np.flatnonzero(words[0].any(axis=1)):
        yield _serialize_segment(segment, *words[:, segment])


def _merge_partial_filters(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge per-task filters by segment. A hash seen by two different tasks counts as a duplicate."""
    merged = {}
    for batch in batches:
        for row in batch.to_pylist():
            seen = _decompress_segment(row["once"])
            duplicates = _decompress_segment(row["twice"])
            if row["segment"] in merged:
                prev_seen, prev_duplicates = merged[row["segment"]]
                seen, duplicates = seen | prev_seen, duplicates | prev_duplicates | (
                    seen & prev_seen
                )
            merged[row["segment"]] = seen, duplicates
    for segment, (seen, duplicates) in merged.items():
        yield _serialize_segment(segment, seen, duplicates)


def _serialize_segment(
    segment: int, seen: np.ndarray, duplicates: np.ndarray
) -> pa.RecordBatch:
    """Compress a segment. Large per-task filters are sparse, so the output scales with row count, not filter size."""
    seen, duplicates = (
        pa.compress(words.tobytes(), "zstd", asbytes=True)
        for words in (seen, duplicates)
    )
    return pa.record_batch(
        {"segment": [int(segment)], "once": [seen], "twice": [duplicates]}
    )


def _decompress_segment(compressed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(compressed, _SEGMENT_BYTES, "zstd"), np.uint64)
