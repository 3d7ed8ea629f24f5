"""Conversions between Arrow batches and flat NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per slice. Intermediate arrays are tens of times larger, so this keeps them near the CPU cache size.
SLICE_BYTES = 2**19


def slice_by_text_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text. A text over the limit gets its own slice."""
    offsets = sizes_to_bounds(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the size of the ``text`` column in each one."""
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    bounds = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets. Inverse of ``flatten_texts``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and the offsets that delimit each list."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_bounds(
        pc.list_value_length(lists).to_numpy()
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment sizes, return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_bounds(sizes)[segment_ids],
    )


def count_per_segment(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def distinct_per_segment(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and their new offsets."""
    values = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    return values[is_first[:-1]], sizes_to_bounds(
        count_per_segment(is_first[:-1], bounds)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
