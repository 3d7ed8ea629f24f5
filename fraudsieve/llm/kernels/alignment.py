"""Bit-parallel banded edit distance, computed one column at a time (Hyyrö, 2003)."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_INITIAL_BAND_SLACK = 16
_CELLS_PER_CHUNK = 2**22


def is_within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_edits: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``.

    A narrow band can only overestimate the distance, so it is widened only while the check fails.
    """
    shorter, longer = sorted(_trim_common_affixes(first, second), key=len)
    max_slack = (max_edits - (len(longer) - len(shorter))) // 2
    if max_slack < 0 or len(longer) <= max_edits:
        return max_slack >= 0
    slack = min(_INITIAL_BAND_SLACK, max_slack)
    while not _is_within_banded_distance(longer, shorter, slack, max_edits):
        if slack == max_slack:
            return False
        slack = min(8 * slack, max_slack)
    return True


def count_rewritten_words(
    is_shared: np.ndarray, bounds: np.ndarray, shingle_words: int, min_gap_words: int
) -> np.ndarray:
    """Count each text's words in runs of at least ``min_gap_words`` that no shared shingle covers.

    The shingles of text t span ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """
    shared_positions = np.flatnonzero(is_shared)
    shared_bounds = np.searchsorted(shared_positions, bounds)
    gap_starts = np.insert(
        shared_positions + shingle_words, shared_bounds[:-1], bounds[:-1]
    )
    gap_lengths = (
        np.insert(shared_positions, shared_bounds[1:], bounds[1:] + shingle_words - 1)
        - gap_starts
    )
    return np.add.reduceat(
        gap_lengths * (gap_lengths >= min_gap_words),
        shared_bounds[:-1] + np.arange(len(bounds) - 1),
    )


def _trim_common_affixes(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for _ in ("start", "end"):
        min_length = min(len(first), len(second))
        prefix_length = np.append(
            first[:min_length] != second[:min_length], True
        ).argmax()
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    return first, second


def _is_within_banded_distance(
    longer: np.ndarray, shorter: np.ndarray, slack: int, max_edits: int
) -> bool:
    """Return whether the distance stays within ``max_edits`` along the diagonal that ends in the last cell.

    Bit b of column j represents row j - slack + b. ``vertical_pos`` and ``vertical_neg`` mark the cells with a delta
    of +1 and -1 from the cell above, and ``diagonal_zero`` those that equal their diagonal predecessor.
    """
    last_diagonal = slack + len(longer) - len(shorter)
    width = last_diagonal + slack + 1
    band_mask = (1 << width) - 1
    vertical_neg = (1 << slack) - 1
    vertical_pos = band_mask ^ vertical_neg
    distance = len(longer) - len(shorter)
    for match_mask in _iter_band_match_masks(longer, shorter, slack, width):
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        ) & band_mask
        horizontal_pos = vertical_neg | (band_mask ^ (diagonal_zero | vertical_pos))
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_neg = (diagonal_zero >> 1) & horizontal_pos
        vertical_pos = horizontal_neg | (
            band_mask ^ ((diagonal_zero >> 1) | horizontal_pos)
        )
        if not (diagonal_zero >> last_diagonal) & 1:
            distance += 1
            if distance > max_edits:
                return False
    return True


def _iter_band_match_masks(
    longer: np.ndarray, shorter: np.ndarray, slack: int, width: int
) -> Iterator[int]:
    windows = sliding_window_view(np.pad(longer, slack), width)
    in_bounds = sliding_window_view(np.pad(np.ones(len(longer), bool), slack), width)
    chunk_size = max(1, _CELLS_PER_CHUNK // width)
    for start in range(0, len(shorter), chunk_size):
        columns = slice(start, start + chunk_size)
        bits = np.packbits(
            (windows[columns] == shorter[columns, None]) & in_bounds[columns],
            axis=1,
            bitorder="little",
        )
        yield from (
            int.from_bytes(column, "little")
            for column in bits.view(f"V{bits.shape[1]}").ravel().tolist()
        )
