"""Text quality signals for the labelling functions, and hashed features for the linear scorer."""

import string

import numpy as np
import pyarrow as pa

from fraudsieve.llm.kernels.abuse_signals import (
    AMBIGUOUS_INSULTS,
    INSULTS,
    compute_abuse_signals,
)
from fraudsieve.llm.kernels.arrays import (
    sizes_to_bounds,
    count_per_segment,
    distinct_per_segment,
    mix64,
    flatten_texts,
)
from fraudsieve.llm.kernels.words import WordBatch

# Wide enough that a benign word rarely collides with a feature that has a non-zero weight.
FEATURE_BITS = 31

# Characters that are rare in ordinary prose.
SYMBOLS = "!#$%&*+<=>@\\^_`{|}~"
# The most common English stop words.
ENGLISH_WORDS = "the of and to that is was with for this it are"

# Minimum word count for reliable vocabulary signals.
_MIN_WORDS = 12
# A signal emits one feature per threshold it reaches (thermometer encoding), so a linear scorer can learn any cutoff.
_SIGNAL_THRESHOLDS = np.array(
    [0.001, 0.002, 0.005, 0.01, 0.02, 0.035, 0.05, 0.075, *np.arange(0.1, 1, 0.05)]
)
# Words are stemmed to a fixed-length byte prefix. A stem becomes a feature if it occurs at least twice and in at
# least this fraction of a text's words, because a long text contains nearly every stem a few times by chance.
_STEM_BYTES, _MIN_STEM_SHARE = 5, 0.005


def compute_text_signals(texts: pa.Array, words: WordBatch) -> dict[str, np.ndarray]:
    """Compute per-text signals as ratios in [0, 1]. NaN means the text is too short or in an unsupported language."""
    data, byte_bounds = flatten_texts(texts)
    n_bytes = np.diff(byte_bounds)
    n_words = words.counts
    is_symbol = _is_any_of(data, SYMBOLS)
    n_upper, n_lower, n_digits = (
        count_per_segment(_is_any_of(data, characters), byte_bounds)
        for characters in (
            string.ascii_uppercase,
            string.ascii_lowercase,
            string.digits,
        )
    )

    def compute_word_ratio(mask: np.ndarray) -> np.ndarray:
        return _ratio_or_nan(count_per_segment(mask, words.bounds), n_words, _MIN_WORDS)

    is_run_start = is_symbol & ~np.roll(is_symbol, 1)
    is_run_start[byte_bounds[:-1][n_bytes > 0]] = is_symbol[
        byte_bounds[:-1][n_bytes > 0]
    ]
    repeats_previous = words.hashes == np.roll(words.hashes, 1)
    repeats_previous[words.bounds[:-1][n_words > 0]] = False
    trigrams, trigram_bounds = words.shingles(3)
    n_distinct_trigrams = np.diff(distinct_per_segment(trigrams, trigram_bounds)[1])
    is_latin = 2 * (n_upper + n_lower) > n_bytes
    is_english = compute_word_ratio(words.are_among(ENGLISH_WORDS)) >= 0.04
    return {
        "symbols": _ratio_or_nan(
            count_per_segment(is_symbol, byte_bounds), n_bytes, 20
        ),
        "symbol_runs": np.minimum(
            _ratio_or_nan(count_per_segment(is_run_start, byte_bounds), n_words, 3), 1
        ),
        "capitals": _ratio_or_nan(n_upper, n_upper + n_lower, 20),
        "digits": _ratio_or_nan(n_digits, n_bytes, 200),
        "echoes": _ratio_or_nan(
            count_per_segment(repeats_previous, words.bounds), n_words, 5
        ),
        "repeated_phrases": 1
        - _ratio_or_nan(n_distinct_trigrams, np.diff(trigram_bounds), _MIN_WORDS),
        "long_words": np.where(
            is_latin, compute_word_ratio(words.ends - words.starts > 4), np.nan
        ),
        **compute_abuse_signals(words, is_english),
    }


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word, stem and signal threshold features as a flat array with per-text offsets.

    Listed insults contribute only through the context-aware signals. As standalone features, they would cause
    false positives on every benign use whenever the training sample contains no benign examples.
    """
    words = WordBatch(texts)
    is_eligible = ~words.are_among(f"{INSULTS} {AMBIGUOUS_INSULTS}")
    rows, extra_ids = map(
        np.concatenate,
        zip(
            _extract_threshold_features(texts, words),
            _extract_stem_features(words, is_eligible),
        ),
    )
    order = np.argsort(rows, kind="stable")
    bounds = words.bounds - sizes_to_bounds(
        count_per_segment(~is_eligible, words.bounds)
    )
    features = np.insert(
        _to_feature_ids(words.hashes[is_eligible]),
        bounds[rows[order]],
        extra_ids[order],
    )
    return distinct_per_segment(
        features, bounds + sizes_to_bounds(np.bincount(rows, minlength=len(texts)))
    )


def _extract_threshold_features(
    texts: pa.Array, words: WordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature id for each threshold that a signal reaches."""
    signals = np.column_stack(list(compute_text_signals(texts, words).values()))
    rows, threshold_indices = np.nonzero(
        (signals[:, :, None] >= _SIGNAL_THRESHOLDS).reshape(len(texts), -1)
    )
    return rows, _to_feature_ids(mix64(~threshold_indices.astype(np.uint64)))


def _extract_stem_features(
    words: WordBatch, is_eligible: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature id for each stem that is frequent within a text."""
    word_indices = np.flatnonzero(
        is_eligible & (words.ends - words.starts >= _STEM_BYTES)
    )
    stems = _to_feature_ids(
        ~words.hash_ranges(
            words.starts[word_indices], words.starts[word_indices] + _STEM_BYTES
        )
    )
    pairs, counts = np.unique(
        words.text_of(word_indices) << FEATURE_BITS | stems, return_counts=True
    )
    rows, stems = np.divmod(pairs, 2**FEATURE_BITS)
    is_frequent = counts >= np.maximum(2, _MIN_STEM_SHARE * words.counts[rows])
    return rows[is_frequent], stems[is_frequent].astype(np.int32)


def _to_feature_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def _ratio_or_nan(
    numerator: np.ndarray, denominator: np.ndarray, min_denominator: int
) -> np.ndarray:
    return np.where(
        denominator >= min_denominator, numerator / np.maximum(denominator, 1), np.nan
    )


def _is_any_of(data: np.ndarray, characters: str) -> np.ndarray:
    table = bytes(chr(code) in characters for code in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)
