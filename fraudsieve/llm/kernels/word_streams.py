"""Encode chunks of texts as compressed streams of word ids, so that texts are read and tokenized only once.

A token is ``2 * word_id``, plus one if the word starts a segment (a span of text between punctuation marks).
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fraudsieve.llm.kernels.arrays import (
    binary_array,
    sizes_to_bounds,
    list_array,
    split_batches,
    flatten_texts,
)

MAX_WORD_ID = 2**31 - 1

_RUN_BYTES = 2**22
_SPACE, _BREAK = b" \n"
_PIECE_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + _PIECE_DELIMITERS,
    string.ascii_lowercase.encode() + b" " + b"\n" * len(_PIECE_DELIMITERS),
)


def split_into_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk of texts, with its ``terms`` (lang, word, count) and tokens whose word ids index them."""
    for batch in split_batches(batches, _RUN_BYTES):
        encoded = _encode_run(batch)
        # Arrow would otherwise retain the memory freed by hash table resizes for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        if encoded["n_tokens"][0].as_py():
            yield encoded


def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remap each chunk's term indices to word ids, or 0 if unknown. ``known`` holds ``term_index * 2**32 + word_id``."""
    for batch in batches:
        for row, (term_indices, starts_segment) in enumerate(read_tokens(batch)):
            packed_ids = batch["known"][row].values.to_numpy()
            ids = np.zeros(term_indices.max() + 1, np.uint32)
            ids[packed_ids >> 32] = packed_ids & MAX_WORD_ID
            yield pa.record_batch(
                {
                    "row_no": batch["row_no"][row : row + 1],
                    **_compress_tokens(2 * ids[term_indices] + starts_segment),
                }
            )


def read_tokens(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Decompress each chunk and yield its word ids and segment-start flags."""
    for n_tokens, compressed in zip(batch["n_tokens"].to_pylist(), batch["tokens"]):
        tokens = np.frombuffer(
            pa.decompress(compressed.as_buffer(), 4 * n_tokens, "zstd"), "<u4"
        )
        yield tokens >> 1, (tokens & 1).astype(bool)


def _encode_run(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, starts_segment, words_per_text = _split_words(batch["text"])
    words = words.dictionary_encode()
    langs = batch["lang"].dictionary_encode()
    term_keys = words.indices.to_numpy().astype(
        np.int64
    ) << 32 | langs.indices.to_numpy().repeat(words_per_text)
    term_keys = pa.array(term_keys).dictionary_encode()
    term_indices = term_keys.indices.to_numpy()
    distinct_keys = term_keys.dictionary.to_numpy()
    fields = {
        "lang": langs.dictionary.take(distinct_keys & 2**32 - 1).cast(pa.string()),
        "word": words.dictionary.take(distinct_keys >> 32).cast(pa.string()),
        "count": pa.array(np.bincount(term_indices)),
    }
    terms = list_array(
        pa.StructArray.from_arrays(fields.values(), list(fields)),
        sizes_to_bounds([len(distinct_keys)]),
    )
    return pa.record_batch(
        {"terms": terms, **_compress_tokens(2 * term_indices + starts_segment)}
    )


def _compress_tokens(tokens: np.ndarray) -> dict[str, list]:
    return {
        "n_tokens": [len(tokens)],
        "tokens": [pa.compress(tokens.astype("<u4"), "zstd", asbytes=True)],
    }


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    raw, bounds = flatten_texts(texts)
    data = np.frombuffer(
        np.insert(raw, bounds, _BREAK).tobytes().translate(_NORMALISATION_TABLE),
        np.uint8,
    )
    in_word = (data != _SPACE) & (data != _BREAK)
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = edges[0::2].copy(), edges[1::2]
    starts_segment = np.zeros(len(starts) + 1, bool)
    starts_segment[np.searchsorted(starts, np.flatnonzero(data == _BREAK))] = True
    words_per_text = np.diff(np.searchsorted(starts, bounds + np.arange(len(bounds))))
    return (
        binary_array(data[in_word], sizes_to_bounds(ends - starts)),
        starts_segment[:-1],
        words_per_text,
    )
