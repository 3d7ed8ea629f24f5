"""Batch tokenization that encodes each distinct word only once."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fraudsieve.llm.kernels.arrays import binary_array, sizes_to_bounds, flatten_texts

ID_TYPE = np.dtype("<u4")

# Byte classes used by the splitting rules. _LEAD is the first byte of a character that can't be whitespace.
_OTHER, _SPACE, _NEWLINE, _LEAD, _LETTER, _STOP = range(6)
_WORDS_PER_CALL = 512
_MAX_CACHE_BYTES = 32 * 2**20


class BatchEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level tokenizer never merges across a space that precedes a visible character, between a letter and
    a comma or full stop, or after a single newline. For such tokenizers, texts are split at these boundaries and
    token ids are cached per word. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Import lazily: only packing needs this library, so the other operators work without it.
        from tokenizers import Tokenizer

        # The parsed vocabulary uses nearly as much memory as the tokenizer, so free it before building the tokenizer.
        config = json.loads(definition)
        config["model"].update(vocab=None, merges=None)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(config)
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

        self._kinds = np.full(256, _OTHER, np.uint8)
        self._kinds[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = (
            _LEAD
        )
        self._kinds[[code for code in range(128) if chr(code).isalpha()]] = _LETTER
        self._kinds[list(b" \n.,")] = _SPACE, _NEWLINE, _STOP, _STOP
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for added_token in config["added_tokens"]:
            content = added_token["content"].encode()
            self._token_bytes[added_token["id"]] = len(content)
            self._kinds[[content[0], *set(content).intersection(b" \n.,")]] = _OTHER

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array with per-text offsets."""
        if not self._by_word:
            return self._encode_each(texts)
        data, text_bounds = flatten_texts(texts)
        split_points = self._cuts(data, text_bounds)
        words = binary_array(data, split_points).dictionary_encode()
        id_bytes, bounds = flatten_texts(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(ID_TYPE),
            bounds[np.searchsorted(split_points, text_bounds)] // ID_TYPE.itemsize,
        )

    def _cuts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        byte_classes = np.frombuffer(
            data.tobytes().translate(self._kinds.tobytes()), np.uint8
        )
        previous = byte_classes[:-2]
        current = byte_classes[1:-1]
        following = byte_classes[2:]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-2] = ((current == _SPACE) & (following >= _LEAD)) | (
            (previous == _LETTER) & (current == _STOP)
        )
        is_split[2:-1] |= (
            (previous >= _LEAD) & (current == _NEWLINE) & (following >= _LEAD)
        )
        # Don't split at a text's last byte: its lookahead byte belongs to the next text.
        is_split[text_bounds - 1] = False
        is_split[text_bounds] = True
        return np.flatnonzero(is_split)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's token ids as bytes, caching new words up to the cache size limit."""
        # index_in rebuilds its hash table on every call, so build it from the requested words, not the larger cache.
        request_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        if ids.nbytes <= _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, delimited by their own leading space or by a temporary newline."""
        data, bounds = flatten_texts(words)
        starts = bounds[:-1]
        first_class = self._kinds[data[starts]]
        second_class = self._kinds[data[np.minimum(starts + 1, bounds[1:] - 1)]]
        needs_newline = first_class >= _LEAD
        joins_previous = needs_newline | (
            (first_class == _SPACE) & (second_class >= _LEAD)
        )
        joins_previous[::_WORDS_PER_CALL] = False

        data = np.insert(data, starts[needs_newline], ord("\n"))
        starts = starts + sizes_to_bounds(needs_newline)[:-1]
        ids, _ = self._encode_each(
            binary_array(data, np.append(starts[~joins_previous], len(data)))
        )
        ids = np.delete(
            ids,
            np.searchsorted(
                sizes_to_bounds(self._token_bytes[ids]), starts[needs_newline]
            ),
        )
        return binary_array(
            ids,
            np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), bounds)
            * ID_TYPE.itemsize,
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                ID_TYPE,
            )
            for text in texts.cast(pa.large_string()).to_pylist()
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *encoded]), sizes_to_bounds(
            np.fromiter(map(len, encoded), np.int64)
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
