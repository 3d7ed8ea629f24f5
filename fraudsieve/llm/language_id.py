"""Identify languages with a byte-level convolutional network.

The network is trained on a bounded sample of 128-byte windows from labelled documents. Inference runs on every
window of every text, in batches and without a shuffle, and predicts the language with the highest weighted mean
logit across the text's windows. Predictions depend only on the text.

Texts that are null or contain no letters are labelled ``und`` with a score of 0, as are all texts if there was no
training data. Such texts and rows with a null language are excluded from training. Ties are broken by language
sort order. See ``corpus`` for other input edge cases.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from fraudsieve.errors import InputError
from fraudsieve.frames import create_small_dataframe
from fraudsieve.llm.corpus import Corpus, deterministic_uniform
from fraudsieve.llm.kernels.arrays import sizes_to_bounds, split_batches
from fraudsieve.llm.kernels.byte_cnn import (
    PADDING,
    WINDOW_BYTES,
    ByteCNN,
    softmax,
    to_windows,
)
from fraudsieve.schema import DEFAULT_SEED

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_LETTER = r"\p{L}"
_STEPS, _STEPS_PER_LANGUAGE = 600, 100


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``network`` has one output per entry in ``languages``, or is None if that is empty."""

    languages: tuple[str, ...]
    network: ByteCNN | None

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its probability, weighting windows by their non-padding bytes."""
        if self.network is None:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        windows, counts = to_windows(_to_lowercase_bytes(texts))
        weights = np.maximum(np.count_nonzero(windows != PADDING, axis=1), 1)[:, None]
        offsets = sizes_to_bounds(counts)[:-1]
        logit_sums = np.add.reduceat(self.network.logits(windows) * weights, offsets)
        probabilities = softmax(logit_sums / np.add.reduceat(weights, offsets))
        return np.array(self.languages, object)[
            probabilities.argmax(axis=1)
        ], probabilities.max(axis=1)


def fit_language_model(
    docs: DataFrame, max_windows: int = 60_000, seed: int = DEFAULT_SEED
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``lang``. The result is independent of row order.

    Samples at most ``max_windows`` windows from anywhere in the texts. Each language's share is proportional to
    the square root of its document count, so that rare languages are also represented.
    """
    corpus = Corpus(docs)
    labelled_df = corpus.rows.select(
        "doc", "text", corpus.column("lang").cast("string").alias("lang")
    )
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise InputError(
            f"The documents have more than {MAX_LANGUAGES:,} different values of lang."
        )
    sample = _sample_windows(labelled_df, doc_counts, max_windows, seed).toArrow()
    if not len(sample):
        return LanguageModel((), None)

    languages, classes = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, _ = to_windows(_to_lowercase_bytes(sample["window"]))
    network = ByteCNN.fit(
        windows, classes, _STEPS + _STEPS_PER_LANGUAGE * len(languages), seed
    )
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per document with ``doc_id``, ``lang_pred`` and a confidence ``score`` in [0, 1]."""
    texts_df = Corpus(docs).texts.select(
        "doc.doc_id", col("text").rlike(_LETTER).alias("has_letter"), "text"
    )
    return texts_df.mapInArrow(
        partial(_predict, model=model), "doc_id long, lang_pred string, score double"
    )


def _sample_windows(
    labelled_df: DataFrame, sizes: dict[str, int], max_windows: int, seed: int
) -> DataFrame:
    total_weight = sum(map(math.sqrt, sizes.values()))
    rates = [
        (lang, max_windows / total_weight / math.sqrt(n_docs))
        for lang, n_docs in sizes.items()
    ]
    with_rate_df = labelled_df.join(
        broadcast(
            create_small_dataframe(
                labelled_df.sparkSession, rates, "lang string, rate double"
            )
        ),
        "lang",
    )

    n_starts = greatest(octet_length("text") - WINDOW_BYTES + 1, lit(1))
    n_samples = least(
        floor(col("rate") + deterministic_uniform("doc", lit(seed))),
        ceil(n_starts / 16),
    )
    sampled_df = with_rate_df.filter(n_samples > 0).withColumn(
        "draw", explode(sequence(lit(1), n_samples))
    )
    sampled_df = sampled_df.withColumn("draw", xxhash64("doc", "draw", lit(seed)))
    window = substring(
        col("text").cast("binary"),
        (pmod("draw", n_starts) + 1).cast("int"),
        WINDOW_BYTES,
    )
    return (
        sampled_df.select("draw", "lang", window.alias("window"))
        .orderBy("draw", "lang")
        .limit(max_windows)
    )


def _to_lowercase_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return [text.lower() for text in texts.cast(pa.large_binary()).to_pylist()]


def _predict(
    batches: Iterable[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        languages, scores = model.predict(batch["text"])
        has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
        languages = pa.array(np.where(has_letter, languages, UNDETERMINED), pa.string())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": languages,
                "score": scores * has_letter,
            }
        )
