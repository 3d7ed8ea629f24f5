"""Test the operators' array kernels against pure Python reference implementations. No Spark required."""

import math
import re
import subprocess
import sys
import time
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fraudsieve.llm.jobs import default_tokenizer_file
from fraudsieve.llm.kernels.alignment import is_within_edit_distance
from fraudsieve.llm.kernels.arrays import sizes_to_bounds, mix64
from fraudsieve.llm.kernels.byte_cnn import WINDOW_BYTES, ByteCNN, softmax
from fraudsieve.llm.kernels.fuse_filter import FuseFilter
from fraudsieve.llm.kernels.identifiers import find_identifiers
from fraudsieve.llm.kernels.order_minhash import compute_sketch
from fraudsieve.llm.kernels.packing_plan import plan_packing
from fraudsieve.llm.kernels.text_signals import extract_hashed_features
from fraudsieve.llm.kernels.tokens import BatchEncoder
from fraudsieve.llm.kernels.weak_labels import LabelModel, LinearScorer
from fraudsieve.llm.kernels.words import WordBatch, rolling_hashes
from tests.llm.brute_force import (
    best_fit_decreasing,
    edit_distance,
    min_sequence_count,
    find_pii_spans,
)
from tests.llm.support import prose, words_in

property_test_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def text_strategy(*fragments, max_size=30):
    return st.lists(st.sampled_from(fragments), max_size=max_size).map("".join)


@property_test_settings
@given(
    st.lists(
        text_strategy("a", "B", "É", "7", " ", ",", "\0", "😀", "abcdefgh", "@[`{"),
        min_size=1,
        max_size=5,
    )
)
def test_word_and_shingle_hashes_are_consistent_and_collision_free(texts):
    batch = WordBatch(pa.array(["skipped", *texts])[1:])
    expected = list(map(words_in, texts))
    assert batch.strings(batch.starts, batch.ends).to_pylist() == sum(expected, [])
    assert batch.counts.tolist() == list(map(len, expected))
    for size in (1, 3):
        shingles = [
            tuple(words[i : i + size])
            for words in expected
            for i in range(len(words) - size + 1)
        ]
        pairs = set(zip(shingles, batch.shingles(size)[0].tolist(), strict=True))
        assert len(pairs) == len(set(shingles)) == len({value for _, value in pairs})


@settings(property_test_settings, max_examples=1_500)
@given(
    text_strategy(
        *"@.-+ (é019a",
        "a@b.c",
        "1.2.",
        "255",
        "256",
        "000",
        "4111",
        "4111 1111 1111 1111",
        "+1 555 01",
    )
)
def test_find_identifiers_matches_reference_patterns(text):
    assert sorted(find_identifiers(text)) == sorted(find_pii_spans(text))


@pytest.mark.parametrize("unit", ["a", "7", "7 ", "1.", "a@", "+1 ", "@a-"])
def test_find_identifiers_runs_in_linear_time(unit):
    start_time = time.process_time()
    list(find_identifiers(unit * 300_000))
    assert time.process_time() - start_time < 10


def test_banded_alignment_matches_full_edit_distance():
    rng = np.random.default_rng(1)
    for _ in range(250):
        original = edited = rng.integers(rng.choice([2, 5, 50]), size=rng.integers(130))
        for _ in range(rng.integers(5)):
            start, n_deleted, n_inserted = rng.integers(len(edited) + 1), *rng.integers(
                rng.choice([2, 45]), size=2
            )
            edited = np.r_[
                edited[:start],
                rng.integers(50, size=n_inserted),
                edited[start + n_deleted :],
            ]
        distance = edit_distance(original.tolist(), edited.tolist())
        assert is_within_edit_distance(
            original, edited, distance
        ) and not is_within_edit_distance(original, edited, distance - 1)


def test_order_minhash_finds_pairs_at_threshold_and_is_sensitive_to_order_and_repetition():
    def collision_rate(left, right):
        keys = compute_sketch(
            np.r_[left, right], sizes_to_bounds([len(left), len(right)]), 20, 3
        )
        return np.mean(keys[0] == keys[1])

    rng, rates = np.random.default_rng(2), []
    for _ in range(400):
        words = rng.integers(2**63, size=204, dtype=np.uint64)
        kmers, edited = rolling_hashes(words, 5), words + (np.arange(204) % 25 == 10)
        variants = (rolling_hashes(edited, 5), kmers[::-1], np.tile(kmers, 4))
        rates.append([collision_rate(kmers, variant) for variant in variants])
    edited, reversed_order, repeated = np.transpose(rates)
    assert (
        np.mean(edited > 0) >= 0.99
        and not reversed_order.any()
        and repeated.mean() < 0.03
    )


@pytest.mark.parametrize("n_keys", [0, 1, 2, 50, 100_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(n_keys):
    keys = np.arange(n_keys, dtype=np.uint64) * np.uint64(211)
    fuse_filter = FuseFilter.build(np.r_[keys, keys[:9]])
    assert fuse_filter.contains(keys).all()
    assert (
        fuse_filter.contains(mix64(np.arange(1, 1_000_000, dtype=np.uint64))).sum() < 40
    )
    assert fuse_filter.values.nbytes <= 2.4 * n_keys + 200


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(re.sub(r"[^/]+$", name, default_tokenizer_file()))
    fragments = [*" " * 5, *"\n\t  \x1c\0'sé中😀1<.,", "the", "'ll", "<|endoftext|>"]
    rng = np.random.default_rng(3)
    texts = [
        "".join(
            fragments[i] for i in rng.integers(len(fragments), size=rng.integers(14))
        )
        for _ in range(4_000)
    ]
    encoder = BatchEncoder(tokenizer.to_str())
    for batch in ([*texts, prose(1, 5_000)], texts[::-7], [""], [" "]):
        ids, bounds = encoder.encode(pa.array(batch))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


def count_planned_sequences(histogram, capacity, n_groups=256):
    layouts = plan_packing(histogram, capacity, n_groups, capacity // 5)
    packed_counts = Counter()
    for layout in layouts:
        assert (
            sum(length * count for length, count in layout.parts)
            == capacity - layout.free
            <= capacity
        )
        for length, count in layout.parts:
            packed_counts[length] += count * layout.count
    assert packed_counts == Counter(histogram)
    return sum(layout.count for layout in layouts)


@property_test_settings
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12)), st.integers(1, 9))
def test_packing_plan_assigns_each_chunk_exactly_once(histogram, n_groups):
    count_planned_sequences(histogram, 40, n_groups)


@property_test_settings
@given(st.lists(st.integers(1, 40), max_size=8))
def test_small_packing_plan_is_within_one_sequence_of_optimal(lengths):
    assert (
        0
        <= count_planned_sequences(Counter(lengths), 40)
        - min_sequence_count(lengths, 40)
        <= 1
    )


def test_packing_plan_outperforms_best_fit_decreasing_on_its_worst_case():
    histogram = {520: 600, 272: 600, 264: 600, 240: 1_200}
    assert best_fit_decreasing(Counter(histogram).elements(), 1024) == 1_100
    assert count_planned_sequences(histogram, 1024) <= 905


@pytest.mark.parametrize("capacity", [1024, 10_000])
def test_packing_plan_for_a_trillion_chunks_wastes_under_one_percent(capacity):
    lengths = (
        np.random.default_rng(4).lognormal(-0.5, 0.9, 100_000) * capacity
    ).astype(int) % capacity + 1
    histogram = {
        length: count * 10**7 for length, count in Counter(lengths.tolist()).items()
    }
    assert count_planned_sequences(histogram, capacity) <= 1.01 * math.ceil(
        int(lengths.sum()) * 10**7 / capacity
    )


def test_byte_cnn_logits_match_naive_convolution():
    rng = np.random.default_rng(8)
    windows = rng.integers(255, size=(3, WINDOW_BYTES), dtype=np.uint8)
    network = ByteCNN.fit(windows, np.arange(3), n_steps=5, seed=1)
    for window, logits in zip(windows, network.logits(windows), strict=True):
        embedded, pooled = network.embedding[[*window, 0xFF, 0xFF, 0xFF]], []
        for weights, width, bias in zip(
            network.filters.T,
            np.repeat([2, 3, 4], 16),
            network.filter_bias,
            strict=True,
        ):
            inputs = (
                embedded[offset : offset + width].ravel()
                for offset in range(WINDOW_BYTES)
            )
            pooled.append(
                max(0, bias + max(values @ weights[: len(values)] for values in inputs))
            )
        np.testing.assert_allclose(
            logits, pooled @ network.output + network.output_bias, atol=1e-4
        )


def test_byte_cnn_gradients_match_finite_differences():
    rng = np.random.default_rng(5)
    network = ByteCNN(
        *(values.astype(float) for values in vars(ByteCNN.untrained(3, rng)).values())
    )
    windows = rng.integers(256, size=(6, WINDOW_BYTES), dtype=np.uint8)
    classes = np.arange(6) % 3

    def loss(**overrides):
        return -np.log(
            softmax(replace(network, **overrides).logits(windows))[
                np.arange(6), classes
            ]
        ).mean()

    for (name, values), gradient in zip(
        vars(network).items(), network.gradients(windows, classes)
    ):
        step = (
            1e-7 * rng.normal(size=values.shape) * ((values != 0) | (name != "filters"))
        )
        assert loss(**{name: values + step}) - loss() == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=0
        )


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(6)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.55])
    y_true = np.where(rng.random(200_000) < 0.7, 1, -1)
    votes = y_true[:, None] * np.where(rng.random((200_000, 5)) < accuracies, 1, -1)
    votes *= rng.random((200_000, 5)) < 0.8
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(
        [model.accuracy_on_good, model.accuracy_on_bad], [accuracies] * 2, atol=0.02
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert np.mean((model.posterior(votes) > 0.5) == (y_true > 0)) > np.mean(
        (votes.sum(axis=1) >= 0) == (y_true > 0)
    )


def test_expectation_maximisation_on_aggregated_votes_matches_row_wise_reference():
    rng = np.random.default_rng(9)
    y_true = np.where(rng.random((200, 1)) < 0.7, 1, -1)
    votes = (
        y_true
        * np.where(rng.random((200, 4)) < 0.85, 1, -1)
        * (rng.random((200, 4)) < 0.8)
    )
    rows = votes.tolist()

    def compute_likelihoods(label, weights):
        joint = [(sum(weights) + 1) / (len(rows) + 2)] * len(rows)
        for column in zip(*rows):
            n_correct = sum(
                weight for weight, vote in zip(weights, column) if vote == label
            )
            accuracy = (n_correct + 2) / (
                sum(weight for weight, vote in zip(weights, column) if vote) + 2.5
            )
            joint = [
                prob * {label: accuracy, -label: 1 - accuracy, 0: 1}[vote]
                for prob, vote in zip(joint, column)
            ]
        return joint

    posterior = [float(-1 not in row) for row in rows]
    for _ in range(200):
        posterior = [
            pos / (pos + neg)
            for pos, neg in zip(
                compute_likelihoods(1, posterior),
                compute_likelihoods(-1, [1 - p for p in posterior]),
            )
        ]
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(model.posterior(votes), posterior, atol=1e-5)


def test_sparse_scorer_matches_dense_proximal_gradient_descent():
    rng = np.random.default_rng(10)
    features = rng.random((400, 30)) < 0.2
    targets = 1 / (1 + np.exp(features[:, :6] @ rng.normal(0, 3, 6) - 1))
    weights, bias = np.zeros(30), 0.0
    for _ in range(5_000):
        errors = 1 / (1 + np.exp(-features.astype(float) @ weights - bias)) - targets
        raw_weights = weights - (errors @ features + 0.1 * weights) / 300
        bias = bias - errors.sum() / 300
        weights = np.sign(raw_weights) * np.maximum(np.abs(raw_weights) - 2 / 300, 0)
    scorer = LinearScorer.fit(list(map(np.flatnonzero, features)), targets, penalty=2.0)
    scores = scorer.predict(
        features.nonzero()[1], sizes_to_bounds(features.sum(axis=1))
    )
    np.testing.assert_allclose(scores, errors + targets, atol=1e-3)


def test_single_labeller_with_strong_prior_determines_posterior():
    votes = np.array([[1], [-1], [0]])
    posterior = LabelModel.fit(votes, np.array([90, 10, 8_000]), credit=200).posterior(
        votes
    )
    assert posterior[0] > 0.95 and posterior[1] < 0.05


@settings(property_test_settings, max_examples=100)
@given(
    st.lists(
        text_strategy("stems", "STEMS", "é", "a", " ", " ", "#", "7"),
        min_size=1,
        max_size=5,
    )
)
def test_hashed_features_are_independent_of_batching(texts):
    features, bounds = extract_hashed_features(pa.array(texts))
    unbatched = [
        extract_hashed_features(pa.array([text]))[0].tolist() for text in texts
    ]
    assert [part.tolist() for part in np.split(features, bounds[1:-1])] == unbatched


def test_scorer_selects_only_informative_features():
    rng = np.random.default_rng(7)
    rows = [
        np.unique(np.r_[rng.integers(10, 5_000, 60), [3] * (n % 10 == 0)]).astype(int)
        for n in range(1_000)
    ]
    scorer = LinearScorer.fit(rows, np.arange(1_000) % 10 != 0, 2.0)
    assert scorer.features.tolist() == [3]
    assert scorer.predict(
        np.arange(3, 5_000), np.array([0, 1, 4_997])
    ).round().tolist() == [0, 1]


def test_scorer_learns_many_informative_features():
    documents = [
        np.array([0, 1 + row % 800] if row < 8_000 else [0], np.int32)
        for row in range(20_000)
    ]
    is_good = np.arange(20_000) >= 8_000
    scorer = LinearScorer.fit(documents, is_good.astype(float), penalty=2.0)
    scores = scorer.predict(
        np.concatenate(documents), np.cumsum([0, *map(len, documents)])
    )
    assert ((scores >= 0.5) == is_good).all()


def test_jobs_module_imports_without_tokenizers_installed():
    script = "import sys; sys.modules['tokenizers'] = None; import fraudsieve.llm.jobs"
    subprocess.run(
        [sys.executable, "-c", script], check=True, cwd=Path(__file__).parents[2]
    )
