import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudsieve.errors import InputError
from fraudsieve.frames import create_small_dataframe
from fraudsieve.llm import jobs, jobs_sql, phrase_counts
from fraudsieve.llm.collocations import CollocationConfig, mine_collocations
from fraudsieve.llm.kernels.quotient_filter import (
    KeyLayout,
    QuotientFilter,
    count_keys,
    merge,
)
from tests.llm.support import CONFLICTING_COLUMNS, lower_ascii, make_edge_case_rows
from tests.support import assert_matches_sql


def make_corpus_df(spark, rows):
    df = create_small_dataframe(spark, rows, "text string, lang string").repartition(5)
    return df.selectExpr(*["'extra'"] * (len(CONFLICTING_COLUMNS) + 2), "*").toDF(
        *CONFLICTING_COLUMNS, "phrase", "n", "text", "lang"
    )


def generate_corpus_rows():
    """Generate rows with every separator, some fixed phrases and a small vocabulary to force count and score ties."""
    rng = random.Random(1)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "😀",
        "￿",
        "x-y",
        "\x00",
        "new york",
        "los angeles times",
        "one of the few",
    ]
    separators = [" "] * 30 + ["\t", "  ", "\xa0", *".,;:!?\n\v\f\r"]
    texts = (
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(60))
        )
        for _ in range(200)
    )
    rows = [(text, rng.choice(["en", "en", "de", "und", None, ""])) for text in texts]
    return [
        *rows,
        *((text, "fr") for _, text in make_edge_case_rows()),
        ("la " * 5_000, "it"),
        *[("tail", "es")] * 9,
    ]


def reference_collocations(rows, rule):
    counts_by_lang = defaultdict(Counter)
    for text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = re.findall(r"[^ \t]+", segment)
            for size in range(1, rule.max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(size)))
                )
    for lang, freq in counts_by_lang.items():
        candidates = [
            phrase
            for phrase in freq
            if len(phrase) > 1 and freq[phrase] >= rule.min_count
        ]
        subphrases = (
            (x, x[i:j])
            for x in candidates
            for j in range(len(x) + 1)
            for i in range(j)
            if j - i < len(x)
        )
        nested_phrases = {
            part
            for phrase, part in subphrases
            if 100 * freq[phrase] >= rule.nested_percent * freq[part]
        }
        scored_rows, n_words = [], sum(
            count for phrase, count in freq.items() if len(phrase) == 1
        )
        for x in set(candidates) - nested_phrases:
            score, k = min(
                (2_000_000 * freq[x] // (freq[x[:k]] + freq[x[k:]]), k)
                for k in range(1, len(x))
            )
            scored_rows.append(
                (" ".join(x), freq[x], freq[x[:k]], freq[x[k:]], n_words, score)
            )
        scored_rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored_rows[: rule.top], 1)
        )


def test_collocations_match_brute_force(spark):
    config = CollocationConfig(min_count=3)
    result_df = mine_collocations(make_corpus_df(spark, generate_corpus_rows()), config)
    assert sorted(map(tuple, result_df.collect())) == sorted(
        reference_collocations(generate_corpus_rows(), config)
    )


def test_matches_brute_force_with_many_shards_wide_keys_saturated_bitmap_and_no_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(phrase_counts, "_FAN_OUT_BITS", 3)
    monkeypatch.setattr(phrase_counts, "_MAX_BITMAP_BITS", 6)
    config = CollocationConfig(min_count=2, max_words=6, nested_percent=60, top=40)
    result_df = mine_collocations(
        make_corpus_df(spark, generate_corpus_rows()), config, shard_keys=700
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        reference_collocations(generate_corpus_rows(), config)
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("word. " * 40, "en")]], ids=["empty", "no phrase"]
)
def test_returns_empty_result_without_frequent_phrases(spark, rows):
    result_df = mine_collocations(make_corpus_df(spark, rows))
    assert result_df.isEmpty() and result_df.columns == [
        "lang",
        "rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    ]


def test_rejects_invalid_config():
    with pytest.raises(InputError):
        CollocationConfig(max_words=1)


@settings(deadline=None)
@given(
    st.integers(2, 5),
    st.sampled_from([1, 7, 16, 21, 31]),
    st.integers(1, 2_000),
    st.integers(0, 2**32),
)
def test_merged_filters_preserve_phrases_and_counts(n_words, id_bits, n_phrases, seed):
    rng = np.random.default_rng(seed)
    layout = KeyLayout(n_words, id_bits)
    phrases = rng.integers(0, 2**id_bits, (n_words, 300), np.uint32)
    batches = [phrases[:, rng.zipf(1.5, n_phrases) % 300] for _ in range(3)]
    keys, counts = merge(
        QuotientFilter.build(layout, *count_keys(layout.pack(batch)))
        for batch in batches
    )
    assert len(counts) == len(
        expected := Counter(map(tuple, np.hstack(batches).T.tolist()))
    )
    assert dict(zip(map(tuple, layout.unpack(keys).T.tolist()), counts)) == expected


def test_keys_are_uniformly_distributed_and_filter_is_smaller_than_raw_keys():
    layout = KeyLayout(2, 16)
    keys, counts = count_keys(
        layout.pack(np.array(np.divmod(np.arange(100_000, dtype=np.uint32), 50_000)))
    )
    assert np.ptp(np.bincount((keys[0] >> 28).astype(int))) < 0.1 * 100_000 / 16
    qf = QuotientFilter.build(layout, keys, counts)
    assert (
        sum(map(len, [qf.occupied, qf.run_ends, *qf.remainders, qf.counters]))
        < 3.5 * 100_000
    )


def test_job_matches_sql(spark, data_dir):
    assert_matches_sql(
        jobs.phrase_collocations(spark, data_dir),
        jobs_sql.PHRASE_COLLOCATIONS,
        data_dir,
    )
