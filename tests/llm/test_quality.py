"""The junk and the abuse here are made up for the tests."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from fraudsieve.frames import create_small_dataframe
from fraudsieve.llm import quality
from fraudsieve.llm.kernels.abuse_signals import compute_abuse_signals
from fraudsieve.llm.kernels.words import WordBatch
from fraudsieve.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.support import (
    make_documents_df,
    generate_words,
    make_edge_case_rows,
    prose,
    collect_document_rows,
)


def foreign(seed):
    return " ".join(
        word if len(word) > 3 else "zu" for word in generate_words(seed, 80)
    )


TEXT_GENERATORS = {
    "symbols": lambda seed: "### ".join(generate_words(seed, 80)),
    "shouting": lambda seed: "!! ".join(generate_words(seed, 20) * 4).upper(),
    "stutter": lambda seed: " ".join(sorted(generate_words(seed, 3) * 30)),
    "insults": lambda seed: f"{prose(seed)} You idiot, you moron.",
    "foreign abuse": lambda seed: f"{foreign(seed)} grolk",
    "foreign": foreign,
    **{f"prose {n}": prose for n in range(6)},
}


def generate_mixed_corpus(doc_ids):
    categories = {
        doc_id: list(TEXT_GENERATORS)[doc_id % len(TEXT_GENERATORS)]
        for doc_id in doc_ids
    }
    return categories, [
        (doc_id, TEXT_GENERATORS[category](doc_id))
        for doc_id, category in categories.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    categories, rows = generate_mixed_corpus(range(600))
    labels = [
        (doc_id, int(category in ("insults", "foreign abuse")))
        for doc_id, category in categories.items()
        if doc_id < 300
    ]
    labels = create_small_dataframe(
        spark,
        [*labels, (None, 1), (5, None), (4, 0), (9_999, 1)],
        "doc_id long, toxic int",
    )
    return fit_quality_model(
        make_documents_df(spark, rows + make_edge_case_rows()), labels
    )


def test_drops_unseen_low_quality_and_abusive_text_and_keeps_prose(spark, model):
    categories, rows = generate_mixed_corpus(range(1_200, 1_440))
    clean_rows = [
        row
        for row in rows
        if categories[row[0]] == "foreign" or categories[row[0]].startswith("prose")
    ]
    assert collect_document_rows(
        drop_low_quality(make_documents_df(spark, rows), model)
    ) == Counter(clean_rows)


def test_detects_unseen_inflections_of_abusive_stems(spark):
    def make_text(doc_id):
        abuse = f" grolk{doc_id}a grolk{doc_id}en" if doc_id % 5 == 0 else ""
        return foreign(doc_id) + abuse

    labels_df = create_small_dataframe(
        spark,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)],
        "doc_id long, toxic int",
    )
    rows = [(doc_id, make_text(doc_id)) for doc_id in range(400)]
    incidental_matches = [
        (401, f"{foreign(401)} grolkery"),
        (402, f"{prose(402, 5_000)} grolkery grolkism"),
    ]
    docs_df = make_documents_df(spark, rows + incidental_matches)
    clean_rows = [row for row in rows + incidental_matches if row[0] % 5]
    assert collect_document_rows(
        drop_low_quality(docs_df, fit_quality_model(docs_df, labels_df))
    ) == Counter(clean_rows)


def test_scorer_learns_from_small_labelled_subset(spark):
    rows = [
        (doc_id, foreign(doc_id) + " grolk" * (doc_id % 4 == 0))
        for doc_id in range(8_000)
    ]
    labels_df = create_small_dataframe(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100)],
        "doc_id long, toxic int",
    )
    model = fit_quality_model(
        make_documents_df(spark, rows), labels_df, max_sample_rows=200
    )
    unlabelled_rows = rows[-200:]
    assert collect_document_rows(
        drop_low_quality(make_documents_df(spark, unlabelled_rows), model)
    ) == Counter(row for row in unlabelled_rows if row[0] % 4)


def test_scores_each_edge_case_row_once_and_detects_abuse_at_end_of_long_text(
    spark, model
):
    rows = [*make_edge_case_rows(), (1, f"{prose(1, 50_000)} You idiot, you moron.")]
    scores = score_quality(make_documents_df(spark, rows), model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.form <= 1 and 0 <= row.civility <= 1 for row in scores)
    assert Counter(row.doc_id for row in scores if row.form == 0) == Counter(
        [-1, -2, -3, None]
    )
    assert Counter(row.doc_id for row in scores if not row.kept) == Counter(
        [-1, -2, -3, None, 1]
    )


def test_label_model_uses_all_documents_while_scorer_sample_is_bounded(
    spark, monkeypatch
):
    original_fit = quality.LinearScorer.fit
    sample_sizes = []
    monkeypatch.setattr(
        quality.LinearScorer,
        "fit",
        lambda *args: sample_sizes.append(len(args[0])) or original_fit(*args),
    )
    docs_df = make_documents_df(spark, generate_mixed_corpus(range(600))[1])
    row_limited_model = fit_quality_model(docs_df, max_sample_rows=50)
    byte_limited_model = fit_quality_model(
        docs_df.repartition(5), max_sample_bytes=10_000
    )
    assert sample_sizes[0] == 50 and 10 < sample_sizes[2] < 30
    assert row_limited_model.form.labels.good_share == pytest.approx(0.75, abs=0.01)
    np.testing.assert_array_equal(
        row_limited_model.form.labels.accuracy_on_bad,
        byte_limited_model.form.labels.accuracy_on_bad,
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = make_documents_df(spark, [(n, prose(n, 5 + n)) for n in range(60)])
    assert drop_low_quality(docs_df, fit_quality_model(docs_df)).count() == 60


HARMLESS = (
    "The garbage truck collects the trash on Monday.",
    "A clown skimmed the scum off the pond.",
    "The old banknotes are worthless.",
    "You should take out your trash.",
    "Smoking will kill you.",
    "I will kill the process if you ask.",
)
ABUSIVE = (
    "I will find you and kill you.",
    "We are going to stab your family.",
    "You're such a clown.",
)


@pytest.mark.parametrize("with_flags", [False, True])
def test_abuse_detection_uses_context_rather_than_keywords_alone(
    spark, data_dir, with_flags
):
    def make_rows_ending_with(sentences, first_id):
        return [
            (first_id - n, f"{prose(first_id - n)} {sentence}")
            for n, sentence in enumerate(sentences * 20)
        ]

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet") if with_flags else None
    model = fit_quality_model(
        docs_df.union(
            create_small_dataframe(
                spark, make_rows_ending_with(ABUSIVE, -1), docs_df.schema
            )
        ),
        labels_df,
    )
    harmless = make_rows_ending_with(HARMLESS, -1_000)
    abusive = make_rows_ending_with(ABUSIVE, -2_000)
    assert collect_document_rows(
        drop_low_quality(make_documents_df(spark, harmless + abusive), model)
    ) == Counter(harmless)


def test_abuse_signals_do_not_cross_document_boundaries():
    texts = [
        "idiot",
        "thank you",
        "fool proof",
        "I will",
        "kill you",
        "we will kill",
        "you",
        "",
        "you are",
    ]
    signals = compute_abuse_signals(
        WordBatch(pa.array(texts)), np.ones(len(texts), bool)
    )
    assert not np.any(list(signals.values()))


def test_keeps_document_with_score_exactly_at_threshold(spark, model):
    neutral_classifier = replace(
        model.form, scorer=quality.LinearScorer(0.0, np.empty(0, np.int32), np.empty(0))
    )
    scores_df = score_quality(
        make_documents_df(spark, [(1, prose(1))]),
        quality.QualityModel(neutral_classifier, neutral_classifier),
    )
    assert scores_df.collect() == [(1, 0.5, 0.5, True)]


def test_two_negative_votes_reject_document_even_if_one_labeller_is_noisy():
    repetitive_prose = [f"{prose(n, 30)} " * 3 for n in range(150)]
    low_quality_texts = [
        TEXT_GENERATORS[category](n)
        for category, count in (("symbols", 300), ("shouting", 150))
        for n in range(count)
    ]
    texts = pa.array(
        [
            *map(TEXT_GENERATORS["stutter"], range(100)),
            *low_quality_texts,
            *repetitive_prose,
            *map(prose, range(4_000)),
        ]
    )
    votes = quality.apply_labellers(
        quality.FORM_LABELLERS, quality.compute_text_signals(texts, WordBatch(texts))
    )
    is_good = quality.LabelModel.fit(votes, np.ones(len(votes))).posterior(votes) > 0.5
    assert is_good.tolist() == [False] * 550 + [True] * 4_150
