import random
from collections import Counter

import numpy as np
import pytest

from fraudsieve.frames import create_small_dataframe
from fraudsieve.llm.language_id import fit_language_model, identify_languages
from tests.llm.support import collect_multiset, make_documents_df, make_edge_case_rows

# Synthetic languages. The first two share an alphabet, so only character order distinguishes them.
SYLLABLES = {"ka": "ka ti mo ru", "ak": "ak it om ur", "zh": "жа ли 中 ö"}


def generate_text(lang, seed, n_words=30):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    langs = ["ka"] * 300 + ["ak"] * 60 + ["zh"] * 5
    rows = [(n, generate_text(lang, n), lang) for n, lang in enumerate(langs)]
    rows += [
        (None, generate_text("ka", 0), "ka"),
        (-1, None, "xx"),
        (-2, "123", "xx"),
        (-3, "unlabelled", None),
    ]
    return create_small_dataframe(spark, rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_classifies_unseen_texts_including_rare_languages(spark, model):
    langs = list(SYLLABLES) * 30
    docs_df = make_documents_df(
        spark, [(n, generate_text(lang, -n - 1, 3 + n)) for n, lang in enumerate(langs)]
    )
    assert model.languages == ("ak", "ka", "zh")
    assert collect_multiset(
        identify_languages(docs_df, model), "doc_id", "lang_pred"
    ) == Counter(enumerate(langs))


def test_handles_edge_cases_and_classifies_on_full_text(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, "12 345"),
        (2, f"{generate_text('ka', 1, 2_000)} {generate_text('zh', 1, 90_000)}"),
    ]
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ]
    assert Counter(undetermined) == Counter(
        (doc_id, 0) for doc_id in (-1, -2, -3, None, 1)
    )
    assert [row.lang_pred for row in predictions if row.doc_id == 2] == ["zh"]


def test_model_is_independent_of_partitioning(labelled, model):
    np.testing.assert_array_equal(
        fit_language_model(labelled.repartition(5)).network.filters,
        model.network.filters,
    )


def test_predicts_undetermined_without_training_labels(labelled):
    model = fit_language_model(labelled.filter("lang IS NULL"))
    assert set(
        collect_multiset(identify_languages(labelled, model), "lang_pred", "score")
    ) == {("und", 0)}
