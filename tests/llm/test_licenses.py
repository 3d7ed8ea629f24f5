import re
from collections import Counter

import pytest

from fraudsieve.errors import InputError
from fraudsieve.llm import licenses
from fraudsieve.llm.license_templates import NOTICES, TEMPLATES, LicenseTemplate
from fraudsieve.llm.licenses import scan_licenses
from fraudsieve.storage.scratch import stage
from tests.llm.support import make_documents_df, make_edge_case_rows, prose, words_in

(MIT,) = (words_in(notice.text) for notice in NOTICES if notice.label == "mit")


def collect_matches(result_df):
    return Counter(
        (
            row.doc_id,
            row.n_words,
            tuple(
                (m.start, m.end, m.label, round(m.similarity, 6)) for m in row.matches
            ),
        )
        for row in result_df.collect()
    )


def test_finds_all_occurrences_of_exact_phrases(spark, as_if_large):
    templates = [
        *(template for template in TEMPLATES if not template.edit_percent),
        LicenseTemplate("echo", "la la la"),
    ]
    rows = [
        (1, "CC BY cc-by\ncc_by-SA; ccby, cc éby"),
        (2, "GNU Lesser General\tPublic License. All rights, all RIGHTS reserved"),
        (3, "general public general license; public license"),
        (4, "la la la la la"),
        (5, f"{prose(5, 60_000)} All rights reserved."),
        *[(None, "the MIT license")] * 2,
        *make_edge_case_rows(),
    ]
    phrases = [(words_in(template.text), template.label) for template in templates]
    expected = Counter()
    for doc_id, text in rows:
        words = words_in(text)
        candidates = (
            (start, start + len(phrase), label, phrase)
            for start in range(len(words))
            for phrase, label in phrases
        )
        matches = tuple(
            (start, end, label, 1)
            for start, end, label, phrase in candidates
            if words[start:end] == phrase
        )
        expected[doc_id, len(words), matches] += 1
    assert (
        collect_matches(scan_licenses(make_documents_df(spark, rows), templates))
        == expected
    )


def test_edited_notices_are_merged_across_diagonals_and_verified(spark):
    n = len(MIT)
    reworded = [*MIT[:10], "two", "more", *MIT[10:22], *MIT[23:35], "other", *MIT[36:]]
    cases = {
        1: (
            ["intro"] * 7 + reworded + ["outro"] * 9,
            [(7, 7 + n + 1, "mit", round(1 - 4 / n, 6))],
        ),
        2: (MIT + MIT, [(0, n, "mit", 1), (n, 2 * n, "mit", 1)]),
        3: (MIT[3:], [(0, n - 3, "mit", round(1 - 3 / n, 6))]),
        4: (MIT[:30] + ["filler"] * 30, []),
        5: (MIT[24:] + MIT[:24], []),
    }
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, (words, _) in cases.items()]
    )
    expected = [
        (doc_id, len(words), tuple(matches))
        for doc_id, (words, matches) in cases.items()
    ]
    assert collect_matches(scan_licenses(docs_df)) == Counter(expected)


def test_scan_uses_no_python_udfs_and_tokenizes_each_text_once(
    spark, data_dir, monkeypatch, capsys
):
    monkeypatch.setattr(licenses, "stage", lambda df: df.explain() or stage(df))
    scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|NestedLoop", plan)
    assert (
        len(
            [
                line
                for line in plan.splitlines()
                if "regexp_extract_all" in line and "doc" in line
            ]
        )
        == 1
    )


def test_rejects_template_without_words(spark):
    with pytest.raises(InputError):
        scan_licenses(make_documents_df(spark, []), [LicenseTemplate("none", "...")])
