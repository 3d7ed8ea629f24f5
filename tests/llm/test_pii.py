"""All addresses, numbers, names and credentials here are made up for the tests."""

import math
import random
from collections import Counter, defaultdict

import pytest

from fraudsieve.llm import pii
from fraudsieve.llm.pii import (
    RedactionPolicy,
    find_personal_data,
    revealing_terms,
    redact_pii,
)
from tests.llm.brute_force import find_pii_spans
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    collect_document_rows,
)


def generate_unique_text(text_id, n_words=24):
    """Generate words unique to `text_id` so that documents are not treated as near-duplicates."""
    return " ".join(f"letter{text_id}x{i}" for i in range(n_words))


PII_ROWS = [
    (
        n,
        f"Letter {n} from Ørsted Quibble at 90217: write to oq@example.org {generate_unique_text(n)}",
    )
    for n in range(5)
]
NON_PII_ROWS = [
    (n, f"Letter {n % 7} from a quiet town at 90210: write to us today")
    for n in range(10, 300)
]
MIXED_PII_TEXT = "😀 é a@b.example, 10.0.0.256 10.0.0.25; 4111-1111-1111-1111; +1 (555) 010-9999; token = '0123456789abcdef01'"


def test_spans_use_code_point_offsets_with_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, MIXED_PII_TEXT),
        (1, MIXED_PII_TEXT),
        (None, "1.2.3.4@5.6.7.8"),
        (2, "word " * 200_000 + "z@y.example"),
    ]
    results = find_personal_data(make_documents_df(spark, rows)).collect()
    spans = [
        (
            row.doc_id,
            tuple((s.kind, s.start, s.end) for s in row.spans if s.kind != "secret"),
        )
        for row in results
    ]
    assert Counter(spans) == Counter(
        (doc_id, tuple(find_pii_spans(text))) for doc_id, text in rows
    )


def test_disclosure_equals_pmi_divided_by_entity_self_information(spark):
    rows = [*PII_ROWS, (5, "Quibble alone"), *NON_PII_ROWS]
    terms_df = revealing_terms(
        make_documents_df(spark, rows), RedactionPolicy(max_disclosure=0.9)
    )
    partial_disclosure = math.log(len(rows) * 5 / (5 * 6)) / math.log(len(rows) / 5)
    # Expected scores, in order: surname, postcode, first name and first-name stem.
    assert sorted(row.disclosure for row in terms_df.collect()) == pytest.approx(
        [partial_disclosure, 1, 1, 1]
    )


def test_full_disclosure_threshold_does_not_flag_documents_without_entities(spark):
    docs_df = make_documents_df(spark, [*PII_ROWS, (5, "Quibble alone"), *NON_PII_ROWS])
    results = find_personal_data(docs_df, RedactionPolicy(max_disclosure=1)).collect()
    kinds = {
        row.doc_id: [span.kind for span in row.spans] for row in results if row.spans
    }
    assert kinds == dict.fromkeys(range(5), ["term", "term", "email"])


def count_flagged_terms(spark, texts):
    results = find_personal_data(make_documents_df(spark, enumerate(texts))).collect()
    return Counter(
        texts[row.doc_id][s.start : s.end]
        for row in results
        for s in row.spans
        if s.kind == "term"
    )


def test_flags_surname_despite_isolated_mention_and_counts_near_duplicates_once(spark):
    texts = [f"Quibble oq@example.org {generate_unique_text(n)}" for n in range(50)] + [
        "Quibble alone"
    ]
    texts += [
        f"Zyzzyva z@example.net {generate_unique_text(100 + n % 2, 60)} copy {n}"
        for n in range(40)
    ]
    assert count_flagged_terms(spark, texts + [text for _, text in NON_PII_ROWS]) == {
        "Quibble": 51
    }


def test_flagged_terms_match_brute_force_cooccurrence_counts(spark, monkeypatch):
    monkeypatch.setattr(pii, "_PAIRS_PER_PART", 20)
    rng = random.Random(1)
    texts = []
    inverted_index = defaultdict(set)
    for n in range(600):
        person = int(60 * rng.random() ** 3)
        words = [f"p{person}@example.org"] * (rng.random() < 0.8) + [
            f"name{person}"
        ] * (rng.random() < 0.7)
        texts.append(" ".join([*words, f"town{person // 3}", generate_unique_text(n)]))
        for word in texts[-1].split():
            inverted_index[word].add(n)

    def discloses_entity(term_docs, entity_docs):
        n_both = len(term_docs & entity_docs)
        pmi = math.log2(max(n_both, 1) * 600 / len(term_docs) / len(entity_docs))
        return (
            n_both >= 3
            and n_both * pmi >= 20
            and pmi >= 0.9 * math.log2(600 / len(entity_docs))
        )

    entity_postings = [
        inverted_index.pop(word) for word in list(inverted_index) if "@" in word
    ]
    expected = {
        word: len(term_docs)
        for word, term_docs in inverted_index.items()
        if any(
            discloses_entity(term_docs, entity_docs) for entity_docs in entity_postings
        )
    }
    assert len(expected) > 10 and count_flagged_terms(spark, texts) == expected


def test_rare_ip_addresses_in_logs_are_not_paired_with_common_terms(spark, monkeypatch):
    original_cooccurrences = pii._meetings
    row_counts = []

    def cooccurrences_spy(*args):
        row_counts.append((df := original_cooccurrences(*args)).count())
        return df

    monkeypatch.setattr(pii, "_meetings", cooccurrences_spy)
    rng = random.Random(2)
    addresses = [
        " ".join(f"10.0.{n // 200}.{n % 200}" for n in rng.sample(range(3_000), 300))
        for _ in range(40)
    ]
    assert not count_flagged_terms(
        spark,
        [f"{doc_ips} {generate_unique_text(0, 2_000)}" for doc_ips in addresses]
        + ["other"] * 400,
    )
    assert row_counts == [0]


def test_redacting_empty_input_returns_no_rows(spark):
    assert not collect_document_rows(redact_pii(make_documents_df(spark, [])))


def test_generalises_or_removes_all_occurrences_of_quasi_identifiers(
    spark, as_if_large
):
    unchanged_rows = [*NON_PII_ROWS, *make_edge_case_rows()]
    duplicates = [(400 + n, "Zyzzyva writes from z@example.net") for n in range(9)]
    medical_rows = [
        (500 + n, f"Bed {n}: Dropsy on 12west, 12well {generate_unique_text(500 + n)}")
        for n in range(4)
    ]
    medical_rows += [(n, "12well") for n in range(600, 650)]
    rows = [
        *PII_ROWS,
        (5, "Quibble alone"),
        (6, MIXED_PII_TEXT),
        (7, "1.2.3.4@5.6.7.8!"),
        *duplicates,
        *medical_rows,
        *unchanged_rows,
    ]
    expected = [
        *(
            (
                n,
                f"Letter {n} from  qui* at 902*: write to [EMAIL] {generate_unique_text(n)}",
            )
            for n in range(5)
        ),
        (5, "qui* alone"),
        (6, "😀 é [EMAIL], 10.0.0.256 [IP]; [CARD]; [PHONE]; token = '[SECRET]'"),
        (7, "[EMAIL]!"),
        *((doc_id, "Zyzzyva writes from [EMAIL]") for doc_id, _ in duplicates),
        *(
            (
                500 + n,
                f" {n}: [PROTECTED]  12w*, 12well {generate_unique_text(500 + n)}",
            )
            for n in range(4)
        ),
        *medical_rows[4:],
    ]
    redacted_df = redact_pii(
        make_documents_df(spark, rows),
        RedactionPolicy(protected_words=("dropsy",), max_disclosure=0.95),
    )
    assert collect_document_rows(redacted_df) == Counter(expected + unchanged_rows)
