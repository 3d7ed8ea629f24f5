from collections import Counter

import pytest

from fraudsieve.frames import create_small_dataframe
from fraudsieve.llm.decontamination import (
    DecontaminationConfig,
    decontaminate,
    find_overlaps,
)
from tests.llm.support import (
    make_documents_df,
    generate_words,
    make_edge_case_rows,
    prose,
    collect_document_rows,
    words_in,
)

QUESTION = generate_words("question", 30)
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[10:25] + generate_words("other", 5))),
    (9, "Short item, four words"),
    (11, "Xylophone"),
    (12, "la " * 14),
    (None, "nameless item"),
    (13, None),
    (14, "?!"),
]
QUESTION_NGRAM = " ".join(QUESTION[:13])
ROWS = [
    (1, f"{prose(1)} {', '.join(QUESTION).replace('a', 'A')}! {prose(2)}"),
    (2, " ".join(QUESTION[:12])),
    (3, f"{QUESTION_NGRAM} {prose(3, 247)}"),
    (4, f"{prose(3, 248)}\n{QUESTION_NGRAM}"),
    (5, "short ITEM four words... xylophone; xylophones, short item four"),
    (6, "la " * 40),
    (7, " ".join(QUESTION[:9] + ["changed"] + QUESTION[10:20])),
    (8, f"{prose(8, 60_000)} {QUESTION_NGRAM}"),
    *[(None, "a nameless item")] * 2,
    *make_edge_case_rows(),
]


@pytest.fixture
def benchmark(spark):
    return create_small_dataframe(
        spark, BENCHMARK_ITEMS, "item_id long, text string"
    ).selectExpr("*", "1 AS words", "2 AS phrase")


def reference_contamination(doc_id, text, containment=1.0):
    words = words_in(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, words_in(item)) for item_id, item in BENCHMARK_ITEMS if words_in(item)
    ):
        width, ngram_size = min(len(item), 13), min(len(item), 3)
        item_ngrams = {tuple(item[i : i + ngram_size]) for i in range(len(item))}
        shared_starts = [
            i
            for i in range(len(words))
            if tuple(words[i : i + ngram_size]) in item_ngrams
        ]
        for start in {
            i - offset for i in shared_starts for offset in range(width)
        } & set(range(len(words) - width + 1)):
            passage = words[start : start + width]
            for window in (
                item[item_start : item_start + width]
                for item_start in range(len(item) - width + 1)
            ):
                matches = [
                    passage[i : i + ngram_size] == window[i : i + ngram_size]
                    for i in range(width - ngram_size + 1)
                ]
                if sum(matches) >= containment * len(matches):
                    hit_positions.update(range(start, start + width))
                    matched_ids.add(item_id)
    sorted_ids = tuple(sorted(map(str, matched_ids - {None})))
    return (
        doc_id,
        len(words),
        frozenset(hit_positions),
        len(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("containment", [1.0, 0.7])
def test_overlaps_match_brute_force(spark, benchmark, containment):
    actual = Counter()
    for row in find_overlaps(
        make_documents_df(spark, ROWS),
        benchmark,
        DecontaminationConfig(containment=containment),
    ).collect():
        hit_positions = frozenset(
            position for span in row.spans for position in range(*span)
        )
        actual[
            row.doc_id,
            row.n_words,
            hit_positions,
            row.n_hit,
            tuple(row["items"]),
            row.contaminated,
        ] += 1
    assert actual == Counter(reference_contamination(*row, containment) for row in ROWS)


def test_drops_documents_with_at_least_five_percent_overlap(
    spark, benchmark, as_if_large
):
    dropped_rows = Counter(ROWS) - collect_document_rows(
        decontaminate(make_documents_df(spark, ROWS), benchmark)
    )
    assert Counter(doc_id for doc_id, _ in dropped_rows.elements()) == Counter(
        [1, 3, 5, 6, None, None]
    )


def test_empty_benchmark_keeps_all_documents(spark, benchmark):
    assert collect_document_rows(
        decontaminate(make_documents_df(spark, ROWS[:7]), benchmark.limit(0))
    ) == Counter(ROWS[:7])
