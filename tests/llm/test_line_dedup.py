from collections import Counter

import numpy as np
import pytest

from fraudsieve.frames import create_small_dataframe
from fraudsieve.llm import line_dedup
from fraudsieve.llm.bloom import BroadcastBloomFilter, filter_of_repeats
from fraudsieve.llm.decontamination import without_quotations
from fraudsieve.llm.kernels.arrays import mix64
from fraudsieve.llm.line_dedup import (
    LineDedupConfig,
    deduplicate_lines,
    drop_repeated_lines,
)
from tests.llm.support import (
    collect_multiset,
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    prose,
    collect_document_rows,
)

ROWS = [
    *(
        (n, f"Menu\n{prose(n, 9)}\n\n {'MENU' if n % 2 else 'menu'}\t\r\n")
        for n in range(10, 20)
    ),
    *((n, f"only nine\nonly nine\n{'Été' if n % 2 else 'été'}") for n in range(20, 29)),
    *((n, "\x0bmenu\x0c") for n in (None, 30)),
    (31, "été\n menu\nme nu"),
    (32, "menu\nx\n" * 30_000),
    *make_edge_case_rows(),
]


def reference_line_dedup(rows, rule):
    def normalise(line):
        return lower_ascii(line).strip(" \t\n\x0b\x0c\r")

    doc_counts = Counter(
        key for _, text in rows for key in set(map(normalise, (text or "").split("\n")))
    )
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            if (
                not normalise(line)
                or doc_counts[normalise(line)] < rule.min_documents
                or (rule.keep_first and normalise(line) not in seen)
            ):
                retained_lines.append(line)
            seen.add(normalise(line))
        yield doc_id, len(lines), len(lines) - len(retained_lines), text and "\n".join(
            retained_lines
        )


@pytest.mark.parametrize(
    "saturated", [False, True], ids=["roomy filter", "full filter"]
)
def test_removes_all_occurrences_of_lines_in_at_least_ten_documents(
    spark, monkeypatch, saturated
):
    if saturated:
        saturated_filter = BroadcastBloomFilter(
            spark.sparkContext.broadcast(np.full(1, 2**64 - 1, np.uint64))
        )
        monkeypatch.setattr(
            line_dedup, "filter_of_repeats", lambda *_: saturated_filter
        )
    expected = Counter(
        (*fields, text or "")
        for *fields, text in reference_line_dedup(ROWS, LineDedupConfig())
    )
    assert (
        collect_multiset(deduplicate_lines(make_documents_df(spark, ROWS))) == expected
    )


def test_keep_first_preserves_first_occurrence(spark, as_if_large):
    config = LineDedupConfig(min_documents=3, keep_first=True)
    expected = Counter(
        (doc_id, text) for doc_id, _, _, text in reference_line_dedup(ROWS, config)
    )
    assert (
        collect_document_rows(
            drop_repeated_lines(make_documents_df(spark, ROWS), config)
        )
        == expected
    )


def test_updates_character_counts_after_removing_lines(spark):
    docs_df = create_small_dataframe(
        spark,
        [(1, "a\né", 3), (2, "a", 1), (3, "b", None)],
        "doc_id long, text string, n_chars long",
    )
    deduped_df = drop_repeated_lines(docs_df, LineDedupConfig(min_documents=2))
    assert deduped_df.dtypes == docs_df.dtypes and sorted(deduped_df.collect()) == [
        (1, "é", 1),
        (2, "", 0),
        (3, "b", None),
    ]


def test_bloom_filter_detects_duplicate_hashes_across_partitions(spark):
    def hash_batches(batches):
        return (mix64(batch["id"].to_numpy().view(np.uint64)) for batch in batches)

    ids_df = spark.range(200_000, numPartitions=4).union(
        spark.range(0, 200_000, 100, 1)
    )
    in_filter = filter_of_repeats(ids_df, hash_batches, 202_000).contains(
        mix64(np.arange(200_000, dtype=np.uint64))
    )
    assert in_filter[::100].all() and in_filter.mean() < 0.012


def test_options_preserve_mostly_duplicated_documents_and_benchmark_quotations(
    spark, as_if_large
):
    body = prose("body", 90)
    question = prose("question", 15)
    duplicates = [(n, f"{body}\ncopy {n}") for n in (1, 2, None)]
    contaminated_rows = [(n, f"{prose(n)}\n{question}\nIs it two?") for n in (3, 4, 5)]
    benchmark_df = create_small_dataframe(
        spark, [(1, question), (2, "IT two"), (None, None)], "item_id long, text string"
    )
    docs_df = make_documents_df(
        spark,
        [
            *duplicates,
            *((n, f"Menu\n{text}") for n, text in contaminated_rows),
            (6, "menu"),
            *make_edge_case_rows(),
        ],
    )
    options = {
        "keep_emptied": False,
        "max_share": 0.8,
        "removable": lambda lines: without_quotations(lines, benchmark_df),
    }
    deduped_df = drop_repeated_lines(
        docs_df, LineDedupConfig(min_documents=3), **options
    )
    assert collect_document_rows(deduped_df) == Counter(
        [*duplicates, *contaminated_rows, *make_edge_case_rows()]
    )
