import random
from collections import Counter

import pytest

from fraudsieve.errors import InputError
from fraudsieve.llm import near_dedup
from fraudsieve.llm.components import connected_components
from fraudsieve.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.brute_force import find_near_duplicate_clusters
from tests.llm.support import (
    collect_multiset,
    make_documents_df,
    generate_words,
    make_edge_case_rows,
    prose,
    collect_document_rows,
)


def replace_words(words, positions, tag):
    return [f"{tag}x{i}" if i in positions else word for i, word in enumerate(words)]


def make_near_duplicate_clusters():
    """Build a dense cluster with outliers, two linked outliers, a chain, a text with swapped halves, and singletons."""
    rng = random.Random(1)
    base = generate_words("crowd", 84)
    chain_words = generate_words("chain", 84)
    texts = [
        replace_words(base, rng.sample(range(84), rng.randrange(7)), n)
        for n in range(45)
    ]
    outlier = replace_words(
        base, (*range(10, 17), *range(30, 37), *range(50, 57)), "far"
    )
    texts += [outlier, replace_words(outlier, [70], "farther")]
    for step in range(8):
        texts.append(
            chain_words := replace_words(
                chain_words, (5 + 9 * step, 9 + 9 * step), step
            )
        )
    swapped = generate_words("swapped", 84)
    texts += [
        swapped,
        swapped[42:] + swapped[:42],
        *(generate_words(n, 50) + base[:25] for n in range(10)),
    ]
    return dict(zip(rng.sample(range(1_000), len(texts)), map(" ".join, texts)))


def test_clusters_match_brute_force_with_small_tiles(spark, as_if_large):
    texts = make_near_duplicate_clusters()
    clusters = find_near_duplicate_clusters(texts)
    sizes = Counter(clusters.values())
    assert {1, 2, 8} < set(sizes.values())
    result_df = find_near_duplicates(
        make_documents_df(spark, texts.items()), NearDedupConfig(block_words=1_500)
    )
    expected = [
        (doc_id, root, sizes[root], doc_id == root) for doc_id, root in clusters.items()
    ]
    assert collect_multiset(result_df.drop("doc")) == Counter(expected)


def test_prefiltering_all_buckets_preserves_clusters(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_dedup, "_SMALL_BUCKET", 0)
    template = generate_words("template", 70)
    pages = {
        2_000 + n: " ".join(template + generate_words(f"page {n}", 8 + n))
        for n in range(25)
    }
    texts = make_near_duplicate_clusters() | pages
    result_df = find_near_duplicates(make_documents_df(spark, texts.items()))
    assert collect_multiset(result_df, "doc_id", "class_id") == Counter(
        find_near_duplicate_clusters(texts).items()
    )


def test_recall_is_at_least_90_percent_with_random_edits(spark):
    rng = random.Random(2)
    cases = [(300, 6), (300, 15), (300, 30), (25, 1), (15, 1), (300, 75)]
    texts = []
    for n_words, n_changed in cases:
        for _ in range(100):
            words = generate_words(len(texts), n_words)
            texts += words, replace_words(
                words, rng.sample(range(n_words), n_changed), len(texts)
            )
    duplicates = (
        find_near_duplicates(make_documents_df(spark, enumerate(map(" ".join, texts))))
        .filter("NOT kept")
        .collect()
    )
    assert all(
        row.doc_id % 2 == 1 and row.class_id == row.doc_id - 1 for row in duplicates
    )
    match_counts = Counter(cases[row.doc_id // 200] for row in duplicates)
    assert (
        min(match_counts[case] for case in cases[:-1]) >= 90
        and match_counts[cases[-1]] == 0
    )


@pytest.mark.parametrize("n_pages", [1_000, 4_000])
def test_templated_pages_are_compared_only_with_their_duplicates(
    spark, monkeypatch, n_pages
):
    original_tiles, row_counts = near_dedup._tiles, []

    def tiles_spy(*args):
        row_counts.append((df := original_tiles(*args)).count())
        return df

    monkeypatch.setattr(near_dedup, "_tiles", tiles_spy)
    header = prose("header", 100)
    footer = prose("footer", 40)
    pages = [
        (n, f"{header} {prose(n // 2, 59)} edition{n} {footer}") for n in range(n_pages)
    ]
    result_df = find_near_duplicates(make_documents_df(spark, pages))
    assert collect_multiset(result_df, "doc_id", "class_id") == Counter(
        (n, n - n % 2) for n in range(n_pages)
    )
    assert sum(row_counts) <= 1.5 * n_pages


def test_prefilter_joins_only_page_specific_shingles(spark, monkeypatch):
    original_join = near_dedup.join_on_groups
    row_counts = []

    def join_spy(rows, lookup, join_keys, *args):
        joined_df = original_join(rows, lookup, join_keys, *args)
        if join_keys == ["shingle"]:
            row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(near_dedup, "join_on_groups", join_spy)
    template = generate_words("template", 140)
    pages = [
        (n, " ".join(template + generate_words(f"page {n}", 40))) for n in range(100)
    ]
    assert collect_multiset(
        find_near_duplicates(make_documents_df(spark, pages)), "class_size"
    ) == {(1,): 100}
    assert 0 < sum(row_counts) <= 40 * 100


def test_dense_cluster_is_resolved_without_tiling(spark, monkeypatch):
    original_neighbourhoods = near_dedup._neighbourhoods
    row_counts = []

    def neighbourhoods_spy(*args):
        row_counts.append((df := original_neighbourhoods(*args)).count())
        return df

    monkeypatch.setattr(near_dedup, "_neighbourhoods", neighbourhoods_spy)
    cluster_df = spark.range(6_000).selectExpr(
        "id AS doc_id", f"concat('{prose(1, 150)} ', id % 4000) AS text"
    )
    assert collect_multiset(
        find_near_duplicates(cluster_df), "class_id", "class_size"
    ) == {(0, 6_000): 6_000}
    assert row_counts == [0]


def test_keeps_one_document_per_cluster_with_edge_case_rows(spark):
    long_text = dict(make_edge_case_rows())[-4]
    duplicates = [
        (1, "END!"),
        (2, f"New start. {long_text[:300_000]} inserted {long_text[300_000:]} end"),
        (3, prose("no id")),
    ]
    dropped_rows = [
        (-1, None),
        (None, None),
        (None, prose("no id")),
        (-8, prose("repeated row")),
        (2**63 - 1, "end"),
    ]
    actual = collect_document_rows(
        drop_near_duplicates(
            make_documents_df(spark, make_edge_case_rows() + duplicates)
        )
    )
    assert actual == Counter(make_edge_case_rows() + duplicates) - Counter(
        [*dropped_rows, duplicates[1]]
    )


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain_df = spark.range(60).selectExpr(
        "id * 37 % 61 AS a", "(id + 1) * 37 % 61 AS b"
    )
    star_df = spark.range(100, 20_000).selectExpr("id AS a", "5000L AS b")
    assert collect_multiset(connected_components(chain_df.union(star_df)), "root") == {
        (0,): 60,
        (100,): 19_899,
    }


def test_config_rejects_out_of_range_similarity():
    with pytest.raises(InputError):
        NearDedupConfig(similarity=80)
