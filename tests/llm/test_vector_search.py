from collections import Counter
from math import floor, isfinite

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudsieve.errors import InputError
from fraudsieve.frames import create_small_dataframe
from fraudsieve.llm import jobs, jobs_sql
from fraudsieve.llm.hard_negatives import NegativeMiningConfig, mine_hard_negatives
from fraudsieve.llm.kernels.bit_codes import Codebook, QueryBitPlanes, ScoreRangeSearch
from fraudsieve.llm.kernels.norm_buckets import BucketSearch
from fraudsieve.llm.kernels.scores import directions
from fraudsieve.llm.top_k import top_k
from fraudsieve.llm.vectors import Tiling
from tests.llm.support import collect_multiset
from tests.support import INF, NAN, assert_matches_sql

CONFLICTING_COLUMNS = (
    "row_no",
    "vector",
    "length",
    "block",
    "score",
    "rank",
    "Label",
    "a.b",
    "twice",
    "twice",
)
SMALL_TILES = Tiling(block_values=16 * 40)


def make_edge_case_vectors():
    """Build rows with widely varying norms, ties, duplicate, invalid and short vectors, and null and duplicate IDs."""
    rng = np.random.default_rng(1)
    scaled_vectors = rng.normal(size=(200, 6)) * rng.lognormal(0, 0.7, (200, 1))
    vectors = [
        *scaled_vectors.tolist(),
        *(rng.integers(-1, 2, (60, 6)) / 2).tolist(),
        *[[0.5, 1.0, -0.25] * 2] * 120,
    ]
    rows = [
        (n - 30, vector, int(rng.choice(4, p=[0.6, 0.2, 0.1, 0.1])))
        for n, vector in enumerate(vectors)
    ]
    invalid = [
        (1000, None, 0),
        (1003, [NAN] * 6, 0),
        (1006, [1.0, None], 1),
        (1009, [-INF], 1),
        (None, [9.0] * 6, 2),
    ]
    edge_cases = [
        (1012, [], 0),
        (1014, [0.0] * 6, 1),
        (1017, [2.0, 1.0], 2),
        (1020, [3.0] * 6, None),
        (1023, [1.0] * 6, 77),
    ]
    large_norm_rows = [
        (1026 + 3 * step, [4e6 + step / 256, 4e6 + 1 / 256], step % 2)
        for step in range(4)
    ]
    return [*rows, *invalid, *edge_cases, *large_norm_rows, rows[30], (3, [1.0] * 6, 1)]


def make_embeddings_df(spark, rows):
    df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<double>, label int"
    ).repartition(3)
    return df.selectExpr(*["'extra'"] * len(CONFLICTING_COLUMNS), "*").toDF(
        *CONFLICTING_COLUMNS, "vec_id", "embedding", "label"
    )


def reference_rankings(rows):
    """For each valid row with an ID divisible by 3, yield its ID, label and all others ranked as (score, id, label)."""
    valid_rows = [
        (vec_id, [floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and isfinite(x) for x in vector)
    ]
    for index, (query_id, query, query_label) in enumerate(valid_rows):
        if query_id % 3 == 0:
            candidates = valid_rows[:index] + valid_rows[index + 1 :]
            scored = [
                (sum(x * y for x, y in zip(query, vector)), vec_id, label)
                for vec_id, vector, label in candidates
            ]
            yield query_id, query_label, sorted(
                scored, key=lambda candidate: (-candidate[0], candidate[1])
            )


def to_arrow_table(points, **columns):
    row_numbers = np.arange(len(points))
    norms = np.linalg.norm(points, axis=1)
    return pa.table(
        {
            "row_no": row_numbers,
            "vec_id": row_numbers,
            "vector": list(points),
            "length": norms,
            **columns,
        }
    )


@pytest.mark.parametrize("tiling", [Tiling(), SMALL_TILES])
def test_top_k_matches_brute_force(spark, as_if_large, tiling):
    expected = Counter(
        (query_id, rank, vec_id, score)
        for query_id, _, candidates in reference_rankings(make_edge_case_vectors())
        for rank, (score, vec_id, _) in enumerate(candidates[:7], 1)
    )
    assert (
        collect_multiset(
            top_k(
                make_embeddings_df(spark, make_edge_case_vectors()),
                7,
                "vec_id % 3 = 0",
                tiling=tiling,
            )
        )
        == expected
    )


@pytest.mark.parametrize("tiling", [Tiling(), SMALL_TILES])
def test_hard_negatives_match_brute_force(spark, as_if_large, tiling):
    expected = Counter()
    for anchor_id, anchor_label, candidates in reference_rankings(
        [row for row in make_edge_case_vectors() if row[2] is not None]
    ):
        for positive_score, positive_id, _ in [
            x for x in candidates if x[2] == anchor_label
        ][:5]:
            negatives = [
                x
                for x in candidates
                if x[2] != anchor_label
                and 30 * positive_score <= 100 * x[0] <= 90 * positive_score
            ]
            expected.update(
                (anchor_id, positive_id, rank, x[1], positive_score, x[0])
                for rank, x in enumerate(negatives[:10], 1)
            )
    assert (
        collect_multiset(
            mine_hard_negatives(
                make_embeddings_df(spark, make_edge_case_vectors()),
                "vec_id % 3 = 0",
                tiling=tiling,
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0], 1), (1, None, 1)]], ids=["empty", "one usable row"]
)
def test_returns_empty_results_without_candidates(spark, rows):
    df = make_embeddings_df(spark, rows)
    assert top_k(df).toArrow().shape == (0, 4) and mine_hard_negatives(
        df
    ).toArrow().shape == (0, 6)


def test_rejects_invalid_search_inputs(spark):
    overflow_df = make_embeddings_df(spark, [(0, [1e30], 1)])
    for search in (top_k, mine_hard_negatives):
        with pytest.raises(InputError, match="64 bits"):
            search(overflow_df)
    with pytest.raises(InputError):
        top_k(overflow_df, k=0)
    with pytest.raises(InputError):
        NegativeMiningConfig(min_percent=95)


@pytest.mark.parametrize(
    ("cosine", "shortest", "by_coordinates", "max_verified"),
    [(0.99, 990, True, 0.01), (0.6, 500, False, 0.9)],
)
def test_selects_cheaper_pruning_strategy_without_losing_matches(
    cosine, shortest, by_coordinates, max_verified
):
    rng = np.random.default_rng(2)
    points = (
        rng.normal(size=(400, 32)).repeat(10, axis=0)
        + rng.normal(size=(4_000, 32)) / 30
    )
    norms = np.r_[np.full(500, 1_000), rng.uniform(shortest, 1_000, 3_500)]
    points = (
        directions(points, np.linalg.norm(points, axis=1)) * norms[:, None]
    ).astype(int)
    search = BucketSearch(
        to_arrow_table(points[:50], floor=[int(cosine * 995**2)] * 50),
        to_arrow_table(points),
        32,
        4_000,
    )

    scores = points[:50] @ points.T * (1 - np.eye(50, 4_000, dtype=int))
    expected = [
        (query, match, scores[query, match])
        for query, match in np.argwhere(scores >= int(cosine * 995**2))
    ]
    assert sorted(map(tuple, search.finds().T)) == expected and len(expected) > 100
    assert (
        set(search.by_coordinates) == {by_coordinates}
        and search.n_verified < max_verified * scores.size
    )


@settings(deadline=None)
@given(
    st.sampled_from([1, 3, 64, 100]), st.sampled_from([1, 300]), st.integers(0, 2**32)
)
def test_cosine_intervals_contain_exact_similarity(n_dims, max_value, seed):
    points = np.random.default_rng(seed).integers(
        -max_value, max_value + 1, (20, n_dims)
    )
    table = to_arrow_table(np.r_[points, -points, 0 * points[:1]])
    codebook = Codebook(n_dims, seed)
    unit_vectors = directions(
        np.stack(table["vector"].to_numpy()), table["length"].to_numpy()
    )
    encoded = codebook.encode(table.to_batches()[0])
    rotated = codebook.rotate(unit_vectors)
    codes = np.array(
        [np.frombuffer(code, np.uint64) for code in encoded["code"].to_pylist()]
    )
    midpoint, error_bound = QueryBitPlanes(rotated).cosine_intervals(
        codes, encoded["alignment"].to_numpy()
    )
    np.testing.assert_allclose(
        rotated @ rotated.T, unit_vectors @ unit_vectors.T, atol=1e-12
    )
    assert (np.abs(unit_vectors @ unit_vectors.T - midpoint) <= error_bound).all()


def test_bit_codes_prune_most_candidates_for_high_score_ranges():
    rng = np.random.default_rng(3)
    codebook = Codebook(128, seed=1)
    points = (
        100 * rng.normal(size=(100, 128)).repeat(20, axis=0)
        + rng.normal(size=(2_000, 128))
    ).astype(int)
    candidates = pa.table(
        codebook.encode(to_arrow_table(points, label=["b"] * 2_000).to_batches()[0])
    )
    self_scores = np.square(points[:40]).sum(axis=1)
    range_queries = to_arrow_table(
        points[:40], label=["a"] * 40, floor=self_scores * 9 // 10, cap=2 * self_scores
    )
    search = ScoreRangeSearch(
        range_queries, candidates, codebook, k=30, same_label=False
    )
    anchors, matches, _ = search.finds()
    assert len(matches) == 40 * 19 and (matches // 20 == anchors // 20).all()
    assert search.n_survived < 0.1 * search.n_estimated


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.best_matches, jobs_sql.BEST_MATCHES),
        (jobs.training_triplets, jobs_sql.TRAINING_TRIPLETS),
    ],
    ids=["best_matches", "training_triplets"],
)
def test_jobs_match_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)
