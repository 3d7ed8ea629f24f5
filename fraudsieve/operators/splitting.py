"""Deterministic train/test splits based only on row ids and a seed."""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from math import floor

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from fraudsieve.errors import InputError
from fraudsieve.functions.draws import random_bits, uniform
from fraudsieve.functions.values import double
from fraudsieve.schema import CLASSES, DEFAULT_SEED, KEY, LABEL

TEST_SHARE = 0.2
IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"

# Each pass of the cut-off search counts draws in 2**12 buckets per class.
_BITS_PER_PASS = 12


@dataclass(frozen=True)
class SplitSizes:
    """Row counts per class in the training and test sets."""

    train: dict[int, int]
    test: dict[int, int]


def split_sizes(
    class_sizes: Mapping[int, int], test_share: float = TEST_SHARE
) -> SplitSizes:
    """Allocate floor(n * (1 - test_share)) training rows across classes by largest remainder. Ties go to class 0."""
    n_rows = sum(class_sizes.values())
    n_train = floor(n_rows * (1 - _validate_test_share(test_share)))
    exact_quotas = {
        label: Fraction(size * n_train, n_rows or 1)
        for label, size in class_sizes.items()
    }
    train_sizes = {label: floor(quota) for label, quota in exact_quotas.items()}
    by_remainder = sorted(
        exact_quotas,
        key=lambda label: (train_sizes[label] - exact_quotas[label], label),
    )
    for label in by_remainder[: n_train - sum(train_sizes.values())]:
        train_sizes[label] += 1
    return SplitSizes(
        train_sizes,
        {label: size - train_sizes[label] for label, size in class_sizes.items()},
    )


def stratified_split(
    examples: DataFrame, seed: int = DEFAULT_SEED, test_share: float = TEST_SHARE
) -> tuple[DataFrame, SplitSizes]:
    """Add a random ``split`` column ('train' or 'test') with exactly the per-class counts from ``split_sizes``.

    Each row gets a pseudorandom draw derived from its id, and the smallest draws in each class form the training set.
    Rather than ranking the rows, this finds each class's cut-off from bucket counts. The split is then a comparison,
    which needs no shuffle and is deterministic when a partition is recomputed.
    """
    draw_expr = random_bits(KEY, seed, "split")
    # Cache 12 bytes per row, so that only the first pass reads the features.
    draws = examples.selectExpr(LABEL, f"{draw_expr} AS draw").persist()
    try:
        buckets = _count_buckets(draws, _BITS_PER_PASS)
        class_sizes = {
            label: sum(bucket.size for bucket in buckets[label]) for label in CLASSES
        }
        for label, size in class_sizes.items():
            if size == 1:
                raise InputError(
                    f"Class {label} has only one usable row; a stratified split needs two."
                )
        sizes = split_sizes(class_sizes, test_share)
        cutoffs = _find_cutoffs(draws, buckets, sizes.train)
    finally:
        draws.unpersist()
    return (
        examples.withColumn(
            "split",
            expr(f"if({_is_within_cutoff(draw_expr, cutoffs)}, 'train', 'test')"),
        ),
        sizes,
    )


def stratified_sample(
    examples: DataFrame, quotas: Mapping[int, int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``quotas`` rows per class (all rows if fewer), selected by id as in ``stratified_split``."""
    draw_expr = random_bits(KEY, seed, "sample")
    draws = examples.selectExpr(LABEL, f"{draw_expr} AS draw").persist()
    try:
        return examples.filter(
            _is_within_cutoff(
                draw_expr,
                _find_cutoffs(draws, _count_buckets(draws, _BITS_PER_PASS), quotas),
            )
        )
    finally:
        draws.unpersist()


def hash_split(
    examples: DataFrame, seed: int = DEFAULT_SEED, test_share: float = TEST_SHARE
) -> DataFrame:
    """Add a ``split`` column by hashing each row's id, so assignments stay stable when the table changes."""
    is_test = (
        f"{uniform(KEY, seed, 'holdout')} < {double(_validate_test_share(test_share))}"
    )
    return examples.withColumn("split", expr(f"if({is_test}, 'test', 'train')"))


def _validate_test_share(test_share: float) -> Fraction:
    if not 0 < test_share < 1:
        raise InputError(f"The test share must lie between 0 and 1, not {test_share}.")
    return Fraction(str(test_share))


def _is_within_cutoff(draw_expr: str, cutoffs: Mapping[int, int]) -> str:
    return (
        " OR ".join(
            f"({LABEL} = {label} AND {draw_expr} <= {cutoff}L)"
            for label, cutoff in cutoffs.items()
        )
        or "false"
    )


def _count_buckets(draws: DataFrame, leading_bits: int) -> dict[int, list[Row]]:
    """Bucket draws by class and leading bits, and return each bucket's size, low and high in ascending order."""
    buckets = (
        draws.groupBy(LABEL, expr(f"shiftright(draw, {max(64 - leading_bits, 0)})"))
        .agg(
            expr("count(*) AS size"),
            expr("min(draw) AS low"),
            expr("max(draw) AS high"),
        )
        .collect()
    )
    buckets.sort(key=lambda bucket: bucket.low)
    return {
        label: [bucket for bucket in buckets if bucket[LABEL] == label]
        for label in CLASSES
    }


def _find_cutoffs(
    draws: DataFrame, buckets: Mapping[int, list[Row]], quotas: Mapping[int, int]
) -> dict[int, int]:
    """Return the largest selected draw per class, omitting classes with no selected rows.

    Whole buckets are selected while they fit the quota. The first that doesn't is subdivided and counted again.
    """
    cutoffs = {}
    remaining_quotas = dict(quotas)
    leading_bits = _BITS_PER_PASS
    while True:
        boundary_buckets = []
        for label, sorted_buckets in buckets.items():
            for bucket in sorted_buckets:
                if bucket.size > remaining_quotas[label]:
                    if remaining_quotas[label]:
                        boundary_buckets.append(bucket)
                    break
                remaining_quotas[label] -= bucket.size
                cutoffs[label] = bucket.high
        if not boundary_buckets:
            return cutoffs
        if any(bucket.low == bucket.high for bucket in boundary_buckets):
            raise InputError(f"An exact split needs a distinct {KEY} on every row.")
        draws = draws.filter(
            " OR ".join(
                f"({LABEL} = {b[LABEL]} AND draw BETWEEN {b.low}L AND {b.high}L)"
                for b in boundary_buckets
            )
        )
        leading_bits += _BITS_PER_PASS
        buckets = _count_buckets(draws, leading_bits)
