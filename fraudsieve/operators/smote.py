"""SMOTE: oversample the minority class by interpolating between neighbours (Chawla et al., JAIR 16, 2002)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fraudsieve.errors import InputError
from fraudsieve.frames import (
    NARROW_ROW_BYTES,
    broadcast_if_small,
    join_on_groups,
    create_small_dataframe,
)
from fraudsieve.functions.draws import random_index, uniform
from fraudsieve.operators.neighbors import EXACT, NeighborSearch, nearest_neighbors
from fraudsieve.operators.ordering import with_dense_index
from fraudsieve.schema import DEFAULT_SEED, FRAUD, KEY, LABEL, LEGITIMATE, VECTOR
from fraudsieve.storage.scratch import stage

# The key of a balanced dataset, and the lineage columns that link a synthetic row to its source rows.
ROW_KEY = ("is_synthetic", "row_id")
LINEAGE_COLUMNS = ("base_id", "neighbor_id", "gap")

_SAMPLES_PER_TASK = 500_000
# Samples are recomputed on every scan during a fit, and each broadcast sends the graph through the driver again.
# That only pays off for a graph so small that the join would be skewed towards a few segments.
_BROADCAST_GRAPH_BYTES = 4 * 2**20
_SAMPLE_SCHEMA = f"sample_no bigint, {LABEL} int, base_id bigint, neighbor_id bigint, gap double, {VECTOR} array<double>"


def minority_class(class_sizes: Mapping[int, int]) -> int:
    """Return the class with fewer rows, or fraud on a tie."""
    return LEGITIMATE if class_sizes[LEGITIMATE] < class_sizes[FRAUD] else FRAUD


def require_enough_rows(
    class_sizes: Mapping[int, int], search: NeighborSearch = EXACT
) -> None:
    """Raise an ``InputError`` unless each class has at least k + 1 rows."""
    for label, size in class_sizes.items():
        if size <= search.k:
            raise InputError(
                f"Class {label} has {size} training rows; SMOTE with {search.k} neighbours needs at least"
                f" {search.k + 1}."
            )


@dataclass(frozen=True)
class NeighborGraph:
    """The k-NN graph of the minority class: one numbered segment from each row to each of its k nearest neighbours.

    Building it is the expensive part of SMOTE. Each sample then draws one segment and one interpolation factor
    (``gap``) in [0, 1), shared by all features. Draws depend only on the sample number, so the work is evenly
    distributed even for a small minority class, and samples can be recomputed deterministically.
    """

    table: DataFrame
    n_segments: int
    n_bytes: int
    label: int
    seed: int

    @classmethod
    def find(
        cls,
        examples: DataFrame,
        class_sizes: Mapping[int, int],
        n_features: int,
        seed: int,
        search: NeighborSearch,
        n_samples: int,
    ) -> NeighborGraph:
        """Build the graph for the first ``n_samples`` samples. ``class_sizes`` holds the class counts of ``examples``."""
        require_enough_rows(class_sizes, search)
        label = minority_class(class_sizes)
        n_bases = class_sizes[label]
        n_segments = class_sizes[label] * search.k
        minority = stage(examples.filter(f"{LABEL} = {label}").select(KEY, VECTOR))
        bases = with_dense_index(minority, KEY, n_bases, "base_no")
        if n_samples < n_bases:
            # Many rows are never sampled, so skip their neighbour search.
            draws = _draw_samples(examples.sparkSession, n_samples, n_segments, seed)
            sampled_bases = draws.selectExpr(
                f"segment_no DIV {search.k} AS base_no", "true AS drawn"
            ).distinct()
            neighbors = nearest_neighbors(
                bases.join(sampled_bases, "base_no", "left"),
                search,
                seed,
                "drawn IS NOT NULL",
            )
        else:
            neighbors = nearest_neighbors(minority, search, seed)
        n_bytes = (
            min(n_bases, n_samples) * search.k * (NARROW_ROW_BYTES + 16 * n_features)
        )
        return cls(
            _build_segments(bases, neighbors, minority, search.k),
            n_segments,
            n_bytes,
            label,
            seed,
        )

    def staged(self) -> NeighborGraph:
        """Materialise the graph, so that later fits and scans reuse a single neighbour search."""
        return replace(self, table=stage(self.table))

    def samples(self, n_samples: int) -> DataFrame:
        """Generate the first ``n_samples`` rows of ``synthesize``. Request no more than the graph was built for."""
        draws = _draw_samples(
            self.table.sparkSession, n_samples, self.n_segments, self.seed
        )
        interpolation_expr = (
            "zip_with(base, neighbor, (start, end) -> start + gap * (end - start))"
        )
        return draws.join(
            broadcast_if_small(self.table, self.n_bytes, _BROADCAST_GRAPH_BYTES),
            "segment_no",
        ).selectExpr(
            "sample_no",
            f"{self.label} AS {LABEL}",
            *LINEAGE_COLUMNS,
            f"{interpolation_expr} AS {VECTOR}",
        )


def synthesize(
    examples: DataFrame,
    class_sizes: Mapping[int, int],
    n_features: int,
    seed: int = DEFAULT_SEED,
    search: NeighborSearch = EXACT,
    n_samples: int | None = None,
) -> DataFrame:
    """Generate synthetic rows to balance the classes: sample_no, class_label, base_id, neighbor_id, gap, features.

    ``class_sizes`` holds the class counts of ``examples``. If set, only the first ``n_samples`` rows are generated.
    """
    require_enough_rows(class_sizes, search)
    if n_samples is None:
        n_samples = max(class_sizes.values()) - min(class_sizes.values())
    if n_samples == 0:
        return create_small_dataframe(examples.sparkSession, [], _SAMPLE_SCHEMA)
    return NeighborGraph.find(
        examples, class_sizes, n_features, seed, search, n_samples
    ).samples(n_samples)


def resample(
    examples: DataFrame,
    class_sizes: Mapping[int, int],
    n_features: int,
    seed: int = DEFAULT_SEED,
    search: NeighborSearch = EXACT,
) -> DataFrame:
    """Return the balanced union of ``examples`` and the ``synthesize`` output, keyed by (is_synthetic, row_id)."""
    samples = synthesize(examples, class_sizes, n_features, seed, search)
    return as_real_rows(examples).unionByName(as_synthetic_rows(samples))


def as_synthetic_rows(samples: DataFrame) -> DataFrame:
    """Convert rows from ``synthesize`` to the output schema of ``resample``."""
    return samples.withColumnRenamed("sample_no", "row_id").withColumn(
        "is_synthetic", lit(True)
    )


def as_real_rows(examples: DataFrame) -> DataFrame:
    """Convert examples to the output schema of ``resample``."""
    return examples.selectExpr(
        "false AS is_synthetic",
        f"{KEY} AS row_id",
        LABEL,
        "bigint(NULL) AS base_id",
        "bigint(NULL) AS neighbor_id",
        "double(NULL) AS gap",
        VECTOR,
    )


def _draw_samples(
    spark: SparkSession, n_samples: int, n_segments: int, seed: int
) -> DataFrame:
    n_partitions = max(
        ceil(n_samples / _SAMPLES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return spark.range(1, n_samples + 1, numPartitions=n_partitions).selectExpr(
        "id AS sample_no",
        f"{random_index('id', seed, 'segment', n_segments)} AS segment_no",
        f"{uniform('id', seed, 'gap')} AS gap",
    )


def _build_segments(
    bases: DataFrame, neighbors: DataFrame, minority: DataFrame, k: int
) -> DataFrame:
    """Join both endpoint vectors onto each segment, and number segments by base index and neighbour rank."""
    base_endpoints = neighbors.join(bases.withColumnRenamed(VECTOR, "base"), KEY)
    neighbor_endpoints = minority.selectExpr(
        f"bigint({KEY}) AS neighbor_id", f"{VECTOR} AS neighbor"
    )
    return join_on_groups(
        base_endpoints, neighbor_endpoints, ["neighbor_id"]
    ).selectExpr(
        f"base_no * {k} + neighbor_rank - 1 AS segment_no",
        f"{KEY} AS base_id",
        "neighbor_id",
        "base",
        "neighbor",
    )
