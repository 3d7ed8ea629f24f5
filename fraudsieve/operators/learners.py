"""The four candidate classifiers.

Each learner has a ``name`` and a ``balanced`` flag that selects the SMOTE-balanced or the original training set.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from math import ceil, isqrt, log

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fraudsieve.functions.draws import uniform
from fraudsieve.functions.values import IS_FRAUD, double
from fraudsieve.operators.gini import SplitParams
from fraudsieve.operators.linear_model import LinearModel
from fraudsieve.operators.newton import minimise_log_loss
from fraudsieve.operators.scaling import Scaler
from fraudsieve.operators.smote import ROW_KEY
from fraudsieve.operators.tree_growth import BaggingConfig, grow_trees
from fraudsieve.operators.tree_model import TreeModel
from fraudsieve.schema import CLASSES, FRAUD, LABEL, LEGITIMATE, VECTOR
from fraudsieve.storage.scratch import stage, temporary_tables

logger = logging.getLogger(__name__)

_MIN_PARTITION_ROWS = 20_000
# Approximate minimum rows per class in the logistic warm-start sample. Smaller classes are included in full.
_MIN_CLASS_ROWS = 100


@dataclass(frozen=True)
class TrainingSet:
    """Training rows in the ``smote.resample`` schema, with their class counts and the scaler applied to them."""

    table: DataFrame
    class_sizes: Mapping[int, int]
    scaler: Scaler

    @property
    def n_rows(self) -> int:
        return sum(self.class_sizes.values())

    @property
    def n_features(self) -> int:
        return len(self.scaler.features)


@dataclass(frozen=True, kw_only=True)
class TreeLearner:
    """A decision tree using Gini impurity, all features and exact split points.

    A node of fewer than ``min_split_rows`` rows is not split, but a child may hold a single row. ``task_rows`` is the
    maximum size of a node whose subtree is built in a single task; it never changes the resulting tree.
    """

    name: str
    balanced: bool
    max_depth: int | None = None
    min_split_rows: int = 2
    task_rows: int | None = None

    def fit(self, train: TrainingSet, seed: int) -> TreeModel:
        split_params = self.rule(train.n_features, seed)
        nodes = grow_trees(
            train.table,
            train.n_rows,
            train.n_features,
            split_params,
            self.sampling(),
            self.task_rows,
        )
        return TreeModel(self.name, train.scaler, nodes)

    def rule(self, n_features: int, seed: int) -> SplitParams:
        return SplitParams(self.max_depth, self.min_split_rows, seed=seed)

    def sampling(self) -> BaggingConfig:
        return BaggingConfig()


@dataclass(frozen=True, kw_only=True)
class ForestLearner(TreeLearner):
    """A random forest on bootstrap samples, with floor(sqrt(number of features)) candidate features per split."""

    trees: int = 100

    def rule(self, n_features: int, seed: int) -> SplitParams:
        return replace(
            super().rule(n_features, seed), features_per_split=isqrt(n_features)
        )

    def sampling(self) -> BaggingConfig:
        return BaggingConfig(self.trees, ROW_KEY)


@dataclass(frozen=True, kw_only=True)
class LogisticLearner:
    """Logistic regression minimising total log loss plus penalty / 2 * |weights|^2; the intercept is not penalised.

    MLlib caches its training data, so its input is limited to about ``cached_rows`` rows. For larger datasets, it
    fits a sample to warm-start a few Newton iterations over all rows.
    """

    name: str
    balanced: bool
    penalty: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-8
    cached_rows: int = 500_000

    def fit(self, train: TrainingSet, seed: int) -> LinearModel:
        if train.n_rows <= self.cached_rows:
            coefs, converged = self._solve(train.table, train.n_rows, train.n_features)
        else:
            initial_coefs = self._start_from_sample(train, seed)
            coefs, converged = minimise_log_loss(
                train.table,
                initial_coefs,
                self.penalty,
                self.max_iterations,
                self.tolerance,
            )
        if not converged:
            logger.warning(
                "%s did not converge in %d iterations", self.name, self.max_iterations
            )
        *weights, intercept = coefs.tolist()
        return LinearModel(
            self.name, train.scaler, tuple(weights), intercept, converged
        )

    @temporary_tables()
    def _start_from_sample(self, train: TrainingSet, seed: int) -> np.ndarray:
        base_fraction = self.cached_rows / train.n_rows
        fractions = {
            label: min(max(base_fraction, _MIN_CLASS_ROWS / size), 1)
            for label, size in train.class_sizes.items()
        }
        fraction_expr = f"if({IS_FRAUD}, {double(fractions[FRAUD])}, {double(fractions[LEGITIMATE])})"
        sample_df = stage(
            train.table.filter(
                f"{uniform(', '.join(ROW_KEY), seed, 'start')} < {fraction_expr}"
            )
        )
        coefs, _ = self._solve(sample_df, sample_df.count(), train.n_features)
        coefs[-1] -= log(fractions[FRAUD] / fractions[LEGITIMATE])
        return coefs

    def _solve(
        self, df: DataFrame, n_rows: int, n_features: int
    ) -> tuple[np.ndarray, bool]:
        # Every iteration starts a task per partition: use all cores, unless that makes the tasks tiny.
        n_tasks = min(
            df.sparkSession.sparkContext.defaultParallelism,
            ceil(n_rows / _MIN_PARTITION_ROWS),
        )
        # Column metadata lets MLlib skip the scans that count features and classes.
        annotated_df = df.coalesce(n_tasks).select(
            array_to_vector(VECTOR).alias(
                VECTOR, metadata={"ml_attr": {"num_attrs": n_features}}
            ),
            col(LABEL).alias(
                LABEL,
                metadata={"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}},
            ),
        )
        model = LogisticRegression(
            featuresCol=VECTOR,
            labelCol=LABEL,
            family="binomial",
            # MLlib averages the loss, and by default applies the penalty to internally standardised weights.
            regParam=self.penalty / n_rows,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        ).fit(annotated_df)
        coefs = np.append(model.coefficients.toArray(), model.intercept)
        return coefs, model.summary.totalIterations < self.max_iterations


Learner = TreeLearner | LogisticLearner

BASELINE_FOREST = ForestLearner(name="baseline_rf", balanced=False, trees=100)
SMOTE_FOREST = ForestLearner(
    name="smote_rf", balanced=True, trees=100, max_depth=20, min_split_rows=10
)
SMOTE_LOGISTIC = LogisticLearner(name="smote_lr", balanced=True, max_iterations=1000)
SMOTE_TREE = TreeLearner(
    name="smote_dt", balanced=True, max_depth=15, min_split_rows=10
)

# This order breaks ties in recall.
CANDIDATE_LEARNERS = (BASELINE_FOREST, SMOTE_FOREST, SMOTE_LOGISTIC, SMOTE_TREE)
