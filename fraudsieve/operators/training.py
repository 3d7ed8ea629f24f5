"""Training pipeline: split, scale and oversample the examples, fit models and score the test set."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.errors import InputError
from fraudsieve.frames import create_small_dataframe
from fraudsieve.functions.values import text
from fraudsieve.operators import smote
from fraudsieve.operators.examples import feature_columns, to_examples
from fraudsieve.operators.learners import TrainingSet, Learner, TreeLearner
from fraudsieve.operators.neighbors import NeighborSearch
from fraudsieve.operators.scaling import Scaler
from fraudsieve.operators.scoring import FraudModel
from fraudsieve.operators.splitting import (
    IS_TEST,
    IS_TRAIN,
    SplitSizes,
    stratified_sample,
    stratified_split,
)
from fraudsieve.parallel import run_concurrently
from fraudsieve.schema import CLASSES, DEFAULT_SEED, KEY, LABEL, MODEL, VECTOR
from fraudsieve.storage.scratch import stage

logger = logging.getLogger(__name__)

# Default cap on training rows for tree models, since tree size and scoring cost grow with the training set.
MAX_FIT_ROWS = 500_000


@dataclass(frozen=True)
class TrainingData:
    """Unscaled examples with a ``split`` column, and a scaler fitted on the training split only.

    Tree models are fitted on at most ``max_fit_rows`` training rows, chosen by key-based stratified sampling.
    The cap does not apply to the scaler, the logistic model, scoring or evaluation.
    """

    rows: DataFrame
    sizes: SplitSizes
    scaler: Scaler
    seed: int
    search: NeighborSearch
    max_fit_rows: int

    @classmethod
    def from_examples(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        seed: int = DEFAULT_SEED,
        neighbor_recall: float | None = None,
        max_fit_rows: int = MAX_FIT_ROWS,
    ) -> TrainingData:
        if max_fit_rows < len(CLASSES):
            raise InputError(
                f"A fit needs a row of each class, so max_fit_rows can't be {max_fit_rows}."
            )
        search = NeighborSearch(recall=neighbor_recall)
        split_df, sizes = stratified_split(examples, seed)
        logger.info(
            "Rows per class: %s for training, %s for testing", sizes.train, sizes.test
        )
        return cls(
            split_df,
            sizes,
            Scaler.fit(split_df.filter(IS_TRAIN), features),
            seed,
            search,
            max_fit_rows,
        )

    @classmethod
    def from_payments(
        cls,
        labelled_df: DataFrame,
        seed: int = DEFAULT_SEED,
        neighbor_recall: float | None = None,
        max_fit_rows: int = MAX_FIT_ROWS,
    ) -> TrainingData:
        """Build training data from the valid rows of a labelled payments table."""
        features = feature_columns(labelled_df)
        return cls.from_examples(
            to_examples(labelled_df, features),
            features,
            seed,
            neighbor_recall,
            max_fit_rows,
        )

    def test_rows(self) -> DataFrame:
        """Return the test split. It is never resampled, and is left unscaled because models scale their own input."""
        return self.rows.filter(IS_TEST)

    def training_rows(
        self,
        balanced: bool,
        sizes: Mapping[int, int] | None = None,
        graph: smote.NeighborGraph | None = None,
    ) -> DataFrame:
        """Return the scaled training rows, plus SMOTE rows if ``balanced``, in the output schema of ``smote.resample``.

        ``sizes`` sets the number of rows to sample per class. Only the SMOTE rows needed for that sample are
        generated, reusing the precomputed neighbour ``graph`` if one is given.
        """
        sizes = sizes or self.training_sizes(balanced)
        train_df = self.rows.filter(IS_TRAIN)
        if sizes != self.training_sizes(balanced):
            train_df = stratified_sample(
                train_df, self._real_sizes(balanced, sizes), self.seed
            )
        real_df = smote.as_real_rows(self.scaler.transform(train_df))
        if not balanced:
            return real_df
        smote.require_enough_rows(self.sizes.train, self.search)
        if not (n_samples := self.n_synthetic(sizes)):
            return real_df
        return real_df.unionByName(
            smote.as_synthetic_rows(
                (graph or self.segments(n_samples)).samples(n_samples)
            )
        )

    def segments(self, n_samples: int) -> smote.NeighborGraph:
        """Build the neighbour graph of the scaled training rows, limited to what ``n_samples`` SMOTE rows require."""
        scaled_df = self.scaler.transform(self.rows.filter(IS_TRAIN))
        n_features = len(self.scaler.features)
        return smote.NeighborGraph.find(
            scaled_df, self.sizes.train, n_features, self.seed, self.search, n_samples
        )

    def n_synthetic(self, sizes: Mapping[int, int]) -> int:
        """Return the number of SMOTE rows in a sample of the balanced training set with the given class sizes."""
        return sum(sizes.values()) - sum(self._real_sizes(True, sizes).values())

    def _real_sizes(self, balanced: bool, sizes: Mapping[int, int]) -> dict[int, int]:
        full_sizes = self.training_sizes(balanced)
        return {
            label: n * sizes[label] // (full_sizes[label] or 1)
            for label, n in self.sizes.train.items()
        }

    def training_sizes(self, balanced: bool) -> dict[int, int]:
        """Return the per-class row counts of ``training_rows``."""
        return (
            dict.fromkeys(CLASSES, max(self.sizes.train.values()))
            if balanced
            else self.sizes.train
        )

    def fitted_sizes(self, learner: Learner) -> dict[int, int]:
        """Return the per-class row counts used to fit ``learner``, after capping tree learners at ``max_fit_rows``."""
        sizes = self.training_sizes(learner.balanced)
        if (
            not isinstance(learner, TreeLearner)
            or sum(sizes.values()) <= self.max_fit_rows
        ):
            return sizes
        minority = smote.minority_class(sizes)
        n_minority = ceil(self.max_fit_rows * sizes[minority] / sum(sizes.values()))
        return {
            label: n_minority if label == minority else self.max_fit_rows - n_minority
            for label in CLASSES
        }

    def test_predictions(self, models: Sequence[FraudModel]) -> DataFrame:
        """Return each model's score and prediction per test row. ``model_id`` is its 1-based index in ``models``."""
        test_df = stage(self.test_rows())
        output_columns = (KEY, LABEL, "probability AS score", "prediction")
        scored_dfs = run_concurrently(
            test_df.sparkSession, [partial(model.score, test_df) for model in models]
        )
        prediction_dfs = (
            scored_df.selectExpr(
                f"{model_id}L AS {MODEL}",
                f"{text(model.name)} AS model",
                *output_columns,
            )
            for model_id, (model, scored_df) in enumerate(zip(models, scored_dfs), 1)
        )
        return reduce(DataFrame.unionByName, prediction_dfs)


def balance_table(spark: SparkSession, sizes: SplitSizes) -> DataFrame:
    """Return per-class training row counts before and after SMOTE: stage, class_label, n_rows and n_synthetic."""
    target_size = max(sizes.train.values())
    rows = [("before", label, size, 0) for label, size in sizes.train.items()]
    rows += [
        ("after", label, target_size, target_size - size)
        for label, size in sizes.train.items()
    ]
    return create_small_dataframe(
        spark, rows, f"stage string, {LABEL} int, n_rows bigint, n_synthetic bigint"
    )


def fit_models(data: TrainingData, learners: Sequence[Learner]) -> list[FraudModel]:
    """Fit all learners concurrently and return their models in input order.

    All balanced learners share one neighbour search, regardless of their sample sizes. Tree nodes are stored in
    staged tables, so save any model that must outlive the enclosing ``temporary_tables`` block.
    """
    spark = data.rows.sparkSession
    if any(learner.balanced for learner in learners):
        smote.require_enough_rows(data.sizes.train, data.search)

    learner_groups = defaultdict(lambda: defaultdict(list))
    for learner in learners:
        learner_groups[learner.balanced][
            tuple(data.fitted_sizes(learner).values())
        ].append(learner)

    def fit_group(
        group: Sequence[Learner], graph: smote.NeighborGraph | None
    ) -> list[FraudModel]:
        sizes = data.fitted_sizes(group[0])
        return fit_on_rows(
            data.training_rows(group[0].balanced, sizes, graph),
            sizes,
            data.scaler,
            group,
            data.seed,
        )

    def fit_groups(balanced: bool) -> list[list[FraudModel]]:
        groups = learner_groups[balanced].values()
        n_samples = (
            max(data.n_synthetic(data.fitted_sizes(group[0])) for group in groups)
            if balanced
            else 0
        )
        graph = data.segments(n_samples).staged() if n_samples else None
        return run_concurrently(
            spark, [partial(fit_group, group, graph) for group in groups]
        )

    results = run_concurrently(
        spark, [partial(fit_groups, balanced) for balanced in learner_groups]
    )
    models_by_name = {
        model.name: model for groups in results for group in groups for model in group
    }
    return [models_by_name[learner.name] for learner in learners]


def fit_on_rows(
    train_df: DataFrame,
    class_sizes: Mapping[int, int],
    scaler: Scaler,
    learners: Sequence[Learner],
    seed: int = DEFAULT_SEED,
) -> list[FraudModel]:
    """Fit the learners on rows already scaled by ``scaler``, given in the output schema of ``smote.resample``."""
    for label, size in class_sizes.items():
        if size == 0:
            raise InputError(
                f"Class {label} has no usable training rows; a classifier needs both classes."
            )
    logger.info(
        "Fitting %s on %d rows",
        ", ".join(learner.name for learner in learners),
        sum(class_sizes.values()),
    )
    train_df = train_df.select(*smote.ROW_KEY, VECTOR, LABEL)
    if len(learners) > 1 and any(
        isinstance(learner, TreeLearner) for learner in learners
    ):
        train_df = stage(train_df)
    training_set = TrainingSet(train_df, class_sizes, scaler)
    return run_concurrently(
        train_df.sparkSession,
        [partial(learner.fit, training_set, seed) for learner in learners],
    )
