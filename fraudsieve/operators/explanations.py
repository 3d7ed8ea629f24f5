"""Explain tree and forest predictions with feature contributions, per payment and across a batch.

Both need only each node's fraud rate, so they work for saved models without training statistics. Payments with the
same id are treated as duplicates and counted once, and payments that can't be scored are excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fraudsieve.errors import InputError
from fraudsieve.frames import require_columns
from fraudsieve.functions.values import all_finite, quoted
from fraudsieve.operators.examples import feature_name_expr, with_feature_vector
from fraudsieve.operators.tree_model import TOP_FEATURES, TreeModel
from fraudsieve.schema import FRAUD, KEY, VECTOR
from fraudsieve.storage.scratch import stage

N_REASONS = 3

REASON_SCHEMA = f"{KEY} bigint, probability double, reason_rank int, feature string, value double, contribution double"
INFLUENCE_SCHEMA = (
    "feature string, n_raised bigint, n_lowered bigint, mean_contribution double, influence double,"
    " influence_rank int, in_top_ten boolean"
)


def alert_reasons(
    payments: DataFrame, model: TreeModel, n_reasons: int = N_REASONS
) -> DataFrame:
    """Return the top contributing features for each payment predicted as fraud, following ``REASON_SCHEMA``.

    Ties are broken by the model's feature order. Only features with a positive contribution are included.
    """
    if n_reasons < 1:
        raise InputError(f"An alert needs at least one reason, not {n_reasons}.")
    # Filter first so that only alerts, a small fraction of the payments, are shuffled and traverse the trees again.
    alerts = stage(
        model.score(_scorable_payments(payments, model))
        .filter(f"prediction = {FRAUD}")
        .dropDuplicates([KEY])
    )
    sort_keys = "transform(contributions, (contribution, position) -> struct(-contribution AS loss, position))"
    top_reasons = f"slice(sort_array(filter({sort_keys}, reason -> reason.loss < 0)), 1, {n_reasons})"
    reasons = model.explain(alerts).selectExpr(
        "*", f"posexplode({top_reasons}) AS (place, reason)"
    )
    return reasons.select("*", "reason.*").selectExpr(
        KEY,
        "probability",
        "place + 1 AS reason_rank",
        f"{feature_name_expr(model.features)} AS feature",
        f"{VECTOR}[position] AS value",
        "-loss AS contribution",
    )


def feature_influence(payments: DataFrame, model: TreeModel) -> DataFrame:
    """Compute each feature's ``influence`` (mean absolute contribution), following ``INFLUENCE_SCHEMA``.

    Ties are broken by the model's feature order. The result is empty if no payment can be scored.
    """
    explained = model.explain(_scorable_payments(payments, model).dropDuplicates([KEY]))
    by_feature = explained.selectExpr(
        "posexplode(contributions) AS (position, contribution)"
    ).groupBy("position")
    stats = by_feature.agg(
        expr("count_if(contribution > 0) AS n_raised"),
        expr("count_if(contribution < 0) AS n_lowered"),
        expr("avg(contribution) AS mean_contribution"),
        expr("avg(abs(contribution)) AS influence"),
    )
    ranked = stats.withColumn(
        "influence_rank", expr("row_number() OVER (ORDER BY influence DESC, position)")
    )
    return ranked.selectExpr(
        f"{feature_name_expr(model.features)} AS feature",
        "* EXCEPT (position)",
        f"influence_rank <= {TOP_FEATURES} AS in_top_ten",
    )


def _scorable_payments(payments: DataFrame, model: TreeModel) -> DataFrame:
    require_columns(payments, model.features, "The table of payments")
    return with_feature_vector(
        payments.filter(all_finite(map(quoted, model.features))), model.features
    ).select(KEY, VECTOR)
