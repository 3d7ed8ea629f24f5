"""Export a fitted tree as human-readable decision rules for analysts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fraudsieve.errors import InputError
from fraudsieve.frames import join_on_groups
from fraudsieve.functions.metrics import prediction
from fraudsieve.functions.values import array_of, double, text
from fraudsieve.operators.gini import MAX_HEAP_DEPTH
from fraudsieve.operators.tree_model import TreeModel
from fraudsieve.schema import FRAUD


def describe_nodes(model: TreeModel) -> DataFrame:
    """Return each node's depth, row and fraud counts, plus its feature name and unscaled threshold (null on leaves)."""
    scaler = model.scaler
    names = map(text, scaler.features)
    means = map(double, scaler.means)
    scales = map(double, scaler.scales)
    name_expr, mean_expr, scale_expr = (
        f"get({array_of(values)}, feature_no - 1)" for values in (names, means, scales)
    )
    return model.nodes.selectExpr(
        "tree_no",
        "int(node_no) AS node_no",
        "depth",
        "weight AS n_rows",
        "fraud AS n_fraud",
        "fraud_share",
        f"{name_expr} AS feature",
        f"threshold * {scale_expr} + {mean_expr} AS threshold",
    )


def extract_fraud_rules(model: TreeModel) -> DataFrame:
    """Return the conditions of each fraud-predicting leaf of a single tree, one row per leaf and feature on its path.

    A payment matches a rule if every feature satisfies ``above < value <= at_most``; a null bound means unbounded.
    ``recall`` is the fraction of all training frauds that the rule covers. A single-leaf tree has no conditions.
    """
    if not model.nodes.filter(
        "tree_no > 1 OR right_no NOT IN (-1, 2 * node_no + 2)"
    ).isEmpty():
        raise InputError(
            f"Rules are listed for one tree with a depth limit of at most {MAX_HEAP_DEPTH}."
        )
    nodes = describe_nodes(model)
    leaves = nodes.filter(
        f"feature IS NULL AND depth > 0 AND {prediction('fraud_share')} = {FRAUD}"
    )
    # Nodes are numbered in heap order, so the bits of node_no + 1 encode the path from the root.
    path_edges = leaves.selectExpr(
        "* EXCEPT (feature, threshold)", "explode(sequence(1, depth)) AS up"
    ).selectExpr(
        "*",
        "shiftright(node_no + 1, up) - 1 AS ancestor",
        "getbit(node_no + 1, up - 1) = 1 AS went_right",
    )
    ancestor_splits = nodes.selectExpr("node_no AS ancestor", "feature", "threshold")
    conditions = (
        join_on_groups(path_edges, ancestor_splits, ["ancestor"])
        .groupBy("node_no", "feature", "n_rows", "n_fraud", "fraud_share")
        .agg(
            expr("max(threshold) FILTER (WHERE went_right) AS above"),
            expr("min(threshold) FILTER (WHERE NOT went_right) AS at_most"),
        )
    )
    recall = col("n_fraud") / nodes.select(F.max("n_fraud")).scalar()
    columns = (
        "node_no",
        "feature",
        "above",
        "at_most",
        "n_rows",
        "n_fraud",
        "fraud_share",
    )
    return conditions.select(*columns, recall.alias("recall"))
