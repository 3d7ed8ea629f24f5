"""Model persistence shared by the training and scoring jobs.

A release stores its model in ``model/``, where ``manifest`` records the model's name, type and ordered features.
A logistic model is stored as a ``scorer_terms`` table; a tree or forest as ``scaler`` and ``nodes`` tables.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fraudsieve.frames import create_small_dataframe
from fraudsieve.operators.examples import feature_columns
from fraudsieve.operators.linear_model import LinearModel
from fraudsieve.operators.scaling import Scaler
from fraudsieve.operators.scoring import FraudModel
from fraudsieve.operators.tree_model import TreeModel
from fraudsieve.schema import TABLE_SCHEMAS
from fraudsieve.sources.tables import read_table
from fraudsieve.storage.releases import Release, get_current_release

_MANIFEST = "model/manifest"
_TERMS = "model/scorer_terms"
_SCALER = "model/scaler"
_NODES = "model/nodes"
_MANIFEST_SCHEMA = "model string, features array<string>, is_linear boolean"


def save_model(release: Release, model: FraudModel) -> FraudModel:
    """Save a model with its scaler and feature order. The returned model no longer depends on staged tables."""
    spark = release.spark
    is_linear = isinstance(model, LinearModel)
    if is_linear:
        tables = {_TERMS: model.to_terms(spark)}
    else:
        tables = {_SCALER: model.scaler.to_table(spark), _NODES: model.nodes}
    tables[_MANIFEST] = create_small_dataframe(
        spark, [(model.name, model.features, is_linear)], _MANIFEST_SCHEMA
    )
    saved_tables = release.write_all(**tables)
    return model if is_linear else replace(model, nodes=saved_tables[_NODES])


def load_model(spark: SparkSession, model_dir: str) -> FraudModel:
    """Load the model saved by the latest completed training run from its output directory, ``model_dir``."""
    release = get_current_release(spark, model_dir)
    name, features, is_linear = release.read(_MANIFEST).first()
    if is_linear:
        return LinearModel.from_terms(name, release.read(_TERMS), features)
    return TreeModel(
        name, Scaler.from_table(release.read(_SCALER)), release.read(_NODES)
    )


def export_trees(release: Release, model: TreeModel, model_id: int = 1) -> None:
    """Export a model to the ``saved_scalers`` and ``saved_tree_nodes`` tables, which ``read_saved_trees`` loads."""
    indexed_stats = enumerate(
        zip(model.features, model.scaler.means, model.scaler.scales), 1
    )
    scaler_rows = [
        (feature_no, model_id, feature_no, *feature_stats)
        for feature_no, feature_stats in indexed_stats
    ]
    node_id_expr = "shiftleft(tree_no - 1L, 32) + node_no AS node_id"
    nodes = model.nodes.selectExpr(node_id_expr, f"{model_id}L AS saved_model_id", "*")
    tables = {
        "saved_scalers.parquet": create_small_dataframe(
            release.spark, scaler_rows, TABLE_SCHEMAS["saved_scalers"]
        ),
        "saved_tree_nodes.parquet": nodes.to(
            StructType.fromDDL(TABLE_SCHEMAS["saved_tree_nodes"])
        ),
    }
    release.write_all(**tables)


def read_saved_trees(spark: SparkSession, data_dir: str) -> dict[int, TreeModel]:
    """Load the tree and forest models from ``saved_scalers`` and ``saved_tree_nodes``, keyed by ``saved_model_id``."""
    scalers = read_table(spark, data_dir, "saved_scalers").withColumnsRenamed(
        {"center": "mean", "spread": "scale"}
    )
    nodes = read_table(spark, data_dir, "saved_tree_nodes").drop("node_id")

    def load(model_id: int) -> TreeModel:
        model_filter = col("saved_model_id") == model_id
        return TreeModel(
            str(model_id),
            Scaler.from_table(scalers.filter(model_filter)),
            nodes.filter(model_filter),
        )

    return {
        model_id: load(model_id)
        for (model_id,) in scalers.select("saved_model_id").distinct().collect()
    }


def load_active_model(
    spark: SparkSession, data_dir: str, model_dir: str | None, payments: DataFrame
) -> FraudModel:
    """Load the model from ``model_dir`` if set, else from ``scorer_terms``, whose features must match ``payments``."""
    if model_dir:
        return load_model(spark, model_dir)
    return LinearModel.from_terms(
        "saved", read_table(spark, data_dir, "scorer_terms"), feature_columns(payments)
    )
