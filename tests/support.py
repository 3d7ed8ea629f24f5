"""Helpers for writing input tables and comparing results."""

from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudsieve.frames import create_small_dataframe
from fraudsieve.schema import CARD_FEATURES, TABLE_SCHEMAS

FEATURES = list(CARD_FEATURES)
NAN, INF = float("nan"), float("inf")


def write_tables(data_dir, **tables):
    """Append one Parquet file of rows (dicts or an Arrow table) to each named table in ``data_dir``."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        table = (
            rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(rows, schema)
        )
        pq.write_table(table, table_dir / f"{uuid4().hex}.parquet")
    return str(data_dir)


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                source = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE TABLE {path.stem} AS FROM read_parquet('{source}')"
                )
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and comparing doubles with a 1e-9 tolerance."""
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    inexact_checks = (pa.types.is_floating, pa.types.is_list)
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not any(check(field.type) for check in inexact_checks)
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: close_to(value) for name, value in expected_row.items()
            }


def close_to(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9)
        if isinstance(value, (float, list))
        else value
    )


def collect_sorted_rows(df):
    """Collect the rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def make_examples_df(spark, points, labels=None, ids=None):
    ids = range(len(points)) if ids is None else ids
    labels = [1] * len(points) if labels is None else labels
    rows = zip(map(int, ids), np.asarray(points, float).tolist(), map(int, labels))
    return create_small_dataframe(
        spark, rows, "txn_id bigint, features array<double>, class_label int"
    )


def load_valid_payments(data_dir):
    """Load the payments with finite features and a binary label into pandas, indexed by txn_id."""
    payments = (
        pd.read_parquet(f"{data_dir}/card_txns.parquet")
        .set_index("txn_id")
        .sort_index()
    )
    return payments[
        np.isfinite(payments[FEATURES]).all(axis=1) & payments.class_label.isin([0, 1])
    ]


def standardise_features(payments, training=None):
    training = payments if training is None else training
    return (payments[FEATURES] - training[FEATURES].mean()) / training[FEATURES].std(
        ddof=0
    ).replace(0, 1)


def brute_force_neighbors(ids, points, k=5):
    """Return each ID's k nearest neighbors as (distance, id), computed from all pairwise distances."""
    ids, points = np.asarray(ids), np.asarray(points, float)
    neighbors = {}
    for query_id, point in zip(ids.tolist(), points):
        distances = np.sqrt(np.square(points - point).sum(axis=1))
        nearest_indices = [
            index
            for index in np.lexsort((ids, distances))[: k + 1]
            if ids[index] != query_id
        ][:k]
        neighbors[query_id] = list(
            zip(distances[nearest_indices].tolist(), ids[nearest_indices].tolist())
        )
    return neighbors


def pairwise_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (
            np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean()
            + 1
        )
        / 2
    )
