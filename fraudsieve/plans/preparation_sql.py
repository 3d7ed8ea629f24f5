"""DuckDB SQL equivalents of the preparation jobs that involve no random sampling."""

from fraudsieve.plans.shared_sql import (
    FEATURE_LIST,
    FEATURES,
    INCOMING,
    SCALER,
    USABLE,
    unpivot_features,
)

_QUOTAS = f"""{USABLE}, sizes AS (
    SELECT class_label, count(txn_id) AS c, (SELECT count(*) FROM usable) AS n
    FROM (VALUES (0), (1)) classes(class_label) LEFT JOIN usable USING (class_label) GROUP BY class_label
), shares AS (
    SELECT *, 4 * n // 5 AS t, c * t // greatest(n, 1) AS whole, c * t % greatest(n, 1) AS remainder FROM sizes
), quotas AS (
    SELECT class_label, c,
        whole + (row_number() OVER (ORDER BY remainder DESC, class_label) <= t - sum(whole) OVER ())::INT
            AS n_train
    FROM shares
)"""


def _scale_expr(name: str) -> str:
    stat_query = f"(SELECT {{}} FROM scaler WHERE feature = '{name}')".format
    return f"CASE WHEN isfinite({name}) THEN ({name} - {stat_query('mean')}) / {stat_query('scale')} END AS {name}"


def _standardise_expr(name: str) -> str:
    return f"({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1)"


TRAINING_REJECTS = f"""
SELECT txn_id, len(bad)::INT AS n_bad, array_to_string(bad, ',') AS bad_columns,
    CASE WHEN list_contains(bad, 'class_label') THEN 'bad_label' ELSE 'bad_feature' END AS reason
FROM (
    SELECT txn_id, [name FOR name IN [
        {", ".join(f"CASE WHEN isfinite({name}) THEN NULL ELSE '{name}' END" for name in FEATURES)},
        CASE WHEN class_label IN (0, 1) THEN NULL ELSE 'class_label' END
    ] IF name IS NOT NULL] AS bad
    FROM card_txns
) WHERE len(bad) > 0"""

FEATURE_LABEL_PROJECTION = f"WITH {USABLE} SELECT txn_id, [{FEATURE_LIST}] AS features, class_label FROM usable"

SPLIT_SUMMARY = f"""
WITH {_QUOTAS}
SELECT split, sum(n)::BIGINT AS n_rows, max(n) FILTER (class_label = 0) AS n_legit,
    max(n) FILTER (class_label = 1) AS n_fraud, 100 * n_fraud / nullif(n_rows, 0) AS fraud_pct
FROM (SELECT class_label, unnest(['train', 'test']) AS split, unnest([n_train, c - n_train]) AS n FROM quotas)
GROUP BY split"""

SMOTE_BALANCE = f"""
WITH {_QUOTAS}
SELECT 'before' AS stage, class_label, n_train AS n_rows, 0::BIGINT AS n_synthetic FROM quotas
UNION ALL
SELECT 'after', class_label, max(n_train) OVER (), max(n_train) OVER () - n_train FROM quotas"""

SCALER_FIT = (
    f"WITH {SCALER} SELECT feature, feature_no, n, mean, std, scale FROM scaler"
)

SCALER_TRANSFORM = f"""
WITH {SCALER}, {INCOMING}
SELECT origin, txn_id, {", ".join(map(_scale_expr, FEATURES))}
FROM (SELECT 'train' AS origin, * FROM card_txns UNION ALL BY NAME SELECT 'new' AS origin, * FROM incoming)"""

INCOMING_FEATURE_SHIFT = f"""
WITH {SCALER}, {INCOMING}
SELECT feature, count(*) AS n_new, avg((x - mean) / scale) AS mean_z, stddev_pop((x - mean) / scale) AS std_z,
    count(*) FILTER (x < low OR x > high) AS n_outside
FROM {unpivot_features("incoming")} JOIN scaler USING (feature)
WHERE isfinite(x) AND n > 0 GROUP BY feature"""

MINORITY_KNN = f"""
WITH {USABLE}, points AS MATERIALIZED (
    SELECT txn_id, class_label, [{", ".join(map(_standardise_expr, FEATURES))}] AS point FROM usable
), minority AS (
    FROM points WHERE class_label = (SELECT (2 * sum(class_label) <= count(*))::INT FROM usable)
)
SELECT txn_id, (row_number() OVER (PARTITION BY txn_id ORDER BY distance, neighbor_id))::INT AS neighbor_rank,
    neighbor_id, distance
FROM (
    SELECT a.txn_id, b.txn_id AS neighbor_id, list_distance(a.point, b.point) AS distance
    FROM minority a JOIN minority b ON a.txn_id != b.txn_id
) QUALIFY neighbor_rank <= 5"""
