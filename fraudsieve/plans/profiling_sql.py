"""DuckDB SQL equivalents of the profiling jobs."""

from fraudsieve.plans.shared_sql import (
    CLASS_BALANCE,
    FEATURE_LIST,
    FEATURES,
    FINITE_AMOUNT,
    box_stats,
    iqr_fences_cte,
    histogram,
    unpivot_features,
)

_COLUMNS = (*FEATURES, "class_label")

_AMOUNTS = """amounts AS (
    SELECT txn_id, class_label::INT AS class_label, amount
    FROM card_txns WHERE class_label IN (0, 1) AND isfinite(amount)
)"""


def _summary_stats_sql(column: str, min_alias: str, max_alias: str) -> str:
    return f"""count({column}) AS n, avg({column}) AS mean, stddev_samp({column}) AS std, min({column}) AS {min_alias},
    quantile_cont({column}, 0.25) AS q1, quantile_cont({column}, 0.5) AS median,
    quantile_cont({column}, 0.75) AS q3, max({column}) AS {max_alias}"""


HEAD_ROWS = f"""
SELECT (row_number() OVER (ORDER BY txn_id))::INT AS row_no, txn_id,
    {", ".join(f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in _COLUMNS)}
FROM card_txns ORDER BY txn_id LIMIT 20"""

CLASS_FILTER = f"""
SELECT txn_id, bank_id, txn_time, {FINITE_AMOUNT} AS amount FROM card_txns WHERE class_label = 1"""

DATASET_OVERVIEW = f"""
SELECT n_rows, 30 AS n_columns, 29 AS n_features, n_legit, n_fraud, n_rows - n_legit - n_fraud AS n_other,
    fraud_pct, imbalance_ratio
FROM (SELECT {CLASS_BALANCE} FROM card_txns)"""

CLASS_DISTRIBUTION = """
SELECT class_label,
    CASE class_label WHEN 0 THEN 'Legitimate' WHEN 1 THEN 'Fraud' ELSE 'Other' END AS class_name,
    count(*) AS n, 100 * count(*) / (SELECT count(*) FROM card_txns) AS pct,
    (row_number() OVER (ORDER BY count(*) DESC, class_label))::INT AS class_rank
FROM card_txns WHERE isfinite(class_label) GROUP BY class_label"""

MISSING_VALUES = f"""
SELECT *, (sum(n_missing) OVER ())::BIGINT AS total_missing, sum(n_missing) OVER () = 0 AS table_complete
FROM (
    SELECT column_name, count(txn_id) - count(x) AS n_null, count(*) FILTER (isnan(x)) AS n_nan,
        count(*) FILTER (isinf(x)) AS n_infinite, n_null + n_nan AS n_missing
    FROM (SELECT unnest({list(_COLUMNS)}) AS column_name)
    LEFT JOIN (
        SELECT txn_id, unnest({list(_COLUMNS)}) AS column_name, unnest([{FEATURE_LIST}, class_label]) AS x
        FROM card_txns
    ) USING (column_name)
    GROUP BY column_name
)"""

AMOUNT_DESCRIBE = f"""
WITH {_AMOUNTS}
SELECT class_label, {_summary_stats_sql("amount", "min_amount", "max_amount")} FROM amounts GROUP BY class_label"""

AMOUNT_BOX_STATS = f"WITH {_AMOUNTS}, {box_stats('class_label')}"

AMOUNT_OUTLIERS = f"""
WITH {_AMOUNTS}, {iqr_fences_cte("class_label")}
SELECT txn_id, class_label, amount, side, CASE side WHEN 'low' THEN fence_low ELSE fence_high END AS fence
FROM fenced WHERE side IS NOT NULL"""

AMOUNT_HISTOGRAM = f"WITH {_AMOUNTS}, {histogram('class_label')}"

FEATURE_DESCRIBE = f"""
SELECT class_label::INT AS class_label, feature, {_summary_stats_sql("x", "min_value", "max_value")}
FROM {unpivot_features("card_txns", "class_label")}
WHERE class_label IN (0, 1) AND isfinite(x) GROUP BY class_label, feature"""

BANK_OVERVIEW = f"""
SELECT bank_id, {CLASS_BALANCE},
    median(amount) FILTER (class_label = 0 AND isfinite(amount)) AS median_legit_amount,
    median(amount) FILTER (class_label = 1 AND isfinite(amount)) AS median_fraud_amount
FROM card_txns GROUP BY bank_id"""

PROFILE_REPORT = f"""
WITH {_AMOUNTS}, overview AS (
    SELECT 'overview' AS section, {CLASS_BALANCE},
        (SELECT max(total_missing) FROM ({MISSING_VALUES})) AS missing_cells
    FROM card_txns
), by_class AS (
    SELECT section, {_summary_stats_sql("amount", "min", "max")}
    FROM (VALUES (0, 'amount_legitimate'), (1, 'amount_fraud')) sections(class_label, section)
    LEFT JOIN amounts USING (class_label) GROUP BY section
)
FROM (SELECT section, COLUMNS(* EXCLUDE section)::DOUBLE FROM overview)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE section)))
UNION ALL
FROM (SELECT section, COLUMNS(* EXCLUDE section)::DOUBLE FROM by_class)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE section)))"""
