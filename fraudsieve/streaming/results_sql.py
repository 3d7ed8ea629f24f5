"""DuckDB reference queries for the streaming jobs' output tables once all input has been processed."""

from fraudsieve.plans.shared_sql import (
    CASES,
    CONFUSION_COUNTS,
    OUTCOMES,
    SCALER,
    UPLOADS,
    VERDICTS,
)

SCORE_STREAM = f"WITH {VERDICTS} SELECT txn_id, received_at, amount, probability, verdict FROM verdicts"

HOURLY_VERDICTS = f"""
WITH {VERDICTS}
SELECT date_trunc('hour', coalesce(txn_time, received_at)) AS hour_start, count(*) AS n_txns,
    count(*) FILTER (verdict = 'REJECTED') AS n_rejected, count(*) FILTER (verdict = 'FRAUD') AS n_flagged,
    coalesce(sum(amount) FILTER (verdict = 'FRAUD'), 0) AS flagged_amount,
    count(*) FILTER (received_at > txn_time + INTERVAL 1 HOUR) AS n_late
FROM verdicts GROUP BY hour_start"""

VERDICT_OUTCOMES = f"""
WITH {VERDICTS}, {OUTCOMES}
SELECT txn_id, verdict, outcome,
    CASE WHEN verdict != 'REJECTED' THEN (verdict = 'FRAUD') = (outcome = 1) END AS is_right
FROM verdicts LEFT JOIN outcomes USING (txn_id)"""

MODEL_METRICS = f"""
WITH {CASES}
SELECT model_id, n, tp, fp, fn, tn, accuracy, precision, recall, f1
FROM (SELECT model_id, {CONFUSION_COUNTS} FROM cases GROUP BY model_id)"""

SCALER_STATISTICS = (
    f"WITH {SCALER} SELECT feature, n, n_skipped, mean, std, scale FROM scaler"
)

FILE_FIGURES = f"""
WITH {UPLOADS}
SELECT file_id, class_label, count(*) AS n_rows, count(amount) AS n_amounts, avg(amount) AS mean_amount,
    min(amount) AS min_amount, max(amount) AS max_amount
FROM kept GROUP BY file_id, class_label"""
