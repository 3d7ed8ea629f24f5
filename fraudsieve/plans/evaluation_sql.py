"""DuckDB SQL equivalents of the exact evaluation jobs."""

from fraudsieve.plans.shared_sql import (
    CLASS_BALANCE,
    CASES,
    CONFUSION_COUNTS,
    metrics_cte,
)

_RANKED = f"""{CASES}, {metrics_cte("model_id")}, ranked AS (
    SELECT *, (row_number() OVER (ORDER BY recall DESC, model_id))::INT AS model_rank
    FROM measured LEFT JOIN scoring_models USING (model_id)
)"""

_POINTS = f"""{CASES}, points AS (
    SELECT DISTINCT model_id, score AS threshold,
        (sum(1 - class_label) OVER flagged)::BIGINT AS fp, (sum(class_label) OVER flagged)::BIGINT AS tp,
        sum(1 - class_label) OVER model AS n_legit, sum(class_label) OVER model AS n_fraud
    FROM cases
    WINDOW model AS (PARTITION BY model_id), flagged AS (PARTITION BY model_id ORDER BY score DESC)
)"""

PREDICTION_TABLE = f"""
WITH {CASES}
SELECT model_id, txn_id, class_label, score, prediction,
    CASE prediction WHEN 1 THEN 'FRAUD' ELSE 'LEGITIMATE' END AS verdict
FROM cases"""

CONFUSION_MATRIX = f"""
WITH {_RANKED}
SELECT model_id, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
    unnest([tn, fp, fn, tp]) AS n
FROM ranked"""

CLASSIFICATION_REPORT = f"""
WITH {CASES}, by_class AS (
    SELECT model_id, positive, {CONFUSION_COUNTS}, tp + fn AS support
    FROM (
        SELECT model_id, positive, (class_label = positive)::INT AS class_label,
            (prediction = positive)::INT AS prediction
        FROM (SELECT *, unnest([0, 1]) AS positive FROM cases)
    ) GROUP BY model_id, positive
)
SELECT model_id, ['Legitimate', 'Fraud'][positive + 1] AS report_row, precision, recall, f1, support
FROM by_class
UNION ALL
SELECT model_id, 'accuracy', NULL, NULL, accuracy, n FROM by_class WHERE positive = 1
UNION ALL
SELECT model_id, 'macro avg', avg(precision), avg(recall), avg(f1), max(n) FROM by_class GROUP BY model_id
UNION ALL
SELECT model_id, 'weighted avg', sum(precision * support / n), sum(recall * support / n),
    sum(f1 * support / n), max(n)
FROM by_class GROUP BY model_id"""

MODEL_COMPARISON = f"""
WITH {_RANKED}
SELECT model_id, n, accuracy, precision, recall, f1, roc_auc, model_rank,
    CASE WHEN recall >= 0.8 THEN 'high' WHEN recall >= 0.5 THEN 'medium' ELSE 'low' END AS recall_band
FROM ranked"""

BEST_MODEL = f"""
WITH {_RANKED}
SELECT model_id, model_name, accuracy, precision, recall, f1, roc_auc FROM ranked WHERE model_rank = 1"""

BANK_MODEL_COMPARISON = f"""
WITH {CASES}, {metrics_cte("bank_id", "model_id")}
SELECT bank_id, model_id, tp, fp, fn, tn, precision, recall, f1, roc_auc,
    (row_number() OVER (PARTITION BY bank_id ORDER BY recall DESC, model_id))::INT AS model_rank
FROM measured"""

DAILY_MODEL_METRICS = f"""
WITH {CASES}
SELECT model_id, txn_date, n, tp, fp, fn, tn, accuracy, precision, recall, f1
FROM (SELECT model_id, txn_time::DATE AS txn_date, {CONFUSION_COUNTS} FROM cases GROUP BY model_id, txn_date)"""

METRIC_SERIES = f"""
WITH {_RANKED}
SELECT model_id, model_name, model_rank, unnest(['precision', 'recall', 'f1', 'roc_auc']) AS metric,
    unnest([precision, recall, f1, roc_auc]) AS value
FROM ranked"""

PRECISION_RECALL_TRADEOFF = f"""
WITH {_RANKED}
SELECT model_id, model_name, model_rank, precision, recall, fp / nullif(tp, 0) AS alarms_per_catch
FROM ranked"""

ROC_AUC = f"""
WITH {_RANKED}
SELECT model_id, fp + tn AS n_legit, tp + fn AS n_fraud, roc_auc,
    (tp / nullif(n_fraud, 0) + tn / nullif(n_legit, 0)) / 2 AS roc_auc_hard
FROM ranked"""

ROC_CURVE = f"""
WITH {_POINTS}, curve AS (
    FROM points
    WINDOW w AS (PARTITION BY model_id ORDER BY threshold DESC)
    QUALIFY coalesce(
        2 * fp != lag(fp) OVER w + lead(fp) OVER w OR 2 * tp != lag(tp) OVER w + lead(tp) OVER w, true
    )
    UNION ALL
    SELECT DISTINCT model_id, NULL, 0, 0, n_legit, n_fraud FROM points
)
SELECT model_id, row_number() OVER (PARTITION BY model_id ORDER BY fp + tp) - 1 AS point_no,
    threshold, fp, tp, fp / nullif(n_legit, 0) AS fpr, tp / nullif(n_fraud, 0) AS tpr
FROM curve"""

THRESHOLD_TRADEOFF = f"""
WITH {CASES}
SELECT model_id, threshold_pct, tp, fp, fn, tn, precision, recall, f1
FROM (
    SELECT model_id, threshold_pct, {CONFUSION_COUNTS}
    FROM (
        SELECT * REPLACE ((score > threshold_pct / 100)::INT AS prediction)
        FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM cases)
    ) GROUP BY model_id, threshold_pct
)"""

THRESHOLD_FOR_RECALL_GOAL = f"""
WITH {_POINTS}
SELECT model_id, threshold, tp, fp, tp / n_fraud AS recall, tp / (tp + fp) AS precision,
    fp / nullif(n_legit, 0) AS fpr
FROM points WHERE n_fraud > 0 AND 20 * tp >= 19 * n_fraud
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY threshold DESC) = 1"""

MODEL_GAIN_OVER_BASELINE = f"""
WITH {CASES}
SELECT m.model_id, b.model_id AS baseline_id, count(*) AS n_shared,
    count(*) FILTER (class_label = 1) AS n_frauds,
    count(*) FILTER (class_label = 1 AND m.prediction = 1 AND b.prediction = 0) AS frauds_gained,
    count(*) FILTER (class_label = 1 AND m.prediction = 0 AND b.prediction = 1) AS frauds_lost,
    count(*) FILTER (class_label = 0 AND m.prediction = 1 AND b.prediction = 0) AS alarms_added,
    count(*) FILTER (class_label = 0 AND m.prediction = 0 AND b.prediction = 1) AS alarms_removed,
    coalesce((frauds_gained - frauds_lost) / nullif(n_frauds, 0), 0) AS recall_gain
FROM cases m JOIN cases b USING (txn_id, class_label)
WHERE b.model_id = (SELECT min(model_id) FROM cases) AND m.model_id != b.model_id
GROUP BY m.model_id, b.model_id"""

SCORE_CALIBRATION = f"""
WITH {CASES}
SELECT model_id, least(floor(10 * score), 9)::INT AS band, count(*) AS n, sum(class_label)::BIGINT AS n_fraud,
    avg(score) AS mean_score, avg(class_label) AS fraud_rate, avg(score - class_label) AS overstatement
FROM cases GROUP BY model_id, band"""

MODEL_MONEY_IMPACT = f"""
WITH {CASES}, paid AS (SELECT txn_id, amount AS dollars FROM card_txns WHERE isfinite(amount) AND amount > 0)
SELECT model_id, count(*) AS n, sum(dollars * class_label * prediction) AS caught_amount,
    sum(dollars * class_label * (1 - prediction)) AS missed_amount,
    sum(dollars * (1 - class_label) * prediction) AS false_alarm_amount,
    caught_amount / nullif(sum(dollars * class_label), 0) AS amount_recall
FROM cases JOIN paid USING (txn_id) GROUP BY model_id"""

WINNER_ERRORS = f"""
WITH {_RANKED}
SELECT w.txn_id, w.model_id,
    CASE w.class_label WHEN 1 THEN 'missed_fraud' ELSE 'false_alarm' END AS error_kind,
    w.score, CASE WHEN isfinite(w.amount) THEN w.amount END AS amount,
    count(o.model_id) AS n_other_models, count(*) FILTER (o.prediction = o.class_label) AS n_others_right
FROM cases w LEFT JOIN cases o ON o.txn_id = w.txn_id AND o.model_id != w.model_id
WHERE w.model_id = (SELECT model_id FROM ranked WHERE model_rank = 1) AND w.prediction != w.class_label
GROUP BY ALL"""

RUN_SUMMARY = f"""
WITH {_RANKED}, totals AS (SELECT {CLASS_BALANCE} FROM card_txns)
SELECT model_id, model_name, recall, arg_min(model_id, model_rank) OVER () AS winner_id,
    max(recall) OVER () AS winner_recall, unnest(table_totals)
FROM (SELECT *, (SELECT totals FROM totals) AS table_totals FROM ranked)"""

FORMATTED_REPORT = f"""
WITH {CASES}
SELECT model_id, format('{{:,}}', n) AS n_cases, printf('%.4f', accuracy) AS accuracy,
    printf('%.4f', m.precision) AS precision, printf('%.4f', m.recall) AS recall, printf('%.4f', f1) AS f1,
    printf('%.2f%%', m.recall * 100) AS detection_rate,
    printf('%.1f:1', (fp + tn) / nullif(tp + fn, 0)) AS imbalance, printf('$%.2f', miss) AS largest_miss
FROM (
    SELECT model_id, {CONFUSION_COUNTS},
        max(amount) FILTER (class_label = 1 AND prediction = 0 AND isfinite(amount)) AS miss
    FROM cases GROUP BY model_id
) m"""

EVALUATION_REPORT = f"""
WITH {_RANKED}
SELECT model_id, model_name, tp, fp, fn, tn, precision, recall, f1, roc_auc, n_thresholds,
    n_logged - n AS n_unusable, model_rank = 1 AS is_winner
FROM ranked
JOIN (SELECT model_id, count(DISTINCT txn_id) AS n_logged FROM model_scores GROUP BY model_id) USING (model_id)"""
