"""DuckDB SQL equivalents of the batch scoring jobs."""

from fraudsieve.plans.shared_sql import (
    FEATURES,
    FINITE_AMOUNT,
    INCOMING,
    USABLE,
    VERDICTS,
    unpivot_features,
    metrics_cte,
    with_log_odds,
)

_FIELDS = [name.capitalize() for name in FEATURES]


def _last_entry_expr(name: str) -> str:
    values = f"[e.field_value FOR e IN entries IF e.field_name = '{name.capitalize()}']"
    return f"CASE WHEN len({values}) = 0 THEN 0 WHEN isfinite(({values})[-1]) THEN ({values})[-1] END AS {name}"


SCORE_TRANSACTIONS = (
    f"WITH {VERDICTS} SELECT txn_id, amount, probability, verdict FROM verdicts"
)

FORMATTED_VERDICTS = f"""
WITH {VERDICTS}
SELECT txn_id, printf('$%.2f', amount) AS amount_text,
    CASE verdict WHEN 'FRAUD' THEN '🚨 FRAUD' WHEN 'LEGITIMATE' THEN '✅ LEGITIMATE' ELSE verdict END AS verdict_text,
    printf('%.2f%%', probability * 100) AS probability_text
FROM verdicts"""

_TREE_TRAVERSALS = f"""
WITH RECURSIVE {INCOMING}, scaled AS (
    SELECT saved_model_id, txn_id, feature_no, feature, x, CASE WHEN isfinite(x) THEN (x - center) / spread END AS z
    FROM {unpivot_features("incoming", "txn_id")} JOIN saved_scalers USING (feature)
), payments AS (
    SELECT saved_model_id, txn_id, count(z) = count(*) AS complete FROM scaled GROUP BY saved_model_id, txn_id
), visits AS (
    SELECT saved_model_id, txn_id, tree_no, node_no
    FROM payments JOIN saved_tree_nodes USING (saved_model_id) WHERE complete AND node_no = 0
    UNION ALL
    SELECT saved_model_id, txn_id, tree_no, CASE WHEN z <= threshold THEN left_no ELSE right_no END
    FROM visits JOIN saved_tree_nodes USING (saved_model_id, tree_no, node_no)
        JOIN scaled USING (saved_model_id, txn_id, feature_no)
), votes AS (
    SELECT saved_model_id, txn_id, avg(fraud_share) AS probability
    FROM visits JOIN saved_tree_nodes USING (saved_model_id, tree_no, node_no)
    WHERE left_no = -1 GROUP BY saved_model_id, txn_id
)"""

_CONTRIBUTIONS = f"""{_TREE_TRAVERSALS}, edges AS (
    SELECT saved_model_id, tree_no, feature_no, fraud_share AS parent_share, unnest([left_no, right_no]) AS node_no
    FROM saved_tree_nodes WHERE left_no != -1
), moves AS (
    SELECT saved_model_id, txn_id, edges.feature_no, sum(fraud_share - parent_share) AS moved
    FROM visits JOIN edges USING (saved_model_id, tree_no, node_no)
        JOIN saved_tree_nodes USING (saved_model_id, tree_no, node_no)
    GROUP BY ALL
), forests AS (
    SELECT saved_model_id, count(DISTINCT tree_no) AS n_trees FROM saved_tree_nodes GROUP BY ALL
), contributions AS (
    SELECT *, coalesce(moved, 0) / n_trees AS contribution
    FROM scaled JOIN votes USING (saved_model_id, txn_id) JOIN forests USING (saved_model_id)
        LEFT JOIN moves USING (saved_model_id, txn_id, feature_no)
)"""

ALERT_REASONS = f"""{_CONTRIBUTIONS}
SELECT saved_model_id, txn_id, probability,
    row_number() OVER (PARTITION BY saved_model_id, txn_id ORDER BY contribution DESC, feature_no)::INT AS reason_rank,
    feature, x AS value, contribution
FROM contributions WHERE probability > 0.5 AND contribution > 0 QUALIFY reason_rank <= 3"""

SAVED_MODEL_FEATURE_INFLUENCE = f"""{_CONTRIBUTIONS}
SELECT *, influence_rank <= 10 AS in_top_ten
FROM (
    SELECT saved_model_id, feature, count(*) FILTER (contribution > 0) AS n_raised,
        count(*) FILTER (contribution < 0) AS n_lowered, avg(contribution) AS mean_contribution,
        avg(abs(contribution)) AS influence,
        row_number() OVER (PARTITION BY saved_model_id ORDER BY influence DESC, feature_no)::INT AS influence_rank
    FROM contributions GROUP BY saved_model_id, feature_no, feature
)"""

SCORE_WITH_SAVED_MODEL = f"""{_TREE_TRAVERSALS}
SELECT saved_model_id, txn_id, {FINITE_AMOUNT} AS amount, probability,
    CASE WHEN NOT complete THEN 'REJECTED' WHEN probability > 0.5 THEN 'FRAUD' ELSE 'LEGITIMATE' END AS verdict
FROM payments LEFT JOIN votes USING (saved_model_id, txn_id) JOIN incoming USING (txn_id)"""

SAVED_SCORER_EVALUATION = f"""
WITH {USABLE}, cases AS (
    SELECT class_label, z AS score, (z > 0)::INT AS prediction FROM {with_log_odds("usable")}
), {metrics_cte()}
SELECT n, (SELECT count(*) FROM card_txns) - n AS n_skipped, tp, fp, fn, tn, accuracy, precision, recall, f1,
    roc_auc
FROM measured"""

ALIGN_FEATURES = f"""
SELECT request_id, {", ".join(map(_last_entry_expr, FEATURES))},
    (29 - list_unique(known))::INT AS n_defaulted, (len(entries) - len(known))::INT AS n_ignored
FROM (
    SELECT *, [e.field_name FOR e IN entries IF list_contains({_FIELDS}, e.field_name)] AS known
    FROM (SELECT DISTINCT ON (request_id) request_id, coalesce(entries, []) AS entries FROM form_requests)
)"""
