"""DuckDB SQL equivalents of the ingestion jobs."""

from fraudsieve.plans.shared_sql import (
    FEATURE_LIST,
    FINITE_AMOUNT,
    INCOMING,
    OUTCOMES,
    UPLOADS,
    box_stats,
    histogram,
)

_AMOUNTS = "amounts AS (SELECT file_id, class_label, amount FROM kept WHERE amount IS NOT NULL)"

CSV_INGEST = f"WITH {UPLOADS} SELECT * EXCLUDE numbers FROM kept"

_VERSIONS = """versions AS (
    SELECT file_id, file_name, row_number() OVER in_order::INT AS version_no,
        lead(file_id) OVER in_order IS NULL AS is_current, lag(file_id) OVER in_order AS earlier_id
    FROM csv_files WINDOW in_order AS (PARTITION BY file_name ORDER BY uploaded_at, file_id)
)"""

CSV_REUPLOAD = f"""
WITH {UPLOADS}, {_VERSIONS}
SELECT line_id, file_id, file_name, version_no, coalesce(reason, 'loaded') AS status, {FEATURE_LIST}, class_label
FROM lines JOIN versions USING (file_id) LEFT JOIN kept USING (line_id, file_id) WHERE is_current"""

UPLOAD_VERSION_CHANGES = f"""
WITH {UPLOADS}, {_VERSIONS},
own AS (SELECT file_id, line_text FROM lines),
earlier AS (SELECT v.file_id, line_text FROM versions v JOIN lines ON lines.file_id = earlier_id)
SELECT * EXCLUDE earlier_id, (SELECT count(*) FROM own WHERE file_id = v.file_id) AS n_lines,
    (SELECT count(*) FROM (FROM own EXCEPT ALL FROM earlier) WHERE file_id = v.file_id) AS n_added,
    (SELECT count(*) FROM (FROM earlier EXCEPT ALL FROM own) WHERE file_id = v.file_id) AS n_removed
FROM versions v"""

CSV_REJECTS = f"WITH {UPLOADS} SELECT line_id, file_id, line_text, reason FROM lines WHERE reason IS NOT NULL"

UPLOAD_OVERVIEW = f"""
WITH {UPLOADS}
SELECT file_id, h.accepted, CASE WHEN h.accepted THEN len(h.names)::INT END AS n_columns,
    count(line_id) FILTER (reason IS NULL) AS n_rows, count(reason) AS n_rejected,
    count(*) FILTER (reason IS NULL AND label = 0) AS n_legit,
    count(*) FILTER (reason IS NULL AND label = 1) AS n_fraud,
    100 * n_fraud / nullif(n_rows, 0) AS fraud_pct,
    coalesce(sum(n_missing) FILTER (reason IS NULL), 0)::BIGINT AS missing_cells
FROM headers h LEFT JOIN lines USING (file_id) GROUP BY file_id, h.accepted, h.names"""

UPLOAD_COLUMN_PROFILE = f"""
WITH {UPLOADS}
SELECT file_id, column_no::INT AS column_no, column_name, column_name != 'Class' AS is_feature,
    count(x) AS n_values, count(line_id) - count(x) AS n_missing, min(x) AS min_value, max(x) AS max_value
FROM (
    SELECT file_id, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
    FROM headers WHERE accepted
) LEFT JOIN (
    SELECT file_id, line_id, unnest(numbers) AS x, generate_subscripts(numbers, 1) AS column_no FROM kept
) USING (file_id, column_no)
GROUP BY file_id, column_no, column_name"""

UPLOAD_PREVIEW = f"""
WITH {UPLOADS}, shown AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_id)::INT AS row_no
    FROM lines WHERE reason IS NULL QUALIFY row_no <= 20
)
SELECT file_id, row_no, line_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name,
    unnest(numbers) AS value
FROM shown"""

UPLOAD_AMOUNT_DESCRIBE = f"""
WITH {UPLOADS}, {_AMOUNTS}
SELECT file_id, class_label, count(*) AS n, avg(amount) AS mean, stddev_samp(amount) AS std,
    min(amount) AS min_amount, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
    quantile_cont(amount, 0.75) AS q3, max(amount) AS max_amount
FROM amounts GROUP BY file_id, class_label"""

UPLOAD_AMOUNT_BOX_STATS = (
    f"WITH {UPLOADS}, {_AMOUNTS}, {box_stats('file_id, class_label')}"
)

UPLOAD_AMOUNT_HISTOGRAM = (
    f"WITH {UPLOADS}, {_AMOUNTS}, {histogram('file_id, class_label')}"
)

OUTCOME_UPSERT = f"""
WITH {INCOMING}, {OUTCOMES}
SELECT txn_id, bank_id, {FINITE_AMOUNT} AS amount,
    coalesce(outcome, CASE WHEN t.class_label IN (0, 1) THEN t.class_label::INT END) AS class_label,
    CASE WHEN outcome IS NULL OR outcome = t.class_label THEN 'unchanged' ELSE 'updated' END AS change_kind
FROM card_txns t LEFT JOIN outcomes USING (txn_id)
UNION ALL
SELECT txn_id, bank_id, {FINITE_AMOUNT}, outcome, 'inserted'
FROM incoming JOIN outcomes USING (txn_id) ANTI JOIN card_txns USING (txn_id)"""
