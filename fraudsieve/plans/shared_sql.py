"""DuckDB SQL fragments shared by the ``*_sql`` modules, over views named after the input tables.

That SQL favours the plainest statement of each result over speed, and shares no logic with the jobs.
"""

FEATURES = (*(f"v{number}" for number in range(1, 29)), "amount")
FEATURE_LIST = ", ".join(FEATURES)
FEATURE_NAMES = f"SELECT unnest({list(FEATURES)}) AS feature, unnest(range(1, 30))::INT AS feature_no"

IS_COMPLETE = (
    f"coalesce({' AND '.join(f'isfinite({name})' for name in FEATURES)}, false)"
)
FINITE_AMOUNT = "CASE WHEN isfinite(amount) THEN amount END"

USABLE = f"""usable AS (
    SELECT * REPLACE (class_label::INT AS class_label)
    FROM card_txns WHERE class_label IN (0, 1) AND {IS_COMPLETE}
)"""

CLASS_BALANCE = """count(*) AS n_rows,
    count(*) FILTER (class_label = 0) AS n_legit,
    count(*) FILTER (class_label = 1) AS n_fraud,
    100 * n_fraud / nullif(n_rows, 0) AS fraud_pct,
    n_legit / nullif(n_fraud, 0) AS imbalance_ratio"""

CASES = """cases AS (
    SELECT s.*, t.class_label::INT AS class_label, t.txn_time, t.amount, (s.score > 0.5)::INT AS prediction
    FROM (SELECT DISTINCT * FROM model_scores) s JOIN card_txns t USING (txn_id)
    WHERE isfinite(s.score) AND s.score BETWEEN 0 AND 1 AND t.class_label IN (0, 1)
)"""

CONFUSION_COUNTS = """count(*) FILTER (class_label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (class_label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (class_label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (class_label = 0 AND prediction = 0) AS tn,
    count(*) AS n,
    coalesce((tp + tn) / nullif(n, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""


def unpivot_features(table: str, *keep: str) -> str:
    """One row per cell of the features: the ``keep`` columns, feature and x."""
    columns = ", ".join(
        [
            *keep,
            f"unnest({list(FEATURES)}) AS feature",
            f"unnest([{FEATURE_LIST}]) AS x",
        ]
    )
    return f"(SELECT {columns} FROM {table})"


def metrics_cte(*groups: str) -> str:
    """Counts, rates and the ROC area of ``cases`` per group; the area by the Mann-Whitney rank sum."""
    columns = "".join(f"{name}, " for name in groups)
    partition = f"PARTITION BY {', '.join(groups)}" if groups else ""
    return f"""measured AS (
    SELECT {columns}{CONFUSION_COUNTS},
        count(DISTINCT score) AS n_thresholds,
        (sum(mid_rank * class_label) - (tp + fn) * (tp + fn + 1) / 2)
            / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
    FROM (SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
          FROM cases WINDOW w AS ({partition} ORDER BY score))
    GROUP BY ({', '.join(groups)})
)"""


def with_log_odds(table: str) -> str:
    """The rows of ``table`` with z under the saved terms, null for an incomplete row."""
    return f"""(
    SELECT t.*, CASE WHEN {IS_COMPLETE} THEN s.z END AS z
    FROM {table} t JOIN (
        SELECT txn_id, sum(weight * (x - center) / spread) AS z
        FROM (FROM {unpivot_features(table, "txn_id")} UNION ALL SELECT txn_id, 'intercept', 1 FROM {table})
        JOIN scorer_terms ON term = feature
        WHERE isfinite(x) GROUP BY txn_id
    ) s USING (txn_id)
)"""


INCOMING = "incoming AS (SELECT DISTINCT * FROM incoming_txns)"

VERDICTS = f"""{INCOMING}, verdicts AS (
    SELECT txn_id, txn_time, received_at, {FINITE_AMOUNT} AS amount, 1 / (1 + exp(-z)) AS probability,
        CASE WHEN z IS NULL THEN 'REJECTED' WHEN z > 0 THEN 'FRAUD' ELSE 'LEGITIMATE' END AS verdict
    FROM {with_log_odds("incoming")}
)"""

OUTCOMES = """outcomes AS (
    SELECT txn_id, class_label::INT AS outcome FROM txn_outcomes WHERE class_label IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY reported_at DESC, class_label DESC) = 1
)"""

SCALER = f"""scaler AS (
    SELECT feature, feature_no, count(x) AS n, (SELECT count(*) FROM card_txns) - count(x) AS n_skipped,
        avg(x) AS mean, stddev_pop(x) AS std, CASE WHEN min(x) < max(x) THEN std ELSE 1 END AS scale,
        min(x) AS low, max(x) AS high
    FROM ({FEATURE_NAMES}) LEFT JOIN (FROM {unpivot_features("card_txns")} WHERE isfinite(x)) USING (feature)
    GROUP BY feature, feature_no
)"""


def _split_csv_line(line: str) -> str:
    pieces = rf"""regexp_extract_all(',' || regexp_replace({line}, '\r$', ''), ',((?:"[^"]*"|[^,])*)', 1)"""
    unquoted = r"""regexp_replace(trim(piece, ' '), '^"(.*)"$', '\1')"""
    return f"""[trim(replace({unquoted}, '""', '"'), ' ') FOR piece IN {pieces}]"""


UPLOADS = rf"""headers AS (
    SELECT file_id, {_split_csv_line("ltrim(header_line, chr(65279))")} AS names,
        coalesce(list_has_all(names, ['Class', 'Amount']) AND list_unique(names) = len(names), false)
            AS accepted
    FROM csv_files
), split_lines AS (
    SELECT *, {_split_csv_line("line_text")} AS cells
    FROM csv_lines LEFT JOIN headers USING (file_id)
    WHERE NOT regexp_full_match(line_text, ' *\r?')
), typed_lines AS (
    SELECT *,
        [CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END FOR cell IN cells]
            AS numbers,
        len([cell FOR cell IN cells IF list_contains(['', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'], cell)])
            AS n_missing
    FROM split_lines
), lines AS (
    SELECT *, numbers[list_position(names, 'Class')] AS label,
        CASE WHEN accepted IS NOT TRUE THEN 'bad_header'
            WHEN len(cells) != len(names) OR list_count(numbers) + n_missing != len(cells) THEN 'malformed'
            WHEN label IS NULL OR label NOT IN (0, 1) THEN 'bad_label' END AS reason
    FROM typed_lines
), kept AS (
    SELECT line_id, file_id, numbers,
        {", ".join(f"numbers[list_position(names, '{name.capitalize()}')] AS {name}" for name in FEATURES)},
        try_cast(label AS INT) AS class_label
    FROM lines WHERE reason IS NULL
)"""


def iqr_fences_cte(groups: str) -> str:
    """The rows of ``amounts`` with their group's quartiles and fences, and the side that they lie beyond."""
    return f"""fenced AS (
    SELECT *,
        CASE WHEN fence_low - amount > 1e-9 THEN 'low' WHEN amount - fence_high > 1e-9 THEN 'high' END AS side
    FROM amounts JOIN (
        SELECT {groups}, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
            quantile_cont(amount, 0.75) AS q3,
            q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
        FROM amounts GROUP BY {groups}
    ) USING ({groups})
)"""


def box_stats(groups: str) -> str:
    return f"""{iqr_fences_cte(groups)}
SELECT {groups}, q1, median, q3, fence_low, fence_high,
    least(q1, min(amount) FILTER (side IS NULL)) AS whisker_low,
    greatest(q3, max(amount) FILTER (side IS NULL)) AS whisker_high,
    count(side) AS n_outliers
FROM fenced GROUP BY {groups}, q1, median, q3, fence_low, fence_high"""


def histogram(groups: str) -> str:
    return f"""ranges AS (
    SELECT {groups}, CASE WHEN min(amount) = max(amount) THEN 0.5 ELSE 0 END AS margin,
        min(amount) - margin AS lo, max(amount) + margin AS hi, (hi - lo) / 50 AS width
    FROM amounts GROUP BY {groups}
), bins AS (
    SELECT {groups}, i::INT AS bin_no, lo + i * width AS bin_low,
        CASE WHEN i = 49 THEN hi ELSE lo + (i + 1) * width END AS bin_high
    FROM (SELECT *, unnest(range(50)) AS i FROM ranges)
)
SELECT {groups}, bin_no, bin_low, bin_high,
    count(*) FILTER (amount >= bin_low AND (amount < bin_high OR bin_no = 49)) AS n
FROM bins JOIN amounts USING ({groups}) GROUP BY {groups}, bin_no, bin_low, bin_high"""
