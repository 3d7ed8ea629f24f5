"""An exact decision tree in DuckDB SQL, built level by level by evaluating every candidate split of every node."""

from fraudsieve.plans.shared_sql import FEATURE_LIST, FEATURES, USABLE

_MAX_DEPTH = 15


def _tree_level_ctes(depth: int) -> str:
    """Build the CTEs for one tree level.

    Split gain is ``excess^2 / sides``. Gains are ranked exactly, by the integer quotient and then by the remainder
    scaled to sufficient precision.
    """
    return f"""nodes_{depth} AS MATERIALIZED (
    SELECT node_no, count(*) AS n_rows, sum(class_label)::BIGINT AS n_fraud FROM rows_{depth} GROUP BY node_no
), splits_{depth} AS MATERIALIZED (
    SELECT node_no, feature_no, value, (value + next_value) / 2 AS threshold,
        fraud_below * n_rows - below * n_fraud AS excess, below * (n_rows - below) AS sides
    FROM (
        SELECT *, count(*) OVER up::HUGEINT AS below, sum(class_label) OVER up AS fraud_below,
            lead(value) OVER up AS next_value
        FROM (
            SELECT node_no, n_rows, n_fraud, class_label, unnest(x) AS value, generate_subscripts(x, 1) AS feature_no
            FROM rows_{depth} JOIN nodes_{depth} USING (node_no)
            WHERE {depth} < {_MAX_DEPTH} AND n_rows >= 10 AND n_fraud NOT IN (0, n_rows))
        WINDOW up AS (PARTITION BY node_no, feature_no ORDER BY value ROWS UNBOUNDED PRECEDING))
    WHERE value < next_value
    QUALIFY 1 = row_number() OVER (PARTITION BY node_no ORDER BY excess * excess // sides DESC,
        excess * excess % sides * n_rows * n_rows * n_rows * n_rows // sides DESC, feature_no, value)
), rows_{depth + 1} AS MATERIALIZED (
    SELECT 2 * node_no + if(x[feature_no] <= value, 1, 2) AS node_no, x, class_label
    FROM rows_{depth} JOIN splits_{depth} USING (node_no)
)"""


_LEVELS = range(_MAX_DEPTH + 1)
_ALL_NODES = " UNION ALL ".join(
    f"SELECT *, {depth} AS depth FROM nodes_{depth} LEFT JOIN splits_{depth} USING (node_no)"
    for depth in _LEVELS
)
_TREE = f"""{USABLE}, rows_0 AS MATERIALIZED (SELECT 0 AS node_no, [{FEATURE_LIST}] AS x, class_label FROM usable),
{", ".join(map(_tree_level_ctes, _LEVELS))}, tree AS MATERIALIZED (
    SELECT node_no, depth, n_rows, n_fraud, n_fraud / n_rows AS fraud_share, {list(FEATURES)}[feature_no] AS feature,
        threshold
    FROM ({_ALL_NODES})
)"""

DECISION_TREE_NODES = f"WITH {_TREE} SELECT * FROM tree"

DECISION_TREE_RULES = f"""
WITH RECURSIVE {_TREE}, tests AS (
    SELECT 2 * node_no + side AS node_no, feature, threshold, side
    FROM (SELECT *, unnest([1, 2]) AS side FROM tree WHERE feature IS NOT NULL)
    UNION ALL
    SELECT child.node_no, tests.feature, tests.threshold, side
    FROM tests JOIN tree child ON (child.node_no - 1) // 2 = tests.node_no
)
SELECT node_no, tests.feature, max(tests.threshold) FILTER (side = 2) AS above,
    min(tests.threshold) FILTER (side = 1) AS at_most, n_rows, n_fraud, fraud_share,
    n_fraud / (SELECT sum(class_label) FROM usable) AS recall
FROM tree JOIN tests USING (node_no) WHERE tree.feature IS NULL AND fraud_share > 0.5
GROUP BY node_no, tests.feature, n_rows, n_fraud, fraud_share"""
