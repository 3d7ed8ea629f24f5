"""Size, class balance and completeness of a table of labelled payments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from fraudsieve.functions.metrics import percentage
from fraudsieve.functions.values import (
    HAS_CLASS,
    IS_FRAUD,
    IS_LEGITIMATE,
    all_finite,
    array_of,
    finite_or_null,
    quoted,
    text,
)
from fraudsieve.operators.ordering import with_range_slices, running_totals
from fraudsieve.schema import KEY, LABEL


def filter_valid_labels(labelled: DataFrame) -> DataFrame:
    """Keep rows labelled 0 or 1 and cast the label to an integer."""
    return labelled.filter(HAS_CLASS).withColumn(LABEL, expr(f"int({LABEL})"))


def first_rows(payments: DataFrame, columns: Sequence[str], n_rows: int) -> DataFrame:
    """Return the rows with the smallest ids, numbered from 1, with NaN and infinities replaced by null.

    The id column is scanned first, so that predicate pushdown can use Parquet statistics to skip row groups
    when reading the other columns.
    """
    max_id = payments.select(KEY).orderBy(KEY).limit(n_rows).agg(F.max(KEY)).first()[0]
    column_exprs = (
        f"{finite_or_null(name)} AS {name}" for name in map(quoted, columns)
    )
    preview = payments.filter(col(KEY) <= lit(max_id)).orderBy(KEY).limit(n_rows)
    return preview.selectExpr(
        f"row_number() OVER (ORDER BY {KEY}) AS row_no", KEY, *column_exprs
    )


def class_balance(labelled: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Compute n_rows, n_legit, n_fraud, fraud_pct and imbalance_ratio, per group or for the whole table."""
    counts = labelled.groupBy(*group_columns).agg(
        expr("count(*) AS n_rows"),
        expr(f"count_if({IS_LEGITIMATE}) AS n_legit"),
        expr(f"count_if({IS_FRAUD}) AS n_fraud"),
    )
    return counts.selectExpr(
        "*",
        f"{percentage('n_fraud', 'n_rows')} AS fraud_pct",
        "try_divide(n_legit, n_fraud) AS imbalance_ratio",
    )


def label_counts(labelled: DataFrame) -> DataFrame:
    """Return each finite label with its name, count, percentage of all rows and rank by count.

    This report is used to detect a corrupt label column, so it doesn't assume low cardinality.
    """
    counts = labelled.groupBy(
        expr(f"{finite_or_null(f'double({LABEL})')} AS {LABEL}")
    ).agg(expr("count(*) AS n"))
    most_frequent_first = f"struct({LABEL} IS NULL, -n, {LABEL})"
    sliced = with_range_slices(counts, most_frequent_first)
    ranked = running_totals(
        sliced, [], most_frequent_first, {"place": "1", "n_rows": "n"}
    )
    return ranked.filter(f"{LABEL} IS NOT NULL").selectExpr(
        LABEL,
        f"CASE WHEN {IS_LEGITIMATE} THEN 'Legitimate' WHEN {IS_FRAUD} THEN 'Fraud' ELSE 'Other' END"
        " AS class_name",
        "n",
        f"{percentage('n', 'n_rows_total')} AS pct",
        "int(place) AS class_rank",
    )


def count_missing_values(payments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null, NaN and infinite values per column, and total missing values. Infinities don't count as missing."""
    counts_expr = array_of(
        f"struct({text(name)} AS column_name,"
        f" count_if({quoted(name)} IS NULL) AS n_null,"
        f" count_if(isnan({quoted(name)})) AS n_nan,"
        f" count_if(abs({quoted(name)}) = double('inf')) AS n_infinite)"
        for name in columns
    )
    return (
        payments.filter(f"NOT {all_finite(map(quoted, columns))}")
        .selectExpr(f"{counts_expr} AS counts")
        .selectExpr(
            "inline(counts)",
            "aggregate(counts, 0L, (n, c) -> n + c.n_null + c.n_nan) AS total",
        )
        .selectExpr(
            "* EXCEPT (total)",
            "n_null + n_nan AS n_missing",
            "total AS total_missing",
            "total = 0 AS table_complete",
        )
    )
