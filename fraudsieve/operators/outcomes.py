"""Reports of payments' true labels, and the logic to upsert them into the labelled table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from fraudsieve.frames import (
    NARROW_ROW_BYTES,
    broadcast_if_small,
    join_on_groups,
    require_columns,
)
from fraudsieve.functions.values import IS_FRAUD, IS_LEGITIMATE
from fraudsieve.schema import FRAUD, KEY, LABEL, LEGITIMATE
from fraudsieve.storage.scratch import stage

# A payment's latest reported label, from the columns of ``latest_report_aggregates``. Ties resolve to fraud.
OUTCOME_EXPR = (
    f"CASE WHEN last_fraud_at >= coalesce(last_legit_at, last_fraud_at) THEN {FRAUD}"
    f" WHEN last_legit_at IS NOT NULL THEN {LEGITIMATE} END"
)

# Audit columns: the original label, whether a report inserted the row, and the timestamp of the last applied report.
HISTORY_COLUMNS = ("original_label", "inserted", "reported_at")

CHANGE_KIND_EXPR = f"CASE WHEN inserted THEN 'inserted' WHEN {LABEL} <=> original_label THEN 'unchanged' ELSE 'updated' END"


class OutcomeChanges(NamedTuple):
    """The ``rows`` to upsert, the target table's ``untouched`` rows, and the reports that match no payment."""

    rows: DataFrame
    untouched: DataFrame
    unknown_reports: DataFrame


def latest_report_aggregates() -> list[Column]:
    """Return aggregates for the latest report timestamp of each class, unaffected by row order or duplicates."""
    return [
        expr(f"max(if({IS_FRAUD}, reported_at, NULL)) AS last_fraud_at"),
        expr(f"max(if({IS_LEGITIMATE}, reported_at, NULL)) AS last_legit_at"),
    ]


def with_history_columns(labelled: DataFrame) -> DataFrame:
    """Cast the label to double and initialise the history columns for payments with no reports applied."""
    return labelled.withColumn(LABEL, expr(f"double({LABEL})")).selectExpr(
        "*",
        f"{LABEL} AS original_label",
        "false AS inserted",
        "CAST(NULL AS timestamp_ntz) AS reported_at",
    )


def find_changes(
    target: DataFrame, incoming: DataFrame, reports: DataFrame
) -> OutcomeChanges:
    """Compute the updates and inserts needed to apply reports to the target table.

    An existing payment is relabelled unless a later report has already been applied, and a payment found only in
    ``incoming`` is inserted. The upsert is therefore idempotent and independent of report order and batching.
    Actions are planned on ids alone; full rows are joined in only for the payments that change.
    """
    payment_columns = [
        name for name in target.columns if name not in (LABEL, *HISTORY_COLUMNS)
    ]
    require_columns(incoming, payment_columns, "The table of incoming payments")
    actions = stage(_plan_upsert_actions(target, incoming, reports))
    action_counts = dict(actions.groupBy("action").count().collect())

    def filter_by_action(action: str) -> DataFrame:
        rows = actions.filter(col("action") == action).drop("action")
        return broadcast_if_small(rows, action_counts.get(action, 0) * NARROW_ROW_BYTES)

    relabelled = target.drop(LABEL, "reported_at").join(
        filter_by_action("relabel"), KEY
    )
    inserted = (
        incoming.select(*payment_columns)
        .dropDuplicates([KEY])
        .join(filter_by_action("insert"), KEY)
        .selectExpr("*", "double(NULL) AS original_label", "true AS inserted")
    )
    return OutcomeChanges(
        rows=relabelled.unionByName(inserted).select(*target.columns),
        untouched=target.join(filter_by_action("relabel"), KEY, "left_anti").select(
            *target.columns
        ),
        unknown_reports=join_on_groups(
            reports, filter_by_action("set_aside"), [KEY], "left_semi"
        ).distinct(),
    )


def merge(labelled: DataFrame, incoming: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the labelled table with labels updated and reported incoming payments inserted."""
    changes = find_changes(with_history_columns(labelled), incoming, reports)
    return changes.untouched.unionByName(changes.rows).drop(*HISTORY_COLUMNS)


def _plan_upsert_actions(
    target: DataFrame, incoming: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return one row per reported id that requires an ``action``: 'relabel', 'insert' or 'set_aside'."""
    outcomes = (
        reports.groupBy(KEY)
        .agg(*latest_report_aggregates())
        .selectExpr(
            KEY,
            f"double({OUTCOME_EXPR}) AS {LABEL}",
            "greatest(last_fraud_at, last_legit_at) AS reported_at",
        )
    )
    existing = target.selectExpr(
        KEY, "true AS held", "reported_at AS held_since", f"{LABEL} AS held_label"
    )
    incoming_keys = incoming.selectExpr(KEY, "true AS arrived").distinct()
    is_newer = f"reported_at > held_since OR (reported_at = held_since AND {LABEL} > held_label)"
    action_expr = (
        "CASE WHEN held IS NULL AND arrived IS NULL THEN 'set_aside'"
        f" WHEN {LABEL} IS NULL THEN NULL"
        " WHEN held IS NULL THEN 'insert'"
        f" WHEN held_since IS NULL OR {is_newer} THEN 'relabel' END"
    )
    return (
        outcomes.join(existing, KEY, "left")
        .join(incoming_keys, KEY, "left")
        .selectExpr(KEY, LABEL, "reported_at", f"{action_expr} AS action")
        .filter("action IS NOT NULL")
    )
