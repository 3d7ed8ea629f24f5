"""Prediction expressions and classification metrics. Fraud is the positive class."""

from fraudsieve.functions.values import double

# A probability must be strictly above this to predict fraud.
DECISION_THRESHOLD = 0.5

# Inclusive lower bounds of the high and medium recall bands.
HIGH_RECALL = 0.8
MEDIUM_RECALL = 0.5


def prediction(score: str, threshold: float = DECISION_THRESHOLD) -> str:
    """Return 1 for a score above the threshold, 0 for one at or below it, and null for a null score."""
    return f"int({score} > {double(threshold)})"


def verdict(predicted: str) -> str:
    """Map a prediction to its class name. A missing prediction maps to REJECTED, never to LEGITIMATE."""
    return f"CASE {predicted} WHEN 1 THEN 'FRAUD' WHEN 0 THEN 'LEGITIMATE' ELSE 'REJECTED' END"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return numerator / denominator, or 0 if the result is undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def percentage(numerator: str, denominator: str) -> str:
    """Return 100 * numerator / denominator, or null if the result is undefined."""
    return f"try_divide(100 * {numerator}, {denominator})"


def accuracy(tp: str = "tp", fp: str = "fp", fn: str = "fn", tn: str = "tn") -> str:
    return safe_divide(f"{tp} + {tn}", f"{tp} + {fp} + {fn} + {tn}")


def precision(tp: str = "tp", fp: str = "fp") -> str:
    return safe_divide(tp, f"{tp} + {fp}")


def recall(tp: str = "tp", fn: str = "fn") -> str:
    return safe_divide(tp, f"{tp} + {fn}")


def f1(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> str:
    return safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}")


def balanced_accuracy(
    tp: str = "tp", fp: str = "fp", fn: str = "fn", tn: str = "tn"
) -> str:
    """Return the mean per-class recall (the ROC AUC of binary predictions), or null if only one class is present."""
    return f"((try_divide({tp}, {tp} + {fn}) + try_divide({tn}, {tn} + {fp})) / 2)"


def recall_band(value: str) -> str:
    return (
        f"CASE WHEN {value} >= {double(HIGH_RECALL)} THEN 'high'"
        f" WHEN {value} >= {double(MEDIUM_RECALL)} THEN 'medium' ELSE 'low' END"
    )
