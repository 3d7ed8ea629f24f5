"""SQL identifiers, literals and validity checks."""

from collections.abc import Iterable, Sequence

from fraudsieve.schema import FRAUD, LABEL, LEGITIMATE, VECTOR

IS_LEGITIMATE = f"{LABEL} = {LEGITIMATE}"
IS_FRAUD = f"{LABEL} = {FRAUD}"
HAS_CLASS = f"{LABEL} IN ({LEGITIMATE}, {FRAUD})"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Return a full-precision double literal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Return a string literal. Braces are escaped because Spark would expand ``${name}`` before parsing."""
    return (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{") + "'"
    )


def is_finite(value: str) -> str:
    """Return true for a finite number, false for NaN and infinities, and null for null.

    One comparison is enough because Spark orders NaN above infinity.
    """
    return f"(abs({value}) < double('inf'))"


def all_finite(values: Iterable[str]) -> str:
    """Return true if every value is finite and false otherwise; never null.

    Zero times a finite number stays zero, while anything else turns the product into NaN or null. This
    generates much less code than checking each value separately, and scans several times faster.
    """
    return f"coalesce({' * '.join(['0D', *values])} = 0, false)"


def all_elements_finite(array: str = VECTOR) -> str:
    """Array version of ``all_finite``. Relies on ``array_contains`` returning null for a null element and no match."""
    return f"coalesce(array_max({array}) < double('inf') AND NOT array_contains({array}, double('-inf')), false)"


def non_finite_columns(names: Sequence[str]) -> str:
    """Return an array of the column names in ``names`` whose value is null, NaN or infinite."""
    value_array = array_of(map(quoted, names))
    name_array = array_of(map(text, names))
    return f"array_compact(zip_with({value_array}, {name_array}, (x, name) -> if({is_finite('x')}, NULL, name)))"


def finite_or_null(value: str) -> str:
    return f"if({is_finite(value)}, {value}, NULL)"


def array_of(values: Iterable[str]) -> str:
    return f"array({', '.join(values)})"


def elements(size: int, array: str = VECTOR) -> list[str]:
    """Return one expression per element of an array of known size."""
    return [f"get({array}, {position})" for position in range(size)]
