"""Document table helpers and the edge-case handling shared by all operators.

* Only ``doc_id`` (an integer) and ``text`` are read. Other columns may have any names, including duplicates
  or names of result columns. Operators that return documents pass these columns through unchanged.
* Null text is treated as empty, and invalid UTF-8 as U+FFFD. Texts are never truncated.
* Ids may be null or duplicated. Every input row is a document and produces one result row.
* Empty input produces an empty result with the usual schema.
"""

import string
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    translate,
    when,
    xxhash64,
)

from fraudsieve.frames import NARROW_ROW_BYTES, broadcast_if_small, require_columns
from fraudsieve.session import default_settings
from fraudsieve.storage.scratch import stage

# Matches a word in lowercased text: a run of digits, letters and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Spark's default is 64 MB. Several copies of a batch exist outside the JVM heap, and workers retain that memory.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**20)}


class Corpus:
    """Documents with their original columns renamed by position to avoid collisions with intermediate columns.

    ``texts`` has a non-null ``text`` and ``doc``, a struct of the id and a text hash. ``doc`` is the join key for
    results, because ids alone may not be unique. ``rows`` also includes the renamed original columns.
    """

    def __init__(self, docs: DataFrame):
        self._docs = docs
        text = make_valid_utf8(coalesce(self.column("text").cast("string"), lit("")))
        doc_key = struct(
            self.column("doc_id").cast("long").alias("doc_id"),
            xxhash64("text").alias("text_hash"),
        )
        self.rows = (
            _rename_columns_by_position(docs)
            .withColumn("text", text)
            .withColumn("doc", doc_key)
        )
        self.texts = self.rows.select("doc", "text")

    def column(self, name: str) -> Column:
        """Resolve an original column name to its renamed column in ``rows``."""
        return col(f"own_{_find_column_index(self._docs, name)}")

    def restore(self, df: DataFrame, text: Column | None = None) -> DataFrame:
        """Restore the original document columns on a DataFrame derived from ``self.rows``.

        A non-null ``text`` replaces the original text and updates the integer ``n_chars`` column, if there is one.
        """
        columns = [
            col(f"own_{position}") for position in range(len(self._docs.columns))
        ]
        if text is not None:
            df = df.withColumn("new_text", text)
            columns[_find_column_index(self._docs, "text")] = coalesce(
                "new_text", self.column("text")
            )
            for position, (name, dtype) in enumerate(self._docs.dtypes):
                if name == "n_chars" and dtype in ("int", "bigint"):
                    columns[position] = coalesce(length("new_text"), columns[position])
        return df.select(*columns).toDF(*self._docs.columns)

    def without(self, excluded_docs: DataFrame) -> DataFrame:
        """Return the documents whose ``doc`` key is not in the staged table ``excluded_docs``."""
        return self.restore(
            self.rows.join(as_lookup(excluded_docs.select("doc")), "doc", "anti")
        )


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the named columns, even if ``df`` has duplicate or ambiguous column names."""
    return _rename_columns_by_position(df).select(
        *(col(f"own_{_find_column_index(df, name)}").alias(name) for name in names)
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent to ``translate`` but much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def extract_words(text: Column) -> Column:
    return regexp_extract_all(lower_ascii(text), lit(WORD), 0)


def in_small_batches[**Arguments, Result](
    step: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Limit Arrow batches to 1 MB while the decorated step runs, unless the session sets its own limit."""

    @wraps(step)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        df = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        )
        with default_settings(df.sparkSession, _BATCH_SETTINGS):
            return step(*args, **kwargs)

    return wrapper


def stage_with_row_ids(df: DataFrame) -> DataFrame:
    """Stage ``df`` with a unique ``row_no`` per row. Materializing the ids keeps them stable across recomputation."""
    return stage(df.withColumn("row_no", monotonically_increasing_id()))


def as_lookup(staged_df: DataFrame, extra_bytes: str = "0") -> DataFrame:
    """Estimate a table's size and broadcast it if small. ``extra_bytes`` is SQL for a row's array and string size."""
    (n_bytes,) = staged_df.selectExpr(
        f"coalesce(sum({NARROW_ROW_BYTES}L + {extra_bytes}), 0)"
    ).first()
    return broadcast_if_small(staged_df, n_bytes)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deterministic_uniform(*keys: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the keys."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"own_{position}" for position in range(len(df.columns))))


def _find_column_index(df: DataFrame, name: str) -> int:
    """Return the index of the first column with this name, falling back to lowercased names if none matches exactly."""
    require_columns(df, [name], "The table")
    names = (
        df.columns if name in df.columns else [column.lower() for column in df.columns]
    )
    return names.index(name)
