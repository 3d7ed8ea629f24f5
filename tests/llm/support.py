"""Small test corpora. All texts, including any PII in them, are synthetic."""

import random
import re
import string
from collections import Counter

from fraudsieve.frames import create_small_dataframe
from fraudsieve.llm.corpus import WORD

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row_no",
    "own_0",
    "Text",
    "kept",
    "score",
    "digest",
    "spans",
    "lines",
    "a.b",
    "twice",
    "twice",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ko mi ra tu len sor vi da é pe nu gar to shi fa".split()
_SHORT_WORDS = "the of and to it is a in".split()


def lower_ascii(text):
    return (text or "").translate(_LOWER)


def words_in(text):
    return re.findall(WORD, lower_ascii(text))


def generate_words(seed, count):
    rng = random.Random(seed)
    return [
        (
            rng.choice(_SHORT_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def prose(seed, n_words=80):
    words = generate_words(seed, n_words)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def make_edge_case_rows():
    """Return rows covering null and duplicate ids, duplicate rows, and null, empty, wordless or very long texts."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \n\t!?\n"),
        (-4, prose("long", 90_000)),
        (-5, "x" * 200_000),
        (-6, "İstanbul K ÉÉ\x00😀 中文"),
        (None, prose("no id")),
        (None, prose("no id either")),
        (None, None),
        (-7, prose("one id")),
        (-7, prose("same id")),
        *[(-8, prose("repeated row"))] * 2,
        (2**63 - 1, "end"),
    ]


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame of (doc_id, text) rows, plus extra columns with conflicting names."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    extra_exprs = (f"'extra {i}' AS c{i}" for i in range(len(CONFLICTING_COLUMNS)))
    return df.selectExpr(*extra_exprs, "*").toDF(*CONFLICTING_COLUMNS, "doc_id", "text")


def collect_document_rows(df):
    """Collect (doc_id, text) rows as a multiset, asserting that the ``make_documents_df`` columns are preserved."""
    assert df.columns == [*CONFLICTING_COLUMNS, "doc_id", "text"]
    rows = df.collect()
    assert all(
        row[:-2] == tuple(f"extra {i}" for i in range(len(CONFLICTING_COLUMNS)))
        for row in rows
    )
    return Counter(row[-2:] for row in rows)


def collect_multiset(df, *columns):
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def assert_contiguous_packing(packed_pdf, max_waste, capacity=1024):
    """Assert that pieces in a pandas DataFrame are contiguous, in nearly full sequences numbered from 0."""
    packed_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = packed_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - packed_pdf.length == packed_pdf.offset
    ).all() and end_offsets.max() <= capacity
    assert packed_pdf.sequence_id.max() + 1 == packed_pdf.sequence_id.nunique()
    assert (
        packed_pdf.sequence_id.nunique()
        <= (1 + max_waste) * packed_pdf.length.sum() / capacity + 1
    )
