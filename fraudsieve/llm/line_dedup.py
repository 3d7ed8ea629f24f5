"""Remove lines that many documents share, such as menus, banners and footers.

One scan fills two Bloom filters, for line hashes seen once and seen twice. A second passes on only the lines in
the twice-seen filter. Those alone are shuffled, as SHA-256 digests, to count their documents exactly and to
choose their first occurrence. A line in a third of all documents is summed within each task beforehand.

Texts are split at line feeds; a null or empty text is one empty line. A line's key is the line without ASCII
white space at its ends and with A-Z lower-cased. Lines with an empty key always stay. Repeated rows each count
as a document and get the same result. See ``corpus`` for other odd rows.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnull,
    length,
    lit,
    octet_length,
    replace,
    split,
    when,
)

from fraudsieve.errors import InputError
from fraudsieve.frames import join_on_groups
from fraudsieve.llm.bloom import (
    MAX_FILTER_BYTES,
    BroadcastBloomFilter,
    filter_of_repeats,
)
from fraudsieve.llm.corpus import Corpus, as_lookup, in_small_batches
from fraudsieve.llm.kernels.arrays import split_batches
from fraudsieve.storage.scratch import stage, staged_result

# Takes a table with the ``text`` of each repeated line, and returns the rows of those that may be removed.
LineFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LineDedupConfig:
    """Lines go if their key is in at least ``min_documents`` documents.

    With ``keep_first``, the first such line of the document with the smallest id stays (null ids come last, and
    a hash of the text breaks ties). ``filter_bytes`` bounds each Bloom filter and never changes the result.
    """

    min_documents: int = 10
    keep_first: bool = False
    filter_bytes: int = MAX_FILTER_BYTES

    def __post_init__(self):
        if self.min_documents < 2:
            raise InputError("A repeated line is in at least 2 documents.")


def deduplicate_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Per document: ``doc_id``, ``n_lines`` before dropping, ``n_dropped`` and the ``text`` that remains."""
    return _with_remaining_text(Corpus(docs), rule).selectExpr(
        "doc.doc_id",
        "bigint(size(lines)) AS n_lines",
        "bigint(coalesce(array_size(dropped), 0)) AS n_dropped",
        "coalesce(remaining, text) AS text",
    )


def drop_repeated_lines(
    docs: DataFrame,
    rule: LineDedupConfig = LineDedupConfig(),
    keep_emptied: bool = True,
    max_share: float = 1.0,
    removable: LineFilter | None = None,
) -> DataFrame:
    """All documents with all their columns, less the repeated lines.

    One that this leaves with nothing but white space stays so, or goes without ``keep_emptied``.

    Two options leave evidence in place for later steps. A document that stays, but would lose more than ``max_share``
    of its characters, is more likely a near copy than a page with a banner, and stays whole. And ``removable`` is shown
    the first occurrence of each repeated line, and spares those that it leaves out in every document.
    """
    if not 0 <= max_share <= 1:
        raise InputError(
            f"A share lies between 0 and 1, so max_share can't be {max_share}."
        )
    corpus = Corpus(docs)
    rows = _with_remaining_text(corpus, rule, removable)
    if not keep_emptied:
        rows = rows.filter(isnull("dropped") | col("remaining").rlike(r"\S"))
    is_trimmed = length("text") - length("remaining") <= max_share * length("text")
    return corpus.restore(rows, text=when(is_trimmed, col("remaining")))


def _with_remaining_text(
    corpus: Corpus, rule: LineDedupConfig, removable: LineFilter | None = None
) -> DataFrame:
    """Add ``lines``, ``dropped`` and ``remaining``. The last two are null where no line goes."""
    dropped = as_lookup(
        _find_lines_to_drop(corpus.texts, rule, removable), "4L * size(dropped)"
    )
    rows = corpus.rows.join(dropped, "doc", "left").withColumn(
        "lines", split("text", "\n")
    )
    staying = expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number])"
    )
    return rows.withColumn("remaining", array_join(staying, "\n"))


@in_small_batches
@staged_result
def _find_lines_to_drop(
    texts: DataFrame, rule: LineDedupConfig, removable: LineFilter | None
) -> DataFrame:
    """The line numbers to drop, for each document that has any."""
    line_feeds = octet_length("text") - octet_length(replace("text", lit("\n")))
    (n_lines,) = texts.select(coalesce(F.sum(line_feeds + 1), lit(0))).first()
    seen_twice = filter_of_repeats(
        texts.select("text"), _hash_lines, n_lines, rule.filter_bytes
    )

    schema = texts.select("doc").schema.toDDL() + ", digest binary, numbers array<int>"
    suspects = stage(
        texts.mapInArrow(
            partial(_find_duplicate_candidates, seen_twice=seen_twice), schema
        )
    )
    counted = suspects.groupBy("digest").agg(
        expr("count(*) AS n_documents"),
        expr("min(struct(doc.doc_id IS NULL, doc)).doc AS first_doc"),
    )
    confirmed = stage(
        counted.filter(col("n_documents") >= rule.min_documents).drop("n_documents")
    )
    if removable:
        confirmed = stage(
            removable(_fetch_first_occurrences(texts, suspects, confirmed)).select(
                confirmed.columns
            )
        )

    spared = lit(rule.keep_first) & expr("doc = first_doc AND number = numbers[0]")
    lines = join_on_groups(suspects, as_lookup(confirmed), ["digest"]).withColumn(
        "number", explode("numbers")
    )
    return (
        lines.filter(~spared).groupBy("doc").agg(collect_set("number").alias("dropped"))
    )


@staged_result
def _fetch_first_occurrences(
    texts: DataFrame, suspects: DataFrame, confirmed: DataFrame
) -> DataFrame:
    """The confirmed lines with their ``text``. Each document is split once, however many of them it holds."""
    firsts = join_on_groups(suspects, as_lookup(confirmed), ["digest"]).filter(
        "doc = first_doc"
    )
    wanted = stage(
        firsts.groupBy("doc").agg(
            expr("collect_set(struct(digest, numbers[0] AS number)) AS wanted")
        )
    )
    holders = texts.join(as_lookup(wanted, "64L * size(wanted)"), "doc").withColumn(
        "lines", split("text", "\n")
    )
    picked = "transform(wanted, line -> struct(line.digest AS digest, get(lines, line.number) AS text))"
    # A generator keeps the split out of the function, where it would be repeated for every line.
    split_once = holders.selectExpr("doc", "wanted", "explode(array(lines)) AS lines")
    return split_once.selectExpr("doc AS first_doc", f"inline({picked})").distinct()


class _LineKeys:
    """The distinct non-empty keys of each text in a batch: their row, digest, 64-bit hash and line numbers."""

    def __init__(self, texts: pa.Array):
        self.rows, self.digests, self.numbers = [], [], []
        for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
            numbers_by_key = defaultdict(list)
            for number, line in enumerate(text.lower().split(b"\n")):
                if key := line.strip():
                    numbers_by_key[key].append(number)
            self.rows += [row] * len(numbers_by_key)
            self.digests += (hashlib.sha256(key).digest() for key in numbers_by_key)
            self.numbers += numbers_by_key.values()
        self.hashes = np.frombuffer(b"".join(self.digests), "<u8")[::4]


def _hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (_LineKeys(batch["text"]).hashes for batch in split_batches(batches))


def _find_duplicate_candidates(
    batches: Iterable[pa.RecordBatch], seen_twice: BroadcastBloomFilter
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        keys = _LineKeys(batch["text"])
        columns = {
            "doc": batch["doc"].take(pa.array(keys.rows, pa.int64())),
            "digest": pa.array(keys.digests, pa.binary()),
            "numbers": pa.array(keys.numbers, pa.list_(pa.int32())),
        }
        yield pa.record_batch(columns).filter(seen_twice.contains(keys.hashes))
