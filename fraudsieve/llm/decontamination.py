"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each item is split into sliding windows of words, and each window is a set of positional shingles. A passage
that meets the containment threshold must contain one of the window's first few shingles under any ordering. The
shingles are therefore sorted by ascending corpus frequency and only that prefix is joined with the documents:
one shingle per window when an exact match is required. Length and position filters prune pairs in which the
window can't fit, and the remaining candidates are verified word by word.

Documents are not shuffled. Their shingles are pre-filtered with a Bloom filter, and only the few that pass are
joined with the benchmark, which may therefore be of any size.

Text is tokenised with ``corpus.extract_words``. An item without words has no windows. Items with a null id count
towards matched words but are not listed, and a duplicate id is listed once. See ``corpus`` for document edge cases.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    sha2,
)

from fraudsieve.errors import InputError
from fraudsieve.frames import join_on_groups
from fraudsieve.llm.bloom import BroadcastBloomFilter, build_bloom_filter
from fraudsieve.llm.corpus import (
    Corpus,
    as_lookup,
    in_small_batches,
    select_columns,
    stage_with_row_ids,
    extract_words,
)
from fraudsieve.llm.kernels.arrays import list_array, split_batches
from fraudsieve.llm.kernels.words import WordBatch
from fraudsieve.storage.scratch import stage, staged_result

_PROBE_SCHEMA = "n_words long, probes array<struct<token long, position long, context_start long, context string>>"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Thresholds for contamination detection.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches a
    document span of equal length that has at least the fraction ``containment`` of its shingles at the same offsets;
    1 requires an exact match. A document is contaminated if matches cover at least ``min_percent`` of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment: float = 1.0
    min_percent: int = 5

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise InputError(
                "A shingle must fit in a window, and containment must be above 0 and at most 1."
            )


@in_small_batches
@staged_result
def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Find overlaps between documents and ``benchmark`` (``item_id``, ``text``).

    Returns one row per document: ``doc_id``, ``n_words``, the matched ``spans`` (word offsets, end exclusive), their
    word count ``n_hit``, the matched ``items`` as sorted string ids, ``contaminated``, and the key ``doc``.
    """
    texts = Corpus(docs).texts
    windows = stage(_build_benchmark_windows(benchmark, rule))
    prefix_index = _build_prefix_index(texts, windows, rule)
    generate_probes = partial(
        _generate_probes,
        prefixes=build_bloom_filter(prefix_index, "token"),
        sizes=_get_shingle_sizes(prefix_index),
        rule=rule,
    )
    doc_probes = stage_with_row_ids(
        texts.mapInArrow(
            generate_probes, f"{texts.select('doc').schema.toDDL()}, {_PROBE_SCHEMA}"
        )
    )
    occurrences = stage(_find_occurrences(doc_probes, prefix_index))

    item_matches = join_on_groups(
        occurrences.select("row_no", "phrase"),
        as_lookup(windows, "length(phrase)"),
        ["phrase"],
    )
    items_per_doc = item_matches.groupBy("row_no").agg(
        expr("sort_array(collect_set(item_id)) AS items")
    )
    overlaps = stage(_merge_occurrence_spans(occurrences).join(items_per_doc, "row_no"))
    return doc_probes.join(
        as_lookup(overlaps, "40L * (size(spans) + size(items))"), "row_no", "left"
    ).selectExpr(
        "doc.doc_id",
        "n_words",
        "coalesce(spans, array()) AS spans",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(items, array()) AS items",
        f"coalesce(100 * n_hit >= {rule.min_percent} * n_words, false) AS contaminated",
        "doc",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the uncontaminated documents with all their columns."""
    return Corpus(docs).without(
        find_overlaps(docs, benchmark, rule).filter("contaminated")
    )


def without_quotations(
    passages: DataFrame,
    benchmark: DataFrame,
    rule: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows of ``passages`` whose ``text`` contains a complete benchmark window. Null texts are kept.

    Every word position of every passage is joined, so this suits small subsets of a corpus, such as its repeated lines.
    """
    phrases = stage(_build_benchmark_windows(benchmark, rule).select("phrase"))
    widths = [
        width
        for (width,) in phrases.selectExpr("size(split(phrase, ' '))")
        .distinct()
        .collect()
    ]
    digest = sha2(passages["text"], 256)
    tokenised = passages.select(
        digest.alias("quoting"), extract_words(make_valid_utf8("text")).alias("words")
    )
    with_widths = tokenised.withColumn("width", explode(lit(widths or [1]))).filter(
        "size(words) >= width"
    )
    ngrams_sql = "transform(sequence(1, size(words) - width + 1), start -> array_join(slice(words, start, width), ' '))"
    ngrams = with_widths.selectExpr("quoting", f"explode({ngrams_sql}) AS phrase")
    matches = stage(
        ngrams.join(as_lookup(phrases, "length(phrase)"), "phrase", "semi").select(
            "quoting"
        )
    )
    return passages.join(as_lookup(matches), digest == matches["quoting"], "anti")


def _build_benchmark_windows(
    benchmark: DataFrame, rule: DecontaminationConfig
) -> DataFrame:
    """Return each item's distinct sliding windows as space-separated ``phrase`` strings."""
    items = select_columns(benchmark, "item_id", "text").select(
        col("item_id").cast("string"),
        extract_words(make_valid_utf8(col("text").cast("string"))).alias("words"),
    )
    starts = expr(
        f"explode(sequence(1, greatest(size(words) - {rule.window_words} + 1, 1)))"
    )
    phrase_sql = f"array_join(slice(words, start, {rule.window_words}), ' ') AS phrase"
    return (
        items.filter("size(words) > 0")
        .withColumn("start", starts)
        .selectExpr("item_id", phrase_sql)
        .distinct()
    )


@staged_result
def _build_prefix_index(
    texts: DataFrame, windows: DataFrame, rule: DecontaminationConfig
) -> DataFrame:
    """Index the k + 1 rarest shingles of each distinct window, where a match may be missing up to k shingles."""
    phrases = (
        windows.select("phrase")
        .distinct()
        .selectExpr(
            "phrase",
            "split(phrase, ' ') AS words",
            "size(words) AS width",
            f"least(width, {rule.shingle_words}) AS size",
            f"int(ceil({rule.containment!r}BD * (width - size + 1))) AS needed",
        )
    )
    token = arrow_udf(_hash_shingles, "long")(
        expr("array_join(slice(words, place + 1, size), ' ')")
    )
    with_offsets = phrases.withColumn(
        "place", expr("explode(sequence(0, width - size))")
    )
    shingles = stage(with_offsets.withColumn("token", token).drop("words"))

    count_tokens = partial(
        _count_tokens,
        wanted=build_bloom_filter(shingles, "token"),
        sizes=_get_shingle_sizes(shingles),
    )
    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "token long, frequency long"
    )
    frequencies = stage(
        partial_counts.groupBy("token").agg(F.sum("frequency").alias("frequency"))
    )
    rank = expr(
        "row_number() OVER (PARTITION BY phrase ORDER BY frequency NULLS FIRST, token, place)"
    )
    ranked = join_on_groups(
        shingles, as_lookup(frequencies), ["token"], "left"
    ).withColumn("rank", rank)
    # Shingles absent from the corpus count towards the prefix length but don't need to be indexed.
    return ranked.filter(
        "rank <= width - size + 2 - needed AND frequency IS NOT NULL"
    ).drop("rank", "frequency")


def _get_shingle_sizes(shingles: DataFrame) -> list[int]:
    """Return the distinct shingle sizes. Only items shorter than the configured size introduce other sizes."""
    return [size for (size,) in shingles.select("size").distinct().collect()] or [1]


def _find_occurrences(doc_probes: DataFrame, prefix_index: DataFrame) -> DataFrame:
    probes = doc_probes.selectExpr("row_no", "n_words", "inline(probes)")
    candidates = join_on_groups(
        probes, as_lookup(prefix_index, "length(phrase)"), ["token"]
    )
    in_bounds = candidates.withColumn("start", expr("position - place")).filter(
        "start >= 0 AND start + width <= n_words"
    )
    passage_sql = "slice(split(context, ' +'), int(start - context_start) + 1, width)"
    compared = in_bounds.withColumn(
        "same", expr(f"zip_with({passage_sql}, split(phrase, ' '), (a, b) -> a = b)")
    )
    match_count_sql = "size(filter(sequence(1, size(same) - size + 1), first -> array_min(slice(same, first, size))))"
    return compared.filter(f"{match_count_sql} >= needed").selectExpr(
        "row_no", "phrase", "start", "start + width AS end"
    )


def _merge_occurrence_spans(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent occurrences within each document."""
    window_spec = "PARTITION BY row_no ORDER BY start, end"
    prev_max_end_sql = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_span_ids = occurrences.selectExpr(
        "row_no", "start", "end", f"start > {prev_max_end_sql} AS after_gap"
    ).withColumn("span_no", expr(f"count_if(after_gap) OVER ({window_spec})"))
    spans = with_span_ids.groupBy("row_no", "span_no").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("row_no").agg(
        expr("sort_array(collect_list(struct(start, end))) AS spans"),
        expr("sum(end - start) AS n_hit"),
    )


def _hash_shingles(shingles: pa.Array) -> pa.Array:
    """Hash shingle strings the same way ``WordBatch.shingles`` hashes them within a document."""
    words = WordBatch(shingles)
    tokens = np.zeros(len(shingles), np.uint64)
    for size in set(words.counts.tolist()):
        hashes, bounds = words.shingles(size)
        tokens[words.counts == size] = hashes[bounds[:-1][words.counts == size]]
    return pa.array(tokens.view(np.int64))


def _count_tokens(
    batches: Iterable[pa.RecordBatch],
    wanted: BroadcastBloomFilter,
    sizes: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = WordBatch(batch["text"])
        for size in sizes:
            hashes, _ = words.shingles(size)
            tokens, counts = np.unique(
                hashes[wanted.contains(hashes)], return_counts=True
            )
            yield pa.record_batch({"token": tokens.view(np.int64), "frequency": counts})


def _generate_probes(
    batches: Iterable[pa.RecordBatch],
    prefixes: BroadcastBloomFilter,
    sizes: Sequence[int],
    rule: DecontaminationConfig,
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingles that pass the prefix Bloom filter, with enough context to verify a window."""
    for batch in split_batches(batches):
        words = WordBatch(batch["text"])
        row_indices_by_size, probes = zip(
            *(_generate_probes_for_size(words, size, prefixes, rule) for size in sizes)
        )
        row_indices = np.concatenate(row_indices_by_size)
        order = np.argsort(row_indices, kind="stable")
        probes_per_doc = list_array(
            pa.concat_arrays(probes).take(order),
            np.searchsorted(row_indices[order], range(len(batch) + 1)),
        )
        yield pa.record_batch(
            {"doc": batch["doc"], "n_words": words.counts, "probes": probes_per_doc}
        )


def _generate_probes_for_size(
    words: WordBatch,
    size: int,
    prefixes: BroadcastBloomFilter,
    rule: DecontaminationConfig,
) -> tuple[np.ndarray, pa.Array]:
    hashes, bounds = words.shingles(size)
    hit_indices = np.flatnonzero(prefixes.contains(hashes))
    row_indices = np.searchsorted(bounds, hit_indices, "right") - 1
    positions = hit_indices - bounds[row_indices]
    margin = rule.window_words - size if size == rule.shingle_words else 0
    starts = np.maximum(positions - margin, 0)
    ends = np.minimum(positions + size + margin, words.counts[row_indices])
    contexts = words.strings(
        words.starts[words.bounds[row_indices] + starts],
        words.ends[words.bounds[row_indices] + ends - 1],
    )
    fields = [hashes[hit_indices].view(np.int64), positions, starts, contexts]
    return row_indices, pa.StructArray.from_arrays(
        fields, ["token", "position", "context_start", "context"]
    )
