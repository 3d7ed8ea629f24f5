"""Compute exact per-language counts of frequent words and phrases using counting quotient filters.

Texts are tokenised once, into runs of local term indices. Frequent words get dense ids, which are joined onto the runs.
For each phrase length, every task counts its phrases into small sorted filters, one per shard of the hashed keys,
and the filters are merged per shard. A hot phrase takes only one counter per filter, so it cannot skew the shards.

A phrase cannot be more frequent than its subphrases (Apriori pruning), so an n-gram is counted only if its words are
frequent and both its (n-1)-grams pass a size-bounded bitmap. A saturated bitmap prunes less but never changes a count.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from fraudsieve.errors import InputError
from fraudsieve.llm.corpus import as_lookup, select_columns, stage_with_row_ids
from fraudsieve.llm.kernels import word_streams
from fraudsieve.llm.kernels.arrays import list_array
from fraudsieve.llm.kernels.quotient_filter import (
    KeyLayout,
    QuotientFilter,
    count_keys,
    merge,
)
from fraudsieve.llm.kernels.words import rolling_hashes
from fraudsieve.operators.ordering import with_dense_index
from fraudsieve.storage.scratch import stage

UNKNOWN_LANGUAGE = "und"
# Target number of phrases that a task counts or merges at once.
SHARD_KEYS = 2**21
TERM_BYTES = "octet_length(lang) + octet_length(word)"

# Each shuffle partitions on at most this many additional key bits, so filters stay large regardless of shard count.
_FAN_OUT_BITS = 8
_MAX_BITMAP_BITS = 28
_STREAM_SCHEMA = "n_tokens bigint, tokens binary"
_FILTER_SCHEMA = (
    "shard bigint, source bigint, first_quotient bigint, remainder_bits bigint, occupied binary, run_ends binary,"
    " remainders array<binary>, counters binary, large_counts binary"
)


class PhraseCounts(NamedTuple):
    """Word and phrase counts. ``totals`` has columns lang and n, the total word count for that language.

    ``words`` has columns lang, word, count and word_id. ``phrases`` has columns ids (the word ids) and count.
    """

    totals: DataFrame
    words: DataFrame
    phrases: DataFrame


def count_phrases(
    docs: DataFrame, min_count: int, max_words: int, shard_keys: int = SHARD_KEYS
) -> PhraseCounts:
    """Count words, and phrases of 2 to ``max_words`` words, that occur at least ``min_count`` times in a language."""
    texts = select_columns(docs, "text", "lang").selectExpr(
        "make_valid_utf8(coalesce(string(text), '')) AS text",
        f"make_valid_utf8(coalesce(string(lang), '{UNKNOWN_LANGUAGE}')) AS lang",
    )
    run_schema = f"terms array<struct<lang: string, word: string, count: bigint>>, {_STREAM_SCHEMA}"
    runs = stage_with_row_ids(
        texts.mapInArrow(word_streams.split_into_words, run_schema)
    )
    terms = runs.selectExpr("row_no", "posexplode(terms) AS (term_no, term)").select(
        "row_no", "term_no", "term.*"
    )

    # Aggregate each language's rare words under a null word.
    term_counts = terms.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    grouped = term_counts.groupBy(
        "lang", expr(f"if(count >= {min_count}, word, NULL) AS word")
    )
    word_counts = stage(grouped.agg(F.sum("count").alias("count")))
    frequent_words = word_counts.filter("word IS NOT NULL")
    n_words, n_occurrences = frequent_words.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    if n_words > word_streams.MAX_WORD_ID:
        raise InputError(
            f"{n_words:,} words occur {min_count} times or more; raise the minimum count."
        )
    indexed_words = with_dense_index(
        frequent_words, "struct(lang, word)", n_words, "word_no"
    )
    words = stage(
        indexed_words.selectExpr("lang", "word", "count", "int(word_no + 1) AS word_id")
    )

    streams = _with_word_ids(runs, terms, words)
    n_shards = max(
        ceil(n_occurrences / shard_keys),
        2 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    ngram_counts = []
    for size in range(2, max_words + 1):
        layout = KeyLayout(size, max(n_words.bit_length(), 1))
        bitmap = _broadcast_phrase_bitmap(ngram_counts[-1]) if ngram_counts else None
        filters = _build_sharded_filters(
            streams, layout, bitmap, (n_shards - 1).bit_length(), shard_keys
        )
        ngram_counts.append(
            stage(_extract_frequent_phrases(filters, layout, min_count))
        )
        if bitmap:
            bitmap.destroy()
    totals = word_counts.groupBy("lang").agg(F.sum("count").alias("n"))
    return PhraseCounts(
        totals, words, reduce(DataFrame.union, ngram_counts).drop("digest")
    )


def _with_word_ids(runs: DataFrame, terms: DataFrame, words: DataFrame) -> DataFrame:
    """Re-encode runs with word ids. Terms are distinct per run, which avoids hot join keys and bounds group sizes."""
    matched_terms = terms.join(as_lookup(words, TERM_BYTES), ["lang", "word"])
    id_mappings = matched_terms.groupBy("row_no").agg(
        expr("collect_list(shiftleft(bigint(term_no), 32) + word_id) AS known")
    )
    joined = runs.drop("terms").join(id_mappings.hint("merge"), "row_no")
    return stage(
        joined.mapInArrow(word_streams.renumber, f"row_no bigint, {_STREAM_SCHEMA}")
    )


def _broadcast_phrase_bitmap(phrases: DataFrame) -> Broadcast:
    """Broadcast a bitmap indexed by digest prefix, sized at about 32 bits per phrase and capped at 32 MB."""
    n_bits = min((32 * phrases.count() + 63).bit_length(), _MAX_BITMAP_BITS)
    bit_positions = phrases.selectExpr(
        f"shiftrightunsigned(digest, {64 - n_bits}) AS place"
    )
    bitmasks = (
        bit_positions.groupBy(expr("int(place DIV 64)"))
        .agg(expr("bit_or(shiftleft(1L, int(place % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(2**n_bits // 64, "<i8")
    bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _build_sharded_filters(
    streams: DataFrame,
    layout: KeyLayout,
    bitmap: Broadcast | None,
    shard_bits: int,
    shard_keys: int,
) -> DataFrame:
    """Build filters that each belong to one shard. With many shards, merge and reshard them over several shuffles."""
    current_bits = min(shard_bits, _FAN_OUT_BITS)
    count_batches = partial(
        _count_into_filters,
        layout=layout,
        bitmap=bitmap,
        shard_bits=current_bits,
        max_keys=shard_keys,
    )
    filters = streams.withColumn("source", xxhash64("row_no")).mapInArrow(
        count_batches, _FILTER_SCHEMA
    )
    while current_bits < shard_bits:
        # A shard is still too large for one task, so merge its filters in groups bucketed by source.
        bucketed = filters.withColumn(
            "source", pmod("source", lit(2 ** (shard_bits - current_bits)))
        )
        current_bits = min(shard_bits, current_bits + _FAN_OUT_BITS)
        filters = _merge_and_reshard(bucketed, layout, current_bits)
    return filters


def _merge_and_reshard(
    filters: DataFrame, layout: KeyLayout, shard_bits: int
) -> DataFrame:
    def reshard_group(group: pa.Table) -> pa.Table:
        return pa.table(
            _serialize_shard_filters(
                layout, *_merge_filters(group), shard_bits, group["source"][0].as_py()
            )
        )

    return filters.groupBy("shard", "source").applyInArrow(
        reshard_group, _FILTER_SCHEMA
    )


def _extract_frequent_phrases(
    filters: DataFrame, layout: KeyLayout, min_count: int
) -> DataFrame:
    def extract_from_shard(shard: pa.Table) -> pa.Table:
        keys, counts = _merge_filters(shard)
        ids = layout.unpack(keys[:, counts >= min_count]).T.ravel()
        size = layout.n_words
        columns = {
            "ids": list_array(ids.astype(np.int32), np.arange(0, len(ids) + 1, size)),
            "count": counts[counts >= min_count],
            "digest": rolling_hashes(ids, size)[::size].view(np.int64),
        }
        return pa.table(columns)

    return filters.groupBy("shard").applyInArrow(
        extract_from_shard, "ids array<int>, count bigint, digest bigint"
    )


def _count_into_filters(
    batches: Iterator[pa.RecordBatch],
    layout: KeyLayout,
    bitmap: Broadcast | None,
    shard_bits: int,
    max_keys: int,
) -> Iterator[pa.RecordBatch]:
    key_buffer, n_buffered = [], 0
    for batch in batches:
        for source, (ids, is_segment_start) in zip(
            batch["source"].to_pylist(), word_streams.read_tokens(batch)
        ):
            starts = _find_phrase_starts(
                ids, is_segment_start, layout.n_words, bitmap and bitmap.value
            )
            key_buffer.append(
                layout.pack(
                    np.array([ids[offset:][starts] for offset in range(layout.n_words)])
                )
            )
            n_buffered += len(starts)
            if n_buffered >= max_keys:
                yield _serialize_shard_filters(
                    layout, *count_keys(np.hstack(key_buffer)), shard_bits, source
                )
                key_buffer, n_buffered = [], 0
    if n_buffered:
        yield _serialize_shard_filters(
            layout, *count_keys(np.hstack(key_buffer)), shard_bits, source
        )


def _find_phrase_starts(
    ids: np.ndarray, is_segment_start: np.ndarray, size: int, bitmap: np.ndarray | None
) -> np.ndarray:
    """Return offsets of ``size`` consecutive frequent words in one segment whose (n-1)-grams may both be frequent."""
    is_candidate = is_valid_bigram = (
        (ids[:-1] > 0) & (ids[1:] > 0) & ~is_segment_start[1:]
    )
    for offset in range(1, size - 1):
        is_candidate = is_candidate[:-1] & is_valid_bigram[offset:]
    if bitmap is not None:
        bit_positions = (
            rolling_hashes(ids, size - 1) >> 65 - (8 * len(bitmap)).bit_length()
        ).view(np.int64)
        is_in_bitmap = (
            bitmap[bit_positions >> 3] >> (bit_positions.astype(np.uint8) & 7) & 1
        ).view(bool)
        is_candidate = is_candidate & is_in_bitmap[:-1] & is_in_bitmap[1:]
    return np.flatnonzero(is_candidate)


def _serialize_shard_filters(
    layout: KeyLayout,
    keys: np.ndarray,
    counts: np.ndarray,
    shard_bits: int,
    source: int,
) -> pa.RecordBatch:
    """Build and serialise one filter per shard, using the leading bits of each key as its shard id."""
    shards = keys[0] >> max(layout.widths[0] - shard_bits, 0)
    bounds = [0, *(np.flatnonzero(shards[1:] != shards[:-1]) + 1), len(shards)]
    rows = []
    for shard_slice in map(slice, bounds, bounds[1:]):
        shard_filter = QuotientFilter.build(
            layout, keys[:, shard_slice], counts[shard_slice]
        )
        rows.append(
            {
                "shard": int(shards[shard_slice.start]),
                "source": source,
                **shard_filter._asdict(),
            }
        )
    return pa.RecordBatch.from_pylist(rows)


def _merge_filters(filters: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return merge(
        map(
            QuotientFilter,
            *(filters[name].to_pylist() for name in QuotientFilter._fields),
        )
    )
