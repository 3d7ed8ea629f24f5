"""Tokenise documents and pack them into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split. The bin-packing plan is computed once for the whole corpus, using only
the histogram of piece lengths: large lengths are rounded up within equal-frequency groups, the best mix of
configurations is found for the rounded sizes, the actual lengths are substituted back, and small pieces are placed by
best fit. The n-th piece of each length is then assigned to the plan's n-th slot of that length.

A null or empty text produces a piece containing only the EOS token. Duplicate rows are packed separately. Pieces of
equal length are ordered by a hash of their document id and piece number. See ``corpus`` for other edge cases.
"""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from fraudsieve.errors import InputError
from fraudsieve.frames import (
    NARROW_ROW_BYTES,
    broadcast_if_small,
    join_on_groups,
    require_columns,
    create_small_dataframe,
)
from fraudsieve.llm.corpus import (
    Corpus,
    as_lookup,
    in_small_batches,
    shuffle_partitions,
)
from fraudsieve.llm.kernels.arrays import (
    binary_array,
    sizes_to_bounds,
    split_batches,
    spread,
)
from fraudsieve.llm.kernels.packing_plan import PackingLayout, plan_packing
from fraudsieve.llm.kernels.tokens import ID_TYPE, BatchEncoder
from fraudsieve.storage.scratch import stage

MAX_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2

# Bytes of text to tokenise per batch.
_ENCODE_BATCH_BYTES = 4 * 2**20
_SLICES_PER_PARTITION = 8
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, times long, first_sequence long, first_offset long"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Encode each text, append ``end_id``, and split into pieces of ``capacity`` tokens; only the first may be shorter.

    Returns one row per piece: ``doc_id``, zero-based ``piece``, ``start`` offset in the document, ``length``, and
    ``ids`` as little-endian uint32. ``tokenizer_file`` is a ``tokenizers`` JSON file, needed only on the driver.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    tokenize_batches = partial(
        _tokenize_and_split_batches,
        definition=tokenizer_json,
        capacity=capacity,
        end_id=end_id,
    )
    return (
        Corpus(docs)
        .texts.select("doc.doc_id", "text")
        .mapInArrow(tokenize_batches, _PIECE_SCHEMA)
    )


@in_small_batches
def pack(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    n_groups: int = 256,
    small_share: float = 0.2,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it. Sequences are numbered from 0 and have no gaps.

    Requires ``doc_id``, ``piece`` and ``length``. Other columns are carried through one shuffle, and existing
    ``sequence_id`` or ``offset`` columns are replaced. Pieces of up to ``small_share`` of the capacity count as small.
    """
    require_columns(pieces, ("doc_id", "piece", "length"), "The table of pieces")
    pieces = pieces.drop("sequence_id", "offset")
    rows = stage(
        pieces.selectExpr(
            "struct(*) AS own",
            "bigint(length) AS length",
            "xxhash64(doc_id, piece) AS draw",
        )
    )
    if not rows.filter(
        f"length IS NULL OR length NOT BETWEEN 1 AND {capacity}"
    ).isEmpty():
        raise InputError(f"Pieces must have 1 to {capacity} tokens.")
    histogram = dict(rows.groupBy("length").count().collect())
    layouts = plan_packing(histogram, capacity, n_groups, int(capacity * small_share))

    slots = _build_slot_table(pieces.sparkSession, layouts)
    candidate_slots = _rank_within_length(rows, histogram).join(slots, "length")
    return candidate_slots.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "own.*",
        "first_sequence + (rank - first_rank) DIV times AS sequence_id",
        "first_offset + (rank - first_rank) % times * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``offsets`` and ``doc_ids`` of its pieces."""
    parts = packed_pieces.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    return parts.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, binary(''), (ids, more) -> ids || more) AS ids",
        "parts.offset AS offsets",
        "parts.doc_id AS doc_ids",
    )


def _build_slot_table(
    spark: SparkSession, layouts: Sequence[PackingLayout]
) -> DataFrame:
    """Build a broadcast table mapping each length's rank ranges to sequence ranges, with ``times`` pieces per sequence.

    A plan splits a layout at most three times per length, so capacity bounds the table size regardless of corpus size.
    """
    slots, ranks, first_sequence = [], Counter(), 0
    for layout in layouts:
        offset = 0
        for length, n_pieces in layout.parts:
            slots.append(
                (
                    length,
                    ranks[length],
                    ranks[length] + layout.count * n_pieces,
                    n_pieces,
                    first_sequence,
                    offset,
                )
            )
            ranks[length] += layout.count * n_pieces
            offset += length * n_pieces
        first_sequence += layout.count
    return broadcast(create_small_dataframe(spark, slots, _SLOT_SCHEMA))


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Rank pieces from 0 within each length. Frequent lengths are salted to avoid skew, as most pieces may be full."""
    rows_per_slice = max(
        1,
        sum(histogram.values()) // (_SLICES_PER_PARTITION * shuffle_partitions(pieces)),
    )
    counts = [
        (length, math.ceil(count / rows_per_slice))
        for length, count in histogram.items()
    ]
    slice_counts = create_small_dataframe(
        pieces.sparkSession, counts, "length long, n_slices long"
    )
    salted = pieces.join(
        broadcast_if_small(slice_counts, len(counts) * NARROW_ROW_BYTES), "length"
    ).selectExpr("own", "length", "draw", "pmod(draw, n_slices) AS slice")
    slice_sizes = salted.groupBy("length", "slice").agg(expr("count(*) AS size"))
    offset_expr = (
        "sum(size) OVER (PARTITION BY length ORDER BY slice) - size AS n_before"
    )
    offsets = as_lookup(stage(slice_sizes.selectExpr("length", "slice", offset_expr)))
    rank_expr = "n_before + row_number() OVER (PARTITION BY length, slice ORDER BY draw) - 1 AS rank"
    return join_on_groups(salted, offsets, ["length", "slice"]).selectExpr(
        "own", "length", rank_expr
    )


def _tokenize_and_split_batches(
    batches: Iterable[pa.RecordBatch],
    definition: Broadcast[str],
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for batch in split_batches(batches, _ENCODE_BATCH_BYTES):
        encoder = encoder or BatchEncoder(definition.value)
        ids, bounds = encoder.encode(batch["text"])
        # Python workers are reused, and Arrow's memory pool would otherwise retain freed buffers until they exit.
        pa.default_memory_pool().release_unused()
        ids = np.insert(ids, bounds[1:], end_id)
        sizes = np.diff(bounds) + 1
        rows, piece_numbers = spread(-(-sizes // capacity))
        ends = (sizes[rows] - 1) % capacity + 1 + piece_numbers * capacity
        starts = np.maximum(ends - capacity, 0)
        packed_ids = binary_array(
            ids, sizes_to_bounds(ends - starts) * ID_TYPE.itemsize
        ).cast(pa.binary())
        columns = [
            batch["doc_id"].take(rows),
            piece_numbers.astype(np.int32),
            starts,
            ends - starts,
            packed_ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
