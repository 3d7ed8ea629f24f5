"""Deduplication of redelivered stream records. Rows with the same key must be identical."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Unlike the batch version, streaming ``dropDuplicates`` does no partial aggregation before its shuffle. Without
    local deduplication first, a burst of redeliveries of one row would all go to one task and cause skew.
    """
    return deduplicate_within_batches(stream_df, keys).dropDuplicates(keys)


def deduplicate_within_batches(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key in each Arrow batch. This needs no shuffle and no state."""

    # A nested function is serialized with its tasks, so executors don't need the package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )["row_min"]
            yield batch.take(first_indices.combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)
