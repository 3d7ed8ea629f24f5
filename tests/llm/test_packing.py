from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from fraudsieve.errors import InputError
from fraudsieve.llm.jobs import default_tokenizer_file
from fraudsieve.llm.packing import assemble_sequences, tokenize_and_split, pack
from tests.llm.support import (
    assert_contiguous_packing,
    make_documents_df,
    make_edge_case_rows,
    prose,
)


def test_packed_sequences_preserve_document_tokens(spark):
    rows = [
        *((n, prose(n, 3 * n)) for n in range(150)),
        (200, " a" * 1_023),
        (201, " a" * 1_024),
        *make_edge_case_rows(),
    ]
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(
            range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)
        ):
            start = max(end - 1024, 0)
            expected[
                doc_id,
                chunk_index,
                start,
                end - start,
                np.array(ids[start:end], "<u4").tobytes(),
            ] += 1

    packed_df = pack(
        tokenize_and_split(make_documents_df(spark, rows), default_tokenizer_file())
    )
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert Counter(row[:5] for row in packed_rows) == expected
    assert_contiguous_packing(packed_df.drop("ids").toPandas(), max_waste=0.01)
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, as_if_large):
    chunks_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 2 = 0, 50, id % 97 + 1) AS length"
    )
    baseline, repartitioned = (
        pack(df.selectExpr("*", "'mine' AS rank", "'stale' AS offset"), capacity=100)
        .toPandas()
        .sort_values("doc_id")
        for df in (chunks_df, chunks_df.repartition(3))
    )
    assert_contiguous_packing(baseline, capacity=100, max_waste=0.01)
    assert (
        baseline.values.tolist() == repartitioned.values.tolist()
        and set(baseline["rank"]) == {"mine"}
        and len(baseline) == 60_000
    )


@pytest.mark.parametrize("length", ["0", "1025", "NULL"])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(InputError, match="1 to 1024"):
        pack(
            spark.range(1).selectExpr(
                "id AS doc_id", "0 AS piece", f"int({length}) AS length"
            )
        )
