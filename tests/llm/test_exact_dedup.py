import hashlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from fraudsieve.errors import StorageError
from fraudsieve.llm.exact_dedup import Snapshot, deduplicate, find_copies
from tests.llm.support import (
    collect_multiset,
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
)

ROWS = [
    *((n, ["Same", "SAME", "same ", "É", "é", f"own {n}"][n % 6]) for n in range(60)),
    (None, "same"),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    snapshot_dir = str(tmp_path_factory.mktemp("snapshots") / "it's the first")
    Snapshot.seal(
        spark.range(20_000).selectExpr("id AS doc_id", "'Text ' || id AS text"),
        snapshot_dir,
        shard_keys=1_500,
    )
    return Snapshot.open(spark, snapshot_dir)


@pytest.mark.parametrize("n_batches", [1, 3])
def test_keeps_largest_id_regardless_of_batch_count(spark, as_if_large, n_batches):
    ids_by_digest = defaultdict(list)
    expected = Counter()
    for doc_id, text in ROWS:
        ids_by_digest[hashlib.sha256(lower_ascii(text).encode()).digest()].append(
            doc_id
        )
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is None, -(doc_id or 0)))
        expected.update(
            (doc_id, digest, ids[0], rank == 0, len(ids))
            for rank, doc_id in enumerate(ids)
        )
    assert (
        collect_multiset(deduplicate(make_documents_df(spark, ROWS), n_batches))
        == expected
    )


def test_prefers_oldest_snapshot_and_groups_new_duplicates(spark, snapshot, tmp_path):
    newer_snapshot = Snapshot.seal(
        make_documents_df(spark, [(50_000, "text 7"), (50_001, "later")]),
        f"{tmp_path}/second",
    )
    batch_df = make_documents_df(
        spark,
        [
            (90_000, "TEXT 7"),
            (90_001, "text 7"),
            (90_002, "Later"),
            (1, "new"),
            (2, "NEW"),
        ],
    )
    assert sorted(
        find_copies(batch_df, [snapshot, newer_snapshot]).drop("digest").collect()
    ) == [
        (1, 2, False),
        (2, 2, True),
        (90_000, 7, False),
        (90_001, 7, False),
        (90_002, 50_001, False),
    ]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("snapshot")
    ]
    with pytest.raises(StorageError, match="never changed"):
        Snapshot.seal(batch_df, f"{tmp_path}/second")


def test_filters_have_no_false_negatives_and_few_false_positives(spark, snapshot):
    digests_df = spark.range(10_000, 110_000).selectExpr(
        "id", "unhex(sha2('text ' || id, 256)) AS digest"
    )
    candidates_df = snapshot.screen(digests_df, 100_000, shard_keys=3_000)
    n_true_positives, n_false_positives = candidates_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert (
        snapshot.n_shards == 14
        and n_true_positives == 10_000
        and n_false_positives < 10
    )


def test_hash_collision_is_not_treated_as_duplicate(spark, snapshot):
    # Simulate hash collisions by replacing the snapshot's texts while keeping their digests.
    colliding_snapshot = replace(
        snapshot, entries=snapshot.entries.withColumn("text", lit("another text"))
    )
    assert (
        find_copies(
            make_documents_df(spark, [(90_000, "text 7")]), [colliding_snapshot]
        )
        .first()
        .kept
    )


def test_join_does_not_shuffle_snapshot(spark, snapshot, as_if_large, capsys):
    snapshot.entries.join(
        spark.range(5).selectExpr("binary(string(id)) AS digest"), "digest"
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
