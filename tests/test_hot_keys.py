"""Data skew tests: a hot key must be reduced before any shuffle, or split across partitions after it."""

from fraudsieve.frames import join_on_groups
from fraudsieve.operators.neighbors import nearest_neighbors
from fraudsieve.streaming.repeats import deduplicate_within_batches
from tests.support import settings


def test_redeliveries_are_deduplicated_map_side(spark):
    df = spark.range(200_000, numPartitions=4).selectExpr(
        "if(id % 1000 = 0, id, -1) AS txn_id", "7L AS model_id"
    )
    deduplicated_df = deduplicate_within_batches(df, ["txn_id", "model_id"])
    assert deduplicated_df.distinct().count() == 201
    assert deduplicated_df.filter("txn_id = -1").count() <= 20


def test_heavily_duplicated_points_skip_neighbor_search(spark):
    points_df = spark.range(300_000).selectExpr(
        "id AS txn_id", "array(if(id < 50, id + 100D, 0D), 1D) AS features"
    )
    neighbors_df = nearest_neighbors(points_df).filter("txn_id >= 55")
    assert sorted(
        neighbors_df.groupBy("neighbor_rank", "neighbor_id", "distance")
        .count()
        .collect()
    ) == [(rank, 49 + rank, 0.0, 300_000 - 55) for rank in range(1, 6)]


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    spark, as_if_large, capsys
):
    skewed_df = spark.range(200_000, numPartitions=4).selectExpr(
        "array(if(id % 2 = 0, 0D, id)) AS features", "id"
    )
    lookup_df = (
        spark.range(100)
        .selectExpr("array(double(id)) AS features")
        .groupBy("features")
        .count()
    )
    size_conf_keys = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    with settings(
        spark, {f"spark.sql.adaptive.{key}": "50k" for key in size_conf_keys}
    ):
        joined_df = (
            join_on_groups(skewed_df, lookup_df, ["features"])
            .groupBy("features")
            .max("id")
        )
        assert len(joined_df.collect()) == 51
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
