import pytest
from pyspark.sql import functions as F

from colophon.operators import joins
from colophon.operators.joins import find_hot_keys, join_many, lookup
from colophon.operators.newest import get_latest_records
from tests.builders import make_df, collect_sorted_rows


@pytest.fixture
def shuffled_joins(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")


def test_lookup_spreads_hot_key_across_partitions(spark, shuffled_joins, configure):
    configure("spark.sql.shuffle.partitions", 32)
    skewed_df = spark.range(900_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    joined_df = lookup(skewed_df, spark.range(900_000).toDF("key"), ["key"])
    partition_sizes = [
        size
        for (size,) in collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 900_000
    assert max(partition_sizes) < 900_000 / 12


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert not find_hot_keys(
        spark.range(900_000).selectExpr("id % 1000 AS key"), ["key"]
    ).hashes_by_tasks


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, shuffled_joins, monkeypatch, how):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 2)
    skewed_df = make_df(
        spark,
        "key string, n int",
        [(key, n % 7) for n, key in enumerate(["hot", "lost", None] * 20 + ["a"])],
    )
    lookup_df = make_df(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4), (None, 5)],
    )
    assert find_hot_keys(skewed_df, ["key"]).hashes_by_tasks
    assert collect_sorted_rows(
        lookup(skewed_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


def test_join_many_handles_hot_keys_on_either_or_both_sides(
    spark, shuffled_joins, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 2)
    left_df = make_df(
        spark,
        "a int, key string",
        list(enumerate(["both", "left"] * 15 + ["right", "cold"])),
    )
    right_df = make_df(
        spark,
        "b int, key string",
        list(enumerate(["both", "right"] * 15 + ["left", "cold"])),
    )
    assert collect_sorted_rows(
        join_many(left_df, right_df, ["key"])
    ) == collect_sorted_rows(left_df.join(right_df, "key"))


def test_salted_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        lookup(
            spark.range(100_000).selectExpr("0L AS key"),
            spark.range(1).selectExpr("0 AS key"),
            ["key"],
        )


def test_get_latest_records_keeps_whole_row_and_ranks_nulls_lowest(spark):
    versions = [
        ("a", None, 9, "x"),
        ("a", 1, 1, "y"),
        ("a", 1, 2, None),
        ("b", None, None, "z"),
    ]
    df = make_df(spark, "key string, day int, number int, value string", versions)
    assert collect_sorted_rows(
        get_latest_records(df, ["key"], ["day", "number"], "n")
    ) == [("a", 1, 2, None, 3), ("b", None, None, "z", 1)]
