import pytest
from pyspark.sql.functions import col, when

from martwright.operators.joins import (
    PIECE_LOAD,
    fits_broadcast,
    find_hot_keys,
    join_deduplicated,
    join_lookup,
    join_lookups,
)
from martwright.sources.scratch import materialize
from tests.comparing import count_jobs, max_partition_fraction, collect_sorted


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the keys are 7, a third null, and the rest unique."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    return spark.range(0, 90_000, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("row_id", ["id", None])
def test_salted_join_matches_plain_join(spark, as_if_large, how, row_id):
    keys = (
        [(1, "a")] * 20
        + [(None, "a")] * 9
        + [(2, "b")] * 9
        + [(1, "b"), (3, "a"), (4, None)]
    )
    df = spark.createDataFrame(
        [(n, *k) for n, k in enumerate(keys)], "id int, a int, b string"
    )
    lookup_df = spark.createDataFrame(
        [(1, "a", 10), (1, "a", 11), (1, "b", 12), (None, "a", 13), (3, "a", 14)],
        "a bigint, b string, value int",
    )
    salted_df = join_lookup(df, lookup_df, ["a", "b"], how, row_id)
    assert collect_sorted(salted_df) == collect_sorted(
        df.join(lookup_df, ["a", "b"], how)
    )


def test_hot_keys_include_null_and_salt_buckets_scale_with_partitions(
    spark, skewed, configure
):
    null_hash, seven_hash = spark.sql(
        "SELECT xxhash64(bigint(NULL)), xxhash64(7L)"
    ).first()
    for num_partitions in (8, 3000):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        buckets = pytest.approx(num_partitions / 3 / PIECE_LOAD, rel=0.2)
        assert find_hot_keys(skewed, [["id"], ["key"]]) == [
            {},
            {null_hash: buckets, seven_hash: buckets},
        ]


def test_all_join_keys_are_profiled_in_one_pass(spark, skewed, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    lookups = [(spark.range(10).toDF(key), key) for key in ("key", "id", "key")]
    single_lookup_jobs = count_jobs(spark, lambda: join_lookups(skewed, lookups[:1]))
    assert (
        count_jobs(spark, lambda: join_lookups(skewed, lookups)) == single_lookup_jobs
    )


@pytest.mark.parametrize("row_id", ["id", None])
def test_hot_keys_are_distributed_across_partitions(spark, configure, skewed, row_id):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    lookup_df = spark.range(90_000).toDF("key")
    assert max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        max_partition_fraction(join_lookup(skewed, lookup_df, "key", row_id=row_id))
        < 1 / 4
    )


def test_join_deduplicated_ignores_lookup_duplicates_and_reduces_skew(
    spark, as_if_large, skewed
):
    lookup_df = spark.range(60_000).selectExpr(
        "id DIV 2 AS key", "-(id DIV 2) AS value"
    )
    joined_df = join_deduplicated(skewed, lookup_df, "key", "id")
    assert collect_sorted(joined_df) == collect_sorted(
        skewed.join(lookup_df.distinct(), "key")
    )
    assert max_partition_fraction(joined_df) < 1 / 4


def test_lookup_is_broadcast_only_if_small_enough(spark, configure):
    df = materialize(
        spark.range(20_000).selectExpr("id", "sha2(string(id), 256) AS text")
    )
    filtered_df = df.filter("id < 10")
    small_df = spark.range(100)
    large_df = spark.range(10**9)

    assert fits_broadcast(df.join(df, "id"), small_df)
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    assert not fits_broadcast(df, large_df)
    assert fits_broadcast(filtered_df, large_df)
    assert not fits_broadcast(filtered_df, small_df)


def test_fan_out_join_of_small_inputs_is_not_broadcast(spark, configure):
    df = materialize(spark.range(1000).selectExpr("id % 2 AS parity", "id"))
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    assert fits_broadcast(df, spark.range(100))
    assert not fits_broadcast(
        df.join(df.toDF("parity", "other"), "parity"), spark.range(100)
    )


def test_join_lookup_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        join_lookup(spark.range(1), spark.range(1), "id", "full")
