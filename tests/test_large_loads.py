"""Tests that warehouse loads stay within cluster memory and disk limits. All data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, length

from martwright.operators import joins, key_sets
from martwright.operators.constraints import find_invalid_references
from martwright.operators.scd import Dimension, compare_members
from martwright.operators.sizing import estimated_bytes
from martwright.plans.warehouse.orders import (
    OrderLookups,
    Orders,
    with_validation_result,
)
from martwright.sources.scratch import materialize
from tests.comparing import max_partition_fraction, collect_sorted
from tests.tables import make_records, make_clean_master_data, write_sources

DAY = date(2024, 1, 2)


@pytest.fixture
def source_dir(tmp_path):
    """Write one complete order, plus one orphan line (no header) for each of orders 2 and 3."""
    lines = ((n, n, 1, 1, Decimal("2.00"), Decimal("10")) for n in (1, 2, 3))
    return write_sources(
        tmp_path / "sources",
        order_headers=make_records("order_headers", (1, 1, 1, DAY)),
        order_lines=make_records("order_lines", *lines),
        **make_clean_master_data(DAY),
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def compressed(spark):
    """Return a table that takes less than 1 MB on disk and more than 30 MB in memory."""
    return materialize(spark.range(60_000).selectExpr("id", "repeat('x', 500) AS text"))


def test_highly_compressed_lookup_is_not_broadcast(spark, compressed, plan_of):
    assert estimated_bytes(compressed) < 1 << 20
    joined_df = joins.join_lookup(spark.range(59_999, 60_001), compressed, "id")
    assert "Broadcast" not in plan_of(joined_df)
    assert collect_sorted(joined_df.select("id", length("text"))) == [
        (59_999, 500),
        (60_000, None),
    ]


def test_audit_does_not_broadcast_dimension_keys(spark, compressed, plan_of):
    parent_df = materialize(compressed.select("id"))
    violations_df = find_invalid_references(
        spark.range(59_999, 60_001), [], {"id": parent_df}
    )
    assert "Broadcast" not in plan_of(violations_df)
    assert collect_sorted(violations_df) == [("id", 60_000, 1)]


@pytest.mark.parametrize("threshold", ["10m", -1])
def test_key_set_is_compact_and_exact(spark, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    assert key_sets.key_set(spark.range(6400), "id").count() == 100
    present = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    absent = [None, -64, 1, 62, 127, 128]
    members_df = spark.createDataFrame(
        [(key,) for key in [None, *present, *present]], "id bigint"
    )
    df = spark.createDataFrame([(key,) for key in present + absent], "id bigint")
    flagged = collect_sorted(
        key_sets.flag_members(df, {"id": key_sets.key_set(members_df, "id")})
    )
    assert len(flagged) == len(present + absent)
    assert dict(flagged) == {key: key in present for key in present + absent}


def test_key_labels_distinguish_keys_in_same_bitmap_word(spark):
    versions_df = spark.range(1, 130).selectExpr(
        "id", "IF(id % 5 = 0, NULL, id div 50) AS load"
    )
    labels_df = key_sets.key_labels(versions_df, "id", "load")
    df = spark.range(-2, 200).selectExpr("nullif(id, 7) AS id")
    assert labels_df.count() == 3
    labelled_df = key_sets.label_members(df, {"id": labels_df})
    assert collect_sorted(labelled_df) == collect_sorted(
        df.join(versions_df, "id", "left")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_partition_count_scales_with_input_size(
    spark, as_if_large, monkeypatch, plan_of, how
):
    monkeypatch.setattr(joins, "JOIN_TASK_BYTES", 200_000)
    cores = spark.sparkContext.defaultParallelism
    lookup_df = spark.range(20_000).selectExpr(
        "nullif(id div 2, 9) AS key", "id AS value"
    )
    for num_partitions in (2 * cores, 4 * cores):
        df = spark.range(25_000 * num_partitions).selectExpr(
            "id", "nullif(id % 12000, 5) AS key"
        )
        joined_df = joins.join_lookup(df, lookup_df, "key", how, "id")
        assert "Sort" not in plan_of(joined_df)
        assert joined_df.rdd.getNumPartitions() == num_partitions
    checksum = ("count(*)", "sum(hash(*))")
    expected_df = df.join(lookup_df, "key", how)
    assert (
        joined_df.selectExpr(*checksum).first()
        == expected_df.selectExpr(*checksum).first()
    )


def test_load_does_not_broadcast_stored_dimension(spark, compressed, plan_of):
    dimension = Dimension(
        "people", "id", ("name",), ("name", "text"), keeps_history=False
    )
    stored_df = materialize(compressed.withColumn("name", col("id").cast("string")))
    members_df = spark.createDataFrame(
        [("7", "y"), ("new", "y")], "name string, text string"
    )
    changes_df = compare_members(dimension, stored_df, members_df)
    assert "Broadcast" not in plan_of(changes_df)
    assert set(collect_sorted(changes_df)) == {
        (7, "7", "y", "changed"),
        (None, "new", "y", "new"),
    }


def test_lines_enriched_by_day_match_line_outcomes_and_are_sorted(
    spark, awkward_dir, as_if_large
):
    orders = Orders.read(spark, awkward_dir)
    lookups = OrderLookups.latest(spark, awkward_dir)
    lookups = OrderLookups(*map(materialize, lookups.by_id().values()))
    by_day_df = with_validation_result(orders.described_lines(lookups, by_day=True))
    assert collect_sorted(by_day_df) == collect_sorted(
        orders.line_outcomes(lookups).select(by_day_df.columns)
    )
    date_keys = [line.date_key for line in by_day_df.collect()]
    assert date_keys == sorted(date_keys)


def test_range_partitioned_join_matches_plain_join_and_reduces_skew(spark, as_if_large):
    key_expr = "IF(id < 600, 7, nullif(id % 9, 0)) AS key"
    df = spark.range(900).selectExpr("id", "1 AS day", key_expr)
    lookup_rows = [(1, 7, "a"), (1, 2, "b"), (1, 2, None), (2, 3, "c"), (1, None, "d")]
    lookup_df = spark.createDataFrame(lookup_rows, "day int, key bigint, value string")
    joined_df = joins.join_range_partitioned(
        df, lookup_df, "day", "key", "id", origin=df
    )
    expected_df = df.join(lookup_df, ["day", "key"], "left")
    assert collect_sorted(joined_df) == collect_sorted(
        expected_df.select(joined_df.columns)
    )
    assert max_partition_fraction(joined_df) < 1 / 3


def test_audit_aggregates_by_column_index_and_reports_by_name(spark, plan_of):
    df = spark.createDataFrame(
        [(1, None), (9, "a"), (9, "b"), (None, "c")], "id int, a string"
    )
    violations_df = find_invalid_references(df, ["a"], {"id": spark.range(3)})
    agg_nodes = [
        line for line in plan_of(violations_df).splitlines() if "HashAggregate" in line
    ]
    assert agg_nodes and not any(
        "column_name" in line.split("functions")[0] for line in agg_nodes
    )
    assert collect_sorted(violations_df) == [("a", None, 1), ("id", 9, 2)]
