"""Tests for ordering, surrogate keys, table changes, constraints and connected components."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark import SparkContext
from pyspark.sql.types import StructType

from martwright.errors import AuditError
from martwright.operators import components
from martwright.operators.changes import conform_to_schema, update_from, upsert
from martwright.operators.constraints import (
    raise_on_violations,
    make_table_audit,
    reference_violations,
)
from martwright.operators.keys import assign_keys
from martwright.operators.ordering import (
    first_per_key,
    lowest,
    latest_first_rank,
    sort_rows,
)
from martwright.operators.sizing import repartition_if_small
from martwright.sources.scratch import Scratch
from tests.comparing import max_partition_fraction, collect_sorted


def test_first_per_key_selects_latest_row_with_nulls_last_and_tiebreaker(spark):
    old = datetime(1960, 1, 1)
    new = datetime(2024, 1, 1)
    rows = [(1, None, "a"), (1, old, "b"), (2, old, "a"), (2, new, None), (2, new, "c")]
    df = spark.createDataFrame(
        [*rows, (None, None, None)], "k int, at timestamp_ntz, v string"
    )
    latest_df = first_per_key(df, ["k"], latest_first_rank("at"), lowest("v"))
    assert collect_sorted(latest_df) == [
        (None, None, None),
        (1, old, "b"),
        (2, new, "c"),
    ]


def test_sort_distributes_tied_rows_across_partitions(spark, as_if_large):
    skewed_df = spark.range(0, 8000, numPartitions=16).selectExpr(
        "IF(id % 5 = 0, id, 77) AS n"
    )
    sorted_df = sort_rows(skewed_df, "n")
    assert [tuple(row) for row in sorted_df.collect()] == collect_sorted(skewed_df)
    assert max_partition_fraction(sorted_df) < 0.3


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_sequential_regardless_of_partitioning(
    spark, as_if_large, partitions
):
    df = spark.range(3000).selectExpr(
        "string(id) AS name", "IF(id % 3 = 0, -id, NULL) AS key"
    )
    with Scratch(spark) as scratch:
        result = assign_keys(
            df.repartition(partitions), "key", ["name"], 2**40, scratch
        )
        keys = dict(result.rows.collect())

    new_names = sorted(str(n) for n in range(3000) if n % 3)
    assert [keys[name] for name in new_names] == list(range(2**40 + 1, 2**40 + 2001))
    assert all(keys[str(n)] == -n for n in range(0, 3000, 3))
    assert result.last_key == 2**40 + 2000


def test_repartition_if_small_skips_tiny_and_large_inputs(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    tiny_df, small_df, large_df = (
        spark.range(0, n, numPartitions=1) for n in (9, 400_000, 10**9)
    )
    assert repartition_if_small(tiny_df, "id") is tiny_df
    assert repartition_if_small(large_df, "id") is large_df
    assert max_partition_fraction(repartition_if_small(small_df, "id")) < 1 / 4


def test_conform_to_schema_casts_values_and_leaves_unlisted_columns_null(spark):
    schema = StructType.fromDDL("note string, people decimal(18,0), count int")
    df = spark.createDataFrame(
        [(" 7", 2.5), ("12.0", -2.5), ("", 1e19)], "a string, b double"
    )
    assert collect_sorted(conform_to_schema(df, schema, ["count", "people"])) == [
        (None, None, 0),
        (None, Decimal(-3), None),
        (None, Decimal(3), 7),
    ]
    for columns in (None, ["count", "count"], ["count", "unknown"]):
        with pytest.raises(ValueError, match="Cannot insert"):
            conform_to_schema(df, schema, columns)


def test_upsert_matches_null_keys_only_when_enabled(spark):
    target_df = spark.createDataFrame(
        [("old", 1), ("old", 2), ("old", None)], "value string, key int"
    )
    batch_df = spark.createDataFrame(
        [("new", 1), ("new", 1), ("new", None)], target_df.schema
    )
    upserted = [("new", None), ("new", 1), ("new", 1)]
    assert collect_sorted(upsert(target_df, batch_df, ["key"])) == [
        *upserted,
        ("old", None),
        ("old", 2),
    ]
    assert collect_sorted(upsert(target_df, batch_df, ["key"], nulls_match=True)) == [
        *upserted,
        ("old", 2),
    ]


def test_update_overwrites_with_null_and_does_not_insert(spark):
    target_df = spark.createDataFrame(
        [(1, "a", "b"), (2, "c", "d")], "key int, x string, y string"
    )
    source_df = spark.createDataFrame(
        [(1, None, "new"), (3, "e", "f")], target_df.schema
    )
    updated_df = update_from(target_df, source_df, ["key"], ["x"])
    assert collect_sorted(updated_df) == [(1, None, "b"), (2, "c", "d")]
    assert collect_sorted(
        update_from(updated_df, source_df, ["key"], ["x"])
    ) == collect_sorted(updated_df)


def test_audit_reports_violated_constraints(spark):
    schema = StructType.fromDDL("id int NOT NULL, name string NOT NULL, note string")
    df = spark.createDataFrame([(1, "a", None), (1, None, None)], schema.toNullable())
    make_table_audit(schema, "id")(df.filter("name = 'a'"))
    with pytest.raises(AuditError) as exc_info:
        make_table_audit(schema, "id")(df)
    assert exc_info.value.violations == [
        ("primary_key", "id=1", 2),
        ("not_null", "name", 1),
    ]
    with pytest.raises(AuditError, match=r"foreign_key id=1 \(2 rows\)"):
        raise_on_violations(reference_violations(df, schema, {"id": spark.range(1)}))


def brute_force_components(edges):
    """Compute connected components by merging overlapping sets of members and values."""
    groups = []
    for edge in edges:
        overlapping = [group for group in groups if not group.isdisjoint(edge)]
        groups = [g for g in groups if g not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    members = [[node for node in group if isinstance(node, str)] for group in groups]
    return sorted(
        (member, min(group), len(group)) for group in members for member in group
    )


def test_connected_components_match_brute_force_and_converge_quickly(
    spark, monkeypatch
):
    rng = random.Random(3)
    chain = [(f"chain {n:04d}", n + offset) for n in range(500) for offset in (0, 1)]
    star = [(f"star {n}", 1000) for n in range(500)]
    random_edges = [
        (f"tangle {rng.randrange(200)}", rng.randrange(2000, 2200)) for _ in range(250)
    ]
    edges = chain + star + random_edges + random_edges[:20]

    calls = []
    merge = components._merge_links
    monkeypatch.setattr(
        components, "_merge_links", lambda *args: calls.append(1) or merge(*args)
    )
    df = spark.createDataFrame(edges, "member string, value int")

    assert collect_sorted(
        components.find_connected_components(df, "member", "value")
    ) == brute_force_components(edges)
    assert len(calls) <= 15
