"""Tests for the physical plan properties that let jobs scale to much larger inputs."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from martwright.cli import discover_jobs
from martwright.operators.constraints import reference_violations
from martwright.operators.sizing import source_bytes
from martwright.plans import epidemic, patients, sales
from martwright.plans.epidemic.sql import VACCINATION_VIEW
from martwright.plans.warehouse.facts import get_current_facts
from martwright.plans.warehouse.ledger import OrderLedger
from martwright.plans.warehouse.legacy import LegacyStar
from martwright.plans.warehouse.orders import OrderLookups, Orders
from martwright.plans.warehouse.schemas import FACT_SCHEMA
from martwright.plans.warehouse.sql import CURRENT_FACTS
from martwright.sources.published import PublishedTable
from martwright.sources.scratch import Scratch
from tests.comparing import assert_matches_sql, max_partition_fraction
from tests.tables import make_records, write_sources

LAZY_REPORTS = [
    "orders_reconciliation",
    "products_as_of",
    "dimension_churn",
    "check_foreign_keys",
    "empty_extract_guard",
    "sales_by_category_month",
    "sales_as_was_and_as_is",
    "customer_latest_order",
    "unsold_products",
    "approx_frequent_items",
    "vaccination_milestones",
    "care_gap_call_list",
    "job_summary_for",
]


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def find_file_scans(plan, table):
    return [line for line in plan.splitlines() if "FileScan" in line and table in line]


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_no_cross_join_python_udf_or_forced_broadcast(
    spark, sample_dir, configure, plan_of, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = plan_of(discover_jobs()[name](spark, sample_dir))
    assert not any(
        node in plan for node in ("Cartesian", "Broadcast", "Python", "Pandas")
    )


def test_facts_scan_order_lines_once_and_only_latest_snapshots(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        get_current_facts(spark, sample_dir).select("date_key", "total_before_tax")
    )
    (line_scan,) = find_file_scans(plan, "order_lines")
    assert "order_line_id" not in line_scan
    assert "Outer" not in plan
    assert all(
        "EqualTo(snapshot_date," in scan for scan in find_file_scans(plan, "_snapshots")
    )


def test_small_lookups_are_broadcast_joined_after_shuffling_lines_and_headers(
    spark, sample_dir, configure, plan_of
):
    lookups = OrderLookups.latest(spark, sample_dir).materialized(Scratch(spark))
    max_lookup_bytes = max(map(source_bytes, lookups.by_id().values()))
    configure({"spark.sql.autoBroadcastJoinThreshold": max_lookup_bytes})
    facts_df = Orders.read(spark, sample_dir).facts(lookups)
    plan_without_lookups = plan_of(facts_df).split("BroadcastExchange")[0]
    above_shuffle, below_shuffle = plan_without_lookups.split("SortMergeJoin")
    assert above_shuffle.count("BroadcastHashJoin") == 3
    assert below_shuffle.count("Exchange hashpartitioning(order_id") == 2
    assert "_name" not in below_shuffle
    expected_sql = f"{CURRENT_FACTS} SELECT order_line_id FROM facts"
    assert_matches_sql(facts_df.select("order_line_id"), expected_sql, sample_dir)


def test_key_prefix_filter_is_pushed_down_to_every_patient_scan(
    spark, sample_dir, plan_of
):
    scans = find_file_scans(
        plan_of(patients.care_gap_call_list(spark, sample_dir)), "parquet"
    )
    assert len(scans) == 3
    assert all("StringStartsWith(master_key,292)" in scan for scan in scans)
    assert not any("psn_first" in scan for scan in scans)


def test_top_products_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert "row_number(), 10, Partial" in plan_of(
        sales.top_products_by_month(spark, sample_dir)
    )


def test_published_table_supports_partition_pruning(spark, tmp_path, plan_of):
    table = PublishedTable(
        spark, str(tmp_path), "day int, id bigint", partition_by="day"
    )
    stored_df = table.replace(spark.range(9).selectExpr("int(id % 3) AS day", "id"))
    assert "PartitionFilters: [isnotnull(day" in plan_of(stored_df.filter("day = 1"))


@pytest.mark.parametrize(
    ("n_cases", "n_doses", "values"),
    [(2000, 2000, 1), (2000, 2000, 2000), (16_000, 1, 2000), (1, 16_000, 2000)],
)
def test_skewed_timestamp_join_is_split_across_tasks(
    spark, tmp_path, n_cases, n_doses, values
):
    days = [datetime(2021, 1, 1) + timedelta(n) for n in range(40)]
    cases = enumerate(days[:1] * n_cases + days[1:])
    doses = enumerate(days[:1] * n_doses + days[1:])
    source_dir = write_sources(
        tmp_path,
        epidemic_deaths=make_records(
            "epidemic_deaths",
            *(("X", "North", "Ayr", day, n % values) for n, day in cases),
        ),
        epidemic_vaccinations=make_records(
            "epidemic_vaccinations",
            *(("Ayr", day, str(n % values)) for n, day in doses),
        ),
    )
    view_df = epidemic.vaccination_view(spark, source_dir)
    assert max_partition_fraction(view_df) < 1 / 3
    agg_exprs = [
        "count(*) AS pairs",
        "sum(population * cast(new_vaccinations AS int)) AS products",
    ]
    expected_sql = f"SELECT {', '.join(agg_exprs)} FROM ({VACCINATION_VIEW})"
    assert_matches_sql(view_df.selectExpr(*agg_exprs), expected_sql, source_dir)


def test_catch_up_load_prunes_orders_and_joins_full_lines_once(
    spark, sample_dir, tmp_path, plan_of, monkeypatch
):
    scratch, written_dfs = Scratch(spark), []
    materialize = scratch.materialize
    monkeypatch.setattr(
        scratch, "materialize", lambda df: written_dfs.append(df) or materialize(df)
    )
    ledger = OrderLedger(spark, str(tmp_path))
    orders = Orders.read(spark, sample_dir)
    pending = ledger.waiting(orders, [date(2023, 11, 30)], lit(True), scratch)

    id_comparison_plan, header_plan = map(plan_of, written_dfs)
    assert (
        "quantity" not in id_comparison_plan and "customer_id" not in id_comparison_plan
    )
    (header_scan,) = find_file_scans(header_plan, "order_headers")
    assert (
        "LessThanOrEqual(order_date," in header_scan
        and "GreaterThanOrEqual(order_id," in header_scan
    )
    line_plan = plan_of(pending.lines)
    (line_scan,) = find_file_scans(line_plan, "order_lines")
    assert "GreaterThanOrEqual(order_id," in line_scan
    assert not find_file_scans(line_plan, "order_headers")


def test_fact_audit_runs_in_one_pass(spark, sample_dir, plan_of):
    warehouse = LegacyStar.read(spark, sample_dir)
    schema = StructType.fromDDL(FACT_SCHEMA)
    plan = plan_of(
        reference_violations(warehouse.stored_facts, schema, warehouse.star())
    )
    assert len(find_file_scans(plan, "stored_facts")) == 1
    assert plan.count("LeftAnti") == 1
