"""Tests for auditing, repairing and appending to a warehouse corrupted by a legacy loader."""

from datetime import date
from decimal import Decimal

import pytest

from martwright.errors import EmptyExtractError
from martwright.plans import warehouse as jobs
from martwright.plans.maintenance import published_rows
from tests.comparing import collect_sorted
from tests.tables import make_records, make_clean_master_data, write_sources

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)
ORDER_DAY = date(2024, 1, 2)
MEASURES = (1, *[Decimal(1)] * 4)


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    """Write a warehouse with a duplicate city, overlapping product versions and an orphan fact."""
    members = [
        (7, "customer", "Corner Shop", JANUARY),
        (7, "product", "Kettle", JANUARY),
        (8, "product", "Urn", JANUARY),
        (9, "product", "Urn", FEBRUARY),
        (7, "supplier", "Mill", JANUARY),
    ]
    salesperson = {"member_key": 7, "member_kind": "salesperson", "logon_name": "ada"}
    cities = [
        (key, name, "N", "North", "Utopia")
        for key, name in enumerate(["Ayr", "Ely", "Ely"])
    ]
    facts = [
        (7, 2, 8, 7, 7, 20230101, *MEASURES),
        (404, 0, 7, 7, 7, 20230101, *MEASURES),
    ]
    master_data = make_clean_master_data(ORDER_DAY)
    urn_snapshot = (2, ORDER_DAY, "Urn", None, None, None, 2)
    master_data["stock_item_snapshots"] += make_records(
        "stock_item_snapshots", urn_snapshot
    )
    return write_sources(
        tmp_path_factory.mktemp("legacy"),
        **master_data,
        order_headers=make_records("order_headers", (1, 1, 1, ORDER_DAY)),
        order_lines=make_records(
            "order_lines", (1, 1, 1, *MEASURES[:3]), (2, 1, 2, *MEASURES[:3])
        ),
        stored_cities=make_records("stored_cities", *cities),
        stored_members=[
            *make_records("stored_members", *members),
            salesperson,
            salesperson,
        ],
        stored_facts=make_records("stored_facts", *facts),
    )


def test_audit_reports_all_violations(spark, source_dir):
    assert collect_sorted(jobs.warehouse_audit(spark, source_dir)) == [
        ("product", "overlapping_version", "member_key", 8, 1),
        ("product", "overlapping_version", "member_key", 9, 1),
        ("salesperson", "repeated_key", "member_key", 7, 2),
        ("stored_cities", "repeated_member", "city_key", 1, 1),
        ("stored_cities", "repeated_member", "city_key", 2, 1),
        ("stored_facts", "orphan_fact", "customer_key", 404, 1),
        ("stored_facts", "orphan_fact", "date_key", 20230101, 2),
    ]


def test_repair_logs_changes_and_is_idempotent(spark, source_dir, tmp_path):
    output_dir = str(tmp_path)
    assert collect_sorted(jobs.warehouse_repair(spark, source_dir, output_dir)) == [
        ("product", "shortened", 8, 1, None, date(2023, 1, 31)),
        ("salesperson", "dropped", 7, 1, None, None),
        ("stored_cities", "merged", 2, 1, 1, None),
        ("stored_facts", "quarantined", 20230101, 1, None, None),
        ("stored_facts", "repointed", 20230101, 1, None, None),
    ]
    assert jobs.warehouse_repair(spark, output_dir, output_dir).isEmpty()
    valid_rows, quarantined_rows = (
        collect_sorted(
            published_rows(spark, f"{output_dir}/{name}").select(
                "customer_key", "city_key"
            )
        )
        for name in ("stored_facts", "stored_facts_quarantine")
    )
    assert (valid_rows, quarantined_rows) == ([(7, 1)], [(404, 0)])


def test_daily_load_appends_or_replaces_using_existing_surrogate_keys(
    spark, source_dir, tmp_path
):
    def load_and_count_facts(mode):
        facts_df = jobs.orders_append_day(spark, source_dir, str(tmp_path), mode=mode)
        return collect_sorted(
            facts_df.filter("product_key = 7")
            .groupBy("date_key", "customer_key")
            .count()
        )

    with pytest.raises(EmptyExtractError):
        jobs.orders_append_day(spark, source_dir, str(tmp_path), JANUARY)
    assert not list(tmp_path.iterdir())
    for mode, expected_count in [("append", 1), ("append", 2), ("replace", 1)]:
        assert load_and_count_facts(mode) == [
            (20230101, 404, 1),
            (20240102, 7, expected_count),
        ]
    rejects_df = published_rows(spark, f"{tmp_path}/stored_rejects")
    assert collect_sorted(rejects_df) == [(1, 2, "product", 20240102)]
