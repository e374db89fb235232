"""Tests for stored table state after repeated, failed or interrupted warehouse runs."""

from datetime import date
from decimal import Decimal

import pytest
from martwright.plans import warehouse as jobs
from martwright.plans.warehouse.feeds import PRODUCTS
from martwright.plans.warehouse.store import Warehouse
from tests.comparing import collect_sorted
from tests.tables import add_file, make_records, make_clean_master_data, write_sources

MONDAY, TUESDAY, THURSDAY, FRIDAY, SATURDAY = (
    date(2024, 1, day) for day in (1, 2, 4, 5, 6)
)
PRICE, TAX = Decimal("2.00"), Decimal("10")


def add_order(source_dir, order_id, day, entered_at=None):
    header = (order_id, 1, 1, day, entered_at)
    line = (order_id, order_id, 1, 1, PRICE, TAX)
    add_file(source_dir, "order_headers", make_records("order_headers", header))
    add_file(source_dir, "order_lines", make_records("order_lines", line))


def get_table_versions(warehouse):
    return [table.version() for table in (*warehouse.star_tables(), warehouse.rejects)]


def facts(warehouse):
    return collect_sorted(warehouse.facts.read().select("date_key", "product_key"))


@pytest.fixture
def source_dir(tmp_path):
    """Write Tuesday and Friday snapshots, with a brand change on Friday and one order each day."""
    master_data = make_clean_master_data(TUESDAY, FRIDAY)
    master_data["stock_item_snapshots"][-1]["brand"] = "Boil"
    folder = write_sources(tmp_path / "sources", **master_data)
    add_order(folder, 1, TUESDAY)
    add_order(folder, 2, FRIDAY)
    return folder


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_audit_fails_for_missing_warehouse(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        jobs.warehouse_audit(spark, warehouse.folder)


def test_dimension_load_resumes_from_stored_state(spark, source_dir, warehouse):
    jobs.products_load(spark, source_dir, warehouse.folder)
    for table, rows in make_clean_master_data(SATURDAY).items():
        add_file(source_dir, table, rows)
    products_df = jobs.products_load(spark, source_dir, warehouse.folder)
    expected_versions = [(1, TUESDAY), (2, FRIDAY), (3, SATURDAY)]
    assert (
        collect_sorted(products_df.select("product_key", "start_date"))
        == expected_versions
    )
    assert warehouse.dimensions[PRODUCTS].snapshots() == [TUESDAY, FRIDAY, SATURDAY]


def test_products_as_of_returns_version_effective_on_date(spark, source_dir):
    products_df = jobs.products_as_of(spark, source_dir, as_of=date(2024, 1, 4))
    assert collect_sorted(products_df.select("product_brand")) == [("Brew",)]
