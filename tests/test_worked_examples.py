"""Tests for reports on small datasets with hand-calculated results. All data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pytest import approx

from martwright.cli import discover_jobs
from tests.comparing import collect_sorted
from tests.tables import make_records, make_clean_master_data, write_sources

JOBS = discover_jobs()
JAN_1, JAN_30, JAN_31 = (date(2024, 1, day) for day in (1, 30, 31))
FEB_1 = date(2024, 2, 1)
NO_RECORDS = "No records found. Check with source system."


def march(day):
    return datetime(2021, 3, day)


def _make_sales_tables():
    """Build kettle sales at 10.00 plus 10% tax: 2 + 2 units in January, then 1 after a rebrand."""
    tables = make_clean_master_data(JAN_31, FEB_1)
    tables["stock_item_snapshots"][-1]["brand"] = "Boil"
    unsold_items = (2, FEB_1, "KETTLE ", None, None, "x" * 21, 2), (
        3,
        FEB_1,
        None,
        None,
        None,
        None,
        77,
    )
    tables["stock_item_snapshots"] += make_records(
        "stock_item_snapshots", *unsold_items
    )
    headers = [
        (1, 1, 1, JAN_30, datetime(2024, 1, 30)),
        (2, 1, 1, FEB_1, datetime(2024, 2, 4)),
        (3, 404, 1, FEB_1, None),
    ]
    lines = [(1, 1, 1, 2), (2, 1, 1, 2), (3, 2, 1, 1), (4, 2, 404, 3)]
    return {
        **tables,
        "order_headers": make_records("order_headers", *headers),
        "order_lines": make_records(
            "order_lines", *((*x, Decimal(10), Decimal(10)) for x in lines)
        ),
    }


def _make_epidemic_tables():
    """Build the epidemic source tables.

    Ayr's new cases double daily for a week. Bree has a duplicate row, a two-day gap and a
    decreasing cumulative total.
    """
    days = range(1, 8)
    deaths = [
        *(
            ("A", "North", "Ayr", march(n), 100, 2**n - 1, 2 ** (n - 1), "1", "")
            for n in days
        ),
        *[("B", "North", "Bree", march(5), 300, 9, 1, "3", "2")] * 2,
        ("B", "North", "Bree", march(8), 300, 8, -1, "n/a", "12"),
        ("W", None, "World", march(1), 400, 999, 999, "999", "999"),
    ]
    doses = [("Ayr", march(1), "4"), ("Ayr", march(3), "50"), ("Ayr", march(9), "7")]
    return {
        "epidemic_deaths": make_records("epidemic_deaths", *deaths),
        "epidemic_vaccinations": make_records(
            "epidemic_vaccinations", *doses, ("Bree", march(5), "3")
        ),
    }


def _make_patient_tables():
    """Build three patients at one practice: one contactable, one unindexed, one with no phone."""
    index_dates = {"2921": JAN_1, "2922": None, "2923": JAN_1}
    patients = [
        (key, 279, 1, 279, 1, "A", "B", None, "East", day)
        for key, day in index_dates.items()
    ]
    phones = [("2921", "(202) 555-0101", "CELL"), ("2922", "202-555-0102", "HOME")]
    recommendations = [
        *((key, "FLU", "incl") for key in index_dates),
        ("2923", "FLU", "current"),
    ]
    return {
        "patient_records": make_records("patient_records", *patients),
        "patient_phones": make_records("patient_phones", *phones),
        "care_recommendations": make_records("care_recommendations", *recommendations),
    }


AYR = ("Ayr", "N", "North", "Utopia", "Republic of Utopia")


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("worked"),
        **_make_sales_tables(),
        **_make_epidemic_tables(),
        **_make_patient_tables(),
    )


def test_check_columns_reports_only_item_size_length_violation(spark, source_dir):
    violations_df = JOBS["check_columns"](spark, source_dir).filter("violations > 0")
    assert collect_sorted(violations_df) == [
        ("stock_item_snapshots", "item_size", "max_length", 20, 4, 1)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "sales_by_geography",
        "top_products_by_month",
        "salesperson_running_sales",
        "approx_order_value_quantiles",
    ],
)
def test_amount_exceeding_fact_and_double_precision_is_reported_exactly(
    spark, tmp_path, name
):
    line = (1, 1, 1, 2, Decimal("9999999999999999.01"), Decimal(0))
    source_dir = write_sources(
        tmp_path,
        **make_clean_master_data(FEB_1),
        order_headers=make_records("order_headers", (1, 1, 1, FEB_1)),
        order_lines=make_records("order_lines", line),
    )
    amounts = {row[-1] for row in JOBS[name](spark, source_dir).collect()}
    assert amounts == {Decimal("19999999999999998.02")}
