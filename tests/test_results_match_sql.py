"""Compare every job that can be expressed in SQL against its reference query run in DuckDB."""

import pytest

from martwright.cli import discover_jobs
from martwright.errors import EmptyExtractError
from martwright.sources.schemas import SOURCE_SCHEMAS
from tests.comparing import assert_matches_sql, get_reference_queries

JOBS = discover_jobs()
REFERENCE_QUERIES = get_reference_queries()
EXTRACTS = [
    name for name in REFERENCE_QUERIES if name.endswith(("_extract", "_append_day"))
]


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    result_df = JOBS[name](spark, awkward_dir)
    rows_compared = assert_matches_sql(result_df, REFERENCE_QUERIES[name], awkward_dir)
    assert rows_compared > 0


@pytest.mark.parametrize(
    "name", [name for name in REFERENCE_QUERIES if name not in EXTRACTS]
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), REFERENCE_QUERIES[name], empty_dir)


@pytest.mark.parametrize("name", EXTRACTS)
def test_empty_extract_raises_error(spark, empty_dir, name):
    message = "50001.*No records found. Check with source system."
    with pytest.raises(EmptyExtractError, match=message):
        JOBS[name](spark, empty_dir)


def test_sales_reports_reuse_stored_facts(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        JOBS["sales_by_geography"](spark, awkward_dir, str(tmp_path))
    JOBS["orders_transform"](spark, awkward_dir, str(tmp_path))
    for name in (
        "sales_by_category_month",
        "salesperson_running_sales",
        "top_products_by_month",
    ):
        report_df = JOBS[name](spark, awkward_dir, warehouse_dir=str(tmp_path))
        assert not any("order_lines" in file for file in report_df.inputFiles())
        assert_matches_sql(report_df, REFERENCE_QUERIES[name], awkward_dir)


@pytest.mark.parametrize(
    "name", ["orders_rejected", "vaccination_view", "stream_peak_infection"]
)
def test_reads_sources_from_catalog_tables(spark, awkward_dir, name):
    spark.sql("CREATE DATABASE IF NOT EXISTS operations")
    for table in SOURCE_SCHEMAS:
        if not spark.catalog.tableExists(f"operations.{table}"):
            spark.catalog.createTable(
                f"operations.{table}", f"{awkward_dir}/{table}.parquet"
            )
    assert_matches_sql(
        JOBS[name](spark, "catalog:operations"), REFERENCE_QUERIES[name], awkward_dir
    )


def test_reads_source_from_temp_view(spark, awkward_dir):
    phones_df = spark.read.parquet(f"{awkward_dir}/patient_phones.parquet")
    phones_df.selectExpr("1 AS unused", "*").createOrReplaceTempView("patient_phones")
    cleaned_df = JOBS["phone_cleaning"](spark, "catalog:")
    assert_matches_sql(cleaned_df, REFERENCE_QUERIES["phone_cleaning"], awkward_dir)
