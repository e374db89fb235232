"""Persistent catalog views that let SQL and BI users query the warehouse without this library."""

from datetime import date, datetime
from functools import partial, reduce
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.dates import timestamp_ntz_literal
from martwright.parallel import run_in_parallel
from martwright.plans.epidemic.vaccinations import rolling_doses_sql
from martwright.plans.warehouse.master_data import MasterData
from martwright.plans.warehouse.runs import complete_days, refresh
from martwright.plans.warehouse.store import Warehouse
from martwright.plans.warehouse.summaries import row_counts
from martwright.sources.published import PublishedTable
from martwright.sources.schemas import SOURCE_SCHEMAS
from martwright.sources.tables import read_table
from martwright.sources.views import create_or_replace_view, format_qualified_name

EPIDEMIC_TABLES = ("epidemic_deaths", "epidemic_vaccinations")
VACCINATION_VIEW = "percent_population_vaccinated"
_SUM_COLUMNS = {
    "fact_orders": "total_after_tax",
    VACCINATION_VIEW: "rolling_people_vaccinated",
}


def get_epidemic_tables(warehouse: Warehouse) -> list[PublishedTable]:
    """Return the warehouse's copies of the two epidemic source tables."""
    spark, folder = warehouse.spark, warehouse.folder
    return [
        PublishedTable(spark, f"{folder}/{name}", SOURCE_SCHEMAS[name])
        for name in EPIDEMIC_TABLES
    ]


def warehouse_store_sheets(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Overwrite the warehouse's copies of the epidemic tables, which back the vaccination view."""
    tables = get_epidemic_tables(Warehouse(spark, warehouse_dir))
    for table in tables:
        table.replace(read_table(spark, source_dir, table.name))
    return row_counts(tables)


def warehouse_register(
    spark: SparkSession, warehouse_dir: str, database: str
) -> DataFrame:
    """Register the star schema and the vaccination view in a database, and list its views.

    Each view tracks the latest published version of its table and persists for the lifetime of the
    session's catalog. Registration is idempotent.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for table in (*warehouse.star_tables(), *get_epidemic_tables(warehouse)):
        table.expose(database)
    query = rolling_doses_sql(
        spark, *(format_qualified_name(database, name) for name in EPIDEMIC_TABLES)
    )
    create_or_replace_view(spark, database, VACCINATION_VIEW, query)
    return spark.sql(f"SHOW VIEWS IN {format_qualified_name(database)}").filter(
        "NOT isTemporary"
    )


def reporting_catalog(
    spark: SparkSession, source_dir: str, cut_off: datetime = datetime(2021, 7, 1)
) -> DataFrame:
    """Simulate publishing through catalog views, and report what a new session reads from them.

    Uses a temporary warehouse and database. The first publication excludes the last run and the
    epidemic reports dated on or after ``cut_off``; the second adds them.
    """
    warehouse = Warehouse(spark)
    database = f"rehearsal_{uuid4().hex}"
    days = complete_days(MasterData.read(spark, source_dir))
    view_names = [*(table.name for table in warehouse.star_tables()), VACCINATION_VIEW]
    is_before_cut_off = (
        col("report_date") < timestamp_ntz_literal(cut_off)
    ).eqNullSafe(True)

    def publish(publication: int, run_days: list[date], condition: Column) -> pa.Table:
        append_tasks = [
            partial(
                table.append,
                read_table(spark, source_dir, table.name).filter(condition),
            )
            for table in get_epidemic_tables(warehouse)
        ]
        run_in_parallel(
            spark, [*append_tasks, partial(refresh, warehouse, source_dir, run_days)]
        )
        return _summarize(
            spark.newSession(), database, view_names, publication
        ).toArrow()

    warehouse_register(spark, warehouse.folder, database)
    try:
        summaries = [
            publish(1, days[:-1], is_before_cut_off),
            publish(2, days, ~is_before_cut_off),
        ]
    finally:
        for name in (*view_names, *EPIDEMIC_TABLES):
            spark.sql(f"DROP VIEW {format_qualified_name(database, name)}")
        spark.sql(f"DROP DATABASE {format_qualified_name(database)}")
    return spark.createDataFrame(pa.concat_tables(summaries))


def _summarize(
    spark: SparkSession, database: str, view_names: list[str], publication: int
) -> DataFrame:
    """Return each view's row count and total. For ``dim_date``, count only dates with facts."""
    fact_view = format_qualified_name(database, "fact_orders")
    date_filter = f"WHERE date_key IN (SELECT DISTINCT date_key FROM {fact_view})"
    summaries = (spark.sql(f"""
            SELECT {publication} AS publication_number, '{name}' AS object_name, count(*) AS row_count,
                   sum(cast({_SUM_COLUMNS.get(name, "NULL")} AS decimal(38,2))) AS total_value
            FROM {format_qualified_name(database, name)} {date_filter if name == "dim_date" else ""}
        """) for name in view_names)
    return reduce(DataFrame.union, summaries)
