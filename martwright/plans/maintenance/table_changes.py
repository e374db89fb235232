"""Jobs that modify a table: append, upsert, update, write-audit-publish and key assignment."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from martwright.errors import AuditError
from martwright.functions.dates import timestamp_ntz_literal
from martwright.operators.changes import conform_to_schema, update_from, upsert
from martwright.operators.constraints import raise_on_violations, primary_key_violations
from martwright.operators.keys import assign_keys
from martwright.operators.ordering import first_per_key, lowest
from martwright.sources.published import PublishedTable, store
from martwright.sources.scratch import Scratch, resolve_output_folder
from martwright.sources.snapshots import (
    SNAPSHOT_DATE,
    earliest_snapshot,
    latest_snapshot,
    list_snapshot_dates,
    snapshot_on,
)
from martwright.sources.tables import read_table

log = logging.getLogger(__name__)

DAILY_COUNTS_SCHEMA = """
    location_name string, report_day date, population decimal(18,0), new_deaths int,
    new_vaccinations decimal(18,0)
"""
PRODUCT_LIST_SCHEMA = """
    stock_item_name string, stock_item_id bigint, snapshot_date date, brand string, item_size string
"""
CUSTOMER_KEYS_SCHEMA = "customer_name string, first_seen date, customer_key bigint"


def insert_select(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload a typed table, inserting deaths by position and vaccinations by column list."""
    path = f"{resolve_output_folder(spark, output_dir)}/daily_counts"
    table = PublishedTable(spark, path, DAILY_COUNTS_SCHEMA)
    table.reset()

    deaths_df = read_table(spark, source_dir, "epidemic_deaths").selectExpr(
        "location_name", "report_date", "population", "new_deaths", "NULL"
    )
    table.append(conform_to_schema(deaths_df, table.schema))

    doses_df = read_table(spark, source_dir, "epidemic_vaccinations").select(
        "new_vaccinations", "report_date", "location_name"
    )
    table.append(
        conform_to_schema(
            doses_df, table.schema, ["new_vaccinations", "report_day", "location_name"]
        )
    )
    return table.read()


def upsert_by_key(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    updated_since: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Write the older phone records, then upsert the recent ones by patient and phone type."""
    path = f"{resolve_output_folder(spark, output_dir)}/phone_book"
    phones_df = read_table(spark, source_dir, "patient_phones")
    is_recent = col("date_updated") >= timestamp_ntz_literal(updated_since)
    target_df = store(phones_df.filter(~is_recent | isnull("date_updated")), path)
    return store(
        upsert(target_df, phones_df.filter(is_recent), ["master_key", "phone_type"]),
        path,
    )


def update_from_join(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the earliest staff snapshot, then update its contact details from the latest one."""
    path = f"{resolve_output_folder(spark, output_dir)}/staff_contacts"
    contact_cols = ["phone_number", "fax_number", "email_address"]
    people_df = read_table(spark, source_dir, "people_snapshots")
    target_df = store(
        earliest_snapshot(people_df).select("person_id", "full_name", *contact_cols),
        path,
    )
    updated_df = update_from(
        target_df,
        latest_snapshot(people_df),
        ["person_id"],
        contact_cols,
        "was_matched",
    )
    return store(updated_df, path)


def publish_snapshot(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit and publish each daily product snapshot. A failed audit leaves the table unchanged.

    Earlier snapshots are deduplicated by name, with null names dropped. The latest snapshot is
    audited as is.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/product_list"
    table = PublishedTable(spark, path, PRODUCT_LIST_SCHEMA)
    items_df = read_table(spark, source_dir, "stock_item_snapshots").select(
        table.schema.names
    )
    key_col = "stock_item_name"
    snapshot_dates = list_snapshot_dates(items_df)
    for snapshot_date in snapshot_dates:
        df = items_df.filter(col(SNAPSHOT_DATE) == snapshot_date)
        if snapshot_date != snapshot_dates[-1]:
            df = first_per_key(
                df.filter(isnotnull(key_col)), [key_col], lowest("stock_item_id")
            )
        try:
            table.replace(
                df,
                audit=lambda staged_df: raise_on_violations(
                    primary_key_violations(staged_df, key_col)
                ),
            )
        except AuditError as exc:
            log.warning(
                "The product list of %s was not published. %s", snapshot_date, exc
            )
    return table.read()


def assign_surrogate_keys(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a stable surrogate key to each customer name.

    Keys start at 1 and are ordered by first appearance, then name. New names in each snapshot are
    appended with keys that continue from the last assigned key.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/customer_keys"
    table = PublishedTable(spark, path, CUSTOMER_KEYS_SCHEMA)
    first_seen_df = (
        read_table(spark, source_dir, "partner_snapshots")
        .filter("partner_kind = 'customer' AND partner_name IS NOT NULL")
        .groupBy(col("partner_name").alias("customer_name"))
        .agg(F.min(SNAPSHOT_DATE).alias(SNAPSHOT_DATE))
    )
    with Scratch(spark) as scratch:
        new_customers_df = first_seen_df.join(
            table.read(), "customer_name", "left_anti"
        )
        new_customers_df = scratch.materialize(
            new_customers_df, partition_by=SNAPSHOT_DATE
        )
        for snapshot_date in list_snapshot_dates(new_customers_df):
            batch_df = snapshot_on(new_customers_df, snapshot_date).withColumns(
                {
                    "first_seen": lit(snapshot_date),
                    "customer_key": lit(None).cast("bigint"),
                }
            )
            last_key = table.note("last_key", 0)
            assignment = assign_keys(
                batch_df, "customer_key", ["customer_name"], last_key, scratch
            )
            table.prepare_append(assignment.rows).with_notes(
                last_key=assignment.last_key
            ).publish()
    return table.read()
