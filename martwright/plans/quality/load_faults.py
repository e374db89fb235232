"""Pre-load checks for source data issues that would fail a warehouse load."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from martwright.errors import EmptyExtractError
from martwright.operators.constraints import find_invalid_keys, find_orphan_keys
from martwright.plans.warehouse.master_data import MasterData
from martwright.plans.warehouse.orders import Orders
from martwright.sources.snapshots import SNAPSHOT_DATE
from martwright.sources.tables import read_table

# Warehouse constraint for each source column: NOT NULL, or a maximum length in characters.
REQUIRED = None
COLUMN_RULES = {
    "order_headers": {"order_date": REQUIRED},
    "order_lines": {"quantity": REQUIRED, "unit_price": REQUIRED, "tax_rate": REQUIRED},
    "partner_snapshots": {
        "partner_name": 100,
        "phone_number": 20,
        "fax_number": 20,
        "website_url": 256,
    },
    "stock_item_snapshots": {"stock_item_name": 100, "brand": 50, "item_size": 20},
    "people_snapshots": {
        "full_name": 50,
        "preferred_name": 50,
        "logon_name": 50,
        "phone_number": 20,
        "fax_number": 20,
        "email_address": 256,
    },
}


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find natural keys that are null or duplicated within a master data snapshot."""
    master = MasterData.read(spark, source_dir)
    partners = master.partners.filter("partner_kind IN ('customer', 'supplier')")
    key_dfs = [
        partners.select(SNAPSHOT_DATE, "partner_kind", "partner_name"),
        master.items.selectExpr(SNAPSHOT_DATE, "'product'", "stock_item_name"),
        master.salespeople.selectExpr(
            SNAPSHOT_DATE, "stack(2, 'salesperson', full_name, 'logon', logon_name)"
        ),
    ]
    all_keys = reduce(DataFrame.union, key_dfs).toDF(
        SNAPSHOT_DATE, "key_name", "key_value"
    )
    return find_invalid_keys(
        all_keys, "key_value", within=["key_name", SNAPSHOT_DATE]
    ).selectExpr(
        "key_name",
        SNAPSHOT_DATE,
        "key_value",
        "IF(key_value IS NULL, 'null', 'duplicate') AS violation",
        "row_count",
    )


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orphan foreign keys in order headers, order lines and current master data."""
    master = MasterData.read(spark, source_dir).latest()
    orders = Orders.read(spark, source_dir)
    cities = master.lookups.filter("lookup_kind = 'city'")
    relationships = {
        "line_order": (orders.lines, "order_id", orders.headers, "order_id"),
        "line_item": (orders.lines, "stock_item_id", master.items, "stock_item_id"),
        "order_customer": (
            orders.headers,
            "customer_id",
            master.customers,
            "partner_id",
        ),
        "order_person": (
            orders.headers,
            "salesperson_person_id",
            master.people,
            "person_id",
        ),
        "item_supplier": (master.items, "supplier_id", master.suppliers, "partner_id"),
        "customer_city": (master.customers, "delivery_city_id", cities, "lookup_id"),
    }
    orphan_dfs = (
        find_orphan_keys(
            child_df.selectExpr(f"{foreign_key} AS missing_id"),
            parent_df.selectExpr(f"{parent_key} AS missing_id"),
            "missing_id",
        ).selectExpr(f"'{name}' AS reference_name", "*")
        for name, (
            child_df,
            foreign_key,
            parent_df,
            parent_key,
        ) in relationships.items()
    )
    return reduce(DataFrame.union, orphan_dfs)


def check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count violations of each NOT NULL and maximum length constraint, in one pass per table."""

    def evaluate_rule(column: str, max_length: int | None) -> Column:
        is_required = max_length is REQUIRED
        return struct(
            lit(column).alias("column_name"),
            lit("not_null" if is_required else "max_length").alias("rule_name"),
            lit(max_length).cast("int").alias("max_length"),
            count("*").alias("checked_rows"),
            count_if(
                isnull(column) if is_required else length(column) > max_length
            ).alias("violations"),
        )

    result_dfs = (
        read_table(spark, source_dir, table)
        .agg(array(*(evaluate_rule(*rule) for rule in rules.items())).alias("outcomes"))
        .select(lit(table).alias("table_name"), inline("outcomes"))
        for table, rules in COLUMN_RULES.items()
    )
    return reduce(DataFrame.union, result_dfs)


def empty_extract_guard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each daily order extract's row count, and the error an empty one would raise."""
    orders = Orders.read(spark, source_dir)
    row_counts = (
        orders.headers.join(
            orders.lines.groupBy("order_id").count(), "order_id", "left"
        )
        .groupBy("order_date")
        .agg(F.sum(coalesce("count", lit(1))).alias("size"))
    )
    date_spine = orders.days().toDF("order_date")
    is_empty = isnull("size")
    return date_spine.join(row_counts, "order_date", "left").select(
        "order_date",
        coalesce("size", lit(0)).alias("staged_rows"),
        when(is_empty, EmptyExtractError.code).alias("error_code"),
        when(is_empty, EmptyExtractError.message).alias("error_message"),
    )
