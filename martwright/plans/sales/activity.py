"""Reports on inactive customers, unsold products, and sales by historical and current brand."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    lit,
    struct,
)

from martwright.functions.dates import first_on_or_after
from martwright.functions.money import MONEY_SUM, exact_amount
from martwright.operators.joins import join_lookups
from martwright.operators.ordering import first_per_key, lowest
from martwright.plans.warehouse.master_data import MasterData
from martwright.plans.warehouse.orders import Orders
from martwright.sources.snapshots import (
    SNAPSHOT_DATE,
    get_latest_snapshot_date,
    list_snapshot_dates,
    snapshot_on,
)


def compute_order_values(lines: DataFrame) -> DataFrame:
    """Compute ``order_value`` per ``order_id`` from lines with a non-null quantity and price."""
    priced_lines = lines.filter("quantity IS NOT NULL AND unit_price IS NOT NULL")
    order_value = F.sum(exact_amount()).cast(MONEY_SUM)
    return priced_lines.groupBy("order_id").agg(order_value.alias("order_value"))


def customer_latest_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each current customer's latest order and its value, to identify churned customers."""
    snapshots = MasterData.read(spark, source_dir)
    orders = Orders.read(spark, source_dir)
    as_of = snapshots.current_date()
    latest_orders = (
        orders.headers.filter("order_date IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders"),
            F.max(struct("order_date", "order_id")).alias("last"),
        )
        .select("customer_id", "orders", "last.*")
        .join(compute_order_values(orders.lines), "order_id", "left")
        .withColumn("order_value", coalesce("order_value", lit(0)))
    )
    customers = snapshot_on(snapshots.customers, as_of).selectExpr(
        "partner_id AS customer_id", "partner_name AS customer_name"
    )
    return customers.join(latest_orders, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        coalesce("orders", lit(0)).alias("order_count"),
        col("order_id").alias("last_order_id"),
        col("order_date").alias("last_order_date"),
        col("order_value").alias("last_order_value"),
        datediff(lit(as_of), "order_date").alias("days_since"),
    )


def unsold_products(
    spark: SparkSession, source_dir: str, quiet_days: int = 30
) -> DataFrame:
    """List current items unsold in the ``quiet_days`` up to the snapshot date, with suppliers."""
    snapshots = MasterData.read(spark, source_dir)
    master = snapshots.latest()
    as_of = get_latest_snapshot_date(snapshots.items) or date.today()
    last_sales = (
        Orders.read(spark, source_dir)
        .lines_with("order_date")
        .filter((col("quantity") > 0) & (col("order_date") <= as_of))
        .groupBy("stock_item_id")
        .agg(F.max("order_date").alias("last_sold_on"))
    )
    suppliers = master.suppliers.selectExpr(
        "partner_id AS supplier_id", "partner_name AS supplier_name"
    )
    is_unsold = isnull("last_sold_on") | (
        col("last_sold_on") <= as_of - timedelta(quiet_days)
    )
    return (
        master.follow(master.items, "stock_item_id", supplier_id=suppliers)
        .join(last_sales, "stock_item_id", "left")
        .filter(is_unsold)
        .select("stock_item_id", "stock_item_name", "supplier_name", "last_sold_on")
    )


def sales_as_was_and_as_is(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales by product brand at order load time (as-was) and current brand (as-is)."""
    items = MasterData.read(spark, source_dir).items
    snapshot_dates = list_snapshot_dates(items)
    name_col = "stock_item_name"
    join_keys = ["stock_item_id", SNAPSHOT_DATE]

    named_items = items.filter(isnotnull(name_col)).select(
        *join_keys, name_col, "brand"
    )
    brands = first_per_key(
        named_items, [name_col, SNAPSHOT_DATE], lowest("stock_item_id")
    )
    historical_brands = brands.selectExpr(
        name_col, SNAPSHOT_DATE, "brand AS brand_then"
    )
    current_brands = snapshot_on(brands, max(snapshot_dates, default=None)).selectExpr(
        name_col, "brand AS brand_now", "true AS still_listed"
    )
    item_brands = join_lookups(
        named_items.drop("brand"),
        [(historical_brands, [name_col, SNAPSHOT_DATE]), (current_brands, name_col)],
        row_id="stock_item_id",
    ).fillna({"still_listed": False})

    orders = Orders.read(spark, source_dir)
    headers = orders.headers.withColumn(
        SNAPSHOT_DATE, first_on_or_after("order_date", snapshot_dates)
    )
    priced_lines = orders.lines.filter(
        "quantity IS NOT NULL AND unit_price IS NOT NULL"
    )
    return (
        Orders(headers, priced_lines)
        .lines_with(SNAPSHOT_DATE)
        .groupBy(join_keys)
        .agg(count("*").alias("lines"), F.sum(exact_amount()).alias("amount"))
        .join(item_brands, join_keys)
        .groupBy("brand_then", "brand_now", "still_listed")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("amount").cast(MONEY_SUM).alias("total_before_tax"),
        )
    )
