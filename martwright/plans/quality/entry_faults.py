"""Reports on data entry issues that load without error but distort results."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff

from martwright.functions.money import MONEY_SUM, exact_amount
from martwright.functions.numbers import percent
from martwright.operators.scd import ComparisonRule
from martwright.plans.warehouse.master_data import MasterData
from martwright.sources.tables import read_table


def check_lookalike_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find current names that differ only in case or trailing spaces.

    The warehouse keeps these variants as separate dimension members, whereas a case-insensitive
    database treats them as equal, so their totals will differ after migrating from one.
    """
    master = MasterData.read(spark, source_dir).latest()
    name_dfs = [
        master.customers.selectExpr("'customer' AS key_name", "partner_name AS name"),
        master.suppliers.selectExpr("'supplier'", "partner_name"),
        master.items.selectExpr("'product'", "stock_item_name"),
        master.salespeople.selectExpr("'salesperson'", "full_name"),
    ]
    normalized_name = ComparisonRule(ignore_case=True).canonical(col("name"))
    return (
        reduce(DataFrame.union, name_dfs)
        .groupBy("key_name", normalized_name.alias("folded_name"))
        .agg(count_distinct("name").alias("spellings"), count("*").alias("row_count"))
        .filter("spellings > 1")
    )


def duplicate_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate lines within an order, ignoring line ID, and the sales amount they add."""
    return (
        read_table(spark, source_dir, "order_lines")
        .filter("order_id IS NOT NULL AND stock_item_id IS NOT NULL")
        .groupBy("order_id", "stock_item_id", "quantity", "unit_price", "tax_rate")
        .agg(
            F.min("order_line_id").alias("first_line_id"),
            (count("*") - 1).alias("repeats"),
        )
        .filter("repeats > 0")
        .withColumn(
            "repeated_amount", (exact_amount() * col("repeats")).cast(MONEY_SUM)
        )
    )


def order_entry_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders by days from order date to entry, to size the lookback window for reloads.

    ``entered_percentage`` is the cumulative percentage of orders entered within that many days.
    """
    lag_counts = (
        read_table(spark, source_dir, "order_headers")
        .filter("order_date IS NOT NULL AND entered_at IS NOT NULL")
        .groupBy(
            datediff(col("entered_at").cast("date"), "order_date").alias("days_late")
        )
        .agg(count("*").alias("order_count"))
    )
    # An unpartitioned window is safe here: there is only one row per distinct lag.
    cumulative_window = Window.orderBy("days_late")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    order_count = F.sum("order_count")
    return lag_counts.withColumn(
        "entered_percentage",
        percent(order_count.over(cumulative_window), order_count.over(total_window)),
    )
