"""Sales reports over the full fact history, using names from the latest master data.

Each report pre-aggregates the facts before computing ranks, running totals or shares, so a large
customer, product or month does not cause task skew. To reuse the facts across several reports, run
`orders_transform` and pass its ``warehouse_dir`` to each report.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    quarter,
    row_number,
    trunc,
    when,
    year,
)

from martwright.functions.dates import start_of_month
from martwright.functions.money import MONEY_SUM, exact_amount
from martwright.functions.numbers import percent
from martwright.plans.warehouse.facts import get_current_facts
from martwright.plans.warehouse.feeds import CUSTOMERS
from martwright.plans.warehouse.master_data import MasterData
from martwright.sources.scratch import materialize


def sales_by_category_month(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return monthly sales and distinct customer counts for each customer category."""
    master = MasterData.read(spark, source_dir).latest()
    categories = CUSTOMERS.members(master, "customer_name", "customer_category_name")
    sum_exprs = [
        _sum_quantity(),
        _sum_money("total_before_tax"),
        _sum_money("total_after_tax"),
    ]
    # Pre-aggregate to one row per customer and month, to count customers and limit join key skew.
    by_customer = (
        _load_sales(spark, source_dir, warehouse_dir)
        .groupBy(start_of_month("order_date"), "customer_name")
        .agg(count("*").alias("fact_rows"), *sum_exprs)
    )
    return (
        by_customer.join(categories, "customer_name", "left")
        .groupBy("start_of_month", "customer_category_name")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            count("*").alias("customer_count"),
            *sum_exprs
        )
    )


def sales_by_geography(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return sales by delivery city, with state and country subtotals and a grand total."""
    geo_columns = ("country_name", "state_name", "city_name")
    geo_level = (
        when(grouping("country_name") == 1, "all")
        .when(grouping("state_name") == 1, "country")
        .when(grouping("city_name") == 1, "state")
        .otherwise("city")
    )
    total_sales = _sum_money("total_before_tax")
    return (
        _load_sales(spark, source_dir, warehouse_dir)
        .groupBy(*geo_columns)
        .agg(count("*").alias("fact_rows"), total_sales)
        .rollup(*geo_columns)
        .agg(
            geo_level.alias("geo_level"),
            F.sum("fact_rows").alias("fact_rows"),
            total_sales,
        )
        .select("geo_level", *geo_columns, "fact_rows", "total_before_tax")
    )


def top_products_by_month(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    places: int = 10,
) -> DataFrame:
    """Return each month's top products, ranked by sales before tax."""
    sort_order = (desc("total_before_tax"), "product_name")
    rank_window = Window.partitionBy("start_of_month").orderBy(*sort_order)
    # Spark pushes the rank limit down into each task before shuffling by month.
    return (
        _load_sales(spark, source_dir, warehouse_dir)
        .groupBy(start_of_month("order_date"), "product_name")
        .agg(_sum_quantity(), _sum_money("total_before_tax"))
        .withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= places)
        .select(
            "start_of_month",
            "sales_rank",
            "product_name",
            "quantity",
            "total_before_tax",
        )
    )


def salesperson_running_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each salesperson's daily sales, with month-to-date and all-time running totals."""

    def running_total(*partition_columns: Column) -> Column:
        window = Window.partitionBy("salesperson_name", *partition_columns).orderBy(
            "order_date"
        )
        return F.sum("day_sales").over(window).cast(MONEY_SUM)

    return (
        _load_sales(spark, source_dir, warehouse_dir)
        .groupBy("salesperson_name", "order_date")
        .agg(_sum_money("total_before_tax").alias("day_sales"))
        .withColumn("running_sales", running_total())
        .withColumn("month_to_date", running_total(trunc("order_date", "month")))
        .select(
            "salesperson_name",
            "order_date",
            "day_sales",
            "month_to_date",
            "running_sales",
        )
    )


def supplier_quarterly_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each supplier's quarterly sales and tax, and its share of the quarter's sales."""
    quarter_keys = ["year_number", "quarter_number"]
    tax = F.sum("total_after_tax") - F.sum("total_before_tax")
    # Materialize this aggregate because it is read twice and the facts should be built only once.
    by_supplier = materialize(
        _load_sales(spark, source_dir, warehouse_dir)
        .withColumn("year_number", year("order_date"))
        .withColumn("quarter_number", quarter("order_date"))
        .groupBy("supplier_name", *quarter_keys)
        .agg(
            count_distinct("product_name").alias("product_count"),
            _sum_money("total_before_tax"),
            tax.cast(MONEY_SUM).alias("tax_amount"),
        )
    )
    by_quarter = by_supplier.groupBy(quarter_keys).agg(
        F.sum("total_before_tax").alias("all_suppliers")
    )
    share = percent(
        col("total_before_tax").cast("double"), col("all_suppliers").cast("double")
    )
    # The quarterly totals are safe to broadcast: at most four rows per year.
    with_totals = by_supplier.join(broadcast(by_quarter), quarter_keys)
    return with_totals.select(*by_supplier.columns, share.alias("share_percentage"))


def _load_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Load the facts, recomputing the total before tax in a wider type than the fact table's."""
    facts = get_current_facts(spark, source_dir, warehouse_dir)
    return facts.withColumn("total_before_tax", exact_amount())


def _sum_quantity() -> Column:
    return F.sum("quantity").alias("quantity")


def _sum_money(column: str) -> Column:
    return F.sum(column).cast(MONEY_SUM).alias(column)
