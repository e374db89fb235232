"""Approximate aggregations using sketches, whose size per group is independent of row count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
)

from martwright.functions.dates import start_of_month
from martwright.plans.sales.activity import compute_order_values
from martwright.plans.warehouse.orders import Orders
from martwright.sources.scratch import materialize
from martwright.sources.tables import read_table

# 2^14 HyperLogLog registers give a standard error of 0.8%. Small sets are kept compact and exact.
BUYER_SKETCH_BITS = 14
PERCENTILES = (50, 90, 99)
# A percentile's rank error is at most the month's order count divided by this value.
PERCENTILE_ACCURACY = 10_000


def approx_buyers_per_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each stock item's order line count and approximate distinct customer count."""
    approx_buyers = hll_sketch_estimate(
        hll_sketch_agg("customer_id", BUYER_SKETCH_BITS)
    )
    return (
        Orders.read(spark, source_dir)
        .lines_with("customer_id")
        .filter("stock_item_id IS NOT NULL")
        .groupBy("stock_item_id")
        .agg(count("*").alias("line_count"), approx_buyers.alias("approx_buyers"))
    )


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate monthly order value `PERCENTILES`. Each result is the value of an actual order.

    The sketch operates on doubles, so a second pass recovers each estimate's exact decimal value.
    """
    orders = Orders.read(spark, source_dir)
    dated_orders = compute_order_values(orders.lines).join(
        orders.headers.dropna(subset="order_date"), "order_id"
    )
    order_values = materialize(
        dated_orders.select(start_of_month("order_date"), "order_value")
    )
    order_values = order_values.withColumn("rounded", col("order_value").cast("double"))
    quantiles = percentile_approx(
        "rounded", [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
    )
    estimates = (
        order_values.groupBy("start_of_month")
        .agg(
            count("*").alias("order_count"),
            map_from_arrays(lit(list(PERCENTILES)), quantiles).alias("quantiles"),
        )
        .select("*", explode("quantiles").alias("percentile_rank", "rounded"))
    )
    # The estimates are safe to broadcast: there are only three rows per month.
    return (
        order_values.join(broadcast(estimates), ["start_of_month", "rounded"])
        .groupBy("start_of_month", "percentile_rank", "order_count")
        .agg(F.min("order_value").alias("order_value"))
    )


def approx_frequent_items(
    spark: SparkSession, source_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find stock items that account for at least ``min_share`` of all order lines.

    The first pass finds at most ``2 / min_share`` candidates using a sketch with no false
    negatives. The second counts only those, so shuffle size is independent of item cardinality.
    """
    item_col = "stock_item_id"
    items = (
        read_table(spark, source_dir, "order_lines")
        .select(item_col)
        .filter(isnotnull(item_col))
    )
    (candidates,) = items.stat.freqItems([item_col], support=min_share / 2).first()
    counts = items.groupBy(
        when(col(item_col).isin(candidates), col(item_col)).alias(item_col)
    ).agg(count("*").alias("approx_lines"))
    return (
        counts.agg(collect_list(struct("*")).alias("counts"), F.sum("approx_lines"))
        .toDF("counts", "total_lines")
        .select(inline("counts"), "total_lines")
        .filter(
            isnotnull(item_col)
            & (col("approx_lines") / col("total_lines") >= min_share)
        )
    )
