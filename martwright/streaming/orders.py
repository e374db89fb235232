"""Streaming jobs for order lines and headers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from martwright.functions.money import MONEY_SUM, line_totals
from martwright.operators.changes import upsert
from martwright.parallel import run_in_parallel
from martwright.plans.warehouse.orders import (
    OrderLookups,
    Orders,
    with_validation_result,
    order_id_range_filter,
)
from martwright.plans.warehouse.schemas import REJECT_SCHEMA, STREAMED_FACT_SCHEMA
from martwright.sources.published import PublishedTable
from martwright.sources.scratch import Scratch, cached, resolve_output_folder
from martwright.sources.tables import read_table, stream_table
from martwright.streaming.runner import run_stream
from martwright.streaming.sinks import append_once, get_affected_partitions

# Measures summed per order and per day, mapped to their data types.
TOTALS = {
    "line_count": "bigint",
    "quantity": "bigint",
    "total_before_tax": MONEY_SUM,
    "total_after_tax": MONEY_SUM,
}


def stream_fact_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each incoming order line exactly once to either the fact table or the reject table.

    Headers and master data are read as of job start, and name lookups are resolved once.
    """
    base_dir = resolve_output_folder(spark, output_dir)
    facts = PublishedTable(
        spark, f"{base_dir}/line_facts", STREAMED_FACT_SCHEMA, "date_key"
    )
    rejects = PublishedTable(spark, f"{base_dir}/line_rejects", REJECT_SCHEMA)
    headers = read_table(spark, source_dir, "order_headers")

    def write_batch(lookups: OrderLookups, lines: DataFrame, batch_id: int) -> None:
        orders = Orders(headers.filter(order_id_range_filter(lines)), lines).spread()
        columns = [*facts.schema.names, "order_id", "reason"]
        enriched = orders.described_lines(lookups, by_day=True)
        with cached(with_validation_result(enriched).select(columns)) as validated:
            accepted = validated.filter("reason IS NULL")
            append_tasks = [
                partial(append_once, facts, accepted, batch_id, is_sorted=True),
                partial(
                    append_once,
                    rejects,
                    validated.filter("reason IS NOT NULL"),
                    batch_id,
                ),
            ]
            run_in_parallel(spark, append_tasks)

    with Scratch(spark) as scratch:
        lookups = OrderLookups.latest(spark, source_dir).materialized(scratch)
        lines = stream_table(spark, source_dir, "order_lines", max_files)
        run_stream(lines, partial(write_batch, lookups), facts, every)
    return facts.read()


def stream_daily_order_totals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily order totals from header and line streams that may arrive in any order.

    A stream-stream join would keep every line in state indefinitely and send all lines of an order
    to one task. Instead, both streams are aggregated into one state row per order, emitted once it
    has a date and at least one line. Only the dates affected by a micro-batch are re-aggregated.
    """
    lines = (
        stream_table(spark, source_dir, "order_lines", max_files)
        .dropna(subset=["order_id", "quantity", "unit_price", "tax_rate"])
        .withColumns({"line_count": lit(1), **line_totals()})
        .select("order_id", *TOTALS)
    )
    headers = stream_table(spark, source_dir, "order_headers", max_files)
    sum_exprs = [
        F.sum(name).cast(data_type).alias(name) for name, data_type in TOTALS.items()
    ]
    order_totals = (
        headers.select("order_id", "order_date")
        .unionByName(lines, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(F.max("order_date").alias("order_date"), *sum_exprs)
        .filter("order_date IS NOT NULL AND line_count > 0")
    )

    base_dir = resolve_output_folder(spark, output_dir)
    order_table = PublishedTable(
        spark, f"{base_dir}/order_totals", order_totals.schema, "order_date"
    )
    daily_table = PublishedTable(
        spark, f"{base_dir}/daily_totals", order_totals.drop("order_id").schema
    )

    def write_batch(updates: DataFrame, _batch_id: int) -> None:
        existing = order_table.read(get_affected_partitions(updates, "order_date"))
        merged = upsert(existing, updates, ["order_id"])
        daily_totals = merged.groupBy("order_date").agg(*sum_exprs)
        order_table.prepare_replace_partitions(merged).publish()
        daily_table.replace(upsert(daily_table.read(), daily_totals, ["order_date"]))

    run_stream(order_totals, write_batch, daily_table, every)
    return daily_table.read()
