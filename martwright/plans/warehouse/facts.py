"""Jobs that build, load and reconcile the order facts using the latest master data."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from martwright.functions.dates import date_from_key, timestamp_ntz_literal
from martwright.functions.money import MONEY_SUM, exact_amount
from martwright.parallel import run_in_parallel
from martwright.plans.warehouse.dimensions import prepare_preload
from martwright.plans.warehouse.feeds import FEEDS
from martwright.plans.warehouse.master_data import MasterData
from martwright.plans.warehouse.orders import OrderLookups, Orders, get_current_keys
from martwright.plans.warehouse.store import Mode, Warehouse, prepare_days
from martwright.sources.published import PublishedTable
from martwright.sources.scratch import Scratch


def get_current_facts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the full fact history, using names from the latest master data.

    Reads the output of `orders_transform` if ``warehouse_dir`` is given, or else builds the facts
    from the sources.
    """
    if warehouse_dir is None:
        return Orders.read(spark, source_dir).facts(
            OrderLookups.latest(spark, source_dir)
        )
    preload_table = PublishedTable.open(
        spark, Warehouse(spark, warehouse_dir).fact_preload.path
    )
    return preload_table.read().withColumn("order_date", date_from_key("date_key"))


def load_current_dimensions(
    warehouse: Warehouse, source_dir: str, orders: Orders
) -> OrderLookups:
    """Load dimensions from the latest master data and order dates, and return the name lookups."""
    snapshots = MasterData.read(warehouse.spark, source_dir)
    master = snapshots.latest()
    warehouse.load_dimensions(master, orders.days(), snapshots.current_date())
    return OrderLookups.of(master)


def load_facts(warehouse: Warehouse, facts: DataFrame, mode: Mode = "replace") -> None:
    """Audit and publish facts. ``replace`` overwrites the affected dates, so it is idempotent."""
    audit = partial(warehouse.audit_facts, star=warehouse.read_star())
    prepare_days(warehouse.facts, facts, mode, audit=audit).publish()


def orders_transform(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Transform all order lines into facts with current surrogate keys, in the fact preload table.

    The keys come from the dimension preload tables, which show what would be current after loading
    the latest master data. No dimension is modified.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    snapshots = MasterData.read(spark, source_dir)
    master = snapshots.latest()
    load_date = warehouse.earliest_load_date(snapshots.current_date())
    tasks = [
        partial(prepare_preload, warehouse, f, f.members(master), load_date)
        for f in FEEDS
    ]
    preloads = (
        candidate.publish().read() for candidate in run_in_parallel(spark, tasks)
    )
    star = {feed.dimension.key: df for feed, df in zip(FEEDS, preloads)}
    with Scratch(spark) as scratch:
        lookups = (
            OrderLookups.of(master)
            .with_keys(get_current_keys(star))
            .materialized(scratch)
        )
        facts = Orders.read(spark, source_dir).spread().facts(lookups)
        preload = warehouse.fact_preload.prepare_replace(facts)
    return preload.with_notes(transform=None).publish().read()


def orders_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate both reload modes in a temporary warehouse, and return daily totals.

    After a full load, the latest day is replaced, which leaves it unchanged, and the earliest day
    is appended, which duplicates its rows.
    """
    warehouse = Warehouse(spark)
    orders = Orders.read(spark, source_dir)
    lookups = load_current_dimensions(warehouse, source_dir, orders)
    load_facts(
        warehouse,
        orders.facts(lookups.with_keys(get_current_keys(warehouse.read_star()))),
    )

    loaded_facts = warehouse.facts.read()
    earliest, latest = loaded_facts.agg(F.min("date_key"), F.max("date_key")).first()
    load_facts(warehouse, loaded_facts.filter(col("date_key") == latest), "replace")
    load_facts(warehouse, loaded_facts.filter(col("date_key") == earliest), "append")

    sum_exprs = [
        F.sum(c).alias(c) for c in ("quantity", "total_before_tax", "total_after_tax")
    ]
    return (
        warehouse.facts.read()
        .groupBy("date_key")
        .agg(count("*").alias("fact_rows"), *sum_exprs)
    )


def orders_late_reload(
    spark: SparkSession, source_dir: str, cut_off: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Simulate a backfill: load facts up to a cut-off, then reload dates with late-arriving facts.

    Uses a temporary warehouse, and reports the row count per date after each step.
    """
    warehouse = Warehouse(spark)
    orders = Orders.read(spark, source_dir)
    lookups = load_current_dimensions(warehouse, source_dir, orders)
    on_time = Orders(
        orders.headers.filter(~_entered_since(cut_off).eqNullSafe(True)), orders.lines
    )
    load_facts(
        warehouse,
        on_time.facts(lookups.with_keys(get_current_keys(warehouse.read_star()))),
    )
    initial = warehouse.facts.read().selectExpr(
        "date_key", "false AS is_final", "NULL AS total"
    )
    reloaded_date_keys = _reload_late_days(warehouse, orders, lookups, cut_off)
    final = warehouse.facts.read().selectExpr("date_key", "true", "total_before_tax")
    return (
        initial.union(final)
        .groupBy("date_key")
        .agg(
            count_if(~col("is_final")).alias("first_rows"),
            count_if("is_final").alias("final_rows"),
            col("date_key").isin(reloaded_date_keys).alias("reloaded"),
            F.sum("total").alias("total_before_tax"),
        )
    )


def orders_rejected(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected order lines and orders without lines, with the rejection reason."""
    outcomes = Orders.read(spark, source_dir).outcomes(
        OrderLookups.latest(spark, source_dir)
    )
    return Warehouse(spark, warehouse_dir).quarantine.replace(
        outcomes.filter("reason IS NOT NULL")
    )


def orders_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile staged, loaded and rejected rows, and staged and loaded amounts, by order date."""
    orders = Orders.read(spark, source_dir)
    is_valid = isnull("reason")
    by_order = (
        orders.line_outcomes(OrderLookups.latest(spark, source_dir))
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            count_if(is_valid).alias("facts"),
            count("reason").alias("rejects"),
            F.sum(exact_amount()).alias("staged"),
            F.sum(when(is_valid, exact_amount())).alias("loaded"),
        )
    )

    def sum_with_default(column: str, default: int) -> Column:
        return F.sum(coalesce(column, lit(default)))

    return (
        orders.headers.join(by_order, "order_id", "left")
        .groupBy("order_date")
        .agg(
            count("*").alias("order_count"),
            sum_with_default("lines", 1).alias("staged_rows"),
            sum_with_default("facts", 0).alias("loaded_rows"),
            sum_with_default("rejects", 1).alias("rejected_rows"),
            sum_with_default("staged", 0).cast(MONEY_SUM).alias("staged_amount"),
            sum_with_default("loaded", 0).cast(MONEY_SUM).alias("loaded_amount"),
        )
    )


def _reload_late_days(
    warehouse: Warehouse, orders: Orders, lookups: OrderLookups, cut_off: datetime
) -> list[int]:
    """Fully reload dates with facts entered at or after ``cut_off``, and return their keys."""
    late_orders = Orders(orders.headers.filter(_entered_since(cut_off)), orders.lines)
    keys_by_date = dict(
        late_orders.facts(lookups).select("order_date", "date_key").distinct().collect()
    )
    date_keys = sorted(keys_by_date.values())
    with Scratch(warehouse.spark) as scratch:
        affected_orders = orders.extract(
            col("order_date").isin(list(keys_by_date)), scratch
        )
        warehouse.prepare_current({}, affected_orders, lookups, date_keys).publish()
    return date_keys


def _entered_since(cut_off: datetime) -> Column:
    return col("entered_at") >= timestamp_ntz_literal(cut_off)
