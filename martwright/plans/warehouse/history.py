"""Master data change reports, and product history under alternative comparison and load rules."""

import logging
from calendar import monthrange
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lag,
    lit,
    row_number,
    struct,
)

from martwright.errors import BackdatedLoadError
from martwright.functions.literals import array_literal
from martwright.operators.history import count_changes, load_number, replay_versions
from martwright.operators.scd import ComparisonRule
from martwright.plans.warehouse.feeds import CUSTOMERS, PRODUCTS, SUPPLIERS, Feed
from martwright.plans.warehouse.master_data import MasterData
from martwright.plans.warehouse.store import Warehouse
from martwright.sources.scratch import Scratch
from martwright.sources.snapshots import SNAPSHOT_DATE, list_snapshot_dates, snapshot_on

log = logging.getLogger(__name__)

ITEM_ATTRIBUTES = ("stock_item_name", "colour_id", "brand", "item_size", "supplier_id")


def products_history_null_blind(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build product history in which changes to or from null do not create a new version."""
    return _build_product_history(spark, source_dir, ComparisonRule(ignore_nulls=True))


def products_history_caseless(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build product history, ignoring differences in case and trailing spaces."""
    return _build_product_history(spark, source_dir, ComparisonRule(ignore_case=True))


def products_as_of(
    spark: SparkSession, source_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the product versions effective on ``as_of`` (default: each loaded month's end)."""
    all_snapshots = MasterData.read(spark, source_dir)
    load_dates = PRODUCTS.load_days(all_snapshots)
    versions = replay_versions(
        PRODUCTS.dimension, PRODUCTS.members(all_snapshots), load_dates
    )
    effective_dates = F.filter(
        array_literal([as_of] if as_of else _month_ends(load_dates), "date"),
        lambda day: day.between(col("start_date"), coalesce("end_date", day)),
    )
    return versions.select(explode(effective_dates).alias("as_of_date"), "*")


def products_same_day_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild product history with each extract dated at month end, so loads share dates.

    A version superseded on its start date has an end date before its start date. It is retained
    because facts may reference its key, and ``version_number`` orders each member's versions.
    Finally, the job checks that the dimension rejects a backdated load.
    """
    table = Warehouse(spark).dimensions[PRODUCTS]
    all_snapshots = MasterData.read(spark, source_dir)
    load_dates = PRODUCTS.load_days(all_snapshots)
    with Scratch(spark) as scratch:
        staged_df = PRODUCTS.stage(all_snapshots, load_dates, scratch)
        for load_date in load_dates:
            table.load(snapshot_on(staged_df, load_date), _month_end(load_date))
        if load_dates:
            try:
                table.load(
                    snapshot_on(staged_df, load_dates[0]),
                    _month_end(load_dates[0]) - timedelta(days=1),
                )
            except BackdatedLoadError as exc:
                log.warning("Backdated load refused: %s", exc)

    version_window = Window.partitionBy("product_name").orderBy("product_key")
    numbered_df = table.read().withColumn(
        "version_number", row_number().over(version_window)
    )
    return numbered_df.drop("product_key")


def product_attribute_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per stock item attribute change between consecutive snapshots.

    ``involves_null`` flags the changes that a plain ``<>`` comparison would miss.
    """
    items = MasterData.read(spark, source_dir).items
    string_columns = [col(name).cast("string").alias(name) for name in ITEM_ATTRIBUTES]
    state = struct(
        load_number(list_snapshot_dates(items)).alias("load"), *string_columns
    )
    item_window = Window.partitionBy("stock_item_id").orderBy(SNAPSHOT_DATE)
    stack_args = ", ".join(
        f"'{name}', old.{name}, new.{name}" for name in ITEM_ATTRIBUTES
    )
    return (
        items.select("stock_item_id", SNAPSHOT_DATE, state.alias("new"))
        .withColumn("old", lag("new").over(item_window))
        .filter("old.load = new.load - 1")
        .selectExpr(
            "stock_item_id",
            SNAPSHOT_DATE,
            f"stack({len(ITEM_ATTRIBUTES)}, {stack_args}) AS (attribute_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .withColumn("involves_null", isnull("old_value") | isnull("new_value"))
    )


def dimension_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new, returned, changed, unchanged and dropped members per SCD2 dimension and load."""
    all_snapshots = MasterData.read(spark, source_dir)

    def compute_churn(name: str, feed: Feed) -> DataFrame:
        counts = count_changes(
            feed.dimension, feed.members(all_snapshots), feed.load_days(all_snapshots)
        )
        return counts.select(lit(name).alias("dimension_name"), "*")

    feeds = {"customer": CUSTOMERS, "product": PRODUCTS, "supplier": SUPPLIERS}
    return reduce(
        DataFrame.union, (compute_churn(name, feed) for name, feed in feeds.items())
    )


def _build_product_history(
    spark: SparkSession, source_dir: str, rule: ComparisonRule
) -> DataFrame:
    feed = PRODUCTS.under(rule)
    all_snapshots = MasterData.read(spark, source_dir)
    return replay_versions(
        feed.dimension, feed.members(all_snapshots), feed.load_days(all_snapshots)
    )


def _month_end(day: date) -> date:
    return day.replace(day=monthrange(day.year, day.month)[1])


def _month_ends(dates: list[date]) -> list[date]:
    """Return the last day of every month spanned by the sorted ``dates``."""
    month_ends = [_month_end(day) for day in dates[:1]]
    while month_ends and month_ends[-1] < dates[-1]:
        month_ends.append(_month_end(month_ends[-1] + timedelta(days=1)))
    return month_ends
