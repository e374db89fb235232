"""Jobs that maintain one dimension at a time.

A ``*_load`` job merges all new snapshots into the dimension table in one pass. A ``*_transform``
job previews the load of the latest snapshot and writes the result to a preload table.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.operators.scd import NEW, ROW_ACTION
from martwright.plans.warehouse.feeds import (
    CITIES,
    CUSTOMERS,
    PRODUCTS,
    SALESPEOPLE,
    SUPPLIERS,
    Feed,
)
from martwright.plans.warehouse.master_data import MasterData
from martwright.plans.warehouse.store import Warehouse
from martwright.sources.published import Candidate
from martwright.sources.scratch import Scratch


def get_pending_days(
    days: Sequence[date], processed_days: Sequence[date]
) -> list[date]:
    """Return the days after the latest processed day."""
    return [day for day in days if day > max(processed_days, default=date.min)]


def load_dimension(
    feed: Feed, spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Merge snapshots newer than the last one loaded, and return the dimension's rows."""
    table = Warehouse(spark, warehouse_dir).dimensions[feed]
    snapshots = MasterData.read(spark, source_dir)
    if pending_days := get_pending_days(feed.load_days(snapshots), table.snapshots()):
        table.prepare_loads(
            feed.members(snapshots.during(pending_days)), pending_days
        ).publish()
    return table.read()


def prepare_preload(
    warehouse: Warehouse, feed: Feed, members: DataFrame, load_date: date
) -> Candidate:
    """Prepare to overwrite a preload table with a preview of loading ``members``."""
    table = warehouse.dimensions[feed]
    base_version = table.version().number
    with Scratch(warehouse.spark) as scratch:
        preload = table.preload(members, load_date, scratch)
        flagged = preload.withColumn("is_new", col(ROW_ACTION) == NEW)
        candidate = warehouse.preloads[feed].prepare_replace(flagged)
    return candidate.with_notes(based_on=base_version, transform=None)


def transform_dimension(
    feed: Feed, spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Compare the latest snapshot with the dimension, and overwrite the preload table.

    The dimension is not modified and no surrogate keys are consumed. Without ``warehouse_dir``, the
    job creates a temporary warehouse and seeds it with the earliest snapshot as a baseline.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    snapshots = MasterData.read(spark, source_dir)
    days = feed.load_days(snapshots)
    if days and warehouse_dir is None:
        warehouse.dimensions[feed].load(feed.members(snapshots.on(days[0])), days[0])

    latest = max(days, default=date.today())
    members = feed.members(snapshots.on(latest))
    load_date = warehouse.earliest_load_date(latest)
    return prepare_preload(warehouse, feed, members, load_date).publish().read()


def cities_transform(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Preview the next city load: existing cities keep their keys and new ones get new keys."""
    return transform_dimension(CITIES, spark, source_dir, warehouse_dir)


def customers_transform(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Preview the next customer load, showing unchanged, expired and new versions."""
    return transform_dimension(CUSTOMERS, spark, source_dir, warehouse_dir)


def salespeople_transform(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Preview the next salespeople load, matching people by full name."""
    return transform_dimension(SALESPEOPLE, spark, source_dir, warehouse_dir)


def products_transform(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Preview the next product load, showing unchanged, expired and new versions."""
    return transform_dimension(PRODUCTS, spark, source_dir, warehouse_dir)


def suppliers_transform(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Preview the next supplier load, showing unchanged, expired and new versions."""
    return transform_dimension(SUPPLIERS, spark, source_dir, warehouse_dir)


def cities_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load delivery cities as SCD Type 1, overwriting state codes and formal country names."""
    return load_dimension(CITIES, spark, source_dir, warehouse_dir)


def customers_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load customers as SCD Type 2, tracking category and address changes."""
    return load_dimension(CUSTOMERS, spark, source_dir, warehouse_dir)


def salespeople_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load salespeople as SCD Type 1, overwriting their contact details."""
    return load_dimension(SALESPEOPLE, spark, source_dir, warehouse_dir)


def products_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load products as SCD Type 2, tracking colour, brand and size changes."""
    return load_dimension(PRODUCTS, spark, source_dir, warehouse_dir)


def suppliers_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load suppliers as SCD Type 2, tracking category and contact changes."""
    return load_dimension(SUPPLIERS, spark, source_dir, warehouse_dir)
