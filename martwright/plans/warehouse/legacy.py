"""Read the legacy loader's four-table star schema and append daily facts to it.

The date and city dimensions each have a table, and the other four share ``stored_members``.
Its keys and versions have no integrity guarantees; see `warehouse_audit`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from martwright.functions.dates import to_date_key
from martwright.operators.constraints import (
    raise_on_violations,
    reference_violations,
    require_non_empty,
)
from martwright.operators.joins import join_lookups
from martwright.parallel import run_in_parallel
from martwright.plans.warehouse.calendar import build_calendar_rows, create_dates_df
from martwright.plans.warehouse.extracts import staged_lines
from martwright.plans.warehouse.master_data import MasterData
from martwright.plans.warehouse.orders import (
    CITY_NATURAL_KEY,
    OrderLookups,
    Orders,
    StarTables,
    with_validation_flags,
    with_validation_result,
)
from martwright.plans.warehouse.schemas import FACT_SCHEMA, REJECT_SCHEMA
from martwright.plans.warehouse.store import Mode, Warehouse, prepare_days
from martwright.sources import files
from martwright.sources.published import PublishedTable
from martwright.sources.schemas import SOURCE_SCHEMAS
from martwright.sources.scratch import Scratch, resolve_output_folder
from martwright.sources.tables import CATALOG_PREFIX, read_table

VERSIONED_KINDS = ("customer", "product", "supplier")
MEMBER_KINDS = (*VERSIONED_KINDS, "salesperson")


@dataclass(frozen=True)
class LegacyStar:
    """DataFrames for the four legacy tables."""

    stored_dates: DataFrame
    stored_cities: DataFrame
    stored_members: DataFrame
    stored_facts: DataFrame

    @staticmethod
    def is_in(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a legacy warehouse."""
        return bool(files.glob_names(spark, f"{folder}/stored_facts*"))

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> "LegacyStar":
        """Read the tables published by this library, falling back to plain source tables."""

        def read_legacy_table(table: PublishedTable) -> DataFrame:
            is_published = (
                not location.startswith(CATALOG_PREFIX) and table.version().number
            )
            return (
                table.read()
                if is_published
                else read_table(spark, location, table.name)
            )

        return cls(
            **{
                name: read_legacy_table(table)
                for name, table in get_legacy_tables(spark, location).items()
            }
        )

    @classmethod
    def of(cls, warehouse: Warehouse) -> "LegacyStar":
        """Convert the keys, names and dates of a `Warehouse` to the legacy layout."""
        star = warehouse.read_star()
        versioned_members = [
            star[f"{kind}_key"].selectExpr(
                f"{kind}_key", f"'{kind}'", f"{kind}_name", "start_date", "end_date"
            )
            for kind in VERSIONED_KINDS
        ]
        salesperson_exprs = (
            "salesperson_key",
            "'salesperson'",
            "full_name",
            "NULL",
            "NULL",
        )
        union_df = reduce(
            DataFrame.union,
            versioned_members,
            star["salesperson_key"].selectExpr(*salesperson_exprs),
        )
        members = union_df.toDF(
            "member_key", "member_kind", "member_name", "start_date", "end_date"
        )
        return cls(star["date_key"], star["city_key"], members, warehouse.facts.read())

    def members(self, kind: str) -> DataFrame:
        """Return one dimension's rows from the shared ``stored_members`` table."""
        return self.stored_members.filter(col("member_kind") == kind)

    def star(self) -> StarTables:
        """Return each dimension, with its key column named after the fact table's foreign key."""
        member_dimensions = {
            f"{kind}_key": self.members(kind).withColumnRenamed(
                "member_key", f"{kind}_key"
            )
            for kind in MEMBER_KINDS
        }
        return {
            "date_key": self.stored_dates,
            "city_key": self.stored_cities,
            **member_dimensions,
        }


def get_legacy_tables(spark: SparkSession, folder: str) -> dict[str, PublishedTable]:
    """Return the four published legacy tables in ``folder`` by name, with the fact table last."""
    return {
        name: PublishedTable(
            spark,
            f"{folder}/{name}",
            SOURCE_SCHEMAS[name],
            "date_key" if name == "stored_facts" else None,
        )
        for name in (field.name for field in fields(LegacyStar))
    }


def orders_append_day(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    order_date: date | None = None,
    mode: Mode = "append",
) -> DataFrame:
    """Append one day's facts to the legacy warehouse using its keys, and return all its facts.

    The first call copies the warehouse from the sources to ``warehouse_dir``. A line is rejected
    unless each of its natural keys resolves to exactly one current surrogate key. Existing rows are
    left unchanged, even if corrupt, except that ``replace`` mode overwrites the day's facts.
    Raises error 50001 if the day has no orders.
    """
    all_snapshots = MasterData.read(spark, source_dir)
    orders = Orders.read(spark, source_dir)
    order_date = order_date or all_snapshots.current_date()
    date_filter = col("order_date") == order_date
    date_key = to_date_key(order_date)
    require_non_empty(orders.headers.filter(date_filter), "orders")

    folder = resolve_output_folder(spark, warehouse_dir)
    tables = get_legacy_tables(spark, folder)
    dates = tables["stored_dates"]
    facts = tables["stored_facts"]
    rejects = PublishedTable(
        spark, f"{folder}/stored_rejects", REJECT_SCHEMA, "date_key"
    )
    if not facts.version().number:
        _copy(LegacyStar.read(spark, source_dir), tables)

    new_dates = build_calendar_rows(create_dates_df(spark, order_date)).join(
        dates.read(), "date_key", "left_anti"
    )
    calendar_version = dates.prepare_append(new_dates)
    star = {
        **LegacyStar.read(spark, folder).star(),
        "date_key": calendar_version.read(),
    }

    def check_foreign_keys(df: DataFrame) -> None:
        raise_on_violations(
            reference_violations(df, StructType.fromDDL(FACT_SCHEMA), star)
        )

    with Scratch(spark) as scratch:
        lookups = OrderLookups.of(all_snapshots.latest())
        staged_df = scratch.materialize(
            staged_lines(orders.extract(date_filter, scratch), lookups)
        )
        validated_df = scratch.materialize(_validate_staged_lines(staged_df, star))
        new_rejects = validated_df.dropna(subset="reason")
        new_facts = validated_df.filter("reason IS NULL")
        prepared_versions = [
            calendar_version,
            prepare_days(rejects, new_rejects, mode, [date_key]),
            prepare_days(facts, new_facts, mode, [date_key], check_foreign_keys),
        ]
    for version in prepared_versions:
        version.publish()
    return facts.read()


def _copy(source: LegacyStar, tables: Mapping[str, PublishedTable]) -> None:
    tasks = [
        partial(tables[name].prepare_replace, df) for name, df in vars(source).items()
    ]
    for version in run_in_parallel(source.stored_facts.sparkSession, tasks):
        version.publish()


def _validate_staged_lines(staged_df: DataFrame, star: StarTables) -> DataFrame:
    def build_key_lookup(
        key: str, dimension_columns: tuple[str, ...], *join_keys: str
    ) -> tuple[DataFrame, tuple]:
        df = star[key]
        if key.removesuffix("_key") in VERSIONED_KINDS:
            df = df.filter("end_date IS NULL")
        unique_key = when(F.min(key) == F.max(key), F.min(key))
        return (
            df.groupBy(*dimension_columns).agg(unique_key).toDF(*join_keys, key),
            join_keys,
        )

    lookups = [
        build_key_lookup("customer_key", ("member_name",), "customer_name"),
        build_key_lookup("city_key", CITY_NATURAL_KEY, *CITY_NATURAL_KEY),
        build_key_lookup("product_key", ("member_name",), "stock_item_name"),
        build_key_lookup("supplier_key", ("member_name",), "supplier_name"),
        build_key_lookup("salesperson_key", ("logon_name",), "logon_name"),
    ]
    return with_validation_result(
        with_validation_flags(join_lookups(staged_df, lookups, row_id="order_line_id"))
    )
