"""Transform order headers and lines into facts and rejects.

Names and surrogate keys are resolved once per customer, item and person, never once per line. The
lines, by far the largest table, are then shuffled for at most two joins, with few columns.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from martwright.functions.dates import date_key
from martwright.functions.money import line_totals
from martwright.operators.joins import (
    join_unskewed,
    join_range_partitioned,
    join_lookup,
    join_lookups,
    check_broadcast_eligibility,
)
from martwright.operators.scd import Dimension
from martwright.operators.sizing import repartition_if_small
from martwright.parallel import run_in_parallel
from martwright.plans.warehouse.calendar import generate_date_range
from martwright.plans.warehouse.feeds import (
    CITIES,
    CUSTOMERS,
    FEEDS,
    PRODUCTS,
    SALESPEOPLE,
    SUPPLIERS,
    Feed,
)
from martwright.plans.warehouse.master_data import MasterData
from martwright.sources.scratch import Scratch
from martwright.sources.snapshots import SNAPSHOT_DATE
from martwright.sources.tables import read_table

CITY_NATURAL_KEY = CITIES.dimension.natural_key
MEASURES = ("quantity", "unit_price", "tax_rate", "total_before_tax", "total_after_tax")

# Rules a line must pass to become a fact. The first that is not true gives the rejection reason.
VALIDATION_RULES = {
    "no_order": "has_order",
    "no_date": "order_date IS NOT NULL",
    "customer": "has_customer",
    "city": "has_city",
    "product": "has_product",
    "supplier": "has_supplier",
    "salesperson": "has_salesperson",
    "measure": "quantity IS NOT NULL AND unit_price IS NOT NULL AND tax_rate IS NOT NULL",
}
NO_LINES = "no_lines"
# Sentinel date key for rejects that have no date.
UNKNOWN_DATE_KEY = 0

# Dimension DataFrames, keyed by the fact table's foreign key column.
StarTables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class OrderLookups:
    """Lookup tables for ``customer_id``, ``stock_item_id`` and ``salesperson_person_id``.

    The ``has_*`` flags allow lines to be validated without carrying name columns through the joins.
    """

    customers: DataFrame
    items: DataFrame
    people: DataFrame

    @classmethod
    def of(cls, master: MasterData) -> "OrderLookups":
        """Build the lookups from master data."""
        return cls(
            _build_customer_lookup(master),
            _build_item_lookup(master),
            _build_salesperson_lookup(master),
        )

    @classmethod
    def latest(cls, spark: SparkSession, source_dir: str) -> "OrderLookups":
        """Build the lookups from the latest snapshot of each table."""
        return cls.of(MasterData.read(spark, source_dir).latest())

    def by_id(self) -> dict[str, DataFrame]:
        """Return the three lookups, keyed by id column name."""
        return {
            "customer_id": self.customers,
            "stock_item_id": self.items,
            "salesperson_person_id": self.people,
        }

    def with_keys(self, keys: Mapping[Feed, DataFrame]) -> "OrderLookups":
        """Add the five surrogate keys, joining on natural key and ``snapshot_date`` if present."""

        def build_key_lookup(
            feed: Feed, *join_keys: str
        ) -> tuple[DataFrame, list[str]]:
            renamed_df = keys[feed].withColumnsRenamed(
                dict(zip(feed.dimension.natural_key, join_keys))
            )
            return renamed_df, [
                name for name in renamed_df.columns if name != feed.dimension.key
            ]

        customer_joins = [
            build_key_lookup(CUSTOMERS, "customer_name"),
            build_key_lookup(CITIES, *CITY_NATURAL_KEY),
        ]
        item_joins = [
            build_key_lookup(PRODUCTS, "product_name"),
            build_key_lookup(SUPPLIERS, "supplier_name"),
        ]
        person_joins = [build_key_lookup(SALESPEOPLE, "salesperson_name")]
        return OrderLookups(
            join_lookups(self.customers, customer_joins, row_id="customer_id"),
            join_lookups(self.items, item_joins, row_id="stock_item_id"),
            join_lookups(self.people, person_joins, row_id="salesperson_person_id"),
        )

    def materialized(self, scratch: Scratch) -> "OrderLookups":
        """Materialize the lookups to avoid recomputing them in jobs that reuse them."""
        tasks = (partial(scratch.materialize, df) for df in self.by_id().values())
        return OrderLookups(*run_in_parallel(self.items.sparkSession, tasks))

    def without_names(self) -> "OrderLookups":
        """Drop the name columns, leaving only the ids, flags and keys needed to write facts."""

        def drop_name_columns(df: DataFrame) -> DataFrame:
            return df.drop(*(name for name in df.columns if name.endswith("_name")))

        return OrderLookups(*map(drop_name_columns, self.by_id().values()))


@dataclass(frozen=True)
class Orders:
    """Order headers and lines: either the full dataset or the subset for one load."""

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "Orders":
        return cls(
            read_table(spark, source_dir, "order_headers"),
            read_table(spark, source_dir, "order_lines"),
        )

    def extract(self, header_filter: Column, scratch: Scratch) -> "Orders":
        """Materialize the small subset of orders matching ``header_filter``, with their lines.

        Lines have no date to prune by. Once the headers are written their size is known, so they
        are broadcast if they fit, and their id range lets the scan skip most of the lines.
        """
        headers = scratch.materialize(self.headers.filter(header_filter))
        pruned_orders = Orders(
            headers, self.lines.filter(order_id_range_filter(headers))
        )
        return Orders(headers, scratch.materialize(pruned_orders.lines_with()))

    def spread(self) -> "Orders":
        """Repartition the lines across cores if they are small; useful before writing facts."""
        return Orders(self.headers, repartition_if_small(self.lines, "order_line_id"))

    def days(self) -> DataFrame:
        """Return every date from the first order date to the last."""
        return generate_date_range(self.headers.select("order_date"))

    def lines_with(self, *header_columns: str) -> DataFrame:
        """Inner join ``header_columns`` onto the lines, excluding headers where any is null."""
        headers = self.headers.select("order_id", *header_columns).dropna()
        return join_lookup(
            self.lines, headers, "order_id", "inner", row_id="order_line_id"
        )

    def without_lines(self) -> DataFrame:
        """Return the headers that have no lines."""
        line_order_ids = self.lines.select("order_id").distinct()
        return join_unskewed(self.headers, line_order_ids, "order_id", "left_anti")

    def described_lines(self, lookups: OrderLookups, by_day: bool = False) -> DataFrame:
        """Enrich every line with its header and lookup columns, leaving nulls where unmatched.

        Broadcast lookups are joined last so that their columns are not shuffled. Large lookups are
        joined first, to the headers where possible, since there are fewer headers than lines.

        With ``by_day``, lines are sorted by ``date_key``, ready for writing. The header join reuses
        that shuffle, so header name columns are shuffled once per order rather than once per line.
        Header columns not needed for facts are dropped.
        """
        lookups_by_id = lookups.by_id()
        broadcast_keys = list(
            compress(
                lookups_by_id,
                check_broadcast_eligibility(lookups_by_id.values(), self.lines),
            )
        )

        def get_large_lookups(df: DataFrame) -> list[tuple[DataFrame, str]]:
            return [
                (lookups_by_id[key], key)
                for key in lookups_by_id
                if key in df.columns and key not in broadcast_keys
            ]

        headers = join_lookups(
            self.headers, get_large_lookups(self.headers), row_id="order_id"
        )
        headers = headers.withColumn("has_order", lit(True))
        join_lines = partial(join_lookups, self.lines, row_id="order_line_id")
        if by_day:
            order_date_keys = self.headers.select(
                "order_id", date_key_or_unknown().alias("date_key")
            )
            dated_lines = join_lines(
                [
                    (order_date_keys.distinct(), "order_id"),
                    *get_large_lookups(self.lines),
                ]
            )
            dated_lines = dated_lines.fillna(UNKNOWN_DATE_KEY, "date_key")
            unused_columns = [
                "entered_at",
                "logon_name",
                *(key for key in lookups_by_id if key not in broadcast_keys),
            ]
            headers = headers.withColumn("date_key", date_key_or_unknown()).drop(
                *unused_columns
            )
            lines = join_range_partitioned(
                dated_lines,
                headers,
                "date_key",
                "order_id",
                "order_line_id",
                origin=self.lines,
            )
        else:
            lines = join_lines([*get_large_lookups(self.lines), (headers, "order_id")])
        for key in broadcast_keys:
            lines = lines.join(broadcast(lookups_by_id[key]), key, "left")
        return lines

    def facts(self, lookups: OrderLookups) -> DataFrame:
        """Return the lines that pass all `VALIDATION_RULES`, with their ``date_key`` and totals."""
        is_valid = " AND ".join(VALIDATION_RULES.values())
        derived_columns = {"date_key": date_key("order_date"), **line_totals()}
        return (
            self.described_lines(lookups).filter(is_valid).withColumns(derived_columns)
        )

    def line_outcomes(self, lookups: OrderLookups) -> DataFrame:
        """Return all lines with a rejection ``reason``; those where it is null match `facts`."""
        return with_validation_result(self.described_lines(lookups))

    def outcomes(self, lookups: OrderLookups) -> DataFrame:
        """Return `line_outcomes` plus one rejected row for each order without lines."""
        empty_orders = self.without_lines().select(
            "order_id",
            date_key_or_unknown().alias("date_key"),
            lit(NO_LINES).alias("reason"),
        )
        return self.line_outcomes(lookups).unionByName(
            empty_orders, allowMissingColumns=True
        )


def get_current_keys(star: StarTables) -> dict[Feed, DataFrame]:
    """Return the surrogate and natural keys of each dimension's current rows."""

    def select_current_keys(dimension: Dimension) -> DataFrame:
        df = star[dimension.key]
        current_df = df.filter("end_date IS NULL") if dimension.keeps_history else df
        return current_df.select(dimension.key, *dimension.natural_key)

    return {feed: select_current_keys(feed.dimension) for feed in FEEDS}


def with_validation_flags(lines: DataFrame) -> DataFrame:
    """Add the `VALIDATION_RULES` flags to staged lines, based on which surrogate keys resolved."""
    keys = (feed.dimension.key for feed in FEEDS)
    key_flags = {f"has_{key.removesuffix('_key')}": isnotnull(key) for key in keys}
    return lines.withColumns({"has_order": lit(True), **key_flags})


def with_validation_result(enriched_lines: DataFrame) -> DataFrame:
    """Add each line's ``date_key`` and either its rejection ``reason`` or its totals."""
    rules = {NO_LINES: "order_line_id IS NOT NULL", **VALIDATION_RULES}
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in rules.items()
    )
    totals = {
        name: when(isnull("reason"), total) for name, total in line_totals().items()
    }
    validated_df = enriched_lines.withColumn("reason", expr(f"CASE {when_clauses} END"))
    return validated_df.withColumns({"date_key": date_key_or_unknown(), **totals})


def order_id_range_filter(df: DataFrame) -> Column:
    """Build a filter on the ``order_id`` range of ``df``, which lets scans skip files."""
    min_id, max_id = df.agg(F.min("order_id"), F.max("order_id")).first()
    return col("order_id").between(min_id, max_id)


def date_key_or_unknown() -> Column:
    """Return the date key for ``order_date``, or `UNKNOWN_DATE_KEY` if it is null."""
    return coalesce(date_key("order_date"), lit(UNKNOWN_DATE_KEY))


def _not_null_flag_sql(flag_name: str, *columns: str) -> str:
    return (
        " AND ".join(f"{column} IS NOT NULL" for column in columns) + f" AS {flag_name}"
    )


def _build_customer_lookup(master: MasterData) -> DataFrame:
    locations = master.places.withColumnRenamed("city_id", "delivery_city_id")
    return master.follow(
        master.customers, "partner_id", delivery_city_id=locations
    ).selectExpr(
        *master.day_columns,
        "partner_id AS customer_id",
        "partner_name AS customer_name",
        *CITY_NATURAL_KEY,
        _not_null_flag_sql("has_customer", "partner_name"),
        _not_null_flag_sql("has_city", *CITY_NATURAL_KEY),
    )


def _build_item_lookup(master: MasterData) -> DataFrame:
    suppliers = master.suppliers.selectExpr(
        *master.day_columns, "partner_id AS supplier_id", "partner_name"
    )
    return master.follow(
        master.items, "stock_item_id", supplier_id=suppliers
    ).selectExpr(
        *master.day_columns,
        "stock_item_id",
        "stock_item_name AS product_name",
        "partner_name AS supplier_name",
        _not_null_flag_sql("has_product", "stock_item_name"),
        _not_null_flag_sql("has_supplier", "partner_name"),
    )


def _build_salesperson_lookup(master: MasterData) -> DataFrame:
    """Map people to salespeople by logon. Logons shared by several salespeople stay unmatched."""
    unique_logons = (
        SALESPEOPLE.members(master, "full_name", "logon_name")
        .groupBy(*master.day_columns, "logon_name")
        .agg(F.min("full_name").alias("salesperson_name"), count("*").alias("holders"))
        .filter("holders = 1")
    )
    return master.follow(
        master.people, "person_id", logon_name=unique_logons
    ).selectExpr(
        *master.day_columns,
        "person_id AS salesperson_person_id",
        "logon_name",
        "salesperson_name",
        _not_null_flag_sql("has_salesperson", "salesperson_name"),
    )
