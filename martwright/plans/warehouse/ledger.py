"""Track processed order headers and lines to determine which are still pending.

The ledger has an entry for each header and line that became a fact or a reject. Pending records
are found by reconciling it with the sources, so late-arriving orders are picked up regardless of
their dates. Reconciliation reads only ids. It first compares checksums over blocks of order ids,
which needs minimal shuffling, and then compares individual orders in the mismatched blocks.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from martwright.functions.dates import first_on_or_after
from martwright.operators.joins import join_unskewed, join_lookup, join_lookups
from martwright.operators.key_sets import flag_members, key_set
from martwright.operators.sizing import repartition_if_small
from martwright.plans.warehouse.orders import (
    OrderLookups,
    Orders,
    date_key_or_unknown,
    order_id_range_filter,
)
from martwright.plans.warehouse.schemas import LEDGER_SCHEMA
from martwright.sources.published import PublishedTable
from martwright.sources.scratch import Scratch
from martwright.sources.snapshots import SNAPSHOT_DATE

BLOCK_BITS = 14


class PendingOrders(NamedTuple):
    """A batch of ``orders`` with a header or lines still to be loaded.

    Each order has the ``snapshot_date`` of its run, unless its header is missing or undated. Rows
    in ``new_lines`` are pending only if they belong to one of these orders.
    """

    orders: DataFrame
    new_lines: DataFrame
    order_dates: list[date]
    run_days: list[date]

    @property
    def headers(self) -> DataFrame:
        """The headers that have not been loaded yet."""
        return self.orders.filter("has_header AND NOT header_is_loaded")

    @property
    def lines(self) -> DataFrame:
        """The pending lines, joined to their orders."""
        # Use a two-column, null-safe join key so that lines with a null order id still match.
        join_keys = {"_order": zeroifnull("order_id"), "_has_id": isnotnull("order_id")}
        join_inputs = (
            df.withColumns(join_keys).drop("order_id")
            for df in (self.new_lines, self.orders)
        )
        joined_df = join_lookup(*join_inputs, [*join_keys], "inner", "order_line_id")
        return joined_df.withColumn("order_id", expr("IF(_has_id, _order, NULL)")).drop(
            *join_keys
        )

    def described_lines(self, lookups: OrderLookups) -> DataFrame:
        """Enrich `lines` from their run's lookups. An order without lines gets a null-id line.

        Customers and people are looked up once per order, so the lines are shuffled at most twice.
        """
        customer_join, item_join, person_join = (
            (lookup, [SNAPSHOT_DATE, key]) for key, lookup in lookups.by_id().items()
        )
        orders = join_lookups(
            self.orders, [customer_join, person_join], row_id="order_id"
        )
        lines = self._replace(orders=orders).lines
        lines = join_lookups(
            lines, [item_join], row_id="order_line_id", origin=self.new_lines
        )
        return lines.unionByName(
            self.headers.filter("NOT has_lines"), allowMissingColumns=True
        )


def build_ledger_entries(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Build ledger entries for ``headers`` and ``lines``. The lines must have a ``date_key``."""
    header_entries = headers.select("order_id", lit(None), date_key_or_unknown())
    line_entries = lines.select("order_id", "order_line_id", "date_key")
    return line_entries.filter("order_line_id IS NOT NULL").union(header_entries)


class OrderLedger(PublishedTable):
    """The ledger table, partitioned by order date. Header entries have a null line id."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/order_ledger", LEDGER_SCHEMA, "date_key")

    def waiting(
        self,
        orders: Orders,
        run_dates: Sequence[date],
        header_filter: Column,
        scratch: Scratch,
    ) -> PendingOrders | None:
        """Find pending orders, except any dated after the last run or failing ``header_filter``."""
        mismatched_orders = scratch.materialize(
            self._unbalanced_orders(orders, scratch)
        )
        id_filter = order_id_range_filter(mismatched_orders) | isnull("order_id")
        date_filter = isnull("order_date") | (col("order_date") <= run_dates[-1])
        headers = orders.headers.filter(id_filter & date_filter & header_filter)
        headers = headers.withColumn("has_order", lit(True))
        pending_orders = scratch.materialize(
            join_unskewed(mismatched_orders, headers, "order_id", "left")
            .filter("has_order OR (has_lines AND NOT has_header)")
            .withColumn(SNAPSHOT_DATE, first_on_or_after("order_date", run_dates))
        )
        date_rows = (
            pending_orders.groupBy("order_date", SNAPSHOT_DATE)
            .agg(F.max("is_begun"))
            .collect()
        )
        if not date_rows:
            return None

        lines = repartition_if_small(orders.lines.filter(id_filter), "order_line_id")
        if self.version().folders:
            # Most lines are already loaded, so filter them out before any shuffle.
            pending_ids = {
                "order_id": scratch.materialize(key_set(pending_orders, "order_id"))
            }
            flagged_lines = flag_members(lines, pending_ids, "order_line_id")
            lines = flagged_lines.filter("has_order_id OR order_id IS NULL").drop(
                "has_order_id"
            )
        if any(is_partially_loaded for *_, is_partially_loaded in date_rows):
            # Use a struct as a null-safe join key so that lines with a null order id still match.
            join_key = struct("order_id")
            entries = self.read().filter(id_filter & isnotnull("order_line_id"))
            entries = entries.withColumn("order", join_key)
            partially_loaded_orders = pending_orders.filter("is_begun").select(
                join_key.alias("order")
            )
            loaded_lines = join_lookup(
                entries, partially_loaded_orders, "order", "left_semi", "order_line_id"
            )
            lines = join_unskewed(
                lines,
                loaded_lines.select("order_line_id"),
                "order_line_id",
                "left_anti",
            )

        return PendingOrders(
            pending_orders,
            lines,
            sorted(order_date for order_date, *_ in date_rows if order_date),
            sorted({run_date for _, run_date, _ in date_rows if run_date}),
        )

    def _unbalanced_orders(self, orders: Orders, scratch: Scratch) -> DataFrame:
        """Return the orders whose source header and lines do not match their ledger entries."""
        entries = (
            orders.lines.selectExpr("order_id", "order_line_id", "false AS is_loaded")
            .union(orders.headers.selectExpr("order_id", "NULL", "false"))
            .union(self.read().selectExpr("order_id", "order_line_id", "true"))
            .withColumn("is_header", isnull("order_line_id"))
            .withColumn("block", coalesce(shiftright("order_id", BLOCK_BITS), lit(-1)))
        )
        # Records present in both the sources and the ledger cancel out in the XOR checksum.
        checksum = bit_xor(xxhash64("order_id", "is_header", "order_line_id")).alias(
            "balance"
        )
        if self.version().folders:
            mismatched_blocks = (
                entries.groupBy("block")
                .agg(checksum)
                .filter("balance <> 0")
                .select("block")
            )
            entries = join_lookup(
                entries, scratch.materialize(mismatched_blocks), "block", "left_semi"
            )
        return (
            entries.groupBy("order_id")
            .agg(
                checksum,
                expr("any(is_header AND NOT is_loaded) AS has_header"),
                expr("any(NOT is_header AND NOT is_loaded) AS has_lines"),
                expr("any(is_header AND is_loaded) AS header_is_loaded"),
                expr("any(is_loaded) AS is_begun"),
            )
            .filter("balance <> 0")
            .drop("balance")
        )
