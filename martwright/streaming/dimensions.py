"""Streaming jobs that maintain dimension tables from master data."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.operators.constraints import make_table_audit
from martwright.operators.dimension_table import DimensionTable
from martwright.operators.joins import join_lookup
from martwright.operators.keys import assign_keys
from martwright.operators.ordering import first_per_key, lowest, latest_first_rank
from martwright.plans.warehouse.feeds import PRODUCTS, SALESPEOPLE
from martwright.plans.warehouse.master_data import MasterData
from martwright.sources.change_log import ChangeLog
from martwright.sources.published import PublishedTable
from martwright.sources.scratch import Scratch, resolve_output_folder
from martwright.sources.snapshots import SNAPSHOT_DATE
from martwright.sources.tables import stream_table
from martwright.streaming.runner import run_stream
from martwright.streaming.sinks import append_once


def stream_product_history(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the SCD Type 2 product dimension from incoming full snapshots, oldest first.

    Inserts and updates apply immediately. A missing product's version is expired only once the
    snapshot is complete: when a later one starts arriving or, in an ``availableNow`` run, when all
    files have been read. Late rows rebuild the history from their snapshot date, and versions that
    remain valid keep their surrogate keys. Input rows are retained in ``product_inbox`` for this.
    """
    base_dir = resolve_output_folder(spark, output_dir)
    table = DimensionTable(spark, base_dir, PRODUCTS.dimension)
    items = stream_table(spark, source_dir, "stock_item_snapshots", max_files)
    staging = PublishedTable(
        spark, f"{base_dir}/product_inbox", items.schema, SNAPSHOT_DATE
    )

    def merge_snapshots(latest_is_complete: bool) -> None:
        batch_counts = Counter(
            name.rpartition("=")[2] for name in staging.version().folders
        )
        latest = max(batch_counts, default=None)
        merged = table.note("extracts", {})
        # For each snapshot date: the number of batches received and whether it is complete.
        state = {
            day: [
                count,
                latest_is_complete or day < latest or merged.get(day) == [count, True],
            ]
            for day, count in batch_counts.items()
        }
        if stale_days := [day for day in state if state[day] != merged.get(day)]:
            days = sorted(
                date.fromisoformat(day) for day in state if day >= min(stale_days)
            )
            master = MasterData.read(
                spark, source_dir, stock_item_snapshots=staging.read(days)
            )
            candidate = table.prepare_reloads(
                PRODUCTS.members(master), days, state[latest][1]
            )
            candidate.with_notes(extracts=state).publish()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_once(staging, batch_df, batch_id)
        if every:
            merge_snapshots(latest_is_complete=False)

    run_stream(items, write_batch, staging, every)
    merge_snapshots(latest_is_complete=every is None)
    return table.read()


def stream_salespeople_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest record for each salesperson, regardless of arrival order."""
    dimension = SALESPEOPLE.dimension
    key = dimension.key
    natural_key = list(dimension.natural_key)
    path = f"{resolve_output_folder(spark, output_dir)}/current_salespeople"
    schema = StructType.fromDDL(f"{dimension.schema}, last_seen date NOT NULL")
    table = ChangeLog(spark, path, schema, natural_key)

    people = stream_table(spark, source_dir, "people_snapshots", max_files)
    salespeople = people.filter("is_salesperson AND full_name IS NOT NULL").selectExpr(
        *dimension.columns, f"{SNAPSHOT_DATE} AS last_seen", "person_id"
    )
    latest = first_per_key(
        salespeople, natural_key, latest_first_rank("last_seen"), lowest("person_id")
    )

    def write_batch(updates: DataFrame, _batch_id: int) -> None:
        existing = join_lookup(
            table.read(), updates.select(natural_key), natural_key, "left_semi"
        )
        joined = updates.join(
            existing.select(key, *natural_key).distinct(), natural_key, "left"
        )
        with Scratch(spark) as scratch:
            keyed = assign_keys(
                joined, key, natural_key, table.note("last_key", 0), scratch
            )
            candidate = table.prepare_changes(keyed.rows, make_table_audit(schema, key))
        candidate.with_notes(last_key=keyed.last_key).publish()

    run_stream(latest.drop("person_id"), write_batch, table, every)
    return table.current_rows()
