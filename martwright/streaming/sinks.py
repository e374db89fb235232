"""Idempotent sinks for streaming micro-batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from martwright.sources.change_log import ChangeLog
from martwright.sources.published import PublishedTable
from martwright.streaming.runner import run_stream


def get_affected_partitions(batch_df: DataFrame, partition_col: Column | str) -> list:
    """Return the distinct partition values in a micro-batch."""
    return [value for (value,) in batch_df.select(partition_col).distinct().collect()]


def append_once(
    table: PublishedTable, rows: DataFrame, batch_id: int, is_sorted: bool = False
) -> None:
    """Append a micro-batch unless already committed. Its ID and rows are published atomically."""
    if table.note("batch_id", -1) < batch_id:
        table.prepare_append(rows, is_sorted=is_sorted).with_notes(
            batch_id=batch_id
        ).publish()


def upsert_stream_aggregates(
    aggregated: DataFrame, path: str, keys: Sequence[str], every: str | None = None
) -> DataFrame:
    """Upsert a streaming aggregation into a table by ``keys`` and return the current rows.

    Spark emits only the keys updated in each micro-batch, and only those rows are written.
    """
    table = ChangeLog(aggregated.sparkSession, path, aggregated.schema, keys)
    run_stream(
        aggregated, lambda df, _: table.prepare_changes(df).publish(), table, every
    )
    return table.current_rows()
