"""Run streaming queries into published tables with exactly-once results across restarts.

Spark's checkpoint records which files belong to each micro-batch, and an uncommitted batch is
replayed on restart. Batch writers must therefore be idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from martwright.sources.published import PublishedTable
from martwright.sources.scratch import Scratch


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    table: PublishedTable,
    every: str | None = None,
) -> None:
    """Call ``write_batch`` with each micro-batch of new or updated rows and its batch ID.

    By default, process all available data and return. If ``every`` is a trigger interval such as
    ``"5 minutes"``, run until stopped. The checkpoint is stored under the path of ``table``.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize so that state is updated only once and the sink can plan with size statistics.
        with Scratch(spark) as scratch:
            write_batch(scratch.materialize(batch_df), batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{table.path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
