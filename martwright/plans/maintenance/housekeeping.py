"""Maintenance jobs that apply to any published table."""

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.change_log import as_change_log
from martwright.sources.published import PublishedTable


def published_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the current rows of a published table."""
    table = PublishedTable.open(spark, table_dir)
    return (
        change_log.current_rows()
        if (change_log := as_change_log(table))
        else table.read()
    )


def compact_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compact the small files left by repeated appends and return the table's rows."""
    table = PublishedTable.open(spark, table_dir)
    if change_log := as_change_log(table):
        change_log.compact()
    else:
        table.replace(
            table.read() if table.partition_by else table.read().hint("rebalance")
        )
    return published_rows(spark, table_dir)


def unused_folders(spark: SparkSession, table_dir: str) -> DataFrame:
    """List a table's superseded data folders.

    Delete them only when no load is running and no reader is using an older version.
    """
    folders = PublishedTable.open(spark, table_dir).unused_folders()
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")
