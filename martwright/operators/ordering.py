"""Deduplicate by key and sort without concentrating a large group in one task."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, min_by, spark_partition_id, struct

from martwright.functions.dates import timestamp_ntz_literal


def lowest(*columns: Column | str) -> Column:
    """Return a sort key that orders by each column ascending, with nulls last."""
    return struct(*(term for column in columns for term in (isnull(column), column)))


def latest_first_rank(column: str) -> Column:
    """Return a sort key that orders dates or timestamps descending, with nulls last."""
    return lowest(
        timestamp_ntz_literal(datetime(1970, 1, 1)) - col(column).cast("timestamp_ntz")
    )


def first_per_key(df: DataFrame, keys: Sequence[str], *order_by: Column) -> DataFrame:
    """Return the first row for each key according to ``order_by``, which should have no ties.

    Uses an aggregation rather than a window, so each task shuffles only one row per key, and it
    also works on streaming DataFrames.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    first_rows = df.groupBy(*keys).agg(
        min_by(values, struct(*order_by)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*")


def sort_rows(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort like `DataFrame.orderBy`, but allow many tied rows to be split across partitions."""
    with_partition_id = df.withColumn("_origin", spark_partition_id())
    return with_partition_id.orderBy(*order_by, "_origin").drop("_origin")
