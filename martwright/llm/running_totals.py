"""Compute globally ordered running totals in parallel across partitions."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import get, spark_partition_id

from martwright.functions.literals import array_literal
from martwright.sources.scratch import Scratch


class RunningTotalsResult(NamedTuple):
    """Rows with their running totals, and the grand totals keyed by column name."""

    rows: DataFrame
    totals: dict[str, float]


def add_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    scratch: Scratch,
) -> RunningTotalsResult:
    """Add an inclusive cumulative sum column for each of ``amounts``, ordered by ``order``.

    Rows are range-partitioned, which splits skewed groups, and materialized so that a retry cannot
    change the partition boundaries. Each partition is then offset by the total of the preceding
    ones. Only one row of sums per partition is collected to the driver. ``order`` must have no
    ties, and amounts must not be null.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    staged = scratch.materialize(partitioned)
    sums_df = staged.groupBy("_range").agg(
        *(F.sum(a).alias(name) for name, a in amounts.items())
    )
    sums = {row["_range"]: row for row in sums_df.collect()}
    ranges = range(max(sums, default=-1) + 1)

    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns, totals = {}, {}
    for (name, amount), (_, sum_type) in zip(amounts.items(), sums_df.dtypes[1:]):
        offsets = list(
            accumulate((sums[r][name] if r in sums else 0 for r in ranges), initial=0)
        )
        offset = get(array_literal(offsets, sum_type), "_range")
        columns[name], totals[name] = offset + F.sum(amount).over(window), offsets[-1]
    return RunningTotalsResult(staged.withColumns(columns).drop("_range"), totals)
