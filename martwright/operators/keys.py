"""Generate consecutive integer surrogate keys in parallel."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    spark_partition_id,
)

from martwright.functions.literals import array_literal
from martwright.sources.scratch import Scratch


class KeyAssignment(NamedTuple):
    """Rows with their surrogate keys populated, and the highest key assigned so far."""

    rows: DataFrame
    last_key: int
    is_empty: bool


def assign_keys(
    df: DataFrame, key: str, order_by: Sequence[str], max_key: int, scratch: Scratch
) -> KeyAssignment:
    """Fill nulls in ``key`` with ``max_key + 1``, ``max_key + 2``, ... in ``order_by`` order.

    Rows are range-partitioned, numbered within each partition and materialized so that retries
    cannot change the numbering. Each partition is then offset to continue from the previous one.
    Only one count per partition is collected. If ``order_by`` has no ties, the keys do not depend
    on the input partitioning.
    """
    numbered = scratch.materialize(
        df.orderBy(isnotnull(key), *order_by).withColumns(
            {"_range": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        numbered.groupBy("_range")
        .agg(F.min("_position"), count_if(isnull(key)))
        .collect()
    )

    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 0)
    last_key = max_key
    for partition_id, first_position, null_key_count in partition_stats:
        offsets[partition_id] = last_key + 1 - first_position
        last_key += null_key_count

    new_key = col("_position") + get(array_literal(offsets, "bigint"), "_range")
    keyed = numbered.withColumn(key, coalesce(key, new_key)).drop("_range", "_position")
    return KeyAssignment(keyed, last_key, is_empty=not partition_stats)
