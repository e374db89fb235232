"""Lookup joins that keep partitions balanced when join keys are skewed."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    inline_outer,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from martwright.functions.literals import array_literal
from martwright.operators.sizing import estimated_bytes, measured_bytes, source_bytes
from martwright.parallel import run_in_parallel

# A key is hot if it has at least this fraction of an average partition's rows. It is then salted
# into smaller buckets, so that several of them can hash to one partition without causing skew.
HOT_LOAD = 1 / 4
PIECE_LOAD = 1 / 16
# Sample fraction for profiling keys, and the minimum sampled count for a key to be worth salting.
PROFILE_FRACTION = 0.01
MIN_SIGHTINGS = 100
# Maximum scan size for measuring a lookup, as a fraction of the input whose shuffle it could avoid.
MEASURING_BUDGET = 0.1
# Spark's estimates use compressed file sizes and ignore exploded rows, so they can be 100x too low.
# Estimates above the first limit are verified; the measured size may then be up to the second.
TRUSTED_ESTIMATE = 128 << 10
UNPACKED_BYTES = 16 << 20
# Target stored input per task for a large join, used only if the task count falls in this range.
JOIN_TASK_BYTES = 8 << 20
SIZED_TASKS = range(2, 20_000)

JoinKeys = str | Sequence[str]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    how: str = "left",
    row_id: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a single lookup. See `join_lookups`."""
    return join_lookups(rows, [(lookup, on)], how, row_id)


def join_lookups(
    rows: DataFrame,
    lookups: Iterable[tuple[DataFrame, JoinKeys]],
    how: str = "left",
    row_id: str | None = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to each lookup on its join keys, with the same result as plain joins.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. A lookup that passes
    `fits_broadcast` is broadcast. The rest use a shuffle join in which the rows of each hot key,
    including null, are salted across tasks, and only the lookup rows for those keys are
    replicated. The salt is derived from ``row_id`` if given, and otherwise from the input
    partition ID; either way, a retried task sends each row to the same partition.

    If ``rows`` is expensive to compute, pass its upstream DataFrame as ``origin``. Hot keys are
    then detected there, using whichever of each lookup's join keys it contains.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be joined as {how!r}")
    lookups = [(lookup, _as_key_list(on)) for lookup, on in lookups]
    broadcast_flags = check_broadcast_eligibility(
        [lookup for lookup, _ in lookups], rows
    )
    origin = rows if origin is None else origin

    def get_profile_keys(keys: Sequence[str]) -> Sequence[str]:
        return (
            keys if origin is rows else [key for key in keys if key in origin.columns]
        )

    shuffle_keys = [
        get_profile_keys(keys)
        for (_, keys), can_broadcast in zip(lookups, broadcast_flags)
        if not can_broadcast
    ]
    skew_profiles = iter(find_hot_keys(origin, shuffle_keys))

    joined = rows
    for (lookup, keys), can_broadcast in zip(lookups, broadcast_flags):
        if can_broadcast:
            joined = joined.join(broadcast(lookup), keys, how)
        elif hot_keys := next(skew_profiles):
            salted, replicated = _salt_join_sides(
                joined, lookup, get_profile_keys(keys), hot_keys, row_id
            )
            joined = join_unskewed(salted, replicated, [*keys, "_salt"], how).drop(
                "_salt"
            )
        else:
            joined = join_unskewed(joined, lookup, keys, how)
    return joined


def join_unskewed(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys, how: str
) -> DataFrame:
    """Join on unskewed keys, avoiding a broadcast based on an unreliable size estimate.

    Large inputs are split into fixed-size partitions for a shuffle hash join, with the lookup as
    the build side. This needs no sort, and memory per task stays constant as the inputs grow.
    """
    keys = _as_key_list(on)
    estimate = estimated_bytes(lookup)
    if estimate <= TRUSTED_ESTIMATE:
        return rows.join(lookup, keys, how)
    if num_partitions := _estimate_join_partitions(rows, lookup):
        build_side = lookup.repartition(num_partitions, *keys).hint("shuffle_hash")
        return rows.repartition(num_partitions, *keys).join(build_side, keys, how)
    would_broadcast = estimate <= _get_broadcast_threshold(lookup)
    return rows.join(lookup.hint("merge") if would_broadcast else lookup, keys, how)


def join_deduplicated(
    rows: DataFrame, lookup: DataFrame, on: str, row_id: str
) -> DataFrame:
    """Deduplicate ``lookup`` by key and inner join to it, for a lookup too large to shuffle twice.

    The sort-merge join reuses the partitioning from the deduplication. Rows with hot keys are
    salted by ``row_id`` instead, and only their lookup rows are shuffled again. ``on`` must have
    the same type on both sides.
    """
    # A cast inside the join would add another shuffle, even if it only changed nullability.
    deduplicated = lookup.withColumn(
        on, col(on).cast(rows.schema[on].dataType)
    ).dropDuplicates([on])
    if not (hot_keys := find_hot_keys(rows, [[on]])[0]):
        return rows.join(deduplicated.hint("merge"), on)
    is_hot = xxhash64(on).isin(*hot_keys)
    salted, replicated = _salt_join_sides(
        rows.filter(is_hot), deduplicated.filter(is_hot), [on], hot_keys, row_id
    )
    hot_joined = join_unskewed(salted, replicated, [on, "_salt"], "inner").drop("_salt")
    return (
        rows.filter(~is_hot)
        .join(deduplicated.hint("merge"), on)
        .unionByName(hot_joined)
    )


def join_range_partitioned(
    rows: DataFrame,
    lookup: DataFrame,
    partition_col: str,
    on: str,
    row_id: str,
    origin: DataFrame,
) -> DataFrame:
    """Left join on ``partition_col`` (never null) and ``on``, leaving the output sorted by both.

    This avoids an extra shuffle of the wider, joined rows when writing partitioned by
    ``partition_col``. Values of ``on`` that are hot in ``origin`` are salted across tasks.
    """
    keys = [partition_col, on]
    num_partitions = _estimate_join_partitions(rows, lookup)
    values = struct(*(name for name in lookup.columns if name not in keys)).alias(
        "_values"
    )
    lookup = lookup.dropna(subset=on).select(*keys, values)
    if hot_keys := find_hot_keys(origin, [[on]])[0]:
        rows, lookup = _salt_join_sides(rows, lookup, [on], hot_keys, row_id)
        keys.append("_salt")
    combined = rows.unionByName(lookup, allowMissingColumns=True)
    combined = (
        combined.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else combined.repartitionByRange(*keys)
    )
    return (
        combined.withColumn(
            "_matches", collect_list("_values").over(Window.partitionBy(*keys))
        )
        .filter("_values IS NULL")
        .select("*", inline_outer("_matches"))
        .drop("_values", "_matches", "_salt")
    )


def fits_broadcast(lookup: DataFrame, rows: DataFrame) -> bool:
    """Whether ``lookup`` is within ``spark.sql.autoBroadcastJoinThreshold``, and small in memory.

    One that Spark takes for small must also measure no more than the threshold or `UNPACKED_BYTES`.
    Spark multiplies the sizes of joined tables, and would shuffle ``rows`` before finding out that
    a derived lookup is small. So a lookup that Spark cannot vouch for is measured, provided that
    what it reads is small, or slight next to ``rows``.
    """
    threshold = _get_broadcast_threshold(lookup)
    if threshold < 0:
        return False
    if (estimate := estimated_bytes(lookup)) <= threshold:
        return estimate <= TRUSTED_ESTIMATE or measured_bytes(lookup) <= max(
            threshold, UNPACKED_BYTES
        )
    max_scan_bytes = max(threshold, source_bytes(rows) * MEASURING_BUDGET)
    return (
        source_bytes(lookup) <= max_scan_bytes and measured_bytes(lookup) <= threshold
    )


def check_broadcast_eligibility(
    lookups: Iterable[DataFrame], rows: DataFrame
) -> list[bool]:
    """Run `fits_broadcast` on several lookups concurrently."""
    checks = [partial(fits_broadcast, lookup, rows) for lookup in lookups]
    return run_in_parallel(rows.sparkSession, checks)


def find_hot_keys(
    rows: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[dict[int, int]]:
    """For each set of key columns, map each hot key's ``xxhash64`` to its number of salt buckets.

    All sets are profiled in one pass. Each has at most ``1 / HOT_LOAD`` hot keys per shuffle
    partition, regardless of the data. Sampling is safe because a missed key affects only
    performance. Results are collected as constants so that both sides of a join use the same keys.
    """
    hot_keys: list[dict[int, int]] = [{} for _ in key_sets]
    if not key_sets:
        return hot_keys
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The last entry is the same for all rows, so its count is the sample size.
    hashes = array(*(xxhash64(*keys) for keys in key_sets), lit(0))
    top_keys = (
        rows.sample(fraction=PROFILE_FRACTION, seed=0)
        .select(posexplode(hashes).alias("key_set", "key_hash"))
        .groupBy("key_set", "key_hash")
        .count()
        .filter(col("count") >= MIN_SIGHTINGS)
        .orderBy(desc("count"))
        .take(len(key_sets) * int(num_partitions / HOT_LOAD) + 1)
    )
    for set_index, key_hash, key_count in top_keys:
        load_factor = key_count / top_keys[0]["count"] * num_partitions
        if set_index < len(key_sets) and load_factor >= HOT_LOAD:
            hot_keys[set_index][key_hash] = math.ceil(load_factor / PIECE_LOAD)
    return hot_keys


def _as_key_list(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_join_partitions(*sides: DataFrame) -> int | None:
    """Return a partition count in full task waves; None if the size is small, huge or unknown."""
    num_tasks = max(map(source_bytes, sides)) // JOIN_TASK_BYTES
    num_cores = sides[0].sparkSession.sparkContext.defaultParallelism
    return (
        math.ceil(num_tasks / num_cores) * num_cores
        if num_tasks in SIZED_TASKS
        else None
    )


def _salt_join_sides(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: Mapping[int, int],
    row_id: str | None,
) -> tuple[DataFrame, DataFrame]:
    hot_key_array = arrays_zip(
        array_literal([*hot_keys], "bigint"), array_literal([*hot_keys.values()], "int")
    )
    hot_keys_df = (
        rows.sparkSession.range(1).select(inline(hot_key_array)).toDF("_hot", "_pieces")
    )
    # Equal values of different types hash differently, so cast both sides to the types in `rows`.
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged = df.join(broadcast(hot_keys_df), key_hash == col("_hot"), "left")
        return flagged.withColumn("_salt", salt).drop("_hot", "_pieces")

    num_buckets = coalesce("_pieces", lit(1))
    salted = add_salt(
        rows, pmod(F.hash(row_id) if row_id else spark_partition_id(), num_buckets)
    )
    replicated = add_salt(lookup, explode(sequence(lit(0), num_buckets - 1)))
    return salted, replicated
