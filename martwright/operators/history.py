"""Derive a dimension's history from all of its snapshots in one pass, without persisting anything.

``members`` has one row per member and ``snapshot_date``, and ``snapshot_dates`` lists the loads,
oldest first. A member's group is therefore never larger than the number of loads.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    count_if,
    date_sub,
    element_at,
    get,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from martwright.functions.literals import array_literal
from martwright.operators.scd import Dimension
from martwright.sources.snapshots import SNAPSHOT_DATE

CHANGE_TYPES = ("new", "returned", "changed", "unchanged", "dropped")
# Column holding the number of the load that creates a row; 0 for a pre-existing row.
FIRST_LOAD = "first"


def load_number(snapshot_dates: Sequence[date]) -> Column:
    """Return the 1-based position of a row's ``snapshot_date`` in ``snapshot_dates``."""
    return array_position(
        array_literal(snapshot_dates, "date"), col(SNAPSHOT_DATE)
    ).cast("int")


def replay_versions(
    dimension: Dimension, members: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return the versions produced by loading the snapshots in order, without surrogate keys."""
    loads = members.withColumns(
        {FIRST_LOAD: load_number(snapshot_dates), "start_date": lit(None)}
    )
    return _collapse_versions(
        dimension, loads.drop(SNAPSHOT_DATE), snapshot_dates, True
    ).drop(FIRST_LOAD)


def replay_changes(
    dimension: Dimension,
    existing: DataFrame,
    members: DataFrame,
    load_dates: Mapping[date, date],
    last_is_complete: bool = True,
) -> DataFrame:
    """Return the rows inserted or updated by loading each snapshot in order on its load date.

    Inserted rows have a null key and their `FIRST_LOAD`. If ``last_is_complete`` is false, members
    missing from the last snapshot are not expired.
    """
    staged = members.select(
        load_number([*load_dates]).alias(FIRST_LOAD), *dimension.columns
    )
    current = (
        existing.filter("end_date IS NULL") if dimension.keeps_history else existing
    )
    baseline = current.withColumn(FIRST_LOAD, lit(0)).drop("end_date")
    loads = baseline.unionByName(staged, allowMissingColumns=True)
    is_insert = col(FIRST_LOAD) > 0
    if dimension.keeps_history:
        versions = _collapse_versions(
            dimension, loads, [*load_dates.values()], last_is_complete
        )
        return versions.filter(is_insert | isnotnull("end_date"))

    values = struct(*dimension.columns)
    first_and_last = loads.groupBy(*dimension.identity().values()).agg(
        F.min(FIRST_LOAD).alias(FIRST_LOAD),
        F.max(dimension.key).alias(dimension.key),
        min_by(values, FIRST_LOAD).alias("old"),
        max_by(values, FIRST_LOAD).alias("new"),
    )
    changed = first_and_last.filter(
        is_insert | dimension.has_changed(col("old"), col("new"))
    )
    return changed.select(FIRST_LOAD, dimension.key, "new.*")


def _collapse_versions(
    dimension: Dimension,
    loads: DataFrame,
    load_dates: Sequence[date],
    last_is_complete: bool,
) -> DataFrame:
    """Collapse each member's consecutive loads with equal values into one effective-dated version.

    Each load is compared with the initial values of the member's current version, not with the
    previous load. That matters under a rule that ignores nulls, so this uses a fold, not ``lag``.
    """

    def merge_load(versions: Column, load: Column) -> Column:
        current = element_at(versions, -1)
        extends_current = (
            load["last"] == current["last"] + 1
        ) & ~dimension.has_changed(current, load)
        prior_versions = F.slice(versions, 1, size(versions) - 1)
        extended = array_append(prior_versions, current.withField("last", load["last"]))
        return when(extends_current, extended).otherwise(array_append(versions, load))

    load_struct = struct(col(FIRST_LOAD).alias("last"), *loads.columns)
    by_member = loads.groupBy(*dimension.identity().values()).agg(
        sort_array(collect_list(load_struct)).alias("loads"),
        F.max(FIRST_LOAD).alias("last_seen"),
    )
    versions = aggregate(
        F.slice("loads", 2, size("loads")), F.slice("loads", 1, 1), merge_load
    )
    date_array = array_literal(load_dates, "date")
    last_load = col("last")
    dropped_in_latest = (last_load == col("last_seen")) & (
        last_load == len(load_dates) - 1
    )
    effective_dates = {
        "start_date": coalesce("start_date", get(date_array, col(FIRST_LOAD) - 1)),
        "end_date": when(
            ~dropped_in_latest | last_is_complete,
            date_sub(get(date_array, last_load), 1),
        ),
    }
    dated_versions = by_member.select("last_seen", inline(versions)).withColumns(
        effective_dates
    )
    return dated_versions.drop("last_seen", "last")


def count_changes(
    dimension: Dimension, members: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return a ``<change_type>_members`` count per ``load_date`` for each of `CHANGE_TYPES`."""
    member_window = Window.partitionBy(*dimension.identity().values()).orderBy("load")
    load, values = col("load"), col("values")
    previous_load = lag(load).over(member_window)
    next_load = lead(load).over(member_window)
    change_type = (
        when(previous_load.isNull(), "new")
        .when(previous_load != load - 1, "returned")
        .when(dimension.has_changed(col("previous_values"), values), "changed")
        .otherwise("unchanged")
    )
    is_dropped_next = (load < len(snapshot_dates)) & ~next_load.eqNullSafe(load + 1)
    changes = (
        members.withColumns(
            {
                "load": load_number(snapshot_dates),
                "values": struct(dimension.attributes),
            }
        )
        .withColumn("previous_values", lag(values).over(member_window))
        .select(
            load,
            change_type.alias("arrival"),
            when(is_dropped_next, load + 1).alias("dropped_in"),
        )
        .selectExpr(
            "stack(2, load, arrival, dropped_in, 'dropped') AS (load, movement)"
        )
        .dropna(subset="load")
    )
    # Include every load so that one with no members to count still gets a row of zeros.
    all_loads = members.sparkSession.range(1, len(snapshot_dates) + 1, numPartitions=1)
    return (
        changes.union(all_loads.selectExpr("int(id)", "NULL"))
        .groupBy(
            try_element_at(array_literal(snapshot_dates, "date"), load).alias(
                "load_date"
            )
        )
        .agg(
            *(
                count_if(col("movement") == t).alias(f"{t}_members")
                for t in CHANGE_TYPES
            )
        )
    )
