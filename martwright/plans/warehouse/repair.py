"""Repair an inconsistent warehouse in the legacy layout and log every change."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    date_from_unix_date,
    expr,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from martwright.operators.changes import replicate_rows
from martwright.operators.constraints import raise_on_violations
from martwright.operators.joins import join_lookup, join_lookups
from martwright.parallel import run_in_parallel
from martwright.plans.warehouse.audit import HAS_VALID_DATE_RANGE, count_violations
from martwright.plans.warehouse.calendar import (
    build_calendar_rows,
    parse_distinct_date_keys,
    parse_date_key,
)
from martwright.plans.warehouse.legacy import (
    MEMBER_KINDS,
    VERSIONED_KINDS,
    LegacyStar,
    get_legacy_tables,
)
from martwright.plans.warehouse.orders import CITY_NATURAL_KEY
from martwright.sources.published import Candidate, PublishedTable
from martwright.sources.schemas import SOURCE_SCHEMAS
from martwright.sources.scratch import Scratch, resolve_output_folder

LOG_SCHEMA = """
    table_name string, action_name string, key_value bigint, row_count bigint, new_key bigint,
    new_end_date date
"""
_IS_RETAINED = "action_name IS NULL OR action_name IN ('shortened', 'repointed')"


def warehouse_repair(
    spark: SparkSession, warehouse_dir: str, repaired_dir: str | None = None
) -> DataFrame:
    """Publish a repaired copy of a warehouse that passes the audit, and return the change log.

    The date dimension is rebuilt. In the other dimensions, rows with a missing key or start date,
    or with conflicting values for the same key, are *quarantined*. Duplicates that differ only in
    end date are *dropped*, keeping the earliest. A member or version with several surrogate keys
    is *merged* into the lowest key, and a version that overlaps the next is *shortened*.

    Facts are *repointed* to the merged keys, and quarantined if they then have a missing value or
    no matching dimension row. Quarantined rows are appended unchanged to ``*_quarantine`` tables,
    and the log is appended to ``repair_log``. Repairing the output again changes nothing.
    """
    source = LegacyStar.read(spark, warehouse_dir)
    folder = resolve_output_folder(spark, repaired_dir)
    is_known_kind = col("member_kind").isin(*MEMBER_KINDS)
    members = source.stored_members.filter(is_known_kind).withColumn(
        "table_name", col("member_kind")
    )
    cities = source.stored_cities.selectExpr(
        "*",
        "'stored_cities' AS table_name",
        "date(NULL) AS start_date",
        "date(NULL) AS end_date",
    )
    with Scratch(spark) as scratch:
        steps = [
            partial(
                _plan_dimension_repairs, cities, "city_key", CITY_NATURAL_KEY, scratch
            ),
            partial(
                _plan_dimension_repairs, members, "member_key", ["member_name"], scratch
            ),
        ]
        cities, members = run_in_parallel(spark, steps)
        facts = scratch.materialize(
            _plan_fact_repairs(source.stored_facts, cities, members)
        )
        repair_plans = {
            "stored_cities": cities,
            "stored_members": members,
            "stored_facts": facts,
        }

        date_keys = source.stored_dates.select("date_key").union(
            facts.select("date_key")
        )
        other_members = source.stored_members.filter(~is_known_kind)
        repaired = LegacyStar(
            build_calendar_rows(parse_distinct_date_keys(date_keys)),
            _get_retained_rows(cities),
            _get_retained_rows(members)
            .select(other_members.columns)
            .union(other_members),
            facts.filter(_IS_RETAINED).select("followed.*"),
        )
        tables = get_legacy_tables(spark, folder)
        log_table = PublishedTable(spark, f"{folder}/repair_log", LOG_SCHEMA)
        steps = [
            partial(
                log_table.prepare_append,
                reduce(DataFrame.union, map(_build_repair_log, repair_plans.values())),
            ),
            *(
                partial(_prepare_quarantine, folder, *table)
                for table in repair_plans.items()
            ),
            *(
                partial(tables[name].prepare_replace, rows)
                for name, rows in vars(repaired).items()
            ),
        ]
        candidates = run_in_parallel(spark, steps)

    violations = count_violations(
        LegacyStar(*(candidate.read() for candidate in candidates[-len(tables) :]))
    )
    detail = concat_ws(" ", "table_name", "column_name", "key_value").alias("detail")
    raise_on_violations(
        violations.select(col("rule_name").alias("rule"), detail, "row_count")
    )
    previous_version = log_table.version()
    for candidate in candidates:
        candidate.publish()
    return log_table.read_since(previous_version)


def _plan_dimension_repairs(
    rows: DataFrame, key: str, names: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Tag distinct dimension rows with an ``action_name`` (null if unchanged) and ``row_count``.

    ``key`` is the surrogate key column and ``names`` lists the natural key columns.
    """
    is_versioned = col("table_name").isin(*VERSIONED_KINDS)
    distinct_rows = rows.groupBy(rows.columns).count().withColumn("key_value", col(key))
    values = struct(*(name for name in rows.columns if name != "end_date"))
    by_key = rows.filter(isnotnull(key) & (isnotnull("start_date") | ~is_versioned))
    by_key = by_key.groupBy("table_name", key).agg(
        (F.min(values) == F.max(values)).alias("agrees"),
        F.min("end_date").alias("earliest_end"),
    )
    is_valid = col("agrees").eqNullSafe(True) & (
        isnotnull("start_date") | ~is_versioned
    )
    retained_count = (is_valid & col("end_date").eqNullSafe(col("earliest_end"))).cast(
        "bigint"
    )
    actions = array(
        _action_struct(lit(None).cast("string"), retained_count),
        _action_struct(
            when(is_valid, "dropped").otherwise("quarantined"),
            col("count") - retained_count,
        ),
    )
    classified = scratch.materialize(
        join_lookup(distinct_rows, by_key, ["table_name", key])
        .select(*rows.columns, "key_value", inline(actions))
        .filter("row_count > 0")
        .withColumn("start", when(is_versioned, unix_date("start_date")).otherwise(0))
    )

    has_natural_key = reduce(Column.__and__, map(isnotnull, names))
    is_eligible = (
        isnull("action_name")
        & has_natural_key
        & (~is_versioned | expr(HAS_VALID_DATE_RANGE))
    )
    eligible = classified.filter(is_eligible)
    version_columns = ["table_name", *names, "start"]
    next_start = lead("start").over(
        Window.partitionBy("table_name", *names).orderBy("start")
    )
    versions = eligible.groupBy(version_columns).agg(
        F.min(key).alias("lowest_key"),
        date_from_unix_date(next_start - 1).alias("latest_end"),
    )
    is_merged = col(key) != col("lowest_key")
    overlaps_next = expr(
        "latest_end IS NOT NULL AND coalesce(end_date > latest_end, true)"
    )
    changes = {
        "action_name": when(is_merged, "merged").when(overlaps_next, "shortened"),
        "new_key": when(is_merged, col("lowest_key")),
        "new_end_date": when(~is_merged & overlaps_next, col("latest_end")),
    }
    with_repairs = join_lookup(
        eligible, versions, version_columns, "inner", row_id=key
    ).withColumns(changes)
    ineligible = classified.filter(~is_eligible)
    return scratch.materialize(
        with_repairs.unionByName(ineligible, allowMissingColumns=True)
    )


def _plan_fact_repairs(
    facts: DataFrame, cities: DataFrame, members: DataFrame
) -> DataFrame:
    """Tag each fact with an ``action_name``; ``followed`` holds the row with remapped keys."""

    def build_key_lookup(judged: DataFrame, key: str) -> tuple[DataFrame, str]:
        retained_or_merged = judged.filter(f"{_IS_RETAINED} OR action_name = 'merged'")
        new_key = coalesce("new_key", "key_value")
        return (
            retained_or_merged.select("key_value", new_key).toDF(key, f"new_{key}"),
            key,
        )

    lookups = [
        build_key_lookup(members.filter(col("table_name") == k), f"{k}_key")
        for k in MEMBER_KINDS
    ]
    lookups.append(build_key_lookup(cities, "city_key"))
    new_keys = {key: col(f"new_{key}") for _, key in lookups}
    new_keys["date_key"] = when(parse_date_key("date_key").isNotNull(), col("date_key"))
    remapped_columns = [
        new_keys.get(name, col(name)).alias(name) for name in facts.columns
    ]
    is_invalid = reduce(Column.__or__, map(isnull, remapped_columns))
    is_changed = struct(remapped_columns) != struct(facts.columns)
    return join_lookups(facts, lookups).select(
        *facts.columns,
        struct(remapped_columns).alias("followed"),
        when(is_invalid, "quarantined")
        .when(is_changed, "repointed")
        .alias("action_name"),
        lit("stored_facts").alias("table_name"),
        col("date_key").alias("key_value"),
        lit(1).alias("row_count"),
        lit(None).cast("bigint").alias("new_key"),
        lit(None).cast("date").alias("new_end_date"),
    )


def _action_struct(action: Column, rows: Column) -> Column:
    return struct(action.alias("action_name"), rows.alias("row_count"))


def _get_retained_rows(judged: DataFrame) -> DataFrame:
    return judged.filter(_IS_RETAINED).withColumn(
        "end_date", coalesce("new_end_date", "end_date")
    )


def _build_repair_log(judged: DataFrame) -> DataFrame:
    changed = judged.filter("action_name IS NOT NULL")
    entries = changed.groupBy(
        "table_name", "action_name", "key_value", "new_key", "new_end_date"
    )
    return entries.agg(F.sum("row_count").alias("row_count"))


def _prepare_quarantine(folder: str, name: str, judged: DataFrame) -> Candidate:
    table = PublishedTable(
        judged.sparkSession, f"{folder}/{name}_quarantine", SOURCE_SCHEMAS[name]
    )
    return table.prepare_append(
        replicate_rows(judged.filter("action_name = 'quarantined'"), "row_count")
    )
