"""Integrity checks for an entire warehouse, such as a legacy, restored or manually patched one.

Every rule pre-aggregates identical rows before comparing them, so a hot key or name does not cause
skew.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    forall,
    isnotnull,
    isnull,
    lead,
    lit,
    unix_date,
    when,
)

from martwright.operators.constraints import find_invalid_references
from martwright.operators.joins import join_lookup
from martwright.plans.warehouse.legacy import MEMBER_KINDS, VERSIONED_KINDS, LegacyStar
from martwright.plans.warehouse.orders import CITY_NATURAL_KEY
from martwright.plans.warehouse.store import Warehouse
from martwright.sources.tables import CATALOG_PREFIX

# Maps legacy dimension and fact names to the table names in a native warehouse.
WAREHOUSE_TABLE_NAMES = {
    "stored_dates": "dim_date",
    "stored_cities": "dim_cities",
    "customer": "dim_customers",
    "product": "dim_products",
    "supplier": "dim_suppliers",
    "salesperson": "dim_salespeople",
    "stored_facts": "fact_orders",
}
# A version whose start date is null or after its end date is never effective.
HAS_VALID_DATE_RANGE = "start_date <= coalesce(end_date, start_date)"


def warehouse_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Report a warehouse's key violations, missing values, overlapping versions and orphan facts.

    Accepts a native warehouse or one with the four legacy ``stored_*`` tables. Read-only.
    """
    if warehouse_dir.startswith(CATALOG_PREFIX) or LegacyStar.is_in(
        spark, warehouse_dir
    ):
        return count_violations(LegacyStar.read(spark, warehouse_dir))
    tables = LegacyStar.of(Warehouse.open(spark, warehouse_dir))
    return count_violations(tables).replace(WAREHOUSE_TABLE_NAMES, subset="table_name")


def count_violations(tables: LegacyStar) -> DataFrame:
    """Count the violating rows for each table, rule, column and key value."""
    dimensions = _union_dimensions(tables)
    dates = tables.stored_dates
    facts = tables.stored_facts
    versions = dimensions.filter(col("table_name").isin(*VERSIONED_KINDS))
    by_key = dimensions.groupBy("table_name", "column_name", "key_value").agg(
        F.sum("row_count")
    )
    by_key = by_key.toDF("table_name", "column_name", "key_value", "row_count")
    null_start_dates = versions.filter("start_date IS NULL").withColumns(
        {"column_name": lit("start_date"), "key_value": lit(None)}
    )
    invalid_dates = find_invalid_references(dates, dates.columns[1:], {})
    invalid_facts = find_invalid_references(facts, facts.columns, tables.star())

    missing_rule = lit("missing_value")
    missing_or = when(isnull("key_value"), missing_rule).otherwise
    checks = [
        (
            missing_or("repeated_key"),
            by_key.filter("key_value IS NULL OR row_count > 1"),
        ),
        (missing_rule, null_start_dates),
        (missing_rule, invalid_dates.withColumn("table_name", lit("stored_dates"))),
        (
            missing_or("orphan_fact"),
            invalid_facts.withColumn("table_name", lit("stored_facts")),
        ),
        (lit("repeated_member"), _find_duplicate_members(dimensions)),
        (lit("overlapping_version"), _find_overlapping_versions(versions)),
    ]
    keys = ["table_name", "rule_name", "column_name", "key_value"]
    results = (
        df.withColumn("rule_name", rule).select(*keys, "row_count")
        for rule, df in checks
    )
    total = F.sum("row_count").alias("row_count")
    return reduce(DataFrame.union, results).groupBy(keys).agg(total)


def _union_dimensions(tables: LegacyStar) -> DataFrame:
    """Union all six dimensions. ``name`` is the natural key array, or null if any part is null."""
    members = tables.stored_members.filter(
        col("member_kind").isin(*MEMBER_KINDS)
    ).selectExpr(
        "member_kind",
        "'member_key'",
        "member_key",
        "array(member_name)",
        "start_date",
        "end_date",
    )
    cities = tables.stored_cities.selectExpr(
        "'stored_cities'",
        "'city_key'",
        "city_key",
        f"array({', '.join(CITY_NATURAL_KEY)})",
        "NULL",
        "NULL",
    )
    dates = tables.stored_dates.selectExpr(
        "'stored_dates'", "'date_key'", "date_key", "NULL", "NULL", "NULL"
    )
    columns = (
        "table_name",
        "column_name",
        "key_value",
        "name",
        "start_date",
        "end_date",
    )
    natural_key = when(forall("name", isnotnull), col("name"))
    dimensions = (
        members.union(cities)
        .union(dates)
        .toDF(*columns)
        .withColumn("name", natural_key)
    )
    return dimensions.groupBy(*columns).agg(count("*").alias("row_count"))


def _find_duplicate_members(dimensions: DataFrame) -> DataFrame:
    keys = ["table_name", "name"]
    members = dimensions.filter(
        ~col("table_name").isin(*VERSIONED_KINDS) & isnotnull("name")
    )
    duplicates = (
        members.groupBy(keys).agg(F.sum("row_count").alias("rows")).filter("rows > 1")
    )
    return join_lookup(members, duplicates, keys, "left_semi", row_id="key_value")


def _find_overlapping_versions(versions: DataFrame) -> DataFrame:
    """Find versions of the same member whose effective date ranges overlap.

    Versions are grouped by start date first, so a window partition has at most one row per day.
    """
    keys = ["table_name", "name", "start_date"]
    valid_versions = versions.filter(
        f"name IS NOT NULL AND {HAS_VALID_DATE_RANGE}"
    ).withColumn("last_day", coalesce(unix_date("end_date"), lit(2**31 - 1)))
    window = Window.partitionBy("table_name", "name").orderBy("start_date")
    max_prior_end = F.max(F.max("last_day")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_day = unix_date("start_date")
    by_start_date = valid_versions.groupBy(keys).agg(
        ((F.sum("row_count") > 1) | (max_prior_end >= first_day)).alias(
            "shares_first_day"
        ),
        lead(first_day).over(window).alias("next_start"),
    )
    joined = join_lookup(
        valid_versions, by_start_date, keys, "inner", row_id="key_value"
    )
    return joined.filter("shares_first_day OR last_day >= next_start")
