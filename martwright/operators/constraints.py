"""Table constraints implemented as data quality checks, since Parquet does not enforce any.

Each ``*_violations`` function returns rows of ``rule``, ``detail`` and ``row_count``, or no rows if
the data is valid. `raise_on_violations` runs any number of these checks as one query.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from martwright.errors import AuditError, EmptyExtractError
from martwright.operators.joins import join_unskewed

MAX_VIOLATION_EXAMPLES = 10


def find_invalid_keys(df: DataFrame, key: str, within: Sequence[str] = ()) -> DataFrame:
    """Return the null or duplicate values of ``key``, with the ``row_count`` of each."""
    key_counts = df.groupBy(*within, key).agg(count("*").alias("row_count"))
    return key_counts.filter(isnull(key) | (col("row_count") > 1))


def find_orphan_keys(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the non-null ``key`` values missing from ``parent``, with the ``row_count`` of each.

    Aggregates before the join, so each key is shuffled once regardless of its row count.
    """
    key_counts = (
        df.filter(isnotnull(key)).groupBy(key).agg(count("*").alias("row_count"))
    )
    return key_counts.join(parent, key, "left_anti")


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return a violation for each null or duplicate value of ``key``."""
    detail = format_string(f"{key}=%s", key).alias("detail")
    return find_invalid_keys(df, key).select(
        lit("primary_key").alias("rule"), detail, "row_count"
    )


def find_invalid_references(
    df: DataFrame, required: Sequence[str], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Find nulls in ``required`` columns and integer foreign keys missing from their parent table.

    ``parents`` maps each foreign key to a table with a column of the same name. The result counts
    rows by ``column_name`` and ``key_value``, which is null for a not-null violation. The columns
    are unpivoted, so any number of them takes one scan, one aggregation and one join.
    """
    columns = list(dict.fromkeys([*parents, *required])) or df.columns[:1]
    value_exprs = (
        f"bigint(`{c}`)" if c in parents else f"IF(`{c}` IS NULL, NULL, 0L)"
        for c in columns
    )
    stack_args = ", ".join(
        f"{index}, {value}" for index, value in enumerate(value_exprs)
    )
    # Identify columns by index until after the aggregation to avoid a string comparison per value.
    index = col("column_number")
    value = col("key_value")
    is_required, is_key = (
        index.isin([*map(columns.index, names)]) for names in (required, parents)
    )
    value_counts = (
        df.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_number, key_value)"
        )
        .filter(when(value.isNull(), is_required).otherwise(is_key))
        .groupBy(index, value)
        .agg(count("*").alias("row_count"))
        .select(get(lit(columns), index).alias("column_name"), value, "row_count")
    )
    if not parents:
        return value_counts
    key_dfs = (
        parent.selectExpr(f"'{key}'", f"bigint(`{key}`)")
        for key, parent in parents.items()
    )
    parent_keys = reduce(DataFrame.union, key_dfs).toDF("column_name", "key_value")
    return join_unskewed(value_counts, parent_keys, parent_keys.columns, "left_anti")


def reference_violations(
    df: DataFrame, schema: StructType, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return violations of foreign keys and of the ``NOT NULL`` constraints in ``schema``."""
    required = [field.name for field in schema if not field.nullable]
    return find_invalid_references(df, required, parents).selectExpr(
        "IF(key_value IS NULL, 'not_null', 'foreign_key') AS rule",
        "concat_ws('=', column_name, key_value) AS detail",
        "row_count",
    )


def raise_on_violations(*violations: DataFrame) -> None:
    """Raise `AuditError` if there are any violations, with the most frequent as examples."""
    all_violations = reduce(DataFrame.union, violations).orderBy(
        desc("row_count"), "detail"
    )
    if examples := all_violations.take(MAX_VIOLATION_EXAMPLES):
        raise AuditError(examples)


def make_table_audit(schema: StructType, key: str) -> Callable[[DataFrame], None]:
    """Build an audit function that validates a table's primary key and required columns."""
    return lambda df: raise_on_violations(
        primary_key_violations(df, key), reference_violations(df, schema, {})
    )


def require_non_empty(df: DataFrame, extract: str) -> None:
    """Raise `EmptyExtractError` if there are no rows."""
    if df.isEmpty():
        raise EmptyExtractError(extract)
