"""Insert, upsert and update operations implemented as DataFrame transformations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from martwright.functions.numbers import parse_count
from martwright.operators.joins import join_lookup

# Maximum length of each array of copy indices exploded when replicating a row.
MAX_COPIES_PER_CHUNK = 100_000


def conform_to_schema(
    df: DataFrame, schema: StructType, columns: Sequence[str] | None = None
) -> DataFrame:
    """Rename and cast the columns of ``df`` for insertion into a table with ``schema``.

    Input columns map by position to ``columns``, which defaults to all schema columns. Unlisted
    columns are set to null. Strings are converted to integers with `parse_count`, decimals round
    half away from zero, and values that cannot be cast become null.
    """
    names = list(columns or schema.names)
    if len(names) != len(df.columns) or len(set(names) & set(schema.names)) != len(
        names
    ):
        raise ValueError(f"Cannot insert {df.columns} as {names} into {schema.names}")
    renamed_df = df.toDF(*names)

    def cast_column(name: str, dtype: DataType) -> Column:
        if name not in names:
            return lit(None).cast(dtype)
        is_count = isinstance(
            renamed_df.schema[name].dataType, StringType
        ) and _is_integral(dtype)
        return (parse_count(name) if is_count else col(name)).try_cast(dtype)

    return renamed_df.select(
        *(cast_column(f.name, f.dataType).alias(f.name) for f in schema)
    )


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Drop the ``target`` rows whose key is in ``source``, then append all ``source`` rows.

    As in SQL, keys containing nulls never match, unless ``nulls_match`` is set.
    """
    if nulls_match:
        # Struct equality is null-safe for the struct's fields.
        key = struct(*keys)
        merged_df = upsert(
            target.withColumn("_key", key), source.withColumn("_key", key), ["_key"]
        )
        return merged_df.drop("_key")
    unmatched_df = join_lookup(
        target, source.select(*keys).distinct(), keys, "left_anti"
    )
    return unmatched_df.select(target.columns).unionByName(source)


def update_from(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    matched_flag: str | None = None,
) -> DataFrame:
    """Update ``columns`` with the values from the matching ``source`` row, including nulls.

    ``source`` must have one row per key. Unmatched rows are unchanged and no rows are inserted. If
    ``matched_flag`` is given, a boolean column with that name marks the matched rows.
    """
    lookup_df = source.select(*keys, struct(*columns).alias("_new"))
    new_values = col("_new")
    matched = isnotnull("_new")
    updates = {
        name: when(matched, new_values[name]).otherwise(col(name)) for name in columns
    }
    if matched_flag:
        updates[matched_flag] = matched
    joined_df = join_lookup(target, lookup_df, keys).select(*target.columns, "_new")
    return joined_df.withColumns(updates).drop("_new")


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times to reverse a count aggregation. Counts must be >= 1."""
    n_rows = col(count_col)
    starts = explode(sequence(lit(1), n_rows, lit(MAX_COPIES_PER_CHUNK)))
    copy_indices = sequence(
        "_copy", least(col("_copy") + MAX_COPIES_PER_CHUNK - 1, n_rows)
    )
    return (
        df.withColumn("_copy", starts)
        .withColumn("_copy", explode(copy_indices))
        .drop("_copy")
    )


def _is_integral(data_type: DataType) -> bool:
    if isinstance(data_type, DecimalType):
        return data_type.scale == 0
    return isinstance(data_type, IntegralType)
