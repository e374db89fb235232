"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    crc32,
    lit,
    regexp_count,
    sha2,
    struct,
    substring,
    unhex,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def digest(value: Column) -> Column:
    """Hash a value to 16 bytes for use as a compact shuffle key, preserving nulls."""
    return unhex(substring(sha2(value.cast("string"), 256), 1, 32))


def row_key(row_id: Column, content: Column) -> Column:
    """Build a key for joining results back to their input rows, even with null or duplicate ids.

    Struct equality is null-safe on each field. Including the id gives duplicate texts different
    keys, which avoids join skew.
    """
    return struct(row_id.alias("id"), digest(content).alias("digest"))


def in_fold(row_id: Column, n_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``n_folds`` equals ``fold``; false for null."""
    return (crc32(row_id.cast("string")) % n_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name
