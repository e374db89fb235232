"""Exact sets of integer keys, stored as bitmaps with one row per 64 consecutive values.

Sequential keys compress by up to 64x, so a set can be broadcast even when its source table is far
too large. Sparse keys take one row each and are joined like any other lookup.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    expr,
    get,
    shiftright,
    struct,
)

from martwright.operators.joins import join_unskewed, join_lookups


def key_set(df: DataFrame, key: str) -> DataFrame:
    """Build a bitmap (``word``, ``bits``) of ``key`` values. Store it so that its size is known."""
    return df.groupBy(_word(key).alias("word")).agg(
        bit_or(_bit_mask(key)).alias("bits")
    )


def intersect_key_sets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the intersection of two `key_set` bitmaps."""
    joined = join_unskewed(left, right.toDF("word", "other_bits"), "word", "inner")
    return joined.selectExpr("word", "bits & other_bits AS bits").filter("bits <> 0")


def flag_members(
    df: DataFrame, bitmaps: Mapping[str, DataFrame], row_id: str | None = None
) -> DataFrame:
    """Add a ``has_<key>`` flag for membership in each key's `key_set`. Null keys never match."""
    flags = {f"has_{key}": _is_bit_set(col(f"_{key}_found"), key) for key in bitmaps}
    return _add_lookup_columns(df, bitmaps, flags, row_id)


def filter_members(
    df: DataFrame,
    key: str,
    bitmap: DataFrame,
    keep: bool = True,
    row_id: str | None = None,
) -> DataFrame:
    """Return the rows whose ``key`` is in a `key_set`, or all other rows if ``keep`` is false."""
    flag = f"has_{key}"
    return flag_members(df, {key: bitmap}, row_id).filter(col(flag) == keep).drop(flag)


def key_labels(df: DataFrame, key: str, label: str) -> DataFrame:
    """Build a `key_set` per ``label``, for unique keys where adjacent keys mostly share a label."""
    bitmaps = df.groupBy(_word(key).alias("word"), col(label).alias("label"))
    bitmaps = bitmaps.agg(bit_or(_bit_mask(key)).alias("bits"))
    return bitmaps.groupBy("word").agg(
        collect_list(struct("bits", "label")).alias("labels")
    )


def label_members(df: DataFrame, labels: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``<key>_label`` from each key's `key_labels`, or null if the key is not found."""

    def get_label(key: str) -> Column:
        matches = F.filter(
            f"_{key}_found", lambda entry: _is_bit_set(entry["bits"], key)
        )
        return get(matches, 0)["label"]

    return _add_lookup_columns(
        df, labels, {f"{key}_label": get_label(key) for key in labels}, None
    )


def _add_lookup_columns(
    df: DataFrame,
    bitmaps: Mapping[str, DataFrame],
    columns: Mapping[str, Column],
    row_id: str | None,
) -> DataFrame:
    word_cols = {f"_{key}_word": _word(key) for key in bitmaps}
    lookups = [
        (bitmaps[key].toDF(on, f"_{key}_found"), on)
        for key, on in zip(bitmaps, word_cols)
    ]
    joined = join_lookups(df.withColumns(word_cols), lookups, row_id=row_id)
    return joined.select(
        *df.columns, *(value.alias(name) for name, value in columns.items())
    )


def _word(key: str) -> Column:
    return shiftright(col(key).cast("bigint"), 6)


def _bit_mask(key: str) -> Column:
    return expr(f"shiftleft(1L, int(`{key}` & 63))")


def _is_bit_set(bits: Column, key: str) -> Column:
    return (bits.bitwiseAND(_bit_mask(key)) != 0).eqNullSafe(True)
