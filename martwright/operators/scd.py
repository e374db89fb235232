"""Slowly changing dimensions: detect changes between a full extract and the existing dimension.

A dimension without history (type 1) overwrites a member's attributes. One with history (type 2)
expires the member's current version and inserts a new one; a version is effective from
``start_date`` through ``end_date``, which is null while it is current.

The ``members`` of a load must have one row per natural key, with no nulls in that key.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnull, lit, lower, rtrim, struct, when

from martwright.operators.joins import join_unskewed

ROW_ACTION = "row_action"

# Row actions, in order: insert a new or returning member, insert a new version or overwrite,
# leave unchanged, expire a superseded version, or expire a member missing from the extract.
NEW = "new"
CHANGED = "changed"
KEPT = "kept"
REPLACED = "replaced"
DROPPED = "dropped"


@dataclass(frozen=True)
class ComparisonRule:
    """String comparison options for change detection. The default is exact and null-safe.

    ``ignore_case`` compares after lower-casing and trimming trailing spaces, as case-insensitive
    databases do. ``ignore_nulls`` ignores changes to or from null, as SQL's ``<>`` does.
    """

    ignore_case: bool = False
    ignore_nulls: bool = False

    def canonical(self, column: Column) -> Column:
        """Normalize a string column for comparison."""
        return lower(rtrim(column)) if self.ignore_case else column

    def differs(self, old: Column, new: Column) -> Column:
        """Return whether two strings differ. The result is never null."""
        old = self.canonical(old)
        new = self.canonical(new)
        return (
            (old != new).eqNullSafe(True) if self.ignore_nulls else ~old.eqNullSafe(new)
        )

    def any_differs(self, old: Column, new: Column, fields: Iterable[str]) -> Column:
        """Return whether two structs differ in any of ``fields``."""
        return reduce(
            or_, (self.differs(old[name], new[name]) for name in fields), lit(False)
        )


@dataclass(frozen=True)
class Dimension:
    """A dimension definition: a surrogate key, plus string natural key and attribute columns."""

    name: str
    key: str
    natural_key: tuple[str, ...]
    columns: tuple[str, ...]
    keeps_history: bool
    rule: ComparisonRule = ComparisonRule()

    @property
    def attributes(self) -> list[str]:
        """The columns that are not part of the natural key."""
        return [name for name in self.columns if name not in self.natural_key]

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        date_fields = (
            ["start_date date NOT NULL", "end_date date"] if self.keeps_history else []
        )
        string_fields = [f"{name} string" for name in self.columns]
        return ", ".join([f"{self.key} bigint NOT NULL", *string_fields, *date_fields])

    def identity(self) -> dict[str, Column]:
        """Return the normalized natural key columns used to match members, by internal alias."""
        return {f"_{name}": self.rule.canonical(col(name)) for name in self.natural_key}

    def has_changed(self, old: Column, new: Column) -> Column:
        """Return whether any attribute differs between two member structs."""
        return self.rule.any_differs(old, new, self.attributes)


def compare_members(
    dimension: Dimension, existing: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each staged member with its SCD type 1 ``row_action`` and its key (null if new)."""
    action = (
        when(isnull("old"), NEW)
        .when(dimension.has_changed(col("old"), col("new")), CHANGED)
        .otherwise(KEPT)
    )
    joined = _join_old_and_new(dimension, existing, members, "left")
    return joined.select(f"old.{dimension.key}", "new.*", action.alias(ROW_ACTION))


def compare_versions(
    dimension: Dimension, existing: DataFrame, members: DataFrame, load_date: date
) -> DataFrame:
    """Return every SCD type 2 version as it will be after the load, with its ``row_action``.

    New versions start on ``load_date`` and have a null key; those they replace end the day before.
    Already expired versions are never modified, so a returning member gets a new version.
    """
    joined = _join_old_and_new(
        dimension, existing.filter("end_date IS NULL"), members, "full"
    )
    is_changed = dimension.has_changed(col("old"), col("new"))
    actions = (
        when(isnull("old"), lit([NEW]))
        .when(isnull("new"), lit([DROPPED]))
        .when(is_changed, lit([REPLACED, CHANGED]))
        .otherwise(lit([KEPT]))
    )
    action = col(ROW_ACTION)
    inserted = struct(
        lit(None).alias(dimension.key),
        "new.*",
        lit(load_date).alias("start_date"),
        lit(None).alias("end_date"),
    )
    expired = col("old").withField("end_date", lit(load_date - timedelta(days=1)))
    version = (
        when(action.isin(NEW, CHANGED), inserted)
        .when(action == KEPT, col("old"))
        .otherwise(expired)
    )
    compared = joined.withColumn(ROW_ACTION, explode(actions)).withColumn(
        "version", version
    )
    history = existing.filter("end_date IS NOT NULL").withColumn(ROW_ACTION, lit(KEPT))
    return compared.select("version.*", ROW_ACTION).unionByName(history)


def _join_old_and_new(
    dimension: Dimension, existing: DataFrame, members: DataFrame, how: str
) -> DataFrame:
    """Join rows as ``old`` and ``new`` structs. Both are unique by member, so there is no skew."""
    join_keys = dimension.identity()
    key_cols = [value.alias(name) for name, value in join_keys.items()]
    old = existing.select(*key_cols, struct("*").alias("old"))
    new = members.select(*key_cols, struct(*dimension.columns).alias("new"))
    return join_unskewed(new, old, list(join_keys), how)
