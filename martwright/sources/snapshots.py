"""Picking days out of a table that holds a full copy of its source for each ``snapshot_date``."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

SNAPSHOT_DATE = "snapshot_date"


def list_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """The days that have rows, oldest first. The calendar bounds how many there are."""
    return sorted(
        day for (day,) in snapshots.select(SNAPSHOT_DATE).distinct().collect()
    )


def get_earliest_snapshot_date(snapshots: DataFrame) -> date | None:
    """The first snapshot date; None if there are no rows."""
    return snapshots.agg(F.min(SNAPSHOT_DATE)).first()[0]


def get_latest_snapshot_date(snapshots: DataFrame) -> date | None:
    """The last snapshot date; None if there are no rows."""
    return snapshots.agg(F.max(SNAPSHOT_DATE)).first()[0]


def snapshot_on(snapshots: DataFrame, day: date | None) -> DataFrame:
    """One day's copy, without the date column. The constant reaches the scan as a filter."""
    return snapshots.filter(col(SNAPSHOT_DATE) == lit(day)).drop(SNAPSHOT_DATE)


def earliest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The oldest copy, without the date column."""
    return snapshot_on(snapshots, get_earliest_snapshot_date(snapshots))


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The newest copy, without the date column."""
    return snapshot_on(snapshots, get_latest_snapshot_date(snapshots))
