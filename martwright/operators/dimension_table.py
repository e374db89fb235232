"""A persisted dimension table and its incremental load operations."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, inline, when

from martwright.errors import BackdatedLoadError
from martwright.functions.literals import array_literal
from martwright.operators.changes import upsert
from martwright.operators.constraints import make_table_audit
from martwright.operators.history import FIRST_LOAD, replay_changes
from martwright.operators.keys import KeyAssignment, assign_keys
from martwright.operators.scd import (
    KEPT,
    ROW_ACTION,
    Dimension,
    compare_members,
    compare_versions,
)
from martwright.sources.published import Candidate, PublishedTable, Version
from martwright.sources.scratch import Scratch
from martwright.sources.snapshots import SNAPSHOT_DATE


class DimensionTable(PublishedTable):
    """A published dimension. Expired versions are written once; a load rewrites only current ones.

    The table metadata records the last surrogate key and load date, both overall and as of each
    loaded snapshot. These watermarks distinguish a snapshot's versions from later ones.
    """

    def __init__(self, spark: SparkSession, folder: str, dimension: Dimension):
        super().__init__(spark, f"{folder}/dim_{dimension.name}", dimension.schema)
        self.dimension = dimension
        self.audit = make_table_audit(self.schema, dimension.key)

    def last_load_date(self) -> date | None:
        """Return the date of the last published load, or None if there is none."""
        iso_date = self.note("load_date")
        return date.fromisoformat(iso_date) if iso_date else None

    def snapshots(self) -> list[date]:
        """Return the dates of the loaded snapshots, oldest first."""
        return sorted(map(date.fromisoformat, self.note("snapshots", {})))

    def preload(
        self, members: DataFrame, load_date: date, scratch: Scratch
    ) -> DataFrame:
        """Preview a load's rows, with keys and ``row_action``, without writing to the table."""
        return self._with_keys(self._compare(members, load_date), scratch).rows

    def prepare_load(
        self, members: DataFrame, load_date: date, snapshot_date: date | None = None
    ) -> Candidate:
        """Merge one full extract and audit the result. Rerunning the same load rewrites no data."""
        changes = self._compare(members, load_date).filter(col(ROW_ACTION) != KEPT)
        return self._prepare_changes(changes, {snapshot_date or load_date: load_date})

    def load(self, members: DataFrame, load_date: date) -> None:
        """Merge one full extract and publish it atomically."""
        self.prepare_load(members, load_date).publish()

    def prepare_loads(
        self, members: DataFrame, snapshot_dates: Sequence[date]
    ) -> Candidate:
        """Merge several snapshots in one pass, as if they were loaded sequentially.

        Each load date is the later of the snapshot date and the last published load date.
        """
        min_load_date = self.last_load_date() or date.min
        load_dates = {day: max(day, min_load_date) for day in snapshot_dates}
        changes = replay_changes(self.dimension, self.read(), members, load_dates)
        return self._prepare_changes(changes, load_dates, FIRST_LOAD)

    def prepare_reloads(
        self,
        members: DataFrame,
        snapshot_dates: Sequence[date],
        last_is_complete: bool = True,
    ) -> Candidate:
        """Roll back history from the first of ``snapshot_dates`` and reprocess those snapshots.

        Recreated versions keep their surrogate keys. If ``last_is_complete`` is false, members
        missing from the last snapshot are not expired.
        """
        key = self.dimension.key
        natural_key = self.dimension.natural_key
        start = col("start_date")
        end = col("end_date")
        existing = self.read()
        restored_end_date = when(end < snapshot_dates[0] - timedelta(days=1), end)
        baseline = existing.filter(start < snapshot_dates[0]).withColumn(
            "end_date", restored_end_date
        )
        assigned_keys = existing.filter(start >= snapshot_dates[0]).select(
            *natural_key, start, col(key).alias("_given")
        )

        load_dates = {day: day for day in snapshot_dates}
        changes = replay_changes(
            self.dimension, baseline, members, load_dates, last_is_complete
        )
        if snapshot_dates[0] > (self.last_load_date() or date.min):
            return self._prepare_changes(changes, load_dates, FIRST_LOAD)
        matched = changes.join(assigned_keys, [*natural_key, "start_date"], "left")
        with Scratch(self.spark) as scratch:
            rekeyed = matched.withColumn(key, coalesce(key, "_given"))
            keyed = self._with_keys(rekeyed, scratch, FIRST_LOAD)
            merged = upsert(baseline, keyed.rows.select(baseline.columns), [key])
            return _with_load_metadata(
                self.prepare_replace(merged, self.audit), load_dates, keyed.last_key
            )

    def prepare_preloaded(
        self, df: DataFrame, load_date: date, snapshot_date: date
    ) -> Candidate:
        """Upsert rows that already have surrogate keys, unmodified, and audit the result."""
        key = self.dimension.key
        merged = upsert(self.read(), df.select(self.schema.names), [key])
        last_key = max(df.agg(F.max(key)).first()[0] or 0, self.note("last_key", 0))
        return _with_load_metadata(
            self.prepare_replace(merged, self.audit),
            {snapshot_date: load_date},
            last_key,
        )

    def keys_on(self, snapshot_dates: Sequence[date], version: Version) -> DataFrame:
        """Return each member's surrogate key as of each of ``snapshot_dates``."""
        key = self.dimension.key
        natural_key = self.dimension.natural_key
        watermarks = [
            version.notes["snapshots"][day.isoformat()] for day in snapshot_dates
        ]
        loads = arrays_zip(
            array_literal(snapshot_dates, "date").alias(SNAPSHOT_DATE),
            array_literal([load_date for load_date, _ in watermarks], "date").alias(
                "load_date"
            ),
            array_literal([last_key for _, last_key in watermarks], "bigint").alias(
                "last_key"
            ),
        )
        # A version replaced by a second load on the same date ends the day before that date.
        is_effective = (
            "start_date <= load_date AND coalesce(end_date + 1 >= load_date, true)"
        )
        return (
            self.read_folders(version.folders)
            .select("*", inline(loads))
            .filter(f"{key} <= last_key AND {is_effective}")
            .groupBy(SNAPSHOT_DATE, *natural_key)
            .agg(F.max(key).alias(key))
        )

    def _compare(self, members: DataFrame, load_date: date) -> DataFrame:
        if load_date < (last_loaded := self.last_load_date() or load_date):
            raise BackdatedLoadError(
                f"{self.path} is loaded through {last_loaded}; got {load_date}"
            )
        if self.dimension.keeps_history:
            return compare_versions(self.dimension, self.read(), members, load_date)
        return compare_members(self.dimension, self.read(), members)

    def _with_keys(
        self, df: DataFrame, scratch: Scratch, *leading_sort_cols: str
    ) -> KeyAssignment:
        order_by = [*leading_sort_cols, *self.dimension.natural_key]
        return assign_keys(
            df, self.dimension.key, order_by, self.note("last_key", 0), scratch
        )

    def _prepare_changes(
        self,
        changes: DataFrame,
        load_dates: Mapping[date, date],
        *leading_sort_cols: str,
    ) -> Candidate:
        version = self.version()
        history_folders = [
            name for name in version.folders if name in version.notes.get("history", ())
        ]
        with Scratch(self.spark) as scratch:
            keyed = self._with_keys(changes, scratch, *leading_sort_cols)
            if keyed.is_empty:
                return _with_load_metadata(
                    self.prepare_no_change(), load_dates, keyed.last_key
                )
            current = self.read_folders(
                [name for name in version.folders if name not in history_folders]
            )
            merged = upsert(
                current, keyed.rows.select(current.columns), [self.dimension.key]
            )
            parts = [merged]
            if self.dimension.keeps_history:
                parts = [
                    merged.filter("end_date IS NOT NULL"),
                    merged.filter("end_date IS NULL"),
                ]
            candidate = self._prepare(
                parts, self.audit, keep=lambda old, new: history_folders
            )
        candidate = candidate.with_notes(history=candidate.version.folders[:-1])
        return _with_load_metadata(candidate, load_dates, keyed.last_key)


def _with_load_metadata(
    candidate: Candidate, load_dates: Mapping[date, date], last_key: int
) -> Candidate:
    watermarks = {
        day.isoformat(): [load_date.isoformat(), last_key]
        for day, load_date in load_dates.items()
    }
    return candidate.with_notes(
        last_key=last_key,
        load_date=max(load_dates.values()).isoformat(),
        snapshots={**candidate.version.notes.get("snapshots", {}), **watermarks},
    )
