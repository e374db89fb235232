"""A merge-on-read table that handles upserts by appending the changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from martwright.sources.published import Audit, Candidate, PublishedTable

CHANGE = "change_number"
# Once this many change folders accumulate, the next write compacts them into one.
MAX_CHANGE_FOLDERS = 16


class ChangeLog(PublishedTable):
    """A table whose current row for each key is the one with the highest change number.

    The first folder is the base and the rest hold changes. The base is rewritten only when the
    change row count reaches the base row count, so write cost is proportional to the size of the
    changes and a read scans at most twice the number of current rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        fields = [field for field in schema.toNullable() if field.name != CHANGE]
        super().__init__(spark, path, StructType(fields).add(CHANGE, "long"))
        self.keys = list(keys)

    def current_rows(self, subset_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, from the whole table or a subset of `read`'s output."""
        df = self.read() if subset_df is None else subset_df
        return (self._latest(df) if len(self.version().folders) > 1 else df).drop(
            CHANGE
        )

    def prepare_changes(
        self, changes_df: DataFrame, audit: Audit | None = None
    ) -> Candidate:
        """Prepare an upsert. ``changes_df`` must have unique keys and is evaluated twice."""
        version = self.version()
        df = changes_df.withColumn(CHANGE, lit(version.number + 1)).select(
            self.schema.names
        )
        base_count, change_count = version.notes.get("sizes", (0, 0))
        change_count += df.count()

        num_retained = len(version.folders)
        if change_count >= base_count:
            num_retained = 0
        elif num_retained > MAX_CHANGE_FOLDERS:
            num_retained = 1
        if folders_to_compact := version.folders[num_retained:]:
            df = self._latest(self.read_folders(folders_to_compact).union(df))
        candidate = self._prepare([df], audit, keep=lambda old, new: old[:num_retained])
        sizes = (
            (base_count, change_count)
            if num_retained
            else (candidate.read().count(), 0)
        )
        return candidate.with_notes(change_keys=self.keys, sizes=sizes)

    def compact(self) -> None:
        """Rewrite the table, keeping only the latest row per key."""
        candidate = self.prepare_replace(self._latest(self.read()))
        candidate.with_notes(sizes=(candidate.read().count(), 0)).publish()

    def _latest(self, df: DataFrame) -> DataFrame:
        value_struct = struct(
            *(name for name in self.schema.names if name not in self.keys)
        )
        latest_df = df.groupBy(self.keys).agg(
            max_by(value_struct, CHANGE).alias("_latest")
        )
        return latest_df.select(*self.keys, "_latest.*").select(self.schema.names)


def as_change_log(table: PublishedTable) -> ChangeLog | None:
    """Return the table as a `ChangeLog`, or None if it was not written as one."""
    keys = table.note("change_keys")
    return ChangeLog(table.spark, table.path, table.schema, keys) if keys else None
