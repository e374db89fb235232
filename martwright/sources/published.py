"""Parquet tables with atomic commits, using the write-audit-publish pattern.

Every write goes to a new folder, which becomes visible to readers only once a numbered manifest
in ``_published`` lists it::

    dim_products/data/load=v3f9.../part-00000.parquet
    dim_products/_published/0000000007.json

A crash or a failed audit therefore leaves the previous version readable, and a table can be
overwritten by a query that reads from it. A long-running job deletes its own superseded folders
after a grace period; for those left by earlier runs, see `PublishedTable.unused_folders`. Each
table supports one writer at a time.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from martwright.errors import ConcurrentWriteError
from martwright.parallel import run_in_parallel
from martwright.sources import files
from martwright.sources.retention import RunFolderTracker
from martwright.sources.scratch import write_parquet
from martwright.sources.tables import quoted
from martwright.sources.views import create_or_replace_view

Audit = Callable[[DataFrame], None]

# Spark's placeholder for a null partition value in folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """A table version: its data folders and the metadata (``notes``) committed with them."""

    number: int = 0
    folders: Sequence[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def loads(self) -> set[str]:
        """The names of the load folders that this version references, fully or partially."""
        return {folder.split("/")[0] for folder in self.folders}

    def followed_by(self, folders: Sequence[str]) -> "Version":
        """Return the next version, with the given folders and the same metadata."""
        return Version(self.number + 1, folders, self.notes)


class PublishedTable:
    """A versioned table at ``path``, optionally partitioned by an integer or date column.

    Writes match columns to the schema by name. All columns are required, and extras are dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.name = _last_part(path)
        self.partition_by = partition_by
        self._declared = schema
        self._own_folders = RunFolderTracker()

    @cached_property
    def schema(self) -> StructType:
        declared = self._declared
        return StructType.fromDDL(declared) if isinstance(declared, str) else declared

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PublishedTable":
        """Open an existing table using the schema in its latest manifest."""
        manifest = _read_latest_manifest(spark, path)
        if manifest is None:
            raise FileNotFoundError(f"No table is published in {path}")
        return cls(
            spark,
            path,
            StructType.fromJson(manifest["schema"]),
            manifest["partition_by"],
        )

    def version(self) -> Version:
        """Return the current version, or version 0 if nothing has been published."""
        manifest = _read_latest_manifest(self.spark, self.path)
        return Version(**manifest["version"]) if manifest else Version()

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value from the current version; see `Candidate.with_notes`."""
        return self.version().notes.get(name, default)

    def partitions(self) -> list[str]:
        """Return the published partition values as sorted strings."""
        return sorted({folder.rpartition("=")[2] for folder in self.version().folders})

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table or selected partitions. The result is pinned to the current version."""
        folders = self.version().folders
        if partitions is not None:
            partition_names = self._partition_names(partitions)
            folders = [
                folder for folder in folders if _last_part(folder) in partition_names
            ]
        return self.read_folders(folders)

    def read_since(self, base_version: Version) -> DataFrame:
        """Read the published rows that were written after ``base_version``."""
        return self.read_folders(
            sorted({*self.version().folders} - {*base_version.folders})
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given data folders, as listed in a version's manifest."""
        schema = self.schema.toNullable()
        if not folders:
            # Unlike createDataFrame, limit(0) lets Spark detect an empty relation and skip joins.
            return self.spark.sql("SELECT NULL").limit(0).to(schema)
        data_path = f"{self.path}/data"
        reader = self.spark.read.schema(schema).option("basePath", data_path)
        return reader.parquet(*(f"{data_path}/{folder}" for folder in folders)).to(
            schema
        )

    def prepare_replace(
        self, rows: DataFrame, audit: Audit | None = None
    ) -> "Candidate":
        """Prepare a full overwrite of the table."""
        return self._prepare([rows], audit, keep=lambda old, new: [])

    def prepare_append(
        self, rows: DataFrame, audit: Audit | None = None, is_sorted: bool = False
    ) -> "Candidate":
        """Prepare an append using `write_parquet`. Existing files are not rewritten."""
        return self._prepare(
            [rows], audit, keep=lambda old, new: old, is_sorted=is_sorted
        )

    def prepare_replace_partitions(
        self,
        rows: DataFrame,
        audit: Audit | None = None,
        emptied: Iterable[object] = (),
    ) -> "Candidate":
        """Prepare a dynamic partition overwrite, replacing only the partitions present in ``rows``.

        Partitions listed in ``emptied`` are also overwritten, even if they receive no rows.
        """

        def get_retained_folders(old: Sequence[str], new: Sequence[str]) -> list[str]:
            replaced = self._partition_names(emptied) | set(map(_last_part, new))
            return [folder for folder in old if _last_part(folder) not in replaced]

        return self._prepare([rows], audit, keep=get_retained_folders)

    def prepare_rewrite_partition(
        self, rows: DataFrame, partition_value: object
    ) -> "Candidate":
        """Prepare an overwrite of a single partition with ``rows``, without a shuffle."""
        (partition_name,), current = (
            self._partition_names([partition_value]),
            self.version(),
        )
        target = files.UniqueFolder(self.spark, f"{self.path}/data", "load=v")
        folder = f"{target.name}/{partition_name}"
        try:
            typed_df = rows.to(self.schema.toNullable())
            write_parquet(
                typed_df.drop(self.partition_by), f"{target.path}/{partition_name}"
            )
            new_folders = [] if self.read_folders([folder]).isEmpty() else [folder]
        except Exception:
            target.remove()
            raise
        retained_folders = [
            old for old in current.folders if _last_part(old) != partition_name
        ]
        return Candidate(
            self, current.followed_by([*retained_folders, *new_folders]), [target]
        )

    def prepare_no_change(self) -> "Candidate":
        """Prepare a version with unchanged data, for a metadata-only commit."""
        current = self.version()
        return Candidate(self, current.followed_by(current.folders))

    def replace(self, rows: DataFrame, audit: Audit | None = None) -> DataFrame:
        """Overwrite the table and return the published rows."""
        return self.prepare_replace(rows, audit).publish().read()

    def append(self, rows: DataFrame, audit: Audit | None = None) -> None:
        """Append rows and publish them."""
        self.prepare_append(rows, audit).publish()

    def delete(self, condition: Column) -> None:
        """Delete the rows where ``condition`` is true and publish the result."""
        self.replace(self.read().filter(~condition.eqNullSafe(True)))

    def reset(self) -> None:
        """Create or truncate the table, clearing all metadata except its view registrations."""
        current = self.version()
        retained_notes = {
            name: note for name, note in current.notes.items() if name == "databases"
        }
        Candidate(self, Version(current.number + 1, notes=retained_notes)).publish()

    def take_back(self) -> None:
        """Roll back by republishing the previous version, including its metadata."""
        number = self.version().number
        previous = Version()
        if number > 1:
            previous = Version(
                **_read_manifest(self.spark, self._listing(number - 1))["version"]
            )
        Candidate(self, replace(previous, number=number + 1)).publish()

    def expose(self, database: str) -> None:
        """Register a view with the table's name in ``database``, refreshed on every publish."""
        if database in (databases := self.note("databases", [])):
            self._define_views(self.version())
        else:
            self.prepare_no_change().with_notes(
                databases=[*databases, database]
            ).publish()

    def unused_folders(self) -> list[str]:
        """Return the data folders that the current version does not reference.

        They are safe to delete once no load is running and no reader is using an older version.
        """
        referenced = self.version().loads
        load_names = files.glob_names(self.spark, f"{self.path}/data/load=*")
        return [
            f"{self.path}/data/{name}" for name in load_names if name not in referenced
        ]

    def _prepare(
        self,
        dfs: Sequence[DataFrame],
        audit: Audit | None,
        keep: Callable[[Sequence[str], Sequence[str]], Sequence[str]],
        is_sorted: bool = False,
    ) -> "Candidate":
        """Write each DataFrame to its own folder, then audit the combined output."""
        if missing := set(self.schema.names) - set(dfs[0].columns):
            raise ValueError(
                f"The rows for {self.path} lack the columns {sorted(missing)}"
            )
        current = self.version()
        targets = [
            files.UniqueFolder(self.spark, f"{self.path}/data", "load=v") for _ in dfs
        ]
        try:
            tasks = [
                partial(self._write, *args, is_sorted) for args in zip(dfs, targets)
            ]
            new_folders = list(chain.from_iterable(run_in_parallel(self.spark, tasks)))
            if audit:
                audit(self.read_folders(new_folders))
        except Exception:
            for target in targets:
                target.remove()
            raise
        folders = [*keep(current.folders, new_folders), *new_folders]
        return Candidate(self, current.followed_by(folders), targets)

    def _write(
        self, rows: DataFrame, target: files.UniqueFolder, is_sorted: bool
    ) -> list[str]:
        write_parquet(
            rows.to(self.schema.toNullable()), target.path, self.partition_by, is_sorted
        )
        if not self.partition_by:
            return [target.name]
        partition_names = files.glob_names(
            self.spark, f"{target.path}/{self.partition_by}=*"
        )
        return [f"{target.name}/{name}" for name in partition_names]

    def _publish(
        self, version: Version, new_folders: Sequence[files.UniqueFolder]
    ) -> None:
        manifest = {
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
            "version": vars(version),
        }
        try:
            content = json.dumps(manifest).encode()
            files.create_file(self.spark, self._listing(version.number), content)
        except FileExistsError:
            raise ConcurrentWriteError(
                f"{self.path} changed during this load"
            ) from None
        self._define_views(version)
        for folder in new_folders:
            self._own_folders.add(folder)
        self._own_folders.expire(version.loads)

    def _listing(self, number: int) -> str:
        return f"{self.path}/_published/{number:010d}.json"

    def _define_views(self, version: Version) -> None:
        for database in version.notes.get("databases", ()):
            create_or_replace_view(
                self.spark, database, self.name, self._as_sql(version.folders)
            )

    def _as_sql(self, folders: Sequence[str]) -> str:
        """Build a SQL query over the given folders. Partition pruning skips all others."""

        def to_cast_expr(field: StructField) -> str:
            value = quoted(field.name) if folders else "NULL"
            return f"CAST({value} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"

        columns = ", ".join(map(to_cast_expr, self.schema))
        if not folders:
            return f"SELECT {columns} WHERE false"
        data_path = quoted(files.qualify_path(self.spark, f"{self.path}/data"))
        folder_expr = "'load=' || load"
        if partition_col := self.partition_by:
            folder_expr += f" || '/{partition_col}=' || coalesce(string({quoted(partition_col)}), '{NULL_PARTITION}')"
        in_list = ", ".join(map(repr, folders))
        return f"SELECT {columns} FROM parquet.{data_path} WHERE {folder_expr} IN ({in_list})"

    def _partition_names(self, values: Iterable[object]) -> set[str]:
        if not self.partition_by:
            raise ValueError(f"The table in {self.path} has no partitions")
        return {f"{self.partition_by}={value}" for value in values}


@dataclass(frozen=True)
class Candidate:
    """A table version that has been written and audited but is not yet visible to readers."""

    table: PublishedTable
    version: Version
    new_folders: Sequence[files.UniqueFolder] = ()

    def read(self) -> DataFrame:
        """Read the table as it will be once this version is published."""
        return self.table.read_folders(self.version.folders)

    def with_notes(self, **notes: Any) -> "Candidate":
        """Return a copy with metadata, such as the last key or batch, to commit with the data."""
        return replace(
            self, version=replace(self.version, notes={**self.version.notes, **notes})
        )

    def publish(self) -> PublishedTable:
        """Commit this version atomically, making it visible to readers."""
        self.table._publish(self.version, self.new_folders)
        return self.table


def store(rows: DataFrame, path: str, audit: Audit | None = None) -> DataFrame:
    """Create or overwrite the table at ``path`` with ``rows`` and return the published rows."""
    return PublishedTable(rows.sparkSession, path, rows.schema.toNullable()).replace(
        rows, audit
    )


def _read_latest_manifest(spark: SparkSession, path: str) -> dict[str, Any] | None:
    name = files.glob_last_name(spark, f"{path}/_published/*.json")
    return _read_manifest(spark, f"{path}/_published/{name}") if name else None


def _read_manifest(spark: SparkSession, path: str) -> dict[str, Any]:
    return json.loads(files.read_text(spark, path))


def _last_part(folder: str) -> str:
    return folder.rpartition("/")[2]
