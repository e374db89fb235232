"""Warehouse storage: the orders star schema and its supporting work tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from martwright.errors import LoadError
from martwright.operators.constraints import raise_on_violations, reference_violations
from martwright.operators.dimension_table import DimensionTable
from martwright.parallel import run_in_parallel
from martwright.plans.warehouse import schemas
from martwright.plans.warehouse.calendar import CalendarTable
from martwright.plans.warehouse.feeds import FEEDS, Feed, get_dimension_members
from martwright.plans.warehouse.ledger import OrderLedger, build_ledger_entries
from martwright.plans.warehouse.master_data import MasterData
from martwright.plans.warehouse.orders import (
    OrderLookups,
    Orders,
    StarTables,
    get_current_keys,
)
from martwright.sources.published import Audit, Candidate, PublishedTable
from martwright.sources.scratch import cached, resolve_output_folder

Mode = Literal["append", "replace"]


def prepare_days(
    table: PublishedTable,
    rows: DataFrame,
    mode: Mode,
    date_keys: Sequence[int] = (),
    audit: Audit | None = None,
) -> Candidate:
    """Prepare an append, or an overwrite of the date partitions in ``rows`` and ``date_keys``."""
    if mode == "append":
        return table.prepare_append(rows, audit)
    if mode == "replace":
        return table.prepare_replace_partitions(rows, audit, emptied=date_keys)
    raise ValueError(f"The mode must be append or replace, not {mode!r}")


@dataclass(frozen=True)
class PreparedRun:
    """A run whose tables have been written and audited but not yet published."""

    dimensions: Sequence[Candidate]
    rejects: Candidate
    ledger: Candidate
    facts: Candidate

    def publish_dimensions(self) -> None:
        """Publish the dimensions, the first step of `publish`. Existing facts remain valid."""
        for candidate in self.dimensions:
            candidate.publish()

    def publish(self, snapshot_dates: Sequence[date] = (), **notes: object) -> None:
        """Publish all tables and mark the runs for ``snapshot_dates`` as finished.

        Facts are published last to preserve referential integrity if the run is interrupted.
        Rejects and ledger entries share a serial number, and are considered committed only once
        the facts are published with the same number.
        """
        previous_notes = self.facts.version.notes
        serial = previous_notes.get("serial", 0) + 1
        finished = sorted(
            {
                *previous_notes.get("finished_runs", ()),
                *map(date.isoformat, snapshot_dates),
            }
        )
        self.publish_dimensions()
        self.rejects.with_notes(serial=serial).publish()
        self.ledger.with_notes(serial=serial).publish()
        self.facts.with_notes(serial=serial, finished_runs=finished, **notes).publish()


class Warehouse:
    """The warehouse tables in ``folder``, which defaults to a new session-scoped folder.

    End-to-end runs write the calendar, dimensions, facts, rejects and ledger. The staging, preload
    and quarantine tables are populated by jobs that run a single step.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder = resolve_output_folder(spark, folder)

        def make_table(
            name: str, schema: str, partition_by: str | None = None
        ) -> PublishedTable:
            return PublishedTable(spark, f"{folder}/{name}", schema, partition_by)

        self.calendar = CalendarTable(spark, folder)
        self.dimensions = {
            feed: DimensionTable(spark, folder, feed.dimension) for feed in FEEDS
        }
        self.facts = make_table("fact_orders", schemas.FACT_SCHEMA, "date_key")
        self.rejects = make_table("rejected_orders", schemas.REJECT_SCHEMA, "date_key")
        self.ledger = OrderLedger(spark, folder)

        self.stages = {
            name: make_table(f"{name}_stage", schema)
            for name, schema in schemas.STAGE_SCHEMAS.items()
        }
        self.entry_stage = make_table("ledger_stage", schemas.LEDGER_SCHEMA)
        self.preloads = {
            feed: make_table(
                f"{feed.dimension.name}_preload", schemas.preload_schema(feed.dimension)
            )
            for feed in FEEDS
        }
        self.fact_preload = make_table("orders_preload", schemas.FACT_PRELOAD_SCHEMA)
        self.reject_preload = make_table("rejects_preload", schemas.REJECT_SCHEMA)
        self.entry_preload = make_table("ledger_preload", schemas.LEDGER_SCHEMA)
        self.quarantine = make_table("orders_quarantine", schemas.QUARANTINE_SCHEMA)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Warehouse":
        """Open a warehouse, raising if it is missing so a mistyped path is not read as empty."""
        warehouse = cls(spark, folder)
        if not warehouse.calendar.version().number:
            raise FileNotFoundError(f"No warehouse is published in {folder}")
        return warehouse

    def keyed_tables(self) -> dict[str, PublishedTable]:
        """Return the six dimension tables, indexed by key column name."""
        return {"date_key": self.calendar} | {
            t.dimension.key: t for t in self.dimensions.values()
        }

    def star_tables(self) -> list[PublishedTable]:
        """Return the fact table followed by the six dimension tables."""
        return [self.facts, *self.keyed_tables().values()]

    def read_star(self, **pending: Candidate) -> StarTables:
        """Read each dimension's ``pending`` version if given, otherwise its published version."""
        return {
            key: pending.get(key, table).read()
            for key, table in self.keyed_tables().items()
        }

    def preload_tables(self) -> list[PublishedTable]:
        """Return the tables that the transform step writes for the load step."""
        return [
            *self.preloads.values(),
            self.fact_preload,
            self.reject_preload,
            self.entry_preload,
        ]

    def finished_runs(self) -> list[date]:
        """Return the snapshot dates of finished runs, which commit atomically with the facts."""
        return [date.fromisoformat(day) for day in self.facts.note("finished_runs", [])]

    def earliest_load_date(self, day: date) -> date:
        """Return the later of ``day`` and the most recent load date of any dimension."""
        return max(
            day, *(table.last_load_date() or day for table in self.dimensions.values())
        )

    def reset(self) -> None:
        """Create or truncate every table, facts first. Surrogate keys restart at 1."""
        work_tables = [
            *self.stages.values(),
            self.entry_stage,
            *self.preload_tables(),
            self.quarantine,
        ]
        for table in [*self.star_tables(), self.rejects, self.ledger, *work_tables]:
            table.reset()

    def recover(self) -> None:
        """Roll back the rejects and ledger entries of a run that failed before publishing facts."""
        serial = self.facts.note("serial", 0)
        for table in (self.rejects, self.ledger):
            if table.note("serial", 0) == serial + 1:
                table.take_back()
        if self.ledger.note("serial", 0) != serial or (
            self.facts.partitions() and not serial
        ):
            raise LoadError(
                f"The ledger in {self.folder} does not match the facts; rebuild them"
            )

    def audit_facts(self, rows: DataFrame, star: StarTables) -> None:
        """Raise `AuditError` if a fact row has a null value or an orphaned foreign key."""
        raise_on_violations(reference_violations(rows, self.facts.schema, star))

    def prepare_dimensions(
        self,
        members: Mapping[Feed, DataFrame],
        dates_df: DataFrame,
        load_date: date,
        snapshot_date: date | None = None,
    ) -> dict[str, Candidate]:
        """Merge and audit the calendar and the dimensions in ``members``, in parallel."""
        tasks = {"date_key": partial(self.calendar.prepare_load, dates_df)}
        for feed, members_df in members.items():
            prepare_load = self.dimensions[feed].prepare_load
            tasks[feed.dimension.key] = partial(
                prepare_load, members_df, load_date, snapshot_date
            )
        return dict(zip(tasks, run_in_parallel(self.spark, tasks.values())))

    def load_dimensions(
        self, master_data: MasterData, dates_df: DataFrame, load_date: date
    ) -> None:
        """Publish one day's master data and the given calendar dates if all audits pass."""
        for candidate in self.prepare_dimensions(
            get_dimension_members(master_data), dates_df, load_date
        ).values():
            candidate.publish()

    def keys_on(
        self, snapshot_dates: Sequence[date], **pending: Candidate
    ) -> dict[Feed, DataFrame]:
        """Return each member's surrogate key, as of each snapshot date for Type 2 dimensions."""
        keys = get_current_keys(self.read_star(**pending))
        for feed, table in self.dimensions.items():
            if feed.dimension.keeps_history:
                candidate = pending.get(feed.dimension.key) or table.prepare_no_change()
                keys[feed] = table.keys_on(snapshot_dates, candidate.version)
        return keys

    def prepare_current(
        self,
        dimensions: Mapping[str, Candidate],
        orders: Orders,
        lookups: OrderLookups,
        date_keys: Sequence[int] = (),
    ) -> PreparedRun:
        """Prepare a run that overwrites the date partitions of ``orders``.

        Uses the surrogate keys that will be current once ``dimensions`` are published.
        """
        key_lookups = lookups.with_keys(
            get_current_keys(self.read_star(**dimensions))
        ).without_names()
        outcomes = orders.spread().outcomes(key_lookups)
        return self.prepare_run(
            dimensions, orders.headers, outcomes, "replace", date_keys
        )

    def prepare_run(
        self,
        dimensions: Mapping[str, Candidate],
        headers: DataFrame,
        outcomes: DataFrame,
        mode: Mode,
        date_keys: Sequence[int] = (),
    ) -> PreparedRun:
        """Split order lines into facts and rejects by ``reason``, then call `prepare_tables`.

        The lines are cached to avoid recomputing them for each table.
        """
        columns = dict.fromkeys([*self.facts.schema.names, *self.rejects.schema.names])
        with cached(outcomes.select(*columns)) as df:
            facts = df.filter("reason IS NULL")
            rejects = df.filter("reason IS NOT NULL")
            ledger_entries = build_ledger_entries(headers, df)
            return self.prepare_tables(
                dimensions, facts, rejects, ledger_entries, mode, date_keys
            )

    def prepare_tables(
        self,
        dimensions: Mapping[str, Candidate],
        facts: DataFrame,
        rejects: DataFrame,
        ledger_entries: DataFrame,
        mode: Mode,
        date_keys: Sequence[int],
    ) -> PreparedRun:
        """Write the rejects, ledger entries and facts with `prepare_days`, and audit the facts.

        Foreign keys are checked against the pending versions in ``dimensions``, and against the
        published versions of all other dimensions.
        """
        audit = partial(self.audit_facts, star=self.read_star(**dimensions))
        tasks = [
            partial(prepare_days, self.rejects, rejects, mode, date_keys),
            partial(prepare_days, self.ledger, ledger_entries, mode, date_keys),
            partial(prepare_days, self.facts, facts, mode, date_keys, audit),
        ]
        return PreparedRun(
            list(dimensions.values()), *run_in_parallel(self.spark, tasks)
        )
