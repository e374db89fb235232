"""Tests for incremental loads of slowly changing dimensions (SCD)."""

import random
from dataclasses import replace
from datetime import date

import pytest

from martwright.errors import AuditError, BackdatedLoadError
from martwright.operators.dimension_table import DimensionTable
from martwright.operators.history import count_changes, replay_versions
from martwright.operators.scd import ComparisonRule, Dimension
from martwright.sources.scratch import Scratch
from martwright.sources.snapshots import snapshot_on
from tests.comparing import collect_sorted

PAINTS = Dimension("paints", "key", ("name",), ("name", "colour"), keeps_history=True)
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
END_OF_JANUARY = date(2024, 1, 31)
SNAPSHOTS = {
    JANUARY: {"A": "red", "B": "blue", "C": "black", "D": None},
    FEBRUARY: {"A": "red", "B": "green", "D": "white", "E": "grey"},
    MARCH: {"A": "red", "B": "green", "C": "black", "D": "white", "E": "grey"},
}


@pytest.fixture
def paints(spark):
    return lambda colours: spark.createDataFrame(
        colours.items(), "name string, colour string"
    )


@pytest.fixture
def table(spark, tmp_path):
    return DimensionTable(spark, str(tmp_path), PAINTS)


def test_scd2_tracks_updates_deletes_and_reinserts(table, paints):
    for day, colours in SNAPSHOTS.items():
        table.load(paints(colours), day)
    assert collect_sorted(table.read()) == [
        (1, "A", "red", JANUARY, None),
        (2, "B", "blue", JANUARY, END_OF_JANUARY),
        (3, "C", "black", JANUARY, END_OF_JANUARY),
        (4, "D", None, JANUARY, END_OF_JANUARY),
        (5, "B", "green", FEBRUARY, None),
        (6, "D", "white", FEBRUARY, None),
        (7, "E", "grey", FEBRUARY, None),
        (8, "C", "black", MARCH, None),
    ]

    folders = table.version().folders
    table.load(paints(SNAPSHOTS[MARCH]), MARCH)
    assert table.version().folders == folders


def test_load_does_not_rewrite_expired_versions(table, paints):
    for day in (JANUARY, FEBRUARY):
        table.load(paints(SNAPSHOTS[day]), day)
    previous_version = table.version()
    table.load(paints(SNAPSHOTS[MARCH]), MARCH)
    assert collect_sorted(table.read_since(previous_version).select("key")) == [
        (1,),
        (5,),
        (6,),
        (7,),
        (8,),
    ]


def test_batch_merge_matches_sequential_loads(spark, tmp_path, table, paints):
    for day, colours in SNAPSHOTS.items():
        table.load(paints(colours), day)
    batch_rows = [
        (day, *paint) for day in (FEBRUARY, MARCH) for paint in SNAPSHOTS[day].items()
    ]
    members_df = spark.createDataFrame(
        batch_rows, "snapshot_date date, name string, colour string"
    )
    batch_table = DimensionTable(spark, str(tmp_path / "together"), PAINTS)
    batch_table.load(paints(SNAPSHOTS[JANUARY]), JANUARY)
    batch_table.prepare_loads(members_df, [FEBRUARY, MARCH]).publish()
    assert collect_sorted(batch_table.read()) == collect_sorted(table.read())


def test_preload_reports_actions_without_modifying_dimension(spark, table, paints):
    table.load(paints(SNAPSHOTS[JANUARY]), JANUARY)
    version = table.version()
    with Scratch(spark) as scratch:
        preload_df = table.preload(paints(SNAPSHOTS[FEBRUARY]), FEBRUARY, scratch)
        actions = [row[-1] for row in collect_sorted(preload_df)]
    assert actions == [
        "kept",
        "replaced",
        "dropped",
        "replaced",
        "changed",
        "changed",
        "new",
    ]
    assert table.version() == version


def test_same_day_reload_keeps_first_version_in_history(table, paints):
    table.load(paints({"A": "red"}), FEBRUARY)
    table.load(paints({"A": "blue"}), FEBRUARY)
    assert collect_sorted(table.read()) == [
        (1, "A", "red", FEBRUARY, END_OF_JANUARY),
        (2, "A", "blue", FEBRUARY, None),
    ]


def test_backdated_load_is_rejected(table, paints):
    table.load(paints({"A": "red"}), FEBRUARY)
    with pytest.raises(BackdatedLoadError):
        table.load(paints({"A": "blue"}), END_OF_JANUARY)
    assert collect_sorted(table.read()) == [(1, "A", "red", FEBRUARY, None)]


def test_primary_key_violation_leaves_table_unchanged(table, paints):
    table.load(paints({"A": "red"}), JANUARY)
    with pytest.raises(AuditError, match="primary_key key=1"):
        table.load(paints({"A": "blue"}).union(paints({"A": "green"})), FEBRUARY)
    assert collect_sorted(table.read()) == [(1, "A", "red", JANUARY, None)]


def test_scd1_upserts_members_and_keeps_those_missing_from_source(
    spark, tmp_path, paints
):
    table = DimensionTable(spark, str(tmp_path), replace(PAINTS, keeps_history=False))
    table.load(paints({"B": "blue", "C": "black"}), JANUARY)
    table.load(paints({"A": "red", "B": None}), FEBRUARY)
    assert collect_sorted(table.read()) == [
        (1, "B", None),
        (2, "C", "black"),
        (3, "A", "red"),
    ]


@pytest.mark.parametrize(
    "rule",
    [
        ComparisonRule(),
        ComparisonRule(ignore_case=True),
        ComparisonRule(ignore_nulls=True),
    ],
    ids=str,
)
def test_single_pass_replay_matches_daily_loads(spark, tmp_path, rule):
    rng = random.Random(5)
    days = [date(2024, 1, day) for day in (1, 2, 9, 20)]
    rows = [
        (day, f"{rng.choice('ppP')}{n}", rng.choice(["red", "RED ", "blue", None]))
        for day in days
        for n in range(80)
        if rng.random() < 0.85
    ]
    members_df = spark.createDataFrame(
        rows, "snapshot_date date, name string, colour string"
    )
    table = DimensionTable(spark, str(tmp_path), replace(PAINTS, rule=rule))
    for day in days:
        table.load(snapshot_on(members_df, day), day)
    replayed_df = replay_versions(table.dimension, members_df, days)
    assert collect_sorted(replayed_df) == collect_sorted(table.read().drop("key"))


def test_changes_are_counted_per_load_including_empty_loads(spark):
    rows = [
        (day, *paint) for day, colours in SNAPSHOTS.items() for paint in colours.items()
    ]
    members_df = spark.createDataFrame(
        rows, "snapshot_date date, name string, colour string"
    )
    april, may = date(2024, 4, 1), date(2024, 5, 1)
    assert collect_sorted(
        count_changes(PAINTS, members_df, [*SNAPSHOTS, april, may])
    ) == [
        (JANUARY, 4, 0, 0, 0, 0),
        (FEBRUARY, 1, 0, 2, 1, 1),
        (MARCH, 0, 1, 0, 4, 0),
        (april, 0, 0, 0, 0, 5),
        (may, 0, 0, 0, 0, 0),
    ]
