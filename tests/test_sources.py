"""Tests for published tables, scratch storage and delimited files."""

import subprocess
import sys
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, upper

from martwright.errors import AuditError, ConcurrentWriteError
from martwright.operators.constraints import make_table_audit
from martwright.plans.maintenance import compact_table, published_rows, unused_folders
from martwright.sources import change_log, retention
from martwright.sources.delimited import read_csv, write_csv
from martwright.sources.published import PublishedTable
from martwright.sources.scratch import Scratch, get_shared_folder
from tests.comparing import collect_sorted

SCHEMA = "day int, value string"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, frame):
    table = PublishedTable(spark, str(tmp_path / "table"), SCHEMA, partition_by="day")
    table.replace(frame((1, "a"), (2, "b")))
    return table


def test_candidate_is_invisible_until_published_and_readers_keep_their_snapshot(table):
    snapshot_df = table.read()
    candidate = table.prepare_replace(table.read().withColumn("value", upper("value")))
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b")]
    candidate.publish()
    assert collect_sorted(table.read()) == [(1, "A"), (2, "B")]
    assert collect_sorted(snapshot_df) == [(1, "a"), (2, "b")]


def test_failed_audit_or_write_rolls_back(table, frame):
    with pytest.raises(AuditError):
        table.replace(frame((3, "c"), (3, "d")), make_table_audit(table.schema, "day"))
    with pytest.raises(PySparkException):
        table.replace(frame((3, "c")).withColumn("day", col("value").cast("int")))
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b")]
    assert table.unused_folders() == []


def test_append_rejects_missing_column(table, frame):
    with pytest.raises(ValueError, match="value"):
        table.append(frame((3, "c")).toDF("day", "misspelt"))


def test_replace_partitions_preserves_other_partition_files(table, frame):
    original_files = table.read([2]).inputFiles()
    table.append(frame((1, "a"), (3, "c")))
    assert collect_sorted(table.read([1])) == [(1, "a"), (1, "a")]
    table.prepare_replace_partitions(frame((1, "new")), emptied=[3]).publish()
    assert collect_sorted(table.read()) == [(1, "new"), (2, "b")]
    assert table.read([2]).inputFiles() == original_files


def test_second_concurrent_write_is_rejected(table, frame):
    first, second = (table.prepare_append(frame((day, "c"))) for day in (3, 4))
    first.publish()
    with pytest.raises(ConcurrentWriteError):
        second.publish()
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b"), (3, "c")]


def test_reset_empties_table_without_deleting_files(spark, table):
    table.prepare_no_change().with_notes(last_key=9).publish()
    table.reset()
    empty_df = published_rows(spark, table.path)
    assert (empty_df.dtypes, empty_df.count()) == (
        [("day", "int"), ("value", "string")],
        0,
    )
    assert table.version().notes == {}
    ((old_folder,),) = unused_folders(spark, table.path).collect()
    assert spark.read.parquet(old_folder).count() == 2


def test_run_deletes_only_its_own_superseded_folders_after_grace_period(
    spark, table, frame, monkeypatch
):
    (previous_run_folder,) = table.version().loads
    reopened_table = PublishedTable.open(spark, table.path)
    for value in "xy":
        reopened_table.replace(frame((1, value), (2, value)))
    reopened_table.prepare_replace_partitions(frame((1, "z"))).publish()
    assert len(table.unused_folders()) == 2

    monkeypatch.setattr(retention, "GRACE_PERIOD", timedelta(0))
    reopened_table.prepare_no_change().publish()
    assert [Path(folder).name for folder in table.unused_folders()] == [
        previous_run_folder
    ]
    assert collect_sorted(table.read()) == [(1, "z"), (2, "y")]


def test_compaction_preserves_rows_and_notes(spark, table, frame):
    table.prepare_append(frame((1, "c"))).with_notes(batch_id=4).publish()
    compacted_df = compact_table(spark, table.path)
    assert collect_sorted(compacted_df) == [(1, "a"), (1, "c"), (2, "b")]
    assert len(compacted_df.inputFiles()) == 2
    assert table.version().notes == {"batch_id": 4}


def test_open_fails_for_unpublished_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        PublishedTable.open(spark, str(tmp_path))


def test_scratch_writes_to_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        files = scratch.materialize(spark.range(3)).inputFiles()
        assert all(str(checkpoint_dir) in file for file in files)
    assert set(checkpoint_dir.iterdir()) == existing_paths


def session_without_shared_folder(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_shared_folder(master))


def test_local_session_creates_and_reuses_temp_dir():
    session = session_without_shared_folder("local[2]")
    assert Path(get_shared_folder(session)).is_dir()
    assert get_shared_folder(session) == get_shared_folder(session)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    tokens = [
        "",
        ",",
        '"',
        "\n",
        "\r",
        " ",
        "\t",
        "\\",
        "N",
        "\x00",
        "#",
        "\ufeff",
        "\u2028",
    ]
    strings = [*map("".join, product(tokens, repeat=3)), "long " * 50_000, "null", None]
    timestamps = [
        datetime(1, 1, 1),
        datetime(2021, 3, 14, 2, 30),
        datetime(2021, 1, 1, 0, 0, 0, 1),
    ]
    rows = [(text, 0.1 + 0.2, None, text) for text in strings]
    rows += [(None, 5e-324, ts, "") for ts in timestamps] + [(None, None, None, None)]
    schema = "first string, number double, moment timestamp_ntz, last string"

    df = spark.createDataFrame(rows, schema)
    write_csv(df, str(tmp_path / "sheet"))
    assert collect_sorted(
        read_csv(spark, str(tmp_path / "sheet"), schema)
    ) == collect_sorted(df)


def test_session_cleans_up_only_its_own_checkpoint_files_on_exit(tmp_path):
    (tmp_path / "not_ours").mkdir()
    script = f"""
import os
from martwright.session import build_session
from martwright.sources.scratch import materialize
spark = build_session({{"spark.master": "local[1]", "spark.checkpoint.dir": "{tmp_path}"}})
materialize(spark.range(3))
assert any(name.startswith("session-") for name in os.listdir("{tmp_path}"))
spark.stop()
"""
    # Capturing output until EOF also waits for the JVM, which performs the cleanup.
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", script], cwd=repo_root, check=True, capture_output=True
    )
    assert (tmp_path / "not_ours").exists()
    assert not list(tmp_path.glob("session-*"))


def test_change_log_compacts_changes_before_rewriting_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "MAX_CHANGE_FOLDERS", 2)

    def make_df(count, value):
        return spark.range(count).selectExpr(
            "nullif(id, 0) AS key", f"{value} AS value"
        )

    log = change_log.ChangeLog(spark, str(tmp_path), make_df(0, 0).schema, ["key"])
    history = []
    for value, count in enumerate([10, 3, 2, 1, 4]):
        history.append(
            log.prepare_changes(make_df(count, value)).publish().version().folders
        )
        if count == 1:
            assert collect_sorted(log.current_rows())[:4] == [
                (None, 3),
                (1, 2),
                (2, 1),
                (3, 0),
            ]
    assert [len(folders) for folders in history] == [1, 2, 3, 2, 1]
    assert [folders[0] == history[0][0] for folders in history] == [True] * 4 + [False]
    assert collect_sorted(compact_table(spark, log.path).groupBy("value").count()) == [
        (0, 6),
        (4, 4),
    ]
