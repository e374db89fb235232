"""Tests for streaming jobs with incremental input, restarts and mid-batch crashes."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from martwright import streaming
from martwright.plans.maintenance import published_rows
from martwright.sources.published import Candidate
from martwright.streaming import sql
from tests.comparing import assert_matches_sql, collect_sorted
from tests.tables import add_file, make_edge_case_tables, make_records, write_sources

STREAMED_TABLES = {
    "stream_fact_load": ["order_lines"],
    "stream_daily_order_totals": ["order_lines", "order_headers"],
    "stream_latest_phone": ["patient_phones"],
    "stream_quality_scorecard": ["care_recommendations"],
    "stream_rolling_vaccinations": ["epidemic_vaccinations"],
    "stream_peak_infection": ["epidemic_deaths"],
}


class StreamingSourceSimulator:
    """Simulate sources whose streamed tables start empty and arrive in three random batches."""

    def __init__(self, base_dir, streamed_tables):
        self.tables = make_edge_case_tables(seed=4)
        self.parts = {table: self.tables.pop(table) for table in streamed_tables}
        for rows in self.parts.values():
            random.Random(0).shuffle(rows)
        self.source_dir = write_sources(base_dir / "sources", **self.tables)
        self.output_dir = str(base_dir / "output")

    def land(self, batch_index):
        for table, rows in self.parts.items():
            add_file(self.source_dir, table, rows[batch_index::3])


@pytest.fixture
def run_and_die(monkeypatch):
    """Return a runner that crashes a job after it publishes but before Spark commits the batch."""
    original_publish = Candidate.publish

    def publish_and_crash(candidate):
        original_publish(candidate)
        raise ConnectionError("simulated crash")

    def run(job, *args):
        with monkeypatch.context() as patcher:
            patcher.setattr(Candidate, "publish", publish_and_crash)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                job(*args)

    return run


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_independent_of_batching_arrival_order_and_crashes(
    spark, tmp_path, run_and_die, name
):
    job = getattr(streaming, name)
    simulator = StreamingSourceSimulator(tmp_path, STREAMED_TABLES[name])
    args = (spark, simulator.source_dir, simulator.output_dir)
    simulator.land(0)
    run_and_die(job, *args)
    simulator.land(1)
    simulator.land(2)
    result_df = job(*args, max_files=1)
    assert_matches_sql(result_df, getattr(sql, name.upper()), simulator.source_dir)


def test_every_streamed_order_line_is_loaded_or_rejected(spark, awkward_dir, tmp_path):
    facts_df = streaming.stream_fact_load(spark, awkward_dir, str(tmp_path))
    rejects_df = published_rows(spark, str(tmp_path / "line_rejects"))
    line_ids_df = facts_df.select("order_line_id").union(
        rejects_df.select("order_line_id")
    )
    assert_matches_sql(
        line_ids_df, "SELECT order_line_id FROM order_lines", awkward_dir
    )


def test_salespeople_upsert_preserves_keys_and_ignores_stale_rows(
    spark, tmp_path, run_and_die
):
    simulator = StreamingSourceSimulator(tmp_path, ["people_snapshots"])
    job = streaming.stream_salespeople_upsert
    args = (spark, simulator.source_dir, simulator.output_dir)
    simulator.land(0)
    initial_keys = collect_sorted(job(*args).select("salesperson_key", "full_name"))
    simulator.land(1)
    run_and_die(job, *args)
    simulator.land(2)
    result_df = job(*args)

    keys = collect_sorted(result_df.select("salesperson_key", "full_name"))
    assert set(initial_keys) < set(keys)
    assert [key for key, _ in keys] == list(range(1, len(keys) + 1))
    assert_matches_sql(
        result_df.drop("salesperson_key"), sql.LATEST_SALESPEOPLE, simulator.source_dir
    )


def test_product_history_waits_for_complete_snapshots_and_ignores_redelivery(
    spark, tmp_path, run_and_die
):
    table = "stock_item_snapshots"
    get_snapshot_date = itemgetter("snapshot_date")
    simulator = StreamingSourceSimulator(tmp_path, [table])
    args = (spark, simulator.source_dir, simulator.output_dir)
    sorted_rows = sorted(simulator.parts[table], key=get_snapshot_date)
    snapshots = [list(rows) for _, rows in groupby(sorted_rows, get_snapshot_date)]

    def write_split_snapshots(*incoming_snapshots):
        for rows in incoming_snapshots:
            add_file(simulator.source_dir, table, rows[::2])
            add_file(simulator.source_dir, table, rows[1::2])
            # Spark orders files by modification time.
            time.sleep(0.05)

    write_split_snapshots(*snapshots[:2])
    run_and_die(streaming.stream_product_history, *args)
    streaming.stream_product_history(*args)
    write_split_snapshots(*snapshots[1:])
    result_df = streaming.stream_product_history(*args, max_files=1)
    assert_matches_sql(result_df, sql.STREAM_PRODUCT_HISTORY, simulator.source_dir)


def test_running_stream_processes_new_files_until_stopped(spark, tmp_path):
    simulator = StreamingSourceSimulator(tmp_path, ["care_recommendations"])
    args = (spark, simulator.source_dir, simulator.output_dir)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streaming.stream_quality_scorecard, *args, every="200 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for batch_index in range(3):
                simulator.land(batch_index)
                query.processAllAvailable()
            # The previous call may have used a file listing started before the last file arrived.
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(
        future.result(), sql.STREAM_QUALITY_SCORECARD, simulator.source_dir
    )


def test_completing_partial_snapshot_restores_product_versions(spark, tmp_path):
    table = "stock_item_snapshots"
    get_snapshot_date = itemgetter("snapshot_date")
    simulator = StreamingSourceSimulator(tmp_path, [table])
    args = (spark, simulator.source_dir, simulator.output_dir)
    sorted_rows = sorted(simulator.parts[table], key=get_snapshot_date)
    join_keys = ["product_name", "start_date"]
    expected_sql = f"SELECT * EXCLUDE (product_key) FROM ({sql.STREAM_PRODUCT_HISTORY})"

    add_file(simulator.source_dir, table, sorted_rows[:20] + sorted_rows[24:-7])
    initial_df = streaming.stream_product_history(*args)
    for late_rows in (sorted_rows[-7:], sorted_rows[20:24]):
        add_file(simulator.source_dir, table, late_rows)
        result_df = streaming.stream_product_history(*args)
        assert_matches_sql(
            result_df.drop("product_key"), expected_sql, simulator.source_dir
        )
        retained_df = result_df.join(initial_df, join_keys, "left_semi")
        assert retained_df.join(
            initial_df, [*join_keys, "product_key"], "left_anti"
        ).isEmpty()


def test_rows_written_scale_with_batch_size_not_table_size(spark, tmp_path):
    source_dir = write_sources(tmp_path / "sources")
    output_dir = str(tmp_path / "output")

    def upsert_phones(num_patients, year):
        # The phone number is fictitious.
        rows = [
            (str(n), f"202-555-{year}", "CELL", datetime(year, 1, 1))
            for n in range(num_patients)
        ]
        add_file(source_dir, "patient_phones", make_records("patient_phones", *rows))
        return streaming.stream_latest_phone(spark, source_dir, output_dir)

    initial_files = set(upsert_phones(5000, 2023).inputFiles())
    result_df = upsert_phones(300, 2024)
    assert (
        spark.read.parquet(*set(result_df.inputFiles()) - initial_files).count() == 300
    )
    counts_df = (
        published_rows(spark, f"{output_dir}/current_phones")
        .groupBy("phone_number")
        .count()
    )
    assert collect_sorted(counts_df) == [("202-555-2023", 4700), ("202-555-2024", 300)]


def test_late_dose_report_rewrites_only_affected_totals(spark, tmp_path):
    table = "epidemic_vaccinations"
    days = [datetime(2021, 1, day) for day in range(1, 11)]
    reports = make_records(
        table, *((location, day, "1") for location in ("Ayr", "Bree") for day in days)
    )
    args = (
        spark,
        write_sources(tmp_path / "in", **{table: reports}),
        str(tmp_path / "out"),
    )
    initial_files = set(streaming.stream_rolling_vaccinations(*args).inputFiles())
    add_file(args[1], table, make_records(table, ("Ayr", days[7], "100")))
    new_files = (
        set(streaming.stream_rolling_vaccinations(*args).inputFiles()) - initial_files
    )
    written_df = spark.read.parquet(*new_files).select("doses", "rolling_doses")
    assert collect_sorted(written_df) == [(1, 109), (1, 110), (101, 108)]
