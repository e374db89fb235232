"""Streaming jobs for daily case and vaccination reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when
from pyspark.sql.types import StructType

from martwright.functions.numbers import parse_count, percent
from martwright.operators.joins import join_lookup
from martwright.operators.ordering import first_per_key, lowest
from martwright.sources.change_log import ChangeLog
from martwright.sources.scratch import Scratch, resolve_output_folder
from martwright.sources.tables import stream_table
from martwright.streaming.runner import run_stream
from martwright.streaming.sinks import upsert_stream_aggregates

ROLLING_DOSES_SCHEMA = (
    "location_name string, report_day date, doses bigint, rolling_doses bigint"
)


def stream_rolling_vaccinations(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain running dose totals per location, recomputing later days after a late report."""
    keys = ["location_name", "report_day"]
    daily_doses = (
        stream_table(spark, source_dir, "epidemic_vaccinations", max_files)
        .select(
            "location_name",
            col("report_date").cast("date"),
            parse_count("new_vaccinations"),
        )
        .toDF(*keys, "doses")
        .dropna()
        .groupBy(keys)
        .agg(F.sum("doses").alias("doses"))
    )
    path = f"{resolve_output_folder(spark, output_dir)}/rolling_doses"
    table = ChangeLog(spark, path, StructType.fromDDL(ROLLING_DOSES_SCHEMA), keys)
    # A location has at most one row per calendar day.
    running_total = F.sum("doses").over(
        Window.partitionBy("location_name").orderBy("report_day")
    )
    measures = struct("doses", "rolling_doses")

    def write_batch(updates: DataFrame, _batch_id: int) -> None:
        locations = updates.select("location_name").distinct()
        existing = table.current_rows(
            join_lookup(table.read(), locations, keys[0], "left_semi")
        )
        changes = (
            updates.join(existing.select(*keys, measures.alias("old")), keys, "full")
            .withColumn("doses", coalesce("doses", "old.doses"))
            .withColumn("rolling_doses", running_total)
            .filter(~measures.eqNullSafe(col("old")))
        )
        with Scratch(spark) as scratch:
            table.prepare_changes(scratch.materialize(changes.drop("old"))).publish()

    run_stream(daily_doses, write_batch, table, every)
    return table.current_rows()


def stream_peak_infection(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each location's peak case count, earliest peak date and infection percentage."""
    keys = ["location_name", "population"]
    reports = stream_table(spark, source_dir, "epidemic_deaths", max_files).select(
        *keys,
        col("total_cases").alias("highest_infection_count"),
        when(isnotnull("total_cases"), col("report_date")).alias("peak_date"),
    )
    peaks = first_per_key(
        reports, keys, lowest(-col("highest_infection_count"), "peak_date")
    )
    infection_pct = percent("highest_infection_count", "population")
    path = f"{resolve_output_folder(spark, output_dir)}/infection_peaks"
    return upsert_stream_aggregates(
        peaks.withColumn("infection_percentage", infection_pct), path, keys, every
    )
