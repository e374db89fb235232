"""Streaming jobs for phone updates and care findings, using the same rules as the batch jobs."""

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.dates import start_of_month
from martwright.functions.phones import format_phone
from martwright.plans.patients.phones import get_latest_phones
from martwright.plans.patients.scorecards import classify_findings, build_scorecard
from martwright.sources.scratch import resolve_output_folder
from martwright.sources.tables import stream_table
from martwright.streaming.sinks import upsert_stream_aggregates


def stream_latest_phone(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest valid phone number for each patient, regardless of arrival order."""
    phones = get_latest_phones(
        stream_table(spark, source_dir, "patient_phones", max_files)
    )
    formatted = phones.withColumn("phone_number", format_phone("phone_number"))
    path = f"{resolve_output_folder(spark, output_dir)}/current_phones"
    return upsert_stream_aggregates(formatted, path, ["master_key"], every)


def stream_quality_scorecard(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a monthly scorecard per protocol. Late findings update their evaluation month."""
    findings = classify_findings(
        stream_table(spark, source_dir, "care_recommendations", max_files)
    )
    scores = build_scorecard(findings, "prot_code", start_of_month("evaluated_on"))
    path = f"{resolve_output_folder(spark, output_dir)}/monthly_scorecard"
    return upsert_stream_aggregates(
        scores, path, ["prot_code", "start_of_month"], every
    )
