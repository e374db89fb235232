"""Patient outreach call lists for a single organization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, isnotnull

from martwright.functions.numbers import percent
from martwright.functions.phones import format_phone
from martwright.operators.joins import join_lookup
from martwright.plans.patients.phones import get_latest_phones
from martwright.plans.patients.records import (
    DEFAULT_KEY_PREFIX,
    DEFAULT_ORGANIZATION,
    DETAIL_COLUMNS,
    build_cohort_profiles,
)
from martwright.plans.patients.scorecards import classify_findings, build_scorecard
from martwright.sources.published import store
from martwright.sources.scratch import resolve_output_folder
from martwright.sources.tables import read_table


def patient_cohort(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    organization: int = DEFAULT_ORGANIZATION,
    key_prefix: str = DEFAULT_KEY_PREFIX,
) -> DataFrame:
    """Overwrite the cohort table with an organization's distinct MRNs that match the prefix."""
    cohort_df = _load_profiles(spark, source_dir, organization, key_prefix).select(
        "mrn"
    )
    return store(
        cohort_df, f"{resolve_output_folder(spark, output_dir)}/patient_cohort"
    )


def patient_demographics(
    spark: SparkSession,
    source_dir: str,
    organization: int = DEFAULT_ORGANIZATION,
    key_prefix: str = DEFAULT_KEY_PREFIX,
) -> DataFrame:
    """Return each cohort patient's name, birth date and practice from their active home record."""
    return _load_profiles(spark, source_dir, organization, key_prefix).select(
        "mrn", *DETAIL_COLUMNS
    )


def patient_latest_phone(
    spark: SparkSession,
    source_dir: str,
    organization: int = DEFAULT_ORGANIZATION,
    key_prefix: str = DEFAULT_KEY_PREFIX,
) -> DataFrame:
    """Return each cohort patient's latest valid phone number.

    The number is null for patients who are not in the master patient index.
    """
    contacts_df = _load_contacts(spark, source_dir, organization, key_prefix)
    return contacts_df.select("mrn", "phone_number", "date_updated")


def patient_outreach_list(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    organization: int = DEFAULT_ORGANIZATION,
    key_prefix: str = DEFAULT_KEY_PREFIX,
) -> DataFrame:
    """Overwrite the outreach table with each cohort patient's demographics and phone number."""
    contacts_df = _load_contacts(spark, source_dir, organization, key_prefix)
    outreach_df = contacts_df.select(
        "mrn", *DETAIL_COLUMNS, format_phone("phone_number").alias("phone_number")
    )
    return store(
        outreach_df, f"{resolve_output_folder(spark, output_dir)}/patient_outreach"
    )


def care_gap_call_list(
    spark: SparkSession,
    source_dir: str,
    organization: int = DEFAULT_ORGANIZATION,
    key_prefix: str = DEFAULT_KEY_PREFIX,
) -> DataFrame:
    """List cohort patients with an open care gap.

    A gap is open when the patient is in a protocol's denominator and has no met, exclusion or
    exception finding.
    """
    findings_df = _filter_by_key_prefix(
        read_table(spark, source_dir, "care_recommendations"), key_prefix
    )
    phones_df = _load_contacts(spark, source_dir, organization, key_prefix).selectExpr(
        "mrn AS master_key", "phone_number"
    )
    cohort_df = join_lookup(
        classify_findings(findings_df), phones_df, "master_key", "inner"
    )
    return (
        build_scorecard(
            cohort_df, col("master_key").alias("mrn"), "prot_code", "phone_number"
        )
        .filter(
            "prot_code IS NOT NULL AND denominator > 0 AND met + exclusions + exceptions = 0"
        )
        .select("mrn", "prot_code", format_phone("phone_number").alias("phone_number"))
    )


def outreach_coverage(
    spark: SparkSession,
    source_dir: str,
    organization: int = DEFAULT_ORGANIZATION,
    key_prefix: str = DEFAULT_KEY_PREFIX,
) -> DataFrame:
    """Count cohort patients reachable by phone per practice, and break down the rest by reason."""
    is_indexed = col("is_indexed")
    has_phone = isnotnull("phone_number")
    return (
        _load_contacts(spark, source_dir, organization, key_prefix)
        .groupBy("client_name")
        .agg(
            count("*").alias("patients"),
            count_if(has_phone).alias("reachable"),
            count_if(~is_indexed).alias("not_indexed"),
            count_if(is_indexed & ~has_phone).alias("no_usable_phone"),
        )
        .withColumn("reachable_percentage", percent("reachable", "patients"))
    )


def _load_profiles(
    spark: SparkSession, source_dir: str, organization: int, prefix: str
) -> DataFrame:
    return build_cohort_profiles(
        read_table(spark, source_dir, "patient_records"), organization, prefix
    )


def _load_contacts(
    spark: SparkSession, source_dir: str, organization: int, prefix: str
) -> DataFrame:
    """Left join cohort profiles to their latest phone numbers.

    Both sides have one row per patient, so the join does not fan out.
    """
    phones_df = get_latest_phones(
        _filter_by_key_prefix(read_table(spark, source_dir, "patient_phones"), prefix)
    )
    profiles_df = _load_profiles(spark, source_dir, organization, prefix)
    return profiles_df.join(phones_df, expr("mrn = master_key AND is_indexed"), "left")


def _filter_by_key_prefix(df: DataFrame, prefix: str) -> DataFrame:
    return df.filter(col("master_key").startswith(prefix))
