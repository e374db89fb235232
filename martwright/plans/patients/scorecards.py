"""Quality scorecards: how often care protocols are met."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    right,
    try_divide,
    when,
)

from martwright.functions.text import ascii_lower
from martwright.operators.joins import join_lookup
from martwright.plans.patients.records import home_organization_details
from martwright.sources.tables import read_table

# Maps each scorecard status to the recommendation text suffix that identifies it.
STATUS_SUFFIXES = {
    "met": "current",
    "not_met": "invalid",
    "denominator": "incl",
    "exclusions": "excl",
    "exceptions": "exception",
}


def classify_findings(recommendations: DataFrame) -> DataFrame:
    """Replace the recommendation text with a ``status`` from `STATUS_SUFFIXES`, or null.

    Matching is by suffix only, case-insensitive and untrimmed, so "not current" counts as met.
    """
    max_suffix_length = lit(max(map(len, STATUS_SUFFIXES.values())))
    matches = (
        when(col("tail").endswith(suffix), status)
        for status, suffix in STATUS_SUFFIXES.items()
    )
    return (
        recommendations.withColumn(
            "tail", ascii_lower(right("recommendation", max_suffix_length))
        )
        .withColumn("status", coalesce(*matches))
        .drop("recommendation", "tail")
    )


def build_scorecard(findings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute status counts and the ``performance_rate`` for each key with classified findings.

    The rate is ``100 * met / (denominator - exceptions)``, rounded to one decimal place.
    Exclusions are not subtracted.
    """
    eligible = col("denominator") - col("exceptions")
    rate = try_divide(col("met").cast("decimal(20,0)") * 100, eligible).cast(
        "decimal(20,1)"
    )
    return (
        findings.groupBy(*keys)
        .agg(
            *(
                count_if(col("status") == status).alias(status)
                for status in STATUS_SUFFIXES
            )
        )
        .filter(greatest(*STATUS_SUFFIXES) > 0)
        .withColumn("performance_rate", rate)
    )


def quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each care protocol."""
    findings = classify_findings(read_table(spark, source_dir, "care_recommendations"))
    return build_scorecard(findings, "prot_code").orderBy("prot_code")


def practice_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each care protocol by primary care practice."""
    findings = classify_findings(read_table(spark, source_dir, "care_recommendations"))
    practices = (
        read_table(spark, source_dir, "patient_records")
        .groupBy("master_key")
        .agg(home_organization_details()["client_name"].alias("client_name"))
    )
    return build_scorecard(
        join_lookup(findings, practices, "master_key"), "client_name", "prot_code"
    )
