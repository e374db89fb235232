"""Patient phone numbers: validation, latest number per patient, and linkage by shared number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from martwright.functions.phones import (
    USABLE,
    clean_phone,
    format_phone,
    phone_validation_status,
)
from martwright.operators.components import find_connected_components
from martwright.operators.ordering import first_per_key, lowest, latest_first_rank
from martwright.sources.tables import read_table

# Entered when the number is missing. It passes validation but must not be used to link patients.
PLACEHOLDER_NUMBER = "0000000000"


def get_usable_phones(phones: DataFrame) -> DataFrame:
    """Return valid numbers with a non-null patient key, cleaned, as ``phone_number``."""
    is_usable = isnotnull("master_key") & (
        phone_validation_status("phone", "phone_type") == USABLE
    )
    cleaned_phone = clean_phone("phone").alias("phone_number")
    return phones.filter(is_usable).select("master_key", cleaned_phone, "date_updated")


def get_latest_phones(phones: DataFrame) -> DataFrame:
    """Return each patient's latest valid phone number, breaking ties by the lowest number."""
    sort_keys = (latest_first_rank("date_updated"), lowest("phone_number"))
    return first_per_key(get_usable_phones(phones), ["master_key"], *sort_keys)


def phone_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean every phone number, report its validation status, and format the valid ones."""
    return (
        read_table(spark, source_dir, "patient_phones")
        .select(
            "master_key",
            "phone",
            "phone_type",
            clean_phone("phone").alias("cleaned"),
            phone_validation_status("phone", "phone_type").alias("verdict"),
        )
        .withColumn(
            "formatted", when(col("verdict") == USABLE, format_phone("cleaned"))
        )
    )


def patients_linked_by_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group patients transitively linked by phone number, to find households and duplicates."""
    phones = get_usable_phones(read_table(spark, source_dir, "patient_phones"))
    linkable_phones = phones.filter(col("phone_number") != PLACEHOLDER_NUMBER)
    return find_connected_components(
        linkable_phones, member="master_key", shared="phone_number"
    )
