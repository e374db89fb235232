"""Patient profiles aggregated from records across all organizations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, isnotnull, min_by, struct, when

from martwright.operators.ordering import lowest

# Default cohort filters, and the status code of an active record.
DEFAULT_ORGANIZATION = 279
DEFAULT_KEY_PREFIX = "292"
ACTIVE_STATUS = 1

# Maps each patient detail column to its source column.
DETAIL_COLUMNS = {
    "first_name": "psn_first",
    "last_name": "psn_last",
    "date_of_birth": "psn_dob",
    "client_name": "pcp_practice_name",
}


def home_organization_details() -> Column:
    """Aggregate to a struct of `DETAIL_COLUMNS` from the active home organization record.

    If several records qualify, the one that sorts first is used; fields are never mixed across
    records.
    """
    is_active_home_record = (col("id_status") == ACTIVE_STATUS) & (
        col("id_organization") == col("id_master_organization")
    )
    details = struct(
        *(col(column).alias(name) for name, column in DETAIL_COLUMNS.items())
    )
    return min_by(
        details, when(is_active_home_record, lowest(*DETAIL_COLUMNS.values()))
    )


def build_cohort_profiles(
    records: DataFrame, organization: int, key_prefix: str
) -> DataFrame:
    """Return one row per cohort ``mrn``, with its `DETAIL_COLUMNS` and ``is_indexed`` flag.

    The cohort is the patients with ``key_prefix`` who have a record at ``organization``. A single
    aggregation computes membership, index status and details; Spark prunes unused aggregates.
    """
    return (
        records.filter(col("master_key").startswith(key_prefix))
        .groupBy(col("master_key").alias("mrn"))
        .agg(
            bool_or(col("id_organization") == organization).alias("in_cohort"),
            bool_or(isnotnull("indexed_on")).alias("is_indexed"),
            home_organization_details().alias("home"),
        )
        .filter("in_cohort")
        .select("mrn", "home.*", "is_indexed")
    )
