"""Analyses of the daily case and death time series.

Rows with a null ``continent`` are regional aggregates; country-level analyses exclude them to
avoid double counting. Death counts are stored as strings and parsed with `parse_count`.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    desc,
    exp,
    lag,
    last,
    lit,
    log,
    regr_intercept,
    regr_slope,
    unix_date,
)

from martwright.functions.dates import start_of_month
from martwright.functions.numbers import parse_count, percent
from martwright.functions.text import contains_ignoring_case
from martwright.operators.ordering import sort_rows
from martwright.sources.tables import read_table

# Default substring to match against location names.
DEFAULT_LOCATION = "canada"
SERIES_ORDER = ("location_name", "report_date")


def browse_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all case and death reports, sorted by location and date."""
    return sort_rows(_read_reports(spark, source_dir), *SERIES_ORDER)


def case_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily cases, deaths and population, sorted by location and date."""
    columns = (*SERIES_ORDER, "total_cases", "new_cases", "total_deaths", "population")
    return sort_rows(_read_reports(spark, source_dir).select(*columns), *SERIES_ORDER)


def fatality_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute deaths as a percentage of cases for each location and day."""
    return _fatality_series(_read_reports(spark, source_dir))


def fatality_rate_for(
    spark: SparkSession, source_dir: str, location: str = DEFAULT_LOCATION
) -> DataFrame:
    """Compute the daily case fatality rate for locations whose name contains ``location``."""
    return _fatality_series(
        filter_by_location(_read_reports(spark, source_dir), location)
    )


def infection_rate_for(
    spark: SparkSession, source_dir: str, location: str = DEFAULT_LOCATION
) -> DataFrame:
    """Compute cases as a percentage of population by day, for names containing ``location``."""
    rates_df = filter_by_location(_read_reports(spark, source_dir), location).select(
        *SERIES_ORDER,
        "total_cases",
        "population",
        percent("total_cases", "population").alias("infection_percentage"),
    )
    return sort_rows(rates_df, *SERIES_ORDER)


def peak_infection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return peak infection rates by location, highest first, including regional aggregates."""
    peaks_df = (
        _read_reports(spark, source_dir)
        .groupBy("location_name", "population")
        .agg(
            F.max("total_cases").alias("highest_infection_count"),
            F.max(percent("total_cases", "population")).alias("infection_percentage"),
        )
    )
    return sort_rows(peaks_df, desc("infection_percentage"))


def peak_mortality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each country's peak deaths as a percentage of population, highest first."""
    peaks_df = (
        _read_country_reports(spark, source_dir)
        .withColumn("deaths", parse_count("total_deaths"))
        .groupBy("location_name", "population")
        .agg(
            F.max("deaths").alias("death_count"),
            F.max(percent("deaths", "population")).alias("death_percentage"),
        )
    )
    return sort_rows(peaks_df, desc("death_percentage"))


def global_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum new cases and deaths over all countries and days, and compute the case fatality rate."""
    return (
        _read_country_reports(spark, source_dir)
        .agg(
            F.sum("new_cases").alias("new_total_cases"),
            F.sum(parse_count("new_deaths")).alias("new_total_deaths"),
        )
        .withColumn("death_percentage", percent("new_total_deaths", "new_total_cases"))
    )


def continent_death_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum each country's maximum case count, death count and population by continent."""
    max_exprs = {
        "case_count": F.max("total_cases"),
        "death_count": F.max(parse_count("total_deaths")),
        "population": F.max("population"),
    }
    return (
        _read_country_reports(spark, source_dir)
        .filter("location_name IS NOT NULL")
        .groupBy("continent", "location_name")
        .agg(*(expr.alias(name) for name, expr in max_exprs.items()))
        .groupBy("continent")
        .agg(
            count("*").alias("location_count"),
            *(F.sum(name).alias(name) for name in max_exprs),
        )
        .withColumn("death_percentage", percent("death_count", "population"))
    )


def daily_global_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum global new cases and deaths by day, with rolling 7-day cases and cumulative deaths."""
    daily_df = (
        _read_country_reports(spark, source_dir)
        .filter("report_date IS NOT NULL")
        .groupBy(col("report_date").cast("date").alias("report_day"))
        .agg(
            F.sum("new_cases").alias("new_cases"),
            F.sum(parse_count("new_deaths")).alias("new_deaths"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    date_window = Window.orderBy(unix_date("report_day"))
    return daily_df.withColumns(
        {
            "cases_7_days": F.sum("new_cases").over(date_window.rangeBetween(-6, 0)),
            "running_deaths": F.sum("new_deaths").over(date_window),
            "death_percentage": percent("new_deaths", "new_cases"),
        }
    )


def epidemic_series_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit each location for missing dates, duplicate dates and decreasing cumulative cases.

    These data quality issues distort joins and sums.
    """
    daily_df = (
        _read_reports(spark, source_dir)
        .filter("location_name IS NOT NULL AND report_date IS NOT NULL")
        .groupBy("location_name", col("report_date").cast("date").alias("day"))
        .agg(count("*").alias("reports"), F.max("total_cases").alias("total"))
    )
    date_window = Window.partitionBy("location_name").orderBy("day")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    flagged_df = daily_df.withColumns(
        {
            "gap": coalesce(datediff("day", lag("day").over(date_window)) - 1, lit(0)),
            "has_fallen": col("total")
            < last("total", ignorenulls=True).over(preceding_window),
        }
    )
    return flagged_df.groupBy("location_name").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("reports").alias("row_count"),
        F.sum("gap").alias("missing_days"),
        count_if(col("reports") > 1).alias("repeated_days"),
        F.max("gap").alias("longest_gap"),
        count_if("has_fallen").alias("falling_days"),
    )


def case_growth_fit(
    spark: SparkSession, source_dir: str, min_days: int = 7
) -> DataFrame:
    """Fit an exponential trend to new cases for each country and month.

    Uses least-squares regression on the log of each day's maximum positive count. A
    ``daily_growth_factor`` above 1 indicates growth; ``fitted_first_day`` is the fitted value for
    the first day of the month.
    """
    log_cases = log("new_cases")
    days_elapsed = dayofmonth("day") - 1
    return (
        _read_country_reports(spark, source_dir)
        .filter(
            "location_name IS NOT NULL AND report_date IS NOT NULL AND new_cases > 0"
        )
        .groupBy("location_name", col("report_date").cast("date").alias("day"))
        .agg(F.max("new_cases").alias("new_cases"))
        .groupBy("location_name", start_of_month("day"))
        .agg(
            count("*").cast("int").alias("day_count"),
            exp(regr_slope(log_cases, days_elapsed)).alias("daily_growth_factor"),
            exp(regr_intercept(log_cases, days_elapsed)).alias("fitted_first_day"),
        )
        .filter(col("day_count") >= min_days)
    )


def filter_by_location(df: DataFrame, location: str) -> DataFrame:
    """Return rows whose location name contains ``location``, ignoring case."""
    return df.filter(contains_ignoring_case("location_name", location))


def _read_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "epidemic_deaths")


def _read_country_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return _read_reports(spark, source_dir).filter("continent IS NOT NULL")


def _fatality_series(reports_df: DataFrame) -> DataFrame:
    rate = percent(parse_count("total_deaths"), "total_cases").alias("death_percentage")
    rates_df = reports_df.select(*SERIES_ORDER, "total_cases", "total_deaths", rate)
    return sort_rows(rates_df, *SERIES_ORDER)
