"""The date dimension. It has at most one row per calendar day, so it is always small."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    explode,
    last_day,
    month,
    quarter,
    regexp_replace,
    when,
    year,
)

from martwright.functions.dates import date_key, start_of_month
from martwright.functions.literals import array_literal
from martwright.operators.changes import upsert
from martwright.operators.constraints import make_table_audit
from martwright.sources.published import Candidate, PublishedTable
from martwright.sources.scratch import resolve_output_folder
from martwright.sources.tables import read_table

CALENDAR_SCHEMA = """
    date_key int NOT NULL, date_value date NOT NULL, year_number smallint NOT NULL,
    month_number tinyint NOT NULL, day_number tinyint NOT NULL, quarter_number tinyint NOT NULL,
    start_of_month date NOT NULL, end_of_month date NOT NULL, month_name string NOT NULL,
    day_of_week_name string NOT NULL
"""


def create_dates_df(spark: SparkSession, *dates: date) -> DataFrame:
    """Create a DataFrame with the given dates in a ``date_value`` column."""
    one_row = spark.range(0, 1, numPartitions=1)
    return one_row.select(explode(array_literal(dates, "date")).alias("date_value"))


def parse_date_key(column: str) -> Column:
    """Parse a ``yyyymmdd`` integer column as a date, returning null for invalid values."""
    digits = when(col(column).between(10000101, 99991231), col(column)).cast("string")
    return regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")


def parse_distinct_date_keys(df: DataFrame) -> DataFrame:
    """Apply `parse_date_key` to each distinct ``date_key`` in ``df``."""
    return df.select("date_key").distinct().select(parse_date_key("date_key"))


def generate_date_range(dates: DataFrame) -> DataFrame:
    """Generate every ``date_value`` from the min to the max date of a single-column DataFrame."""
    bounds = dates.toDF("day").agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    offsets = bounds.selectExpr(
        "first", "explode(sequence(0, datediff(last, first))) AS offset"
    )
    return offsets.select(date_add("first", "offset").alias("date_value"))


def build_calendar_rows(dates: DataFrame) -> DataFrame:
    """Build a date dimension row for each distinct non-null date in a single-column DataFrame."""
    date_column = "date_value"
    distinct_dates = dates.toDF(date_column).dropna().distinct()
    return distinct_dates.select(
        date_key(date_column).alias("date_key"),
        date_column,
        year(date_column).alias("year_number"),
        month(date_column).alias("month_number"),
        dayofmonth(date_column).alias("day_number"),
        quarter(date_column).alias("quarter_number"),
        start_of_month(date_column),
        last_day(date_column).alias("end_of_month"),
        date_format(date_column, "MMMM").alias("month_name"),
        date_format(date_column, "EEEE").alias("day_of_week_name"),
    )


class CalendarTable(PublishedTable):
    """The ``dim_date`` table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/dim_date", CALENDAR_SCHEMA)

    def prepare_load(self, dates: DataFrame) -> Candidate:
        """Prepare an upsert of a column of dates, so reloading a date creates no duplicate."""
        merged = upsert(self.read(), build_calendar_rows(dates), ["date_key"])
        return self.prepare_replace(merged, make_table_audit(self.schema, "date_key"))


def dim_date_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the date dimension with the order dates, then fill the gaps in their range."""
    calendar = CalendarTable(spark, resolve_output_folder(spark, warehouse_dir))
    order_dates = read_table(spark, source_dir, "order_headers").select("order_date")
    calendar.prepare_load(order_dates).publish()
    return calendar.prepare_load(generate_date_range(order_dates)).publish().read()
