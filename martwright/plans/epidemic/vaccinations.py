"""Running totals of vaccine doses by country.

Case reports are joined to vaccination reports on location and report timestamp. The join key is
not unique in either table, so duplicates fan out, and rows with the same key share one running
total. The total counts doses, not people, and may exceed the population.

The logic is written in Spark SQL because only a SQL-defined view re-resolves its sources on every
read. All jobs in this module share that SQL.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, max_by, min_by, try_divide
from pyspark.sql.types import StructType

from martwright.functions.numbers import parse_count_sql, percent
from martwright.operators.changes import conform_to_schema
from martwright.operators.ordering import sort_rows
from martwright.plans.epidemic.cases import (
    DEFAULT_LOCATION,
    SERIES_ORDER,
    filter_by_location,
)
from martwright.sources.scratch import materialize_session_table
from martwright.sources.tables import quoted, read_table, get_sql_identifier

MILESTONES = (10, 50, 100)

TYPED_TOTALS_TABLE = "population_vaccinated"
TYPED_TOTALS_SCHEMA = """
    continent string, location_name string, report_date timestamp_ntz, population decimal(18,0),
    new_vaccinations decimal(18,0), rolling_people_vaccinated decimal(18,0)
"""

# Target number of rows from each table per cell (pair of salt buckets) in the salted join.
REPORTS_PER_CELL = 200

# Compute totals without materializing the many-to-many join: aggregate both tables to one row per
# join key and multiply the doses by the number of case reports. The running total is computed
# within each week and added to the total of prior weeks, so that a skewed location with many
# timestamps is split across tasks.
_TOTALS = f"""
WITH reports AS (
    SELECT *, continent IS NOT NULL AS is_case, count(*) AS copies
    FROM (
        SELECT location_name, report_date, continent, population, NULL AS new_vaccinations
        FROM {{deaths}} WHERE continent IS NOT NULL
        UNION ALL
        SELECT location_name, report_date, NULL, NULL, new_vaccinations
        FROM {{vaccinations}} WHERE new_vaccinations IS NOT NULL
    )
    GROUP BY location_name, report_date, continent, population, new_vaccinations
), all_moments AS (
    SELECT location_name, report_date, min(trunc(date(report_date), 'week')) AS week,
           sum(copies) FILTER (WHERE is_case) AS case_reports,
           sum(copies) FILTER (WHERE NOT is_case) AS dose_reports,
           sum(copies * {parse_count_sql("new_vaccinations")}) AS reported,
           max(population) AS greatest_population,
           min(population) FILTER (WHERE population > 0) AS least_population
    FROM reports GROUP BY location_name, report_date
), moments AS (
    SELECT *, case_reports * reported AS doses
    FROM all_moments WHERE case_reports > 0 AND dose_reports > 0
        AND location_name IS NOT NULL AND week IS NOT NULL AND report_date IS NOT NULL
), weeks AS (
    SELECT location_name, week,
           min(min(report_date)) OVER (PARTITION BY location_name ORDER BY week) AS first_report,
           sum(sum(doses)) OVER (PARTITION BY location_name ORDER BY week
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS carried
    FROM moments GROUP BY location_name, week
), totals AS (
    SELECT *, sum(doses) OVER (PARTITION BY location_name, week ORDER BY report_date) AS so_far
    FROM moments JOIN weeks USING (location_name, week)
), rolling AS (
    SELECT *, coalesce(carried + so_far, carried, so_far) AS rolling_people_vaccinated FROM totals
)
"""

# Salt both sides of the many-to-many join to handle skew. For each join key, each side is split
# into buckets (`pieces`) based on its row count, with duplicates distributed round-robin. Each row
# is replicated for every bucket on the other side, forming a grid of bucket pairs (`cells`). The
# partition count is fixed because Spark would size partitions by the small input rather than the
# much larger join output. A key without skew uses a single cell.
_ROLLING_PAIRS = f"""{_TOTALS}, sized AS (
    SELECT *, ceil(IF(is_case, case_reports, dose_reports) / {REPORTS_PER_CELL}) AS pieces,
           ceil(IF(is_case, dose_reports, case_reports) / {REPORTS_PER_CELL}) AS other_pieces
    FROM reports JOIN rolling USING (location_name, report_date)
), dealt AS (
    SELECT *, pmod(hash(continent, population, new_vaccinations) + turn, pieces) AS piece,
           int((copies - turn) div pieces + 1) AS share
    FROM sized
    LATERAL VIEW explode(sequence(1, least(copies, pieces))) AS turn
    LATERAL VIEW explode(sequence(0, other_pieces - 1)) AS other_piece
), spread AS (
    SELECT /*+ REPARTITION({{tasks}}, location_name, report_date, case_piece, dose_piece) */ *,
           IF(is_case, piece, other_piece) AS case_piece,
           IF(is_case, other_piece, piece) AS dose_piece
    FROM dealt
), cells AS (
    SELECT location_name, report_date, min(rolling_people_vaccinated) AS rolling_people_vaccinated,
           collect_list(array_repeat((continent, population), share))
               FILTER (WHERE is_case) AS cases,
           collect_list(array_repeat(new_vaccinations, share)) FILTER (WHERE NOT is_case) AS doses
    FROM spread GROUP BY location_name, report_date, case_piece, dose_piece
)
SELECT continent, location_name, report_date, population, new_vaccinations,
       rolling_people_vaccinated
FROM cells
LATERAL VIEW inline(flatten(cases)) case_report AS continent, population
LATERAL VIEW explode(flatten(doses)) AS new_vaccinations
"""


def rolling_doses(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Return joined reports with each country's running total, optionally filtered by location."""
    query = rolling_doses_sql(spark, "{deaths}", "{vaccinations}")
    return _run_query(spark, source_dir, query, location)


def rolling_doses_sql(spark: SparkSession, deaths: str, vaccinations: str) -> str:
    """Build the `rolling_doses` query over the two given tables, usable as a view definition."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return _ROLLING_PAIRS.format(
        deaths=deaths, vaccinations=vaccinations, tasks=num_partitions
    )


def with_percentage(df: DataFrame) -> DataFrame:
    """Add the `rolling_doses` total as a percentage of population, sorted by location and date."""
    percentage = percent("rolling_people_vaccinated", "population")
    return sort_rows(df.withColumn("rolling_percentage", percentage), *SERIES_ORDER)


def with_exact_percentage(df: DataFrame) -> DataFrame:
    """Materialize `rolling_doses` as a session table and add a decimal percentage.

    Counts are stored as ``decimal(18,0)``.
    """
    totals_df = materialize_session_table(
        conform_to_schema(df, StructType.fromDDL(TYPED_TOTALS_SCHEMA)),
        TYPED_TOTALS_TABLE,
    )
    # decimal(22,0) / decimal(18,0) has a scale of exactly 16, so the result is rounded only once.
    scaled_total = (col("rolling_people_vaccinated") * 100).cast("decimal(22,0)")
    percentage = try_divide(scaled_total, "population").cast("decimal(38,16)")
    return totals_df.withColumn("rolling_percentage", percentage)


def rolling_vaccinations(
    spark: SparkSession, source_dir: str, location: str = DEFAULT_LOCATION
) -> DataFrame:
    """Compute running dose totals and coverage for locations whose name contains ``location``."""
    return with_percentage(rolling_doses(spark, source_dir, location))


def rolling_vaccinations_temp(
    spark: SparkSession, source_dir: str, location: str = DEFAULT_LOCATION
) -> DataFrame:
    """Stage running dose totals in a typed session table and add an exact decimal percentage."""
    return with_exact_percentage(rolling_doses(spark, source_dir, location))


def vaccination_view(
    spark: SparkSession, source_dir: str, view_name: str = "vaccination_view"
) -> DataFrame:
    """Create a temporary view of running dose totals for all countries.

    The view reflects the current source data on every read.
    """
    tables = (
        get_sql_identifier(source_dir, name)
        for name in ("epidemic_deaths", "epidemic_vaccinations")
    )
    query = rolling_doses_sql(spark, *tables)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quoted(view_name)} AS {query}")
    return spark.table(quoted(view_name))


def latest_vaccination_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each country's total doses and coverage, using its latest reported population."""
    return (
        _run_query(spark, source_dir, f"{_TOTALS} SELECT * FROM moments")
        .groupBy("location_name")
        .agg(
            F.max("report_date").alias("report_date"),
            max_by("greatest_population", "report_date").alias("population"),
            F.sum("doses").alias("doses"),
        )
        .withColumn("coverage_percentage", percent("doses", "population"))
    )


def vaccination_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find when each country first reached 10, 50 and 100 doses per hundred people."""
    total_col = "rolling_people_vaccinated"
    return (
        _run_query(spark, source_dir, f"{_TOTALS} SELECT * FROM rolling")
        .withColumn("milestone", explode(lit(list(MILESTONES))))
        .filter(f"100 * {total_col} >= milestone * least_population")
        .groupBy("location_name", "milestone")
        .agg(
            F.min("report_date").alias("reached_at"),
            min_by(total_col, "report_date").alias(total_col),
            F.min(expr("datediff(date(report_date), date(first_report))")).alias(
                "days_taken"
            ),
        )
    )


def unpaired_vaccinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize doses that have no matching country-level case report, by location.

    These doses are excluded from the running totals.
    """
    unmatched_query = f"""{_TOTALS}
        SELECT location_name, count(*) AS report_dates, min(report_date) AS first_report,
               max(report_date) AS last_report, sum(reported) AS doses
        FROM all_moments
        WHERE dose_reports > 0
          AND (case_reports IS NULL OR location_name IS NULL OR report_date IS NULL)
        GROUP BY location_name
    """
    return _run_query(spark, source_dir, unmatched_query)


def _run_query(
    spark: SparkSession, source_dir: str, query: str, location: str | None = None
) -> DataFrame:
    def read_source(name: str) -> DataFrame:
        df = read_table(spark, source_dir, name)
        return df if location is None else filter_by_location(df, location)

    return spark.sql(
        query,
        deaths=read_source("epidemic_deaths"),
        vaccinations=read_source("epidemic_vaccinations"),
    )
