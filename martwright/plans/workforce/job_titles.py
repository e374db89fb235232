"""Headcount, average age and average salary by job title."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, count, explode, when

from martwright.functions.numbers import truncated_average
from martwright.functions.text import equals_ignoring_case
from martwright.operators.joins import join_lookup
from martwright.sources.scratch import materialize_session_table
from martwright.sources.snapshots import latest_snapshot
from martwright.sources.tables import read_table


def summarize_titles(salaries: DataFrame, people: DataFrame) -> DataFrame:
    """Join salaries to people and aggregate by ``job_title``. A null title has a count of 0."""
    ages = people.selectExpr("person_id AS employee_id", "age")
    return (
        join_lookup(salaries, ages, "employee_id", "inner")
        .groupBy("job_title")
        .agg(
            count("job_title").cast("int").alias("employees_per_job"),
            truncated_average("age").alias("avg_age"),
            truncated_average("salary").alias("avg_salary"),
        )
    )


def job_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize all job titles and materialize the result as the temp view ``job_summary``."""
    salaries = read_table(spark, source_dir, "employee_salaries")
    return materialize_session_table(
        summarize_titles(salaries, _read_current_people(spark, source_dir)),
        "job_summary",
    )


def job_summary_for(
    spark: SparkSession,
    source_dir: str,
    job_titles: tuple[str, ...] = ("Salesman", "Accountant"),
) -> DataFrame:
    """Summarize the given job titles in a single pass, matching them case-insensitively."""
    title_matches = (
        when(equals_ignoring_case("job_title", t), t) for t in dict.fromkeys(job_titles)
    )
    salaries = read_table(spark, source_dir, "employee_salaries").withColumn(
        "job_title", explode(array_compact(array(*title_matches)))
    )
    return summarize_titles(salaries, _read_current_people(spark, source_dir))


def _read_current_people(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_snapshot(read_table(spark, source_dir, "people_snapshots"))
