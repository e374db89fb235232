"""CSV export and typed import of the case and death data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from martwright.functions.numbers import parse_count
from martwright.parallel import run_in_parallel
from martwright.sources.delimited import read_csv, write_csv
from martwright.sources.published import store
from martwright.sources.schemas import SOURCE_SCHEMAS
from martwright.sources.scratch import cached, resolve_output_folder
from martwright.sources.tables import read_table

TEXT_COUNT_COLUMNS = ("total_deaths", "new_deaths")


def parse_count_columns(df: DataFrame) -> DataFrame:
    """Parse the string count columns as integers.

    ``bad_column`` and ``bad_text`` record the first parse error in each row.
    """
    parse_errors = (
        when(
            isnotnull(name) & parse_count(name).isNull(),
            struct(lit(name).alias("bad_column"), col(name).alias("bad_text")),
        )
        for name in TEXT_COUNT_COLUMNS
    )
    flagged_df = df.withColumn("failure", coalesce(*parse_errors))
    parsed_df = flagged_df.withColumns(
        {name: parse_count(name) for name in TEXT_COUNT_COLUMNS}
    )
    return parsed_df.select(*df.columns, "failure.*")


def epidemic_sheet_export(
    spark: SparkSession, source_dir: str, sheet_dir: str
) -> DataFrame:
    """Export the case and death data as CSV to a new directory and return the exported rows."""
    deaths_df = read_table(spark, source_dir, "epidemic_deaths")
    write_csv(deaths_df, sheet_dir)
    return deaths_df


def epidemic_sheet_import(
    spark: SparkSession,
    sheet_dir: str,
    output_dir: str | None = None,
    line_end: str = "\n",
) -> DataFrame:
    """Import CSV files into a typed table and quarantine rows with a malformed count.

    The input is parsed only once. Returns the union of the valid and quarantined rows.
    """
    base_dir = resolve_output_folder(spark, output_dir)
    raw_df = read_csv(spark, sheet_dir, SOURCE_SCHEMAS["epidemic_deaths"], line_end)
    with cached(parse_count_columns(raw_df)) as df:
        valid_df = df.filter("bad_column IS NULL").select(raw_df.columns)
        writes = [
            partial(store, valid_df, f"{base_dir}/deaths_typed"),
            partial(
                store,
                df.filter("bad_column IS NOT NULL"),
                f"{base_dir}/deaths_quarantine",
            ),
        ]
        typed_df, quarantined_df = run_in_parallel(spark, writes)
    return typed_df.unionByName(quarantined_df, allowMissingColumns=True)
