"""Helpers for managing views in the session catalog."""

from pyspark.sql import SparkSession

from martwright.sources.tables import quoted


def format_qualified_name(*parts: str) -> str:
    """Quote and join name parts into a qualified Spark SQL identifier."""
    return ".".join(map(quoted, parts))


def create_or_replace_view(
    spark: SparkSession, database: str, name: str, query: str
) -> None:
    """Create a persistent view, or alter it in place so that it stays available to readers."""
    view = format_qualified_name(database, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {format_qualified_name(database)}")
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
    )
