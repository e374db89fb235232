"""Batch and streaming readers for source tables.

A ``source_dir`` is a directory with one Parquet file or directory ``<table>.parquet`` per table.
It may instead be ``catalog:<database>`` for tables of the same names in any catalog that Spark is
connected to, or just ``catalog:`` for the session's current database and temporary views.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.sources import files
from martwright.sources.schemas import SOURCE_SCHEMAS

CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    schema = SOURCE_SCHEMAS[name]
    if source_dir.startswith(CATALOG_PREFIX):
        return spark.table(get_sql_identifier(source_dir, name)).to(
            StructType.fromDDL(schema)
        )
    return spark.read.schema(schema).parquet(_table_path(source_dir, name))


def stream_table(
    spark: SparkSession, source_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read a source table as a stream, with at most ``max_files`` files per micro-batch if set."""
    schema = SOURCE_SCHEMAS[name]
    reader = spark.readStream
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if source_dir.startswith(CATALOG_PREFIX):
        return reader.table(get_sql_identifier(source_dir, name)).to(
            StructType.fromDDL(schema)
        )
    if files.is_file(spark, _table_path(source_dir, name)):
        # The file stream source requires a directory or glob, so match the single file with a glob.
        name = f"{{{name}}}"
    return reader.schema(schema).parquet(_table_path(source_dir, name))


def get_sql_identifier(source_dir: str, name: str) -> str:
    """Return the Spark SQL identifier for a source table."""
    if source_dir.startswith(CATALOG_PREFIX):
        parts = [*source_dir.removeprefix(CATALOG_PREFIX).split("."), name]
        return ".".join(quoted(part) for part in parts if part)
    return f"parquet.{quoted(_table_path(source_dir, name))}"


def quoted(identifier: str) -> str:
    """Quote a Spark SQL identifier, escaping any embedded backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def _table_path(source_dir: str, name: str) -> str:
    return f"{source_dir}/{name}.parquet"
