"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.tables import CATALOG_PREFIX, get_sql_identifier


def read_corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<source_dir>/<name>.parquet`` or of a catalog table."""
    if source_dir.startswith(CATALOG_PREFIX):
        return spark.table(get_sql_identifier(source_dir, name))
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str) -> str:
    """Return a tokenizer file's path, resolving a bare filename against ``TOKENIZER_DIR``."""
    path = (
        name
        if os.path.dirname(name)
        else os.path.join(os.getenv("TOKENIZER_DIR", ""), name)
    )
    if not os.path.isfile(path):
        raise FileNotFoundError(
            f"No tokenizer at {path}. Give its path, or set TOKENIZER_DIR."
        )
    return path
