"""Helpers for comparing Spark and DuckDB results by schema and rows, ignoring row order."""

import math
from collections.abc import Callable, Iterable
from importlib import import_module
from pathlib import Path
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from martwright.cli import JOB_PACKAGES
from martwright.sources.schemas import SOURCE_SCHEMAS

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def get_reference_queries() -> dict[str, str]:
    """Map each job name to the matching query constant in its package's ``sql`` module."""
    return {
        name: query
        for package in JOB_PACKAGES
        for name in package.__all__
        if (
            query := getattr(
                import_module(f"{package.__name__}.sql"), name.upper(), None
            )
        )
    }


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table."""
    conn = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        path = Path(source_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return conn


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sort_rows(df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return value is not None, (
            float(f"{value:.9g}") if isinstance(value, float) else value
        )

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def assert_matches_sql(df: DataFrame, query: str, source_dir: str) -> int:
    """Assert that the DataFrame matches the DuckDB query result, and return the row count."""
    with connect_duckdb(source_dir) as conn:
        result = conn.sql(query)
        types = [str(column_type).lower() for column_type in result.types]
        columns = list(
            zip(result.columns, (SPARK_TYPE_NAMES.get(name, name) for name in types))
        )
        expected = sort_rows(result.fetchall())

    assert df.dtypes == columns, f"{df.dtypes} != {columns}"
    actual = collect_sorted(df)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(map(_same_value, got, wanted)), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)}"
    return len(actual)


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def shuffled_bytes(df: DataFrame) -> int:
    """Return the total uncompressed shuffle size of a DataFrame collected with AQE disabled."""

    def subtree_bytes(node) -> int:
        size = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        children = node.children()
        return size + sum(
            subtree_bytes(children.apply(i)) for i in range(children.size())
        )

    return subtree_bytes(df._jdf.queryExecution().executedPlan())


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of Spark jobs it submits."""
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
