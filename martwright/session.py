"""Spark session setup and tuning. None of these settings affect job results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # With thousands of partitions Spark otherwise records average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A load runs many similar plans; these settings reduce plan-building and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only when not already set by the cluster or the caller.
SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when all lookup partitions are small, to skip sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming state never expires in these jobs, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start or reuse a session. Master, memory and ``spark.checkpoint.dir`` are the cluster's."""
    settings = {**STARTUP_SETTINGS, **(overrides or {})}
    spark = (
        SparkSession.builder.appName("martwright").config(map=settings).getOrCreate()
    )
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
