"""Intermediate results, written to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from martwright.sources.files import UniqueFolder

# Repetitive data compresses so well that size-based splits alone would limit read parallelism.
ROWS_PER_FILE = 2_000_000

_session_folder_lock = threading.RLock()
_session_folders: WeakKeyDictionary[SparkContext, UniqueFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    with _session_folder_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if folder:
            return folder
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="martwright-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def get_session_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder. It is deleted on exit."""
    with _session_folder_lock:
        if spark.sparkContext not in _session_folders:
            folder = UniqueFolder(spark, get_shared_folder(spark), "session-")
            folder.remove_at_exit()
            _session_folders[spark.sparkContext] = folder
        return _session_folders[spark.sparkContext].path


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return ``output_folder`` if given, otherwise a new session-scoped folder."""
    return (
        output_folder or UniqueFolder(spark, get_session_folder(spark), "output-").path
    )


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None, is_sorted: bool = False
) -> None:
    """Write ``rows`` as Parquet to a new folder.

    Partitioned writes are rebalanced so that small partitions get one file each and large ones are
    split across tasks. Set ``is_sorted`` to skip this shuffle if the data is already sorted by the
    partition column.
    """
    if partition_by and not is_sorted:
        rows = rows.hint("rebalance", partition_by)
    rows.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
        path, partitionBy=partition_by
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class Scratch:
    """A private folder for intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = UniqueFolder(spark, get_session_folder(spark), "scratch-")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def materialize(
        self, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``rows`` and read them back, truncating lineage and providing size statistics."""
        path = f"{self._folder.path}/{uuid4().hex}"
        write_parquet(rows, path, partition_by)
        return self._spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Call `Scratch.materialize`, keeping the result readable until the session ends."""
    return Scratch(rows.sparkSession).materialize(rows)


def materialize_session_table(rows: DataFrame, view_name: str) -> DataFrame:
    """Materialize ``rows`` and register them as a temp view, replacing any of the same name."""
    materialize(rows).createOrReplaceTempView(view_name)
    return rows.sparkSession.table(view_name)
