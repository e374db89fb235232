"""Running Python on the executors, on chunks of a bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import martwright
from martwright.sources.files import create_file
from martwright.sources.scratch import get_session_folder

# Working arrays are many times the size of the rows they come from, so batches are cut to this.
CHUNK_BYTES = 2 << 20

Model = TypeVar("Model")
Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

_ship_lock = threading.Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Let the executors import this library, even if it is not installed on them."""
    package = Path(martwright.__file__).parent
    with _ship_lock:
        # A package that is no folder came in an archive, which Spark has handed out already.
        if spark.sparkContext in _shipped_contexts or not package.is_dir():
            return
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{get_session_folder(spark)}/{package.name}-library.zip"
        create_file(spark, path, content.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def iter_chunks(batches: Iterable[Batch]) -> Iterator[Batch]:
    """The rows in order, in chunks of at most `CHUNK_BYTES`, or of one row if that is larger."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > CHUNK_BYTES:
            half = len(batch) // 2
            yield from iter_chunks([batch[:half], batch[half:]])
        elif len(batch):
            yield batch


def apply_model(
    spark: SparkSession,
    model: Model,
    convert: Callable[[Model, pa.Array], pa.Array],
    values: Column,
    returns: str,
) -> Column:
    """The column ``convert(model, values)``, computed chunk by chunk with the model broadcast.

    Each chunk's result is sent at once, which takes a Python worker for this column alone.
    """
    ship_library(spark)
    shared = spark.sparkContext.broadcast(model)

    def streamed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(batches):
            yield convert(shared.value, chunk)

    streamed.__name__ = convert.__name__.lstrip("_")
    # Spark may repeat a deterministic function wherever its result is used, as in a filter.
    return arrow_udf(streamed, returns).asNondeterministic()(values)


def apply_to_rows(
    spark: SparkSession, function: Callable, columns: Sequence[str], returns: str
) -> Column:
    """The column of ``function``, called with the values of ``columns`` of each row."""
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def each_row(call: Callable, rows: pa.StructArray) -> pa.Array:
        return pa.array([call(*row.values()) for row in rows.to_pylist()], arrow_type)

    return apply_model(spark, function, each_row, struct(*columns), returns)


def list_array(values: np.ndarray | pa.Array, lengths: Sequence[int]) -> pa.ListArray:
    """Consecutive runs of ``values`` as lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
