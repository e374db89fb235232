"""DataFrame size estimates for choosing join strategies and partition counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct

# Spark's minimum input per scan task, and the smallest input still worth a separate task.
SCAN_TASK_BYTES = 4 << 20
SMALL_TASK_BYTES = 512 << 10


def source_bytes(frame: DataFrame) -> int:
    """Return the stored size of all inputs to ``frame`` without running it; huge if unknown."""
    sources = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a join is the product of its input sizes."""
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def measured_bytes(frame: DataFrame) -> int:
    """Measure approximate in-memory size as each row's string length plus 8 bytes per column."""
    row_bytes = octet_length(struct("*").cast("string")) + 8 * (len(frame.columns) + 1)
    return frame.agg(F.sum(row_bytes)).first()[0] or 0


def repartition_if_small(df: DataFrame, row_id: str) -> DataFrame:
    """Repartition a small input, such as one batch, whose scan would leave most cores idle."""
    size = source_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size // SMALL_TASK_BYTES)
    return (
        df.repartition(num_tasks, row_id)
        if num_tasks > 2 * (size // SCAN_TASK_BYTES + 1)
        else df
    )
