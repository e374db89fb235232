"""All-pairs comparison within buckets, using tiles of bounded size.

A bucket too large for one task is hash-partitioned into blocks. Each pair of blocks forms a tile
that can be processed independently. Every pair of members is compared in exactly one tile, so no
bucket is capped and no pair is dropped.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sign,
    xxhash64,
)

from martwright.llm.workers import ship_library
from martwright.sources.scratch import Scratch

# Small results are buffered into output batches of about this many rows.
RESULT_ROWS = 5000


class Tile:
    """The rows of one tile, with ``left`` and ``right`` slices to compare against each other."""

    def __init__(self, bucket: int, rows: pa.RecordBatch):
        self.bucket, self.rows = bucket, rows
        sides = self.column("side")
        self._within_block = sides[0] == 0
        self.left = slice(0, sides.searchsorted(0, side="right"))
        self.right = slice(sides.searchsorted(0), len(sides))

    def column(self, name: str) -> np.ndarray:
        """Return a numeric column as a NumPy array."""
        return self.rows.column(name).to_numpy()

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the unique pairs selected by a left-by-right ``mask``."""
        left_idx, right_idx = mask.nonzero()
        if self._within_block:
            return left_idx[left_idx < right_idx], right_idx[left_idx < right_idx]
        return left_idx, right_idx + self.right.start


def find_shared_buckets(members_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``node``, ``bucket`` and the block count (``blocks``) for non-singleton buckets.

    A member's ``load`` is the fraction of a block it occupies. Loads are partially aggregated
    before the shuffle, and the totals are materialized so that adaptive query execution can split
    a skewed bucket when they are joined back.
    """
    # Sum integer millionths so the total is order-independent and stable across task retries.
    n_blocks = ceil(F.sum(floor(col("load") * 1e6)) / 1e6)
    sizes_df = members_df.groupBy("bucket").agg(
        count("*").alias("size"), n_blocks.alias("blocks")
    )
    shared_df = scratch.materialize(sizes_df.filter("size > 1").drop("size"))
    return members_df.join(shared_df, "bucket").select("node", "bucket", "blocks")


def replicate_to_tiles(members_df: DataFrame) -> DataFrame:
    """Replicate each row to every tile that includes its block, adding ``tile`` and ``side``."""
    n_blocks = col("blocks")
    other_block = col("other")
    block = pmod(xxhash64("node"), n_blocks)
    return (
        members_df.withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .withColumn(
            "tile", least(block, other_block) * n_blocks + greatest(block, other_block)
        )
        .withColumn("side", sign(block - other_block).cast("tinyint"))
        .drop("blocks", "other")
    )


def scan_tiles(
    tiled_df: DataFrame,
    process_tile: Callable[[Tile], pa.RecordBatch | None],
    schema: str,
) -> DataFrame:
    """Apply ``process_tile`` to each tile. Tasks stream tiles, holding one in memory at a time."""
    ship_library(tiled_df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, n_rows = [], 0
        for result in filter(None, map(process_tile, _iter_tiles(batches))):
            results.append(result)
            if (n_rows := n_rows + len(result)) >= RESULT_ROWS:
                yield pa.concat_batches(results)
                results, n_rows = [], 0
        if results:
            yield pa.concat_batches(results)

    sorted_df = tiled_df.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "side"
    )
    return sorted_df.mapInArrow(process_partition, schema)


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    def split_by_key() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch["bucket"], batch["tile"]])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield keys[start].tolist(), batch.slice(start, end - start)

    for (bucket, _), group in groupby(split_by_key(), itemgetter(0)):
        chunks = [chunk for _, chunk in group]
        yield Tile(bucket, pa.concat_batches(chunks) if chunks[1:] else chunks[0])
