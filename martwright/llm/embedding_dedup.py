"""Near-duplicate embedding detection using Euclidean LSH and exact cosine verification.

Implements the hash from Datar, Immorlica, Indyk and Mirrokni, "Locality-sensitive hashing scheme
based on p-stable distributions" (2004). Each unit vector is projected onto Gaussian directions, and
each projection is offset and quantized into fixed-width cells. A bucket key is a tuple of cells.
The key length grows with the number of vectors to keep buckets small, and the target recall sets
the number of hash tables. Each pair is counted only in the first table in which it collides.
"""

import math
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    explode,
    forall,
    inline,
    lit,
    struct,
    when,
)

from martwright.llm.columns import digest
from martwright.llm.duplicates import (
    LINK_SUMMARY_SCHEMA,
    build_distinct_nodes,
    assign_duplicate_clusters,
    summarize_links,
)
from martwright.llm.tiles import (
    Tile,
    replicate_to_tiles,
    scan_tiles,
    find_shared_buckets,
)
from martwright.llm.workers import apply_model, list_array
from martwright.sources.scratch import Scratch

# Cell width, as a multiple of the Euclidean distance at the similarity threshold.
CELL_WIDTH = 4.0
UNRELATED_DISTANCE = math.sqrt(2)
# Target number of unrelated vectors per bucket; this many are cheap to compare by matrix product.
BUCKET_VECTORS = 400
# Number of low bits of a bucket id that hold the cell hash. The high bits hold the table index.
CELL_BITS = 48
# Vectors and directions are rounded to multiples of this step. Their dot products are then exact,
# so cell assignment is deterministic across machines and batches.
GRID_STEP = 2.0**-20


@dataclass(frozen=True)
class StableHash:
    """A p-stable LSH with ``tables`` tables, ``projections`` per table and a fixed cell width."""

    tables: int
    projections: int
    width: float
    seed: int

    @classmethod
    def for_recall(
        cls, n_vectors: int, threshold: float, recall: float, seed: int
    ) -> "StableHash":
        """Choose LSH parameters that find a pair at ``threshold`` with probability ``recall``."""
        distance = max(math.sqrt(2 - 2 * threshold), 0.01)
        width = CELL_WIDTH * distance
        decay_rate = -math.log(collision_probability(UNRELATED_DISTANCE, width))
        projections = max(
            1, round(math.log(max(n_vectors, 1) / BUCKET_VECTORS) / decay_rate)
        )
        recall_per_table = collision_probability(distance, width) ** projections
        tables = math.ceil(math.log1p(-recall) / math.log1p(-recall_per_table))
        return cls(tables, projections, width, seed)

    def buckets(self, unit_vectors: np.ndarray, n_tables: int) -> np.ndarray:
        """Return each unit vector's bucket id in each of the first ``n_tables`` hash tables."""
        directions, offsets, multipliers = _generate_lsh_parameters(
            self, unit_vectors.shape[1]
        )
        n_columns = n_tables * self.projections
        projected = (
            _snap_to_grid(unit_vectors) @ directions[:, :n_columns]
            + offsets[:n_columns]
        )
        cells = np.floor(projected / self.width).astype(np.int64)
        cell_hashes = (
            cells.reshape(len(unit_vectors), n_tables, self.projections) @ multipliers
        )
        return np.arange(n_tables) << CELL_BITS | cell_hashes & (1 << CELL_BITS) - 1

    def bucket_lists(self, vectors: pa.ListArray) -> pa.ListArray:
        """Return each vector's bucket ids across all hash tables."""
        matrix, norms = _as_matrix(vectors)
        buckets = self.buckets(matrix / norms[:, None], self.tables)
        return list_array(buckets.ravel(), [self.tables] * len(vectors))


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points ``distance`` apart collide under one projection."""
    ratio = width / distance
    correction = math.sqrt(2 / math.pi) / ratio * -math.expm1(-(ratio**2) / 2)
    return math.erf(ratio / math.sqrt(2)) - correction


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    row_id: str = "vec_id",
    embedding_col: str = "embedding",
    block_rows: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``. There
    are no false positives. A pair at the threshold is found with probability ``recall``, closer
    pairs with higher probability, and exact duplicates always. Each connected component is
    identified by its minimum row id, and that row is marked as kept.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different lengths. Duplicate rows link to each other and get the same result.
    Null ids sort last. Other columns are ignored, and empty input returns an empty DataFrame.
    Each task compares two blocks of at most about ``block_rows`` vectors at a time.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
    spark = vectors.sparkSession
    vector = col(embedding_col)
    rows = vectors.select(
        col(row_id).alias("id"),
        when(_is_valid_vector(vector), digest(vector)).alias("digest"),
        vector.alias("vector"),
    )
    with Scratch(spark) as scratch:
        rows = scratch.materialize(rows)
        nodes = build_distinct_nodes(rows, scratch)
        hashing = StableHash.for_recall(nodes.count(), threshold, recall, seed)
        bucket_ids = apply_model(
            spark, hashing, StableHash.bucket_lists, col("vector"), "array<bigint>"
        )
        node_buckets = scratch.materialize(
            nodes.select("node", bucket_ids.alias("buckets"))
        )
        members = node_buckets.select(
            "node",
            explode("buckets").alias("bucket"),
            lit(1 / block_rows).alias("load"),
        )
        # Collect buckets per node so each vector is joined once and only replicated when tiling.
        bucket_list = collect_list(struct("bucket", "blocks")).alias("places")
        bucketed = (
            find_shared_buckets(members, scratch)
            .groupBy("node")
            .agg(bucket_list)
            .join(nodes, "node")
        )
        tiled = replicate_to_tiles(
            bucketed.select("node", "copies", "vector", inline("places"))
        )
        summaries = scan_tiles(
            tiled, partial(_find_tile_links, hashing, threshold), LINK_SUMMARY_SCHEMA
        )
        clusters = assign_duplicate_clusters(rows, nodes, summaries, scratch)
    return clusters.select(
        col("id").alias(row_id),
        "n_links",
        col("class_id").alias("component_id"),
        col("id").eqNullSafe(col("class_id")).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return all_finite & exists(vector, lambda x: x != 0)


def _find_tile_links(
    hashing: StableHash, threshold: float, tile: Tile
) -> pa.RecordBatch | None:
    vectors = tile.rows.column("vector")
    matrix, norms = _as_matrix(vectors)
    similarities = matrix[tile.left] @ matrix[tile.right].T
    similarities /= np.outer(norms[tile.left], norms[tile.right])
    left, right = tile.pairs(similarities >= threshold)
    if not len(left):
        return None

    lengths = vectors.value_lengths().to_numpy()
    pair_idx = np.flatnonzero(lengths[left] == lengths[right])
    for prior_buckets in hashing.buckets(
        matrix / norms[:, None], tile.bucket >> CELL_BITS
    ).T:
        pair_idx = pair_idx[
            prior_buckets[left[pair_idx]] != prior_buckets[right[pair_idx]]
        ]
    return summarize_links(tile, left[pair_idx], right[pair_idx])


def _as_matrix(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix and its row norms, scaled by powers of two to avoid overflow."""
    lengths = np.diff(vectors.offsets)
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1))
    matrix = np.ldexp(matrix, -exponents[:, None])
    # Use a cumulative sum so the result does not depend on the amount of padding.
    return matrix, np.sqrt(np.cumsum(matrix * matrix, axis=1)[:, -1])


@lru_cache(8)
def _generate_lsh_parameters(
    hashing: StableHash, dimensions: int
) -> tuple[np.ndarray, ...]:
    """Return directions, offsets and cell multipliers. Extra dimensions only add direction rows."""
    rng = np.random.default_rng(hashing.seed)
    n_columns = hashing.tables * hashing.projections
    offsets = rng.uniform(0, hashing.width, n_columns)
    multipliers = rng.integers(1 << 62, size=hashing.projections)
    return (
        _snap_to_grid(rng.standard_normal((dimensions, n_columns))),
        offsets,
        multipliers,
    )


def _snap_to_grid(values: np.ndarray) -> np.ndarray:
    return np.rint(values / GRID_STEP) * GRID_STEP
