"""Jaccard similarity self-join on word shingles, using the Chosen Path algorithm (CPSJoin).

Follows Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each set
is represented by a signature of sampled tokens. A run starts with all sets in one bucket. A bucket
too large for brute-force comparison draws an average of ``1 / threshold`` signature positions and
partitions its sets by the token at each one. Similar sets tend to share a bucket on at least one
path while dissimilar sets are separated, and runs are repeated to reach the target recall.

All runs are processed together, level by level, shuffling only numeric data. Each pair is assigned
to its lowest-numbered shared leaf bucket, so it is counted once. A sketch of one byte per sample
then prunes unlikely pairs, and only texts in a candidate pair are fetched for exact verification.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from martwright.llm.columns import (
    WORD_PATTERN,
    digest,
    null_to_empty,
    row_key,
    unique_column_name,
)
from martwright.llm.duplicates import (
    LINK_SUMMARY_SCHEMA,
    build_distinct_nodes,
    assign_duplicate_clusters,
    summarize_links,
)
from martwright.llm.shingles import Shingling, intersection_sizes
from martwright.llm.tiles import (
    Tile,
    replicate_to_tiles,
    scan_tiles,
    find_shared_buckets,
)
from martwright.llm.workers import apply_model
from martwright.sources.scratch import Scratch

# Number of times buckets are split before their sizes are recounted.
SPLITS_PER_LEVEL = 2
# Paths are deep enough to partition a corpus in which all texts have this baseline similarity.
BACKGROUND_SHARE = 0.4
# Fraction of the false-negative budget allocated to the byte sketch filter.
SKETCH_MISS_SHARE = 0.1
# Shingle budget per block, so a block holds fewer long texts than short ones.
BLOCK_SHINGLES = 400_000

_CANDIDATE_SCHEMA = (
    "node bigint, bucket bigint, tile bigint, side tinyint, earlier array<bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, target recall and tuning parameters for the Jaccard join.

    A pair at ``threshold`` is found with probability ``recall``, more similar pairs with higher
    probability, and identical sets always. Buckets of up to ``bucket_limit`` sets are not split
    further. Raising ``samples`` trades more hashing for fewer runs, which pays off on corpora
    with billions of texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    bucket_limit: int = 250
    samples: int = 128
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")

    @property
    def shingling(self) -> Shingling:
        """The settings used to convert texts to shingle sets and signatures."""
        return Shingling(self.shingle_words, self.samples, self.seed)

    @property
    def min_agreement(self) -> int:
        """The minimum number of matching samples for a pair to become a candidate."""
        max_miss_rate = SKETCH_MISS_SHARE * (1 - self.recall)
        return max(1, int(self._agreement_odds().cumsum().searchsorted(max_miss_rate)))

    def levels(self, n_sets: int) -> int:
        """Return the maximum split depth. Buckets still oversized there are compared in tiles."""
        n_splits = math.log(max(n_sets / self.bucket_limit, 1)) / -math.log(
            BACKGROUND_SHARE
        )
        return max(1, math.ceil(n_splits / SPLITS_PER_LEVEL))

    def runs(self, n_levels: int) -> int:
        """Return the number of runs needed to reach the target recall even at maximum depth."""
        min_draws, extra_prob = divmod(1 / self.threshold, 1)
        agreement = np.arange(self.min_agreement, self.samples + 1) / self.samples
        survival_prob = np.ones(len(agreement))
        for _ in range(n_levels * SPLITS_PER_LEVEL):
            miss_prob = 1 - agreement * survival_prob
            survival_prob = 1 - miss_prob**min_draws * (
                1 - extra_prob + extra_prob * miss_prob
            )

        pmf = self._agreement_odds()[self.min_agreement :]
        n_runs = 1
        while pmf @ (1 - survival_prob) ** n_runs > (1 - SKETCH_MISS_SHARE) * (
            1 - self.recall
        ):
            n_runs += 1
        return n_runs

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching samples for a pair at the threshold."""
        bernoulli_pmf = [1 - self.threshold, self.threshold]
        return reduce(np.convolve, [bernoulli_pmf] * self.samples, np.ones(1))


def cluster_by_jaccard(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    row_id: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicate texts and return each row's id, ``class_id`` and ``n_links``.

    Rows are linked if the exact Jaccard similarity of their full-text shingle sets meets the
    threshold. Each cluster is a connected component identified by its minimum row id (nulls last).

    A text shorter than the shingle size is a single shingle, and texts that are null or have no
    words are never linked. Duplicate rows link to each other and get the same result. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    clusters = _compute_clusters(docs, similarity, row_id, text_col)
    return clusters.select(col("id").alias(row_id), "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    row_id: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the lowest-id row of each `cluster_by_jaccard` cluster, preserving all columns.

    Rows with the same id and text are deduplicated, as are rows with the same id and no words.
    """
    join_key = unique_column_name(docs, "_key")
    representatives = _compute_clusters(docs, similarity, row_id, text_col).filter(
        "leads"
    )
    keep_keys = representatives.select(struct("id", "digest").alias(join_key))
    keyed = docs.withColumn(join_key, row_key(col(row_id), _blank_to_null(text_col)))
    return (
        keyed.join(keep_keys, join_key, "left_semi")
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def _blank_to_null(text_col: str) -> Column:
    return when(col(text_col).rlike(WORD_PATTERN), col(text_col))


def _compute_clusters(
    docs: DataFrame, similarity: SimilarityConfig, row_id: str, text_col: str
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(col(row_id).alias("id"), _blank_to_null(text_col).alias("text"))
    signature = apply_model(
        spark,
        similarity.shingling,
        Shingling.signatures,
        null_to_empty("text"),
        "size bigint, tokens array<int>",
    )
    signatures = texts.select(
        "id", digest(col("text")).alias("digest"), signature.alias("signature")
    )
    with Scratch(spark) as scratch:
        rows = scratch.materialize(signatures.select("id", "digest", "signature.*"))
        nodes = build_distinct_nodes(rows, scratch)
        buckets = _build_leaf_buckets(nodes, similarity, scratch)
        candidates = scratch.materialize(_find_candidates(buckets, nodes, similarity))
        summaries = _verify_candidates(candidates, nodes, texts, similarity)
        return assign_duplicate_clusters(rows, nodes, summaries, scratch)


def _build_leaf_buckets(
    nodes: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the members of all leaf buckets, excluding singleton buckets."""
    n_levels = similarity.levels(nodes.count())
    run_ids = sequence(lit(1), lit(similarity.runs(n_levels)))
    root_buckets = transform(
        run_ids, lambda run_id: xxhash64(lit(similarity.seed), run_id)
    )
    load = greatest(col("size") / BLOCK_SHINGLES, lit(1 / similarity.bucket_limit))
    frontier = nodes.select(
        "node", "tokens", least(load, lit(1)).alias("load"), root_buckets.alias("open")
    )

    leaf_buckets = []
    for level in range(1, n_levels + 1):
        members = frontier.withColumn("bucket", explode("open"))
        for _ in range(SPLITS_PER_LEVEL):
            members = _split(members, similarity.threshold, similarity.samples)
        shared_buckets = scratch.materialize(find_shared_buckets(members, scratch))
        oversized = shared_buckets.filter("blocks > 1")
        if level == n_levels or oversized.isEmpty():
            return reduce(DataFrame.union, leaf_buckets, shared_buckets)
        leaf_buckets.append(shared_buckets.filter("blocks = 1"))
        pending_buckets = oversized.groupBy("node").agg(
            collect_list("bucket").alias("open")
        )
        frontier = scratch.materialize(
            frontier.drop("open").join(pending_buckets, "node")
        )


def _split(members: DataFrame, threshold: float, n_samples: int) -> DataFrame:
    """Assign each member to one child bucket per signature position drawn for its bucket."""
    uniform = pmod(F.hash("bucket"), 1024) / 1024
    n_draws = least(floor(uniform + 1 / threshold), lit(n_samples))
    position = pmod(shiftright(xxhash64("bucket"), 1) + col("draw"), n_samples).cast(
        "int"
    )
    return (
        members.withColumn("draw", explode(sequence(lit(1), n_draws)))
        .withColumn("bucket", xxhash64("bucket", "draw", get("tokens", position)))
        .drop("draw")
    )


def _find_candidates(
    buckets: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each node's tiles with candidate pairs, and its lower bucket ids as ``earlier``."""
    sketch = transform("tokens", lambda token: (pmod(token, 256) - 128).cast("tinyint"))
    bucket_list = sort_array(collect_list(struct("bucket", "blocks")))
    members = (
        buckets.groupBy("node")
        .agg(bucket_list.alias("places"))
        .join(nodes.select("node", sketch.alias("sketch")), "node")
        .select("*", posexplode("places").alias("rank", "place"))
        .selectExpr(
            "node", "sketch", "place.*", "slice(places.bucket, 1, rank) AS earlier"
        )
    )
    process_tile = partial(_find_tile_candidates, similarity.min_agreement)
    return scan_tiles(replicate_to_tiles(members), process_tile, _CANDIDATE_SCHEMA)


def _verify_candidates(
    candidates: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Fetch each candidate's text once, replicate it to its tiles, and summarize verified links."""
    tiles = collect_list(struct("bucket", "tile", "side", "earlier")).alias("tiles")
    node_keys = nodes.select("node", "copies", struct("id", "digest").alias("key"))
    candidate_nodes = candidates.groupBy("node").agg(tiles).join(node_keys, "node")
    keyed = texts.select(row_key(col("id"), col("text")).alias("key"), "text")
    candidate_texts = keyed.join(candidate_nodes, "key").dropDuplicates(["key"])
    tiled = candidate_texts.select("node", "copies", "text", inline("tiles"))
    return scan_tiles(tiled, partial(_find_tile_links, similarity), LINK_SUMMARY_SCHEMA)


def _find_tile_candidates(min_agreement: int, tile: Tile) -> pa.RecordBatch | None:
    left, right = _deduplicated_pairs(tile)
    if not len(left):
        return None
    sketches = (
        tile.rows.column("sketch").flatten().to_numpy().reshape(len(tile.rows), -1)
    )
    is_candidate = (sketches[left] == sketches[right]).sum(
        axis=1, dtype=np.uint16
    ) >= min_agreement
    rows = tile.rows.select(["node", "bucket", "tile", "side", "earlier"])
    return rows.take(np.union1d(left[is_candidate], right[is_candidate]))


def _find_tile_links(similarity: SimilarityConfig, tile: Tile) -> pa.RecordBatch | None:
    left, right = _deduplicated_pairs(tile)
    shingle_sets = similarity.shingling.sets(tile.rows.column("text"))
    intersections = intersection_sizes(
        np.concatenate(shingle_sets), list(map(len, shingle_sets))
    )
    overlap = intersections[left, right]
    sizes = intersections.diagonal()
    is_match = overlap / (sizes[left] + sizes[right] - overlap) >= similarity.threshold
    return summarize_links(tile, left[is_match], right[is_match])


def _deduplicated_pairs(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs in a tile that do not already share a lower-numbered bucket."""
    prior_buckets = tile.rows.column("earlier")
    n_shared = intersection_sizes(
        prior_buckets.flatten().to_numpy(), np.diff(prior_buckets.offsets)
    )
    return tile.pairs(n_shared[tile.left, tile.right] == 0)
