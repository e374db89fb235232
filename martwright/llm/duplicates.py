"""Build duplicate clusters from per-tile links without materializing the full list of pairs.

Exact duplicates are first collapsed into one *node* with a ``copies`` count. For each of its nodes,
a tile then emits the number of linked rows in that tile and one edge of the tile's spanning forest.
Both outputs are bounded by the tile's row count, regardless of link density.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    first,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    struct,
)

from martwright.llm.tiles import Tile
from martwright.operators.components import label_components
from martwright.operators.joins import join_lookup
from martwright.sources.scratch import Scratch, materialize

LINK_SUMMARY_SCHEMA = "node bigint, links bigint, other bigint"


def build_distinct_nodes(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per non-null ``digest``, with a ``node`` id, lowest ``id`` and ``copies``.

    Other columns are preserved and must be functionally dependent on the digest. The result is
    materialized immediately so that retries cannot change the node ids.
    """
    agg_exprs = [
        first(name).alias(name) for name in df.columns if name not in ("id", "digest")
    ]
    distinct_df = (
        df.filter(isnotnull("digest"))
        .groupBy("digest")
        .agg(F.min("id").alias("id"), count("*").alias("copies"), *agg_exprs)
    )
    return scratch.materialize(
        distinct_df.withColumn("node", monotonically_increasing_id())
    )


def summarize_links(
    tile: Tile, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch | None:
    """Summarize a tile's linked row pairs as a `LINK_SUMMARY_SCHEMA` record batch."""
    if not len(left):
        return None
    nodes = tile.column("node")
    copies = tile.column("copies")
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, src, copies[dst])

    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    has_links = link_counts > 0
    summary = [nodes[has_links], link_counts[has_links], nodes[roots[has_links]]]
    return pa.record_batch(summary, ["node", "links", "other"])


def assign_duplicate_clusters(
    df: DataFrame, nodes_df: DataFrame, summaries_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return ``id``, ``digest``, ``n_links``, ``class_id`` and ``leads`` for each input row.

    Each linked pair must appear in exactly one summary. ``class_id`` is the lowest id in the
    cluster, and ``leads`` flags the representative row with that id. If the id is not unique, the
    rows with that id and the lowest digest are flagged.
    """
    summaries_df = scratch.materialize(summaries_df)
    edges_df = summaries_df.filter("node <> other").select("node", "other").distinct()
    degrees_df = summaries_df.groupBy("node").agg(F.sum("links").alias("links"))
    labelled_df = scratch.materialize(
        nodes_df.join(degrees_df, "node", "left")
        .join(label_components(edges_df, scratch), "node", "left")
        .selectExpr(
            "id",
            "digest",
            "coalesce(label, node) AS label",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    sort_key = struct(isnull("id"), "id", "digest")
    representatives_df = labelled_df.groupBy("label").agg(
        F.min(sort_key).alias("leader")
    )
    clustered_df = join_lookup(
        labelled_df, representatives_df, "label", "inner", row_id="id"
    )
    lookup_df = clustered_df.select("digest", "n_links", "leader")
    return materialize(
        join_lookup(
            df.select("id", "digest"), lookup_df, "digest", row_id="id"
        ).selectExpr(
            "id",
            "digest",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(leader.id, id) AS class_id",
            "digest IS NULL OR (id <=> leader.id AND digest = leader.digest) AS leads",
        )
    )
