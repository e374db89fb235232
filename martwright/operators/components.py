"""Connected components of members that share values, such as patients who share phone numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from martwright.operators.joins import join_lookup, join_lookups
from martwright.sources.scratch import Scratch, materialize

# With a fixed hash, any star graph contracts in two steps; reseeding keeps chains shrinking fast.
STEPS_PER_HASH = 4


def find_connected_components(df: DataFrame, member: str, shared: str) -> DataFrame:
    """Return each ``member`` with its component's ``group_key`` (lowest member) and ``group_size``.

    Members are connected if they have the same ``shared`` value; neither column may contain nulls.
    A value shared by n members produces n - 1 edges to the lowest of them, rather than all pairs.
    """
    with Scratch(df.sparkSession) as scratch:
        node_values = scratch.materialize(
            df.select(col(member).alias("node"), shared).distinct()
        )
        hubs = node_values.groupBy(shared).agg(F.min("node").alias("other"))
        links = join_lookup(node_values, hubs, shared, "inner", row_id="node").filter(
            "node <> other"
        )
        labels = label_components(links.select("node", "other"), scratch)
        all_nodes = node_values.select("node").distinct().join(labels, "node", "left")
        labelled = materialize(all_nodes.withColumn("label", coalesce("label", "node")))

    components = labelled.groupBy("label").agg(
        F.min("node").alias("group_key"), count("*").alias("group_size")
    )
    joined = join_lookup(labelled, components, "label", "inner", row_id="node")
    return joined.select(col("node").alias(member), "group_key", "group_size")


def label_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign a component ``label`` to every ``node`` in ``links`` (``node``, ``other``).

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each step maps every node to the lowest-hashing node among itself and its
    neighbours, then drops self-loops. Each new hash shrinks the graph by a constant factor
    regardless of its shape, so even a long chain takes a logarithmic number of steps, and converged
    components need no further work. Every step is materialized to ``scratch`` to truncate lineage.
    """
    label_mappings: list[DataFrame] = []
    links = scratch.materialize(links)
    while not (label_mappings and links.isEmpty()):
        seed = len(label_mappings) // STEPS_PER_HASH
        label_mappings.append(scratch.materialize(_min_neighbour_labels(links, seed)))
        links = scratch.materialize(_merge_links(links, label_mappings[-1]))

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        final_labels = labels.toDF("label", "final")
        joined = join_lookup(mapping, final_labels, "label", row_id="node")
        labels = joined.select("node", coalesce("final", "label").alias("label"))
    return labels


def _min_neighbour_labels(links: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), column).alias("rank"), col(column).alias("label"))
        for column in ("node", "other")
    ]
    candidates = links.select(explode(array("node", "other")), least(*endpoints)).toDF(
        "node", "offer"
    )
    return candidates.groupBy("node").agg(F.min("offer")["label"].alias("label"))


def _merge_links(links: DataFrame, move: DataFrame) -> DataFrame:
    lookups = [(move.toDF("node", "a"), "node"), (move.toDF("other", "b"), "other")]
    relabelled = join_lookups(links, lookups, "inner").filter("a <> b")
    return relabelled.selectExpr(
        "least(a, b) AS node", "greatest(a, b) AS other"
    ).distinct()
