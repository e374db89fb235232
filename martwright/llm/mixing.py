"""Mix sources to target weights by weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
its queue's cumulative word count, including the document, divided by the source's target. Sorting
by that time interleaves the sources so that every prefix of the stream is close to the target mix.
The stream is truncated at the word budget.

Only ids and sizes are sorted. Cumulative sums run over range partitions, so neither a skewed
source nor millions of sources end up in a single task.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from martwright.llm.columns import row_key, unique_column_name, word_count
from martwright.llm.running_totals import add_running_totals
from martwright.operators.joins import join_deduplicated, join_lookup
from martwright.sources.scratch import Scratch, materialize


class MixPlan(NamedTuple):
    """A mixing plan for ``docs``, whose rows are identified by ``key``.

    ``queue`` has one row per input row and epoch: ``key``, ``row``, ``epoch``, ``size``,
    ``source_size``, ``target`` and ``end``, the stream's cumulative word count (null if the row
    was not selected).
    """

    docs: DataFrame
    key: Column
    queue: DataFrame

    def report(self, row_id: str = "doc_id") -> DataFrame:
        """Return each row's id, ``size``, ``source_size``, ``target``, words ``taken``, source."""
        words_taken = F.sum(when(isnotnull("end"), col("size")).otherwise(0)).alias(
            "taken"
        )
        stat_cols = ["size", "source_size", "target"]
        totals = self.queue.groupBy("row", "key", *stat_cols).agg(words_taken)
        return totals.select(
            col("key.row.id").alias(row_id), *stat_cols, "taken", "key.source"
        )

    def stream(self) -> DataFrame:
        """Return the selected rows with all their columns, in mix order, once per selection.

        Rows with the same id, source and text all take their other columns from one of them. Texts
        are shuffled twice: once to join with their positions in the mix, and once to sort.
        """
        key = unique_column_name(self.docs, "_key")
        ends = unique_column_name(self.docs, "_ends")
        selected = (
            self.queue.filter(isnotnull("end")).select("key", "end").toDF(key, ends)
        )
        keyed_docs = self.docs.withColumn(key, self.key)
        return (
            join_deduplicated(selected, keyed_docs, key, ends)
            .orderBy(ends)
            .drop(key, ends)
        )


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Return a column that looks up the weight by source name, falling back to ``default``."""
    lookup = create_map(
        *(lit(x) for name, weight in weights.items() for x in (name, weight))
    )
    return coalesce(lookup.cast("map<string, double>")[col("source")], lit(default))


def cycling_weights(*weights: float) -> Column:
    """Return a column that assigns ``weights`` round-robin to the sources in name order."""
    index = ((col("source_rank") - 1) % len(weights)).cast("int")
    return get(array(*map(lit, weights)), index)


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    row_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> MixPlan:
    """Allocate ``budget_share`` of the corpus's words across sources and schedule the documents.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank`` (1-based, in
    code point order, nulls last). Each target is capped at ``max_epochs`` times the source's size,
    and the excess is redistributed by weight. Documents are never split and the budget is never
    exceeded, so a source misses its target by about the size of one document.

    Null or wordless texts have size 0 and are never selected, nor are sources with a non-positive
    weight. Duplicate rows and rows with null or duplicate ids count as separate documents. Ties in
    finish time are broken by source order. The mix depends only on the rows and ``seed``. Other
    columns pass through unread, and empty input gives an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "The budget cannot be negative, and at least one epoch is needed"
        )
    key = struct(
        row_key(col(row_id), col(text)).alias("row"), col(source).alias("source")
    )
    with Scratch(docs.sparkSession) as scratch:
        sizes = scratch.materialize(
            docs.select(
                key.alias("key"),
                # Wrap the source in a struct to make the join key null-safe.
                struct(col(source).alias("source")).alias("queue"),
                word_count(text).alias("size"),
                monotonically_increasing_id().alias("row"),
            )
        )
        sources, budget = _compute_source_targets(
            sizes, weight, budget_share, max_epochs, scratch
        )
        doc_epochs = (
            join_lookup(sizes, sources, "queue", "inner", row_id="row")
            .withColumn("epoch", explode(sequence(lit(1), lit(max_epochs))))
            .withColumn("draw", xxhash64(lit(seed), "epoch", "key"))
        )
        queue_order = ["source_rank", "epoch", "draw", "row"]
        queued = add_running_totals(
            doc_epochs, queue_order, {"through": col("size")}, scratch
        ).rows

        source_offset = col("through") - col("words_before") * max_epochs
        with_finish = queued.withColumn(
            "finish", try_divide(source_offset, col("target"))
        )
        finish_order = [asc_nulls_last("finish"), *queue_order]
        merged = add_running_totals(
            with_finish, finish_order, {"end": col("size")}, scratch
        ).rows

        is_selected = (col("end") <= budget) & (col("size") > 0) & isnotnull("finish")
        queue = merged.withColumn("end", when(is_selected, col("end")))
        schedule = queue.select(
            "key", "row", "epoch", "size", "source_size", "target", "end"
        )
        return MixPlan(docs, key, materialize(schedule))


def _compute_source_targets(
    df: DataFrame,
    weight: Column,
    budget_share: float,
    max_epochs: int,
    scratch: Scratch,
) -> tuple[DataFrame, float]:
    """Return each source's rank, size, target and starting word offset, plus the word budget."""
    sizes = (
        df.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "queue.*")
    )
    increments = {"source_rank": lit(1), "words": col("source_size")}
    ranked, corpus = add_running_totals(
        sizes, [asc_nulls_last("source")], increments, scratch
    )
    budget = corpus["words"] * budget_share

    # Water-filling: sources reach their caps in order of cap / weight. With all earlier sources
    # capped, the rest split the remaining budget at a common level per unit of weight. The highest
    # such level is the solution.
    source_weight = col("weight")
    cap = col("source_size") * max_epochs
    weighted = ranked.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    cap_ratio_desc = [(cap / source_weight).desc(), "source_rank"]
    active_sources = weighted.filter(source_weight > 0)
    amounts = {"open_caps": cap, "open_weight": source_weight}
    cumulative, totals = add_running_totals(
        active_sources, cap_ratio_desc, amounts, scratch
    )
    remaining_budget = budget - (totals["open_caps"] - col("open_caps"))
    level = (
        cumulative.agg(F.max(remaining_budget / col("open_weight"))).first()[0] or 0.0
    )

    sources = weighted.select(
        "queue",
        "source_rank",
        "source_size",
        least(cap.cast("double"), source_weight * level).alias("target"),
        (col("words") - col("source_size")).alias("words_before"),
    )
    return scratch.materialize(sources), budget
