import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from martwright.llm.jobs import source_mix
from martwright.llm.mixing import cycling_weights, weights_by_source, plan_mix
from martwright.llm.running_totals import add_running_totals
from martwright.llm.sql import SOURCE_TARGETS
from martwright.operators import joins
from martwright.sources.scratch import Scratch, materialize
from tests.comparing import max_partition_fraction, collect_sorted, shuffled_bytes
from tests.llm.corpora import get_physical_plan, table, with_conflicting_columns


@pytest.fixture(scope="module")
def docs(spark):
    """Return skewed documents: a hot source, a null source, and one too small for its weight."""
    rng = random.Random(0)
    sources = ["Z"] * 500 + ["a"] * 200 + ["é"] * 10 + [None] * 100
    return table(
        spark,
        [(n, "w " * rng.randrange(1, 20), None, s) for n, s in enumerate(sources)],
    )


def test_tokens_per_source_approximate_capped_target(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    report = sorted(source_mix(spark, str(tmp_path)).collect())
    expected = (
        duckdb.connect()
        .register("documents", docs.toArrow())
        .sql(SOURCE_TARGETS)
        .fetchall()
    )
    assert [row[:4] for row in report] == [
        (*row[:3], approx(row[3])) for row in sorted(expected)
    ]

    sampled_tokens = Counter()
    for row in report:
        assert row.taken in {row.size * epochs for epochs in range(4)}
        sampled_tokens[row.source] += row.taken
    assert sampled_tokens == {row.source: approx(row.target, abs=40) for row in report}
    assert 0 <= sum(row.size for row in report) - sampled_tokens.total() < 20


def test_stream_interleaves_sources_by_weight_regardless_of_partitioning(docs):
    def build_stream(df):
        return plan_mix(
            df, weights_by_source({"Z": 1, "a": 3}), budget_share=0.5
        ).stream()

    stream_df = build_stream(docs)
    rows = stream_df.collect()
    assert rows == build_stream(docs.repartition(5)).collect()
    assert not any(
        name in get_physical_plan(stream_df) for name in ("Python", "Arrow", "Pandas")
    )
    imbalance = 0
    for row in rows:
        imbalance += len(row.text.split()) * {"Z": 1, "a": -1 / 3}[row.source]
        assert abs(imbalance) < 20


@pytest.mark.parametrize("repeats", [0, 300])
def test_stream_shuffles_each_text_only_twice(
    spark, as_if_large, configure, monkeypatch, repeats
):
    configure({"spark.sql.adaptive.enabled": False})
    monkeypatch.setattr(joins, "JOIN_TASK_BYTES", 128 << 10)
    rng = random.Random(0)
    rows = [(n, rng.randbytes(10_000).hex()) for n in range(100)] + [
        (None, "again")
    ] * repeats
    docs = materialize(with_conflicting_columns(table(spark, rows)))

    stream_df = plan_mix(docs, cycling_weights(1)).stream()
    assert collect_sorted(stream_df) == collect_sorted(docs)
    assert shuffled_bytes(stream_df) == approx(
        2 * sum(len(text) for _, text in rows), rel=0.2
    )


def test_edge_case_rows_are_treated_as_separate_documents(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "c"),
        (None, "d"),
        (2, None),
        (3, " "),
        (4, "w " * 500_000),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    mix = plan_mix(docs, cycling_weights(1), budget_share=9, max_epochs=2)
    assert collect_sorted(mix.report().select("doc_id", "taken")) == [
        *((None, 2), (1, 2), (1, 4), (1, 4)),
        *((2, 0), (3, 0), (4, 1_000_000)),
    ]
    assert mix.stream().columns == docs.columns
    assert collect_sorted(mix.stream().groupBy("doc_id").count()) == [
        (None, 2),
        (1, 6),
        (4, 2),
    ]


def test_empty_input_returns_empty_mix(docs):
    mix = plan_mix(docs.limit(0), cycling_weights(1))
    assert mix.report().isEmpty() and mix.stream().isEmpty()


def test_running_total_is_exact_and_distributed_across_partitions(spark, as_if_large):
    df = spark.range(3000).withColumn("group", lit("hot"))
    cumulative_df, totals = add_running_totals(
        df, ["group", "id"], {"total": col("id")}, Scratch(spark)
    )
    assert totals == {"total": 2999 * 3000 // 2}
    assert cumulative_df.filter("total <> id * (id + 1) / 2").isEmpty()
    assert max_partition_fraction(cumulative_df.filter("total >= 0")) < 0.5
