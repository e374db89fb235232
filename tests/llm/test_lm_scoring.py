import math
import random
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from martwright.llm.jobs import language_model_scores
from martwright.llm.lm_scoring import TrainingConfig, score_texts, train_language_model
from martwright.llm.log_bilinear import LogBilinear
from martwright.llm.sql import UNIGRAM_SCORES
from tests.comparing import collect_sorted
from tests.llm.corpora import documents, table, with_conflicting_columns

WORDS = [f"w{number}" for number in range(12)]


def make_sequential_text(rng):
    """Generate a synthetic text in which each word determines the next."""
    start = rng.randrange(len(WORDS))
    return " ".join(
        WORDS[(start + n) % len(WORDS)] for n in range(rng.randrange(200, 400))
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [*(make_sequential_text(rng) for _ in range(600)), "once Rare rare rare"]
    return train_language_model(
        documents(spark, texts), TrainingConfig(vocabulary_size=14)
    )


@pytest.mark.parametrize("n_words", [1, 5, 33, 1500])
def test_probabilities_sum_to_one_with_random_weights(n_words):
    network = LogBilinear(
        1 / np.arange(1.0, n_words + 1), context=3, dimensions=8, seed=0
    )
    network.weights[:] = np.random.default_rng(1).normal(0, 0.5, network.weights.shape)
    contexts = np.tile([0, n_words - 1, network.start], (n_words, 1))
    assert np.exp(
        network.log_probabilities(np.arange(n_words), contexts)
    ).sum() == approx(1, 1e-4)


def test_model_beats_unigram_baseline_on_held_out_but_not_shuffled_text(spark, model):
    rng = random.Random(1)
    words = make_sequential_text(rng).split()
    texts = [" ".join(words), " ".join(rng.sample(words, len(words)))]
    ordered, shuffled = (
        score_texts(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert ordered.base_score == approx(shuffled.base_score)
    assert ordered.score > ordered.base_score / 2 > shuffled.base_score > shuffled.score


def test_out_of_vocabulary_words_split_probability_mass_by_count(spark, model):
    scored_df = score_texts(documents(spark, ["w1 rare", "w1 once", "w1 never"]), model)
    rare, singleton, unseen = scored_df.orderBy("doc_id").collect()
    assert [row.n_known for row in (rare, singleton, unseen)] == [3, 3, 2]
    assert [10 ** (row.score - unseen.score) for row in (rare, singleton)] == approx(
        [4, 2], 1e-4
    )


def test_edge_case_rows_are_scored_independently(spark, model):
    rows = [(1, "once"), (1, "once"), (1, " \t\n"), (None, "ONCE"), (2, None)]
    rows.append((3, "once " * 500_000))
    smoothed_total = model.n_tokens + model.n_distinct + 1
    word_logprob = math.log10(2 / smoothed_total)
    eos_logprob = math.log10(602 / smoothed_total)
    scored_df = score_texts(with_conflicting_columns(table(spark, rows)), model).drop(
        "score"
    )
    assert collect_sorted(scored_df) == [
        (None, 2, 2, approx(word_logprob + eos_logprob)),
        (1, 1, 1, approx(eos_logprob)),
        *[(1, 2, 2, approx(word_logprob + eos_logprob))] * 2,
        (2, 1, 1, approx(eos_logprob)),
        (3, 500_001, 500_001, approx(500_000 * word_logprob + eos_logprob)),
    ]


def test_model_trained_on_empty_input_has_no_known_tokens(spark):
    empty_df = documents(spark, [])
    empty_model = train_language_model(empty_df)
    assert collect_sorted(
        score_texts(documents(spark, ["any words"]), empty_model)
    ) == [(0, 3, 0, 0, 0)]
    assert score_texts(empty_df, empty_model).isEmpty()


def test_job_matches_reference_sql_and_beats_baseline_on_held_out_documents(
    spark, sample_dir
):
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in docs["doc_id"].to_pylist()
    ]
    conn = duckdb.connect().register(
        "documents", docs.append_column("held_out", [held_out])
    )
    expected = sorted(conn.sql(UNIGRAM_SCORES).fetchall())

    actual = collect_sorted(language_model_scores(spark, sample_dir))
    assert [row[:-1] for row in actual] == [
        (*row[:-1], approx(row[-1])) for row in expected
    ]
    assert sum(row[-1] - row[-2] for row in actual if row[1]) > 0
