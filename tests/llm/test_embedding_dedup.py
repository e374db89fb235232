import math

import duckdb
import numpy as np
import pytest

from martwright.llm.embedding_dedup import StableHash, find_near_duplicate_vectors
from martwright.llm.jobs import embedding_duplicates
from martwright.llm.sql import COSINE_LINK_COUNTS
from tests.comparing import collect_sorted
from tests.llm.corpora import reference_components, table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_matches_brute_force_for_clusters_chains_and_duplicates(spark):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(150, 16))
    cluster = random_vectors[0] + rng.normal(0, 0.25, (100, 16))
    chain = np.cumsum([random_vectors[1], *rng.normal(0, 0.4, (30, 16))], axis=0)
    vectors = np.concatenate(
        [random_vectors, cluster, chain, cluster[[0] * 20]]
    ).astype(np.float32)
    similarities = units(vectors.astype(float)) @ units(vectors.astype(float)).T
    edges = list(zip(*np.nonzero(np.triu(similarities >= 0.9, 1))))

    df = table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    result = find_near_duplicate_vectors(df, recall=1 - 1e-7, block_rows=40)
    expected = reference_components(range(len(vectors)), edges)
    assert collect_sorted(result) == [
        (vec_id, n, min_id, vec_id == min_id) for vec_id, min_id, n in expected
    ]


@pytest.mark.parametrize("n_vectors", [100, 100_000, 10_000_000])
def test_lsh_meets_target_recall_at_similarity_threshold(n_vectors):
    first, other = map(units, np.random.default_rng(1).normal(size=(2, 2000, 64)))
    orthogonal = units(other - first * (first * other).sum(axis=1, keepdims=True))
    second = 0.9 * first + math.sqrt(1 - 0.9**2) * orthogonal
    lsh = StableHash.for_recall(n_vectors, threshold=0.9, recall=0.99, seed=0)
    collisions = lsh.buckets(first, lsh.tables) == lsh.buckets(second, lsh.tables)
    assert collisions.any(axis=1).mean() > 0.975


def test_isolates_invalid_vectors_and_preserves_null_and_duplicate_ids(spark):
    invalid = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
    ]
    rows = [
        *enumerate(invalid),
        (8, [1, 0]),
        (8, [1, 0]),
        (None, [1e30, 1]),
        (9, [1, 0, 0]),
    ]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(table(spark, rows, EMBEDDINGS_SCHEMA))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(8)]
    assert collect_sorted(result) == [
        (None, 2, 8, False),
        *singletons,
        *[(8, 2, 8, True)] * 2,
        (9, 0, 9, True),
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).isEmpty()


def test_job_link_counts_match_all_pairs_reference(spark, tiny_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{tiny_dir}/embeddings.parquet").create_view("embeddings")
    result = embedding_duplicates(spark, tiny_dir).select("vec_id", "n_links")
    assert collect_sorted(result) == sorted(conn.sql(COSINE_LINK_COUNTS).fetchall())
