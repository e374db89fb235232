import random
from itertools import combinations

import duckdb
import numpy as np

from martwright.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from martwright.llm.jobs import near_duplicate_documents
from martwright.llm.shingles import intersection_sizes
from martwright.llm.sql import JACCARD_LINK_COUNTS
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    reference_components,
    documents,
    table,
    with_conflicting_columns,
)


def shingles(text):
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def make_overlapping_texts():
    """Generate near duplicates, an edit chain, texts sharing a passage, and threshold pairs."""
    rng = random.Random(0)

    def random_words(count):
        return [f"w{rng.randrange(10**9)}" for _ in range(count)]

    def mutate(words):
        index = rng.randrange(len(words))
        return [*words[:index], *random_words(1), *words[index + 1 :]]

    original = random_words(80)
    passage = random_words(60)
    chain = [random_words(100)]
    for _ in range(20):
        chain.append(mutate(chain[-1]))
    texts = [*(mutate(original) for _ in range(60)), *[original] * 20, *chain]
    texts += [passage + random_words(30) for _ in range(40)]
    for words in (random_words(54) for _ in range(40)):
        texts += [words, words[:44], words[11:]]
    long_words = random_words(60_000)
    texts += [
        long_words,
        mutate(long_words),
        long_words[:30_000] + random_words(30_000),
    ]
    return [" ".join(words) for words in texts] + [
        "Two words",
        " two\nWORDS ",
        "two words more",
    ]


def test_clusters_and_link_counts_match_brute_force(spark):
    texts = make_overlapping_texts()
    shingle_sets = list(map(shingles, texts))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    clusters_df = cluster_by_jaccard(
        documents(spark, texts), SimilarityConfig(recall=1 - 1e-6, bucket_limit=12)
    )
    assert collect_sorted(clusters_df) == reference_components(range(len(texts)), edges)


def test_intersection_sizes_match_python_sets():
    rng = np.random.default_rng(0)
    arrays = [rng.integers(9000, size=size) for size in (0, 1, 8000, 8000, 300)]
    expected = [[len({*a} & {*b}) for b in arrays] for a in arrays]
    assert (
        intersection_sizes(np.concatenate(arrays), list(map(len, arrays))).tolist()
        == expected
    )


def test_levels_and_runs_scale_with_corpus_size_and_recall():
    default = SimilarityConfig()
    assert default.levels(10) < default.levels(10**6) < default.levels(10**11) < 15
    assert SimilarityConfig(recall=0.9).runs(3) < default.runs(3) < default.runs(10)
    assert SimilarityConfig(samples=512).runs(10) < default.runs(10) / 2
    assert SimilarityConfig(threshold=1).runs(10) == 1


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    rows = [(5, "a b"), (5, "a b"), (None, "A  b"), (5, "c"), (None, "d"), (None, "d")]
    docs = with_conflicting_columns(
        table(spark, [*rows, (6, None), (7, ""), (8, ""), (9, " ")])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (None, "d"),
        (5, "a b"),
        (5, "c"),
        (6, None),
        (7, ""),
        (8, ""),
        (9, " "),
    ]
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == expected


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(documents(spark, [])).isEmpty()


def test_job_link_counts_match_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    actual_df = near_duplicate_documents(spark, sample_dir).select("doc_id", "n_links")
    assert collect_sorted(actual_df) == sorted(conn.sql(JACCARD_LINK_COUNTS).fetchall())
