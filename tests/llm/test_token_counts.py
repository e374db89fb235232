import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from martwright.llm.jobs import PIECE_TOKENIZER, document_token_counts
from martwright.llm.tables import resolve_tokenizer_path
from martwright.llm.token_counts import (
    load_counter,
    tokens_in_prefix,
    total_tokens,
    truncate_to_budget,
    with_prefix_counts,
)
from tests.comparing import collect_sorted
from tests.llm.corpora import documents, make_edge_case_texts


@pytest.fixture(scope="module")
def counter():
    return load_counter(resolve_tokenizer_path(PIECE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_TOKENIZER))


def test_prefix_counts_match_encoding_each_prefix_separately(counter, library):
    rng = random.Random(0)
    random_texts = [
        library.decode(rng.sample(range(259, 32000), 6)) for _ in range(300)
    ]
    texts = (
        make_edge_case_texts(300)
        + random_texts
        + [text.replace(" ", "") for text in random_texts]
    )
    expected = [
        [len(library.encode(t[:end])) for end in range(len(t) + 1)] for t in texts
    ]
    assert counter.count(pa.array(texts)).to_pylist() == expected


def test_token_counts_and_truncation_use_stored_prefix_counts(spark, counter, library):
    def count_tokens(text):
        return len(library.encode(text))

    def truncate(text):
        return max(
            (text[:end] for end in range(60) if count_tokens(text[:end]) <= 2), key=len
        )

    assert count_tokens("the internationa") > count_tokens("the international") == 2
    long_texts = ["ab" * 3000, "many words " * 250_000]
    texts = ["", "twice", "twice", "the international space station", *long_texts]
    docs = documents(spark, [None, *texts]).withColumnRenamed("lang", "prefix_counts")
    counts_df = with_prefix_counts(docs, counter)
    actual_df = counts_df.select(
        "doc_id",
        total_tokens("prefix_counts"),
        tokens_in_prefix("prefix_counts", 9),
        truncate_to_budget("text", "prefix_counts", 2),
    )
    expected = [
        (n, count_tokens(t), count_tokens(t[:9]), truncate(t))
        for n, t in enumerate(texts, start=1)
    ]
    assert collect_sorted(actual_df) == [(0, 0, 0, None), *expected]
    assert counts_df.columns == docs.columns
    assert with_prefix_counts(docs.limit(0), counter).isEmpty()


def test_job_matches_sentencepiece(spark, tiny_dir, library):
    expected = []
    for row in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist():
        n_tokens = len(library.encode(row["text"]))
        expected.append(
            (row["doc_id"], len(row["text"].encode()), n_tokens, n_tokens > 4096)
        )
    counts_df = document_token_counts(spark, tiny_dir).drop("chars_within_limit")
    assert collect_sorted(counts_df) == sorted(expected)
