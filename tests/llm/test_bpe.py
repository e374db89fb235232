import random
import weakref
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from martwright.llm.bpe import (
    BpeTokenizer,
    decode_ids,
    decoded_text,
    encode_texts,
    load_tokenizer,
)
from martwright.llm.jobs import BYTE_TOKENIZER, bpe_round_trip
from martwright.llm.tables import resolve_tokenizer_path
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    documents,
    collect_by_doc_id,
    make_edge_case_texts,
    get_physical_plan,
    sha256,
    table,
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


def apply_merges_sequentially(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for merge in merges:
        i = 0
        while i < len(tokens) - 1:
            if (tokens[i], tokens[i + 1]) == merge:
                tokens[i : i + 2] = [b"".join(merge)]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        if b"".join(merge := (rng.choice(tokens), rng.choice(tokens))) not in tokens:
            merges.append(merge)
            tokens.append(b"".join(merge))
    vocab = {bytes([byte]): byte for byte in range(256)} | dict(
        zip(tokens[2:], range(256, 268))
    )
    automaton = BpeTokenizer(vocab, merges, {}).automaton

    words = [
        bytes(letters)
        for length in range(1, 9)
        for letters in product(b"ab", repeat=length)
    ]
    encoded, _ = automaton.encode(words)
    assert encoded.tolist() == [
        vocab[token] for w in words for token in apply_merges_sequentially(w, merges)
    ]
    reachable = [
        token for token in tokens if apply_merges_sequentially(token, merges) == [token]
    ]
    for left, right in product(reachable, repeat=2):
        is_canonical = apply_merges_sequentially(left + right, merges) == [left, right]
        assert (
            automaton.has_arc(automaton.targets[vocab[left]], vocab[right])
            == is_canonical
        )


def test_encoding_matches_reference_for_edge_cases_and_random_tokens(
    tokenizer, library
):
    rng = random.Random(0)
    random_texts = [library.decode(rng.sample(range(50257), 6)) for _ in range(2000)]
    texts = (
        make_edge_case_texts(2000)
        + random_texts
        + [text.replace(" ", "") for text in random_texts]
    )
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_round_trip_handles_null_empty_duplicate_and_long_texts(
    spark, tokenizer, library
):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "ab" * 5000,
        "many words " * 250_000,
        *make_edge_case_texts(50),
    ]
    docs = documents(spark, texts).withColumnRenamed("lang", "token_ids")
    result = decode_ids(encode_texts(docs, tokenizer), tokenizer)
    assert result.columns == docs.columns
    assert "Exchange" not in get_physical_plan(result)
    assert collect_by_doc_id(result, "text") == [text or "" for text in texts]
    assert encode_texts(docs.limit(0), tokenizer).isEmpty()


def test_decoding_invalid_ids_matches_reference(spark, tokenizer, library):
    truncated_ids = library.encode("中文").ids[:-1]
    rows = enumerate([None, [], truncated_ids, [64, None, -1, 10**6, 65]])
    ids_df = table(spark, rows, "doc_id int, ids array<int>")
    expected = ["", "", library.decode(truncated_ids), "ab"]
    assert collect_by_doc_id(decode_ids(ids_df, tokenizer, "ids"), "text") == expected


def test_rejects_unsupported_tokenizers_and_missing_files():
    with pytest.raises(ValueError, match="normalizer"):
        load_tokenizer(resolve_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("missing.json")


def test_job_matches_reference_tokenizer(spark, tiny_dir, library):
    expected = []
    for row in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist():
        ids = np.array(library.encode(row["text"], add_special_tokens=False).ids, "<u4")
        expected.append(
            (row["doc_id"], len(ids), sha256(ids), sha256(row["text"].encode()))
        )
    assert collect_sorted(bpe_round_trip(spark, tiny_dir)) == sorted(expected)


def test_job_uses_one_python_worker_per_task(spark, tmp_path, library):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "many words " * 250_000,
        *make_edge_case_texts(50),
    ]
    table(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(np.array(ids, "<u4")), sha256(decoded.encode()))
        )

    result = bpe_round_trip(spark, str(tmp_path))
    assert collect_sorted(result) == expected
    assert get_physical_plan(result).count("EvalPython") == 1


def test_fused_encode_decode_matches_sequential_steps(spark, tokenizer):
    texts = [None, "", "twice", "twice", *make_edge_case_texts(50)]
    docs = documents(spark, texts).withColumnRenamed("key", "_encoded")
    derived = {"text": decoded_text()}
    fused = encode_texts(docs, tokenizer, derived=derived)
    sequential = decode_ids(encode_texts(docs, tokenizer), tokenizer)
    assert fused.schema == sequential.schema
    assert sorted(fused.collect()) == sorted(sequential.collect())
    assert encode_texts(docs.limit(0), tokenizer, derived=derived).isEmpty()


def test_unreferenced_tokenizer_is_freed_immediately():
    bpe_tokenizer = BpeTokenizer({bytes([byte]): byte for byte in range(256)}, [], {})
    bpe_tokenizer.encode(pa.array(["words to remember"]))
    tokenizer_ref = weakref.ref(bpe_tokenizer)
    del bpe_tokenizer
    assert tokenizer_ref() is None
