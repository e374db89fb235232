import math
import re
from collections import Counter
from statistics import mean

import pyarrow as pa
import pytest
from pytest import approx

from martwright.llm.jobs import document_languages
from martwright.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_profiles,
)
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    documents,
    collect_by_doc_id,
    table,
    with_conflicting_columns,
)

TRAINING_TEXTS = {
    "de": "der hund und die katze schlafen in der küche neben dem schrank",
    "en": "the dog and the cat are sleeping in the kitchen next to the cupboard",
    "ru": "собака и кошка спят на кухне рядом со шкафом",
}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(1, text, lang) for lang, text in TRAINING_TEXTS.items()]
    edge_case_rows = [(2, None, "xx"), (3, "no label", None), rows[0]]
    return train_language_profiles(
        with_conflicting_columns(table(spark, rows + edge_case_rows))
    )


def extract_features(word, order):
    padded = f" {word} "
    ngrams = [padded[start : start + order] for start in range(len(padded) - order + 1)]
    return [ngram for ngram in ngrams if ngram != " "] if order else [word]


def reference_cost(word, lang):
    for order in (0, 5, 4, 3, 2, 1):
        counts = {
            label: Counter(
                f for token in text.split() for f in extract_features(token, order)
            )
            for label, text in TRAINING_TEXTS.items()
        }
        if matched := [
            f
            for f in extract_features(word, order)
            if any(f in c for c in counts.values())
        ]:
            return mean(
                -math.log10(counts[lang][f] / counts[lang].total() or 5e-7)
                for f in matched
            )
    return 0


@pytest.mark.parametrize(
    "text", ["The dog!", "in", "Hundeküchen, schlaf", "кошками x", "qqd zin"]
)
def test_scores_match_per_word_backoff_reference(profiles, text):
    words = re.findall(r"\w+", text.lower())
    costs = {
        lang: sum(reference_cost(word, lang) for word in words)
        for lang in TRAINING_TEXTS
    }
    odds = [
        10 ** ((min(costs.values()) - c) / math.sqrt(len(words)))
        for c in costs.values()
    ]
    expected = {"lang": min(costs, key=costs.get), "score": approx(1 / sum(odds), 1e-5)}
    assert profiles.predict(pa.array([text])).to_pylist() == [expected]


def test_handles_edge_case_texts_and_filters_out_unidentified(spark, profiles):
    mostly_german = "the dog " * 1000 + "der hund " * 300_000
    texts = [None, "", "12 + 3?", "中文", "the cat", "the cat", mostly_german]
    docs = documents(spark, texts).withColumnRenamed("source", "score")
    predictions_df = identify_languages(docs, profiles).select(
        "doc_id", "lang_pred", "score"
    )
    high_confidence = approx(1, abs=0.01)
    assert [row[1:] for row in collect_sorted(predictions_df)] == [
        *[("und", 0)] * 3,
        ("de", 0),
        *[("en", high_confidence)] * 2,
        ("de", high_confidence),
    ]
    filtered_df = filter_by_language_score(docs, profiles)
    assert filtered_df.columns == docs.columns
    assert collect_by_doc_id(filtered_df, "text") == texts[4:]


def test_empty_profiles_predict_undetermined_and_keep_texts_with_letters(spark):
    docs = documents(spark, ["some words", "123"])
    empty_profiles = train_language_profiles(docs.limit(0))
    assert collect_by_doc_id(identify_languages(docs, empty_profiles), "lang_pred") == [
        "und",
        "und",
    ]
    assert collect_by_doc_id(
        filter_by_language_score(docs, empty_profiles), "text"
    ) == ["some words"]
    assert identify_languages(docs.limit(0), empty_profiles).isEmpty()


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out_df = (
        document_languages(spark, sample_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 200 and accuracy > 0.98
