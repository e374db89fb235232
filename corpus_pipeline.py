"""Corpus pipeline: language filtering, deduplication, pseudonymization, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to shared storage and
read back as the next stage's ``docs``, so losing an executor recomputes at most part of one stage.
All stages except the last preserve their input columns.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from martwright.llm.bpe import encode_texts, load_tokenizer
from martwright.llm.columns import unique_column_name
from martwright.llm.jaccard_join import drop_near_duplicates
from martwright.llm.jobs import BYTE_TOKENIZER, SOURCE_WEIGHTS, get_surrogate_secret
from martwright.llm.language_id import filter_by_language_score, train_language_profiles
from martwright.llm.mixing import cycling_weights, plan_mix
from martwright.llm.pii_surrogates import replace_personal_data
from martwright.llm.tables import read_corpus_table, resolve_tokenizer_path
from martwright.sources.scratch import Scratch

log = logging.getLogger("martwright.corpus_pipeline")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that confidently match a language profile trained on the labelled rows.

    Texts that are null or contain no letters are dropped. Unlabelled rows are scored like any
    other, and duplicate rows are kept or dropped together. If there are no labels, every text
    containing a letter is kept.
    """
    return filter_by_language_score(docs, train_language_profiles(docs))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster.

    Identical rows are kept once and null ids sort last. Texts with no words are never treated as
    duplicates.
    """
    return drop_near_duplicates(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for modified texts.

    All rows are kept, including duplicates. Null, empty and PII-free texts are unchanged.
    """
    entities_col = unique_column_name(docs, "_entities")
    pseudonymized_df = replace_personal_data(
        docs, get_surrogate_secret(spark), output=entities_col
    )
    n_chars = when(size(entities_col) > 0, length("text")).otherwise(col("n_chars"))
    return pseudonymized_df.withColumn("n_chars", n_chars).drop(entities_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources at their target weights, preserving the total word count.

    A row appears once each time it is sampled, up to three times. A null source is treated as its
    own source, duplicate rows count as separate documents, and texts with no words are excluded.
    """
    return plan_mix(docs, cycling_weights(*SOURCE_WEIGHTS)).stream()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with untruncated ``token_ids`` and ``n_tokens``; null yields no tokens."""
    encoded_df = encode_texts(
        docs, load_tokenizer(resolve_tokenizer_path(BYTE_TOKENIZER))
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint")).drop(
        "text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_copy),
    ("pii", pseudonymize),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces an empty result.

    Each stage's scratch files are deleted once the next stage is materialized. The final stage's
    files are kept for the rest of the session.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for name, stage in STAGES:
        log.info("Running the stage %s", name)
        with scratch:
            scratch = Scratch(spark)
            docs = scratch.materialize(stage(spark, docs, sf_dir))
    return docs
