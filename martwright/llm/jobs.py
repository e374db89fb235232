"""Corpus processing jobs for the ``documents``, ``embeddings`` and ``conversations`` tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, sha2, size, when

from martwright.llm.bpe import decoded_text, encode_texts, ids_sha256, load_tokenizer
from martwright.llm.chat_formatting import format_chats
from martwright.llm.columns import in_fold, null_to_empty
from martwright.llm.embedding_dedup import find_near_duplicate_vectors
from martwright.llm.fingerprints import fingerprint_to_hex, fingerprint
from martwright.llm.jaccard_join import SimilarityConfig, cluster_by_jaccard
from martwright.llm.language_id import identify_languages, train_language_profiles
from martwright.llm.lm_scoring import score_texts, train_language_model
from martwright.llm.mixing import cycling_weights, plan_mix
from martwright.llm.pii_surrogates import replace_personal_data
from martwright.llm.tables import read_corpus_table, resolve_tokenizer_path
from martwright.llm.token_counts import (
    chars_within_budget,
    load_counter,
    total_tokens,
    with_prefix_counts,
)

__all__ = [
    "bpe_round_trip",
    "language_model_scores",
    "embedding_duplicates",
    "near_duplicate_documents",
    "source_mix",
    "document_token_counts",
    "formatted_chats",
    "surrogate_documents",
    "document_languages",
    "document_fingerprints",
]

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
SECRET_SETTING = "spark.martwright.surrogates.secret"
TRIAL_SECRET = "for trial runs only"

log = logging.getLogger(__name__)


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer: str = BYTE_TOKENIZER
) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of both results."""
    bpe = load_tokenizer(resolve_tokenizer_path(tokenizer))
    derived_cols = {"ids_sha256": ids_sha256(), "decoded": decoded_text()}
    return encode_texts(
        _read_documents(spark, source_dir), bpe, derived=derived_cols
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(
    spark: SparkSession, source_dir: str, folds: int = 7, held_out_fold: int = 2
) -> DataFrame:
    """Score every document with a language model trained on all but the held-out fold."""
    docs = _read_documents(spark, source_dir)
    held_out = in_fold(col("doc_id"), folds, held_out_fold)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def embedding_duplicates(
    spark: SparkSession, source_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Cluster embeddings by cosine similarity and mark one row per cluster as kept."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, source_dir, "embeddings"), threshold
    )


def near_duplicate_documents(
    spark: SparkSession, source_dir: str, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return each document's near-duplicate cluster id and its number of similar documents."""
    return cluster_by_jaccard(
        _read_documents(spark, source_dir), SimilarityConfig(threshold, shingle_words)
    )


def source_mix(
    spark: SparkSession,
    source_dir: str,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    budget_share: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Report the words each document adds to the mix, assigning weights to sources round-robin."""
    docs = _read_documents(spark, source_dir)
    return plan_mix(docs, cycling_weights(*weights), budget_share, max_epochs).report()


def document_token_counts(
    spark: SparkSession,
    source_dir: str,
    tokenizer: str = PIECE_TOKENIZER,
    limit: int = 4096,
) -> DataFrame:
    """Count each document's bytes, tokens, and characters that fit within the token limit."""
    counter = load_counter(resolve_tokenizer_path(tokenizer))
    counts = col("prefix_counts")
    over_limit = total_tokens(counts) > limit
    max_chars = when(over_limit, chars_within_budget(counts, limit)).otherwise(
        size(counts) - 1
    )
    return with_prefix_counts(_read_documents(spark, source_dir), counter).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes"),
        total_tokens(counts).alias("n_tokens"),
        over_limit.alias("over_limit"),
        max_chars.cast("bigint").alias("chars_within_limit"),
    )


def formatted_chats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Render every conversation as ChatML after a minimum-cost repair of its role order."""
    return format_chats(read_corpus_table(spark, source_dir, "conversations"))


def surrogate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace PII in every document and return the new text with its surrogate entities."""
    pseudonymized = replace_personal_data(
        _read_documents(spark, source_dir), get_surrogate_secret(spark)
    )
    n_entities = size("entities").cast("bigint").alias("n_entities")
    return pseudonymized.select("doc_id", "text", n_entities, "entities")


def document_languages(
    spark: SparkSession, source_dir: str, folds: int = 4, held_out_fold: int = 2
) -> DataFrame:
    """Predict every document's language with profiles trained on all but the held-out fold."""
    docs = _read_documents(spark, source_dir)
    held_out = in_fold(col("doc_id"), folds, held_out_fold)
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a fingerprint of every document that is independent of paragraph order."""
    fingerprint_hex = fingerprint_to_hex(fingerprint("text")).alias("fingerprint")
    return _read_documents(spark, source_dir).select("doc_id", fingerprint_hex)


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the session's surrogate secret. Anyone who has it can test guesses of the real PII."""
    if secret := spark.conf.get(SECRET_SETTING, None):
        return secret
    log.warning(
        "Surrogates use a key that is public. Set %s for real data.", SECRET_SETTING
    )
    return TRIAL_SECRET


def _read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_corpus_table(spark, source_dir, "documents")
