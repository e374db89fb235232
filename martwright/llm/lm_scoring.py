"""Train a log-bilinear language model on a full corpus and score texts with it.

Texts are ASCII-lowercased, split on whitespace and terminated with an end token. Exact counts of
all training tokens are kept in a distributed table. The most frequent tokens get their own
embeddings; the rest share `RARE_TOKEN_ID` and split its probability by count. As a result, only
the embeddings are broadcast, and only rare tokens, which cannot be hot keys in the training data,
are joined with the counts.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): the texts are hashed into
shards, each task trains on its partition of one shard, Spark averages the resulting models, and
the next shard starts from that average. Every training token is used.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    pmod,
    xxhash64,
)

from martwright.llm.columns import null_to_empty
from martwright.llm.log_bilinear import PRIOR_SQUARES, AdaGradTrainer, LogBilinear
from martwright.llm.workers import apply_model, iter_chunks, list_array, ship_library
from martwright.operators.changes import replicate_rows
from martwright.sources.scratch import materialize

# Cannot collide with a real word, because words are lowercased.
END = "END"
RARE_TOKEN_ID = 0


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. The first three bound the broadcast size."""

    vocabulary_size: int = 32**3
    context: int = 3
    dimensions: int = 16
    shares: int = 3
    rate: float = 0.4
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Tokens with their own embeddings, in descending frequency order. Ids start at 1."""

    tokens: pa.Array

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count of each text."""
        tokens, lengths = tokenize(texts)
        return (
            pc.index_in(tokens, self.tokens).fill_null(RARE_TOKEN_ID - 1).to_numpy()
            + 1,
            lengths,
        )

    def rare_tokens(self, texts: pa.Array) -> pa.ListArray:
        """Return the out-of-vocabulary tokens of each text."""
        tokens, lengths = tokenize(texts)
        is_rare = ~pc.is_in(tokens, self.tokens).to_numpy(zero_copy_only=False)
        return list_array(
            tokens.filter(is_rare), _sum_by_text(is_rare.astype(int), lengths)
        )


@dataclass(frozen=True)
class Network:
    """The size-bounded part of a model, broadcast to all tasks. ``counts`` is indexed by id."""

    vocabulary: Vocabulary
    counts: np.ndarray
    predictor: LogBilinear

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Sum token statistics per text, scoring each rare token as the `RARE_TOKEN_ID` class."""
        ids, lengths = self.vocabulary.ids(texts)
        log_probs = self.predictor.log_probabilities(
            ids, self.predictor.contexts(ids, lengths)
        )
        sums = {
            "n_tokens": lengths,
            "n_known": _sum_by_text((ids != RARE_TOKEN_ID).astype(int), lengths),
            "log_counts": _sum_by_text(np.log10(self.counts + 1)[ids], lengths),
            "log_probability": _sum_by_text(log_probs, lengths) / math.log(10),
        }
        return pa.StructArray.from_arrays(sums.values(), list(sums))


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds every training ``token`` with its ``count``."""

    network: Network
    counts: DataFrame
    n_tokens: int
    n_distinct: int


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and the token count of each text."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), END, " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return token_lists.flatten(), token_lists.value_lengths().to_numpy().astype(int)


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig(), text: str = "text"
) -> LanguageModel:
    """Count all tokens in ``docs`` and train a language model on them.

    Null text is treated as empty and yields only the end token. Duplicate rows each count. With
    empty input, every token is unknown and has probability 1. Counts are exact; embeddings are
    reproducible across runs but depend slightly on the input partitioning.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(null_to_empty(text).alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token string, count bigint")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()

    # Exclude singletons even if the vocabulary has room, so the model learns to expect new tokens.
    ranked = counts.filter("count > 1").orderBy(desc("count"), "token")
    top_tokens = ranked.limit(config.vocabulary_size - 1).toArrow()
    vocabulary = Vocabulary(top_tokens["token"].combine_chunks().cast(pa.string()))
    vocab_counts = np.concatenate([[0], top_tokens["count"].to_numpy()])
    smoothed_counts = vocab_counts + 1.0
    smoothed_counts[RARE_TOKEN_ID] = _rare_mass(vocab_counts, n_tokens, n_distinct)

    predictor = LogBilinear(
        smoothed_counts, config.context, config.dimensions, config.seed
    )
    grad_sq = np.full(len(predictor.weights), PRIOR_SQUARES)
    for shard in range(config.shares):
        shard_df = texts.filter(pmod(xxhash64("text"), config.shares) == shard)
        predictor, grad_sq = _train_round(
            shard_df, vocabulary, predictor, grad_sq, config, shard
        )
    return LanguageModel(
        Network(vocabulary, vocab_counts, predictor), counts, n_tokens, n_distinct
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, row_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the id, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each row.

    ``score`` is the model's log10 probability of the whole text; ``base_score`` is the same under
    an add-one smoothed unigram model. Both are normalised over the training tokens plus a single
    unknown token. Null text is treated as empty. Every row gets a result, including duplicate rows
    and those with null or duplicate ids. Other columns are ignored; empty input gives empty output.
    """
    spark, network = docs.sparkSession, model.network
    texts = docs.select(col(row_id).alias("id"), null_to_empty(text).alias("text"))
    key_cols = ["id", xxhash64("text").alias("check")]

    sums_schema = (
        "n_tokens bigint, n_known bigint, log_counts double, log_probability double"
    )
    sums = apply_model(spark, network, Network.score, col("text"), sums_schema)
    network_scores = texts.select(*key_cols, sums.alias("sums")).select(
        "id", "check", "sums.*"
    )

    rare_tokens = apply_model(
        spark, network.vocabulary, Vocabulary.rare_tokens, col("text"), "array<string>"
    )
    rare_counts = (
        texts.select(*key_cols, rare_tokens.alias("tokens"))
        .select("id", "check", explode("tokens").alias("token"))
        .join(model.counts.hint("shuffle_hash"), "token")
        .select("id", "check", log10(col("count") + 1).alias("rare_log_count"))
    )

    # Duplicate rows share a group, so each value appears in it once per copy.
    n_copies = count("n_tokens")
    totals = (
        network_scores.unionByName(rare_counts, allowMissingColumns=True)
        .groupBy("id", "check")
        .agg(
            *(F.max(name).alias(name) for name in network_scores.columns[2:]),
            (count("rare_log_count") / n_copies).cast("bigint").alias("rare_known"),
            (coalesce(F.sum("rare_log_count"), lit(0)) / n_copies).alias(
                "rare_log_counts"
            ),
            n_copies.alias("copies"),
        )
    )
    log_mass = math.log10(model.n_tokens + model.n_distinct + 1)
    log_rare_mass = math.log10(
        _rare_mass(network.counts, model.n_tokens, model.n_distinct)
    )
    n_tokens = col("n_tokens")
    rare_log_counts = col("rare_log_counts")
    log_prob_given_rare = rare_log_counts - (n_tokens - col("n_known")) * log_rare_mass
    return replicate_rows(totals, "copies").select(
        col("id").alias(row_id),
        n_tokens,
        (col("n_known") + col("rare_known")).alias("n_known"),
        (col("log_counts") + rare_log_counts - n_tokens * log_mass).alias("base_score"),
        (col("log_probability") + log_prob_given_rare).alias("score"),
    )


def _train_round(
    texts: DataFrame,
    vocabulary: Vocabulary,
    predictor: LogBilinear,
    grad_sq: np.ndarray,
    config: TrainingConfig,
    shard: int,
) -> tuple[LogBilinear, np.ndarray]:
    """Train a model copy per task, then average each row weighted by its new squared gradients."""
    broadcast_state = texts.sparkSession.sparkContext.broadcast(
        (vocabulary, predictor, grad_sq)
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, model, initial_grad_sq = broadcast_state.value
        seed = [config.seed, shard, TaskContext.get().partitionId()]
        trainer = AdaGradTrainer(model, initial_grad_sq, config.rate, seed)
        for chunk in iter_chunks(batch["text"] for batch in batches):
            ids, lengths = vocab.ids(chunk)
            trainer.learn(ids, model.contexts(ids, lengths))
        grad_sq_delta = trainer.squares - initial_grad_sq.astype(np.float32)
        rows = np.flatnonzero(grad_sq_delta)
        vectors = list_array(
            trainer.model.weights[rows].ravel(), [config.dimensions] * len(rows)
        )
        yield pa.record_batch(
            {"row": rows, "effort": grad_sq_delta[rows], "vector": vectors}
        )

    weight = col("effort").cast("double")
    means = (
        F.sum(weight * col("vector")[i]) / F.sum(weight)
        for i in range(config.dimensions)
    )
    updates = texts.mapInArrow(
        train_partition, "row bigint, effort float, vector array<float>"
    )
    averaged = updates.groupBy("row").agg(avg(weight), *means).toArrow()
    broadcast_state.destroy()

    rows, mean_grad_sq_delta, *components = (
        column.to_numpy() for column in averaged.columns
    )
    predictor = copy.deepcopy(predictor)
    grad_sq = grad_sq.copy()
    predictor.weights[rows] = np.column_stack(components)
    grad_sq[rows] += mean_grad_sq_delta
    return predictor, grad_sq


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batch["text"] for batch in batches):
        tokens, _ = tokenize(chunk)
        yield pa.record_batch(tokens.value_counts().flatten(), ["token", "count"])


def _rare_mass(vocab_counts: np.ndarray, n_tokens: int, n_distinct: int) -> int:
    """Return the total smoothed count of out-of-vocabulary tokens, including the unknown token."""
    return n_tokens + n_distinct + 1 - int((vocab_counts[1:] + 1).sum())


def _sum_by_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(lengths) - lengths)
