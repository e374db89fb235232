"""Word-based language identification with backoff to progressively shorter character n-grams.

Follows Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for
language identification" (2016). A feature's cost in a language is the negative log10 of its
relative frequency. A word in any language's vocabulary is scored directly. An out-of-vocabulary
word gets the mean cost of its longest known n-grams. The lowest-cost language is predicted.

Features are counted in Spark. Prediction is a narrow transformation with a broadcast cost table.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_distinct,
    create_map,
    explode,
    left,
    length,
    lit,
    log10,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    sign,
    split,
    when,
    xxhash64,
)

from martwright.llm.columns import null_to_empty, unique_column_name
from martwright.llm.workers import apply_model
from martwright.sources.scratch import Scratch

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}]+"
# Sentinel n-gram order for whole-word features.
WORD_FEATURE_ORDER = 0
# Penalty for a feature unseen in a language, added to the cost at the minimum retained frequency.
MISSING_PENALTY = 1.0
MAX_LANGUAGES = 1000
MAX_MODEL_CELLS = 50_000_000
NGRAM_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class LanguageProfiles:
    """Word and n-gram costs, built from a table of ``order``, ``feature``, ``lang``, ``cost``.

    N-grams are extracted from words padded with a space on each side.
    """

    def __init__(self, costs: pd.DataFrame, missing_cost: float):
        self.languages: list[str] = sorted(set(costs["lang"]))
        self._words = pa.array([], pa.string())
        self._ngrams: dict[int, pd.Index] = {}
        self._costs: dict[int, np.ndarray] = {
            WORD_FEATURE_ORDER: np.empty((0, len(self.languages)))
        }
        for order, rows in costs.groupby("order"):
            table = rows.pivot(index="feature", columns="lang", values="cost")
            self._costs[order] = (
                table.reindex(columns=self.languages).fillna(missing_cost).values
            )
            if order == WORD_FEATURE_ORDER:
                self._words = pa.array(table.index, pa.string())
            else:
                starts = np.arange(len(table)) * order
                self._ngrams[order] = pd.Index(
                    _hash_ngrams(_code_points(table.index), starts, order)
                )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted ``lang`` and ``score`` for each text."""
        tokens = pc.split_pattern_regex(
            pc.utf8_lower(texts.cast(pa.string())), WORD_SEPARATOR_PATTERN
        )
        words = tokens.flatten().dictionary_encode()
        word_ids = words.indices.to_numpy()
        starts = tokens.offsets.to_numpy()[:-1]
        costs, is_scored = self._word_costs(words.dictionary)

        def sum_by_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values[word_ids], starts, dtype=float)

        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        n_words = np.maximum(
            sum_by_text(pc.binary_length(words.dictionary).to_numpy() > 0), 1
        )
        best_idx = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        if self.languages:
            # Words in a text are highly correlated, so divide the summed costs by sqrt(n_words).
            text_costs = np.stack(
                [sum_by_text(column) for column in costs.T]
            ) / np.sqrt(n_words)
            confidence = 1 / (10 ** (text_costs.min(axis=0) - text_costs)).sum(axis=0)
            best_idx = np.where(has_letter, text_costs.argmin(axis=0), -1)
            score = confidence * sum_by_text(is_scored) / n_words * has_letter
        labels = pa.array(
            np.array([*self.languages, UNDETERMINED], object)[best_idx], pa.string()
        )
        return pa.StructArray.from_arrays([labels, score], ["lang", "score"])

    def _word_costs(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cost per language and a mask of words with any known feature."""
        rows = pc.index_in(words, self._words).fill_null(-1).to_numpy()
        is_scored = rows >= 0
        costs = np.zeros((len(words), len(self.languages)), np.float32)
        costs[is_scored] = self._costs[WORD_FEATURE_ORDER][rows[is_scored]]

        code_points = _code_points(
            pc.binary_join_element_wise(" ", words, " ", "").to_pandas()
        )
        lengths = pc.utf8_length(words).to_numpy() + 2
        word_ids = np.repeat(np.arange(len(words)), lengths)
        remaining_chars = np.cumsum(lengths)[word_ids] - np.arange(len(code_points))
        pending_offsets = np.arange(len(code_points))
        for order in sorted(self._ngrams, reverse=True):
            pending_offsets = pending_offsets[~is_scored[word_ids[pending_offsets]]]
            starts = pending_offsets[remaining_chars[pending_offsets] >= order]
            rows = self._ngrams[order].get_indexer(
                _hash_ngrams(code_points, starts, order)
            )
            rows, matched_ids = rows[rows >= 0], word_ids[starts[rows >= 0]]
            group_starts = np.flatnonzero(np.diff(matched_ids, prepend=-1))
            scored_ids = matched_ids[group_starts]
            n_matches = np.diff(group_starts, append=len(rows))
            for lang_idx, column in enumerate(self._costs[order].T):
                costs[scored_ids, lang_idx] = (
                    np.add.reduceat(column[rows], group_starts) / n_matches
                )
            is_scored[scored_ids] = True
        return costs, is_scored


def train_language_profiles(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    chars_per_language: int = 5_000_000,
    max_ngram_order: int = 5,
    min_frequency: float = 5e-6,
) -> LanguageProfiles:
    """Train language profiles on rows with non-null text and language. Duplicate texts count once.

    Languages with more than ``chars_per_language`` characters are downsampled to about that size
    by hashing the full text. Features rarer than ``min_frequency`` are dropped, leaving at most
    ``1 / min_frequency`` per language and order. Raises `ValueError` if the model is too large.
    """
    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"), col(text_col).alias("text")
    )
    sample = _sample_per_language(labelled.dropna(), chars_per_language)
    words = sample.select(
        "lang", explode(split(lower("text"), WORD_SEPARATOR_PATTERN)).alias("word")
    )
    word_counts = words.filter("word <> ''").groupBy("lang", "word").count()

    order = col("order")
    padded = concat(lit(" "), "word", lit(" "))
    ngrams = regexp_extract_all(padded, lit(f"(?=(.{{1,{max_ngram_order}}}))"))
    feature = when(order == WORD_FEATURE_ORDER, col("word")).otherwise(
        left("ahead", order)
    )
    # Emit the n-grams starting at each offset. Offset 0 also emits the whole-word feature.
    features = (
        word_counts.select("*", posexplode(ngrams).alias("offset", "ahead"))
        .withColumn(
            "order", explode(sequence(sign("offset").cast("int"), length("ahead")))
        )
        .withColumn("feature", feature)
        .filter("feature <> ' '")
    )
    with Scratch(docs.sparkSession) as scratch:
        aggregated = features.groupBy("lang", "order", "feature").agg(
            F.sum("count").alias("count")
        )
        counts = scratch.materialize(aggregated)
        totals = counts.groupBy("lang", "order").agg(F.sum("count").alias("total"))
        frequency = col("count") / col("total")
        # Safe to broadcast: one row per language and order, with at most `MAX_LANGUAGES` languages.
        with_totals = counts.join(broadcast(totals), ["lang", "order"])
        frequent = with_totals.filter(frequency >= min_frequency)
        n_cells = frequent.agg(
            count_distinct("order", "feature") * count_distinct("lang")
        ).first()[0]
        if n_cells > MAX_MODEL_CELLS:
            raise ValueError(
                f"The model would have {n_cells} costs; raise min_frequency"
            )
        cost = -log10(frequency).cast("float")
        costs = (
            frequent.select("order", "feature", "lang", cost.alias("cost"))
            .toArrow()
            .to_pandas()
        )
    return LanguageProfiles(costs, MISSING_PENALTY - math.log10(min_frequency))


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_col: str = "text",
    output_cols: tuple[str, str] = ("lang_pred", "score"),
) -> DataFrame:
    """Add each full text's predicted language and score (0 to 1), overwriting ``output_cols``.

    The score is the prediction confidence times the fraction of words with a known feature. Texts
    that are null or have no letters get ``und`` with score 0, as do all texts if the profiles are
    empty. Ties go to the language that sorts first. Rows are scored independently, so duplicates
    are preserved and empty input returns an empty DataFrame.
    """
    prediction = apply_model(
        docs.sparkSession,
        profiles,
        LanguageProfiles.predict,
        null_to_empty(text_col),
        "lang string, score double",
    )
    struct_col = unique_column_name(docs, "_predicted")
    fields = dict(zip(output_cols, (col(struct_col)["lang"], col(struct_col)["score"])))
    return docs.withColumn(struct_col, prediction).withColumns(fields).drop(struct_col)


def filter_by_language_score(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, that match a trained language with at least ``min_score``.

    If the profiles are empty there is nothing to score against, so any text with a letter is kept.
    """
    if not profiles.languages:
        return docs.filter(col(text_col).rlike(LETTER_PATTERN))
    lang_col = unique_column_name(docs, "_lang")
    score_col = unique_column_name(docs, "_score")
    is_accepted = (col(lang_col) != UNDETERMINED) & (col(score_col) >= min_score)
    predictions = identify_languages(docs, profiles, text_col, (lang_col, score_col))
    return predictions.filter(is_accepted).drop(lang_col, score_col)


def _sample_per_language(labelled: DataFrame, chars_per_language: int) -> DataFrame:
    """Sample distinct texts totalling up to about ``chars_per_language`` characters per language."""
    uniform = xxhash64("text") / 2.0**64 + 0.5
    sizes = labelled.select("lang", uniform, length("text").alias("chars")).distinct()
    totals = sizes.groupBy("lang").sum("chars").take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    rates = [
        lit(x)
        for lang, chars in totals
        for x in (lang, chars_per_language / max(chars, 1))
    ]
    sampling_rate = create_map(*rates).cast("map<string, double>")[col("lang")]
    return labelled.filter(uniform <= sampling_rate).distinct()


def _code_points(strings: Sequence[str]) -> np.ndarray:
    return np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")


def _hash_ngrams(code_points: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(order):
        hashes = hashes * NGRAM_HASH_BASE + code_points[offset:][starts]
    return hashes
