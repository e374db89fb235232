"""Exact token counts for every prefix of a text, computed with dynamic programming.

Truncating a text changes how its last word is merged, so prefix counts cannot be derived from the
full text's tokens. However, a sequence of pieces is a BPE encoding if and only if every adjacent
pair is the encoding of its own concatenation. A prefix's encoding is therefore that of a shorter
prefix plus the unique piece that ends there and does not merge with the preceding piece:

    count[i] = count[i - len(last[i])] + tokens(last[i])

`with_prefix_counts` stores that table as a column without a shuffle. The other functions use it
for truncation and token budgeting in Spark SQL, without a tokenizer.
"""

import re
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import pairwise
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    element_at,
    get,
    greatest,
    least,
    lit,
    size,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from martwright.llm.columns import null_to_empty
from martwright.llm.word_batches import (
    NO_TOKEN,
    SEPARATOR,
    LabelTrie,
    WordBatch,
    WordCache,
)
from martwright.llm.workers import apply_model, list_array

# SentencePiece replaces spaces with this marker and prepends one to every non-empty text.
SPACE_MARK = "\u2581"
# No piece has a space after a non-space, so each run of spaces starts an independent word.
SPACED_WORD = re.compile(" *[^ ]+| +")
# The first code points that take one, two, three and four bytes in UTF-8.
UTF8_LENGTH_BOUNDARIES = np.array([0, 0x80, 0x800, 0x10000])
# Below this many pairs, cache lookups are faster than vectorized computation.
SMALL_PAIR_COUNT = 4
PAIR_CACHE_SIZE = 100_000
# Models that normalize text or lack byte fallback produce different token counts for this text.
PROBE_TEXT = "  The \ufb01rst  2024\t\uff21b e\u0301\n\n<s> \U0001f9ff\u200b "


class PieceBoundaryChecker:
    """Checks whether encoding two concatenated pieces preserves the boundary between them.

    Each piece's merge history is precomputed: its first part, last part and next merge score at
    every step. Two histories are then replayed together, highest score first and leftmost on ties,
    to detect whether a cross-boundary merge would precede the next merge on either side.
    ``formed`` holds the pieces whose merges end in a single piece; only these can be tokens.
    """

    def __init__(self, scores: Mapping[str, float]):
        ids = {piece: token for token, piece in enumerate(scores)}
        merges = {
            ids[piece[:split]] << 32 | ids[piece[split:]]: score
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._merges = pd.Index(list(merges))
        self._merge_scores = np.array([*merges.values(), -inf])

        self.formed: dict[int, str] = {}
        record_starts, steps = [], []
        for piece, token in ids.items():
            record_starts.append(len(steps))
            steps += [
                (ids[a], ids[b], score) for a, b, score in _merge_steps(piece, scores)
            ]
            if steps[-1][0] == token:
                self.formed[token] = piece
        self._record_starts = np.array([*record_starts, len(steps)])
        steps.append((NO_TOKEN, NO_TOKEN, -inf))
        self._first_part, self._last_part, self._next_score = map(np.array, zip(*steps))
        self._answers: dict[int, bool] = {}

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each piece ID pair stays unmerged. `NO_TOKEN` on the left never merges."""
        pairs = left.astype(np.int64) << 32 | right
        if len(pairs) < SMALL_PAIR_COUNT:
            return np.array(list(map(self._recall, pairs.tolist())))
        codes, unique_pairs = pd.factorize(pairs)
        return self._replay(unique_pairs)[codes]

    def _recall(self, pair: int) -> bool:
        if pair not in self._answers:
            if len(self._answers) == PAIR_CACHE_SIZE:
                self._answers.clear()
            self._answers[pair] = self._replay(np.array([pair]))[0]
        return self._answers[pair]

    def _replay(self, pairs: np.ndarray) -> np.ndarray:
        is_boundary = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        left = self._record_starts[pairs >> 32]
        right = self._record_starts[pairs & 0xFFFFFFFF]
        while len(pending):
            boundary_pairs = self._last_part[left] << 32 | self._first_part[right]
            cross_score = self._merge_scores[self._merges.get_indexer(boundary_pairs)]
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            merges_across = (cross_score > left_score) & (cross_score >= right_score)
            is_boundary[pending[merges_across]] = False

            active = np.flatnonzero(
                ~merges_across & (np.maximum(left_score, right_score) > -inf)
            )
            advance_left = left_score >= right_score
            left = (left + advance_left)[active]
            right = (right + ~advance_left)[active]
            pending = pending[active]
        return is_boundary


class PrefixCounter:
    """Counts the tokens of all prefixes under a SentencePiece BPE model.

    ``scores`` holds each piece's merge priority. An out-of-vocabulary character counts as one
    token per UTF-8 byte.
    """

    def __init__(self, scores: Mapping[str, float]):
        scores = {
            piece.replace(SPACE_MARK, " "): score for piece, score in scores.items()
        }
        if (
            not all(map(SPACED_WORD.fullmatch, scores))
            or set("".join(scores)) - scores.keys()
        ):
            raise ValueError(
                "Pieces must lie within one word, and their characters be pieces"
            )
        self._neighbours = PieceBoundaryChecker(scores)
        pieces = self._neighbours.formed
        reversed_pieces = {
            token: [*map(ord, reversed(piece))] for token, piece in pieces.items()
        }
        self._endings = LabelTrie(reversed_pieces, len(scores))
        self._lengths = np.array([*map(len, scores), 1])
        self._cache = WordCache(self._steps)

    def count(self, texts: pa.Array) -> pa.ListArray:
        """For each text, return the token counts of ``text[:i]`` for ``i`` from 0 to its length."""
        prefixed_texts = (
            " " + text.replace(SPACE_MARK, " ") for text in texts.to_pylist()
        )
        text_deltas = self._cache.concatenated(
            list(map(SPACED_WORD.findall, prefixed_texts))
        )
        prefix_counts = [deltas.cumsum(dtype=np.int32) for deltas in text_deltas]
        for counts in prefix_counts:
            counts[0] = 0
        return list_array(np.concatenate(prefix_counts), list(map(len, prefix_counts)))

    def _steps(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return per-character token count deltas, which may be negative, and word lengths."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
        batch = WordBatch.of(code_points, list(map(len, words)))
        last_ids = self._last_pieces(batch)
        in_word = batch.symbols != SEPARATOR

        counts = in_word.astype(np.int32)
        oov_idx = np.flatnonzero(in_word & (last_ids == NO_TOKEN))
        counts[oov_idx] = UTF8_LENGTH_BOUNDARIES.searchsorted(
            batch.symbols[oov_idx], side="right"
        )
        # Use pointer jumping to sum along the chain of last pieces back to the start of the word.
        prev_idx = np.arange(len(last_ids)) - self._lengths[last_ids] * in_word
        while (prev_counts := counts[prev_idx]).any():
            counts = counts + prev_counts
            prev_idx = prev_idx[prev_idx]
        return np.diff(counts)[in_word[1:]], batch.ends - batch.starts

    def _last_pieces(self, batch: WordBatch) -> np.ndarray:
        """Return the ID of the last piece in the encoding of each word prefix.

        The search is vectorized across words. It tries successively shorter candidates until one
        does not merge with the preceding piece. Exactly one candidate is valid, so a
        single-character candidate needs no check.
        """
        last_ids = self._endings.longest_at(batch.symbols[::-1])[::-1].copy()
        ambiguous = np.flatnonzero(self._lengths[last_ids] > 1)
        cursor = ambiguous.searchsorted(batch.starts)
        end = ambiguous.searchsorted(batch.ends)
        while len(active := np.flatnonzero(cursor < end)):
            cursor, end = cursor[active], end[active]
            offsets = ambiguous[cursor]
            pieces = last_ids[offsets]
            valid = self._neighbours.stay_apart(
                last_ids[offsets - self._lengths[pieces]], pieces
            )
            last_ids[offsets] = pieces = np.where(
                valid, pieces, self._endings.shorter[pieces]
            )
            cursor = cursor + (valid | (self._lengths[pieces] == 1))
        return last_ids


def _merge_steps(
    piece: str, scores: Mapping[str, float]
) -> Iterator[tuple[str, str, float]]:
    """Yield the first part, last part and next merge score at each BPE merge step of a piece."""
    parts = list(piece)
    while True:
        pair_scores = [
            scores.get(left + right, -inf) for left, right in pairwise(parts)
        ]
        best_score = max(pair_scores, default=-inf)
        yield parts[0], parts[-1], best_score
        if best_score == -inf:
            return
        index = pair_scores.index(best_score)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]


@cache
def load_counter(path: str) -> PrefixCounter:
    """Load a counter from a SentencePiece BPE model with byte fallback and no normalization."""
    model = SentencePieceProcessor(model_file=path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        i for i in range(len(model)) if not any(check(i) for check in reserved_checks)
    ]
    counter = PrefixCounter(
        {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
    )
    expected = [
        len(model.encode(PROBE_TEXT[:end])) for end in range(len(PROBE_TEXT) + 1)
    ]
    if counter.count(pa.array([PROBE_TEXT])).to_pylist() != [expected]:
        raise ValueError(f"{path} is not BPE with byte fallback over unnormalized text")
    return counter


def with_prefix_counts(
    df: DataFrame,
    counter: PrefixCounter,
    text_col: str = "text",
    output_col: str = "prefix_counts",
) -> DataFrame:
    """Add an array column whose element ``i`` is the token count of the first ``i`` characters.

    The array is zero-indexed and covers the full text regardless of length. An existing
    ``output_col`` is replaced. Null or empty text produces ``[0]``. BOS and EOS tokens are not
    counted, and their string forms are treated as plain text. Rows are processed independently, so
    duplicates are preserved and empty input produces empty output.
    """
    counts = apply_model(
        df.sparkSession,
        counter,
        PrefixCounter.count,
        null_to_empty(text_col),
        "array<int>",
    )
    return df.withColumn(output_col, counts)


def total_tokens(counts: Column | str) -> Column:
    """Return the token count of the full text."""
    return element_at(counts, -1).cast("bigint")


def tokens_in_prefix(counts: Column | str, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, clamped to the text length."""
    clamped_length = least(greatest(lit(n_chars), lit(0)), size(counts) - 1)
    return get(counts, clamped_length.cast("int")).cast("bigint")


def chars_within_budget(counts: Column | str, budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens.

    Counts can decrease as a word is completed, so a shorter prefix may exceed the budget.
    """
    lengths = transform(
        counts, lambda count, end: when(count <= budget, end).otherwise(0)
    )
    return array_max(lengths)


def truncate_to_budget(
    text: Column | str, counts: Column | str, budget: Column | int
) -> Column:
    """Return the longest prefix with at most ``budget`` tokens, or null if ``text`` is null."""
    return F.left(text, chars_within_budget(counts, budget))
