"""Byte-level BPE encoding and decoding of text columns using a tokenization automaton.

Both are narrow transformations: there is no shuffle, and only the compiled vocabulary is broadcast.
"""

import hashlib
import json
import re
import sys
from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers import Regex, normalizers

from martwright.llm.bpe_automaton import TokenAutomaton
from martwright.llm.columns import null_to_empty, unique_column_name
from martwright.llm.word_batches import WordCache
from martwright.llm.workers import apply_model, list_array

# Byte-level pre-tokenization pattern; L, N and S are the letter, number and whitespace classes.
WORD_SPLIT_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
NON_BMP_PATTERN = re.compile(r"[^\x00-\uffff]")
# Vocabulary files store these bytes as is and map the rest to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class BpeTokenizer:
    """A byte-level BPE tokenizer backed by an automaton. Special tokens are matched first."""

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ):
        self.special_tokens = dict(special_tokens)
        labels_by_id = {token_id: label for label, token_id in vocabulary.items()}
        labels_by_id |= {
            token_id: text.encode() for text, token_id in special_tokens.items()
        }
        labels = [
            labels_by_id.get(token_id, b"") for token_id in range(max(labels_by_id) + 1)
        ]
        self.labels = pa.array(labels, pa.binary())
        self.automaton = TokenAutomaton(
            labels,
            [vocabulary[bytes([byte])] for byte in range(256)],
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges],
        )
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._basic_words, self._any_words = map(
            _word_pattern, (0xFFFF, sys.maxunicode)
        )
        # A bound method would create a reference cycle, keeping the cache alive on workers
        # into their next job.
        self._cache = WordCache(partial(_encode_words, self.automaton))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        # Splitting yields alternating segments of regular text and special tokens.
        segments = [self._special.split(text) for text in texts.to_pylist()]
        words = [self._split(segment) for parts in segments for segment in parts[::2]]
        encoded = iter(self._cache.concatenated(words))
        for parts in segments:
            parts[::2] = [next(encoded) for _ in parts[::2]]
            parts[1::2] = [[self.special_tokens[token]] for token in parts[1::2]]
        ids = [np.concatenate(parts, dtype=np.int32) for parts in segments]
        return list_array(np.concatenate(ids), list(map(len, ids)))

    def _split(self, text: str) -> list[str]:
        # Both patterns split BMP text identically, but BMP-only character classes are much faster.
        return (
            self._any_words if NON_BMP_PATTERN.search(text) else self._basic_words
        ).findall(text)


class TokenIdConverter(NamedTuple):
    """A function mapping each token id list to one value, with its Spark type in ``returns``."""

    convert: Callable[[BpeTokenizer, pa.ListArray], pa.Array]
    returns: str


@cache
def load_tokenizer(path: str) -> BpeTokenizer:
    """Load and compile a byte-level BPE ``tokenizers`` file, rejecting other tokenizer types."""
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    if unsupported := _unsupported_settings(config):
        raise ValueError(
            f"{path} is not plain byte-level BPE: see its {', '.join(unsupported)}"
        )

    non_printable_bytes = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    byte_decoder = {
        0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
    }

    def token_to_bytes(token: str) -> bytes:
        return token.translate(byte_decoder).encode("latin-1")

    model = config["model"]
    special_tokens = {
        token["content"]: token["id"] for token in config.get("added_tokens", ())
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return BpeTokenizer(
        {token_to_bytes(token): token_id for token, token_id in model["vocab"].items()},
        [(token_to_bytes(left), token_to_bytes(right)) for left, right in pairs],
        special_tokens,
    )


def encode_texts(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    text_col: str = "text",
    output_col: str = "token_ids",
    derived: Mapping[str, TokenIdConverter] | None = None,
) -> DataFrame:
    """Tokenize ``text_col`` without truncation, adding or replacing ``output_col``.

    Null and empty texts yield no tokens. Special tokens in the text are recognized, but none are
    added. Rows are encoded independently, so duplicates are preserved and empty input stays empty.

    ``derived`` maps extra column names to token id converters, such as `decoded_text`. They run in
    the worker that encodes the batch, since a separate step would need a second worker per task.
    """
    spark = docs.sparkSession
    texts = null_to_empty(text_col)
    if not derived:
        ids = apply_model(spark, tokenizer, BpeTokenizer.encode, texts, "array<int>")
        return docs.withColumn(output_col, ids)

    converters, types = zip(*derived.values())
    fields = [f"_{index}" for index in range(1 + len(derived))]
    schema = ", ".join(
        f"{field} {dtype}" for field, dtype in zip(fields, ["array<int>", *types])
    )

    def encode_and_convert(model: BpeTokenizer, batch: pa.Array) -> pa.StructArray:
        lists = model.encode(batch)
        converted = [convert(model, lists) for convert in converters]
        return pa.StructArray.from_arrays([lists, *converted], fields)

    temp_col = unique_column_name(docs, "_encoded")
    results = apply_model(spark, tokenizer, encode_and_convert, texts, schema)
    columns = {
        name: col(temp_col)[field]
        for name, field in zip([output_col, *derived], fields)
    }
    return docs.withColumn(temp_col, results).withColumns(columns).drop(temp_col)


def decode_ids(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    ids_col: str = "token_ids",
    output_col: str = "text",
) -> DataFrame:
    """Decode the token ids in ``ids_col`` to text, adding or replacing ``output_col``.

    A null list decodes to an empty string. Null and unknown ids are skipped, and special tokens
    are kept. Invalid UTF-8, such as a truncated multi-byte character, is replaced with U+FFFD.
    """
    decoder = decoded_text()
    ids = coalesce(ids_col, array().cast("array<int>"))
    texts = apply_model(
        docs.sparkSession, tokenizer, decoder.convert, ids, decoder.returns
    )
    return docs.withColumn(output_col, texts)


def decoded_text() -> TokenIdConverter:
    """Return a converter that decodes token ids to text, as described in `decode_ids`."""
    return TokenIdConverter(_decode_batch, "string")


def ids_sha256() -> TokenIdConverter:
    """Return a converter that computes the hex SHA-256 of ids serialized as little-endian int32."""
    return TokenIdConverter(_hash_ids, "string")


def _encode_words(
    automaton: TokenAutomaton, words: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    return automaton.encode([word.encode() for word in words])


def _decode_batch(tokenizer: BpeTokenizer, lists: pa.ListArray) -> pa.Array:
    labels = tokenizer.labels
    ids = lists.flatten().fill_null(-1).to_numpy()
    token_bytes = labels.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(labels)))
    ).fill_null(b"")
    text_bytes = pc.binary_join(
        list_array(token_bytes, lists.value_lengths().to_numpy()), b""
    )
    return pa.array(
        [text.decode(errors="replace") for text in text_bytes.to_pylist()], pa.string()
    )


def _hash_ids(_: BpeTokenizer, lists: pa.ListArray) -> pa.Array:
    buffers = (ids.values.to_numpy().astype("<u4") for ids in lists)
    return pa.array([hashlib.sha256(ids).hexdigest() for ids in buffers], pa.string())


@cache
def _word_pattern(last_character: int) -> re.Pattern:
    """Compile `WORD_SPLIT_PATTERN` using the Unicode tables from ``tokenizers``, not Python's."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, last_character + 1)]))

    def build_ranges(char_class: str) -> str:
        matched = normalizers.Replace(Regex(f"[^{char_class}]+"), "").normalize_str(
            characters
        )
        code_points = np.fromiter(map(ord, matched), int)
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)

    classes = {
        name: build_ranges(char_class) for name, char_class in CHARACTER_CLASSES.items()
    }
    return re.compile(WORD_SPLIT_PATTERN.format(**classes))


def _unsupported_settings(config: dict) -> list[str]:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    checks = {
        "model": model.get("type") != "BPE" or any(map(model.get, model_options)),
        "normalizer": config.get("normalizer"),
        "pre_tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        "added_tokens": any(
            token.get(option)
            for token in config.get("added_tokens", ())
            for option in ("single_word", "lstrip", "rstrip")
        ),
    }
    return [name for name, is_unsupported in checks.items() if is_unsupported]
