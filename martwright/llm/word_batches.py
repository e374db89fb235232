"""Data structures for batch tokenization: a flat word array, a token trie and a result cache."""

from collections.abc import Callable, Mapping, Sequence
from itertools import chain, count, filterfalse, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

SYMBOL_BITS = 21
# Not a valid byte or code point, so no token can span it.
SEPARATOR = 0x110000
# Selects the extra sentinel entry at the end of token-indexed arrays.
NO_TOKEN = -1

CACHE_BYTES = 60 << 20
CACHE_ENTRY_BYTES = 140


class WordBatch(NamedTuple):
    """The bytes or code points of a batch of words, with a `SEPARATOR` on both sides of each."""

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, flat_symbols: np.ndarray, lengths: Sequence[int]) -> "WordBatch":
        """Build a batch from the words' concatenated symbols and their lengths."""
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        separator_offsets = bounds + np.arange(len(bounds))
        symbols = np.insert(flat_symbols.astype(np.int32), bounds, SEPARATOR)
        return cls(symbols, separator_offsets[:-1] + 1, separator_offsets[1:])


class LabelTrie:
    """Trie for longest-match token lookup. `shorter` links each token to the next-longest match."""

    def __init__(self, labels: Mapping[int, Sequence[int]], n_tokens: int):
        self.shorter = np.full(n_tokens + 1, NO_TOKEN, np.int32)
        edges: dict[int, int] = {}
        longest = [NO_TOKEN]
        for token, label in sorted(labels.items(), key=lambda item: len(item[1])):
            node = 0
            for symbol in label:
                parent = node
                node = edges.setdefault(node << SYMBOL_BITS | symbol, len(edges) + 1)
                if node == len(longest):
                    longest.append(longest[parent])
            self.shorter[token], longest[node] = longest[node], token
        self._edges = pd.Index(list(edges))
        self._longest = np.array(longest, np.int32)

    def longest_at(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each offset. ``symbols`` must end in `SEPARATOR`."""
        tokens = np.full(len(symbols), NO_TOKEN, np.int32)
        offsets = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        for depth in count():
            nodes = self._edges.get_indexer(
                nodes << SYMBOL_BITS | symbols[depth:][offsets]
            )
            matching = np.flatnonzero(nodes >= 0)
            if not len(matching):
                return tokens
            offsets = offsets[matching]
            nodes = nodes[matching] + 1
            tokens[offsets] = self._longest[nodes]


class WordCache:
    """Caches a list of integers per word, using up to roughly `CACHE_BYTES` of memory.

    ``compute`` takes the uncached words and returns their concatenated values and per-word lengths.
    """

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self._compute = compute
        self._packed: dict[str, bytes] = {}
        self._bytes = 0

    def concatenated(self, texts: Sequence[Sequence[str]]) -> list[np.ndarray]:
        """Return the concatenated per-word values for each text, given as a sequence of words."""
        if self._bytes > CACHE_BYTES:
            self._packed, self._bytes = {}, 0
        cache = self._packed
        if misses := list(
            dict.fromkeys(filterfalse(cache.__contains__, chain.from_iterable(texts)))
        ):
            values, lengths = self._compute(misses)
            data = values.astype(np.int32).tobytes()
            bounds = [0, *(4 * np.cumsum(lengths)).tolist()]
            cache.update(
                zip(misses, [data[start:end] for start, end in pairwise(bounds)])
            )
            self._bytes += 2 * len(data) + CACHE_ENTRY_BYTES * len(misses)
        return [
            np.frombuffer(b"".join(map(cache.get, words)), np.int32) for words in texts
        ]
