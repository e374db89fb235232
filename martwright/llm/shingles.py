"""Task-local word shingling: shingle hashes, MinHash signatures and exact intersection sizes."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from martwright.llm.workers import list_array

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Large sets are processed in chunks of this many shingles.
CHUNK_SIZE = 2048


@dataclass(frozen=True)
class Shingling:
    """Builds lowercase shingles of ``words`` words and MinHash signatures of length ``samples``."""

    words: int
    samples: int
    seed: int

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's 64-bit shingle hashes, including duplicates.

        A text with fewer than ``words`` words produces a single shingle.
        """
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.utf8_lower(texts))
        )
        encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices
        ]

        # Zero-pad each text so that shingles do not cross text boundaries.
        bounds = word_lists.offsets.to_numpy()
        padded = np.insert(word_hashes, np.repeat(bounds[1:], self.words), 0)
        hashes = np.zeros(len(padded) - self.words, np.uint64)
        for offset in range(self.words):
            hashes = (hashes ^ hashes >> np.uint64(32)) * ODD_MULTIPLIER
            hashes += padded[offset : offset + len(hashes)]
        starts = bounds[:-1] + np.arange(len(texts)) * self.words
        sizes = np.maximum(np.diff(bounds) - self.words + 1, 1)
        return [hashes[start : start + size] for start, size in zip(starts, sizes)]

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count (``size``) and MinHash signature (``tokens``).

        Element ``i`` is the minimum of the ``i``-th hash function over the shingles, so two texts
        match on it with a probability equal to their Jaccard similarity.
        """
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(1 << 32, size=(self.samples, 1), dtype=np.uint32) | 1
        sets = self.sets(texts)
        min_hashes = np.full(
            (len(sets), self.samples), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), CHUNK_SIZE):
                chunk = shingles[start : start + CHUNK_SIZE].astype(np.uint32)
                np.minimum(signature, (multipliers * chunk).min(axis=1), out=signature)
        tokens = list_array(
            min_hashes.view(np.int32).ravel(), [self.samples] * len(sets)
        )
        return pa.StructArray.from_arrays(
            [list(map(len, sets)), tokens], ["size", "tokens"]
        )


def intersection_sizes(elements: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
    """Return the pairwise intersection sizes of sets stored consecutively in ``elements``.

    The diagonal holds the set sizes. Duplicate elements within a set count once.
    """
    n_sets = len(lengths)
    order = np.argsort(elements, kind="stable")
    set_ids = np.repeat(np.arange(n_sets), lengths)[order]
    elements = elements[order]
    is_first = np.ones(len(elements), bool)
    is_first[1:] = elements[1:] != elements[:-1]
    is_distinct = is_first | (set_ids != np.roll(set_ids, 1))
    set_ids = set_ids[is_distinct]
    is_first = is_first[is_distinct]

    # Only elements that occur in multiple sets get a column in the incidence matrix.
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = set_ids[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersections = np.zeros((n_sets, n_sets))
    for start in range(0, columns.max(initial=-1) + 1, CHUNK_SIZE):
        chunk = slice(*columns.searchsorted([start, start + CHUNK_SIZE]))
        incidence = np.zeros((n_sets, columns[chunk][-1] + 1 - start), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, np.bincount(set_ids, minlength=n_sets))
    return intersections
