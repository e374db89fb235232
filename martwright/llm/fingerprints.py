"""Multiset fingerprints of a text's paragraphs, built from native Spark SQL expressions.

Each paragraph is hashed to a wide vector of signed 16-bit integers, and the fingerprint is their
lane-wise sum modulo 2^32. This is the lattice hash from Bellare and Micciancio, "A new paradigm for
collision-free hashing" (1997). It is order-independent and supports incremental updates: insert or
delete a paragraph by adding or subtracting its vector, without rehashing the rest of the text.

Vectors of different paragraphs are nearly orthogonal and the sums have enough headroom to avoid
overflow, so the distance between two fingerprints also estimates how many paragraphs differ. Lanes
are expanded from SHA-256 with a non-cryptographic hash, so fingerprints detect accidental changes
but do not protect against forgery.

All functions are column expressions: they need no shuffle and do not affect other rows or columns.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    array_repeat,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sha2,
    shiftleft,
    shiftright,
    split,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from martwright.llm.columns import null_to_empty

NUM_LANES = 128
HASH_BITS = 16
MODULUS = 1 << 32
# Each non-empty line counts as a paragraph.
PARAGRAPH_BREAK = r"[\r\n]+"


def fingerprint(
    text: Column | str, n_lanes: int = NUM_LANES, separator: str = PARAGRAPH_BREAK
) -> Column:
    """Compute the fingerprint of the full text as an array of ``n_lanes`` integers.

    Texts with the same multiset of paragraphs have equal fingerprints. A text that is null or has
    no paragraphs yields all zeros.
    """
    paragraphs = array_remove(split(null_to_empty(text), separator), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def add_paragraph(acc: Column, digest: Column) -> Column:
        return transform(
            acc,
            lambda total, lane: total
            + shiftright(xxhash64(lane, digest), 64 - HASH_BITS),
        )

    zeros = array_repeat(lit(0).cast("bigint"), n_lanes)
    return transform(aggregate(digests, zeros, add_paragraph), _wrap_to_int32)


def combine_fingerprints(left: Column | str, right: Column | str) -> Column:
    """Return the fingerprint of both inputs' paragraphs combined, or null if either is null."""
    return zip_with(left, right, lambda a, b: _wrap_to_int32(a.cast("bigint") + b))


def subtract_fingerprint(base: Column | str, removed: Column | str) -> Column:
    """Subtract the ``removed`` fingerprint from ``base``, returning null if either is null."""
    return zip_with(base, removed, lambda a, b: _wrap_to_int32(a.cast("bigint") - b))


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of paragraphs (0 to 1) that two texts share from their fingerprints.

    Equal fingerprints score 1, including those of empty texts. The error is at most about
    ``1 / sqrt(n_lanes)``. A repeated paragraph is weighted by the square of its count.
    """

    def sum_over_lanes(term_fn: Callable[[Column, Column], Column]) -> Column:
        terms = zip_with(
            left, right, lambda a, b: term_fn(a.cast("double"), b.cast("double"))
        )
        return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

    sq_distance = sum_over_lanes(lambda a, b: (a - b) * (a - b))
    sq_norms = sum_over_lanes(lambda a, b: a * a + b * b)
    return greatest(1 - sq_distance / greatest(sq_norms, lit(1.0)), lit(0.0))


def fingerprint_to_hex(lanes: Column | str) -> Column:
    """Format a fingerprint as a hex string with eight digits per lane."""
    hex_lanes = transform(
        lanes, lambda lane: lpad(F.hex(pmod(lane, lit(MODULUS))), 8, "0")
    )
    return lower(array_join(hex_lanes, ""))


def _wrap_to_int32(total: Column) -> Column:
    """Wrap a sum modulo 2^32 to a signed 32-bit integer."""
    return shiftright(shiftleft(total, 32), 32).cast("int")
