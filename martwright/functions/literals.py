"""Array literal expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, split


def array_literal(values: Sequence[object], element_type: str) -> Column:
    """Build an array of numbers or dates, sent to Spark as one literal, not one per element."""
    elements = split(lit(",".join(map(str, values))), ",") if values else array()
    return elements.cast(f"array<{element_type}>")
