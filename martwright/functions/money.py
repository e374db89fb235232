"""Order line totals, computed with exact decimal arithmetic.

The expressions read ``quantity``, ``unit_price`` and ``tax_rate`` (a percentage), and return null
if a required input is null. Under Spark's default ANSI mode, an overflow fails the job.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"


def exact_amount() -> Column:
    """Return quantity times unit price, in a type wide enough to avoid overflow."""
    return col("quantity") * col("unit_price")


def total_before_tax() -> Column:
    """Return `exact_amount` cast to the decimal type used in fact tables."""
    return exact_amount().cast(MONEY)


def total_after_tax() -> Column:
    """Return the total with tax, rounded half away from zero to six places and then to cents.

    The double rounding matches SQL decimal arithmetic and can affect the result: 499.96 at 0.001%
    gives 499.97. Computing in cents keeps the product exact until it is explicitly rounded.
    """
    cents = total_before_tax() * (col("tax_rate") + 100)
    return (F.round(F.round(cents, 4), 0) * Decimal("0.01")).cast(MONEY)


def line_totals() -> dict[str, Column]:
    """Return both totals keyed by column name, for use with `DataFrame.withColumns`."""
    return {
        "total_before_tax": total_before_tax(),
        "total_after_tax": total_after_tax(),
    }
