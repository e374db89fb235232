"""Expressions for cleaning, validating and formatting free-text phone numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_replace,
    substring,
    translate,
    trim,
    when,
)

from martwright.functions.text import equals_ignoring_case

USABLE = "usable"

# Phone types that reach the patient directly.
PERSONAL_PHONE_TYPES = ("CELL", "HOME")
# Stripped from raw numbers in this order: separators and extension markers, then the noise word.
NOISE_CHARACTERS = "-() /xX*"
NOISE_WORD = "calls"
PHONE_NUMBER_LENGTH = 10


def clean_phone(phone_col: str) -> Column:
    """Strip `NOISE_CHARACTERS` and `NOISE_WORD`. Dots, tabs and other characters are preserved."""
    return regexp_replace(
        translate(phone_col, NOISE_CHARACTERS, ""), f"(?i){NOISE_WORD}", ""
    )


def phone_validation_status(phone_col: str, phone_type_col: str) -> Column:
    """Return ``usable`` or the first failed check: ``type``, ``blank``, ``letter`` or ``length``.

    The letter check runs before cleaning, because a note such as "no calls" means the number
    should not be called. The cleaned number is checked only for length and may contain non-digits.
    """
    is_personal = equals_ignoring_case(phone_type_col, *PERSONAL_PHONE_TYPES)
    return (
        when(~is_personal.eqNullSafe(True), "type")
        .when(coalesce(trim(phone_col), lit("")) == "", "blank")
        .when(col(phone_col).rlike("[A-Za-z]"), "letter")
        .when(length(clean_phone(phone_col)) != PHONE_NUMBER_LENGTH, "length")
        .otherwise(USABLE)
    )


def format_phone(cleaned_phone: Column | str) -> Column:
    """Format a cleaned phone number as ``XXX-XXX-XXXX``, preserving nulls."""
    hyphen = lit("-")
    return concat(
        substring(cleaned_phone, 1, 3),
        hyphen,
        substring(cleaned_phone, 4, 3),
        hyphen,
        substring(cleaned_phone, 7, 4),
    )
