"""String matching that is case-insensitive for ASCII letters only.

Search strings are always matched literally: quotes, ``%`` and ``_`` have no special meaning.
"""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import col, translate


def contains_ignoring_case(column: str, substring: str) -> Column:
    """Check whether the value contains ``substring``."""
    return col(column).rlike(f"(?i){re.escape(substring)}")


def equals_ignoring_case(column: str, *choices: str) -> Column:
    """Check whether the entire untrimmed value matches one of ``choices``."""
    return col(column).rlike(rf"(?i)\A(?:{'|'.join(map(re.escape, choices))})\z")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
