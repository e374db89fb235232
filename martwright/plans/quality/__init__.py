"""Data quality reports on the warehouse's sources."""

from martwright.plans.quality.entry_faults import (
    check_lookalike_names,
    duplicate_order_lines,
    order_entry_lag,
)
from martwright.plans.quality.load_faults import (
    check_columns,
    check_foreign_keys,
    check_primary_key,
    empty_extract_guard,
)

__all__ = [
    "check_primary_key",
    "check_foreign_keys",
    "check_columns",
    "empty_extract_guard",
    "check_lookalike_names",
    "duplicate_order_lines",
    "order_entry_lag",
]
