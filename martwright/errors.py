"""Exceptions that abort a load before any changes are published."""

from collections.abc import Sequence

from pyspark.sql import Row


class LoadError(Exception):
    """A load was rejected, leaving the published tables unchanged."""


class EmptyExtractError(LoadError):
    """An extract is empty, which indicates a source system problem rather than no activity."""

    # Schedulers and operators rely on this code and message to identify the failure.
    code = 50001
    message = "No records found. Check with source system."

    def __init__(self, extract: str):
        super().__init__(f"Error {self.code} in the {extract} extract: {self.message}")
        self.extract = extract


class AuditError(LoadError):
    """Incoming rows violate table constraints; ``violations`` contains a sample."""

    def __init__(self, violations: Sequence[Row]):
        examples = "; ".join(
            f"{v.rule} {v.detail} ({v.row_count} rows)" for v in violations
        )
        super().__init__(f"Audit failed: {examples}")
        self.violations = list(violations)


class BackdatedLoadError(LoadError):
    """A load predates one already applied to the dimension, so versions would overlap."""


class ConcurrentWriteError(LoadError):
    """Another writer published the table while this one was preparing its change."""
