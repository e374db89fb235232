"""Cleanup of superseded data folders during long-running jobs, such as streams and backfills."""

import time
from collections.abc import Collection
from datetime import timedelta

from martwright.sources.files import UniqueFolder

# How long superseded folders are retained so that in-flight reads can finish.
GRACE_PERIOD = timedelta(hours=6)


class RunFolderTracker:
    """Tracks the data folders this run published for one table, ignoring those of other runs."""

    def __init__(self) -> None:
        self._superseded_at: dict[UniqueFolder, float | None] = {}

    def add(self, folder: UniqueFolder) -> None:
        """Start tracking a newly published folder."""
        self._superseded_at[folder] = None

    def expire(self, names_in_use: Collection[str]) -> None:
        """Delete the folders that have been unreferenced for at least `GRACE_PERIOD`."""
        now = time.monotonic()
        for folder, superseded_at in list(self._superseded_at.items()):
            if folder.name in names_in_use:
                continue
            if superseded_at is None:
                self._superseded_at[folder] = now
            elif now - superseded_at >= GRACE_PERIOD.total_seconds():
                folder.remove()
                del self._superseded_at[folder]
