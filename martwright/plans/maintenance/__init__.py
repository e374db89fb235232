"""Table maintenance jobs."""

from martwright.plans.maintenance.housekeeping import (
    compact_table,
    published_rows,
    unused_folders,
)
from martwright.plans.maintenance.table_changes import (
    assign_surrogate_keys,
    insert_select,
    publish_snapshot,
    update_from_join,
    upsert_by_key,
)

__all__ = [
    "insert_select",
    "upsert_by_key",
    "update_from_join",
    "publish_snapshot",
    "assign_surrogate_keys",
    "published_rows",
    "compact_table",
    "unused_folders",
]
