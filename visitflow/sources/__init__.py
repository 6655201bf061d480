"""Table sources: declared schemas, catalog and file readers, JDBC, loaders."""

from visitflow.sources.schemas import (
    ACTION_SCHEMA,
    NORMALIZED_ACTION_SCHEMA,
    TASK_SCHEMA,
    USER_SCHEMA,
    check_schema,
)
from visitflow.sources.tables import load_table, read_actions, read_tasks, read_users

__all__ = [
    "ACTION_SCHEMA",
    "NORMALIZED_ACTION_SCHEMA",
    "TASK_SCHEMA",
    "USER_SCHEMA",
    "check_schema",
    "load_table",
    "read_actions",
    "read_tasks",
    "read_users",
]
