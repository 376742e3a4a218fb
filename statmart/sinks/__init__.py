"""Sinks: verified, all-or-nothing table replacement."""

from statmart.sinks.tables import (
    WriteVerificationError,
    is_published,
    read_published,
    replace_partitions,
    replace_table,
    table_root,
    write_verified,
)

__all__ = [
    "WriteVerificationError",
    "is_published",
    "read_published",
    "replace_partitions",
    "replace_table",
    "table_root",
    "write_verified",
]
