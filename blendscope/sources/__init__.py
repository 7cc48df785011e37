"""Sources: declared schemas and readers of plant exports and workbooks."""

from blendscope.sources.exports import (
    MissingColumnError,
    read_export,
    read_p1_log,
    read_p2_additions,
    read_p2_orders,
    table_path,
)

__all__ = [
    "MissingColumnError",
    "read_export",
    "read_p1_log",
    "read_p2_additions",
    "read_p2_orders",
    "table_path",
]
