"""Reading extracts, loading catalogs, versioned tables and sinks."""

from creditscope.sources.extracts import (
    EXTRACT_COLUMNS,
    EXTRACT_SCHEMA,
    INT_COLUMNS,
    NON_KEY_COLUMNS,
    TEXT_COLUMNS,
    extract_path,
    load_tables,
    read_extract,
    read_table,
)
from creditscope.sources.sinks import snapshot_table, write_csv
from creditscope.sources.versions import current_version, read_current, write_version

__all__ = [
    "EXTRACT_COLUMNS",
    "EXTRACT_SCHEMA",
    "INT_COLUMNS",
    "NON_KEY_COLUMNS",
    "TEXT_COLUMNS",
    "current_version",
    "extract_path",
    "load_tables",
    "read_current",
    "read_extract",
    "read_table",
    "snapshot_table",
    "write_csv",
    "write_version",
]
