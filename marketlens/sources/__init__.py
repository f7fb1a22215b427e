"""Reading and writing the marketplace tables: Parquet folders, CSV exports, catalog, JDBC."""

from marketlens.sources.tables import (
    ROW_ORDER,
    SCHEMAS,
    TABLE_NAMES,
    load_tables,
    read_table,
    with_stored_order,
)
from marketlens.sources.workspace import checkpoint_root, new_run_dir

__all__ = [
    "ROW_ORDER",
    "SCHEMAS",
    "TABLE_NAMES",
    "checkpoint_root",
    "load_tables",
    "new_run_dir",
    "read_table",
    "with_stored_order",
]
