"""Sources and sinks: declared-schema scans, CSV, table sinks and stored
tables that jobs merge into."""

from haulpath.sources.files import publish_view, read_csv, replace_table, reset_staging
from haulpath.sources.schemas import FISCAL_KEYS, SCHEMAS
from haulpath.sources.stored import StoredTable, new_table_root, read_stored, shared_root
from haulpath.sources.tables import FreightTables, read_table, table_path

__all__ = [
    "FISCAL_KEYS",
    "FreightTables",
    "SCHEMAS",
    "StoredTable",
    "new_table_root",
    "publish_view",
    "read_csv",
    "read_stored",
    "read_table",
    "replace_table",
    "reset_staging",
    "shared_root",
    "table_path",
]
