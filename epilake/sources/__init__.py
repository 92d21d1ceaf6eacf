"""Readers: CSV and JSON feeds, file listings, fetched URLs and lake tables."""

from epilake.sources.files import (
    list_files,
    scan_csv_header,
    scan_csv_infer,
    scan_csv_schema,
    scan_json_infer,
    scan_json_schema,
    scan_matching,
    scan_url_csv,
)
from epilake.sources.lake import scan_table, table_exists

__all__ = [
    "list_files",
    "scan_csv_header",
    "scan_csv_infer",
    "scan_csv_schema",
    "scan_json_infer",
    "scan_json_schema",
    "scan_matching",
    "scan_table",
    "scan_url_csv",
    "table_exists",
]
