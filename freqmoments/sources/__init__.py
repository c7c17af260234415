"""Inputs and stored state: CSV exports, parquet tables, stored state."""

from freqmoments.sources.csv import KEY_SCHEMA, csv_key_scan
from freqmoments.sources.store import fresh_folder, keep, latest, work_root
from freqmoments.sources.tables import read_table, table_path

__all__ = [
    "KEY_SCHEMA",
    "csv_key_scan",
    "fresh_folder",
    "keep",
    "latest",
    "read_table",
    "table_path",
    "work_root",
]
