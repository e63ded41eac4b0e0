"""Readers and writers for the usage tables."""

from loadline.sources.clean_csv import read_clean_csv, write_clean_csv
from loadline.sources.tables import (
    read_raw_usage,
    read_usage_feed,
    read_usage_typed,
    table_path,
)

__all__ = [
    "read_clean_csv",
    "read_raw_usage",
    "read_usage_feed",
    "read_usage_typed",
    "table_path",
    "write_clean_csv",
]
