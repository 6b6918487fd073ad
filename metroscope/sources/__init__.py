"""Readers and writers for the raw tables and the job outputs."""

from metroscope.sources.tables import TABLE_SCHEMAS, read_table, read_wide_prices
from metroscope.sources.files import csv_scan, csv_sink, select_present, store, trim_headers, write_table

__all__ = ["TABLE_SCHEMAS", "csv_scan", "csv_sink", "read_table", "read_wide_prices", "select_present", "store",
           "trim_headers", "write_table"]
