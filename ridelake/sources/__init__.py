"""Readers and writers: Parquet tables, CSV, JSON and file-backed message topics."""

from ridelake.sources.tables import load_table
from ridelake.sources.csv import RIDE_ORDER_SCHEMA, read_csv, write_csv
from ridelake.sources.json import parse_json_column, read_json

__all__ = ["RIDE_ORDER_SCHEMA", "load_table", "parse_json_column", "read_csv", "read_json", "write_csv"]
