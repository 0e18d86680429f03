"""Reusable DataFrame operators: ride ETL, message decoding, version resolution, keyed tables."""
