"""Readers, writers, fixed code tables and schemas."""

from tablecraft.sources.codes import PAYMENT_CODES, RATE_CODES, VENDOR_CODES, code_table
from tablecraft.sources.files import (
    load_table,
    read_csv,
    read_csv_exact,
    read_csv_typed,
    read_parquet,
    write_csv,
    write_csv_exact,
    write_json,
    write_parquet,
)
from tablecraft.sources.schemas import TRIP_SCHEMA

__all__ = [
    "PAYMENT_CODES",
    "RATE_CODES",
    "TRIP_SCHEMA",
    "VENDOR_CODES",
    "code_table",
    "load_table",
    "read_csv",
    "read_csv_exact",
    "read_csv_typed",
    "read_parquet",
    "write_csv",
    "write_csv_exact",
    "write_json",
    "write_parquet",
]
