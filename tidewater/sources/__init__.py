"""Readers, writers and literal tables."""

from tidewater.sources.files import (
    read_csv_by_header,
    read_parquet,
    read_table,
    read_text_lines,
    write_csv,
    write_parquet,
    write_text,
)
from tidewater.sources.literal import integer_sequence, literal_table, rows_as_json, show_rows

__all__ = [
    "integer_sequence",
    "literal_table",
    "read_csv_by_header",
    "read_parquet",
    "read_table",
    "read_text_lines",
    "rows_as_json",
    "show_rows",
    "write_csv",
    "write_parquet",
    "write_text",
]
