"""Column expressions. Every function maps Columns to a Column and stays inside the JVM."""
from tidewater.functions.numbers import is_unparsable_number, parse_decimal_text
from tidewater.functions.text import (
    TOKEN_PATTERNS,
    format_count,
    is_blank_trimmed,
    is_blank_unicode,
    tokens,
    trim_control,
    utf8_length,
    utf16_length,
)

__all__ = [
    "TOKEN_PATTERNS",
    "format_count",
    "is_blank_trimmed",
    "is_blank_unicode",
    "is_unparsable_number",
    "parse_decimal_text",
    "tokens",
    "trim_control",
    "utf8_length",
    "utf16_length",
]
