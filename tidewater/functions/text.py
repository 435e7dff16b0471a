"""Text functions: tokenizers, control-character trimming, lengths and blank-line tests.

All of them are native Spark expressions (regular expressions run in the JVM), so a word
count is a single whole-stage-generated scan-generate-aggregate pipeline with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three word rules, as Java regular expressions (whole match, group 0):
#   unicode      runs of Unicode letters, Unicode numbers, underscore and apostrophe
#   contraction  a run of ASCII letters, optionally followed by an apostrophe and one
#                lower-case ASCII letter ("I'll" gives "I'l" and "l", "O'Neil's" gives "O" and "Neil's")
#   ascii        runs of ASCII letters and apostrophes (a lone apostrophe is a token)
TOKEN_PATTERNS = {
    "unicode": r"[\p{L}\p{N}_']+",
    "contraction": r"[a-zA-Z]+('[a-z])?",
    "ascii": r"[a-zA-Z']+",
}

# Characters U+0000 through U+0020: what a JVM String.trim removes from both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str, tokenizer: str = "unicode") -> Column:
    """Ordered array of the tokens of ``line``; an empty array when there are none.

    ``tokenizer`` is one of ``TOKEN_PATTERNS`` or a Java regular expression whose whole
    match is a token.
    """
    pattern = TOKEN_PATTERNS.get(tokenizer, tokenizer)
    return F.regexp_extract_all(_col(line), F.lit(pattern), 0)


def trim_control(line: Column | str) -> Column:
    """Remove characters U+0000..U+0020 from both ends; U+00A0 and U+3000 stay."""
    return F.btrim(_col(line), F.lit(CONTROL_AND_SPACE))


def utf8_length(text: Column | str) -> Column:
    """Length in UTF-8 bytes, as a long."""
    return F.octet_length(_col(text)).cast("long")


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units (characters beyond U+FFFF count two), as a long."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("long")


def is_blank_unicode(line: Column | str) -> Column:
    """True when the line is empty or holds only characters with the White_Space property."""
    return _col(line).rlike(r"\A\p{IsWhite_Space}*\z")


def is_blank_trimmed(line: Column | str) -> Column:
    """True when the line is empty after ``trim_control``."""
    return trim_control(line) == F.lit("")


def format_count(word: Column | str, count: Column | str) -> Column:
    """Render a pair as the text line ``word: count``."""
    return F.format_string("%s: %d", _col(word), _col(count))
