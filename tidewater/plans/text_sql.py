"""DuckDB statements of what the text queries return, over a view named ``text_lines``.

They restate each query's definition independently of Spark (RE2 regular expressions,
explicit character lists) and serve as checks of the Spark jobs.
"""

# Token rules as RE2 patterns (same languages as the Java patterns used by the jobs).
_UNICODE = r"'[\p{L}\p{N}_'']+'"
_CONTRACTION = r"'[a-zA-Z]+(''[a-z])?'"
_ASCII = r"'[a-zA-Z'']+'"
# Trim of U+0000..U+0020 at both ends.
_TRIMMED = r"regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
# Characters with the Unicode White_Space property.
_WHITE_SPACE = r"'[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'"


def _utf16(expr: str) -> str:
    return f"(length({expr}) + length(regexp_replace({expr}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


WORD_COUNT_UNICODE_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(value, {_UNICODE})) AS word FROM text_lines)
GROUP BY word
"""

WORD_COUNT_CONTRACTION_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(value, {_CONTRACTION})) AS word FROM text_lines)
GROUP BY word
"""

WORD_COUNT_ASCII_CLEAN_SQL = f"""
WITH kept AS (SELECT {_TRIMMED} AS value FROM text_lines)
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(value, {_ASCII})) AS word FROM kept WHERE value <> '')
GROUP BY word
"""

WORD_COUNT_BY_FILE_SQL = f"""
SELECT file_name, word, count(*) AS count
FROM (SELECT file_name, unnest(regexp_extract_all(value, {_UNICODE})) AS word FROM text_lines)
GROUP BY file_name, word
"""

LINE_TOKENS_UNICODE_SQL = f"SELECT line_id, regexp_extract_all(value, {_UNICODE}) AS tokens FROM text_lines"
LINE_TOKENS_CONTRACTION_SQL = f"SELECT line_id, regexp_extract_all(value, {_CONTRACTION}) AS tokens FROM text_lines"
LINE_TOKENS_ASCII_SQL = f"SELECT line_id, regexp_extract_all(value, {_ASCII}) AS tokens FROM text_lines"

TOKEN_OCCURRENCES_SQL = f"""
WITH t AS (SELECT line_id, regexp_extract_all(value, {_UNICODE}) AS toks FROM text_lines)
SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS word FROM t
"""

CLEAN_LINES_SQL = f"""
SELECT line_id, file_name, line_no, trimmed AS value
FROM (SELECT line_id, file_name, line_no, {_TRIMMED} AS trimmed FROM text_lines)
WHERE trimmed <> ''
"""

LINE_PROFILE_SQL = f"""
SELECT line_id, trimmed,
       CAST(strlen(value) AS BIGINT) AS byte_length,
       CAST({_utf16('trimmed')} AS BIGINT) AS utf16_length,
       regexp_full_match(value, {_WHITE_SPACE}) AS blank_unicode,
       trimmed = '' AS blank_trimmed
FROM (SELECT line_id, value, {_TRIMMED} AS trimmed FROM text_lines)
"""

LINE_LENGTH_STATS_RAW_BYTES_SQL = """
SELECT count(*) AS lines, CAST(min(n) AS BIGINT) AS min_length, CAST(max(n) AS BIGINT) AS max_length,
       CAST(sum(n) AS BIGINT) AS sum_length, avg(n) AS mean_length
FROM (SELECT strlen(value) AS n FROM text_lines)
"""

LINE_LENGTH_STATS_TRIMMED_UTF16_SQL = f"""
SELECT count(*) AS lines, CAST(min(n) AS BIGINT) AS min_length, CAST(max(n) AS BIGINT) AS max_length,
       CAST(sum(n) AS BIGINT) AS sum_length, avg(n) AS mean_length
FROM (SELECT {_utf16('trimmed')} AS n FROM (SELECT {_TRIMMED} AS trimmed FROM text_lines))
"""

BLANK_LINE_COUNTS_SQL = f"""
SELECT count(*) AS lines,
       count(*) FILTER (WHERE regexp_full_match(value, {_WHITE_SPACE})) AS empty_unicode,
       count(*) FILTER (WHERE NOT regexp_full_match(value, {_WHITE_SPACE})) AS nonempty_unicode,
       count(*) FILTER (WHERE {_TRIMMED} = '') AS empty_trimmed,
       count(*) FILTER (WHERE {_TRIMMED} <> '') AS nonempty_trimmed
FROM text_lines
"""

SMALL_WORD_COUNT_SQL = f"""
SELECT CAST(9 AS INTEGER) AS threshold, count(*) AS tokens,
       count(*) FILTER (WHERE length(word) < 9) AS small_words
FROM (SELECT unnest(regexp_extract_all(value, {_CONTRACTION})) AS word FROM text_lines)
"""

TOP_WORDS_SQL = f"""
WITH counts AS (
  SELECT word, count(*) AS count
  FROM (SELECT unnest(regexp_extract_all(value, {_UNICODE})) AS word FROM text_lines)
  GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word ASC LIMIT 100
"""

LINE_STATS_BY_FILE_SQL = f"""
SELECT file_name, count(*) AS lines, CAST(min(strlen(value)) AS BIGINT) AS min_length,
       CAST(max(strlen(value)) AS BIGINT) AS max_length, CAST(sum(strlen(value)) AS BIGINT) AS sum_length,
       count(*) FILTER (WHERE regexp_full_match(value, {_WHITE_SPACE})) AS blank_unicode,
       count(*) FILTER (WHERE {_TRIMMED} = '') AS blank_trimmed
FROM text_lines GROUP BY file_name
"""
