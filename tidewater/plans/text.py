"""Text jobs: word counts under three tokenizers, line profiles and line metrics.

A word count is scan -> tokenize (native regex) -> explode -> partial count -> shuffle by
word -> final count. Frequent words ("the") are combined in the map tasks, so a skewed
word distribution shuffles one partial row per word per task.

Metrics are plain aggregates, so a retried task never counts twice.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import (
    format_count,
    is_blank_trimmed,
    is_blank_unicode,
    tokens,
    trim_control,
    utf8_length,
    utf16_length,
)
from tidewater.operators.custom import explode_with, flat_map_values, table_function
from tidewater.sources.files import read_table, read_text_lines, write_text

SMALL_WORD_LENGTH = 9


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text_lines table: line_id, file_name, line_no, value."""
    return read_table(spark, tables_dir, "text_lines")


# ---------------------------------------------------------------------------------------
# Building blocks
# ---------------------------------------------------------------------------------------

def clean(lines: DataFrame, column: str = "value") -> DataFrame:
    """Trim U+0000..U+0020 from both ends of each line and drop lines that become empty."""
    trimmed = lines.withColumn(column, trim_control(column))
    return trimmed.filter(F.col(column) != F.lit(""))


def words(lines: DataFrame, tokenizer: str = "unicode", column: str = "value",
          keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence, in column ``word`` (plus any ``keep`` columns)."""
    return lines.select(*(keep or []), F.explode(tokens(column, tokenizer)).alias("word"))


def word_counts(lines: DataFrame, tokenizer: str = "unicode", column: str = "value",
                by: list[str] | None = None) -> DataFrame:
    """Occurrences of each distinct token (per ``by`` group when given)."""
    keys = list(by or [])
    return (words(lines, tokenizer, column, keys)
            .groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count")))


def length_stats(lengths: DataFrame, column: str = "length") -> DataFrame:
    """One row: lines, min_length, max_length, sum_length, mean_length."""
    return lengths.agg(*length_stat_columns(F.col(column)))


def length_stat_columns(length):
    return [
        F.count(F.lit(1)).alias("lines"),
        F.min(length).cast("long").alias("min_length"),
        F.max(length).cast("long").alias("max_length"),
        F.sum(length).cast("long").alias("sum_length"),
        F.avg(length).cast("double").alias("mean_length"),
    ]


def blank_count_columns(value):
    blank_u = is_blank_unicode(value)
    blank_t = is_blank_trimmed(value)
    return [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank_u).alias("empty_unicode"),
        F.count_if(~blank_u).alias("nonempty_unicode"),
        F.count_if(blank_t).alias("empty_trimmed"),
        F.count_if(~blank_t).alias("nonempty_trimmed"),
    ]


def small_word_columns(word, threshold: int):
    return [
        F.count(word).alias("tokens"),
        F.count_if(F.length(word) < threshold).alias("small_words"),
    ]


# ---------------------------------------------------------------------------------------
# Named queries over the text_lines table
# ---------------------------------------------------------------------------------------

def word_count_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of runs of Unicode letters, numbers, underscores and apostrophes."""
    return word_counts(read_lines(spark, tables_dir), "unicode")


def word_count_contraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of ASCII words with an optional one-letter contraction suffix."""
    return word_counts(read_lines(spark, tables_dir), "contraction")


def word_count_ascii_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of runs of ASCII letters and apostrophes over trimmed, non-empty lines."""
    return word_counts(clean(read_lines(spark, tables_dir)), "ascii")


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unicode word counts per text file."""
    return word_counts(read_lines(spark, tables_dir), "unicode", by=["file_name"])


def _line_tokens(spark: SparkSession, tables_dir: str, tokenizer: str) -> DataFrame:
    return read_lines(spark, tables_dir).select("line_id", tokens("value", tokenizer).alias("tokens"))


def line_tokens_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's ordered list of Unicode word tokens."""
    return _line_tokens(spark, tables_dir, "unicode")


def line_tokens_contraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's ordered list of ASCII words with optional contraction suffix."""
    return _line_tokens(spark, tables_dir, "contraction")


def line_tokens_ascii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's ordered list of runs of ASCII letters and apostrophes."""
    return _line_tokens(spark, tables_dir, "ascii")


def token_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per Unicode token occurrence with its line and 0-based position."""
    lines = read_lines(spark, tables_dir)
    return lines.select("line_id", F.posexplode(tokens("value", "unicode")).alias("position", "word")) \
        .select("line_id", F.col("position").cast("int").alias("position"), "word")


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines trimmed of U+0000..U+0020 at both ends, keeping only non-empty ones."""
    return clean(read_lines(spark, tables_dir)).select("line_id", "file_name", "line_no", "value")


def line_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: trimmed text, raw UTF-8 length, trimmed UTF-16 length and both blank tests."""
    lines = read_lines(spark, tables_dir)
    trimmed = trim_control("value")
    return lines.select(
        "line_id",
        trimmed.alias("trimmed"),
        utf8_length("value").alias("byte_length"),
        utf16_length(trimmed).alias("utf16_length"),
        is_blank_unicode("value").alias("blank_unicode"),
        (trimmed == F.lit("")).alias("blank_trimmed"),
    )


def line_length_stats_raw_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of raw line lengths in UTF-8 bytes, blank lines included."""
    return read_lines(spark, tables_dir).agg(*length_stat_columns(utf8_length("value")))


def line_length_stats_trimmed_utf16(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of trimmed line lengths in UTF-16 code units, blank lines included."""
    return read_lines(spark, tables_dir).agg(*length_stat_columns(utf16_length(trim_control("value"))))


def line_stats_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text file: line count, raw UTF-8 length range and total, and blank lines under both rules."""
    lines = read_lines(spark, tables_dir)
    length = utf8_length("value")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(length).alias("min_length"), F.max(length).alias("max_length"),
        F.sum(length).cast("long").alias("sum_length"),
        F.count_if(is_blank_unicode("value")).alias("blank_unicode"),
        F.count_if(is_blank_trimmed("value")).alias("blank_trimmed"))


def blank_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty and non-empty line counts under the White_Space rule and the trimming rule."""
    return read_lines(spark, tables_dir).agg(*blank_count_columns(F.col("value")))


def small_word_count(spark: SparkSession, tables_dir: str, threshold: int = SMALL_WORD_LENGTH) -> DataFrame:
    """Contraction-token occurrences, and those shorter than ``threshold``."""
    occurrences = words(read_lines(spark, tables_dir), "contraction")
    return occurrences.agg(*small_word_columns(F.col("word"), threshold)).select(
        F.lit(threshold).cast("int").alias("threshold"), "tokens", "small_words")


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent Unicode tokens, ranked by count then word.

    The ordered limit runs as a per-task top-k followed by a merge of ``k`` rows per task;
    the rank is numbered over those ``k`` rows only.
    """
    counts = word_counts(read_lines(spark, tables_dir), "unicode")
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "word", "count")


def distinct_words_approx(spark: SparkSession, tables_dir: str, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct Unicode tokens."""
    occurrences = words(read_lines(spark, tables_dir), "unicode")
    return occurrences.agg(F.approx_count_distinct("word", relative_error).cast("long").alias("distinct_words"))


QUANTILES = (0.5, 0.9, 0.99)


def line_length_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of raw UTF-8 line length.

    ``percentile_approx`` returns lengths that occur in the data with rank error at most
    ``1/accuracy`` of the line count; its sketch is merged across tasks, so no task sees
    more than its own lines.
    """
    lines = read_lines(spark, tables_dir)
    qs = list(QUANTILES)
    est = lines.agg(F.percentile_approx(utf8_length("value"), qs, accuracy).alias("lengths"))
    return est.select(F.posexplode("lengths").alias("i", "length")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).cast("double").alias("q"),
        F.col("length").cast("long").alias("length"))


# ---------------------------------------------------------------------------------------
# User tokenizer as a table function
# ---------------------------------------------------------------------------------------

CONTRACTION_WORD = re.compile(r"[a-zA-Z]+(?:'[a-z])?")


def contraction_words(line: str | None, small_word_length: int = SMALL_WORD_LENGTH):
    """User tokenizer: the contraction-rule words of one line, each flagged when small.

    Yields ``(word, small)``; ``small`` is true for words shorter than the small-word
    length. The small-word total is an aggregate over the emitted rows, so it is exact
    whatever the task split or retries.
    """
    if line is None:
        return
    for match in CONTRACTION_WORD.finditer(line):
        word = match.group(0)
        yield word, len(word) < small_word_length


class ContractionWords:
    """The same tokenizer as a Spark table function (``eval`` yields the rows)."""

    def eval(self, line: str, small_word_length: int = SMALL_WORD_LENGTH):
        yield from contraction_words(line, small_word_length)


def user_tokenized_words(lines: DataFrame, tokenizer=contraction_words, column: str = "value") -> DataFrame:
    """Apply a user tokenizer (a function of one line yielding (word, small) rows) to every line."""
    return flat_map_values(lines, column, tokenizer, "word string, small boolean")


def table_function_words(lines: DataFrame, udtf=None, column: str = "value") -> DataFrame:
    """The same expansion through a Spark table function joined laterally to the lines."""
    fn = udtf or table_function(ContractionWords, "word string, small boolean")
    return explode_with(lines.select(column), fn, column).select("word", "small")


def word_count_user_tokenizer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts where a user table function does the tokenizing (contraction rule)."""
    emitted = user_tokenized_words(read_lines(spark, tables_dir))
    return emitted.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def file_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words most characteristic of each file: frequent in it, rare among the other files.

    A word scores its count times the logarithm of all files over those that hold it.
    """
    lines = read_lines(spark, tables_dir)
    counts = words(lines, keep=["file_name"]).groupBy("file_name", F.lower("word").alias("word")).agg(
        F.count("*").alias("count"))
    holders = counts.groupBy("word").agg(F.count("*").alias("holders"))
    files = lines.agg(F.count_distinct("file_name")).scalar()
    scored = counts.join(holders, "word").select(
        "file_name", "word", "count", F.round(F.col("count") * F.ln(files / F.col("holders")), 6).alias("score"))
    rank = F.row_number().over(Window.partitionBy("file_name").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).filter(F.col("rank") <= k).select("file_name", "rank", "word", "count", "score")


def word_collocations(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """Neighbouring words of a line, lower-cased, that occur together at least ``min_count`` times.

    ``lift`` is how many times more often they do than if words followed each other at random.
    """
    found = F.transform(tokens("value", "unicode"), F.lower)
    pairs = F.arrays_zip(F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0))).alias("first_word"),
                         F.slice(found, 2, F.greatest(F.size(found) - 1, F.lit(0))).alias("second_word"))
    counts = read_lines(spark, tables_dir).select(F.inline(pairs)).groupBy("first_word", "second_word").agg(
        F.count("*").alias("count"))
    firsts = counts.groupBy("first_word").agg(F.sum("count").alias("a"))
    seconds = counts.groupBy("second_word").agg(F.sum("count").alias("b"))
    every = counts.agg(F.sum("count")).scalar()
    return counts.filter(F.col("count") >= min_count).join(firsts, "first_word").join(seconds, "second_word").select(
        "first_word", "second_word", "count", (F.col("count") / F.col("a") * every / F.col("b")).alias("lift"))


def user_tokenizer_small_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the small-word total reported by the user tokenizer."""
    emitted = user_tokenized_words(read_lines(spark, tables_dir))
    return emitted.agg(F.count_if("small").alias("small_words"))


# ---------------------------------------------------------------------------------------
# File jobs: text files in, 'word: count' lines out, and metrics
# ---------------------------------------------------------------------------------------

@dataclass
class WordCountRun:
    output_path: str
    metrics: dict


# What a word count says about the lines it read: aggregates over a column of lines, null elsewhere.
LINE_METRICS = {
    "lines": (F.count, F.col),
    "min_bytes": (F.min, utf8_length), "max_bytes": (F.max, utf8_length), "sum_bytes": (F.sum, utf8_length),
    "min_trimmed_utf16": (F.min, lambda c: utf16_length(trim_control(c))),
    "max_trimmed_utf16": (F.max, lambda c: utf16_length(trim_control(c))),
    "sum_trimmed_utf16": (F.sum, lambda c: utf16_length(trim_control(c))),
    "empty_unicode": (F.count_if, is_blank_unicode), "nonempty_unicode": (F.count_if, lambda c: ~is_blank_unicode(c)),
    "empty_trimmed": (F.count_if, is_blank_trimmed), "nonempty_trimmed": (F.count_if, lambda c: ~is_blank_trimmed(c)),
}


def lines_and_words(lines: DataFrame, tokenizer, clean_lines_first: bool = False,
                    small_word_length: int = SMALL_WORD_LENGTH) -> DataFrame:
    """Each line once (``line``) and each of its words (``word``, ``small``), in one pass over the lines."""
    if callable(tokenizer):
        if "small_word_length" in signature(tokenizer).parameters:
            tokenizer = partial(tokenizer, small_word_length=small_word_length)

        def expand(line: str | None, control: str = "".join(map(chr, range(33)))):
            yield None, None, line
            kept = line.strip(control) if clean_lines_first and line is not None else line
            if kept or not clean_lines_first:
                yield from ((*row, None) for row in tokenizer(kept))

        return flat_map_values(lines, "value", expand, "word string, small boolean, line string")
    found = tokens(trim_control("value") if clean_lines_first else "value", tokenizer)
    none = F.lit(None).cast("string")
    rows = F.concat(F.array(F.struct(none.alias("word"), F.col("value").alias("line"))),
                    F.transform(found, lambda w: F.struct(w.alias("word"), none.alias("line"))))
    return lines.select(F.inline(rows)).withColumn("small", F.length("word") < small_word_length)


def run_word_count(spark: SparkSession, input_pattern: str, output_path: str,
                   tokenizer="unicode", clean_lines_first: bool = False, small_word_length: int = SMALL_WORD_LENGTH,
                   shards: int | None = None, crlf: bool = False) -> WordCountRun:
    """Count words in text files and write one ``word: count`` line per distinct word.

    ``tokenizer`` is a rule name (``unicode``, ``contraction``, ``ascii``), a Java regular
    expression, or a user function of one line yielding ``(word, small)`` rows (such as
    ``contraction_words``); for a user function the small-word total counts the rows it
    flags, and one with a parameter ``small_word_length`` is given that length. Lines are read with
    blank lines kept; with ``crlf``, a carriage return before the line break belongs to the break.
    ``clean_lines_first`` trims U+0000..U+0020 and drops empty lines before tokenizing (the metrics
    are taken before the drop). The returned metrics hold the raw UTF-8 and trimmed UTF-16 length
    distributions, the blank-line counts under both rules, and the token and small-word totals.

    The files are read once. Lines are totalled along with the words, as one more group, and the
    metrics are observed on the totals while these are written. A task that runs again, or a lost
    executor, doesn't change them.
    """
    lines = read_text_lines(spark, input_pattern)
    if crlf:
        lines = lines.select(F.regexp_replace("value", r"\r\z", "").alias("value"))
    rows = lines_and_words(lines, tokenizer, clean_lines_first, small_word_length)
    totals = rows.groupBy("word").agg(F.count("word").alias("count"), F.count_if("small").alias("small_words"),
                                      *[total(of("line")).alias(name) for name, (total, of) in LINE_METRICS.items()])
    if shards is not None:
        totals = totals.repartition(shards)
    seen = Observation("word count")
    # The lines' group alone has values other than null and zero in these columns.
    watched = totals.observe(seen, F.sum("count").alias("tokens"), F.sum("small_words").alias("small_words"),
                             *[(F.min if name.startswith("min") else F.max)(name).alias(name) for name in LINE_METRICS])
    write_text(format_count("word", "count"), output_path, source=watched.filter("word is not null"))
    metrics = {name: value if value is not None or name[:3] in ("min", "max", "sum") else 0 for name, value in seen.get.items()}
    n = metrics["lines"]
    metrics["mean_bytes"] = (metrics["sum_bytes"] / n) if n else None
    metrics["mean_trimmed_utf16"] = (metrics["sum_trimmed_utf16"] / n) if n else None
    metrics["small_word_length"] = small_word_length
    return WordCountRun(output_path, metrics)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``word: count`` lines back into (word, count)."""
    line = r"^(.*): (-?\d+)$"
    lines = read_text_lines(spark, path).filter(F.col("value").rlike(line))
    return lines.select(F.regexp_extract("value", line, 1).alias("word"),
                        F.regexp_extract("value", line, 2).cast("long").alias("count"))
