"""Counts over whole texts, made for a batch at a time in numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidewater.llm.words import Texts, mix, pieces

WINDOW_WORDS = 5


def byte_class(characters: str) -> np.ndarray:
    """Which bytes are one of some ASCII characters."""
    flags = np.zeros(256, bool)
    flags[list(characters.encode("ascii"))] = True
    return flags


SYMBOLS = byte_class("#*$%&|<>")
UPPER = byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = byte_class("0123456789")
STOPS = byte_class(".,;:!?'\"()-")
CHARACTER_STARTS = np.array([b & 0xC0 != 0x80 for b in range(256)])
COUNTS = ("n_chars", "n_words", "word_chars", "n_symbols", "n_upper", "n_digits", "n_stops", "n_distinct_words",
          "n_doubled_words", "n_lines", "n_dup_lines", "n_repeat_words")


def _distinct(rows: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct hashes in each row."""
    _, first = np.unique(mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    return np.bincount(rows[first], minlength=n)


def _in_repeated_windows(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which words lie in a ``WINDOW_WORDS``-word window that its row has twice or more."""
    covered = np.zeros(len(words) + 1, np.int64)
    n = len(words) - WINDOW_WORDS + 1
    if n > 0:
        window = rows[:n].astype(np.uint64)
        for k in range(WINDOW_WORDS):
            window = mix(window * np.uint64(3) + words[k:n + k])
        inside = np.flatnonzero(rows[:n] == rows[WINDOW_WORDS - 1:])
        order = inside[np.argsort(window[inside])]
        equal = np.zeros(len(order) + 1, bool)
        equal[1:-1] = window[order[1:]] == window[order[:-1]]
        again = order[equal[1:] | equal[:-1]]
        covered[again] += 1
        np.subtract.at(covered, again + WINDOW_WORDS, 1)
    return np.cumsum(covered[:-1]) > 0


def count(texts: Texts) -> dict[str, np.ndarray]:
    """Every one of ``COUNTS`` for each text; a line counts if it has a word."""
    n, data = len(texts), texts.data
    starts, ends = texts.spans()
    rows = texts.rows_of(starts)
    words = texts.hashes(starts, ends, lower=False)
    begins = CHARACTER_STARTS[data]
    sums = np.zeros(len(data) + 1, np.int64)
    np.cumsum(begins, out=sums[1:])
    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([breaks, texts.bounds[1:]]))
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_rows = texts.rows_of(line_starts)
    n_lines = np.bincount(line_rows, minlength=n)
    doubled = np.flatnonzero((words[1:] == words[:-1]) & (rows[1:] == rows[:-1]))
    return {
        "n_chars": texts.per_text(begins),
        "n_words": np.bincount(rows, minlength=n),
        "word_chars": np.bincount(rows, weights=sums[ends] - sums[starts], minlength=n).astype(np.int64),
        "n_symbols": texts.per_text(SYMBOLS[data]),
        "n_upper": texts.per_text(UPPER[data]),
        "n_digits": texts.per_text(DIGITS[data]),
        "n_stops": texts.per_text(STOPS[data]),
        "n_distinct_words": _distinct(rows, words, n),
        "n_doubled_words": np.bincount(rows[doubled], minlength=n),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - _distinct(line_rows, texts.hashes(line_starts, line_ends, lower=False), n),
        "n_repeat_words": np.bincount(rows[_in_repeated_windows(rows, words)], minlength=n),
    }


def map_texts(docs: DataFrame, measure: Callable[[Texts], dict[str, np.ndarray]], fields: T.StructType,
              keep: Sequence[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` beside the ``fields`` that ``measure`` gives for each text.

    A field replaces a kept column of its name. A null text is measured as an empty one.
    """
    added = {f.name.lower() for f in fields}
    kept = [c for c in keep if c.lower() not in added]
    names, types = [f.name for f in fields], [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch.column(0)):
                with np.errstate(over="ignore"):
                    found = measure(texts)
                rest = [batch.column(i + 1).slice(texts.first_row, len(texts)) for i in range(len(kept))]
                new = [pa.array(list(found[n]) if pa.types.is_list(t) else found[n], t) for n, t in zip(names, types)]
                yield pa.RecordBatch.from_arrays(rest + new, kept + names)

    schema = T.StructType([docs.schema[c] for c in kept] + list(fields))
    # The text goes first, under its own position, so kept columns may include it as well.
    return docs.select(docs[text].alias("measured text"), *kept).mapInArrow(run, schema)


def with_counts(docs: DataFrame, keep: Sequence[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and all ``COUNTS`` of each text, as longs."""
    return map_texts(docs, count, T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]), keep, text)
