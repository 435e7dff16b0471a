"""Quality rules by distribution divergence from a text's language.

Each language gets two reference histograms from all its documents: character classes, and common
words. A document is rejected when its own histograms lie too far from them (Jensen-Shannon distance),
or when it is very short or repeats itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.tables import settled
from tidewater.llm.text_statistics import COUNTS, DIGITS, STOPS, SYMBOLS, UPPER, count, map_texts
from tidewater.llm.words import IS_SPACE, Texts, pieces

#: The most frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that for it was with as on are by be this from at or a "
    "der die und das von zu den mit ist für im des auf ein eine sich nicht "
    "de la le et les en un une que dans est pour du qui par sur au pas "
    "el y los las con por del se su lo como más para una es"
).split()
#: Largest distances from a language, and what chance may add: so much over the root of the length.
MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE = 0.2, 0.2
CHANCE_CHARACTERS, CHANCE_WORDS = 0.9, 1.1
#: Shorter texts say too little about their distributions to be judged by them.
MIN_CHARS, MIN_WORDS = 200, 40


def _character_classes() -> np.ndarray:
    """The class of every byte; the bytes of a character beyond ASCII form one class."""
    kind = np.full(256, 0)
    for i, flags in enumerate((UPPER, DIGITS, STOPS, SYMBOLS, IS_SPACE), 1):
        kind[flags] = i
    kind[128:] = 6
    return kind


_CLASS = _character_classes()
_N_CLASSES = 7


def _common_hashes() -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.sort(np.concatenate([t.hashes(*t.spans(), lower=True) for t in pieces(pa.array(sorted(set(COMMON_WORDS))))]))


_COMMON = _common_hashes()


def _histograms(texts: Texts) -> dict[str, np.ndarray]:
    n = len(texts)
    rows = np.repeat(np.arange(n), np.diff(texts.bounds))
    characters = np.bincount(rows * _N_CLASSES + _CLASS[texts.data], minlength=n * _N_CLASSES).reshape(n, -1)
    starts, ends = texts.spans()
    words = texts.hashes(starts, ends, lower=True)
    at = np.minimum(np.searchsorted(_COMMON, words), len(_COMMON) - 1)
    bins = np.where(_COMMON[at] == words, at, len(_COMMON))
    width = len(_COMMON) + 1
    common = np.bincount(texts.rows_of(starts) * width + bins, minlength=n * width).reshape(n, -1)
    return count(texts) | {"characters": characters, "common": common}


_FIELDS = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]
                       + [T.StructField(c, T.ArrayType(T.LongType())) for c in ("characters", "common")])


def _share(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(counts, lambda x: x / F.greatest(total, F.lit(1.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def _pooled(measured: DataFrame, column: str, size: int) -> DataFrame:
    """Shares of each bin over all texts of a language."""
    sums = measured.groupBy("lang").agg(*[F.sum(F.col(column)[i]).alias(f"bin{i}") for i in range(size)])
    return sums.select("lang", _share(F.array(*[F.col(f"bin{i}") for i in range(size)])).alias(column))


def apply_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``doc_id``, counts, both distances, ``base_failed`` and ``kept`` for every row.

    ``base_failed`` marks texts of fewer than ten words and those with over a fifth of their words in
    repeated five-word windows. Null and empty texts fail by that. Documents without a language share
    references of their own. Repeated rows are judged alike. No rows give no rows.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    measured = settled(map_texts(rows, _histograms, _FIELDS, ["doc_id", "lang"]), "histograms")
    references = _pooled(measured, "characters", _N_CLASSES).join(
        _pooled(measured, "common", len(_COMMON) + 1).withColumnRenamed("lang", "other"),
        F.col("lang").eqNullSafe(F.col("other"))).select(
        F.col("lang").alias("named"), F.col("characters").alias("usual_characters"), F.col("common").alias("usual_words"))
    compared = measured.join(references, F.col("lang").eqNullSafe(F.col("named")), "left").select(
        "doc_id", *COUNTS, jensen_shannon(_share(F.col("characters")), F.col("usual_characters")).alias("character_distance"),
        jensen_shannon(_share(F.col("common")), F.col("usual_words")).alias("word_distance"))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    far = (((F.col("n_chars") >= MIN_CHARS) & (
              (F.col("character_distance") > MAX_CHARACTER_DISTANCE + CHANCE_CHARACTERS / F.sqrt("n_chars"))))
           | ((F.col("n_words") >= MIN_WORDS) & (
                (F.col("word_distance") > MAX_WORD_DISTANCE + CHANCE_WORDS / F.sqrt("n_words")))))
    return compared.select("*", base_failed.alias("base_failed"), (~base_failed & ~far).alias("kept"))
