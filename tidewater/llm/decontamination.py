"""Finding benchmark passages in training texts by spaced-seed hashing.

A seed hashes the words at some offsets of a short window and ignores the others, so a changed word
only breaks the seeds that look at it. Seeds that training texts share with a benchmark are hits. The
words around a hit are then compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import HashFilter, as_record, from_record

#: Offsets that each mask looks at within a window of ``SPAN`` words, and the lengths of the items it is for.
#: Whichever words of an item may differ, one of its masks misses them all.
MASKS = (
    ((0,), 1, 1), ((0, 1), 2, 2), ((0, 1, 2), 3, 3), ((0, 1, 2, 3), 4, 4), ((0, 1, 2), 5, 12), ((0, 1, 4), 5, 5),
    ((0, 1, 2, 3, 4), 13, None), ((0, 1, 3, 7, 8), 13, None), ((0, 3, 4, 7, 9), 13, None),
)
SPAN = 10
#: Words compared in one stretch, and words looked at on either side of a hit.
WINDOW, NEAR = 13, 12
#: Words that a hit is compared by, and positions that are looked at together.
AROUND, STRETCH = SPAN + 2 * NEAR, 256


def normalized_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits, so case and punctuation don't hide a passage."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _stretches(texts: DataFrame) -> DataFrame:
    """``words`` cut into stretches of ``STRETCH`` positions, so that no hit carries its whole text along.

    Each has the words that a hit at its first or last position is compared with; they are null beyond the text.
    """
    others, beyond = [c for c in texts.columns if c != "words"], F.lit(None).cast("string")
    padded = texts.select(*others, F.size("words").alias("n"), F.concat(
        F.array_repeat(beyond, NEAR), "words", F.array_repeat(beyond, AROUND - NEAR - 1)).alias("padded"))
    return padded.select(*others, "n", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("n"), F.lit(STRETCH)),
        lambda first: F.slice("padded", first, STRETCH + AROUND - 1))).alias("words"))


def _seeds(texts: DataFrame, lengths: set[int], own_length: bool = False) -> DataFrame:
    """One row per word position of ``words`` and mask that fits there, with the ``seed`` hash.

    Only masks for items of the ``lengths`` given are used, and with ``own_length`` only those for the row's own.
    """
    at, n = _stretches(texts).select("*", F.explode(F.sequence(F.lit(0), F.size("words") - AROUND)).alias("at")), F.col("n")
    hashes = []
    for i, (mask, least, most) in enumerate(MASKS):
        if any(least <= length <= (most or length) for length in lengths):
            seen = [F.get("words", F.col("at") + NEAR + k) for k in mask]
            fits = seen[-1].isNotNull()
            if own_length:
                fits &= n.between(least, most) if most else n >= least
            hashes.append(F.when(fits, F.xxhash64(F.lit(i), *seen)))
    return at.select("*", F.explode(F.array(*hashes)).alias("seed")).filter("seed is not null")


def _around() -> Column:
    """The words from ``NEAR`` before a position to ``NEAR`` after its window; null beyond the text."""
    return F.slice("words", F.col("at") + 1, AROUND)


def _equal_bits(ours: Column, theirs: Column) -> Column:
    """One bit per aligned pair of words, set where both are there and equal."""
    same = F.zip_with(ours, theirs, lambda a, b: F.coalesce((a == b).cast("long"), F.lit(0).cast("long")))
    return F.aggregate(same, F.lit(0).cast("long"), lambda bits, x: bits * 2 + x)


def _most_equal(bits: Column) -> Column:
    """The most bits set in any ``WINDOW`` neighbouring ones."""
    return F.greatest(*[F.bit_count(F.shiftright(bits, i).bitwiseAND(F.lit((1 << WINDOW) - 1)))
                        for i in range(AROUND - WINDOW + 1)])


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_equal: float = 0.8, key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where a document holds a passage of a benchmark item.

    ``equal_words`` counts the equal words in the best ``WINDOW`` aligned words; a pair counts from
    ``min_equal`` of them, or of the whole item if that is shorter. Items of fewer than five words must be
    there exactly. Items without words are never found. With other values of ``min_equal`` than the usual
    one, passages with more changes may be missed. Null and empty texts hold nothing. Repeated rows give one
    pair. A bit set of fixed size drops most seeds of the documents before any shuffle; as the
    benchmark grows it lets more through, and never drops a hit.
    """
    items = benchmark.select("item_id", normalized_words(F.col("text")).alias("words")).filter("words[0] <> ''")
    # Which of the 13 kinds of length there are decides which masks the documents are read with.
    lengths = set(items.agg(F.collect_set(F.least(F.size("words"), F.lit(WINDOW)))).first()[0]) or {WINDOW}
    theirs = _seeds(items, lengths, own_length=True).select(
        "item_id", "seed", F.least("n", F.lit(WINDOW)).alias("length"), _around().alias("theirs"))
    known = HashFilter(theirs.select("seed"))
    words = docs.filter(F.col(text).isNotNull()).select(
        F.col(key).alias("doc_id"), normalized_words(F.col(text)).alias("words"))
    ours = _seeds(words, lengths).filter(known.may_hold(F.col("seed"))).select("doc_id", "seed", _around().alias("ours"))
    hits = ours.join(theirs, "seed").select(
        "doc_id", "item_id", "length", _equal_bits(F.col("ours"), F.col("theirs")).alias("bits"))
    best = hits.select("doc_id", "item_id", "length", _most_equal(F.col("bits")).alias("equal_words")).groupBy(
        "doc_id", "item_id").agg(F.max("equal_words").alias("equal_words"), F.max("length").alias("length"))
    return best.filter(F.col("equal_words") >= F.ceil(F.lit(min_equal) * F.col("length"))).drop("length")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage; of equal ids, all go or stay.

    Null and empty texts stay, and so does a row without an id. Columns of any name pass through.
    """
    leaks = find_leaks(docs, benchmark, key=key, text=text).select("doc_id").distinct()
    return from_record(as_record(docs, key=F.col(key)).join(leaks, F.col("key") == F.col("doc_id"), "left_anti"))
