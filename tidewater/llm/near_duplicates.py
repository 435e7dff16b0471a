"""Near-duplicate detection by min-max hashing.

A document is the set of its word shingles. Under each of ``PERMUTATIONS`` hash permutations both the
smallest and the largest value of the set are kept: two samples from one evaluation, each equal in two
documents with a probability that is their Jaccard similarity. Bands of these values propose
candidates, and every candidate is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.tables import HashFilter, as_record, from_record, settled
from tidewater.llm.words import Texts, mix, pieces

#: 240 values in 40 bands of 6: a pair of similarity 0.8 shares no band with a probability of 5 in a million.
PERMUTATIONS, BANDS, BAND_ROWS = 120, 40, 6
_RNG = np.random.default_rng(8)
_FACTORS = _RNG.integers(0, 1 << 31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_FACTORS = _RNG.integers(1, 1 << 63, BAND_ROWS, dtype=np.uint64) | np.uint64(1)
_ROWS_AT_ONCE = 4096
#: Length of a set's parity sketch in 64-bit words.
PARITY_LONGS = 16


def shingle_sets(texts: Texts, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``n``-word shingles, A-Z lower-cased.

    A shorter text has its whole word sequence as one shingle; one without words has none.
    """
    starts, ends = texts.spans()
    words = texts.hashes(starts, ends, lower=True)
    bounds = np.searchsorted(starts, texts.bounds)
    shingles = words[:max(0, len(words) - n + 1)]
    for k in range(1, n):
        shingles = mix(shingles * np.uint64(3) + words[k:len(words) - n + 1 + k])
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - begin >= n:
            yield np.unique(shingles[begin:end - n + 1])
        elif end > begin:
            whole = np.uint64(end - begin)
            for word in words[begin:end]:
                whole = mix(np.array([whole * np.uint64(5) + word]))[0]
            yield np.array([whole], np.uint64)
        else:
            yield np.empty(0, np.uint64)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band from the minima and maxima of all permutations."""
    low = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    high = np.zeros(PERMUTATIONS, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), _ROWS_AT_ONCE):
        values = short[at:at + _ROWS_AT_ONCE, None] * _FACTORS
        np.minimum(low, values.min(axis=0), out=low)
        np.maximum(high, values.max(axis=0), out=high)
    rows = np.concatenate([low, high]).astype(np.uint64).reshape(BANDS, BAND_ROWS)
    return mix((rows * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Deal a set over ``64 * PARITY_LONGS`` bins; a bit tells whether its bin holds an odd number.

    Two sets differ by at least as many members as their sketches differ by bits.
    """
    bins = 64 * PARITY_LONGS
    odd = np.bincount((shingles % np.uint64(bins)).astype(np.int64), minlength=bins) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _differing_bits(one: str, other: str) -> Column:
    return sum((F.bit_count(F.col(f"{one}.w{i}").bitwiseXOR(F.col(f"{other}.w{i}"))) for i in range(PARITY_LONGS)), F.lit(0))


def _row_key(docs: DataFrame) -> Column:
    """One key for each distinct pair of id and text, in the order of ids; rows without an id come last."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    # The cast makes all fields nullable, as they are in what Python returns.
    return key.cast(f"struct<no_id: boolean, id: {kind}, text: bigint>")


def _signatures(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id``, set size, a 128-bit hash of the set (two longs) and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch.column(1)):
                sizes, first, second, bands = [], [], [], []
                with np.errstate(over="ignore"):
                    for shingles in shingle_sets(texts, n):
                        sizes.append(len(shingles))
                        first.append(mix(shingles).sum(dtype=np.uint64))
                        second.append(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                        bands.append(band_keys(shingles))
                keys = np.concatenate(bands).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(texts.first_row, len(texts)), pa.array(sizes, pa.int64()),
                    pa.array(np.array(first, np.uint64).view(np.int64)), pa.array(np.array(second, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, len(keys) + 1, BANDS, dtype=np.int32)), pa.array(keys)),
                ], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, n_shingles long, set_a long, set_b long, bands array<long>")


def _texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents whose id is in ``ids`` (id)."""
    known = HashFilter(ids.select(F.xxhash64("id")))
    texts = docs.select("doc_id", "text").filter(known.may_hold(F.xxhash64("doc_id")))
    return settled(texts.join(ids.distinct(), F.col("doc_id") == F.col("id"), "left_semi"), "texts")


def _sharing_rare_shingles(apart: DataFrame, docs: DataFrame, n: int, similarity: float) -> DataFrame:
    """All pairs (a, b) of ``apart`` (node, root) with different roots that may still be similar.

    Each set is put in order, rarest shingles first. Two sets that are similar enough must meet within
    the first few of the smaller and somewhat more of the larger one. What many documents share comes
    last, so it proposes no pairs; neither do members of one component, nor sets whose parity sketches
    prove that they differ by too many shingles.
    """
    words = [f"w{i}" for i in range(PARITY_LONGS)]

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch.column(1)):
                hashed = list(shingle_sets(texts, n))
                parity = np.stack([parity_sketch(s) for s in hashed], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)),
                     pa.array([s.view(np.int64) for s in hashed], pa.list_(pa.int64())),
                     pa.StructArray.from_arrays([pa.array(w) for w in parity], words)], ["node", "shingles", "parity"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = _texts_of(apart.select(F.col("node").alias("id")), docs)
    fields = ", ".join(f"{w}: long" for w in words)
    found = texts.mapInArrow(sets, f"node {kind}, shingles array<long>, parity struct<{fields}>")
    # A repeated row counts once.
    whole = settled(found.join(apart, "node").dropDuplicates(["node"]), "apart-sets")
    shingles = whole.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    often = shingles.groupBy("shingle").agg(F.count("*").alias("often"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("often", "shingle"))
    # What lies behind a shingle, itself included, is the most that two sets share if they first meet there.
    first = (shingles.join(often, "shingle").withColumn("behind", F.col("size") - place + 1)
             .filter((F.col("behind") >= F.col("size") * similarity - 1e-6) & (F.col("often") > 1)))
    first = settled(first.join(whole.select("node", "root", "parity"), "node").select(
        "node", "root", "size", "parity", "shingle", "behind"), "rare-shingles")
    roots = first.groupBy("shingle", "root").agg(F.count("*").alias("members"))
    mixed = roots.groupBy("shingle").agg(F.max(F.struct("members", "root"))["root"].alias("main"), F.count("*").alias("roots"))
    # Members of the largest component under a shingle only meet those of the others.
    few = first.join(mixed.filter("roots > 1").select("shingle", "main"), "shingle").filter("root <> main").drop("main")
    one, other = few.alias("one"), first.alias("other")
    sizes = F.col("one.size") + F.col("other.size")
    may_match = ((F.col("one.root") != F.col("other.root"))
                 & (F.least("one.behind", "other.behind") >= sizes * (similarity / (1 + similarity)) - 1e-6)
                 & (_differing_bits("one.parity", "other.parity") <= sizes * ((1 - similarity) / (1 + similarity)) + 1e-6))
    return one.join(other, (F.col("one.shingle") == F.col("other.shingle")) & may_match).select(
        F.least("one.node", "other.node").alias("a"), F.greatest("one.node", "other.node").alias("b")).distinct()


def _confirmed(pairs: DataFrame, docs: DataFrame, n: int, similarity: float) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose full shingle sets are similar enough."""
    percent = round(similarity * 100)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = np.zeros(batch.num_rows, bool)
            ours, theirs = ((s for texts in pieces(batch.column(i)) for s in shingle_sets(texts, n)) for i in (2, 3))
            for i, (one, other) in enumerate(zip(ours, theirs)):
                both = len(np.intersect1d(one, other, assume_unique=True))
                links[i] = both > 0 and 100 * both >= percent * (len(one) + len(other) - both)
            yield batch.select([0, 1]).filter(pa.array(links))

    wanted = settled(pairs, "pairs")
    texts = _texts_of(wanted.select(F.explode(F.array("a", "b")).alias("id")), docs)
    joined = (wanted.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(check, f"a {kind}, b {kind}").distinct()


def _judged(docs: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """``node``, ``n_shingles`` and ``root`` for every row of ``doc_id``, a unique key of its text, and ``text``."""
    signed = settled(_signatures(docs, shingle_words), "signatures")
    sets = settled(signed.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "shingle-sets")
    members = sets.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("centre"), F.max("node").alias("last")).filter("centre <> last")
    members = settled(members.join(shared.select("bucket", "centre"), "bucket").filter("node <> centre"), "buckets")
    links = settled(_confirmed(members.select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct(),
                               docs, shingle_words, similarity), "confirmed")
    roots = connected_components(links)
    apart = members.unionByName(members.select("bucket", F.col("centre").alias("node"), "centre").distinct())
    apart = apart.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    split = apart.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size"))
    apart = settled(apart.join(split.filter("low <> high and size > 2").select("bucket"), "bucket")
                    .select("node", "root").distinct(), "apart")
    rest = _sharing_rare_shingles(apart, docs, shingle_words, similarity)
    more = settled(_confirmed(rest, docs, shingle_words, similarity), "confirmed")
    roots = connected_components(links.unionByName(more))
    placed = sets.select("set_a", "set_b", "node").join(roots, "node", "left").select(
        "set_a", "set_b", F.coalesce("root", "node").alias("root"))
    judged = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(placed, ["set_a", "set_b"], "left")
    return judged.select(F.col("doc_id").alias("node"), "n_shingles", F.coalesce("root", "doc_id").alias("root"))


def find_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``doc_id`` and ``text``.

    Documents whose sets have at least ``similarity`` in common (Jaccard) are linked, and
    ``component_id`` is the smallest id that links can reach; only that document is ``kept``. Equal
    sets are linked by their hash, so copies never meet as pairs. In each bucket of a band all
    members are compared with the smallest. Members that are still apart after that are compared
    with each other wherever they share rare shingles, as all similar ones do. Null and empty texts
    have no links. Rows equal in id and text are one document. Different texts that share an id are
    documents of their own, so one ``component_id`` may stand for several components. Rows without an
    id come last; a component of nothing else has a null ``component_id``. No rows give no rows.
    """
    judged = _judged(docs.select(_row_key(docs).alias("doc_id"), "text"), shingle_words, similarity)
    return judged.select(F.col("node.id").alias("doc_id"), "n_shingles", F.col("root.id").alias("component_id"),
                         (F.col("node") == F.col("root")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One document of each group of near copies, with all its columns.

    Of rows equal in id and text, one stays.
    """
    key = _row_key(docs)
    judged = _judged(docs.select(key.alias("doc_id"), "text"), shingle_words, similarity)
    dropped = judged.filter("node <> root").select(F.col("node").alias("dropped")).distinct()
    rows = as_record(docs, key=key).join(dropped, F.col("key") == F.col("dropped"), "left_anti")
    same = Window.partitionBy("key").orderBy("key")
    return from_record(rows.withColumn("place", F.row_number().over(same)).filter("place = 1"))
