"""Mining of fixed phrases: words that occur together more often than apart.

Phrases grow by one word a pass. The frequent ones so far stand in a double-array trie that goes to every
task; there, numpy moves all positions of a text through it at once, level by level. A longer phrase can
only be frequent where its first and its last words are, so only such places are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import settled
from tidewater.llm.words import LOWER, Texts, mix, pieces

#: Most phrases that one trie holds; more of them take more tries, each with a pass of its own.
TRIE_PHRASES = 1_000_000
#: Shares that a language's phrases are ranked in before the best of all are found.
RANKED_SHARES = 16
BREAKS = np.zeros(256, bool)
BREAKS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
BETWEEN = BREAKS.copy()
BETWEEN[[ord(" "), ord("\t")]] = True


class PhraseTrie:
    """Phrases of equal length, each a row of word keys, as a double array.

    A state is a place in ``check``; the word with code ``c`` leads from state ``s`` to ``base[s] + c``
    if ``check`` names ``s`` there.
    """

    def __init__(self, phrases: np.ndarray, ids: np.ndarray):
        self.vocabulary, codes = np.unique(phrases, return_inverse=True)
        codes = codes.reshape(phrases.shape)
        self.room, self.rng = 4 * codes.size + 64, np.random.default_rng(11)
        self.base = np.zeros(self.room + len(self.vocabulary) + 1, np.int32)
        self.check = np.full(len(self.base), -1, np.int32)
        self.check[0] = 0
        state = np.zeros(len(phrases), np.int64)
        for code in codes.T:
            edges, at = np.unique(state * (len(self.vocabulary) + 1) + code, return_inverse=True)
            state = self._place(*np.divmod(edges, len(self.vocabulary) + 1))[at]
        order = np.argsort(state)
        self.accepting, self.ids = state[order], ids[order]

    def _place(self, parent: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Find a base for every parent so that all its children fall on free places, the largest first."""
        parents, first, n = np.unique(parent, return_index=True, return_counts=True)
        slots, todo, failures = np.empty(len(code), np.int64), np.argsort(-n, kind="stable"), 0
        while len(todo):
            now = todo[:np.searchsorted(-n[todo], -n[todo[0]] / 2, side="right")]
            base = self.rng.integers(1, self.room, len(now))
            owner = np.repeat(np.arange(len(now)), n[now])
            edge = np.arange(len(owner)) - np.repeat(np.cumsum(n[now]) - n[now], n[now]) + first[now][owner]
            slot = base[owner] + code[edge]
            taken = np.ones(len(slot), bool)
            taken[np.unique(slot, return_index=True)[1]] = False
            fits = np.bincount(owner, taken | (self.check[slot] >= 0), minlength=len(now)) == 0
            placed = fits[owner]
            self.base[parents[now[fits]]] = base[fits]
            self.check[slot[placed]] = parent[edge[placed]]
            slots[edge[placed]] = slot[placed]
            todo = np.concatenate([now[~fits], todo[len(now):]])
            failures = 0 if fits.any() else failures + 1
            if failures == 16:
                self.base = np.concatenate([self.base, np.zeros(self.room, np.int32)])
                self.check = np.concatenate([self.check, np.full(self.room, -1, np.int32)])
                self.room, failures = 2 * self.room, 0
        return slots

    def find(self, words: np.ndarray, joined: np.ndarray, length: int) -> np.ndarray:
        """The id of the phrase of ``length`` words that begins at each word, and whether there is one.

        ``joined`` tells whether a word and the next one stand in one piece of text.
        """
        code = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        code = np.where(self.vocabulary[code] == words, code, -1)
        state, alive = np.zeros(len(words), np.int64), np.ones(len(words), bool)
        for level in range(length):
            if level:
                alive[-level:] = False
                alive[:-level] &= joined[level - 1:][:len(words) - level]
            next_code = np.full(len(words), -1)
            next_code[:len(words) - level] = code[level:]
            alive &= next_code >= 0
            slot = np.where(alive, self.base[state] + next_code, 0)
            alive &= self.check[slot] == state
            state = np.where(alive, slot, 0)
        at = np.minimum(np.searchsorted(self.accepting, state), len(self.accepting) - 1)
        return self.ids[at], alive


def _words(texts: Texts, language: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and key of every word, and whether it and the next one stand in one piece."""
    starts, ends = texts.spans(BETWEEN)
    rows = texts.rows_of(starts)
    keys = mix(texts.hashes(starts, ends, lower=True) ^ language[texts.first_row + rows])
    breaks = np.concatenate([[0], np.cumsum(BREAKS[texts.data])])[starts] + rows * (len(texts.data) + 1)
    return starts, ends, keys.view(np.int64), breaks[1:] == breaks[:-1]


def _slices(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The lower-cased text of each byte range."""
    length = ends - starts
    offsets = np.concatenate([[0], np.cumsum(length)])
    data = LOWER[texts.data][np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], length)]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _count_words(docs: DataFrame) -> DataFrame:
    """``key``, ``lang``, ``phrase`` and ``a`` (occurrences) of every word of every language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch.column(1).to_numpy().view(np.uint64)
            for texts in pieces(batch.column(2)):
                with np.errstate(over="ignore"):
                    starts, ends, keys, _ = _words(texts, language)
                keys, first, n = np.unique(keys, return_index=True, return_counts=True)
                rows = pa.array(texts.first_row + texts.rows_of(starts[first]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), batch.column(0).take(rows), _slices(texts, starts[first], ends[first]), pa.array(n)],
                    ["key", "lang", "phrase", "n"])

    found = docs.mapInArrow(count, "key long, lang string, phrase string, n long")
    return found.groupBy("key", "lang", "phrase").agg(F.sum("n").alias("a"))


def _count_longer(docs: DataFrame, trie: PhraseTrie, length: int, share: tuple[int, int], min_count: int) -> DataFrame:
    """Frequent phrases one word longer than those of ``trie``: ``prefix`` (id), ``last`` (key) and ``a``."""
    n_shares, this = share

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch.column(1).to_numpy().view(np.uint64)
            for texts in pieces(batch.column(2)):
                with np.errstate(over="ignore"):
                    _, _, keys, joined = _words(texts, language)
                    if len(keys) <= length:
                        continue
                    ids, found = trie.find(keys, joined, length)
                    # The words after the first must be frequent too, which this trie knows of its own share.
                    known = keys[1:] % n_shares == this
                    at = np.flatnonzero(found[:-1] & joined & (found[1:] | ~known))
                    at = at[at + length < len(keys)]
                    at = at[joined[at + length - 1]]
                    both = mix(ids[at].view(np.uint64) * np.uint64(3) + keys[at + length].view(np.uint64))
                _, first, n = np.unique(both, return_index=True, return_counts=True)
                at = at[first]
                yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(keys[at + length]), pa.array(n)],
                                                 ["prefix", "last", "n"])

    return docs.mapInArrow(count, "prefix long, last long, n long").groupBy("prefix", "last").agg(
        F.sum("n").alias("a")).filter(F.col("a") >= min_count)


def _grown(docs: DataFrame, shorter: DataFrame, words: DataFrame, length: int, min_count: int) -> DataFrame:
    """All frequent phrases one word longer than ``shorter``, which have ``length`` words."""
    n_shares, counted = max(1, -(-shorter.count() // TRIE_PHRASES)), []
    for this in range(n_shares):
        mine = shorter.filter(F.pmod(F.get("keys", 0), F.lit(n_shares)) == this)
        part = mine.select("id", *[F.get("keys", i).alias(f"k{i}") for i in range(length)]).toArrow()
        keys = np.stack([part.column(f"k{i}").to_numpy() for i in range(length)], axis=1)
        if len(keys):
            trie = PhraseTrie(keys, part.column("id").to_numpy())
            counted.append(_count_longer(docs, trie, length, (n_shares, this), min_count))
    if not counted:
        return shorter.limit(0)
    head = shorter.select(F.col("id").alias("prefix"), "lang", "keys", "phrase", F.concat("starts", F.array("a")).alias("starts"))
    last = words.select(F.get("keys", 0).alias("last"), F.col("phrase").alias("last_word"))
    tail = shorter.select(F.col("id").alias("tail"), F.concat("ends", F.array("a")).alias("ends"))
    keys = F.concat("keys", F.array("last"))
    longer = reduce(DataFrame.unionByName, counted).join(head, "prefix").join(last, "last").select(
        "lang", keys.alias("keys"), F.concat_ws(" ", "phrase", "last_word").alias("phrase"), "a", "starts",
        F.xxhash64(F.slice(keys, 2, length)).alias("tail"))
    return longer.join(tail, "tail").select(F.xxhash64("keys").alias("id"), "lang", "keys", "phrase", "a", "starts", "ends")


def mine_phrases(docs: DataFrame, min_count: int = 30, max_words: int = 4, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of every language, by how firmly they hold together.

    Words are lower-cased (A-Z) runs between blanks and punctuation; phrases don't reach over punctuation.
    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and ``r`` times; its score is
    the least ``2000000 * a / (l + r)``, rounded down, over all cuts (the first of equal ones). Phrases that
    occur less than ``min_count`` times are left out, and those that a longer one holds in four of five
    places. Ties are ranked by count, then text. ``n`` is the number of words of the language.

    A null language is ``und``, a null text empty; repeated rows count each time. Without frequent
    phrases there are no rows.
    """
    lang = F.coalesce(F.col("lang"), F.lit("und"))
    docs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), "text")
    words = settled(_count_words(docs), "words")
    sizes = words.groupBy("lang").agg(F.sum("a").alias("n"))
    none = F.array().cast("array<long>")
    frequent = words.filter(F.col("a") >= min_count).select(
        F.xxhash64(F.array("key")).alias("id"), "lang", F.array("key").alias("keys"), "phrase", "a",
        none.alias("starts"), none.alias("ends"))
    levels = [frequent]
    for length in range(1, max_words):
        levels.append(settled(_grown(docs, levels[-1], frequent, length, min_count), "phrases"))
    found = reduce(DataFrame.unionByName, levels[1:])

    n_words = F.size("keys")
    parts = F.flatten(F.transform(F.sequence(F.lit(2), n_words - 1), lambda m: F.transform(
        F.sequence(F.lit(1), n_words - m + 1), lambda at: F.xxhash64(F.slice("keys", at, m)))))
    holders = found.filter(n_words > 2).select(F.explode(parts).alias("id"), F.col("a").alias("held")).groupBy("id").agg(
        F.max("held").alias("held"))
    free = found.join(holders, "id", "left").filter(F.coalesce(100 * F.col("held") < 80 * F.col("a"), F.lit(True)))

    def cut(left: Column) -> Column:
        l, r = F.get("starts", left - 1), F.get("ends", n_words - left - 1)
        score = F.call_function("div", F.col("a").cast("decimal(20,0)") * 2_000_000, (l + r).cast("decimal(20,0)"))
        return F.struct(score.alias("score"), left.alias("left"), l.alias("l"), r.alias("r"))

    scored = free.select("lang", "phrase", "a", F.array_min(F.transform(F.sequence(F.lit(1), n_words - 1), cut)).alias("cut"))
    # The best of each share of a language's phrases first, so that no task ranks all of them.
    for share in ([F.pmod(F.xxhash64("phrase"), F.lit(RANKED_SHARES))], []):
        best = Window.partitionBy("lang", *share).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        scored = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return scored.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
