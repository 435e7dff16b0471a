"""Main text of web pages, without the parts that surround it.

Markup is read first: scripts, menus, footers, forms, adverts, comments and the like go, and where a page
names its article, only that stays. Then the word streams of all pages of a host stand in one suffix array,
in which a long passage that several pages share lies in neighbouring places. Blocks made up of such passages
go and the rest stays.

Articles quote each other and have copies, so a shared passage is only taken for the host's own if none of the
articles that pages name has it.
"""

from __future__ import annotations

import html as markup
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.tables import HashFilter, settled

#: Fewest words, marks between blocks included, of a passage that counts as repeated.
RUN = 8
#: Most characters of page source of a host whose suffixes one task sorts; those of larger hosts are dealt out.
HOST_CHARS = 1 << 24
#: Stands between the blocks of a page; no page may hold it.
MARK = "\0"

_NAME = r"(/?)([a-zA-Z][^\s/>]*)"
_TAG = re.compile(
    r"<!--(?:.*?-->|.*)|<" + _NAME + r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<" + _NAME + r"([^>]*)(?:>|$)|<[!?/][^>]*(?:>|$)", re.S)
_ATTRIBUTE = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
_PARTS = re.compile(r"[a-z]+")

# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
# Elements that never hold main text.
DROPPED = {"head", "nav", "footer", "aside", "form", "menu", "button", "select", "noscript", "template", "svg",
           "canvas", "object", "audio", "video", "dialog", "datalist", "map", "math"}
# Elements that don't part the text around them.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Words in a class, id or role that tell what an element is for.
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus", "footer",
    "gdpr", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup",
    "promo", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
}
# Words that turn the others round, as in "with-sidebar" or "no-comments".
TURNED_BY = {"has", "no", "with", "without"}
MAIN_WORDS = {"article", "articlebody", "content", "entry", "main", "post", "story"}


def _words_of(attributes: str) -> set[str]:
    """What an element's class, id, role and item property say about it, in lower-cased words."""
    found = set()
    for _, *values in _ATTRIBUTE.findall(attributes):
        found.update(_PARTS.findall("".join(values).lower()))
    return found - ASIDE_WORDS if found & TURNED_BY else found


def blocks_of(page: str) -> tuple[list[str], bool]:
    """The text blocks of a page outside its dropped parts, and whether they are its named article.

    An article outranks a main element, and both outrank the rest of the page. An element that is never
    closed ends with the one around it, a paragraph with the next block.
    """
    page = page.replace(MARK, " ")
    texts: tuple[list[str], ...] = ([], [], [])
    # Open elements: name, rank of their text, and whether it is dropped.
    opened, n_open = [("", 0, False)], Counter()

    def pop() -> str:
        n_open[opened[-1][0]] -= 1
        return opened.pop()[0]

    at = 0
    while True:
        tag = _TAG.search(page, at)
        _, rank, dropped = opened[-1]
        if not dropped:
            texts[rank].append(page[at:tag.start() if tag else len(page)])
        if tag is None:
            break
        at = tag.end()
        close, name, attributes = tag.group(1, 2, 3) if tag[2] else tag.group(4, 5, 6)
        name = (name or "!").lower()
        if name in RAW and not close:
            end = re.compile(rf"</{name}\b[^>]*(?:>|$)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name == "!" or (name in INLINE and name != "span"):
            continue
        elif name in VOID:
            texts[rank].append(" " if name == "br" else MARK)
        elif close:
            if name != "span":
                texts[rank].append(MARK)
            while n_open[name] and pop() != name:
                pass
        else:
            if name != "span":
                texts[rank].append(MARK)
                while opened[-1][0] == "p" or (opened[-1][0] == name and name in ("li", "td", "tr", "dd", "dt", "option")):
                    pop()
                _, rank, dropped = opened[-1]
            words = _words_of(attributes) if attributes and name not in ("html", "body") else set()
            inside = n_open["article"] > 0
            own = name == "main" or (name == "article" and not inside)
            dropped |= name in DROPPED or (name == "header" and not inside) or (not own and bool(words & ASIDE_WORDS))
            rank = max(rank, 2 if name == "article" else 1 if own or words & MAIN_WORDS else 0)
            opened.append((name, rank, dropped))
            n_open[name] += 1
    for k in (2, 1, 0):
        # References are decoded block by block, as they may stand for a mark or a tag.
        found = [" ".join(markup.unescape(block).split()) for block in "".join(texts[k]).split(MARK)]
        if any(found):
            return [block for block in found if block], k > 0
    return [], True


def _blocks(pages: DataFrame) -> DataFrame:
    """``host``, ``record``, ``blocks`` and ``named``, whether the page names its article."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks_of(page.as_py() or "") for page in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([f[0] for f in found], pa.list_(pa.string())),
                 pa.array([f[1] for f in found], pa.bool_())], ["host", "record", "blocks", "named"])

    schema = T.StructType([pages.schema["host"], pages.schema["record"], T.StructField("blocks", T.ArrayType(T.StringType())),
                           T.StructField("named", T.BooleanType())])
    return pages.select("source", "host", "record").mapInArrow(read, schema)


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``words``, sorted by the suffixes that begin there, and whether each agrees with the one before.

    Suffixes agree if their first ``RUN`` words do. A suffix's rank is the number of those that are smaller by
    their first ``length`` words. That length about doubles each time, until no two suffixes tie.
    """
    rank, heads = np.zeros(len(words), np.int64), None
    tied, after, length = np.arange(len(words)), words, 1
    while True:
        order = np.lexsort((after, rank[tied]))
        tied, after, before = tied[order], after[order], rank[tied[order]]
        old = np.diff(before, prepend=-1) != 0
        new = old | (np.diff(after, prepend=after[:1]) != 0)
        at = np.arange(len(tied))
        rank[tied] = before + np.maximum.accumulate(at * new) - np.maximum.accumulate(at * old)
        tied = tied[~(new & np.append(new[1:], True))]
        if length == RUN:
            heads = rank.copy()
        if heads is not None and not len(tied):
            break
        step = length if length >= RUN else min(length, RUN - length)
        # A suffix that ends is smaller than one that goes on.
        after = np.append(rank, -1)[np.minimum(tied + step, len(words))]
        length += step
    places = np.argsort(rank)
    return places, np.diff(heads[places], prepend=-1) == 0


def repeated_passages(streams: dict[str, bool]) -> dict[str, np.ndarray]:
    """Where in each stream a passage begins that another one has too, but none that is a named article.

    ``streams`` are all word streams of a host and whether they are named articles. Places count words from 0.
    """
    numbers = defaultdict(count().__next__)
    # Each stream ends in a word of its own, so that no passage runs on into the next.
    words = [np.array([*map(numbers.__getitem__, text.split(" ")), -1 - k]) for k, text in enumerate(streams)]
    ends = np.cumsum([len(w) for w in words])
    places, agrees = suffix_array(np.concatenate(words))
    stream = np.searchsorted(ends, places, "right")
    first, passage = np.flatnonzero(~agrees), np.cumsum(~agrees) - 1
    shared = np.minimum.reduceat(stream, first) < np.maximum.reduceat(stream, first)
    in_article = np.logical_or.reduceat(np.array([*streams.values()])[stream], first)
    starts = np.sort(places[(shared & ~in_article)[passage]])
    parts = zip(np.split(starts, np.searchsorted(starts, ends)), ends, words)
    return {stream: part - end + len(w) for stream, (part, end, w) in zip(streams, parts)}


def unique_blocks(blocks: list[str], starts: list[int]) -> list[str]:
    """The blocks of which repeated passages cover less than half; all blocks if that leaves none."""
    sizes = np.array([block.count(" ") + 1 for block in blocks])
    edge = np.zeros(int(sizes.sum()) + len(blocks) + 2, np.int64)
    np.add.at(edge, np.array(starts), 1)
    np.add.at(edge, np.array(starts) + RUN, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edge) > 0)])
    # A mark stands before and after each block.
    begin = np.cumsum(sizes + 1) - sizes
    unique = 2 * (covered[begin + sizes] - covered[begin]) < sizes
    return [block for block, keep in zip(blocks, unique) if keep] or blocks


def _host_texts(pages: pa.Table) -> pa.Table:
    """``record`` and ``text`` of all pages of one host. Equal streams count as one, so a copied page keeps its text."""
    texts = pages["blocks"].to_pylist()
    # A mark stands before and after each block.
    own = [" ".join([MARK, *(part for block in blocks for part in (block, MARK))]) for blocks in texts]
    streams: dict[str, bool] = {}
    for stream, named in zip(own, pages["named"].to_pylist()):
        streams[stream] = named or streams.get(stream, False)
    starts = repeated_passages(streams)
    found = [" ".join(unique_blocks(blocks, starts[stream]) if len(starts[stream]) else blocks) for blocks, stream in zip(texts, own)]
    return pa.table({"record": pages["record"], "text": pa.array(found, pa.string())})


def passages_of_large_hosts(pages: DataFrame) -> DataFrame:
    """``repeated_passages`` for hosts of any size: ``starts`` by ``host`` and ``stream``, a key of the blocks.

    Suffixes are dealt out by their first ``RUN`` words and sorted by them in each task, so those that agree are
    neighbours there too. Named articles lose nothing, so of their suffixes only those go along that may agree
    with one of another page.
    """
    mark = F.array(F.lit(MARK))
    words = F.flatten(F.concat(F.array(mark), F.transform("blocks", lambda b: F.concat(F.split(b, " "), mark))))
    heads = F.transform(F.sequence(F.lit(0), F.size("words") - RUN), lambda at: F.xxhash64("host", F.slice("words", at + 1, RUN)))
    suffixes = pages.select("host", "stream", "named", words.alias("words")).filter(F.size("words") >= RUN).select(
        "host", "stream", "named", F.posexplode(heads).alias("at", "head"))
    unnamed = HashFilter(suffixes.filter("not named").select("head"))
    neighbours = Window.partitionBy("head")
    return suffixes.filter(~F.col("named") | unnamed.may_hold(F.col("head"))).select(
        "host", "stream", "at", (F.min("stream").over(neighbours) < F.max("stream").over(neighbours)).alias("shared"),
        F.max("named").over(neighbours).alias("in_article"),
    ).filter("shared and not in_article").groupBy("host", "stream").agg(F.collect_set("at").alias("starts"))


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
        texts = [" ".join(unique_blocks(blocks, starts) if starts else blocks) for blocks, starts in pairs]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["record", "text"])


def extract_main_text(pages: DataFrame, host: Column, keep: list[str], html: str = "html") -> DataFrame:
    """The columns ``keep``, ``text`` and ``n_chars`` (code points) of every page.

    Character references are decoded; white space becomes one space within a block and between blocks.
    Null and empty pages, and those without main text, have an empty text. Repeated rows are treated
    alike, and columns of ``keep`` named ``text`` or ``n_chars`` are replaced. Pages without a host count
    as those of one.
    """
    keep = [c for c in keep if c.lower() not in ("text", "n_chars")]
    rows = pages.select(F.coalesce(host, F.lit("")).alias("host"), F.col(html).alias("source"),
                        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("record"))
    record = T.StructType([rows.schema["record"], T.StructField("text", T.StringType())])
    large = settled(rows.groupBy("host").agg(F.sum(F.length("source")).alias("chars")).filter(
        F.col("chars") > HOST_CHARS).select("host"), "large-hosts")
    texts = _blocks(rows.join(large, "host", "left_anti")).groupBy("host").applyInArrow(_host_texts, record)

    read = settled(_blocks(rows.join(large, "host", "left_semi")).withColumn("stream", F.xxhash64("blocks")), "blocks")
    repeated = settled(passages_of_large_hosts(read), "passages")
    texts = texts.unionByName(read.join(repeated, ["host", "stream"], "left").select("record", "blocks", "starts")
                              .mapInArrow(_without_repeats, record))
    return texts.select("record.*", "text", F.char_length("text").cast("long").alias("n_chars"))
