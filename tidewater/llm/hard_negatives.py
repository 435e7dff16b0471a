"""Hard negatives for contrastive training: near vectors of another label.

Every anchor has windows of scores to fill: the best rows of its own label, then, below the score of each
of these, the best rows of other labels. A window starts with a high threshold, estimated on a sample.
Scores are accumulated over an inverted index of the rows' components; leading components too weak to
lift any row over a threshold stay out of it, and a row is looked at in full only if its indexed part and
the norms of the rest can reach the threshold. Windows that stay short are searched again, lower down.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import settled

#: Anchors that are searched for in one pass over the rows, rows of the sample, and scores held at once.
ANCHORS_AT_ONCE, SAMPLE, SCORES_AT_ONCE = 8192, 4096, 1 << 21
#: How many times the wanted rows a first threshold should let through.
MARGIN = 3
NONE = np.iinfo(np.int64).min


def whole_components(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, or null where the vector or one of its components isn't a number."""
    usable = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


@dataclass
class Rows:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _rows(batch: pa.RecordBatch | pa.Table, width: int) -> Rows:
    """Ids, labels and vectors; a vector with fewer than ``width`` components is filled up with zeros."""
    column = batch.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes, vectors = np.diff(column.offsets.to_numpy()), np.zeros((len(column), width), np.int64)
    vectors[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return Rows(batch.column("id").to_numpy(), batch.column("label").to_numpy(), vectors)


@dataclass
class Windows:
    """Windows of scores, in the order of their anchors: the best ``size`` rows from ``low`` to ``high``.

    ``least`` is the lowest score that may count. ``positive`` and ``score`` name the positive that a
    window belongs to; a window for positives has none.
    """

    anchor: np.ndarray
    positive: np.ndarray
    score: np.ndarray
    least: np.ndarray
    high: np.ndarray
    low: np.ndarray
    same_label: bool
    size: int

    def some(self, chosen: np.ndarray) -> Windows:
        return replace(self, **{n: getattr(self, n)[chosen] for n in ("anchor", "positive", "score", "least", "high", "low")})


def _exact(anchors: np.ndarray, rows: np.ndarray) -> type:
    """The fastest number type in which all scores are exact."""
    most = np.sqrt((anchors.astype(float) ** 2).sum(axis=1).max(initial=0) * (rows.astype(float) ** 2).sum(axis=1).max(initial=0))
    return np.float32 if most < 1 << 23 else np.float64 if most < 1 << 52 else np.int64


def reach(anchors: Rows, rows: Rows, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and score of every pair whose score is at least ``least`` of its anchor."""
    kind = _exact(anchors.vectors, rows.vectors)
    q, x = anchors.vectors.astype(kind), rows.vectors.astype(kind)
    q_norms, x_norms = (np.sqrt(np.cumsum(v.astype(float) ** 2, axis=1)) for v in (q, x))
    # Leading components whose norms can't reach the lowest threshold on their own aren't indexed.
    weak = int((q_norms.max(axis=0) * x_norms.max(axis=0) < least.min()).sum())
    scores = q[:, weak:] @ x[:, weak:].T
    if not weak:
        a, b = np.nonzero(scores >= least[:, None])
        return a, b, scores[a, b].astype(np.int64)
    # One part in a million more than the norms allow makes up for rounding.
    rest = np.outer(q_norms[:, weak - 1] * 1.000001, x_norms[:, weak - 1]) + 1
    a, b = np.nonzero(scores + rest >= least[:, None])
    full = scores[a, b].astype(np.int64) + np.einsum("ij,ij->i", q[a, :weak], x[b, :weak]).astype(np.int64)
    good = full >= least[a]
    return a[good], b[good], full[good]


def _best(window: np.ndarray, score: np.ndarray, row: np.ndarray, size: int) -> np.ndarray:
    """Places of the first ``size`` rows of every window, by score, then id."""
    order = np.lexsort((row, -score, window))
    grouped = window[order]
    return order[np.arange(len(order)) - np.searchsorted(grouped, grouped) < size]


def fill(anchors: Rows, windows: Windows, rows: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window, row id and score of the best rows of every window."""
    first, last = (np.searchsorted(windows.anchor, np.arange(len(anchors.ids)), side=s) for s in ("left", "right"))
    least = np.full(len(anchors.ids), np.iinfo(np.int64).max)
    np.minimum.at(least, windows.anchor, windows.low)
    a, b, score = reach(anchors, rows, least)
    good = ((anchors.labels[a] == rows.labels[b]) == windows.same_label) & (anchors.ids[a] != rows.ids[b])
    a, b, score = a[good], b[good], score[good]
    n = (last - first)[a]
    pair = np.repeat(np.arange(len(a)), n)
    window = first[a][pair] + np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
    inside = (score[pair] >= windows.low[window]) & (score[pair] <= windows.high[window])
    window, score, row = window[inside], score[pair][inside], rows.ids[b[pair[inside]]]
    best = _best(window, score, row, windows.size)
    return window[best], row[best], score[best]


def _search(vectors: DataFrame, anchors: Rows, windows: Windows) -> DataFrame:
    """The best rows of every window, at most ``windows.size`` from each task."""
    width, step = anchors.vectors.shape[1], max(1, SCORES_AT_ONCE // len(anchors.ids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.empty(0, np.int64)] * 3
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                new = fill(anchors, windows, _rows(batch.slice(at, step), width))
                found = [np.concatenate(both) for both in zip(found, new)]
                best = _best(found[0], found[2], found[1], windows.size)
                found = [part[best] for part in found]
        window, row, score = found
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (window, anchors.ids[windows.anchor[window]], windows.positive[window],
                                   windows.score[window], row, score)],
            ["window", "anchor_id", "positive_id", "positive_score", "row_id", "score"])

    best = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "row_id"))
    return vectors.mapInArrow(search, "window long, anchor_id long, positive_id long, positive_score long, row_id long, score long"
                              ).withColumn("rank", best).filter(F.col("rank") <= windows.size)


def _lowered(anchors: Rows, windows: Windows, sample: Rows, rank: float) -> np.ndarray:
    """Scores that ``rank`` rows of the sample reach in each window, or its least where fewer do."""
    if rank > len(sample.ids):
        return windows.least
    wide, low = replace(windows, low=windows.least, size=int(np.ceil(rank))), windows.least.copy()
    step = max(1, SCORES_AT_ONCE // len(sample.ids))
    for at in range(0, len(anchors.ids), step):
        here = np.flatnonzero((windows.anchor >= at) & (windows.anchor < at + step))
        part = Rows(*(x[at:at + step] for x in (anchors.ids, anchors.labels, anchors.vectors)))
        mine = wide.some(here)
        if len(here):
            window, _, score = fill(part, replace(mine, anchor=mine.anchor - at), sample)
            full = np.bincount(window, minlength=len(here)) >= wide.size
            worst = np.full(len(here), np.iinfo(np.int64).max)
            np.minimum.at(worst, window, score)
            low[here[full]] = worst[full]
    return low


def _filled(vectors: DataFrame, anchors: Rows, windows: Windows, sample: Rows, n_rows: int) -> DataFrame | None:
    """The best rows of all windows: as many as a window takes, or all that it allows."""
    rank, found = MARGIN * windows.size * len(sample.ids) / max(n_rows, 1), []
    while len(windows.anchor):
        windows.low = _lowered(anchors, windows, sample, max(rank, 1))
        best = settled(_search(vectors, anchors, windows), "windows")
        n = best.groupBy("window").count().toArrow()
        count = np.zeros(len(windows.anchor), np.int64)
        count[n.column("window").to_numpy()] = n.column("count").to_numpy()
        short = (count < windows.size) & (windows.low > windows.least)
        if short.any():
            open_ones = best.sparkSession.createDataFrame(pa.table({"window": np.flatnonzero(short)}))
            best = best.join(F.broadcast(open_ones), "window", "left_anti")
        found.append(best)
        windows, rank = windows.some(short), max(rank, 1) * 16
    return reduce(DataFrame.unionByName, found) if found else None


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        share: tuple[int, int] = (30, 90)) -> DataFrame:
    """The nearest rows of other labels for every anchor and each of its nearest rows of the same label.

    ``vectors`` has ``id`` (long), ``label`` and ``vector`` (whole numbers); scores are inner products,
    equal ones are ranked by id. A negative's score lies between the two ``share`` (percent) of the
    positive's. Rows with a null in any of these columns take no part; of rows with equal ids one does,
    the least by label and vector. Missing components count as zero. Scores must stay
    below 2^56. An anchor without positives, or a positive without negatives, gives no rows.
    """
    row = F.min(F.struct(F.xxhash64("label").alias("label"), "vector"))
    known = vectors.filter("id is not null and label is not null and vector is not null").withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False)))
    clean = settled(known.groupBy("id").agg(row.alias("row"), F.max("is_anchor").alias("is_anchor"))
                    .select("id", "row.*", "is_anchor"), "vectors")
    n_rows, n_anchors, width = clean.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    sample = _rows(clean.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow(), width or 0)
    parts, n_parts = [], -(-n_anchors // ANCHORS_AT_ONCE)
    for k in range(n_parts):
        anchors = _rows(clean.filter("is_anchor").filter(F.pmod(F.xxhash64("id"), F.lit(n_parts)) == k).toArrow(), width)
        every = np.arange(len(anchors.ids))
        lowest, highest = np.full(len(every), NONE), np.full(len(every), np.iinfo(np.int64).max)
        own = _filled(clean, anchors, Windows(every, every, every, lowest, highest, lowest, True, positives), sample, n_rows)
        near = own.select("anchor_id", "row_id", "score").toArrow() if own is not None else None
        if near is None or not near.num_rows:
            continue
        place = np.argsort(anchors.ids)
        anchor = place[np.searchsorted(anchors.ids, near.column("anchor_id").to_numpy(), sorter=place)]
        order = np.argsort(anchor, kind="stable")
        score = near.column("score").to_numpy()[order]
        least, high = -(-share[0] * score // 100), share[1] * score // 100
        windows = Windows(anchor[order], near.column("row_id").to_numpy()[order], score, least, high, least, False, negatives)
        parts.append(_filled(clean, anchors, windows.some(least <= high), sample, n_rows))
    found = [p for p in parts if p is not None]
    if not found:
        return clean.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                      "positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, found).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
