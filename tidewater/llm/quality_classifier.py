"""Quality classification by a sparse ensemble of rules.

Small boosted trees are grown over text statistics. Every path from a root is a conjunctive rule. A
logistic regression with an L1 penalty picks a few rules and weighs them, and the result is compiled
into one Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import as_record, from_record
from tidewater.llm.text_statistics import with_counts

#: Labelled rows that a classifier is fitted on, at most.
MAX_SAMPLE = 20_000
TREES, DEPTH, CUTS, MIN_LEAF, SHRINKAGE, PENALTY = 12, 3, 24, 10, 0.5, 0.002


def _per(count: str, total: str) -> Column:
    return F.col(count) / F.greatest(F.col(total), F.lit(1))


def statistics() -> dict[str, Column]:
    """Statistics that rules may look at, over the counts of a text."""
    return {
        "words": F.col("n_words").cast("double"),
        "symbols": _per("n_symbols", "n_words"),
        "uppercase": _per("n_upper", "n_chars"),
        "digits": _per("n_digits", "n_chars"),
        "stops": _per("n_stops", "n_words"),
        "word_length": _per("word_chars", "n_words"),
        "distinct_words": _per("n_distinct_words", "n_words"),
        "doubled_words": _per("n_doubled_words", "n_words"),
        "repeated_lines": _per("n_dup_lines", "n_lines"),
        "repeated_words": _per("n_repeat_words", "n_words"),
    }


#: One condition: statistic, threshold, and whether the value must lie above it.
Condition = tuple[str, float, bool]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; a text's log-odds of good quality are ``bias`` and the weights of rules it meets."""

    bias: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self) -> Column:
        """Probability of good quality as an expression over the columns of ``statistics``."""
        known = statistics()
        logit = F.lit(self.bias)
        for conditions, weight in self.rules:
            met = F.lit(True)
            for name, cut, above in conditions:
                met = met & (known[name] > cut if above else known[name] <= cut)
            logit = logit + F.when(met, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-logit))


def _grow(values: np.ndarray, slope: np.ndarray, curve: np.ndarray, rows: np.ndarray, path: tuple, depth: int,
          leaves: list, paths: set) -> None:
    """Split ``rows`` where a Newton step gains most; collect leaf steps and all paths."""
    best = (1e-6, 0, 0.0)
    if depth and len(rows) >= 2 * MIN_LEAF:
        g, h = slope[rows], curve[rows]
        whole = g.sum() ** 2 / (h.sum() + 1)
        for j in range(values.shape[1]):
            order = np.argsort(values[rows, j], kind="stable")
            v, gs, hs = values[rows[order], j], np.cumsum(g[order]), np.cumsum(h[order])
            at = np.unique(np.linspace(MIN_LEAF, len(rows) - MIN_LEAF, CUTS).astype(int)) - 1
            at = np.unique(np.searchsorted(v, v[at], side="right")) - 1
            at = at[(at + 1 >= MIN_LEAF) & (at + 1 <= len(rows) - MIN_LEAF)]
            if len(at):
                gain = gs[at] ** 2 / (hs[at] + 1) + (gs[-1] - gs[at]) ** 2 / (hs[-1] - hs[at] + 1) - whole
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    best = (float(gain[k]), j, float((v[at[k]] + v[at[k] + 1]) / 2))
    if best[0] <= 1e-6:
        leaves.append((rows, slope[rows].sum() / (curve[rows].sum() + 1)))
        return
    _, j, cut = best
    above = values[rows, j] > cut
    for side in (False, True):
        step = path + ((j, cut, side),)
        paths.add(tuple(sorted(step)))
        _grow(values, slope, curve, rows[above == side], step, depth - 1, leaves, paths)


def _meets(values: np.ndarray, path: tuple) -> np.ndarray:
    return np.logical_and.reduce([(values[:, j] > cut) == above for j, cut, above in path])


def fit_rules(names: list[str], values: np.ndarray, labels: np.ndarray) -> RuleEnsemble:
    """Fit an ensemble to a matrix of statistics; with one class only, it always answers that class."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    if len(labels) == 0 or labels.min() == labels.max():
        return RuleEnsemble(bias, ())
    logit, paths = np.full(len(labels), bias), set()
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-logit))
        leaves: list = []
        _grow(values, labels - chance, chance * (1 - chance), np.arange(len(labels)), (), DEPTH, leaves, paths)
        for rows, step in leaves:
            logit[rows] += SHRINKAGE * step
    ranked = sorted(paths)
    met = np.stack([_meets(values, p) for p in ranked], axis=1).astype(float) if ranked else np.zeros((len(labels), 0))
    # Accelerated proximal gradient; the step bounds the curvature of the logistic loss.
    full = np.hstack([np.ones((len(labels), 1)), met])
    rate = 4 * len(labels) / np.linalg.norm(full, 2) ** 2
    weights = ahead = np.r_[bias, np.zeros(met.shape[1])]
    for k in range(1500):
        grad = full.T @ (1 / (1 + np.exp(-full @ ahead)) - labels) / len(labels)
        moved = ahead - rate * grad
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - rate * PENALTY, 0)
        weights, ahead = moved, moved + k / (k + 3) * (moved - weights)
    return RuleEnsemble(float(weights[0]), tuple(
        (tuple((names[j], cut, above) for j, cut, above in path), float(w))
        for path, w in zip(ranked, weights[1:]) if w))


def fit_quality(docs: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE) -> RuleEnsemble:
    """Fit on at most ``max_sample`` rows of ``labels`` (doc_id, quality), chosen by a hash of the id.

    Rows without an id or a label are left out. Without any labelled text, every text scores a half.
    """
    chosen = (labels.filter("doc_id is not null and quality is not null").select(F.col("doc_id").alias("labelled"), "quality")
              .orderBy(F.xxhash64("labelled"), "labelled").limit(max_sample))
    # The chosen labels are few, so they go to the texts.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    known = statistics()
    rows = with_counts(sample, ["doc_id", "quality"]).select("doc_id", "quality", *[c.alias(n) for n, c in known.items()])
    found = rows.toPandas().sort_values(["doc_id", *known]).reset_index(drop=True)
    return fit_rules(list(known), found[list(known)].to_numpy(float), found["quality"].to_numpy(float))


def _scored(docs: DataFrame, model: RuleEnsemble, text: str) -> DataFrame:
    """Whole rows as ``record`` beside their ``score``."""
    return with_counts(as_record(docs, text=F.col(text)), ["record"]).select("record", model.score().alias("score"))


def score_quality(docs: DataFrame, model: RuleEnsemble, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of good quality, to every row.

    Null and empty texts are scored as texts without words. Repeated rows score alike. An input column
    named ``score`` is replaced. No rows give no rows.
    """
    return from_record(_scored(docs, model, text), score=F.col("score"))


def keep_quality(docs: DataFrame, model: RuleEnsemble, min_score: float = 0.5, text: str = "text") -> DataFrame:
    """The rows that score at least ``min_score``, with their own columns only, whatever their names.

    Null and empty texts are scored as texts without words. Repeated rows all stay or all go.
    """
    return from_record(_scored(docs, model, text).filter(F.col("score") >= min_score))
