"""Toxicity scoring with a bidirectional gated recurrent network.

Each word is read as a word and as its characters (pieces of five bytes). Two gated recurrent layers read
a window of words forwards and backwards, and attention weighs their states into one score. A text
scores as its worst window; neighbouring windows overlap by half, and all of them are read. The network is trained
in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.text_statistics import map_texts
from tidewater.llm.words import LOWER, Texts, mix, pieces

WINDOW, STRIDE = 32, 16
WORD_ROWS, PIECE_ROWS, WIDTH, HIDDEN = 1 << 15, 1 << 16, 6, 8
#: Labelled texts to train on, half of each label at most.
MAX_SAMPLE = 3000
EPOCHS, BATCH, RATE = 12, 256, 0.02

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Windows:
    """Distinct words with their pieces, and windows that point at them (-1 beyond the text)."""

    word_rows: np.ndarray
    pieces: np.ndarray
    piece_owner: np.ndarray
    words: np.ndarray
    text: np.ndarray


def windows_of(texts: Texts) -> Windows:
    """All overlapping windows of some texts; a text without words has none."""
    starts, ends = texts.spans(BETWEEN)
    hashes, first, at = np.unique(texts.hashes(starts, ends, lower=True), return_index=True, return_inverse=True)
    # The five bytes around each byte of every distinct word, with marks before and after the word.
    begin, length = starts[first], (ends - starts)[first]
    owner = np.repeat(np.arange(len(first)), length)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(length) - length, length)
    codes = np.zeros(len(owner), np.uint64)
    lower = LOWER[texts.data]
    for k in range(-2, 3):
        place = begin[owner] + step + k
        letter = lower[np.clip(place, 0, max(len(lower) - 1, 0))].astype(np.uint64)
        letter = np.where(step + k < 0, np.uint64(1), np.where(step + k >= length[owner], np.uint64(2), letter))
        codes = codes * np.uint64(256) + letter
    codes = mix(codes) % np.uint64(PIECE_ROWS)
    bounds = np.searchsorted(starts, texts.bounds)
    n_words = np.diff(bounds)
    n_windows = np.where(n_words > 0, np.maximum(0, -(-(n_words - WINDOW) // STRIDE)) + 1, 0)
    text = np.repeat(np.arange(len(texts)), n_windows)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    index = (bounds[text] + turn * STRIDE)[:, None] + np.arange(WINDOW)
    inside = index < bounds[text + 1][:, None]
    words = np.where(inside, at[np.minimum(index, max(len(at) - 1, 0))] if len(at) else 0, -1)
    return Windows((hashes % np.uint64(WORD_ROWS)).astype(np.int64), codes.astype(np.int64), owner, words, text)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """The network and its gradient. ``weights`` are plain arrays, so a model travels with each task."""

    def __init__(self, seed: int = 1):
        r = np.random.default_rng(seed)

        def draw(*shape: int, scale: float) -> np.ndarray:
            return (r.standard_normal(shape) * scale).astype(np.float32)

        self.weights = {
            "word": draw(WORD_ROWS, WIDTH, scale=0.1), "piece": draw(PIECE_ROWS, WIDTH, scale=0.1),
            "attend": draw(2 * HIDDEN, scale=0.3), "out": draw(2 * HIDDEN, scale=0.3), "bias": np.full(1, -1.0, np.float32),
        }
        for side in ("ahead", "back"):
            self.weights |= {
                f"{side}_in": draw(2 * WIDTH, 3 * HIDDEN, scale=0.5), f"{side}_gates": draw(HIDDEN, 2 * HIDDEN, scale=0.3),
                f"{side}_state": draw(HIDDEN, HIDDEN, scale=0.3), f"{side}_bias": np.zeros(3 * HIDDEN, np.float32)}

    def inputs(self, w: Windows) -> np.ndarray:
        """Word vector and mean piece vector of every distinct word."""
        n = len(w.word_rows)
        of_pieces = np.zeros((n + 1, WIDTH), np.float32)
        if n:
            begins = np.searchsorted(w.piece_owner, np.arange(n))
            sizes = np.diff(np.append(begins, len(w.piece_owner)))
            of_pieces[:n] = np.add.reduceat(self.weights["piece"][w.pieces], begins) / sizes[:, None]
        return np.hstack([np.vstack([self.weights["word"][w.word_rows], np.zeros((1, WIDTH), np.float32)]), of_pieces])

    def _read(self, side: str, given: np.ndarray, words: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each word (word, window, unit); padding leaves the state as it is."""
        gates, state = self.weights[f"{side}_gates"], self.weights[f"{side}_state"]
        h = np.zeros((len(words), HIDDEN), np.float32)
        states = np.empty((WINDOW, len(words), HIDDEN), np.float32)
        for t in range(WINDOW) if side == "ahead" else range(WINDOW - 1, -1, -1):
            x, real = given[words[:, t]], (words[:, t] >= 0)[:, None]
            both = _sigmoid(x[:, :2 * HIDDEN] + h @ gates)
            update, reset = both[:, :HIDDEN] * real, both[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN:] + (reset * h) @ state)
            if keep is not None:
                keep.append((t, h, update, reset, new, real))
            h = h + update * (new - h)
            states[t] = h
        return states

    def forward(self, vectors: np.ndarray, words: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Log-odds of each window; ``keep`` collects what the gradient needs."""
        steps: dict[str, list | None] = {s: [] if keep is not None else None for s in ("ahead", "back")}
        given = {s: vectors @ self.weights[f"{s}_in"] + self.weights[f"{s}_bias"] for s in steps}
        states = np.concatenate([self._read(s, given[s], words, steps[s]) for s in steps], axis=2)
        weight = np.where(words.T >= 0, states @ self.weights["attend"], np.float32(-1e9))
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if keep is not None:
            keep |= {"steps": steps, "states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.weights["out"] + self.weights["bias"][0]

    def gradient(self, w: Windows, words: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean logistic loss over some windows and its gradient for every weight."""
        p, kept, n = self.weights, {}, len(words)
        vectors = self.inputs(w)
        logit = self.forward(vectors, words, kept)
        chance = _sigmoid(logit)
        loss = float(np.mean(np.logaddexp(0, logit) - labels * logit))
        d = ((chance - labels) / n).astype(np.float32)
        states, weight = kept["states"], kept["weight"]
        d_pooled = d[:, None] * p["out"]
        grads = {"bias": d.sum(keepdims=True), "out": kept["pooled"].T @ d}
        d_weight = np.einsum("nh,tnh->tn", d_pooled, states)
        d_weight = weight * (d_weight - (weight * d_weight).sum(axis=0))
        grads["attend"] = np.einsum("tn,tnh->h", d_weight, states)
        d_states = weight[:, :, None] * d_pooled + d_weight[:, :, None] * p["attend"]
        d_vectors = np.zeros_like(vectors)
        for i, side in enumerate(("ahead", "back")):
            gates, state = p[f"{side}_gates"], p[f"{side}_state"]
            d_given = np.zeros((len(vectors), 3 * HIDDEN), np.float32)
            d_gates, d_state, dh = np.zeros_like(gates), np.zeros_like(state), np.zeros((n, HIDDEN), np.float32)
            for t, h, update, reset, new, real in reversed(kept["steps"][side]):
                dh = dh + d_states[t][:, i * HIDDEN:(i + 1) * HIDDEN]
                d_new = dh * update * (1 - new * new)
                back = d_new @ state.T
                d_both = np.hstack([dh * (new - h) * update * (1 - update), back * h * reset * (1 - reset)]) * real
                d_state += (reset * h).T @ d_new
                d_gates += h.T @ d_both
                np.add.at(d_given, words[:, t], np.hstack([d_both, d_new]))
                dh = dh * (1 - update) + back * reset + d_both @ gates.T
            grads |= {f"{side}_gates": d_gates, f"{side}_state": d_state, f"{side}_bias": d_given.sum(axis=0),
                      f"{side}_in": vectors.T @ d_given}
            d_vectors += d_given @ p[f"{side}_in"].T
        grads["word"], grads["piece"] = np.zeros_like(p["word"]), np.zeros_like(p["piece"])
        np.add.at(grads["word"], w.word_rows, d_vectors[:-1, :WIDTH])
        sizes = np.bincount(w.piece_owner, minlength=len(w.word_rows))
        np.add.at(grads["piece"], w.pieces, (d_vectors[:-1, WIDTH:] / sizes[:, None])[w.piece_owner])
        return loss, grads

    def score(self, texts: Texts) -> np.ndarray:
        """Probability that each text is toxic: that of its worst window; 0 for one without words."""
        w = windows_of(texts)
        worst = np.zeros(len(texts))
        vectors = self.inputs(w)
        for at in range(0, len(w.words), 8192):
            chance = _sigmoid(self.forward(vectors, w.words[at:at + 8192]))
            np.maximum.at(worst, w.text[at:at + 8192], chance)
        return worst


def _some(w: Windows, chosen: np.ndarray) -> Windows:
    """Only the windows chosen, with only the words that they hold."""
    words = w.words[chosen]
    used = np.unique(words[words >= 0])
    place = np.full(len(w.word_rows) + 1, -1)
    place[used] = np.arange(len(used))
    mine = place[w.piece_owner] >= 0
    return Windows(w.word_rows[used], w.pieces[mine], place[w.piece_owner[mine]], place[words], w.text[chosen])


def _odds(counts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log-odds that occurring speaks for label 1; none for what occurs less than five times."""
    odds = np.log((counts[1] + 1) / (labels.sum() + 2)) - np.log((counts[0] + 1) / ((1 - labels).sum() + 2))
    return np.where(counts[0] + counts[1] >= 5, odds, 0).astype(np.float32)


def train(texts: list[str], labels: np.ndarray, seed: int = 1) -> Network:
    """Train on whole texts of which only some window needs to be toxic.

    In each epoch a text is represented by the window that now scores worst. At first that is the one
    with the word that speaks most for a toxic text, by odds over the sample, which also start the word
    and piece vectors. Texts of the clean label give a random window besides. With one label only, the
    network stays near its start.
    """
    net, rng = Network(seed), np.random.default_rng(seed)
    if len(texts) == 0 or labels.min() == labels.max():
        return net
    (piece,) = pieces(pa.array(texts), max_bytes=1 << 40)
    with np.errstate(over="ignore"):
        w = windows_of(piece)
    label = labels[w.text]
    # How often words and pieces occur in texts of either label, each word once in a text.
    pair = np.unique(np.where(w.words >= 0, w.text[:, None] * len(w.word_rows) + w.words, -1))
    text, word = np.divmod(pair[pair >= 0], len(w.word_rows))
    of_words = [np.bincount(word[labels[text] == k], minlength=len(w.word_rows)) for k in (0, 1)]
    of_pieces = [np.bincount(w.pieces, weights=n[w.piece_owner], minlength=PIECE_ROWS) for n in of_words]
    word_odds, piece_odds = _odds(of_words, labels), _odds(of_pieces, labels)
    net.weights["word"][w.word_rows, 0] = word_odds / 2
    net.weights["piece"][:, 0] = piece_odds / 2
    speaks = np.append(word_odds + np.maximum.reduceat(
        piece_odds[w.pieces], np.searchsorted(w.piece_owner, np.arange(len(w.word_rows)))), -99)
    worst = speaks[w.words].max(axis=1)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.weights.items()}
    step = 0
    for epoch in range(EPOCHS):
        if epoch:
            vectors = net.inputs(w)
            worst = np.concatenate([net.forward(vectors, w.words[i:i + 8192]) for i in range(0, len(w.words), 8192)])
        order = np.lexsort((rng.random(len(worst)), worst, w.text))
        top = order[np.append(w.text[order][1:] != w.text[order][:-1], True)]
        clean = np.flatnonzero(label == 0)
        chosen = rng.permutation(np.concatenate([top, rng.choice(clean, min(len(clean), len(top) // 2), replace=False)]))
        for at in range(0, len(chosen), BATCH):
            part = _some(w, chosen[at:at + BATCH])
            _, grads = net.gradient(part, part.words, label[chosen[at:at + BATCH]].astype(np.float32))
            step += 1
            for k, g in grads.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                net.weights[k] -= (RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return net


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE) -> Network:
    """Train on at most ``max_sample`` texts of ``labels`` (doc_id, toxic), chosen by a hash of the id.

    Rows without an id, label or text are left out. Texts are used whole, whatever their length; training
    keeps its sample in memory.
    """
    known = labels.filter("doc_id is not null and toxic is not null").select(F.col("doc_id").alias("labelled"), "toxic")
    order = [F.xxhash64("labelled"), "labelled"]
    chosen = known.filter("toxic = 1").orderBy(*order).limit(max_sample // 2).unionByName(
        known.filter("toxic = 0").orderBy(*order).limit(max_sample // 2))
    sample = docs.filter("text is not null").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select(
        "doc_id", "text", "toxic")
    found = sample.toPandas().sort_values(["doc_id", "text"])
    return train(found["text"].tolist(), found["toxic"].to_numpy(int))


def score_toxicity(docs: DataFrame, model: Network, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and ``score``, the probability that the text is toxic, for every row.

    Null and empty texts, and texts without words, score 0. Repeated rows score alike. An input column
    named ``score`` is replaced. No rows give no rows.
    """
    field = T.StructType([T.StructField("score", T.DoubleType())])
    return map_texts(docs, lambda texts: {"score": model.score(texts)}, field, keep, text)
