"""The corpus results over small folders of tables made up for the tests, and the whole pipeline."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from urllib.parse import unquote, urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import queries
from tidewater.llm.url_filter import host_scores
from tidewater.session import checkpoint_root

RNG = np.random.default_rng(11)
SOURCES = ["a", "b", "c", "d", None]
N_GOOD, N_BAD, N_COPIES = 600, 120, 30
VOCABULARY = [f"w{k}" for k in range(3000)]


def sentence(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY, n))


ITEM = sentence(20)


def documents():
    """Good texts, every second with a word that marks it as toxic, junk made of symbols, near copies of the first good texts, leaks and texts without words."""
    texts = [sentence(int(n)) + (" nastyword " if k % 2 else " ") + sentence(9) for k, n in enumerate(RNG.integers(40, 90, N_GOOD))]
    texts += [" ".join(RNG.choice(["###", "$$$", "%%", "||"], 40)) + f" {k}" for k in range(N_BAD)]
    texts += [t + " end" for t in texts[:N_COPIES]]
    texts += [f"{sentence(30)} {ITEM} {sentence(30)}", None, ""]
    return [(i, t, SOURCES[i % 5], "en", "score", "size", "copies", "record", "leaked") for i, t in enumerate(texts)]


DOCUMENTS = documents()
COLUMNS = ("doc_id long, text string, source string, lang string, score string, size string, copies string, "
           "record string, leaked_id string")
URLS = ["http://x.org/en/1", "https://EXAMPLE.org/es/a?q", "http://a.example.org/en/12", "http://shop.com/fr/1", "http://shop.com/de/#x",
        "http://shop.com/it/", "http://lone.net", "no scheme", None, "://", "http://com/de/"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(path, f"{name}.parquet"))

    write("documents", DOCUMENTS, COLUMNS)
    write("labels", [(i, int(i < N_GOOD), int(i < N_GOOD and i % 2)) for i in range(N_GOOD + N_BAD)], "doc_id long, quality int, toxic int")
    write("benchmark", [(1, ITEM.upper()), (2, None)], "item_id long, text string")
    write("pages", [(i, u, None) for i, u in enumerate(URLS)], "page_id long, url string, html string")
    return path


def test_quality_is_learnt_from_the_open_folds(spark, folder):
    rows = {r.doc_id: r for r in queries.quality_scores(spark, folder).collect()}
    assert len(rows) == len(DOCUMENTS)
    for i, row in rows.items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= row.score <= 1
        assert row.predicted == int(row.score >= 0.5)
    assert all(rows[i].predicted == int(i < N_GOOD) for i in range(N_GOOD + N_BAD) if rows[i].held_out)


def test_toxicity_is_learnt_from_the_open_folds(spark, folder):
    rows = {r.doc_id: r for r in queries.toxicity_scores(spark, folder).collect()}
    assert len(rows) == len(DOCUMENTS)
    for i, row in rows.items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and row.predicted == int(row.score >= 0.3)
    held = [i for i in range(N_GOOD + N_BAD) if rows[i].held_out]
    assert np.mean([rows[i].predicted == int(i < N_GOOD and i % 2) for i in held]) > 0.95


def test_source_weights_go_round_by_name(spark, folder):
    docs = spark.createDataFrame(DOCUMENTS, COLUMNS)
    assert {r.source: r.weight for r in queries.source_weights(docs).collect()} == {"a": 3, "b": 1, "c": 2, "d": 3, None: 1}
    rows = queries.source_mix(spark, folder).collect()
    assert len(rows) == len(DOCUMENTS)
    size = {d[0]: len((d[1] or "").split()) for d in DOCUMENTS}
    of_source, taken = Counter(), Counter()
    for r in rows:
        of_source[SOURCES[r.doc_id % 5]] += size[r.doc_id]
        taken[SOURCES[r.doc_id % 5]] += r.taken
        assert r.size == size[r.doc_id] and r.taken <= 2 * r.size
    for r in rows:
        source = SOURCES[r.doc_id % 5]
        assert r.source_size == of_source[source] and abs(taken[source] - r.target) <= max(size.values())
    assert sum({SOURCES[r.doc_id % 5]: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(size.values()))


def test_shards_follow_the_key(spark, folder):
    rows = queries.rendezvous_shards(spark, folder).collect()
    assert len(rows) == len(DOCUMENTS) and {r.law for r in rows} == {"key"}
    for r in rows:
        text = (DOCUMENTS[r.doc_id][1] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        assert 0 <= r.shard < 40 and r.grown_shard in (r.shard, 40)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_longest_url_rule_wins(spark, folder):
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.url_verdicts(spark, folder).collect()}
    assert rows == {
        0: ("x.org", "/en/1", "org/", "allow"), 1: ("example.org", "/es/a", "example.org/es/", "block"),
        2: ("a.example.org", "/en/12", "example.org/en/1", "block"), 3: ("shop.com", "/fr/1", "com/fr/", "allow"),
        4: ("shop.com", "/de/", "com/de/", "block"), 5: ("shop.com", "/it/", None, "allow"),
        6: ("lone.net", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("", "", None, "allow"), 10: ("com", "/de/", "com/de/", "block")}


def test_scores_equal_plain_propagation(spark):
    hosts = [f"h{i}" for i in range(30)]
    links = {(hosts[a], hosts[b]): int(n) for a, b, n in zip(*RNG.integers(0, 25, (2, 80)), RNG.integers(1, 5, 80))}
    seeds = {"h0": (1.0, 0.0), "h1": (0.25, 0.75), "h29": (0.0, 1.0)}
    want = {}
    for side in (0, 1):
        pairs = {(a, b) if side == 0 else (b, a): n for (a, b), n in links.items() if a != b}
        out = Counter()
        for (a, _), n in pairs.items():
            out[a] += n
        score = dict.fromkeys(hosts, 0.0)
        for _ in range(300):
            score = {h: 0.15 * seeds.get(h, (0, 0))[side] + 0.85 * sum(
                score[a] * n / out[a] for (a, b), n in pairs.items() if b == h) for h in hosts}
        want[side] = score
    got = {r.host: (r.trust, r.distrust) for r in host_scores(
        spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double"),
        spark.createDataFrame([(*k, n) for k, n in links.items()], "source string, target string, links long"),
        tolerance=1e-9).collect()}
    assert set(got) == {h for h in hosts if want[0][h] or want[1][h]}
    for h, found in got.items():
        assert found == pytest.approx((want[0][h], want[1][h]), rel=1e-6)


def test_pipeline_keeps_what_is_clean(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).persist()
        kept.append(docs)
    original = {d[0]: d for d in DOCUMENTS}
    for stage in kept[:-1]:
        assert stage.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        assert all(tuple(r) == original[r.doc_id] for r in stage.collect())
    good, single, clean, mixed, sharded = ([r.doc_id for r in d.collect()] for d in kept)
    copies, leak = set(range(N_GOOD + N_BAD, N_GOOD + N_BAD + N_COPIES)), N_GOOD + N_BAD + N_COPIES
    assert set(range(N_GOOD)) | copies | {leak} <= set(good) and not set(good) & set(range(N_GOOD, N_GOOD + N_BAD))
    assert sorted(set(good) - copies) == sorted(single)
    assert sorted(clean) == sorted(set(single) - {leak})
    assert set(mixed) <= set(clean) and max(Counter(mixed).values()) == 2 and sorted(sharded) == sorted(mixed)
    before = set(os.listdir(unquote(urlparse(checkpoint_root(spark)).path)))
    whole = corpus_pipeline.run(spark, folder)
    left = set(os.listdir(unquote(urlparse(checkpoint_root(spark)).path))) - before
    assert [name.rsplit("-", 1)[0] for name in left] == ["sharding"]
    assert Counter(r.doc_id for r in whole.select("doc_id").collect()) == Counter(mixed)
    assert whole.agg(F.max("shard")).first()[0] < queries.N_SHARDS
    for d in kept:
        d.unpersist()
