"""The corpus operators on small rows made up for the tests, odd ones included, against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.llm import chat_format, toxicity
from tidewater.llm.components import connected_components
from tidewater.llm.decontamination import drop_leaks, find_leaks
from tidewater.llm.divergence_rules import apply_rules
from tidewater.llm.line_dedup import drop_repeated_lines
from tidewater.llm.mixing import mix_sources, repeat_documents
from tidewater.llm.near_duplicates import drop_near_duplicates, find_near_duplicates, parity_sketch
from tidewater.llm.quality_classifier import fit_rules, score_quality
from tidewater.llm.sharding import assign_shards
from tidewater.llm.text_statistics import count
from tidewater.llm.url_filter import Rule, host_scores, judge_urls
from tidewater.llm.words import pieces

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, record string, score string, size string, shard string"
#: Numbered words: random enough that unrelated texts share nothing.
RNG = np.random.default_rng(5)


def words(n: int) -> list[str]:
    return [f"w{k}" for k in RNG.integers(0, 10**9, n)]


LONG = " ".join(words(30_000))
BASE = words(60)
TEXTS = [
    None, "", " \n\t ", "one", "ONE", LONG, LONG + " end", " ".join(BASE), " ".join(BASE[:59] + ["x"]),
    " ".join(BASE), "a\n\nb\nc\nd\na\n\nb\nc\nz", "ünï cödé\n\n\n\n", "y " * 50,
]


def table(spark, texts=TEXTS):
    """Documents with a null and a repeated row and columns that clash with those of the operators."""
    rows = [(i, t, "en", f"s{i % 3}", "r", "s", "z", "h") for i, t in enumerate(texts)]
    rows += [(None, "no id", None, None, None, None, None, None), rows[0], rows[-1]]
    return spark.createDataFrame(rows, SCHEMA)


def in_python(text: str | None) -> dict[str, int]:
    text = text or ""
    found = WORD.findall(text)
    windows = Counter(tuple(found[i:i + 5]) for i in range(len(found) - 4))
    covered = {i + k for i in range(len(found) - 4) if windows[tuple(found[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return {"n_words": len(found), "word_chars": sum(map(len, found)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered), "n_chars": len(text)}


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet="ab \n\té#|\x0b ", max_size=60), min_size=1, max_size=6))
def test_counts_equal_plain_python(texts):
    with np.errstate(over="ignore"):
        for max_bytes in (1, 10_000):
            found = [count(t) for t in pieces(pa.array(texts), max_bytes)]
            for name in in_python(""):
                assert np.concatenate([f[name] for f in found]).tolist() == [in_python(t)[name] for t in texts], name


def test_rules_count_all_rows(spark):
    judged = apply_rules(table(spark)).collect()
    assert len(judged) == len(TEXTS) + 3
    for row in judged:
        if row.doc_id is not None:
            want = in_python(TEXTS[row.doc_id])
            assert {k: row[k] for k in want} == want
            assert row.base_failed == (want["n_words"] < 10 or 100 * want["n_repeat_words"] > 20 * want["n_words"])
            assert not (row.base_failed and row.kept)
    assert apply_rules(table(spark).limit(0)).count() == 0


def near_in_python(texts, n=2):
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()})
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return [len(s) for s in sets], root


def test_near_duplicates_equal_brute_force(spark):
    chain = [" ".join(BASE[:k] + words(60 - k)) for k in (10, 30, 58)]
    steps = [" ".join(BASE[i:] + [f"n{k}" for k in range(i)]) for i in range(0, 40, 3)]
    texts = TEXTS + chain + steps
    sizes, roots = near_in_python(texts)
    found = find_near_duplicates(table(spark, texts), shingle_words=2).collect()
    assert len(found) == len(texts) + 3
    for row in found:
        if row.doc_id is None:
            assert row.kept and row.component_id is None
        else:
            assert (row.n_shingles, row.component_id) == (sizes[row.doc_id], roots[row.doc_id])
    kept = drop_near_duplicates(table(spark, texts), shingle_words=2)
    assert kept.columns == table(spark).columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(roots))
    assert find_near_duplicates(table(spark).limit(0)).count() == 0


def test_near_duplicates_with_shared_and_missing_ids(spark):
    one, other, third = (" ".join(words(60)) for _ in range(3))
    rows = [(1, one), (2, one + " end"), (2, other), (2, other), (3, third), (3, one + " more"),
            (None, third + " end"), (None, "no " + " ".join(BASE)), (None, " ".join(BASE)), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in drop_near_duplicates(docs).collect()]
    bare = [t for i, t in kept if i is None]
    assert sorted(r for r in kept if r[0] is not None) == sorted([(1, one), (2, other), (3, third)])
    assert len(bare) == 2 and None in bare and set(bare) < {None, rows[7][1], rows[8][1]}
    found = find_near_duplicates(docs).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == 6
    assert Counter(r.component_id for r in found) == {1: 3, 2: 2, 3: 2, None: 3}


def test_parity_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(5)
    for size in (1, 40, 900, 5000):
        one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        other = np.unique(np.concatenate([one[size // 5:], rng.integers(0, 1 << 63, size // 6, dtype=np.uint64)]))
        bits = np.unpackbits((parity_sketch(one) ^ parity_sketch(other)).view(np.uint8)).sum()
        assert bits <= len(np.setxor1d(one, other))


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 20)] + [(100, k) for k in range(101, 120)] + [(100, 101)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 21)} | {k: 100 for k in range(101, 120)}


def test_repeated_windows_of_lines_go_once(spark):
    found = {r.doc_id: r for r in drop_repeated_lines(table(spark)).collect()}
    assert found[10].text == "a\n\nb\nc\nd\nz" and (found[10].n_lines, found[10].n_removed) == (10, 4)
    assert found[0].text is None and found[0].n_lines == 0
    assert found[11].text == TEXTS[11] and found[5].text == LONG
    passage = "first line\nsecond line\nthird line\nfourth line"
    docs = spark.createDataFrame([(2, "new\n" + passage), (1, passage), (3, passage + "\nlast")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == {1: passage, 2: "new", 3: "last"}
    assert drop_repeated_lines(table(spark).limit(0)).count() == 0


def test_repeated_lines_go_at_the_edges_of_texts(spark):
    texts = ["only line", "only line", "one\ntwo", "one\ntwo", "one\ntwo\nthree", "new\none\ntwo", "", "", "new\nonly line\nend"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in drop_repeated_lines(docs).collect()}
    assert found == {0: ("only line", 1, 0), 1: ("", 1, 1), 2: ("one\ntwo", 2, 0), 3: ("", 2, 2), 4: ("three", 3, 2),
                     5: ("new", 3, 2), 6: ("", 1, 0), 7: ("", 1, 0), 8: (texts[8], 3, 0)}


def test_leaks_are_found_through_changed_words(spark):
    items = [words(30), words(15), words(8)]
    changed = list(items[0])
    for i in (4, 13, 22):
        changed[i] = "other"
    texts = [*TEXTS, " ".join(words(40) + changed + words(9)), "X, ".join(items[1]).replace("X", ""),
             " ".join(items[2]), " ".join(items[0][:7] + words(50)), " ".join(items[0][::2])]
    benchmark = spark.createDataFrame([(i, " ".join(x).upper()) for i, x in enumerate(items)] + [(9, None), (10, ""), (11, "a b")],
                                      "item_id long, text string")
    n = len(TEXTS)
    assert {(r.doc_id, r.item_id) for r in find_leaks(table(spark, texts), benchmark).collect()} == {
        (n, 0), (n + 1, 1), (n + 2, 2), (10, 11)}
    assert drop_leaks(table(spark, texts), benchmark).count() == len(texts) + 3 - 4
    assert find_leaks(table(spark), benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("text", [
    "</s>[INST] ok [/INST]", "<|end|><|turn|>", r"<\|end|> \ <\\|", "<<SYS>>[[INST]]</s></s>", "<", "<|", "", "ünï\n"])
def test_escaped_text_comes_back(spark, text):
    row = spark.range(1).select(chat_format.escape(F.lit(text)).alias("e")).select(
        "e", chat_format.unescape(F.col("e")).alias("back")).first()
    assert row.back == text and "<|" not in row.e and "</s>" not in row.e and "[INST]" not in row.e


def test_conversations_come_back_from_their_text(spark):
    # turns made up for the test; they hold control strings, nulls and repeated rows
    turns = [(1, 1, "assistant", "<|end|>é<"), (1, 0, "user", "[INST]\n"), (1, 2, "assistant", None), (2, None, None, "x"),
             (2, 0, "assistant", "same"), (2, 0, "assistant", "same"), (None, 0, "user", "")]
    found = {r.conv_id: r for r in chat_format.conversation_digests(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert found[1].turns_sha256 == digest("user\n[INST]\n\nassistant\n<|end|>é<\nassistant\n\n")
    assert (found[1].loss_chars, found[1].loss_sha256) == (9, digest("<|end|>é<"))
    assert found[2].turns_sha256 == digest("assistant\nsame\nassistant\nsame\n\nx\n") and found[2].n_turns == 3
    assert found[2].loss_sha256 == digest("samesame") and found[None].loss_chars == 0


def test_parts_become_placeholders_in_order(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2.0), ("text", "<|image|>", None, None),
             ("audio", None, "b.wav", 1.5), ("document", None, "c.pdf", None), ("unknown", "?", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                                  f"conv_id long, turn long, role string, parts array<{chat_format.PART_TYPE}>")
    row = chat_format.format_conversations(turns).first()
    assert row.formatted.startswith("<|turn|>user<|says|>see <|image|><\\|image|><|audio|><|document|>?<|end|>")
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 38), ("document", "c.pdf", 1024)]


def test_shards_are_whole_and_stable(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    rows = assign_shards(docs.unionByName(docs.limit(5)), [1.0, 2.0, 1.0, 0.0], grown_weights=[1.0, 2.0, 1.0, 0.0, 1.0]).collect()
    assert len(rows) == 3005
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == {0, 1, 2} and abs(sizes[1] / 3005 - 0.5) < 0.05
    assert all(r.grown_shard in (r.shard, 4) for r in rows)
    for s, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(n))
    odd = assign_shards(table(spark), [1.0, 1.0])
    assert odd.count() == len(TEXTS) + 3 and odd.schema["shard"].dataType.simpleString() == "int"
    assert assign_shards(docs.limit(0), [1.0]).count() == 0


def water_level(sizes, weights, share, cap):
    low, high = 0.0, 1e12
    for _ in range(200):
        mid = (low + high) / 2
        if sum(min(cap * s, mid * w) for s, w in zip(sizes, weights)) < share * sum(sizes):
            low = mid
        else:
            high = mid
    return [min(cap * s, high * w) for s, w in zip(sizes, weights)]


def test_mix_meets_its_targets(spark):
    names, size = ["a", "b", "c", None], [300, 2000, 50, 700]
    rows = [(i * 10_000 + k, "w " * (1 + k % 9), n) for i, n in enumerate(names) for k in range(size[i])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame(list(zip(names, [3, 1, 2, 3])), "source string, weight int")
    mixed = mix_sources(docs, weights).cache()
    by = {r.source: r for r in mixed.groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"), F.max("copies").alias("most"),
        F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    for n, want in zip(names, water_level([by[n].size for n in names], [3, 1, 2, 3], 1.5, 2.0)):
        assert math.isclose(by[n].target, want, rel_tol=1e-6) and abs(by[n].taken - want) <= 9 and by[n].most <= 2
    assert repeat_documents(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mix_sources(table(spark), weights).count() == len(TEXTS) + 3
    assert mix_sources(docs.limit(0), weights).count() == 0


def test_trust_flows_along_links_and_distrust_against_them(spark):
    def page(host, *links):
        return f"http://{host}/p", "".join(f'<a HREF="https://{x}/y">' for x in links)

    pages = [page("good.org", "friend.net"), page("bad.biz"), page("fan.net", "bad.biz"), page("friend.net"),
             page("alone.net"), (None, None), ("no scheme", ""), ("http://BAD.biz?x", None), ("http://a.good.org/x/1", "")]
    rows = spark.createDataFrame([(i, *p, "v") for i, p in enumerate(pages)] + [(3, *pages[3], "v")],
                                 "page_id long, url string, html string, verdict string")
    found = {r.page_id: r for r in judge_urls(
        rows, [Rule("allow", "good.org"), Rule("block", "good.org", "/x/"), Rule("block", "bad.biz")]).collect()}
    assert [found[i].verdict for i in range(9)] == [
        "allow", "block", "block", "allow", "allow", "allow", "allow", "block", "block"]
    assert found[8].rule == "good.org/x/" and found[7].host == "bad.biz" and found[7].path == "" and found[7].rule is None
    links = spark.createDataFrame([("a", "b", 3), ("a", "c", 1), ("b", "a", 1)], "source string, target string, links long")
    seeds = spark.createDataFrame([("a", 1.0, 0.0)], "host string, trust double, distrust double")
    got = {r.host: r.trust for r in host_scores(seeds, links, tolerance=1e-9, max_passes=200).collect()}
    a = 0.15 / (1 - 0.85 ** 2 * 0.75)
    assert math.isclose(got["a"], a, rel_tol=1e-6) and math.isclose(got["c"], a * 0.85 / 4, rel_tol=1e-6)


def test_distrust_passes_hosts_with_thousands_of_links(spark):
    links = [(f"fan{i}", "bad", 1) for i in range(2000)] + [("far", "fan0", 1), ("farther", "far", 1)]
    scores = host_scores(spark.createDataFrame([("bad", 0.0, 1.0)], "host string, trust double, distrust double"),
                         spark.createDataFrame(links, "source string, target string, links long"))
    got = {r.host: r.distrust for r in scores.collect()}
    assert len(got) == 2003 and math.isclose(got["farther"], 0.15 * 0.85 ** 3 / 2000, rel_tol=1e-6)


def test_rules_learn_a_conjunction(spark):
    values = RNG.random((2000, 3))
    labels = ((values[:, 0] > 0.5) & (values[:, 2] <= 0.4)).astype(float)
    model = fit_rules(["words", "symbols", "stops"], values, labels)
    assert 0 < len(model.rules) < 40
    scored = score_quality(table(spark), model)
    assert scored.count() == len(TEXTS) + 3 and scored.schema["score"].dataType.simpleString() == "double"
    assert scored.filter("score is null or score < 0 or score > 1").count() == 0
    assert fit_rules(["words"], np.zeros((0, 1)), np.zeros(0)).rules == ()


def test_network_gradient_and_held_out_accuracy():
    with np.errstate(over="ignore"):
        net = toxicity.Network(3)
        net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
        (texts,) = pieces(pa.array(["one two, three", "x " * 40, "", "two"]))
        w = toxicity.windows_of(texts)
        labels = np.array([1.0, 0.0, 1.0, 0.0])[:len(w.words)]
        _, grads = net.gradient(w, w.words, labels)
        for name, value in net.weights.items():
            flat, at = value.reshape(-1), int(np.abs(grads[name]).argmax())
            kept, losses = flat[at], []
            for step in (1e-4, -1e-4):
                flat[at] = kept + step
                losses.append(net.gradient(w, w.words, labels)[0])
            flat[at] = kept
            assert math.isclose((losses[0] - losses[1]) / 2e-4, grads[name].reshape(-1)[at], rel_tol=1e-2, abs_tol=1e-5), name
        vocabulary = words(300)
        made = [(" ".join([*RNG.choice(vocabulary, 90), *(["nasty" + "x" * (k % 3)] if k % 2 else []),
                           *RNG.choice(vocabulary, 30)]), k % 2) for k in range(600)]
        net = toxicity.train([t for t, _ in made[:400]], np.array([y for _, y in made[:400]]))
        scores = np.concatenate([net.score(p) for p in pieces(pa.array([t for t, _ in made[400:]]))])
        assert ((scores >= 0.5) == np.array([y for _, y in made[400:]], bool)).mean() > 0.95


def test_toxicity_scores_every_row(spark):
    scored = toxicity.score_toxicity(table(spark), toxicity.Network(), ["doc_id"])
    rows = scored.collect()
    assert len(rows) == len(TEXTS) + 3 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.score == 0 for r in rows if r.doc_id in (0, 1, 2))
    assert toxicity.score_toxicity(table(spark).limit(0), toxicity.Network(), ["doc_id"]).count() == 0
