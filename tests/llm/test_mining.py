"""Phrases, main texts and hard negatives on small rows made up for the tests, against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import hard_negatives, main_text, phrases
from tidewater.llm.hard_negatives import mine_hard_negatives, whole_components
from tidewater.llm.main_text import RUN, blocks_of, extract_main_text, suffix_array
from tidewater.llm.phrases import PhraseTrie, mine_phrases

RNG = np.random.default_rng(3)


def phrases_in_python(rows, min_count, top):
    counts, sizes, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        held = Counter()
        for p, a in frequent.items():
            for part in {p[i:i + m] for m in range(2, len(p)) for i in range(len(p) - m + 1)}:
                held[part] = max(held[part], a)
        ranked = []
        for p, a in frequent.items():
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * held[p] < 80 * a or p not in held:
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, i + 1, p.decode(), -a, l, r, sizes[lang]) for i, (_, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(found)


def text_of(n):
    """Skewed words with set phrases, blanks and punctuation between them."""
    words = [f"W{int(k)}" for k in RNG.zipf(1.6, n) % 40]
    return "".join(w + RNG.choice([" ", " ", " ", "\t ", ", ", ".\n", " é "]) for w in words) + "new york city hall"


@pytest.mark.parametrize("in_one_trie", [1_000_000, 7])
def test_phrases_equal_a_plain_count(spark, monkeypatch, in_one_trie):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", in_one_trie)
    rows = [(("en", "de", None)[i % 3], text_of(80)) for i in range(40)]
    rows += [("en", None), (None, ""), ("fr", "one"), ("en", " ,;. "), rows[0], rows[0], ("de", "a " * 300)]
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "lang string, text string, phrase string, a long, n long")
    got = mine_phrases(docs.repartition(3), min_count=6, top=50)
    assert sorted(tuple(r)[:7] for r in got.collect()) == phrases_in_python(rows, 6, 50)


def test_no_phrases(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert mine_phrases(empty).isEmpty()


def test_trie_with_a_crowded_state():
    table = np.array([[1, k] for k in range(3000)] + [[k, 1] for k in range(2, 3000)])
    trie = PhraseTrie(table, np.arange(len(table)))
    ids, found = trie.find(table.reshape(-1), np.tile([True, False], len(table))[:-1], 2)
    assert found[::2].all() and not found[1::2].any() and (ids[::2] == np.arange(len(table))).all()


# Pages made up for the test.
ARTICLE = "<article><header><h1>A &amp; B</h1></header><p class=ad>buy<p>one <b>t</b>wo<br>three\n four" \
          "<div class='comments'>me too</div><form>name</form></article>"


@pytest.mark.parametrize("page, text", [
    ("", ""), ("plain &lt;b&gt; text", "plain <b> text"),
    (f"<head><title>t</title><script>x='</p>'</script></head><header>top</header><nav>menu</nav>{ARTICLE}<footer>end", "A & B one two three four"),
    ("<main><p>x<aside>y</aside>z</main>after", "x z"), ("<div class=ad>never closed<article>text</article>", ""),
    ("<article><div class=ad>open</article><p>out", "out"), ("<article>a<article class=comment>b</article>c</article>", "a c"),
    ("<div class='content with-sidebar'>in</div><div>out</div>", "in"), ("<p title='a>b'>x</p><!-- <p>y</p> -->&nbsp;z", "x z"),
    ("<p>un<script>closed", "un"), ("<p>cut <a href='x", "cut"), ("<div>" * 3000 + "deep" + "</p>" * 3000, "deep"),
])
def test_blocks_of_a_page(page, text):
    assert " ".join(blocks_of(page)[0]) == text


def test_repeated_blocks_of_a_host_go(spark):
    menu, legal = "<div>Home News Sport Weather Travel</div><div>Books Music Film</div>", "<div>All rights reserved by the owner of the site</div>"
    page = "<html><body>{}<p>{}</p>{}</body></html>".format
    own = [" ".join(f"p{i}w{k}" for k in range(30)) for i in range(3)]
    rows = [(i, "h", page(menu, t, legal), "old") for i, t in enumerate(own)]
    # A copied page, another host, odd rows and a page that is all menu.
    rows += [(3, "h", page(menu, own[0], legal), "old"), (4, "other", page(menu, "alone", ""), "old"), rows[0],
             (5, "h", None, None), (None, None, "no <i>host</i>", None), (6, "h", page(menu, "", legal), "")]
    pages = spark.createDataFrame(rows, "page_id long, host string, html string, text string")
    got = extract_main_text(pages.repartition(3), F.col("host"), ["page_id", "text"])
    assert got.columns == ["page_id", "text", "n_chars"]
    whole = "Home News Sport Weather Travel Books Music Film"
    want = [(0, own[0])] * 2 + [(1, own[1]), (2, own[2]), (3, own[0]), (4, f"{whole} alone"), (5, ""), (None, "no host"),
                                (6, f"{whole} All rights reserved by the owner of the site")]
    assert sorted(map(repr, ((r.page_id, r.text, r.n_chars) for r in got.collect()))) == sorted(repr((*w, len(w[1]))) for w in want)
    assert len(whole.split()) >= RUN
    assert extract_main_text(pages.limit(0), F.col("host"), ["page_id"]).isEmpty()


@pytest.mark.parametrize("host_chars", [main_text.HOST_CHARS, 0])
def test_passages_of_a_named_article_stay_in_its_other_versions(spark, monkeypatch, host_chars):
    monkeypatch.setattr(main_text, "HOST_CHARS", host_chars)
    story, menu = " ".join(f"s{k}" for k in range(30)), "Home News Sport Weather Travel Books Music Film"
    own = [" ".join(f"p{i}w{k}" for k in range(10)) for i in range(3)]
    rows = [(0, "h", f"<nav>{menu}</nav><article><p>{own[0]}<p>{story}</article>")]
    rows += [(i, "h", f"<p>{own[i]}<p>{story}<div>{menu}</div>") for i in (1, 2)] + [(3, "other", f"<p>{story}<p>{menu}")]
    pages = spark.createDataFrame([*rows, rows[1]], "page_id long, host string, html string")
    got = extract_main_text(pages.repartition(3), F.col("host"), ["page_id"])
    want = [(i, f"{own[i]} {story}") for i in (0, 1, 1, 2)] + [(3, f"{story} {menu}")]
    assert sorted((r.page_id, r.text) for r in got.collect()) == want


@pytest.mark.parametrize("n_words", [1, 2, 30])
@pytest.mark.parametrize("size", [1, RUN, 200])
def test_suffix_array_equals_sorted_suffixes(size, n_words):
    words = RNG.integers(0, n_words, size)
    places, agrees = suffix_array(words)
    suffixes = sorted(words[at:].tolist() for at in range(size))
    assert [words[at:].tolist() for at in places] == suffixes
    assert agrees.tolist() == [False] + [a[:RUN] == b[:RUN] for a, b in zip(suffixes, suffixes[1:])]


def negatives_in_python(rows):
    found, known = set(), {i: (label, np.array(v)) for i, label, v in rows}
    for i, (label, v) in known.items():
        if i % 10:
            continue
        near = sorted((-int(v @ other), j) for j, (_, other) in known.items() if j != i)
        for own, j in [(-s, j) for s, j in near if known[j][0] == label][:5]:
            fits = [(-s, k) for s, k in near if known[k][0] != label and 30 * own <= -100 * s <= 90 * own]
            found |= {(i, j, rank + 1, k, own, s) for rank, (s, k) in enumerate(fits[:10])}
    return found


@pytest.mark.parametrize("scale", [1, 10**4, 4 * 10**6])
def test_hard_negatives_equal_all_scores(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "SAMPLE", 40)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 20)
    centres = RNG.normal(size=(6, 12))
    rows = [(i, i % 3, [int(x) for x in scale * np.round(9 * centres[i % 6] + RNG.normal(size=12) * 6)]) for i in range(400)]
    odd = [(1000, None, [1] * 12), (1010, 1, None), (None, 1, [1] * 12), rows[0], rows[7]]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows + odd], "id long, label int, vector array<long>, score long, anchor_id long")
    got = [tuple(r) for r in mine_hard_negatives(table.repartition(4), F.col("id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == negatives_in_python(rows)


def test_hard_negatives_without_rows_or_positives(spark):
    schema = "id long, label int, vector array<long>"
    for rows in ([], [(0, 1, [1, 2])], [(0, 1, [1, 2]), (1, 2, [1])], [(0, 1, [0, 0]), (1, 1, []), (2, 2, [3])]):
        got = mine_hard_negatives(spark.createDataFrame(rows, schema), F.col("id") == 0).collect()
        # Where the positive scores nothing, so must its negatives.
        assert [tuple(r) for r in got] == ([(0, 1, 1, 2, 0, 0)] if len(rows) == 3 else [])


def test_components_become_whole_numbers(spark):
    rows = [([0.5, -0.001],), ([math.nan],), ([math.inf, 1.0],), ([None, 1.0],), (None,), ([],)]
    got = spark.createDataFrame(rows, "v array<float>").select(whole_components(F.col("v"), 256).alias("v")).collect()
    assert [r.v for r in got] == [[128, -1], None, None, None, None, []]
