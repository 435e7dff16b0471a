"""Long repeated texts and short benchmark items, made up for the tests."""

from __future__ import annotations

import time
from itertools import combinations

import pytest

from tidewater.llm.decontamination import drop_leaks, find_leaks
from tidewater.llm.line_dedup import drop_repeated_lines


@pytest.mark.parametrize("length", [1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 12, 13])
def test_every_allowed_change_of_an_item_is_found(spark, length):
    item = [f"i{k}" for k in range(length)]
    allowed = length - -(-8 * length // 10)
    texts = {}
    for n in range(allowed + 2):
        for gone in combinations(range(length), n):
            text = " ".join("other" if k in gone else w for k, w in enumerate(item))
            texts[len(texts)] = (f"before {text} after", n <= allowed)
    docs = spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, ""), (3, None), (4, "...")], "item_id long, text string")
    assert {r.doc_id for r in find_leaks(docs, items).collect()} == {i for i, (_, found) in texts.items() if found}


def test_leaks_with_clashing_columns_and_no_items(spark):
    docs = spark.createDataFrame([(1, "a b c", 1), (2, "b c d", 1), (None, "a b c", 1)], "doc_id long, text string, leaked_id long")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert {tuple(r) for r in drop_leaks(docs, items).collect()} == {(2, "b c d", 1), (None, "a b c", 1)}
    assert drop_leaks(docs, items.limit(0)).count() == 3


def test_leaks_in_long_texts(spark):
    """Hits don't carry their whole text along, which for the first text would take tens of gigabytes."""
    item = " ".join(f"i{k}" for k in range(15))
    texts = [f"{item} and " * 4000, *[f"{'x ' * n}{item}{' y' * 300}" for n in range(225, 275, 7)], "x " * 900]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {tuple(r) for r in find_leaks(docs, items).collect()} == {(i, 1, 13) for i in range(len(texts) - 1)}


def test_long_equal_texts_take_seconds(spark):
    lines = [f"line {i}" for i in range(100_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join([*lines, "one more"]))], "doc_id long, text string")
    began = time.time()
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert time.time() - began < 60
    assert got[1].n_removed == 0 and got[2].n_removed == 100_000 and got[2].text == "one more"
