"""Property tests on generated lines and rows."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators.splits import split, union_all
from tidewater.plans import text

# Lines made up for the test, mixing ASCII words, apostrophes, accented and Greek letters,
# digits, tabs, carriage returns, non-breaking spaces and control characters.
ALPHABET = "abcXYZ'éλ_7 \t\r \u0001-."
lines_strategy = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=0, max_size=12)

PYTHON_RULES = {
    "contraction": re.compile(r"[a-zA-Z]+(?:'[a-z])?"),
    "ascii": re.compile(r"[a-zA-Z']+"),
    # letters, numbers and underscore (Python's \w on this alphabet) plus the apostrophe
    "unicode": re.compile(r"(?:[^\W]|')+"),
}


def python_tokens(line: str, tokenizer: str) -> list[str]:
    return PYTHON_RULES[tokenizer].findall(line)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=lines_strategy)
def test_word_counts_equal_a_direct_count(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string").repartition(3)
    for tokenizer in ("contraction", "ascii", "unicode"):
        got = {r.word: r["count"] for r in text.word_counts(df, tokenizer).collect()}
        want = Counter(t for line in lines for t in python_tokens(line, tokenizer))
        assert got == dict(want)
        assert sum(got.values()) == sum(want.values())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ids=st.lists(st.integers(min_value=-2**63, max_value=2**63 - 1), max_size=40),
       parts=st.integers(min_value=1, max_value=5), n=st.integers(min_value=1, max_value=4))
def test_split_and_reunite_preserves_the_bag(spark, ids, parts, n):
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(parts)
    pieces = split(df, n, key="id")
    assert Counter(r.id for r in union_all(pieces).collect()) == Counter(ids)
    seen = [set(r.id for r in p.collect()) for p in pieces]
    for a in range(n):
        for b in range(a + 1, n):
            assert not (seen[a] & seen[b])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["D101", "D102", None, "d101"]),
                               st.one_of(st.none(), st.sampled_from(["2003-04-22", "2003-4-2", "", "1999-12-31"]))),
                     max_size=30),
       parts=st.integers(min_value=1, max_value=6))
def test_aggregates_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "dept_id string, joining_date string")
    one = df.coalesce(1).groupBy("dept_id").agg(F.max("joining_date").alias("m"), F.count(F.lit(1)).alias("n"))
    many = df.repartition(parts).groupBy("dept_id").agg(F.max("joining_date").alias("m"),
                                                        F.count(F.lit(1)).alias("n"))
    assert Counter(map(tuple, one.collect())) == Counter(map(tuple, many.collect()))


KEYS = st.sampled_from(["D101", "D102", "d101", " D101", "D103"])
