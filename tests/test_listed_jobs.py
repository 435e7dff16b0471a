"""Jobs over accounts, flights and files against plain Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import regex

from tidewater.plans import accounts, flights, text


def rows(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def number(value):
    return float(value) if value and re.fullmatch(r"\s*-?\d+(\.\d*)?\s*", value) else None


def day(value):
    try:
        return dt.date(*map(int, value.split("-"))) if value else None
    except (TypeError, ValueError):
        return None


def test_duplicate_candidates(spark, sf001):
    groups = defaultdict(set)
    for r in rows(spark, sf001, "accounts"):
        if r.name is not None and r.age is not None:
            groups[regex.sub(r"\p{White_Space}+", " ", r.name).strip(" ").lower(), r.age].add(r.account_id)
    wanted = {(*key, tuple(sorted(ids)), min(ids)) for key, ids in groups.items() if len(ids) > 1}
    found = accounts.account_duplicate_candidates(spark, sf001).collect()
    assert {(r.name_key, r.age, tuple(r.account_ids), r.keep_account_id) for r in found} == wanted and wanted
    assert len(found) == len(wanted)


def test_last_airports(spark, small):
    last = {}
    for r in rows(spark, small, "flights"):
        if number(r.cancelled) == 0 and day(r.flight_date):
            seen = (day(r.flight_date), r.ingested_at, r.flight_id, r.dest)
            last[r.tail_number] = max(last.get(r.tail_number, seen), seen)
    found = flights.aircraft_last_airport(spark, small).collect()
    assert len(found) == len(last)
    assert {r.tail_number: (r.flight_date, r.flight_id, r.airport) for r in found} == {
        k: (v[0], v[2], v[3]) for k, v in last.items()}


def test_punctuality(spark, small):
    current = {}
    for r in rows(spark, small, "flights"):
        key = (r.flight_date, r.reporting_airline, r.flight_number_reporting_airline, r.origin)
        if key not in current or (r.ingested_at, r.flight_id) > (current[key].ingested_at, current[key].flight_id):
            current[key] = r
    delays = defaultdict(list)
    for r in current.values():
        if number(r.cancelled) == 0 and number(r.dep_delay) is not None and day(r.flight_date):
            delays[r.reporting_airline, day(r.flight_date).strftime("%Y-%m")].append(number(r.dep_delay))
    found = flights.airline_punctuality_by_month(spark, small).collect()
    assert len(found) == len(delays)
    for r in found:
        d = delays[r.reporting_airline, r.month]
        late = sum(x >= 15 for x in d)
        assert (r.flights, r.delayed) == (len(d), late) and math.isclose(r.delayed_share, late / len(d))
        assert math.isclose(r.mean_dep_delay, sum(d) / len(d), abs_tol=1e-9)


def test_file_keywords(spark, small):
    counts = defaultdict(Counter)
    for r in rows(spark, small, "text_lines"):
        counts[r.file_name].update(w.lower() for w in regex.findall(r"[\p{L}\p{N}_']+", r.value or ""))
    holders = Counter(w for words in counts.values() for w in words)
    found = defaultdict(list)
    for r in text.file_keywords(spark, small).orderBy("file_name", "rank").collect():
        assert counts[r.file_name][r.word] == r["count"]
        found[r.file_name].append(r.score)
    for name, words in counts.items():
        scores = sorted((n * math.log(len(counts) / holders[w]) for w, n in words.items()), reverse=True)[:10]
        assert len(found[name]) == len(scores) and all(abs(a - b) < 2e-6 for a, b in zip(found[name], scores))


def test_word_collocations(spark, small):
    counts, firsts, seconds = Counter(), Counter(), Counter()
    for r in rows(spark, small, "text_lines"):
        words = [w.lower() for w in regex.findall(r"[\p{L}\p{N}_']+", r.value)]
        counts.update(zip(words, words[1:]))
    for (a, b), n in counts.items():
        firsts[a] += n
        seconds[b] += n
    every = counts.total()
    wanted = {(a, b, n): n * every / (firsts[a] * seconds[b]) for (a, b), n in counts.items() if n >= 5}
    found = {tuple(r)[:3]: r.lift for r in text.word_collocations(spark, small).collect()}
    assert found.keys() == wanted.keys() and all(math.isclose(found[k], wanted[k]) for k in wanted) and wanted
