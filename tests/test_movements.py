"""Joins and groups by time against brute force, and the movement queries against their statements."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_bag
from tests.conftest import duck_for
from tidewater.operators.temporal import as_of_join, overlapping_pairs
from tidewater.plans import movements, movements_sql

CASES = [
    (movements.flights_aircraft_position, movements_sql.FLIGHTS_AIRCRAFT_POSITION_SQL),
    (movements.aircraft_overlapping_flights, movements_sql.AIRCRAFT_OVERLAPPING_FLIGHTS_SQL),
    (movements.route_service_periods, movements_sql.ROUTE_SERVICE_PERIODS_SQL),
    (movements.traffic_by_country_and_airline, movements_sql.TRAFFIC_BY_COUNTRY_AND_AIRLINE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_its_statement(spark, request, query, sql, scale):
    folder = request.getfixturevalue("sf001" if scale == "sf0.01" else "odd")
    got = query(spark, folder)
    assert not got.isEmpty()
    assert_same_bag(got, duck_for(folder), sql)


def test_last_earlier_record(spark):
    rng = np.random.default_rng(1)
    keys = [None, "a", "b", "c"]
    left = [(i, keys[rng.integers(4)], int(rng.integers(-50, 50))) for i in range(80)]
    right = [(keys[rng.integers(3)], int(rng.integers(-50, 50)), int(v)) for v in range(60)]
    got = as_of_join(spark.createDataFrame(left, "id long, k string, t long"), spark.createDataFrame(right, "k string, t long, v long"),
                     ["k"], "t", ["v"], "last", piece=7).collect()
    want = {i: max(((u, v) for j, u, v in right if j == k and u < t), default=None) for i, k, t in left}
    assert {r.id: r["last"] and tuple(r["last"]) for r in got} == want and len(got) == len(left)


def test_overlaps_across_pieces(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "ab"[i % 2], float(s), float(s + rng.integers(1, 40) / 2)) for i, s in enumerate(rng.integers(0, 60, 60))]
    rows += [(99, "a", 0.0, 100.0), (100, None, 0.0, 9.0), (101, None, 0.0, 9.0)]
    got = overlapping_pairs(spark.createDataFrame(rows, "id long, k string, s double, e double"), "k", "id", "s", "e", piece=5)
    want = {(a[0], b[0], b[2], min(a[3], b[3])) for a in rows for b in rows
            if a[1] and a[1] == b[1] and (a[2], a[0]) < (b[2], b[0]) and b[2] < a[3]}
    found = [tuple(r)[1:] for r in got.collect()]
    assert set(found) == want and len(found) == len(want)


def test_estimates_are_near_a_line_and_never_missing(spark, sf001):
    rows = movements.flight_elapsed_time_estimates(spark, sf001)
    flights = movements.flown(spark, sf001, "distance").select("flight_id", F.col("distance").try_cast("double").alias("miles"))
    found = rows.join(flights, "flight_id").toPandas()
    assert len(found) == rows.count() and np.isfinite(found.estimate).all()
    both = found[np.isfinite(found.miles) & np.isfinite(found.elapse_time)]
    line = np.polyval(np.polyfit(both.miles, both.elapse_time, 1), both.miles)
    estimated, fitted = (np.sqrt(np.mean((both.elapse_time - guess) ** 2)) for guess in (both.estimate, line))
    assert len(both) > 1000 and estimated <= 1.02 * fitted
