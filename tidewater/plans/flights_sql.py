"""DuckDB statements of what the flights queries return, over views ``flights`` and ``airports``.

Numbers stored as text are parsed with ``TRY_CAST``; NaN is mapped to null explicitly.
"""


def _num(column: str) -> str:
    """Decimal text to DOUBLE; empty, NaN, null and unparsable text become NULL."""
    return (f"(CASE WHEN isnan(TRY_CAST({column} AS DOUBLE)) OR isinf(TRY_CAST({column} AS DOUBLE)) THEN NULL "
            f"ELSE TRY_CAST({column} AS DOUBLE) END)")


def _loose_date(column: str) -> str:
    """YYYY-M-D text (one- or two-digit month and day) to DATE; invalid text becomes NULL."""
    return (f"(CASE WHEN regexp_full_match({column}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') THEN "
            f"TRY_CAST(split_part({column}, '-', 1) || '-' || lpad(split_part({column}, '-', 2), 2, '0') "
            f"|| '-' || lpad(split_part({column}, '-', 3), 2, '0') AS DATE) END)")


_QUALIFYING = f"""
SELECT flight_date, flight_number_reporting_airline, origin_city_name, origin, dest_city_name, dest,
       {_num('actual_elapsed_time')} AS elapse_time,
       CAST(trunc({_num('distance')}) AS BIGINT) AS distance
FROM flights
WHERE {_num('cancelled')} = 0 AND {_num('distance')} > 1000
"""

_PAIRS = f"""
SELECT q.flight_date, q.flight_number_reporting_airline, q.origin, q.dest,
       a.altitude AS origin_altitude, b.altitude AS dest_altitude,
       abs(b.altitude - a.altitude) AS abs_altitude_diff
FROM ({_QUALIFYING}) AS q
JOIN airports AS a ON q.origin = a.iata
JOIN airports AS b ON q.dest = b.iata
WHERE a.altitude IS NOT NULL AND b.altitude IS NOT NULL
"""

FLIGHTS_TYPED_PROJECTION_SQL = _QUALIFYING

FLIGHTS_AIRPORT_ALTITUDE_PAIRS_SQL = _PAIRS

FLIGHTS_ALTITUDE_DIFF_BY_ORIGIN_SQL = f"""
SELECT origin, avg(abs_altitude_diff) AS abs_altitude_diff FROM ({_PAIRS}) GROUP BY origin
"""

ROUTE_ALTITUDE_PROFILE_SQL = f"""
SELECT origin, dest, count(*) AS pairs, avg(abs_altitude_diff) AS mean_abs_altitude_diff
FROM ({_PAIRS}) GROUP BY origin, dest
"""

FLIGHTS_NUMERIC_MEANS_BY_ORIGIN_SQL = f"""
SELECT origin, avg(flight_number_reporting_airline) AS flight_number_reporting_airline,
       avg(elapse_time) AS elapse_time, avg(distance) AS distance
FROM ({_QUALIFYING}) GROUP BY origin
"""

ROUTE_FLIGHT_COUNTS_SQL = """
SELECT origin, dest, count(DISTINCT flight_id) AS flights FROM flights GROUP BY origin, dest
"""

AIRLINE_DISTANCE_TOTALS_SQL = f"""
WITH records AS (
  SELECT DISTINCT flight_id, reporting_airline, {_num('distance')} AS distance
  FROM flights WHERE {_num('cancelled')} = 0
)
SELECT reporting_airline, count(*) AS flights, sum(distance) AS total_distance
FROM records GROUP BY reporting_airline
"""

ORIGIN_CANCELLATION_RATE_SQL = f"""
WITH records AS (
  SELECT DISTINCT flight_id, origin, {_num('cancelled')} AS cancelled
  FROM flights WHERE {_num('cancelled')} IS NOT NULL
)
SELECT origin, count(*) AS flights, count(*) FILTER (WHERE cancelled <> 0) AS cancelled_flights,
       count(*) FILTER (WHERE cancelled <> 0) / count(*) AS cancel_rate
FROM records GROUP BY origin
"""

DAILY_FLIGHT_COUNTS_FILLED_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS flight_date
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) AS t(d)
),
counts AS (
  SELECT {_loose_date('flight_date')} AS flight_date, count(DISTINCT flight_id) AS flights
  FROM flights GROUP BY 1
)
SELECT days.flight_date, coalesce(counts.flights, 0) AS flights
FROM days LEFT JOIN counts ON days.flight_date = counts.flight_date
"""

FLIGHTS_QUALITY_REPORT_SQL = f"""
SELECT count(*) AS records,
       count(DISTINCT flight_id) AS distinct_flight_ids,
       count(*) - count(DISTINCT flight_id) AS repeated_records,
       count(*) FILTER (WHERE origin NOT IN (SELECT iata FROM airports)) AS unknown_origin,
       count(*) FILTER (WHERE dest NOT IN (SELECT iata FROM airports)) AS unknown_dest,
       count(*) FILTER (WHERE {_num('distance')} IS NULL) AS missing_distance,
       count(*) FILTER (WHERE distance = 'NaN') AS nan_distance,
       count(*) FILTER (WHERE {_num('actual_elapsed_time')} IS NULL) AS missing_elapsed,
       count(*) FILTER (WHERE {_num('cancelled')} IS NULL) AS missing_cancelled,
       count(*) FILTER (WHERE NOT regexp_full_match(flight_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')) AS unpadded_dates,
       count(*) FILTER (WHERE ingested_at >= CAST({_loose_date('flight_date')} AS TIMESTAMP) + INTERVAL 72 HOUR)
         AS late_records
FROM flights
"""

AIRPORT_CODE_CONFLICTS_SQL = """
SELECT iata, count(*) AS records, count(DISTINCT altitude) AS distinct_altitudes,
       min(altitude) AS min_altitude, max(altitude) AS max_altitude
FROM airports GROUP BY iata HAVING count(*) > 1
"""

AIRPORT_HOPS_FROM_HUB_SQL = f"""
WITH RECURSIVE
hub AS (
  SELECT origin FROM flights GROUP BY origin
  ORDER BY count(DISTINCT flight_id) DESC, origin ASC LIMIT 1
),
edges AS (
  SELECT DISTINCT origin, dest FROM flights
  WHERE {_num('cancelled')} = 0
    AND origin IN (SELECT iata FROM airports) AND dest IN (SELECT iata FROM airports)
),
walk(airport, hops) AS (
  SELECT origin, 0 FROM hub
  UNION
  SELECT e.dest, w.hops + 1 FROM walk AS w JOIN edges AS e ON e.origin = w.airport
  WHERE w.hops < (SELECT count(DISTINCT iata) FROM airports)
)
SELECT airport, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY airport
"""

FLIGHTS_DEDUP_REDELIVERIES_SQL = """
SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id) = 1
"""

FLIGHTS_UPSERT_CORRECTIONS_SQL = """
SELECT * FROM flights
QUALIFY row_number() OVER (
  PARTITION BY flight_date, reporting_airline, flight_number_reporting_airline, origin
  ORDER BY ingested_at DESC, flight_id DESC) = 1
"""

DAILY_DEPARTURES_LATE_CUTOFF_SQL = f"""
WITH dated AS (
  SELECT flight_id, origin, ingested_at, {_loose_date('flight_date')} AS flight_date FROM flights
)
SELECT origin, flight_date, count(DISTINCT flight_id) AS departures
FROM dated
WHERE flight_date IS NOT NULL AND ingested_at < CAST(flight_date + INTERVAL 8 DAY AS TIMESTAMP)
GROUP BY origin, flight_date
"""

_FIELDS = ("actual_elapsed_time", "distance", "cancelled", "dep_delay")


def _unparsable(column: str) -> str:
    return (f"({column} IS NOT NULL AND {column} <> '' AND {column} <> 'NaN' "
            f"AND (TRY_CAST({column} AS DOUBLE) IS NULL OR isinf(TRY_CAST({column} AS DOUBLE))))")


FLIGHTS_CSV_QUARANTINE_SQL = f"""
SELECT *, CASE {' '.join(f"WHEN {_unparsable(c)} THEN '{c}'" for c in _FIELDS)} END AS bad_field
FROM flights
WHERE {' OR '.join(_unparsable(c) for c in _FIELDS)}
"""

FLIGHTS_CSV_INGEST_SQL = f"""
SELECT flight_id, flight_date, reporting_airline, flight_number_reporting_airline, origin_city_name,
       origin, dest_city_name, dest, {_num('actual_elapsed_time')} AS elapse_time,
       CAST(trunc({_num('distance')}) AS BIGINT) AS distance, {_num('cancelled')} AS cancelled,
       {_num('dep_delay')} AS dep_delay, tail_number, source_file, ingested_at
FROM flights
WHERE NOT ({' OR '.join(_unparsable(c) for c in _FIELDS)})
"""
