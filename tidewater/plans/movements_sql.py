"""DuckDB statements of what the movement queries return, over views ``flights`` and ``airports``."""

from tidewater.plans.flights_sql import FLIGHTS_UPSERT_CORRECTIONS_SQL, _num

_DAY = ("CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
        "THEN CAST(TRY_STRPTIME(flight_date, '%Y-%m-%d') AS DATE) END")
_FLOWN = f"""
WITH current AS ({FLIGHTS_UPSERT_CORRECTIONS_SQL}),
flown AS (SELECT *, {_DAY} AS day, {_num('actual_elapsed_time')} AS minutes FROM current WHERE {_num('cancelled')} = 0)
"""

FLIGHTS_AIRCRAFT_POSITION_SQL = _FLOWN + """
, last_of_day AS (SELECT tail_number, day, flight_id, dest FROM flown WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tail_number, day ORDER BY ingested_at DESC, flight_id DESC) = 1)
SELECT f.flight_id, f.tail_number, f.day, f.origin, p.flight_id, p.dest, date_diff('day', p.day, f.day), p.dest <> f.origin
FROM (SELECT * FROM flown WHERE day IS NOT NULL) f
ASOF LEFT JOIN last_of_day p ON f.tail_number = p.tail_number AND f.day > p.day
"""

AIRCRAFT_OVERLAPPING_FLIGHTS_SQL = _FLOWN + """
, timed AS (SELECT tail_number, flight_id, 1440 * date_diff('day', DATE '1970-01-01', day)
              + flight_number_reporting_airline % 1440 AS departs, departs + minutes AS arrives
            FROM flown WHERE day IS NOT NULL AND minutes > 0)
SELECT a.tail_number, a.flight_id, b.flight_id, least(a.arrives, b.arrives) - b.departs
FROM timed a JOIN timed b ON a.tail_number = b.tail_number AND (a.departs, a.flight_id) < (b.departs, b.flight_id)
                         AND b.departs < a.arrives
"""

ROUTE_SERVICE_PERIODS_SQL = _FLOWN + """
, days AS (SELECT origin, dest, day, count(*) AS flights FROM flown WHERE day IS NOT NULL GROUP BY ALL),
steps AS (SELECT *, coalesce(day - lag(day) OVER w > 7, TRUE) AS starts FROM days WINDOW w AS (PARTITION BY origin, dest ORDER BY day)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY origin, dest ORDER BY day) AS period FROM steps)
SELECT origin, dest, min(day), max(day), count(*), CAST(sum(flights) AS BIGINT) FROM numbered GROUP BY origin, dest, period
"""

TRAFFIC_BY_COUNTRY_AND_AIRLINE_SQL = f"""
WITH current AS ({FLIGHTS_UPSERT_CORRECTIONS_SQL}),
located AS (SELECT c.*, a.country FROM current c
            LEFT JOIN (SELECT iata, min(country) AS country FROM airports GROUP BY iata) a ON c.origin = a.iata)
SELECT CASE grouping(country, reporting_airline) WHEN 0 THEN 'country_airline' WHEN 1 THEN 'country' WHEN 2 THEN 'airline'
       ELSE 'total' END, country, reporting_airline, count(*), count(*) FILTER (WHERE {_num('cancelled')} = 1),
       count(DISTINCT tail_number)
FROM located GROUP BY GROUPING SETS ((country, reporting_airline), (country), (reporting_airline), ())
"""

FLIGHT_CORRECTIONS_SQL = """
WITH once AS (SELECT DISTINCT flight_id, flight_date, reporting_airline, flight_number_reporting_airline, origin,
                     ingested_at, actual_elapsed_time FROM flights)
SELECT a.flight_id, b.flight_id, a.actual_elapsed_time, b.actual_elapsed_time
FROM once a JOIN once b USING (flight_date, reporting_airline, flight_number_reporting_airline, origin)
WHERE b.ingested_at > a.ingested_at AND b.ingested_at <= a.ingested_at + INTERVAL 30 DAY
"""

ORIGIN_DAILY_TOTALS_SQL = f"""
WITH current AS ({FLIGHTS_UPSERT_CORRECTIONS_SQL}), dated AS (SELECT *, {_DAY} AS day FROM current)
SELECT origin, day, count(*), count(*) FILTER (WHERE {_num('cancelled')} = 1), coalesce(sum({_num('actual_elapsed_time')}), 0.0)
FROM dated WHERE day IS NOT NULL GROUP BY ALL
"""
