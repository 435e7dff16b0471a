"""Flights jobs: typed ingestion of the CSV feed, the altitude-difference job and feed analytics.

The feed arrives as text (every field a string). ``parse_feed`` types it once by column
name; every job starts from that typed view so number parsing has one definition:
empty, ``NaN``, null and unparsable text are missing.

The airports list is a fixed-size dimension. Joins against it reduce it to the needed
columns first and broadcast it after a size check, so the flights side, which grows
with the data, is never shuffled for a join. Aggregations over flights are partial
aggregates, so the hub origin (a tenth of all rows) costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import is_padded_iso_date, parse_loose_date
from tidewater.functions.numbers import is_unparsable_number, parse_decimal_text
from tidewater.operators.aggregates import distinct_count_by, grouped_mean
from tidewater.operators.custom import combine_records
from tidewater.operators.graph import bfs_hops
from tidewater.sources.files import TABLE_SCHEMAS, read_csv_by_header, read_parquet, read_table, write_csv

# Columns of the flights feed, in the order the typed table keeps them.
FEED_COLUMNS = [
    "flight_id", "flight_date", "reporting_airline", "flight_number_reporting_airline",
    "origin_city_name", "origin", "dest_city_name", "dest", "actual_elapsed_time",
    "distance", "cancelled", "dep_delay", "tail_number", "source_file", "ingested_at",
]

FEED_SCHEMA = TABLE_SCHEMAS["flights"]

# Header names used by the public on-time performance CSV files, and the names used here.
CSV_HEADER_NAMES = {
    "FlightId": "flight_id",
    "FlightDate": "flight_date",
    "Reporting_Airline": "reporting_airline",
    "Flight_Number_Reporting_Airline": "flight_number_reporting_airline",
    "OriginCityName": "origin_city_name",
    "Origin": "origin",
    "DestCityName": "dest_city_name",
    "Dest": "dest",
    "ActualElapsedTime": "actual_elapsed_time",
    "Distance": "distance",
    "Cancelled": "cancelled",
    "DepDelay": "dep_delay",
    "Tail_Number": "tail_number",
}

# Columns without which a feed file can't be used; the others may be absent and are then null.
NEEDED_COLUMNS = ["flight_date", "flight_number_reporting_airline", "origin_city_name", "origin", "dest_city_name",
                  "dest", "actual_elapsed_time", "distance", "cancelled"]

NUMERIC_TEXT_FIELDS = {"actual_elapsed_time": "elapse_time", "distance": "distance",
                       "cancelled": "cancelled", "dep_delay": "dep_delay"}

AIRPORT_SCHEMA = TABLE_SCHEMAS["airports"]

TYPED_PROJECTION_COLUMNS = ["flight_date", "flight_number_reporting_airline", "origin_city_name",
                            "origin", "dest_city_name", "dest", "elapse_time", "distance"]


# ---------------------------------------------------------------------------------------
# Reading and typing the feed
# ---------------------------------------------------------------------------------------

def read_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw flights feed stored as a table (every feed field as text)."""
    return read_table(spark, tables_dir, "flights")


def read_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, f"{tables_dir.rstrip('/')}/airports.parquet", AIRPORT_SCHEMA)


def read_flights_csv(spark: SparkSession, pattern: str, sep: str = ",") -> DataFrame:
    """Read feed CSV files (many per glob) by header name into the feed's text columns.

    Headers may use either the feed's own names or the public CSV names in
    ``CSV_HEADER_NAMES``. Columns the feed does not know are ignored; missing optional
    columns come back null, and a file without a needed one (``NEEDED_COLUMNS``) is an error. The
    text of a line with more or fewer fields than its header stands in ``malformed_line``.
    """
    df = read_csv_by_header(spark, pattern, sep=sep, malformed="malformed_line", names=CSV_HEADER_NAMES,
                            needed=NEEDED_COLUMNS)
    known = [F.col(name) if name in df.columns else F.lit(None).cast("string").alias(name) for name in FEED_COLUMNS]
    return df.select(*known, "malformed_line")


def offending_field():
    """The first id or numeric field with text that is not a number, or null."""
    ids = [F.when((F.col(c).cast("string") != "") & F.col(c).cast("string").try_cast("long").isNull(), F.lit(c))
           for c in ("flight_id", "flight_number_reporting_airline")]
    return F.coalesce(*ids, *[F.when(is_unparsable_number(F.col(src)), F.lit(src)) for src in NUMERIC_TEXT_FIELDS])


def parse_feed(raw: DataFrame) -> DataFrame:
    """Type the feed by name: ids as BIGINT, numeric text as DOUBLE, load time as TIMESTAMP_NTZ.

    Missing and unparsable numbers become null; ``distance`` becomes whole miles (BIGINT).
    """
    ingested = F.col("ingested_at")
    if dict(raw.dtypes).get("ingested_at") == "string":
        ingested = ingested.try_cast("timestamp_ntz")
    return raw.select(
        F.col("flight_id").cast("string").try_cast("long").alias("flight_id"),
        F.col("flight_date"),
        F.col("reporting_airline"),
        F.col("flight_number_reporting_airline").cast("string").try_cast("long")
        .alias("flight_number_reporting_airline"),
        F.col("origin_city_name"),
        F.col("origin"),
        F.col("dest_city_name"),
        F.col("dest"),
        parse_decimal_text("actual_elapsed_time").alias("elapse_time"),
        parse_decimal_text("distance").cast("long").alias("distance"),
        parse_decimal_text("cancelled").alias("cancelled"),
        parse_decimal_text("dep_delay").alias("dep_delay"),
        F.col("tail_number"),
        F.col("source_file"),
        ingested.cast("timestamp_ntz").alias("ingested_at"),
    )


def ingest_feed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into the typed table and the quarantine of unparsable records.

    The quarantine keeps the raw text of each rejected record plus ``bad_field``, which is
    ``malformed_line`` for a line whose fields don't fit its header.
    """
    bad = offending_field()
    if "malformed_line" in raw.columns:
        bad = F.when(F.col("malformed_line").isNotNull(), F.lit("malformed_line")).otherwise(bad)
    tagged = raw.withColumn("bad_field", bad)
    clean = parse_feed(tagged.filter(F.col("bad_field").isNull()))
    quarantined = tagged.filter(F.col("bad_field").isNotNull())
    return clean, quarantined


def qualifying_flights(raw: DataFrame) -> DataFrame:
    """Uncancelled flights over 1,000 miles, projected to the eight typed fields.

    ``cancelled`` must parse to exactly 0 and ``distance`` to more than 1000; a missing
    distance never passes. The distance test uses the parsed decimal, before narrowing to
    whole miles.
    """
    cancelled = parse_decimal_text("cancelled")
    distance = parse_decimal_text("distance")
    kept = raw.filter((cancelled == 0) & (distance > 1000))
    return kept.select(
        "flight_date",
        F.col("flight_number_reporting_airline").try_cast("long").alias("flight_number_reporting_airline"),
        "origin_city_name", "origin", "dest_city_name", "dest",
        parse_decimal_text("actual_elapsed_time").alias("elapse_time"),
        parse_decimal_text("distance").cast("long").alias("distance"),
    )


def _altitudes(airports: DataFrame) -> DataFrame:
    """Airport codes with a known altitude."""
    return airports.filter(F.col("altitude").isNotNull()).select("iata", "altitude")


def altitude_pairs(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Pair each flight with every airport row of its origin and of its destination.

    Codes match exactly; duplicated codes multiply pairs; pairs missing an airport or an
    altitude are dropped. Both joins are inner joins against a broadcast dimension.
    """
    alt = _altitudes(airports)
    o = alt.select(F.col("iata").alias("__o_iata"), F.col("altitude").alias("origin_altitude"))
    d = alt.select(F.col("iata").alias("__d_iata"), F.col("altitude").alias("dest_altitude"))
    return (flights
            .join(o, flights["origin"] == o["__o_iata"])
            .join(d, flights["dest"] == d["__d_iata"])
            .drop("__o_iata", "__d_iata")
            .withColumn("abs_altitude_diff", F.abs(F.col("dest_altitude") - F.col("origin_altitude"))))


def mean_altitude_diff_by_origin(pairs: DataFrame, limit: int | None = None,
                                 order_by: list[str] | None = None) -> DataFrame:
    """Mean absolute altitude difference per origin over the pairs.

    ``limit`` caps the number of pairs entering the mean (any ``limit`` pairs, or the first
    ones in ``order_by`` order for a repeatable result); ``None`` uses every pair.
    """
    rows = pairs.select("origin", "abs_altitude_diff", *(order_by or []))
    if limit is not None:
        rows = rows.orderBy(*order_by).limit(limit) if order_by else rows.limit(limit)
    return rows.groupBy("origin").agg(F.avg("abs_altitude_diff").alias("abs_altitude_diff"))


# Spark SQL form of the altitude job over two named frames; ``spark.sql(ALTITUDE_JOB_SQL,
# flights=..., airports=...)`` binds the frames without leaving views behind.
ALTITUDE_JOB_SQL = """
SELECT flight.origin, AVG(ABS(CAST(here.altitude - there.altitude AS DOUBLE))) AS abs_altitude_diff
FROM {airports} AS here
JOIN {flights} AS flight ON flight.origin = here.iata
JOIN {airports} AS there ON there.iata = flight.dest
WHERE (here.altitude - there.altitude) IS NOT NULL
GROUP BY flight.origin
"""


def altitude_diff_sql(spark: SparkSession, flights: DataFrame, airports: DataFrame) -> DataFrame:
    """The altitude job written in SQL over the typed flights and the airports."""
    return spark.sql(ALTITUDE_JOB_SQL, flights=qualifying_flights(flights), airports=airports)


def run_altitude_job(spark: SparkSession, flights_pattern: str, airports_path: str,
                     output_path: str, limit: int | None = None,
                     order_by: list[str] | None = None, use_sql: bool = False) -> DataFrame:
    """Read feed CSV files and the airports Parquet file, write the per-origin mean as CSV.

    Lines whose fields don't fit their file's header take no part. The output has a header row with
    ``origin`` first. ``use_sql`` runs the SQL form of the job (no limit). Returns the written result read back.
    """
    flights = read_flights_csv(spark, flights_pattern).filter("malformed_line is null")
    airports = read_parquet(spark, airports_path, AIRPORT_SCHEMA)
    if use_sql:
        result = altitude_diff_sql(spark, flights, airports)
    else:
        result = mean_altitude_diff_by_origin(altitude_pairs(qualifying_flights(flights), airports),
                                              limit, order_by)
    write_csv(result.select("origin", "abs_altitude_diff"), output_path)
    return (spark.read.option("header", "true").schema("origin STRING, abs_altitude_diff DOUBLE")
            .csv(output_path))


# ---------------------------------------------------------------------------------------
# Named queries
# ---------------------------------------------------------------------------------------

def flights_typed_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncancelled flights over 1,000 miles with the eight typed fields of the altitude job."""
    return qualifying_flights(read_flights(spark, tables_dir))


def flights_airport_altitude_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying flights joined to airports in both roles, with the absolute altitude gap."""
    pairs = altitude_pairs(qualifying_flights(read_flights(spark, tables_dir)), read_airports(spark, tables_dir))
    return pairs.select("flight_date", "flight_number_reporting_airline", "origin", "dest",
                        "origin_altitude", "dest_altitude", "abs_altitude_diff")


def flights_altitude_diff_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean origin-destination altitude difference per origin over every qualifying pair."""
    pairs = altitude_pairs(qualifying_flights(read_flights(spark, tables_dir)), read_airports(spark, tables_dir))
    return mean_altitude_diff_by_origin(pairs)


def flights_altitude_diff_limited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same mean, over only 1,000 arbitrary qualifying pairs (the original job's limit)."""
    pairs = altitude_pairs(qualifying_flights(read_flights(spark, tables_dir)), read_airports(spark, tables_dir))
    return mean_altitude_diff_by_origin(pairs, limit=1000)


def flights_numeric_means_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of every numeric column of the typed flights per origin, names kept."""
    typed = qualifying_flights(read_flights(spark, tables_dir))
    means = grouped_mean(typed, ["origin"])
    return means.select("origin", *[F.col(c).cast("double").alias(c)
                                    for c in ("flight_number_reporting_airline", "elapse_time", "distance")])


def flights_altitude_diff_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The altitude job written in Spark SQL over the typed flights and the airports."""
    return altitude_diff_sql(spark, read_flights(spark, tables_dir), read_airports(spark, tables_dir))


def flights_numeric_means_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grouped mean of the typed flights written as pandas-style frame code.

    The frame is a pandas-on-Spark view of the whole table, so ``groupby().mean()`` is one
    distributed aggregation, equal to ``flights_numeric_means_by_origin``.
    """
    from tidewater.operators.custom import frame_transform

    typed = qualifying_flights(read_flights(spark, tables_dir)).select(
        "origin", "flight_number_reporting_airline", "elapse_time", "distance")
    means = frame_transform(typed, lambda frame: frame.groupby("origin").mean(), index_columns=["origin"])
    return means.select("origin", *[F.col(c).cast("double").alias(c)
                                    for c in ("flight_number_reporting_airline", "elapse_time", "distance")])


def route_altitude_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair count and mean absolute altitude difference per origin and destination."""
    pairs = altitude_pairs(qualifying_flights(read_flights(spark, tables_dir)), read_airports(spark, tables_dir))
    return pairs.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("abs_altitude_diff").alias("mean_abs_altitude_diff"))


def route_flight_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct flight records per (origin, dest) code pair, codes as stored."""
    return distinct_count_by(read_flights(spark, tables_dir), ["origin", "dest"], "flight_id", "flights")


def _distinct_records(raw: DataFrame, columns: list) -> DataFrame:
    """One row per flight_id over the given derived columns.

    Rows equal in flight_id are identical copies, so a distinct over (flight_id, derived
    columns) is exactly one row per record, and the shuffle is keyed by flight_id.
    """
    return raw.select(F.col("flight_id"), *columns).distinct()


def airline_distance_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and total distance of uncancelled flight records per airline."""
    raw = read_flights(spark, tables_dir)
    records = _distinct_records(raw.filter(parse_decimal_text("cancelled") == 0), [
        F.col("reporting_airline"), parse_decimal_text("distance").alias("distance")])
    return records.groupBy("reporting_airline").agg(
        F.count(F.lit(1)).alias("flights"), F.sum("distance").alias("total_distance"))


def origin_cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of cancelled flight records per origin, over records with a parsable flag."""
    raw = read_flights(spark, tables_dir)
    flag = parse_decimal_text("cancelled")
    records = _distinct_records(raw.filter(flag.isNotNull()), [F.col("origin"), flag.alias("cancelled")])
    return (records.groupBy("origin")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(F.col("cancelled") != 0).alias("cancelled_flights"))
            .withColumn("cancel_rate", F.col("cancelled_flights") / F.col("flights")))


def _calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    days = (last - first).days + 1
    return spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("flight_date"))


def daily_flight_counts_filled(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Distinct flight records for every day of ``year``, zero on days without flights."""
    raw = read_flights(spark, tables_dir)
    day = parse_loose_date("flight_date")
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    dated = raw.select(day.alias("flight_date"), "flight_id").filter(
        F.col("flight_date").between(F.lit(first), F.lit(last)))
    counts = distinct_count_by(dated, ["flight_date"], "flight_id", "flights")
    calendar = _calendar(spark, first, last)
    # counts has at most one row per day of the year (the filter above), so its size is fixed
    return (calendar.join(F.broadcast(counts), "flight_date", "left")
            .select("flight_date", F.coalesce(F.col("flights"), F.lit(0)).cast("long").alias("flights")))


def _known_codes(airports: DataFrame) -> DataFrame:
    return airports.select("iata").distinct()


def flights_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the feed: copies, unknown airports, missing numbers, odd dates, late loads."""
    raw = read_flights(spark, tables_dir)
    codes = _known_codes(read_airports(spark, tables_dir))
    o = codes.select(F.col("iata").alias("__o"), F.lit(True).alias("__o_known"))
    d = codes.select(F.col("iata").alias("__d"), F.lit(True).alias("__d_known"))
    marked = (raw.join(o, raw["origin"] == o["__o"], "left")
              .join(d, raw["dest"] == d["__d"], "left"))
    day_start = parse_loose_date("flight_date").cast("timestamp_ntz")
    late = F.col("ingested_at") >= day_start + F.expr("INTERVAL 72 HOURS")
    report = marked.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("flight_id").alias("distinct_flight_ids"),
        F.count_if(F.col("__o_known").isNull()).alias("unknown_origin"),
        F.count_if(F.col("__d_known").isNull()).alias("unknown_dest"),
        F.count_if(parse_decimal_text("distance").isNull()).alias("missing_distance"),
        F.count_if(F.col("distance") == "NaN").alias("nan_distance"),
        F.count_if(parse_decimal_text("actual_elapsed_time").isNull()).alias("missing_elapsed"),
        F.count_if(parse_decimal_text("cancelled").isNull()).alias("missing_cancelled"),
        F.count_if(~is_padded_iso_date("flight_date")).alias("unpadded_dates"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_records"),
    )
    return report.select(
        "records", "distinct_flight_ids",
        (F.col("records") - F.col("distinct_flight_ids")).alias("repeated_records"),
        "unknown_origin", "unknown_dest", "missing_distance", "nan_distance", "missing_elapsed",
        "missing_cancelled", "unpadded_dates", "late_records")


def tail_numbers_by_airline_approx(spark: SparkSession, tables_dir: str,
                                   relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tail numbers per airline (about 1% standard error)."""
    raw = read_flights(spark, tables_dir)
    return raw.groupBy("reporting_airline").agg(
        F.approx_count_distinct("tail_number", relative_error).cast("long").alias("tail_numbers"))


def airport_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport codes recorded more than once, with their altitude range."""
    airports = read_airports(spark, tables_dir)
    return (airports.groupBy("iata")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("altitude").alias("distinct_altitudes"),
                 F.min("altitude").alias("min_altitude"),
                 F.max("altitude").alias("max_altitude"))
            .filter(F.col("records") > 1))


def busiest_origin(raw: DataFrame) -> DataFrame:
    """One row: the origin with the most distinct flight records (ties to the smallest code)."""
    counts = distinct_count_by(raw, ["origin"], "flight_id", "flights")
    return counts.orderBy(F.col("flights").desc(), F.col("origin").asc()).limit(1).select(
        F.col("origin").alias("vertex"))


def airport_hops_from_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest flights from the busiest origin to each airport, over uncancelled flights
    between known airports."""
    raw = read_flights(spark, tables_dir)
    codes = _known_codes(read_airports(spark, tables_dir))
    flown = raw.filter(parse_decimal_text("cancelled") == 0).select("origin", "dest")
    edges = (flown.join(codes, flown["origin"] == codes["iata"], "left_semi")
             .join(codes.withColumnRenamed("iata", "__d"), F.col("dest") == F.col("__d"), "left_semi")
             .distinct())
    hops = bfs_hops(edges, busiest_origin(raw), src="origin", dst="dest")
    return hops.select(F.col("vertex").alias("airport"), F.col("hops").cast("int").alias("hops"))


def flights_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed typed by column name, without the records whose numbers do not parse."""
    clean, _ = ingest_feed(read_flights(spark, tables_dir))
    return clean


def flights_csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records whose numeric fields hold text that is not a number, with the first
    offending field; the rows the typed load leaves out."""
    _, quarantined = ingest_feed(read_flights(spark, tables_dir))
    return quarantined.select(*FEED_COLUMNS, "bad_field")


def run_csv_ingest(spark: SparkSession, pattern: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Read feed CSV files by header name, write the typed table and the quarantine.

    Quarantined records keep their raw text and name the offending field in ``bad_field``.
    Returns the typed table read back.
    """
    clean, quarantined = ingest_feed(read_flights_csv(spark, pattern))
    clean.write.parquet(table_path)
    quarantined.write.parquet(quarantine_path)
    return spark.read.parquet(table_path)


def dedup_redeliveries(raw: DataFrame) -> DataFrame:
    """One row per flight_id. Copies are identical, so any of them is the record."""
    return raw.dropDuplicates(["flight_id"])


def flights_dedup_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed without re-delivered copies: one row per flight_id, all columns unchanged."""
    return dedup_redeliveries(read_flights(spark, tables_dir)).select(*FEED_COLUMNS)


def run_dedup(spark: SparkSession, flights_path: str, output_path: str) -> DataFrame:
    """Write the deduplicated feed as Parquet and return it read back."""
    dedup_redeliveries(spark.read.parquet(flights_path)).select(*FEED_COLUMNS) \
        .write.parquet(output_path)
    return spark.read.parquet(output_path)


FLIGHT_KEY = ["flight_date", "reporting_airline", "flight_number_reporting_airline", "origin"]


def latest_per_flight(records: DataFrame, columns: list[str] = FEED_COLUMNS) -> DataFrame:
    """The current record per flight: latest ``ingested_at``, ties to the largest flight_id.

    A max over a struct ordered (ingested_at, flight_id, ...) picks the winner inside one
    partial-then-final aggregate, so the result is independent of row order and merging
    is associative, commutative and idempotent.
    """
    others = [c for c in columns if c not in FLIGHT_KEY and c not in ("ingested_at", "flight_id")]
    best = F.max(F.struct("ingested_at", "flight_id", *others)).alias("__best")
    return (records.groupBy(*FLIGHT_KEY).agg(best)
            .select(*[F.col(f"__best.{c}").alias(c) if c not in FLIGHT_KEY else F.col(c)
                      for c in columns]))


def airline_punctuality_by_month(spark: SparkSession, tables_dir: str, delayed_minutes: float = 15) -> DataFrame:
    """Flights flown, share departing at least ``delayed_minutes`` late and mean delay, per airline and month.

    Corrections replace the records they correct before anything is counted.
    """
    current = latest_per_flight(read_flights(spark, tables_dir), [*FLIGHT_KEY, "cancelled", "dep_delay"])
    delay = parse_decimal_text("dep_delay")
    flown = current.filter(parse_decimal_text("cancelled") == 0).select(
        "reporting_airline", F.date_format(parse_loose_date("flight_date"), "yyyy-MM").alias("month"), delay.alias("delay"))
    monthly = flown.filter("month is not null and delay is not null").groupBy("reporting_airline", "month").agg(
        F.count("*").alias("flights"), F.count_if(F.col("delay") >= delayed_minutes).alias("delayed"),
        F.avg("delay").alias("mean_dep_delay"))
    return monthly.select("reporting_airline", "month", "flights", "delayed",
                          (F.col("delayed") / F.col("flights")).alias("delayed_share"), "mean_dep_delay")


def later_record(one: dict, other: dict) -> dict:
    """The record with the later flight date, then the later load, then the larger id; null counts as earliest."""
    def age(record: dict) -> list:
        return [(record[c] is not None, record[c] or 0) for c in ("flight_date", "ingested_at", "flight_id")]

    return max(one, other, key=age)


def aircraft_last_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each aircraft last landed, found by combining its uncancelled flights two at a time."""
    landed = read_flights(spark, tables_dir).filter(parse_decimal_text("cancelled") == 0).select(
        "tail_number", parse_loose_date("flight_date").alias("flight_date"), F.col("dest").alias("airport"),
        "flight_id", "ingested_at").filter("flight_date is not null")
    return combine_records(landed, ["tail_number"], later_record).drop("ingested_at").select(
        "tail_number", "flight_date", "airport", "flight_id")


def flights_upsert_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per flight (date, airline, number, origin), later loads winning."""
    return latest_per_flight(read_flights(spark, tables_dir))


def _date_part():
    """Folder of a record in the current-record table: its flight date, or ``none``; never empty."""
    return F.when(F.trim("flight_date") == "", F.lit("none")).otherwise(F.coalesce("flight_date", F.lit("none")))


def existing_partitions(spark: SparkSession, updates: DataFrame, table_path: str) -> DataFrame | None:
    """Rows of the current-record table in the date partitions that ``updates`` touch.

    The semi join on the partition column lets Spark prune the scan to those partitions
    (dynamic partition pruning). None when the table does not exist yet.
    """
    from pyspark.errors import AnalysisException

    try:
        existing = spark.read.schema(f"{FEED_SCHEMA}, part STRING").parquet(table_path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    touched = updates.select(_date_part().alias("part")).distinct()
    return existing.join(touched, "part", "left_semi").select(*FEED_COLUMNS)


def merge_corrections(spark: SparkSession, updates: DataFrame, table_path: str) -> DataFrame:
    """Merge ``updates`` into the current-record table at ``table_path`` (created when absent).

    Matched flights are replaced by their later record, new flights are inserted; merging
    the same input again leaves the table unchanged. The table has one folder for
    each flight date (part of the flight key) and one for records without, so a merge reads and rewrites only the
    dates present in ``updates``: the other partitions are neither scanned (the semi join
    on the partition column prunes them) nor rewritten (dynamic partition overwrite). The
    merged rows are checkpointed to the shared checkpoint folder before they replace the
    partitions they were read from.
    """
    from tidewater.session import checkpoint_root

    checkpoint_root(spark)
    updates = updates.select(*FEED_COLUMNS)
    existing = existing_partitions(spark, updates, table_path)
    combined = updates if existing is None else existing.unionByName(updates)
    merged = latest_per_flight(combined).checkpoint()
    # One file for each date, but for days so busy that Spark splits them among several writers.
    (merged.withColumn("part", _date_part()).hint("rebalance", "part")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table_path))
    return spark.read.schema(FEED_SCHEMA).parquet(table_path).select(*FEED_COLUMNS)
