"""Where aircraft and routes were over time, traffic with subtotals, and expected flight times.

All jobs start from the current record of each flight, so corrections and copies don't count twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import parse_loose_date
from tidewater.functions.numbers import parse_decimal_text
from tidewater.operators.temporal import as_of_join, overlapping_pairs, runs
from tidewater.plans.flights import FLIGHT_KEY, latest_per_flight, read_airports, read_flights

DAY_MINUTES = 24 * 60


def flown(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Uncancelled current records, with ``columns`` beside the flight's key and id, and the parsed date as ``day``."""
    wanted = [*FLIGHT_KEY, "flight_id", "ingested_at", "cancelled", *columns]
    current = latest_per_flight(read_flights(spark, tables_dir), wanted)
    return current.filter(parse_decimal_text("cancelled") == 0).withColumn("day", parse_loose_date("flight_date"))


def flights_aircraft_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dated flight with the airport where its aircraft last landed on an earlier day."""
    flights = flown(spark, tables_dir, "tail_number", "dest").filter("day is not null").select(
        "flight_id", "tail_number", "day", "origin", "dest", "ingested_at", F.unix_date("day").alias("day_number"))
    placed = as_of_join(flights.drop("dest", "ingested_at"), flights, ["tail_number"], "day_number",
                        ["ingested_at", "flight_id", "dest"], "previous", piece=30)
    return placed.select(
        "flight_id", "tail_number", F.col("day").alias("flight_date"), "origin",
        F.col("previous.flight_id").alias("previous_flight_id"), F.col("previous.dest").alias("previous_airport"),
        (F.col("day_number") - F.col("previous.day_number")).cast("long").alias("days_between"),
        (F.col("previous.dest") != F.col("origin")).alias("moved"))


def aircraft_overlapping_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of flights that one aircraft is recorded on at the same time.

    The feed has no departure times; a flight departs as many minutes after midnight as its number says.
    """
    start = F.unix_date("day").cast("long") * DAY_MINUTES + F.pmod("flight_number_reporting_airline", F.lit(DAY_MINUTES))
    minutes = parse_decimal_text("actual_elapsed_time")
    flights = flown(spark, tables_dir, "tail_number", "actual_elapsed_time").filter((minutes > 0) & F.col("day").isNotNull())
    timed = flights.select("tail_number", "flight_id", start.cast("double").alias("departs"), (start + minutes).alias("arrives"))
    pairs = overlapping_pairs(timed, "tail_number", "flight_id", "departs", "arrives", piece=DAY_MINUTES / 4)
    return pairs.select("tail_number", F.col("first").alias("flight_id"), F.col("second").alias("other_flight_id"),
                        (F.col("shared_until") - F.col("shared_from")).alias("overlap_minutes"))


def route_service_periods(spark: SparkSession, tables_dir: str, longest_step: int = 7) -> DataFrame:
    """Periods in which a route was flown without a break of more than ``longest_step`` days."""
    days = flown(spark, tables_dir, "dest").filter("day is not null").groupBy("origin", "dest", "day").agg(
        F.count("*").alias("flights"))
    return runs(days, ["origin", "dest"], "day", longest_step, flight_days=F.count("*"), flights=F.sum("flights"))


def traffic_by_country_and_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, cancellations and aircraft per country and airline, with subtotals and a total.

    Records are first added up per aircraft, so that the four levels are made from far fewer rows.
    """
    current = latest_per_flight(read_flights(spark, tables_dir), [*FLIGHT_KEY, "flight_id", "ingested_at", "cancelled", "tail_number"])
    countries = read_airports(spark, tables_dir).groupBy(F.col("iata").alias("origin")).agg(F.min("country").alias("country"))
    per_aircraft = current.groupBy("origin", "reporting_airline", "tail_number").agg(
        F.count("*").alias("flights"), F.count_if(parse_decimal_text("cancelled") == 1).alias("cancelled"))
    country, airline = F.col("country"), F.col("reporting_airline")
    levels = per_aircraft.join(countries, "origin", "left").groupingSets(
        [[country, airline], [country], [airline], []], country, airline).agg(
        F.grouping_id().alias("grouped"), F.sum("flights").alias("flights"), F.sum("cancelled").alias("cancelled"),
        F.count_distinct("tail_number").alias("aircraft"))
    # A bit of the grouping id is set where a column isn't grouped by; a null country leaves it unset.
    names = F.array(*[F.lit(n) for n in ("country_airline", "country", "airline", "total")])
    return levels.select(F.get(names, F.col("grouped").cast("int")).alias("level"), "country", "reporting_airline",
                         "flights", "cancelled", "aircraft")


def flight_elapsed_time_estimates(spark: SparkSession, tables_dir: str, folds: int = 10) -> DataFrame:
    """The elapsed time of every flown flight beside what a line fitted to other flights expects.

    Flights are dealt into ``folds``; the line for one fold, of elapsed time on distance, is fitted to
    the others. A missing distance is taken from the route, else from all flights. Without a line (no other
    flights, or all of one distance), the estimate is the mean of the others, or 0.
    """
    flights = flown(spark, tables_dir, "dest", "distance", "actual_elapsed_time").select(
        "flight_id", "origin", "dest", parse_decimal_text("distance").alias("miles"),
        parse_decimal_text("actual_elapsed_time").alias("elapse_time"), F.pmod(F.xxhash64("flight_id"), F.lit(folds)).alias("fold"))
    known = flights.groupBy("origin", "dest").agg(F.avg("miles").alias("route_miles"))
    usual = flights.agg(F.coalesce(F.avg("miles"), F.lit(0.0))).scalar()

    # One row per fold: the sums that a least-squares line needs, over all other folds.
    x, y = F.col("miles"), F.col("elapse_time")
    sums: dict[str, Column] = {"n": F.count("*"), "sx": F.sum(x), "sy": F.sum(y), "sxx": F.sum(x * x), "sxy": F.sum(x * y)}
    timed = flights.filter("miles is not null and elapse_time is not null").groupBy("fold").agg(*[c.alias(n) for n, c in sums.items()])
    numbers = spark.range(folds).select(F.col("id").alias("own"))
    others = numbers.join(F.broadcast(timed), F.col("fold") != F.col("own"), "left").groupBy("own").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("double").alias(n) for n in sums])
    spread = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(spread > 1e-9 * F.col("n") * F.col("sxx"), (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / spread)
    lines = others.select("own", F.coalesce(slope, F.lit(0.0)).alias("slope"), "n", "sx", "sy")
    lines = lines.select(F.col("own").alias("fold"), "slope", F.coalesce(
        F.try_divide(F.col("sy") - F.col("slope") * F.col("sx"), "n"), F.lit(0.0)).alias("start"))
    miles = F.coalesce("miles", "route_miles", usual)
    return flights.join(known, ["origin", "dest"], "left").join(F.broadcast(lines), "fold").select(
        "flight_id", "elapse_time", (F.col("start") + F.col("slope") * miles).alias("estimate"))
