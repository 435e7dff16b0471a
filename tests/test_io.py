"""File round trips and empty inputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidewater.functions import text as tf
from tidewater.plans import accounts, flights, text
from tidewater.sources.files import read_csv_by_header, read_parquet, read_text_lines, write_csv, write_parquet, write_text

# lines made up for the test: blank, padded, a trailing carriage return, non-ASCII text
LINES = ["plain", "", "  padded\t", "ends in cr\r", "ünïcödé 😀", " "]


def test_text_round_trip_keeps_every_line(spark, scratch):
    df = spark.createDataFrame([(v,) for v in LINES], "value string")
    out = os.path.join(scratch, "lines")
    write_text(df, out, shards=3)
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 3
    back = read_text_lines(spark, f"{out}/part-*")
    assert sorted(r.value for r in back.collect()) == sorted(LINES)
    named = read_text_lines(spark, out, with_file_name=True)
    assert named.select("file_name").distinct().count() == 3


def test_csv_round_trip_binds_by_header(spark, scratch):
    df = spark.createDataFrame([("a, b", 1, None), ("c", 2, "x")], "city string, n long, extra string")
    out = os.path.join(scratch, "csv")
    write_csv(df, out, shards=2)
    back = read_csv_by_header(spark, f"{out}/*.csv", columns=["n", "city"])
    assert sorted((r.n, r.city) for r in back.collect()) == [("1", "a, b"), ("2", "c")]


def test_csv_files_with_other_column_orders(spark, scratch):
    # two feed files made up for the test
    for name, text in (("a", "origin,dest,n\nAAA,BBB,1\n"), ("b", "n,dest,origin,more\n2,DDD,CCC,x\n3,EEE\n")):
        with open(os.path.join(scratch, f"{name}.csv"), "w") as f:
            f.write(text)
    back = read_csv_by_header(spark, f"{scratch}/*.csv", columns=["origin", "dest", "n"], malformed="bad")
    assert sorted(tuple(r) for r in back.collect() if r.bad is None) == [("AAA", "BBB", "1", None), ("CCC", "DDD", "2", None)]
    assert [r.bad for r in back.collect() if r.bad] == ["3,EEE"]


def feed_file(folder, name, header, *lines):
    """A feed file made up for the test."""
    with open(os.path.join(folder, f"{name}.csv"), "w") as f:
        f.write("\n".join([",".join(header), *lines, ""]))


PUBLIC = {v: k for k, v in flights.CSV_HEADER_NAMES.items()}
FIELDS = ["2024-01-02", "7", "A City", "AAA", "B City", "BBB", "100.00", "1500.00", "0.00"]


def test_feed_files_may_name_columns_either_way(spark, scratch):
    feed_file(scratch, "own", ["flight_id", *flights.NEEDED_COLUMNS], "1," + ",".join(FIELDS))
    feed_file(scratch, "public", [PUBLIC[c] for c in ["flight_id", *flights.NEEDED_COLUMNS]], "2," + ",".join(FIELDS))
    typed, _ = flights.ingest_feed(flights.read_flights_csv(spark, f"{scratch}/*.csv"))
    assert sorted((r.flight_id, str(r.flight_date), r.distance) for r in typed.collect()) == [
        (1, "2024-01-02", 1500), (2, "2024-01-02", 1500)]


def test_short_lines_are_kept_out_whatever_is_read(spark, scratch):
    feed_file(scratch, "a", [*flights.NEEDED_COLUMNS, "unknown_to_the_feed"], ",".join(FIELDS) + ",x", "2024-01-03,8,C City", ",".join(FIELDS))
    typed, rejected = flights.ingest_feed(flights.read_flights_csv(spark, f"{scratch}/*.csv"))
    assert [r.flight_date for r in typed.select("flight_date").collect()] == ["2024-01-02"] and typed.count() == 1
    assert {r.bad_field for r in rejected.select("bad_field").collect()} == {"malformed_line"} and rejected.count() == 2


def test_each_feed_file_needs_its_columns(spark, scratch):
    feed_file(scratch, "whole", flights.NEEDED_COLUMNS, ",".join(FIELDS))
    feed_file(scratch, "part", [c for c in flights.NEEDED_COLUMNS if c != "distance"], ",".join(FIELDS[:8]))
    with pytest.raises(ValueError, match="part.csv has no column distance"):
        flights.read_flights_csv(spark, f"{scratch}/*.csv")


def test_account_lines_of_many_forms(spark):
    # account lines made up for the test
    good = ['{"age": 5, "account_id": 1, "contact": {"email": "a@b"}, "x": [1, "y"]}', '{"age": "6"}', "{}",
            '{"age": null, "name": "  \u00dc ", "is_active": false}']
    bad = [None, "", "[1]", "3", "{} {}", "{},{}", '{"age": 5', '{"age": 5.5}', '{"age": true}', '{"age": "old"}', '{"age": 99999999999999999999}']
    typed, rejected = accounts.parse_account_lines(spark.createDataFrame([(v,) for v in good + bad], "value string"))
    assert {tuple(r) for r in typed.collect()} == {
        (1, None, 5, None, "a@b", None), (None, None, 6, None, None, None), (None,) * 6, (None, "  \u00dc ", None, None, None, False)}
    assert sorted((r.value for r in rejected.collect()), key=repr) == sorted(bad, key=repr)


def test_parquet_round_trip_with_declared_schema(spark, scratch):
    df = spark.createDataFrame([(1, "x", 2.5)], "id int, name string, v double")
    out = os.path.join(scratch, "pq")
    write_parquet(df, out)
    back = read_parquet(spark, out, "v DOUBLE, id BIGINT")
    assert back.dtypes == [("v", "double"), ("id", "bigint")] and back.first() == (2.5, 1)


def test_empty_outputs_and_inputs(spark, scratch):
    empty = spark.createDataFrame([], "value string")
    out = os.path.join(scratch, "empty")
    write_text(empty, out)
    assert read_text_lines(spark, out).count() == 0
    stats = empty.agg(*text.length_stat_columns(tf.utf8_length("value"))).first()
    assert stats.lines == 0 and stats.min_length is None and stats.mean_length is None
    distinct = text.words(empty).agg(F.approx_count_distinct("word").alias("n")).first().n
    assert distinct == 0
    assert text.word_counts(empty).count() == 0
    ids = spark.createDataFrame([], "id long")
    assert ids.agg(F.max("id")).first()[0] is None
