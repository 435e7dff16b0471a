"""Small hand-built inputs with known answers, including odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidewater.functions import text as tf
from tidewater.plans import accounts, employees, flights, text
from tidewater.sources.literal import integer_sequence

ACCOUNT_SCHEMA = "account_id BIGINT, name STRING, age BIGINT, gender STRING, email STRING, is_active BOOLEAN"
EMPLOYEE_SCHEMA = "id BIGINT, name STRING, joining_date STRING, dept_id STRING, is_active BOOLEAN"
DEPARTMENT_SCHEMA = "id STRING, dept_name STRING"

# employee and department records made up for the test
EMPLOYEES = [
    (11, "Ida Moss", "2012-11-30", "G20", True),
    (12, "Olaf Reed", "2009-06-15", "G20", False),
    (13, "Nour Quill", "2016-02-29", "G30", True),
    (14, "Pia Storm", "2018-12-01", "G10", True),
    (15, "Rune Vale", "2011-03-08", "G30", None),
]
DEPARTMENTS = [("G10", "Bakery"), ("G20", "Garage"), ("G30", "Library")]


@pytest.fixture()
def staff(spark):
    return spark.createDataFrame(EMPLOYEES, EMPLOYEE_SCHEMA), spark.createDataFrame(DEPARTMENTS, DEPARTMENT_SCHEMA)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((v is not None, v if v is not None else 0) for v in t))


# ------------------------------------------------------------------ accounts

def test_account_adults_and_status(spark):
    # names and e-mail addresses made up for the test
    data = spark.createDataFrame([
        (1, "Yara Finch", 44, "F", "yara@example.org", True),
        (2, "Bo Lind", 9, "M", "bo@example.org", True),
        (3, "Ines Oak", 71, "X", "ines@example.org", False),
        (4, "Inactive Adult", 18, "F", "a@foo.com", False),
        (5, "Active Minor", 17, "M", "m@foo.com", True),
        (6, "Unknown", None, None, None, None),
    ], ACCOUNT_SCHEMA)
    assert rows(accounts.adults(data), "account_id") == [(1,), (3,), (4,)]
    assert dict(rows(accounts.with_status(data), "account_id", "status")) == {
        1: "approved", 2: "approved", 3: "rejected", 4: "rejected", 5: "approved", 6: "rejected"}
    nested = accounts.nested_status(data)
    assert nested.schema["account"].dataType.fieldNames() == accounts.ACCOUNT_COLUMNS
    assert nested.filter(F.col("account").isNull()).count() == 0
    assert rows(accounts.age_as_text(data), "account_id", "age")[:3] == [(1, "44"), (2, "9"), (3, "71")]


def test_rows_as_json_parse_back(spark, small):
    import json

    data = accounts.read_accounts(spark, small)
    lines = accounts.account_rows_as_json(spark, small).collect()
    parsed = sorted(tuple(json.loads(r.value).get(c) for c in accounts.ACCOUNT_COLUMNS) for r in lines)
    assert parsed == rows(data, *accounts.ACCOUNT_COLUMNS)


def test_screening_writes_four_outputs(spark, small, scratch):
    paths = [os.path.join(scratch, n) for n in ("adults", "age", "emails", "status")]
    status = accounts.run_screening(spark, f"{small}/accounts.parquet", *paths)
    cols = accounts.ACCOUNT_COLUMNS
    assert rows(status, *cols, "status") == rows(accounts.account_status(spark, small), *cols, "status")
    assert rows(spark.read.parquet(paths[0]), *cols) == rows(accounts.account_adults(spark, small), *cols)
    assert rows(spark.read.parquet(paths[1]), *cols) == rows(accounts.account_age_text(spark, small), *cols)
    assert rows(spark.read.parquet(paths[2]), "email") == rows(accounts.account_emails(spark, small), "email")
    assert dict(spark.read.parquet(paths[1]).dtypes)["age"] == "string"


# ------------------------------------------------------------------ employees and departments

def test_sample_department_answers(staff):
    emp, dept = staff
    earliest = employees.earliest_by_name(employees.with_first_department(emp, dept))
    assert rows(earliest, "dept_name", "min_joining_date") == [
        ("Bakery", "2018-12-01"), ("Garage", "2009-06-15"), ("Library", "2011-03-08")]
    assert rows(earliest, "dept_name") == rows(
        employees.earliest_by_name(employees.with_every_department(emp, dept)), "dept_name")
    latest = emp.groupBy("dept_id").agg(employees.latest_with_floor("joining_date").alias("d"), F.max("id").alias("m"))
    assert rows(latest, "dept_id", "d", "m") == [
        ("G10", "2018-12-01", 14), ("G20", "2012-11-30", 12), ("G30", "2016-02-29", 15)]
    assert emp.agg(F.max("id")).first()[0] == 15


def test_unpadded_date_wins_as_text(spark):
    emp = spark.createDataFrame([(0, "a", "2014-07-19", "G10", True), (4, "b", "2014-7-2", "G10", False),
                                 (5, "c", None, "G20", True), (6, "d", "", "G30", True)], EMPLOYEE_SCHEMA)
    got = emp.groupBy("dept_id").agg(employees.latest_with_floor("joining_date", "0000-00-00").alias("d"))
    assert dict(rows(got, "dept_id", "d")) == {"G10": "2014-7-2", "G20": "0000-00-00", "G30": "0000-00-00"}
    low = emp.groupBy("dept_id").agg(employees.earliest_with_ceiling("joining_date", "9999-99-99").alias("d"))
    assert dict(rows(low, "dept_id", "d")) == {"G10": "2014-07-19", "G20": "9999-99-99", "G30": ""}


def test_null_department_id_fails_strict_lookup(spark, staff):
    emp, dept = staff
    emp = emp.unionByName(spark.createDataFrame([(8, "Null", "2001-01-01", None, None)], EMPLOYEE_SCHEMA))
    with pytest.raises(PySparkException, match="missing department id: null"):
        employees.with_first_department(emp, dept).count()
    quarantined = employees.quarantine_unknown_departments(emp, dept)[1]
    assert rows(quarantined, "id", "reason") == [(8, "null_dept_id")]


def test_strict_queries_fail_on_delivered_tables(spark, small):
    for query in (employees.employee_department_first, employees.employee_department_required,
                  employees.dept_earliest_joining_strict, employees.dept_earliest_joining_all_matches):
        with pytest.raises(PySparkException, match="missing department id"):
            query(spark, small).collect()


def test_split_parts_are_disjoint_and_complete(spark, small, scratch):
    emp = employees.read_employees(spark, small)
    from tidewater.operators.splits import split

    parts = split(emp, 3, key="id", seed=42)
    sizes = [p.count() for p in parts]
    assert sum(sizes) == emp.count() and all(sizes)
    again = split(emp.repartition(5), 3, key="id", seed=42)
    for a, b in zip(parts, again):
        assert rows(a, "id", "name") == rows(b, "id", "name")
    paths = employees.run_split(spark, f"{small}/employees.parquet", os.path.join(scratch, "parts"))
    written = [spark.read.parquet(p) for p in paths]
    assert sum(w.count() for w in written) == emp.count()
    assert all(w.columns == employees.EMPLOYEE_COLUMNS for w in written)
    assert rows(employees.employee_split_reunite(spark, small), "id", "name") == rows(emp, "id", "name")


def test_bucket_assignment_is_uniform(spark, sf001):
    buckets = employees.employee_bucket_assignment(spark, sf001)
    counts = dict(rows(buckets.groupBy("bucket").count(), "bucket", "count"))
    total = sum(counts.values())
    assert set(counts) == {0, 1, 2}
    # with fewer than 10,000 rows the bound is looser
    assert all(0.28 * total <= n <= 0.39 * total for n in counts.values())
    per_id = buckets.groupBy("id").agg(F.count_distinct("bucket").alias("b"))
    assert per_id.filter(F.col("b") > 1).count() == 0


def test_quarantine_job_writes_both_sides(spark, small, scratch):
    out = employees.run_quarantine(spark, f"{small}/employees.parquet", f"{small}/departments.parquet",
                                   os.path.join(scratch, "matched"), os.path.join(scratch, "bad"))
    matched = spark.read.parquet(os.path.join(scratch, "matched"))
    assert out.count() + matched.count() == employees.read_employees(spark, small).count()


# ------------------------------------------------------------------ text

SAMPLE = "I'll say 'tis O'Neil's café_2 dogs'"


@pytest.mark.parametrize("tokenizer,expected", [
    ("unicode", "I'll say 'tis O'Neil's café_2 dogs'"),
    ("contraction", "I'l l say tis O Neil's caf dogs"),
    ("ascii", "I'll say 'tis O'Neil's caf dogs'"),
])
def test_tokenizers(spark, tokenizer, expected):
    df = spark.createDataFrame([(SAMPLE,)], "value string")
    assert df.select(tf.tokens("value", tokenizer)).first()[0] == expected.split(" ")


def test_tokens_of_blank_and_punctuation_lines_are_empty(spark):
    df = spark.createDataFrame([("",), ("  \t",), ("-- … «»",)], "value string")
    for tokenizer in ("unicode", "contraction", "ascii"):
        assert [r[0] for r in df.select(tf.tokens("value", tokenizer)).collect()] == [[], [], []]


def test_line_metrics(spark):
    df = spark.createDataFrame([("  King king ",), ("",), ("\t",), ("wonderful café",)], "value string")
    raw = df.agg(*text.length_stat_columns(tf.utf8_length("value"))).first()
    assert (raw.lines, raw.min_length, raw.max_length, raw.sum_length) == (4, 0, 15, 28)
    trimmed = df.agg(*text.length_stat_columns(tf.utf16_length(tf.trim_control("value")))).first()
    assert (trimmed.min_length, trimmed.max_length, trimmed.sum_length) == (0, 14, 23)
    blanks = df.agg(*text.blank_count_columns(F.col("value"))).first()
    assert (blanks.empty_unicode, blanks.nonempty_unicode, blanks.empty_trimmed, blanks.nonempty_trimmed) == (2, 2, 2, 2)
    small = text.words(df, "contraction").agg(*text.small_word_columns(F.col("word"), 9)).first()
    assert small.small_words == 3 and small.tokens == 4


def test_blank_rules_differ_on_nbsp_and_control(spark):
    df = spark.createDataFrame([(" ",), ("\u0001",), ("　 ",), ("x\r",)], "value string")
    got = df.select(tf.is_blank_unicode("value"), tf.is_blank_trimmed("value")).collect()
    assert [tuple(r) for r in got] == [(True, False), (False, True), (True, False), (False, False)]


def test_utf16_length_counts_surrogate_pairs(spark):
    df = spark.createDataFrame([("a😀b",)], "value string")
    assert df.select(tf.utf16_length("value"), tf.utf8_length("value")).first() == (4, 6)


def test_word_count_file_job_and_metrics(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("  King king \n\n\t\nwonderful café\r\n")
    with open(os.path.join(src, "b.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("king's O'Neil\n")
    run = text.run_word_count(spark, f"{src}/*.txt", os.path.join(scratch, "out"), tokenizer="contraction")
    counts = dict(rows(text.read_word_counts(spark, run.output_path), "word", "count"))
    assert counts == {"King": 1, "king": 1, "wonderful": 1, "caf": 1, "king's": 1, "O": 1, "Neil": 1}
    m = run.metrics
    assert m["lines"] == 5 and m["empty_unicode"] == 2 and m["tokens"] == 7 and m["small_words"] == 6
    assert m["max_bytes"] == 16  # the carriage return of line four counts
    clean = text.run_word_count(spark, f"{src}/*.txt", os.path.join(scratch, "out2"), tokenizer="ascii",
                                clean_lines_first=True, shards=3)
    assert clean.metrics["empty_trimmed"] == 2 and clean.metrics["lines"] == 5
    lines = spark.read.text(os.path.join(scratch, "out2")).collect()
    assert sorted(r.value for r in lines) == sorted(["King: 1", "king: 1", "wonderful: 1", "caf: 1",
                                                    "king's: 1", "O'Neil: 1"])


def test_user_tokenizer_matches_native_and_reports_small_words(spark, small):
    native = rows(text.word_count_contraction(spark, small), "word", "count")
    assert rows(text.word_count_user_tokenizer(spark, small), "word", "count") == native
    assert text.user_tokenizer_small_words(spark, small).first().small_words == \
        text.small_word_count(spark, small).first().small_words


def test_top_words_ties_break_by_word(spark, scratch):
    df = spark.createDataFrame([("b a c b a d",)], "value string")
    counts = text.word_counts(df)
    order = [F.col("count").desc(), F.col("word").asc()]
    assert [r.word for r in counts.orderBy(*order).collect()] == ["a", "b", "c", "d"]


def test_approximate_queries_stay_within_bounds(spark, sf001):
    exact_words = text.word_count_unicode(spark, sf001).count()
    est = text.distinct_words_approx(spark, sf001).first().distinct_words
    assert abs(est - exact_words) <= 0.05 * exact_words
    feed = flights.read_flights(spark, sf001)
    exact = dict(rows(feed.groupBy("reporting_airline").agg(F.count_distinct("tail_number")), "reporting_airline",
                      "count(DISTINCT tail_number)"))
    for airline, n in rows(flights.tail_numbers_by_airline_approx(spark, sf001), "reporting_airline", "tail_numbers"):
        assert abs(n - exact[airline]) <= 0.05 * exact[airline]
    lengths = [r[0] for r in text.read_lines(spark, sf001).select(tf.utf8_length("value")).collect()]
    total = len(lengths)
    for q, value in rows(text.line_length_quantiles_approx(spark, sf001), "q", "length"):
        assert value in set(lengths)
        assert sum(v <= value for v in lengths) / total >= q - 0.01
        assert sum(v < value for v in lengths) / total <= q + 0.01


# ------------------------------------------------------------------ flights

# feed records made up for the test, including a cancelled flight, unknown airports,
# a missing distance and a NaN distance
FIXTURE_CSV = """flight_id,FlightDate,Reporting_Airline,Flight_Number_Reporting_Airline,OriginCityName,Origin,DestCityName,Dest,ActualElapsedTime,Distance,Cancelled,Unused
1,2024-01-01,AA,10,"Alpha, AL",AAA,"Beta, BE",BBB,100.00,1500.00,0.00,x
2,2024-01-01,AA,11,"Alpha, AL",AAA,"Gamma, GA",CCC,90.00,1001.00,0.00,x
3,2024-01-01,AA,12,"Beta, BE",BBB,"Alpha, AL",AAA,,1500.00,0.00,x
4,2024-01-01,AA,13,"Alpha, AL",AAA,"Beta, BE",BBB,,1500.00,1.00,x
5,2024-01-01,AA,14,"Beta, BE",BBB,"Gamma, GA",CCC,80.00,1000.00,0.00,x
6,2024-01-01,AA,15,"Alpha, AL",AAA,"Nowhere, NW",ZZZ,80.00,2000.00,0.00,x
7,2024-01-01,AA,16,"Nowhere, NW",ZZZ,"Alpha, AL",AAA,80.00,2000.00,0.00,x
8,2024-01-01,AA,17,"Gamma, GA",CCC,"Alpha, AL",AAA,80.00,,0.00,x
9,2024-01-01,AA,18,"Gamma, GA",CCC,"Beta, BE",BBB,80.00,NaN,0.00,x
"""


@pytest.fixture()
def fixture_files(spark, scratch):
    csv_dir = os.path.join(scratch, "feed")
    os.makedirs(csv_dir)
    with open(os.path.join(csv_dir, "part-1.csv"), "w") as fh:
        fh.write(FIXTURE_CSV)
    airports = os.path.join(scratch, "airports")
    spark.createDataFrame([("AAA", "A", "Alpha", "X", 100), ("BBB", "B", "Beta", "X", 600),
                           ("CCC", "C", "Gamma", "X", -20)], flights.AIRPORT_SCHEMA).write.parquet(airports)
    return csv_dir, airports


def test_altitude_job_from_csv_files(spark, scratch, fixture_files):
    csv_dir, airports = fixture_files
    out = flights.run_altitude_job(spark, f"{csv_dir}/*.csv", airports, os.path.join(scratch, "out"))
    assert rows(out, "origin", "abs_altitude_diff") == [("AAA", 310.0), ("BBB", 500.0)]
    header = [open(os.path.join(scratch, "out", f)).readline().strip()
              for f in os.listdir(os.path.join(scratch, "out")) if f.endswith(".csv")]
    assert set(header) <= {"origin,abs_altitude_diff"} and header
    feed = flights.read_flights_csv(spark, f"{csv_dir}/*.csv")
    assert feed.filter(F.col("origin_city_name") == "Alpha, AL").count() == 4
    sql_form = flights.altitude_diff_sql(spark, feed, spark.read.parquet(airports))
    assert rows(sql_form, "origin", "abs_altitude_diff") == [("AAA", 310.0), ("BBB", 500.0)]
    sql_job = flights.run_altitude_job(spark, f"{csv_dir}/*.csv", airports, os.path.join(scratch, "out_sql"),
                                       use_sql=True)
    assert rows(sql_job, "origin", "abs_altitude_diff") == [("AAA", 310.0), ("BBB", 500.0)]


def test_altitude_limit_caps_pairs(spark, small):
    pairs = flights.altitude_pairs(flights.qualifying_flights(flights.read_flights(spark, small)),
                                   flights.read_airports(spark, small))
    assert pairs.count() > 1000
    ordered = flights.mean_altitude_diff_by_origin(pairs, limit=1000, order_by=["flight_date", "origin", "dest"])
    again = flights.mean_altitude_diff_by_origin(pairs.repartition(3), limit=1000,
                                                 order_by=["flight_date", "origin", "dest"])
    assert rows(ordered, "origin", "abs_altitude_diff") == rows(again, "origin", "abs_altitude_diff")
    capped = pairs.select("origin", "abs_altitude_diff", "flight_date", "dest") \
        .orderBy("flight_date", "origin", "dest").limit(1000)
    assert capped.count() == 1000


def test_csv_ingest_quarantines_unparsable_numbers(spark, scratch, fixture_files):
    csv_dir, _ = fixture_files
    # a record deliberately corrupted for the test: its elapsed time is not a number
    with open(os.path.join(csv_dir, "part-2.csv"), "w") as fh:
        fh.write(FIXTURE_CSV.splitlines()[0] + "\n"
                 + '10,2024-01-02,AA,19,"Alpha, AL",AAA,"Beta, BE",BBB,abc,1500.00,0.00,x\n')
    table = flights.run_csv_ingest(spark, f"{csv_dir}/*.csv", os.path.join(scratch, "typed"),
                                   os.path.join(scratch, "bad"))
    assert table.count() == 9
    bad = spark.read.parquet(os.path.join(scratch, "bad")).collect()
    assert [(r.flight_id, r.bad_field) for r in bad] == [("10", "actual_elapsed_time")]
    typed = dict(rows(table, "flight_id", "distance"))
    assert typed[1] == 1500 and typed[8] is None and typed[9] is None


def test_upsert_merge_is_idempotent(spark, small, scratch):
    feed = flights.read_flights(spark, small)
    table = os.path.join(scratch, "current")
    first, second = feed.filter(F.col("flight_id") % 2 == 0), feed.filter(F.col("flight_id") % 2 == 1)
    flights.merge_corrections(spark, first, table)
    flights.merge_corrections(spark, second, table)
    once = rows(flights.merge_corrections(spark, second.limit(0), table), *flights.FEED_COLUMNS)
    flights.merge_corrections(spark, feed, table)
    assert rows(spark.read.schema(flights.FEED_SCHEMA).parquet(table), *flights.FEED_COLUMNS) == once
    assert once == rows(flights.flights_upsert_corrections(spark, small), *flights.FEED_COLUMNS)
    # a merge touching one date rewrites only that date's partition
    parts = {d: sorted(os.listdir(os.path.join(table, d))) for d in os.listdir(table) if d.startswith("part=")}
    one_day = feed.filter(F.col("flight_date") == "2024-03-15")
    flights.merge_corrections(spark, one_day, table)
    after = {d: sorted(os.listdir(os.path.join(table, d))) for d in os.listdir(table) if d.startswith("part=")}
    changed = [d for d in parts if parts[d] != after[d]]
    assert changed == ["part=2024-03-15"]


def test_merges_keep_flights_without_a_date(spark, small, scratch):
    feed = flights.read_flights(spark, small).limit(3).withColumn("flight_number_reporting_airline", F.col("flight_id"))
    table = os.path.join(scratch, "current")
    for date in ("", " ", None):
        flights.merge_corrections(spark, feed.withColumn("flight_date", F.lit(date).cast("string")), table)
    kept = flights.merge_corrections(spark, feed.limit(0), table)
    assert kept.count() == 9
    assert {r.flight_date for r in kept.collect()} == {"", " ", None}


def test_dedup_job_writes_table(spark, small, scratch):
    out = flights.run_dedup(spark, f"{small}/flights.parquet", os.path.join(scratch, "dedup"))
    assert out.count() == out.select("flight_id").distinct().count()


def test_hops_from_hub_on_a_small_graph(spark):
    from tidewater.operators.graph import bfs_hops

    edges = spark.createDataFrame([("A", "B"), ("B", "C"), ("C", "A"), ("A", "C"), ("D", "A")], "src string, dst string")
    source = spark.createDataFrame([("A",)], "vertex string")
    assert rows(bfs_hops(edges, source), "vertex", "hops") == [("A", 0), ("B", 1), ("C", 1)]


# ------------------------------------------------------------------ sequences

def test_integer_sequences(spark):
    assert [r.value for r in integer_sequence(spark, 3).collect()] == [0, 1, 2]
    assert [r.value for r in integer_sequence(spark, 3, start=1).collect()] == [1, 2, 3]
    assert integer_sequence(spark, 0).count() == 0
    assert integer_sequence(spark, -2).count() == 0


def test_whitespace_only_number_is_quarantined(spark):
    # malformed numeric text made up for the test
    raw = spark.createDataFrame([("1", " ", "1500.00", "0.00", None), ("2", "", "1500.00", "0.00", None)],
                                "flight_id string, actual_elapsed_time string, distance string, "
                                "cancelled string, dep_delay string")
    for name in flights.FEED_COLUMNS:
        if name not in raw.columns:
            raw = raw.withColumn(name, F.lit(None).cast("string"))
    clean, bad = flights.ingest_feed(raw.select(*flights.FEED_COLUMNS))
    assert [r.flight_id for r in bad.collect()] == ["1"]
    assert [r.flight_id for r in clean.collect()] == [2]


def test_jobs_compose_with_transform(spark, capsys):
    from tidewater.sources.literal import show_rows

    df = spark.createDataFrame([("  a b ",), ("",), ("b\r",)], "value string")
    counts = df.transform(text.clean).transform(text.word_counts, "ascii")
    assert rows(counts, "word", "count") == [("a", 1), ("b", 2)]
    show_rows(counts, 1)
    assert '"count":' in capsys.readouterr().out


def test_table_function_and_batch_expander_agree(spark, small):
    lines = text.read_lines(spark, small)
    a = text.user_tokenized_words(lines).groupBy("word").count()
    b = text.table_function_words(lines).groupBy("word").count()
    assert rows(a, "word", "count") == rows(b, "word", "count")


def test_infinity_and_nan_text_are_not_numbers(spark):
    from tidewater.functions.numbers import is_unparsable_number, parse_decimal_text

    df = spark.createDataFrame([("1500.00",), ("NaN",), ("Infinity",), ("-1e3",), ("",), (None,), ("12x",)],
                               "v string")
    got = [tuple(r) for r in df.select(parse_decimal_text("v"), is_unparsable_number("v")).collect()]
    assert got == [(1500.0, False), (None, False), (None, True), (-1000.0, False), (None, False),
                   (None, False), (None, True)]


def test_word_count_file_job_with_a_user_tokenizer(spark, small, scratch):
    lines = text.read_lines(spark, small).select("value")
    src = os.path.join(scratch, "lines")
    lines.write.option("lineSep", "\n").text(src)
    run = text.run_word_count(spark, src, os.path.join(scratch, "out"), tokenizer=text.contraction_words)
    got = rows(text.read_word_counts(spark, run.output_path), "word", "count")
    assert got == rows(text.word_count_contraction(spark, small), "word", "count")
    assert run.metrics["small_words"] == text.small_word_count(spark, small).first().small_words
