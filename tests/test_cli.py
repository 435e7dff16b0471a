"""The command-line entry points run the file jobs end to end."""

from __future__ import annotations

import os

from tidewater.cli import main


def test_word_count_command(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("King king\n\nwonderful café\n")
    out = os.path.join(scratch, "out")
    summary = main(["word-count", "--input", f"{src}/*.txt", "--output", out, "--tokenizer", "contraction"])
    assert summary["metrics"]["lines"] == 3 and summary["metrics"]["small_words"] == 3
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["King: 1", "caf: 1", "king: 1", "wonderful: 1"]


def test_table_commands(spark, small, scratch):
    def out(name):
        return os.path.join(scratch, name)

    summary = main(["screen-accounts", "--input", f"{small}/accounts.parquet", "--adults", out("a"),
                    "--age-text", out("b"), "--emails", out("c"), "--status", out("d")])
    assert summary["accounts"] == spark.read.parquet(f"{small}/accounts.parquet").count()
    parts = main(["split-employees", "--input", f"{small}/employees.parquet", "--output", out("split")])["parts"]
    assert sum(spark.read.parquet(p).count() for p in parts) == spark.read.parquet(f"{small}/employees.parquet").count()
    dedup = main(["dedup-flights", "--input", f"{small}/flights.parquet", "--output", out("dedup")])
    assert dedup["records"] == spark.read.parquet(f"{small}/flights.parquet").select("flight_id").distinct().count()
    merged = main(["merge-corrections", "--input", f"{small}/flights.parquet", "--table", out("current")])
    assert merged["flights"] > 0
    bad = main(["quarantine-employees", "--employees", f"{small}/employees.parquet", "--departments",
                f"{small}/departments.parquet", "--matched", out("m"), "--quarantine", out("q")])
    assert bad["rows"] > 0


def test_flight_file_commands(spark, small, scratch):
    from tests.test_fixtures import FIXTURE_CSV

    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    with open(os.path.join(feed, "part-1.csv"), "w") as fh:
        fh.write(FIXTURE_CSV)
    airports = os.path.join(scratch, "airports")
    spark.createDataFrame([("AAA", "A", "Alpha", "X", 100), ("BBB", "B", "Beta", "X", 600),
                           ("CCC", "C", "Gamma", "X", -20)],
                          "iata string, name string, city string, country string, altitude long").write.parquet(airports)
    alt = main(["altitude", "--flights", f"{feed}/*.csv", "--airports", airports,
                "--output", os.path.join(scratch, "alt")])
    assert alt["origins"] == 2
    alt_sql = main(["altitude", "--flights", f"{feed}/*.csv", "--airports", airports,
                    "--output", os.path.join(scratch, "alt_sql"), "--sql"])
    assert alt_sql["origins"] == 2
    ingest = main(["ingest-flights", "--input", f"{feed}/*.csv", "--table", os.path.join(scratch, "typed"),
                   "--quarantine", os.path.join(scratch, "bad")])
    assert ingest == {"table": os.path.join(scratch, "typed"), "records": 9, "quarantined": 0}
    load = main(["load-incrementally", "--input", f"{small}/flights.parque[t]", "--table", os.path.join(scratch, "t"),
                 "--checkpoint", os.path.join(scratch, "ck")])
    assert load["batches"] >= 1
    assert spark.read.parquet(os.path.join(scratch, "t")).count() == \
        spark.read.parquet(f"{small}/flights.parquet").select("flight_id").distinct().count()
