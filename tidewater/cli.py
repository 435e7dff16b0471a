"""Command-line entry points for the file jobs.

    spark-submit --py-files tidewater.zip -m tidewater word-count --input 'books/*.txt' --output out/
    python -m tidewater altitude --flights 'feed/*.csv' --airports airports.parquet --output out/

Each subcommand maps its options onto one job function; the session comes from
``spark-submit`` (or a local one when run with plain ``python``).
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from tidewater.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidewater", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    wc = jobs.add_parser("word-count", help="count words in text files, write 'word: count' lines")
    wc.add_argument("--input", required=True, help="text file pattern")
    wc.add_argument("--output", required=True, help="output folder")
    wc.add_argument("--tokenizer", default="unicode", choices=["unicode", "contraction", "ascii"])
    wc.add_argument("--clean", action="store_true", help="trim lines and drop empty ones first")
    wc.add_argument("--small-word-length", type=int, default=9)
    wc.add_argument("--shards", type=int, default=None)

    alt = jobs.add_parser("altitude", help="mean altitude difference per origin, CSV feed + airports")
    alt.add_argument("--flights", required=True, help="feed CSV file pattern")
    alt.add_argument("--airports", required=True, help="airports Parquet path")
    alt.add_argument("--output", required=True, help="output CSV folder")
    alt.add_argument("--limit", type=int, default=None, help="average over at most this many pairs")
    alt.add_argument("--sql", action="store_true", help="run the SQL form of the job")

    ingest = jobs.add_parser("ingest-flights", help="type feed CSV files, quarantine unparsable records")
    ingest.add_argument("--input", required=True)
    ingest.add_argument("--table", required=True)
    ingest.add_argument("--quarantine", required=True)

    dedup = jobs.add_parser("dedup-flights", help="one row per flight_id")
    dedup.add_argument("--input", required=True)
    dedup.add_argument("--output", required=True)

    merge = jobs.add_parser("merge-corrections", help="merge feed records into the current-record table")
    merge.add_argument("--input", required=True, help="Parquet feed records to merge")
    merge.add_argument("--table", required=True)

    load = jobs.add_parser("load-incrementally", help="load feed files a few at a time, each id once")
    load.add_argument("--input", required=True, help="folder or pattern of Parquet feed files")
    load.add_argument("--table", required=True)
    load.add_argument("--checkpoint", required=True)
    load.add_argument("--files-per-batch", type=int, default=1)

    screen = jobs.add_parser("screen-accounts", help="adults, age as text, e-mails and status")
    screen.add_argument("--input", required=True)
    for name in ("adults", "age-text", "emails", "status"):
        screen.add_argument(f"--{name}", required=True)

    split = jobs.add_parser("split-employees", help="write three repeatable random parts")
    split.add_argument("--input", required=True)
    split.add_argument("--output", required=True)
    split.add_argument("--parts", type=int, default=3)
    split.add_argument("--seed", type=int, default=42)

    quarantine = jobs.add_parser("quarantine-employees", help="split employees by known department id")
    quarantine.add_argument("--employees", required=True)
    quarantine.add_argument("--departments", required=True)
    quarantine.add_argument("--matched", required=True)
    quarantine.add_argument("--quarantine", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> dict:
    """Run one job; returns (and prints as JSON) a short summary."""
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"tidewater-{args.job}")
    from tidewater.plans import accounts, employees, flights, text

    if args.job == "word-count":
        run = text.run_word_count(spark, args.input, args.output, tokenizer=args.tokenizer,
                                  clean_lines_first=args.clean, small_word_length=args.small_word_length,
                                  shards=args.shards)
        summary = {"output": run.output_path, "metrics": run.metrics}
    elif args.job == "altitude":
        result = flights.run_altitude_job(spark, args.flights, args.airports, args.output,
                                          limit=args.limit, use_sql=args.sql)
        summary = {"output": args.output, "origins": result.count()}
    elif args.job == "ingest-flights":
        table = flights.run_csv_ingest(spark, args.input, args.table, args.quarantine)
        summary = {"table": args.table, "records": table.count(),
                   "quarantined": spark.read.parquet(args.quarantine).count()}
    elif args.job == "dedup-flights":
        summary = {"output": args.output, "records": flights.run_dedup(spark, args.input, args.output).count()}
    elif args.job == "merge-corrections":
        merged = flights.merge_corrections(spark, spark.read.parquet(args.input), args.table)
        summary = {"table": args.table, "flights": merged.count()}
    elif args.job == "load-incrementally":
        from tidewater.streaming.jobs import incremental_load

        query = incremental_load(spark, args.input, args.table, args.checkpoint, args.files_per_batch)
        summary = {"table": args.table, "batches": len(query.recentProgress)}
    elif args.job == "screen-accounts":
        status = accounts.run_screening(spark, args.input, args.adults, args.age_text, args.emails, args.status)
        summary = {"status": args.status, "accounts": status.count()}
    elif args.job == "split-employees":
        summary = {"parts": employees.run_split(spark, args.input, args.output, args.parts, args.seed)}
    else:
        bad = employees.run_quarantine(spark, args.employees, args.departments, args.matched, args.quarantine)
        summary = {"quarantine": args.quarantine, "rows": bad.count()}
    print(json.dumps(summary, default=str))
    return summary
