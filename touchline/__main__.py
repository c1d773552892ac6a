"""Command line: ``python -m touchline <job> ...`` (run it with spark-submit
on a cluster). Every job reads the tables from a data folder of Parquet
files named players, player_csv, player_updates and formation_slots."""

from __future__ import annotations

import argparse
import importlib
import json

from pyspark.sql import SparkSession

from touchline.plans import feed, ingest, loads, reports
from touchline.session import RECOMMENDED_CONF
from touchline.sources.sinks import write_relational, write_wide_column


def resolve_job(path: str):
    """A job function from its dotted name: ``squads.club_rankings`` is
    ``touchline.plans.squads.club_rankings``; names with more parts are taken
    below ``touchline`` (``streaming.jobs.stream_dedupe_updates``)."""
    module_name, _, function = path.rpartition(".")
    if not module_name:
        raise ValueError(f"job name {path!r} needs a module, e.g. squads.club_rankings")
    package = "touchline.plans" if "." not in module_name else "touchline"
    job = getattr(importlib.import_module(f"{package}.{module_name}"), function)
    if not callable(job):
        raise ValueError(f"{path!r} is not a job")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="touchline")
    sub = parser.add_subparsers(dest="job", required=True)
    r = sub.add_parser("reports", help="answer the six questions and write the report lines")
    r.add_argument("--data", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--from-csv-lines", action="store_true", help="start from the raw CSV export lines")
    j = sub.add_parser("load-relational", help="write typed players to a JDBC table")
    j.add_argument("--data", required=True)
    j.add_argument("--url", required=True)
    j.add_argument("--table", required=True)
    j.add_argument("--properties", default="{}", help="JSON object: driver, user, password")
    j.add_argument("--unit-aware", action="store_true")
    w = sub.add_parser("load-wide-column", help="copy every player row to a wide-column table")
    w.add_argument("--data", required=True)
    w.add_argument("--keyspace", required=True)
    w.add_argument("--table", required=True)
    w.add_argument("--format", default="org.apache.spark.sql.cassandra")
    i = sub.add_parser("ingest-csv", help="type the raw CSV export lines and quarantine bad ones")
    i.add_argument("--data", required=True)
    i.add_argument("--out", required=True)
    i.add_argument("--quarantine", required=True)
    m = sub.add_parser("apply-updates", help="merge the change feed into the player table")
    m.add_argument("--data", required=True)
    m.add_argument("--out", required=True)
    q = sub.add_parser("run", help="run any job by name and write its result as Parquet")
    q.add_argument("--job", dest="job_path", required=True, help="module and function, e.g. squads.club_rankings or streaming.jobs.stream_dedupe_updates")
    q.add_argument("--data", required=True)
    q.add_argument("--out", required=True, help="new folder for the result (must not exist)")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"touchline-{args.job}")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if args.job == "reports":
        if args.from_csv_lines:
            reports.run_reports_from_csv(spark, args.data, args.out, f"{args.out.rstrip('/')}_quarantine")
        else:
            reports.run_reports(spark, args.data, args.out)
    elif args.job == "load-relational":
        rows = (loads.load_relational_unit_aware if args.unit_aware else loads.load_relational)(spark, args.data)
        write_relational(rows, args.url, args.table, json.loads(args.properties))
    elif args.job == "load-wide-column":
        write_wide_column(loads.load_wide_column(spark, args.data), args.keyspace, args.table, args.format)
    elif args.job == "ingest-csv":
        ingest.ingest_player_csv(spark, args.data, args.out, args.quarantine)
    elif args.job == "apply-updates":
        feed.apply_player_updates(spark, args.data, args.out)
    elif args.job == "run":
        resolve_job(args.job_path)(spark, args.data).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
