"""Command line: run the daily refresh, or any single job, on a folder of input tables.

    python -m lendscope refresh --tables /data/lending --as-of 2026-04-25 [--resume]
    python -m lendscope run kpi_summary --tables /data/lending --out /data/reports/kpi
    python -m lendscope rebuild --marts /data/marts --out /data/reports
    python -m lendscope report penetration --marts /data/marts --out /data/reports/penetration [--site MX]

Cluster settings (master, shuffle partitions, output and checkpoint
folders) come from spark-submit or the environment, not from this module.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from . import jobs
from .config import DEFAULT
from .plans import refresh, reports
from .sources import sinks
from .sources.schemas import MARTS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lendscope")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="recompute and publish the four marts")
    r.add_argument("--tables", required=True, help="folder with one Parquet dataset per input table")
    r.add_argument("--out", help="folder for published marts (default: the session's output folder)")
    r.add_argument("--as-of", type=dt.date.fromisoformat, default=None, help="report end date (default: today, UTC)")
    r.add_argument("--resume", action="store_true", help="finish the last refresh if it was interrupted; keeps only marts that it published itself")
    p = sub.add_parser("report", help="compute one report from the published marts, without reading the inputs")
    p.add_argument("name")
    p.add_argument("--marts", help="folder of published marts (default: the session's output folder)")
    p.add_argument("--out", required=True)
    for name in reports.FILTERS:
        p.add_argument(f"--{name.replace('_', '-')}", help=f"only this {name.replace('_', ' ')} (default: all)")
    b = sub.add_parser("rebuild", help="compute and publish every report from the published marts' snapshots")
    b.add_argument("--marts", help="folder of published marts (default: the session's output folder)")
    b.add_argument("--out", help="folder for the reports (default: the session's output folder)")
    j = sub.add_parser("run", help="run one job and write its result as Parquet")
    j.add_argument("job")
    j.add_argument("--tables", required=True)
    j.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"lendscope-{args.command}").getOrCreate()
    if args.command == "refresh":
        as_of = args.as_of or dt.datetime.now(dt.timezone.utc).date()
        out = args.out or f"{sinks.output_root(spark)}/marts"
        refresh.refresh(spark, args.tables, out, DEFAULT.with_as_of(as_of), resume=args.resume).show()
    elif args.command == "report":
        if args.name not in reports.REPORTS:
            parser.error(f"unknown report {args.name!r}")
        folder = args.marts or f"{sinks.output_root(spark)}/marts"
        needs = reports.REPORTS[args.name][0]
        published = {m: sinks.PublishedMart(spark, folder, m, MARTS[m]).read() for m in needs}
        chosen = {f: getattr(args, f) for f in reports.FILTERS}
        reports.report(args.name, published, DEFAULT, **chosen).write.mode("errorifexists").parquet(args.out)
    elif args.command == "rebuild":
        root = sinks.output_root(spark)
        refresh.rebuild_reports(spark, args.marts or f"{root}/marts", args.out or f"{root}/reports", DEFAULT).show(100, truncate=False)
    else:
        job = getattr(jobs, args.job, None)
        if job is None or args.job.startswith("_"):
            parser.error(f"unknown job {args.job!r}")
        job(spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
