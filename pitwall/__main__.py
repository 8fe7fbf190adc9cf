"""Command line: ``python -m pitwall <command> ...``.

Commands
  adopt    take the laps of an existing Parquet table into a landing store, as one load
  ingest   land pending races of a season and round range from the feed
  reland   land again, whole, every race whose landing stopped part way
  repair   land again the laps that landed races lack or hold with outdated values
  compact  merge the small files of a landing store
  refresh  bring the staged, enriched, pace, stint and summary tables up to date, or build them anew
  quality  run the declared checks on the built tables and print failures per rule
  report   run one report over a warehouse folder and write it as Parquet
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame

from pitwall.operators.landing import incomplete_rounds
from pitwall.operators.quality import quality_report
from pitwall.plans import jobs, refresh
from pitwall.plans.ingest import ingest_laps, load_report, reland_races
from pitwall.plans.reconciliation import repair_landed_races
from pitwall.session import build_session
from pitwall.sources.landed import LandedLaps
from pitwall.sources.tables import read_lap_feed, read_raw_laps

REPORTS = sorted(
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name))
    and name not in {"raw", "feed", "sessions", "staged", "enriched", "current", "new_run_folder",
                     "round_reported"}
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
)


def show_report(report: DataFrame, path: str | None) -> None:
    """Write a load report, one row for each race landed, or print all of it."""
    if path:
        report.write.parquet(path)
    else:
        report.orderBy("series", "year", "round_number").show(max(report.count(), 1), truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pitwall", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master; the cluster default when omitted")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest", help="land pending races from the typed feed")
    p.add_argument("--feed", required=True)
    p.add_argument("--raw", required=True)
    p.add_argument("--sessions", required=True)
    p.add_argument("--year", type=int, required=True)
    p.add_argument("--first-round", type=int, required=True)
    p.add_argument("--last-round", type=int, required=True)
    p.add_argument("--report", help="where to write the load report as Parquet; printed when omitted")

    for name, about in (("reland", "land incomplete races again, whole"), ("repair", "land missing and outdated laps again")):
        p = sub.add_parser(name, help=about)
        p.add_argument("--feed", required=True)
        p.add_argument("--raw", required=True)
        p.add_argument("--sessions", required=True)
        p.add_argument("--report", help="where to write the load report as Parquet; printed when omitted")

    p = sub.add_parser("adopt", help="take an existing Parquet table of landed laps into a landing store")
    p.add_argument("--table", required=True)
    p.add_argument("--raw", required=True)

    p = sub.add_parser("compact", help="merge the small files of a landing store")
    p.add_argument("--raw", required=True)

    p = sub.add_parser("refresh", help="bring every built table up to date")
    p.add_argument("--raw", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--rebuild", action="store_true", help="build every table anew, also rows that refreshes keep")
    p.add_argument("--correct", action="store_true", help="build each race anew that new loads touch, from its latest laps")

    p = sub.add_parser("quality", help="check the built tables")
    p.add_argument("--store", required=True)

    p = sub.add_parser("report", help="run one report over a warehouse folder")
    p.add_argument("name", choices=REPORTS)
    p.add_argument("--tables", required=True, help="folder holding raw_laps, lap_feed and race_sessions")
    p.add_argument("--out", required=True, help="where to write the report as Parquet")

    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    if args.command == "ingest":
        landed = ingest_laps(spark, args.feed, args.raw, args.sessions, args.year, args.first_round, args.last_round)
        show_report(load_report(landed), args.report)
    elif args.command == "reland":
        stuck = incomplete_rounds(read_raw_laps(spark, args.raw), read_lap_feed(spark, args.feed, session_type=None))
        show_report(load_report(reland_races(spark, args.feed, args.raw, args.sessions, stuck)), args.report)
    elif args.command == "repair":
        show_report(load_report(repair_landed_races(spark, args.feed, args.raw, args.sessions)), args.report)
    elif args.command == "adopt":
        show_report(load_report(LandedLaps(spark, args.raw).land(read_raw_laps(spark, args.table, missing_ok=False), args.table)), None)
    elif args.command == "compact":
        for folder in LandedLaps(spark, args.raw).merge_small_files():
            print(f"no longer needed: {args.raw}/{folder}")
    elif args.command == "refresh":
        landed = LandedLaps(spark, args.raw)
        if args.rebuild:
            refresh.rebuild_all(spark, read_raw_laps(spark, args.raw), args.store, landed.loads())
        elif args.correct:
            refresh.refresh_races(spark, landed, args.store)
        elif landed.loads():
            refresh.refresh_new_loads(spark, landed, args.store)
        else:
            refresh.refresh_all(spark, read_raw_laps(spark, args.raw), args.store)
        refresh.layer_counts(spark, args.store).show(truncate=False)
    elif args.command == "quality":
        quality_report(refresh.built_tables(spark, args.store)).show(100, truncate=False)
    else:
        getattr(jobs, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
