"""Command line: run one job over a landing folder, or rate a folder of season CSV files.

    python -m courtrate list
    python -m courtrate run <job> <landing_folder> [--out PATH] [--show N] [--master local[8]]
    python -m courtrate rate <csv_folder> [--database NAME] [--first-year Y] [--last-year Y] [--master local[8]]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from courtrate.plans import core, extras, refresh, reports, streams
from courtrate.session import build_session

MODULES = (core, reports, extras, refresh, streams)


def jobs() -> dict:
    out = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="courtrate")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding season_files, season_lines and rating_categories")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", default=None)
    rate = sub.add_parser("rate", help="rate a folder of season CSV files into the tables of a database")
    rate.add_argument("folder", help="folder holding the season CSV files, at any depth")
    rate.add_argument("--database", default="default")
    rate.add_argument("--first-year", type=int, default=0)
    rate.add_argument("--last-year", type=int, default=9999)
    rate.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.cmd == "list":
        for name, fn in sorted(registry.items()):
            doc = (fn.__doc__ or name).strip().splitlines()[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.cmd == "rate":
        spark = build_session(args.master, "courtrate-rate")
        rated = refresh.rate_season_folder(spark, args.folder, args.database, args.first_year, args.last_year)
        print(f"{rated.count()} rows rated in {args.database}.player")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job}; try: python -m courtrate list", file=sys.stderr)
        return 2
    spark = build_session(args.master, f"courtrate-{args.job}")
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
