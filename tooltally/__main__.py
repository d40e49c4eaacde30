"""Command line: land exports, build the warehouse, or run a report.

    python -m tooltally land EXPORTS_FOLDER LANDED_FOLDER
    python -m tooltally build LANDED_FOLDER WAREHOUSE_FOLDER
    python -m tooltally report activity.monthly_activity LANDED_FOLDER [--as-of "2025-01-01 00:00"]
        [--csv OUTPUT_FOLDER] [--stored WAREHOUSE_FOLDER]

A report is named by its module and function in ``tooltally.plans``. Without
``--csv`` the result is printed; with it, written as one headed CSV file.
With ``--stored`` it reads the loans and checkouts that ``build`` wrote.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from tooltally.plans.common import STORED_LOANS
from tooltally.session import build_session

PLAN_MODULES = ("activity", "ledger", "overdue", "people", "report", "stock", "warehouse")


def resolve(name: str):
    """The plan function ``module.function`` from ``tooltally.plans``."""
    module, _, func = name.partition(".")
    if module not in PLAN_MODULES or not func:
        raise SystemExit(f"unknown report {name!r}; use one of {', '.join(PLAN_MODULES)} as module.function")
    fn = getattr(importlib.import_module(f"tooltally.plans.{module}"), func, None)
    if fn is None or func.startswith("_"):
        raise SystemExit(f"unknown report {name!r}")
    return fn


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tooltally", description=__doc__.split("\n\n")[0])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    sub = parser.add_subparsers(dest="command", required=True)
    land = sub.add_parser("land", help="land raw CSV exports as Parquet tables")
    land.add_argument("exports")
    land.add_argument("landed")
    land.add_argument("--years", type=int, nargs="*")
    build = sub.add_parser("build", help="rebuild every typed table")
    build.add_argument("landed")
    build.add_argument("warehouse")
    rep = sub.add_parser("report", help="run one report")
    rep.add_argument("name")
    rep.add_argument("landed")
    rep.add_argument("--as-of", default=None)
    rep.add_argument("--csv", default=None)
    rep.add_argument("--stored", default=None)
    args = parser.parse_args(argv)

    spark = build_session("tooltally", master=args.master)
    if args.command == "land":
        from tooltally.sources.landing import land_exports

        for table, path in land_exports(spark, args.exports, args.landed, args.years).items():
            print(f"{table}\t{path}")
    elif args.command == "build":
        from tooltally.plans.warehouse import build_warehouse

        build_warehouse(spark, args.landed, target=args.warehouse).show(truncate=False)
    else:
        fn = resolve(args.name)
        if args.stored:
            spark.conf.set(STORED_LOANS, args.stored)
        kwargs = {}
        if args.as_of is not None and "as_of" in inspect.signature(fn).parameters:
            kwargs["as_of"] = args.as_of
        df = fn(spark, args.landed, **kwargs)
        if args.csv:
            from tooltally.plans.warehouse import write_csv_report

            write_csv_report(df, args.csv)
            print(args.csv)
        else:
            df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
