"""Command line: run the daily refresh or any report with spark-submit.

    spark-submit -m ordermart refresh --data /landing/day --warehouse hdfs:///marts/orders
    python -m ordermart report customer_rfm --data /landing/day --out /reports/rfm

``refresh`` runs bronze, silver, gold and the model tests and prints every
check; it exits with status 1 when a gate or a model test fails.  ``report``
writes the named report as Parquet (or prints its first rows without
``--out``).
"""

from __future__ import annotations

import argparse
import sys

from ordermart.plans import gold, jobs, refresh, reports
from ordermart.session import build_session
from ordermart.sources.tables import TableStore, read_input


def _report_function(name: str):
    for module in (reports, jobs, gold):
        for attr in (name, f"publish_{name}"):
            fn = getattr(module, attr, None)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ordermart")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="bronze, silver, gold and model tests")
    run.add_argument("--data", required=True, help="folder holding order_lines_raw.parquet")
    run.add_argument("--warehouse", required=True, help="shared folder for the published tables")
    rep = sub.add_parser("report", help="compute one report")
    rep.add_argument("name")
    rep.add_argument("--data", required=True)
    rep.add_argument("--out", help="folder to write the report to as Parquet")
    rep.add_argument("--warehouse", help="shared folder for tables the report publishes")
    args = parser.parse_args(argv)

    conf = {"spark.ordermart.warehouse": args.warehouse} if getattr(args, "warehouse", None) else {}
    spark = build_session(conf=conf)
    if args.command == "refresh":
        result = refresh.full_refresh(read_input(spark, args.data, "order_lines_raw"), TableStore(spark, args.warehouse))
        refresh.checks_frame(spark, result.checks).show(100, truncate=False)
        if result.audit:
            refresh.audit_frame(spark, result.audit).show(truncate=False)
        return 0 if result.succeeded else 1
    df = _report_function(args.name)(spark, args.data)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
