"""Command line: set up a warehouse, run the daily job, a backfill, a mart refresh or a named report.

Examples::

    python -m fxmart init     --source /data/src --warehouse /data/wh --namespace fxmart
    python -m fxmart daily    --source /data/src --warehouse /data/wh --namespace fxmart --date 2023-07-21
    python -m fxmart backfill --source /data/src --warehouse /data/wh --namespace fxmart --first 2023-07-01 --last 2023-07-31
    python -m fxmart refresh  --warehouse /data/wh --namespace fxmart --date 2023-07-21
    python -m fxmart report global_metrics --source /data/src --out /data/out/global_metrics

``--source`` is a folder holding one Parquet table per source (``transfers``, ``currencies``, ...).
"""

from __future__ import annotations

import argparse
import json

from fxmart import entrypoints
from fxmart.plans import daily, mart, setup
from fxmart.session import build_session
from fxmart.sources.parquet import read_table
from fxmart.sources.warehouse import Warehouse


def _warehouse(spark, args) -> Warehouse:
    wh = Warehouse(spark, args.warehouse, args.namespace)
    wh.init_tables()
    return wh


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fxmart")
    parser.add_argument("--master", default="local[*]")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("init", "daily", "backfill", "refresh"):
        p = sub.add_parser(name)
        p.add_argument("--warehouse", required=True)
        p.add_argument("--namespace", default="fxmart")
        if name != "refresh":
            p.add_argument("--source", required=True)
        if name == "init":
            p.add_argument("--reset", action="store_true", help="empty the tables if they exist")
        elif name == "backfill":
            p.add_argument("--first", required=True)
            p.add_argument("--last", required=True)
        else:
            p.add_argument("--date", required=True, help="the run's logical date")
    rep = sub.add_parser("report")
    rep.add_argument("name")
    rep.add_argument("--source", required=True)
    rep.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "report":
        getattr(entrypoints, args.name)(spark, args.source).write.mode("overwrite").parquet(args.out)
        return
    if args.command == "init":
        wh = Warehouse(spark, args.warehouse, args.namespace)
        tx, rates = read_table(spark, args.source, "transfers"), read_table(spark, args.source, "currencies")
        print(json.dumps(setup.init_warehouse(wh, tx, rates, args.reset), default=str))
        return
    wh = _warehouse(spark, args)
    if args.command == "refresh":
        result = mart.refresh_mart_day(wh, args.date)
    else:
        tx, rates = read_table(spark, args.source, "transfers"), read_table(spark, args.source, "currencies")
        if args.command == "daily":
            result = daily.daily_run(wh, tx, rates, args.date)
        else:
            result = daily.backfill(wh, tx, rates, args.first, args.last)
    print(json.dumps(result, default=str))


if __name__ == "__main__":
    main()
