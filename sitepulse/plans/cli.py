"""Command line for scheduled runs: `spark-submit sitepulse/plans/cli.py monthly --tables ... --out ...`.

`monthly` and `all` write the monthly reports, `quarterly` the quarterly ones,
`compare` the cross-site comparison (with `--per-site` for per-site outputs).
The reporting date is an argument (default: today in UTC), never read inside
the computation.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from sitepulse.config import PERIOD_MONTH, PERIOD_QUARTER, AnalysisConfig
from sitepulse.plans import tables


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="sitepulse")
    p.add_argument("command", choices=["monthly", "all", "quarterly", "compare"])
    p.add_argument("--tables", required=True, help="folder with ga_events, site_registry and report_runs")
    p.add_argument("--out", required=True, help="output folder; each output is replaced whole")
    p.add_argument("--as-of", default=dt.datetime.now(dt.timezone.utc).date().isoformat())
    p.add_argument("--months", type=int, default=12)
    p.add_argument("--per-site", action="store_true")
    p.add_argument("--site-list", help="JSON file of sites to report by instead of the registry table")
    p.add_argument("--purchase-event", action="append", default=[], help="event name that marks a purchaser; may be repeated")
    p.add_argument("--completion-event", action="append", default=[], help="event name of the last booking stage; may be repeated")
    p.add_argument("--ad-medium", action="append", default=[], help="text in a medium that marks ads; may be repeated")
    p.add_argument("--store", help="land the export in this partitioned store first and report from there")
    p.add_argument("--shards", help="with --store: read the export from one folder per dataset and shard")
    p.add_argument("--csv", action="store_true", help="write the monthly reports as labelled CSV files")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"sitepulse-{args.command}").getOrCreate()
    config = AnalysisConfig().with_events(args.purchase_event, args.completion_event, args.ad_medium)
    kw = {"as_of": args.as_of, "months": args.months, "site_list": args.site_list, "config": config}
    if args.store:
        if args.command == "compare" or args.csv:
            p.error("--store goes with the monthly and quarterly reports")
        period = PERIOD_QUARTER if args.command == "quarterly" else PERIOD_MONTH
        result = tables.scheduled_store_run(spark, args.tables, args.store, args.out, args.shards, period=period, **kw)
    elif args.command == "compare":
        result = tables.comparison_reports(spark, args.tables, out_root=args.out, per_site=args.per_site, **kw)
    elif args.command == "quarterly":
        result = tables.periodic_reports_quarterly(spark, args.tables, out_root=args.out, **kw)
    elif args.csv:
        result = tables.labelled_report_export(spark, args.tables, out_root=args.out, **kw)
    else:
        result = tables.periodic_reports_monthly(spark, args.tables, out_root=args.out, **kw)
    result.show(truncate=False)


if __name__ == "__main__":
    main()
