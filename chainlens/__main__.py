"""Command line for scheduled runs.

    python -m chainlens report  --input DIR --output DIR [--sheet PATH | --no-sheet]
                                [--rank-slices N]
    python -m chainlens refresh --input DIR --state DIR [--batch-days N]
    python -m chainlens load-reports --input DIR --output DIR --batch N
    python -m chainlens load-blocks  --input DIR --state DIR --batch N [--granularity month]
    python -m chainlens rollup-blocks --input DIR --output DIR
    python -m chainlens load-dimensions --input DIR --output DIR

``--input`` is a folder with ``provider_daily``, ``providers``, ``network_daily``,
``cost_sheet`` and ``won_blocks`` as ``<name>.parquet``. The Spark session comes from
``spark-submit``; ``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from chainlens.operators.ranking import RANK_SLICES_CONF
from chainlens.plans import curation, incremental, loads, report
from chainlens.plans.blocks import daily_provider_rollup, write_daily_rollup
from chainlens.session import apply_recommended
from chainlens.sources.sinks import write_table
from chainlens.sources.tables import Tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chainlens")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("report", help="write every report result and print the metadata")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--sheet", help="spreadsheet export (CSV or Parquet) instead of the input's")
    p.add_argument("--no-sheet", action="store_true", help="use the network approximation")
    p.add_argument("--rank-slices", type=int,
                   help="spread every ranking over this many range slices")
    p = sub.add_parser("refresh", help="apply newly loaded reward rows to the weekly table")
    p.add_argument("--input", required=True)
    p.add_argument("--state", required=True)
    p.add_argument("--batch-days", type=int, default=1)
    p = sub.add_parser("load-reports", help="quarantine and merge provider-day reports")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--batch", type=int, required=True)
    p = sub.add_parser("load-blocks", help="merge block deliveries into the block ledger")
    p.add_argument("--input", required=True)
    p.add_argument("--state", required=True)
    p.add_argument("--batch", type=int, required=True)
    p.add_argument("--granularity", choices=("day", "month"), default="day",
                   help="partition size of the ledger: day for daily loads, month for backfills")
    p = sub.add_parser("rollup-blocks", help="write the per-day provider rollup of the feed")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("load-dimensions", help="write the provider dimension and network days")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = apply_recommended(
        SparkSession.builder.appName(f"chainlens-{args.command}").getOrCreate())
    if args.command == "report":
        if args.rank_slices:
            spark.conf.set(RANK_SLICES_CONF, str(args.rank_slices))
        paths = {"cost_sheet": args.sheet} if args.sheet else None
        tables = Tables(spark, args.input, paths)
        report.run(spark, tables, args.output, with_sheet=not args.no_sheet).show(truncate=False)
    elif args.command == "refresh":
        incremental.refresh(spark, Tables(spark, args.input), args.state,
                            batch_span=dt.timedelta(days=args.batch_days))
    elif args.command == "load-reports":
        rows = Tables(spark, args.input).provider_daily()
        loads.load_provider_daily(spark, rows, args.output, args.batch)
    elif args.command == "load-blocks":
        from chainlens.streaming.ledger import BlockLedger
        ledger = BlockLedger(spark, args.state, granularity=args.granularity)
        ledger.apply(Tables(spark, args.input).won_blocks(), args.batch)
    elif args.command == "rollup-blocks":
        blocks = curation.won_blocks_current(Tables(spark, args.input).won_blocks())
        write_daily_rollup(daily_provider_rollup(blocks), args.output)
    elif args.command == "load-dimensions":
        t = Tables(spark, args.input)
        write_table(curation.providers_current(t.providers()), f"{args.output}/providers")
        write_table(loads.load_network_daily(spark, t.network_daily(), args.output),
                    f"{args.output}/network_daily")


if __name__ == "__main__":
    main()
