"""Command line for the scheduled jobs.

    spark-submit pedalcast/__main__.py refresh --data-dir DIR --target 2025-01 --store DIR
    python -m pedalcast refresh-retrain --data-dir DIR --target 2025-01 --store DIR --bundle DIR
    python -m pedalcast catch-up --data-dir DIR --targets 2024-12 2025-01 --store DIR --bundle DIR
    python -m pedalcast compact  --store DIR
    python -m pedalcast backfill --data-dir DIR --months 2024-10 2024-11 --store DIR
    python -m pedalcast train    --data-dir DIR --store DIR --bundle DIR
    python -m pedalcast forecast --data-dir DIR --store DIR --bundle DIR --out DIR
    python -m pedalcast dashboard --data-dir DIR --store DIR --out DIR

``--data-dir`` holds the landed tables as ``<name>.parquet``; results are written
as Parquet under the folders given.  ``--store`` is the one demand history that all
jobs share; a new store starts with the data folder's history table.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from pedalcast.operators.model import ModelSettings


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pedalcast")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("refresh", help="roll a month of landed trip lines into the demand history")
    p.add_argument("--data-dir", required=True)
    p.add_argument("--target", required=True, help="yyyy-MM")
    p.add_argument("--store", required=True, help="month-partitioned demand history folder")
    p.add_argument("--archives", help="folder of landed trip zip archives (default: the trip_lines table)")
    p = sub.add_parser("refresh-retrain", help="refresh the history for a month, then retrain the demand model on it")
    p.add_argument("--data-dir", required=True)
    p.add_argument("--target", required=True, help="yyyy-MM")
    p.add_argument("--store", required=True)
    p.add_argument("--bundle", required=True)
    p.add_argument("--trees", type=int, default=ModelSettings.trees)
    p = sub.add_parser("catch-up", help="run missed monthly refreshes in order, then retrain and renew the dashboard")
    p.add_argument("--data-dir", required=True)
    p.add_argument("--targets", nargs="+", required=True, help="yyyy-MM, in order")
    p.add_argument("--store", required=True)
    p.add_argument("--bundle", required=True)
    p = sub.add_parser("compact", help="merge the small files of the demand history")
    p.add_argument("--store", required=True)
    p = sub.add_parser("backfill", help="rebuild months of the history from typed rides")
    p.add_argument("--data-dir", required=True)
    p.add_argument("--months", nargs="+", required=True)
    p.add_argument("--store", required=True)
    p = sub.add_parser("train", help="train the demand model on the history and save the bundle")
    p.add_argument("--data-dir", required=True)
    p.add_argument("--bundle", required=True)
    p = sub.add_parser("forecast", help="score the landed scenarios with a saved bundle")
    p.add_argument("--data-dir", required=True)
    p.add_argument("--bundle", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("dashboard", help="write every dashboard summary of the history")
    p.add_argument("--data-dir", required=True)
    p.add_argument("--out", required=True)
    for name in ("train", "forecast", "dashboard"):
        sub.choices[name].add_argument("--store", help="shared demand history (default: the data folder's table)")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"pedalcast-{args.command}").getOrCreate()
    if args.command == "refresh":
        from pedalcast.plans import refresh

        refresh.monthly_demand_refresh(spark, args.data_dir, target=args.target, store_dir=args.store,
                                       archives_dir=args.archives)
    elif args.command == "refresh-retrain":
        from pedalcast.plans import refresh

        refresh.monthly_refresh_and_retrain(spark, args.data_dir, target=args.target, settings=ModelSettings(trees=args.trees),
                                            store_dir=args.store, bundle_dir=args.bundle).show(truncate=False)
    elif args.command == "catch-up":
        from pedalcast.plans import catch_up

        catch_up.missed_refresh_catch_up(spark, args.data_dir, args.targets, store_dir=args.store, bundle_dir=args.bundle).show(1000, truncate=False)
    elif args.command == "compact":
        from pedalcast.plans import refresh

        refresh.history_store_compaction(spark, args.store).show(1000, truncate=False)
    elif args.command == "backfill":
        from pedalcast.plans import refresh

        refresh.demand_backfill_from_rides(spark, args.data_dir, months=tuple(args.months), store_dir=args.store)
    elif args.command == "train":
        from pedalcast.plans import dashboard, forecasting

        forecasting.train_bundle(spark, dashboard.history(spark, args.data_dir, args.store), args.bundle)
    elif args.command == "forecast":
        from pedalcast.plans import forecasting

        forecasting.forecast_report(spark, args.data_dir, bundle_dir=args.bundle, out_dir=args.out, store_dir=args.store)
    elif args.command == "dashboard":
        from pedalcast.plans import dashboard

        dashboard.dashboard_summaries_refresh(spark, args.data_dir, out_dir=args.out, store_dir=args.store)


if __name__ == "__main__":
    main()
