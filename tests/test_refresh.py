"""Monthly refresh, retention and backfill through the partitioned history store."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import rows
from pedalcast.schemas import DEMAND_SCHEMA
from pedalcast.sources.history_store import HistoryStore
from pedalcast.sources.tables import read_table


def months_of(df):
    return sorted({(r.y, r.m) for r in df.select(F.year("hour_timestamp").alias("y"), F.month("hour_timestamp").alias("m")).collect()})


def test_expire_missing_month_is_noop(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "s"))
    row = ("A", 1.0, 2.0, dt.datetime(2024, 5, 1, 8), 8, 3, None, None, None, 4)
    store.write_months(spark.createDataFrame([row], DEMAND_SCHEMA))
    store.expire_month(2023, 5)
    assert store.months() == [202405]
    store.expire_month(2024, 5)
    assert store.months() == [] and store.read().count() == 0


def test_months_have_few_files(spark, sf001, tmp_path):
    HistoryStore(spark, str(tmp_path / "s")).write_months(read_table(spark, sf001, "demand_history").repartition(32))
    assert all(len(list(m.glob("slot=*/part-*"))) == 1 for m in (tmp_path / "s").glob("year_month=*"))


def test_two_refreshes_share_one_history(spark, sf001, tmp_path):
    """Refresh two months in a row from the command line; training and the dashboard see both."""
    from pedalcast.__main__ import main

    data, store, bundle = tmp_path / "data", tmp_path / "store", str(tmp_path / "bundle")
    data.mkdir()
    for name in ("trip_lines", "weather_responses", "scenarios", "demand_history"):
        (data / f"{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    main(["refresh", "--data-dir", str(data), "--target", "2025-01", "--store", str(store)])
    untouched = {p: p.stat().st_mtime_ns for p in store.glob("year_month=2024*/slot=*/part-*")}
    # The next month's landing is made up for the test: January's lines with February's dates.
    (data / "trip_lines.parquet").unlink()
    lines = spark.read.parquet(f"{sf001}/trip_lines.parquet").withColumn("line", F.regexp_replace("line", "2025-01-", "2025-02-"))
    lines.write.parquet(str(data / "trip_lines.parquet"))
    main(["refresh-retrain", "--data-dir", str(data), "--target", "2025-02", "--store", str(store), "--bundle", bundle, "--trees", "2"])
    months = HistoryStore(spark, str(store)).months()
    assert {202501, 202502} <= set(months) and 202402 not in months
    # January 2024 had expired in the first refresh, so the second one freed its space.
    assert all(p.stat().st_mtime_ns == t for p, t in untouched.items() if "202401" not in str(p) and "202402" not in str(p))
    main(["dashboard", "--data-dir", str(data), "--store", str(store), "--out", str(tmp_path / "dash")])
    latest = spark.read.parquet(str(tmp_path / "dash/health")).first()
    assert (latest.last_update.year, latest.last_update.month) == (2025, 2)
    main(["forecast", "--data-dir", str(data), "--store", str(store), "--bundle", bundle, "--out", str(tmp_path / "out")])
    assert {p.name for p in (tmp_path / "out").iterdir()} == {"forecast", "rejected", "versus_baseline", "hotspots"}


def test_jobs_read_the_partitioned_store(spark, sf001, tmp_path):
    """A data folder whose history is the month-partitioned store gives the same reports."""
    from pedalcast.plans import dashboard

    folder = tmp_path / "data"
    HistoryStore(spark, str(folder / "demand_history.parquet")).write_months(read_table(spark, sf001, "demand_history"))
    for job in (dashboard.latest_rows, dashboard.history_duplicate_rows, dashboard.history_month_profile):
        assert rows(job(spark, str(folder)).toPandas()) == rows(job(spark, sf001).toPandas())
