"""Hand-worked cases for cleaning, lags, lag stand-ins, bands and boundaries."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pedalcast.operators import analytics, features as fo, ingest
from pedalcast.schemas import DEMAND_SCHEMA

T = dt.datetime


def trips_df(spark, rows):
    return spark.createDataFrame(
        rows, "start_station_name string, start_lat double, start_lng double, started_at timestamp_ntz, ended_at timestamp_ntz"
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_trip_cleaning(spark, zone):
    # Made-up rides for the test, one per cleaning rule.
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        d = T(2024, 1, 8)
        rows = [
            ("A", 1.0, 2.0, d.replace(hour=8), d.replace(hour=8, minute=1)),  # kept, 60 s
            ("A", 1.0, 2.0, d.replace(hour=8), T(2024, 1, 8, 8, 0, 59, 999000)),  # 59 s
            ("A", 1.0, 2.0, T(2024, 1, 8, 8, 0, 0, 900000), T(2024, 1, 8, 8, 1, 0, 100000)),  # kept, 60 boundaries
            ("A", 1.0, 2.0, d.replace(hour=8, minute=5), d.replace(hour=8)),  # negative
            ("A", 1.0, 2.0, d.replace(hour=8), None),  # no end
            (None, 1.0, 2.0, d.replace(hour=8), d.replace(hour=8, minute=10)),  # no station
            ("A", None, None, d.replace(hour=8), d.replace(hour=8, minute=10)),  # kept, own group
            ("A", 1.0, 2.0, T(2024, 3, 10, 1, 59, 30), T(2024, 3, 10, 2, 0, 10)),  # 40 s in any zone
        ]
        df = ingest.with_duration(trips_df(spark, rows))
        assert [r.duration_sec for r in df.collect()] == [60, 59, 60, -300, None, 600, 600, 40]
        valid = ingest.valid_trips(trips_df(spark, rows))
        assert valid.count() == 3
        counts = {(r.start_lat, r.hour_timestamp): r.trip_count for r in ingest.hourly_counts(valid).collect()}
        assert counts == {(1.0, T(2024, 1, 8, 8)): 2, (None, T(2024, 1, 8, 8)): 1}
        # 02:30 on the spring-forward date floors to 02:00 whatever the session zone.
        one = trips_df(spark, [("A", 1.0, 2.0, T(2024, 3, 10, 2, 30), T(2024, 3, 10, 2, 45))])
        assert ingest.hourly_counts(ingest.valid_trips(one)).first().hour_timestamp == T(2024, 3, 10, 2)
        reasons = [r.r for r in trips_df(spark, rows).select(ingest.rejection_reason().alias("r")).collect()]
        assert reasons == ["valid", "short", "valid", "negative", "no_end", "no_station", "valid", "short"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def demand_df(spark, rows):
    """rows: (station, hour_timestamp, trip_count) with other columns derived."""
    full = []
    for station, ts, n in rows:
        full.append((station, 1.0, 2.0, ts, ts.hour, (ts.isoweekday() % 7), 5.0, 0.0, 3.0, n))
    return spark.createDataFrame(full, DEMAND_SCHEMA)


LAG_ROWS = [
    ("A", T(2024, 1, 6, 22), 2), ("A", T(2024, 1, 6, 23), 4), ("A", T(2024, 1, 7, 0), 6),
    ("A", T(2024, 1, 7, 23), 8), ("A", T(2024, 1, 8, 8), 10),
    ("B", T(2024, 1, 6, 23), 20), ("B", T(2024, 1, 8, 8), 1),
]


def test_lags_hand_worked(spark):
    out = fo.add_lags(demand_df(spark, LAG_ROWS)).orderBy("start_station_name", "hour_timestamp").collect()
    got = [(r.trip_count_lag1, r.trip_count_lag2, r.trip_count_lag3, r.trip_count_rolling3) for r in out]
    assert got == [
        (None, None, None, None), (2, None, None, 2.0), (4, 2, None, 3.0), (6, 4, 2, 4.0), (8, 6, 4, 6.0),
        (None, None, None, None), (20, None, None, 20.0),
    ]


@pytest.mark.parametrize("bucket", ["day", "month"])
def test_lags_match_one_window_per_station(spark, bucket):
    """Bucketed lags equal a plain per-station window, over many days, gaps and one-row days."""
    rows = []
    for i in range(400):
        station = "hot" if i % 5 else f"s{i % 3}"
        ts = T(2024, 1, 1) + dt.timedelta(hours=(i * 7919) % 2000)
        rows.append((station, ts, i % 13 + 1))
    df = demand_df(spark, rows)
    w = Window.partitionBy("start_station_name").orderBy(*[F.col(c).asc_nulls_last() for c in fo.LAG_ORDER])
    want = df.select("*", *[F.lag("trip_count", k).over(w).alias(f"trip_count_lag{k}") for k in (1, 2, 3)],
                     F.avg("trip_count").over(w.rowsBetween(-3, -1)).alias("trip_count_rolling3"))
    got = fo.add_lags(df, bucket=bucket)
    key = sorted(want.columns)
    assert sorted(map(tuple, got.select(key).collect()), key=repr) == sorted(map(tuple, want.select(key).collect()), key=repr)


def test_scenario_lookup_at_midnight(spark):
    demand = demand_df(spark, LAG_ROWS)
    stats = fo.station_mean_demand(demand)
    proxies = fo.lag_proxy_table(fo.station_hour_profile(demand))
    stations = spark.createDataFrame([("A", 1.0, 2.0), ("B", 1.0, 2.0), ("C", 1.0, 2.0)],
                                     "start_station_name string, start_lat double, start_lng double")
    scen = spark.createDataFrame([(1, 0, 0, 1, 10.0, 0)], "scenario_id long, hour_of_day long, day_of_week long, month long, temperature double, is_raining int")
    feats = {r.start_station_name: r for r in fo.scenario_features(scen, stations, stats, proxies).collect()}
    assert (feats["A"].station_avg_demand, feats["A"].trip_count_lag1, feats["A"].trip_count_lag2,
            feats["A"].trip_count_lag3, feats["A"].trip_count_rolling3) == (6.0, 6.0, 2.0, 0.0, 4.0)
    assert (feats["B"].station_avg_demand, feats["B"].trip_count_lag1, feats["B"].trip_count_rolling3) == (10.5, 20.0, 20.0)
    assert feats["C"].station_avg_demand == pytest.approx(8.25)
    assert (feats["C"].trip_count_lag1, feats["C"].trip_count_rolling3) == (0.0, 0.0)
    base = {r.hour_of_day: r.baseline for r in analytics.historical_hour_baseline(demand).collect()}
    assert len(base) == 24 and base[23] == 16.0 and base[5] == 0.0


def test_model_input_names_missing(spark):
    df = spark.createDataFrame([(1.0,)], "hour_sin double")
    with pytest.raises(ValueError, match="hour_cos"):
        fo.model_input(df)
