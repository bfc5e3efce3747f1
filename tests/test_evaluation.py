"""Tuning, station errors, past encodings, ranges and weather-driven forecasts on the given tables, with small models."""

import datetime as dt
import math
import threading
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from helpers import rows
from pedalcast.operators import features as fo
from pedalcast.plans import features, weather_forecast
from pedalcast.sources.tables import read_table


def rmse(frame, prediction):
    return math.sqrt(((frame[prediction] - frame.trip_count) ** 2).mean())


def test_own_and_later_counts_never_enter(spark, sf0001):
    demand = read_table(spark, sf0001, "demand_history")
    at = demand.agg(F.expr("percentile_approx(hour_timestamp, 0.5)")).first()[0]
    changed = demand.withColumn("trip_count", F.when(F.col("hour_timestamp") == at, 10_000).otherwise(F.col("trip_count")).cast("long"))
    keys = ["start_station_name", "start_lat", "start_lng", "hour_timestamp", "station_avg_demand"]
    before, after = (fo.past_station_encoding(d).select(*keys).toPandas() for d in (demand, changed))
    assert rows(before[before.hour_timestamp <= at]) == rows(after[after.hour_timestamp <= at])
    assert rows(before[before.hour_timestamp > at]) != rows(after[after.hour_timestamp > at])


def test_review_counts_idle_hours(spark):
    hours = [dt.datetime(2025, 1, 1, h) for h in range(4)]
    forecast = spark.createDataFrame([(t, s, 2.0) for t in hours for s in ("A", "B")], "hour_timestamp timestamp_ntz, start_station_name string, predicted_demand double")
    trips = [(hours[0], "A", 5), (hours[1], "A", 1), (hours[1], "C", 7), (dt.datetime(2025, 2, 1), "A", 50), (dt.datetime(2025, 2, 1), "D", 1)]
    counts = spark.createDataFrame(trips, "hour_timestamp timestamp_ntz, start_station_name string, trips long")
    found = {r.start_station_name: tuple(r)[1:] for r in weather_forecast.review(forecast, counts).collect()}
    assert found == {"A": (4, 6, 8.0, 2.0), "B": (4, 0, 8.0, 2.0), "C": (4, 7, None, None)}


def test_landed_trips_are_counted_in_compiled_code(spark, tmp_path):
    # Trips made up for the test.
    texts = ["started_at,ended_at,start_station_name,start_lat,start_lng", *[f"2025-01-01 0{h}:10:00,2025-01-01 0{h}:30:00,A,40.7,-73.9" for h in (1, 1, 2)]]
    lines = spark.createDataFrame([("202501.zip", "202501.csv", i + 1, text) for i, text in enumerate(texts)], "archive string, member string, line_no long, line string")
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        counts = weather_forecast.landed_counts(lines, str(tmp_path / "staged")).collect()
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")
    assert sorted((r.start_station_name, r.hour_timestamp.hour, r.trips) for r in counts) == [("A", 1, 2), ("A", 2, 1)]
