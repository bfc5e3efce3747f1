"""Schemas and fixed column lists of the demand data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Stored demand history, one row per station, coordinate pair and hour with trips.
DEMAND_SCHEMA = T.StructType([
    T.StructField("start_station_name", T.StringType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lng", T.DoubleType()),
    T.StructField("hour_timestamp", T.TimestampNTZType()),
    T.StructField("hour_of_day", T.LongType()),
    T.StructField("day_of_week", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("trip_count", T.LongType()),
])
DEMAND_COLUMNS = [f.name for f in DEMAND_SCHEMA.fields]

# Grain of hourly counts.
COUNT_KEYS = ["start_station_name", "start_lat", "start_lng", "hour_timestamp"]

# Model input, in the model's fixed order.
FEATURES = [
    "hour_sin", "hour_cos", "day_sin", "day_cos", "month_sin", "month_cos",
    "is_weekend", "temperature", "is_raining", "station_avg_demand",
    "start_lat", "start_lng",
    "trip_count_lag1", "trip_count_lag2", "trip_count_lag3", "trip_count_rolling3",
]
LAG_COLUMNS = ["trip_count_lag1", "trip_count_lag2", "trip_count_lag3", "trip_count_rolling3"]

# What-if scenario fields.
SCENARIO_FIELDS = ["hour_of_day", "day_of_week", "month", "temperature", "is_raining"]
