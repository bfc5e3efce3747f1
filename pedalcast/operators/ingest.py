"""From trips to hourly station demand.

trips -> ``with_duration`` -> ``valid_trips`` -> ``hourly_counts`` (the one shuffle,
with map-side partial counts) -> ``slice_month`` -> ``attach_weather`` (broadcast
of a size-checked hourly weather table) -> ``add_calendar``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions import timeutil as tu
from pedalcast.schemas import COUNT_KEYS, DEMAND_COLUMNS

# A trip counts when it lasts at least this many seconds.
MIN_TRIP_SECONDS = 60



def duration_sec(started_at: Column, ended_at: Column) -> Column:
    return tu.whole_second_duration(started_at, ended_at)


def with_duration(trips: DataFrame) -> DataFrame:
    return trips.withColumn("duration_sec", duration_sec(F.col("started_at"), F.col("ended_at")))


def valid_trips(trips: DataFrame, min_seconds: int = MIN_TRIP_SECONDS) -> DataFrame:
    """Trips that count: no upper bound, no coordinate check, no de-duplication."""
    return with_duration(trips).where(
        F.col("start_station_name").isNotNull() & (F.col("duration_sec") >= min_seconds)
    )


def rejection_reason(min_seconds: int = MIN_TRIP_SECONDS) -> Column:
    """First reason a ride is dropped, or 'valid'."""
    d = duration_sec(F.col("started_at"), F.col("ended_at"))
    return (
        F.when(F.col("start_station_name").isNull(), F.lit("no_station"))
        .when(F.col("ended_at").isNull(), F.lit("no_end"))
        .when(d < 0, F.lit("negative"))
        .when(d < min_seconds, F.lit("short"))
        .otherwise(F.lit("valid"))
    )


def hourly_counts(valid: DataFrame) -> DataFrame:
    """Trips per (station, latitude, longitude, start hour); null coordinates group together."""
    return (
        valid.select(
            "start_station_name", "start_lat", "start_lng",
            tu.floor_to_hour(F.col("started_at")).alias("hour_timestamp"),
        )
        .groupBy(*COUNT_KEYS)
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def add_calendar(df: DataFrame, ts: str = "hour_timestamp", month: bool = True) -> DataFrame:
    """hour_of_day, day_of_week (0 = Sunday) and, optionally, month from a wall-clock time."""
    cols = [tu.hour_of_day(F.col(ts)).alias("hour_of_day"), tu.day_of_week(F.col(ts)).alias("day_of_week")]
    if month:
        cols.append(tu.month_of_year(F.col(ts)).alias("month"))
    return df.select("*", *cols)


def slice_month(counts: DataFrame, year: int, month: int, ts: str = "hour_timestamp") -> DataFrame:
    """Rows whose time lies in the calendar month, year and month both."""
    return counts.where(tu.in_month(F.col(ts), year, month))


def attach_weather(counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join hourly weather by equal hour; a repeated weather hour repeats the count row.

    ``weather`` has columns time, temperature, precipitation, wind_speed, one row per
    hour of the covered months.
    """
    w = weather.select(
        F.col("time").alias("hour_timestamp"), "temperature", "precipitation", "wind_speed"
    )
    return counts.join(w, "hour_timestamp", "left")


def to_demand(counts_with_weather: DataFrame) -> DataFrame:
    """Demand rows in stored column order."""
    df = counts_with_weather
    return df.select(
        "start_station_name", "start_lat", "start_lng", "hour_timestamp",
        tu.hour_of_day(F.col("hour_timestamp")).alias("hour_of_day"),
        tu.day_of_week(F.col("hour_timestamp")).alias("day_of_week"),
        "temperature", "precipitation", "wind_speed", "trip_count",
    ).select(*DEMAND_COLUMNS)


def bike_needs(rides: DataFrame, min_seconds: int = MIN_TRIP_SECONDS) -> DataFrame:
    """Per station and date: departures, arrivals, and the bikes needed at midnight so that none runs out.

    Rides are counted per station and hour first, so the running sums see at most 24 rows
    for each station and date.
    """
    valid = with_duration(rides).where(F.col("duration_sec") >= min_seconds)
    ends = F.explode(F.array(
        F.struct(F.col("start_station_name").alias("station_name"), F.col("started_at").alias("at"), F.lit(1).alias("out")),
        F.struct(F.col("end_station_name").alias("station_name"), F.col("ended_at").alias("at"), F.lit(0).alias("out"))))
    moves = valid.select(ends.alias("e")).select("e.*").where("station_name IS NOT NULL")
    hours = moves.groupBy("station_name", F.to_date("at").alias("date"), tu.hour_of_day(F.col("at")).alias("hour")).agg(
        F.sum("out").alias("departures"), F.sum(1 - F.col("out")).alias("arrivals"))
    so_far = Window.partitionBy("station_name", "date").orderBy("hour")
    short = hours.withColumn("short", F.sum(F.col("departures") - F.col("arrivals")).over(so_far))
    worst = F.max(F.struct("short", (-F.col("hour")).alias("before")))
    days = short.groupBy("station_name", "date").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"), worst.alias("worst"))
    return days.select("station_name", "date", "departures", "arrivals", F.greatest("worst.short", F.lit(0)).cast("long").alias("bikes_needed"),
                       F.when(F.col("worst.short") > 0, -F.col("worst.before")).cast("int").alias("peak_hour"))
