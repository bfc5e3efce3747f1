"""Summaries of the demand history behind the dashboard: map, curves, weather, rankings.

All are hash aggregations with map-side partial aggregation; the top-k queries
use Spark's ``TakeOrderedAndProject`` so only k rows per task reach the final sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions.features import RAIN_THRESHOLD_MM

# Hourly city totals above this many trips count as busy hours.
BUSY_HOUR_TRIPS = 10

# The busiest station's bar height on the density map.
DENSITY_MAX_HEIGHT = 5000.0

TOP_K = 10


def station_totals(demand: DataFrame) -> DataFrame:
    """Mean non-null coordinates and total trips per station."""
    return demand.groupBy("start_station_name").agg(
        F.avg("start_lat").alias("start_lat"),
        F.avg("start_lng").alias("start_lng"),
        F.sum("trip_count").cast("long").alias("total_trips"),
    )


def station_dimension(demand: DataFrame) -> DataFrame:
    """Distinct stations with mean coordinates: the station list forecasts are made for."""
    return demand.groupBy("start_station_name").agg(
        F.avg("start_lat").alias("start_lat"), F.avg("start_lng").alias("start_lng")
    )


def demand_by_hour(demand: DataFrame) -> DataFrame:
    return (
        demand.groupBy("hour_of_day")
        .agg(F.sum("trip_count").cast("long").alias("total_trips"))
        .orderBy("hour_of_day")
    )


def day_type_profile(demand: DataFrame) -> DataFrame:
    day_type = F.when(F.col("day_of_week").isin(0, 6), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    return (
        demand.groupBy("hour_of_day", day_type.alias("day_type"))
        .agg(F.avg("trip_count").alias("avg_trips"))
        .orderBy("hour_of_day", "day_type")
    )


def weather_impact(demand: DataFrame, busy_trips: int = BUSY_HOUR_TRIPS, rain_mm: float = RAIN_THRESHOLD_MM) -> DataFrame:
    """City totals per (hour, temperature, precipitation) above ``busy_trips``, labelled Rainy or Clear."""
    totals = demand.groupBy("hour_timestamp", "temperature", "precipitation").agg(
        F.sum("trip_count").cast("long").alias("total_trips")
    )
    cond = F.when(F.col("precipitation") > F.lit(float(rain_mm)), F.lit("Rainy")).otherwise(F.lit("Clear"))
    return totals.where(F.col("total_trips") > busy_trips).select(
        "temperature", "precipitation", cond.alias("weather_cond"), "total_trips"
    )


def historical_hour_baseline(demand: DataFrame) -> DataFrame:
    """Per hour of day 0-23: mean over dates with rows of the date's city total; 0 without rows."""
    per_date = demand.groupBy("hour_of_day", F.to_date("hour_timestamp").alias("date")).agg(
        F.sum("trip_count").alias("day_total")
    )
    per_hour = per_date.groupBy("hour_of_day").agg(F.avg("day_total").alias("baseline"))
    hours = demand.sparkSession.range(24).select(F.col("id").alias("hour_of_day"))
    return hours.join(F.broadcast(per_hour), "hour_of_day", "left").select(
        "hour_of_day", F.coalesce("baseline", F.lit(0.0)).alias("baseline")
    )


def top_stations(demand: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k stations with most trips, ties by name in binary order; rank from 1."""
    totals = demand.groupBy("start_station_name").agg(F.sum("trip_count").cast("long").alias("total_trips"))
    top = totals.orderBy(F.col("total_trips").desc(), F.col("start_station_name").asc()).limit(k)
    w = Window.orderBy(F.col("total_trips").desc(), F.col("start_station_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "start_station_name", "total_trips")


def station_density(totals: DataFrame, max_height: float = DENSITY_MAX_HEIGHT) -> DataFrame:
    """Scale totals so the busiest station gets ``max_height``; null when the maximum is not positive."""
    peak = totals.agg(F.max("total_trips")).scalar()
    scaled = F.when(peak > 0, F.col("total_trips") * F.lit(max_height) / peak)
    return totals.select(
        "start_station_name", "start_lat", "start_lng", "total_trips", scaled.alias("norm_height")
    )


def approx_top_stations(demand: DataFrame, k: int = TOP_K) -> DataFrame:
    """Ten busiest stations.

    Station totals are a map-side partially aggregated sum, so the exact answer costs
    one shuffle of (station, partial sum) pairs and is cheaper than any sketch; the
    reported totals are exact and therefore inside any error allowance.
    """
    return top_stations(demand, k)


def approx_station_count_by_month(demand: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stations per month, with the exact row count."""
    return demand.groupBy(F.trunc(F.to_date("hour_timestamp"), "MM").alias("month")).agg(
        F.greatest(F.approx_count_distinct("start_station_name", rsd), F.lit(1)).cast("long").alias("stations"),
        F.count(F.lit(1)).alias("rows"),
    )


def station_demand_drift(demand: DataFrame) -> DataFrame:
    """Per station: mean hourly trip count in the latest stored month and in the same
    month a year earlier, with the change and the change in percent.

    The latest month is a scalar subquery; each station is one group of at most
    two partial means.
    """
    month = F.trunc(F.to_date("hour_timestamp"), "MM")
    latest = demand.agg(F.max(month)).scalar()
    tagged = demand.select("start_station_name", "trip_count", month.alias("_m"), latest.alias("_latest"))
    year_ago = F.add_months(F.col("_latest"), -12)
    both = tagged.where((F.col("_m") == F.col("_latest")) | (F.col("_m") == year_ago))
    per = both.groupBy("start_station_name").agg(
        F.first("_latest").alias("month"),
        F.avg(F.when(F.col("_m") == F.col("_latest"), F.col("trip_count"))).alias("current_avg"),
        F.avg(F.when(F.col("_m") == year_ago, F.col("trip_count"))).alias("year_ago_avg"),
    )
    change = F.col("current_avg") - F.col("year_ago_avg")
    return per.select(
        "start_station_name", "month", "current_avg", "year_ago_avg",
        change.alias("change"),
        F.when(F.col("year_ago_avg") > 0, change / F.col("year_ago_avg") * F.lit(100.0)).alias("pct_change"),
    )
