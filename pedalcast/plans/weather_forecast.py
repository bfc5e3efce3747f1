"""Forecasts for the hours of a month from its landed weather, and their review once the month's trips have landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.functions import features as fx
from pedalcast.functions import timeutil as tu
from pedalcast.operators import analytics, ingest
from pedalcast.operators import features as fo
from pedalcast.operators import forecast as fc
from pedalcast.operators import model as mo
from pedalcast.plans import workspace
from pedalcast.plans.dashboard import history
from pedalcast.plans.forecasting import saved_bundle, train_bundle
from pedalcast.plans.refresh import month_weather, stage_lines
from pedalcast.sources.tables import read_table, table_path

DEFAULT_MONTH = "2025-01"


def forecast_hours(responses: DataFrame, month: str) -> DataFrame:
    """hour_timestamp, temperature and is_raining of each hour of a month's weather; the first row of a repeated hour counts."""
    rows = month_weather(responses, *tu.parse_month(month)).where("time IS NOT NULL")
    first = F.min_by(F.struct("temperature", "precipitation"), "pos").alias("w")
    return rows.groupBy(F.col("time").alias("hour_timestamp")).agg(first).select(
        "hour_timestamp", "w.temperature", fx.rain_flag(F.col("w.precipitation")).alias("is_raining"))


def score_hours(bundle: mo.ModelBundle, hours: DataFrame, stations: DataFrame) -> DataFrame:
    """The model's forecast for every hour at every station.

    Hours take the place of scenario numbers, so an hour is scored as a scenario with its values is.  A
    missing temperature is filled inside the model, as in training, and stays missing in the result.
    """
    hours = ingest.add_calendar(hours).withColumnRenamed("hour_timestamp", "scenario_id")
    proxies = fo.lag_proxy_table(bundle.hourly_profile)
    features = fo.scenario_features(hours, stations, bundle.station_stats, proxies)
    keys = ["scenario_id", "start_station_name"]
    scored = mo.predict(bundle.model, fo.model_input(features, keys, bundle.features), [*keys, "temperature", "is_raining"])
    return scored.select(
        F.col("scenario_id").alias("hour_timestamp"), "start_station_name", "temperature", F.col("is_raining").cast("int").alias("is_raining"),
        fc.clip_prediction(F.col("prediction")).alias("predicted_demand"))


def weather_driven_forecast(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                            settings: mo.ModelSettings = mo.ModelSettings(), bundle_dir: str | None = None,
                            store_dir: str | None = None) -> DataFrame:
    """Forecast of every station for every hour of the month's landed weather, with the saved model."""
    bundle = saved_bundle(spark, data_dir, settings, bundle_dir)
    stations = analytics.station_dimension(history(spark, data_dir, store_dir))
    return score_hours(bundle, forecast_hours(read_table(spark, data_dir, "weather_responses"), month), stations)


def bundle_before(spark: SparkSession, data_dir: str, demand: DataFrame, month: str, settings: mo.ModelSettings) -> mo.ModelBundle:
    """A model fitted to ``demand``, the history before ``month``; saved when first asked for."""
    path = workspace.keyed_dir(spark, "model-before", workspace.path_signature(spark, table_path(data_dir, "demand_history")), month, settings)
    return mo.load_bundle(spark, path) or train_bundle(spark, demand, path, settings)


def landed_counts(lines: DataFrame, stage_dir: str) -> DataFrame:
    """Valid trips of each start station and hour, from landed lines.

    The lines are parsed into a table at ``stage_dir`` first: parsing and counting in one step make more code
    than Java takes in a method, and Spark would go through it uncompiled, row by row.
    """
    trips, _ = stage_lines(lines, stage_dir)
    hour = tu.floor_to_hour(F.col("started_at")).alias("hour_timestamp")
    return ingest.valid_trips(trips).groupBy("start_station_name", hour).agg(F.count("*").alias("trips"))


def review(forecast: DataFrame, counts: DataFrame) -> DataFrame:
    """Forecast and actual trips of each station over the forecast's hours; an hour without trips counts as 0.

    ``counts`` has start_station_name, hour_timestamp and trips.  Stations without a forecast have actual trips only.
    """
    hours = forecast.select("hour_timestamp").distinct()
    actual = counts.join(hours, "hour_timestamp", "left_semi")
    both = forecast.join(actual, ["start_station_name", "hour_timestamp"], "full_outer")
    error = F.abs(F.col("predicted_demand") - F.coalesce("trips", F.lit(0)))
    n = hours.agg(F.count("*")).scalar()
    return both.groupBy("start_station_name").agg(
        n.alias("hours"), F.coalesce(F.sum("trips"), F.lit(0)).alias("actual_trips"),
        F.sum("predicted_demand").alias("forecast_trips"), F.sum(error).alias("_error"),
    ).select("start_station_name", "hours", "actual_trips", "forecast_trips", (F.col("_error") / F.col("hours")).alias("mean_error"))


def forecast_review(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                    settings: mo.ModelSettings = mo.ModelSettings()) -> DataFrame:
    """A landed month's trips beside the forecast that the history before it gives, station by station."""
    start, _ = tu.month_bounds(*tu.parse_month(month))
    before = history(spark, data_dir).where(F.col("hour_timestamp") < F.lit(start).cast("timestamp_ntz"))
    bundle = bundle_before(spark, data_dir, before, month, settings)
    hours = forecast_hours(read_table(spark, data_dir, "weather_responses"), month)
    # Stored once: the review reads it for its hours and for its values.
    run = workspace.run_dir(spark, "review")
    score_hours(bundle, hours, analytics.station_dimension(before)).write.parquet(f"{run}/forecast")
    counts = landed_counts(read_table(spark, data_dir, "trip_lines"), f"{run}/staged_lines")
    return review(spark.read.parquet(f"{run}/forecast"), counts)
