"""Model training, evaluation and scenario forecasting jobs.

Training fits the MLlib pipeline on every stored history row and saves a bundle
(model, ordered features, station means, hourly profile).  Jobs that need a
model load the newest bundle saved for the same history and settings, and refuse
to work when there is none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.functions import features as fx
from pedalcast.functions import timeutil as tu
from pedalcast.operators import analytics, forecast as fc, model as mo, scenarios as sc
from pedalcast.operators import features as fo
from pedalcast.plans import workspace
from pedalcast.plans.dashboard import HISTORICAL_HOUR_BASELINE_SQL, history
from pedalcast.plans.features import scenarios
from pedalcast.schemas import DEMAND_COLUMNS, FEATURES
from pedalcast.sources.tables import table_path


# ---------------------------------------------------------------- stand-in forecast

PROFILE_FORECAST_SQL = """
WITH v AS (SELECT * FROM scenarios WHERE hour_of_day BETWEEN 0 AND 23 AND day_of_week BETWEEN 0 AND 6
           AND month BETWEEN 1 AND 12 AND temperature BETWEEN -10 AND 40 AND NOT isnan(temperature) AND is_raining IN (0, 1)),
st AS (SELECT start_station_name, AVG(start_lat) AS start_lat, AVG(start_lng) AS start_lng FROM demand_history GROUP BY 1),
p AS (SELECT start_station_name, hour_of_day, AVG(trip_count) AS avg_hourly_trips FROM demand_history GROUP BY 1, 2)
SELECT v.scenario_id, st.start_station_name, st.start_lat, st.start_lng, COALESCE(p.avg_hourly_trips, 0.0) AS predicted_demand
FROM v CROSS JOIN st LEFT JOIN p ON p.start_station_name = st.start_station_name AND p.hour_of_day = v.hour_of_day
"""


def _hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-in forecast of every station for the 24 hours; it depends on nothing else of a scenario."""
    d = history(spark, data_dir)
    hours = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))).alias("hour_of_day")
    per_hour = analytics.station_dimension(d).select("*", hours)
    return per_hour.join(fo.station_hour_profile(d), ["start_station_name", "hour_of_day"], "left").withColumn(
        "predicted_demand", F.coalesce("avg_hourly_trips", F.lit(0.0))).drop("avg_hourly_trips")


def _valid_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.valid_scenarios(scenarios(spark, data_dir)).select("scenario_id", "hour_of_day")


def _profile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.pair_scenarios(_valid_hours(spark, data_dir), _hourly_forecast(spark, data_dir)).select(
        "scenario_id", "start_station_name", "start_lat", "start_lng", "predicted_demand")


def _hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid scenario's stand-in city total, summed once for each of the 24 hours."""
    totals = _hourly_forecast(spark, data_dir).groupBy("hour_of_day").agg(F.sum("predicted_demand").alias("total_demand"))
    return _valid_hours(spark, data_dir).join(F.broadcast(totals), "hour_of_day").select("scenario_id", "total_demand")


def profile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in forecast from the hourly profile, for checking forecast arithmetic without a model."""
    return _profile_forecast(spark, data_dir)


FORECAST_TIERS_SQL = f"""
WITH f AS ({PROFILE_FORECAST_SQL})
SELECT scenario_id, start_station_name, predicted_demand,
       CASE WHEN predicted_demand > 15 THEN 'high' WHEN predicted_demand > 5 THEN 'medium' ELSE 'low' END AS tier,
       CASE WHEN predicted_demand > 15 THEN [255, 0, 0, 180] WHEN predicted_demand > 5 THEN [255, 165, 0, 160]
            ELSE [0, 128, 255, 140] END::INTEGER[] AS color,
       10 * sqrt(predicted_demand) AS radius_norm
FROM f
"""


def forecast_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band, colour and radius of each stand-in station forecast."""
    return fc.tiers(_profile_forecast(spark, data_dir).select("scenario_id", "start_station_name", "predicted_demand"))


FORECAST_HOTSPOTS_SQL = f"""
WITH f AS ({PROFILE_FORECAST_SQL}),
r AS (SELECT scenario_id, CAST(ROW_NUMBER() OVER (PARTITION BY scenario_id ORDER BY predicted_demand DESC, start_station_name) AS INTEGER) AS rank,
             start_station_name, predicted_demand FROM f)
SELECT * FROM r WHERE rank <= 10
"""


def forecast_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten stations with the highest stand-in forecast per scenario."""
    by_hour = _hourly_forecast(spark, data_dir).withColumnRenamed("hour_of_day", "scenario_id")
    top = fc.hotspots(by_hour).withColumnRenamed("scenario_id", "hour_of_day")  # at most ten rows for each of 24 hours
    return _valid_hours(spark, data_dir).join(F.broadcast(top), "hour_of_day").select(
        "scenario_id", "rank", "start_station_name", "predicted_demand")


CITY_FORECAST_TOTAL_SQL = f"""
WITH f AS ({PROFILE_FORECAST_SQL})
SELECT scenario_id, SUM(predicted_demand) AS total_demand FROM f GROUP BY 1
"""


def city_forecast_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total stand-in forecast across stations per scenario."""
    return _hourly_totals(spark, data_dir)


FORECAST_VS_BASELINE_SQL = f"""
WITH t AS ({CITY_FORECAST_TOTAL_SQL}), b AS ({HISTORICAL_HOUR_BASELINE_SQL}),
j AS (SELECT t.scenario_id, t.total_demand, COALESCE(b.baseline, 0.0) AS baseline
      FROM t JOIN scenarios s ON s.scenario_id = t.scenario_id LEFT JOIN b ON b.hour_of_day = s.hour_of_day),
d AS (SELECT *, total_demand - baseline AS diff,
             CASE WHEN baseline > 0 THEN (total_demand - baseline) / baseline * 100.0 ELSE 0.0 END AS pct_diff FROM j)
SELECT scenario_id, total_demand, baseline, diff, pct_diff,
       CASE WHEN pct_diff > 25 THEN 'surge' WHEN pct_diff < -25 THEN 'low' ELSE 'normal' END AS status
FROM d
"""


def _versus_baseline(spark: SparkSession, data_dir: str, totals: DataFrame, store_dir: str | None = None) -> DataFrame:
    baseline = analytics.historical_hour_baseline(history(spark, data_dir, store_dir))
    return fc.versus_baseline(totals, _valid_hours(spark, data_dir), baseline)


def forecast_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scenario's stand-in city total against the historical baseline of its hour."""
    return _versus_baseline(spark, data_dir, _hourly_totals(spark, data_dir))


# ---------------------------------------------------------------- training


def train_bundle(spark: SparkSession, demand: DataFrame, path: str, settings: mo.ModelSettings = mo.ModelSettings()) -> mo.ModelBundle:
    """Fit on every row of ``demand`` and save model, features and lookup tables at ``path``."""
    stats = fo.station_mean_demand(demand)
    profile = fo.station_hour_profile(demand)
    model = mo.fit(fo.training_features(demand, stats), settings)
    mo.save_bundle(spark, path, model, list(settings.features), stats, profile)
    saved = mo.load_bundle(spark, path)
    # The fitted model itself, with the lookup tables as stored.
    return mo.ModelBundle(model, list(settings.features), saved.station_stats, saved.hourly_profile)


def bundle_path(spark: SparkSession, data_dir: str, settings: mo.ModelSettings = mo.ModelSettings()) -> str:
    source = workspace.path_signature(spark, table_path(data_dir, "demand_history"))
    return workspace.keyed_dir(spark, "model", source, settings)


class ModelMissing(RuntimeError):
    """No saved model exists where one is required."""


def saved_bundle(spark: SparkSession, data_dir: str, settings: mo.ModelSettings = mo.ModelSettings(),
                 bundle_dir: str | None = None) -> mo.ModelBundle:
    """The bundle at ``bundle_dir``, by default the one saved for this history and settings."""
    path = bundle_dir or bundle_path(spark, data_dir, settings)
    bundle = mo.load_bundle(spark, path)
    if bundle is None:
        raise ModelMissing(f"no saved model at {path}")
    return bundle


def demand_model_training(spark: SparkSession, data_dir: str, settings: mo.ModelSettings = mo.ModelSettings()) -> DataFrame:
    """Train on all stored history, save the bundle, and return in-sample predictions per row."""
    demand = history(spark, data_dir)
    bundle = train_bundle(spark, demand, bundle_path(spark, data_dir, settings), settings)
    feats = fo.training_features(demand, bundle.station_stats)
    keys = ["start_station_name", "start_lat", "start_lng", "hour_timestamp", "trip_count"]
    return mo.predict(bundle.model, feats.select(*keys, *[c for c in FEATURES if c not in keys]), keys)


def holdout_features(train: DataFrame, test: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Features of later rows as a forecast would see them: station means, profile lag
    stand-ins and the fallback mean all come from the training rows only.

    ``keys`` are further columns of ``test`` to keep.
    """
    stats = fo.station_mean_demand(train)
    proxies = fo.lag_proxy_table(fo.station_hour_profile(train))
    keyed = fo.scenario_station_encoding(
        test.select("start_station_name", "start_lat", "start_lng", "hour_timestamp", "hour_of_day", "day_of_week",
                    "temperature", "precipitation", "trip_count", *[k for k in keys if k not in DEMAND_COLUMNS]),
        stats,
    ).join(proxies, ["start_station_name", "hour_of_day"], "left")
    return keyed.select(
        "trip_count", *keys,
        *fx.cyclical_columns(F.col("hour_of_day"), F.col("day_of_week"), tu.month_of_year(F.col("hour_timestamp"))),
        fx.weekend_flag(F.col("day_of_week")).alias("is_weekend"),
        "temperature",
        fx.rain_flag(F.col("precipitation")).alias("is_raining"),
        "station_avg_demand", "start_lat", "start_lng",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in fo.LAG_COLUMNS],
    )


def latest_month_split(demand: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows before the latest calendar month, and those in it."""
    month = tu.month_start(F.col("hour_timestamp"))
    last = demand.agg(F.max(month)).scalar()
    return demand.where(month < last), demand.where(month == last)


def holdout_bundle(spark: SparkSession, data_dir: str, train: DataFrame, settings: mo.ModelSettings) -> mo.ModelBundle:
    """The model of the months before the latest one: saved when first asked for, shared by all evaluations."""
    path = workspace.keyed_dir(spark, "holdout-model", workspace.path_signature(spark, table_path(data_dir, "demand_history")), settings)
    return mo.load_bundle(spark, path) or train_bundle(spark, train, path, settings)


def demand_model_holdout_evaluation(spark: SparkSession, data_dir: str, settings: mo.ModelSettings = mo.ModelSettings()) -> DataFrame:
    """RMSE on the latest stored month after training on earlier months only, beside a mean baseline."""
    train, test = latest_month_split(history(spark, data_dir))
    bundle = holdout_bundle(spark, data_dir, train, settings)
    scored = mo.predict(bundle.model, holdout_features(train, test), ["trip_count"])
    mean = train.agg(F.avg("trip_count")).scalar()
    return scored.agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.sqrt(F.avg((F.col("prediction") - F.col("trip_count")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((mean - F.col("trip_count")) ** 2)).alias("baseline_rmse"),
    )


def feature_importance(spark: SparkSession, data_dir: str, settings: mo.ModelSettings = mo.ModelSettings()) -> DataFrame:
    """The ten most important features of the saved demand model."""
    bundle = saved_bundle(spark, data_dir, settings)
    return mo.importances(spark, bundle.model, bundle.features)


# ---------------------------------------------------------------- forecasting


PARAMETERS = ["hour_of_day", "day_of_week", "month", "temperature", "is_raining"]


def score_scenarios(bundle: mo.ModelBundle, valid: DataFrame, stations: DataFrame,
                    proxies: DataFrame | None = None) -> DataFrame:
    """Clipped model forecasts of every valid scenario at every station, banded for the map.

    Scenarios with equal parameters are scored once.  ``proxies`` is the lag stand-in
    table of the bundle's profile; callers scoring many batches build it once and pass
    it in.
    """
    if proxies is None:
        proxies = fo.lag_proxy_table(bundle.hourly_profile)
    # Zero added to a temperature makes -0.0 and 0.0 one value.
    keyed = valid.select("scenario_id", *PARAMETERS).withColumn("temperature", F.col("temperature") + F.lit(0.0))
    sets = keyed.groupBy(*PARAMETERS).agg(F.min("scenario_id").alias("_first"))
    feats = fo.scenario_features(sets.withColumnRenamed("_first", "scenario_id"), stations, bundle.station_stats, proxies)
    keys = ["scenario_id", "start_station_name", "start_lat", "start_lng"]
    inputs = fo.model_input(feats, keys, [f for f in bundle.features if f not in keys])
    scored = mo.predict(bundle.model, inputs, keys).withColumnRenamed("scenario_id", "_first")
    members = keyed.join(sets, PARAMETERS).select("scenario_id", "_first")
    return fc.tiers(members.join(scored, "_first").select(*keys, fc.clip_prediction(F.col("prediction")).alias("predicted_demand")))


def forecast_report(spark: SparkSession, data_dir: str, bundle_dir: str | None = None,
                    settings: mo.ModelSettings = mo.ModelSettings(), out_dir: str | None = None,
                    store_dir: str | None = None) -> dict[str, DataFrame]:
    """Forecast, rejected scenarios, city totals against the baseline, and hotspots, stored under ``out_dir``.

    The model is the one saved at ``bundle_dir``, by default the one saved for this
    history; without it nothing is scored and ModelMissing is raised.  Scenarios are
    scored once; the other reports read the stored forecast.
    """
    bundle = saved_bundle(spark, data_dir, settings, bundle_dir)
    out_dir = out_dir or workspace.run_dir(spark, "forecast")
    checked = sc.validate(scenarios(spark, data_dir))
    stations = analytics.station_dimension(history(spark, data_dir, store_dir))

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    forecast = stored("forecast", score_scenarios(bundle, checked.where("is_valid").drop("reason", "is_valid"), stations))
    return {
        "forecast": forecast,
        "rejected": stored("rejected", checked.where(~F.col("is_valid")).select("scenario_id", "reason")),
        "versus_baseline": stored("versus_baseline", _versus_baseline(spark, data_dir, fc.city_total(forecast), store_dir)),
        "hotspots": stored("hotspots", fc.hotspots(forecast)),
    }


def scenario_forecast(spark: SparkSession, data_dir: str, settings: mo.ModelSettings = mo.ModelSettings()) -> DataFrame:
    """Model forecast of every valid scenario at every station, banded for the map; its reports are stored beside it."""
    return forecast_report(spark, data_dir, settings=settings)["forecast"]


def scenario_grid_forecast(spark: SparkSession, data_dir: str, month: int = 1, temperature: float = 25.0,
                           is_raining: int = 0, settings: mo.ModelSettings = mo.ModelSettings()) -> DataFrame:
    """Forecast for all 168 hours of the week at every station under one month and weather setting."""
    bundle = saved_bundle(spark, data_dir, settings)
    grid = (
        spark.range(24).select(F.col("id").alias("hour_of_day"))
        .select("hour_of_day", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(6).cast("long"))).alias("day_of_week"))
        .select(
            (F.col("hour_of_day") * 7 + F.col("day_of_week")).alias("scenario_id"),
            "hour_of_day", "day_of_week",
            F.lit(month).cast("long").alias("month"),
            F.lit(float(temperature)).alias("temperature"),
            F.lit(is_raining).cast("int").alias("is_raining"),
        )
    )
    stations = analytics.station_dimension(history(spark, data_dir))
    scored = score_scenarios(bundle, grid, stations)
    return scored.join(F.broadcast(grid.select("scenario_id", "hour_of_day", "day_of_week")), "scenario_id").select(
        "hour_of_day", "day_of_week", "start_station_name", "predicted_demand"
    )


def model_bundle_reload_scores(spark: SparkSession, data_dir: str, settings: mo.ModelSettings = mo.ModelSettings()) -> DataFrame:
    """Scores of the trained model beside those of its saved and reloaded bundle.

    The model is fitted here and stays in memory; the bundle is loaded from storage in
    a new session, so the comparison covers the full save and load path.
    """
    demand = history(spark, data_dir)
    path = workspace.run_dir(spark, "bundle-roundtrip")
    live = train_bundle(spark, demand, path, settings)
    reloaded = mo.load_bundle(spark.newSession(), path)
    valid = sc.valid_scenarios(scenarios(spark, data_dir))
    stations = analytics.station_dimension(demand)
    before = score_scenarios(live, valid, stations).select("scenario_id", "start_station_name", F.col("predicted_demand").alias("before"))
    after = score_scenarios(reloaded, valid, stations).select("scenario_id", "start_station_name", F.col("predicted_demand").alias("after"))
    return before.join(after, ["scenario_id", "start_station_name"], "full_outer")
