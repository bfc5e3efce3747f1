"""Feature jobs over the stored history and scenario requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.functions import features as fx
from pedalcast.functions import timeutil as tu
from pedalcast.operators import analytics, scenarios as sc
from pedalcast.operators import features as fo
from pedalcast.plans.dashboard import STATION_DIMENSION_SQL, history
from pedalcast.sources.tables import read_table

STATION_MEAN_DEMAND_SQL = """
SELECT start_station_name, AVG(trip_count) AS station_avg_demand FROM demand_history GROUP BY 1
"""


def station_mean_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly trip count per station: its target encoding."""
    return fo.station_mean_demand(history(spark, data_dir))


STATION_HOUR_PROFILE_SQL = """
SELECT start_station_name, hour_of_day, AVG(trip_count) AS avg_hourly_trips FROM demand_history GROUP BY 1, 2
"""


def station_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly trip count per station and hour of day."""
    return fo.station_hour_profile(history(spark, data_dir))


LAG_PROXY_TABLE_SQL = f"""
WITH p AS ({STATION_HOUR_PROFILE_SQL}),
f AS (SELECT start_station_name, CAST((hour_of_day + k) % 24 AS BIGINT) AS hour_of_day, k, avg_hourly_trips
      FROM p, (VALUES (1), (2), (3)) t(k))
SELECT start_station_name, hour_of_day,
       MAX(CASE WHEN k = 1 THEN avg_hourly_trips END) AS trip_count_lag1,
       MAX(CASE WHEN k = 2 THEN avg_hourly_trips END) AS trip_count_lag2,
       MAX(CASE WHEN k = 3 THEN avg_hourly_trips END) AS trip_count_lag3,
       AVG(avg_hourly_trips) AS trip_count_rolling3
FROM f GROUP BY 1, 2 HAVING AVG(avg_hourly_trips) IS NOT NULL
"""


def lag_proxy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile values one, two and three hours earlier per station and hour, wrapping at midnight."""
    return fo.lag_proxy_table(fo.station_hour_profile(history(spark, data_dir)))


STATION_TARGET_ENCODING_SQL = """
WITH s AS (SELECT start_station_name, AVG(trip_count) AS m FROM demand_history GROUP BY 1),
o AS (SELECT AVG(trip_count) AS overall FROM demand_history)
SELECT d.start_station_name, d.start_lat, d.start_lng, d.hour_timestamp, d.trip_count,
       COALESCE(s.m, o.overall) AS station_avg_demand
FROM demand_history d LEFT JOIN s ON d.start_station_name = s.start_station_name CROSS JOIN o
"""


def station_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history row with its station's mean trip count."""
    d = history(spark, data_dir).select("start_station_name", "start_lat", "start_lng", "hour_timestamp", "trip_count")
    return fo.station_target_encoding(d, fo.station_mean_demand(d))


_LAG_WINDOW = """PARTITION BY start_station_name ORDER BY hour_timestamp NULLS LAST, start_lat NULLS LAST,
    start_lng NULLS LAST, hour_of_day NULLS LAST, day_of_week NULLS LAST, temperature NULLS LAST,
    precipitation NULLS LAST, wind_speed NULLS LAST, trip_count NULLS LAST"""

DEMAND_LAGS_SQL = f"""
SELECT start_station_name, start_lat, start_lng, hour_timestamp, trip_count,
       LAG(trip_count, 1) OVER w AS trip_count_lag1, LAG(trip_count, 2) OVER w AS trip_count_lag2,
       LAG(trip_count, 3) OVER w AS trip_count_lag3
FROM demand_history WINDOW w AS ({_LAG_WINDOW})
"""


def demand_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip counts of the three previous rows of the same station in time order."""
    return fo.add_lags(history(spark, data_dir)).select(
        "start_station_name", "start_lat", "start_lng", "hour_timestamp", "trip_count",
        "trip_count_lag1", "trip_count_lag2", "trip_count_lag3",
    )


DEMAND_ROLLING_MEAN_SQL = f"""
SELECT start_station_name, start_lat, start_lng, hour_timestamp, trip_count,
       AVG(trip_count) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS trip_count_rolling3
FROM demand_history WINDOW w AS ({_LAG_WINDOW})
"""


def demand_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip count of up to three previous rows of the same station."""
    return fo.add_lags(history(spark, data_dir)).select(
        "start_station_name", "start_lat", "start_lng", "hour_timestamp", "trip_count", "trip_count_rolling3"
    )


CYCLICAL_FEATURES_SQL = """
SELECT start_station_name, hour_timestamp, hour_of_day, day_of_week, CAST(month(hour_timestamp) AS BIGINT) AS month,
       sin(2 * pi() * hour_of_day / 24) AS hour_sin, cos(2 * pi() * hour_of_day / 24) AS hour_cos,
       sin(2 * pi() * day_of_week / 7) AS day_sin, cos(2 * pi() * day_of_week / 7) AS day_cos,
       sin(2 * pi() * month(hour_timestamp) / 12) AS month_sin, cos(2 * pi() * month(hour_timestamp) / 12) AS month_cos
FROM demand_history
"""


def cyclical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine of hour, weekday and month for every history row."""
    d = history(spark, data_dir)
    month = tu.month_of_year(F.col("hour_timestamp"))
    return d.select(
        "start_station_name", "hour_timestamp", "hour_of_day", "day_of_week", month.alias("month"),
        *fx.cyclical_columns(F.col("hour_of_day"), F.col("day_of_week"), month),
    )


WEEKEND_FLAG_SQL = """
SELECT DISTINCT hour_timestamp, day_of_week, CASE WHEN day_of_week IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM demand_history
"""


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend flag per distinct (hour, stored weekday)."""
    return history(spark, data_dir).select("hour_timestamp", "day_of_week").distinct().select(
        "hour_timestamp", "day_of_week", fx.weekend_flag(F.col("day_of_week")).alias("is_weekend")
    )


RAIN_FLAG_SQL = """
SELECT DISTINCT precipitation, CASE WHEN precipitation > 0.1 AND NOT isnan(precipitation) THEN 1 ELSE 0 END AS is_raining
FROM demand_history
"""


def rain_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain flag per distinct precipitation value."""
    return history(spark, data_dir).select("precipitation").distinct().select(
        "precipitation", fx.rain_flag(F.col("precipitation")).alias("is_raining")
    )


TRAINING_FEATURES_SQL = f"""
WITH s AS (SELECT start_station_name, AVG(trip_count) AS m FROM demand_history GROUP BY 1),
l AS (SELECT *, LAG(trip_count, 1) OVER w AS trip_count_lag1, LAG(trip_count, 2) OVER w AS trip_count_lag2,
             LAG(trip_count, 3) OVER w AS trip_count_lag3,
             AVG(trip_count) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS trip_count_rolling3
      FROM demand_history WINDOW w AS ({_LAG_WINDOW}))
SELECT l.start_station_name, hour_timestamp,
       sin(2 * pi() * hour_of_day / 24) AS hour_sin, cos(2 * pi() * hour_of_day / 24) AS hour_cos,
       sin(2 * pi() * day_of_week / 7) AS day_sin, cos(2 * pi() * day_of_week / 7) AS day_cos,
       sin(2 * pi() * month(hour_timestamp) / 12) AS month_sin, cos(2 * pi() * month(hour_timestamp) / 12) AS month_cos,
       CAST(CASE WHEN day_of_week IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       temperature,
       CAST(CASE WHEN precipitation > 0.1 AND NOT isnan(precipitation) THEN 1 ELSE 0 END AS INTEGER) AS is_raining,
       s.m AS station_avg_demand, start_lat, start_lng,
       trip_count_lag1, trip_count_lag2, trip_count_lag3, trip_count_rolling3, trip_count
FROM l LEFT JOIN s ON l.start_station_name = s.start_station_name
"""


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen ordered features and the label for every history row."""
    return fo.training_features(history(spark, data_dir))


MODEL_INPUT_MATRIX_SQL = f"""
SELECT * EXCLUDE (trip_count) FROM ({TRAINING_FEATURES_SQL})
"""


def model_input_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys and the sixteen features in the model's order; fails naming missing features."""
    return fo.model_input(fo.training_features(history(spark, data_dir)))


# ---------------------------------------------------------------- scenarios


def scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scenarios")


SCENARIO_VALIDATION_SQL = """
SELECT scenario_id, reason IS NULL AS is_valid, reason FROM (
  SELECT scenario_id,
    CASE WHEN hour_of_day IS NULL OR day_of_week IS NULL OR month IS NULL OR temperature IS NULL OR isnan(temperature)
              OR is_raining IS NULL THEN 'null_field'
         WHEN hour_of_day NOT BETWEEN 0 AND 23 THEN 'hour'
         WHEN day_of_week NOT BETWEEN 0 AND 6 THEN 'day'
         WHEN month NOT BETWEEN 1 AND 12 THEN 'month'
         WHEN temperature NOT BETWEEN -10 AND 40 THEN 'temperature'
         WHEN is_raining NOT IN (0, 1) THEN 'rain' END AS reason
  FROM scenarios)
"""


def scenario_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scenario request with its first failed range check, if any."""
    return sc.validate(scenarios(spark, data_dir)).select("scenario_id", "is_valid", "reason")


SCENARIO_STATION_ENCODING_SQL = """
WITH s AS (SELECT start_station_name, AVG(trip_count) AS m FROM demand_history GROUP BY 1),
f AS (SELECT AVG(m) AS fallback FROM s),
r AS (SELECT DISTINCT start_station_name FROM rides WHERE start_station_name IS NOT NULL)
SELECT r.start_station_name, COALESCE(s.m, f.fallback) AS station_avg_demand, s.m IS NOT NULL AS is_seen
FROM r LEFT JOIN s ON r.start_station_name = s.start_station_name CROSS JOIN f
"""


def scenario_station_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station means for the stations seen in rides; unseen ones get the mean of station means."""
    stations = read_table(spark, data_dir, "rides").select("start_station_name").where(
        F.col("start_station_name").isNotNull()
    ).distinct()
    return fo.scenario_station_encoding(stations, fo.station_mean_demand(history(spark, data_dir)))


def _scenario_base_sql() -> str:
    return f"""
v AS (SELECT * FROM scenarios WHERE scenario_id IN (SELECT scenario_id FROM ({SCENARIO_VALIDATION_SQL}) WHERE is_valid)),
st AS ({STATION_DIMENSION_SQL}),
lp AS ({LAG_PROXY_TABLE_SQL})
"""


SCENARIO_LAG_LOOKUP_SQL = f"""
WITH {_scenario_base_sql()}
SELECT v.scenario_id, st.start_station_name,
       COALESCE(lp.trip_count_lag1, 0.0) AS trip_count_lag1, COALESCE(lp.trip_count_lag2, 0.0) AS trip_count_lag2,
       COALESCE(lp.trip_count_lag3, 0.0) AS trip_count_lag3, COALESCE(lp.trip_count_rolling3, 0.0) AS trip_count_rolling3
FROM v CROSS JOIN st
LEFT JOIN lp ON lp.start_station_name = st.start_station_name AND lp.hour_of_day = v.hour_of_day
"""


def _forecast_inputs(spark: SparkSession, data_dir: str):
    d = history(spark, data_dir)
    return (
        sc.valid_scenarios(scenarios(spark, data_dir)),
        analytics.station_dimension(d),
        fo.station_mean_demand(d),
        fo.lag_proxy_table(fo.station_hour_profile(d)),
    )


def scenario_lag_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four lag stand-ins of each valid scenario's hour at every station, zero where absent."""
    valid, stations, _, proxies = _forecast_inputs(spark, data_dir)
    return fo.scenario_lag_lookup(valid, stations, proxies)


SCENARIO_FEATURES_SQL = f"""
WITH {_scenario_base_sql()},
s AS (SELECT start_station_name, AVG(trip_count) AS m FROM demand_history GROUP BY 1)
SELECT v.scenario_id, st.start_station_name,
       sin(2 * pi() * v.hour_of_day / 24) AS hour_sin, cos(2 * pi() * v.hour_of_day / 24) AS hour_cos,
       sin(2 * pi() * v.day_of_week / 7) AS day_sin, cos(2 * pi() * v.day_of_week / 7) AS day_cos,
       sin(2 * pi() * v.month / 12) AS month_sin, cos(2 * pi() * v.month / 12) AS month_cos,
       CAST(CASE WHEN v.day_of_week IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       v.temperature, v.is_raining, s.m AS station_avg_demand, st.start_lat, st.start_lng,
       COALESCE(lp.trip_count_lag1, 0.0) AS trip_count_lag1, COALESCE(lp.trip_count_lag2, 0.0) AS trip_count_lag2,
       COALESCE(lp.trip_count_lag3, 0.0) AS trip_count_lag3, COALESCE(lp.trip_count_rolling3, 0.0) AS trip_count_rolling3
FROM v CROSS JOIN st
LEFT JOIN s ON s.start_station_name = st.start_station_name
LEFT JOIN lp ON lp.start_station_name = st.start_station_name AND lp.hour_of_day = v.hour_of_day
"""


def scenario_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen model features for every valid scenario at every known station."""
    return fo.scenario_features(*_forecast_inputs(spark, data_dir))
