"""Dashboard and health jobs over the stored demand history."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.operators import analytics, health
from pedalcast.plans import workspace
from pedalcast.schemas import DEMAND_COLUMNS
from pedalcast.sources.history_store import HistoryStore
from pedalcast.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

DEFAULT_AS_OF = dt.datetime(2025, 2, 5, 12, 0)


def history(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The demand history's ten columns: the store that refreshes keep up to date if
    ``store_dir`` names it, else the table of the data folder, a single file or a store."""
    store = HistoryStore(spark, store_dir or table_path(data_dir, "demand_history"))
    if store_dir or store.exists():
        return store.read()
    return read_table(spark, data_dir, "demand_history").select(*DEMAND_COLUMNS)


STATION_TOTALS_SQL = """
SELECT start_station_name, AVG(start_lat) AS start_lat, AVG(start_lng) AS start_lng,
       CAST(SUM(trip_count) AS BIGINT) AS total_trips
FROM demand_history GROUP BY start_station_name
"""


def station_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean coordinates and total trips per station: the density map's data."""
    return analytics.station_totals(history(spark, data_dir))


STATION_DIMENSION_SQL = """
SELECT start_station_name, AVG(start_lat) AS start_lat, AVG(start_lng) AS start_lng
FROM demand_history GROUP BY start_station_name
"""


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stations with mean coordinates."""
    return analytics.station_dimension(history(spark, data_dir))


DEMAND_BY_HOUR_SQL = """
SELECT hour_of_day, CAST(SUM(trip_count) AS BIGINT) AS total_trips FROM demand_history GROUP BY 1 ORDER BY 1
"""


def demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total trips per hour of day."""
    return analytics.demand_by_hour(history(spark, data_dir))


DAY_TYPE_PROFILE_SQL = """
SELECT hour_of_day, CASE WHEN day_of_week IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       AVG(trip_count) AS avg_trips
FROM demand_history GROUP BY 1, 2 ORDER BY 1, 2
"""


def day_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly trip count per hour for weekend days and weekdays."""
    return analytics.day_type_profile(history(spark, data_dir))


WEATHER_IMPACT_SQL = f"""
SELECT temperature, precipitation, CASE WHEN precipitation > 0.1 THEN 'Rainy' ELSE 'Clear' END AS weather_cond,
       CAST(SUM(trip_count) AS BIGINT) AS total_trips
FROM demand_history GROUP BY hour_timestamp, temperature, precipitation
HAVING SUM(trip_count) > {analytics.BUSY_HOUR_TRIPS}
"""


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy-hour city totals beside temperature and precipitation, rainy or clear."""
    return analytics.weather_impact(history(spark, data_dir))


HISTORICAL_HOUR_BASELINE_SQL = """
WITH d AS (SELECT hour_of_day, CAST(hour_timestamp AS DATE) AS day, SUM(trip_count) AS total
           FROM demand_history GROUP BY 1, 2),
h AS (SELECT hour_of_day, AVG(total) AS baseline FROM d GROUP BY 1)
SELECT CAST(r.range AS BIGINT) AS hour_of_day, COALESCE(h.baseline, 0.0) AS baseline
FROM range(24) r LEFT JOIN h ON h.hour_of_day = r.range
"""


def historical_hour_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of day, the mean over dates of the day's city total in that hour."""
    return analytics.historical_hour_baseline(history(spark, data_dir))


TOP_STATIONS_SQL = """
WITH t AS (SELECT start_station_name, CAST(SUM(trip_count) AS BIGINT) AS total_trips FROM demand_history GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_trips DESC, start_station_name) AS INTEGER) AS rank,
       start_station_name, total_trips
FROM t ORDER BY total_trips DESC, start_station_name LIMIT 10
"""


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten stations with the most trips, ranked."""
    return analytics.top_stations(history(spark, data_dir))


def approx_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten busiest stations within the allowed error (the totals here are exact)."""
    return analytics.approx_top_stations(history(spark, data_dir))


STATION_DENSITY_SQL = f"""
WITH t AS ({STATION_TOTALS_SQL}), m AS (SELECT MAX(total_trips) AS peak FROM t)
SELECT start_station_name, start_lat, start_lng, total_trips,
       CASE WHEN peak > 0 THEN total_trips * {analytics.DENSITY_MAX_HEIGHT} / peak END AS norm_height
FROM t, m
"""


def station_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station totals scaled so the busiest station has height 5000."""
    return analytics.station_density(analytics.station_totals(history(spark, data_dir)))


STATION_DEMAND_DRIFT_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', MAX(hour_timestamp)) AS DATE) AS latest FROM demand_history),
t AS (SELECT d.start_station_name, CAST(date_trunc('month', d.hour_timestamp) AS DATE) AS mon, d.trip_count, m.latest
      FROM demand_history d, m),
p AS (SELECT start_station_name, ANY_VALUE(latest) AS month,
             AVG(CASE WHEN mon = latest THEN trip_count END) AS current_avg,
             AVG(CASE WHEN mon = CAST(latest - INTERVAL 12 MONTH AS DATE) THEN trip_count END) AS year_ago_avg
      FROM t WHERE mon = latest OR mon = CAST(latest - INTERVAL 12 MONTH AS DATE) GROUP BY start_station_name)
SELECT start_station_name, month, current_avg, year_ago_avg, current_avg - year_ago_avg AS change,
       CASE WHEN year_ago_avg > 0 THEN (current_avg - year_ago_avg) / year_ago_avg * 100.0 END AS pct_change
FROM p
"""


def station_demand_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, mean hourly demand of the latest month against the same month a year earlier."""
    return analytics.station_demand_drift(history(spark, data_dir))


def approx_station_count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct stations per month (HyperLogLog++), exact rows."""
    return analytics.approx_station_count_by_month(history(spark, data_dir))


HISTORY_VOLUME_SQL = f"""
WITH m AS (SELECT MAX(hour_timestamp) AS last_update FROM demand_history)
SELECT CAST((SELECT COUNT(*) FROM demand_history) AS BIGINT) AS total_rows, m.last_update,
       CAST((SELECT COUNT(*) FROM demand_history WHERE hour_timestamp >= m.last_update - INTERVAL {health.RECENT_DAYS} DAY) AS BIGINT) AS recent_volume
FROM m
"""


def history_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, latest hour and rows in the thirty days up to it."""
    return health.volume(history(spark, data_dir))


HISTORY_NULL_CHECK_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE trip_count IS NULL OR start_station_name IS NULL OR temperature IS NULL OR isnan(temperature)) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE trip_count IS NULL) AS BIGINT) AS null_trip_count,
       CAST(COUNT(*) FILTER (WHERE start_station_name IS NULL) AS BIGINT) AS null_station,
       CAST(COUNT(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)) AS BIGINT) AS null_temperature,
       COUNT(*) FILTER (WHERE trip_count IS NULL OR start_station_name IS NULL OR temperature IS NULL OR isnan(temperature)) = 0 AS is_healthy
FROM demand_history
"""


def history_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a missing trip count, station or temperature; healthy only at zero."""
    return health.null_check(history(spark, data_dir))


DATA_FRESHNESS_SQL = """
WITH m AS (SELECT MAX(hour_timestamp) AS last_update FROM demand_history)
SELECT last_update,
       CAST(floor((epoch(TIMESTAMP '2025-02-05 12:00:00') - epoch(last_update)) / 86400) AS BIGINT) AS days_lag
FROM m
"""


def data_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Whole days from the latest stored hour to ``as_of``."""
    return health.freshness(history(spark, data_dir), as_of)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored column names and types, with the stored size in MiB from a file listing."""
    path = table_path(data_dir, "demand_history")
    store = HistoryStore(spark, path)
    if store.exists():
        return health.schema_profile(spark, store.schema, sum(map(sum, store.file_sizes().values())))
    return health.schema_profile(spark, spark.read.parquet(path).schema, workspace.stored_size_bytes(spark, path))


LATEST_ROWS_SQL = """
SELECT * FROM demand_history
ORDER BY hour_timestamp DESC, start_station_name NULLS LAST, start_lat NULLS LAST, start_lng NULLS LAST,
         hour_of_day NULLS LAST, day_of_week NULLS LAST, temperature NULLS LAST, precipitation NULLS LAST,
         wind_speed NULLS LAST, trip_count NULLS LAST
LIMIT 50
"""


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty newest rows under a total order."""
    return health.latest_rows(history(spark, data_dir))


HISTORY_DUPLICATE_ROWS_SQL = """
SELECT *, CAST(COUNT(*) AS BIGINT) AS copies FROM demand_history GROUP BY ALL HAVING COUNT(*) > 1
"""


def history_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows occurring more than once, as a rerun of a refresh leaves them."""
    return health.duplicate_rows(history(spark, data_dir))


HISTORY_MONTH_PROFILE_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', hour_timestamp) AS DATE) AS month, * FROM demand_history)
SELECT month, CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(trip_count) AS BIGINT) AS trips,
       CAST(COUNT(DISTINCT start_station_name) AS BIGINT) AS stations,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM m m2 WHERE m2.month = m.month)) AS BIGINT) AS repeated_rows
FROM m GROUP BY month
"""


def history_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, trips, stations and repeated rows per calendar month."""
    return health.month_profile(history(spark, data_dir))


HISTORY_HEALTH_REPORT_SQL = """
WITH m AS (SELECT MAX(hour_timestamp) AS last_update FROM demand_history)
SELECT CAST((SELECT COUNT(*) FROM demand_history) AS BIGINT) AS total_rows, m.last_update,
       CAST((SELECT COUNT(*) FROM demand_history WHERE hour_timestamp >= m.last_update - INTERVAL 30 DAY) AS BIGINT) AS recent_volume,
       CAST((SELECT COUNT(*) FROM demand_history WHERE trip_count IS NULL OR start_station_name IS NULL OR temperature IS NULL OR isnan(temperature)) AS BIGINT) AS null_count,
       (SELECT COUNT(*) FROM demand_history WHERE trip_count IS NULL OR start_station_name IS NULL OR temperature IS NULL OR isnan(temperature)) = 0 AS is_healthy,
       CAST(floor((epoch(TIMESTAMP '2025-02-05 12:00:00') - epoch(m.last_update)) / 86400) AS BIGINT) AS days_lag
FROM m
"""


def history_health_report(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Health card: volume, latest hour, recent rows, null failures, freshness.

    The stored schema with its size in MiB goes to the log.  ``health_report_parts``
    returns all parts of the report, the preview of the newest rows included.
    """
    parts = health_report_parts(spark, data_dir, as_of)
    schema = parts["schema"].orderBy("position").collect()
    if schema:
        log.info("demand history: %.3f MiB stored; columns %s", schema[0].size_mib,
                 ", ".join(f"{r.column_name} {r.data_type}" for r in schema))
    return parts["card"]


def health_report_parts(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The health card, the stored schema with its size, and the newest rows."""
    return {
        "card": health.health_card(history(spark, data_dir), as_of),
        "schema": table_profile(spark, data_dir),
        "preview": latest_rows(spark, data_dir),
    }


def dashboard_summaries(spark: SparkSession, demand: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Every dashboard summary of one history frame, as lazy DataFrames."""
    totals = analytics.station_totals(demand)
    return {
        "health": health.health_card(demand, as_of),
        "station_map": analytics.station_density(totals),
        "hourly_curve": analytics.demand_by_hour(demand),
        "weekday_profile": analytics.day_type_profile(demand),
        "weather_impact": analytics.weather_impact(demand),
        "busiest_stations": analytics.top_stations(demand),
        "hour_baseline": analytics.historical_hour_baseline(demand),
    }


def dashboard_summaries_refresh(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                                out_dir: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Recompute all dashboard summaries after a refresh and store each as a small Parquet table.

    Each summary scans only the columns it needs and is written under ``out_dir`` (a
    new folder under the checkpoint directory by default); the result lists the
    summaries with their row counts.
    """
    out_dir = out_dir or workspace.run_dir(spark, "dashboard")
    demand = history(spark, data_dir, store_dir)
    rows = []
    for name, df in dashboard_summaries(spark, demand, as_of).items():
        df.hint("rebalance").write.mode("overwrite").parquet(f"{out_dir}/{name}")
        rows.append((name, f"{out_dir}/{name}", spark.read.parquet(f"{out_dir}/{name}").count()))
    return spark.createDataFrame(rows, "summary string, path string, rows long")
