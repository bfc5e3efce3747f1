"""Ingest jobs over landed rides, trip CSV lines and weather responses.

Expected-result SQL (DuckDB, over the tables registered as views under their names)
sits beside each job whose result it states exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.functions import timeutil as tu
from pedalcast.operators import identity, ingest, quality, rebalancing
from pedalcast.sources import trip_csv, weather
from pedalcast.sources.tables import read_table

TRIP_COLUMNS = ["ride_id", "source_file", "start_station_name", "start_lat", "start_lng", "started_at", "ended_at"]


def rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rides")


def ride_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of valid rides over all months."""
    trips = rides(spark, data_dir).select(*TRIP_COLUMNS)
    return ingest.hourly_counts(ingest.valid_trips(trips))


# ---------------------------------------------------------------- trips

TRIP_DURATION_SQL = """
SELECT ride_id, source_file, started_at, ended_at,
       CAST(epoch(date_trunc('second', ended_at)) - epoch(date_trunc('second', started_at)) AS BIGINT) AS duration_sec
FROM rides
"""


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride's duration as whole-second boundaries crossed; may be negative, null without an end."""
    r = rides(spark, data_dir).select("ride_id", "source_file", "started_at", "ended_at")
    return ingest.with_duration(r)


VALID_TRIPS_SQL = f"""
WITH d AS (
  SELECT ride_id, start_station_name, start_lat, start_lng, started_at, ended_at,
         CAST(epoch(date_trunc('second', ended_at)) - epoch(date_trunc('second', started_at)) AS BIGINT) AS duration_sec
  FROM rides)
SELECT * FROM d WHERE start_station_name IS NOT NULL AND duration_sec >= {ingest.MIN_TRIP_SECONDS}
"""


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides with a start station lasting at least sixty seconds; repeats stay."""
    r = rides(spark, data_dir).select("ride_id", "start_station_name", "start_lat", "start_lng", "started_at", "ended_at")
    return ingest.valid_trips(r)


HOURLY_TRIP_COUNTS_SQL = f"""
WITH v AS ({VALID_TRIPS_SQL})
SELECT start_station_name, start_lat, start_lng, date_trunc('hour', started_at) AS hour_timestamp,
       CAST(COUNT(*) AS BIGINT) AS trip_count
FROM v GROUP BY ALL
"""


def hourly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per start station, coordinates and start hour: the demand grain."""
    return ride_counts(spark, data_dir)


CALENDAR_COLUMNS_SQL = f"""
WITH c AS ({HOURLY_TRIP_COUNTS_SQL})
SELECT *, CAST(hour(hour_timestamp) AS BIGINT) AS hour_of_day, CAST(dayofweek(hour_timestamp) AS BIGINT) AS day_of_week,
       CAST(month(hour_timestamp) AS BIGINT) AS month
FROM c
"""


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts with hour of day, day of week (0 = Sunday) and month."""
    return ingest.add_calendar(ride_counts(spark, data_dir))


DEFAULT_AS_OF = dt.date(2025, 1, 15)

TARGET_MONTH_SLICE_SQL = f"""
WITH c AS ({HOURLY_TRIP_COUNTS_SQL})
SELECT * FROM c WHERE hour_timestamp >= TIMESTAMP '2024-12-01 00:00:00' AND hour_timestamp < TIMESTAMP '2025-01-01 00:00:00'
"""


def target_month_slice(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Hourly counts of the calendar month before ``as_of``, year and month both.

    The month range is applied to ``started_at`` before counting as well, so the
    Parquet reader skips row groups outside the month.
    """
    year, month = tu.previous_month(as_of)
    trips = rides(spark, data_dir).select(*TRIP_COLUMNS).where(tu.in_month(F.col("started_at"), year, month))
    counts = ingest.hourly_counts(ingest.valid_trips(trips))
    return ingest.slice_month(counts, year, month)


RIDE_REJECTION_REPORT_SQL = f"""
WITH d AS (
  SELECT source_file, start_station_name, ended_at,
         CAST(epoch(date_trunc('second', ended_at)) - epoch(date_trunc('second', started_at)) AS BIGINT) AS duration_sec
  FROM rides)
SELECT source_file,
       CASE WHEN start_station_name IS NULL THEN 'no_station' WHEN ended_at IS NULL THEN 'no_end'
            WHEN duration_sec < 0 THEN 'negative' WHEN duration_sec < {ingest.MIN_TRIP_SECONDS} THEN 'short'
            ELSE 'valid' END AS reason,
       CAST(COUNT(*) AS BIGINT) AS rides
FROM d GROUP BY ALL
"""


def ride_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per source file by keep/drop reason."""
    return quality.rejection_report(rides(spark, data_dir))


DUPLICATE_RIDE_REPORT_SQL = """
WITH g AS (
  SELECT ride_id, COUNT(*) AS variants FROM (
    SELECT DISTINCT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
           end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual
    FROM rides) GROUP BY ride_id)
SELECT r.ride_id, CAST(COUNT(*) AS BIGINT) AS copies, CAST(COUNT(DISTINCT r.source_file) AS BIGINT) AS files,
       ANY_VALUE(g.variants) = 1 AS identical
FROM rides r JOIN g ON r.ride_id = g.ride_id
GROUP BY r.ride_id HAVING COUNT(*) >= 2
"""


def duplicate_ride_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """ride_ids in two or more rows, with copies, files and whether the copies agree."""
    return quality.duplicate_rides(rides(spark, data_dir))


LATE_RIDE_REPORT_SQL = """
SELECT source_file, CAST(date_trunc('month', started_at) AS DATE) AS start_month, CAST(COUNT(*) AS BIGINT) AS rides,
       MIN(started_at) AS earliest, MAX(started_at) AS latest
FROM rides
WHERE CAST(try_strptime(substr(source_file, 1, 6), '%Y%m') AS DATE) IS DISTINCT FROM CAST(date_trunc('month', started_at) AS DATE)
GROUP BY ALL
"""


def late_ride_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides filed under a month other than their start month."""
    return quality.late_rides(rides(spark, data_dir).select("source_file", "started_at"))


STATION_NAME_VARIANTS_SQL = r"""
WITH names AS (
  SELECT start_station_name AS name FROM rides WHERE start_station_name IS NOT NULL
  UNION ALL SELECT end_station_name FROM rides WHERE end_station_name IS NOT NULL),
u AS (SELECT name, CAST(COUNT(*) AS BIGINT) AS uses, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS norm
      FROM names GROUP BY name)
SELECT norm, name, uses FROM u WHERE norm IN (SELECT norm FROM u GROUP BY norm HAVING COUNT(*) > 1)
"""


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station names differing only in case or surrounding white space."""
    return quality.name_variants(rides(spark, data_dir).select("start_station_name", "end_station_name"))


def station_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station name with the name its physical station goes by, over renames, moves and spellings."""
    return identity.station_identity(read_table(spark, data_dir, "rides"))


STATION_COORDINATE_GROUPS_SQL = f"""
WITH c AS ({HOURLY_TRIP_COUNTS_SQL}),
g AS (SELECT start_station_name, COUNT(*) AS coordinate_groups
      FROM (SELECT DISTINCT start_station_name, start_lat, start_lng FROM c) GROUP BY 1),
h AS (SELECT start_station_name, hour_timestamp, COUNT(*) AS n, SUM(trip_count) AS t FROM c GROUP BY 1, 2)
SELECT g.start_station_name, CAST(g.coordinate_groups AS BIGINT) AS coordinate_groups,
       CAST(COUNT(*) FILTER (WHERE h.n > 1) AS BIGINT) AS split_hours, CAST(SUM(h.t) AS BIGINT) AS trips
FROM g JOIN h ON g.start_station_name = h.start_station_name
GROUP BY g.start_station_name, g.coordinate_groups
"""


def station_coordinate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose hourly counts split over several coordinate pairs."""
    return quality.coordinate_groups(ride_counts(spark, data_dir))


# ---------------------------------------------------------------- trip CSV lines


def trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_lines")


ARCHIVE_MEMBER_SELECTION_SQL = """
SELECT archive, member, (member LIKE '%.csv' AND member NOT LIKE '%\\_\\_MACOSX%' ESCAPE '\\') AS is_read,
       CAST(COUNT(*) AS BIGINT) AS line_count
FROM trip_lines GROUP BY archive, member
"""


def archive_member_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed archive member, whether it is read as a trip CSV, and its line count."""
    return trip_csv.member_selection(trip_lines(spark, data_dir))


def trip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip fields of every kept CSV data line, columns bound by header name."""
    return trip_csv.scan_trips(trip_lines(spark, data_dir))


def trip_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line the scan drops, with its reason and original text."""
    return trip_csv.quarantine(trip_lines(spark, data_dir))


# ---------------------------------------------------------------- weather


def weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_responses")


def weather_response_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hour of every valid response."""
    return weather.flatten(weather_responses(spark, data_dir))


def weather_response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per response: validity, lengths, repeated and missing hours, null temperatures."""
    return weather.validation_report(weather_responses(spark, data_dir))


def month_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of each month's latest valid response, repeated hours flagged."""
    return weather.month_weather_hours(weather_responses(spark, data_dir))


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock hours of each resolved month without a usable temperature."""
    return weather.coverage_gaps(weather.month_weather_hours(weather_responses(spark, data_dir)))


def demand_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly ride counts with weather attached by equal hour; unmatched counts keep null weather."""
    hours = weather.month_weather_hours(weather_responses(spark, data_dir))
    return ingest.to_demand(ingest.attach_weather(ride_counts(spark, data_dir), hours))


STATION_BIKE_NEEDS_SQL = """
WITH v AS (SELECT * FROM rides WHERE date_diff('second', started_at, ended_at) >= 60),
e AS (SELECT start_station_name AS station_name, started_at AS moment, 1 AS o FROM v WHERE start_station_name IS NOT NULL
      UNION ALL SELECT end_station_name, ended_at, 0 FROM v WHERE end_station_name IS NOT NULL),
h AS (SELECT station_name, CAST(moment AS DATE) AS date, hour(moment) AS hour, SUM(o) AS d, SUM(1 - o) AS a FROM e GROUP BY ALL),
s AS (SELECT *, SUM(d - a) OVER (PARTITION BY station_name, date ORDER BY hour) AS short FROM h)
SELECT station_name, date, CAST(SUM(d) AS BIGINT) AS departures, CAST(SUM(a) AS BIGINT) AS arrivals,
       CAST(GREATEST(MAX(short), 0) AS BIGINT) AS bikes_needed,
       CASE WHEN MAX(short) > 0 THEN CAST(arg_max(hour, short * 100 - hour) AS INTEGER) END AS peak_hour
FROM s GROUP BY 1, 2
"""


def station_bike_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes each station needs at the start of a day so that departures never outrun arrivals."""
    return ingest.bike_needs(read_table(spark, data_dir, "rides"))


def truck_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly truck moves from stations that gained bikes during the day to stations that lost them."""
    rides = read_table(spark, data_dir, "rides")
    return rebalancing.truck_moves(ingest.bike_needs(rides), rebalancing.station_places(rides))
