"""Model features: station statistics, lags, lag stand-ins for scoring, scenario features.

Training and scoring share the expressions in ``pedalcast.functions.features``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions import features as fx
from pedalcast.functions import timeutil as tu
from pedalcast.schemas import DEMAND_COLUMNS, FEATURES, LAG_COLUMNS

# Parts that each hour's stations are dealt into when scenarios meet them.
HOUR_PARTS = 16
# Tasks for each core that pair scenarios with stations; several even out busy hours.
TASKS_PER_CORE = 4

# Order of rows within a station: time, coordinates, then the remaining columns.
LAG_ORDER = ["hour_timestamp", "start_lat", "start_lng"] + [
    c for c in DEMAND_COLUMNS if c not in ("start_station_name", "hour_timestamp", "start_lat", "start_lng")
]
MAX_LAG = 3


def station_mean_demand(demand: DataFrame) -> DataFrame:
    """Mean trip_count per station, each row weighing one."""
    return demand.groupBy("start_station_name").agg(F.avg("trip_count").alias("station_avg_demand"))


def station_hour_profile(demand: DataFrame) -> DataFrame:
    """Mean trip_count per station and stored hour of day."""
    return demand.groupBy("start_station_name", "hour_of_day").agg(F.avg("trip_count").alias("avg_hourly_trips"))


def lag_proxy_table(profile: DataFrame) -> DataFrame:
    """For each (station, hour h): the profile at h-1, h-2, h-3 (mod 24) and the mean of those present.

    Each profile row feeds the three hours after it, so this is an explode plus one
    aggregation rather than three self-joins.
    """
    fed = profile.select(
        "start_station_name",
        F.explode(F.array(*[F.lit(k) for k in range(1, MAX_LAG + 1)])).alias("_k"),
        "hour_of_day",
        "avg_hourly_trips",
    ).select(
        "start_station_name",
        F.pmod(F.col("hour_of_day") + F.col("_k"), F.lit(24)).cast("long").alias("hour_of_day"),
        "_k",
        "avg_hourly_trips",
    )
    out = fed.groupBy("start_station_name", "hour_of_day").agg(
        *[F.max(F.when(F.col("_k") == k, F.col("avg_hourly_trips"))).alias(f"trip_count_lag{k}") for k in range(1, MAX_LAG + 1)],
        F.avg("avg_hourly_trips").alias("trip_count_rolling3"),
    )
    return out.where(F.col("trip_count_rolling3").isNotNull())


def station_target_encoding(rows: DataFrame, stats: DataFrame, overall: Column | None = None) -> DataFrame:
    """Attach station_avg_demand; stations without a statistic get ``overall``, by default the mean trip_count over ``rows``."""
    overall = rows.agg(F.avg("trip_count")).scalar() if overall is None else overall
    joined = rows.join(stats, "start_station_name", "left")
    return joined.withColumn("station_avg_demand", F.coalesce(F.col("station_avg_demand"), overall))


def past_station_encoding(demand: DataFrame) -> DataFrame:
    """Every demand row with the mean trip_count of its station's earlier hours as station_avg_demand.

    A station's first hour gets the mean over all stations' earlier hours; the first hour of all has none.
    Running sums go over one row per station and hour, so however busy a station is, its window holds no
    more rows than the calendar has hours.
    """
    hours = demand.groupBy(F.col("start_station_name").alias("_station"), F.col("hour_timestamp").alias("_hour")).agg(
        F.sum("trip_count").alias("_trips"), F.count("trip_count").alias("_rows"))
    city = hours.groupBy("_hour", F.lit(0).alias("_all")).agg(F.sum("_trips").alias("_trips"), F.sum("_rows").alias("_rows"))

    def mean(part: str) -> Column:
        window = Window.partitionBy(part).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
        return F.sum("_trips").over(window) / F.sum("_rows").over(window)

    city = city.select("_hour", mean("_all").alias("_city_mean"))
    means = hours.withColumn("_mean", mean("_station")).join(city, "_hour").select(
        "_station", "_hour", F.coalesce("_mean", "_city_mean").alias("station_avg_demand"))
    same = F.col("start_station_name").eqNullSafe(F.col("_station")) & (F.col("hour_timestamp") == F.col("_hour"))
    return demand.join(means, same, "left").select(*demand.columns, "station_avg_demand")


def _order_cols() -> list:
    return [F.col(c).asc_nulls_last() for c in LAG_ORDER]


def add_lags(demand: DataFrame, bucket: str = "day") -> DataFrame:
    """trip_count of the 1, 2 and 3 previous rows of the same station, and their mean.

    Rows are ordered by time, coordinates, then the remaining columns.  The window
    runs per (station, time bucket) so that one busy station is spread over many
    tasks; the first rows of a bucket take their lags from a small table holding
    the last three rows of every bucket, chained per station.
    """
    bucket_col = F.to_date("hour_timestamp") if bucket == "day" else tu.month_start(F.col("hour_timestamp"))
    df = demand.withColumn("_bucket", bucket_col)
    w_in = Window.partitionBy("start_station_name", "_bucket").orderBy(*_order_cols())
    w_desc = Window.partitionBy("start_station_name", "_bucket").orderBy(*[F.col(c).desc_nulls_first() for c in LAG_ORDER])
    df = df.select(
        "*",
        F.row_number().over(w_in).alias("_rn"),
        F.row_number().over(w_desc).alias("_rn_desc"),
        *[F.lag("trip_count", k).over(w_in).alias(f"_in{k}") for k in range(1, MAX_LAG + 1)],
    )
    # Last three rows of each bucket, chained across buckets per station.
    tails = df.where(F.col("_rn_desc") <= MAX_LAG).select(
        "start_station_name", "_bucket", "_rn_desc", "trip_count"
    )
    w_tail = Window.partitionBy("start_station_name").orderBy(F.col("_bucket"), F.col("_rn_desc").desc())
    carry = tails.select(
        "start_station_name", "_bucket", "_rn_desc",
        F.max("_rn_desc").over(Window.partitionBy("start_station_name", "_bucket")).alias("_tail_len"),
        *[F.lag("trip_count", k).over(w_tail).alias(f"_c{k}") for k in range(1, MAX_LAG + 1)],
    ).where(F.col("_rn_desc") == F.col("_tail_len")).select(
        "start_station_name", "_bucket", *[f"_c{k}" for k in range(1, MAX_LAG + 1)]
    )
    joined = df.join(carry, ["start_station_name", "_bucket"], "left")
    lags = []
    for k in range(1, MAX_LAG + 1):
        expr = F.col(f"_in{k}")
        for rn in range(1, k + 1):
            # Row rn of its bucket looks k rows back: k - rn + 1 rows before the bucket.
            expr = F.when(F.col("_rn") == rn, F.col(f"_c{k - rn + 1}")).otherwise(expr)
        lags.append(expr.cast("long").alias(f"trip_count_lag{k}"))
    out = joined.select(*demand.columns, *lags)
    lag_cols = [F.col(f"trip_count_lag{k}") for k in range(1, MAX_LAG + 1)]
    n = sum(F.when(c.isNotNull(), 1).otherwise(0) for c in lag_cols)
    s = sum(F.coalesce(c, F.lit(0)) for c in lag_cols)
    return out.withColumn("trip_count_rolling3", F.when(n > 0, s.cast("double") / n))


def training_features(demand: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """The sixteen features and the label for every demand row; missing lags and weather stay null.

    Rows that bring their own station_avg_demand keep it.
    """
    d = add_lags(demand)
    if "station_avg_demand" not in demand.columns:
        stats = station_mean_demand(demand) if stats is None else stats
        # The mean comes from the plain history: over rows with lags it would compute the lags twice.
        d = station_target_encoding(d, stats, demand.agg(F.avg("trip_count")).scalar())
    return d.select(
        "start_station_name",
        "hour_timestamp",
        *fx.cyclical_columns(F.col("hour_of_day"), F.col("day_of_week"), tu.month_of_year(F.col("hour_timestamp"))),
        fx.weekend_flag(F.col("day_of_week")).alias("is_weekend"),
        F.col("temperature"),
        fx.rain_flag(F.col("precipitation")).alias("is_raining"),
        "station_avg_demand",
        "start_lat",
        "start_lng",
        *LAG_COLUMNS,
        "trip_count",
    )


def model_input(df: DataFrame, keys: list[str] | None = None, features: list[str] | None = None) -> DataFrame:
    """Keys beside the features in the model's fixed order; fails naming any missing feature."""
    features = list(features or FEATURES)
    keys = list(keys if keys is not None else ["start_station_name", "hour_timestamp"])
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"Missing features: {missing}")
    return df.select(*keys, *features)


def scenario_station_encoding(stations: DataFrame, stats: DataFrame) -> DataFrame:
    """station_avg_demand for stations to score; unseen ones get the unweighted mean of station means."""
    fallback = stats.agg(F.avg("station_avg_demand")).scalar()
    joined = stations.join(stats.withColumn("_seen", F.lit(True)), "start_station_name", "left")
    return joined.select(
        *stations.columns,
        F.coalesce(F.col("station_avg_demand"), fallback).alias("station_avg_demand"),
        F.coalesce("_seen", F.lit(False)).alias("is_seen"),
    )


def station_hours(stations: DataFrame, proxies: DataFrame) -> DataFrame:
    """Every station at each of the 24 hours with its four lag stand-ins, zero where absent."""
    hours = stations.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))).alias("hour_of_day"))
    joined = hours.join(proxies, ["start_station_name", "hour_of_day"], "left")
    return joined.select(
        *hours.columns, *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c) for c in LAG_COLUMNS]
    )


def pair_scenarios(scenarios: DataFrame, per_hour: DataFrame) -> DataFrame:
    """Match every scenario with every station row of its hour by an equi-join on hour_of_day.

    Requests cluster at a few hours, so each hour's stations are dealt into parts and
    every scenario meets each part: no task holds a whole busy hour, whichever join
    Spark picks by the sides' sizes.  The pairs are far more than the rows they come
    from, by which Spark would size its tasks, so both sides are dealt to all cores.
    """
    tasks = TASKS_PER_CORE * scenarios.sparkSession.sparkContext.defaultParallelism
    parts = F.explode(F.sequence(F.lit(0), F.lit(HOUR_PARTS - 1))).alias("_part")
    s = scenarios.withColumnRenamed("hour_of_day", "_hour").select("*", parts)
    p = per_hour.withColumn("_station_part", F.pmod(F.hash("start_station_name"), F.lit(HOUR_PARTS)))
    s, p = s.repartition(tasks, "_hour", "_part"), p.repartition(tasks, "hour_of_day", "_station_part")
    return p.join(s, (F.col("hour_of_day") == F.col("_hour")) & (F.col("_station_part") == F.col("_part"))).drop(
        "_hour", "_part", "_station_part")


def scenario_lag_lookup(scenarios: DataFrame, stations: DataFrame, proxies: DataFrame) -> DataFrame:
    per_hour = station_hours(stations.select("start_station_name"), proxies)
    paired = pair_scenarios(scenarios.select("scenario_id", "hour_of_day"), per_hour)
    return paired.select("scenario_id", "start_station_name", *LAG_COLUMNS)


def scenario_features(scenarios: DataFrame, stations: DataFrame, stats: DataFrame, proxies: DataFrame) -> DataFrame:
    """The sixteen features for every scenario at every station.

    ``stations`` has start_station_name, start_lat, start_lng; ``stats`` the station
    means; ``proxies`` the lag stand-in table.
    """
    encoded = scenario_station_encoding(stations.select("start_station_name", "start_lat", "start_lng"), stats)
    per_hour = station_hours(encoded.drop("is_seen"), proxies)
    sc = scenarios.select(
        "scenario_id", "hour_of_day",
        F.col("day_of_week").alias("_day"),
        F.col("month").alias("_month"),
        F.col("temperature").cast("double").alias("_temperature"),
        F.col("is_raining").cast("int").alias("_rain"),
    )
    paired = pair_scenarios(sc, per_hour)
    return paired.select(
        "scenario_id",
        "start_station_name",
        *fx.cyclical_columns(F.col("hour_of_day"), F.col("_day"), F.col("_month")),
        fx.weekend_flag(F.col("_day")).alias("is_weekend"),
        F.col("_temperature").alias("temperature"),
        F.col("_rain").alias("is_raining"),
        "station_avg_demand",
        "start_lat",
        "start_lng",
        *LAG_COLUMNS,
    )
