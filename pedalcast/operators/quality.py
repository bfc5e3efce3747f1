"""Data-quality reports over landed rides: rejections, duplicates, late rows, name variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions import timeutil as tu
from pedalcast.operators import ingest


def rejection_report(rides: DataFrame, min_seconds: int = ingest.MIN_TRIP_SECONDS) -> DataFrame:
    """Rides per (source_file, reason), reason being the first rule that drops the ride or 'valid'."""
    return rides.groupBy("source_file", ingest.rejection_reason(min_seconds).alias("reason")).agg(
        F.count(F.lit(1)).alias("rides")
    )


def duplicate_rides(rides: DataFrame) -> DataFrame:
    """ride_ids with two or more rows: copies, distinct files, and whether the copies agree.

    Repeated ids are found first from the ride_id column alone (one narrow
    shuffle); full rows are compared only for those ids.  Agreement ignores
    source_file and treats nulls as equal: the copies agree when the least and
    greatest row struct are equal, so no list of copies is ever collected.
    """
    repeated = rides.groupBy("ride_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    copies = rides.join(repeated, "ride_id", "inner")
    others = [c for c in rides.columns if c not in ("source_file",)]
    row = F.struct(*[F.col(c) for c in others])
    per_file = copies.groupBy("ride_id", "source_file").agg(
        F.first("copies").alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi")
    )
    per_id = per_file.groupBy("ride_id").agg(
        F.first("copies").cast("long").alias("copies"),
        F.count("source_file").cast("long").alias("files"),
        F.min("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
    )
    return per_id.select("ride_id", "copies", "files", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def late_rides(rides: DataFrame) -> DataFrame:
    """Rides whose start month differs from the month in their file name (first six characters, yyyyMM)."""
    file_month = F.to_date(F.try_to_timestamp(F.substring("source_file", 1, 6), F.lit("yyyyMM")))
    start_month = tu.month_start(F.col("started_at"))
    late = rides.select("source_file", "started_at", file_month.alias("_fm"), start_month.alias("start_month"))
    return (
        late.where(~F.col("_fm").eqNullSafe(F.col("start_month")))
        .groupBy("source_file", "start_month")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.min("started_at").alias("earliest"),
            F.max("started_at").alias("latest"),
        )
    )


def name_norm(name: F.Column) -> F.Column:
    """Surrounding white space removed, then lower case by Unicode rules; inner text kept."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def name_variants(rides: DataFrame) -> DataFrame:
    """Names sharing a normalised form with another distinct name, with their use counts.

    Uses are counted per name with partial aggregation; the per-name table (one
    row per distinct name) is then windowed by normalised form.
    """
    names = rides.select(F.explode(F.array("start_station_name", "end_station_name")).alias("name")).where(
        F.col("name").isNotNull()
    )
    uses = names.groupBy("name").agg(F.count(F.lit(1)).alias("uses")).withColumn("norm", name_norm(F.col("name")))
    shared = F.count(F.lit(1)).over(Window.partitionBy("norm"))
    return uses.select("norm", "name", "uses", shared.alias("_names")).where(F.col("_names") > 1).drop("_names")


def coordinate_groups(counts: DataFrame) -> DataFrame:
    """Per station: distinct coordinate pairs (a null pair is one group), hours split over
    several rows, and total trips, from hourly counts."""
    pairs = counts.groupBy("start_station_name", "start_lat", "start_lng").agg(F.lit(1).alias("_one"))
    groups = pairs.groupBy("start_station_name").agg(F.count(F.lit(1)).cast("long").alias("coordinate_groups"))
    hours = counts.groupBy("start_station_name", "hour_timestamp").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("trip_count").alias("_trips")
    )
    per_station = hours.groupBy("start_station_name").agg(
        F.count_if(F.col("_rows") > 1).cast("long").alias("split_hours"),
        F.sum("_trips").cast("long").alias("trips"),
    )
    return groups.join(per_station, "start_station_name").select(
        "start_station_name", "coordinate_groups", "split_hours", "trips"
    )
