"""Which station names mean the same physical station, after renames, moves and spelling changes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.operators.components import connected_components
from pedalcast.operators.quality import name_norm
from pedalcast.session import checkpoint_root

EARTH_RADIUS_M = 6_371_000.0

#: Names whose places are at most this many metres apart are one station.
SAME_PLACE_M = 25.0


def distance_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in metres of two places in degrees."""
    a1, a2 = F.radians(lat1), F.radians(lat2)
    h = F.sin((a2 - a1) / 2) ** 2 + F.cos(a1) * F.cos(a2) * F.sin(F.radians(lng2 - lng1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def name_uses(rides: DataFrame) -> DataFrame:
    """How often each name occurs, at a start or an end, with each station id and docked place (name, id, lat, lng, uses).

    Electric bikes end anywhere near a station, so their places are null here, as are those with a missing,
    NaN or zero coordinate.
    """
    ends = F.explode(F.array(*[
        F.struct(*[F.col(f"{end}_{field}").alias(name) for field, name in
                   (("station_name", "name"), ("station_id", "id"), ("lat", "lat"), ("lng", "lng"))]) for end in ("start", "end")]))
    rows = rides.select("rideable_type", ends.alias("e")).select("rideable_type", "e.*").where("name IS NOT NULL")
    docked = F.expr("NOT rideable_type <=> 'electric_bike' AND NOT isnan(lat) AND NOT isnan(lng) AND lat <> 0 AND lng <> 0")
    return rows.groupBy("name", F.when(F.col("id") != "", F.col("id")).alias("id"), F.when(docked, F.col("lat")).alias("lat"),
                        F.when(docked, F.col("lng")).alias("lng")).agg(F.count("*").alias("uses"))


def places(uses: DataFrame) -> DataFrame:
    """Median latitude and longitude of each name that has a docked place, separately; other columns are left out."""
    return uses.where("lat IS NOT NULL AND lng IS NOT NULL").groupBy("name").agg(
        *[F.percentile(c, F.lit(0.5), F.col("uses")).alias(c) for c in ("lat", "lng")])


def _star(rows: DataFrame, key: list[str]) -> DataFrame:
    """Links from each name to the first one with the same key: one a name, however many share a key."""
    first = F.min("name").over(Window.partitionBy(*key))
    return rows.select(F.col("name").alias("a"), first.alias("b"))


def near_links(located: DataFrame, metres: float = SAME_PLACE_M) -> DataFrame:
    """Links that join all names within ``metres`` of each other, directly or through others.

    Places are put in cubes of space so small that all in one cube are near; these need one link each.
    Distances are measured only between distinct places of cubes that are close together.
    """
    side = metres / math.sqrt(3) * 0.999
    reach = math.ceil(metres / side)
    lat, lng = F.radians("lat"), F.radians("lng")
    space = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    cells = located.withColumns({c: F.floor(at * EARTH_RADIUS_M / side) for c, at in space.items()})
    steps = range(-reach, reach + 1)
    # Each pair of cubes once: steps that point forward.
    forward = [(i, j, k) for i in steps for j in steps for k in steps if (i, j, k) > (0, 0, 0)]
    step = F.explode(F.array(*[F.struct(*[F.lit(d).alias(n) for d, n in zip(s, "ijk")]) for s in forward]))
    distinct = cells.groupBy("x", "y", "z", "lat", "lng").agg(F.min("name").alias("name"))
    others = distinct.select("name", "lat", "lng", "x", "y", "z", step.alias("s")).select(
        F.col("name").alias("b"), F.col("lat").alias("lat2"), F.col("lng").alias("lng2"),
        (F.col("x") + F.col("s.i")).alias("x"), (F.col("y") + F.col("s.j")).alias("y"), (F.col("z") + F.col("s.k")).alias("z"))
    close = distinct.join(others, ["x", "y", "z"]).where(distance_m(F.col("lat"), F.col("lng"), F.col("lat2"), F.col("lng2")) <= metres)
    return _star(cells, ["x", "y", "z"]).unionByName(close.select(F.col("name").alias("a"), "b"))


def station_identity(rides: DataFrame, metres: float = SAME_PLACE_M) -> DataFrame:
    """Every station name with the name its station goes by, and its uses (name, station, uses).

    Names belong together if they differ in case or surrounding white space only, share a station id, or lie
    close together; so do names linked through others.  A station goes by its most used name.
    """
    checkpoint_root(rides.sparkSession)
    uses = name_uses(rides).checkpoint()  # one row per name, id and place: far fewer than rides
    names = uses.groupBy("name").agg(F.sum("uses").alias("uses"))
    links = (_star(names.withColumn("norm", name_norm(F.col("name"))), ["norm"])
             .unionByName(_star(uses.where("id IS NOT NULL").select("name", "id").distinct(), ["id"]))
             .unionByName(near_links(places(uses), metres)))
    grouped = names.join(connected_components(links), F.col("name") == F.col("id"), "left").select(
        "name", "uses", F.coalesce("component", "name").alias("component"))
    main = grouped.groupBy("component").agg(F.min_by("name", F.struct(-F.col("uses"), "name")).alias("station"))
    return grouped.join(main, "component").select("name", "station", "uses")
