"""Truck moves that bring bikes back overnight, from stations that gained them to stations that lost them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.functions.shipping import ship_package_by_value

EARTH_KM = 6371.0
#: An exchange that saves less than half a metre for each bike is not made.
LEAST_SAVED_KM = 0.0005


def station_places(rides: DataFrame) -> DataFrame:
    """(station_name, lat, lng): median coordinates of all starts and ends; pairs with a null, NaN or 0 do not count."""
    ends = (rides.select(F.col(f"{end}_station_name").alias("station_name"), F.col(f"{end}_lat").alias("lat"), F.col(f"{end}_lng").alias("lng"))
            for end in ("start", "end"))
    known = next(ends).unionByName(next(ends)).where("station_name IS NOT NULL AND lat <> 0 AND lng <> 0 AND NOT isnan(lat) AND NOT isnan(lng)")
    return known.groupBy("station_name").agg(F.median("lat").alias("lat"), F.median("lng").alias("lng"))


def distances(lat: np.ndarray, lng: np.ndarray, to_lat: np.ndarray, to_lng: np.ndarray) -> np.ndarray:
    """Great-circle kilometres from each place to each other one."""
    lat, lng, to_lat, to_lng = np.radians(lat)[:, None], np.radians(lng)[:, None], np.radians(to_lat), np.radians(to_lng)
    half = np.sin((to_lat - lat) / 2) ** 2 + np.cos(lat) * np.cos(to_lat) * np.sin((to_lng - lng) / 2) ** 2
    return 2 * EARTH_KM * np.arcsin(np.sqrt(np.clip(half, 0, 1)))


def moves(km: np.ndarray, gains: np.ndarray, losses: np.ndarray) -> np.ndarray:
    """Bikes from each gaining to each losing station; no exchange of two destinations shortens the way.

    Nearest stations are served first, then destinations are exchanged as long as that saves distance. A depot at no
    distance from anywhere stands for what is left over, so that stations left out can be exchanged as well.
    """
    spare = int(gains.sum() - losses.sum())
    real = km.shape
    km = np.pad(km, ((0, int(spare < 0)), (0, int(spare > 0))))
    gives, gets = (np.append(have, [more] * (more > 0)) for have, more in ((gains, -spare), (losses, spare)))
    moved = np.zeros(km.shape, np.int64)
    near = np.full(km.shape, np.inf)
    near[:real[0], :real[1]] = km[:real[0], :real[1]]
    for i, j in zip(*np.unravel_index(np.argsort(near, axis=None, kind="stable"), km.shape)):
        if gives[i] and gets[j]:
            moved[i, j] = bikes = min(gives[i], gets[j])
            gives[i] -= bikes
            gets[j] -= bikes
    better = True
    while better:
        better = False
        a, b = np.nonzero(moved)
        for i, j in zip(a, b):
            while moved[i, j]:
                saved = km[i, j] + km[a, b] - km[i, b] - km[a, j]
                best = saved.argmax()
                if saved[best] <= LEAST_SAVED_KM:
                    break
                x, y = a[best], b[best]
                bikes = min(moved[i, j], moved[x, y])
                moved[[i, x], [j, y]] -= bikes
                moved[[i, x], [y, j]] += bikes
                a, b = np.nonzero(moved)
                better = True
    return moved[:real[0], :real[1]]


def night_plan(stations: pd.DataFrame) -> pd.DataFrame:
    """The moves after one date, from its stations' names, places and gains."""
    stations = stations.sort_values("station_name")
    givers, takers = stations[stations["gain"] > 0], stations[stations["gain"] < 0]
    km = distances(*(side[c].to_numpy() for side in (givers, takers) for c in ("lat", "lng")))
    bikes = moves(km, givers["gain"].to_numpy(), -takers["gain"].to_numpy()) if km.size else np.zeros(km.shape, np.int64)
    i, j = np.nonzero(bikes)
    return pd.DataFrame({"date": stations["date"].iloc[0], "from_station": givers["station_name"].to_numpy()[i],
                         "to_station": takers["station_name"].to_numpy()[j], "bikes": bikes[i, j], "km": km[i, j]})


def truck_moves(needs: DataFrame, places: DataFrame) -> DataFrame:
    """(date, from_station, to_station, bikes, km) from each date's departures and arrivals per station.

    As many bikes move as gains and losses allow. Stations without a place are left out. Dates are planned side by side;
    a date has one row for each station, however many rides there were.
    """
    ship_package_by_value()
    gains = needs.select("station_name", "date", (F.col("arrivals") - F.col("departures")).alias("gain")).where("gain <> 0")
    # A date's rows are few but take long to plan, so they are dealt out by number: Spark would merge partitions this small.
    tasks = int(needs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return gains.join(places, "station_name").repartition(tasks, "date").groupBy("date").applyInPandas(
        night_plan, "date date, from_station string, to_station string, bikes long, km double")
