"""One station for all its names: against a plain union-find on the given rides, and on rides made up for the test."""

import math
import random
from collections import Counter, defaultdict
from statistics import median

from pyspark.sql import functions as F

from pedalcast.operators import identity
from pedalcast.plans import ingest
from pedalcast.sources.tables import read_table

FIELDS = ["rideable_type", "start_station_name", "start_station_id", "start_lat", "start_lng", "end_station_name", "end_station_id", "end_lat", "end_lng"]
SCHEMA = ", ".join(f"{f} {'double' if f.endswith(('lat', 'lng')) else 'string'}" for f in FIELDS)


def metres(a, b):
    (la1, lo1), (la2, lo2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(h))


def brute_force(rides):
    uses, ids, lats, lngs = Counter(), defaultdict(set), defaultdict(list), defaultdict(list)
    for kind, *ends in rides:
        for name, number, lat, lng in (ends[:4], ends[4:]):
            if name is None:
                continue
            uses[name] += 1
            if number:
                ids[number].add(name)
            if kind != "electric_bike" and all(c is not None and not math.isnan(c) and c != 0 for c in (lat, lng)):
                lats[name].append(lat)
                lngs[name].append(lng)
    parent = {n: n for n in uses}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    norms = defaultdict(set)
    for n in uses:
        norms[n.strip().lower()].add(n)
    for group in [*norms.values(), *ids.values()]:
        for n in group:
            parent[root(n)] = root(next(iter(group)))
    at = {n: (median(lats[n]), median(lngs[n])) for n in lats}
    for a in at:
        for b in at:
            if a < b and abs(at[a][0] - at[b][0]) < 0.001 and metres(at[a], at[b]) <= 25:
                parent[root(a)] = root(b)
    best = {}
    for n in sorted(uses, key=lambda n: (-uses[n], n)):
        best.setdefault(root(n), n)
    return {n: (best[root(n)], uses[n]) for n in uses}


def found(df):
    rows = df.collect()
    assert len({r.name for r in rows}) == len(rows)
    return {r.name: (r.station, r.uses) for r in rows}


def test_given_rides(spark, sf001):
    rides = [tuple(r) for r in read_table(spark, sf001, "rides").select(*FIELDS).collect()]
    want = brute_force(rides)
    assert found(ingest.station_identity(spark, sf001)) == want and len({s for s, _ in want.values()}) < len(want)


def test_chains_and_odd_places(spark):
    chain = [("classic_bike", f"Pier {i}", None, 40.7 + i * 0.0002, -74.0, None, "9", None, None) for i in range(30)]  # 22 m apart
    odd = [("classic_bike", "Far", "", 0.0, -74.0, "far ", None, float("nan"), 1.0), ("electric_bike", "Pier 3", "7", 10.0, 10.0, "Away", "7", 50.0, 5.0),
           (None, "Dateline", None, 10.0, 179.99999, "dateline west", None, 10.0, -179.99999), ("classic_bike", "Lone", None, None, None, "Lone", None, 41.0, 1.0)]
    rides = chain + odd * 2
    got = found(identity.station_identity(spark.createDataFrame(rides, SCHEMA)))
    assert got == brute_force(rides)
    assert got["Pier 29"][0] == got["Away"][0] == "Pier 3" and got["dateline west"][0] == "Dateline" and got["Lone"] == ("Lone", 4)
    assert identity.station_identity(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scattered_places(spark):
    rng = random.Random(3)
    rides = [("classic_bike", f"S{i}", None, 40.7 + rng.random() * 0.004, -74.0 + rng.random() * 0.004, None, None, None, None) for i in range(400)]
    df = spark.createDataFrame(rides, SCHEMA)
    got = found(identity.station_identity(df))
    assert got == brute_force(rides) == found(identity.station_identity(df.orderBy(F.desc("start_lat")).repartition(5)))
