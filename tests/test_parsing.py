"""CSV line and weather response parsing against plain-Python versions."""

import datetime as dt
import json

import duckdb
import pytest

import brute
from pedalcast.plans import ingest

HEADER = "ride_id,started_at,ended_at,start_station_name,start_lat,start_lng"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "archive string, member string, line_no long, line string")


def test_csv_scan_matches_python(spark, sf001):
    rows = duckdb.sql(f"select archive, member, line_no, line from '{sf001}/trip_lines.parquet'").fetchall()
    kept, dropped = brute.scan_lines(rows)
    got_kept = sorted(map(tuple, ingest.trip_csv_scan(spark, sf001).collect()), key=repr)
    got_dropped = sorted(map(tuple, ingest.trip_line_quarantine(spark, sf001).collect()), key=repr)
    assert got_kept == sorted(kept, key=repr)
    assert got_dropped == sorted(dropped, key=repr)
    n_data = sum(1 for a, m, n, _ in rows if n > 1 and brute.is_read(m))
    assert len(got_kept) + len(got_dropped) == n_data


def test_weather_matches_python(spark, sf001):
    resp = duckdb.sql(f"select response_id, requested_at, start_date, end_date, body from '{sf001}/weather_responses.parquet'").fetchall()
    flat = sorted(map(tuple, ingest.weather_response_flatten(spark, sf001).collect()), key=repr)
    assert flat == sorted(brute.flatten([(r[0], r[4]) for r in resp]), key=repr)
    val = sorted(map(tuple, ingest.weather_response_validation(spark, sf001).collect()), key=repr)
    assert val == sorted(brute.validation([(r[0], r[2], r[3], r[4]) for r in resp]), key=repr)
    hours = sorted(map(tuple, ingest.month_weather_hours(spark, sf001).collect()), key=repr)
    assert hours == sorted(brute.month_hours([(r[0], r[1], r[2], r[4]) for r in resp]), key=repr)


def test_archives_of_one_name_in_two_folders(spark, tmp_path):
    import zipfile

    from pedalcast.sources.archives import expand_archives

    for year in ("2024", "2025"):
        (tmp_path / year).mkdir()
        with zipfile.ZipFile(tmp_path / year / "01.zip", "w") as z:
            z.writestr("a.csv", f"h\n{year}\n")
            z.writestr("b.csv", "h\n")
    got = sorted(tuple(r) for r in expand_archives(spark, str(tmp_path)).collect())
    assert got == sorted((f"{y}/01.zip", m, n, t) for y in ("2024", "2025") for m, n, t in [("a.csv", 1, "h"), ("a.csv", 2, y), ("b.csv", 1, "h")])


def test_checkpoint_folder_must_be_shared_on_a_cluster(tmp_path):
    from unittest.mock import Mock

    import pytest

    from pedalcast.session import checkpoint_root

    cluster = Mock()
    cluster.conf.get.return_value = None
    cluster.sparkContext.getCheckpointDir.return_value = None
    for cluster.sparkContext.master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            checkpoint_root(cluster)
