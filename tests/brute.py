"""Plain-Python versions of the parsing jobs, used as the expected results in tests."""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
import re

TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\Z")
NUM = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\Z")
NEEDED = ["start_station_name", "started_at", "ended_at", "start_lat", "start_lng"]


def is_read(member: str) -> bool:
    return member.endswith(".csv") and "__MACOSX" not in member


def split(line: str) -> list[str]:
    if line == "":
        return []
    return next(csv.reader([line]))


def parse_ts(text: str):
    if not TS.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def scan_lines(rows):
    """rows: (archive, member, line_no, line).  Returns (kept, dropped) lists."""
    headers = {}
    for a, m, n, line in rows:
        if n == 1 and is_read(m):
            headers[(a, m)] = [f.strip('"') for f in split(line)]
    kept, dropped = [], []
    for a, m, n, line in rows:
        if n == 1 or not is_read(m) or (a, m) not in headers:
            continue
        h = headers[(a, m)]
        if line == "":
            dropped.append((a, m, n, "empty", line))
            continue
        f = split(line)
        if len(f) != len(h):
            dropped.append((a, m, n, "field_count", line))
            continue
        rec = {name: (f[h.index(name)] if name in h else "") for name in NEEDED}
        rec = {k: (v if v != "" else None) for k, v in rec.items()}
        ts = {k: parse_ts(rec[k]) if rec[k] is not None else None for k in ("started_at", "ended_at")}
        if any(rec[k] is not None and ts[k] is None for k in ts):
            dropped.append((a, m, n, "bad_timestamp", line))
            continue
        if any(rec[k] is not None and not (NUM.match(rec[k]) and math.isfinite(float(rec[k]))) for k in ("start_lat", "start_lng")):
            dropped.append((a, m, n, "bad_coordinate", line))
            continue
        lat = float(rec["start_lat"]) if rec["start_lat"] is not None else None
        lng = float(rec["start_lng"]) if rec["start_lng"] is not None else None
        kept.append((a, m, n, rec["start_station_name"], lat, lng, ts["started_at"], ts["ended_at"]))
    return kept, dropped


ARRAYS = ["time", "temperature_2m", "precipitation", "rain", "wind_speed_10m"]


def hourly(body: str):
    try:
        return json.loads(body).get("hourly") or {}
    except (ValueError, AttributeError):
        return None


def is_valid(h) -> bool:
    if not h:
        return False
    if any(not isinstance(h.get(a), list) for a in ARRAYS):
        return False
    return len({len(h[a]) for a in ARRAYS}) == 1


def flatten(responses):
    """responses: (response_id, body).  Rows (response_id, pos, time, temperature, precipitation, wind_speed)."""
    out = []
    for rid, body in responses:
        h = hourly(body)
        if not is_valid(h):
            continue
        for pos, t in enumerate(h["time"]):
            out.append((rid, pos, dt.datetime.fromisoformat(t), h["temperature_2m"][pos], h["precipitation"][pos],
                        h["wind_speed_10m"][pos]))
    return out


def validation(responses):
    """responses: (response_id, start_date, end_date, body)."""
    out = []
    for rid, start, end, body in responses:
        h = hourly(body)
        valid = is_valid(h)
        h = h or {}
        time = h.get("time") if isinstance(h.get("time"), list) else None
        lens = [len(h[a]) if isinstance(h.get(a), list) else None for a in ARRAYS]
        n_hours = len(time) if time is not None else None
        min_length = None if any(x is None for x in lens) else min(lens)
        repeated = len(time) - len(set(time)) if time is not None else None
        missing = None
        if time is not None:
            t0 = dt.datetime.fromisoformat(start)
            t1 = dt.datetime.fromisoformat(end) + dt.timedelta(hours=23)
            seen = {dt.datetime.fromisoformat(t) for t in time if t}
            missing, cur = 0, t0
            while cur <= t1:
                missing += cur not in seen
                cur += dt.timedelta(hours=1)
        temps = h.get("temperature_2m") if isinstance(h.get("temperature_2m"), list) else None
        nulls = sum(v is None for v in temps) if temps is not None else None
        out.append((rid, valid, n_hours, min_length, repeated, missing, nulls))
    return out


def month_hours(responses):
    """responses: (response_id, requested_at, start_date, body).  Rows as month_weather_hours."""
    best = {}
    for rid, req, start, body in responses:
        if not is_valid(hourly(body)):
            continue
        month = dt.date.fromisoformat(start).replace(day=1)
        if month not in best or (req, rid) > best[month][:2]:
            best[month] = (req, rid, body)
    out = []
    for month, (_, rid, body) in best.items():
        rows = flatten([(rid, body)])
        times = [r[2] for r in rows]
        for r in rows:
            out.append((month, rid, r[1], r[2], r[3], r[4], r[5], times.count(r[2]) > 1))
    return out


def coverage_gaps(hours):
    """hours: month_hours rows.  Rows (month, hour, reason) for every resolved month."""
    by_time = {}
    for month, _rid, _pos, t, temp, *_ in hours:
        by_time.setdefault(t, []).append(temp)
    out = []
    for month in sorted({h[0] for h in hours}):
        cur = dt.datetime(month.year, month.month, 1)
        nxt = dt.datetime(month.year + (month.month == 12), month.month % 12 + 1, 1)
        while cur < nxt:
            temps = by_time.get(cur)
            if temps is None:
                out.append((month, cur, "no_row"))
            elif all(v is None for v in temps):
                out.append((month, cur, "null_temperature"))
            cur += dt.timedelta(hours=1)
    return out


def floor_hour(t: dt.datetime) -> dt.datetime:
    return t.replace(minute=0, second=0, microsecond=0)


def duration(start: dt.datetime, end: dt.datetime | None):
    if end is None:
        return None
    return int((end.replace(microsecond=0) - start.replace(microsecond=0)).total_seconds())


def demand_rows(trips, weather_rows):
    """trips: (station, lat, lng, started_at, ended_at); weather_rows: (time, temperature, precipitation, wind_speed).

    Valid trips counted per (station, lat, lng, hour), left-joined to weather by equal hour.
    """
    counts = {}
    for s, lat, lng, start, end in trips:
        d = duration(start, end) if start is not None else None
        if s is None or d is None or d < 60:
            continue
        key = (s, lat, lng, floor_hour(start))
        counts[key] = counts.get(key, 0) + 1
    by_hour = {}
    for w in weather_rows:
        by_hour.setdefault(w[0], []).append(w[1:])
    out = []
    for (s, lat, lng, h), n in counts.items():
        dow = h.isoweekday() % 7
        for temp, prec, wind in by_hour.get(h, [(None, None, None)]):
            out.append((s, lat, lng, h, h.hour, dow, temp, prec, wind, n))
    return out
