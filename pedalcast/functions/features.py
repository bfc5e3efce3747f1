"""Feature expressions shared by training and scoring."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Periods of the cyclical encodings: hour of day, day of week, month (1-based).
HOUR_PERIOD = 24
DAY_PERIOD = 7
MONTH_PERIOD = 12

# Precipitation strictly above this many millimetres counts as rain.
RAIN_THRESHOLD_MM = 0.1


def cyclical(value: Column, period: int) -> tuple[Column, Column]:
    """(sin, cos) of 2*pi*value/period."""
    angle = F.lit(2.0 * math.pi) * value.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def weekend_flag(day_of_week: Column) -> Column:
    """1 for Sunday (0) or Saturday (6), else 0, also for a null day."""
    return F.when(day_of_week.isin(0, 6), F.lit(1)).otherwise(F.lit(0)).cast("int")


def rain_flag(precipitation: Column, threshold: float = RAIN_THRESHOLD_MM) -> Column:
    """1 when precipitation, as a double, is strictly above the threshold; missing or NaN gives 0."""
    p = nan_to_null(precipitation.cast("double"))
    return F.when(p > F.lit(float(threshold)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def cyclical_columns(hour: Column, day: Column, month: Column) -> list[Column]:
    hs, hc = cyclical(hour, HOUR_PERIOD)
    ds, dc = cyclical(day, DAY_PERIOD)
    ms, mc = cyclical(month, MONTH_PERIOD)
    return [
        hs.alias("hour_sin"), hc.alias("hour_cos"),
        ds.alias("day_sin"), dc.alias("day_cos"),
        ms.alias("month_sin"), mc.alias("month_cos"),
    ]
