"""Calendar features of zone-less wall-clock times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.columns import col, epoch_us, round_half_even

# Night hours of the batch features: 00:00 to 06:59.
BATCH_NIGHT_HOURS = list(range(0, 7))
# Night hours of the live service: 22:00 to 05:59.
ONLINE_NIGHT_HOURS = [22, 23, 0, 1, 2, 3, 4, 5]
# Holiday window of the batch features, both ends included.
TET_START = dt.datetime(2026, 2, 14, 0, 0, 0)
TET_END = dt.datetime(2026, 2, 22, 0, 0, 0)


def _ts_lit(t: dt.datetime) -> Column:
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def calendar_parts(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """hour 0-23, day_of_week Monday 0 to Sunday 6, is_weekend for Saturday and Sunday."""
    return df.withColumns({
        "hour": F.hour(ts),
        "day_of_week": F.weekday(ts),
    }).withColumn("is_weekend", (F.col("day_of_week") >= 5).cast("int"))


def night_flag(hour: str | Column, hours: list[int]) -> Column:
    return col(hour).isin(hours).cast("int")


def holiday_period(ts: str | Column, start: dt.datetime = TET_START,
                   end: dt.datetime = TET_END) -> Column:
    """1 when start <= ts <= end, else 0."""
    return col(ts).between(_ts_lit(start), _ts_lit(end)).cast("int")


def days_to_holiday(ts: str | Column, start: dt.datetime = TET_START) -> Column:
    """Signed days from ts to start, half to even at 2 decimals (positive before start)."""
    secs = (epoch_us(_ts_lit(start)) - epoch_us(col(ts))).cast("double") / 1e6
    # secs / 864 is the value in hundredths of a day; rint rounds it half to even.
    return F.rint(secs / 864.0) / 100.0 + F.lit(0.0)


def cyclical_hour(hour: str | Column, digits: int | None = 6) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*hour/24, rounded half to even or unrounded (digits=None)."""
    angle = 2.0 * F.pi() * col(hour).cast("double") / 24.0
    s, c = F.sin(angle), F.cos(angle)
    if digits is None:
        return s, c
    return round_half_even(s, digits) + F.lit(0.0), round_half_even(c, digits) + F.lit(0.0)


def nearest_holiday(ts: str | Column, dates: list[dt.date], radius: int = 7) -> tuple[Column, Column]:
    """Least ``abs(floor(days from T to ts))`` over the dates T, and a within-radius flag."""
    if not dates:
        raise ValueError("nearest_holiday needs at least one date")
    t = epoch_us(col(ts))
    diffs = []
    for d in dates:
        midnight = dt.datetime(d.year, d.month, d.day)
        day_us = F.lit(86_400_000_000)
        diffs.append(F.abs(F.floor((t - epoch_us(_ts_lit(midnight))) / day_us)))
    days = F.least(*diffs).cast("int") if len(diffs) > 1 else diffs[0].cast("int")
    return days, (days <= radius).cast("int")


def holiday_dates(tet_dates: DataFrame, limit: int = 1000) -> list[dt.date]:
    """The dates of a small fixed calendar table, checked to be small before collecting."""
    rows = tet_dates.select("tet_date").where(F.col("tet_date").isNotNull()).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError("holiday calendar is larger than expected")
    return sorted(r[0] for r in rows)
