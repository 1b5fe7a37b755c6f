"""Scalar column expressions: time arithmetic, rounding, normalisation and hash draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
HOUR_US = 3_600 * SECOND_US
DAY_US = 24 * HOUR_US
WEEK_US = 7 * DAY_US


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_us(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp, as a long."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col(ts))


def from_epoch_us(us: str | Column) -> Column:
    """The zone-less timestamp ``us`` microseconds after 1970-01-01 00:00:00."""
    return F.timestamp_add("MICROSECOND", col(us), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds as a double (microsecond precision)."""
    return (epoch_us(end) - epoch_us(start)).cast("double") / SECOND_US


def round_half_even(x: str | Column, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals (0.125 -> 0.12 at 2)."""
    scale = float(10 ** digits)
    return F.rint(col(x) * scale) / scale


def bank_norm(c: str | Column = "receiver_bank_code") -> Column:
    """Receiving bank code trimmed and upper-cased; null stays null."""
    return F.upper(F.trim(col(c)))


def device_norm(c: str | Column = "device_mac_hash") -> Column:
    """Device hash trimmed and lower-cased; null stays null."""
    return F.lower(F.trim(col(c)))


def hash_unit(tag: str, key: str | Column) -> Column:
    """A repeatable uniform draw in (0, 1) for ``key`` under ``tag``.

    The first 8 hex digits of md5(tag + ':' + key) read as an integer x give (x + 0.5) / 2^32.
    Unlike ``rand(seed)`` it does not depend on partitioning or row order.
    """
    h = F.substring(F.md5(F.concat(F.lit(f"{tag}:"), col(key).cast("string"))), 1, 8)
    return (F.conv(h, 16, 10).cast("double") + 0.5) / 4294967296.0


def hash_int(tag: str, key: str | Column) -> Column:
    """The integer of the first 15 hex digits of md5(tag + ':' + key): a repeatable long."""
    h = F.substring(F.md5(F.concat(F.lit(f"{tag}:"), col(key).cast("string"))), 1, 15)
    return F.conv(h, 16, 10).cast("long")


def hash_normal(tag: str, key: str | Column) -> Column:
    """A repeatable standard normal draw by Box-Muller on two hash draws."""
    u1 = hash_unit(f"{tag}:a", key)
    u2 = hash_unit(f"{tag}:b", key)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * F.pi() * u2)
