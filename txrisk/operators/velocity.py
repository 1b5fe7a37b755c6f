"""Per-sender velocity features: rolling counts, sums, means, maxima, standard scores and
distinct counterparties, in the batch and the point-in-time definitions.

Both definitions frame a payment at time t by the sender's payments timed in ``[t - w, t]``.
The batch definition counts every payment at time t; the point-in-time one replays payments in
(time, id) order and counts same-time payments only when they come earlier, plus the payment
itself. The heavy lifting is in :mod:`txrisk.operators.blocked`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.columns import DAY_US, HOUR_US, SECOND_US, WEEK_US, device_norm, epoch_us
from txrisk.operators import blocked, whole

US = "_us"
WINDOWS = {"1h": HOUR_US, "6h": 6 * HOUR_US, "24h": DAY_US, "7d": WEEK_US}


def with_epoch(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add the epoch-microsecond column used as the window order key."""
    return df.withColumn(US, epoch_us(ts))


def _zscore(n: Column, s: Column, q: Column, x: Column) -> Column:
    """Standard score of x against n values with exact sum s and sum of squares q.

    The sums are re-centred on x exactly in decimal before the variance is taken in double,
    which avoids the cancellation of ``q/n - mean^2`` for large amounts.
    """
    c = x.cast("decimal(24,4)")
    d1 = s - n * c
    d2 = q - 2 * c * s + n * c * c
    nd = n.cast("double")
    d1d = d1.cast("double")
    var = F.greatest((d2.cast("double") - d1d * d1d / nd) / nd, F.lit(0.0))
    std = F.sqrt(var)
    return F.when(std > 0, (-d1d / nd) / std).otherwise(F.lit(0.0))


def rolling_velocity(df: DataFrame, key: str = "sender_cif", value: str = "amount_vnd",
                     ties: str = "all", tiebreak: str = "transaction_id",
                     windows: dict[str, int] | None = None,
                     rolling: Callable[..., DataFrame] = blocked.rolling_stats) -> DataFrame:
    """Add the 12 velocity features: tx_count and tx_sum over 1h, 6h, 24h and 7d, tx_avg over
    1h and 24h, tx_max_24h and amt_zscore_24h (population std, 0 when the std is 0).

    ``df`` needs the epoch column of :func:`with_epoch`. ``ties`` is 'all' (batch) or 'prior'
    (point in time, ordered by ``tiebreak``). ``rolling`` computes the window statistics.
    """
    windows = windows or WINDOWS
    stats = {name: ("n", "s") for name in windows}
    stats["24h"] = ("n", "s", "q", "mx")
    out = rolling(df, key, US, value, windows, stats, ties=ties, tiebreak=tiebreak)
    cols = {}
    for name in windows:
        cols[f"tx_count_{name}"] = F.col(f"{name}_n")
        cols[f"tx_sum_{name}"] = F.col(f"{name}_s").cast("double")
    for name in ("1h", "24h"):
        if name not in windows:
            continue
        cols[f"tx_avg_{name}"] = F.col(f"{name}_s").cast("double") / F.col(f"{name}_n")
    cols["tx_max_24h"] = F.col("24h_mx")
    cols["amt_zscore_24h"] = _zscore(F.col("24h_n"), F.col("24h_s"), F.col("24h_q"), F.col(value))
    drop = [c for c in out.columns if c not in df.columns]
    return out.withColumns(cols).drop(*drop)


def recent_activity(df: DataFrame, key: str = "sender_cif", ties: str = "all", tiebreak: str = "transaction_id",
                    w_us: int = DAY_US, lookback_s: float | None = None,
                    recent: Callable[..., DataFrame] = blocked.recent) -> DataFrame:
    """(tiebreak, unique_receivers_24h, unique_devices_24h, time_since_last_tx) for every row of ``df``.

    unique_receivers_24h counts exact receiver texts, unique_devices_24h non-null devices with
    case ignored. Batch: distinct values over ``[t - w, t]`` with all same-time rows. Point in
    time: distinct values among earlier rows in the frame, plus one even when this row repeats
    one of them. The gap is that of :func:`seconds_since_previous`.
    ``recent`` computes counts and times.
    """
    counts = _recent_values()
    d = recent(df, key, US, counts, w_us, tiebreak, ties=ties, before="_prev_us")
    extra = 1 if ties == "prior" else 0
    return d.select(tiebreak, *[(F.col(c) + extra).alias(c) for c in counts],
                    _gap(lookback_s).alias("time_since_last_tx"))


def _recent_values() -> dict[str, Column]:
    return {"unique_receivers_24h": F.col("receiver_cif"), "unique_devices_24h": device_norm("device_mac_hash")}


def whole_activity(df: DataFrame, key: str = "sender_cif", ties: str = "all", tiebreak: str = "transaction_id",
                   lookback_s: float | None = None) -> DataFrame:
    """Add what :func:`rolling_velocity` and :func:`recent_activity` give, in place, to rows spread by small keys."""
    d = rolling_velocity(df, key, ties=ties, tiebreak=tiebreak, rolling=whole.rolling_stats)
    counts = _recent_values()
    d = whole.recent(d, key, US, counts, DAY_US, tiebreak, ties, before="_prev_us")
    extra = 1 if ties == "prior" else 0
    return d.withColumns({c: F.col(c) + extra for c in counts} | {"time_since_last_tx": _gap(lookback_s)}).drop("_prev_us")


def _gap(lookback_s: float | None) -> Column:
    """Seconds from ``_prev_us`` to the row; 0 without a previous row or beyond the look-back."""
    gap = F.coalesce((F.col(US) - F.col("_prev_us")).cast("double") / SECOND_US, F.lit(0.0))
    return gap if lookback_s is None else F.when(gap <= lookback_s, gap).otherwise(F.lit(0.0))


def seconds_since_previous(df: DataFrame, key: str = "sender_cif",
                           tiebreak: str = "transaction_id", lookback_s: float | None = None,
                           out: str = "time_since_last_tx") -> DataFrame:
    """Seconds since the key's previous row in (time, id) order; 0 for the first row.

    With ``lookback_s`` a gap longer than it also gives 0 (the point-in-time definition).
    """
    d = blocked.previous(df, [key], US, tiebreak, out="_prev_us")
    return d.withColumn(out, _gap(lookback_s)).drop("_prev_us")
