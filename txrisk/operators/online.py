"""Point-in-time features: each payment sees only payments that arrived before it.

Payments are replayed in (time, id) order. The velocity and distinct-count features reuse the
skew-safe windows of :mod:`txrisk.operators.velocity` with the point-in-time tie rule. The
graph counters keep per-key state that is forgotten after an idle gap: a key's history is cut
into sessions wherever the gap since the key's previous payment exceeds the idle limit, and
each payment counts the distinct values seen earlier in its session, plus one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.columns import DAY_US, bank_norm
from txrisk.operators import blocked, calendar, velocity, whole

US = velocity.US
# Idle limits after which a key's stored history is forgotten.
OUT_DEGREE_IDLE_US = 8 * DAY_US
OTHER_IDLE_US = 30 * DAY_US
# Look-back of the previous-payment gap.
GAP_LOOKBACK_S = 7 * 86_400


def online_graph(df: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """(id, sender_out_degree, receiver_in_degree, sender_bank_diversity, pair_tx_count,
    is_repeat_pair) as they stood on arrival; ``df`` needs the epoch column.

    Each counter is the number of distinct non-null values among earlier rows of its key's session,
    plus one; pair_tx_count counts those rows themselves.
    """
    small, busy = whole.by_size(df, "sender_cif", [US, "receiver_cif"])
    small = _sender_counters(small.repartition("sender_cif"), id_col).select(id_col, *SENDER_COUNTERS)
    senders = small.unionByName(_block_counters(busy, id_col, SENDER_COUNTERS))
    return _with_repeats(senders.join(_receiver_counter(df, id_col), id_col)).select(
        id_col, "sender_out_degree", "receiver_in_degree", "sender_bank_diversity", "pair_tx_count", "is_repeat_pair")


SENDER_COUNTERS = ["sender_out_degree", "sender_bank_diversity", "pair_tx_count"]


def _with_repeats(df: DataFrame) -> DataFrame:
    return df.withColumn("is_repeat_pair", (F.col("pair_tx_count") > 1).cast("int"))


def _sender_counters(df: DataFrame, id_col: str) -> DataFrame:
    """Add ``SENDER_COUNTERS`` in place to rows that are spread by small senders."""
    d = whole.seen_in_session(df, "sender_cif", F.col("receiver_cif"), US, id_col, OUT_DEGREE_IDLE_US, "sender_out_degree")
    d = whole.seen_in_session(d, "sender_cif", bank_norm("receiver_bank_code"), US, id_col, OTHER_IDLE_US, "sender_bank_diversity")
    pair = ["sender_cif", "receiver_cif"]
    d = whole.sessions(d, pair, US, id_col, OTHER_IDLE_US, "_pair")
    d = d.withColumn("pair_tx_count", F.row_number().over(Window.partitionBy(*pair, "_pair").orderBy(US, id_col)).cast("long"))
    return d.withColumns({c: F.col(c) + 1 for c in SENDER_COUNTERS[:2]}).drop("_pair")


def _receiver_counter(df: DataFrame, id_col: str) -> DataFrame:
    """(id, receiver_in_degree)"""
    small, busy = whole.by_size(df.select(id_col, US, "sender_cif", "receiver_cif"), "receiver_cif", [US, "sender_cif"])
    name = "receiver_in_degree"
    small = whole.seen_in_session(small.repartition("receiver_cif"), "receiver_cif", F.col("sender_cif"), US, id_col, OTHER_IDLE_US, name)
    return small.select(id_col, (F.col(name) + 1).alias(name)).unionByName(_block_counters(busy, id_col, [name]))


def _block_counters(df: DataFrame, id_col: str, wanted: list[str]) -> DataFrame:
    """(id, ``wanted`` counters) by time blocks, for busy keys.

    The counters differ only in key, value and idle limit, so each payment enters once per counter and one plan computes all
    of them.
    """
    none = F.lit(None).cast("string")
    sender, receiver = F.col("sender_cif"), F.col("receiver_cif")
    counters = {
        "sender_out_degree": lambda: (sender, F.lit(""), receiver, OUT_DEGREE_IDLE_US),
        "receiver_in_degree": lambda: (receiver, F.lit(""), sender, OTHER_IDLE_US),
        "sender_bank_diversity": lambda: (sender, F.lit(""), bank_norm("receiver_bank_code"), OTHER_IDLE_US),
        "pair_tx_count": lambda: (sender, receiver, none, OTHER_IDLE_US),
    }
    counters = {name: counters[name]() for name in wanted}
    entries = F.array(*[
        F.struct(F.lit(i).alias("_kind"), a.alias("_a"), b.alias("_b"), value.alias("_val"), F.lit(idle).alias("_idle"))
        for i, (a, b, value, idle) in enumerate(counters.values())])
    keys, order = ["_kind", "_a", "_b"], [US, id_col]
    d = df.select(id_col, US, F.inline(entries))
    d = blocked.previous(d, keys, US, id_col, out="_pk")
    me = F.struct(F.col(US), F.col(id_col))
    start = F.col("_pk").isNull() | (F.col(US) - F.col("_pk") > F.col("_idle"))
    d = blocked.running(d.withColumn("_st", F.when(start, me)), keys, order, [blocked.Running("_sess", "max", F.col("_st"))])

    part = [*keys, "_sess"]
    rows_count = F.col("_kind") == (wanted.index("pair_tx_count") if "pair_tx_count" in wanted else -1)
    asks = d.select(*part, *order, F.lit(0).alias("_new"), rows_count.cast("int").alias("_step"))
    # A value counts from its first row in the session on, for the rows after that one.
    firsts = (d.where(F.col("_val").isNotNull()).groupBy(*part, "_val").agg(F.min(me).alias("_first"))
              .select(*part, "_first.*", F.lit(1).alias("_new"), F.lit(1).alias("_step")))
    counted = blocked.running(asks.unionByName(firsts), part, [*order, "_new"],
                              [blocked.Running("_cnt", "sum", F.col("_step"), include_current=False)])
    return (counted.where(F.col("_new") == 0).groupBy(id_col)
            .agg(*[F.max(F.when(F.col("_kind") == i, F.col("_cnt") + 1)).cast("long").alias(name)
                   for i, name in enumerate(counters)]))


def online_calendar(df: DataFrame, holiday_dates: list) -> DataFrame:
    """hour, day_of_week, is_weekend, live night hours, nearest holiday and unrounded cycles."""
    d = calendar.calendar_parts(df)
    days, flag = calendar.nearest_holiday("timestamp", holiday_dates)
    sin, cos = calendar.cyclical_hour("hour", None)
    return d.withColumns({
        "is_night": calendar.night_flag("hour", calendar.ONLINE_NIGHT_HOURS),
        "days_to_tet": days,
        "is_tet_period": flag,
        "hour_sin": sin,
        "hour_cos": cos,
    })


ONLINE_FEATURE_COLUMNS = [
    "tx_count_1h", "tx_count_6h", "tx_count_24h", "tx_count_7d",
    "tx_sum_1h", "tx_sum_6h", "tx_sum_24h", "tx_sum_7d",
    "tx_avg_1h", "tx_avg_24h", "tx_max_24h", "amt_zscore_24h",
    "unique_receivers_24h", "unique_devices_24h",
    "hour", "day_of_week", "is_weekend", "is_night", "is_tet_period", "days_to_tet",
    "time_since_last_tx", "hour_sin", "hour_cos",
    "sender_out_degree", "receiver_in_degree", "sender_bank_diversity", "pair_tx_count",
    "is_repeat_pair",
]


def online_features(payments: DataFrame, holiday_dates: list, id_col: str = "transaction_id") -> DataFrame:
    """Every input column plus the 28 derived features as they stood on arrival."""
    base = velocity.with_epoch(payments)
    used = base.select(id_col, US, "amount_vnd", "sender_cif", "receiver_cif", "receiver_bank_code", "device_mac_hash")
    small, busy = whole.by_size(used, "sender_cif", [US, "amount_vnd", "receiver_cif"])
    small = velocity.whole_activity(small.repartition("sender_cif"), ties="prior", tiebreak=id_col, lookback_s=GAP_LOOKBACK_S)
    small = _sender_counters(small, id_col).drop(*[c for c in used.columns if c != id_col])
    found = small.unionByName(_busy_features(busy, id_col)).join(_receiver_counter(base, id_col), id_col)
    d = online_calendar(base, holiday_dates).drop(US)
    return d.join(_with_repeats(found), id_col)


def _busy_features(base: DataFrame, id_col: str) -> DataFrame:
    """(id, the features that depend on the sender) by time blocks."""
    vel = velocity.rolling_velocity(base.select(id_col, "sender_cif", US, "amount_vnd"),
                                    ties="prior", tiebreak=id_col, rolling=blocked.block_stats)
    vel = vel.drop("sender_cif", US, "amount_vnd")
    recent = velocity.recent_activity(
        base.select(id_col, "sender_cif", US, "receiver_cif", "device_mac_hash"), ties="prior",
        tiebreak=id_col, lookback_s=GAP_LOOKBACK_S, recent=blocked.block_recent)
    return vel.join(recent, id_col).join(_block_counters(base, id_col, SENDER_COUNTERS), id_col)
