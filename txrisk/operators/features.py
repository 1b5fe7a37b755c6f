"""The 39-column batch feature table: 11 payment columns and 28 features."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from txrisk import schemas
from txrisk.operators import blocked, calendar, graph, velocity, whole


def batch_features(payments: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Velocity, calendar and graph features of every payment over the whole history.

    Copies of a payment count once. A payment moves once, to the other payments of its sender, where its copies go and all
    features are computed. Only senders too busy for one task go by time blocks; their groups of features are joined on the
    transaction id. ``keep`` may store their payments, which are read several times.
    """
    base = velocity.with_epoch(payments)
    receivers = graph.receiver_in_degree(base).drop("payments")
    small, busy = whole.by_size(base, "sender_cif", [velocity.US, "amount_vnd"])
    small = whole.once(graph.spread_with_receivers(small, receivers), "sender_cif", "transaction_id")
    small = graph.whole_sender_features(velocity.whole_activity(small))
    d = small.unionByName(_busy_features(keep(busy.dropDuplicates(["transaction_id"])), receivers))
    d = calendar.calendar_parts(d)
    sin, cos = calendar.cyclical_hour("hour", 6)
    d = d.withColumns({
        "is_night": calendar.night_flag("hour", calendar.BATCH_NIGHT_HOURS),
        "is_tet_period": calendar.holiday_period("timestamp"),
        "days_to_tet": calendar.days_to_holiday("timestamp"),
        "hour_sin": sin,
        "hour_cos": cos,
    })
    return d.select(*schemas.FEATURE_TABLE_COLUMNS)


def _busy_features(base: DataFrame, receivers: DataFrame) -> DataFrame:
    ids = "transaction_id"
    vel = velocity.rolling_velocity(base.select(ids, "sender_cif", velocity.US, "amount_vnd"), rolling=blocked.block_stats)
    vel = vel.drop("sender_cif", velocity.US, "amount_vnd")
    recent = velocity.recent_activity(
        base.select(ids, "sender_cif", velocity.US, "receiver_cif", "device_mac_hash"), recent=blocked.block_recent)
    return graph.graph_features(base, receivers).join(vel, ids).join(recent, ids)
