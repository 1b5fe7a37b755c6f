"""Recent activity and frame look-ups against brute force on built payments with ties, repeats and a busy sender."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk import schemas
from txrisk.operators import blocked, features


@pytest.mark.parametrize("ties", ["all", "prior"])
def test_recent_equals_brute_force(spark, ties):
    draw = np.random.default_rng(8)
    rows = [(f"t{i:03}", "busy" if i % 3 else f"s{i % 4}", int(draw.integers(0, 60)),
             f"r{draw.integers(0, 5)}" if draw.random() > 0.1 else None, f"d{draw.integers(0, 2)}") for i in range(240)]
    w = 12
    df = spark.createDataFrame(rows, "id string, sender string, at long, receiver string, device string")
    got = blocked.recent(df, "sender", "at", {"receivers": F.col("receiver"), "devices": F.col("device")}, w, "id", ties=ties,
                         block_us=5).collect()
    assert len(got) == len(rows)
    by_id = {r.id: r for r in got}
    for me, sender, at, _, _ in rows:
        earlier = [r for r in rows if r[1] == sender and (r[2], r[0]) < (at, me)]
        seen = [r for r in (earlier if ties == "prior" else rows) if r[1] == sender and at - w <= r[2] <= at]
        row = by_id[me]
        assert row.at == at and row.prev_us == max((r[2] for r in earlier), default=None)
        assert row.receivers == len({r[3] for r in seen} - {None})
        assert row.devices == len({r[4] for r in seen})


def test_frame_rows_equal_a_nested_loop(spark):
    """One key has most rows in a single moment; some asks find nothing, and some keys have no asks."""
    draw = np.random.default_rng(5)
    rows = [(f"t{i:03}", "busy" if i < 150 else f"s{i % 5}", 40 if i < 90 else int(draw.integers(0, 80)), float(i)) for i in range(220)]
    asks = [(i, ["busy", "s1", "s2", "new", None][i % 5], int(draw.integers(0, 120))) for i in range(60)] + [(60, "busy", 40), (61, "busy", 50)]
    got = blocked.frame_rows(spark.createDataFrame(asks, "ask long, sender string, at long"),
                             spark.createDataFrame(rows, "id string, sender string, at long, amount double"),
                             "sender", "at", 10, "ask", "id", per_part=7, block_us=5).collect()
    expected = [(ask, *row) for ask, sender, t in asks for row in rows if row[1] == sender and t - 10 <= row[2] <= t]
    assert sorted(map(tuple, got)) == sorted(expected)


@pytest.mark.parametrize("ties", ["all", "prior"])
def test_small_and_busy_keys_get_the_same(spark, ties):
    """Keys are cut into time blocks from any size on, also the keys with a null in what is summed."""
    draw = np.random.default_rng(3)
    rows = [(f"t{i:03}", "busy" if i % 3 else f"s{i % 4}", int(draw.integers(0, 60)), float(draw.integers(1, 9)), f"r{draw.integers(0, 5)}")
            for i in range(240)]
    df = spark.createDataFrame([*rows, ("t900", "gap", 7, None, "r1"), ("t901", None, 7, 1.0, "r1")],
                               "id string, sender string, at long, amount double, receiver string")
    stats = {"short": ("n", "s"), "long": ("n", "s", "q", "mx")}
    found = []
    for most in (0, 70, 1000):
        sums = blocked.rolling_stats(df, "sender", "at", "amount", {"short": 5, "long": 15}, stats, ties, "id", block_us=5, most=most)
        recent = blocked.recent(df, "sender", "at", {"receivers": F.col("receiver")}, 15, "id", ties, block_us=5, most=most)
        found.append(sorted(map(tuple, sums.join(recent.drop("at"), "id").collect())))
    assert found[0] == found[1] == found[2]
    by_id = {r[0]: r for r in found[0]}
    for me, sender, at, _, _ in rows:
        frame = [r for r in rows if r[1] == sender and at - 15 <= r[2] <= at and (ties == "all" or (r[2], r[0]) <= (at, me))]
        amounts = [r[3] for r in frame]
        assert by_id[me][7:11] == (len(frame), sum(amounts), sum(a * a for a in amounts), max(amounts))


def test_copies_of_a_payment_count_once(spark):
    """Made-up payments; a sender with a missing amount goes by time blocks."""
    draw = np.random.default_rng(4)
    rows = [{"transaction_id": f"t{i:02}", "timestamp": dt.datetime(2026, 2, 1) + dt.timedelta(hours=int(draw.integers(0, 60))),
             "amount_vnd": float(draw.integers(1, 9)) if i else None, "sender_cif": f"s{i % 3}",
             "receiver_cif": f"r{draw.integers(0, 4)}" if i % 7 else None, "receiver_bank_code": "VPB", "is_fraud": 0} for i in range(40)]
    rows = [tuple(r.get(c) for c in schemas.PAYMENTS.fieldNames()) for r in rows]
    once, again = (features.batch_features(spark.createDataFrame(r, schemas.PAYMENTS)).orderBy("transaction_id").collect()
                   for r in (rows, [*rows, *rows[::2], *rows[:5]]))
    assert len(once) == 40 and again == once
    for r in once:
        assert r.receiver_in_degree == len({x.sender_cif for x in once if x.receiver_cif and x.receiver_cif == r.receiver_cif})
