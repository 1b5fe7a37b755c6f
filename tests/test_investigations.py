"""Money trails and split sums on small built payments."""

from __future__ import annotations

from datetime import datetime, timedelta

from compare import assert_same
from txrisk import schemas
from txrisk.operators import trails
from txrisk.plans import investigations

START = datetime(2026, 2, 3, 10, 0, 0)


def write_payments(spark, folder, rows) -> str:
    """Rows of (id, hours after START, amount, sender, receiver, is_fraud), unverified, in a payments table."""
    full = [(i, START + timedelta(hours=h), float(v), s, r, "VCB", "P2P_TRANSFER", False, "ab", y, None) for i, h, v, s, r, y in rows]
    spark.createDataFrame(full, schemas.PAYMENTS).write.parquet(f"{folder}/payments.parquet")
    return str(folder)


def test_trails_follow_the_time_rules(spark, tmp_path):
    second = 1 / 3600
    rows = [("f", 0, 100, "a", "b", 1),
            ("same time", 0, 1, "b", "x", 0), ("in time", 24, 60, "b", "c", 0), ("too late", 24 + second, 1, "b", "x", 0),
            ("next", 47, 50, "c", "b", 0), ("back again", 48, 40, "b", "d", 0), ("before", -1, 1, "b", "x", 0),
            ("second fraud", 24.5, 30, "c", "c", 1), ("to itself", 30, 20, "c", "c", 0), ("copy", 31, 5, "d", "a", 0)]
    data = write_payments(spark, tmp_path, rows + rows[:3])
    got = {r.transaction_id: (r.hops, r.received_vnd) for r in investigations.trace_fraud_money(spark, data).collect()}
    assert got == {"f": (0, 0.0), "in time": (1, 100.0), "second fraud": (0, 60.0), "to itself": (1, 90.0), "next": (1, 110.0),
                   "back again": (2, 50.0)}


def test_long_rounds_find_the_same(spark, tmp_path, monkeypatch):
    """Rounds with too many payments to send them to every task are joined by a shuffle."""
    rows = [(f"b{i:03}", i / 20, i, f"n{i % 7}", f"n{i * i % 11}", int(i % 50 == 0)) for i in range(200)]
    data = write_payments(spark, tmp_path, rows)
    short = sorted(map(tuple, investigations.trace_fraud_money(spark, data).collect()))
    monkeypatch.setattr(trails, "SENT_TO_ALL", 0)
    assert sorted(map(tuple, investigations.trace_fraud_money(spark, data).collect())) == short


def test_long_trails_and_busy_accounts(spark, tmp_path, duck):
    chain = [(f"c{i:02}", 20 * i, 10 + i, f"n{i}", f"n{i + 1}", int(i == 0)) for i in range(12)]
    busy = [(f"b{i:03}", i / 90, i, "hub" if i % 3 else "n1", "n2" if i % 5 else "hub", int(i % 40 == 0)) for i in range(300)]
    data = write_payments(spark, tmp_path, chain + busy)
    con = duck.cursor()
    con.sql(f"CREATE TEMP VIEW payments AS SELECT * FROM '{data}/payments.parquet/*.parquet'")
    got = investigations.trace_fraud_money(spark, data).toPandas()
    assert got.hops.max() >= 9
    assert_same(got, con.sql(investigations.TRACE_FRAUD_MONEY_SQL).df())


def test_split_sums(spark, tmp_path):
    m = 1_000_000
    rows = [("1", 0, 6 * m, "splits", "x", 0), ("2", 24, 5 * m, "splits", "y", 1), ("3", 49, 5 * m, "splits", "y", 0),
            ("4", 0, 5 * m, "exact", "x", 0), ("5", 1, 5 * m, "exact", "x", 0), ("6", 0, 10 * m, "one", "x", 0), ("7", 1, 11 * m, "one", "x", 0),
            ("8", 2, 6 * m, "at once", "x", 0), ("9", 2, 7 * m, "at once", "x", 0)]
    data = write_payments(spark, tmp_path, rows + rows[3:5])
    got = {r.sender_cif: tuple(r)[1:] for r in investigations.smurfing_senders(spark, data).collect()}
    later = [START + timedelta(hours=h) for h in (2, 24)]
    assert got == {"splits": (1, later[1], later[1], 11.0 * m), "at once": (2, later[0], later[0], 13.0 * m)}
