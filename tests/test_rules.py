"""Rules of the jobs on small built rows; every payment and request here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from txrisk import schemas
from txrisk.operators import  split
from txrisk.plans import features, ingest
from txrisk.session import shared_dir

DAY = dt.datetime(2026, 2, 3, 12)


def payment(n: int, sender: str = "CIF00000010", receiver: str = "CIF00000020", **more):
    row = {"transaction_id": f"TXN_{n:012d}", "timestamp": DAY + dt.timedelta(minutes=n), "amount_vnd": 50_000.0,
           "sender_cif": sender, "receiver_cif": receiver, "receiver_bank_code": "VCB", "transaction_type": "P2P_TRANSFER",
           "is_biometric_verified": True, "device_mac_hash": "ab" * 32, "is_fraud": 0, "fraud_type": "none"} | more
    return tuple(row[c] for c in schemas.PAYMENT_COLUMNS)


@pytest.fixture
def folder(spark, tmp_path):
    def write(rows):
        spark.createDataFrame(rows, schemas.PAYMENTS).write.parquet(str(tmp_path / "payments.parquet"))
        return str(tmp_path)
    return write


def test_csv_keeps_every_text(spark, folder):
    odd = [" padded ", 'quo"ted, and\nbroken', "plain"]
    got = ingest.export_payments_csv(spark, folder([payment(i, receiver=r) for i, r in enumerate(odd)])).collect()
    assert sorted(r.receiver_cif for r in got) == sorted(odd)


def test_merge_replaces_rows_once(spark):
    old = spark.createDataFrame([(1, "a"), (2, "a")], "transaction_id int, source string")
    new = spark.createDataFrame([(2, "b"), (3, "b")], "transaction_id int, source string")
    once = ingest.merge_by_id(old, new)
    assert sorted(map(tuple, once.collect())) == [(1, "a"), (2, "b"), (3, "b")]
    assert sorted(map(tuple, ingest.merge_by_id(once, new).collect())) == [(1, "a"), (2, "b"), (3, "b")]


def test_graph_features_by_plain_counts(spark, folder):
    senders, receivers, banks = "ABA" * 8, "XYZXXY" * 4, ["VCB", " vcb", None, "TCB"] * 6
    rows = [payment(i, s, r, receiver_bank_code=b) for i, (s, r, b) in enumerate(zip(senders, receivers, banks, strict=True))]
    got = {r.transaction_id: r for r in features.graph_features(spark, folder(rows + rows[:5])).collect()}
    assert len(got) == 24
    for i, (s, r) in enumerate(zip(senders, receivers, strict=True)):
        mine = [k for k in range(24) if senders[k] == s]
        pair = sum(receivers[k] == r for k in mine)
        row = got[f"TXN_{i:012d}"]
        assert row.sender_out_degree == len({receivers[k] for k in mine})
        assert row.receiver_in_degree == len({senders[k] for k in range(24) if receivers[k] == r})
        assert row.sender_bank_diversity == len({banks[k].strip().upper() for k in mine if banks[k]})
        assert (row.pair_tx_count, row.is_repeat_pair) == (pair, int(pair > 1))


def test_feature_table_holds_the_single_features(spark, small_dir):
    table = features.batch_feature_table(spark, small_dir)
    assert len(table.columns) == 39
    for part in (features.graph_features, features.rolling_sums):
        alone = part(spark, small_dir)
        assert alone.count() == table.count() and alone.exceptAll(table.select(alone.columns)).isEmpty()


def test_split_sizes_are_exact(spark):
    rows = spark.range(1003).selectExpr("cast(id as string) transaction_id", "cast(id % 10 = 0 as int) is_fraud")
    counts = {(r.is_fraud, r.split): r["count"] for r in split.stratified_split(rows).groupBy("is_fraud", "split").count().collect()}
    assert counts == {(0, "test"): 181, (0, "train"): 721, (1, "test"): 21, (1, "train"): 80}


def test_work_folder_outside_the_settings(spark):
    assert spark.sparkContext.getCheckpointDir() is not None or shared_dir(spark)
    assert shared_dir(spark) == shared_dir(spark)
