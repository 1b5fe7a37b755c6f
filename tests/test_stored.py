"""Tables that jobs store for others: training sets, live history, and comparisons built on stored features."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from txrisk.operators import encode
from txrisk.plans import drift, features
from txrisk.sources import tables


def test_drift_by_day(spark, small_dir):
    got = drift.drift_over_time(spark, small_dir).toPandas()
    rows = features.stored_feature_rows(spark, small_dir).toPandas()
    day = rows.timestamp.dt.date
    sizes = day[day > day.min() + pd.Timedelta(days=6)].value_counts()
    sizes = sizes[sizes >= 30]
    assert got.groupby("day").payments.unique().map(list).to_dict() == {d: [n] for d, n in sizes.items()}
    assert (got.groupby("day").feature.nunique() == 13).all() and (got.psi >= 0).all()
    base, values = rows.amount_vnd[day <= day.min() + pd.Timedelta(days=6)].to_numpy(), rows.amount_vnd
    for r in got[got.feature == "amount_vnd"].itertuples():
        now, every = values[day == r.day].to_numpy(), np.concatenate((base, values[day == r.day]))
        gap = max(abs((base <= v).mean() - (now <= v).mean()) for v in every)
        assert r.ks_statistic == pytest.approx(gap)


def test_changed_payments_are_read_again(spark, small_dir, tmp_path):
    rows = tables.read_table(spark, small_dir, "payments")
    counts = []
    for limit in (20, 30):
        rows.dropDuplicates(["transaction_id"]).limit(limit).write.mode("overwrite").parquet(f"{tmp_path}/payments.parquet")
        counts.append(features.deduplicated_payments(spark, str(tmp_path)).count())
    assert counts == [20, 30]
