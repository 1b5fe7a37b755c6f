"""Exact nearest neighbours and SMOTE against brute force on small built inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.operators import prepare, split


def _points(spark, n, dim, seed, dupes=True):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, dim)).round(2)
    if dupes:
        x[5] = x[4]          # odd rows: an exact copy and a far outlier
        x[7] = x[4]
        x[9] = 100.0
    rows = [(f"p{i:03d}", [float(v) for v in x[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "id string, features array<double>"), x


def test_jitter_only_synthetic_continuous(spark):
    rows = [(f"t{i}", 1, i % 2 == 0, f"r{i}", [1.0] * 32) for i in range(4000)]
    df = spark.createDataFrame(rows, "transaction_id string, is_fraud int, synthetic boolean, _row string, "
                                     "features array<double>")
    out = prepare.jitter(df).toPandas()
    x = np.stack(out.features.to_numpy()) - 1.0
    syn = out.synthetic.to_numpy()
    assert np.all(x[~syn] == 0)
    from txrisk.schemas import FEATURE_ORDER, NOISE_FREE_FEATURES
    fixed = [FEATURE_ORDER.index(f) for f in NOISE_FREE_FEATURES]
    free = [i for i in range(32) if i not in fixed]
    assert np.all(x[syn][:, fixed] == 0)
    noise = x[syn][:, free]
    assert abs(noise.mean()) < 0.001 and abs(noise.std() - 0.01) < 0.0005
    _ = F


def test_split_in_place(spark):
    """Rows get the same split as by ranking all of them, without being moved."""
    rows = spark.range(0, 1000, 1, 4).select(F.concat(F.lit("T"), F.col("id")).alias("transaction_id"), (F.col("id") % 7 == 0).cast("int").alias("is_fraud"),
                                             F.array(F.col("id").cast("double")).alias("features"))
    got = split.with_split(rows)
    assert {(r.transaction_id, r.split) for r in got.collect()} == {(r.transaction_id, r.split) for r in split.stratified_split(rows).collect()}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert not any("Exchange" in line and "features" in line for line in plan.splitlines()) and got.rdd.getNumPartitions() == 4
