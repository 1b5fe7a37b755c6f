"""Exact global positions and percentiles without a single-task window.

A ``row_number`` over a whole class or table runs in one task. Here rows are first spread over
ordered buckets of the sort key; each bucket is ranked on its own and shifted by the number of
rows in earlier buckets, read from a small per-bucket count table.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.operators import blocked


def _buckets_for(rows: int, per_bucket: int = 200_000) -> int:
    return int(min(max(rows // per_bucket, 64), 1 << 20))


def position(df: DataFrame, groups: list[str], key: str, tiebreak: str, out: str = "pos",
             buckets: int | None = None, key_in_unit: bool = False) -> DataFrame:
    """0-based position of each row within its group in (key, tiebreak) order.

    With ``key_in_unit`` the key is a uniform draw in [0, 1) and buckets are equal slices;
    otherwise bucket edges are approximate quantiles of the key (the key must be numeric).
    """
    if buckets is None:
        buckets = _buckets_for(df.count())
    if key_in_unit:
        bucket = F.least(F.floor(F.col(key) * buckets), F.lit(buckets - 1)).cast("long")
        d = df.withColumn("_bkt", bucket)
    else:
        probs = [i / buckets for i in range(1, buckets)]
        edges = sorted(set(df.approxQuantile(key, probs, min(0.001, 0.25 / buckets))))
        splits = [float("-inf")] + edges + [float("inf")]
        d = Bucketizer(splits=splits, inputCol=key, outputCol="_bktd",
                       handleInvalid="keep").transform(df.withColumn(key, F.col(key).cast("double"))
                                                       if dict(df.dtypes)[key] != "double" else df)
        d = d.withColumn("_bkt", F.col("_bktd").cast("long")).drop("_bktd")
    inner = Window.partitionBy(*groups, "_bkt").orderBy(key, tiebreak)
    d = d.withColumn("_rn", F.row_number().over(inner) - 1)
    counts = d.groupBy(*groups, "_bkt").agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy(*groups).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_c").over(earlier), F.lit(0)))
    d = d.join(counts.drop("_c"), [*groups, "_bkt"], "left")
    return d.withColumn(out, (F.col("_before") + F.col("_rn")).cast("long")).drop("_bkt", "_rn", "_before")


def exact_percentiles(df: DataFrame, groups: list[str], value: str,
                      probs: dict[str, float]) -> DataFrame:
    """Linear-interpolated percentiles (h = (n - 1) * p) of ``value`` per group, exactly.

    Values are first counted per (group, value), so the work grows with distinct values, not
    rows. Cumulative counts run per group with the skew-safe running sum; each distinct value
    then reports which of the wanted order statistics fall in its rank range, and one
    aggregation per group assembles the interpolated percentiles.
    """
    names = list(probs)
    v = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    x = F.col(value).cast("double")
    bucket = F.floor(F.signum(x) * F.log1p(F.abs(x)) * 1024).cast("long")
    cum = blocked.running(v, groups, [F.col(value)], [blocked.Running("_cum", "sum", F.col("_c"))],
                          block=bucket)
    n = v.groupBy(*groups).agg(F.sum("_c").alias("_n"))
    j = cum.join(n, groups)
    prev = F.col("_cum") - F.col("_c")
    hits = []
    for k, name in enumerate(names):
        h = (F.col("_n") - 1) * F.lit(probs[name])
        lo, hi = F.floor(h) + 1, F.ceil(h) + 1
        hits.append(F.struct(F.lit(k).alias("k"), ((prev < lo) & (lo <= F.col("_cum"))).alias("is_lo"),
                             ((prev < hi) & (hi <= F.col("_cum"))).alias("is_hi"),
                             (h - F.floor(h)).alias("frac")))
    e = j.select(*groups, F.col(value).alias("_val"),
                 F.explode(F.filter(F.array(*hits), lambda t: t["is_lo"] | t["is_hi"])).alias("_t"))
    per = e.groupBy(*groups, "_t.k").agg(
        F.max(F.when(F.col("_t.is_lo"), F.col("_val"))).alias("_lo"),
        F.max(F.when(F.col("_t.is_hi"), F.col("_val"))).alias("_hi"),
        F.max("_t.frac").alias("_frac"))
    q = per.withColumn("_q", F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac"))
    out = q.groupBy(*groups).agg(*[F.max(F.when(F.col("k") == k, F.col("_q"))).alias(name)
                                   for k, name in enumerate(names)])
    return out
