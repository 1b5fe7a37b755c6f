"""Training-set preparation: model columns, standardisation, class weights, SMOTE and jitter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.columns import hash_normal
from txrisk.schemas import FEATURE_ORDER, NOISE_FREE_FEATURES

N_FEATURES = len(FEATURE_ORDER)


def fit_scaler(df: DataFrame, features_col: str = "features") -> tuple[list[float], list[float]]:
    """Per-feature mean and population std of ``df`` (std 0 read as 1); 64 numbers."""
    aggs = []
    for i in range(N_FEATURES):
        x = F.col(features_col)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).collect()[0]
    means = [float(row[f"m{i}"] or 0.0) for i in range(N_FEATURES)]
    stds = [float(row[f"s{i}"] or 0.0) for i in range(N_FEATURES)]
    return means, [s if s > 0 else 1.0 for s in stds]


def standardize(df: DataFrame, means: list[float], stds: list[float], features_col: str = "features",
                out: str = "scaled") -> DataFrame:
    m = F.array(*[F.lit(v) for v in means])
    s = F.array(*[F.lit(v) for v in stds])
    scaled = F.transform(F.col(features_col), lambda x, i: (x - F.element_at(m, i + 1)) / F.element_at(s, i + 1))
    return df.withColumn(out, scaled)


def class_counts(df: DataFrame, label: str = "is_fraud") -> tuple[int, int]:
    """(legitimate, fraud) row counts."""
    row = df.agg(F.count_if(F.col(label) == 0).alias("neg"), F.count_if(F.col(label) == 1).alias("pos")).collect()[0]
    return int(row["neg"]), int(row["pos"])


def with_weights(df: DataFrame, neg: int, pos: int, mode: str, label: str = "is_fraud",
                 out: str = "weight") -> DataFrame:
    """Boosting: positives weigh neg / pos. Forest: each class weighs n / (2 * class count)."""
    n = neg + pos
    if mode == "boosted":
        w1, w0 = (neg / pos if pos else 1.0), 1.0
    else:
        w1 = n / (2.0 * pos) if pos else 1.0
        w0 = n / (2.0 * neg) if neg else 1.0
    return df.withColumn(out, F.when(F.col(label) == 1, F.lit(w1)).otherwise(F.lit(w0)))


def jitter(df: DataFrame, std: float = 0.01, seed: int = 42, features_col: str = "features",
           flag: str = "synthetic", row_key: str = "_row") -> DataFrame:
    """Add normal noise (mean 0, ``std``) to synthetic rows, except the 7 noise-free features.

    Draws are hash-based on (row key, feature index), so they repeat for a seed.
    """
    skip = [FEATURE_ORDER.index(f) for f in NOISE_FREE_FEATURES]
    key = F.col(row_key).cast("string")

    def noisy(x, i):
        draw = hash_normal(f"jitter:{seed}", F.concat(key, F.lit(":"), i.cast("string")))
        return F.when(F.col(flag) & ~i.isin(skip), x + F.lit(std) * draw).otherwise(x)

    return df.withColumn(features_col, F.transform(F.col(features_col), noisy))
