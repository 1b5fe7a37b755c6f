"""Drift jobs: a baseline period of the feature table against the rest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import schemas
from txrisk.functions.columns import round_half_even
from txrisk.operators import drift
from txrisk.plans.features import stored_feature_rows
from txrisk.session import output_path
from txrisk.sources import tables

DAILY_DRIFT = """day date, feature string, payments long, psi double, ks_statistic double, ks_pvalue double, is_drifted boolean,
    drift_severity string"""
SPLIT_AT = dt.datetime(2026, 2, 15)


def _periods(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = stored_feature_rows(spark, data_dir).select(
        "timestamp", *[F.col(c).cast("int").alias(c) if c == "is_biometric_verified" else F.col(c)
                       for c in schemas.MONITORED_FEATURES])
    cut = F.lit(SPLIT_AT.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    base = drift.long_values(rows.where(F.col("timestamp") < cut), schemas.MONITORED_FEATURES)
    cur = drift.long_values(rows.where(F.col("timestamp") >= cut), schemas.MONITORED_FEATURES)
    return base, cur


def psi_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of each monitored feature, baseline against current."""
    return drift.psi(*_periods(spark, data_dir))


def ks_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample KS statistic and asymptotic p-value of each monitored feature."""
    return drift.ks_test(*_periods(spark, data_dir)).select("feature", "ks_statistic", "ks_pvalue")


def drift_over_time(spark: SparkSession, data_dir: str, baseline_days: int = 7, min_rows: int = 30) -> DataFrame:
    """Each later day's payments against those of the first ``baseline_days`` days, per monitored feature.

    Days with fewer than ``min_rows`` payments are left out. Standard scores are rounded to 6 decimals first, so that equal
    ones tie.
    """
    columns = {c: F.col(c).cast("double") for c in schemas.MONITORED_FEATURES}
    columns["is_biometric_verified"] = F.col("is_biometric_verified").cast("int").cast("double")
    columns["amt_zscore_24h"] = round_half_even("amt_zscore_24h", 6) + F.lit(0.0)
    rows = stored_feature_rows(spark, data_dir).select(F.to_date("timestamp").alias("day"), *(c.alias(n) for n, c in columns.items()))
    first = rows.agg(F.min("day")).first()[0]
    if first is None:
        return spark.createDataFrame([], DAILY_DRIFT)
    later = F.date_diff("day", F.lit(first)) >= baseline_days
    sizes = rows.where(later).groupBy("day").agg(F.count("*").alias("payments")).where(F.col("payments") >= min_rows)
    values = rows.select("day", later.alias("later"), F.explode(F.array(*(
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns))).alias("v")).select("day", "later", "v.*").where("value IS NOT NULL")
    baseline, current = values.where("NOT later").select("feature", "value"), values.where("later").drop("later").join(sizes.select("day"), "day")
    found = drift.psi(baseline, current, by=("day",)).join(drift.ks_test(baseline, current, ("day",)), ["day", "feature"]).join(sizes, "day")
    return found.select("day", "feature", "payments", "psi", "ks_statistic", "ks_pvalue", *(c.alias(n) for n, c in drift.verdicts().items()))


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature drift and an overall 'ALL' verdict, written as JSON and read back."""
    base, cur = _periods(spark, data_dir)
    per = drift.feature_drift(base, cur)
    out = output_path(spark, "drift_report")
    tables.write_table(per, f"{out}/features")
    stored = spark.read.parquet(f"{out}/features")
    report = stored.unionByName(drift.drift_summary(stored))
    tables.write_table(report, f"{out}/report", fmt="json")
    return report
