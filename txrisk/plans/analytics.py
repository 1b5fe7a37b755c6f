"""Analyst reports over the labelled payments: volumes, typologies, hours and amounts.

All are grouped aggregations with map-side partial aggregation; shares are taken against
totals joined from the same small aggregated table, never from a window over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.functions.columns import SECOND_US, epoch_us, from_epoch_us, round_half_even
from txrisk.operators import blocked, calendar, graph, metrics, ranking, split
from txrisk.sources import tables


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.payments(spark, data_dir)


def fraud_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, fraud rows, fraud rate and distinct typologies seen among fraud rows."""
    d = _payments(spark, data_dir)
    fraud = F.col("is_fraud") == 1
    return d.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(fraud).alias("fraud_rows"),
        metrics.safe_div(F.count_if(fraud).cast("double"), F.count(F.lit(1)).cast("double"))
        .alias("fraud_rate"),
        F.count_distinct(F.when(fraud, F.col("fraud_type"))).alias("fraud_types"),
    )


def typology_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rows per typology and share of all fraud, largest first."""
    counts = (_payments(spark, data_dir).where(F.col("is_fraud") == 1)
              .groupBy("fraud_type").agg(F.count(F.lit(1)).alias("count")))
    total = counts.agg(F.sum("count").alias("_total"))
    return (metrics.attach_scalar(counts, total)
            .select("fraud_type", "count", (F.col("count") / F.col("_total")).alias("share"))
            .orderBy(F.col("count").desc(), "fraud_type"))


def typology_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rows per typology and wall-clock hour."""
    return (_payments(spark, data_dir).where(F.col("is_fraud") == 1)
            .groupBy("fraud_type", F.hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("count")))


def _class_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = (_payments(spark, data_dir).groupBy("is_fraud", F.hour("timestamp").alias("hour"))
              .agg(F.count(F.lit(1)).alias("count")))
    totals = counts.groupBy("is_fraud").agg(F.sum("count").alias("_rows"))
    return counts.join(totals, "is_fraud")


def hourly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and hour: payments and their percentage of the class."""
    d = _class_hours(spark, data_dir)
    return d.select("is_fraud", "hour", "count", (100.0 * F.col("count") / F.col("_rows")).alias("pct"))


def top_hours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest hours of each class, with their share of the class."""
    d = _class_hours(spark, data_dir)
    # At most 24 rows per class: this window runs on the aggregated table.
    w = Window.partitionBy("is_fraud").orderBy(F.col("count").desc(), F.col("hour"))
    return (d.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("is_fraud", "rank", "hour", "count", (F.col("count") / F.col("_rows")).alias("share")))


def night_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night (hours 0-6) share of fraud and of legitimate payments, and their ratio."""
    d = _payments(spark, data_dir)
    night = F.hour("timestamp").isin(calendar.BATCH_NIGHT_HOURS)
    fraud = F.col("is_fraud") == 1
    legit = F.col("is_fraud") == 0
    agg = d.agg(
        metrics.safe_div(F.count_if(fraud & night).cast("double"), F.count_if(fraud).cast("double"))
        .alias("fraud_night_share"),
        metrics.safe_div(F.count_if(legit & night).cast("double"), F.count_if(legit).cast("double"))
        .alias("legit_night_share"))
    return agg.withColumn("ratio", F.col("fraud_night_share") /
                          F.greatest(F.col("legit_night_share"), F.lit(0.001)))


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typology: quartiles, 1.5 IQR whiskers and the count of amounts outside them."""
    d = _payments(spark, data_dir)
    q = ranking.exact_percentiles(d, ["fraud_type"], "amount_vnd",
                                  {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("_iqr")
    hi = F.col("q3") + 1.5 * F.col("_iqr")
    a = F.col("amount_vnd")
    inside = (a >= lo) & (a <= hi)
    stats = d.join(F.broadcast(q), "fraud_type").groupBy("fraud_type", "q1", "median", "q3").agg(
        F.min(F.when(inside, a)).alias("lower_whisker"),
        F.max(F.when(inside, a)).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"))
    return stats.select("fraud_type", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typology and for all rows: count, mean, sample std, min, quartiles and max."""
    d = _payments(spark, data_dir)
    probs = {"q25": 0.25, "median": 0.5, "q75": 0.75}
    moments = d.rollup("fraud_type").agg(
        F.count(F.lit(1)).alias("count"), F.avg("amount_vnd").alias("mean"),
        F.stddev_samp("amount_vnd").alias("std"), F.min("amount_vnd").alias("min"),
        F.max("amount_vnd").alias("max"), F.grouping("fraud_type").alias("_all"))
    moments = moments.withColumn("fraud_type", F.when(F.col("_all") == 1, F.lit("ALL"))
                                 .otherwise(F.col("fraud_type"))).drop("_all")
    per_type = ranking.exact_percentiles(d, ["fraud_type"], "amount_vnd", probs)
    overall = ranking.exact_percentiles(d.withColumn("fraud_type", F.lit("ALL")), ["fraud_type"],
                                        "amount_vnd", probs)
    q = per_type.unionByName(overall)
    return moments.join(q, "fraud_type").select(
        "fraud_type", "count", "mean", "std", "min", "q25", "median", "q75", "max")


def pair_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: mean pair count and the percentage of payments to a pair seen once."""
    d = graph.graph_features(_payments(spark, data_dir))
    return d.groupBy("is_fraud").agg(
        F.avg("pair_tx_count").alias("mean_pair_tx_count"),
        (100.0 * F.avg((F.col("pair_tx_count") == 1).cast("double"))).alias("pct_new_pair"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the raw payments export: null count, percentage and total rows."""
    d = tables.read_table(spark, data_dir, "payments")
    cols = d.columns
    wide = d.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    long = wide.select("_rows", F.posexplode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(cols)])).alias("_pos", "_s"))
    return long.orderBy("_pos").select(
        "_s.column_name", "_s.null_count",
        round_half_even(metrics.safe_div(100.0 * F.col("_s.null_count"), F.col("_rows").cast("double")), 2)
        .alias("null_pct"),
        F.col("_rows").alias("rows"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, fraud rows and fraud rate per source and split, before any resampling."""
    current = split.stratified_split(_payments(spark, data_dir)).select(
        F.lit("current").alias("source"), "split", "is_fraud")
    legacy = tables.legacy_payments(spark, data_dir).select(
        F.lit("legacy").alias("source"), F.lit("none").alias("split"), "is_fraud")
    both = current.unionByName(legacy)
    return both.groupBy("source", "split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_fraud") == 1).alias("fraud_rows"),
    ).withColumn("fraud_rate", F.col("fraud_rows") / F.col("rows"))


_P = "WITH p AS (SELECT DISTINCT * EXCLUDE (fraud_type), coalesce(fraud_type, 'none') AS fraud_type FROM payments)"

FRAUD_OVERVIEW_SQL = f"""{_P}
SELECT count(*) AS rows, count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows,
       (count(*) FILTER (WHERE is_fraud = 1)) / count(*) AS fraud_rate,
       count(DISTINCT fraud_type) FILTER (WHERE is_fraud = 1) AS fraud_types
FROM p"""

TYPOLOGY_BREAKDOWN_SQL = f"""{_P}
SELECT fraud_type, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM p WHERE is_fraud = 1 GROUP BY fraud_type ORDER BY count DESC, fraud_type"""

TYPOLOGY_BY_HOUR_SQL = f"""{_P}
SELECT fraud_type, CAST(hour("timestamp") AS INTEGER) AS hour, count(*) AS count
FROM p WHERE is_fraud = 1 GROUP BY 1, 2"""

HOURLY_SHARE_SQL = f"""{_P}
SELECT is_fraud, CAST(hour("timestamp") AS INTEGER) AS hour, count(*) AS count,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY is_fraud) AS pct
FROM p GROUP BY 1, 2"""

TOP_HOURS_SQL = f"""{_P}, c AS (
  SELECT is_fraud, CAST(hour("timestamp") AS INTEGER) AS hour, count(*) AS count,
         count(*) / sum(count(*)) OVER (PARTITION BY is_fraud) AS share
  FROM p GROUP BY 1, 2)
SELECT * FROM (
  SELECT is_fraud, CAST(row_number() OVER (PARTITION BY is_fraud ORDER BY count DESC, hour) AS INTEGER)
         AS rank, hour, count, share FROM c) WHERE rank <= 5"""

NIGHT_SEPARATION_SQL = f"""{_P}, s AS (
  SELECT coalesce(avg(CASE WHEN hour("timestamp") <= 6 THEN 1.0 ELSE 0.0 END) FILTER (WHERE is_fraud = 1), 0)
           AS fraud_night_share,
         coalesce(avg(CASE WHEN hour("timestamp") <= 6 THEN 1.0 ELSE 0.0 END) FILTER (WHERE is_fraud = 0), 0)
           AS legit_night_share
  FROM p)
SELECT fraud_night_share, legit_night_share,
       fraud_night_share / greatest(legit_night_share, 0.001) AS ratio FROM s"""

AMOUNT_BOX_STATS_SQL = f"""{_P}, q AS (
  SELECT fraud_type, quantile_cont(amount_vnd, 0.25) AS q1, quantile_cont(amount_vnd, 0.5) AS median,
         quantile_cont(amount_vnd, 0.75) AS q3 FROM p GROUP BY fraud_type)
SELECT q.fraud_type, q1, median, q3,
  min(amount_vnd) FILTER (WHERE amount_vnd >= q1 - 1.5 * (q3 - q1) AND amount_vnd <= q3 + 1.5 * (q3 - q1))
    AS lower_whisker,
  max(amount_vnd) FILTER (WHERE amount_vnd >= q1 - 1.5 * (q3 - q1) AND amount_vnd <= q3 + 1.5 * (q3 - q1))
    AS upper_whisker,
  count(*) FILTER (WHERE amount_vnd < q1 - 1.5 * (q3 - q1) OR amount_vnd > q3 + 1.5 * (q3 - q1)) AS outliers
FROM p JOIN q USING (fraud_type) GROUP BY q.fraud_type, q1, median, q3"""

AMOUNT_SUMMARY_SQL = f"""{_P}, a AS (SELECT fraud_type, amount_vnd FROM p
  UNION ALL SELECT 'ALL', amount_vnd FROM p)
SELECT fraud_type, count(*) AS count, avg(amount_vnd) AS mean, stddev_samp(amount_vnd) AS std,
       min(amount_vnd) AS min, quantile_cont(amount_vnd, 0.25) AS q25,
       quantile_cont(amount_vnd, 0.5) AS median, quantile_cont(amount_vnd, 0.75) AS q75,
       max(amount_vnd) AS max
FROM a GROUP BY fraud_type"""

PAIR_NOVELTY_SQL = f"""{_P}, pc AS (SELECT sender_cif, receiver_cif, count(*) AS n FROM p GROUP BY 1, 2)
SELECT is_fraud, avg(n) AS mean_pair_tx_count, 100.0 * avg(CASE WHEN n = 1 THEN 1.0 ELSE 0.0 END)
       AS pct_new_pair
FROM p JOIN pc USING (sender_cif, receiver_cif) GROUP BY is_fraud"""

NULL_PROFILE_SQL = """
SELECT column_name, null_count, round_even(100.0 * null_count / rows, 2) AS null_pct, rows FROM (
  SELECT unnest(['transaction_id', 'timestamp', 'amount_vnd', 'sender_cif', 'receiver_cif',
                 'receiver_bank_code', 'transaction_type', 'is_biometric_verified', 'device_mac_hash',
                 'is_fraud', 'fraud_type']) AS column_name,
         unnest([count(*) - count(transaction_id), count(*) - count("timestamp"),
                 count(*) - count(amount_vnd), count(*) - count(sender_cif),
                 count(*) - count(receiver_cif), count(*) - count(receiver_bank_code),
                 count(*) - count(transaction_type), count(*) - count(is_biometric_verified),
                 count(*) - count(device_mac_hash), count(*) - count(is_fraud),
                 count(*) - count(fraud_type)]) AS null_count,
         count(*) AS rows
  FROM payments)"""


def burst_senders(spark: SparkSession, data_dir: str, gap_s: int = 120) -> DataFrame:
    """Runs of a sender's payments that each come less than ``gap_s`` seconds after the one before, two at least."""
    d = _payments(spark, data_dir).select("transaction_id", "sender_cif", "amount_vnd", epoch_us("timestamp").alias("_us"))
    d = blocked.previous(d, ["sender_cif"], "_us", "transaction_id", out="_last")
    starts = F.col("_last").isNull() | (F.col("_us") - F.col("_last") >= gap_s * SECOND_US)
    d = blocked.running(d.withColumn("_start", F.when(starts, F.col("_us"))), ["sender_cif"], ["_us", "transaction_id"],
                        [blocked.Running("_run", "max", F.col("_start"))])
    runs = d.groupBy("sender_cif", "_run").agg(F.max("_us").alias("_end"), F.count("*").alias("payments"), F.sum("amount_vnd").alias("amount_vnd"))
    return runs.where("payments > 1").select("sender_cif", from_epoch_us("_run").alias("run_start"), from_epoch_us("_end").alias("run_end"),
                                             "payments", "amount_vnd")


BURST_SENDERS_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, sender_cif, "timestamp", amount_vnd FROM payments),
g AS (SELECT *, "timestamp" - lag("timestamp") OVER s < INTERVAL 120 SECOND AS goes_on FROM p
      WINDOW s AS (PARTITION BY sender_cif ORDER BY "timestamp", transaction_id)),
r AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER s AS run FROM g
      WINDOW s AS (PARTITION BY sender_cif ORDER BY "timestamp", transaction_id ROWS UNBOUNDED PRECEDING))
SELECT sender_cif, min("timestamp") AS run_start, max("timestamp") AS run_end, count(*) AS payments, sum(amount_vnd) AS amount_vnd
FROM r GROUP BY sender_cif, run HAVING count(*) > 1
"""
