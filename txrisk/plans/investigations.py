"""Jobs for investigators: where stolen money went, and who keeps below the biometric limit by splitting sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.columns import DAY_US, epoch_us, from_epoch_us
from txrisk.operators import blocked, trails
from txrisk.operators.rules import BIOMETRIC_LIMIT
from txrisk.session import output_path
from txrisk.sources import tables


def trace_fraud_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment that may carry on money of a fraud payment, with its distance from the fraud.

    A payment is traced when its sender received a traced payment in the 24 hours before; ``received_vnd`` is the sum of those.
    """
    found = trails.follow(tables.payments(spark, data_dir), F.col("is_fraud") == 1, output_path(spark, "trace_fraud_money"))
    return trails.received_before(found)


def smurfing_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders whose unverified payments, each within the biometric limit, exceed it together within 24 hours.

    Each payment that ends such a day is an alert; ``peak_vnd`` is the largest sum of a day.
    """
    small = tables.payments(spark, data_dir).where((F.col("amount_vnd") <= BIOMETRIC_LIMIT) & ~F.col("is_biometric_verified"))
    days = blocked.rolling_stats(small.select("sender_cif", "amount_vnd", epoch_us("timestamp").alias("_us")), "sender_cif", "_us",
                                 "amount_vnd", {"day": DAY_US}, {"day": ("s",)})
    return days.where(F.col("day_s") > BIOMETRIC_LIMIT).groupBy("sender_cif").agg(
        F.count("*").alias("alerts"), from_epoch_us(F.min("_us")).alias("first_alert"), from_epoch_us(F.max("_us")).alias("last_alert"),
        F.max("day_s").cast("double").alias("peak_vnd"))


TRACE_FRAUD_MONEY_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT transaction_id, "timestamp" AS ts, amount_vnd, sender_cif, receiver_cif, is_fraud FROM payments),
t AS (SELECT transaction_id, ts, receiver_cif, 0 AS hops FROM p WHERE is_fraud = 1
      UNION
      SELECT q.transaction_id, q.ts, q.receiver_cif, t.hops + 1 FROM t JOIN p q
        ON q.sender_cif = t.receiver_cif AND q.ts > t.ts AND q.ts <= t.ts + INTERVAL 24 HOUR AND q.is_fraud <> 1),
h AS (SELECT transaction_id, min(hops) AS hops FROM t GROUP BY transaction_id),
r AS (SELECT p.*, h.hops FROM p JOIN h USING (transaction_id))
SELECT a.transaction_id, any_value(a.hops) AS hops, coalesce(sum(b.amount_vnd), 0) AS received_vnd
FROM r a LEFT JOIN r b ON b.receiver_cif = a.sender_cif AND b.ts < a.ts AND b.ts >= a.ts - INTERVAL 24 HOUR
GROUP BY a.transaction_id
"""

SMURFING_SENDERS_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, "timestamp" AS ts, amount_vnd, sender_cif FROM payments
           WHERE amount_vnd <= 10000000 AND NOT is_biometric_verified),
t AS (SELECT sender_cif, ts, sum(amount_vnd) OVER (PARTITION BY sender_cif ORDER BY ts
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS total FROM p)
SELECT sender_cif, count(*) AS alerts, min(ts) AS first_alert, max(ts) AS last_alert, max(total) AS peak_vnd
FROM t WHERE total > 10000000 GROUP BY sender_cif
"""
