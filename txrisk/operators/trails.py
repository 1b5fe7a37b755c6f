"""Money trails: payments that may pass on money which an account received shortly before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.columns import DAY_US, HOUR_US, epoch_us
from txrisk.operators import blocked
from txrisk.sources import tables


#: Up to so many payments of a round, each task gets all of them; more are shuffled, since the driver must hold what all tasks get.
SENT_TO_ALL = 20_000


def spending_times(received: DataFrame, within_us: int = DAY_US) -> DataFrame:
    """(sender_cif, _hour, _after, _until): when accounts can pass on what they ``received``.

    A payment of that account and hour follows a receipt by ``within_us`` (whole hours) at most, and not at the same
    time, if it comes later than ``_after`` or not later than ``_until``. One row stands for all receipts that reach an
    hour, so a merchant with a million of them matches each of its own payments once.
    """
    hours = within_us // HOUR_US
    per_hour = received.groupBy(F.col("receiver_cif").alias("sender_cif"), F.floor(F.col("_us") / HOUR_US).alias("_from")).agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"))
    ahead = per_hour.withColumn("_ahead", F.explode(F.sequence(F.lit(0), F.lit(hours))))
    start = (F.col("_from") + F.col("_ahead")) * HOUR_US
    return ahead.groupBy("sender_cif", (F.col("_from") + F.col("_ahead")).alias("_hour")).agg(
        F.min(F.when(F.col("_ahead") == 0, F.col("_first")).when(F.col("_ahead") < hours, start - 1)).alias("_after"),
        F.max(F.when(F.col("_ahead") == hours, F.col("_last") + within_us)).alias("_until"))


def follow(payments: DataFrame, is_source: Column, root: str, within_us: int = DAY_US) -> DataFrame:
    """(transaction_id, sender_cif, receiver_cif, amount_vnd, _us, hops) of every payment on a trail.

    Trails start at the payments where ``is_source`` holds, with hops 0, and go on with each payment whose sender received
    one on a trail before, ``within_us`` earlier at most; hops is the length of the shortest trail. Each round finds the
    payments one hop further and stores them under ``root``, so there are as many rounds as the longest of these trails
    has payments, and a lost executor repeats a part of one round only.
    """
    spark = payments.sparkSession
    rows = payments.select("transaction_id", "sender_cif", "receiver_cif", "amount_vnd", epoch_us("timestamp").alias("_us"),
                           F.coalesce(is_source, F.lit(False)).alias("_source"))
    tables.write_table(rows, f"{root}/payments")
    rows = spark.read.parquet(f"{root}/payments")
    others = rows.where(~F.col("_source")).drop("_source").withColumn("_hour", F.floor(F.col("_us") / HOUR_US))
    found, hops = rows.where("_source").drop("_source"), 0
    while True:
        tables.write_table(found, f"{root}/trails/hops={hops}")
        newest = spark.read.parquet(f"{root}/trails/hops={hops}")
        trails = spark.read.schema(f"{_ddl(newest)}, hops int").parquet(f"{root}/trails")
        rows_found = newest.count()
        if rows_found == 0:
            return trails
        join = "broadcast" if rows_found <= SENT_TO_ALL else "merge"
        later = others.join(spending_times(newest, within_us).hint(join), ["sender_cif", "_hour"]).where(
            (F.col("_us") > F.col("_after")) | (F.col("_us") <= F.col("_until")))
        found = later.select(*newest.columns).join(trails.select("transaction_id").hint("merge"), "transaction_id", "left_anti")
        hops += 1


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def received_before(trails: DataFrame, within_us: int = DAY_US) -> DataFrame:
    """(transaction_id, hops, received_vnd): what the sender of each payment received on trails in the ``within_us`` before it."""
    asks = trails.select("transaction_id", "hops", F.col("sender_cif").alias("_cif"), "_us", F.lit(0.0).alias("_vnd"),
                         F.concat(F.lit("0"), "transaction_id").alias("_tie"))
    # At one time payments come before receipts, which therefore don't count for them.
    receipts = trails.select(F.lit(None).cast("string").alias("transaction_id"), F.lit(None).cast("int").alias("hops"),
                             F.col("receiver_cif").alias("_cif"), "_us", F.col("amount_vnd").alias("_vnd"),
                             F.concat(F.lit("1"), "transaction_id").alias("_tie"))
    summed = blocked.rolling_stats(asks.unionByName(receipts), "_cif", "_us", "_vnd", {"frame": within_us}, {"frame": ("s",)},
                                   ties="prior", tiebreak="_tie")
    return summed.where("transaction_id IS NOT NULL").select("transaction_id", "hops", F.col("frame_s").cast("double").alias("received_vnd"))
