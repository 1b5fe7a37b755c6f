"""Whole-table statistics of the payment graph (sender to receiver, direction kept).

Each statistic is a grouped aggregate with map-side partial aggregation, so a hot sender or
merchant costs one partial row per task, not a task of its own. Attaching them to payments
uses left equi-joins; adaptive execution splits a skewed join partition and turns a join into
a broadcast only when the measured side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.columns import bank_norm
from txrisk.operators import whole


def sender_profile(df: DataFrame) -> DataFrame:
    """Per sender: distinct receivers, distinct non-null normalised banks, and rows."""
    return df.groupBy("sender_cif").agg(
        F.count_distinct("receiver_cif").alias("sender_out_degree"),
        F.count_distinct(bank_norm("receiver_bank_code")).alias("sender_bank_diversity"),
        F.count(F.lit(1)).alias("payments"),
    )


def receiver_in_degree(df: DataFrame) -> DataFrame:
    """Per receiver: distinct senders paying it, and rows received."""
    return df.groupBy("receiver_cif").agg(
        F.count_distinct("sender_cif").alias("receiver_in_degree"),
        F.count(F.lit(1)).alias("payments"),
    )


def pair_counts(df: DataFrame) -> DataFrame:
    """Per directed pair: payments, a repeat flag and the total amount."""
    return (df.groupBy("sender_cif", "receiver_cif")
            .agg(F.count(F.lit(1)).alias("pair_tx_count"), F.sum("amount_vnd").alias("total_amount"))
            .withColumn("is_repeat_pair", (F.col("pair_tx_count") > 1).cast("int")))


def graph_features(df: DataFrame, receivers: DataFrame | None = None) -> DataFrame:
    """Attach sender_out_degree, sender_bank_diversity, receiver_in_degree, pair_tx_count and
    is_repeat_pair to every row; a missing key gives 0.

    ``receivers`` holds the in-degrees if ``df`` has all payments of its senders only."""
    senders = sender_profile(df).drop("payments")
    receivers = (receiver_in_degree(df) if receivers is None else receivers).drop("payments")
    pairs = pair_counts(df).select("sender_cif", "receiver_cif", "pair_tx_count")
    out = (df.join(senders, "sender_cif", "left")
           .join(receivers, "receiver_cif", "left")
           .join(pairs, ["sender_cif", "receiver_cif"], "left"))
    zero = F.lit(0).cast("long")
    return out.withColumns({
        "sender_out_degree": F.coalesce("sender_out_degree", zero),
        "sender_bank_diversity": F.coalesce("sender_bank_diversity", zero),
        "receiver_in_degree": F.coalesce("receiver_in_degree", zero),
        "pair_tx_count": F.coalesce("pair_tx_count", zero),
    }).withColumn("is_repeat_pair", (F.col("pair_tx_count") > 1).cast("int"))


def spread_with_receivers(df: DataFrame, receivers: DataFrame) -> DataFrame:
    """Spread rows by sender and add their receiver_in_degree, null for a missing receiver.

    Only the distinct pairs travel to the receivers. They bring the in-degree back to where the sender's rows lie.
    """
    name, pair = "receiver_in_degree", ["sender_cif", "receiver_cif"]
    known = df.select(*pair).distinct().join(receivers.select("receiver_cif", name), "receiver_cif")
    d = df.unionByName(known, allowMissingColumns=True).repartition("sender_cif")
    d = d.withColumn("_degree", F.max(name).over(Window.partitionBy(*pair)))
    return d.where(F.col(name).isNull()).drop(name).withColumnRenamed("_degree", name)


def whole_sender_features(df: DataFrame) -> DataFrame:
    """The columns of :func:`graph_features`, in place, for rows that are spread by small senders and have their receiver_in_degree."""
    d = whole.distinct_values(df, "sender_cif", {"sender_out_degree": F.col("receiver_cif"),
                                                 "sender_bank_diversity": bank_norm("receiver_bank_code")})
    zero = F.lit(0).cast("long")
    rows = F.count(F.lit(1)).over(Window.partitionBy("sender_cif", "receiver_cif"))
    return d.withColumns({
        "receiver_in_degree": F.coalesce("receiver_in_degree", zero),
        "pair_tx_count": F.when(F.col("receiver_cif").isNotNull(), rows).otherwise(zero),
    }).withColumn("is_repeat_pair", (F.col("pair_tx_count") > 1).cast("int"))
