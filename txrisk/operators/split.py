"""Exact stratified train/test split by repeatable hash ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.columns import hash_unit
from txrisk.operators import ranking


def stratified_split(df: DataFrame, label: str = "is_fraud", test_share: float = 0.2,
                     seed: int = 42, id_col: str = "transaction_id") -> DataFrame:
    """Add ``split``: exactly ceil(test_share * c) rows of each class of c rows are 'test'.

    Rows are ranked within their class by a hash draw of (seed, id), so the split repeats for
    a seed and does not depend on row order or partitioning. Null typology reads 'none'.
    """
    d = df.withColumn("_u", hash_unit(f"split:{seed}", id_col))
    d = ranking.position(d, [label], "_u", id_col, out="_pos", key_in_unit=True)
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    d = d.join(F.broadcast(sizes), label)  # one row per class
    test = F.col("_pos") < F.ceil(F.lit(test_share) * F.col("_c"))
    out = d.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train")))
    if "fraud_type" in out.columns:
        out = out.withColumn("fraud_type", F.coalesce(F.col("fraud_type"), F.lit("none")))
    return out.drop("_u", "_pos", "_c")


def with_split(df: DataFrame, label: str = "is_fraud", test_share: float = 0.2, seed: int = 42, id_col: str = "transaction_id") -> DataFrame:
    """Add the ``split`` of :func:`stratified_split` to rows with unique ids, which stay where they are.

    Only ids and draws are ranked. They give the last test row of each class, and every row is compared with it.
    """
    d = df.withColumn("_u", hash_unit(f"split:{seed}", id_col))
    ranked = ranking.position(d.select(label, "_u", id_col), [label], "_u", id_col, out="_pos", key_in_unit=True)
    sizes = df.groupBy(label).agg(F.ceil(F.lit(test_share) * F.count(F.lit(1))).alias("_test"))
    last = ranked.join(F.broadcast(sizes), label).where(F.col("_pos") == F.col("_test") - 1).select(
        label, F.struct("_u", id_col).alias("_last"))
    test = F.struct("_u", id_col) <= F.col("_last")
    return d.join(F.broadcast(last), label).withColumn("split", F.when(test, "test").otherwise("train")).drop("_u", "_last")  # one row per class
