"""Labelling rules: the biometric limit and the typology signatures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.columns import hash_unit
from txrisk.schemas import LURE_AMOUNTS

# Amounts strictly above this need a biometric check, in dong.
BIOMETRIC_LIMIT = 10_000_000
# Share of 9,000,000-9,999,999 payments labelled as biometric evasion.
EVASION_RATE = 0.15


def biometric_flag(df: DataFrame, limit: float = BIOMETRIC_LIMIT) -> DataFrame:
    """requires_biometric = amount > limit (strictly); unverified_large = that and unverified."""
    need = F.col("amount_vnd") > F.lit(limit)
    return df.withColumns({
        "requires_biometric": need,
        "unverified_large": need & ~F.col("is_biometric_verified"),
    })


def label_typologies(df: DataFrame, evasion_rate: float = EVASION_RATE,
                     tag: str = "evasion") -> DataFrame:
    """rule_type: the first matching signature, bounds inclusive, else 'none'.

    fake_shipper: P2P at hours 0-5 for 30,000-50,000; quishing: QR at hours 0-6 for a lure
    amount; biometric_evasion: 9,000,000-9,999,999 with a repeatable draw below the rate.
    """
    h = F.hour("timestamp")
    amt = F.col("amount_vnd")
    typ = F.col("transaction_type")
    draw = hash_unit(tag, "transaction_id")
    rule = (F.when((typ == "P2P_TRANSFER") & h.between(0, 5) & amt.between(30_000, 50_000),
                   F.lit("fake_shipper"))
            .when((typ == "QR_PAYMENT") & h.between(0, 6) & amt.isin(LURE_AMOUNTS), F.lit("quishing"))
            .when(amt.between(9_000_000, 9_999_999) & (draw < evasion_rate), F.lit("biometric_evasion"))
            .otherwise(F.lit("none")))
    return df.withColumn("rule_type", rule)


def backfill_fraud_type(df: DataFrame) -> DataFrame:
    """Give every row a typology: a missing column becomes 'legacy_fraud' for fraud rows and
    'none' otherwise; a null value becomes 'none'."""
    if "fraud_type" not in df.columns:
        return df.withColumn("fraud_type", F.when(F.col("is_fraud") == 1, F.lit("legacy_fraud"))
                             .otherwise(F.lit("none")))
    return df.withColumn("fraud_type", F.coalesce(F.col("fraud_type"), F.lit("none")))
