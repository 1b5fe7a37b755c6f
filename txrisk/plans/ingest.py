"""Ingest and export jobs for the payment exports: validation with quarantine, one row per
transaction id, normalised codes, legacy merge and the CSV hand-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import schemas
from txrisk.operators import rules
from txrisk.session import output_path
from txrisk.sources import tables


def _reasons(df: DataFrame) -> F.Column:
    checks = [
        ("timestamp", F.col("timestamp").isNull()),
        ("amount_vnd", F.col("amount_vnd").isNull() | ~(F.col("amount_vnd") > 0)),
        ("sender_cif", F.col("sender_cif").isNull() | (F.trim("sender_cif") == "")),
        ("receiver_cif", F.col("receiver_cif").isNull() | (F.trim("receiver_cif") == "")),
        ("transaction_type", ~F.coalesce(F.col("transaction_type").isin(schemas.TRANSACTION_TYPES),
                                         F.lit(False))),
    ]
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks]))


def clean_payments(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): valid rows once per id with normalised codes; invalid rows with reasons."""
    d = raw.withColumn("reasons", _reasons(raw))
    quarantine = d.where(F.size("reasons") > 0)
    clean = d.where(F.size("reasons") == 0).drop("reasons").dropDuplicates(["transaction_id"])
    clean = rules.backfill_fraud_type(tables.normalise_codes(clean))
    return clean.select(*schemas.PAYMENT_COLUMNS), quarantine


def ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export with its fixed schema, quarantine invalid rows, keep each payment
    once, normalise codes, write the clean table (overwrite) and a null report; return the
    written clean table."""
    out = output_path(spark, "ingest_payments")
    clean, quarantine = clean_payments(tables.read_table(spark, data_dir, "payments"))
    tables.write_table(quarantine, f"{out}/quarantine")
    tables.write_table(clean, f"{out}/payments", columns=schemas.PAYMENT_COLUMNS)
    stored = spark.read.parquet(f"{out}/payments")
    nulls = stored.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in stored.columns])
    tables.write_table(nulls, f"{out}/null_counts", fmt="json")
    return stored


def _plain_amount(c: F.Column) -> F.Column:
    """A double as text without an exponent: whole values as '123.0'."""
    whole = F.concat(c.cast("decimal(38,0)").cast("string"), F.lit(".0"))
    frac = F.regexp_replace(c.cast("decimal(38,10)").cast("string"), "0+$", "")
    return F.when(c.isNull(), F.lit(None)).when(c == F.floor(c), whole).otherwise(frac)


def export_payments_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean payments as a headered CSV folder (fixed order, formatted times, plain
    amounts, True/False flags, empty nulls, minimal quoting) and read the files back as text."""
    out = output_path(spark, "export_payments_csv")
    clean, _ = clean_payments(tables.read_table(spark, data_dir, "payments"))
    text = clean.select(
        "transaction_id",
        F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        _plain_amount(F.col("amount_vnd")).alias("amount_vnd"),
        "sender_cif", "receiver_cif", "receiver_bank_code", "transaction_type",
        F.when(F.col("is_biometric_verified"), F.lit("True"))
        .when(~F.col("is_biometric_verified"), F.lit("False")).alias("is_biometric_verified"),
        "device_mac_hash", F.col("is_fraud").cast("string").alias("is_fraud"), "fraud_type")
    (text.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", "").csv(f"{out}/payments_csv"))
    schema = ", ".join(f"{c} string" for c in schemas.PAYMENT_COLUMNS)
    return (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(f"{out}/payments_csv"))


def _legacy_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    legacy = tables.normalise_codes(tables.legacy_payments(spark, data_dir))
    return rules.backfill_fraud_type(legacy).select(*schemas.PAYMENT_COLUMNS).withColumn(
        "source", F.lit("legacy"))


def merge_by_id(history: DataFrame, updates: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Upsert: rows of ``updates`` replace history rows with the same key; others are kept."""
    kept = history.join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates)


def merge_legacy_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the older export (typology filled) into the payment history keyed by id.

    The history is a written table; each merge writes a new version folder, so a merge never
    reads the files it overwrites.
    """
    out = output_path(spark, "merge_legacy_payments")
    current = tables.normalise_codes(tables.payments(spark, data_dir)).select(
        *schemas.PAYMENT_COLUMNS).withColumn("source", F.lit("current"))
    tables.write_table(current, f"{out}/v0")
    legacy = _legacy_typed(spark, data_dir)
    tables.write_table(merge_by_id(spark.read.parquet(f"{out}/v0"), legacy), f"{out}/v1")
    return spark.read.parquet(f"{out}/v1")


def backfill_fraud_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """A typology for every id of both exports."""
    current = tables.payments(spark, data_dir).select("transaction_id", "fraud_type")
    legacy = rules.backfill_fraud_type(tables.legacy_payments(spark, data_dir)).select(
        "transaction_id", "fraud_type")
    return current.unionByName(legacy)


_P = "(SELECT DISTINCT * FROM payments)"

INGEST_PAYMENTS_SQL = f"""
SELECT transaction_id, "timestamp", amount_vnd, sender_cif, receiver_cif,
  upper(trim(receiver_bank_code)) AS receiver_bank_code, transaction_type, is_biometric_verified,
  lower(trim(device_mac_hash)) AS device_mac_hash, is_fraud, coalesce(fraud_type, 'none') AS fraud_type
FROM {_P} p
WHERE "timestamp" IS NOT NULL AND amount_vnd > 0 AND trim(sender_cif) <> '' AND trim(receiver_cif) <> ''
  AND transaction_type IN ('P2P_TRANSFER', 'BILL_PAYMENT', 'QR_PAYMENT', 'LI_XI', 'E_COMMERCE')"""

MERGE_LEGACY_PAYMENTS_SQL = f"""
SELECT transaction_id, "timestamp", amount_vnd, sender_cif, receiver_cif,
  upper(trim(receiver_bank_code)) AS receiver_bank_code, transaction_type, is_biometric_verified,
  lower(trim(device_mac_hash)) AS device_mac_hash, is_fraud, coalesce(fraud_type, 'none') AS fraud_type,
  'current' AS source
FROM {_P} p
UNION ALL
SELECT transaction_id, "timestamp", amount_vnd, sender_cif, receiver_cif,
  upper(trim(receiver_bank_code)), transaction_type, is_biometric_verified, lower(trim(device_mac_hash)),
  is_fraud, CASE WHEN is_fraud = 1 THEN 'legacy_fraud' ELSE 'none' END, 'legacy'
FROM (SELECT DISTINCT * FROM legacy_payments) l"""

BACKFILL_FRAUD_TYPE_SQL = f"""
SELECT transaction_id, coalesce(fraud_type, 'none') AS fraud_type FROM {_P} p
UNION ALL
SELECT transaction_id, CASE WHEN is_fraud = 1 THEN 'legacy_fraud' ELSE 'none' END
FROM (SELECT DISTINCT * FROM legacy_payments) l"""
