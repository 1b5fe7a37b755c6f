"""Fixed schemas and names of the payment data model."""

from __future__ import annotations

from pyspark.sql import types as T

PAYMENT_COLUMNS = [
    "transaction_id", "timestamp", "amount_vnd", "sender_cif", "receiver_cif",
    "receiver_bank_code", "transaction_type", "is_biometric_verified", "device_mac_hash",
    "is_fraud", "fraud_type",
]

PAYMENTS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("amount_vnd", T.DoubleType()),
    T.StructField("sender_cif", T.StringType()),
    T.StructField("receiver_cif", T.StringType()),
    T.StructField("receiver_bank_code", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("is_biometric_verified", T.BooleanType()),
    T.StructField("device_mac_hash", T.StringType()),
    T.StructField("is_fraud", T.IntegerType()),
    T.StructField("fraud_type", T.StringType()),
])

LEGACY_PAYMENTS = T.StructType(PAYMENTS.fields[:10])

PAYMENT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

BANKS = T.StructType([
    T.StructField("bank_code", T.StringType()),
    T.StructField("bank_name", T.StringType()),
    T.StructField("kind", T.StringType()),
])

TET_DATES = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("tet_date", T.DateType()),
])

# Reference values of the domain.
# Receiving institutions: eight banks, then the three e-wallets.
BANK_CODES = ["VCB", "TCB", "BIDV", "VPB", "ACB", "MBB", "TPB", "STB", "MOMO", "ZALOPAY", "VNPAY"]
WALLET_CODES = ["MOMO", "ZALOPAY", "VNPAY"]
# Payment types accepted by the scoring service.
TRANSACTION_TYPES = ["P2P_TRANSFER", "BILL_PAYMENT", "QR_PAYMENT", "LI_XI", "E_COMMERCE"]
# Fraud typologies with a rule signature.
TYPOLOGIES = ["fake_shipper", "quishing", "biometric_evasion"]
# Lure amounts of QR-code phishing, in dong.
LURE_AMOUNTS = [199000, 299000, 499000, 999000, 1999000]

# Model input order: 4 raw, 14 velocity, 9 calendar and 5 graph features.
FEATURE_ORDER = [
    "amount_vnd", "receiver_bank_code", "transaction_type", "is_biometric_verified",
    "tx_count_1h", "tx_count_6h", "tx_count_24h", "tx_count_7d",
    "tx_sum_1h", "tx_sum_6h", "tx_sum_24h", "tx_sum_7d",
    "tx_avg_1h", "tx_avg_24h", "tx_max_24h", "amt_zscore_24h",
    "unique_receivers_24h", "unique_devices_24h",
    "hour", "day_of_week", "is_weekend", "is_night", "is_tet_period", "days_to_tet",
    "time_since_last_tx", "hour_sin", "hour_cos",
    "sender_out_degree", "receiver_in_degree", "sender_bank_diversity", "pair_tx_count",
    "is_repeat_pair",
]

# Features watched for drift in production.
MONITORED_FEATURES = [
    "amount_vnd", "tx_count_1h", "tx_count_24h", "tx_sum_24h", "amt_zscore_24h",
    "unique_receivers_24h", "unique_devices_24h", "hour", "is_night", "is_biometric_verified",
    "sender_out_degree", "pair_tx_count", "is_repeat_pair",
]

# Features left out of synthetic-row noise: two category codes and five flags.
NOISE_FREE_FEATURES = [
    "receiver_bank_code", "transaction_type", "is_biometric_verified", "is_weekend",
    "is_night", "is_tet_period", "is_repeat_pair",
]

FEATURE_TABLE_COLUMNS = PAYMENT_COLUMNS + [
    "tx_count_1h", "tx_count_6h", "tx_count_24h", "tx_count_7d",
    "tx_sum_1h", "tx_sum_6h", "tx_sum_24h", "tx_sum_7d",
    "tx_avg_1h", "tx_avg_24h", "tx_max_24h", "amt_zscore_24h",
    "unique_receivers_24h", "unique_devices_24h",
    "hour", "day_of_week", "is_weekend", "is_night", "is_tet_period", "days_to_tet",
    "time_since_last_tx", "hour_sin", "hour_cos",
    "sender_out_degree", "receiver_in_degree", "sender_bank_diversity", "pair_tx_count",
    "is_repeat_pair",
]
