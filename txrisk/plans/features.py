"""Batch feature jobs over the payments table.

Every job reads the payments export with its fixed schema, keeps each transaction id once and
reads a null typology as 'none'. The rolling-window jobs share one definition of the frame:
the sender's payments timed in ``[t - w, t]``, all same-time payments included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import schemas
from txrisk.operators import calendar, features, graph, rules, velocity
from txrisk.sources import tables


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.payments(spark, data_dir)


_STORED: dict[tuple, str] = {}
_DEDUPED: dict[tuple, str] = {}


def data_version(spark: SparkSession, data_dir: str) -> tuple:
    """Tells apart applications, data folders, and states of the payments in them, for tables that later jobs use again."""
    return spark.sparkContext.applicationId, data_dir, tables.table_state(spark, data_dir, "payments")


def deduplicated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments with each id once, written once per application under the shared folder.

    Jobs with several branches over the payments (the feature tables) read this table, so the
    deduplicating shuffle runs once instead of once per branch.
    """
    from txrisk.session import output_path
    key = data_version(spark, data_dir)
    if key not in _DEDUPED:
        path = output_path(spark, "payments_once")
        tables.write_table(_payments(spark, data_dir), path)
        _DEDUPED[key] = path
    return spark.read.parquet(_DEDUPED[key])


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 39-column feature table of the payments in ``data_dir`` (lazy, not written)."""
    from txrisk.session import output_path

    def keep(busy: DataFrame) -> DataFrame:
        path = output_path(spark, "busy_payments")
        tables.write_table(busy, path)
        return spark.read.schema(busy.schema).parquet(path)

    return features.batch_features(tables.payment_records(spark, data_dir), keep)


def stored_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table written once per application under the shared folder, read back.

    Jobs that use the feature table several times (drift, training, scoring) start from the
    stored table, which keeps their plans small and their lineage short.
    """
    from txrisk.session import output_path
    key = data_version(spark, data_dir)
    if key not in _STORED:
        path = output_path(spark, "feature_table")
        tables.write_table(feature_rows(spark, data_dir), path, columns=schemas.FEATURE_TABLE_COLUMNS)
        _STORED[key] = path
    return spark.read.parquet(_STORED[key])


def batch_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 39-column feature table, write it in fixed column order with a null report
    alongside, and return the written table.

    Both outputs go to a fresh folder under the session's shared folder; the returned
    DataFrame reads the written Parquet, so later work starts from the stored table.
    """
    from txrisk.session import output_path
    out = output_path(spark, "batch_feature_table")
    rows = feature_rows(spark, data_dir)
    tables.write_table(rows, f"{out}/features", columns=schemas.FEATURE_TABLE_COLUMNS)
    _STORED.setdefault(data_version(spark, data_dir), f"{out}/features")
    stored = spark.read.parquet(f"{out}/features")
    nulls = stored.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in stored.columns])
    tables.write_table(nulls, f"{out}/null_counts", fmt="json")
    return stored


def rolling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per sender over the last hour, six hours, day and week up to each payment."""
    d = velocity.rolling_velocity(velocity.with_epoch(_payments(spark, data_dir)))
    return d.select("transaction_id", "tx_count_1h", "tx_count_6h", "tx_count_24h", "tx_count_7d")


def rolling_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount each sender paid over the last hour, six hours, day and week."""
    d = velocity.rolling_velocity(velocity.with_epoch(_payments(spark, data_dir)))
    return d.select("transaction_id", "tx_sum_1h", "tx_sum_6h", "tx_sum_24h", "tx_sum_7d")


def rolling_avgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount each sender paid over the last hour and the last day."""
    d = velocity.rolling_velocity(velocity.with_epoch(_payments(spark, data_dir)),
                                  windows={"1h": velocity.WINDOWS["1h"],
                                           "24h": velocity.WINDOWS["24h"]})
    return d.select("transaction_id", "tx_avg_1h", "tx_avg_24h")


def rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest amount each sender paid in the day up to each payment."""
    d = velocity.rolling_velocity(velocity.with_epoch(_payments(spark, data_dir)),
                                  windows={"24h": velocity.WINDOWS["24h"]})
    return d.select("transaction_id", "tx_max_24h")


def rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard score of each amount against the sender's last day of payments."""
    d = velocity.rolling_velocity(velocity.with_epoch(_payments(spark, data_dir)),
                                  windows={"24h": velocity.WINDOWS["24h"]})
    return d.select("transaction_id", "amt_zscore_24h")


def rolling_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct receivers and devices (case ignored) each sender used in the last day."""
    return velocity.recent_activity(velocity.with_epoch(_payments(spark, data_dir))).drop("time_since_last_tx")


def time_since_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the sender's previous payment in (time, id) order; 0 for the first."""
    d = velocity.seconds_since_previous(velocity.with_epoch(_payments(spark, data_dir)))
    return d.select("transaction_id", "time_since_last_tx")


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday (Monday 0) and weekend flag of each payment."""
    d = calendar.calendar_parts(_payments(spark, data_dir))
    return d.select("transaction_id", "hour", "day_of_week", "is_weekend")


def night_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night flags under the batch (0-6) and the live (22-5) definitions."""
    d = _payments(spark, data_dir)
    h = F.hour("timestamp")
    return d.select("transaction_id",
                    calendar.night_flag(h, calendar.BATCH_NIGHT_HOURS).alias("is_night_batch"),
                    calendar.night_flag(h, calendar.ONLINE_NIGHT_HOURS).alias("is_night_online"))


def tet_period_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 inside the batch holiday window [2026-02-14, 2026-02-22 00:00:00], else 0."""
    d = _payments(spark, data_dir)
    return d.select("transaction_id", calendar.holiday_period("timestamp").alias("is_tet_period"))


def days_to_tet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed days to the start of the holiday window, half to even at 2 decimals."""
    d = _payments(spark, data_dir)
    return d.select("transaction_id", calendar.days_to_holiday("timestamp").alias("days_to_tet"))


def hour_cyclic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine of the hour, rounded to 6 decimals and unrounded."""
    d = _payments(spark, data_dir)
    h = F.hour("timestamp")
    s6, c6 = calendar.cyclical_hour(h, 6)
    s, c = calendar.cyclical_hour(h, None)
    return d.select("transaction_id", s6.alias("hour_sin"), c6.alias("hour_cos"),
                    s.alias("hour_sin_raw"), c.alias("hour_cos_raw"))


def nearest_tet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days to the nearest lunar new year day of the calendar table, and a week flag."""
    dates = calendar.holiday_dates(tables.read_table(spark, data_dir, "tet_dates"))
    days, flag = calendar.nearest_holiday("timestamp", dates)
    return _payments(spark, data_dir).select("transaction_id", days.alias("days_to_tet"),
                                             flag.alias("is_tet_period"))


def sender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: distinct receivers, distinct receiving banks and payments."""
    return graph.sender_profile(_payments(spark, data_dir))


def receiver_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receiver: distinct senders and payments received."""
    return graph.receiver_in_degree(_payments(spark, data_dir))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per directed pair: payments, repeat flag and total amount."""
    return graph.pair_counts(_payments(spark, data_dir)).select(
        "sender_cif", "receiver_cif", "pair_tx_count", "is_repeat_pair", "total_amount")


def graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table graph statistics attached to every payment."""
    d = graph.graph_features(_payments(spark, data_dir))
    return d.select("transaction_id", "sender_out_degree", "receiver_in_degree",
                    "sender_bank_diversity", "pair_tx_count", "is_repeat_pair")


def biometric_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts above 10,000,000 need a biometric check; flag those made without one."""
    return rules.biometric_flag(_payments(spark, data_dir)).select(
        "transaction_id", "requires_biometric", "unverified_large")


def label_typologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first typology rule each payment matches, or 'none'."""
    return rules.label_typologies(_payments(spark, data_dir)).select("transaction_id", "rule_type")


def drift_baseline_sample(spark: SparkSession, data_dir: str, n: int = 10_000) -> DataFrame:
    """The earliest ``n`` feature rows by (timestamp, id) with the 13 monitored features."""
    rows = feature_rows(spark, data_dir)
    cols = [F.col(c).cast("int").alias(c) if c == "is_biometric_verified" else F.col(c)
            for c in schemas.MONITORED_FEATURES]
    return rows.orderBy("timestamp", "transaction_id").limit(n).select("transaction_id", *cols)


_FRAME = "PARTITION BY sender_cif ORDER BY \"timestamp\" RANGE BETWEEN INTERVAL {} PRECEDING AND CURRENT ROW"

VELOCITY_AND_CALENDAR_SQL = f"""
WITH p AS (
  SELECT DISTINCT transaction_id, "timestamp", amount_vnd, sender_cif, receiver_cif,
         receiver_bank_code, transaction_type, is_biometric_verified, device_mac_hash, is_fraud,
         coalesce(fraud_type, 'none') AS fraud_type
  FROM payments
),
v AS (
  SELECT *,
    count(*) OVER w1 AS tx_count_1h, count(*) OVER w6 AS tx_count_6h,
    count(*) OVER w24 AS tx_count_24h, count(*) OVER w7 AS tx_count_7d,
    sum(amount_vnd) OVER w1 AS tx_sum_1h, sum(amount_vnd) OVER w6 AS tx_sum_6h,
    sum(amount_vnd) OVER w24 AS tx_sum_24h, sum(amount_vnd) OVER w7 AS tx_sum_7d,
    avg(amount_vnd) OVER w1 AS tx_avg_1h, avg(amount_vnd) OVER w24 AS tx_avg_24h,
    max(amount_vnd) OVER w24 AS tx_max_24h,
    avg(amount_vnd) OVER w24 AS m24, stddev_pop(amount_vnd) OVER w24 AS s24,
    count(DISTINCT receiver_cif) OVER w24 AS unique_receivers_24h,
    count(DISTINCT lower(trim(device_mac_hash))) OVER w24 AS unique_devices_24h,
    lag("timestamp") OVER (PARTITION BY sender_cif ORDER BY "timestamp", transaction_id) AS prev_ts
  FROM p
  WINDOW w1 AS ({_FRAME.format("1 HOUR")}), w6 AS ({_FRAME.format("6 HOUR")}),
         w24 AS ({_FRAME.format("24 HOUR")}), w7 AS ({_FRAME.format("7 DAY")})
)
SELECT v.transaction_id, v."timestamp", v.amount_vnd, v.sender_cif, v.receiver_cif,
  v.receiver_bank_code, v.transaction_type, v.is_biometric_verified, v.device_mac_hash,
  v.is_fraud, v.fraud_type,
  tx_count_1h, tx_count_6h, tx_count_24h, tx_count_7d,
  tx_sum_1h, tx_sum_6h, tx_sum_24h, tx_sum_7d, tx_avg_1h, tx_avg_24h, tx_max_24h,
  CASE WHEN s24 > 0 THEN (amount_vnd - m24) / s24 ELSE 0.0 END AS amt_zscore_24h,
  unique_receivers_24h, unique_devices_24h,
  CAST(hour(v."timestamp") AS INTEGER) AS hour,
  CAST(isodow(v."timestamp") - 1 AS INTEGER) AS day_of_week,
  CAST(isodow(v."timestamp") >= 6 AS INTEGER) AS is_weekend,
  CAST(hour(v."timestamp") <= 6 AS INTEGER) AS is_night,
  CAST(v."timestamp" BETWEEN TIMESTAMP '2026-02-14 00:00:00' AND TIMESTAMP '2026-02-22 00:00:00' AS INTEGER)
    AS is_tet_period,
  round_even((epoch(TIMESTAMP '2026-02-14 00:00:00') - epoch(v."timestamp")) / 864.0, 0) / 100.0 + 0.0
    AS days_to_tet,
  coalesce(epoch(v."timestamp") - epoch(prev_ts), 0.0) AS time_since_last_tx,
  round_even(sin(2 * pi() * hour(v."timestamp") / 24.0) * 1e6, 0) / 1e6 + 0.0 AS hour_sin,
  round_even(cos(2 * pi() * hour(v."timestamp") / 24.0) * 1e6, 0) / 1e6 + 0.0 AS hour_cos
FROM v
"""


def _project(sql: str, cols: list[str]) -> str:
    return f"SELECT {', '.join(cols)} FROM ({sql})"


ROLLING_COUNTS_SQL = _project(VELOCITY_AND_CALENDAR_SQL, ["transaction_id", "tx_count_1h", "tx_count_6h",
                                                        "tx_count_24h", "tx_count_7d"])
ROLLING_SUMS_SQL = _project(VELOCITY_AND_CALENDAR_SQL, ["transaction_id", "tx_sum_1h", "tx_sum_6h",
                                                      "tx_sum_24h", "tx_sum_7d"])
ROLLING_AVGS_SQL = _project(VELOCITY_AND_CALENDAR_SQL, ["transaction_id", "tx_avg_1h", "tx_avg_24h"])
ROLLING_MAX_SQL = _project(VELOCITY_AND_CALENDAR_SQL, ["transaction_id", "tx_max_24h"])
ROLLING_ZSCORE_SQL = _project(VELOCITY_AND_CALENDAR_SQL, ["transaction_id", "amt_zscore_24h"])
ROLLING_DISTINCT_SQL = _project(VELOCITY_AND_CALENDAR_SQL, ["transaction_id", "unique_receivers_24h",
                                                          "unique_devices_24h"])
TIME_SINCE_LAST_SQL = _project(VELOCITY_AND_CALENDAR_SQL, ["transaction_id", "time_since_last_tx"])
CALENDAR_PARTS_SQL = _project(VELOCITY_AND_CALENDAR_SQL, ["transaction_id", "hour", "day_of_week",
                                                        "is_weekend"])
TET_PERIOD_FLAG_SQL = _project(VELOCITY_AND_CALENDAR_SQL, ["transaction_id", "is_tet_period"])
DAYS_TO_TET_SQL = _project(VELOCITY_AND_CALENDAR_SQL, ["transaction_id", "days_to_tet"])
NIGHT_FLAG_SQL = """
SELECT DISTINCT transaction_id,
  CAST(hour("timestamp") BETWEEN 0 AND 6 AS INTEGER) AS is_night_batch,
  CAST(hour("timestamp") IN (22, 23, 0, 1, 2, 3, 4, 5) AS INTEGER) AS is_night_online
FROM payments
"""

HOUR_CYCLIC_SQL = """
SELECT DISTINCT transaction_id,
  round_even(sin(2 * pi() * hour("timestamp") / 24.0) * 1e6, 0) / 1e6 + 0.0 AS hour_sin,
  round_even(cos(2 * pi() * hour("timestamp") / 24.0) * 1e6, 0) / 1e6 + 0.0 AS hour_cos,
  sin(2 * pi() * hour("timestamp") / 24.0) AS hour_sin_raw,
  cos(2 * pi() * hour("timestamp") / 24.0) AS hour_cos_raw
FROM payments
"""

NEAREST_TET_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, "timestamp" FROM payments),
d AS (
  SELECT transaction_id,
         min(abs(floor((epoch(p."timestamp") - epoch(CAST(t.tet_date AS TIMESTAMP))) / 86400.0))) AS days
  FROM p, tet_dates t GROUP BY transaction_id
)
SELECT transaction_id, CAST(days AS INTEGER) AS days_to_tet, CAST(days <= 7 AS INTEGER) AS is_tet_period
FROM d
"""

SENDER_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT sender_cif, count(DISTINCT receiver_cif) AS sender_out_degree,
       count(DISTINCT upper(trim(receiver_bank_code))) AS sender_bank_diversity,
       count(*) AS payments
FROM p GROUP BY sender_cif
"""

RECEIVER_IN_DEGREE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT receiver_cif, count(DISTINCT sender_cif) AS receiver_in_degree, count(*) AS payments
FROM p GROUP BY receiver_cif
"""

PAIR_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT sender_cif, receiver_cif, count(*) AS pair_tx_count,
       CAST(count(*) > 1 AS INTEGER) AS is_repeat_pair, sum(amount_vnd) AS total_amount
FROM p GROUP BY sender_cif, receiver_cif
"""

BIOMETRIC_FLAG_SQL = """
SELECT DISTINCT transaction_id, amount_vnd > 10000000 AS requires_biometric,
       amount_vnd > 10000000 AND NOT is_biometric_verified AS unverified_large
FROM payments
"""

LABEL_TYPOLOGIES_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, "timestamp", amount_vnd, transaction_type FROM payments)
SELECT transaction_id,
  CASE
    WHEN transaction_type = 'P2P_TRANSFER' AND hour("timestamp") BETWEEN 0 AND 5
         AND amount_vnd BETWEEN 30000 AND 50000 THEN 'fake_shipper'
    WHEN transaction_type = 'QR_PAYMENT' AND hour("timestamp") BETWEEN 0 AND 6
         AND amount_vnd IN (199000, 299000, 499000, 999000, 1999000) THEN 'quishing'
    WHEN amount_vnd BETWEEN 9000000 AND 9999999
         AND (CAST(('0x' || substr(md5('evasion:' || transaction_id), 1, 8)) AS BIGINT) + 0.5)
             / 4294967296.0 < 0.15 THEN 'biometric_evasion'
    ELSE 'none'
  END AS rule_type
FROM p
"""
