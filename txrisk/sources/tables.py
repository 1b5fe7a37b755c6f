"""Scans of the payment tables with fixed schemas, and the table sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import schemas
from txrisk.functions.columns import bank_norm, device_norm

_SCHEMAS = {
    "payments": schemas.PAYMENTS,
    "legacy_payments": schemas.LEGACY_PAYMENTS,
    "payment_requests": schemas.PAYMENT_REQUESTS,
    "banks": schemas.BANKS,
    "tet_dates": schemas.TET_DATES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of ``data_dir`` with its fixed schema (Parquet)."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def table_state(spark: SparkSession, data_dir: str, name: str) -> tuple[tuple[str, int, int], ...]:
    """Name, size and time of each file of a table; another state means that the data may have changed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files))


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a transaction table in Parquet or headered CSV with the fixed payment schema."""
    if fmt == "csv":
        return (spark.read.schema(schemas.PAYMENTS).option("header", True)
                .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))
    return spark.read.schema(schemas.PAYMENTS).parquet(path)


def payment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments export with its copies, null typology read as 'none'."""
    return read_table(spark, data_dir, "payments").withColumn("fraud_type", F.coalesce(F.col("fraud_type"), F.lit("none")))


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments export, each transaction id once, null typology read as 'none'.

    Rows sharing a transaction id are identical copies, so keeping any one is exact.
    """
    return payment_records(spark, data_dir).dropDuplicates(["transaction_id"])


def legacy_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older export, each transaction id once (no typology column)."""
    return read_table(spark, data_dir, "legacy_payments").dropDuplicates(["transaction_id"])


def normalise_codes(df: DataFrame) -> DataFrame:
    """Bank codes trimmed and upper-cased, device hashes trimmed and lower-cased, nulls kept."""
    return df.withColumns({
        "receiver_bank_code": bank_norm("receiver_bank_code"),
        "device_mac_hash": device_norm("device_mac_hash"),
    })


def write_table(df: DataFrame, path: str, fmt: str = "parquet", columns: list[str] | None = None,
                partition_by: list[str] | None = None) -> None:
    """Overwriting sink with a fixed column order."""
    out = df.select(*(columns or df.columns))
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.option("compression", "zstd").parquet(path)
