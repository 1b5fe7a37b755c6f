"""Shared DataFrame helpers of the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.session import output_path, ship_package


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


#: The folders that :func:`stored` has made in this run, in order.
_MADE: list[str] = []


@contextmanager
def only_result_stays(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that the steps inside have stored, except for the last one, their result."""
    first = len(_MADE)
    yield
    for made in _MADE[first:-1]:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    del _MADE[first:-1]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    Later steps start from these files, so a lost executor costs no repeated work.
    """
    path = output_path(df.sparkSession, name)
    _MADE.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], Iterator[dict]], schema: str | StructType) -> DataFrame:
    """Run ``work`` on each Arrow batch of ``df``; it yields tables as dicts of columns."""
    ship_package(df.sparkSession)
    empty = df.sparkSession.createDataFrame([], schema)
    names = [(f.name, _ARROW.get(f.dataType.simpleString())) for f in empty.schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in work(batch):
                yield pa.record_batch([_array(columns[n], t) for n, t in names], names=[n for n, _ in names])

    return df.mapInArrow(run, schema)


_ARROW = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
    "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()), "array<float>": pa.list_(pa.float32()),
}


def _array(values: object, kind: pa.DataType) -> pa.Array:
    if isinstance(values, (pa.Array, pa.ChunkedArray)):
        return values
    return pa.array(values, type=kind)


def hashed_sample(rows: DataFrame, key: str, count: int, most: int) -> DataFrame:
    """About ``most`` of ``count`` rows, all if there are fewer: those whose ``key`` hashes low, the same ones each time."""
    space = 1 << 40
    return rows if count <= most else rows.where(F.pmod(F.xxhash64(F.col(key), F.lit(40)), F.lit(space)) < most * space // count)


def row_count_partitions(rows: int, per_partition: int) -> int:
    """Partitions for ``rows`` rows at about ``per_partition`` rows each."""
    return max(1, -(-rows // per_partition))
