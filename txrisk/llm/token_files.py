"""Token ids of a corpus as compact binary blocks, in ascending document order.

Layout. A corpus is a Parquet folder, which any store takes and Spark commits whole. Each row is a
segment of whole documents: its part (parts ascend with doc_id), the ids before it in that part, the
documents' ids and token counts, and a payload of patched frame-of-reference blocks, little-endian:

    ids u32, blocks u32
    per block: minimum u32, start u32 (of its words in the body), exceptions u32 (before it), width u32
    body u32...         values less the minimum, packed ``width`` bits wide, 1024 to a block
    exceptions u32 x 2  (place in the segment, bits above the width), in order of place

The width of a block fits all but the share ``outliers`` of its values; those lose their high bits to
the exception list. Block starts are indexed, so a reader can decode any block alone.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.arrays import blocks
from txrisk.llm.encoder import chunk_encoder, vocabulary_path
from txrisk.llm.frames import map_batches, read_documents
from txrisk.session import output_path

BLOCK = 1024
_LANES = 32


def pack_ids(ids: np.ndarray, outliers: float = 0.05) -> bytes:
    """Encode unsigned 32-bit ids as one segment payload."""
    count = -(-len(ids) // BLOCK)
    values = np.zeros(count * BLOCK, dtype=np.uint32)
    values[:len(ids)] = ids
    if len(ids):
        values[len(ids):] = ids[-1]
    values = values.reshape(count, BLOCK)
    least = values.min(axis=1) if count else np.empty(0, dtype=np.uint32)
    values = values - least[:, None]
    rank = min(BLOCK - 1, int(BLOCK * (1 - outliers)))
    fits = np.partition(values, rank, axis=1)[:, rank] if count else least
    widths = np.frexp(fits.astype(np.float64))[1].astype(np.uint32)
    starts = (np.cumsum(widths) - widths).astype(np.int64) * (BLOCK // _LANES)
    body = np.zeros(int(widths.sum()) * (BLOCK // _LANES), dtype=np.uint32)
    high = (values.astype(np.uint64) >> widths[:, None].astype(np.uint64)).astype(np.uint32)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        low = (values[rows] & np.uint32((1 << int(width)) - 1)).reshape(len(rows), _LANES, -1)
        words = np.zeros((len(rows), int(width), low.shape[2]), dtype=np.uint32)
        for lane in range(_LANES):
            word, shift = divmod(lane * int(width), 32)
            words[:, word] |= low[:, lane] << np.uint32(shift)
            if shift + width > 32:
                words[:, word + 1] |= low[:, lane] >> np.uint32(32 - shift)
        body[starts[rows][:, None] + np.arange(words[0].size)] = words.reshape(len(rows), -1)
    place = np.flatnonzero(high)
    before = np.searchsorted(place, np.arange(count) * BLOCK)
    head = np.column_stack([least, starts, before, widths]).astype("<u4")
    extra = np.column_stack([place, high.ravel()[place]]).astype("<u4")
    return np.array([len(ids), count], dtype="<u4").tobytes() + head.tobytes() + body.astype("<u4").tobytes() \
        + extra.tobytes()


def unpack_ids(payload: bytes) -> np.ndarray:
    """The ids of one segment payload."""
    data = np.frombuffer(payload, dtype="<u4")
    size, count = int(data[0]), int(data[1])
    head = data[2:2 + 4 * count].reshape(count, 4)
    least, starts, widths = head[:, 0], head[:, 1].astype(np.int64), head[:, 3]
    body = data[2 + 4 * count:]
    values = np.zeros((count, BLOCK), dtype=np.uint32)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        words = body[starts[rows][:, None] + np.arange(int(width) * (BLOCK // _LANES))]
        words = words.reshape(len(rows), int(width), -1)
        mask, low = np.uint32((1 << int(width)) - 1), np.empty((len(rows), _LANES, words.shape[2]), dtype=np.uint32)
        for lane in range(_LANES):
            word, shift = divmod(lane * int(width), 32)
            part = words[:, word] >> np.uint32(shift)
            if shift + width > 32:
                part = part | (words[:, word + 1] << np.uint32(32 - shift))
            low[:, lane] = part & mask
        values[rows] = low.reshape(len(rows), -1)
    extra = body[int(widths.sum()) * (BLOCK // _LANES):].reshape(-1, 2)
    place = extra[:, 0].astype(np.int64)
    values.ravel()[place] |= extra[:, 1] << widths[place // BLOCK]
    return (values + least[:, None]).ravel()[:size]


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 2) -> None:
    """Encode every text, append ``end_id`` to each, and write the ids to ``path`` in ascending doc_id order.

    Null texts hold the end id alone. Rows of equal doc_id stand side by side; null ids come first.
    """

    written = 0  # by this task, which has its own copy

    def work(batch: pa.RecordBatch):
        nonlocal written
        part = TaskContext.get().partitionId()
        texts, ids = batch.column("text").to_pylist(), batch.column("doc_id")
        for first, held in blocks(texts):
            tokens, bounds = chunk_encoder(vocabulary).encode([t or "" for t in texts[first:first + len(held)]])
            tokens = np.insert(tokens, bounds[1:], end_id)
            yield {"part": [part], "before": [written], "size": [len(tokens)], "doc_ids": [ids.slice(first, len(held)).to_pylist()],
                   "n_tokens": [(np.diff(bounds) + 1).tolist()], "payload": [pack_ids(tokens)]}
            written += len(tokens)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    segments = map_batches(ordered, work, "part int, before bigint, size bigint, doc_ids array<bigint>, n_tokens array<bigint>, payload binary")
    segments.write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Segments of written token files with ``start``, the ids of all documents before each segment.

    Sizes are summed over the parts, of which there are as many as writing tasks; the segments stay where they are.
    """
    segments = spark.read.parquet(path)
    over = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("size").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(over), F.lit(0)).alias("part_start"))
    return segments.join(F.broadcast(parts), "part").withColumn("start", F.col("part_start") + F.col("before")).drop("part_start")


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode written token files: per document its start, token count and the CRC-32 of its ids."""

    def work(batch: pa.RecordBatch):
        for row in batch.to_pylist():
            ids = unpack_ids(row["payload"]).astype("<u4")
            ends = np.cumsum(row["n_tokens"])
            starts = ends - row["n_tokens"]
            yield {"doc_id": row["doc_ids"], "start": row["start"] + starts, "n_tokens": row["n_tokens"],
                   "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]}

    return map_batches(read_token_files(spark, path).select("doc_ids", "n_tokens", "payload", "start"), work,
                       "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def export_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files for a training loader, and read them back as an index."""
    path = output_path(spark, "token_files")
    write_token_files(read_documents(spark, data_dir), path, vocabulary_path("byte_bpe_50k.json"))
    return token_file_index(spark, path)
