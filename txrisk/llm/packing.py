"""Pack documents into training sequences, with lower bounds that certify the number of sequences.

Pieces are dealt to groups and packed best-fit decreasing. Dual-feasible functions give each group a
number of sequences that no packing can beat. A group that meets its bound is done; the others pass the
documents of their emptiest sequences on, pool them with their neighbours', and pack those anew.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.arrays import blocks
from txrisk.llm.encoder import chunk_encoder, vocabulary_path
from txrisk.llm.frames import map_batches, read_documents, row_count_partitions, stored


def token_pieces(docs: DataFrame, vocabulary: str, size: int, end_id: int = 2) -> DataFrame:
    """Each document's ids, ``end_id`` last, in pieces of at most ``size``; of a longer one, only the first is shorter."""

    def work(batch: pa.RecordBatch):
        texts, ids = batch.column("text").to_pylist(), batch.column("doc_id")
        for first, held in blocks(texts):
            tokens, bounds = chunk_encoder(vocabulary).encode([t or "" for t in texts[first:first + len(held)]])
            tokens = np.insert(tokens, bounds[1:], end_id).astype("<u4")
            sizes = np.diff(bounds) + 1
            counts = -(-sizes // size)
            row = np.repeat(np.arange(len(held)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            head = (sizes - (counts - 1) * size)[row]
            start = np.where(piece == 0, 0, head + (piece - 1) * size)
            length = np.where(piece == 0, head, size)
            at = (np.cumsum(sizes) - sizes)[row] + start
            yield {"doc_id": ids.take(pa.array(first + row)),
                   "piece": piece, "start": start, "length": length,
                   "ids_crc32": [zlib.crc32(tokens[a:a + n]) for a, n in zip(at, length, strict=True)]}

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), work,
                       "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def fewest_bins(counts: np.ndarray, size: int) -> int:
    """A number of bins of ``size`` that no packing can beat, for ``counts[n]`` items of each length n.

    The largest bound over two families of dual-feasible functions: one rounds long items up and short
    ones off, the other rounds items to multiples of a fraction of the bin.
    """
    lengths = np.arange(len(counts))
    best = -(-int(counts @ lengths) // size)
    for cut in range(1, size // 2 + 1):
        worth = np.where(lengths > size - cut, size, np.where(lengths < cut, 0, lengths))
        best = max(best, -(-int(counts @ worth) // size))
    for k in range(1, 21):
        share = (k + 1) * lengths
        worth = np.where(share % size == 0, lengths * k, share // size * size)
        best = max(best, -(-int(counts @ worth) // (size * k)))
    return best


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each item's bin and offset, and the free space of each bin."""
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    room: list[list[int]] = [[] for _ in range(size + 1)]  # open bins by free space
    free, usable = [], 0  # bit n of usable: a bin with n free places
    for item in np.argsort(-lengths, kind="stable"):
        length = int(lengths[item])
        fitting = usable >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = room[space].pop()
            if not room[space]:
                usable ^= 1 << space
        else:
            space, chosen = size, len(free)
            free.append(size)
        bins[item], offsets[item] = chosen, size - space
        free[chosen] = space - length
        if not room[space - length]:
            usable |= 1 << (space - length)
        room[space - length].append(chosen)
    return bins, offsets, np.array(free, dtype=np.int64)


def pack_pieces(pieces: DataFrame, size: int, per_group: int = 1 << 15, pooled: int = 8) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (columns length and row, a unique long; lengths from 1 to ``size``).

    Groups hold about ``per_group`` pieces, so a task's memory does not grow with the table; each round pools
    the leftovers of ``pooled`` groups, until one group is left or all meet their bounds.
    """
    short = pieces.where(F.col("length") < size).select("row", "length")
    groups = row_count_partitions(short.count(), per_group)
    schema = "row bigint, length bigint, sequence_id bigint, offset bigint, pool bigint, open boolean"

    def pack(turn: int):
        def work(pdf: pd.DataFrame) -> pd.DataFrame:
            lengths = pdf["length"].to_numpy()
            bins, offsets, free = best_fit(lengths, size)
            if turn and len(free) >= pdf["sequence_id"].nunique():  # nothing gained: the earlier packing stands
                return pdf.assign(open=False)[_PACKED]
            gap = len(free) - fewest_bins(np.bincount(lengths, minlength=size + 1), size)
            loose = np.zeros(len(free), dtype=bool)
            if gap:
                order = np.argsort(-free, kind="stable")
                enough = np.searchsorted(np.cumsum(free[order]), (gap + 1) * size) + 1
                loose[order[:enough]] = True
            pool = int(pdf["pool"].iloc[0])
            return pd.DataFrame({"row": pdf["row"], "length": lengths, "offset": offsets, "pool": pool,
                                 "sequence_id": (turn << 56) + (pool << 24) + bins, "open": loose[bins]})[_PACKED]
        return work

    packed = short.withColumns({"pool": F.pmod(F.xxhash64("row"), F.lit(groups)), "sequence_id": F.lit(0).cast("bigint"),
                                "offset": F.lit(0).cast("bigint"), "open": F.lit(True)})
    done, turn = [], 0
    while True:
        packed = stored(packed.groupBy("pool").applyInPandas(pack(turn), schema), "packed")
        if groups == 1:
            done.append(packed)
            break
        done.append(packed.where(~F.col("open")))
        groups, turn = row_count_partitions(groups, pooled), turn + 1
        packed = packed.where("open").withColumn("pool", F.pmod("pool", F.lit(groups)))
    placed = done[0]
    for more in done[1:]:
        placed = placed.unionByName(more)
    full = pieces.where(F.col("length") == size).withColumns(
        {"sequence_id": -F.col("row") - 1, "offset": F.lit(0).cast("bigint")})
    return pieces.join(placed.select("row", "sequence_id", "offset"), "row").unionByName(full)


_PACKED = ["row", "length", "sequence_id", "offset", "pool", "open"]


def pack_corpus(docs: DataFrame, vocabulary: str, size: int = 1024) -> DataFrame:
    """Pack all documents into as few sequences of at most ``size`` tokens as the method finds.

    One row per piece: doc_id, piece, start (the document's ids before it), length, ids_crc32, sequence_id
    and offset (its place there, without gaps). Null texts hold the end id alone; repeated rows are packed
    as often as they occur; other columns are ignored.
    """
    pieces = stored(token_pieces(docs, vocabulary, size).withColumn("row", F.monotonically_increasing_id()), "pieces")
    return pack_pieces(pieces, size).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens from every document."""
    return pack_corpus(read_documents(spark, data_dir), vocabulary_path("byte_bpe_50k.json"))
