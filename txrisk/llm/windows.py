"""Windows of equal content across a corpus, found without comparing documents pair by pair.

Consecutive windows that share their smallest gram form a run, and equal windows always lie in runs of the
same gram. Runs whose gram occurs once are unique and end there. Runs with equal content are settled by
counting alone. Only the distinct runs that share a gram but not their content (the edges of repeated
passages) have their windows compared, in buckets of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.arrays import blocks, gram_hashes, minimiser_runs, tiles
from txrisk.llm.frames import map_batches, row_count_partitions, stored

#: Stands for a missing doc_id, which is smaller than none.
LAST = (1 << 63) - 1


@dataclass(frozen=True)
class WindowRule:
    """What a window is, and which of its occurrences count as repeats.

    ``units`` gives the hashes of a block of texts joined, and the bounds of each text; ``cut`` the content of
    runs (first window, last window) of one text. ``match`` takes gram hashes and the places where windows start
    and returns a hash per window, equal for equal windows alone; windows not in its last argument may be
    left out as soon as they are known to differ from all others. With ``later`` only occurrences in documents after the first count, else all do.
    """

    length: int
    gram: int
    later: bool
    units: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    cut: Callable[[bytes, np.ndarray, np.ndarray], list[bytes]]
    match: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def keyed(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id, text and ``more`` with ``rank`` (doc_id, missing ones last) and ``key``, which tells texts of one id apart."""
    return docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(LAST)).alias("rank"),
                       F.xxhash64("doc_id", "text").alias("key"), *more)


def find_runs(docs: DataFrame, rule: WindowRule) -> DataFrame:
    """All runs of all texts: key, rank, first and last window, gram and content hash."""

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = batch.column("text").to_pylist()
        keys, ranks = batch.column("key").to_numpy(), batch.column("rank").to_numpy()
        for row, held in blocks(texts):
            units, bounds = rule.units(held)
            for tile in tiles(np.diff(bounds).tolist(), rule.length):
                text, begin, end = np.array(tile).T
                joined = np.concatenate([units[bounds[t] + a:bounds[t] + b] for t, a, b in tile])
                of, first, last, gram, content = minimiser_runs(
                    joined, np.concatenate(([0], np.cumsum(end - begin))), rule.length, rule.gram)
                at = row + text[of]
                yield {"key": keys[at], "rank": ranks[at], "first": (first + begin[of]).astype(np.int32),
                       "last": (last + begin[of]).astype(np.int32), "gram": gram.view(np.int64),
                       "content": content.view(np.int64)}

    return map_batches(docs.select("text", "key", "rank"), work,
                       "key bigint, rank bigint, first int, last int, gram bigint, content bigint")


def repeated_windows(docs: DataFrame, rule: WindowRule, per_bucket: int = 10_000) -> DataFrame:
    """Stretches of repeated windows (key, rank, first, last) of :func:`keyed` documents.

    ``per_bucket`` bounds the runs compared in one task. A gram with more runs than that is dealt over several
    buckets, and what they leave open is counted window by window.
    """
    runs = stored(find_runs(docs, rule), "runs")
    # totals are written before they are joined, so that Spark can split a gram or content that many runs share
    grams = stored(runs.groupBy("gram").agg(
        F.count("*").alias("n"), F.min("rank").alias("lowest"), F.min("content").alias("a"),
        F.max("content").alias("b")).where("n > 1"), "grams")
    shared = stored(runs.join(grams, "gram"), "shared_runs")
    settled = shared.where("a = b" + (" AND rank > lowest" if rule.later else ""))

    edges = shared.where("a <> b").select(*runs.columns)
    contents = stored(edges.groupBy("gram", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("rank", "key", "first")).alias("least")), "contents")
    parts = contents.groupBy("gram").agg(F.ceil(F.count("*") / per_bucket).cast("int").alias("parts"))
    contents = stored(contents.join(stored(parts, "parts"), "gram"), "dealt_contents")
    edges = stored(edges.join(contents, ["gram", "content"]), "edge_runs")
    copied = edges.where("rank > least.rank" if rule.later else "copies > 1")
    open_runs = edges.where("rank = least.rank" if rule.later else
                            "rank = least.rank AND key = least.key AND first = least.first")
    hits = [settled, copied]

    wanted = open_runs.groupBy("key", "rank").agg(  # a set, since repeated rows bring the same runs
        F.sort_array(F.collect_set(F.struct("first", "last", "gram", "content", "copies", "parts"))).alias("runs"))

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        for text, key, rank, found in zip(*(batch.column(c).to_pylist() for c in ("text", "key", "rank", "runs")),
                                          strict=True):
            columns = {c: [r[c] for r in found] for c in found[0]}
            yield columns | {"key": [key] * len(found), "rank": [rank] * len(found),
                             "packed": rule.cut(text.encode(), np.array(columns["first"]), np.array(columns["last"]))}

    packed = map_batches(
        docs.join(wanted.hint("shuffle_hash"), ["key", "rank"]).select("text", "key", "rank", "runs"), cut,
        """key bigint, rank bigint, first int, last int, gram bigint, content bigint, copies bigint, parts int,
        packed binary""")
    buckets = row_count_partitions(open_runs.count(), per_bucket)
    bucket = F.pmod(F.xxhash64("gram", F.pmod("content", "parts")), F.lit(buckets))
    compared = stored(packed.withColumn("bucket", bucket).groupBy("bucket").applyInPandas(
        lambda pdf: _compare(pdf, rule), _COMPARED), "compared")
    hits.append(compared.where("window IS NULL"))

    pending = compared.where("window IS NOT NULL")
    found = pending.groupBy("gram", "window").agg(F.sum("copies").alias("total"), F.min("rank").alias("lowest"))
    hits.append(pending.join(found, ["gram", "window"]).where(
        "rank > lowest" if rule.later else "copies = 1 AND total > 1"))
    out = hits[0].select("key", "rank", "first", "last")
    for more in hits[1:]:
        out = out.unionByName(more.select("key", "rank", "first", "last"))
    return out


_COMPARED = "key bigint, rank bigint, first int, last int, gram bigint, window bigint, copies bigint"


def _compare(pdf: pd.DataFrame, rule: WindowRule) -> pd.DataFrame:
    """Repeated windows of one bucket as stretches, and single windows that other buckets may repeat."""
    units, bounds = rule.units(pdf["packed"].tolist())
    counts = (pdf["last"] - pdf["first"] + 1).to_numpy()
    run = np.repeat(np.arange(len(pdf)), counts)
    inner = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    dealt = (pdf["parts"] > 1).to_numpy()[run]
    window = rule.match(gram_hashes(units, rule.gram), bounds[:-1][run] + inner, dealt)
    rank, copies = pdf["rank"].to_numpy()[run], pdf["copies"].to_numpy()[run]

    order = np.lexsort((rank, window))
    heads = np.flatnonzero(np.concatenate(([True], window[order][1:] != window[order][:-1])))
    group = np.empty(len(order), dtype=np.int64)
    group[order] = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(order))))
    lowest, total = rank[order[heads]], np.add.reduceat(copies[order], heads)
    hit = rank > lowest[group] if rule.later else (total[group] > 1) & (copies == 1)

    def rows(begin: np.ndarray, end: np.ndarray, **more: object) -> pd.DataFrame:
        first = pdf["first"].to_numpy()
        return pd.DataFrame({"key": pdf["key"].to_numpy()[run[begin]], "rank": rank[begin],
                             "first": first[run[begin]] + inner[begin], "last": first[run[end]] + inner[end],
                             "gram": pdf["gram"].to_numpy()[run[begin]]} | more)

    at = np.flatnonzero(hit)
    new = np.ones(len(at) + 1, dtype=bool)
    new[1:-1] = (np.diff(at) != 1) | (run[at[1:]] != run[at[:-1]])
    new = np.flatnonzero(new)
    out = rows(at[new[:-1]], at[new[1:] - 1], copies=0).assign(window=pd.Series(dtype="Int64"))
    # one window speaks for its group elsewhere; where only later documents count, all of the bucket's first
    # document do, since another bucket may hold an earlier one
    lead = np.flatnonzero(rank == lowest[group]) if rule.later else order[heads]
    lead = lead[dealt[lead]]
    single = rows(lead, lead, copies=total[group[lead]] if not rule.later else 1, window=window[lead].view(np.int64))
    return pd.concat([out, single.astype({"window": "Int64"})])[["key", "rank", "first", "last", "gram", "window", "copies"]]
