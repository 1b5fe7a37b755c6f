"""Near-duplicate documents by SimHash fingerprints, linked wherever they differ in a few bits.

Fingerprints are filed in vantage-point trees: each node splits them by their Hamming distance from one of them, and the
triangle inequality tells which side can hold partners. Whatever differs in 3 of 64 bits has a half that differs in one
at most, so there is a tree for each half of the bits: near the border of a node lie far fewer halves within
one bit than fingerprints within three. Partners are then compared in all bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.frames import hashed_sample, map_batches, read_documents, row_count_partitions, stored
from txrisk.llm.near_copies import connected

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
HALVES = (np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF))


def fingerprint(text: str | None, size: int = 3, step: int = 100_000) -> int:
    """The SimHash of all runs of ``size`` words, A-Z in lower case, hashed by XXH64 with seed 42; 0 without words."""
    words = (text or "").encode().translate(_LOWER).split()  # of bytes: at ASCII white space
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    count = max(1, len(words) - size + 1)
    starts, ends = starts[:count].tolist(), (ends[-count:] - 1).tolist()
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, count, step):
        hashes = [xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[i:i + step], ends[i:i + step], strict=True)]
        ones += np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


class VantageTree:
    """A vantage-point tree over the bits of ``mask``; its leaves are numbered from 0 and hold about ``leaf`` values."""

    def __init__(self, values: np.ndarray, mask: np.uint64, leaf: int) -> None:
        self.mask, self.leaves = mask, 0
        self.nodes: list[tuple] = []  # (point, reach, inner node, outer node), or (leaf number,)
        todo = [(np.unique(values & mask), None, 0)]
        while todo:
            held, parent, side = todo.pop()
            split = self._split(held) if len(held) > leaf else None
            if parent is not None:
                self.nodes[parent][side] = len(self.nodes)
            if split is None:
                self.nodes.append([self.leaves])
                self.leaves += 1
            else:
                point, reach, inner = split
                todo += [(held[~inner], len(self.nodes), 3), (held[inner], len(self.nodes), 2)]
                self.nodes.append([point, reach, 0, 0])

    @staticmethod
    def _split(held: np.ndarray) -> tuple | None:
        """The best of a few points to split at their median distance: the one with the fewest values near the border."""
        best = None
        for point in held[np.linspace(0, len(held) - 1, 8).astype(int)]:
            distance = np.bitwise_count(held ^ point)
            reach = int(np.median(distance))
            reach -= reach == distance.max()
            border = np.count_nonzero((distance == reach) | (distance == reach + 1)) + abs(2 * np.count_nonzero(distance <= reach) - len(held))
            if reach >= 0 and (best is None or border < best[0]):
                best = border, (point, reach, distance <= reach)
        return best and best[1]

    def visits(self, values: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, places of the ``values`` that may have partners there within ``radius`` bits); radius 0: where each belongs."""
        values, todo = values & self.mask, [(0, np.arange(len(values)))]
        while todo:
            node, at = todo.pop()
            if not len(at):
                continue
            if len(self.nodes[node]) == 1:
                yield self.nodes[node][0], at
                continue
            point, reach, inner, outer = self.nodes[node]
            distance = np.bitwise_count(values[at] ^ point).astype(np.int64)
            todo += [(outer, at[distance > reach - radius]), (inner, at[distance <= reach + radius])]


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the linked places ``a`` and ``b``, and all that share their labels, the smaller label."""
    while len(a):
        one, two = labels[a], labels[b]
        apart = one != two
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(labels, np.maximum(one, two), np.minimum(one, two))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def link_close(own: np.ndarray, visitors: np.ndarray, mask: np.uint64, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all that lie within ``distance`` bits of one of ``own``: at most one for each fingerprint."""
    values = np.concatenate((own, visitors))
    labels, tree = np.arange(len(values)), VantageTree(own, mask, 64)
    home = dict(tree.visits(own, 0))
    for leaf, near in tree.visits(values, distance // 2):
        members = home.get(leaf, near[:0])
        step = max(1, (1 << 22) // max(1, len(members)))
        for i in range(0, len(near), step):
            row, column = np.nonzero(np.bitwise_count(values[near[i:i + step], None] ^ values[members]) <= distance)
            merge_labels(labels, near[i:i + step][row], members[column])
    linked = np.flatnonzero(labels != np.arange(len(values)))
    return values[linked], values[labels[linked]]


def close_links(distinct: DataFrame, distance: int = 3, sample: int = 100_000, per_shard: int = 8_192) -> DataFrame:
    """(id, leader): links between distinct fingerprints ``id`` that connect all pairs within ``distance`` bits.

    The trees that deal them out are fitted on about ``sample`` of them, and have a leaf for about
    ``per_shard``, 4,096 leaves at most. A fingerprint visits all later leaves that its ``distance`` reaches into.
    """
    count = distinct.count()
    some = hashed_sample(distinct.select("id"), "id", count, sample).toPandas()["id"].to_numpy(np.int64).view(np.uint64)
    shards = min(4096, row_count_partitions(count, per_shard))
    trees = [VantageTree(some, mask, max(1, len(some) // shards)) for mask in HALVES]

    def deal(batch: pa.RecordBatch) -> Iterator[dict]:
        ids = batch.column("id").to_numpy()
        for half, tree in enumerate(trees):
            home = np.zeros(len(ids), dtype=np.int64)
            for leaf, at in tree.visits(ids.view(np.uint64), 0):
                home[at] = leaf
            for leaf, at in tree.visits(ids.view(np.uint64), distance // 2):
                at = at[home[at] <= leaf]
                yield {"half": np.full(len(at), half), "leaf": np.full(len(at), leaf), "id": ids[at], "own": home[at] == leaf}

    def search(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        ids, own = pdf["id"].to_numpy(np.int64).view(np.uint64), pdf["own"].to_numpy(bool)
        one, other = link_close(ids[own], ids[~own], HALVES[key[0]], distance)
        return pd.DataFrame({"id": one.view(np.int64), "leader": other.view(np.int64)})

    dealt = map_batches(distinct.select("id"), deal, "half bigint, leaf bigint, id bigint, own boolean")
    return dealt.groupBy("half", "leaf").applyInPandas(search, "id bigint, leader bigint")


def fingerprint_components(docs: DataFrame, size: int = 3, distance: int = 3) -> DataFrame:
    """Each row's doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id it is linked to over any number of links.

    Two rows are linked if their fingerprints differ in ``distance`` bits or fewer. Texts without words, null ones too, have
    fingerprint zero, which is linked like any other. Rows without doc_id link others, but name no component: one with no
    doc_id at all has a null component_id. An empty table gives an empty result. Further columns are ignored.
    """

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        values = np.array([fingerprint(t, size) for t in batch.column("text").to_pylist()], dtype=np.uint64)
        yield {"doc_id": batch.column("doc_id"), "id": values.view(np.int64)}

    rows = stored(map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), work, "doc_id bigint, id bigint"), "fingerprints")
    distinct = stored(rows.groupBy("id").agg(F.min("doc_id").alias("least")), "distinct_fingerprints")
    roots = connected(stored(close_links(distinct, distance), "fingerprint_links"))
    named = distinct.join(roots, "id", "left").select("id", "least", F.coalesce("root", "id").alias("root"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = stored(named.select("id", "root").join(least, "root").select("id", "component_id"), "fingerprint_components")
    return rows.join(classes, "id").select("doc_id", F.lpad(F.lower(F.hex("id")), 16, "0").alias("fingerprint"), "component_id")


def link_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and component of every document."""
    return fingerprint_components(read_documents(spark, data_dir))
