"""Hard negatives for contrastive training: rows of other labels that score almost as well as an anchor's positives.

Rows lie in a multiway tree. Each node has several split points, and a row goes to the nearest one's subtree. The node keeps,
for each split point, the range of its distances to every sibling's rows. A search wants scores within a window,
which are distances within a ring around the anchor, so it drops all siblings whose range the ring can't meet.
Scores in the leaves that are left are computed exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.frames import hashed_sample, map_batches, row_count_partitions, stored

_REQUEST = """anchor_id bigint, anchor_label bigint, anchor array<int>, positive_ids array<bigint>, positive_scores array<bigint>,
    lowest array<bigint>, highest array<bigint>"""
_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"
NO_LIMIT = 1 << 60


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 1))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


class SiblingTree:
    """The multiway tree, fitted on a sample of rows.

    One more component gives all rows the length of the longest, and anchors have 0 there. So the distance of a row
    from an anchor falls exactly as their inner product rises.
    """

    def __init__(self, sample: np.ndarray, length: float, leaves: int, fan: int = 8) -> None:
        self.length, self.leaves = length, 1
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []  # a node, or -1 - leaf
        self.low: list[np.ndarray] = []  # [split point, sibling]: the least and the largest distance to its rows
        self.high: list[np.ndarray] = []
        held = [(self.level(sample), None, 0)]
        while held and self.leaves < leaves:  # split the largest leaf
            held.sort(key=lambda h: len(h[0]))
            rows, parent, side = held.pop()
            if len(points := self._spread(rows, fan)) < 2:
                continue
            number = -1 - self.children[parent][side] if parent is not None else 0
            if parent is not None:
                self.children[parent][side] = len(self.points)
            nearest = _distances(rows, points).argmin(axis=1)
            self.points.append(points)
            self.children.append([-1 - number, *(-1 - leaf for leaf in range(self.leaves, self.leaves + len(points) - 1))])
            self.leaves += len(points) - 1
            held += [(rows[nearest == j], len(self.points) - 1, j) for j in range(len(points))]
        self.low = [np.full((len(p), len(p)), np.inf) for p in self.points]
        self.high = [np.full((len(p), len(p)), -np.inf) for p in self.points]

    @staticmethod
    def _spread(rows: np.ndarray, fan: int) -> np.ndarray:
        """``fan`` different rows far from one another, out of a few times as many."""
        some = np.unique(rows[np.linspace(0, len(rows) - 1, min(len(rows), 4 * fan)).astype(int)], axis=0) if len(rows) else rows
        if len(some) < 2:
            return some
        chosen, near = [0], _distances(some, some[:1])[:, 0]
        while len(chosen) < min(fan, len(some)) and near.max() > 0:
            chosen.append(int(near.argmax()))
            near = np.minimum(near, _distances(some, some[chosen[-1:]])[:, 0])
        return some[chosen]

    def level(self, rows: np.ndarray) -> np.ndarray:
        """Rows with the component that gives them all the same length."""
        return np.hstack([rows, np.sqrt(np.maximum(self.length**2 - (rows**2).sum(axis=1, keepdims=True), 0))])

    def descend(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(node, places of the rows in its subtree, their distances to its split points, the nearest of these)."""
        rows, todo = self.level(rows), [(0, np.arange(len(rows)))] if self.points else []
        while todo:
            node, at = todo.pop()
            distances = _distances(rows[at], self.points[node])
            nearest = distances.argmin(axis=1)
            yield node, at, distances, nearest
            todo += [(child, part) for j, child in enumerate(self.children[node]) if child >= 0 and len(part := at[nearest == j])]

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        leaf = np.zeros(len(rows), dtype=np.int64)
        for node, at, _, nearest in self.descend(rows):
            child = np.array(self.children[node])[nearest]
            leaf[at[child < 0]] = -1 - child[child < 0]
        return leaf

    def visits(self, anchors: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, places of the anchors that may score between ``lowest`` and ``highest`` there)."""
        anchors = np.hstack([anchors, np.zeros((len(anchors), 1))])
        total, slack = (anchors**2).sum(axis=1) + self.length**2, 1e-6 * self.length
        near, far = (np.sqrt(np.maximum(total - 2.0 * score, 0)) for score in (highest, lowest))
        todo = [(0 if self.points else -1, np.arange(len(anchors)))]
        while todo:
            node, at = todo.pop()
            if node < 0:
                yield -1 - node, at
                continue
            centre = _distances(anchors[at], self.points[node])
            inner = np.maximum(centre - far[at, None], near[at, None] - centre) - slack
            outer = centre + far[at, None] + slack
            meets = ((self.high[node] >= inner[:, :, None]) & (self.low[node] <= outer[:, :, None])).all(axis=1)
            todo += [(child, at[meets[:, j]]) for j, child in enumerate(self.children[node]) if meets[:, j].any()]


def plant(vectors: DataFrame, sample: int, per_leaf: int) -> tuple[SiblingTree, pd.DataFrame]:
    """The tree for ``vectors``, with ranges over all of them, and the sampled rows that its split points come from."""
    count, longest = vectors.agg(F.count("*"), F.max("norm")).first()
    some = hashed_sample(vectors, "vec_id", count, sample).toPandas()
    rows = np.stack(some["vector"]).astype(np.float64) if count else np.empty((0, 1))
    tree = SiblingTree(rows, float(longest or 0) ** 0.5, min(4096, row_count_partitions(count, per_leaf)))

    def measure(batch: pa.RecordBatch) -> Iterator[dict]:
        for node, _, distances, nearest in tree.descend(_matrix(batch.column("vector"))):
            for side in np.unique(nearest):
                own = distances[nearest == side]
                yield {"node": [node], "side": [side], "low": [own.min(axis=0)], "high": [own.max(axis=0)]}

    ranges = map_batches(vectors.select("vector"), measure, "node int, side int, low array<double>, high array<double>")
    point = ranges.select("node", "side", F.posexplode(F.arrays_zip("low", "high")).alias("point", "r"))
    # a number for each pair of siblings, at most 8 for each of 4,096 leaves
    for r in point.groupBy("node", "side", "point").agg(F.min("r.low").alias("low"), F.max("r.high").alias("high")).collect():
        tree.low[r.node][r.point, r.side], tree.high[r.node][r.point, r.side] = r.low, r.high
    return tree, some


def best_in_window(anchor: int, label: int, windows: tuple, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, same: bool,
                   k: int) -> Iterator[np.ndarray]:
    """For each window (lowest, highest), the places of its ``k`` best scores; ``ids`` ascend, so ties go to the smaller."""
    lowest, highest = windows
    at = np.flatnonzero((scores >= min(lowest)) & ((labels == label) == same) & (ids != anchor))
    at = at[np.argsort(-scores[at], kind="stable")]
    falling = -scores[at]
    for low, high in zip(lowest, highest, strict=True):
        begin = np.searchsorted(falling, -high)
        yield at[begin:min(begin + k, np.searchsorted(falling, -low, side="right"))]


def search(tree: SiblingTree, some: pd.DataFrame, filed: DataFrame, requests: DataFrame, same: bool, k: int,
           per_cell: int = 20_000) -> DataFrame:
    """The ``k`` best rows in each window of each request, among rows of the anchor's label or (not ``same``) of the others.

    The sampled rows are searched first: where they hold ``k`` hits, no worse score is asked of the others. Tasks
    compare at most about ``per_cell`` rows with a tenth as many anchors.
    """
    some = some.sort_values("vec_id")
    ids, labels = some["vec_id"].to_numpy(), some["label"].to_numpy()
    known = np.stack(some["vector"]).astype(np.float64) if len(some) else None

    def route(batch: pa.RecordBatch) -> Iterator[dict]:
        anchors, rows = _matrix(batch.column("anchor")), batch.to_pylist()
        for i, row in enumerate(rows):
            scores = known @ anchors[i]
            for w, hits in enumerate(best_in_window(row["anchor_id"], row["anchor_label"], (row["lowest"], row["highest"]), scores, ids, labels, same, k)):
                if len(hits) == k:
                    row["lowest"][w] = int(scores[hits[-1]])
        low, high = (np.array([f(r[c]) for r in rows], dtype=np.float64) for f, c in ((min, "lowest"), (max, "highest")))
        table = pa.RecordBatch.from_pylist(rows, schema=batch.schema)
        for leaf, at in tree.visits(anchors, low, high):
            yield {"leaf": np.full(len(at), leaf)} | {c: table.column(c).take(pa.array(at)) for c in table.schema.names}

    routed = stored(map_batches(requests, route, f"leaf bigint, {_REQUEST}"), "routed_anchors")
    blocks = lambda most: F.ceil(F.count("*") / most).cast("int")
    sizes = filed.groupBy("leaf").agg(blocks(per_cell).alias("row_blocks")).join(
        routed.groupBy("leaf").agg(blocks(per_cell // 10).alias("anchor_blocks")), "leaf")  # one row for each leaf

    def cells(table: DataFrame, own: str, other: str, by: str) -> DataFrame:
        return (table.join(F.broadcast(sizes), "leaf").withColumn(own, F.pmod(F.xxhash64(by), own).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))

    def compare(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({c: np.empty(0, np.int64) for c in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")})]
        rows = rows.sort_values("vec_id")
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        vectors = np.stack(rows["vector"]).astype(np.float64) if len(rows) and len(asked) else None
        for i in range(0, len(asked) if len(rows) else 0, 256):
            part = asked.iloc[i:i + 256]
            for row, scores in zip(part.itertuples(), (np.stack(part["anchor"]).astype(np.float64) @ vectors.T).astype(np.int64), strict=True):
                hits = best_in_window(row.anchor_id, row.anchor_label, (row.lowest, row.highest), scores, ids, labels, same, k)
                for positive, score, at in zip(row.positive_ids, row.positive_scores, hits, strict=True):
                    if len(at):
                        found.append(pd.DataFrame({"anchor_id": row.anchor_id, "positive_id": positive, "positive_score": score,
                                                   "vec_id": ids[at], "score": scores[at]}))
        return pd.concat(found)

    keys = ["leaf", "row_blocks", "anchor_blocks"]
    found = cells(filed, "row_blocks", "anchor_blocks", "vec_id").groupBy(*keys).cogroup(
        cells(routed, "anchor_blocks", "row_blocks", "anchor_id").groupBy(*keys)).applyInPandas(compare, _FOUND)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
                        scale: int = 256, sample: int = 10_000, per_leaf: int = 4_096) -> DataFrame:
    """The best ``negatives`` rows of other labels for each anchor and each of its best ``positives`` rows of its own label.

    ``rows`` has vec_id, label and embedding, all of one length; ``anchors`` says which of them are anchors. Components
    count as floor(``scale`` * x), and a score is the inner product with the anchor. Better ones come first, ties by smaller
    vec_id. A negative's score lies within ``window`` per cent of the positive's, bounds included. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score; all there are if fewer.

    Rows with a null vec_id, label, vector or component, or one that is not finite, take no part; nor do vectors over 2^25 long
    once scaled, whose scores a double can't hold exactly. Of several rows of one vec_id, the smallest counts. An
    empty table gives an empty result. Further columns are ignored. The tree's split points come from about ``sample``
    rows; all rows are filed, about ``per_leaf`` to a leaf, and nothing is missed.
    """
    good = rows.where("""vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL AND size(embedding) > 0
        AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))""")
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * scale).cast("double"), F.lit(2)))
    vectors = stored(good.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding", square.alias("norm")).where(F.col("norm") < 2.0**50)
                     .withColumn("vector", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")))
                     .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "norm")).alias("r")).select("vec_id", "r.*"), "scaled_vectors")
    tree, some = plant(vectors, sample, per_leaf)

    def file(batch: pa.RecordBatch) -> Iterator[dict]:
        yield {"leaf": tree.file(_matrix(batch.column("vector")))} | {c: batch.column(c) for c in ("vec_id", "label", "vector")}

    filed = stored(map_batches(vectors.select("vec_id", "label", "vector"), file, "leaf bigint, vec_id bigint, label bigint, vector array<int>"), "filed_vectors")
    own = vectors.where(anchors).select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("anchor"))
    one = lambda value: F.array(F.lit(value).cast("bigint"))
    every = own.select("*", one(0).alias("positive_ids"), one(0).alias("positive_scores"), one(-NO_LIMIT).alias("lowest"), one(NO_LIMIT).alias("highest"))
    found = stored(search(tree, some, filed, every, True, positives), "positives")

    low, high = window
    # whole-number bounds: the smallest score that is not below low %, the largest that is not above high %
    bounds = found.select("anchor_id", F.col("vec_id").alias("positive_ids"), F.col("score").alias("positive_scores"),
                          F.expr(f"-((-{low} * score - pmod(-{low} * score, 100)) div 100)").alias("lowest"),
                          F.expr(f"({high} * score - pmod({high} * score, 100)) div 100").alias("highest")).where("lowest <= highest")
    lists = bounds.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_ids", "positive_scores", "lowest", "highest")).alias("p"))
    windows = own.join(lists, "anchor_id").select(*own.columns, "p.positive_ids", "p.positive_scores", "p.lowest", "p.highest")
    return search(tree, some, filed, windows, False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
