"""Approximate nearest neighbours by learned partitions.

The neighbour graph of a bounded sample is cut into balanced parts, and a small classifier learns to tell a vector's
part from its components. Every row is filed under its most probable part; a query looks through the few
parts that are most probable for it, and ranks all rows there by their exact inner product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.frames import hashed_sample, map_batches, stored
from txrisk.session import ship_package


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Each vector's ``k`` others of largest inner product."""
    out = np.empty((len(vectors), k), dtype=np.int64)
    for i in range(0, len(vectors), 512):
        scores = vectors[i:i + 512] @ vectors.T
        scores[np.arange(len(scores)), np.arange(i, i + len(scores))] = -np.inf
        out[i:i + 512] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12, room: float = 1.1) -> np.ndarray:
    """Cut a neighbour graph into ``parts`` of nearly equal size that few of its edges cross.

    Vectors start at the nearest of some seeds; then each moves to the part of most of its neighbours, the surest
    first, as long as that part has room.
    """
    seeds = vectors[np.random.default_rng(11).permutation(len(vectors))[:parts]]
    pull = vectors @ seeds.T
    most = int(np.ceil(room * len(vectors) / parts))
    for turn in range(rounds + 1):
        part = np.full(len(vectors), -1)
        wish = np.argsort(-pull, axis=1)
        for choice in range(parts):
            free = np.flatnonzero(part < 0)
            if not len(free):
                break
            want = wish[free, choice]
            order = np.lexsort((-pull[free, want], want))
            place = np.arange(len(free)) - np.searchsorted(want[order], want[order])
            fits = place < (most - np.bincount(part[part >= 0], minlength=parts))[want[order]]
            part[free[order[fits]]] = want[order[fits]]
        if turn < rounds:
            pull = np.zeros((len(vectors), parts))
            both = np.concatenate((np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()))
            other = np.concatenate((graph.ravel(), np.repeat(np.arange(len(graph)), graph.shape[1])))
            np.add.at(pull, (both, part[other]), 1.0)
            centres = np.stack([vectors[part == p].mean(axis=0) for p in range(parts)])
            pull += vectors @ centres.T  # between equal counts, the nearer part
    return part


@dataclass(frozen=True)
class Router:
    """A softmax classifier of vectors into parts, and how many parts a query looks through."""

    weights: np.ndarray
    probes: int

    def parts(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable parts of each vector, the most probable first."""
        return np.argsort(-_scores(vectors, self.weights), axis=1, kind="stable")[:, :count]


def _scores(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.hstack([vectors / size, np.ones_like(size)]) @ weights


def fit_router(vectors: np.ndarray, parts: int, k: int = 20, recall: float = 0.97, steps: int = 300) -> Router:
    """Cut the sample's neighbour graph, learn its parts, and take as many probes as ``recall`` needs there."""
    vectors = np.unique(vectors, axis=0).astype(np.float64)
    k, parts = min(k, len(vectors) - 1), min(parts, len(vectors))
    if parts < 2:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), 1)
    graph = neighbour_graph(vectors, k)
    part = balanced_parts(vectors, graph, parts)
    size = np.linalg.norm(vectors, axis=1, keepdims=True)
    inputs, weights = np.hstack([vectors / size, np.ones_like(size)]), np.zeros((vectors.shape[1] + 1, parts))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):  # Adam on the whole sample
        scores = inputs @ weights
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        chance[np.arange(len(part)), part] -= 1
        slope = inputs.T @ chance / len(part) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    router = Router(weights, parts)
    ranked = router.parts(vectors, parts)
    filed, order = ranked[:, 0], np.argsort(ranked, axis=1)  # order[v, p]: how probable part p is for v, from 0
    needed = order[np.arange(len(vectors))[:, None], filed[graph]]
    return Router(weights, int(np.quantile(needed, recall, method="higher")) + 1)


def usable(rows: DataFrame) -> DataFrame:
    """Rows whose vector can be compared: not null, not zero, and without null or non-finite components."""
    return rows.where("""vec_id IS NOT NULL AND embedding IS NOT NULL AND exists(embedding, x -> x <> 0)
        AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))""")


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _closest(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` rows of largest inner product for each query, ties to smaller ids, without the query's own row."""
    order = np.argsort(ids, kind="stable")
    vectors, ids, found = vectors[order], ids[order], []
    slack = 1e-13 * np.linalg.norm(vectors, axis=1).max()
    for i in range(0, len(queries), 256):
        scores = queries[i:i + 256] @ vectors.T
        scores[own[i:i + 256, None] == ids] = -np.inf
        least = -np.partition(-scores, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        for row, (score, low) in enumerate(zip(scores, least, strict=True), i):
            # the shortlist is summed again, in one order for all, so that equal vectors tie
            at = np.flatnonzero((score >= low - slack * np.linalg.norm(queries[row])) & (score > -np.inf))
            exact = (queries[row] * vectors[at]).sum(axis=1)
            best = np.argsort(-exact, kind="stable")[:k]
            found.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[at[best]], "score": exact[best]}))
    return pd.concat(found)


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20, sample: int = 10_000, per_part: int = 4096,
            per_cell: int = 20_000) -> DataFrame:
    """The ``k`` nearest rows found for each query by inner product: query_id, rank, vec_id and score.

    Both tables have vec_id and embedding; vectors that can't be compared take no part. The router is fitted on
    about ``sample`` rows, and all rows are filed: about ``per_part`` to a part, in 8 to 256 parts. Tasks
    compare at most about ``per_cell`` rows with as many queries, so a part of any size is split. Fewer than ``k``
    rows are all returned; an empty table gives an empty result. Ties go to the smaller vec_id.
    """
    ship_package(rows.sparkSession)
    rows = stored(usable(rows).select("vec_id", "embedding"), "vectors")
    queries = usable(queries).select("vec_id", "embedding")
    count = rows.count()
    some = hashed_sample(rows, "vec_id", count, sample).toPandas()["embedding"]
    parts = min(256, max(8, count // per_part))
    router = fit_router(np.stack(some).astype(np.float64), parts) if len(some) > 1 else Router(np.zeros((1, 1)), 1)

    def file(count: int):
        def work(batch: pa.RecordBatch):
            vectors = _matrix(batch.column("embedding"))
            if len(vectors):
                parts = router.parts(vectors, count) if router.weights.shape[1] > 1 else np.zeros((len(vectors), 1), int)
                yield {"vec_id": batch.column("vec_id"), "embedding": batch.column("embedding"), "parts": list(parts)}
        return work

    schema = "vec_id bigint, embedding array<float>, parts array<int>"
    filed = stored(map_batches(rows, file(1), schema).withColumn("part", F.explode("parts")).drop("parts"), "filed")
    routed = stored(map_batches(queries, file(router.probes), schema)
                    .withColumn("part", F.explode("parts")).drop("parts"), "routed")
    # cut each part's rows and queries into blocks, and send every block of one to every block of the other
    sizes = filed.groupBy("part").agg(F.ceil(F.count("*") / per_cell).cast("int").alias("row_blocks")).join(
        routed.groupBy("part").agg(F.ceil(F.count("*") / per_cell).cast("int").alias("query_blocks")), "part")
    here = F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(1 << 30))

    def cells(table: DataFrame, own: str, other: str) -> DataFrame:
        return (table.join(F.broadcast(sizes), "part").withColumn(own, (here % F.col(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("vec_id", "embedding", "part", "row_blocks", "query_blocks"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _closest(np.stack(right["embedding"]).astype(np.float64), right["vec_id"].to_numpy(),
                        np.stack(left["embedding"]).astype(np.float64), left["vec_id"].to_numpy(), k)

    keys = ["part", "row_blocks", "query_blocks"]
    found = cells(filed, "row_blocks", "query_blocks").groupBy(*keys).cogroup(
        cells(routed, "query_blocks", "row_blocks").groupBy(*keys)).applyInPandas(
        search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, to find related documents."""
    rows = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return nearest(rows, rows.where("vec_id % 20 = 0"))
