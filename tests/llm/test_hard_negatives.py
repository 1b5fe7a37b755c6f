"""Hard negatives against a ranking of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.llm.hard_negatives import SiblingTree, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, leaf int, score string"


@pytest.fixture(scope="module")
def rows():
    """Clusters of vectors of very different lengths, with a large group of equal ones, zeros and ties."""
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(6, 8))
    vectors = [(centres[i % 6] + 0.4 * draw.normal(size=8)) * draw.choice([0.05, 1, 3]) for i in range(900)]
    vectors[300:500] = [vectors[0]] * 200
    vectors[500:520] = [np.zeros(8)] * 20
    return [(i * 3, [float(np.float32(x)) for x in v], int(draw.integers(0, 4)), 1, "s") for i, v in enumerate(vectors)]


def _plain(rows: list[tuple], every: int) -> set[tuple]:
    vectors = {i: [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v] for i, v, *_ in rows}
    label, out = {i: g for i, _, g, *_ in rows}, set()
    for anchor in (i for i in vectors if i % every == 0):
        score = {i: sum(a * b for a, b in zip(v, vectors[anchor])) for i, v in vectors.items()}
        ranked = sorted((i for i in vectors if i != anchor), key=lambda i: (-score[i], i))
        for positive in [i for i in ranked if label[i] == label[anchor]][:5]:
            fits = [i for i in ranked if label[i] != label[anchor] and 30 * score[positive] <= 100 * score[i] <= 90 * score[positive]]
            out |= {(anchor, positive, r, i, score[positive], score[i]) for r, i in enumerate(fits[:10], 1)}
    return out


@pytest.mark.parametrize("sizes", [{}, {"sample": 200, "per_leaf": 40}])
def test_matches_a_full_ranking(spark, rows, sizes):
    odd = [(None, rows[0][1], 1, 1, ""), (1, None, 1, 1, ""), (2, [None] * 8, 1, 1, ""), (4, [float("nan")] * 8, 1, 1, ""),
           (5, [float("inf")] * 8, 1, 1, ""), (7, rows[0][1], None, 1, ""), rows[0], rows[9]]
    found = mine_hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 60 == 0, **sizes).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _plain(rows, 60)


def test_few_rows(spark, rows):
    mine = lambda some: mine_hard_negatives(spark.createDataFrame(some, SCHEMA), F.lit(True)).count()
    assert mine([]) == mine(rows[:1]) == 0


def test_tree_passes_siblings_by():
    """Narrow windows around an anchor's own cluster leave most leaves out, but none with a hit."""
    draw = np.random.default_rng(1)
    rows = np.round(np.repeat(draw.normal(size=(20, 8)) * 500, 100, axis=0) + draw.normal(size=(2000, 8)) * 5)
    tree = SiblingTree(rows, float(np.sqrt((rows**2).sum(axis=1).max())), 40)
    for node, _, distances, nearest in tree.descend(rows):
        for side in np.unique(nearest):
            tree.low[node][:, side] = distances[nearest == side].min(axis=0)
            tree.high[node][:, side] = distances[nearest == side].max(axis=0)
    leaf, scores = tree.file(rows), rows[::50] @ rows.T
    best = scores.max(axis=1)
    seen = {(int(a), k) for k, at in tree.visits(rows[::50], best * 0.99, best) for a in at}
    hits = {(a, int(leaf[i])) for a, i in zip(*np.nonzero((scores >= best[:, None] * 0.99) & (scores <= best[:, None])))}
    assert hits <= seen and len(seen) < 0.3 * len(best) * tree.leaves
