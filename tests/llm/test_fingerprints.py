"""Fingerprint components against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from txrisk.llm.fingerprints import HALVES, VantageTree, close_links, fingerprint, fingerprint_components
from txrisk.llm.near_copies import connected


def _plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_components(values: list[int], distance: int = 3) -> list[int]:
    """The first place that each value is connected to."""
    label = list(range(len(values)))
    for i, one in enumerate(values):
        for j in range(i):
            if (one ^ values[j]).bit_count() <= distance and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if k == high else k for k in label]
    return label


def test_fingerprints(texts):
    assert [fingerprint(t) for t in texts] == [_plain_fingerprint(t) for t in texts]
    assert fingerprint("a b C " * 20, step=7) == _plain_fingerprint("a b C " * 20)


def test_components_of_documents(docs, empty):
    rows = docs.select("doc_id", "text").collect()
    values = [_plain_fingerprint(r.text) for r in rows]
    ids = [r.doc_id for r in rows]
    label = _plain_components(values)
    least = {k: min((i for i, g in zip(ids, label) if g == k and i is not None), default=None) for k in set(label)}
    got = sorted(fingerprint_components(docs).collect(), key=str)
    assert got == sorted([(i, f"{v:016x}", least[g]) for i, v, g in zip(ids, values, label)], key=str)
    assert fingerprint_components(empty).count() == 0


@pytest.mark.parametrize("per_shard", [8192, 50])
def test_links_connect_all_close_pairs(spark, per_shard):
    """A dense cluster, chains of small steps, and values on their own, over few and many shards."""
    draw = np.random.default_rng(4)
    values = [int(v) for v in draw.integers(0, 2**63, 300)]
    for start in values[:20]:
        for _ in range(6):
            start ^= int(np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, 3).astype(np.uint64)))
            values.append(start)
    values += [values[40] ^ (1 << int(b)) ^ (1 << int(c)) for b, c in draw.integers(0, 64, (300, 2))]
    values = sorted({v if v < 2**63 else v - 2**64 for v in values})
    links = close_links(spark.createDataFrame([(v,) for v in values], "id bigint"), per_shard=per_shard)
    roots = {r.id: r.root for r in connected(links).collect()}
    label = _plain_components([v % 2**64 for v in values])
    assert [roots.get(v, v) for v in values] == [values[k] for k in label]
    assert links.groupBy("id").count().agg(F.max("count")).first()[0] <= 2 * -(-len(values) // 10)


def test_tree_finds_every_partner():
    draw = np.random.default_rng(2)
    values = draw.integers(0, 2**63, 3000).astype(np.uint64)
    tree = VantageTree(values, HALVES[1], 20)
    home = {int(i): leaf for leaf, at in tree.visits(values, 0) for i in at}
    assert len(home) == len(values)
    near = values ^ (np.uint64(1) << draw.integers(0, 32, len(values)).astype(np.uint64))
    seen = {(int(i), leaf) for leaf, at in tree.visits(near, 1) for i in at}
    assert all((i, leaf) in seen for i, leaf in home.items())
    assert len(seen) < 0.2 * len(values) * tree.leaves
