"""Deduplication against brute force on small corpora."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from txrisk.llm import near_copies, passages, substrings, windows


def by_row(rows):
    return sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))


def cut(units, hits, length):
    gone = set()
    for i in hits:
        gone.update(range(i, i + length))
    return [u for i, u in enumerate(units) if i not in gone]


@pytest.mark.parametrize("per_bucket", [10_000, 2])
def test_repeated_bytes(docs, per_bucket, monkeypatch):
    monkeypatch.setattr(windows.repeated_windows, "__defaults__", (per_bucket,))
    size, rows = 200, [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[i:i + size] for _, t in rows for i in range(len(t) - size + 1))
    want = [(d, len(t), bytes(cut(t, [i for i in range(len(t) - size + 1) if seen[t[i:i + size]] > 1], size))) for d, t in rows]
    got = [(r.doc_id, r.n_bytes, bytes(r.kept)) for r in substrings.remove_repeated_bytes(docs, size).collect()]
    assert by_row(got) == by_row(want)


@pytest.mark.parametrize("per_bucket", [10_000, 2])
def test_repeated_passages(docs, per_bucket, monkeypatch):
    monkeypatch.setattr(windows.repeated_windows, "__defaults__", (per_bucket,))
    size, rows, first = 20, [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()], {}
    rank = lambda d: windows.LAST if d is None else d
    for d, w in rows:
        for i in range(len(w) - size + 1):
            key = tuple(w[i:i + size])
            first[key] = min(first.get(key, windows.LAST), rank(d))
    want = [(d, len(w), b" ".join(cut(w, [i for i in range(len(w) - size + 1) if first[tuple(w[i:i + size])] < rank(d)], size))
             .decode()) for d, w in rows]
    got = [(r.doc_id, r.n_words, r.kept) for r in passages.remove_repeated_passages(docs, size).collect()]
    assert by_row(got) == by_row(want)


def test_passages_held_twice_by_a_later_document(spark, monkeypatch):
    """Forty passages, once in the first document and twice in the second, compared in several buckets."""
    monkeypatch.setattr(windows.repeated_windows, "__defaults__", (2,))
    held = [" ".join(f"p{i}w{k}" for k in range(20)) for i in range(40)]
    first = " ".join(f"a{i} {p}" for i, p in enumerate(held))
    second = " ".join(f"b{i} {p} c{i} {p} d{i}" for i, p in enumerate(held))
    docs = spark.createDataFrame([(1, first), (2, second)], "doc_id bigint, text string")
    got = {r.doc_id: r.kept for r in passages.remove_repeated_passages(docs, 20).collect()}
    assert got == {1: first, 2: " ".join(f"b{i} c{i} d{i}" for i in range(40))}


def test_empty_tables(empty):
    assert substrings.remove_repeated_bytes(empty).count() == 0
    assert passages.remove_repeated_passages(empty).count() == 0
    assert near_copies.near_duplicates(empty).count() == 0


def test_near_copies(docs):
    bags = defaultdict(list)
    for r in docs.collect():
        words = (r.text or "").encode().split()
        if words and r.doc_id is not None:
            bags[r.doc_id] = Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))
    root = {d: d for d in bags}

    def find(d):
        return d if root[d] == d else find(root[d])

    for a in bags:
        for b in bags:
            if a < b and 5 * sum((bags[a] & bags[b]).values()) >= 4 * sum((bags[a] | bags[b]).values()):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    rows = near_copies.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.class_id == (find(r.doc_id) if r.doc_id in bags else r.doc_id)
        assert r.stays == (r.class_id is None or r.class_id == r.doc_id)
    assert sum(not r.stays for r in rows) >= 2


def test_signatures_estimate_overlap_of_bags():
    import numpy as np

    draw = np.random.default_rng(2)
    keys = draw.integers(0, 2**63, 400, dtype=np.uint64)
    a, b = draw.integers(1, 9, 400), draw.integers(1, 9, 400)
    close = [near_copies.bag_signatures(2, np.repeat([0, 1], 400), np.tile(keys + np.uint64(i), 2), np.concatenate((a, b)))
             for i in range(1, 41)]
    share = np.mean([(s[0] == s[1]).mean() for s in close])
    assert abs(share - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_chains_become_one_class(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(101, 100)], "id bigint, leader bigint")
    assert {r.id: r.root for r in near_copies.connected(links).collect()} == {i: 0 for i in range(1, 41)} | {101: 100}


def test_long_words_are_told_apart():
    """Two words of 1,024 letters that swap two letters by the parity of each place's bits."""
    import numpy as np

    from txrisk.llm.arrays import word_hashes

    ones = np.bitwise_count(np.arange(1024)) % 2
    words = np.concatenate((ones + 97, [32], 98 - ones)).astype(np.uint8)
    one, other = word_hashes(words, np.array([0, 1025]))
    assert one != other


def test_cut_repeated_words(spark):
    """A passage of 55 words, shared by three documents: the first keeps it, and all keep their line breaks."""
    passage = " ".join(f"p{i}" for i in range(30)) + "\n" + " ".join(f"p{i}" for i in range(30, 55))
    rows = [(7, f"late \tñ {passage}\nfin\n", 1), (2, f"first {passage} end", 2), (None, f"x\n{passage}  y", 3), (3, "a  b\n", 4), (4, None, 5),
            (7, f"late \tñ {passage}\nfin\n", 1)]
    got = [tuple(r) for r in substrings.cut_repeated_words(spark.createDataFrame(rows, "doc_id bigint, text string, rank int")).collect()]
    want = [(7, "late \tñ \nfin\n", 1), rows[1], (None, "x\ny", 3), rows[3], rows[4], (7, "late \tñ \nfin\n", 1)]
    assert by_row(got) == by_row(want)


def test_equal_rows_bring_their_stretches_once(spark):
    text = " ".join(f"w{i * i}" for i in range(300))
    docs = windows.keyed(spark.createDataFrame([(1, text)] * 30 + [(0, text)], "doc_id bigint, text string"))
    found = substrings.with_windows(docs, windows.repeated_windows(docs, substrings.byte_rule(200))).select("rank", "first").collect()
    assert len(found) == 31 and len({len(r.first) for r in found}) == 1
