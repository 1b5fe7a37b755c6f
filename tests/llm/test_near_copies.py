"""Near-duplicate classes on small built texts."""

from __future__ import annotations

import random

from txrisk.llm.near_copies import near_duplicates


def _overlap(a: str, b: str) -> float:
    one, two = ({tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in (a, b))
    return len(one & two) / len(one | two)


def test_classes_of_odd_rows(docs, texts, empty):
    got = {(r.doc_id, r.stays): r.class_id for r in near_duplicates(docs).collect()}
    assert got[0, True] == got[1, False] == 0
    assert all(got[i, True] == i for i in (4, 6, 7, 10, 11, 12, 14, 15))
    assert near_duplicates(docs).count() == docs.count() and near_duplicates(empty).count() == 0


def test_copies_linked_only_through_their_original(spark):
    """Edited copies that are too far from one another, but all close to an original with the largest id."""
    draw = random.Random(8)
    base = [f"w{draw.randrange(10**6)}" for _ in range(300)]
    copies = []
    for k in range(80):
        words = list(base)
        for at in range(k % 50, 300, 50):
            words[at] = f"edit{k}x{at}"
        copies.append(" ".join(words))
    assert _overlap(copies[0], " ".join(base)) >= 0.8 > _overlap(copies[0], copies[20])
    far = list(base)
    for at in range(0, 300, 20):
        far[at] = f"far{at}"
    rows = [*enumerate(copies), (900, " ".join(base)), (901, " ".join(far))]
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got.pop(901) == 901
    assert set(got.values()) == {0}
