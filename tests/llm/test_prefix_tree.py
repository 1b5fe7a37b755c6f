"""The prefix tree of conversations against plain counting of prefixes."""

from __future__ import annotations

import hashlib
import random

import pytest

from txrisk.llm.prefix_tree import describe_openings, prefix_tree, turns_in_order

SCHEMA = "conv_id bigint, turns array<struct<role string, text string>>, depth int, path string"


def _plain(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = {}
    for prefix, ids in members.items():
        inside = [p for p in members if p[:len(prefix)] == prefix]
        children = {p[:len(prefix) + 1] for p in inside} - {prefix}
        ends = sorted(c for c in ids if len(conversations[c]) == len(prefix))
        out[min(ids), len(prefix)] = (
            min(members[prefix[:-1]]) if prefix else None, len(ids), len(children),
            sum(not any(len(q) > len(p) and q[:len(p)] == p for q in inside) for p in inside),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in inside if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return out


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats over a few short turns, with copies, prefixes of one another, empty ones and a long one."""
    draw = random.Random(5)
    turns = [("user", "hi"), ("user", "hä?"), ("bot", "hi"), ("bot", ""), ("", "x" * 50)]
    chats = {i * 7 - 3000: draw.choices(turns, k=draw.randint(0, 5)) for i in range(400)}
    return chats | {9_000_000_000_000_001: turns * 300} | {10_000 + i: turns[:3] for i in range(150)}


@pytest.mark.parametrize("per_range", [100_000, 60])
def test_nodes_match_plain_counts(spark, conversations, per_range):
    rows = [(c, [{"role": r or None, "text": t or None} for r, t in turns] or None, 1, "p") for c, turns in conversations.items()]
    short = {c: t[:20] for c, t in conversations.items()}
    rows = [(c, t and t[:20], d, p) for c, t, d, p in rows]
    found = describe_openings(spark.createDataFrame(rows, SCHEMA), per_range).collect()
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in found}
    assert len(found) == len(got) and got == _plain(short)


def test_long_conversation_and_missing_ids(spark, conversations):
    long = [{"role": r, "text": t} for r, t in conversations[9_000_000_000_000_001]]
    rows = [(None, long[:1], 0, ""), (9_000_000_000_000_001, long, 0, ""), (4, long[1:2], 0, ""), (4, long[1:2], 0, ""), (None, long[2:3], 0, "")]
    nodes, ends = prefix_tree(spark.createDataFrame(rows, SCHEMA))
    got = {(r.conv_id, r.depth): r for r in nodes.collect()}
    assert len(got) == 1500 + 1 + 1 + 1
    assert got[4, 0].n_convs == 5 and got[4, 1].n_convs == 2 and got[9_000_000_000_000_001, 1].n_convs == 2
    assert got[None, 1].parent_conv_id == 4 and ends.count() == 5


def test_empty_table(spark):
    assert describe_openings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turn_order(spark):
    rows = [(1, 2, "b", "2"), (1, None, None, "0"), (1, 1, "a", None), (2, 1, "z", "t"), (2, 1, "a", "t")]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in turns_in_order(
        spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()}
    assert got == {1: [("", "0"), ("a", ""), ("b", "2")], 2: [("a", "t"), ("z", "t")]}
