"""Openings that conversations share, as a prefix tree: who starts alike, and what computing an opening once saves.

Turns get ids from a dictionary, and distinct sequences of ids are dealt into ranges of their order. Each range grows
a ternary search tree, medians first, and sums it up from the leaves. Only nodes on the way to a range's
neighbours can lie in several trees; their sums are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.frames import row_count_partitions, stored
from txrisk.session import ship_package

#: Stands for a missing conv_id inside the tree, which is larger than all others.
LAST = (1 << 63) - 1
_NODES = """depth int, conv_id bigint, parent_id bigint, n_convs bigint, n_children bigint, n_leaves bigint,
    saved_tokens bigint, sequence binary, path binary, parent_path binary"""


def turns_in_order(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) from one row per turn: ordered by turn, nulls first, then by role and text."""
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    return (turns.select("conv_id", F.struct("turn", *text).alias("t")).groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select("conv_id", F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


def encode_turns(conversations: DataFrame) -> DataFrame:
    """Each conversation as its turns' dictionary ids and text sizes, with ``sequence``, a digest of the ids."""

    def keyed(turn):
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        return F.struct(F.unhex(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256)).alias("turn"),
                        F.octet_length(text).cast("bigint").alias("size"))

    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    rows = stored(conversations.select(F.monotonically_increasing_id().alias("row"), F.coalesce("conv_id", F.lit(LAST)).alias("conv_id"),
                                       F.transform(turns, keyed).alias("turns")), "conversation_turns")
    turns = rows.select("row", "conv_id", F.posexplode("turns").alias("place", "t")).select("row", "conv_id", "place", "t.*")
    dictionary = stored(turns.select("turn").distinct().withColumn("id", F.monotonically_increasing_id()), "turn_dictionary")
    lists = (turns.join(dictionary, "turn").groupBy("row", "conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("place", "id", "size"))).alias("t"))
             .select("conv_id", F.col("t.id").alias("ids"), F.col("t.size").alias("sizes")))
    none = F.array().cast("array<bigint>")
    lists = lists.unionByName(rows.where(F.size("turns") == 0).select("conv_id", none.alias("ids"), none.alias("sizes")))
    return lists.withColumn("sequence", F.unhex(F.md5(F.concat_ws(",", F.col("ids").cast("array<string>")))))


class TurnTree:
    """A ternary search tree of turn ids. Node 0 is the root, which has no turn; as a child it means none."""

    def __init__(self) -> None:
        self.turn, self.size, self.depth, self.parent = [-1], [0], [0], [0]
        self.lower, self.higher, self.below = [0], [0], [0]

    def _add(self, turn: int, size: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.size, size), (self.depth, self.depth[parent] + 1), (self.parent, parent),
                              (self.lower, 0), (self.higher, 0), (self.below, 0)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, ids: list[int], sizes: list[int]) -> int:
        """The node of a sequence of turns, made where it is missing."""
        node = 0
        for turn, size in zip(ids, sizes, strict=True):
            branch, at = self.below, node
            while branch[at] and self.turn[branch[at]] != turn:
                at = branch[at]
                branch = self.lower if turn < self.turn[at] else self.higher
            if not branch[at]:
                branch[at] = self._add(turn, size, node)
            node = branch[at]
        return node

    def walk(self, ids: list[int]) -> list[int]:
        """The nodes of a sequence from the root on, as far as the tree has them."""
        nodes = [0]
        for turn in ids:
            at = self.below[nodes[-1]]
            while at and self.turn[at] != turn:
                at = self.lower[at] if turn < self.turn[at] else self.higher[at]
            if not at:
                break
            nodes.append(at)
        return nodes


def medians_first(count: int) -> Iterator[int]:
    """The places 0 to ``count`` - 1, the middle of each stretch before its halves."""
    stretches = [(0, count)]
    for begin, end in stretches:  # grows meanwhile
        if begin < end:
            yield (middle := (begin + end) // 2)
            stretches += [(begin, middle), (middle + 1, end)]


def _path_digests(ids: list[int], count: int) -> list[bytes]:
    digest, out = hashlib.md5(), []
    for turn in [0, *ids][:count]:
        digest.update(turn.to_bytes(8, "little"))
        out.append(digest.digest())
    return out


def _grow(pdf: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one range of distinct sequences; ``side`` marks the neighbours' nearest sequences (-1, 1)."""
    own, tree = pdf[pdf["side"] == 0], TurnTree()
    rows = sorted(zip(*(own[c].tolist() for c in ("ids", "sizes", "sequence", "copies", "conv_id")), strict=True), key=lambda r: list(r[0]))
    ends = {}
    for place in medians_first(len(rows)):
        ids, sizes, *rest = rows[place]
        ends[tree.insert(list(ids), list(sizes))] = rest
    count = len(tree.turn)

    path, counted_before, goes_on = [None] * count, set(), set()
    for ids, side in zip(pdf["ids"], pdf["side"], strict=True):
        if side:
            nodes = tree.walk(ids := [int(i) for i in ids])
            for node, digest in zip(nodes, _path_digests(ids, len(nodes)), strict=True):
                path[node] = digest
            if side < 0:
                counted_before.update(nodes)
            elif len(nodes) <= len(ids):
                goes_on.add(nodes[-1])

    members, least, children, leaves, saved = [0] * count, [LAST] * count, [0] * count, [0] * count, [0] * count
    sequence = [None] * count
    for node, (key, copies, conv_id) in ends.items():
        members[node], least[node], sequence[node] = copies, conv_id, key
    for node in range(count - 1, -1, -1):  # children come after their parents
        new = node not in counted_before
        saved[node] += (members[node] - new) * tree.size[node]
        if not tree.below[node] and node not in goes_on:
            leaves[node] = 1
        if node:
            up = tree.parent[node]
            members[up] += members[node]
            least[up] = min(least[up], least[node])
            children[up] += new
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    return pd.DataFrame({
        "depth": tree.depth, "conv_id": least, "parent_id": [least[p] for p in tree.parent], "n_convs": members,
        "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "sequence": sequence, "path": path,
        "parent_path": [None] + [path[p] for p in tree.parent[1:]]})


def prefix_tree(conversations: DataFrame, per_range: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """The tree of all openings of ``conversations`` (conv_id, turns: array of role and text), and who ends where.

    Returns its nodes and (sequence, conv_id) of all conversations. A node is one sequence of the first ``depth``
    turns, from the root with none. It has conv_id, the smallest of the conversations that start so; parent_conv_id, the same of
    its parent; n_convs, those conversations' number; n_children; n_leaves, the childless nodes from it on; and
    saved_tokens: the UTF-8 bytes of last texts that need not be read again, from it on. ``sequence`` leads to the
    conversations that end at the node, and is null if none does.

    A null role or text is empty, null turns are none. Rows of one conv_id are conversations of their own; those without
    one count, but name no node. An empty table has no nodes. Further columns are ignored. One task holds about
    ``per_range`` turns, and each conversation whole; equal conversations are counted before they meet.
    """
    ship_package(conversations.sparkSession)
    lists = stored(encode_turns(conversations), "turn_sequences")
    distinct = stored(lists.groupBy("sequence").agg(F.first("ids").alias("ids"), F.first("sizes").alias("sizes"),
                                                    F.count("*").alias("copies"), F.min("conv_id").alias("conv_id")), "distinct_sequences")
    ranges = row_count_partitions(distinct.agg(F.sum(F.size("ids") + 1)).first()[0] or 0, per_range)
    dealt = stored(distinct.repartitionByRange(ranges, "ids").withColumn("range", F.spark_partition_id()), "sequence_ranges")
    order = Window.orderBy("range")  # one row for each range
    ends = dealt.groupBy("range").agg(F.min("ids").alias("first"), F.max("ids").alias("last")).select(
        "range", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    guards = [ends.where(F.col(c).isNotNull()).select("range", F.col(c).alias("ids"), F.lit(side).alias("side"))
              for c, side in (("before", -1), ("after", 1))]
    rows = dealt.withColumn("side", F.lit(0)).unionByName(guards[0].unionByName(guards[1]), allowMissingColumns=True)
    nodes = stored(rows.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("copies", "conv_id")})
                   .groupBy("range").applyInPandas(_grow, _NODES), "range_nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = stored(nodes.where("path IS NOT NULL").groupBy("path").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums, F.max("sequence").alias("sequence"),
        F.max("parent_path").alias("parent_path")), "shared_nodes")
    inner = nodes.where("path IS NULL")
    below = inner.where("parent_path IS NOT NULL").drop("parent_id", "path").unionByName(merged.drop("path"))
    parents = merged.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_id"))
    nodes = inner.where("parent_path IS NULL").drop("path").unionByName(below.join(parents, "parent_path", "left"))
    known = lambda c: F.when(F.col(c) < LAST, F.col(c))
    return nodes.select(
        known("conv_id").alias("conv_id"), "depth", F.when(F.col("depth") > 0, known("parent_id")).alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", "saved_tokens", "sequence"), lists.select("sequence", known("conv_id").alias("conv_id"))


def id_list_digests(ends: DataFrame) -> DataFrame:
    """(sequence, ends_sha256): the SHA-256 of each sequence's conv_ids in decimal, ascending, joined by commas.

    Ids are first joined within blocks of 4,096 numbers, so the task that reads a long list gets few rows, one by one.
    """
    blocks = (ends.where("conv_id IS NOT NULL").groupBy("sequence", F.shiftright("conv_id", 12).alias("block"))
              .agg(F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for sequence, ids in zip(batch.column("sequence").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if sequence == now:
                    state.update(b"," + ids.encode())
                else:
                    done += [(now, state.hexdigest())] if state else []
                    now, state = sequence, hashlib.sha256(ids.encode())
            yield _digests(done)
        yield _digests([(now, state.hexdigest())] if state else [])

    return (blocks.repartition("sequence").sortWithinPartitions("sequence", "block").select("sequence", "ids")
            .mapInArrow(digest, "sequence binary, ends_sha256 string"))


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                           names=["sequence", "ends_sha256"])


def describe_openings(conversations: DataFrame, per_range: int = 100_000) -> DataFrame:
    """The nodes of :func:`prefix_tree`, each with a digest of the conversations that end there."""
    nodes, ends = prefix_tree(conversations, per_range)
    nodes = stored(nodes, "tree_nodes")
    ended = nodes.where("sequence IS NOT NULL").join(id_list_digests(ends), "sequence", "left")
    none = hashlib.sha256().hexdigest()
    return (nodes.where("sequence IS NULL").unionByName(ended, allowMissingColumns=True).drop("sequence")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(none))))
