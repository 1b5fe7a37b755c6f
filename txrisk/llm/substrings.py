"""Remove long strings, of bytes or of words, that occur more than once in a corpus.

Suffixes are ordered only as deep as the threshold, by most-significant-digit passes: the first digit is a
gram that each window's content selects, and suffixes alone in their group leave after every pass.
What is left in one group after the last digit is a repeated string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.arrays import BYTE_VALUES, SPACES, mix, split_words, word_hashes, word_spans
from txrisk.llm.frames import map_batches, read_documents
from txrisk.llm.windows import WindowRule, keyed, repeated_windows

GRAM, WORD_GRAM = 64, 8


def _bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_VALUES[np.frombuffer(b"".join(texts), dtype=np.uint8)], np.cumsum([0, *map(len, texts)])


def radix_passes(length: int, gram: int = GRAM):
    """Order windows by digits of two grams each, dropping those that no other window matches so far."""
    places = [*range(0, length - 2 * gram, 2 * gram), length - 2 * gram]

    def match(grams: np.ndarray, at: np.ndarray, keep: np.ndarray) -> np.ndarray:
        state, live = np.zeros(len(at), dtype=np.uint64), np.arange(len(at))
        for place in places:
            here = at[live] + place
            state[live] = mix(mix(state[live] + grams[here]) + grams[here + gram])
            order = np.argsort(state[live])
            equal = state[live[order[1:]]] == state[live[order[:-1]]]
            again = np.zeros(len(live), dtype=bool)
            again[order[1:][equal]] = again[order[:-1][equal]] = True
            live = live[again | keep[live]]
        return state

    return match


def byte_rule(length: int) -> WindowRule:
    """Strings of ``length`` bytes (at least 128), every occurrence of a repeated one counting."""
    return WindowRule(length, GRAM, False, _bytes,
                      lambda text, first, last: [text[a:b + length] for a, b in zip(first, last, strict=True)],
                      radix_passes(length))


def word_rule(length: int) -> WindowRule:
    """Strings of ``length`` words (at least 16), those after a string's first document counting."""

    def units(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data, starts, _, first = split_words(texts)
        return word_hashes(data, starts), first

    def pack(text: bytes, first: np.ndarray, last: np.ndarray) -> list[bytes]:
        starts, ends = word_spans(np.frombuffer(text, dtype=np.uint8))
        return [text[a:b] for a, b in zip(starts[first], ends[last + length - 1], strict=True)]

    return WindowRule(length, WORD_GRAM, True, units, pack, radix_passes(length, WORD_GRAM))


def covered(size: int, first: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal stretches (start, end) of ``size`` places covered by windows of ``length`` from first to last."""
    edges = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, last + length, -1)
    inside = np.concatenate(([False], np.cumsum(edges[:-1]) > 0, [False]))
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    return turns[::2], turns[1::2]


def with_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """:func:`keyed` documents with the lists ``first`` and ``last`` of their stretches of windows, null if none."""
    lists = windows.groupBy("key", "rank").agg(F.collect_set(F.struct("first", "last")).alias("w")).select(
        "key", "rank", "w.first", "w.last")
    return docs.join(lists.hint("shuffle_hash"), ["key", "rank"], "left")


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each document without the bytes of any string of ``length`` bytes that also starts anywhere else.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed stretches) and ``kept``, the other bytes in
    order. Strings are judged on the input and never cross documents; null texts count as empty. Repeated
    rows repeat each other, so long ones are removed whole. Further columns are ignored.
    """
    docs = keyed(docs)

    def work(batch: pa.RecordBatch):
        rows = {"doc_id": batch.column("doc_id"), "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for text, first, last in zip(*(batch.column(c).to_pylist() for c in ("text", "first", "last")), strict=True):
            data = (text or "").encode()
            begin, end = covered(len(data), np.array(first), np.array(last), length) if first else ([], [])
            kept = b"".join(data[a:b] for a, b in zip([0, *end], [*begin, len(data)], strict=True))
            for name, value in (("n_bytes", len(data)), ("n_removed", len(data) - len(kept)), ("n_spans", len(begin)),
                                ("kept", kept)):
                rows[name].append(value)
        yield rows

    return map_batches(with_windows(docs, repeated_windows(docs, byte_rule(length))), work,
                       "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def cut_repeated_words(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with ``text`` cut: each word goes that is part of ``length`` words in a row which an earlier document has too.

    The document of smallest doc_id keeps its copy; a null doc_id is smaller than none, and rows of one doc_id never cut each
    other. Words part at ASCII white space. Line breaks stay, and so do spaces before a cut. All rows and other columns stay as they are.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    others = F.struct(*(F.col(f"`{c}`") for c in rest)) if rest else F.struct(F.lit(0))
    whole = docs.select("doc_id", "text", others.alias("others"))
    rows = keyed(whole, "others")
    blank = tuple(bytes([s]) for s in SPACES if s in (0x09, 0x20))

    def cut(text: str, first: list[int], last: list[int]) -> str:
        data = text.encode()
        starts, ends = word_spans(np.frombuffer(data, dtype=np.uint8))
        kept, at = [], 0
        for begin, end in zip(*covered(len(starts), np.array(first), np.array(last), length), strict=True):
            kept.append(data[at:starts[begin]])
            at = int(ends[end - 1])
            while data[at:at + 1] in blank:
                at += 1
        return b"".join([*kept, data[at:]]).decode()

    def work(batch: pa.RecordBatch):
        lists = (batch.column(c).to_pylist() for c in ("text", "first", "last"))
        yield {"doc_id": batch.column("doc_id"), "others": batch.column("others"),
               "text": [cut(text, first, last) if first else text for text, first, last in zip(*lists, strict=True)]}

    found = map_batches(with_windows(rows, repeated_windows(rows, word_rule(length))), work, whole.schema)
    return found.select(*(c if c in ("doc_id", "text") else F.col(f"others.`{c}`") for c in docs.columns))


def deduplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document once repeated strings of 400 bytes are gone, as a digest."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
