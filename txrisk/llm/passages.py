"""Remove passages that an earlier document already holds.

Consecutive windows of words that share a minimiser travel to its bucket as one packed string, a super-k-mer;
sorting the windows there finds each one's first document exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.arrays import split_words, window_hashes, word_hashes
from txrisk.llm.frames import map_batches, read_documents
from txrisk.llm.substrings import covered, with_windows
from txrisk.llm.windows import WindowRule, keyed, repeated_windows

GRAM = 8


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data, starts, _, first = split_words(texts)
    return word_hashes(data, starts), first


def word_rule(length: int) -> WindowRule:
    """Passages of ``length`` words (at least 8), those after a passage's first document counting."""

    def pack(text: bytes, first: np.ndarray, last: np.ndarray) -> list[bytes]:
        words = text.split()  # of bytes: at ASCII white space
        return [b" ".join(words[a:b + length]) for a, b in zip(first, last, strict=True)]

    return WindowRule(length, GRAM, True, _words, pack,
                      lambda grams, at, keep: window_hashes(grams, at, length, GRAM))


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Each document without words in any passage of ``length`` words that starts in a document of smaller doc_id.

    Returns doc_id, n_words, n_removed and ``kept``, the other words joined by single spaces. Words part at ASCII
    white space; passages are judged on the input. Null texts have no words; a null doc_id is smaller than
    none; rows of one doc_id never remove each other's words. Further columns are ignored.
    """
    docs = keyed(docs)

    def work(batch: pa.RecordBatch):
        rows = {"doc_id": batch.column("doc_id"), "n_words": [], "n_removed": [], "kept": []}
        for text, first, last in zip(*(batch.column(c).to_pylist() for c in ("text", "first", "last")), strict=True):
            words = (text or "").encode().split()
            begin, end = covered(len(words), np.array(first), np.array(last), length) if first else ([], [])
            kept = [w for a, b in zip([0, *end], [*begin, len(words)], strict=True) for w in words[a:b]]
            rows["n_words"].append(len(words))
            rows["n_removed"].append(len(words) - len(kept))
            rows["kept"].append(b" ".join(kept))
        yield rows | {"kept": pa.array(rows["kept"], pa.binary()).cast(pa.string())}

    return map_batches(with_windows(docs, repeated_windows(docs, word_rule(length))), work,
                       "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document once passages of 50 words seen before are gone, as a digest."""
    return (remove_repeated_passages(read_documents(spark, data_dir))
            .withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept"))
