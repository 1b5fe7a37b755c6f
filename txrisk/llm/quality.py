"""Quality rules on word repetition and on how well a public vocabulary fits the text.

A vocabulary trained on clean text cuts clean text into few, varied tokens. Symbol runs, shouting, tables
and broken encodings take more tokens a character, fall back to single bytes, or repeat few tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.arrays import SPACES, blocks, mix, split_words, word_hashes
from txrisk.llm.encoder import vocabulary_path
from txrisk.llm.frames import map_batches, read_documents, stored
from txrisk.llm.pieces import library_pieces

SYMBOLS = b"#*$%&|<>"
SCRIPTS = ("latin", "greek", "cyrillic", "semitic", "indic", "east_asian")

_SPACE = np.isin(np.arange(256), SPACES)
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
#: Script of a letter by the first byte of its UTF-8 form.
_SCRIPT = np.full(256, -1)
for _number, _bytes in enumerate([
        [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)], [0xCE, 0xCF], range(0xD0, 0xD4), range(0xD6, 0xDC),
        [0xE0], range(0xE3, 0xEE)]):
    _SCRIPT[list(_bytes)] = _number


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between consecutive bounds."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[bounds])


def repeated_words(words: np.ndarray, first: np.ndarray, window: int = 5) -> np.ndarray:
    """Words of each text that lie in a window of ``window`` words found twice or more in it."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if len(words) < window:
        return np.zeros(len(first) - 1, dtype=np.int64)
    keys = mix(text[window - 1:].astype(np.uint64))
    for step in range(window):
        keys = mix(keys + words[step:len(words) - window + 1 + step])
    whole = text[window - 1:] == text[:len(words) - window + 1]
    at = np.flatnonzero(whole)
    at = at[np.argsort(keys[at])]
    equal = keys[at[1:]] == keys[at[:-1]]
    twice = at[np.concatenate((equal, [False])) | np.concatenate(([False], equal))] if len(at) else at
    edges = np.bincount(twice, minlength=len(words) + 1) - np.bincount(twice + window, minlength=len(words) + 1)
    return _sums(np.cumsum(edges)[:len(words)] > 0, first)


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def token_fit(texts: list[str], model: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: tokens, byte-fallback tokens, and the entropy of its tokens in bits."""
    table = library_pieces(model)
    ids, bounds = table.encode(texts)
    fallback = np.char.startswith(np.array(table.pieces), "<0x")
    fallback[table.library.piece_to_id("<0x0A>")] = False  # line breaks are clean
    sizes = np.diff(bounds)
    keys = np.sort(np.repeat(np.arange(len(texts)), sizes) * len(table.pieces) + ids)
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else keys
    counts = np.diff(np.append(edges, len(keys)))
    spread = np.bincount(keys[edges] // len(table.pieces), counts * np.log2(counts), len(texts))
    return sizes, _sums(fallback[ids], bounds), np.log2(np.maximum(sizes, 1)) - spread / np.maximum(sizes, 1)


def measure_quality(docs: DataFrame, model: str) -> DataFrame:
    """All measures of every document, beside its doc_id and lang. Null texts have no words."""

    def work(batch: pa.RecordBatch):
        texts, ids = batch.column("text").to_pylist(), batch.column("doc_id")
        for row, held in blocks(texts):
            data, starts, _, first = split_words(held)
            bounds = np.concatenate(([0], np.cumsum([len(t) + 1 for t in held])))
            bounds[-1] -= 1
            begins = (data & 0xC0) != 0x80
            scripts = np.stack([_sums(_SCRIPT[data] == k, bounds) for k in range(len(SCRIPTS))])
            tokens, fallback, entropy = token_fit([t or "" for t in texts[row:row + len(held)]], model)
            yield {"doc_id": ids.slice(row, len(held)), "lang": batch.column("lang").slice(row, len(held)),
                   "n_words": np.diff(first),
                   "word_chars": _sums(begins & ~_SPACE[data], bounds), "n_symbols": _sums(_SYMBOL[data], bounds),
                   "n_dup_lines": list(map(repeated_lines, held)),
                   "n_repeat_words": repeated_words(word_hashes(data, starts), first),
                   "n_chars": [len(t or "") for t in texts[row:row + len(held)]],
                   "script": [SCRIPTS[k] for k in scripts.argmax(axis=0)],
                   "n_tokens": tokens, "n_fallback": fallback, "token_entropy": entropy}

    return map_batches(docs.select("doc_id", "text", "lang"), work, """doc_id bigint, lang string, n_words bigint, word_chars bigint,
        n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_chars bigint, script string, n_tokens bigint,
        n_fallback bigint, token_entropy double""")


#: Least distance of a band's edges from the median, as a share of it, where most documents measure alike.
LEAST_SLACK = {"chars_per_token": 0.10, "entropy_share": 0.25}


def language_bands(measures: DataFrame, spread: float = 4.0) -> DataFrame:
    """Per language, the band of each measure: its median and how far documents may lie from it.

    Taken from all documents that pass the base rules: ``spread`` times the distance of the quartiles.
    """
    quartiles = measures.where(~F.col("base_failed")).groupBy("language").agg(
        F.percentile_approx("fallback_share", 0.5, 10_000).alias("fallback_median"),
        *(F.percentile_approx(m, [0.25, 0.5, 0.75], 10_000).alias(m) for m in LEAST_SLACK))
    return quartiles.select("language", "fallback_median", *(
        column for m, least in LEAST_SLACK.items() for column in (
            F.col(m)[1].alias(f"{m}_median"),
            F.greatest(spread * (F.col(m)[2] - F.col(m)[0]), least * F.col(m)[1]).alias(f"{m}_slack"))))


def judge_quality(docs: DataFrame, model: str, most_fallback: float = 0.1) -> DataFrame:
    """Measures and verdict of every document: base_failed for short or repetitive texts, kept for good ones.

    A good text's characters a token and token entropy lie within its language's bands, wider for short
    texts, and at most ``most_fallback`` of its tokens above the language's median are single bytes. Texts without a
    language code are held against others of their script. Null and empty texts fail the base rules;
    repeated rows get one row each.
    """
    code = F.lower("lang").rlike("^[a-z]{2,3}$")  # bounds the table of bands by the number of such codes
    measures = stored(measure_quality(docs, model).withColumns({
        "language": F.when(code, F.lower("lang")).otherwise(F.col("script")),
        "chars_per_token": F.col("n_chars") / F.greatest("n_tokens", F.lit(1)),
        "entropy_share": F.col("token_entropy") / F.log2(F.greatest("n_tokens", F.lit(2))),
        "fallback_share": F.col("n_fallback") / F.greatest("n_tokens", F.lit(1)),
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    }), "quality")
    bands = language_bands(measures)
    fits = F.col("fallback_share") <= F.col("fallback_median") + most_fallback
    for measure in LEAST_SLACK:
        slack = F.col(f"{measure}_slack") * (1 + 100 / F.greatest("n_tokens", F.lit(1)))
        fits &= F.abs(F.col(measure) - F.col(f"{measure}_median")) <= slack
    return (measures.join(F.broadcast(bands), "language", "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(False)))
            .drop(*bands.drop("language").columns))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules' verdict on every document, with the measures behind it."""
    return judge_quality(read_documents(spark, data_dir), vocabulary_path("piece_bpe_32k.model"))
