"""Exact token counts without merging most words.

A vocabulary string that the tokenizer encodes alone as one token counts as one wherever it is a
whole pre-token. These strings are proven once, by encoding the vocabulary itself; only the other
pre-tokens go through the merges.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from txrisk.llm.arrays import blocks
from txrisk.llm.encoder import encode_all, open_vocabulary, vocabulary_path
from txrisk.llm.frames import map_batches, read_documents

#: The split pattern of the byte-level vocabularies: contractions, words, numbers, symbols, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Stands for the count of a word that may be split otherwise: makes its text's sum negative.
_UNSURE = -(1 << 40)


class TokenCounter:
    """Counts tokens of texts; ``max_words`` bounds the remembered counts of merged pre-tokens."""

    def __init__(self, path: str, max_words: int = 1_000_000) -> None:
        self._library, self._spaced = open_vocabulary(path)
        self._classes: dict[str, bool] = {}
        self._split = regex.compile(SPLIT).findall
        added = {t.content for t in self._library.get_added_tokens_decoder().values()}
        self._special = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        self.whole = self._prove(added)
        self._max_words = max_words
        self._counts = dict.fromkeys(self.whole, 1)

    def _prove(self, added: set[str]) -> list[str]:
        """Vocabulary strings that are one pre-token and that the merges turn into one token."""
        ids = [i for t, i in self._library.get_vocab(with_added_tokens=False).items() if t not in added]
        texts = [t for t in self._library.decode_batch([[i] for i in ids], skip_special_tokens=False)
                 if "\ufffd" not in t and self._split(t) == [t] and not self._strange(t)]
        encoded = self._library.encode_batch_fast(texts, add_special_tokens=False)
        return [t for t, e in zip(texts, encoded, strict=True) if len(e.ids) == 1]

    def _strange(self, word: str) -> bool:
        """Whether the library's split may class a character of ``word`` otherwise than :data:`SPLIT` does."""
        return not word.isascii() and not all(map(self._knows, word))

    def _knows(self, character: str) -> bool:
        if character not in self._classes:
            text = f"a{character}1 {character} b"
            spans = [m.span() for m in regex.finditer(SPLIT, text)]
            self._classes[character] = spans == [s for _, s in self._library.pre_tokenizer.pre_tokenize_str(text)]
        return self._classes[character]

    def _merge(self, words: list[str]) -> None:
        """Let the library merge the pre-tokens that are not proven, and remember their counts."""
        spaced = [w for w in words if w[0] == " " and len(w) > 1 and not w[1].isspace()]
        for i in range(0, len(spaced), 50_000):  # joined again, they part where a token starts with a space
            part = spaced[i:i + 50_000]
            ids = encode_all(self._library, ["".join(part[j:j + 500]) for j in range(0, len(part), 500)])
            starts = np.append(np.flatnonzero(self._spaced[ids]), len(ids))
            self._counts.update(zip(part, np.diff(starts).tolist(), strict=True))
        rest = [w for w in words if w not in self._counts]
        for i in range(0, len(rest), 50_000):
            part = rest[i:i + 50_000]
            encoded = self._library.encode_batch_fast(part, add_special_tokens=False)
            self._counts.update(zip(part, map(len, encoded), strict=True))
        self._counts.update((w, _UNSURE) for w in words if self._strange(w))

    def count(self, texts: list[str]) -> np.ndarray:
        """The tokens of each text, special strings counting as the library's default has them."""
        if len(self._counts) > self._max_words + len(self.whole):
            self._counts = dict.fromkeys(self.whole, 1)
        words, sizes, extra = [], [], np.zeros(len(texts), dtype=np.int64)
        for row, text in enumerate(texts):
            before = len(words)
            if self._special.search(text):
                parts = self._special.split(text)
                extra[row] = len(parts) - 1
                words += chain.from_iterable(map(self._split, parts))
            else:
                words += self._split(text)
            sizes.append(len(words) - before)
        if new := [w for w in set(words) if w not in self._counts]:
            self._merge(new)
        counts = list(map(self._counts.__getitem__, words))
        total = np.concatenate(([0], np.cumsum(np.array(counts, dtype=np.int64))))
        tokens = np.diff(total[np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))]) + extra
        for row in np.flatnonzero(tokens < 0):
            tokens[row] = len(self._library.encode(texts[row], add_special_tokens=False))
        return tokens


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Each document's UTF-8 bytes, tokens, and whether it has more than ``limit`` tokens.

    Null texts count as empty: no bytes, no tokens. Repeated rows and columns beside doc_id and text
    change nothing; an empty table gives an empty result.
    """

    def work(batch: pa.RecordBatch):
        texts, ids = batch.column("text").to_pylist(), batch.column("doc_id")
        for first, held in blocks(texts):
            rows = [t or "" for t in texts[first:first + len(held)]]
            tokens = _counter(vocabulary).count(rows)
            yield {"doc_id": ids.slice(first, len(held)), "n_bytes": list(map(len, held)),
                   "n_tokens": tokens, "over_limit": tokens > limit}

    return map_batches(docs.select("doc_id", "text"), work,
                       "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")


def count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, to plan training budgets and find texts over the model's limit."""
    return token_counts(read_documents(spark, data_dir), vocabulary_path("byte_bpe_50k.json"))
