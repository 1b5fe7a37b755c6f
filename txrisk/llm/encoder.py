"""Token ids of a byte-level vocabulary, each distinct chunk of text encoded once per worker."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

#: A single space between two other characters: no token of a byte-level vocabulary spans it from the left.
_CUT = re.compile(r"(?<=\S) (?=\S)")

#: How byte-level vocabularies write the space.
_SPACE = "\u0120"


def open_vocabulary(path: str):
    """The tokenizer of a vocabulary file, without truncation or padding, and which ids start with a space."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    vocabulary = library.get_vocab(with_added_tokens=True)
    spaced = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    spaced[[i for token, i in vocabulary.items() if token[0] == _SPACE]] = True
    return library, spaced


def encode_all(library, texts: list[str]) -> np.ndarray:
    """The ids of all texts, joined."""
    parts = [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]
    return np.array(list(chain.from_iterable(parts)), dtype=np.uint32)


class _Codes(dict):
    """Numbers chunks of text as they appear and keeps the new ones in order."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self[chunk] = code = len(self)
        self.new.append(chunk)
        return code


class IdTable:
    """Ids of numbered chunks of text; starts anew beyond its limits, which bounds a worker's memory."""

    def __init__(self, max_chunks: int, max_ids: int) -> None:
        self._limits = max_chunks, max_ids
        self._reset()

    def _reset(self) -> None:
        self._codes = _Codes()
        self._ids = np.empty(1 << 16, dtype=np.uint32)
        self._from = np.zeros(1 << 16, dtype=np.int64)
        self._count = np.zeros(1 << 16, dtype=np.int32)
        self._loose = np.zeros(1 << 16, dtype=bool)
        self._used = self._known = 0

    def _start_batch(self) -> None:
        if self._known > self._limits[0] or self._used > self._limits[1]:
            self._reset()

    def _add(self, codes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> None:
        if not len(codes):
            return
        while self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate((self._ids, np.empty_like(self._ids)))
        while codes[-1] >= len(self._count):
            self._from, self._count, self._loose = (
                np.concatenate((a, np.zeros_like(a))) for a in (self._from, self._count, self._loose))
        self._ids[self._used:self._used + len(ids)] = ids
        self._from[codes] = self._used + starts
        self._count[codes] = np.diff(np.append(starts, len(ids)))
        self._used += len(ids)

    def _join(self, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks in turn, and the bounds of texts that have ``sizes`` chunks each."""
        counts = self._count[codes].astype(np.int64)
        ends = np.cumsum(counts)
        at = np.repeat(self._from[codes] - (ends - counts), counts)
        at += np.arange(len(at))
        return self._ids[at], np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(sizes)))]


class ChunkEncoder(IdTable):
    """Encodes texts exactly as ``tokenizers`` does, at many times its speed on repetitive text.

    The pre-tokeniser of a byte-level vocabulary always breaks before a single space that stands
    between two other characters, so a text's ids are those of its space-delimited chunks in turn. The
    library encodes each distinct chunk once; texts are then put together from a table of ids. The table
    starts anew once it holds ``max_chunks`` chunks or ``max_ids`` ids, which bounds a worker's memory.
    """

    def __init__(self, path: str, max_chunks: int = 1_000_000, max_ids: int = 8_000_000) -> None:
        self._library, self._spaced = open_vocabulary(path)
        super().__init__(max_chunks, max_ids)

    def _learn(self) -> None:
        """Have the library encode the chunks seen for the first time.

        Plain chunks are joined by single spaces again, which is where their ids part: only a chunk's
        first token starts with a space.
        """
        new, self._codes.new = self._codes.new, []
        if not new:
            return
        first = self._known
        loose = np.fromiter((not c or c[0] == "\0" or " " in c or c[0].isspace() or c[-1].isspace()
                             for c in new),
                            dtype=bool, count=len(new))
        plain = [c for c, odd in zip(new, loose, strict=True) if not odd]
        ids = encode_all(self._library, [" " + " ".join(plain[i:i + 500]) for i in range(0, len(plain), 500)])
        self._add(first + np.flatnonzero(~loose), ids, np.flatnonzero(self._spaced[ids]))
        for code in first + np.flatnonzero(loose):
            chunk = new[code - first]
            ids = encode_all(self._library, [chunk[1:] if chunk[:1] == "\0" else " " + chunk])
            self._add(np.array([code]), ids, np.zeros(1, dtype=np.int64))
            bare = chunk[1:] if chunk[:1] == "\0" else chunk
            self._loose[code] = not bare or bare[0].isspace() or bare[-1].isspace()
        self._known += len(new)

    def _number(self, rows: list[list[str]], marked: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The codes of all chunks, row after row, and the chunks in each row."""
        codes: list[int] = []
        for row in rows:
            if not marked:
                row[0] = "\0" + row[0]
            codes.extend(map(self._codes.__getitem__, row))
        self._learn()
        return np.array(codes, dtype=np.int64), np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` joined (unsigned 32-bit), and where each text's ids start and end."""
        self._start_batch()
        # a text that holds the mark of first chunks stays whole
        rows = [[t] if "\0" in t else t.split(" ") for t in texts]
        codes, sizes = self._number(rows)
        loose = np.flatnonzero(self._loose[codes])
        if len(loose):
            for i in np.unique(np.searchsorted(np.cumsum(sizes), loose, side="right")):
                if "\0" not in texts[i]:
                    rows[i] = _CUT.split(texts[i])
                    rows[i][0] = "\0" + rows[i][0]
            codes, sizes = self._number(rows, marked=True)
        return self._join(codes, sizes)


@lru_cache(maxsize=2)
def chunk_encoder(path: str) -> ChunkEncoder:
    """The worker's encoder for the vocabulary file ``path``, kept between batches and tasks."""
    return ChunkEncoder(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The vocabulary file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
