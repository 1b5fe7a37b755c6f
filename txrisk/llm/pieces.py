"""SentencePiece ids of merge-type vocabularies, merged by score and checked against the library."""

from __future__ import annotations

import hashlib
import heapq
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txrisk.llm.arrays import blocks
from txrisk.llm.encoder import IdTable, vocabulary_path
from txrisk.llm.frames import map_batches, read_documents

#: The visible mark that stands for a space in pieces.
MARK = "▁"
_WORD = re.compile(f"{MARK}+[^{MARK}]*")


class LibraryPieces(IdTable):
    """Piece ids of texts, the sentencepiece library encoding each distinct word once.

    No piece holds a mark after another character, so merges never leave a word and its leading marks.
    """

    def __init__(self, path: str, max_words: int = 1_000_000, max_ids: int = 8_000_000) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        self.pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        if any(MARK in p.lstrip(MARK) for p in self.pieces):
            raise ValueError(f"{path}: pieces span words")
        super().__init__(max_words, max_ids)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids by the library, which puts the first mark back itself; a lone mark is a piece."""
        ids = self.library.encode([w[1:].replace(MARK, " ") for w in words], num_threads=1)
        return [i or [self.library.piece_to_id(MARK)] for i in ids]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` joined, and where each text's ids start and end."""
        self._start_batch()
        codes, sizes = [], []
        for text in texts:
            words = _WORD.findall(MARK + text.replace(" ", MARK)) if text else []
            codes.extend(map(self._codes.__getitem__, words))
            sizes.append(len(words))
        new, self._codes.new = self._codes.new, []
        for i in range(0, len(new), 50_000):
            ids = self._encode_words(new[i:i + 50_000])
            counts = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
            self._add(self._known + np.arange(len(ids)), np.array(list(chain.from_iterable(ids)), dtype=np.uint32),
                      np.cumsum(counts) - counts)
            self._known += len(ids)
        return self._join(np.array(codes, dtype=np.int64), np.array(sizes, dtype=np.int64))


class AgendaPieces(LibraryPieces):
    """Piece ids by a score-ordered agenda of adjacent pairs, each batch's new words checked by the library."""

    def __init__(self, path: str, **limits: int) -> None:
        super().__init__(path, **limits)
        library = self.library
        plain = [i for i in range(len(self.pieces))
                 if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self._id = {self.pieces[i]: i for i in plain}
        self._cost = {self.pieces[i]: -library.get_score(i) for i in plain if len(self.pieces[i]) > 1}
        self._byte = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]

    def merge(self, word: str) -> list[int]:
        """Merge the adjacent pair of best score, leftmost first, until no pair is a piece."""
        size, cost = len(word), self._cost.get
        end = list(range(1, size + 1))  # where the symbol that starts here ends; 0 once merged into another
        before = list(range(-1, size - 1))
        agenda = [(c, i, i + 2) for i in range(size - 1) if (c := cost(word[i:i + 2])) is not None]
        heapq.heapify(agenda)
        while agenda:
            _, left, stop = heapq.heappop(agenda)
            right = end[left]
            if not right or right >= size or end[right] != stop:
                continue  # one of the two has been merged since
            end[left], end[right] = stop, 0
            if stop < size:
                before[stop] = left
                if (c := cost(word[left:end[stop]])) is not None:
                    heapq.heappush(agenda, (c, left, end[stop]))
            if (i := before[left]) >= 0 and (c := cost(word[i:stop])) is not None:
                heapq.heappush(agenda, (c, i, stop))
        ids, at = [], 0
        while at < size:
            piece = word[at:end[at]]
            known = self._id.get(piece)
            ids.extend([known] if known is not None else [self._byte[b] for b in piece.encode()])
            at = end[at]
        return ids

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        merged = list(map(self.merge, words))
        if merged != (checked := super()._encode_words(words)):
            word = next(w for w, a, b in zip(words, merged, checked, strict=True) if a != b)
            raise ValueError(f"the library encodes {word!r} otherwise: not a merge-type vocabulary with byte fallback")
        return merged


@lru_cache(maxsize=1)
def library_pieces(path: str) -> LibraryPieces:
    """The worker's table of library-encoded words for the model file ``path``."""
    return LibraryPieces(path)


@lru_cache(maxsize=1)
def _agenda_pieces(path: str) -> AgendaPieces:
    return AgendaPieces(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Each document's piece ids with begin and end ids, and the text that the library decodes from them.

    Null and empty texts hold the begin and end ids alone and decode to an empty text. Rows are kept as
    they are, repeated ones included; columns beside doc_id and text are ignored.
    """

    def work(batch: pa.RecordBatch):
        texts, ids = batch.column("text").to_pylist(), batch.column("doc_id")
        for first, held in blocks(texts):
            encoder = _agenda_pieces(model)
            joined, bounds = encoder.encode([t or "" for t in texts[first:first + len(held)]])
            begin, end = encoder.library.bos_id(), encoder.library.eos_id()
            rows = [[begin, *joined[a:b].tolist(), end] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield {"doc_id": ids.slice(first, len(held)), "ids": rows,
                   "decoded": encoder.library.decode(rows, num_threads=1)}

    return map_batches(docs.select("doc_id", "text"), work, "doc_id bigint, ids array<int>, decoded string")


def piece_digests(docs: DataFrame, model: str) -> DataFrame:
    """Token counts and SHA-256 digests of the ids (little-endian unsigned 32-bit) and of the decoded text."""

    def work(batch: pa.RecordBatch):
        ids = batch.column("ids")
        flat, bounds = ids.flatten().to_numpy().astype("<u4"), np.concatenate(([0], np.cumsum(ids.value_lengths())))
        yield {"doc_id": batch.column("doc_id"), "n_tokens": np.diff(bounds),
               "ids_sha256": [hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
               "decoded_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in batch.column("decoded").to_pylist()]}

    return map_batches(encode_pieces(docs, model), work,
                       "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of every document through the piece vocabulary, to show that encoding loses nothing."""
    return piece_digests(read_documents(spark, data_dir), vocabulary_path("piece_bpe_32k.model"))
