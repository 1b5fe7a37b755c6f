"""Texts of an Arrow batch as numpy arrays: words, their hashes, and windows that share a minimiser."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SPACES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True

#: One random 64-bit value per byte.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)

_ODD = np.random.default_rng(97).integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = np.uint64(31)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is unrelated to the input's."""
    x = (x ^ (x >> _SHIFT)) * _ODD[60]
    return (x ^ (x >> _SHIFT)) * _ODD[61]


def blocks(texts: list[str | None], max_bytes: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8 (null: empty) in blocks of about ``max_bytes``, with their first row."""
    first, held, size = 0, [], 0
    for row, text in enumerate(texts):
        data = (text or "").encode()
        if held and size + len(data) > max_bytes:
            yield first, held
            first, held, size = row, [], 0
        held.append(data)
        size += len(data)
    if held:
        yield first, held


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where each run of non-space bytes starts and ends."""
    word = np.concatenate(([False], ~_IS_SPACE[data], [False]))
    edges = np.flatnonzero(word[1:] != word[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, step: int = 1 << 17) -> np.ndarray:
    """A 64-bit hash of each word, from its bytes alone; ``starts`` as of :func:`word_spans`."""
    out = np.empty(len(starts), dtype=np.uint64)
    for i in range(0, len(starts), step):
        at = starts[i:i + step]
        end = starts[i + step] if i + step < len(starts) else len(data)
        part, at = data[at[0]:end], at - at[0]
        place = np.arange(len(part)) - np.repeat(at, np.diff(np.append(at, len(part))))
        values = mix(BYTE_VALUES[part] + place.astype(np.uint64) * _ODD[62])
        values[_IS_SPACE[part]] = 0  # what stands between words counts for nothing
        out[i:i + step] = np.add.reduceat(values, at)
    return mix(out)


def split_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of ``texts`` as (joined bytes, starts, ends, words before each text)."""
    data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
    starts, ends = word_spans(data)
    first = np.cumsum([0] + [len(t) + 1 for t in texts])
    return data, starts, ends, np.searchsorted(starts, first)


def gram_hashes(units: np.ndarray, gram: int) -> np.ndarray:
    """Hashes of all ``gram`` consecutive units (a power of two), by doubling."""
    width, level = 1, 0
    while width < gram:
        units = units[:-width] * _ODD[level] + units[width:]
        width, level = width * 2, level + 1
    return mix(units)


def window_hashes(grams: np.ndarray, at: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Hashes of the windows of ``length`` units that start at ``at``, from the hashes of their grams."""
    out = np.zeros(len(at), dtype=np.uint64)
    for level, place in enumerate([*range(0, length - gram, gram), length - gram]):
        out = out * _ODD[20 + level % 8] + grams[at + place]
        out ^= out >> _SHIFT
    return mix(out)


def minimiser_runs(units: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Consecutive windows of ``length`` units that share their smallest gram, for several texts at once.

    ``units`` joins the texts, text k being ``units[offsets[k]:offsets[k + 1]]``; fewer than 2^24
    units. Returns arrays (text, first window, last window, gram hash, hash of the run's units); windows
    count from their text's start. The smallest gram depends on a window's content alone, so equal
    windows always fall in runs of equal gram hash.
    """
    offsets = np.asarray(offsets, dtype=np.int64)
    full = np.flatnonzero(np.diff(offsets) >= length)
    if not len(full):
        return tuple(np.empty(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    grams = gram_hashes(units, gram)
    low = np.uint64((1 << 24) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    span, width = length - gram + 1, 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    place = (least & low).astype(np.int64)

    begin, final = offsets[full], offsets[full + 1] - length
    change = np.empty(len(place), dtype=bool)
    change[0], change[1:] = True, place[1:] != place[:-1]
    change[begin] = True
    starts = np.flatnonzero(change)
    text = np.searchsorted(begin, starts, side="right") - 1
    inside = (text >= 0) & (starts <= final[text])
    starts, text = starts[inside], text[inside]
    ends = np.minimum(np.append(starts[1:], len(place)) - 1, final[text])
    head, tail = (window_hashes(grams, at, length, gram) for at in (starts, ends))
    content = mix(head * _ODD[50] + tail * _ODD[51] + (ends - starts).astype(np.uint64))
    return full[text], starts - begin[text], ends - begin[text], grams[place[starts]], content


def tiles(sizes: list[int], length: int, most: int = 1 << 19) -> Iterator[list[tuple[int, int, int]]]:
    """Group texts of ``sizes`` units for :func:`minimiser_runs` as lists of (text, from, to).

    Long texts are cut into tiles that overlap by ``length - 1`` units, so every window lies in one tile.
    """
    held, total = [], 0
    for text, size in enumerate(sizes):
        for begin in range(0, size - length + 1, most):
            end = min(size, begin + most + length - 1)
            if held and total + end - begin > most:
                yield held
                held, total = [], 0
            held.append((text, begin, end))
            total += end - begin
    if held:
        yield held
