"""Word shingles of many texts at once, as 64-bit hashes in NumPy.

Words are maximal runs of bytes other than space and the control
characters tab to carriage return, with A-Z lower-cased.  A text's
shingles are its distinct runs of ``width`` words; a shorter text has its
whole word sequence as its only shingle, a text without words has none.
Hashing works on the bytes of a whole slice of texts, so the cost per
text does not depend on a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

U64 = np.uint64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
# Fixed random value per byte; the seed makes hashes equal on every machine.
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
_BASE = U64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 4 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = values ^ (values >> U64(30))
    values = values * U64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> U64(27))
    values = values * U64(0x94D049BB133111EB)
    return values ^ (values >> U64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse modulo 2**64."""
    inverse = U64(pow(int(_BASE), -1, 2**64))
    up, down = np.full(n, _BASE), np.full(n, inverse)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_UP, _DOWN = _powers(1 << 12)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and starting byte of every word in an array of lower-cased bytes."""
    if not len(data):
        return np.empty(0, U64), np.empty(0, np.int64)
    gap = _SPACE[data]
    first = ~gap
    first[1:] &= gap[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, U64), starts
    last = ~gap
    last[:-1] &= gap[1:]
    lengths = np.flatnonzero(last) - starts + 1
    # Position of each byte inside its word, folded so that long words stay in the table.
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))), axis=0) \
        if starts[0] == 0 else np.concatenate(
            [np.zeros(starts[0], np.int64),
             np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))])
    low, high = place & 4095, place >> 12
    value = mix(_BYTE[data] + high.astype(U64)) * _UP[low]
    value[gap] = 0
    return mix(np.add.reduceat(value, starts) + lengths.astype(U64)), starts


def _slices(texts: list) -> Iterator[tuple[int, list[bytes]]]:
    """Encoded texts in runs of a few megabytes, each with the index of its first text."""
    part, size, begin = [], 0, 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass").lower()
        part.append(raw)
        size += len(raw)
        if size >= _SLICE_BYTES:
            yield begin, part
            part, size, begin = [], 0, i + 1
    if part:
        yield begin, part


def shingle_sets(texts: list, width: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, in order."""
    for _, raws in _slices(texts):
        data = np.frombuffer(b"\n".join(raws), np.uint8)
        words, starts = word_hashes(data)
        ends = np.cumsum([len(r) + 1 for r in raws])
        cuts = np.searchsorted(starts, ends - 1, side="left")
        begin = 0
        runs = np.zeros(max(0, len(words) - width + 1), U64)
        for k in range(width):
            runs = mix(runs * _BASE + words[k:k + len(runs)] + U64(k + 1))
        for cut in cuts:
            n = cut - begin
            if n >= width:
                yield np.unique(runs[begin:cut - width + 1])
            elif n:
                short = np.zeros(1, U64)
                for k in range(n):
                    short = mix(short * _BASE + words[begin + k:begin + k + 1] + U64(k + 1))
                yield mix(short + U64(n))
            else:
                yield np.empty(0, U64)
            begin = cut
