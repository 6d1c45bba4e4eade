"""Hashes of words and word windows, taken from Arrow text in bulk.

A word is a run of characters other than space and the control characters tab
to carriage return.  In UTF-8 those separators are single bytes, so whole Arrow
buffers are cut and hashed with array operations, without a Python string per
word.  Hashes depend on the words alone and agree between processes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the scratch arrays however long a text is.
BLOCK_BYTES = 1 << 16

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUE = _RANDOM.integers(1, 2**63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE_FOLDED = _BYTE_VALUE.copy()
_BYTE_VALUE_FOLDED[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on every input bit."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, BLOCK_BYTES + 1)
_INVERSE = _powers(pow(_BASE, -1, 2**64), BLOCK_BYTES + 1)


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of ``values[start:end]``; up to BLOCK_BYTES values."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _POWER[: len(values)], out=total[1:])
    return (total[ends] - total[starts]) * _INVERSE[starts]


def _block_words(block: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = np.zeros(len(block) + 2, dtype=np.int8)
    inside[1:-1] = ~_SEPARATOR[block]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, _sums(table[block], starts, ends)


class Words:
    """The words of some texts, in order.

    ``first[r]`` to ``first[r + 1]`` are the words of row ``r``; a null row has
    none.  ``start`` and ``end`` are byte places in ``data``.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        texts = texts.cast(pa.large_string())
        if texts.null_count:
            texts = texts.fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        self.data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
        table = _BYTE_VALUE_FOLDED if fold_case else _BYTE_VALUE
        low, high = int(offsets[0]), int(offsets[-1])
        pieces: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        carry = None  # a word that reaches over the end of its block
        at = low
        while at < high:
            stop = min(at + BLOCK_BYTES, high)
            block = self.data[at:stop]
            starts, ends, sums = _block_words(block, table)
            starts, ends = starts + at, ends + at
            if carry is not None:
                begun, value = carry
                if len(starts) and starts[0] == at:
                    starts[0], sums[0] = begun, (value + int(sums[0]) * pow(_BASE, at - begun, 2**64)) % 2**64
                else:
                    pieces.append((np.array([begun]), np.array([at]), np.array([value], dtype=np.uint64)))
                carry = None
            if stop < high and len(ends) and ends[-1] == stop:
                carry = (int(starts[-1]), int(sums[-1]))
                starts, ends, sums = starts[:-1], ends[:-1], sums[:-1]
            pieces.append((starts, ends, sums))
            at = stop
        empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        start, end, sums = (np.concatenate(x) for x in zip(empty, *pieces, strict=True))
        start, end, sums = self._cut_at_rows(start, end, sums, offsets, table)
        self.start, self.end = start, end
        self.hash = mix(sums)
        self.first = np.searchsorted(start, offsets, side="left")
        self.first[-1] = len(start)

    def _cut_at_rows(self, start, end, sums, offsets, table):
        """Texts lie end to end: part the words that run from one row into the next."""
        inner = np.unique(offsets[1:-1])
        word = np.searchsorted(start, inner, side="right") - 1
        crossing = (word >= 0) & (inner > start[word]) & (inner < end[word]) if len(start) else np.zeros(len(inner), bool)
        if not crossing.any():
            return start, end, sums
        cuts, word = inner[crossing], word[crossing]
        hit = np.unique(word)
        new_start = np.concatenate([start[hit], cuts])
        order = np.argsort(new_start)
        new_end = np.concatenate([cuts, end[hit]])
        new_end.sort()
        new_start = new_start[order]
        new_sums = np.array([_long_sum(table, self.data[s:e]) for s, e in zip(new_start, new_end, strict=True)], dtype=np.uint64)
        keep = np.ones(len(start), bool)
        keep[hit] = False
        start, end, sums = (np.concatenate(x) for x in ((start[keep], new_start), (end[keep], new_end), (sums[keep], new_sums)))
        order = np.argsort(start, kind="stable")
        return start[order], end[order], sums[order]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, width: int, seed: int = 0) -> np.ndarray:
        """Hash of the ``width`` words from each word on; 0 places at the end are left out."""
        n = len(self.hash) - width + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        values = mix(self.hash, seed) if seed else self.hash
        out = np.empty(n, dtype=np.uint64)
        step = BLOCK_BYTES - width
        for at in range(0, n, step):
            places = np.arange(min(step, n - at))
            out[at : at + step] = _sums(values[at : at + len(places) + width - 1], places, places + width)
        return mix(out, seed + width)

    def whole_windows(self, width: int) -> np.ndarray:
        """Which of ``windows(width)`` lie within one row."""
        n = max(0, len(self.hash) - width + 1)
        left = np.repeat(self.first[1:], self.counts)[:n] - np.arange(n)
        return left >= width


def _long_sum(table: np.ndarray, data: np.ndarray) -> int:
    total = 0
    for at in range(0, len(data), BLOCK_BYTES):
        part = data[at : at + BLOCK_BYTES]
        total += int(np.sum(table[part] * _POWER[: len(part)], dtype=np.uint64)) * pow(_BASE, at, 2**64)
    return total % 2**64


def row_slices(texts: pa.Array, most_bytes: int = 1 << 22) -> Iterator[slice]:
    """Slices of rows with at most so many bytes of text, or of one row."""
    sizes = np.diff(np.frombuffer(texts.cast(pa.large_string()).buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]) if len(texts) else np.zeros(0, np.int64)
    total, begun = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if total and total + size > most_bytes:
            yield slice(begun, row)
            total, begun = 0, row
        total += size
    if begun < len(sizes):
        yield slice(begun, len(sizes))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and hashes of all shingles: ``width`` consecutive words of a row.

    A row of fewer words has its whole sequence as one shingle; a row without
    words has none.
    """
    whole = words.whole_windows(width)
    rows = np.repeat(np.arange(len(words.counts)), words.counts)
    row, value = rows[: len(whole)][whole], words.windows(width)[whole]
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    if len(short):
        own = [short_sequence(words.hash[words.first[r] : words.first[r + 1]]) for r in short.tolist()]
        row, value = np.concatenate([row, short]), np.concatenate([value, np.array(own, dtype=np.uint64)])
    return row, value


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row, sorted by row and hash."""
    row, value = shingles(words, width)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def short_sequence(hashes: np.ndarray) -> np.uint64:
    """Hash of a whole sequence that is shorter than a shingle."""
    total = np.sum(hashes * _POWER[: len(hashes)], dtype=np.uint64)
    return mix(np.array([total], dtype=np.uint64), len(hashes))[0]
