"""Words of many texts at once, as arrays over their UTF-8 bytes.

The operators that look at every word of a large corpus read Arrow batches and
work on whole arrays: a word is a pair of byte positions and a 64-bit hash,
never a Python string.  Upper-case ASCII letters are read as lower case, unless
asked otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text worked on at a time; about 40 bytes of arrays stand behind each.
CHUNK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Letters and digits; bytes beyond ASCII count as letters.
_LETTER = np.ones(256, bool)
_LETTER[[k for k in range(128) if not chr(k).isalnum()]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# An odd base and its inverse modulo 2^64 let any span's hash be read off one
# running sum.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all of them."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    out = np.zeros(max(0, n), np.uint64)
    for k in range(size if n > 0 else 0):
        out = out * np.uint64(0xA0761D6478BD642F) + words[k:n + k]
    return mix(out)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and the offsets of its texts.

    A null counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of an Arrow string array: ``start``, ``end``, ``doc`` and ``hash``.

    Words are runs of bytes other than the ASCII white space (space, tab, line
    feed, vertical tab, form feed, carriage return).  ``doc`` is the position
    of a word's text in the array, ``counts`` the number of words by text.
    """

    def __init__(self, texts: pa.Array, bare: bool = False, lower: bool = True):
        """``bare`` drops punctuation around words, and words of nothing else."""
        raw, self.offsets = text_bytes(texts)
        self.data = _LOWER[raw] if lower else raw
        n = len(self.data)
        inside = ~_SPACE[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = self.offsets[1:] > self.offsets[:-1]
        begins, ends = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        first[begins] = inside[begins]
        last[ends] = inside[ends]
        self.start = np.flatnonzero(first)
        self.end = np.flatnonzero(last) + 1
        if bare:
            start, end = self.trimmed()
            self.start, self.end = start[end > start], end[end > start]
        bounds = np.searchsorted(self.start, self.offsets)
        self.counts = np.diff(bounds)
        self.first = bounds[:-1]
        self.doc = np.repeat(np.arange(len(self.counts)), self.counts)
        powers, _ = _power_tables(n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[:n], out=self._sums[1:])

    def trimmed(self) -> tuple[np.ndarray, np.ndarray]:
        """Word spans without the punctuation marks at either end."""
        if not len(self.start):
            return self.start, self.end
        letters = np.flatnonzero(_LETTER[self.data])
        before = np.searchsorted(letters, self.end) - 1
        after = np.searchsorted(letters, self.start)
        filled = before >= after
        start, end = self.start.copy(), self.start.copy()
        start[filled], end[filled] = letters[after[filled]], letters[before[filled]] + 1
        return start, end

    @property
    def hash(self) -> np.ndarray:
        return self.spans(self.start, self.end)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal bytes give equal hashes."""
        _, inverse = _power_tables(len(self.data) + 1)
        return mix((self._sums[end] - self._sums[start]) * inverse[start])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words and the text of each, by text.

        A text with fewer words gives its whole sequence as one run; a text
        without words gives none.
        """
        words = self.hash
        out = runs(words, size)
        whole = self.doc[:len(out)] == self.doc[len(self.doc) - len(out):]
        hashes, docs = out[whole], self.doc[:len(out)][whole]
        for count in range(1, size):
            short = np.flatnonzero(self.counts == count)
            if len(short):
                value = np.full(len(short), count, np.uint64)
                for k in range(count):
                    value = mix(value + words[self.first[short] + k])
                hashes, docs = np.concatenate([hashes, value]), np.concatenate([docs, short])
        if np.any(docs[1:] < docs[:-1]):
            order = np.argsort(docs, kind="stable")
            hashes, docs = hashes[order], docs[order]
        return hashes, docs


def chunks(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a column's texts hold about ``limit`` bytes.

    A text longer than that comes alone and whole.
    """
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to
