"""Stretches of a text that repeat a passage over and over.

A run is a stretch of words with a period: words that far apart are equal, over
two periods at least.  Every scale looks for periods from ``low`` to below
``high``, twice as much.  A run of such a period holds one of the blocks that the
text is cut into at that scale, and repeats it one period later.  So each block is
compared with the window of words that follows it: the sum of squared differences
at every distance comes from one convolution, done exactly in whole numbers
modulo a prime by a number-theoretic transform.  Where the sum is zero the block
occurs again, and from that distance the run is extended word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepost.llm.words import Words, chunks, mix
from tradepost.session import ship_package

# A prime with roots of unity for all powers of two up to 2^23, and a generator.
PRIME, GENERATOR = 998_244_353, 3
# Words of the shortest run.
SHORTEST = 12
# Numbers that one convolution works on at a time.
BATCH = 1 << 18
RESULT = "struct<runs:array<struct<start:int,length:int,period:int>>,text:string>"

_roots: dict[tuple[int, bool], np.ndarray] = {}


def _powers(half: int, back: bool) -> np.ndarray:
    """Powers of a root of unity of order ``2 * half``, or of its inverse."""
    if (half, back) not in _roots:
        root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
        root, out = pow(root, -1, PRIME) if back else root, np.ones(1, np.int64)
        while len(out) < half:
            out = np.concatenate([out, out * pow(root, len(out), PRIME) % PRIME])
        _roots[half, back] = out
    return _roots[half, back]


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row, in bit-reversed order."""
    shape, half = rows.shape, rows.shape[1] // 2
    while half:
        pairs = rows.reshape(shape[0], shape[1] // (2 * half), 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % PRIME, (a - b) * _powers(half, False) % PRIME], axis=2)
        half //= 2
    return rows.reshape(shape)


def _back(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``_transform``."""
    shape, half = rows.shape, 1
    while half < shape[1]:
        pairs = rows.reshape(shape[0], shape[1] // (2 * half), 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _powers(half, True) % PRIME
        rows = np.stack([(a + b) % PRIME, (a - b) % PRIME], axis=2)
        half *= 2
    return rows.reshape(shape) * pow(shape[1], -1, PRIME) % PRIME


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sums of squared differences of each block and every stretch of its window, modulo the prime."""
    size = blocks.shape[1]
    length = 1 << (windows.shape[1] - 1).bit_length()
    wide = np.zeros((2, len(blocks), length), np.int64)
    wide[0, :, :size], wide[1, :, :windows.shape[1]] = blocks[:, ::-1], windows
    products = _back(_transform(wide[0]) * _transform(wide[1]) % PRIME)[:, size - 1:windows.shape[1]]
    squares = np.cumsum(np.pad(windows * windows % PRIME, ((0, 0), (1, 0))), axis=1)
    own = (blocks * blocks % PRIME).sum(axis=1, keepdims=True)
    return (own + squares[:, size:] - squares[:, :-size] - 2 * products) % PRIME


def _agreeing(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on, in the direction of ``step``, equal those one period later."""
    count, alive, width = np.zeros(len(at), np.int64), np.arange(len(at)), 8
    while len(alive):
        going = []
        for part in np.array_split(alive, 1 + len(alive) * width // BATCH):
            place = (at[part] + step * count[part])[:, None] + step * np.arange(width)
            later = place + period[part, None]
            fits = (place >= 0) & (later < len(words))
            equal = fits & (words[np.where(fits, place, 0)] == words[np.where(fits, later, 0)])
            found = np.where(equal.all(axis=1), width, equal.argmin(axis=1))
            count[part] += found
            going.append(part[found == width])
        alive, width = np.concatenate(going), min(2 * width, BATCH)
    return count


def runs_of(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, end and smallest period of all runs among numbered words, by start, then period.

    ``longest`` is the greatest length that a run can have.
    """
    n, found = len(words), np.zeros((0, 3), np.int64)
    order = np.argsort(words, kind="stable")
    again = np.full(n, n + 1)
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    values = (words % np.uint64(PRIME)).astype(np.int64)
    low, high, size = 1, 4, 4
    while low <= longest // 2:
        starts = np.arange(0, n - size - low + 1, size)
        # A block that recurs within the window has only words that do.
        starts = starts[again[:len(starts) * size].reshape(-1, size).max(axis=1, initial=0) < high]
        # Within a run of a short period, longer distances lead to the same run.
        code = np.zeros(n + 1, np.int64)
        np.maximum.at(code, found[:, 0], found[:, 1] * (len(found) + 1) + np.arange(1, len(found) + 1))
        code = np.maximum.accumulate(code)
        until, period = code // (len(found) + 1), np.append(n + 1, found[:, 2])[code % (len(found) + 1)]
        starts = starts[(until[starts] < starts + high + size) | (period[starts] > size)]
        hits = [np.zeros((0, 2), np.int64)]
        window = high - low + size - 1
        padded = np.append(values, np.full(high + size, PRIME - 1))
        for part in np.array_split(starts, max(1, min(len(starts), len(starts) * 2 * window // BATCH))):
            zero = squared_differences(padded[part[:, None] + np.arange(size)],
                                       padded[part[:, None] + low + np.arange(window)]) == 0
            block, distance = np.nonzero(zero)
            hits.append(np.stack([distance + low, part[block]], axis=1))
        distance, start = np.concatenate(hits).T
        new = (until[start] < start + distance + size) | (distance % period[start] != 0)
        distance, start = distance[new], start[new]
        order = np.lexsort([start, distance])
        distance, start = distance[order], start[order]
        # Blocks in a row that recur at one distance lie in one run.
        first = np.append(True, (distance[1:] != distance[:-1]) | (start[1:] != start[:-1] + size))[:len(start)]
        distance, start = distance[first], start[first]
        right, left = _agreeing(words, start, distance, 1), _agreeing(words, start - 1, distance, -1)
        own = np.stack([start - left, start + right + distance, distance], axis=1)
        length = own[:, 1] - own[:, 0]
        found = np.concatenate([found, own[(right >= size) & (length >= np.maximum(SHORTEST, 2 * distance))]])
        # Multiples of a run's period give the same stretch; the smallest counts.
        found = found[np.lexsort(found.T[[2, 1, 0]])]
        found = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[:len(found)]]
        low, high, size = high, 2 * high, high // 2
    return found[np.lexsort([found[:, 2], found[:, 0]])]


def _find(texts: pa.Array) -> pa.Array:
    """Runs of each text, and the text with every repeated passage left once."""
    words = Words(texts, lower=False)
    # Words of different texts never count as equal.
    numbered = mix(words.hash + mix(words.doc.astype(np.uint64) + np.uint64(1)))
    found = runs_of(numbered, int(words.counts.max(initial=0)))
    doc = words.doc[found[:, 0]]
    repeated = np.zeros(len(numbered) + 1, np.int64)
    np.add.at(repeated, found[:, 0] + found[:, 2], 1)
    np.add.at(repeated, found[:, 1], -1)
    repeated = np.cumsum(repeated) > 0
    out = []
    for text, first, count in zip(texts.to_pylist(), words.first.tolist(), words.counts.tolist()):
        own = (text or "").encode().split()
        if repeated[first:first + count].any():
            own = [w for w, gone in zip(own, repeated[first:first + count].tolist()) if not gone]
        out.append(b" ".join(own).decode())
    start = found[:, 0] - words.first[doc]
    spans = pa.StructArray.from_arrays(
        [pa.array(x.astype(np.int32)) for x in (start, found[:, 1] - found[:, 0], found[:, 2])],
        ["start", "length", "period"])
    offsets = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), spans), pa.array(out, pa.string())],
                                      ["runs", "text"])


def periodic_runs(text: Column, docs: DataFrame) -> Column:
    """Column of a text's ``runs`` and of the ``text`` without their repetitions.

    A run is a longest stretch of ``length`` words from word ``start`` on (the
    first is 0) in which words ``period`` apart are equal; the period is the
    smallest, and the length at least two periods and ``SHORTEST`` words.  Runs
    come by start, then period.  The text keeps the first period of each run and
    all words outside, joined by single spaces.  Words are parted by ASCII white
    space and compared exactly.  A null, empty or blank text has no runs and an
    empty text.  ``docs`` names the session that runs the column.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf(RESULT)
    def found(texts: pa.Array) -> pa.Array:
        parts = chunks(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text")
        return pa.concat_arrays([_find(part.column("text")) for part in parts] or [_find(texts)])

    return found(text)
