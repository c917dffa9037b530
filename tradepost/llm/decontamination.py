"""Training documents that contain items of a benchmark.

The benchmark's items form a BM25 inverted index.  Every document is cut into
overlapping passages, each passage is a query against the index, and all items
whose score reaches a share of the item's own best score are retrieved.
Postings lie in blocks that know their largest impact, so a passage only looks
into blocks that could reach the threshold.  Retrieved items are confirmed by
comparing word runs of the question and words of the answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepost.llm.words import Words, chunks, runs
from tradepost.session import ship_package

K1, B = 1.2, 0.75
# Share of an item's own BM25 score that a passage has to reach.
THRESHOLD = 0.6
# Share of the question's word runs, and of the answer's words, to be found.
OVERLAP = 0.8
RUN = 5
# Blocks that an index's items are split into, and items held by one index.
BLOCKS, PORTION = 64, 50_000
# Words of half a passage, unless an item is longer.
HALF = 64

SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _split(text: str) -> tuple[str, str]:
    """Question and answer of an item: its last sentence is the answer."""
    parts = re.split(r"(?<=[.?!])\s+", text.strip())
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, text)


def _words(batch: pa.RecordBatch) -> Words:
    """Words of a batch's texts in lower case, letters beyond ASCII included."""
    return Words(pc.utf8_lower(batch.column("text")), bare=True)


def _share(wanted: np.ndarray, there: np.ndarray) -> float:
    return float(np.isin(wanted, there).mean()) if len(wanted) else 1.0


class ItemIndex:
    """BM25 impacts of items, each scaled so that the item's own text scores 1.

    Items of the same text are one item here; ``ids`` lists the ids of each.
    """

    def __init__(self, ids: list[int], texts: list[str]):
        same: dict[str, list[int]] = {}
        for number, text in zip(ids, pc.utf8_lower(pa.array(texts, pa.string())).to_pylist()):
            same.setdefault(text, []).append(number)
        texts, self.ids = list(same), list(same.values())
        words = Words(pa.array(texts, pa.string()), bare=True)
        self.half = max(HALF, int(words.counts.max(initial=0)))
        n, length = len(texts), np.maximum(words.counts, 1)
        self.terms, term = np.unique(words.hash, return_inverse=True)
        pairs, tf = np.unique(term * n + words.doc, return_counts=True) if n else (term, term)
        term, item = pairs // max(n, 1), pairs % max(n, 1)
        df = np.bincount(term, minlength=len(self.terms))
        idf = np.log1p((n - df + 0.5) / (df + 0.5))
        impact = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[item] * n / max(1, length.sum())))
        impact /= np.bincount(item, impact, n)[item]
        # Postings by term.  Candidates are fetched by open postings alone: those
        # of terms that few items hold, and of each item's rarest terms until the
        # others cannot reach the threshold without them.
        every = np.arange(len(self.terms) + 1)
        self.item, self.impact, self.at = item, impact, np.searchsorted(term, every)
        order = np.lexsort((df[term], item))
        ahead = np.cumsum(impact[order]) - impact[order]
        opens = df[term] <= max(3, n // 10)
        opens[order] |= 1 - (ahead - ahead[np.searchsorted(item[order], item[order])]) >= THRESHOLD - 1e-6
        self.open_item, self.open_impact = item[opens], impact[opens]
        self.open_at = np.searchsorted(term[opens], every)
        self.block_of = np.arange(n) * BLOCKS // max(n, 1)
        block = self.block_of[item]
        self.common = np.bincount(item, np.where(opens, 0, impact), n)
        self.rest = np.zeros(BLOCKS)
        np.maximum.at(self.rest, self.block_of, self.common)
        keys, where = np.unique(term[opens] * BLOCKS + block[opens], return_inverse=True)
        self.block_max = np.zeros(len(keys))
        np.maximum.at(self.block_max, where, self.open_impact)
        self.block = keys % BLOCKS
        self.block_at = np.searchsorted(keys // BLOCKS, every)
        # A small table of term hashes spares most words the search.
        self.hint = np.zeros(1 << 20, bool)
        self.hint[self.terms[np.diff(self.open_at) > 0] & np.uint64((1 << 20) - 1)] = True
        self.parts = []
        for text in texts:
            question, answer = (Words(pa.array([x]), bare=True).hash for x in _split(text))
            self.parts.append((np.unique(runs(question, RUN)), np.unique(question), np.unique(answer)))

    def _known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and term numbers of the hashes that the index has."""
        place = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[place] == hashes)
        return hit, place[hit]

    def _expand(self, at: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each term's postings: which occurrence, and the posting."""
        count = at[term + 1] - at[term]
        which = np.repeat(np.arange(len(term)), count)
        return which, np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + at[term][which]

    def search(self, words: Words) -> Iterator[tuple[int, int, float, float, float]]:
        """Text number, item number, score and overlaps of all items found."""
        if not len(self.terms) or not len(words.start):
            return
        hashes = words.hash
        # Passage p of a text covers its halves p and p + 1.
        halves = words.counts // self.half + 2
        base = np.cumsum(halves) - halves
        half = base[words.doc] + (np.arange(len(hashes)) - words.first[words.doc]) // self.half + 1
        near = np.flatnonzero(self.hint[hashes & np.uint64((1 << 20) - 1)])
        hit, term = self._known(hashes[near])
        own = half[near[hit]]
        which, posting = self._expand(self.block_at, term)
        each = own[which] * BLOCKS + self.block[posting]
        bound = np.bincount(each, self.block_max[posting], (base[-1] + halves[-1]) * BLOCKS).reshape(-1, BLOCKS)
        bound[:-1] += bound[1:]
        alive = bound + self.rest >= THRESHOLD
        # Within the blocks left, bound each item by the passage's own open postings.
        some = alive.any(axis=1)
        own, term = np.concatenate([own, own - 1]), np.tile(term, 2)
        own, term = own[some[own]], term[some[own]]
        which, posting = self._expand(self.open_at, term)
        left = alive[own[which], self.block_of[self.open_item[posting]]]
        pairs = np.unique(own[which][left] * len(self.open_item) + posting[left])
        passage, posting = np.divmod(pairs, len(self.open_item))
        found, back = np.unique(passage * len(self.ids) + self.open_item[posting], return_inverse=True)
        bound = np.bincount(back, self.open_impact[posting], len(found)) + self.common[found % len(self.ids)]
        found = found[bound >= THRESHOLD]
        passages = found // len(self.ids)
        seen = set()
        for passage in np.unique(passages):
            doc = int(np.searchsorted(base, passage, side="right")) - 1
            start = words.first[doc] + max(0, (passage - base[doc] - 1) * self.half)
            end = min(words.first[doc] + (passage - base[doc] + 1) * self.half, words.first[doc] + words.counts[doc])
            part = np.unique(hashes[start:end])
            _, terms = self._known(part)
            _, posting = self._expand(self.at, terms)
            score = np.bincount(self.item[posting], self.impact[posting], len(self.ids))
            for item in found[passages == passage] % len(self.ids):
                if score[item] < THRESHOLD:
                    continue
                if (doc, item) in seen:
                    continue
                question_runs, question_words, answer_words = self.parts[item]
                question = (_share(question_runs, np.unique(runs(hashes[start:end], RUN))) if len(question_runs)
                            else _share(question_words, part))
                answer = _share(answer_words, part)
                if question >= OVERLAP and answer >= OVERLAP:
                    seen.add((doc, item))
                    yield doc, int(item), float(score[item]), float(question), float(answer)


def _indexes(docs: DataFrame, benchmark: DataFrame) -> list:
    """Broadcast indexes that hold all items between them."""
    ship_package(docs.sparkSession)
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    portions = -(-items.count() // PORTION) or 1
    out = []
    for portion in range(portions):
        rows = (items.where(F.expr(f"pmod(xxhash64(item_id), {portions})") == portion)
                .orderBy("item_id", "text").collect())
        rows = [r for r in rows if Words(pa.array([r.text]), bare=True).counts[0]]
        out.append(docs.sparkSession.sparkContext.broadcast(
            ItemIndex([r.item_id for r in rows], [r.text for r in rows])))
    return out


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain a benchmark item, one row per document and item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id``, ``item_id``,
    ``score`` (BM25 of the first passage that holds the item, as a share of the
    item's own), ``question_overlap`` and ``answer_overlap``.

    Case and punctuation around words do not matter.  Null, empty and wordless
    texts match nothing, on either side.  A repeated row gives its rows again.

    Every task holds one index at a time, of about ``PORTION`` items at most; a
    larger benchmark is searched portion by portion.
    """
    def search(index) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, "text"):
                found = [(doc, number, *rest)
                         for doc, item, *rest in index.value.search(_words(batch))
                         for number in index.value.ids[item]]
                ids = batch.column("doc_id").take(pa.array([f[0] for f in found], pa.int64()))
                items = pa.array([f[1] for f in found], pa.int64())
                rest = [pa.array([f[k] for f in found], pa.float64()) for k in (2, 3, 4)]
                yield pa.RecordBatch.from_arrays(
                    [ids, items, *rest], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)

    return reduce(DataFrame.unionByName, map(search, _indexes(docs, benchmark)))


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, columns unchanged."""
    for index in _indexes(docs, benchmark):
        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, "text"):
                clean = np.ones(batch.num_rows, bool)
                clean[[f[0] for f in index.value.search(_words(batch))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
