"""Toxic documents and the sentences that make them so.

Labels exist for whole documents only.  A document is a bag of sentences: a
logistic model scores each sentence from its words, and a noisy-or combines
the scores, so a document is toxic when at least one sentence is.  Training
pushes the blame for a toxic document onto the sentences that explain it,
which is what later locates them.

Faint suspicions must not add up over the length of a text.  Sentences without
a weighted word add nothing, and the others support each other only within a
passage: a text is as toxic as its worst passage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepost.llm.frames import sample_each
from tradepost.llm.words import CHUNK_BYTES, Words, chunks, mix
from tradepost.session import ship_package

BITS = 18
# Labelled documents of either class that the model is fitted on at most.
SAMPLE = 2000
STEPS, RATE, SPARSITY, BIAS = 300, 0.5, 1e-4, -9.0
# A word or word beginning counts only if so many toxic documents hold it, and
# that many times more often than others do.
SUPPORT, LIFT = 5, 3
# Sentences of half a passage.
HALF = 16
RESULT = "struct<score:double,sentences:array<struct<start:int,end:int,score:double>>>"

_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?"]] = True


class Sentences:
    """Hashed features of each sentence of an Arrow string array.

    A sentence ends at a word ending in a full stop, exclamation or question
    mark, or at a line end.  Its features are its words without surrounding
    punctuation and their first four bytes.
    """

    def __init__(self, texts: pa.Array):
        words = self.words = Words(texts)
        start, end = words.trimmed()
        lines = np.concatenate([[0], np.cumsum(words.data == 10)])
        first = np.ones(len(start), bool)
        if len(start):
            first[1:] = (_STOP[words.data[words.end[:-1] - 1]] | (words.doc[1:] != words.doc[:-1])
                         | (lines[words.start[1:]] > lines[words.end[:-1]]))
        self.first = np.flatnonzero(first)
        self.doc = words.doc[self.first]
        mask = np.uint64((1 << BITS) - 1)
        whole = words.spans(start, end) & mask
        front = mix(words.spans(start, np.minimum(end, start + 4)) + np.uint64(1)) & mask
        self.features = np.stack([whole, front], axis=1).astype(np.int32)

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Score of each sentence, 0 without a weighted word."""
        if not len(self.first):
            return np.zeros(0)
        each = np.add.reduceat(weights[self.features].sum(axis=1, dtype=np.float64), self.first)
        return np.where(each > 0, 1 / (1 + np.exp(-np.clip(each + bias, -30, 30))), 0)


def _worst_passage(clean: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Smallest sum of ``clean`` over a passage of sentences, for each of ``n`` texts.

    Passage p of a text covers its halves p and p + 1.
    """
    count = np.bincount(doc, minlength=n)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    halves = count // HALF + 1
    base = np.cumsum(halves) - halves
    half = np.bincount(base[doc] + place // HALF, clean, halves.sum())
    before = np.append(0, half[:-1])[:len(half)]
    before[base] = 0
    return np.minimum.reduceat(half + before, base) if n else half


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Score and offending sentences of each text, in code points."""
        found = Sentences(texts)
        words, n = found.words, len(texts)
        p = found.scores(self.weights, self.bias)
        clean = _worst_passage(np.log1p(-np.minimum(p, 1 - 1e-12)), found.doc, n)
        bad = np.flatnonzero(p >= 0.5)
        last = np.append(found.first[1:], len(words.start)) - 1
        points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)]) if len(bad) else None
        at = points[words.offsets[found.doc[bad]]] if len(bad) else 0
        start = points[words.start[found.first[bad]]] - at if len(bad) else np.zeros(0)
        end = points[words.end[last[bad]]] - at if len(bad) else np.zeros(0)
        offsets = np.searchsorted(found.doc[bad], np.arange(n + 1))
        spans = pa.StructArray.from_arrays(
            [pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(p[bad])],
            ["start", "end", "score"])
        return pa.StructArray.from_arrays(
            [pa.array(np.abs(np.expm1(clean))), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), spans)],
            ["score", "sentences"])


def _bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text of every sentence, and the sentence of every feature."""
    docs, sentences, features = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    at = seen = 0
    for batch in chunks(pa.table({"text": texts}).combine_chunks().to_batches(), "text"):
        part = Sentences(batch.column("text"))
        number = np.repeat(np.arange(len(part.first)), np.diff(np.append(part.first, len(part.features))))
        docs.append(part.doc + at)
        sentences.append(np.tile(number + seen, 2).astype(np.int32))
        features.append(part.features.T.ravel())
        at, seen = at + batch.num_rows, seen + len(part.first)
    return np.concatenate(docs), np.concatenate(sentences), np.concatenate(features)


def fit(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Fit sentence weights from document labels (1 toxic, 0 not)."""
    doc, sentence, features = _bags(texts)
    holds = np.unique(doc[sentence] * (1 << BITS) + features) if len(features) else features
    bad = np.bincount(holds % (1 << BITS), toxic[holds >> BITS] == 1, 1 << BITS)
    good = np.bincount(holds % (1 << BITS), toxic[holds >> BITS] == 0, 1 << BITS)
    known = (bad >= SUPPORT) & (bad * (toxic == 0).sum() > LIFT * good * (toxic == 1).sum())
    features, sentence = features[known[features]], sentence[known[features]]
    # Sentences without a word that can get a weight add nothing here either.
    held, sentence = np.unique(sentence, return_inverse=True)
    doc = doc[held]
    weights, bias = np.zeros(1 << BITS), BIAS
    seen = np.full(1 << BITS, 1e-8)
    share = np.where(toxic == 1, 0.5 / max(1, (toxic == 1).sum()), 0.5 / max(1, (toxic == 0).sum()))
    for _ in range(STEPS if len(doc) else 0):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(sentence, weights[features], len(doc)) + bias, -30, 30)))
        clean = np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-9)), minlength=len(toxic)))
        pull = np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0) * share
        slope = np.bincount(features, (pull[doc] * p)[sentence], 1 << BITS)
        seen += slope ** 2
        rate = RATE / np.sqrt(seen)
        weights -= rate * slope
        weights = np.maximum(weights - rate * SPARSITY, 0)
    return ToxicityModel(weights.astype(np.float32), bias)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit the model on at most ``sample`` labelled documents of each class.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``.  The sample is drawn by a hash of the id, so it is the same in
    every run; its ids, bounded by ``sample``, go to every task.  Labels other
    than 0 and 1 are ignored; without any labelled document every score is near
    zero.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
    chosen = sample_each(labels, "toxic", "doc_id", sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toArrow()
    return fit(rows.column("text"), rows.column("toxic").to_numpy())


def toxicity(text: Column, model: ToxicityModel, docs: DataFrame) -> Column:
    """Column of ``score`` (0 to 1) and ``sentences`` (offending spans) of a text.

    Spans are code points, end exclusive.  A null, empty or wordless text
    scores 0.  ``docs`` names the session that runs the column.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def scored(texts: pa.Array) -> pa.Array:
        parts, at = [], 0
        sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        while at < len(texts):
            done = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, done + CHUNK_BYTES, side="right")))
            parts.append(shared.value.score(texts.slice(at, to - at)))
            at = to
        return pa.concat_arrays(parts) if parts else shared.value.score(texts)

    return scored(text)
