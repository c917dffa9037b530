"""Languages of texts, word by word, with a linear-chain conditional random field.

Each word is described by its form, its beginnings and endings and the letter
groups in it; learned transitions say how rarely a text changes its language.
Forward-backward gives every word's probability for each language, so texts
that switch languages come apart into their parts.  Long words, and so texts
written without spaces, are read in short pieces that count as words.

Chains are cut into blocks of ``SPAN`` words.  The blocks of a batch advance
together, and products of transition matrices carry the exact state across
block borders, so a text of any length costs no more steps than a short one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepost.llm.frames import sample_each
from tradepost.llm.words import CHUNK_BYTES, Words
from tradepost.session import ship_package

BITS = 18
SPAN = 64
GROUPS = 5
# Words of more bytes are cut into pieces of about so many; the features of a
# word see all of its bytes up to that length.
LONG, PIECE = 12, 8
# Documents of a language that the model is fitted on at most.
SAMPLE = 300
STEPS, RATE, DECAY = 15, 0.3, 1e-5
RESULT = "struct<lang:string,score:double,parts:array<struct<lang:string,start:int,end:int>>>"


def pieces(texts: pa.Array) -> Words:
    """The words of the texts, long ones cut between letters into even pieces."""
    words = Words(texts, bare=True)
    size = words.end - words.start
    parts = np.where(size > LONG, -(-size // PIECE), 1)
    word = np.repeat(np.arange(len(size)), parts)
    place = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
    start, end = words.start[word] + place * size[word] // parts[word], words.end[word]
    for _ in range(3):
        start += (place > 0) & (words.data[start] & 0xC0 == 0x80)
    inner = np.flatnonzero(place)
    end[inner - 1] = start[inner]
    words.start, words.end, words.doc = start, end, words.doc[word]
    words.counts = np.bincount(words.doc, minlength=len(texts))
    words.first = np.cumsum(words.counts) - words.counts
    return words


def features(words: Words) -> np.ndarray:
    """Feature numbers of every word; number 0 stands for "none"."""
    start, end = words.start, words.end
    mask = np.uint64((1 << BITS) - 1)
    spans = [(start, end)]
    spans += [(start, start + n) for n in (1, 2, 3)] + [(end - n, end) for n in (1, 2, 3, 4)]
    spans += [(start + k, start + k + 3) for k in range(1, GROUPS + 1)]
    out = np.zeros((len(start), len(spans)), np.int32)
    for k, (a, b) in enumerate(spans):
        fits = np.flatnonzero((a >= start) & (b <= end))
        out[fits, k] = ((words.spans(a[fits], b[fits]) + np.uint64(min(k, 8) * 0x9E3779B1)) & mask).astype(np.int32)
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def marginals(self, feature: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's language probabilities, and the expected transitions.

        ``counts`` are the numbers of words of the chains, in order.
        """
        k = len(self.languages)
        energy = self.weights[feature].sum(axis=1)
        emit = np.exp(energy - energy.max(axis=1, keepdims=True)) + 1e-12
        move = np.exp(self.moves - self.moves.max())
        # Words by block and step; places beyond a chain's end stay unused.
        per_chain = -(-counts // SPAN)
        first_block = np.cumsum(per_chain) - per_chain
        chain = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(emit)) - np.repeat(np.cumsum(counts) - counts, counts)
        block, step = first_block[chain] + place // SPAN, place % SPAN
        blocks = int(per_chain.sum())
        grid = np.ones((SPAN, blocks, k), emit.dtype)
        grid[step, block] = emit
        used = np.zeros((SPAN, blocks), bool)
        used[step, block] = True
        # The product of each block's matrices.
        whole = np.tile(np.eye(k), (blocks, 1, 1))
        for t in range(SPAN if (per_chain > 1).any() else 0):
            now = used[t]
            ahead = (whole[now] @ move) * grid[t, now][:, None, :]
            whole[now] = ahead / ahead.sum(axis=(1, 2), keepdims=True)
        # States at block borders, chain by chain.
        enter, leave = np.full((blocks, k), 1 / k), np.ones((blocks, k))
        for n in range(1, int(per_chain.max(initial=0))):
            at = first_block[per_chain > n] + n
            state = np.einsum("bi,bij->bj", enter[at - 1], whole[at - 1])
            enter[at] = state / state.sum(axis=1, keepdims=True)
        for n in range(int(per_chain.max(initial=0)) - 1, 0, -1):
            at = first_block[per_chain > n] + n
            state = np.einsum("bij,bj->bi", whole[at], leave[at])
            leave[at - 1] = state / state.sum(axis=1, keepdims=True)
        before = np.zeros((SPAN, blocks, k))
        state = enter
        for t in range(SPAN):
            before[t] = state
            ahead = (state @ move) * grid[t]
            state = np.where(used[t][:, None], ahead / ahead.sum(axis=1, keepdims=True), state)
        out = np.zeros((SPAN, blocks, k))
        crossings = np.zeros((k, k))
        state = leave
        for t in range(SPAN - 1, -1, -1):
            right = grid[t] * state
            both = (before[t] @ move) * right
            total = both.sum(axis=1, keepdims=True)
            out[t] = both / total
            crossings += move * ((before[t] / total * used[t][:, None]).T @ right)
            back = right @ move.T
            state = np.where(used[t][:, None], back / back.sum(axis=1, keepdims=True), state)
        return out[step, block], crossings

    def label(self, texts: pa.Array) -> pa.Array:
        """Main language, its share and the one-language parts of each text."""
        words, n = pieces(texts), len(texts)
        if not self.languages or not len(words.start):
            share, main = np.zeros(n), np.full(n, -1)
            cut, lang = np.zeros(0, np.int64), np.zeros(0, np.int64)
        else:
            sure, _ = self.marginals(features(words), words.counts)
            sums = np.stack([np.bincount(words.doc, column, n) for column in sure.T], axis=1)
            main = np.where(words.counts > 0, sums.argmax(axis=1), -1)
            share = sums.max(axis=1) / np.maximum(words.counts, 1)
            best = sure.argmax(axis=1)
            cut = np.flatnonzero(np.append(True, (best[1:] != best[:-1]) | (words.doc[1:] != words.doc[:-1])))
            lang = best[cut]
        names = pa.array([*self.languages, "und"])
        points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        doc = words.doc[cut]
        last = np.append(cut[1:], len(words.start))[:len(cut)] - 1
        base = points[words.offsets[doc]]
        parts = pa.StructArray.from_arrays(
            [names.take(pa.array(lang)), pa.array((points[words.start[cut]] - base).astype(np.int32)),
             pa.array((points[words.end[last]] - base).astype(np.int32))], ["lang", "start", "end"])
        offsets = np.searchsorted(doc, np.arange(n + 1)).astype(np.int32)
        return pa.StructArray.from_arrays(
            [names.take(pa.array(np.where(main < 0, len(self.languages), main))), pa.array(np.minimum(share, 1.0)),
             pa.ListArray.from_arrays(pa.array(offsets), parts)], ["lang", "score", "parts"])


def fit(texts: pa.Array, langs: list[str], seed: int = 7) -> LanguageModel:
    """Fit the field on texts of one language each.

    Training chains are spans of 10 to 40 words from random places of random
    texts, four to a chain, so that transitions are learned from switches too.
    """
    languages = sorted(set(langs))
    words = pieces(texts)
    model = LanguageModel(languages, np.zeros((1 << BITS, len(languages)), np.float32),
                          np.eye(len(languages)) * 2)
    filled = np.flatnonzero(words.counts)
    if not len(filled):
        return model
    feature, number = features(words), np.array([languages.index(x) for x in langs])
    rng = np.random.default_rng(seed)
    picked, truth, counts = [], [], []
    for _ in range(max(1500, 2 * len(filled))):
        size = 0
        doc = rng.choice(filled)
        for _ in range(4):
            doc = rng.choice(filled) if rng.random() < 0.3 else doc
            length = min(int(rng.integers(10, 40)), int(words.counts[doc]))
            at = words.first[doc] + int(rng.integers(0, words.counts[doc] - length + 1))
            picked.append(np.arange(at, at + length))
            truth.append(np.full(length, number[doc]))
            size += length
        counts.append(size)
    feature, truth, counts = feature[np.concatenate(picked)], np.concatenate(truth), np.array(counts)
    inside = np.ones(len(truth), bool)
    inside[np.cumsum(counts) - counts] = False
    k = len(languages)
    told = np.bincount(truth[np.flatnonzero(inside) - 1] * k + truth[inside], minlength=k * k).reshape(k, k)
    seen, seen_moves = np.full(model.weights.shape, 1e-6), np.full((k, k), 1e-6)
    flat = feature.ravel()
    for _ in range(STEPS):
        sure, crossings = model.marginals(feature, counts)
        sure[np.arange(len(truth)), truth] -= 1
        slope = np.stack([np.bincount(flat, np.repeat(column, feature.shape[1]), 1 << BITS) for column in sure.T],
                         axis=1) / len(truth)
        slope[0] = 0
        seen += slope ** 2
        model.weights -= (RATE * (slope / np.sqrt(seen) + DECAY * model.weights)).astype(np.float32)
        slope = (crossings - told) / len(truth)
        seen_moves += slope ** 2
        model.moves -= RATE * slope / np.sqrt(seen_moves)
    return model


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit the model on at most ``sample`` documents of each language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows without a text or
    language are left out.  The sample is drawn by a hash of the id;
    its ids, bounded by ``sample``, go to every task.
    """
    known = docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "lang").distinct()
    chosen = sample_each(known, "lang", "doc_id", sample)
    rows = docs.join(F.broadcast(chosen), ["doc_id", "lang"]).orderBy("doc_id", "text").select("text", "lang").toArrow()
    return fit(rows.column("text"), rows.column("lang").to_pylist())


def language(text: Column, model: LanguageModel, docs: DataFrame) -> Column:
    """Column of a text's main ``lang``, its ``score`` and its ``parts``.

    The score is the mean probability of the language over all words; parts are
    runs of words of one language, in code points, the end exclusive.  A text
    that is null or has no letter is ``und`` with score 0 and has no parts.
    ``docs`` names the session that runs the column.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def labelled(texts: pa.Array) -> pa.Array:
        parts, at = [], 0
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        while at < len(texts):
            done = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, done + CHUNK_BYTES, side="right")))
            parts.append(shared.value.label(texts.slice(at, to - at)))
            at = to
        return pa.concat_arrays(parts) if parts else shared.value.label(texts)

    return labelled(F.when(text.rlike(r"\p{L}"), text))
