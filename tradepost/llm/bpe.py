"""Byte-pair encoding with a transducer for frequent words, and decoding.

White space separates words for good, so a word's token ids never depend on
its neighbours.  The corpus's most frequent words are compiled, with their ids
as outputs, into a minimal acyclic automaton whose words share beginnings and
endings.  Tasks map it into memory and look all words of a batch up at once;
words that it lacks go through the merge rules.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import tempfile
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepost.llm.words import chunks
from tradepost.session import ship_package, shared_root

# Words in the lexicon, and bytes of other words and ids that a Python worker remembers at most.
LEXICON, REMEMBERED = 100_000, 48 << 20
# What a remembered word takes besides its own bytes and those of its ids.
PER_WORD = 200
# Stands before a special token among the words of a text; no word has white space.
SPECIAL = "\n"
FILE = "word_bpe_49k.json"

# White space as the tokenizer sees it; str.split() also breaks at these four.
_SPACE = regex.compile(r"\p{White_Space}+")
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class MergeRules:
    """A tokenizer file of the kind "lower case, white space dropped, word ends"."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        if (steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"] or spec["post_processor"]
                or [p["type"] for p in split] != ["Split", "ByteLevel"] or model["type"] != "BPE"):
            raise ValueError(f"{path} describes another kind of tokenizer")
        vocabulary = model["vocab"]
        self.pieces = regex.compile(split[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, number in [*vocabulary.items(), *self.special.items()]:
            self.tokens[number] = token
        end = model["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters], np.int64)
        self.last = np.array([vocabulary[c + end] for c in letters], np.int64)
        pairs = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in model["merges"]]
        key = np.array([a << 32 | b for a, b, _ in pairs], np.int64)
        order = np.argsort(key)
        # Pairs by key, with their ranks; the last rank stands for "no merge".
        self.pairs, self.ranks = key[order], order
        self.merged = np.array([m for *_, m in pairs], np.int64)

    def words(self, text: str) -> list[str]:
        """Normalised words of a text; special tokens come as words of their own."""
        if "<|" in text and any(s in text for s in self.special):
            parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
            return [w for k, part in enumerate(parts) for w in ([SPECIAL + part] if k % 2 else self._plain(part))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        if not text.isascii():
            # Capital sigma has one lower-case form here, wherever it stands.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        if _SEPARATORS.search(text):
            return [w for w in _SPACE.split(text) if w]
        return text.split()

    def encode(self, words: list[str]) -> list[bytes]:
        """Token ids of normalised words, as the bytes of 32-bit numbers."""
        split = [(w,) if w.isalpha() or w[0] == SPECIAL else self.pieces.findall(w) for w in words]
        pieces = list(set().union(*split))
        ids = dict(zip(pieces, self._merge([p.encode() for p in pieces])))
        ids |= {SPECIAL + w: np.int32(i).tobytes() for w, i in self.special.items()}
        return [ids[own[0]] if len(own) == 1 else b"".join([ids[p] for p in own]) for own in split]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[place] == key, self.ranks[place], len(self.merged))

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Merge every piece's pair of lowest rank, leftmost first, until none is left.

        All pieces take a step at a time; a merged pair is always of higher
        rank than those it was made of, so equal pairs go from left to right.
        """
        long = {k: self._merge_long(p) for k, p in enumerate(pieces) if len(p) > 64}
        length = np.array([0 if k in long else len(p) for k, p in enumerate(pieces)], np.int64)
        owner = np.repeat(np.arange(len(pieces)), length)
        raw = np.frombuffer(b"".join(p for k, p in enumerate(pieces) if k not in long), np.uint8)
        ids = self.inner[raw]
        ends = np.cumsum(length)[length > 0] - 1
        ids[ends] = self.last[raw[ends]]
        none, done = len(self.merged), []
        rank = np.full(len(ids), none)
        rank[:-1] = np.where(owner[1:] == owner[:-1], self._rank(ids[:-1], ids[1:]), none)
        while len(ids):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            size = np.diff(np.append(first, len(ids)))
            low = np.repeat(np.minimum.reduceat(rank, first), size)
            over = low == none
            if over.any():
                done.append((owner[over], ids[over]))
                ids, owner, rank, low = ids[~over], owner[~over], rank[~over], low[~over]
                if not len(ids):
                    break
            at = np.flatnonzero(rank == low)
            at = at[np.append(True, owner[at[1:]] != owner[at[:-1]])]
            ids[at] = self.merged[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            ids, owner = ids[keep], owner[keep]
            rank = rank[keep]
            near = np.concatenate([at, at[at > 0] - 1])
            after = np.minimum(near + 1, len(ids) - 1)
            rank[near] = np.where((owner[near] == owner[after]) & (near < after),
                                  self._rank(ids[near], ids[after]), none)
        owner = np.concatenate([o for o, _ in done] or [owner])
        order = np.argsort(owner, kind="stable")
        ids = np.concatenate([i for _, i in done] or [ids])[order]
        bounds = (4 * np.searchsorted(owner[order], np.arange(len(pieces) + 1))).tolist()
        data = ids.astype(np.int32).tobytes()
        return [long[k] if k in long else data[i:j] for k, (i, j) in enumerate(zip(bounds, bounds[1:]))]

    def _merge_long(self, piece: bytes) -> bytes:
        """The same for one long piece, with its pairs in a heap."""
        ids = [*self.inner[list(piece[:-1])].tolist(), int(self.last[piece[-1]])]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        none, heap = len(self.merged), []

        def offer(left: np.ndarray) -> None:
            right = [after[k] for k in left]
            ranks = self._rank(np.array([ids[k] for k in left]), np.array([ids[k] for k in right]))
            for k, n, rank in zip(left, right, ranks.tolist()):
                if rank < none:
                    heapq.heappush(heap, (rank, k, ids[k], ids[n]))

        offer(range(len(ids) - 1))
        while heap:
            rank, k, left, right = heapq.heappop(heap)
            n = after[k]
            if ids[k] != left or n >= len(ids) or ids[n] != right:
                continue
            ids[k], ids[n], after[k] = int(self.merged[rank]), -1, after[n]
            if after[k] < len(ids):
                before[after[k]] = k
            offer([x for x in (before[k], k) if x >= 0 and after[x] < len(ids)])
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()


def compile_lexicon(words: dict[bytes, bytes]) -> bytes:
    """A minimal acyclic automaton of words that yields their ids.

    Every arc knows how many words of the lexicon come before those it leads
    to, so a path adds up to the word's place, under which its ids are stored.
    """
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []
    counts: list[int] = []

    def fixed(node: list) -> int:
        signature = node[0], tuple(node[1])
        if signature not in known:
            known[signature] = len(states)
            states.append(signature)
            counts.append(node[0] + sum(counts[target] for _, target in node[1]))
        return known[signature]

    ordered, path, previous = sorted(words), [[False, []]], b""
    for word in [*ordered, b""]:
        common = len(os.path.commonprefix([word, previous]))
        while len(path) > common + 1:
            node = path.pop()
            path[-1][1].append((previous[len(path) - 1], fixed(node)))
        path += [[False, []] for _ in word[common:]]
        path[-1][0] |= bool(word)
        previous = word
    root = fixed(path[0])
    arcs = []
    for state, (final, out) in enumerate(states):
        skipped = int(final)
        for byte, target in out:
            arcs.append((state << 8 | byte, target, skipped))
            skipped += counts[target]
    arcs = np.array(arcs, np.int64).reshape(-1, 3)
    ids = [np.frombuffer(words[w], np.int32) for w in ordered]
    parts = [arcs[:, 0], arcs[:, 1], arcs[:, 2], np.array([s[0] for s in states]),
             np.cumsum([0, *map(len, ids)]), np.concatenate(ids or [np.zeros(0, np.int32)])]
    head = np.array([root, *map(len, parts)])
    return np.concatenate([head, *parts]).astype(np.int64).tobytes()


class Lexicon:
    """A compiled lexicon, mapped into memory."""

    def __init__(self, compiled: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(compiled)
            file.flush()
            data = np.memmap(file, np.int64, "r")
        self.root, at = data[0], 7
        parts = []
        for n in data[1:7]:
            parts.append(data[at:at + n])
            at += n
        self.arcs, self.targets, self.skipped, self.final, self.offsets, self.ids = parts

    def places(self, words: list[bytes]) -> np.ndarray:
        """Place of each word in the lexicon, -1 for a word that it lacks."""
        place = np.full(len(words), -1)
        if not len(self.arcs) or not words:
            return place
        data = np.frombuffer(b"".join(words), np.uint8)
        length = np.fromiter(map(len, words), np.int64, len(words))
        start = np.cumsum(length) - length
        live, state, total = np.arange(len(words)), np.full(len(words), self.root), np.zeros(len(words), np.int64)
        step = 0
        while len(live):
            done = length[live] == step
            ended = done & (self.final[state] == 1)
            place[live[ended]] = total[ended]
            live, state, total = live[~done], state[~done], total[~done]
            key = state << 8 | data[start[live] + step]
            arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            hit = self.arcs[arc] == key
            live, state, total = live[hit], self.targets[arc[hit]], total[hit] + self.skipped[arc[hit]]
            step += 1
        return place


class Encoder:
    """Encodes batches of texts in one Python worker."""

    def __init__(self, rules: MergeRules, compiled: bytes):
        self.rules, self.lexicon, self.known, self.held = rules, Lexicon(compiled), {}, 0
        self.offsets = (4 * self.lexicon.offsets).tolist()
        self.ids = self.lexicon.ids.astype(np.int32).tobytes()

    def rows(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, as the bytes of 32-bit numbers."""
        split = [self.rules.words(text or "") for text in texts]
        if self.held > REMEMBERED:
            self.known, self.held = {}, 0
        new = [w for w in set().union(*split) if w not in self.known]
        places = self.lexicon.places([w.encode() for w in new]).tolist()
        unseen = [w for w, place in zip(new, places) if place < 0]
        self.known.update(zip(unseen, self.rules.encode(unseen)))
        self.known.update((w, self.ids[self.offsets[place]:self.offsets[place + 1]])
                          for w, place in zip(new, places) if place >= 0)
        self.held += sum(len(w) + len(self.known[w]) + PER_WORD for w in new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def encode(self, texts: list[str | None]) -> pa.Array:
        rows = self.rows(texts)
        offsets = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))


def frequent_words(docs: DataFrame, rules: MergeRules, count: int = LEXICON) -> list[str]:
    """The most frequent words of all texts, ``count`` at most.

    Words are taken down to a frequency that leaves no more than ``count``, so
    only those few ever reach the driver.  Words seen once are never frequent.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in chunks(batches, "text"):
            for text in batch.column("text").to_pylist():
                seen.update(rules.words(text or ""))
            if len(seen) * PER_WORD > REMEMBERED:
                yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values())],
                                                 ["word", "n"])
                seen = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                         ["word", "n"])

    shared_root(docs.sparkSession)
    words = (docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
             .where("n > 1").withColumn("step", F.floor(F.log2("n") * 8)).checkpoint())
    total, least = 0, None
    for row in sorted(words.groupBy("step").count().collect(), reverse=True):
        total += row["count"]
        if total > count:
            break
        least = row["step"]
    return sorted(row.word for row in words.where(F.col("step") >= least).select("word").collect()) if least is not None else []


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], FILE)


def _prepared(docs: DataFrame, tokenizer: str):
    """The rules and the compiled lexicon of frequent words, for all tasks."""
    ship_package(docs.sparkSession)
    rules = MergeRules(tokenizer)
    words = frequent_words(docs, rules)
    lexicon = compile_lexicon({w.encode(): ids for w, ids in zip(words, rules.encode(words))})
    return docs.sparkSession.sparkContext.broadcast((rules, lexicon))


def digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of token ids of every text, digest of the ids and digest of what they decode to.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids, one
    space between them) and ``decoded_sha256``.  Texts are read as ``encode``
    does.  Ids are never kept beyond their text, so this needs less memory than
    encoding and digesting one after the other.
    """
    shared = _prepared(docs, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*shared.value)
        numbers, tokens = list(map(str, range(len(encoder.rules.tokens)))), encoder.rules.tokens
        for batch in chunks(batches, "text"):
            out: list[tuple[int, str, str]] = []
            for row in encoder.rows(batch.column("text").to_pylist()):
                ids = memoryview(row).cast("i").tolist()
                out.append((len(ids), *(hashlib.sha256(" ".join(map(names.__getitem__, ids)).encode()).hexdigest()
                                        for names in (numbers, tokens))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([o[k] for o in out], kind) for k, kind in
                                           enumerate((pa.int64(), pa.string(), pa.string())))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    key = T.StructField("doc_id", docs.schema["doc_id"].dataType)
    return docs.select("doc_id", "text").mapInArrow(run, T.StructType([
        key, T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType())]))


def encode(docs: DataFrame, tokenizer: str, column: str = "ids") -> DataFrame:
    """Add the token ids of every text as an ``array<int>`` column.

    ``docs`` needs a string column ``text``; other columns stay.  A column that
    is already called ``column`` is replaced.  A null, empty or blank text has
    no ids.  Special tokens written out in a text are read as such.
    """
    shared = _prepared(docs, tokenizer)
    docs = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*shared.value)
        for batch in chunks(batches, "text"):
            ids = encoder.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, column])

    ids = T.StructField(column, T.ArrayType(T.IntegerType()))
    return docs.mapInArrow(run, T.StructType([*docs.schema, ids]))


def decode(ids: Column, tokenizer: str) -> Column:
    """Text of an ``array<int>`` of token ids: its tokens, one space between them."""
    tokens = MergeRules(tokenizer).tokens

    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        names = pa.array(tokens)
        return pc.binary_join(pa.ListArray.from_arrays(rows.offsets, names.take(rows.values)), " ")

    return text(ids)
