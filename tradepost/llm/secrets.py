"""Credentials left in texts: known patterns, and formats learned from examples.

Three patterns find assigned secrets, access keys and long hexadecimal runs.
Beyond them, probabilistic automata are inferred from labelled credentials: a
prefix tree of their character classes is built for each kind, and states whose
continuations do not differ significantly are merged.  One more automaton is
inferred from ordinary long words.  Every long run of credential characters in
a text is scored by how much likelier a credential format makes it than
ordinary writing does.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepost.llm.frames import free_name, sample_each
from tradepost.llm.words import chunks
from tradepost.session import shared_root, ship_package

KINDS = ("assign", "access", "hex", "format")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_KEYWORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

# Labelled strings of a kind that an automaton is inferred from at most.
SAMPLE = 400
# Significance of a difference that keeps two states apart.
ALPHA = 0.05
# Mean log-likelihood ratio per character that makes a candidate a credential.
MARGIN = 0.7

# Character classes: a-f, other small letters, A-F, other capitals, digits, marks.
_CLASSES = {c: k for k, group in enumerate(("abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ",
                                            "0123456789", "+/_=-.")) for c in group}
_END, _SYMBOLS = 6, 7

_LETTERS_DIGITS = string.ascii_letters + string.digits
# Published forms of credentials that no pattern above finds: beginning, characters that follow, and their number.
PUBLISHED = {
    "code host token": ("ghp_", _LETTERS_DIGITS, 36),
    "session key": ("ASIA", string.ascii_uppercase + string.digits, 16),
    "cloud secret": ("", _LETTERS_DIGITS + "+/", 40),
    "payment key": ("sk_live_", _LETTERS_DIGITS, 24),
    "maps key": ("AIza", _LETTERS_DIGITS + "_-", 35),
}


class Automaton:
    """A probabilistic automaton inferred by merging compatible prefix-tree states."""

    def __init__(self, examples: list[str]):
        self.counts = [[0] * _SYMBOLS]
        self.next: list[dict[int, int]] = [{}]
        for example in examples:
            state = 0
            for symbol in map(_CLASSES.__getitem__, example):
                self.counts[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.counts.append([0] * _SYMBOLS)
                state = self.next[state][symbol]
            self.counts[state][_END] += 1
        kept = self._merge_states()
        place = {state: k for k, state in enumerate(kept)}
        self.next = [{symbol: place[target] for symbol, target in self.next[state].items()} for state in kept]
        self.counts = [self.counts[state] for state in kept]
        self.costs = [[math.log((n + 0.1) / (sum(row) + 0.1 * _SYMBOLS)) for n in row] for row in self.counts]

    def _merge_states(self) -> list[int]:
        """Merge compatible states; returns those that are left."""
        kept = [0]
        while True:
            edge = [(-sum(self.counts[t]), t, s, c) for s in kept for c, t in self.next[s].items() if t not in kept]
            if not edge:
                return kept
            _, state, parent, symbol = min(edge)
            twin = next((k for k in kept if self._compatible(k, state)), None)
            if twin is None:
                kept.append(state)
            else:
                self.next[parent][symbol] = twin
                self._fold(twin, state)

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = sum(self.counts[a]), sum(self.counts[b])
            if not n or not m:
                continue
            bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (n ** -0.5 + m ** -0.5)
            if any(abs(x / n - y / m) > bound for x, y in zip(self.counts[a], self.counts[b])):
                return False
            todo += [(self.next[a][c], t) for c, t in self.next[b].items() if c in self.next[a]]
        return True

    def _fold(self, into: int, state: int) -> None:
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            self.counts[into] = [x + y for x, y in zip(self.counts[into], self.counts[state])]
            for symbol, target in self.next[state].items():
                if symbol in self.next[into]:
                    todo.append((self.next[into][symbol], target))
                else:
                    self.next[into][symbol] = target

    def likelihood(self, text: str) -> float:
        """Log-likelihood of a string's character classes."""
        state, total = 0, 0.0
        for symbol in map(_CLASSES.__getitem__, text):
            total += self.costs[state][symbol]
            state = self.next[state].get(symbol, 0)
        return total + self.costs[state][_END]


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of what the three patterns find, in order."""
    found = []
    low = text.lower()
    if any(k in low for k in _KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


class SecretFormats:
    """Automata for credentials of several kinds and one for ordinary words."""

    def __init__(self, credentials: dict[str, list[str]], ordinary: list[str]):
        self.formats = [Automaton(examples) for examples in credentials.values() if examples]
        # Texts in capitals hold the same words.
        self.ordinary = Automaton([*ordinary, *map(str.upper, ordinary)])

    def margin(self, text: str) -> float:
        """Mean log-likelihood ratio per character of the best credential format."""
        if not self.formats:
            return -math.inf
        return (max(a.likelihood(text) for a in self.formats) - self.ordinary.likelihood(text)) / (len(text) + 1)

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """All spans of a text: those of the patterns, and candidates beside them."""
        found = known_spans(text)
        taken, k, more = found, 0, []
        for m in _CANDIDATE.finditer(text):
            while k < len(taken) and taken[k][2] <= m.start() and taken[k][0] < m.start():
                k += 1
            if not any(s < m.end() and m.start() < e for s, _, e in taken[max(0, k - 3):k + 3]) \
                    and self.margin(m[0]) >= MARGIN:
                more.append((m.start(), 3, m.end()))
        return sorted(found + more)


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Credentials that the patterns find, and long words that are none."""
    for batch in chunks(batches, "text"):
        rows = set()
        for text in batch.column("text").to_pylist():
            spans = known_spans(text or "")
            for start, kind, end in spans:
                value = _CANDIDATE.findall(text[start:end])
                rows.update((KINDS[kind], v) for v in value[-1:])
            if not spans:
                rows.update(("ordinary", w) for w in _CANDIDATE.findall(text or ""))
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)],
                                         ["kind", "value"])


def published_credentials(count: int = SAMPLE) -> list[tuple[str, str]]:
    """Made-up credentials of every published form, the same in each call, as kind and value."""
    rng = random.Random(0)
    return [(kind, start + "".join(rng.choices(characters, k=size)))
            for kind, (start, characters, size) in PUBLISHED.items() for _ in range(count)]


def labelled_credentials(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Examples to learn formats from: ``kind`` and ``value``.

    Credentials carry the kind of the pattern that finds them; long words of
    texts without any are ``ordinary``.  At most ``sample`` different values of
    a kind are returned, drawn by their hash.  As many are made up after each
    published form.  Callers who have real ones of more kinds can add them.
    """
    ship_package(docs.sparkSession)
    shared_root(docs.sparkSession)
    found = docs.select(F.col("text")).mapInArrow(_labelled, "kind string, value string").distinct().checkpoint()
    made = docs.sparkSession.createDataFrame(published_credentials(sample), "kind string, value string")
    return sample_each(found, "kind", "value", sample).select("kind", "value").unionByName(made)


def learn_formats(examples: DataFrame, sample: int = SAMPLE) -> SecretFormats:
    """Infer the automata from ``kind`` and ``value``; kind ``ordinary`` is no credential.

    Values with other characters than ``A-Za-z0-9+/_=.-`` are ignored.
    """
    usable = examples.where(r"value rlike '^[A-Za-z0-9+/_=.-]+$' and kind is not null").select("kind", "value")
    rows = sample_each(usable, "kind", "value", sample).orderBy("kind", F.xxhash64("value"), "value").collect()
    kinds: dict[str, list[str]] = {}
    for row in rows:
        kinds.setdefault(row.kind, []).append(row.value)
    ordinary = kinds.pop("ordinary", [])
    return SecretFormats(kinds, ordinary)


def secret_spans(text: Column, formats: SecretFormats, docs: DataFrame) -> Column:
    """Column with the spans of all credentials in a text, by start, then kind.

    Kinds are ``assign``, ``access``, ``hex`` and, for what only the learned
    formats find, ``format``.  Positions are code points, the end exclusive.  A
    null or empty text has none.  ``docs`` names the session that runs the column.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(formats)

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        found = [shared.value.spans(text.as_py() or "") for text in texts]
        flat = [s for own in found for s in own]
        offsets = [0]
        for own in found:
            offsets.append(offsets[-1] + len(own))
        values = pa.StructArray.from_arrays(
            [pa.array([KINDS[k] for _, k, _ in flat], pa.string()), pa.array([s for s, _, _ in flat], pa.int32()),
             pa.array([e for _, _, e in flat], pa.int32())], ["kind", "start", "end"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    return spans(text)


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by a mark; overlapping spans give one."""
    start = F.aggregate(spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), lambda done, s: F.struct(
        F.when(s["end"] <= done["at"], done["out"])
        .when(s["start"] < done["at"], done["out"])
        .otherwise(F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark)))
        .alias("out"), F.greatest(done["at"], s["end"]).alias("at")))
    return F.when(F.size(spans) > 0, F.concat(start["out"], F.substring(text, start["at"] + 1, F.length(text)))) \
        .otherwise(text)


def redact(docs: DataFrame, formats: SecretFormats) -> DataFrame:
    """The documents with ``text`` redacted, other columns unchanged."""
    spans = free_name(docs, "spans")
    found = docs.withColumn(spans, secret_spans(F.col("text"), formats, docs))
    return found.withColumn("text", redacted(F.col("text"), F.col(spans))).select(docs.columns)
