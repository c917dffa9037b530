"""Byte-level BPE with Spark's own functions: ranked merges folded over the bytes of each distinct word.

A word starts as a string with one character for each of its bytes, and every
character stands for a token.  The pieces of the word that may be tokens
themselves are looked up in a literal table of merges.  A fold then goes through
these from the lowest rank on and puts one character in place of the two that
make up the token.  A token always ranks above those it is made of, so one pass
does all merges.

The distinct words of the corpus are counted, and the ids of the most frequent
ones become a second literal map.  A word that it lacks is folded where it
stands, so the lexicon saves work and changes no result.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepost.session import shared_root

FILE = "byte_bpe_multi_50k.tiktoken"
# What the tokenizer treats as one word: letters, digits or marks with the space
# before them, English endings, and white space.
PATTERN = (r" ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^\p{IsWhite_Space}\p{L}\p{N}]++"
           r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+")
# Frequent words whose ids are kept at most.
LEXICON = 200_000
# Spark searches a map key by key, so a literal map is an array of so many small ones.
MAPS = 1 << 15
# Places in the table of merges, and in that of the longest tokens.
PLACES, HEADS = 1 << 18, 1 << 17


def tokenizer_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte pieces and their ranks, which are also their ids."""
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def literal_map(entries: Iterable[tuple[str, str]], kind: str) -> Column:
    """Keys and their values in JSON as a literal, an array of maps for ``lookup``."""
    maps: list[list[str]] = [[] for _ in range(MAPS)]
    for key, value in entries:
        maps[zlib.crc32(key.encode()) % MAPS].append(f"{json.dumps(key, ensure_ascii=False)}:{value}")
    text = ",".join("{" + ",".join(entry) + "}" for entry in maps)
    return F.from_json(F.lit(f"[{text}]"), f"array<map<string,{kind}>>")


def _place(table: Column, data: Column, size: int) -> Column:
    """What stands in a table of ``size`` places where the CRC-32 of some bytes points."""
    return F.get(table, F.crc32(data).bitwiseAND(F.lit(size - 1)).cast("int"))


def lookup(maps: Column, key: Column) -> Column:
    """The value under a key; null for a key that is not there."""
    return _place(maps, key.cast("binary"), MAPS)[key]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


class Merges:
    """The merges of a rank file, as literals.

    A merge is a string of three characters: the token, then its two halves.
    Merges are found by a checksum of the token's bytes alone.  Those of other
    tokens that share it do no harm, since a word without a token's bytes never
    holds its halves side by side.
    """

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        if max(self.ranks.values()) >= 0xD7FF:
            raise ValueError(f"{path} has more tokens than there are characters for them")
        rules, longest = [""] * PLACES, [0] * HEADS
        for piece, rank in self.ranks.items():
            if len(piece) > 1:
                rules[zlib.crc32(piece) % PLACES] += "".join(map(self._sign, [piece, *self._halves(piece, rank)]))
            head = zlib.crc32(piece[:3]) % HEADS
            longest[head] = max(longest[head], len(piece))
        self.rules = F.from_json(F.lit(json.dumps([rule or None for rule in rules], ensure_ascii=False)), "array<string>")
        # Length of the longest token that begins with certain three bytes.
        self.longest = F.from_json(F.lit(json.dumps(longest)), "array<int>")

    def _sign(self, piece: bytes) -> str:
        return chr(self.ranks[piece] + 1)

    def _halves(self, piece: bytes, rank: int) -> list[bytes]:
        """The two tokens that lower ranks leave of a token's bytes."""
        parts = [piece[k:k + 1] for k in range(len(piece))]
        while len(parts) > 2:
            low, at = min((self.ranks.get(a + b, rank), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if low >= rank:
                raise ValueError(f"the token of rank {rank} can't be merged from lower ranks")
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def using(self, column: Callable[[Column, Column], Column]) -> Column:
        """A column made from the literals, which stand in the query once."""
        return _with(self.rules, lambda rules: _with(self.longest, lambda longest: column(rules, longest)))

    def fold(self, word: Column, rules: Column, longest: Column) -> Column:
        """Token ids of a word; the other arguments are the literals of these names."""
        data, size = word.cast("binary"), F.octet_length(word)

        def merges_at(at: Column) -> Column:
            most = F.least(size - at + 1, _place(longest, F.substring(data, at, 3), HEADS))
            return F.array_join(F.transform(F.sequence(F.lit(2), F.greatest(F.lit(2), most)),
                                            lambda length: _place(rules, F.substring(data, at, length), PLACES)), "")

        found = F.array_join(F.transform(F.sequence(F.lit(1), size), merges_at), "")
        ranked = F.sort_array(F.array_distinct(F.regexp_extract_all(found, F.lit("(?s)..."), F.lit(0))))
        single = F.translate(F.decode(data, "ISO-8859-1"), "".join(map(chr, range(256))),
                             "".join(self._sign(bytes([k])) for k in range(256)))
        merged = F.aggregate(ranked, single, lambda tokens, rule: F.replace(
            tokens, F.substring(rule, 2, 2), F.substring(rule, 1, 1)))
        return F.transform(F.split(merged, ""), lambda token: F.ascii(token) - 1)


def words(text: Column) -> Column:
    """The words of a text in order; together they are the text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PATTERN), F.lit(0))


def frequent_words(docs: DataFrame, count: int) -> DataFrame:
    """The most frequent words of all texts, ``count`` at most.

    Words are taken down to a frequency that leaves no more than ``count``.
    """
    shared_root(docs.sparkSession)
    counted = (docs.select(F.explode(words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
               .where("n > 1").withColumn("step", F.floor(F.log2("n") * 8)).checkpoint())
    total, least = 0, float("inf")
    for row in sorted(counted.groupBy("step").count().collect(), reverse=True):
        total += row["count"]
        if total > count:
            break
        least = row["step"]
    return counted.where(F.col("step") >= F.lit(least)).select("word")


def encode(docs: DataFrame, tokenizer: str, column: str = "ids") -> DataFrame:
    """Add the token ids of every text as an ``array<int>`` column.

    ``docs`` needs a string column ``text``; other columns stay.  A column that
    is already called ``column`` is replaced.  A null or empty text has no ids.
    Nothing in a text is read as a special token.
    """
    merges = Merges(tokenizer)
    ids = merges.using(lambda *literals: merges.fold(F.col("word"), *literals))
    known = frequent_words(docs, LEXICON).select("word", F.to_json(ids).alias("ids")).toArrow()
    lexicon = literal_map(((w.as_py(), i.as_py()) for w, i in zip(known.column("word"), known.column("ids"))), "array<int>")
    return docs.withColumn(column, _with(lexicon, lambda known_ids: merges.using(lambda *literals: F.flatten(F.transform(
        words(F.col("text")),
        lambda word: F.coalesce(lookup(known_ids, word), merges.fold(word, *literals)))))))


def decode(ids: Column, tokenizer: str) -> Column:
    """The bytes that an ``array<int>`` of token ids stands for: their pieces, one after the other."""
    pieces = sorted(read_ranks(tokenizer).items(), key=lambda entry: entry[1])
    literal = F.from_json(F.lit(json.dumps([piece.hex() for piece, _ in pieces])), "array<string>")
    return F.unhex(F.array_join(F.transform(ids, lambda number: F.get(literal, number)), ""))
