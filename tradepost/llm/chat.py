"""Turns of stored chat transcripts whose speakers are marked in many ways.

A transcript is a text of lines.  A hidden Markov model reads each line's
speaker marker, its length and its last character, and knows how speakers
follow each other.  Viterbi decoding then gives the likeliest speaker for every
line, also where a marker is missing or unknown, and lines of one turn are
joined and rendered in one form.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepost.session import ship_package

TURNS = "array<struct<role:string,text:string>>"
# Labelled transcripts that the model is fitted on at most.
SAMPLE = 2000
SMOOTHING = 0.1

# A marker opens a line: a short name and a colon, or a name in marks.
_MARKER = re.compile(r"\s*(?:#{2,}\s*([A-Za-z]{1,20})\s*:?|<\|?([A-Za-z]{1,20})\|?>|\[([A-Za-z]{1,20})\]"
                     r"|\*\*([A-Za-z]{1,20}):?\*\*:?|([A-Za-z]{1,20})\s?:)(?:\s+|$)")


def _observe(line: str) -> tuple[tuple[str, str, str], int]:
    """What the model sees of a line, and where the text after its marker begins."""
    found = _MARKER.match(line)
    name = next(g for g in found.groups() if g).lower() if found else ""
    rest = line[found.end():] if found else line
    size = "blank" if not rest.strip() else "short" if len(rest) < 40 else "long"
    return (name, size, rest.rstrip()[-1:] if rest.rstrip()[-1:] in "?:" else "."), found.end() if found else 0


@dataclass
class RoleModel:
    """Log-probabilities of states: a role's opening line, or a line that goes on."""

    roles: list[str]
    start: np.ndarray
    move: np.ndarray
    seen: list[dict[str, np.ndarray]]
    unseen: list[np.ndarray]

    def states(self, lines: list[tuple[str, str, str]]) -> list[int]:
        """The likeliest states, ties to the first."""
        emit = np.zeros((len(lines), len(self.start)))
        for kind, (seen, unseen) in enumerate(zip(self.seen, self.unseen)):
            emit += np.array([seen.get(line[kind], unseen) for line in lines])
        score, back = self.start + emit[0], np.zeros(emit.shape, np.int16)
        for k in range(1, len(lines)):
            ahead = score[:, None] + self.move
            back[k] = ahead.argmax(axis=0)
            score = ahead.max(axis=0) + emit[k]
        path = [int(score.argmax())]
        for k in range(len(lines) - 1, 0, -1):
            path.append(int(back[k, path[-1]]))
        return path[::-1]

    def turns(self, text: str | None) -> list[dict[str, str]]:
        """Roles and texts of a transcript's turns."""
        lines = (text or "").split("\n")
        if not self.roles or not (text or "").strip():
            return []
        observed = [_observe(line) for line in lines]
        turns: list[tuple[str, list[str]]] = []
        for line, (_, begin), state in zip(lines, observed, self.states([o for o, _ in observed])):
            role, opens = self.roles[state // 2], state % 2 == 0
            if opens or not turns or turns[-1][0] != role:
                turns.append((role, [line[begin:] if opens else line]))
            else:
                turns[-1][1].append(line)
        return [{"role": role, "text": "\n".join(lines).strip()} for role, lines in turns]


def fit(transcripts: list[list[tuple[str, str]]]) -> RoleModel:
    """Count the model from transcripts given as turns of role and raw text."""
    roles = sorted({role for turns in transcripts for role, _ in turns})
    n = 2 * len(roles)
    start, move = np.full(n, SMOOTHING), np.full((n, n), SMOOTHING)
    counts: list[dict[str, Counter]] = [{}, {}, {}]
    for turns in transcripts:
        last = None
        for role, text in turns:
            for k, line in enumerate(text.split("\n")):
                state = 2 * roles.index(role) + (k > 0)
                if last is None:
                    start[state] += 1
                else:
                    move[last, state] += 1
                last = state
                for seen, value in zip(counts, _observe(line)[0]):
                    seen.setdefault(value, Counter())[state] += 1
    seen, unseen = [], []
    for values in counts:
        table = {v: np.array([c[s] for s in range(n)]) + SMOOTHING for v, c in values.items()}
        total = sum(table.values(), np.zeros(n)) + SMOOTHING
        seen.append({v: np.log(row / total) for v, row in table.items()})
        unseen.append(np.log(SMOOTHING / total))
    return RoleModel(roles, np.log(start / start.sum()), np.log(move / move.sum(axis=1, keepdims=True)), seen, unseen)


def train(labelled: DataFrame, sample: int = SAMPLE) -> RoleModel:
    """Fit the model on at most ``sample`` labelled transcripts.

    ``labelled`` has ``turns``, an array of ``role`` and ``text`` with the text
    as it stands in the transcript, markers included.
    """
    rows = (labelled.where("size(turns) > 0 and forall(turns, t -> t.role is not null and t.text is not null)")
            .select("turns").orderBy(F.xxhash64(F.to_json("turns"))).limit(sample).collect())
    return fit([[(t.role, t.text) for t in row.turns] for row in rows])


def parse_turns(text: Column, model: RoleModel, docs: DataFrame) -> Column:
    """Column with the turns of a transcript, markers removed.

    A null or blank transcript has no turns.  ``docs`` names the session that
    runs the column.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(TURNS)
    def turns(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.array([shared.value.turns(text.as_py()) for text in texts], kind)

    return turns(text)


def render(turns: Column) -> Column:
    """All turns in one canonical text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>"))), "\n")
