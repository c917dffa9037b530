"""Periodic runs and shared openings against plain computations on made-up rows."""

import hashlib
import random
from collections import defaultdict

import pytest
from tradepost.llm import periodic_runs, prefix_trie


def plain_runs(words):
    """Every longest stretch with a period, the smallest period of each."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(12, 2 * period):
                found.setdefault((at, end + period), period)
            at = max(end, at + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive(rng):
    words = [rng.choice("ab" if rng.random() < 0.3 else "aBbcdefgh") for _ in range(rng.randint(0, 120))]
    for _ in range(rng.randint(0, 3)):
        at, period = rng.randint(0, len(words)), rng.randint(1, 40)
        words[at:at] = ((words[at:at + period] or ["é"]) * 6)[:int(period * rng.uniform(1.5, 5))]
    return words


def plain_trie(chats):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in sorted(chats, key=lambda c: c[0]):
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[:d - 1]].add(turns[:d])
        ends[turns].append(conv)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), leaves[n],
                   saved[n], hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members)


@pytest.mark.parametrize("block", [1, 5, 1 << 13])
def test_openings_match_a_plain_trie(spark, monkeypatch, block):
    # The chats are made up.  A third of them are copies of one.
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    rng = random.Random(block)
    turn = [("user", "hi"), ("user", "hé"), ("assistant", "hi"), ("", "userhi"), (None, None), ("user", ""), ("user", "x" * 300)]
    chats = [(k, [rng.choice(turn[:3] if rng.random() < 0.8 else turn) for _ in range(rng.randint(0, 6))]) for k in range(80)]
    chats += [(k, [turn[0], turn[2], turn[0]]) for k in range(100, 140)] + [(7, None), (200, [turn[0]] * 40)]
    schema = "conv_id long, turns array<struct<role:string,text:string>>, depth string"
    df = spark.createDataFrame([(c, t, "clash") for c, t in [*chats, (None, [turn[0]])]], schema)
    rows = prefix_trie.prefix_trie(df.repartition(3)).collect()
    assert sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children,
                   r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows) == plain_trie(chats)
    assert prefix_trie.prefix_trie(df.limit(0)).count() == 0
