"""The prefix tree of conversations against brute force, on chats made up here."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from reelstat.llm import prefixes

TURNS = "conv_id long, turn long, role string, text string, depth int, key string"


def brute_force(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children, below = defaultdict(list), defaultdict(list), {}
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for path in filter(None, members):
        children[path[:-1]].append(path)
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves, saved = (sum(below[c][k] for c in children[path]) for k in (0, 1))
        below[path] = (leaves or 1, saved + words * (len(members[path]) - 1))
    found = set()
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.add((min(convs), len(path), parent, len(convs), len(children[path]), *below[path], digest))
    return found


def chats(seed: int, count: int, words: int) -> dict[int, list[tuple[str, str]]]:
    random = np.random.default_rng(seed)
    turn = lambda: (["user", "assistant", ""][random.integers(3)], " \n ".join(["w"] * random.integers(words)))
    found = {int(c): [turn() for _ in range(random.integers(6))] for c in random.permutation(count) - 5}
    found[count] = [("user", "long")] * 700
    return found | {count + k: [("user", "copied many times"), ("assistant", "yes")] for k in range(1, 200)}


@pytest.mark.parametrize("coalesced", ["true", "false"])
@pytest.mark.parametrize("words", [2, 9])
def test_nodes_equal_brute_force(spark, coalesced, words):
    given = chats(words, 400, words)
    rows = [(c, 2 * k if k else None, r or None, t or None, 1, "clash") for c, turns in given.items() for k, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", 1, "clash")], TURNS)
    listed = spark.createDataFrame([(c,) for c in [*given, None]], "conv_id long")
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, coalesced)  # without it every range stays a shard of its own
    try:
        got = prefixes.shared_prefixes(turns, listed)
        order = ["conv_id", "depth", "parent_conv_id", *prefixes.COUNTS, "ends_sha256"]
        got = [tuple(r) for r in got.select(order).collect()]
    finally:
        spark.conf.unset(name)
    assert len(got) == len(set(got)) and set(got) == brute_force(given)


def test_no_conversations_give_no_nodes(spark):
    assert prefixes.shared_prefixes(spark.createDataFrame([], TURNS)).count() == 0


def test_closing_parentheses_are_found_across_blocks():
    random, steps, open_ = np.random.default_rng(4), [], 0
    while len(steps) < 5000 or open_:
        steps.append(1 if not open_ or (len(steps) < 5000 and random.random() < 0.52) else -1)
        open_ += steps[-1]
    expected, stack = {}, []
    for place, step in enumerate(steps):
        if step > 0:
            stack.append(place)
        else:
            expected[stack.pop()] = place
    at = np.flatnonzero(np.array(steps) > 0)
    assert dict(zip(at.tolist(), prefixes.Excess(np.array(steps)).find_close(at).tolist())) == expected
