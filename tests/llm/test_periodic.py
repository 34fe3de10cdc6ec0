"""Periodic stretches against brute force, on texts made up here."""

from __future__ import annotations

import hashlib

import numpy as np

from reelstat.llm import periodic


def brute_force(words: list[str]) -> set[tuple[int, int, int]]:
    """(start, length, period) of every run, by comparing each period's words one by one."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for place in range(period, len(words) + 1):
            if place == len(words) or words[place] != words[place - period]:
                if place - start >= max(6, 4 * period):
                    found.setdefault((start, place - start), period)
                start = place - period + 1
    return {(*stretch, period) for stretch, period in found.items()}


def made_texts() -> list[str | None]:
    random = np.random.default_rng(3)
    texts: list[str | None] = [None, "", " \n", "a " * 5, "a " * 6, "a b " * 4, "x " + "a b " * 4 + "a", "a " * 4000, "b c d " * 900]
    for letters in (1, 2, 2, 2, 3, 5):
        for _ in range(40):
            words = list(random.choice(list("abcde")[:letters], random.integers(1, 60)))
            for _ in range(random.integers(4)):
                at, period = random.integers(len(words)), random.integers(1, 30)
                words[at:at] = (words[at : at + period] * 8)[: random.integers(1, 9) * period]
            texts.append("\t".join(words))
    return texts


def kept(words: list[str], runs: set[tuple[int, int, int]]) -> str:
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_runs_equal_brute_force(spark):
    texts = made_texts()
    rows = [(k, t, "clash", 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[7], (None, "a " * 9, "clash", 1)], "doc_id long, text string, runs string, start int")
    got = periodic.collapse_repeats(docs).collect()
    assert len(got) == len(rows) + 2
    for row in got:
        words = (texts[row.doc_id] or "").split() if row.doc_id is not None else ["a"] * 9
        runs = [(r.start, r.length, r.period) for r in row.runs]
        assert runs == sorted(runs) and len(runs) == len(set(runs))
        assert set(runs) == brute_force(words), row.doc_id
        assert row.text == kept(words, set(runs))
    assert periodic.collapse_repeats(docs.limit(0)).count() == 0


def test_summary_names_the_run_with_most_repeats(spark):
    text = "a b a b a b a b x c c c c c c y d d d d d d"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    first, second = sorted(map(tuple, periodic.periodic_runs(docs).collect()))
    assert first == (1, 3, 9, 6, 1, 6000, digest("0,8,2\n9,6,1\n16,6,1\n"), digest("a b x c y d"))
    assert second == (2, 0, None, None, None, None, digest(""), digest(""))


def test_large_comparisons_are_cut(monkeypatch):
    monkeypatch.setattr(periodic, "COMPARED", 64)
    text = "a b c " * 70 + "z " + "a b c d e " * 9
    assert set(periodic.collapse([text.encode()])[0][0]) == brute_force(text.split())
