"""Periodic runs against a search of every lag, on small invented texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cohortflow.llm import arrays, periodic, queries


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs, found lag by lag."""
    periods: dict[tuple[int, int], int] = {}
    for lag in range(1, len(words) // 3 + 1):
        i = 0
        while i + lag < len(words):
            j = i
            while j + lag < len(words) and words[j] == words[j + lag]:
                j += 1
            if j > i and j - i + lag >= max(24, 3 * lag):
                periods.setdefault((i, j - i + lag), lag)
            i = max(j, i + 1)
    return sorted(((start, length, lag) for (start, length), lag in periods.items()), key=lambda r: (r[0], r[2]))


def invented_words(pick: random.Random) -> list[int]:
    words: list[int] = []
    while len(words) < pick.randint(0, 150):
        letters = pick.choice([1, 3, 30])
        root = [pick.randint(0, letters) for _ in range(pick.randint(1, 12))]
        words += (root * pick.randint(1, 9))[: pick.randint(1, 90)]
    return words


@pytest.mark.parametrize("blocks", [4_000_000, 50])
def test_runs_equal_a_search_of_every_lag(monkeypatch, blocks):
    monkeypatch.setattr(periodic, "_MOST_BLOCKS", blocks)
    pick, found = random.Random(3), 0
    for _ in range(300):
        texts = [invented_words(pick) for _ in range(3)]
        counts = np.cumsum([0, *map(len, texts)])
        hashes = arrays.mix(np.array([w for t in texts for w in t], np.uint64) + np.uint64(7))
        want = [(start + first, length, lag) for first, t in zip(counts.tolist(), texts, strict=False) for start, length, lag in plain_runs(t)]
        assert list(zip(*(x.tolist() for x in periodic.find_runs(hashes, counts)), strict=True)) == want
        found += len(want)
    assert found > 500


def test_texts_collapse_to_one_period(make_docs):
    pick = random.Random(9)
    texts = ["\t".join("w" + "ab é"[w % 4].strip() + str(w) for w in invented_words(pick)) + " \n" for _ in range(60)]
    texts += [None, "", " \n ", "ha " * 23, "ha " * 24, "Ha ha " * 12, "ha\x0bho  " * 5000, "a" * 4000, texts[0]]
    rows = {r["doc_id"]: r for r in periodic.collapse_runs(make_docs(*texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 2)]
        gone = {k for start, length, lag in runs for k in range(start + lag, start + length)}
        assert (rows[i]["n_words"], [tuple(r) for r in rows[i]["runs"]]) == (len(words), runs)
        assert rows[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert len(rows) == len(texts) and periodic.collapse_runs(make_docs("x").where("false")).count() == 0


def test_the_run_with_most_turns_comes_first(make_docs):
    row = queries.periodic_runs(make_docs("a b c " * 9 + "x " + "y z " * 15 + "x " + "u v " * 15)).first()
    assert [row[c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [3, 28, 30, 2, 15000]
    none = queries.periodic_runs(make_docs("a b c")).first()
    assert [none[c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [0, None, None, None, None]
