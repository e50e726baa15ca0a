"""Ranked search against scoring every document, on small invented texts with tiny shards and blocks."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortflow.llm import ranked_search

WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def plain_search(docs: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    """Every document scored for every item."""
    terms = [(doc_id, Counter(WORD.findall((text or "").lower()))) for doc_id, text in docs]
    n_docs, total = sum(bool(c) for _, c in terms), sum(c.total() for _, c in terms)
    df = Counter(t for _, c in terms for t in c)
    found = []
    for item, text in items:
        scored = []
        for doc_id, own in terms:
            long = 75 + 25 * own.total() * n_docs // max(total, 1)
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * long))
                        for t, n in Counter(WORD.findall((text or "").lower())).items() if t in own)
            scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        found += [(item, k + 1, s[3], -s[0]) for k, s in enumerate(sorted(s for s in scored if s[0])[:best])]
    return found


def test_numbers_survive_packing():
    numbers = np.array([0, 127, 128, 16383, 16384, 2_097_151, 5, 999_999])
    packed, ends = ranked_search.pack_numbers(numbers)
    assert ranked_search.unpack_numbers(packed).tolist() == numbers.tolist() and np.diff(np.append(0, ends)).tolist() == [1, 1, 2, 2, 3, 3, 1, 3]


@pytest.mark.parametrize(("shard", "block"), [(1 << 16, 128), (40, 3)])
def test_search_equals_scoring_every_document(spark, make_docs, tmp_out, monkeypatch, shard, block):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", shard)
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    pick = random.Random(2)
    vocabulary = ["é", "ÉTÉ", *[f"w{k}" for k in range(60)]]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    prose = lambda n: " ".join(pick.choices(vocabulary, weights, k=n))
    docs = [(i * 7 % 400, prose(pick.randint(0, 40)).upper() if i % 5 == 0 else prose(pick.randint(0, 40))) for i in range(400)]
    docs += [(3, "w1 w2"), (3, "w1 w2"), (None, "w1, W2!"), (None, None), (900, ""), (901, "w59 " * 20_000)]
    docs = [(i, (t or None) and t.replace("É", "é")) for i, t in docs]
    items = [(k, prose(k)) for k in range(1, 25)] + [(30, "absent"), (31, ""), (32, None), (None, "w7 w7 w7 w1"), (33, "w59")]
    items = [(i, (t or None) and t.replace("É", "é")) for i, t in items]
    table = spark.createDataFrame([*items, items[3]], "item_id long, text string")
    index = ranked_search.build_index(make_docs(*docs), f"{tmp_out}/index")
    got = [tuple(r) for r in ranked_search.search(index, table, 10).collect()]
    assert sorted(got, key=str) == sorted(plain_search(docs, items, 10), key=str) and len(got) > 200
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 60)  # the items go out in several blocks
    assert sorted((tuple(r) for r in ranked_search.search(index, table, 10).collect()), key=str) == sorted(got, key=str)


def test_documents_that_cannot_win_are_not_unpacked():
    def listed(docs, impact):
        packed, ends = ranked_search.pack_numbers(np.stack([np.diff(docs, prepend=0), impact], axis=1).ravel())
        return ranked_search.PostingList(docs[-1:], np.array([max(impact)]), np.array([len(docs)]), np.array([0, ends[-1]]), packed)

    rare, common = listed(np.array([4, 9]), np.array([900, 800])), listed(np.arange(50), np.full(50, 90))
    common.all = None  # taking the whole list would fail
    docs, scores = ranked_search.best_documents([(5, rare), (1, common)], 50, best=2)
    assert docs.tolist() == [4, 9] and scores.tolist() == [4590, 4090]


def test_empty_tables(spark, make_docs):
    items = spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert ranked_search.search_documents(make_docs("x").where("false"), items).count() == 0
    assert ranked_search.search_documents(make_docs("x"), items.where("false")).count() == 0
    assert ranked_search.search_documents(make_docs(None, "?"), items).count() == 0
