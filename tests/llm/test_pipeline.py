"""The corpus pipeline from documents to packed sequences, on invented texts."""

from __future__ import annotations

import random
from itertools import pairwise

import corpus_pipeline
import numpy as np


def _sentences(seed: int, n: int) -> str:
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 7)))
    return " ".join(word() for _ in range(n))


def test_all_stages_take_effect(spark, tmp_path, tokenizer_dir):
    passage, shared = _sentences(1, 50), "this line stands in several documents"
    texts = {i: f"{_sentences(100 + i, 80)}\n{_sentences(200 + i, 80)}" for i in range(40)}
    texts[3] += f" {passage} {_sentences(7, 30)}"
    texts[9] = f"{_sentences(8, 30)} {passage} {texts[9]}"
    texts[11] += "\n" + shared
    texts[12] += "\n" + shared
    lines = texts[20].split("\n")  # its near copies differ in every line
    texts |= {50: "\n".join(f"{line} more" for line in lines), 51: "\n".join(f"first {line}" for line in lines), 52: "$$ || " * 80, 53: "too short", 54: None}
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), "kept") for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long, _row string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    after = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        after[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "_row"]
    assert set(after["quality rules"]) == {*range(40), 50, 51}
    assert shared in after["line dedup"][11] and shared not in after["line dedup"][12]
    assert set(after["n-gram Jaccard join"]) == set(range(40))
    cut = after["suffix-array dedup"]
    assert passage in after["n-gram Jaccard join"][3] and passage[5:-5] not in cut[3] + cut[9]
    clean = set(range(40)) - {3, 9, 12}
    assert all(cut[i] == texts[i] for i in clean)

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in rows} == set(range(40))
    for doc_id in range(40):
        own = sorted((r["start"], r["length"], r["doc_tokens"]) for r in rows if r["doc_id"] == doc_id)
        assert own[0][0] == 0 and all(a[0] + a[1] == b[0] for a, b in pairwise(own)) and own[-1][0] + own[-1][1] == own[0][2]
    assert all(len(r["ids"]) == 4 * r["length"] and np.frombuffer(r["ids"], "<u4").max() < 50_257 for r in rows)
