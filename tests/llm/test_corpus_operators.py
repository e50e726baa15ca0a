"""Corpus operators against plain versions, on small invented texts with odd rows among them."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.llm import (fingerprints, license_scan, line_dedup, near_duplicates, packing, pieces, quality_model, quality_rules, suffixes,
                            toxicity)

# Invented texts: empty, blank, non-ASCII, special-token look-alike, one long word, a very long text.
ODD = [None, "", " ", "\n\n", "é", "ß▁ x  ▁▁  y\U0001f600", "<|endoftext|> a", "a" * 3000, "word " * 30_000]


def _prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(n))


def test_shared_lines_stay_in_the_smallest_id(make_docs):
    got = line_dedup.drop_shared_lines(make_docs(
        (1, "own line number one\n  SHARED line here\t\nend"), (2, "shared line here\nshort\nshared line here"), (2, "shared line here"),
        (3, "short\nown\nÉcole publique\n"), (4, "école publique"), (None, "shared line here\nlast"), (5, None)))
    rows = sorted(((r["doc_id"] or 99, r["text"], r["n_lines"], r["n_dropped"]) for r in got.collect()), key=str)
    assert rows == sorted([(1, "own line number one\n  SHARED line here\t\nend", 3, 0), (2, "short", 3, 2), (2, "", 1, 1), (3, "short\nown\nÉcole publique\n", 4, 0),
                           (4, "école publique", 1, 0), (99, "last", 2, 1), (5, None, 1, 0)], key=str)


def test_quality_limits_follow_the_group(make_docs):
    good = [_prose(i, 80) for i in range(30)]
    docs = make_docs(*good, "$$ ".join(_prose(99, 80).split(" ")), "same words " * 60, *ODD)
    kept = {r["doc_id"] for r in quality_rules.keep_good(docs).collect()}
    assert kept == set(range(30))
    assert quality_rules.keep_good(docs).columns == docs.columns
    counts = quality_rules.measure(make_docs("a b c d\na b c #\na b c #")).first()
    assert [counts[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [12, 12, 2, 1, 11]


def test_licence_phrases_and_notices(make_docs):
    docs = make_docs("The Apache-License, apache license", "x\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software!",
                     "cc by apache licénse", *ODD)
    rows = {r["doc_id"]: r for r in license_scan.scan(docs).collect()}
    assert (rows[0]["n_base"], rows[0]["first_word"], rows[0]["last_word"], rows[0]["base_labels"]) == (2, 1, 3, "apache")
    assert (rows[1]["n_base"], rows[1]["labels"], rows[1]["first_word"]) == (0, "mit-grant", None)
    assert rows[2]["base_labels"] == "cc-by" and len(rows) == 3 + len(ODD) and rows[3]["n_words"] == 0


def test_notices_that_wrap_are_found(make_docs):
    notices = {
        "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated files",
        "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
        "mpl": "rem This Source Code Form is subject to the terms of the Mozilla Public\nrem License, v. 2.0. If a copy",
        "unlicense": "This is free\nand unencumbered\r\nsoftware released\ninto the\npublic domain."}
    apart = f"\n{_prose(1, 40)}\n".join(notices["bsd"].split())  # all words of a notice, far from each other
    docs = make_docs(*[f"{_prose(i, 50)}\n{text}\n{_prose(i + 9, 50)}" for i, text in enumerate(notices.values())], apart)
    got = {r["doc_id"]: (r["labels"], r["score"] >= 0.9) for r in license_scan.scan(docs).collect()}
    assert got == {**{i: (label, True) for i, label in enumerate(notices)}, len(notices): ("", False)}


def test_notice_join_equals_comparing_every_stretch(make_docs):
    pick, words = random.Random(4), " ".join(license_scan.TEMPLATES.values()).split()
    texts = []
    for notice in license_scan.TEMPLATES.values():
        for _ in range(12):
            own = notice.split()
            for _ in range(pick.randint(0, len(own))):
                own.insert(pick.randint(0, len(own)), pick.choice(("rem", "x9", *words)))
            for _ in range(pick.randint(0, 3)):
                own.pop(pick.randint(0, len(own) - 1))
            texts.append("\n".join([_prose(len(texts), pick.randint(0, 9)), " ".join(own), _prose(len(texts) + 1, pick.randint(0, 9))]))
    want = {}
    for i, text in enumerate(texts):
        for label, notice in license_scan.TEMPLATES.items():
            template, width, own = set(notice.split()), 2 * len(notice.split()), text.split()
            shared = max(len(template & set(own[k : k + width])) for k in range(len(own)))
            if shared >= 0.8 * len(template):
                want[i, label] = shared / len(template)
    got = {(r["doc_id"], r["label"]): r["score"] for r in license_scan.notice_matches(make_docs(*texts), containment=0.8).collect()}
    assert got == want and 40 < len(want) < len(texts) * 2


def test_fingerprints_tell_texts_apart_and_find_edits(make_docs):
    text = "One. Two! Three?\n" * 8 + "Ten. Eleven."
    rows = fingerprints.fingerprint(make_docs(text, text, text.replace("Ten", "10"), *ODD)).orderBy("doc_id").collect()
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"] != rows[2]["fingerprint"]
    assert len({r["fingerprint"] for r in rows[3:]}) == len(ODD) - 1  # null counts as empty
    both = fingerprints.fingerprint(make_docs(text)).crossJoin(fingerprints.fingerprint(make_docs(text.replace("Ten", "10"))).select(
        F.col("sections").alias("s"), F.col("paragraphs").alias("p")))
    found = both.select(fingerprints.differing_paragraphs(F.col("sections"), F.col("paragraphs"), F.col("s"), F.col("p"))).first()[0]
    assert [rows[0]["paragraphs"][i] for i in found] == [rows[0]["paragraphs"][-2]]


def _compared(spark, *pairs):
    rows = fingerprints.compare(spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "doc_id long, text string, edited string"), "edited")
    return [r["near_edited"] for r in rows.orderBy("doc_id").collect()]


def test_short_texts_are_like_their_edited_copies(spark):
    texts = [_prose(i, 60)[:n] for i, n in enumerate((4, 5, 7, 9, 13, 30, 60, 110, 126))]
    near = _compared(spark, *[(t, t[: len(t) - len(t) // 4] + "x" * (len(t) // 4)) for t in texts])
    assert all(0.3 < x < 1 for x in near)


def test_likeness_goes_by_characters(spark):
    a, b = _prose(1, 500)[:2000], _prose(2, 500)[:2000]
    near = _compared(spark, (a, b), (a, a[:120] + b[120:]), (a, a[:1000] + b[1000:]), (a, a), (None, ""), (a, None))
    assert near[0] == 0 and 0 < near[1] < 0.1 and 0.4 < near[2] < 0.6 and near[3:] == [1, 1, 0]


def test_classifiers_learn_and_score_odd_texts(spark, make_docs):
    texts = [_prose(i, 30) + (" vile insult" if i % 4 == 0 else "") for i in range(400)]
    docs = make_docs(*texts, *ODD)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (500, None)], "doc_id long, toxic int")
    scored = toxicity.toxicity_scores(docs, labels).collect()
    right = [r["predicted"] == int(r["doc_id"] % 4 == 0) for r in scored if r["held_out"] and r["doc_id"] < 400]
    assert len(scored) == 400 + len(ODD) and sum(right) > 0.95 * len(right)
    texts = [_prose(i, 60) if i % 3 else "$$$ ".join(_prose(i, 60).upper().split()) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(400)], "doc_id long, quality int")
    scored = quality_model.quality_scores(make_docs(*texts, *ODD), labels).collect()
    right = [r["predicted"] == int(r["doc_id"] % 3 != 0) for r in scored if r["held_out"] and r["doc_id"] < 400]
    assert len(scored) == 400 + len(ODD) and sum(right) > 0.95 * len(right) and all(0 <= r["score"] <= 1 for r in scored)


def test_isotonic_steps_rise():
    at, value = quality_model.isotonic(np.array([1.0, 2.0, 3.0, 4.0]), np.array([0.0, 1.0, 0.0, 1.0]))
    assert list(at) == [1.0, 2.5, 4.0] and list(value) == sorted(value)


def _shingles(text):
    words = text.lower().split()
    return frozenset(zip(*[words[k:] for k in range(5)], strict=False)) if len(words) >= 5 else frozenset([tuple(words)] if words else [])


@pytest.mark.parametrize(("limit", "most"), [("_BLOCK_NODES", 2048), ("_BLOCK_NODES", 2), ("_BLOCK_SHINGLES", 300)])
def test_near_duplicates_equal_all_pairs(make_docs, monkeypatch, limit, most):
    monkeypatch.setattr(near_duplicates, limit, most)  # a small block deals one group over several tasks
    pick, texts = random.Random(1), []
    for seed in range(12):
        words = _prose(seed, 90).split()
        for _ in range(6):
            copy = list(words)
            for at in pick.sample(range(90), pick.randint(0, 3)):
                copy[at] = "edit" + "abcdefghij"[pick.randint(0, 9)]
            texts.append(" ".join(copy))
    texts += ["one two", "One  two", "one", "", None, None]
    sets = [_shingles(t or "") for t in texts]
    linked = [[i != j and bool(a) and bool(b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *(group[j] for j, yes in enumerate(row) if yes)]) for i, row in enumerate(linked)]
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates.near_duplicate_classes(make_docs(*texts)).collect()}
    assert got == {i: (group[i], sum(linked[i])) for i in range(len(texts))}
    assert sorted(r["doc_id"] for r in near_duplicates.keep_one(make_docs(*texts)).collect()) == sorted(set(group))


def test_near_duplicates_with_missing_and_repeated_ids(make_docs):
    a, b, c, d, e = (_prose(i, 60) for i in range(5))
    docs = make_docs((None, a), (None, a + " end"), (None, b), (7, c), (None, c), (7, d), (7, d), (8, e), (7, e + " end"), (None, "?"), (None, "!"), (None, None), (None, None))
    kept = sorted(((r["doc_id"], r["text"]) for r in near_duplicates.keep_one(docs).collect()), key=str)
    first = (None, a) if (None, a) in kept else (None, a + " end")
    assert kept == sorted([first, (None, b), (7, c), (7, d), (7, e + " end"), (None, "?"), (None, "!"), (None, None), (None, None)], key=str)
    classes = near_duplicates.near_duplicate_classes(docs.where("text rlike '[a-z]'")).collect()
    assert len({(r["class_id"], r["class_version"]) for r in classes}) == 5
    assert sorted(r["class_id"] or 0 for r in classes) == [0, 0, 0, 7, 7, 7, 7, 7, 7]


def test_suffixes_come_sorted():
    data = np.frombuffer((b"abcab" * 40 + b"abd") * 3, np.uint8)
    starts = np.random.default_rng(3).permutation(len(data) - 50)
    cell = np.sort(starts % 4)
    order = suffixes.sort_suffixes(data, suffixes.arrays.prefix_hashes(data), starts, 50, cell)
    text = data.tobytes()
    assert [(cell[i], text[starts[i] : starts[i] + 50]) for i in order] == sorted((c, text[s : s + 50]) for c, s in zip(cell, starts, strict=True))


@pytest.mark.parametrize("block", [4000, 3])
def test_recurring_passages_equal_comparing_every_string(make_docs, monkeypatch, block):
    monkeypatch.setattr(suffixes, "_BLOCK_ROWS", block)
    pick = random.Random(8)
    passages = [_prose(i, 30) for i in range(5)]
    texts = [_prose(100 + i, 20) + "é" + passages[i % 5][pick.randint(0, 40) :] + _prose(200 + i, 20) for i in range(25)]
    texts += [texts[3], "ab" * 200, *[t for t in ODD if t is None or len(t) < 4000]]
    length, places = 100, defaultdict(int)
    data = [(t or "").encode() for t in texts]
    for d in data:
        for i in range(len(d) - length + 1):
            places[d[i : i + length]] += 1
    want = {}
    for k, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if places[d[i : i + length]] > 1:
                gone[i : i + length] = True
        want[k] = bytes(b for b, g in zip(d, gone, strict=False) if not g), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0])
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in suffixes.remove_recurring(make_docs(*texts), length).collect()}
    assert got == want


def test_packing_keeps_every_token_and_pads_little(make_docs, tokenizer_dir):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    texts = [_prose(i, 20 + i * 7) for i in range(150)] + ODD
    rows = packing.pack(make_docs(*texts), path).collect()
    plain, by_doc, by_sequence = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append((r["start"], r["length"], r["ids"]))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        assert b"".join(x[2] for x in sorted(by_doc[i])) == ids.tobytes()
    padding = 0
    for runs in by_sequence.values():
        ends = np.cumsum([0, *(n for _, n in sorted(runs))])
        assert [at for at, _ in sorted(runs)] == list(ends[:-1]) and ends[-1] <= packing.CAPACITY
        padding += 0 if ends[-1] & (ends[-1] - 1) == 0 else packing.CAPACITY - ends[-1]
    assert padding < 0.02 * sum(r["length"] for r in rows)


@pytest.mark.parametrize("length", [700, 1025, 1100, 1500, 2000])
def test_documents_of_one_length_pad_little(length):
    packer = packing._Packer(2048, 0)
    for i in range(200):
        packer.add(i, np.arange(i, i + length, dtype="<u4"))
    packer.finish()
    texts, sequences = defaultdict(list), defaultdict(int)
    for doc_id, start, _, ids, total, sequence, _ in packer.rows:
        texts[doc_id].append((start, ids))
        sequences[sequence] += len(ids) // 4
        assert total == length
    assert all(b"".join(ids for _, ids in sorted(texts[i])) == np.arange(i, i + length, dtype="<u4").tobytes() for i in range(200))
    padding = sum(2048 - n for n in sequences.values() if n & (n - 1))
    assert max(sequences.values()) <= 2048 and padding < 0.01 * 200 * length


def test_closest_fill_is_the_best_subset():
    pick = random.Random(6)
    for _ in range(50):
        lengths = [pick.randint(1, 30) for _ in range(9)]
        fill = packing.closest_fill(np.bincount(lengths, minlength=41), 40)
        rest = sorted(lengths)[:-1]
        best = max(s for m in range(256) if (s := max(lengths) + sum(x for k, x in enumerate(rest) if m >> k & 1)) <= 40)
        assert sum(k * n for k, n in fill.items()) == best and all(n <= lengths.count(k) for k, n in fill.items())


def test_pieces_give_every_text_back(make_docs, tokenizer_dir):
    model = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    texts = [_prose(i, 40) for i in range(20)] + ODD + ["  two  blanks ", "日本語のテキスト", "tab\tand\r\nline"]
    encoded = pieces.encode(make_docs(*texts), model)
    got = {r["doc_id"]: r["text"] for r in pieces.decode(encoded, model).collect()}
    assert got == {i: t or "" for i, t in enumerate(texts)}


def test_viterbi_finds_the_best_segmentation(tokenizer_dir):
    codec = pieces.Pieces(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    score = {codec.spelt[codec.ends[i] : codec.ends[i + 1]].tobytes().decode(): s for i, s in zip(codec.ids, codec.scores, strict=True)}
    for text in ("international", "segmentation of words", "xqzjk"):
        ids, _ = codec.encode([text])
        best = [0.0]
        spelt = " " + text
        for end in range(1, len(spelt) + 1):
            best.append(max(best[i] + score[spelt[i:end]] for i in range(end) if spelt[i:end] in score and " " not in spelt[i + 1 : end]))
        assert sum(score[codec.spelt[codec.ends[i] : codec.ends[i + 1]].tobytes().decode()] for i in ids) == pytest.approx(best[-1])


def test_empty_tables(spark, make_docs, tokenizer_dir):
    docs, labels = make_docs("x").where("false"), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for result in (line_dedup.drop_shared_lines(docs), quality_rules.keep_good(docs), license_scan.scan(docs), fingerprints.fingerprint(docs),
                   toxicity.toxicity_scores(docs, labels), quality_model.quality_scores(docs, labels), near_duplicates.near_duplicate_classes(docs),
                   suffixes.remove_recurring(docs), packing.pack(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.json")),
                   pieces.encode(docs, os.path.join(tokenizer_dir, "piece_bpe_32k.model"))):
        assert result.count() == 0


def test_columns_of_any_name_pass_through(spark):
    texts = [_prose(i, 80) for i in range(20)]
    names = ["_row", "_coarse", "_id", "_version", "_rest", "_key", "kept", "node"]
    docs = spark.createDataFrame([(i, t, "en", "s", *"abcdefgh") for i, t in enumerate([*texts, texts[0], "short"])],
                                 ["doc_id", "text", "lang", "source", *names])
    for kept, ids in ((quality_rules.keep_good(docs), range(21)), (near_duplicates.keep_one(docs), [*range(20), 21])):
        assert kept.columns == docs.columns
        assert sorted((r["doc_id"], *r[4:]) for r in kept.collect()) == [(i, *"abcdefgh") for i in ids]
