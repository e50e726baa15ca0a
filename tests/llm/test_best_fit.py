"""Best-fit packing: exact placement on small cases, whole documents and few sequences on invented texts."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np

from cohortflow.llm import best_fit


def test_pieces_fill_the_fullest_sequence_that_takes_them():
    sequences = best_fit.OpenSequences(10, most=8)
    assert [sequences.place(n) for n in (6, 7, 3, 4, 10, 2, 8)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0), (3, 0), (3, 2)]
    assert sequences.count == 0 and sequences.spaces == 0


def test_the_fullest_sequence_closes_first():
    sequences = best_fit.OpenSequences(10, most=2)
    assert [sequences.place(n)[0] for n in (9, 7, 6)] == [0, 1, 2]
    assert [sequences.place(n)[0] for n in (1, 1, 4)] == [1, 1, 2]  # the first is closed, though it had room for one


def test_placement_equals_searching_all_open_sequences():
    pick, most = random.Random(5), 6
    sequences, free, made = best_fit.OpenSequences(50, most), {}, 0
    for _ in range(2000):
        length = pick.randint(1, 50)
        sequence, offset = sequences.place(length)
        fitting = [space for space in free.values() if space >= length]
        if fitting:
            assert free[sequence] == min(fitting) == 50 - offset
        else:
            assert (sequence, offset) == (made, 0)
            made, free[sequence] = made + 1, 50
        free[sequence] -= length
        if len(free) > most or not free[sequence]:
            open_ = {s for spaces in sequences.by_space for s in spaces}
            closed = [s for s in free if s not in open_]
            assert len(closed) == 1 and free[closed[0]] == min(free.values())
            del free[closed[0]]


def test_only_long_documents_are_cut():
    for n in (1, 9, 10, 11, 20, 25):
        cut = list(best_fit.pieces(np.arange(n), 10))
        assert np.concatenate([ids for _, _, ids in cut]).tolist() == list(range(n))
        assert [k for k, _, _ in cut] == list(range(-(-n // 10))) and all(len(ids) == 10 for _, _, ids in cut[1:])
        assert [start for _, start, _ in cut] == np.cumsum([0, *(len(ids) for _, _, ids in cut)])[:-1].tolist()


def test_every_token_has_one_place_and_sequences_are_few(make_docs, tokenizer_dir):
    from tokenizers import Tokenizer
    path, pick = os.path.join(tokenizer_dir, "byte_bpe_50k.json"), random.Random(1)
    texts = [" ".join(pick.choices(("run", "walks", "quickly", "été", "42"), k=pick.randint(1, 900))) for _ in range(300)]
    texts += [None, "", " ", "<|endoftext|> a", "word " * 30_000, texts[0]]
    rows = best_fit.pack(make_docs(*texts).coalesce(1), path).collect()
    plain, by_doc, by_sequence = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append((r["piece"], r["start"], bytes(r["ids"])))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    total = 0
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, best_fit.END_ID], "<u4")
        total += len(ids)
        assert sorted(by_doc[i]) == [(k, start, part.tobytes()) for k, start, part in best_fit.pieces(ids, best_fit.CAPACITY)]
    for runs in by_sequence.values():
        ends = np.cumsum([0, *(n for _, n in sorted(runs))])
        assert [at for at, _ in sorted(runs)] == list(ends[:-1]) and ends[-1] <= best_fit.CAPACITY
    assert len(by_sequence) <= 1.01 * total / best_fit.CAPACITY + 2
    assert best_fit.pack(make_docs("x").where("false"), path).count() == 0
