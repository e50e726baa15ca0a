"""Packing of tokenised documents into training sequences of fixed capacity.

Every task tokenises its own documents. Full windows of a document become
sequences of their own; what remains of each document is packed by minimum bin
slack: the longest remainder opens a window, a bitset subset-sum over the
multiset of remaining lengths finds the fill closest to capacity, and
backtracking tells how many pieces of each length it takes. Where even the best
fill leaves a gap, as among documents of similar length, another remainder is
cut to close it. What is left at the end of a task is cut at powers of two, which
need no padding. No text is shuffled, and a task holds a bounded number of tokens at a time.

Defined cases: a null text counts as empty; every document ends with `end_id`,
so an empty one has that token alone; repeated rows are packed one by one;
other columns are ignored; an empty table gives no pieces.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

CAPACITY = 2048
END_ID = 1
#: Tokens of remainders that a task gathers before it packs them.
BLOCK_TOKENS = 4_000_000
#: A sequence may stay short by this share of its capacity before another document is cut for it.
MOST_PADDING = 1 / 128
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encodings: dict[int, object] = {}


def byte_level_encoding(tokenizer_json: str):
    """A fast encoder with the ids of a byte-level BPE file of the tokenizers library, given as its JSON text."""
    key = hash(tokenizer_json)
    if key not in _encodings:
        import tiktoken

        # the byte-level alphabet: printable Latin-1 characters stand for themselves, other bytes for 256 and up
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        model = json.loads(tokenizer_json)
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        _encodings[key] = tiktoken.Encoding("byte-level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return _encodings[key]


def closest_fill(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """Lengths, and how many of each, that fill a window best; the longest length left is always in it."""
    lengths = np.flatnonzero(counts)[::-1].tolist()
    target = capacity - lengths[0]
    inside, reach, layers = (1 << (target + 1)) - 1, 1, []
    for length in lengths:
        left = min(int(counts[length]) - (length == lengths[0]), target // length)
        take = 1
        while left > 0 and not reach >> target & 1:
            take = min(take, left)
            layers.append((length, take, reach))
            reach |= reach << (length * take) & inside
            left -= take
            take *= 2
        if reach >> target & 1:
            break
    at, used = reach.bit_length() - 1, defaultdict(int, {lengths[0]: 1})
    for length, take, before in reversed(layers):
        if not before >> at & 1:
            used[length] += take
            at -= length * take
    return used


class _Packer:
    """Pieces of one task, dealt into numbered sequences."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.counts = np.zeros(capacity, np.int64)
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.tokens = 0
        self.rows: list[tuple] = []

    def put(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id, ids: np.ndarray) -> None:
        full = len(ids) - len(ids) % self.capacity
        for start in range(0, full, self.capacity):
            self.put([(doc_id, start, ids[start : start + self.capacity], len(ids))])
        if rest := len(ids) - full:
            self.wait((doc_id, full, ids[full:].copy(), len(ids)))

    def wait(self, piece: tuple) -> None:
        length = len(piece[2])
        self.waiting[length].append(piece)
        self.counts[length] += 1
        self.tokens += length

    def take(self, length: int) -> tuple:
        self.counts[length] -= 1
        self.tokens -= length
        return self.waiting[length].pop()

    def pack(self) -> None:
        """Fills windows while what waits could fill one."""
        while self.tokens >= self.capacity:
            fill = closest_fill(self.counts, self.capacity)
            gap = self.capacity - sum(length * n for length, n in fill.items())
            while self.tokens >= self.capacity and all(self.counts[length] >= n for length, n in fill.items()):
                pieces = [self.take(length) for length, n in fill.items() for _ in range(n)]
                room = gap
                while room > MOST_PADDING * self.capacity:
                    doc_id, start, ids, total = self.take(int(np.flatnonzero(self.counts)[-1]))
                    pieces.append((doc_id, start, ids[:room], total))
                    if len(ids) > room:
                        self.wait((doc_id, start + room, ids[room:], total))
                    room -= len(pieces[-1][2])
                self.put(pieces)

    def finish(self) -> None:
        """Cuts the last pieces into runs whose lengths are powers of two."""
        self.pack()
        rest = [piece for pieces in self.waiting.values() for piece in pieces]
        while rest:
            room, run = 1 << (sum(len(p[2]) for p in rest).bit_length() - 1), []
            while room:
                doc_id, start, ids, total = rest.pop()
                run.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    rest.append((doc_id, start + room, ids[room:], total))
                room -= len(run[-1][2])
            self.put(run)

    def take_rows(self) -> pa.RecordBatch:
        kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        columns = list(zip(*self.rows, strict=True)) or [[]] * len(names)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece: its token ids (little-endian unsigned 32-bit), where they start, and their place in a sequence."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary, not corpus data

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(shared.value)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all").astype("<u4", copy=False)
                packer.add(doc_id.as_py(), np.append(ids, np.uint32(end_id)))
                if packer.tokens >= BLOCK_TOKENS:
                    packer.pack()
                if len(packer.rows) >= 2000:
                    yield packer.take_rows()
        packer.finish()
        yield packer.take_rows()

    return docs.select("doc_id", "text").mapInArrow(packed, SCHEMA)
