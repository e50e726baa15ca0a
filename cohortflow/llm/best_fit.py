"""Packing of whole documents into few training sequences by bounded-space online best-fit.

Only documents longer than a sequence are cut. Every piece goes to the open
sequence that it fills best. Open sequences are found by their free space: bit
f of a bitset is set while one with f free tokens is open, so the best one is
the lowest set bit from the piece's length on. Their number is fixed; when a
new one would exceed it, the fullest closes first. Pieces are given out as soon
as they have a place, so a task holds a bounded block of tokens, which it
places longest first, and two numbers for each open sequence.

Defined cases: a null text counts as empty; every document ends with `end_id`,
so an empty one has that token alone; repeated rows are packed one by one;
other columns are ignored; an empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cohortflow.llm.packing import byte_level_encoding

CAPACITY = 1024
END_ID = 2
OPEN_SEQUENCES = 1 << 14
#: Tokens that a task gathers before it places their pieces, longest first.
BLOCK_TOKENS = 4_000_000
_FIELDS = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(),
           "sequence_id": pa.int64(), "offset": pa.int64()}
SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class OpenSequences:
    """At most `most` sequences with free space; each piece gets the fullest one that takes it."""

    def __init__(self, capacity: int, most: int = OPEN_SEQUENCES, first_id: int = 0):
        self.capacity, self.most, self.next_id = capacity, most, first_id
        self.spaces = 0
        self.by_space: list[list[int]] = [[] for _ in range(capacity)]
        self.count = 0

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        self.count -= 1
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        return sequence

    def _lowest(self, spaces: int) -> int:
        return (spaces & -spaces).bit_length() - 1

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of `length` tokens."""
        if fitting := self.spaces >> length:
            space = length + self._lowest(fitting)
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.next_id
            self.next_id += 1
        if left := space - length:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.count += 1
            if self.count > self.most:
                self._take(self._lowest(self.spaces))
        return sequence, self.capacity - space


def pieces(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Number, start and ids of a document's pieces; all but the first have `capacity` tokens."""
    first = len(ids) % capacity or capacity
    yield 0, 0, ids[:first]
    for number, start in enumerate(range(first, len(ids), capacity), 1):
        yield number, start, ids[start : start + capacity]


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID,
         open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """One row per piece: its token ids (little-endian unsigned 32-bit), where they start, and their place in a sequence."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary, not corpus data

    def placed(sequences: OpenSequences, waiting: list[tuple]) -> Iterator[pa.RecordBatch]:
        waiting.sort(key=lambda piece: -len(piece[3]))
        for at in range(0, len(waiting), 2000):
            rows = [(doc_id, number, start, len(ids), ids.tobytes(), *sequences.place(len(ids)))
                    for doc_id, number, start, ids in waiting[at : at + 2000]]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), _FIELDS.values(), strict=True)], [*_FIELDS])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(shared.value)
        sequences = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 36)
        waiting, tokens = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all").astype("<u4", copy=False), np.uint32(end_id))
                waiting += [(doc_id.as_py(), *piece) for piece in pieces(ids, capacity)]
                tokens += len(ids)
                if tokens >= BLOCK_TOKENS:
                    yield from placed(sequences, waiting)
                    waiting, tokens = [], 0
        yield from placed(sequences, waiting)

    return docs.select("doc_id", "text").mapInArrow(packed, SCHEMA)
