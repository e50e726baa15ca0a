"""SentencePiece encoding and decoding with a batched Viterbi search.

Texts are cut into words, each distinct word of a batch is segmented once, and
words of equal length advance together: hashes of all substrings that end at a
position probe the sorted piece keys, and the best predecessor of every word is
stored as a backpointer. Characters without a piece fall back to byte pieces,
so decoding gives back every text exactly.

Defined cases: a null or empty text has no ids and decodes to an empty text;
a literal word mark (U+2581) is spelt in bytes, so it stays apart from spaces.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from cohortflow.llm.arrays import inverse_powers, mix, powers

_MARK, _LITERAL_MARK = 0x2581, 0x110000
_BYTE_COST = -25.0
#: Characters that a task handles at once, and cells of one step of the search: they bound its memory.
_SLICE_CHARS, _CELLS = 1_000_000, 500_000
_KNOWN_WORDS = 400_000


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _values(characters: np.ndarray) -> np.ndarray:
    return mix(characters.astype(np.uint64) + np.uint64(1)) | np.uint64(1)


class Pieces:
    """Piece keys sorted by hash, with scores and ids, and the bytes of each id.

    A BPE vocabulary has merge ranks as scores; those become log-probabilities of a Zipf law.
    """

    def __init__(self, model_path: str):
        import sentencepiece

        self._forget()
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        scores = [model.get_score(i) for i in range(size)]
        ranked = min(scores) < -1000
        self.byte_ids = np.zeros(256, np.int32)
        spelt, keys = [b""] * size, []
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                spelt[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                spelt[i] = piece.replace("▁", " ").encode()
                if "▁" not in piece.lstrip("▁"):  # words are cut before a mark, so no piece may reach over one
                    c = _characters(piece)
                    key = mix(np.sum(_values(c) * powers(len(c))[: len(c)], dtype=np.uint64, keepdims=True))[0]
                    keys.append((int(key), -math.log(2 - scores[i]) if ranked else scores[i], i, len(c)))
        keys.sort()
        self.keys = np.array([k[0] for k in keys], np.uint64)
        self.scores, self.ids = np.array([k[1] for k in keys]), np.array([k[2] for k in keys], np.int32)
        self.longest = max(k[3] for k in keys)
        self.spelt, self.ends = np.frombuffer(b"".join(spelt), np.uint8), np.cumsum([0, *map(len, spelt)])

    def segment(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of equally long words (rows of characters): ids from the last to the first, and how many.

        A character without a piece gives minus its code, less one.
        """
        n, length = words.shape
        power = powers(length + 1)
        prefix = np.zeros((n, length + 1), np.uint64)
        np.cumsum(_values(words) * power[:length], axis=1, out=prefix[:, 1:])
        inverse = inverse_powers(length + 1)
        best = np.full((n, length + 1), -np.inf)
        best[:, 0] = 0
        size, piece = np.zeros((n, length + 1), np.int64), np.zeros((n, length + 1), np.int32)
        every = np.arange(n)
        for end in range(1, length + 1):
            begin = max(0, end - self.longest)
            keys = mix((prefix[:, end, None] - prefix[:, begin:end]) * inverse[begin:end])
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found = self.keys[at] == keys
            value = best[:, begin:end] + np.where(found, self.scores[at], -np.inf)
            single = ~found[:, -1]
            value[single, -1] = best[single, end - 1] + _BYTE_COST
            top = value.argmax(axis=1)
            best[:, end], size[:, end] = value[every, top], end - begin - top
            spelt = single & (top == end - begin - 1)
            piece[:, end] = np.where(spelt, -words[:, end - 1].astype(np.int64) - 1, self.ids[at[every, top]])
        place, steps, out = np.full(n, length), np.zeros(n, np.int64), []
        while place.any():
            out.append(np.where(place > 0, piece[every, place], 0))
            steps += place > 0
            place = place - size[every, place]
        return np.stack(out, axis=1), steps

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        bodies = [_characters(" " + t) if t else _characters("") for t in texts]
        lengths = np.array([len(b) for b in bodies])
        chars = np.concatenate([*bodies, np.zeros(0, np.uint32)])
        if not len(chars):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        chars = np.where(chars == _MARK, _LITERAL_MARK, np.where(chars == 32, _MARK, chars)).astype(np.uint32)
        mark = chars == _MARK
        cut = mark.copy()
        cut[1:] &= ~mark[:-1]
        firsts = (np.cumsum(lengths) - lengths)[lengths > 0]
        cut[firsts] = True
        starts = np.flatnonzero(cut)
        sizes = np.diff(np.append(starts, len(chars)))
        prefix = np.zeros(len(chars) + 1, np.uint64)
        power = powers(len(chars) + 1)
        np.cumsum(_values(chars) * power[:-1], out=prefix[1:])
        keys = (prefix[starts + sizes] - prefix[starts]) * inverse_powers(len(chars) + 1)[starts]
        keys, first, word = np.unique(keys, return_index=True, return_inverse=True)
        self._learn(keys, starts[first], sizes[first], chars)
        at = np.searchsorted(self.words, keys)[word]
        ids, n = _gather(self.flat, self.begin[at], self.count[at])
        per_text = np.add.reduceat(np.append(n, 0), np.searchsorted(starts, firsts)) if len(firsts) else n[:0]
        out_counts = np.zeros(len(texts), np.int64)
        out_counts[lengths > 0] = per_text
        return self._spell(ids, out_counts) if (ids < 0).any() else (ids, out_counts)

    def _forget(self) -> None:
        self.words, self.flat = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.begin = self.count = np.zeros(0, np.int64)

    def _learn(self, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray, chars: np.ndarray) -> None:
        """Segments the words that earlier texts of this task did not have, and keeps a bounded number of all."""
        if len(self.words) > _KNOWN_WORDS:
            self._forget()
        new = ~np.isin(keys, self.words)
        keys, starts, sizes = keys[new], starts[new], sizes[new]
        flat, order, counts = [self.flat], [np.zeros(0, np.int64)], np.zeros(len(keys), np.int64)
        for length in np.unique(sizes):
            group = np.flatnonzero(sizes == length)
            step = max(1, _CELLS // int(length * min(length, self.longest)))
            for some in np.split(group, range(step, len(group), step)):
                ids, counts[some] = self.segment(chars[starts[some][:, None] + np.arange(length)])
                turned = ids[:, ::-1]
                flat.append(turned[np.arange(ids.shape[1]) >= ids.shape[1] - counts[some][:, None]])
                order.append(some)
        order = np.concatenate(order)
        begin = np.zeros(len(keys), np.int64)
        begin[order] = len(self.flat) + np.cumsum(counts[order]) - counts[order]
        words = np.concatenate([self.words, keys])
        by_key = np.argsort(words)
        self.flat, self.words = np.concatenate(flat), words[by_key]
        self.begin, self.count = np.concatenate([self.begin, begin])[by_key], np.concatenate([self.count, counts])[by_key]

    def _spell(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte pieces in place of characters that have no piece."""
        odd = np.flatnonzero(ids < 0)
        codes, which = np.unique(-(ids[odd].astype(np.int64)) - 1, return_inverse=True)
        spelt = [chr(_MARK if c == _LITERAL_MARK else c).encode() for c in codes]
        width = np.ones(len(ids), np.int64)
        width[odd] = np.array([len(s) for s in spelt])[which]
        before = np.concatenate([[0], np.cumsum(width)])
        out = np.repeat(ids, width)
        for k, s in enumerate(spelt):
            at = before[odd[which == k]]
            for j, byte in enumerate(s):
                out[at + j] = self.byte_ids[byte]
        ends = np.cumsum(counts)
        return out, before[ends] - before[ends - counts]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts again; the blank that encoding puts first is taken off."""
        out, width = _gather(self.spelt, self.ends[ids], self.ends[ids + 1] - self.ends[ids])
        before = np.concatenate([[0], np.cumsum(width)])
        ends = np.cumsum(counts)
        sizes = before[ends] - before[ends - counts]
        kept = np.ones(len(out), bool)
        kept[(np.cumsum(sizes) - sizes)[sizes > 0]] = False
        offsets = np.concatenate([[0], np.cumsum(np.maximum(sizes - 1, 0))])
        return pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out[kept]))


def _gather(flat: np.ndarray, begin: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs `flat[begin : begin + count]` one after another."""
    shift = begin - (np.cumsum(counts) - counts)
    return flat[np.repeat(shift, counts) + np.arange(counts.sum())], counts


def _without(batch: pa.RecordBatch, name: str, column: pa.Array, added: str) -> pa.RecordBatch:
    rest = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), column], [*rest, added])


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """`docs` with `ids` in place of `text`."""
    docs = docs.drop("ids")
    shared = docs.sparkSession.sparkContext.broadcast(Pieces(model_path))  # as large as the vocabulary

    def encoded(batches):
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            sizes = np.cumsum([len(t) for t in texts]) // _SLICE_CHARS
            start = 0
            for stop in [*(np.flatnonzero(np.diff(sizes)) + 1), len(texts)] if texts else []:
                ids, counts = shared.value.encode(texts[start:stop])
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield _without(batch.slice(start, stop - start), "text", pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())), "ids")
                start = stop

    schema = StructType([*docs.drop("text").schema, StructField("ids", ArrayType(IntegerType()))])
    return docs.mapInArrow(encoded, schema)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """`encoded` plus `text`, spelt from `ids`."""
    encoded = encoded.drop("text")
    shared = encoded.sparkSession.sparkContext.broadcast(Pieces(model_path))

    def decoded(batches):
        for batch in batches:
            counts = batch.column("ids").value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            part = np.cumsum(counts) // (_SLICE_CHARS // 2)
            start = 0
            for stop in [*(np.flatnonzero(np.diff(part)) + 1), len(counts)] if len(counts) else []:
                some = batch.slice(start, stop - start)
                ids = some.column("ids").flatten().to_numpy(zero_copy_only=False)
                yield _without(some, "text", shared.value.decode(ids, counts[start:stop]).cast(pa.string()), "text")
                start = stop

    return encoded.mapInArrow(decoded, StructType([*encoded.schema, StructField("text", StringType())]))
