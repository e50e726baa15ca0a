"""Periodic runs in texts: stretches of words that repeat themselves at least three times over.

A run is a stretch of consecutive words with a smallest period (words so far
apart are identical) that is at least `MIN_WORDS` long and `MIN_TURNS` periods,
and that no neighbouring word extends. Every word of a run occurs in it at least
`MIN_TURNS` times, so words that occur too rarely in a text can't be in one:
they split it into segments, which are counted and split again until nothing
changes. Ordinary prose is gone by then. What survives is scanned lag by lag: a
run must hold a whole aligned block that equals the one a period later, so a
segment of n words takes about n log n comparisons of prefix hashes, and equal
blocks are extended both ways by binary search.

Texts are handled in slices of bounded size, so nothing but a text's own length
bounds what a task holds.

Defined cases: a null or blank text has no words, no runs and collapses to an
empty text; runs may overlap, and a word goes when any run drops it; repeated
rows and rows without an id are handled one by one; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortflow.llm import arrays

MIN_WORDS, MIN_TURNS = 24, 3
#: Runs this long hold a whole aligned block of so many words, whatever their period.
_SHORT_BLOCK = MIN_WORDS // MIN_TURNS
_MOST_BLOCKS = 4_000_000
SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def dense_segments(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end position of the stretches in which every word occurs at least `MIN_TURNS` times.

    `words` are numbers of words, `counts` the words before each text. Once a pass takes out less than a hundredth,
    the rest is left to the scan, which is exact by itself: a text that loses one word a pass must not take forever.
    """
    at, segment = np.arange(len(words)), arrays.text_of_word(counts)
    names = int(words.max(initial=0)) + 1
    while len(at):
        _, place, often = np.unique(segment * names + words[at], return_inverse=True, return_counts=True)
        kept = often[place] >= MIN_TURNS
        stays, own = at[kept], segment[kept]
        breaks = np.append(True, (np.diff(stays) > 1) | (np.diff(own) > 0)) if len(stays) else np.zeros(0, bool)
        first = np.flatnonzero(breaks)
        size = np.diff(np.append(first, len(stays)))
        long = size >= MIN_WORDS
        inside = np.repeat(long, size)
        before, at, segment = len(at), stays[inside], np.repeat(np.arange(len(size)), size)[inside]
        if before - len(at) <= before // 100:
            return stays[first[long]], stays[first[long]] + size[long]
    return at, at


def _shared(prefix: np.ndarray, a: np.ndarray, lag: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
    """How many words from `a` on, or back from it, equal those `lag` later; `most` at most."""
    low, high = np.zeros(len(a), np.int64), most.copy()
    for _ in range(int(most.max(initial=0)).bit_length()):
        middle = (low + high + 1) >> 1
        start, stop = (a - middle, a) if back else (a, a + middle)
        same = arrays.span_hashes(prefix, start, stop) == arrays.span_hashes(prefix, start + lag, stop + lag)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def scan_lags(prefix: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs in the segments from `begin` to `end`."""
    n_lags = (end - begin) // MIN_TURNS
    segment = np.repeat(np.arange(len(begin)), n_lags)
    lag = np.arange(len(segment)) - np.repeat(np.cumsum(n_lags) - n_lags, n_lags) + 1
    block = np.maximum(lag, _SHORT_BLOCK)
    n_blocks = (end[segment] - begin[segment] - lag) // block
    found = [np.zeros((3, 0), np.int64)]
    total = np.cumsum(n_blocks)
    bounds = np.unique(np.append(np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, _MOST_BLOCKS)), len(lag)))
    for some in map(slice, bounds[:-1], bounds[1:]):
        n = n_blocks[some]
        case = np.repeat(np.arange(some.start, some.stop), n)
        number = np.arange(len(case)) - np.repeat(np.cumsum(n) - n, n)
        start, step, width = begin[segment[case]] + number * block[case], lag[case], block[case]
        same = arrays.span_hashes(prefix, start, start + width) == arrays.span_hashes(prefix, start + step, start + width + step)
        hits = np.flatnonzero(same)
        if not len(hits):
            continue
        # neighbouring equal blocks of one lag belong to one stretch
        apart = (np.diff(hits) > 1) | (np.diff(case[hits]) > 0)
        first, last = hits[np.append(True, apart)], hits[np.append(apart, True)]
        step, width, own = step[first], width[first], segment[case[first]]
        low, high = start[first], start[last] + width
        low = low - _shared(prefix, low, step, np.minimum(width, low - begin[own]), back=True)
        high = high + _shared(prefix, high, step, np.minimum(width, end[own] - step - high), back=False)
        length = high - low + step
        runs = length >= np.maximum(MIN_WORDS, MIN_TURNS * step)
        found.append(np.stack([low[runs], length[runs], step[runs]]))
    start, length, period = np.concatenate(found, axis=1)
    # a run is found at the multiples of its period as well
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (np.diff(start) > 0) | (np.diff(length) > 0))[: len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def find_runs(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs, by start and period; `hashes` are of words, `counts` the words before each text."""
    begin, end = dense_segments(np.unique(hashes, return_inverse=True)[1], counts)
    prefix = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * arrays.powers(len(hashes) + 1)[:-1], out=prefix[1:])
    return scan_lags(prefix, begin, end)


def _collapsed(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray, counts: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    words = np.flatnonzero(kept)
    text = np.searchsorted(counts, words, "right") - 1
    followed = np.append(text[1:] == text[:-1], False)[: len(words)]
    change = np.zeros(len(data) + 2, np.int8)
    change[starts[words]] += 1
    change[stops[words] + followed] -= 1  # the blank after a word comes along when another one follows
    inside = np.cumsum(change[: len(data)], dtype=np.int8) > 0
    spaced = data.copy()
    spaced[stops[words[followed]]] = 32
    ends = np.append(0, np.cumsum(inside))[offsets].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(spaced[inside])]).cast(pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """`doc_id, n_words, runs, collapsed`: the runs of each text by start and period, and the text with each run's first period only."""
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, offsets in arrays.text_slices(batch.column("text")):
                starts, stops = arrays.word_spans(data, offsets, blank_separated=True)
                counts = np.searchsorted(starts, offsets)
                start, length, period = find_runs(arrays.mix(arrays.span_hashes(arrays.prefix_hashes(data), starts, stops)), counts)
                dropped = np.zeros(len(starts) + 1, np.int64)
                np.add.at(dropped, start + period, 1)
                np.add.at(dropped, start + length, -1)
                collapsed = _collapsed(data, offsets, starts, stops, counts, np.cumsum(dropped[:-1]) == 0)
                own = counts[np.searchsorted(counts, start, "right") - 1]
                runs = pa.StructArray.from_arrays([pa.array(start - own), pa.array(length), pa.array(period)], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, counts), pa.int32()), runs)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:stop], pa.array(np.diff(counts)), lists, collapsed],
                                                 ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(searched, SCHEMA)
