"""Words of many texts as numpy arrays: one hash per word, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = _inverse_powers = np.ones(1, np.uint64)

_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: A random odd number for each byte value, so that hashes don't follow the alphabet.
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash base, modulo 2^64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 2 * len(_powers)), _BASE)
        steps[0] = 1
        _powers = np.cumprod(steps)
    return _powers[:n]


def inverse_powers(n: int) -> np.ndarray:
    """The first n powers of the base's inverse, modulo 2^64."""
    global _inverse_powers
    if len(_inverse_powers) < n:
        steps = np.full(max(n, 2 * len(_inverse_powers)), _INVERSE)
        steps[0] = 1
        _inverse_powers = np.cumprod(steps)
    return _inverse_powers[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes; `span_hashes` compares any two spans with them."""
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers(len(data) + 1)[:-1], out=prefix[1:])
    return prefix


def span_hashes(prefix: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    return (prefix[stops] - prefix[starts]) * inverse_powers(len(prefix))[starts]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit hash over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of about `most_bytes` of UTF-8: first row, end row, their bytes, their offsets.

    A longer text makes a run of its own. Null texts count as empty.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1)
        yield start, stop, data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
        start = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, blank_separated: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word: runs of letters, digits and non-ASCII bytes, or of anything but white space."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_IS_BLANK[data] if blank_separated else _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]  # a word never runs over from the text before
    return np.flatnonzero(begins), np.flatnonzero(inside[:-1] & (~inside[1:] | begins[1:])) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray, blank_separated: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of `word_spans` and the number of words before each text (one more entry than texts); ASCII case is ignored."""
    starts, stops = word_spans(data, offsets, blank_separated)
    return mix(span_hashes(prefix_hashes(_LOWER[data]), starts, stops)), np.searchsorted(starts, offsets)


def text_of_word(counts: np.ndarray) -> np.ndarray:
    """The row number of each word, from the counts before each text."""
    return np.repeat(np.arange(len(counts) - 1), np.diff(counts))
