"""Removal of long passages that occur more than once anywhere in a corpus.

Every byte covered by a `length`-byte string that also starts at another place
is removed. Each such string has an anchor, the position in it whose next
`CORE` bytes hash lowest, so equal strings have equal anchors. Only strings whose
anchor recurs can recur. Their suffixes are sorted anchor by anchor: a mergesort
compares two suffixes by a binary search over prefix hashes for their common
extension, and neighbours that share `length` bytes are compared byte by byte.

Stretches that recur as a whole are settled by counting, so that copies cost
one representative; a large group of different suffixes is dealt over tasks.

Defined cases: a null text counts as empty; texts shorter than `length` stay
as they are; repeated rows are copies of each other; cuts may fall inside a
character, so what is left is given as bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from cohortflow import session
from cohortflow.llm import arrays
from cohortflow.llm.groups import deal_pairs, whole_groups
from cohortflow.operators.keys import split_by_keys

LENGTH, CORE = 400, 64
_PLACE_BITS = 21
_SEGMENT = 1 << 20
_SPAN_BITS = 12
_BLOCK_ROWS = 4000
#: What a task hashes and sorts at once; its memory is some hundred times the bytes.
_SLICE_BYTES, _SORTED_ROWS = 1 << 18, 4000


def _row():
    return F.xxhash64("doc_id", "text")


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: core hash, hash of the whole stretch, anchor, first and last start."""
    none = (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    if len(data) < length:
        return none
    prefix = arrays.prefix_hashes(data)
    window, n = length - CORE + 1, len(data) - CORE + 1
    at = np.arange(n)
    cores = arrays.mix(span := arrays.span_hashes(prefix, at, at + CORE))
    # the hash decides, and the first of equal ones
    low = np.full(-(-n // window) * window, np.iinfo(np.uint64).max)
    low[:n] = (cores >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | at.astype(np.uint64)
    blocks = low.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.flatnonzero(at[: len(data) - length + 1] + length <= np.repeat(offsets[1:], np.diff(offsets))[: len(data) - length + 1])
    if not len(starts):
        return none
    anchor = (np.minimum(behind[starts], ahead[starts + window - 1]) & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    first, last, anchor = starts[new], starts[np.append(new[1:], len(starts)) - 1], anchor[new]
    shape = ((anchor - first) * (1 << 20) + last - first).astype(np.uint64)
    whole = arrays.mix(arrays.span_hashes(prefix, first, last + length) + arrays.mix(shape))
    return span[anchor], whole, anchor, first, last


def _segments(data: np.ndarray, offsets: np.ndarray, length: int):
    """A very long text in overlapping parts, each start in one of them; other texts as they come."""
    if len(offsets) > 2 or len(data) < 1.5 * _SEGMENT:
        yield 0, data, offsets
        return
    for begin in range(0, len(data) - length + 1, _SEGMENT):
        part = data[begin : begin + _SEGMENT + length - 1]
        yield begin, part, np.array([0, len(part)])


def anchor_table(docs: DataFrame, length: int) -> DataFrame:
    """`core, whole, row, place` of every anchor; `place` packs the first start, its distance to the anchor and the number of starts."""
    def anchored(batches):
        for batch in batches:
            row = batch.column("row").to_numpy()
            for start, _, data, offsets in arrays.text_slices(batch.column("text"), _SLICE_BYTES):
                for begin, part, ends in _segments(data, offsets, length):
                    core, whole, anchor, first, last = anchors(part, ends, length)
                    text = np.searchsorted(ends, first, "right") - 1
                    place = (first + begin - ends[text] << 2 * _SPAN_BITS) | (anchor - first << _SPAN_BITS) | (last - first + 1)
                    columns = core.view(np.int64), whole.view(np.int64), row[start + text], place
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["core", "whole", "row", "place"])

    return docs.select(_row().alias("row"), "text").mapInArrow(anchored, "core long, whole long, row long, place long")


def common_extension(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Bytes that the suffixes at a and b share, `most` at most, by binary search over prefix hashes."""
    low, high = np.zeros(len(a), np.int64), most.copy()
    inverse = arrays.inverse_powers(len(prefix))
    pa_, pb, ia, ib = prefix[a], prefix[b], inverse[a], inverse[b]
    for _ in range(int(most.max(initial=0)).bit_length()):
        middle = (low + high + 1) >> 1
        same = (prefix[a + middle] - pa_) * ia == (prefix[b + middle] - pb) * ib
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, prefix: np.ndarray, starts: np.ndarray, length: int, cell: np.ndarray) -> np.ndarray:
    """Order of the suffixes at `starts` by cell and then by their first `length` bytes.

    `cell` rises. A bottom-up mergesort: each suffix finds its place in the neighbouring run by binary search,
    all suffixes at once, and no run reaches over a cell.
    """
    order = np.arange(len(starts))
    cuts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if len(cell) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(cuts, len(cell)))
    begin, size = np.repeat(cuts, sizes), np.repeat(sizes, sizes)
    width, active = 1, np.flatnonzero(size > 1)
    while len(active):
        local = active - begin[active]
        run = local // width
        other = begin[active] + (run ^ 1) * width
        stop = np.minimum(other + width, begin[active] + size[active])
        is_left = run % 2 == 0
        low, high = np.minimum(other, stop), stop.copy()
        own = starts[order[active]]
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            a, b = own[open_], starts[order[middle]]
            shared = common_extension(prefix, a, b, np.full(len(a), length))
            at = np.minimum(shared, length - 1)
            less = np.where(shared == length, ~is_left[open_], data[b + at] < data[a + at])  # ties: the left run goes first
            low[open_] = np.where(less, middle + 1, low[open_])
            high[open_] = np.where(less, high[open_], middle)
            open_ = open_[low[open_] < high[open_]]
        pair = begin[active] + run // 2 * 2 * width
        moved = pair + (local - run * width) + np.maximum(low - other, 0)
        order[moved] = order[active].copy()
        width *= 2
        active = active[size[active] > width]
    return order


def recurring_starts(data: np.ndarray, first: np.ndarray, lead: np.ndarray, count: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which of the `count` strings from each `first` equal one with the same distance to the anchor in the same group."""
    prefix = arrays.prefix_hashes(data)
    member = np.repeat(np.arange(len(first)), count)
    step = np.arange(len(member)) - np.repeat(np.cumsum(count) - count, count)
    cell = group[member] * (1 << 20) + lead[member] - step
    by_cell = np.argsort(cell, kind="stable")
    cell, starts = cell[by_cell], (first[member] + step)[by_cell]
    order = sort_suffixes(data, prefix, starts, length, cell)
    sorted_starts = starts[order]
    a, b = sorted_starts[:-1], sorted_starts[1:]
    near = np.flatnonzero(cell[:-1] == cell[1:])
    near = near[common_extension(prefix, a[near], b[near], np.full(len(near), length)) == length]
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    true = [(strings[a[some]] == strings[b[some]]).all(axis=1) for some in np.array_split(near, len(near) // 20_000 + 1)]
    near = near[np.concatenate(true)]  # hashes may collide, bytes may not
    found = np.zeros(len(member), bool)
    found[by_cell[order[near]]] = found[by_cell[order[near + 1]]] = True
    return found


def _recurring_parts(pieces: DataFrame, length: int) -> DataFrame:
    """From `core, whole, place, variants, piece`: runs of starts in a stretch that recur in other stretches."""
    def sorted_parts(batches):
        for table, cuts in whole_groups(batches, ["core", "low", "high"]):
            piece = table.column("piece").combine_chunks().cast(pa.large_binary())
            offsets = np.frombuffer(piece.buffers()[1], np.int64)[piece.offset : piece.offset + len(piece) + 1]
            data = np.frombuffer(piece.buffers()[2], np.uint8)
            place, whole, core = (table.column(c).to_numpy() for c in ("place", "whole", "core"))
            mask = (1 << _SPAN_BITS) - 1
            group = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
            bounds = np.unique(cuts[np.searchsorted(cuts, np.arange(0, len(table), _SORTED_ROWS))].tolist() + [len(table)])
            for some in map(slice, bounds[:-1], bounds[1:]):  # whole groups
                first, count = offsets[some.start : some.stop + 1], (place & mask)[some]
                own = data[first[0] : first[-1]]
                found = recurring_starts(own, first[:-1] - first[0], (place >> _SPAN_BITS & mask)[some], count, group[some], length)
                member = np.repeat(np.arange(some.start, some.stop), count)
                step = np.arange(len(member)) - np.repeat(np.cumsum(count) - count, count)
                at = np.flatnonzero(found)
                breaks = (np.diff(at) > 1) | (np.diff(member[at]) > 0)
                low, high = at[np.append(True, breaks)[: len(at)]], at[np.append(breaks, True)[: len(at)]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(core[member[low]]), pa.array(whole[member[low]]), pa.array(step[low]), pa.array(step[high])],
                    ["core", "whole", "low", "high"])

    dealt = deal_pairs(pieces, "core", "whole", F.ceil(F.col("variants") / _BLOCK_ROWS))
    return dealt.select("core", "low", "high", "whole", "place", "piece").mapInArrow(sorted_parts, "core long, whole long, low long, high long")


def recurring_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """`row, spans` of texts with recurring passages; `row` hashes id and text, spans are (from, to) in bytes and may overlap."""
    folder = session.fresh_dir(docs.sparkSession, "anchors")
    anchor_table(docs, length).write.parquet(folder)
    every = docs.sparkSession.read.parquet(folder)
    span = F.col("place").bitwiseAND((1 << _SPAN_BITS) - 1)
    # stretches are counted before anything is dealt by core, so that a hot core arrives as its distinct stretches
    counted = every.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("row", "place")).alias("at"))
    recurs = counted.groupBy("core").agg(F.sum("n").alias("total"), F.count("*").alias("variants")).where("total > 1")
    stretches = counted.join(recurs, "core").select("core", "whole", "n", "variants", "at.row", "at.place").checkpoint()
    copied = stretches.where("n > 1").select("core", "whole", F.lit(0).cast("long").alias("low"), (span - 1).alias("high"))
    open_ = stretches.where("variants > 1").drop("n")
    rows = docs.select(_row().alias("_row"), F.col("text").cast("binary").alias("text"))
    maybe, _ = split_by_keys(rows, F.col("_row"), open_.select("row"))
    start = F.shiftright("place", 2 * _SPAN_BITS)
    pieces = maybe.join(open_, F.col("_row") == F.col("row")).select(
        "core", "whole", "place", "variants", F.substring("text", (start + 1).cast("int"), (span + length - 1).cast("int")).alias("piece"))
    parts = _recurring_parts(pieces, length).unionAll(copied)
    return every.join(parts, ["core", "whole"]).groupBy("row").agg(
        F.collect_set(F.struct((start + F.col("low")).alias("from"), (start + F.col("high") + length).alias("to"))).alias("spans"))


def _cut(batches, whole_characters):
    """Takes the spans out of each text, and on request what is left of a character that a span cuts."""
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("_spans"), strict=True):
            text, spans = text.as_py(), spans.values
            low, high = (spans.field(k).to_numpy() for k in (0, 1))
            order = np.argsort(low)
            low, high = low[order], np.maximum.accumulate(high[order])
            new = np.append(True, low[1:] > high[:-1])
            low, high = low[new], high[np.append(new[1:], True)]
            rest = b"".join(text[a:b] for a, b in zip([0, *high], [*low, len(text)], strict=True))
            kept.append(rest.decode("utf-8", "ignore").encode() if whole_characters else rest)
            removed.append(int((high - low).sum()))
            runs.append(len(low))
        rest = [n for n in batch.schema.names if n not in ("text", "_spans")]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                                         [*rest, "kept", "n_removed", "n_spans"])


def remove_recurring(docs: DataFrame, length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """`docs` with the bytes that stay, `kept`, in place of `text`, plus `n_removed` and `n_spans` (maximal removed runs).

    With `whole_characters`, `kept` is valid UTF-8: pieces of characters that a span cuts go as well.
    """
    spans = recurring_spans(docs, length).checkpoint()
    names = [c for c in docs.columns if c not in ("text", "kept", "n_removed", "n_spans")]
    rows = docs.select(*names, F.coalesce("text", F.lit("")).cast("binary").alias("text"), _row().alias("_row"))
    maybe, clean = split_by_keys(rows, F.col("_row"), spans.select("row"))
    joined = maybe.join(spans.select(F.col("row").alias("_key"), F.col("spans").alias("_spans")), F.col("_row") == F.col("_key"), "left")
    untouched = clean.select(*names, "text").unionAll(joined.where("_spans is null").select(*names, "text"))
    cut = joined.where("_spans is not null").select(*names, "text", "_spans")
    schema = StructType([*docs.select(*names).schema, StructField("kept", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())])
    return cut.mapInArrow(lambda batches: _cut(batches, whole_characters), schema).unionAll(untouched.select(
        *names, F.col("text").alias("kept"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans")))
