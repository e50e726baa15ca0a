"""Groups of rows inside tasks: dealing large ones over tasks, and reading whole ones in order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal_pairs(rows: DataFrame, group: str, member: str, blocks: Column) -> DataFrame:
    """Deals every group into `blocks` blocks and sends each row to all pairs of blocks that hold its own.

    Adds `block`, `low`, `high`. Any two rows of a group meet in at least one (group, low, high): two rows of
    one block meet in (block, block), others in the pair of their blocks. A group of one block is not copied.
    """
    dealt = rows.withColumn("_blocks", F.greatest(blocks.cast("int"), F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")}).drop("_blocks", "_other")
    return dealt.repartition(group, "low", "high").sortWithinPartitions(group, "low", "high")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables in which every run of equal keys is complete, with the first row of each run and the row count.

    The rows must come sorted by `keys`, integers all.
    """
    held: list[pa.RecordBatch] = []

    def cuts(table: pa.Table) -> np.ndarray:
        new = np.zeros(len(table), bool)
        new[:1] = True
        for key in keys:
            values = table.column(key).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.append(np.flatnonzero(new), len(table))

    for batch in batches:
        if not batch.num_rows:
            continue
        if held and all(held[-1].column(k)[-1] == batch.column(k)[-1] for k in keys):
            held.append(batch)  # the last run goes on
            continue
        table = pa.Table.from_batches([*held, batch])
        at = cuts(table)
        if len(at) > 2:
            yield table.slice(0, at[-2]).combine_chunks(), at[:-1]
        held = table.slice(at[-2]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, cuts(table)


def connected(n: int, left: np.ndarray, right: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
    """For each of n rows, the smallest row that the links `left`-`right` connect it with."""
    label = np.arange(n) if label is None else label
    while len(left):
        a, b = label[left], label[right]
        left, right, a, b = (x[a != b] for x in (left, right, a, b))
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != label[label]).any():
            label = label[label]
    return label
