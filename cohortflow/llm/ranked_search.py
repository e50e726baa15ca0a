"""Ranked lexical search over a corpus: an inverted index in Parquet, searched by Block-Max MaxScore.

The index is cut into shards of a bounded amount of text. A shard holds one
posting list per term, in compressed blocks of `BLOCK` documents whose last
document and greatest impact lie beside them, uncompressed. What a term adds to a
document's score is its weight, from its document frequency, times its impact,
from its share of the document.

Each shard is searched for every item. Lists are taken by their greatest possible
share of a score. As soon as the lists left can't lift a new document into the
best ones, they are non-essential: only documents found so far are looked up
in them, and only if a block's greatest impact could still make a difference is
it unpacked. The best of each shard, with the bar that earlier shards of the task
have set, are merged at the end.

The items are sent to all tasks in blocks of bounded size; the corpus passes
through Spark alone.

Defined cases: words are runs of letters, digits and non-ASCII characters,
compared without regard to the case of A-Z. A null text has none and is never
found. Equal scores are ordered by id, missing ids last. Repeated documents are
found one by one, repeated items are answered once. Other columns are ignored;
without documents or items the answer is empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow import session
from cohortflow.llm import arrays
from cohortflow.llm.groups import whole_groups

BEST = 20
BLOCK = 128
#: A shard is closed after so much text or so many documents.
SHARD_BYTES, SHARD_DOCS = 16 << 20, 1 << 16
#: Terms of the items that are sent to all tasks at once, on average.
QUERY_TERMS = 500_000
#: A row without a term heads its shard: it lists the ids of the shard's documents, and `count` is how many have terms.
INDEX_SCHEMA = "shard long, term long, last int, most int, count int, postings binary, ids array<long>"
_INDEX_FIELDS = {"shard": pa.int64(), "term": pa.int64(), "last": pa.int32(), "most": pa.int32(), "count": pa.int32(),
                 "postings": pa.large_binary(), "ids": pa.list_(pa.int64())}


def pack_numbers(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers under 2^21 in one to three bytes of seven bits each, and the end of each."""
    size = 1 + (numbers >= 1 << 7) + (numbers >= 1 << 14)
    ends = np.cumsum(size)
    packed = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    for k in range(3):
        some = size > k
        packed[(ends - size)[some] + k] = (numbers[some] >> 7 * k & 127) | np.where(size[some] > k + 1, 128, 0)
    return packed, ends


def unpack_numbers(packed: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(packed < 128)
    starts = np.append(0, ends[:-1] + 1)[: len(ends)]
    numbers = (packed[starts] & 127).astype(np.int64)
    for k in (1, 2):
        some = starts + k <= ends
        numbers[some] |= (packed[starts[some] + k] & 127).astype(np.int64) << 7 * k
    return numbers


def _corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Documents with terms, and all their terms."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in arrays.text_slices(batch.column("text")):
                n = np.diff(np.searchsorted(arrays.word_spans(data, offsets)[0], offsets))
                yield pa.RecordBatch.from_arrays([pa.array([int((n > 0).sum())]), pa.array([int(n.sum())])], ["docs", "terms"])

    total = docs.select("text").mapInArrow(counted, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    return total[0] or 0, total[1] or 0


def impacts(times: np.ndarray, n_terms: np.ndarray, corpus_docs: int, corpus_terms: int) -> np.ndarray:
    """A term's share of a score, below a million, from its occurrences and the document's length against the mean length."""
    long = 75 + 25 * n_terms * corpus_docs // max(corpus_terms, 1)
    return 1_000_000_000 * times // (1000 * times + 12 * long)


def _shard(number: int, ids: pa.Array, terms: np.ndarray, docs: np.ndarray, impact: np.ndarray, n_filled: int) -> pa.RecordBatch:
    """The rows of one shard; its documents are numbered by id, so that equal scores come in the right order."""
    order = np.lexsort((np.arange(len(ids)), ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)))
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    docs = rank[docs]
    by_term = np.lexsort((docs, terms))
    terms, docs, impact = terms[by_term], docs[by_term], impact[by_term]
    new_list = np.append(True, terms[1:] != terms[:-1])[: len(terms)]
    at = np.arange(len(terms)) - np.maximum.accumulate(np.where(new_list, np.arange(len(terms)), 0))
    first = np.flatnonzero(at % BLOCK == 0)
    steps = docs.copy()
    steps[1:] -= docs[:-1]
    steps[first] = docs[first]  # a block starts with a document's own number
    packed, ends = pack_numbers(np.stack([steps, impact], axis=1).ravel())
    stop = np.append(first[1:], len(terms))[: len(first)]
    bounds = np.append(0, ends[2 * stop - 1]).astype(np.int64)
    postings = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(packed)])
    most = np.maximum.reduceat(impact, first) if len(first) else impact
    head = pa.record_batch([pa.array([x], k) for x, k in zip([number, None, None, None, n_filled, None, None], _INDEX_FIELDS.values(), strict=True)], [*_INDEX_FIELDS])
    head = head.set_column(6, "ids", pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids.take(pa.array(order))))
    lists = pa.record_batch([pa.array(np.full(len(first), number)), pa.array(terms[first].view(np.int64)), pa.array(docs[stop - 1], pa.int32()),
                             pa.array(most, pa.int32()), pa.array(stop - first, pa.int32()), postings, pa.nulls(len(first), _INDEX_FIELDS["ids"])], [*_INDEX_FIELDS])
    return pa.Table.from_batches([head, lists]).combine_chunks().to_batches()[0]


def build_index(docs: DataFrame, folder: str) -> DataFrame:
    """Writes the index of all `docs` (`doc_id`, `text`) to `folder` and returns it."""
    corpus_docs, corpus_terms = _corpus_size(docs)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, parts, size, n_docs, n_filled = TaskContext.get().partitionId() << 32, [], [], 0, 0, 0

        def close() -> pa.RecordBatch:
            return _shard(number, pa.concat_arrays(ids), *(np.concatenate(x) for x in zip(*parts, strict=True)), n_filled)

        for batch in batches:
            for first, stop, data, offsets in arrays.text_slices(batch.column("text")):
                terms, counts = arrays.word_hashes(data, offsets)
                order = np.argsort(terms, kind="stable")
                terms, doc = terms[order], arrays.text_of_word(counts)[order]
                new = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (doc[1:] != doc[:-1]))[: len(terms)])
                times = np.diff(np.append(new, len(terms)))
                parts.append((terms[new], doc[new] + n_docs, impacts(times, np.diff(counts)[doc[new]], corpus_docs, corpus_terms)))
                ids.append(batch.column("doc_id")[first:stop])
                size, n_docs, n_filled = size + len(data), n_docs + stop - first, n_filled + int((np.diff(counts) > 0).sum())
                if size >= SHARD_BYTES or n_docs >= SHARD_DOCS:
                    yield close()
                    number, ids, parts, size, n_docs, n_filled = number + 1, [], [], 0, 0, 0
        if ids:
            yield close()

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(indexed, INDEX_SCHEMA).write.parquet(folder)
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(folder)


class PostingList:
    """One term's blocks in a shard."""

    def __init__(self, last: np.ndarray, most: np.ndarray, count: np.ndarray, ends: np.ndarray, data: np.ndarray):
        self.last, self.most, self.count, self.ends, self.data = last, most, count, ends, data
        self.greatest = int(most.max())
        self.unpacked: tuple[np.ndarray, np.ndarray] | None = None

    def _unpack(self, packed: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps, impact = unpack_numbers(packed).reshape(-1, 2).T
        docs = np.cumsum(steps)
        before = np.append(0, docs[np.cumsum(count)[:-1] - 1])
        return docs - np.repeat(before, count), impact

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        """Documents and impacts of the whole list."""
        if self.unpacked is None:
            self.unpacked = self._unpack(self.data[self.ends[0] : self.ends[-1]], self.count)
        return self.unpacked

    def of(self, docs: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """The impact on each of the documents, which rise and lie in `blocks`; only those blocks are unpacked."""
        if self.unpacked is None:
            some = np.unique(blocks)
            held, impact = self._unpack(np.concatenate([self.data[self.ends[b] : self.ends[b + 1]] for b in some]), self.count[some])
        else:
            held, impact = self.unpacked
        at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
        return np.where(held[at] == docs, impact[at], 0)


def _bar(scores: np.ndarray, best: int, bar: int) -> int:
    """The least score among the `best` highest ones, if there are so many and it is above `bar`."""
    return max(bar, int(np.partition(scores, -best)[-best])) if len(scores) >= best else bar


def best_documents(lists: list[tuple[int, PostingList]], n_docs: int, best: int, bar: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of a shard's `best` documents that score `bar` at least; `lists` are pairs of weight and list."""
    lists = sorted(lists, key=lambda pair: -pair[0] * pair[1].greatest)
    left = np.append(np.cumsum([weight * held.greatest for weight, held in lists][::-1])[::-1], 0).tolist()
    scores, essential = np.zeros(n_docs, np.int64), 0
    while essential < len(lists) and left[essential] >= bar:  # a new document could still get in
        weight, held = lists[essential]
        docs, impact = held.all()
        scores[docs] += weight * impact
        bar = _bar(scores[docs], best, bar)
        essential += 1
    docs = np.flatnonzero(scores + left[essential] >= bar)
    docs = docs[scores[docs] > 0]
    for (weight, held), rest in zip(lists[essential:], left[essential + 1 :], strict=True):
        block = np.searchsorted(held.last, docs)
        most = np.append(held.most, 0)[block]
        able = scores[docs] + weight * most + rest >= bar
        docs, block = docs[able], block[able]
        inside = block < len(held.last)
        if inside.any():
            scores[docs[inside]] += weight * held.of(docs[inside], block[inside])
            bar = _bar(scores[docs], best, bar)
    docs = docs[scores[docs] >= bar]
    docs = docs[np.lexsort((docs, -scores[docs]))][:best]
    return docs, scores[docs]


def _item_terms(items: DataFrame) -> DataFrame:
    """`item, item_id, terms, times`: the distinct terms of each item and how often it has them."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, offsets in arrays.text_slices(batch.column("text")):
                terms, counts = arrays.word_hashes(data, offsets)
                own = [np.unique(part, return_counts=True) for part in np.split(terms, counts[1:-1])]
                yield pa.RecordBatch.from_arrays([*(batch.column(c)[first:stop] for c in ("item", "item_id")), pa.array([t.view(np.int64) for t, _ in own], pa.list_(pa.int64())),
                                                  pa.array([n for _, n in own], pa.list_(pa.int64()))], ["item", "item_id", "terms", "times"])

    numbered = items.select(F.col("item_id").cast("long"), "text").distinct().select(F.monotonically_increasing_id().alias("item"), "item_id", "text")
    return numbered.mapInArrow(counted, "item long, item_id long, terms array<long>, times array<long>").checkpoint()


def _search_shards(index: DataFrame, queries: list, n_docs: int, best: int) -> DataFrame:
    """`item, item_id, doc_id, score`: the best documents of each shard for each of `queries`."""
    spark = index.sparkSession
    wanted = spark.createDataFrame([(t,) for t in {t for q in queries for t in q["terms"]}], "term long")
    lists = index.join(F.broadcast(wanted), "term", "left_semi")  # as many terms as the queries of a block hold
    frequency = dict(lists.groupBy("term").agg(F.sum("count")).collect())
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in frequency.items()}
    weighted = [(q["item"], q["item_id"], [(t, n * weight[t]) for t, n in zip(q["terms"], q["times"], strict=True) if weight.get(t)]) for q in queries]
    shared = spark.sparkContext.broadcast(weighted)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far: dict[int, np.ndarray] = {}
        for table, cuts in whole_groups(batches, ["shard"]):
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                ids = table.column("ids")[int(start)].values
                rows = table.slice(start + 1, stop - start - 1).combine_chunks()
                term, last, most, count = (rows.column(c).to_numpy() for c in ("term", "last", "most", "count"))
                if not len(term):
                    continue
                packed = rows.column("postings").combine_chunks().cast(pa.large_binary())
                ends = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset : packed.offset + len(packed) + 1]
                data = np.frombuffer(packed.buffers()[2], np.uint8)
                first = np.flatnonzero(np.append(True, term[1:] != term[:-1]))
                held = {int(term[a]): PostingList(last[a:b], most[a:b], count[a:b], ends[a : b + 1], data)
                        for a, b in zip(first, np.append(first[1:], len(term)), strict=True)}
                found: list[tuple] = []
                for item, item_id, terms in shared.value:
                    seen = so_far.get(item, np.zeros(0, np.int64))
                    own = [(w, held[t]) for t, w in terms if t in held]
                    docs, scores = best_documents(own, len(ids), best, _bar(seen, best, 1)) if own else (seen[:0], seen[:0])
                    if len(docs):
                        so_far[item] = np.sort(np.append(seen, scores))[-best:]
                        found += zip([item] * len(docs), [item_id] * len(docs), ids.take(pa.array(docs)).to_pylist(), scores.tolist(), strict=True)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["item", "item_id", "doc_id", "score"])

    rows = lists.unionByName(index.where("term is null")).select(*[c.split()[0] for c in INDEX_SCHEMA.split(", ")])
    dealt = rows.repartition("shard").sortWithinPartitions("shard", "term", "last")
    return dealt.mapInArrow(searched, "item long, item_id long, doc_id long, score long")


def search(index: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """`item_id, rank, doc_id, score`: the `best` documents for the text of each row of `items`, highest score first."""
    n_docs = index.where("term is null").agg(F.sum("count")).first()[0] or 0
    queries = _item_terms(items)
    blocks = math.ceil((queries.agg(F.sum(F.size("terms"))).first()[0] or 0) / QUERY_TERMS)
    found = items.sparkSession.createDataFrame([], "item long, item_id long, doc_id long, score long")
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        found = found.unionAll(_search_shards(index, own, n_docs, best))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """`search` over an index of `docs` made for this call."""
    return search(build_index(docs, session.fresh_dir(docs.sparkSession, "search_index")), items, best)
