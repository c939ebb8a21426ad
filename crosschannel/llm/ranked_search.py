"""The best documents for each of many queries by BM25 in whole numbers, one term at a time.

Each task keeps the postings of a segment of its documents and answers every query on it. A query's
terms are taken rarest first, each adding its share to the accumulators of the documents that hold
it. Once all terms to come together could not lift a new document to the k-th best score so far,
no more accumulators are made; those still in the race are kept up to date to the end, so scores
are exact. The k-th best score of one segment is the bar for the next. Queries are sent to the
tasks in blocks of a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from crosschannel.llm.batches import text_slices
from crosschannel.llm.fingerprints import LOWER, SpanHasher, word_spans

#: Bytes that terms are made of: ASCII letters and digits, and everything beyond ASCII.
TERM = np.zeros(256, bool)
TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Bytes of the queries' texts that are sent to the tasks at a time, and of a segment's texts.
QUERY_BYTES, SEGMENT_BYTES = 1 << 24, 1 << 24
#: Parts in which a query's best documents are ranked before they meet.
PARTS = 64


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and each text's first term's number."""
    low = LOWER[data]
    starts, ends, firsts = word_spans(low, offsets, TERM)
    return SpanHasher(low).spans(starts, ends), firsts


@dataclass
class Queries:
    """Queries as numbers of terms in one sorted vocabulary, and how often each has them."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[str | None]) -> Queries:
        own = []
        for text in texts:
            data = np.frombuffer((text or "").encode("utf-8"), np.uint8)
            own.append(np.unique(_terms(data, np.array([0, len(data)]))[0], return_counts=True))
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t for t, _ in own)]))
        return cls(vocabulary, [np.searchsorted(vocabulary, t) for t, _ in own], [n for _, n in own])

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Document, term and frequency of every term of the vocabulary in the texts, and the
        number of all terms of each text."""
        hashes, firsts = _terms(data, offsets)
        if not len(self.vocabulary):
            return *(np.zeros(0, np.int64),) * 3, np.diff(firsts)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        hits = np.flatnonzero(self.vocabulary[at] == hashes)
        owner = np.searchsorted(firsts, hits, side="right") - 1
        pairs, counts = np.unique(owner * len(self.vocabulary) + at[hits], return_counts=True)
        return *np.divmod(pairs, len(self.vocabulary)), counts, np.diff(firsts)


class Segment:
    """Postings of some documents by term, each with what it adds to a score."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, shares: np.ndarray,
                 vocabulary: int):
        order = np.lexsort((docs, terms))
        self.ids, self.docs, self.shares = ids, docs[order], shares[order]
        self.begins = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.highest = np.zeros(vocabulary, np.int64)
        np.maximum.at(self.highest, terms, shares)

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int,
             bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that are among the k best of a query, whose terms come
        rarest first, and reach the `bar`; some more may follow."""
        scores = np.zeros(len(self.ids), np.int64)
        bounds = self.highest[terms] * repeats
        left = int(bounds.sum())
        racing = None
        for term, times, bound in zip(terms.tolist(), repeats.tolist(), bounds.tolist(), strict=True):
            left -= bound
            docs, shares = (x[self.begins[term]:self.begins[term + 1]] for x in (self.docs, self.shares))
            if racing is None:
                scores[docs] += times * shares
                if len(scores) > k:
                    bar = max(bar, int(np.partition(scores, -k)[-k]))
                if left < bar:
                    racing = np.flatnonzero(scores + left >= bar)
            elif len(docs):
                at = np.minimum(np.searchsorted(docs, racing), len(docs) - 1)
                scores[racing] += np.where(docs[at] == racing, times * shares[at], 0)
        racing = np.arange(len(scores)) if racing is None else racing
        racing = racing[scores[racing] >= max(bar, 1)]
        return self.ids[racing], scores[racing]


def _answered(texts: DataFrame, queries: Queries, k: int) -> DataFrame:
    """Rows (query, id, score) that hold the k best documents of each query, and others."""
    size = len(queries.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, np.int64)
        for _, data, offsets in text_slices(batches, "text"):
            _, terms, _, lengths = queries.postings(data, offsets)
            totals[:size] += np.bincount(terms, minlength=size)
            totals[size:] += np.count_nonzero(lengths), lengths.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(totals)], ["slot", "n"])

    counted = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(
        F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size + 2, np.int64)
    totals[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()
    documents, words = int(totals[-2]), max(1, int(totals[-1]))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
                        for n in totals[:size].tolist()], np.int64)
    rarest = [np.lexsort((terms, totals[terms])) for terms in queries.terms]
    asked = [(terms[order], repeats[order]) for terms, repeats, order in zip(
        queries.terms, queries.repeats, rarest, strict=True)]
    shared = texts.sparkSession.sparkContext.broadcast((queries, weights, asked))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
        queries, weights, _ = shared.value
        parts, held, begin = [], 0, 0

        def joined() -> Segment:
            ids, docs, terms, shares = map(np.concatenate, zip(*parts, strict=True))
            return Segment(ids, docs, terms, shares, size)

        for rows, data, offsets in text_slices(batches, "text"):
            docs, terms, counts, lengths = queries.postings(data, offsets)
            damped = 25 + 75 * lengths * documents // words
            shares = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * damped[docs]))
            parts.append((rows.column("id").to_numpy(zero_copy_only=False), docs + begin, terms, shares))
            held, begin = held + len(data), begin + rows.num_rows
            if held >= SEGMENT_BYTES:
                yield joined()
                parts, held, begin = [], 0, 0
        if parts:
            yield joined()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value[2]
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        for segment in segments(batches):
            for number, (terms, repeats) in enumerate(asked):
                ids, scores = best[number]
                more = segment.best(terms, repeats, k, int(scores[k - 1]) if len(scores) >= k else 0)
                ids, scores = np.concatenate([ids, more[0]]), np.concatenate([scores, more[1]])
                order = np.lexsort((ids, -scores))[:k]
                best[number] = ids[order], scores[order]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])),
             *(pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in zip(*best, strict=True))],
            ["query", "id", "score"])

    return texts.mapInArrow(answer, "query long, id long, score long")


def _blocks(items: DataFrame, item_column: str, text_column: str) -> Iterator[list[Row]]:
    block, held = [], 0
    for row in items.select(F.col(item_column).alias("item"), F.col(text_column).alias("text")).toLocalIterator():
        block.append(row)
        held += len(row.text or "") + 64
        if held >= QUERY_BYTES:
            yield block
            block, held = [], 0
    if block:
        yield block


def best_documents(docs: DataFrame, items: DataFrame, *, k: int = 10, id_column: str = "doc_id",
                   text_column: str = "text", item_column: str = "item_id",
                   item_text_column: str = "text") -> DataFrame:
    """The `k` documents that score highest for each item's text: item id, rank, id and score.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, lower-cased in ASCII. A
    term weighs 1000 * ln((2N + 2) / (2 df + 1)), rounded down; its frequency is damped by the
    document's length (BM25 with k1 = 0.8, b = 0.75, in whole numbers). Equal scores rank by
    ascending id. Documents without any of an item's terms aren't listed, so NULL and empty texts
    of either table give no row. Ids of documents are whole numbers; rows that repeat an id, in
    either table, are documents or items of their own. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    kind = items.schema[item_column].dataType.simpleString()
    answers = [docs.sparkSession.createDataFrame([], f"item {kind}, rank int, id long, score long")]
    for block in _blocks(items, item_column, item_text_column):
        found = _answered(texts, Queries.of([r.text for r in block]), k)
        order = F.col("score").desc(), F.col("id")
        part = Window.partitionBy("query", F.pmod(F.xxhash64("id"), F.lit(PARTS))).orderBy(*order)
        every = Window.partitionBy("query").orderBy(*order)
        ranked = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k).withColumn(
            "rank", F.row_number().over(every)).where(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame(
            [(i, r.item) for i, r in enumerate(block)], f"query long, item {kind}")
        answers.append(ranked.join(F.broadcast(names), "query").select("item", "rank", "id", "score"))
    return reduce(DataFrame.union, answers).select(
        F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")
