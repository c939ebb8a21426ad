"""Toxicity scores by the nearest labelled examples, found exactly by TF-IDF cosine.

The words that tell labelled texts apart better than chance would form the vocabulary. Labelled examples lie in an
inverted index: each word has its weights in all examples, in blocks, and the highest weight of
each block. These highest weights bound what a block can hold; only blocks whose bound reaches the
k-th best example so far are scored. The nearest examples vote, each by its similarity.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosschannel.llm.batches import durable, text_slices
from crosschannel.llm.fingerprints import LOWER, SpanHasher, word_spans
from crosschannel.llm.language import LETTER

#: Examples of a block, and neighbours that vote (and all that are as near as the last of them).
BLOCK, NEIGHBOURS = 64, 32
#: Bytes of a word's beginning that form terms of their own, which cover a word's other endings.
STEMS = (4, 5, 6, 7)
#: Weight of a text's length among its terms, in place of a word's rarity. It keeps one telling word in a
#: long text from looking like a text full of them.
LENGTH = 1.5
#: A vote for the overall rate that weighs as much as so many identical examples.
PRIOR_VOTES = 1.0
#: Chi-squared statistic from which a word counts as telling (chance alone: one word in a million),
#: and by how much it must change the odds of the label, less two standard errors.
TELLING, ODDS = 25.0, 3.0


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct lower-cased words (runs of letters) and their stems, with its label and
    the least hash of the words with another stem, which near copies mostly share."""
    for rows, data, offsets in text_slices(batches, "text", 1 << 20):
        low = LOWER[data]
        starts, ends, firsts = word_spans(low, offsets, LETTER)
        raw, words, labels, kinds = low.tobytes(), [], [], []
        for i, label in enumerate(rows.column("label").to_pylist()):
            own = {raw[a:b] for a, b in zip(starts[firsts[i]:firsts[i + 1]].tolist(),
                                            ends[firsts[i]:firsts[i + 1]].tolist(), strict=True)}
            own |= {word[:stem] for word in own for stem in STEMS}
            words.extend(own)
            labels.extend([label] * len(own))
            least = min(own, key=zlib.crc32, default=b"")[:STEMS[0]]
            first = min((zlib.crc32(w) for w in own if w[:STEMS[0]] == least), default=0)
            other = min((zlib.crc32(w) for w in own if w[:STEMS[0]] != least), default=0)
            kinds.extend(other if word[:STEMS[0]] == least else first for word in own)
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), pa.array(labels, pa.int32()),
             pa.array(kinds, pa.int64())], ["word", "label", "kind"])


def vocabulary(examples: DataFrame) -> list[bytes]:
    """All words and stems whose presence goes with the label, beyond chance (TELLING) and by enough to
    matter (ODDS), however rare they are. Near copies count once."""
    known = examples.groupBy("label").count().collect()
    of = {r.label: r["count"] for r in known}
    ones, zeros = of.get(1, 0), of.get(0, 0)
    if not ones or not zeros:
        return []
    seen = examples.mapInArrow(_distinct_words, "word binary, label int, kind long").groupBy(
        "word", "kind").agg(F.max("label").alias("label")).groupBy("word").agg(
        F.sum("label").alias("a"), F.count("*").alias("n")).where("n >= 3")
    rate = F.col("n") / (ones + zeros)
    apart = F.col("a") / ones - (F.col("n") - F.col("a")) / zeros
    statistic = apart * apart * ones * zeros / (ones + zeros) / (rate * (1 - rate) + 1e-9)
    with_one, with_zero = F.col("a") + 0.5, F.col("n") - F.col("a") + 0.5
    odds = F.log(with_one / (ones - F.col("a") + 0.5)) - F.log(with_zero / (zeros - F.col("n") + F.col("a") + 0.5))
    matters = F.abs(odds) - 2 * F.sqrt(1 / with_one + 1 / with_zero) >= float(np.log(ODDS))
    return sorted(bytes(r.word) for r in seen.where((statistic >= TELLING) & matters).select("word").collect())


def term_counts(docs: DataFrame, words: list[bytes], keep: list[str]) -> DataFrame:
    """Columns `keep` of each row, and the numbers and counts of the vocabulary's words in its
    whole `text` (terms, counts), and at last its number of words if it has any of them."""
    joined = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    begins = ends - [len(w) for w in words] if words else ends
    hashes = SpanHasher(joined).spans(begins, ends)
    order = np.argsort(hashes)
    hashes, size = hashes[order], len(order) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            low = LOWER[data]
            starts, ends, firsts = word_spans(low, offsets, LETTER)
            longer = [np.flatnonzero(ends - starts > stem) for stem in STEMS]
            hasher, word = SpanHasher(low), np.concatenate([np.arange(len(starts)), *longer])
            seen = np.concatenate([hasher.spans(starts, ends), *(
                hasher.spans(starts[own], starts[own] + stem) for own, stem in zip(longer, STEMS, strict=True))])
            at = np.minimum(np.searchsorted(hashes, seen), len(hashes) - 1)
            hit = np.flatnonzero(hashes[at] == seen) if len(hashes) else np.zeros(0, int)
            owner = np.searchsorted(firsts, word[hit], side="right") - 1
            pairs, counts = np.unique(owner * size + order[at[hit]], return_counts=True)
            # Texts with a telling word have their length as well.
            named = np.unique(pairs // size)
            pairs = np.concatenate([pairs, named * size + size - 1])
            counts = np.concatenate([counts, np.diff(firsts)[named]])
            by_text = np.argsort(pairs, kind="stable")
            pairs, counts = pairs[by_text], counts[by_text]
            cuts = pa.array(np.searchsorted(pairs, np.arange(rows.num_rows + 1) * size), pa.int32())
            yield pa.RecordBatch.from_arrays([
                *(rows.column(c) for c in keep),
                pa.ListArray.from_arrays(cuts, pa.array(pairs % size, pa.int32())),
                pa.ListArray.from_arrays(cuts, pa.array(counts, pa.int32()))],
                [*keep, "terms", "counts"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name in keep)
    return docs.select(*keep, "text").mapInArrow(count, f"{schema}, terms array<int>, counts array<int>")


class ExampleIndex:
    """Labelled examples by word, in blocks with their highest weights."""

    def __init__(self, idf: np.ndarray, rows: list[tuple[int, int, list[int], list[int]]]):
        self.idf = idf
        owners = np.repeat(np.arange(len(rows)), [len(r[2]) for r in rows])
        terms = np.array([t for r in rows for t in r[2]], np.int64)
        weights = (1 + np.log(np.array([c for r in rows for c in r[3]], float))) * idf[terms]
        norms = np.sqrt(np.bincount(owners, weights * weights, len(rows)))
        weights = (weights / np.maximum(norms[owners], 1e-9)).astype(np.float32)
        named = norms > 0
        labels = np.array([r[1] for r in rows], np.float32)
        self.rate = float(labels.mean()) if len(labels) else 0.0
        #: What a text without any word of the vocabulary gets.
        silent = labels[~named]
        self.silent = float((silent.sum() + PRIOR_VOTES * self.rate) / (len(silent) + PRIOR_VOTES))
        # Examples with the same strongest word lie together, which keeps the blocks' bounds low.
        ascending = np.lexsort((weights, owners))
        strongest = ascending[np.flatnonzero(np.diff(owners[ascending], append=len(rows)))]
        order = owners[strongest[np.lexsort((weights[strongest], terms[strongest]))]]
        blocks = -(-len(order) // BLOCK)
        self.labels = np.zeros(blocks * BLOCK, np.float32)
        self.labels[:len(order)] = labels[order]
        self.ids = np.zeros(blocks * BLOCK, np.int64)
        self.ids[:len(order)] = [rows[i][0] for i in order]
        place = np.zeros(len(rows), np.int64)
        place[order] = np.arange(len(order))
        places = place[owners]
        self.highest = np.zeros((len(idf), blocks), np.float32)
        np.maximum.at(self.highest, (terms, places // BLOCK), weights)
        # The postings of a word in a block lie from begins[word, block] to begins[word, block + 1].
        by_term = np.lexsort((places, terms))
        self.places, self.weights = places[by_term], weights[by_term]
        self.begins = np.searchsorted(
            terms[by_term] * (blocks + 1) + self.places // BLOCK,
            np.arange(len(idf) * (blocks + 1))).reshape(len(idf), blocks + 1)

    def weigh(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / max(float(np.sqrt(weights @ weights)), 1e-9)

    def _similarities(self, terms: np.ndarray, query: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """The cosine with each example of the blocks, by block and place in it."""
        begins = self.begins[terms[:, None], blocks].ravel()
        sizes = self.begins[terms[:, None], blocks + 1].ravel() - begins
        pair = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(pair)) + (begins - np.cumsum(sizes) + sizes)[pair]
        term, block = np.divmod(pair, len(blocks))
        return np.bincount(block * BLOCK + self.places[at] % BLOCK, query[term] * self.weights[at],
                           len(blocks) * BLOCK)

    def nearest(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and similarities of the NEIGHBOURS nearest examples, and of all ties with the last."""
        query = self.weigh(terms, counts).astype(np.float32)
        bounds = query @ self.highest[terms]
        if not len(bounds):
            return np.zeros(0, int), np.zeros(0, np.float32)
        first = np.argsort(-bounds, kind="stable")[:2]
        least = self._least(self._similarities(terms, query, first))
        blocks = np.flatnonzero(bounds >= least - 1e-6)
        if len(blocks) * 8 < len(bounds):
            every = self._similarities(terms, query, blocks)
            places = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        else:  # so many blocks that whole postings are faster
            own = [slice(a, b) for a, b in self.begins[terms][:, [0, -1]].tolist()]
            every = np.bincount(np.concatenate([self.places[x] for x in own]), np.concatenate(
                [w * self.weights[x] for w, x in zip(query, own, strict=True)]), len(self.labels))
            places = np.arange(len(every))
        near = every >= self._least(every) - 1e-6
        return places[near], every[near]

    @staticmethod
    def _least(scores: np.ndarray) -> float:
        """The similarity of the last of the NEIGHBOURS nearest; above 0."""
        if len(scores) <= NEIGHBOURS:
            return 2e-6
        return max(float(np.partition(scores, -NEIGHBOURS)[-NEIGHBOURS]), 2e-6)

    def vote(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        """The score of a text, and the ids of its three nearest examples."""
        if not len(terms):
            return self.silent, []
        places, near = self.nearest(terms, counts)
        if not len(places):
            return self.rate, []
        score = (near @ self.labels[places] + PRIOR_VOTES * self.rate) / (near.sum() + PRIOR_VOTES)
        best = np.lexsort((self.ids[places], -near))[:3]
        return float(score), self.ids[places[best]].tolist()


def scored(docs: DataFrame, labels: DataFrame, learn_from: Column, *, label_column: str = "toxic",
           id_column: str = "doc_id", text_column: str = "text", examples: int = 8000,
           seed: int = 7) -> DataFrame:
    """A row for each document: id, score (0 to 1) and nearest (ids of up to three examples).

    `labels` has 0 or 1 by document id. At most `examples` labelled documents for which
    `learn_from` holds, chosen by a hash of their id, form the index; word frequencies are those of
    all documents. Texts without any telling word, NULL and empty ones too, get the rate of such
    examples; without labels every score is 0. Repeated ids and rows each give a row; other columns
    are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    chosen = labels.where(learn_from & F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()
                          ).select(F.col(id_column).cast("long").alias("id"),
                                   F.col(label_column).cast("int").alias("label")
                                   ).orderBy(F.xxhash64("id", F.lit(seed)), "label").limit(examples)
    known = durable(texts.join(F.broadcast(chosen), "id"))
    telling = vocabulary(known)
    rows = term_counts(known, telling, ["id", "label"]).collect() if telling else []
    vectors = durable(term_counts(texts, telling, ["id"]))
    total = vectors.count()
    seen = {r.term: r.n for r in vectors.select(F.explode("terms").alias("term")).groupBy(
        "term").agg(F.count("*").alias("n")).collect()}
    idf = np.array([*(np.log((1 + total) / (1 + seen.get(t, 0))) + 1e-3 for t in range(len(telling))), LENGTH])
    index = ExampleIndex(idf, sorted((r.id, r.label, r.terms, r.counts) for r in rows))
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes: dict[tuple, tuple[float, list[int]]] = {}
        for batch in batches:
            out = []
            for terms, counts in zip(batch.column("terms").to_pylist(),
                                     batch.column("counts").to_pylist(), strict=True):
                key = (*terms, *counts)
                if key not in votes:
                    if len(votes) > 100_000:
                        votes.clear()
                    votes[key] = shared.value.vote(np.array(terms, int), np.array(counts, float))
                out.append(votes[key])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([s for s, _ in out], pa.float64()),
                 pa.array([n for _, n in out], pa.list_(pa.int64()))], ["id", "score", "nearest"])

    return vectors.mapInArrow(score, "id long, score double, nearest array<bigint>").withColumnRenamed(
        "id", id_column)
