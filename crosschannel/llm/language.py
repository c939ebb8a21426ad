"""Language identification by a byte convolutional network, trained and applied with numpy.

A text is read in windows of a fixed length. Filters of several widths slide over the bytes of a
window, the strongest answer of each filter is kept, and a softmax layer turns these into the
probabilities of the languages. A document's probabilities are the mean over all its windows,
each weighted by its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from crosschannel.llm.batches import text_slices

#: Bytes of a window, and widths of the filters over them.
WINDOW, WIDTHS = 256, (2, 3, 4)
UNKNOWN = "und"
#: Bytes that the network reads, as they can belong to a letter: ASCII letters and everything beyond ASCII.
LETTER = np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Digits, symbols and control bytes are read as one, so that junk in a text carries no signal.
FOLDED = np.where(LETTER, np.arange(256), 0x20).astype(np.uint8)
FOLDED[0x41:0x5B] += 0x20


@dataclass
class ByteNetwork:
    """Filter weights per width (bytes of the window by place in the filter), biases and softmax."""

    labels: list[str]
    filters: list[np.ndarray]      # for each width: [width, 256, filters]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def _answers(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, every filter's answer by place, window and filter. With the places
        outermost, shifted answers and their maximum run over contiguous memory."""
        columns = np.ascontiguousarray(windows.T).astype(np.intp)
        for weights in self.filters:
            room = len(columns) - len(weights) + 1
            total = np.take(weights[0], columns[:room], axis=0, mode="clip")
            for place in range(1, len(weights)):
                total += np.take(weights[place], columns[place:place + room], axis=0, mode="clip")
            yield total

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        best = np.concatenate([total.max(axis=0) for total in self._answers(windows)], axis=1)
        return _softmax(np.maximum(best + self.bias, 0) @ self.dense + self.dense_bias)

    def fit(self, windows: np.ndarray, classes: np.ndarray, steps: int, seed: int) -> None:
        """Adam on the cross-entropy of random batches of windows."""
        rng = np.random.default_rng(seed)
        # Every class is seen as often, however few windows it has.
        order, sizes = np.argsort(classes, kind="stable"), np.bincount(classes, minlength=len(self.labels))
        begins = np.cumsum(sizes) - sizes
        parameters = [*self.filters, self.bias, self.dense, self.dense_bias]
        means = [np.zeros_like(p) for p in parameters]
        squares = [np.zeros_like(p) for p in parameters]
        n_filters = self.filters[0].shape[2]
        for step in range(1, steps + 1):
            turn = rng.integers(0, len(sizes), 64)
            picked = order[begins[turn] + rng.integers(0, sizes[turn])]
            batch = windows[picked]
            answers = list(self._answers(batch))
            places = [total.argmax(axis=0) for total in answers]
            pooled = np.concatenate([total.max(axis=0) for total in answers], axis=1) + self.bias
            hidden = np.maximum(pooled, 0)
            slope = _softmax(hidden @ self.dense + self.dense_bias)
            slope[np.arange(len(batch)), classes[picked]] -= 1
            slope /= len(batch)
            back = (slope @ self.dense.T) * (pooled > 0)
            slopes = []
            for k, weights in enumerate(self.filters):
                own, change = back[:, k * n_filters:(k + 1) * n_filters], np.zeros_like(weights)
                for place in range(len(weights)):
                    seen = np.take_along_axis(batch, places[k] + place, axis=1)
                    np.add.at(change[place], (seen, np.arange(n_filters)[None, :]), own)
                slopes.append(change)
            slopes += [back.sum(axis=0), hidden.T @ slope, slope.sum(axis=0)]
            for p, g, m, s in zip(parameters, slopes, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-7)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in windows, the last of each text filled up with spaces; their texts."""
    counts = -(-np.diff(offsets) // WINDOW)
    owners = np.repeat(np.arange(len(counts)), counts)
    out = np.full(len(owners) * WINDOW, 0x20, np.uint8)
    heads = (np.cumsum(counts) - counts) * WINDOW
    out[np.arange(len(data)) + np.repeat(heads - offsets[:-1], np.diff(offsets))] = FOLDED[data]
    return out.reshape(-1, WINDOW), owners


def train(docs: DataFrame, learn_from: Column, *, label_column: str = "lang",
          id_column: str = "doc_id", text_column: str = "text", sample_rows: int = 6000,
          filters: int = 12, steps: int = 500, seed: int = 7) -> ByteNetwork | None:
    """A network fitted to windows of about `sample_rows` labelled texts, taken where `learn_from`
    holds; None where there are none. Each language gives an equal share of them, or all that it
    has. Rows are chosen by a hash, and of each text two windows from places that depend on the id."""
    spot = F.pmod(F.xxhash64(id_column, F.lit(seed)),
                  F.greatest(F.length(text_column) - 2 * WINDOW, F.lit(1)))
    labelled = docs.where(learn_from & F.col(label_column).isNotNull())
    label = F.col(label_column).cast("string").alias("label")
    languages = F.count("*").over(Window.partitionBy(F.lit(0)))
    shares = labelled.groupBy(label.alias("of")).agg(F.count("*").alias("n")).select(
        "of", (sample_rows / languages / F.col("n")).alias("share"))
    turn = F.xxhash64(F.lit(seed), id_column, text_column)
    sample = labelled.where(F.length(text_column) > 0).select(
        label, F.substring(F.col(text_column), (spot + 1).cast("int"), F.lit(2 * WINDOW)).alias("text"),
        turn.alias("turn")).join(F.broadcast(shares), F.col("label") == F.col("of")).where(
        F.pmod("turn", F.lit(1 << 30)) < F.col("share") * (1 << 30)).orderBy("turn", "text").limit(
        2 * sample_rows).collect()
    if not sample:
        return None
    labels = sorted({r.label for r in sample})
    texts = [r.text.encode("utf-8") for r in sample]
    data = np.frombuffer(b"".join(texts), np.uint8)
    windows, owners = _windows(data, np.cumsum([0, *map(len, texts)]))
    rng = np.random.default_rng(seed)
    dense = rng.normal(0, 0.1, (filters * len(WIDTHS), len(labels))).astype(np.float32)
    network = ByteNetwork(
        labels, [rng.normal(0, 0.1, (w, 256, filters)).astype(np.float32) for w in WIDTHS],
        np.zeros(filters * len(WIDTHS), np.float32), dense, np.zeros(len(labels), np.float32))
    network.fit(windows, np.array([labels.index(r.label) for r in sample])[owners], steps, seed)
    return network


def identified(docs: DataFrame, network: ByteNetwork | None, *, carried: tuple[str, ...] = (),
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A row for each document: id, lang_pred and score (the mean probability of that language),
    and a struct `document` of the columns `carried` along, if any.

    Texts that are NULL or without a letter, and all texts if there is no network, get `und` and 0.
    Repeated ids and rows each give a row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows, data, offsets in text_slices(batches, "text", 1 << 20):
            names, scores = [UNKNOWN] * rows.num_rows, np.zeros(rows.num_rows)
            if model and len(data):
                windows, owners = _windows(data, offsets)
                letters = (windows != 0x20).sum(axis=1)
                odds = np.concatenate([model.probabilities(windows[i:i + 64])
                                       for i in range(0, len(windows), 64)]) * letters[:, None]
                sums = np.zeros((rows.num_rows, len(model.labels)))
                np.add.at(sums, owners, odds)
                weight = np.bincount(owners, letters, rows.num_rows)
                best = sums.argmax(axis=1)
                with_letters = rows.column("lettered").to_numpy(zero_copy_only=False)
                names = [model.labels[b] if ok else UNKNOWN
                         for b, ok in zip(best, with_letters, strict=True)]
                scores = np.where(with_letters, sums.max(axis=1) / np.maximum(weight, 1), 0)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(names, pa.string()),
                 pa.array(np.clip(scores, 0, 1), pa.float64()),
                 *(rows.column(c) for c in extra)], ["id", "lang_pred", "score", *extra])

    extra = ["document"] if carried else []
    lettered = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                         lettered.alias("lettered"),
                         *(F.struct(*carried).alias(c) for c in extra))
    schema = StructType([StructField("id", docs.schema[id_column].dataType),
                         StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         *(narrow.schema[c] for c in extra)])
    return narrow.mapInArrow(predict, schema).withColumnRenamed("id", id_column)
