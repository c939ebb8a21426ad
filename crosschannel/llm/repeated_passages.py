"""Removal of passages that occur earlier in a corpus, by sparse suffix arrays in levels.

Every string of `length` bytes is looked at from its anchor, the place in it where a hash of the
next bytes is least: equal strings have the same anchor. Strings next to each other mostly share
theirs and form a block, so about one suffix in forty has to be sorted. In a task each batch of
texts brings a sorted array of its blocks, which is scanned against those of the batches before it;
arrays of about the same size are merged, so there are only a few. What a task has not seen earlier
itself is compared across tasks in the same order. Blocks that share an anchor but not all of their
bytes, as at the ends of a passage, are compared string by string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosschannel.llm.batches import durable, text_slices
from crosschannel.llm.fingerprints import SpanHasher, mix
from crosschannel.llm.marks import marks_of, with_mark

#: Bytes whose hash chooses the anchor.
ANCHOR = 24
_OTHER_BASE = 0xC2B2AE3D27D4EB4F
#: Rows compared across tasks, packed as most of a run's shuffle are they. detail: half of the
#: check, then the start; tail: ten bits each of the context's hashes on the left and the right,
#: eleven of the number of strings, and whether the row is known to be repeated.
_ROWS = "key long, detail long, id long, tail int"


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` values in a row."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return values if span == width else np.minimum(values[:span - width], values[width - span:])


def blocks(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings of `length` bytes with the same anchor, within one text each.

    Returns the anchors' hashes, the blocks' hashes, the first string's start, the strings'
    number, and ten bits each of a hash of the bytes before and after the anchor: each string
    holds all those before, or all those after.
    """
    if len(data) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 4
    hasher = SpanHasher(data)
    rolling = hasher.rolling(ANCHOR)
    placed = (rolling & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(rolling), dtype=np.uint64)
    anchors = (_least_in_windows(placed, length - ANCHOR + 1)
               & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(len(anchors) + length, bool)
    for end in offsets[1:].tolist():
        inside[max(0, end - length + 1):end] = False
    starts = np.flatnonzero(inside[:len(anchors)])
    if not len(starts):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 4
    heads = np.flatnonzero((np.diff(anchors[starts], prepend=-1) != 0)
                           | (np.diff(starts, prepend=-2) != 1))
    counts = np.diff(heads, append=len(starts))
    first = starts[heads]
    anchor, context = anchors[first], (length - ANCHOR + 1) // 2
    before = hasher.spans(np.maximum(anchor - context, 0), anchor)
    after = hasher.spans(anchor + ANCHOR, np.minimum(anchor + ANCHOR + context, len(data)))
    return (rolling[anchor], hasher.spans(first, first + counts - 1 + length), first, counts,
            (before >> np.uint64(54)).astype(np.int64), (after >> np.uint64(54)).astype(np.int64))


class SortedLevels:
    """Keys seen so far with the earliest place of each, in sorted arrays that grow geometrically."""

    def __init__(self) -> None:
        self._levels: list[np.ndarray] = []

    _KIND = np.dtype([("key", np.uint64), ("check", np.uint64), ("id", np.int64),
                      ("start", np.int64)])

    @staticmethod
    def _sorted(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order by key and place, and which rows in it are the first of their key."""
        order = np.lexsort((rows["start"], rows["id"], rows["check"], rows["key"]))
        key, check = rows["key"][order], rows["check"][order]
        first = np.ones(len(order), bool)
        first[1:] = (key[1:] != key[:-1]) | (check[1:] != check[:-1])
        return order, first

    def seen_earlier(self, key: np.ndarray, check: np.ndarray, ids: np.ndarray,
                     starts: np.ndarray) -> np.ndarray:
        """Which rows have an equal one at an earlier place, here or in an earlier call."""
        rows = np.empty(len(key), self._KIND)
        rows["key"], rows["check"], rows["id"], rows["start"] = key ^ mix(check), check, ids, starts
        order, first = self._sorted(rows)
        seen = np.zeros(len(rows), bool)
        seen[order[~first]] = True
        new = rows[order[first]]
        earlier = np.zeros(len(new), bool)
        for level in self._levels:
            at = np.minimum(np.searchsorted(level["key"], new["key"]), len(level) - 1)
            old = level[at]
            earlier |= (old["key"] == new["key"]) & (old["check"] == new["check"]) & (
                (old["id"] < new["id"]) | ((old["id"] == new["id"]) & (old["start"] < new["start"])))
        seen[order[first][earlier]] = True
        level = new[~earlier]
        while self._levels and len(self._levels[-1]) <= 2 * len(level):
            both = np.concatenate([self._levels.pop(), level])
            order, first = self._sorted(both)
            level = both[order[first]]
        if len(level):
            self._levels.append(level)
        return seen


def _rows(levels: SortedLevels, key: np.ndarray, check: np.ndarray, ids: np.ndarray,
          starts: np.ndarray, counts: np.ndarray, before: np.ndarray | int = 0,
          after: np.ndarray | int = 0) -> pa.RecordBatch:
    """Rows for the comparison across tasks. Those known to be repeated need none and get a key of
    their own, which spreads them; so a task sends few rows of the same key. Neighbours among them
    become one row."""
    known = levels.seen_earlier(key, check, ids, starts)
    follows = np.zeros(len(known), bool)
    follows[1:] = (known[1:] & known[:-1] & (ids[1:] == ids[:-1]) & (starts[1:] // 1024 == starts[:-1] // 1024)
                   & (starts[1:] == starts[:-1] + counts[:-1]))
    heads = np.flatnonzero(~follows)
    if len(heads):
        counts = np.add.reduceat(counts, heads)
        key, check, ids, starts, known = (x[heads] for x in (key, check, ids, starts, known))
        before, after = (x[heads] if isinstance(x, np.ndarray) else x for x in (before, after))
    key = np.where(known, mix(ids.astype(np.uint64) ^ mix(starts.astype(np.uint64))), key)
    detail = (check & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
    tail = (before << 22 | after << 12 | counts << 1 | known).astype(np.uint32)
    return pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), pa.array(detail.view(np.int64)), pa.array(ids),
         pa.array(tail.view(np.int32))], ["key", "detail", "id", "tail"])


def _compared(rows: DataFrame) -> DataFrame:
    """The rows that are repeated (an equal key and check lie earlier) or partial (the key and the
    context on one side are the same as another's).

    A task sends a string once however often it has it, so that even a passage found in most
    documents makes no more rows of one key than there are tasks.
    """
    rows = rows.repartition("key").select(
        "key", "id", F.expr("shiftright(detail, 32)").alias("check"),
        F.expr("detail & 4294967295").alias("start"), F.expr("(tail >>> 1) & 2047").alias("n"),
        F.expr("tail >>> 22").alias("before"), F.expr("(tail >>> 12) & 1023").alias("after"),
        (F.expr("tail & 1") == 1).alias("known"))
    place, other = F.struct("id", "start"), F.when(~F.col("known"), F.col("check"))

    def differ(*keys: str) -> Column:
        same = Window.partitionBy(*keys)
        return F.coalesce(F.min(other).over(same) != F.max(other).over(same), F.lit(False))

    first = F.min(F.when(~F.col("known"), place)).over(Window.partitionBy("key", "check"))
    judged = rows.withColumns({
        "repeated": F.col("known") | (first < place), "partial": differ("key")})
    # Few rows are left now: only here the contexts are looked at.
    near = judged.where("repeated or partial").withColumn(
        "partial", differ("key", "before") | differ("key", "after"))
    return near.where("repeated or partial").select("id", "start", "n", "repeated", "partial")


def without_repeats(docs: DataFrame, *, length: int = 100, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """A row for each document: id, n_bytes, n_removed, n_spans, kept (binary) and kept_sha256.

    Removed is every byte within a string of `length` bytes that also starts earlier: in a document
    with a smaller id, or further ahead in the same one. Texts are UTF-8, and NULL is empty; what is
    kept may start or end within a character. `length` is from 48 to 1000. Ids are whole numbers and
    name one text: rows that repeat an id and its text get the same result, and rows with one id and
    different texts each lose the places where any of them repeats. Other columns are ignored; an
    empty table gives an empty result.
    """
    if not 48 <= length <= 1000:
        raise ValueError(f"length must be from 48 to 1000, not {length}")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = SortedLevels()
        for rows, data, offsets in text_slices(batches, "text"):
            key, check, first, counts, before, after = blocks(data, offsets, length)
            owner = np.searchsorted(offsets, first, side="right") - 1
            ids = rows.column("id").to_numpy(zero_copy_only=False)
            yield _rows(levels, key, check, ids[owner], first - offsets[owner], counts,
                        before, after)

    found = durable(_compared(texts.mapInArrow(find, _ROWS)))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = SortedLevels()
        for rows, data, offsets in text_slices(batches, "text"):
            lists = rows.column("blocks")
            parts = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten()
            begins, counts = (flat.field(i).to_numpy().astype(np.int64) for i in (0, 1))
            owner = np.repeat(np.repeat(np.arange(rows.num_rows), parts), counts)
            starts = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts - begins, counts)
            at = starts + offsets[owner]
            fits = at + length <= offsets[owner + 1]
            owner, starts, at = owner[fits], starts[fits], at[fits]
            ids = rows.column("id").to_numpy(zero_copy_only=False)
            yield _rows(levels, SpanHasher(data).spans(at, at + length),
                        SpanHasher(data, _OTHER_BASE).spans(at, at + length), ids[owner], starts,
                        np.ones(len(at), np.int64))

    partial = found.where("partial and not repeated").groupBy("id").agg(
        F.collect_list(F.struct("start", "n")).alias("blocks"))
    near = with_mark(texts, marks_of(found.where("partial and not repeated").select("id")), "id")
    single = _compared(near.where("maybe").select("id", "text").join(partial, "id").mapInArrow(
        strings, _ROWS)).where("repeated")
    removed = found.where("repeated").select("id", "start", "n").union(
        single.select("id", "start", "n")).groupBy("id").agg(
        F.collect_list(F.struct("start", "n")).alias("blocks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            lists = rows.column("blocks").fill_null([])
            flat, cuts = lists.flatten(), np.cumsum([0, *np.diff(lists.offsets.to_numpy())])
            begins, counts = (flat.field(i).to_numpy().astype(np.int64) for i in (0, 1))
            out = []
            for i in range(rows.num_rows):
                text = data[offsets[i]:offsets[i + 1]]
                edges = np.zeros(len(text) + 1, np.int64)
                begin = np.minimum(begins[cuts[i]:cuts[i + 1]], len(text))
                np.add.at(edges, begin, 1)
                np.add.at(edges, np.minimum(begin + counts[cuts[i]:cuts[i + 1]] - 1 + length,
                                            len(text)), -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = text[~gone].tobytes()
                out.append((len(text), len(text) - len(kept),
                            int(np.count_nonzero(np.diff(gone, prepend=False) & gone)), kept,
                            hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), *(pa.array(column, kind) for column, kind in zip(
                    zip(*out, strict=True),
                    (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()), strict=True))],
                ["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    # Only texts that lose something are shuffled.
    removed = durable(removed)
    marked = with_mark(texts, marks_of(removed.select("id")), "id")
    touched = marked.where("maybe").select("id", "text").join(removed, "id", "left")
    whole = marked.where("not maybe").select("id", "text", F.lit(None).cast(
        removed.schema["blocks"].dataType).alias("blocks"))
    result = "id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return touched.select("id", "text", "blocks").mapInArrow(cut, result).union(
        whole.mapInArrow(cut, result)).withColumnRenamed("id", id_column)
