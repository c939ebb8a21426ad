"""Packing of tokenised documents into sequences of a fixed length, with little left empty.

Pieces are packed in shards of a bounded number of pieces, each in one task. In a shard, large
pieces are put into groups of equal cardinality and rounded up to their group's largest, so that
few sizes remain; configurations of those sizes that fill a sequence are chosen and used as often
as the groups last; the actual pieces take the rounded ones' places; small pieces then go where
they fit best.
"""

from __future__ import annotations

import functools
import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosschannel.llm.batches import durable, text_slices
from crosschannel.llm.token_counts import byte_symbols

#: Chunks whose ids a worker keeps; beyond it the table starts anew, which changes no result.
KEPT_CHUNKS = 100_000
#: Token that closes each document.
SEPARATOR = 0


class ChunkEncoder:
    """Token ids of texts by a byte-level vocabulary file (`.json`), from a table of their chunks.

    A chunk ends before each space that follows a character other than white space. The
    vocabulary's split pattern never joins characters across such a border, so chunks can be encoded
    alone; a run of white space of any kind stays whole. A special token's own string in a text is
    that token.
    """

    SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    _CHUNKS = regex.compile(r"(?<=\S)(?= )", regex.V1)
    _SPACE_IN_RUN = re.compile(r"\s ")

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = {c: b for b, c in enumerate(byte_symbols())}
        ranks = {bytes(map(byte_of.__getitem__, token)): i
                 for token, i in spec["model"]["vocab"].items() if token not in specials}
        self._encoding = tiktoken.Encoding("texts", pat_str=self.SPLIT, mergeable_ranks=ranks,
                                           special_tokens=specials)
        self._opens_chunk = np.zeros(max([*ranks.values(), *specials.values()]) + 1, bool)
        self._opens_chunk[[i for token, i in ranks.items() if token[:1] == b" "]] = True
        self._known: dict[str, bytes] = {}

    def _chunks(self, text: str) -> list[str]:
        if self._SPACE_IN_RUN.search(text):  # not every space is a border
            return self._CHUNKS.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        chunked = [self._chunks(text) for text in texts]
        if len(self._known) > KEPT_CHUNKS:
            self._known.clear()
        new = set().union(*chunked) - self._known.keys()
        plain = [c for c in new if c[:1] == " " and not any(map(str.isspace, c[1:]))]
        if plain:  # encoded in one go: each begins with the only token that opens with a space
            ids = self._encoding.encode_to_numpy("".join(plain), allowed_special="all")
            raw = ids.astype("<u4").tobytes()
            cuts = [4 * i for i in np.flatnonzero(self._opens_chunk[ids]).tolist()] + [len(raw)]
            self._known.update(zip(plain, [raw[a:b] for a, b in zip(cuts, cuts[1:])], strict=True))
        for chunk in new.difference(plain):
            ids = self._encoding.encode(chunk, allowed_special="all")
            self._known[chunk] = np.array(ids, "<u4").tobytes()
        return [b"".join(map(self._known.__getitem__, chunks)) for chunks in chunked]


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int, *, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Each document's ids, closed by SEPARATOR, as pieces of at most `capacity` tokens.

    Rows: id, piece (from 0), start (ids of the document before it), length, ids_crc32. Only longer
    documents are cut, into full pieces but for the first. A NULL or empty text is the separator
    alone.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rsplit("/", 1)[-1]
    close = np.array([SEPARATOR], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        for rows, data, offsets in text_slices(batches, "text"):
            raw = data.tobytes()
            texts = [raw[a:b].decode("utf-8") for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            owners, pieces, starts, lengths, sums = [], [], [], [], []
            for row, ids in enumerate(encoder.encode(texts)):
                ids += close
                total = len(ids) // 4
                ends = range((total - 1) % capacity + 1, total + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity)
                    owners.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(ids[4 * start:4 * end]))
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").take(pa.array(owners, pa.int64())), pa.array(pieces, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))],
                ["id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_column].dataType.simpleString()
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids_crc32 long"
    ).withColumnRenamed("id", id_column)


def _fill(room: int, sizes: np.ndarray, counts: np.ndarray) -> dict[int, int]:
    """Groups and how many of each come nearest to `room` without exceeding it, large ones first."""
    reached = np.zeros(room + 1, bool)
    reached[0] = True
    by = np.full(room + 1, -1)
    for group in np.flatnonzero((counts > 0) & (sizes <= room)):
        size, layer = sizes[group], reached.copy()
        for _ in range(min(counts[group], room // size)):
            layer = np.append(np.zeros(size, bool), layer[:-size]) & ~reached
            if not layer.any():
                break
            by[layer] = group
            reached |= layer
        if reached[room]:
            break
    at, chosen = int(np.flatnonzero(reached)[-1]), {}
    while at:
        group = int(by[at])
        chosen[group] = chosen.get(group, 0) + 1
        at -= int(sizes[group])
    return chosen


def pack_lengths(lengths: np.ndarray, capacity: int, groups: int = 2048,
                 small: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each length and its place there; lengths are from 1 to `capacity`.

    Lengths over capacity / small count as large and form `groups` groups of equal cardinality.
    """
    order = np.argsort(-lengths, kind="stable")
    ordered = lengths[order]
    n_large = int(np.count_nonzero(ordered > capacity // small))
    heads = np.unique(np.arange(groups) * n_large // groups) if n_large else np.zeros(0, int)
    sizes = ordered[heads]                       # each group's largest, which stands for all of it
    nexts, counts = heads.copy(), np.diff(heads, append=n_large)
    bins = np.full(len(lengths), -1)
    used = 0
    for largest in range(len(sizes)):
        while counts[largest]:
            counts[largest] -= 1
            chosen = _fill(int(capacity - sizes[largest]), sizes, counts)
            counts[largest] += 1
            chosen[largest] = chosen.get(largest, 0) + 1
            times = int(min(counts[g] // n for g, n in chosen.items()))
            for group, n in chosen.items():
                bins[nexts[group]:nexts[group] + n * times] = used + np.arange(n * times) % times
                nexts[group] += n * times
                counts[group] -= n * times
            used += times
    room = (capacity - np.bincount(bins[:n_large], ordered[:n_large], used)).astype(int).tolist()
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    for b, free in enumerate(room):
        by_room[free].append(b)
    open_rooms = sum(1 << free for free, held in enumerate(by_room) if held)
    for i in range(n_large, len(ordered)):
        length = int(ordered[i])
        if fits := open_rooms >> length:
            free = length + (fits & -fits).bit_length() - 1
            b = by_room[free].pop()
            if not by_room[free]:
                open_rooms ^= 1 << free
        else:
            free, b, used = capacity, used, used + 1
        bins[i] = b
        by_room[free - length].append(b)
        open_rooms |= 1 << (free - length)
    by_bin = np.argsort(bins, kind="stable")
    ends = np.cumsum(ordered[by_bin])
    first = np.flatnonzero(np.diff(bins[by_bin], prepend=-1))
    before = np.repeat((ends - ordered[by_bin])[first], np.diff(first, append=len(bins)))
    sequence, offset = np.empty_like(bins), np.empty_like(bins)
    sequence[order] = bins
    offset[order[by_bin]] = ends - ordered[by_bin] - before
    return sequence, offset


def packed(docs: DataFrame, tokenizer: str, *, capacity: int = 2048, shard_pieces: int = 100_000,
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where each piece of each document goes: document_pieces' columns, sequence_id and offset.

    `shard_pieces` bounds what one task packs; a shard wastes less than a sequence more than a
    whole packing would. Repeated ids and rows are packed as often as they occur; an empty table
    gives an empty result; other columns are ignored.
    """
    pieces = durable(document_pieces(docs, tokenizer, capacity, id_column=id_column,
                                     text_column=text_column))
    shards = -(-pieces.count() // shard_pieces)
    names = [id_column, "piece", "start", "length", "ids_crc32"]

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([id_column, "piece", "ids_crc32"], kind="stable")
        sequence, offset = pack_lengths(rows["length"].to_numpy(), capacity)
        return rows[names].assign(sequence_id=(rows["shard"].to_numpy() << 32) + sequence,
                                  offset=offset)

    shard = F.pmod(F.xxhash64(id_column, "piece", "ids_crc32"), F.lit(max(1, shards)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.withColumn("shard", shard).groupBy("shard").applyInPandas(
        pack, f"{schema}, sequence_id long, offset long")
