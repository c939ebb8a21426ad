"""Links between documents whose word n-grams are nearly the same, by parity sketches.

Each of a document's distinct shingles flips one bit of a long sketch, which is cut into parts.
Shingles that two documents share cancel out, so the parts in which their sketches differ are
at most as many as the shingles that only one of them has. Similar documents can differ in few
parts, hence every document need only offer some more parts than that as join keys, those with
the most bits first, as they are the rarest. How many parts a sketch has depends on a band of
sizes, in which a document meets all that are close enough in size. Documents that share a key are
compared by a short sketch first, whose differing bits are again at most as many as the shingles
that only one has, by a finer one if they are long, and shingle by shingle if that leaves them in
question.

Most links join copies that share nearly all keys. So the first few keys of each document find the
bulk of the components, each copy being compared with two others at most. All keys are then
offered under the name of the component reached so far: a key that one component alone offers is
done with, and only the members of the others are compared further, in blocks of a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosschannel.llm.batches import durable, text_slices
from crosschannel.llm.components import components, joined_components
from crosschannel.llm.fingerprints import LOWER, SPACE, SpanHasher, mix, word_spans
from crosschannel.llm.marks import marks_of, with_mark

_FACTORS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                     0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)
#: Upper end of a size band over its lower end.
BAND = 1.5
#: Bits of the short sketch that every document has besides. Sets of over half as many shingles fill
#: it up, so they have a finer one too, of two to four bits a shingle.
SHORT_BITS = 1024
#: Keys of one document in COUNTED count towards the common ones; a key is common from COMMON on.
#: This only decides which keys are offered first, not what is found.
COUNTED, COMMON = 8, 6
#: Keys of each band by which a document finds its first partners.
EARLY = 6
#: Members of a group that are compared with as many others at a time, pairs that a task looks at
#: at a time, and partners that a member is first given in a block.
BLOCK, PAIRS_AT_ONCE, PARTNERS = 256, 1 << 18, 8
_MARKS = 1 << 24


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes. A text with fewer than `width` words has its
    whole sequence as the only one; one without words has none."""
    low = LOWER[data]
    starts, ends, firsts = word_spans(low, offsets, ~SPACE)
    words = SpanHasher(low).spans(starts, ends)
    room = max(0, len(words) - width + 1)
    every = np.zeros(room, np.uint64)
    for place in range(width):
        every += words[place:place + room] * _FACTORS[place % 5] * np.uint64(2 * (place // 5) + 1)
    every = mix(every)
    for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if last - first >= width:
            yield np.unique(every[first:last - width + 1])
        else:
            short = words[first:last] * _FACTORS[np.arange(last - first) % 5]
            yield mix(short.sum(keepdims=True) + np.uint64(last - first))[:last > first]


def _bands(size: int, percent: int) -> list[tuple[int, int]]:
    """The size bands (number, upper end) in which a set meets all that can be similar to it: its
    own, and those above that a larger partner may lie in."""
    band, end, out = 0, 2, []
    while not out or out[-1][1] <= size * 100 // percent:
        if size < end:
            out.append((band, end))
        band, end = band + 1, int(np.ceil(end * BAND))
    return out


def _segments(size: int, percent: int) -> list[tuple[int, int, int]]:
    """For each band of a set: its number, the parts of a sketch, and how many keys are offered.

    If two similar sets differ in d shingles, their sketches differ in d parts at most; so of their
    parts in one common order, the first d + 1 of either hold one that is the same in both.
    """
    most = size * (100 - percent) // percent
    return [(band, int(np.ceil(BAND * end * (100 - percent) / percent)) + 4, most + 1)
            for band, end in _bands(size, percent)] if size else []


def sketch_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """A key for each part of the set's sketch in each of its bands; those of more bits, which are
    rarer, come first in a band.

    A part has 2**32 bits, nearly all of them 0, so it is known by the exclusive or of a hash of each
    bit that is set.
    """
    keys, flipped = [np.zeros(0, np.uint64)], mix(shingles + _FACTORS[1])
    for band, parts, _ in _segments(len(shingles), percent):
        place = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        heads = np.flatnonzero(np.diff(place, prepend=np.uint64(parts)))
        sketch, bits = np.zeros(parts, np.uint64), np.zeros(parts, np.uint64)
        sketch[place[heads]] = np.bitwise_xor.reduceat(flipped, heads)
        bits[place[heads]] = np.diff(heads, append=len(place))
        key = mix(sketch + mix((np.uint64(band) << np.uint64(32)) + np.arange(parts, dtype=np.uint64)))
        order = ((np.uint64(64) - np.minimum(bits, np.uint64(64))) << np.uint64(57)) | (key >> np.uint64(7))
        keys.append(key[np.argsort(order)])
    return np.concatenate(keys)


def _identity(shingles: np.ndarray) -> np.uint64:
    """Half of what a set of shingles is known by."""
    return np.add.reduce(mix(shingles), dtype=np.uint64)


def _bitmap(keys: DataFrame) -> np.ndarray:
    """Marks of a fixed number, one bit for each `key` modulo that number."""
    rows = keys.select(F.pmod("key", F.lit(_MARKS)).alias("spot")).groupBy(
        F.floor(F.col("spot") / 64).alias("row")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(spot % 64 as int))")).alias("bits")).toArrow()
    marks = np.zeros(_MARKS // 64, np.int64)
    marks[rows.column("row").to_numpy()] = rows.column("bits").to_numpy()
    return marks.view(np.uint64)


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    spots = keys % np.uint64(_MARKS)
    return (marks[spots >> np.uint64(6)] >> (spots & np.uint64(63))) & np.uint64(1)


def _common(texts: DataFrame, width: int, percent: int) -> np.ndarray:
    """Marks of the keys that many texts have."""
    def every(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_slices(batches, "text"):
            keys = [sketch_keys(s, percent) for s in shingle_sets(data, offsets, width)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64))], ["key"])

    counted = texts.where(F.pmod(F.xxhash64("id"), F.lit(COUNTED)) == 0).mapInArrow(every, "key long")
    return _bitmap(counted.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= COMMON))


def _offered(texts: DataFrame, name: str, width: int, percent: int, common: Broadcast,
             wanted: Broadcast | None = None) -> DataFrame:
    """The keys (key, and the column `name`) by which the texts' sets are joined, common ones last
    in the order, and only those that may be among the `wanted` if given."""
    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            chosen, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for row, shingles in enumerate(shingle_sets(data, offsets, width)):
                keys = sketch_keys(shingles, percent)
                late = _marked(common.value, keys)
                first = 0
                for _, parts, offers in _segments(len(shingles), percent):
                    order = np.argsort(late[first:first + parts], kind="stable")[:offers]
                    chosen.append(keys[first + order])
                    owners.append(np.full(len(order), row))
                    first += parts
            keys, owner = np.concatenate(chosen), np.concatenate(owners)
            if wanted is not None:
                kept = _marked(wanted.value, keys) == 1
                keys, owner = keys[kept], owner[kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), rows.column(name).take(pa.array(owner))], ["key", name])

    return texts.mapInArrow(offer, f"key long, {name} long")


def _bits(shingles: np.ndarray, size: int) -> np.ndarray:
    """A sketch of `size` bits as 64-bit words, each shingle flipping one bit."""
    flips = np.bincount((shingles % np.uint64(size)).astype(int), minlength=size)
    return np.packbits(flips % 2 == 1).view(np.int64)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, values)]), pa.int32()),
                                    pa.array(np.concatenate(values).view(np.int64)))


def _signatures(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Each text's number of shingles, what its set is known by, its sketches and its first keys."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            sizes, low, high, short, fine, early = [], [], [], [], [], []
            for shingles in shingle_sets(data, offsets, width):
                size = len(shingles)
                sizes.append(size)
                low.append(_identity(shingles))
                high.append(_identity(shingles ^ _FACTORS[0]))
                short.append(_bits(shingles, SHORT_BITS))
                fine.append(_bits(shingles, 2 << (size - 1).bit_length()) if 2 * size > SHORT_BITS
                            else np.zeros(0, np.int64))
                keys, ends = sketch_keys(shingles, percent), np.cumsum(
                    [0, *(parts for _, parts, _ in _segments(size, percent))])
                early.append(np.concatenate([keys[:0], *(keys[e:e + EARLY] for e in ends[:-1])]))
            yield pa.RecordBatch.from_arrays([
                rows.column("id"), pa.array(sizes, pa.int64()),
                *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (low, high)),
                *map(_lists, (short, fine, early))],
                ["id", "n_shingles", "low", "high", "short", "fine", "early"])
    return texts.mapInArrow(sign, "id long, n_shingles long, low long, high long, "
                                  "short array<bigint>, fine array<bigint>, early array<bigint>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), _lists(list(shingle_sets(data, offsets, width)))],
                ["id", "shingles"])
    return docs.mapInArrow(hashes, "id long, shingles array<bigint>")


def _of(table: DataFrame, name: str, *columns: str) -> DataFrame:
    return table.select(F.col("id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))


def _may_be_similar(sketch: str, percent: int) -> Column:
    """Whether a pair's sketches leave it in question. Where one has twice the bits of the other,
    its halves are laid over each other first; an empty one leaves any pair in question."""
    def xor(x: Column, y: Column) -> Column:
        return F.zip_with(x, y, lambda left, right: left.bitwiseXOR(right))

    def fitted(own: str, other: str) -> Column:
        half = F.size(other)
        return F.when(F.size(own) > half, xor(F.slice(own, F.lit(1), half), F.slice(own, half + 1, half))
                      ).otherwise(F.col(own))

    a, b = f"{sketch}_a", f"{sketch}_b"
    differing = F.aggregate(xor(fitted(a, b), fitted(b, a)), F.lit(0),
                            lambda total, word: total + F.bit_count(word))
    return (100 + percent) * differing <= (100 - percent) * (F.col("n_shingles_a") + F.col("n_shingles_b"))


def _similar(pairs: DataFrame, classes: DataFrame, texts: DataFrame, width: int,
             percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    sketches = ("short", "fine", "n_shingles")
    open_pairs = durable(pairs.join(_of(classes, "a", *sketches), "a").join(
        _of(classes, "b", *sketches), "b").where(
        _may_be_similar("short", percent) & _may_be_similar("fine", percent)).select("a", "b"))
    ids = open_pairs.select(F.explode(F.array("a", "b")).alias("id"))
    wanted = with_mark(texts, marks_of(ids), "id").where("maybe").select("id", "text")
    # Shuffled once: both joins find the sets where they lie.
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = _sets(wanted, width).repartition(parts, "id")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return durable(open_pairs.join(_of(sets, "a", "shingles"), "a").join(
        _of(sets, "b", "shingles"), "b").where(
        (100 + percent) * shared >= percent * (F.size("shingles_a") + F.size("shingles_b"))
    ).select("a", "b").distinct())


def _early_pairs(classes: DataFrame) -> DataFrame:
    """Each document with the least and the greatest id that have one of its first keys too."""
    early = classes.select("id", F.explode("early").alias("key"))
    ends = early.groupBy("key").agg(F.min("id").alias("x"), F.max("id").alias("y")).where("x != y")
    return early.join(ends, "key").select("id", F.explode(F.array("x", "y")).alias("other")).where(
        "id != other").select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")
                              ).distinct()


def close_pairs(members: pa.StructArray, sizes: np.ndarray, within: np.ndarray, percent: int,
                partners: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of members of one block that different components hold and that the short sketch
    leaves in question: both ids, and whether the first has more than `partners` such partners,
    of which only so many are given.

    The members of all blocks lie end to end, `sizes` of them in each; blocks not marked in
    `within` hold two parts of a group, of which only pairs across the parts count.
    """
    ids, roots, counts, parts = (members.field(n).to_numpy() for n in ("id", "root", "n", "part"))
    short = members.field("short").flatten().to_numpy().reshape(len(ids), -1)
    whole = np.repeat(within, sizes)
    others = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(ids)) - 1
    ends = np.cumsum(others)
    first = 0
    while first < len(ids):
        done = ends[first] - others[first]
        last = max(first + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, side="right")))
        left = np.repeat(np.arange(first, last), others[first:last])
        right = np.arange(len(left)) - (ends[left] - others[left] - done) + left + 1
        near = ((roots[left] != roots[right]) & (whole[left] | (parts[left] != parts[right]))
                & (100 * np.minimum(counts[left], counts[right])
                   >= percent * np.maximum(counts[left], counts[right])))
        left, right = left[near], right[near]
        differing = np.bitwise_count(short[left] ^ short[right]).sum(axis=1, dtype=np.int64)
        near = (100 + percent) * differing <= (100 - percent) * (counts[left] + counts[right])
        left, right = left[near], right[near]
        turn = np.arange(len(left)) - np.searchsorted(left, left)
        more = np.bincount(left, minlength=last)[left] > partners
        given = turn < partners
        yield ids[left[given]], ids[right[given]], more[given]
        first = last


def _open_pairs(members: DataFrame, classes: DataFrame, roots: DataFrame, percent: int,
                partners: int) -> DataFrame:
    """The pairs (a, b, more) of close_pairs in all groups of members (key, id, groups' n)."""
    parts = F.ceil(F.col("n_members") / BLOCK)
    known = classes.join(roots, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("root", "id").alias("root"), F.col("n_shingles").alias("n"), "short")
    placed = members.withColumn("part", F.pmod(F.xxhash64("id"), parts)).join(known, "id")
    blocks = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).groupBy(
        "key", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y")).agg(
        F.collect_list(F.struct("id", "root", "n", "part", "short")).alias("members")).select(
        "members", (F.col("x") == F.col("y")).alias("within"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            for a, b, more in close_pairs(lists.flatten(), np.diff(lists.offsets.to_numpy()),
                                          batch.column("within").to_numpy(zero_copy_only=False),
                                          percent, partners):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(more)],
                    ["a", "b", "more"])

    return blocks.mapInArrow(compare, "a long, b long, more boolean").groupBy("a", "b").agg(
        F.bool_or("more").alias("more"))


def _shared_by_components(texts: DataFrame, classes: DataFrame, roots: DataFrame, width: int,
                          percent: int) -> DataFrame:
    """Members (key, id, n_members) of the groups that share a key across components. Groups of
    the very same members bring the same pairs, so one of them stands for all."""
    context = texts.sparkSession.sparkContext
    common = context.broadcast(_common(texts, width, percent))
    known = classes.join(roots, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("root", "id").alias("root"))
    split = durable(_offered(texts.join(known, "id").select("root", "text"), "root", width, percent, common
                             ).groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y")
                                                  ).where("x != y").select("key"))
    offered = _offered(texts, "id", width, percent, common, context.broadcast(_bitmap(split)))
    members = durable(offered.join(split, "key", "left_semi").join(
        classes.select("id"), "id", "left_semi").distinct())
    groups = members.groupBy("key").agg(
        F.count("*").alias("n_members"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("ids"))
    kept = groups.groupBy("n_members", "ids").agg(F.min("key").alias("key")).select("key", "n_members")
    return durable(members.join(kept, "key"))


def similar_documents(docs: DataFrame, *, width: int = 5, percent: int = 80,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A row for each document: id, n_shingles and component_id.

    Documents are linked when the Jaccard similarity of their sets of lower-cased `width`-word
    shingles is `percent` (50 to 100) or more; component_id is the smallest id that links lead to.
    NULL texts and texts without words are linked with nothing. Ids are whole numbers; rows that
    repeat an id are compared by each of their texts. Other columns are ignored; an empty table
    gives an empty result.
    """
    if not 50 <= percent <= 100:
        raise ValueError(f"percent must be from 50 to 100, not {percent}")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = durable(_signatures(texts, width, percent))
    classes = durable(signed.where("n_shingles > 0").groupBy("low", "high").agg(
        F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("n_shingles", "short", "fine", "early"))))
    roots = components(_similar(_early_pairs(classes), classes, texts, width, percent))
    members = _shared_by_components(texts, classes, roots, width, percent)
    partners, unfinished = PARTNERS, not members.isEmpty()
    while unfinished:
        pairs = durable(_open_pairs(members, classes, roots, percent, partners))
        roots = joined_components(roots, _similar(pairs, classes, texts, width, percent))
        unfinished = not pairs.where("more").isEmpty()
        partners *= 16
    known = signed.select("id", "n_shingles", "low", "high").join(
        classes.select("low", "high", F.col("id").alias("first_id")), ["low", "high"], "left")
    return known.join(roots, F.col("first_id") == F.col("node"), "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.coalesce("root", "first_id", "id").alias("component_id"))


def without_near_copies(docs: DataFrame, *, width: int = 5, percent: int = 80,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, all columns, with only the smallest id of each component."""
    extra = similar_documents(docs, width=width, percent=percent, id_column=id_column,
                              text_column=text_column).where(f"{id_column} != component_id").select(
        F.col(id_column).alias("dropped_id"))
    return docs.join(extra, docs[id_column] == extra.dropped_id, "left_anti")
