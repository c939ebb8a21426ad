"""Mixing of sources to target weights, by fixed-length blocks of words.

The words of each source's documents are laid end to end and cut into blocks. Each output shard
draws how many blocks it takes of each source (multinomial counts, settled so that the shards
together take exactly a source's quota). The n-th block drawn from a source is found by a
pseudorandom permutation of the source's block numbers, another one for each pass over the source,
and the drawn numbers are joined with the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosschannel.llm.batches import durable, text_slices
from crosschannel.llm.fingerprints import SPACE, mix, word_spans

WORD = r"[^\x20\x09-\x0D]+"
#: Words of a source that one task numbers at a time.
RUN_WORDS = 1 << 20
#: Drawn blocks that one row of the draw table is unfolded to at a time.
_STEP = 4096


def cyclic_weights(sources: int, cycle: tuple[float, ...] = (5, 2, 1)) -> list[float]:
    return [cycle[i % len(cycle)] for i in range(sources)]


def target_sizes(sizes: np.ndarray, weights: np.ndarray, share: float, most: float) -> np.ndarray:
    """Sizes in proportion to the weights that make up `share` of all words; none is over `most`
    times its source's size, and what such a stop leaves over is shared among the others again."""
    total, limits = share * sizes.sum(), most * sizes
    targets = np.zeros(len(sizes))
    free = sizes > 0
    while free.any():
        rest = total - targets[~free].sum()
        even = rest * weights / weights[free].sum()
        over = free & (even > limits)
        if not over.any():
            targets[free] = even[free]
            break
        targets[over] = limits[over]
        free &= ~over
    return targets


def _spread(total: int, room: np.ndarray) -> np.ndarray:
    """`total` in whole parts in proportion to `room`, none over its room."""
    ends = np.cumsum(room.astype(object))
    shares = ends * total // max(1, int(ends[-1]))
    return np.diff(shares, prepend=0).astype(np.int64)


def draw_counts(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks that each shard (row) takes of each source (column): multinomial draws, in which the
    sources drawn too often then give blocks back to the others until every quota is met."""
    total = int(quotas.sum())
    if not total:
        return np.zeros((shards, len(quotas)), np.int64)
    slots = _spread(total, np.ones(shards, np.int64) * (total // shards + 1))
    draws = np.random.default_rng(seed).multinomial(slots, quotas / total)
    surplus = draws.sum(axis=0) - quotas
    free = np.zeros(shards, np.int64)
    for source in np.flatnonzero(surplus > 0):
        back = _spread(int(surplus[source]), draws[:, source])
        draws[:, source] -= back
        free += back
    for source in np.flatnonzero(surplus < 0):
        more = _spread(int(-surplus[source]), free)
        draws[:, source] += more
        free -= more
    return draws


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The place of `index` in the pseudorandom permutation `key` of the numbers below `size`.

    A four-round Feistel network over the next even power of two; numbers from `size` on are sent
    through it again until they fall below.
    """
    bits = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    low = (np.uint64(1) << bits) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right = out[todo] >> bits[todo], out[todo] & low[todo]
        for step in range(4):
            keyed = mix(right + mix(key[todo].astype(np.uint64) * np.uint64(4) + np.uint64(step)))
            left, right = right, left ^ (keyed & low[todo])
        out[todo] = (left << bits[todo]) | right
        todo &= out >= size
    return out.astype(np.int64)


def _drawn_blocks(seed: int):
    def block(source: pd.Series, number: pd.Series, blocks: pd.Series) -> pd.Series:
        size = blocks.to_numpy()
        turn = number.to_numpy() // size
        key = mix((source.to_numpy() << 32 | turn).astype(np.uint64) + np.uint64(seed))
        return pd.Series(permuted(number.to_numpy() % size, size, key))
    # The join's filters would otherwise repeat the call.
    return F.pandas_udf(block, "long").asNondeterministic()


def mixed_words(docs: DataFrame, *, weights: Callable[[int], list[float]] = cyclic_weights,
                share: float = 1.5, most: float = 2.0, block_words: int = 64, shards: int = 64,
                seed: int = 7, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes and targets, and the words that the mix takes of each.

    First table, a row for each document: row (a number of its own), id, size (words), source_size
    and target (of its source, in words). Second, a row for each stretch of a document that a
    drawn block holds: row, id, text_hash, shard, slot, pass_no (from 0: how often the source was
    used up before), start and length in words.

    `weights` gives the weights of so many sources, ordered by name with NULL last; there is a
    weight for each source, so their list is short enough for the driver. A document is taken
    `most` times at most. NULL texts have no words and are never drawn; repeated ids are documents
    of their own; an empty table gives empty results.
    """
    sized = durable(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
        F.col(source_column).cast("string").alias("source"), F.xxhash64(text_column).alias("text_hash"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    # Runs: parts of a source, each small enough for a task to number its words.
    totals = sorted(((r.source, r.size) for r in sized.groupBy("source").agg(
        F.sum("size").alias("size")).collect()), key=lambda r: (r[0] is None, r[0] or ""))
    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(i, s, n, -(-n // RUN_WORDS)) for i, (s, n) in enumerate(totals)],
        "source_no int, source string, source_size long, runs long")
    sizes = np.array([n for _, n in totals], np.int64)
    targets = target_sizes(sizes, np.array(weights(len(totals)), float), share, most)
    placed = sized.join(F.broadcast(plan), sized.source.eqNullSafe(plan.source)).select(
        "row", "id", "text_hash", "size", "source_no", "source_size",
        F.pmod(F.xxhash64("id", "size"), F.greatest("runs", F.lit(1))).alias("run"))
    by_run = Window.partitionBy("source_no", "run").orderBy("id", "size", "row")
    words = placed.where("size > 0").withColumn("before", F.sum("size").over(by_run) - F.col("size"))
    runs = words.groupBy("source_no", "run").agg(
        F.ceil(F.sum("size") / block_words).alias("blocks"))
    runs = durable(runs.withColumn("first_block", F.sum("blocks").over(
        Window.partitionBy("source_no").orderBy("run")) - F.col("blocks")))
    blocks = {r.source_no: r.n for r in runs.groupBy("source_no").agg(
        F.sum("blocks").alias("n")).collect()}
    n_blocks = np.array([blocks.get(i, 0) for i in range(len(totals))], np.int64)
    quotas = np.rint(n_blocks * targets / np.maximum(sizes, 1)).astype(np.int64)

    first, last = F.floor(F.col("before") / block_words), F.floor(
        (F.col("before") + F.col("size") - 1) / block_words)
    pieces = words.join(runs, ["source_no", "run"]).withColumn(
        "part", F.explode(F.sequence(first, last))).select(
        "source_no", (F.col("first_block") + F.col("part")).alias("block"), "row", "id", "text_hash",
        F.greatest(F.col("part") * block_words - F.col("before"), F.lit(0)).alias("start"),
        F.least((F.col("part") + 1) * block_words - F.col("before"), F.col("size")).alias("end"))

    draws = draw_counts(quotas, shards, seed)
    begins = np.cumsum(draws, axis=0) - draws
    drawn = spark.createDataFrame(
        [(int(s), int(n_blocks[s]), int(k), int(begins[k, s]), int(draws[k, s]))
         for k, s in zip(*np.nonzero(draws), strict=True)],
        "source_no int, n_blocks long, shard int, begin long, taken long")
    slots = drawn.repartition(shards).withColumn(
        "step", F.explode(F.expr(f"sequence(begin, begin + taken - 1, {_STEP})"))).withColumn(
        "number", F.explode(F.expr(f"sequence(step, least(step + {_STEP}, begin + taken) - 1)")))
    slots = slots.select(
        "source_no", _drawn_blocks(seed)("source_no", "number", "n_blocks").alias("block"), "shard",
        (F.col("number") - F.col("begin")).alias("slot"),
        F.expr("cast(number div n_blocks as int)").alias("pass_no"))
    # Spark takes the unfolded draws for tiny, but they grow with the corpus: both sides are shuffled.
    taken = slots.join(pieces.hint("merge"), ["source_no", "block"]).select(
        "row", "id", "text_hash", "shard", "slot", "pass_no", "start",
        (F.col("end") - F.col("start")).alias("length"))
    wanted = spark.createDataFrame([(i, float(t)) for i, t in enumerate(targets)],
                                   "source_no int, target double")
    return placed.join(F.broadcast(wanted), "source_no").select(
        "row", "id", "size", "source_size", "target"), taken


def taken_sizes(docs: DataFrame, **options) -> DataFrame:
    """A row for each document: id, size, source_size, target and taken, the words that the mix
    takes of it, repeats counted (options as in mixed_words)."""
    sized, words = mixed_words(docs, **options)
    taken = words.groupBy("row").agg(F.sum("length").alias("taken"))
    return sized.join(taken, "row", "left").select(
        "id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                    length_column: str = "n_chars", **options) -> DataFrame:
    """The mix as documents, with the columns of `docs`: a row for each pass that takes words of a
    document. Its text is the document's from the first to the last word of each stretch taken,
    with a line break between stretches; one taken whole keeps its text as it is. `length_column`,
    if there, becomes the new text's length. Rows that share an id and a text share what is taken of
    them."""
    _, words = mixed_words(docs, id_column=id_column, text_column=text_column, **options)
    spans = words.groupBy("id", "text_hash", "pass_no").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"))
    schema = docs.schema
    names = [f"c{i}" for i in range(len(schema))]
    at = schema.names.index(text_column)
    joined = docs.toDF(*names)
    joined = joined.join(spans, (joined[names[schema.names.index(id_column)]] == spans.id)
                         & (F.xxhash64(joined[names[at]]) == spans.text_hash)).select(
        *names, F.col("spans.start").alias("starts"), F.col("spans.length").alias("lengths"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, names[at]):
            starts, ends, firsts = word_spans(data, offsets, ~SPACE)
            raw, texts = data.tobytes(), []
            for i, (begins, sizes) in enumerate(zip(rows.column("starts").to_pylist(),
                                                    rows.column("lengths").to_pylist(), strict=True)):
                runs: list[list[int]] = []
                for begin, size in sorted(zip(begins, sizes, strict=True)):
                    if runs and runs[-1][1] == begin:
                        runs[-1][1] = begin + size
                    else:
                        runs.append([begin, begin + size])
                if runs == [[0, int(firsts[i + 1] - firsts[i])]]:
                    texts.append(raw[offsets[i]:offsets[i + 1]])
                else:
                    texts.append(b"\n".join(raw[starts[firsts[i] + a]:ends[firsts[i] + b - 1]]
                                            for a, b in runs))
            columns = [rows.column(n) for n in names]
            columns[at] = pa.array([t.decode("utf-8") for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    out = joined.mapInArrow(cut, ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(
        names, schema, strict=True))).toDF(*schema.names)
    if length_column in schema.names:
        out = out.withColumn(length_column, F.length(text_column).cast(schema[length_column].dataType))
    return out
