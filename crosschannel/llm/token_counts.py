"""Token counts of texts by a byte-pair vocabulary whose words carry an end mark.

Pre-tokens are merged many at a time: a batch of distinct pre-tokens is one ragged array of symbol
ids, and each step applies, in every pre-token at once, that pre-token's lowest-ranked pair. What
survives is counted. Counts of words seen before are kept in a bounded table of each worker.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosschannel.llm.batches import text_slices

#: Words whose counts a worker keeps; beyond it the table starts anew, which changes no result.
KEPT_WORDS = 400_000
_NO_PAIR = np.int64(1) << 40


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class RankedMerges:
    """A byte-level merge table read from a tokenizer file (`.json` with a BPE model)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        self.specials = [t["content"] for t in spec["added_tokens"]]
        #: Symbols of the bytes 0 to 255 inside a word, then of those that end one.
        self.base = np.array([vocab[c + end] for end in ("", suffix) for c in byte_symbols()])
        self.size = max(vocab.values()) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.base_ranks = self._pair_ranks(self.base[:, None], self.base[None, :])

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; _NO_PAIR where the table has none."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NO_PAIR)

    def survivors(self, words: Sequence[bytes]) -> np.ndarray:
        """Symbols left of each word (none empty) when no pair of it can be merged."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        last = np.cumsum(lengths) - 1
        data[last] += 256
        symbols = self.base[data]
        owners = np.repeat(np.arange(len(words)), lengths)
        ranks = np.append(self.base_ranks[data[:-1], data[1:]], _NO_PAIR)
        ranks[last] = _NO_PAIR
        counts = np.zeros(len(words), np.int64)
        while len(symbols):
            starts = np.flatnonzero(np.diff(owners, prepend=-1))
            sizes = np.diff(starts, append=len(owners))
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == _NO_PAIR
            counts[owners[starts[done]]] = sizes[done]
            hits = np.flatnonzero((ranks == np.repeat(lowest, sizes)) & (ranks != _NO_PAIR))
            # In a run such as "aaa" pairs overlap: from the left, every other one is merged.
            heads = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
            place = np.arange(len(hits)) - np.repeat(heads, np.diff(heads, append=len(hits)))
            hits = hits[place % 2 == 0]
            symbols[hits] = self.made[ranks[hits]]
            keep = ~np.repeat(done, sizes)
            keep[hits + 1] = False
            moved = np.cumsum(keep)[hits] - 1
            symbols, owners, ranks = symbols[keep], owners[keep], ranks[keep]
            # Only the pairs on either side of a merged symbol are new.
            new = np.concatenate([moved, moved[moved > 0] - 1])
            ranks[new] = _NO_PAIR
            new = new[new < len(symbols) - 1]
            new = new[owners[new] == owners[new + 1]]
            ranks[new] = self._pair_ranks(symbols[new], symbols[new + 1])
        return counts


class WordTokenCounter:
    """Token counts of words (byte strings without ASCII white space), as the library gives them
    without begin and end tokens; a special token's own string in a text is that one token."""

    #: How the vocabulary splits a normalised text; \n is not in a word and marks where one ends.
    PATTERN = regex.compile(
        r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+|\n")

    def __init__(self, path: str):
        from tokenizers import normalizers

        self._merges = RankedMerges(path)
        self._normal = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self._special = regex.compile("|".join(map(regex.escape, self._merges.specials)) or r"(?!)")
        self._known: dict[bytes, int] = {}

    def count(self, words: set[bytes]) -> dict[bytes, int]:
        """A table that has every one of the words."""
        if len(self._known) > KEPT_WORDS:
            self._known.clear()
        if new := list(words - self._known.keys()):
            joined = b"\n".join(new).decode("utf-8")
            specials = np.zeros(len(new), np.int64)
            if self._special.search(joined):
                parts = [self._special.subn(" ", w) for w in joined.split("\n")]
                joined, specials = "\n".join(p for p, _ in parts), np.array([n for _, n in parts])
            tokens = self.PATTERN.findall(self._normal.normalize_str(joined))
            encoded = "\0".join(tokens).encode("utf-8").split(b"\0") if tokens and "\0" not in joined else [
                t.encode("utf-8") for t in tokens]
            ends = np.fromiter((t == b"\n" for t in encoded), bool, len(encoded))
            owner = np.cumsum(ends)[~ends]
            distinct: dict[bytes, int] = {}
            which = np.fromiter((distinct.setdefault(t, len(distinct)) for t in encoded
                                 if t != b"\n"), np.int64, len(owner))
            sizes = self._merges.survivors(list(distinct)) if distinct else np.zeros(1, np.int64)
            totals = np.bincount(owner, sizes[which], len(new)).astype(np.int64) + specials
            self._known.update(zip(new, totals.tolist(), strict=True))
        return self._known


@functools.lru_cache(maxsize=2)
def _counter(path: str) -> WordTokenCounter:
    return WordTokenCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, *, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row for each document: its id, n_bytes (UTF-8) and n_tokens of the whole text.

    `tokenizer` is the path of the vocabulary file on the driver, which Spark sends to the
    executors. NULL texts count as empty (0, 0); repeated ids and rows each give a row; other
    columns are ignored; an empty table gives an empty result.
    """
    context = docs.sparkSession.sparkContext
    context.addFile(tokenizer)
    name = tokenizer.rsplit("/", 1)[-1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(SparkFiles.get(name))
        for rows, data, offsets in text_slices(batches, "text"):
            raw = data.tobytes()
            texts = [raw[a:b].split() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            table = counter.count(set().union(*texts))
            yield pa.RecordBatch.from_arrays([
                rows.column("id"), pa.array(np.diff(offsets)),
                pa.array([sum(map(table.__getitem__, words)) for words in texts], pa.int64()),
            ], ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long") \
        .withColumnRenamed("id", id_column)
