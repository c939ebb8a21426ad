"""Periodic runs of words in texts, caught while the words are appended, by blocks of powers of two.

Once a block of 2**k words is complete, a catcher waits for the block to come back after a distance
of 2**k up to 2**(k + 1) words: then the words between form a square, the same stretch twice in a
row. A run of three periods or more holds a whole block and its return, so no run is missed. Each
appended word is compared with one catcher of each size only, by the hash of the last 2**k words.
A caught square is extended word by word to the run that it lies in; squares within a run found
before merge into it. Periods below 8 are caught by blocks of 8 words, which a run of 24 holds.

Words are appended a slice of texts at a time. A run never leaves its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosschannel.llm.batches import text_slices
from crosschannel.llm.fingerprints import SPACE, SpanHasher, mix, word_spans

#: Words of the smallest blocks, and a run's least length in words and in periods.
FIRST_BLOCK, LEAST_WORDS, LEAST_PERIODS = 8, 24, 3
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _extended(words: np.ndarray, at: int, step: int, period: int, end: int) -> int:
    """The first place from `at` on, going by `step`, whose word differs from the one `period` later
    (`end` if none does before)."""
    size = 16
    while at != end:
        size = min(2 * size, abs(end - at))
        low, high = (at, at + size) if step > 0 else (at - size + 1, at + 1)
        differ = np.flatnonzero(words[low:high] != words[low + period:high + period])
        if len(differ):
            return low + int(differ[0 if step > 0 else -1])
        at += step * size
    return end


class SquareCatcher:
    """Finds the runs in texts that lie end to end, as hashed words; `firsts` has where each text
    begins, and at last the end."""

    def __init__(self, words: np.ndarray, firsts: np.ndarray):
        self._words, self._firsts = words, firsts
        #: Runs as (start, end, period), and how far any run that starts at a word or before reaches.
        self.runs: list[tuple[int, int, int]] = []
        self._reach = np.zeros(len(words), np.int64)
        longest = int(np.diff(firsts).max(initial=0))
        # Hashes of the last `block` words, doubled from one size to the next.
        hashes, block = words.copy(), 1
        while block < FIRST_BLOCK:
            hashes, block = self._doubled(hashes, block), 2 * block
        for period in range(1, FIRST_BLOCK):
            self._catch(hashes, block, period, period + 1)
        while LEAST_PERIODS * block <= longest:
            self._catch(hashes, block, block, 2 * block)
            hashes, block = self._doubled(hashes, block), 2 * block

    @staticmethod
    def _doubled(hashes: np.ndarray, block: int) -> np.ndarray:
        """Hashes of twice as many words, by their first word."""
        return mix(hashes[:-block] * _FACTOR + hashes[block:]) if len(hashes) > block else hashes[:0]

    def _catch(self, hashes: np.ndarray, block: int, least: int, most: int) -> None:
        """Squares whose period is from `least` up to `most`, in which a complete block returns."""
        blocks = hashes[::block]
        places = np.arange(least, len(hashes)) if most - least == block else np.arange(
            least, len(hashes), block)
        begins = (places - least) // block * block
        back = blocks[begins // block] == hashes[places]
        begins, places = begins[back], places[back]
        # What lies in a run of a smaller period needs no look.
        fresh = self._reach[begins] < places + block
        begins, places = begins[fresh], places[fresh]
        text = np.searchsorted(self._firsts, begins, side="right") - 1
        found, seen = len(self.runs), {}
        for begin, place, first, last in zip(begins.tolist(), places.tolist(), self._firsts[text].tolist(),
                                             self._firsts[text + 1].tolist(), strict=True):
            period = place - begin
            if place + block > last or begin < seen.get(period, 0):
                continue
            end = _extended(self._words, begin, 1, period, last - period)
            start = _extended(self._words, begin, -1, period, first - 1) + 1 if end > begin else begin
            seen[period] = max(end, begin + 1)
            if end + period - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                self.runs.append((start, end + period, period))
        for start, end, _ in self.runs[found:]:
            self._reach[start] = max(self._reach[start], end)
        if len(self.runs) > found:
            np.maximum.accumulate(self._reach, out=self._reach)


def periodic_runs(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A row for each document: id, n_words, runs and collapsed.

    A run (start, length, period, all in words) is a stretch of words in which each equals the one
    `period` before, the smallest such number; it has 24 words and three periods at least, and no
    word next to it carries it on. Runs are listed by start, then period. `collapsed` is the text
    with one period left of each run, its words joined by single spaces. Words are divided by ASCII
    white space. NULL and empty texts have no words; repeated ids and rows each give a row; other
    columns are ignored; an empty table gives an empty result.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            starts, ends, firsts = word_spans(data, offsets, ~SPACE)
            catcher = SquareCatcher(SpanHasher(data).spans(starts, ends), firsts)
            runs = np.array(sorted(catcher.runs), np.int64).reshape(-1, 3)
            begin, end, period = runs.T
            owner = np.searchsorted(firsts, begin, side="right") - 1
            edges = np.zeros(len(starts) + 1, np.int64)
            np.add.at(edges, begin + period, 1)
            np.add.at(edges, end, -1)
            kept = np.cumsum(edges[:-1]) == 0
            raw, touched, texts = data.tobytes(), set(owner.tolist()), []
            for i in range(rows.num_rows):
                if i in touched:
                    own = np.flatnonzero(kept[firsts[i]:firsts[i + 1]]) + firsts[i]
                    texts.append(b" ".join(raw[a:b] for a, b in zip(
                        starts[own].tolist(), ends[own].tolist(), strict=True)))
                else:
                    texts.append(b" ".join(raw[offsets[i]:offsets[i + 1]].split()))
            listed = pa.StructArray.from_arrays(
                [pa.array(begin - firsts[owner]), pa.array(end - begin), pa.array(period)],
                ["start", "length", "period"])
            cuts = pa.array(np.searchsorted(owner, np.arange(rows.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                rows.column("id"), pa.array(np.diff(firsts)), pa.ListArray.from_arrays(cuts, listed),
                pa.array(texts, pa.binary()).cast(pa.string())], ["id", "n_words", "runs", "collapsed"])

    kind = docs.schema[id_column].dataType.simpleString()
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(
        find, f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, "
              "collapsed string").withColumnRenamed("id", id_column)
