"""Licence scans: ordered signature rules over whole texts.

The rules stand in `license_rules.txt`; for each licence identifier there are further rules, made
from templates, for machine-readable tags, links and abbreviations. A rule's pattern runs only on
texts that hold its keyword, which one pass over a batch finds for all rules. Where detections
overlap, one that lies within another of the same or a higher priority is suppressed.
"""

from __future__ import annotations

import bisect
import functools
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosschannel.llm.batches import text_slices
from crosschannel.llm.fingerprints import LOWER, word_spans

#: Bytes of words: ASCII letters and digits, and everything beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_IN, _BETWEEN = r"[0-9a-z\x80-\xff]", r"[^0-9a-z\x80-\xff]+"
#: Phrases whose every place is counted, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: For each identifier: label, priority, keyword and pattern; {id} is the identifier's words.
TEMPLATES = (
    (95, "spdx", "spdx licen[sc]e identifier {id}"),
    (90, "licen", "licen[sc]ed under (?:the )?(?:terms of )?(?:the )?{id}"),
    (55, "licen", "{id} licen[sc]ed?"),
    (88, "licenses/", "https? (?:www )?[0-9a-z]+ org licenses {id}"),
)


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    keyword: str
    pattern: re.Pattern[bytes]


def phrase_pattern(text: str) -> re.Pattern[bytes]:
    """A pattern over lower-cased bytes in which spaces match whatever separates words.

    A plain beginning comes before the check of what precedes it, as the search can then skip to it.
    Alternatives stand in groups.
    """
    plain = re.match(r"[0-9a-z]{2,}(?![0-9a-z?*+{])", text)
    head = plain[0] if plain else ""
    text = text[len(head):]
    body = re.sub(r" (?!\?)", lambda _: _BETWEEN, text.replace(" ?", f"(?:{_BETWEEN})?"))
    return re.compile(f"{head}(?<!{_IN}{head}){body}(?!{_IN})".encode("latin-1"), re.S)


def read_rules(lines: Iterable[str]) -> list[Rule]:
    """Rules of lines `label | priority | keyword | pattern`, and those made from TEMPLATES."""
    rows = [line.strip().split(" | ", 3) for line in lines if line.strip() and line[0] != "#"]
    rules = [Rule(label, int(priority), keyword, phrase_pattern(pattern))
             for label, priority, keyword, pattern in rows]
    for label in sorted({row[0] for row in rows if "-" in row[0] or row[0] in ("mit", "isc", "zlib")}):
        words = re.sub(r"[^0-9a-z]+", " ", label)
        rules += [Rule(label, priority, keyword, phrase_pattern(template.format(id=words)))
                  for priority, keyword, template in TEMPLATES]
    return rules


def default_rules() -> list[Rule]:
    text = resources.files("crosschannel.llm").joinpath("license_rules.txt").read_text("utf-8")
    return read_rules(text.splitlines())


def resolved(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Detections (start, end, rule) without those inside one of the same or a higher priority."""
    kept: list[tuple[int, int, Rule]] = []
    starts: list[int] = []  # of the widest kept so far: none lies in another, so both lists ascend
    ends: list[int] = []
    for start, end, rule in sorted(found, key=lambda f: (-f[2].priority, f[0] - f[1], f[0])):
        before = bisect.bisect_right(starts, start)
        if before and ends[before - 1] >= end:
            continue
        kept.append((start, end, rule))
        inside = slice(bisect.bisect_left(starts, start), bisect.bisect_right(ends, end))
        starts[inside], ends[inside] = [start], [end]
    return sorted(kept, key=lambda f: f[:2])


class Scanner:
    """The rules by keyword, ready to run on lower-cased texts."""

    def __init__(self, rules: list[Rule]):
        import ahocorasick

        self._by_keyword: dict[str, list[Rule]] = {}
        for rule in rules:
            self._by_keyword.setdefault(rule.keyword, []).append(rule)
        self._phrases = [(label, max(phrase.split(" "), key=len), phrase_pattern(phrase))
                         for phrase, label in PHRASES.items()]
        self._words = ahocorasick.Automaton()
        for word in {*self._first_words(), *(word for _, word, _ in self._phrases)}:
            self._words.add_word(word, word)
        self._words.make_automaton()

    def _first_words(self) -> set[str]:
        """The longest word of each keyword: found in a text whatever separates its words."""
        self._gates: dict[str, list[Rule]] = {}
        for keyword, rules in self._by_keyword.items():
            gate = max(re.findall("[0-9a-z]+", keyword), key=len)
            self._gates.setdefault(gate, []).extend(rules)
        return set(self._gates)

    def gates(self, raw: bytes, offsets: np.ndarray) -> dict[int, set[str]]:
        """The gate words in each text that has any; `raw` is lower-cased."""
        found: dict[int, set[str]] = {}
        hits = list(self._words.iter(raw.decode("latin-1")))
        ends = np.array([at for at, _ in hits], np.int64)
        for text, (at, word) in zip((np.searchsorted(offsets, ends, side="right") - 1).tolist(),
                                    hits, strict=True):
            if at - len(word) + 1 >= offsets[text]:
                found.setdefault(text, set()).add(word)
        return found

    def scan(self, text: bytes, gates: set[str]) -> tuple[list[tuple[int, str]],
                                                          list[tuple[int, int, Rule]]]:
        """Places and labels of the counted phrases, and the resolved detections."""
        places = [(m.start(), label) for label, word, pattern in self._phrases if word in gates
                  for m in pattern.finditer(text)]
        found = [(*m.span(), rule) for gate in gates for rule in self._gates.get(gate, ())
                 for m in rule.pattern.finditer(text)]
        return places, resolved(found)


@functools.lru_cache(maxsize=1)
def _default_scanner() -> Scanner:
    return Scanner(default_rules())


def scanned(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A row for each document with what its whole text says about its licence.

    Columns: id; n_words; n_base, the places of PHRASES; first_word and last_word, the first and
    last word at which one starts (from 0, else NULL); base_labels and labels (with the rules'
    own), distinct, sorted and joined by commas; score, 0 without a detection and higher the more
    and the plainer they are; detections (label, start and end in bytes). NULL texts are empty;
    repeated ids and rows each give a row; other columns are ignored.
    """
    detection = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _default_scanner()
        for rows, data, offsets in text_slices(batches, "text"):
            low = LOWER[data]
            starts, _, firsts = word_spans(low, offsets, WORD_BYTES)
            raw = low.tobytes()
            n = rows.num_rows
            counts, first, last = [0] * n, [None] * n, [None] * n
            base, labels, scores, spans = [""] * n, [""] * n, [0.0] * n, [[] for _ in range(n)]
            for i, gates in scanner.gates(raw, offsets).items():
                places, found = scanner.scan(raw[offsets[i]:offsets[i + 1]], gates)
                if places:
                    at = np.searchsorted(starts, [offsets[i] + p for p, _ in places]) - firsts[i]
                    counts[i], first[i], last[i] = len(places), int(at.min()), int(at.max())
                of_base = {label for _, label in places}
                base[i] = ",".join(sorted(of_base))
                labels[i] = ",".join(sorted(of_base | {rule.label for *_, rule in found}))
                doubt = float(np.prod([1 - rule.priority / 100 for *_, rule in found]))
                scores[i] = max(1 - doubt, 0.5 if places else 0.0)
                spans[i] = [{"label": r.label, "start": a, "end": b} for a, b, r in found]
            yield pa.RecordBatch.from_arrays([
                rows.column("id"), pa.array(np.diff(firsts)), pa.array(counts, pa.int64()),
                pa.array(first, pa.int64()), pa.array(last, pa.int64()), pa.array(base, pa.string()),
                pa.array(labels, pa.string()), pa.array(scores, pa.float64()),
                pa.array(spans, pa.list_(detection))],
                ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels",
                 "score", "detections"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        scan, f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels "
        "string, labels string, score double, detections array<struct<label:string, start:bigint, "
        "end:bigint>>").withColumnRenamed("id", id_column)
