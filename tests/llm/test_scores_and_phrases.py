"""Toxicity scores against votes of all examples, and phrase places against a search of every word."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosschannel.llm import license_scan, toxicity

LETTERS = re.compile(rb"[A-Za-z\x80-\xff]+")


def terms_of(text, vocabulary):
    """How often each term occurs: words, the beginnings of longer words, and any word as a length."""
    counts: Counter = Counter()
    words = LETTERS.findall((text or "").encode())
    for word in words:
        word = word.lower()
        counts.update({word, *(word[:n] for n in toxicity.STEMS if len(word) > n)} & vocabulary)
    return counts | Counter({"length": len(words)} if counts else {})


def test_scores_equal_votes_of_all_examples(spark):
    """Made-up texts; some hold one of a few words that only the texts labelled 1 have."""
    rng = random.Random(7)
    common = ["".join(rng.choices("abcdefg", k=rng.randint(2, 9))) for _ in range(150)]
    rude = ["zzword", "zzwordish", "yyé", "xxlonger"]
    rows = []
    for i in range(400):
        words = rng.choices(common, k=rng.randint(1, 50))
        if i % 5 == 0:
            words += rng.choices(rude, k=rng.randint(1, 3))
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    rows += [(400, None, 0), (401, "", 0), (402, "zzword ZZWORD qq", 1)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    learn = F.col("doc_id") % 4 != 1
    got = {r.doc_id: r.score for r in toxicity.scored(docs, labels, learn).collect()}

    known = [r for r in rows if r[0] % 4 != 1]
    vocabulary = set(toxicity.vocabulary(spark.createDataFrame(known, "id long, text string, label int")))
    assert {b"zzword", b"xxlo"} <= vocabulary
    counts = {i: terms_of(t, vocabulary) for i, t, _ in rows}
    df = Counter(t for c in counts.values() for t in c)
    weights = {}
    for i, own in counts.items():
        weigh = {t: (1 + math.log(n)) * (toxicity.LENGTH if t == "length" else math.log((1 + len(rows)) / (1 + df[t])) + 1e-3)
                 for t, n in own.items()}
        norm = math.sqrt(sum(w * w for w in weigh.values()))
        weights[i] = {t: w / norm for t, w in weigh.items()}
    rate = np.mean([y for *_, y in known])
    silent = [y for i, _, y in known if not counts[i]]
    for i, _, _ in rows:
        near = sorted(((sum(w * weights[j].get(t, 0) for t, w in weights[i].items()), y) for j, _, y in known),
                      reverse=True)
        if not counts[i]:
            want = (sum(silent) + rate) / (len(silent) + 1)
        else:
            least = max(near[toxicity.NEIGHBOURS - 1][0], 2e-6)
            votes = [(s, y) for s, y in near if s >= least - 1e-6]
            want = (sum(s * y for s, y in votes) + rate) / (sum(s for s, _ in votes) + 1)
        assert got[i] == pytest.approx(want, abs=1e-4), i


def test_phrase_places_equal_a_search_of_every_word(spark):
    rng = random.Random(8)
    pool = ["CC", "by", "cc", "By", "general", "public", "License", "all", "rights", "reserved", "é", "x1", "licensed"]
    texts = ["".join(rng.choice(pool) + rng.choice([" ", "-", " \n", ". ", "2 "]) for _ in range(rng.randint(0, 40)))
             for _ in range(400)]
    docs = spark.createDataFrame([*enumerate([*texts, None])], "doc_id long, text string")
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for r in license_scan.scanned(docs).collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), [*texts, None][r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + phrase.count(" ") + 1] == phrase.split(" ")]
        at = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(places), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(r.labels.split(",")) | {""}
