"""Periodic runs and ranked search against plain versions, quality rules against held-out labels."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosschannel.llm import batches, periodic_runs, ranked_search, rule_ensemble

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD_TEXTS = [None, "", " \t\n", "x", "a" * 700, "ab " * 4000, "ab cd " * 12, "  　", "Ünï CODE 12"]


def plain_runs(words):
    """All runs (start, length, period), by looking at every period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                length = at - start + period
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = at + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def repeating():
    """Made-up texts in which stretches of all lengths repeat, next to each other and nested."""
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for _ in range(150):
        words = []
        while len(words) < rng.choice((30, 200, 900)):
            part = rng.choices("abcd" if rng.random() < 0.5 else "abcdefghijklmnop", k=rng.randint(1, 40))
            words += part * rng.choice((1, 1, 2, 3, 4, 30 // len(part) + 1))
        texts.append(rng.choice((" ", "\n", " \t")).join(words))
    inner = list("abc") * 9 + ["x"]
    return [*texts, " ".join(inner * 4), " ".join(list("ab" * 11) + list("bababababababa"))]


def test_runs_equal_a_search_of_every_period(spark, repeating):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(repeating)], "doc_id long, text string, runs int")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed, r.n_words)
           for r in periodic_runs.periodic_runs(docs.repartition(3)).collect()}
    for i, text in enumerate(repeating):
        words = WORD.findall(text or "")
        want = plain_runs(words)
        assert got[i] == (want, collapsed(words, want), len(words)), i
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_a_run_longer_than_a_slice_of_texts_is_whole(spark):
    words = batches.SLICE_BYTES // 4
    docs = spark.createDataFrame([(1, "start " + "abc def " * words)], "doc_id long, text string")
    row = periodic_runs.periodic_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(1, 2 * words, 2)] and row.collapsed == "start abc def"


def plain_ranking(docs, items, k):
    terms = {i: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t in docs}
    n_docs, total = sum(map(bool, terms.values())), sum(map(len, terms.values()))
    df = Counter(t for own in terms.values() for t in set(own))
    counts = {i: Counter(own) for i, own in terms.items()}
    rows = []
    for item, text in items:
        scores = []
        asked = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        for i, own in counts.items():
            m = 25 + 75 * len(terms[i]) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in asked if own[t])
            scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(rows)


@pytest.mark.parametrize("segment", [1 << 24, 2000])
def test_ranked_documents_equal_scores_of_all(spark, monkeypatch, segment):
    """Made-up texts over few words, so that scores tie, with copies and words that all texts have."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdé9", k=rng.randint(1, 4))) for _ in range(120)]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [", ".join(rng.choices(words, weights, k=rng.randint(1, 60))) for _ in range(250)]
    docs = list(enumerate([*texts, *texts[:30], *ODD_TEXTS], 5))
    items = [(f"i{i}", " ".join(rng.choices(words, k=rng.randint(1, 25))).upper()) for i in range(40)]
    items += [("none", None), ("empty", ""), ("strange", "never seen"), ("same", docs[3][1])]
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 1500)
    table = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, rank string")
    asked = spark.createDataFrame(items, "item_id string, text string")
    if segment == 2000:  # tasks read the module's own value, so a small segment is tried here
        queries = ranked_search.Queries.of([t for _, t in items])
        data = np.frombuffer(" ".join(texts[:50]).encode(), np.uint8)
        assert len(queries.postings(data, np.array([0, len(data)]))[3]) == 1
        table = table.repartition(7)
    got = ranked_search.best_documents(table, asked, k=10)
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, items, 10)
    assert ranked_search.best_documents(table.limit(0), asked).count() == 0
    assert ranked_search.best_documents(table, asked.limit(0)).count() == 0


def test_later_segments_keep_to_the_bar_and_stay_exact():
    rng = np.random.default_rng(5)
    docs, terms, shares = rng.integers(0, 300, 4000), rng.integers(0, 12, 4000), rng.integers(0, 50, 4000)
    keys, first = np.unique(docs * 12 + terms, return_index=True)
    docs, terms, shares = keys // 12, keys % 12, shares[first]
    ids = rng.permutation(300)
    segment = ranked_search.Segment(ids, docs, terms, shares, 12)
    asked, repeats = np.array([3, 7, 1, 10]), np.array([2, 1, 1, 3])
    every = np.zeros(300, int)
    for term, times in zip(asked, repeats, strict=True):
        np.add.at(every, docs[terms == term], times * shares[terms == term])
    for bar in (0, int(np.sort(every)[-4])):
        got = dict(zip(*map(np.ndarray.tolist, segment.best(asked, repeats, 10, bar)), strict=True))
        wanted = {int(i): int(s) for i, s in zip(ids, every, strict=True)
                  if s >= max(bar, int(np.sort(every)[-10]), 1)}
        assert wanted.items() <= got.items() and all(every[list(ids).index(i)] == s for i, s in got.items())


def quality_texts(rng, n):
    """Made-up prose, of which some is shouted, full of symbols or one word over and over."""
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 90))]
        kind = i // 3 % 6
        text = {0: " ".join(w + "###" for w in words), 1: " ".join(words).upper() + "!!",
                2: " ".join(words[:2] * 40)}.get(kind, " ".join(words) + ".")
        rows.append((i, text, int(kind > 2)))
    return rows


def test_rules_tell_held_out_texts_apart(spark):
    rows = quality_texts(random.Random(6), 900)
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows], "doc_id long, text string, words string")
    labels = spark.createDataFrame([(i, q, 0.5) for i, _, q in rows] + [(9999, 1, 0.5), (5, None, 0.5)],
                                   "doc_id long, quality int, label double")
    model = rule_ensemble.train(docs, labels, F.col("doc_id") % 3 != 0)
    assert 0 < len(model.rules) < 40
    want = {i: q for i, _, q in rows}
    got = {r.doc_id: r.score for r in rule_ensemble.scored(docs, model).collect()}
    assert len(got) == len(rows)
    assert np.mean([(got[i] >= 0.5) == want[i] for i in got if i % 3 == 0]) > 0.98


def test_rule_columns_say_what_the_rules_say(spark):
    texts = [*ODD_TEXTS, *(t for _, t, _ in quality_texts(random.Random(7), 40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    table = rule_ensemble.measured(docs, "doc_id", "text").toPandas()
    columns = {n: table[n].to_numpy() for n in rule_ensemble.statistics(F.lit(""))}
    rules = [rule_ensemble.Rule((("capitals", -np.inf, 0.2), ("words", 3.0, 50.0))),
             rule_ensemble.Rule((("distinct_words", 0.5, np.inf),))]
    model = rule_ensemble.RuleModel([(rules[0], 1.5), (rules[1], -2.0)], 0.25)
    odds = 0.25 + 1.5 * rules[0].holds(columns) - 2.0 * rules[1].holds(columns)
    got = {r.doc_id: r.score for r in rule_ensemble.scored(docs, model).collect()}
    for i, x in zip(table["id"], odds, strict=True):
        assert got[i] == pytest.approx(1 / (1 + math.exp(-x)))
    assert not table.isna().any().any()


@pytest.mark.parametrize("labels", [[], [(1, 1)] * 30, [(1, 1), (2, 0)]])
def test_few_or_equal_labels_give_one_score(spark, labels):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (2, "c")], "doc_id long, text string")
    table = spark.createDataFrame(labels, "doc_id long, quality int")
    model = rule_ensemble.train(docs, table, F.lit(True))
    scores = [r.score for r in rule_ensemble.scored(docs, model).collect()]
    assert len(scores) == 3 and len(set(scores)) == 1 and 0 < scores[0] < 1
    assert rule_ensemble.scored(docs.limit(0), model).count() == 0
