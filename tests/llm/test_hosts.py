"""Verdicts on hosts against a plain version, on made-up texts."""

from __future__ import annotations

import random
from statistics import fmean, pvariance

from crosschannel.llm import host_rules


def made_texts():
    """Three good hosts, one whose texts are mostly too short, one with a single text and no host."""
    rng = random.Random(1)
    rows = []
    for host, n, bad in [("a", 60, 0.05), ("b", 60, 0.05), ("c", 40, 0.0), ("worst", 50, 0.7), ("one", 1, 0.0), (None, 9, 0.1)]:
        for _ in range(n):
            size = rng.randint(1, 15) if rng.random() < bad else rng.choice((25, 35, 80))
            words = [f"w{rng.randint(0, 10**6)}" for _ in range(size)]
            rows.append((len(rows), " ".join(words) + rng.choice(("", " ###### ######", "\nsame line\nsame line\nsame line")), host))
    return rows


def test_host_verdicts_equal_a_plain_version(spark):
    docs = spark.createDataFrame(made_texts(), "doc_id long, text string, source string")
    rows = {r.doc_id: r for r in host_rules.judged(docs).collect()}
    hosts: dict = {}
    for i, _, host in made_texts():
        hosts.setdefault(host, []).append(rows[i].base_failed)
    rates = [fmean(x) for x in hosts.values()]
    mean, spread = fmean(rates), pvariance(rates)
    strength = min(max(mean * (1 - mean) / spread - 1, 1), 100)
    everyone = [x for own in hosts.values() for x in own]
    bad = {}
    for host, own in hosts.items():
        rate = (sum(own) + mean * strength) / (len(own) + strength)
        others = (sum(everyone) - sum(own) + 1) / (len(everyone) - len(own) + 2)
        bad[host] = rate > 1.5 * others
    assert bad["worst"] and not bad["a"] and not bad["c"]
    lost = set()
    for i, text, host in made_texts():
        r = rows[i]
        lines = [x for x in text.split("\n") if x.strip()]
        strict = (r.n_words < 40 or r.n_repeat_words > 0.15 * r.n_words or r.n_symbols > 0.05 * r.word_chars
                  or len(lines) - len(set(lines)) > 0.2 * len(lines))
        assert r.bad_host == bad[host]
        assert r.kept == (not r.base_failed and not (bad[host] and strict)), i
        if not r.kept and not r.base_failed:
            lost.add(host)
    # The bad host loses texts of a kind that good hosts keep.
    assert "worst" in lost and "a" not in lost


def test_hosts_that_are_all_alike_are_good(spark):
    docs = spark.createDataFrame([(i, "one two three " * 7, f"h{i % 3}") for i in range(9)],
                                 "doc_id long, text string, source string")
    assert not any(r.bad_host for r in host_rules.judged(docs).collect())
