"""Each corpus operator against a plain version, a library or held-out labels, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosschannel.llm import (
    components, exact_copies, host_rules, language, license_scan, mixing, packing,
    repeated_passages, shingle_join, token_counts, toxicity,
)

SCHEMA = "doc_id long, text string, source string, lang string, id string, document int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def vocabulary_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/{name}"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, near copies, repeats, odd characters, an empty and a NULL one."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé'.") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 250))) for _ in range(60)]
    for text in texts[:12]:
        parts = text.split(" ")
        parts[len(parts) // 2] = "changed"
        texts += [text, "  " + text.replace(" ", "\n", 2), " ".join(parts), text[:150] + " " + texts[20]]
    texts += [None, "", " \t\n", "x", "a" * 700, "ab " * 400, "A a A a", "<|endoftext|> it's",
              "日本語 テキスト", "it's\x1c 12345 \x85 ΑΣ", "Licensed under CC-BY. All rights reserved"]
    return [(i, text, None if i % 17 == 0 else f"s{i % 3}", None, "clash", 1)
            for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


def test_token_counts_equal_the_library(docs, rows, empty):
    from tokenizers import Tokenizer
    path = vocabulary_file("word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    want = {i: (len((t or "").encode()), len(known.encode(t or "", add_special_tokens=False).ids))
            for i, t, *_ in rows}
    assert by_id(token_counts.token_counts(docs, path), "n_bytes", "n_tokens") == want
    assert token_counts.token_counts(empty, path).count() == 0


def test_packing_is_gapless_and_holds_every_token(docs, rows, empty):
    import zlib

    from tokenizers import Tokenizer
    path, capacity = vocabulary_file("byte_bpe_50k.json"), 128
    known = Tokenizer.from_file(path)
    ids = {i: [*known.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in rows}
    out = packing.packed(docs, path, capacity=capacity).collect()
    for r in out:
        own = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert len(own) == r.length <= capacity and zlib.crc32(own.tobytes()) == r.ids_crc32
        assert r.piece == 0 or r.length == capacity
    assert Counter({i: len(x) for i, x in ids.items()}) == sum(
        (Counter({r.doc_id: r.length}) for r in out), Counter())
    places = {}
    for r in sorted(out, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= capacity
    assert len(places) <= 1.03 * sum(places.values()) / capacity + 1
    assert packing.packed(empty, path).count() == 0


def test_mixed_white_space_is_encoded_as_by_the_library():
    """Made-up texts with runs of spaces and other white space, as pages often hold them."""
    from tokenizers import Tokenizer
    path = vocabulary_file("byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    rng = random.Random(9)
    texts = ["a \u00a0 \u00a0 b", "a\n \n b", *(
        "".join(rng.choices(["a", "é1", "!", " ", " ", "\u00a0", "\n", "\t", "\u3000"], k=12))
        for _ in range(500))]
    want = [np.array(known.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert packing.ChunkEncoder(path).encode(texts) == want


def test_mix_meets_its_targets(docs, rows, empty):
    mixed = mixing.taken_sizes(docs, block_words=8, shards=4).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    assert {r.id: r["size"] for r in mixed} == sizes
    source = {i: s for i, _, s, *_ in rows}
    taken, target = Counter(), {}
    for r in mixed:
        assert r.taken <= 2 * r["size"]
        taken[source[r.id]] += r.taken
        target[source[r.id]] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for s, wanted in target.items():
        assert abs(taken[s] - wanted) <= max(16, 0.02 * wanted)
    again = mixing.taken_sizes(docs, block_words=8, shards=4).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, mixed))
    texts = mixing.mixed_documents(docs, block_words=8, shards=4)
    assert texts.columns == docs.columns
    counts = Counter()
    for r in texts.collect():
        counts[r.doc_id] += len(WORD.findall(r.text))
    assert counts == Counter({r.id: r.taken for r in mixed if r.taken})
    assert mixing.taken_sizes(empty).count() == mixing.mixed_documents(empty).count() == 0


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 100, 1025):
        index = np.arange(size)
        out = mixing.permuted(index, np.full(size, size), np.full(size, 9, np.uint64))
        assert sorted(out) == list(range(size))


def test_languages_are_told_apart_on_held_out_texts(spark, empty):
    rng = random.Random(3)
    kinds = {"aa": "the of and ing tion".split(), "bb": "der und ich schen ung".split()}
    made = [(i, " ".join("".join(rng.choices(kinds[k], k=2)) for _ in range(rng.randint(4, 200))),
             None, k, "clash", 1) for i, k in enumerate(["aa", "bb"] * 150)]
    made += [(1000, None, None, None, "", 1), (1001, "12 34 !", None, "aa", "", 1),
             (1002, "😀 — “12” €", None, None, "", 1), (1003, "é", None, None, "", 1)]
    table = spark.createDataFrame(made, SCHEMA)
    network = language.train(table, F.col("doc_id") % 3 != 1, steps=150)
    found = by_id(language.identified(table, network), "lang_pred", "score")
    right = [found[i][0] == k for i, _, _, k, *_ in made[:300] if i % 3 == 1]
    assert np.mean(right) > 0.95
    assert found[1000] == found[1001] == found[1002] == ("und", 0.0) != found[1003]
    assert all(0 <= score <= 1 for _, score in found.values())
    assert language.train(empty, F.lit(True)) is None
    assert language.identified(table, None).where("lang_pred != 'und'").count() == 0


@pytest.mark.parametrize("every", [True, False])
def test_exact_copies(docs, rows, empty, every):
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    want = {}
    for bare, members in groups.items():
        keep = min(members)[1]
        digest = hashlib.sha256(bare.encode()).hexdigest()
        want |= {i: (keep, len(members), i == keep, digest) for _, i in members}
    got = by_id(exact_copies.copy_groups(docs, every_digest=every), "keep_id", "group_size", "kept",
                "text_sha256")
    if not every:  # a text that surely has no copy may go without its hash
        assert any(g[3] is None for g in got.values())
        got = {i: (*g[:3], g[3] or (want[i][3] if g[1] == 1 else None)) for i, g in got.items()}
    assert got == want
    assert exact_copies.without_copies(docs).count() == len(groups)
    assert exact_copies.copy_groups(empty).count() == 0


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80), (1, 60)])
def test_near_copies_equal_all_pairs(docs, rows, empty, width, percent):
    sets = {}
    for i, t, *_ in rows:
        words = WORD.findall(lower(t))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} - {()}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    got = by_id(shingle_join.similar_documents(docs, width=width, percent=percent), "n_shingles",
                "component_id")
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert shingle_join.similar_documents(empty).count() == 0


def test_long_near_copies_equal_all_pairs(spark):
    """Made-up texts long enough for finer sketches, each with changed words, up to many of them."""
    rng = random.Random(8)
    texts = {}
    for base in range(3):
        words = [str(rng.randrange(5000)) for _ in range(700 + 500 * base)]
        for copy, changes in enumerate((0, 3, 20, 34, 45, 60, 200)):
            changed, at = list(words), rng.sample(range(len(words)), changes)
            for k in at:
                changed[k] = "changed"
            texts[10 * base + copy] = changed + words[:100 * copy]
    sets = {i: {tuple(w[k:k + 4]) for k in range(len(w) - 3)} for i, w in texts.items()}
    links = [(a, b) for a in sets for b in sets
             if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = {i: i for i in sets}
    for a, b in links:
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = {i: new if r == old else r for i, r in root.items()}
    assert 3 < len(set(root.values())) < len(sets)
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    got = by_id(shingle_join.similar_documents(table, width=4, percent=80), "component_id")
    assert got == {i: (r,) for i, r in root.items()}


def test_components_of_a_chain(spark):
    links = spark.range(1, 40).selectExpr("id as a", "id - 1 as b")
    assert {(r.node, r.root) for r in components.components(links).collect()} == {
        (i, 0) for i in range(1, 40)}


def test_quality_measures(docs, rows, empty):
    want = {}
    for i, t, *_ in rows:
        words, t = WORD.findall(t or ""), t or ""
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        inside = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)),
                   len(lines) - len(set(lines)), len(inside), failed)
    judged = host_rules.judged(docs)
    assert by_id(judged, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 "base_failed") == want
    assert judged.where("base_failed and kept").count() == 0
    assert host_rules.judged(empty).count() == 0


def test_toxicity_of_held_out_texts(spark, empty):
    """The insult is a word made up for the test."""
    rng = random.Random(4)
    made, labels = [], []
    for i in range(400):
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(rng.randint(5, 60))]
        if toxic := i % 5 == 0:
            words[rng.randrange(5)] = rng.choice(["Zurgle", "zurgler!"])
        made.append((i, " ".join(words), None, None, "clash", 1))
        labels.append((i, int(toxic)))
    made += [(1000, None, None, None, "", 1), (1001, "", None, None, "", 1)]
    truth = spark.createDataFrame(labels, "doc_id long, toxic int")
    table = spark.createDataFrame(made, SCHEMA)
    got = by_id(toxicity.scored(table, truth, F.col("doc_id") % 4 != 2), "score")
    assert [i for i, t in labels if i % 4 == 2 and (got[i][0] >= 0.3) != bool(t)] == []
    assert got[1000] == got[1001] and 0 <= got[1000][0] < 0.3
    assert by_id(toxicity.scored(table, truth.limit(0), F.lit(True)), "score")[0] == (0.0,)
    assert toxicity.scored(empty, truth, F.lit(True)).count() == 0


def test_each_of_many_rare_insults_counts(spark):
    """The insults are a hundred words made up for the test, each in eight of 8000 examples."""
    rng = random.Random(2)
    insults = [f"{a}{b}zurg" for a in "qwxyzkvjpm" for b in "qwxyzkvjpm"]
    made = [(i, " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(8))
             + (" " + insults[i // 10 % 100] if i % 10 == 0 else "")) for i in range(8000)]
    truth = spark.createDataFrame([(i, int(i % 10 == 0)) for i, _ in made], "doc_id long, toxic int")
    made += [(10_000 + i, f"some {word} text") for i, word in enumerate(insults)]
    table = spark.createDataFrame([*made, (20_000, "some text")], "doc_id long, text string")
    got = by_id(toxicity.scored(table, truth, F.lit(True)), "score")
    assert min(got[10_000 + i][0] for i in range(100)) >= 0.3 > got[20_000][0]


def test_nearest_examples_equal_brute_force():
    rng = np.random.default_rng(1)
    examples = []
    for i in range(700):
        terms = np.sort(rng.choice(30, rng.integers(1, 5), replace=False))
        examples.append((i, int(i % 3 == 0), terms.tolist(), rng.integers(1, 4, len(terms)).tolist()))
    index = toxicity.ExampleIndex(np.linspace(1, 3, 30), examples)
    dense = np.zeros((30, len(index.ids)))
    place = {i: p for p, i in enumerate(index.ids[:len(examples)].tolist())}
    for i, _, terms, counts in examples:
        dense[terms, place[i]] = index.weigh(np.array(terms), np.array(counts, float))
    for _, _, terms, counts in examples[:50]:
        terms, counts = np.array(terms), np.array(counts, float)
        every = index.weigh(terms, counts) @ dense[terms]
        least = max(np.sort(every)[-toxicity.NEIGHBOURS], 1e-6)
        places, near = index.nearest(terms, counts)
        assert set(np.flatnonzero(every >= least + 1e-5)) <= set(places)
        assert (near >= least - 1e-5).all() and len(near) >= min(32, np.count_nonzero(every > 1e-5))


@pytest.mark.parametrize("length", [48, 100, 1000])
def test_repeated_passages_equal_a_window_scan(docs, rows, empty, length):
    seen, want = set(), {}
    for i, t, *_ in rows:
        raw = (t or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - length + 1):
            window = raw[k:k + length]
            gone[k:k + length] |= window in seen
            seen.add(window)
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        spans = int(np.count_nonzero(np.diff(np.append(False, gone).astype(int)) == 1))
        want[i] = (len(raw), int(gone.sum()), spans, kept, hashlib.sha256(kept).hexdigest())
    got = repeated_passages.without_repeats(docs, length=length)
    assert by_id(got, "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256") == want
    assert sum(x[1] for x in want.values()) > 1000
    assert repeated_passages.without_repeats(empty).count() == 0
    with pytest.raises(ValueError):
        repeated_passages.without_repeats(docs, length=1100)


def test_detections_inside_a_stronger_one_go():
    rng = random.Random(6)
    for _ in range(200):
        found = []
        for _ in range(rng.randint(0, 12)):
            start = rng.randrange(20)
            found.append((start, start + rng.randint(1, 9),
                          license_scan.Rule("made-up", rng.randrange(3), "", re.compile(b""))))
        kept = []
        for f in sorted(found, key=lambda f: (-f[2].priority, f[0] - f[1], f[0])):
            if not any(a <= f[0] and f[1] <= b for a, b, _ in kept):
                kept.append(f)
        assert license_scan.resolved(found) == sorted(kept, key=lambda f: f[:2])


@pytest.mark.parametrize("text, label", [
    ("see https://creativecommons.org/licenses/by-sa/4.0/", "cc-by-sa"),
    ("http://creativecommons.org/licenses/by-nc-nd/3.0/de/", "cc-by-nc-nd"),
    ("https://creativecommons.org/licenses/by/4.0/legalcode", "cc-by"),
    ("https://creativecommons.org/publicdomain/zero/1.0/", "cc0-1.0"),
    ("http://www.apache.org/licenses/LICENSE-2.0", "apache-2.0"),
    ("https://www.gnu.org/licenses/old-licenses/gpl-2.0.html", "gpl-2.0"),
    ("https://opensource.org/licenses/MIT", "mit"),
    ("Text: CC BY-SA 4.0", "cc-by,cc-by-sa"),
    ("Photo (CC-BY-NC-SA)", "cc-by,cc-by-nc-sa"),
    ("LGPLv2.1", "lgpl-2.1"),
    ("Altered source versions must be plainly marked as such", "zlib"),
    ("Tous droits réservés", "reserved"),
])
def test_links_abbreviations_and_licence_texts(text, label):
    scanner, raw = license_scan.Scanner(license_scan.default_rules()), lower(text).encode()
    gates = scanner.gates(raw, np.array([0, len(raw)])).get(0, set())
    places, found = scanner.scan(raw, gates)
    assert ",".join(sorted({x for _, x in places} | {rule.label for *_, rule in found})) == label


def test_license_notices(spark, docs, rows, empty):
    texts = ["This work is CC-BY, cc  by! cc buy", "GNU General Public License, version 3",
             "Licensed under the Apache License, Version 2.0", "all rights reserve", None, "accby",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
             "software", "SPDX-License-Identifier: MPL-2.0"]
    table = spark.createDataFrame([(i, t, None, None, "", 1) for i, t in enumerate(texts)], SCHEMA)
    got = by_id(license_scan.scanned(table), "n_words", "n_base", "first_word", "last_word",
                "base_labels", "labels")
    assert got[0] == (9, 2, 3, 5, "cc-by", "cc-by")
    assert got[1][1:] == (1, 1, 1, "gpl", "gpl,gpl-3.0")
    assert [got[i][5] for i in range(2, 8)] == ["apache-2.0", "", "", "", "mit", "mpl-2.0"]
    assert got[4] == (0, 0, None, None, "", "")
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    assert by_id(license_scan.scanned(docs), "n_words") == {
        i: (len(word.findall(lower(t))),) for i, t, *_ in rows}
    assert len(license_scan.default_rules()) > 200
    assert license_scan.scanned(empty).count() == 0
