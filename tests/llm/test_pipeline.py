"""The whole way from raw documents to packed sequences, and the queries' own columns."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crosschannel.llm import language, mixing, queries, token_counts

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, lang_pred string, "
          "row long, key string, spans string, dropped_id long")
KINDS = {"aa": "the of and ing tion".split(), "bb": "der und ich schen ung".split()}


def made_rows():
    """Made-up documents in two languages: copies, near copies, a long one, NULLs, a text without a
    letter, and ids that two rows share."""
    rng = random.Random(8)

    def prose(kind, n):
        return " ".join("".join(rng.choices(KINDS[kind], k=2)) + str(rng.randint(0, 9)) for _ in range(n))

    rows = [(i, prose(k, rng.randint(20, 120)), k) for i, k in enumerate(["aa", "bb"] * 40)]
    rows += [(100 + i, t + " \n", k) for i, t, k in rows[:8]]
    rows += [(200 + i, t + " more", k) for i, t, k in rows[10:18]]
    rows += [(300, prose("aa", 70_000), None), (301, None, "aa"), (302, "", None), (303, "12 – 34", None),
             (5, prose("bb", 60), "bb"), (5, prose("aa", 60), None), (None, prose("aa", 30), None)]
    return [(i, t, k, f"s{n % 3}" if n % 7 else None, len(t or ""), "clash", 1, "clash", "clash", 1)
            for n, (i, t, k) in enumerate(rows)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(made_rows(), SCHEMA).repartition(4).write.parquet(f"{path}/documents.parquet")
    return path


def test_each_stage_works_on_what_the_last_one_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        if name == "packing":
            break
        out = stage(spark, docs, folder)
        assert out.schema.names == docs.schema.names, name
        docs = spark.createDataFrame(out.collect(), docs.schema).repartition(3)
        kept[name] = docs.collect()
    ids = {name: Counter(r.doc_id for r in rows) for name, rows in kept.items()}
    told = ids["language identification"]
    assert not {301, 302, 303} & set(told) and told[5] == 3 and {*range(80), 300} <= set(told)
    assert all(r.lang in KINDS and r.lang_pred == "clash" for r in kept["language identification"])
    copies = ids["exact copies"]
    assert all(copies[i] + copies[100 + i] == 1 for i in range(8) if i != 5)
    assert not {200 + i for i in range(10, 18)} & set(ids["near copies"])
    # No text takes words of another, also where rows share an id.
    words = {}
    for r in kept["near copies"]:
        words.setdefault(r.doc_id, []).append(set(r.text.split()))
    assert all(any(set(r.text.split()) <= own for own in words[r.doc_id]) for r in kept["source mixture"])
    assert all(r.n_chars == len(r.text) for r in kept["source mixture"])


def test_the_pipeline_fills_sequences_without_gaps(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert ends and max(ends.values()) <= 2048


def test_documents_stay_where_no_language_is_labelled(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, docs, folder).count() == docs.count()


def test_an_empty_table_goes_through(spark, folder, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_counts_flag_texts_over_the_limit(spark, folder):
    rows = {r.doc_id: r for r in queries.document_token_counts(spark, folder).collect()}
    assert rows[300].over_limit and not rows[301].over_limit and rows[301].n_tokens == 0
    assert all(r.over_limit == (r.n_tokens > 2048) for r in rows.values())


@pytest.mark.parametrize("text", [" ", "　", "<|endoftext|>", "<|endoftext|><|endoftext|>", " "])
def test_a_lone_word_without_ordinary_tokens_counts_as_in_the_library(spark, folder, text):
    from tokenizers import Tokenizer
    path = queries.tokenizer("word_bpe_49k.json")
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    want = len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
    assert token_counts.token_counts(docs, path).first().n_tokens == want


def test_a_language_with_few_texts_is_learned(spark):
    """Made-up texts, one in 2000 in the second language."""
    rng = random.Random(2)
    rows = [(i, " ".join("".join(rng.choices(KINDS["bb" if i % 2000 == 7 else "aa"], k=2)) for _ in range(40)),
             "bb" if i % 2000 == 7 else "aa") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.train(docs, F.col("doc_id") != 7, sample_rows=400, steps=200)
    found = {r.doc_id: r.lang_pred for r in language.identified(docs.where("doc_id < 40"), network).collect()}
    assert found[7] == "bb" and Counter(found.values())["aa"] >= 38


def test_drawn_blocks_are_joined_by_a_shuffle_and_found_once(spark, folder, capsys):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    _, words = mixing.mixed_words(docs)
    capsys.readouterr()
    words.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1
    assert re.search(r"SortMergeJoin \[source_no#\d+, block#", plan)


def test_repeated_rows_are_mixed_with_their_own_words(spark):
    """Made-up rows that all share one id."""
    rows = [(1, " ".join(f"{c}{i}" for i in range(50)), "s") for c in "abcdefgh"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for r in mixing.mixed_documents(docs, block_words=7, shards=3).collect():
        assert len({w[0] for w in r.text.split()}) == 1
