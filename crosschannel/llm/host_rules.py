"""Quality rules with a verdict on the host a document comes from, in Spark's own functions.

Each document is measured alone. How often a host's documents fail is then shrunk towards what
hosts fail at in general, by a beta prior fitted to all hosts, so that a host with few documents is
not judged by them alone. A host whose documents fail clearly more often than those of all other
hosts is a bad one, and its documents must meet stricter limits; a document without any such fault
is kept wherever it comes from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosschannel.llm.batches import durable
from crosschannel.llm.exact_copies import SPACES, without_spaces

SYMBOLS = "#*$%&|<>"
#: Words in a row that count as a repetition when they occur twice in a text.
WINDOW = 8


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _covered(hashes: Column) -> Column:
    """Words within windows whose hash occurs twice or more; `hashes` has them by first word."""
    numbered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(pairs: Column) -> Column:
        return F.filter(pairs, lambda p, k: (F.get(pairs, k - 1).h == p.h)
                        | F.coalesce(F.get(pairs, k + 1).h == p.h, F.lit(False)))

    places = F.sort_array(F.transform(_bound(numbered, repeated), lambda p: p.i))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(
        places, start,
        lambda done, i: F.struct((i + WINDOW).alias("end"),
                                 (done.words + WINDOW - F.greatest(done.end - i, F.lit(0))).alias("words")),
        lambda done: done.words)


def repeated_words(words: Column) -> Column:
    """Words of an array that lie in a window of WINDOW words found twice or more in it."""
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    windows = _bound(hashed, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))
    found = _bound(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered(h)))
    return F.when(F.size(words) > WINDOW, F.coalesce(found, F.lit(0))).otherwise(0)


def measured(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
             host_column: str = "source") -> DataFrame:
    """Each document's id, host, n_words, word_chars, n_symbols, n_lines (with a word),
    n_dup_lines (equal to an earlier one) and n_repeat_words."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    plain = text
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    parts = docs.select(
        F.col(id_column).alias("id"), F.col(host_column).alias("host"),
        F.when(trimmed == "", F.expr("array()").cast("array<string>")).otherwise(
            F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("lines"),
        F.length(without_spaces(text)).alias("word_chars"),
        (F.length(text) - F.length(plain)).alias("n_symbols"))
    counts = {
        "n_words": F.size("words"), "word_chars": F.col("word_chars"),
        "n_symbols": F.col("n_symbols"), "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_words(F.col("words"))}
    return parts.select("id", "host", *[c.cast("long").alias(n) for n, c in counts.items()])


def judged(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
           host_column: str = "source", worse: float = 1.5) -> DataFrame:
    """A row for each document: id, the measures, base_failed, host_rate, bad_host and kept.

    base_failed: fewer than 20 words, or over 30% of them repeated. host_rate: the host's shrunk
    rate of such failures; a bad host's is over `worse` times the rate among the documents of all
    other hosts. In bad hosts a document also goes for fewer than 40 words, over 15% repeated words,
    over 5% symbols or over 20% repeated lines. NULL texts are
    empty and fail; documents without a host form a host of their own; repeated ids and rows are
    judged as often as they occur; an empty table gives an empty result.
    """
    rows = durable(measured(docs, id_column=id_column, text_column=text_column,
                            host_column=host_column).withColumn(
        "base_failed", (F.col("n_words") < 20)
        | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))))
    hosts = rows.groupBy("host").agg(F.count("*").alias("n"), F.sum(
        F.col("base_failed").cast("int")).alias("failed"))
    mean, variance, every, failures = hosts.agg(
        F.avg(F.col("failed") / F.col("n")), F.var_pop(F.col("failed") / F.col("n")),
        F.sum("n"), F.sum("failed")).first()
    # Beta prior by moments; hosts that are all alike, or a single one, get a prior of 100 documents.
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    strength = min(max(mean * (1 - mean) / variance - 1, 1.0), 100.0) if variance else 100.0
    rate = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    others = ((failures or 0) - F.col("failed") + 1) / ((every or 0) - F.col("n") + 2)
    rates = hosts.select(F.col("host").alias("of_host"), rate.alias("host_rate"),
                         (rate > worse * others).alias("bad_host"))
    strict = ((F.col("n_words") < 40) | (100 * F.col("n_repeat_words") > 15 * F.col("n_words"))
              | (20 * F.col("n_symbols") > F.col("word_chars"))
              | (5 * F.col("n_dup_lines") > F.col("n_lines")))
    return rows.join(rates, F.col("host").eqNullSafe(F.col("of_host"))).select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "host_rate", "bad_host",
        (~F.col("base_failed") & ~(F.col("bad_host") & strict)).alias("kept"))
