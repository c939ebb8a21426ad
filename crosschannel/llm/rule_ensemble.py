"""Text quality by a few weighted rules over statistics of a text, learned from labelled examples.

Small boosted trees are fitted to the examples' statistics. Every path from a root to a node of
theirs is a rule, such as "over 2% symbols and under 40% distinct words". A logistic model with a
lasso penalty then weighs all rules at once and leaves most of them out. What remains is one Spark
column expression, so texts are measured and scored without leaving Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosschannel.llm.exact_copies import SPACES, without_spaces

#: Cuts tried for each statistic, trees, splits in a row, and how much each tree may correct.
CUTS, TREES, DEPTH, STEP = 32, 40, 3, 0.3
#: Penalties tried, as shares of the least one that leaves no rule.
PENALTIES = np.geomspace(0.5, 0.002, 10)


def statistics(text: Column) -> dict[str, Column]:
    """What rules can speak of, by name; all 0 for a text without words."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    solid = F.length(without_spaces(text))

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))

    def marks(pattern: str) -> Column:
        return share(F.regexp_count(text, F.lit(pattern)), solid)

    return {
        "words": F.coalesce(F.size(words), F.lit(0)).cast("double"),
        "word_length": share(solid, F.size(words)),
        "distinct_words": share(F.size(F.array_distinct(words)), F.size(words)),
        "repeated_lines": share(F.size(lines) - F.size(F.array_distinct(lines)), F.size(lines)),
        "words_a_line": share(F.size(words), F.size(lines)),
        "capitals": marks(r"\p{Lu}"),
        "digits": marks(r"\p{N}"),
        "symbols": marks(r"[#*$%&|<>{}\[\]=_~^@\\/+]"),
        "exclamations": marks(r"[!?]"),
        "sentence_ends": share(F.regexp_count(text, F.lit(r"[.!?](?=\s|$)")), F.size(words)),
    }


@dataclass(frozen=True)
class Rule:
    """Statistics that each lie above a low limit and at most at a high one."""

    limits: tuple[tuple[str, float, float], ...]

    def narrowed(self, name: str, low: float, high: float) -> Rule:
        known = {n: (a, b) for n, a, b in self.limits}
        a, b = known.get(name, (-np.inf, np.inf))
        known[name] = max(a, low), min(b, high)
        return Rule(tuple((n, *known[n]) for n in sorted(known)))

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return np.logical_and.reduce([(table[n] > a) & (table[n] <= b) for n, a, b in self.limits])

    def column(self) -> Column:
        every = F.lit(True)
        for name, low, high in self.limits:
            if low > -np.inf:
                every &= F.col(name) > low
            if high < np.inf:
                every &= F.col(name) <= high
        return every


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def tree_rules(table: dict[str, np.ndarray], labels: np.ndarray) -> list[Rule]:
    """The paths of trees that each correct those before."""
    names = list(table)
    cuts = [np.unique(np.quantile(table[n], np.linspace(0, 1, CUTS + 1)[1:-1])) for n in names]
    bins = [np.searchsorted(c, table[n]) for c, n in zip(cuts, names, strict=True)]
    rules: dict[Rule, None] = {}
    total = np.zeros(len(labels))

    def grow(rows: np.ndarray, rule: Rule, depth: int, slope: np.ndarray, curve: np.ndarray) -> None:
        if rule.limits:
            rules[rule] = None
        sums = slope[rows].sum(), curve[rows].sum()
        best = (1e-6, 0, 0)
        for i, cut in enumerate(cuts if depth < DEPTH else []):
            left = [np.cumsum(np.bincount(bins[i][rows], x[rows], len(cut) + 1))[:-1] for x in (slope, curve)]
            sizes = np.cumsum(np.bincount(bins[i][rows], minlength=len(cut) + 1))[:-1]
            gain = (left[0] ** 2 / (left[1] + 1) + (sums[0] - left[0]) ** 2 / (sums[1] - left[1] + 1)
                    - sums[0] ** 2 / (sums[1] + 1))
            gain[(sizes < 5) | (len(rows) - sizes < 5)] = 0
            if len(gain) and gain.max() > best[0]:
                best = float(gain.max()), i, int(gain.argmax())
        if best[0] <= 1e-6:
            total[rows] += STEP * sums[0] / (sums[1] + 1)
            return
        _, i, at = best
        low = bins[i][rows] <= at
        grow(rows[low], rule.narrowed(names[i], -np.inf, float(cuts[i][at])), depth + 1, slope, curve)
        grow(rows[~low], rule.narrowed(names[i], float(cuts[i][at]), np.inf), depth + 1, slope, curve)

    for _ in range(TREES):
        odds = _sigmoid(total)
        grow(np.arange(len(labels)), Rule(()), 0, labels - odds, odds * (1 - odds))
    return list(rules)


def lasso(held: np.ndarray, labels: np.ndarray, penalty: float,
          start: tuple[np.ndarray, float]) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic model whose weights' absolute sum is penalised, by
    accelerated proximal steps."""
    weights, offset = start
    ahead, ahead_offset, pace = weights, offset, 1.0
    length = 4 / (np.linalg.norm(held, 2) ** 2 / len(labels) + 1)
    for _ in range(400):
        slope = _sigmoid(held @ ahead + ahead_offset) - labels
        moved = ahead - length * (held.T @ slope) / len(labels)
        new = np.sign(moved) * np.maximum(np.abs(moved) - length * penalty, 0)
        new_offset = ahead_offset - length * slope.mean()
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / faster * (new - weights)
        ahead_offset = new_offset + (pace - 1) / faster * (new_offset - offset)
        change = np.abs(new - weights).max(initial=abs(new_offset - offset))
        weights, offset, pace = new, new_offset, faster
        if change < 1e-5:
            break
    return weights, float(offset)


@dataclass
class RuleModel:
    """Rules with their weights, and an offset: together the log-odds of label 1."""

    rules: list[tuple[Rule, float]]
    offset: float

    def score(self) -> Column:
        """The probability of label 1, of columns named as in `statistics`."""
        total = F.lit(self.offset)
        for rule, weight in self.rules:
            total += F.when(rule.column(), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fitted(table: dict[str, np.ndarray], labels: np.ndarray) -> RuleModel:
    """The rules that predict the labels (0 or 1). Every fourth row is kept back to choose the
    penalty. With labels of one kind only, or none, there are no rules."""
    ones = float(labels.sum())
    offset = float(np.log((ones + 1) / (len(labels) - ones + 1)))
    if ones in (0, len(labels)) or len(labels) < 20:
        return RuleModel([], offset)
    back = np.arange(len(labels)) % 4 == 3
    rules = tree_rules({n: x[~back] for n, x in table.items()}, labels[~back])
    if not rules:
        return RuleModel([], offset)
    held = np.stack([rule.holds(table) for rule in rules], axis=1).astype(float)
    _, first = np.unique(held, axis=1, return_index=True)  # rules that hold for the same rows
    rules, held = [rules[i] for i in np.sort(first)], held[:, np.sort(first)]
    most = np.abs(held[~back].T @ (labels[~back] - labels[~back].mean())).max() / (~back).sum()
    best, state = None, (np.zeros(len(rules)), offset)
    for share in PENALTIES:
        state = lasso(held[~back], labels[~back], share * most, state)
        odds = np.clip(_sigmoid(held[back] @ state[0] + state[1]), 1e-6, 1 - 1e-6)
        loss = -np.log(np.where(labels[back] == 1, odds, 1 - odds)).mean()
        if best is None or loss < best[0] - 1e-4:
            best = loss, *state
    _, weights, offset = best
    return RuleModel([(r, float(w)) for r, w in zip(rules, weights, strict=True) if w], offset)


def measured(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).alias("id"), *(
        c.alias(n) for n, c in statistics(F.col(text_column)).items()))


def train(docs: DataFrame, labels: DataFrame, learn_from: Column, *, label_column: str = "quality",
          id_column: str = "doc_id", text_column: str = "text", examples: int = 8000,
          seed: int = 7) -> RuleModel:
    """A model of the `labels` (0 or 1 by document id) for which `learn_from` holds; of at most
    `examples` such labels, chosen by a hash of their id."""
    chosen = labels.where(learn_from & F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("labelled_id"), F.col(label_column).cast("double").alias("label"),
        F.xxhash64(F.col(id_column), F.lit(seed)).alias("turn")).orderBy("turn", "label").limit(examples)
    known = docs.join(F.broadcast(chosen), docs[id_column] == chosen.labelled_id).select(
        F.struct("label", "turn").alias("example"), F.col(text_column).alias("text"))
    rows = measured(known, "example", "text").select("id.*", *statistics(F.lit(""))).orderBy(
        "turn", "label", "words", "word_length").toPandas()
    return fitted({n: rows[n].to_numpy() for n in statistics(F.lit(""))}, rows["label"].to_numpy())


def scored(docs: DataFrame, model: RuleModel, *, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """A row for each document: id and score, the probability of label 1.

    NULL and empty texts are scored by statistics of 0; repeated ids and rows each give a row;
    other columns are ignored; an empty table gives an empty result.
    """
    return measured(docs, id_column, text_column).select(
        F.col("id").alias(id_column), model.score().alias("score"))
