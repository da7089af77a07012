"""Quality scores from a sparse ensemble of rules over text statistics.

Shallow trees are grown on statistics of labelled texts. Every path from a root to a node is
a rule, a conjunction of comparisons. A logistic model with an L1 penalty over all rules
keeps the few that carry weight, and these are compiled into one Spark column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finguard.llm.common import bounded_sample, held_out
from finguard.llm.shingles import ByteHashes, groups

#: Labelled documents of each label, at most about this many, that the rules are learned from.
SAMPLE_PER_LABEL = 5000
TREES = 24
DEPTH = 3
THRESHOLD = 0.7

Rule = tuple[tuple[int, bool, float], ...]


MEASURES = ("words", "word_length", "distinct_words", "richness", "distinct_lines", "line_words", "capitals", "marks", "bars")
_ALPHANUMERIC = np.array([chr(i).isalnum() and i < 128 for i in range(256)])


def measures(texts: list[str | None]) -> np.ndarray:
    """The ``MEASURES`` of each whole text (text, measure); null counts as empty.

    All texts' bytes are measured together. Capitals are those of Latin scripts, marks are
    ASCII punctuation; words and lines are told apart by their hashes.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass") + b"\n" for t in texts]
    begin = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    data = ByteHashes(b"".join(parts))
    raw, first = data.raw, begin[:-1]

    def count(chosen: np.ndarray) -> np.ndarray:
        return np.add.reduceat(chosen, first, dtype=np.int64).astype(float)

    def kinds(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text: how many ranges there are, and how many different ones."""
        owner = np.searchsorted(begin, starts, side="right").astype(np.uint64) - np.uint64(1)
        different = np.unique((owner << np.uint64(40)) | (data.of(starts, ends) >> np.uint64(24)))
        n = len(texts)
        return (np.bincount(owner.astype(np.int64), minlength=n).astype(float),
                np.bincount((different >> np.uint64(40)).astype(np.int64), minlength=n).astype(float))

    letters = (raw >= 65) & (raw <= 90)
    letters[1:] |= (raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] <= 0x9E)
    marks = (raw > 32) & (raw < 127) & ~_ALPHANUMERIC[raw]
    ends = np.flatnonzero(raw == 10)
    chars = count((raw & 0xC0) != 0x80) - 1
    words, word_kinds = kinds(*data.words())
    lines, line_kinds = kinds(np.concatenate([[0], ends[:-1] + 1]), ends)
    some_words, some_chars = np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack([
        words, chars / some_words, word_kinds / some_words, np.log1p(word_kinds) / np.log1p(some_words),
        line_kinds / lines, words / lines, count(letters) / some_chars, count(marks) / some_words,
        count(raw == 124) / some_words,
    ], axis=1)


def statistics(text: str | Column) -> Column:
    """A struct column of the ``MEASURES`` of each whole text."""

    @F.pandas_udf(", ".join(f"{name} double" for name in MEASURES))
    def measure(text: pd.Series) -> pd.DataFrame:
        texts = text.tolist()
        found = [measures(texts[part]) for part in groups(texts)]
        return pd.DataFrame(np.concatenate(found) if found else np.empty((0, len(MEASURES))), columns=list(MEASURES))

    return measure(text)


@dataclass
class Ensemble:
    """Rules over named statistics with their weights; a comparison is (statistic, above, border)."""

    names: list[str]
    rules: list[Rule]
    weights: list[float]
    bias: float

    def score(self, values: dict[str, Column]) -> Column:
        """The probability of good quality as a column expression."""
        total = F.lit(self.bias)
        for rule, weight in zip(self.rules, self.weights, strict=True):
            holds = F.lit(True)
            for i, above, border in rule:
                column = values[self.names[i]]
                holds = holds & ((column > border) if above else (column <= border))
            total = total + F.when(holds, F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def _grow(x: np.ndarray, residual: np.ndarray, rows: np.ndarray, features: np.ndarray, depth: int, path: Rule,
          rules: set[Rule], step: np.ndarray) -> None:
    """Split ``rows`` where the residual's squared error falls most; note each node's path."""
    best = (1e-9, None, None)
    if depth and len(rows) >= 10:
        for f in features:
            order = rows[np.argsort(x[rows, f], kind="stable")]
            v, r = x[order, f], np.cumsum(residual[order])
            n = np.arange(1, len(order))
            gain = r[:-1] ** 2 / n + (r[-1] - r[:-1]) ** 2 / (len(order) - n) - r[-1] ** 2 / len(order)
            gain[(v[1:] == v[:-1]) | (n < 5) | (len(order) - n < 5)] = 0
            i = int(gain.argmax())
            if gain[i] > best[0]:
                best = (gain[i], int(f), float((v[i] + v[i + 1]) / 2))
    _, f, border = best
    if f is None:
        step[rows] = residual[rows].mean()
        return
    for above in (False, True):
        longer = (*path, (f, above, border))
        rules.add(longer)
        _grow(x, residual, rows[(x[rows, f] > border) == above], features, depth - 1, longer, rules, step)


def fit(x: np.ndarray, y: np.ndarray, names: list[str], trees: int = TREES, penalty: float = 2e-3, seed: int = 7) -> Ensemble:
    """Boost shallow trees on random halves, then weigh their rules by penalised logistic loss."""
    rate = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.5
    bias = float(np.log(rate / (1 - rate)))
    if len(np.unique(y)) < 2:
        return Ensemble(names, [], [], bias)
    rng = np.random.default_rng(seed)
    score = np.full(len(y), bias)
    found: set[Rule] = set()
    for _ in range(trees):
        step = np.zeros(len(y))
        residual = y - 1 / (1 + np.exp(-score))
        features = rng.permutation(x.shape[1])[: max(2, x.shape[1] * 2 // 3)]
        _grow(x, residual, rng.permutation(len(y))[: max(20, len(y) // 2)], features, DEPTH, (), found, step)
        score += step
    rules = sorted(found)
    holds = np.stack([np.logical_and.reduce([(x[:, f] > b) == above for f, above, b in r]) for r in rules], 1).astype(float)
    # Each label weighs the same, so a rare one is learned as well.
    weight = np.where(y == 1, 0.5 / rate, 0.5 / (1 - rate)) / len(y)
    w = ahead = np.zeros(len(rules))
    b = ahead_b = 0.0
    length, momentum = 4 / max(np.linalg.norm(holds * np.sqrt(weight)[:, None], 2) ** 2 + 1, 1e-9), 1.0
    for _ in range(600):
        error = weight * (1 / (1 + np.exp(-(holds @ ahead + ahead_b))) - y)
        new = ahead - length * (holds.T @ error)
        new = np.sign(new) * np.maximum(np.abs(new) - length * penalty, 0)
        new_b = ahead_b - length * error.sum()
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / faster * (new - w)
        ahead_b = new_b + (momentum - 1) / faster * (new_b - b)
        w, b, momentum = new, new_b, faster
    kept = np.flatnonzero(np.abs(w) > 1e-6)
    return Ensemble(names, [rules[i] for i in kept], [float(w[i]) for i in kept], float(b))


def train(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Ensemble:
    """Learn from labelled documents outside the held-out fold; only their statistics are collected."""
    known = labels.select("doc_id", "quality").where(~held_out("doc_id") & F.col("quality").isin(0, 1))
    sample = bounded_sample(known, per_label, "quality", "doc_id")
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = labelled.select("quality", statistics("text").alias("stats")).select("quality", "stats.*").toPandas()
    return fit(rows[list(MEASURES)].to_numpy(float), rows["quality"].to_numpy(float), list(MEASURES))


def score(documents: DataFrame, model: Ensemble, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold`` on) of every document.

    Null and empty texts are scored by their zero statistics; repeated rows are each scored.
    """
    return documents.select("doc_id", statistics("text").alias("stats")).select(
        "doc_id", held_out("doc_id").alias("held_out"), model.score({k: F.col(f"stats.{k}") for k in MEASURES}).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
