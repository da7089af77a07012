"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

The features are words and word beginnings that labelled toxic texts hold far more often than
others, counted on a logarithmic scale. One weight for each is shared by all thresholds
between the ordered grades: P(grade > k) = sigmoid(w.x - threshold_k). The expected grade is
the severity. Labels only say toxic or not, so the toxic ones are graded by how many such
words they hold, in equal thirds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finguard.llm.common import bounded_sample, within_memory
from finguard.llm.shingles import ByteHashes, groups

#: Labelled documents of each label, at most about this many, that the model is fitted on.
SAMPLE_PER_LABEL = 3000
#: Bytes of the word beginnings that are features beside whole words.
BEGINNINGS = (4, 5, 6)
MAX_FEATURES = 2000
GRADES = 4
#: Characters whose features are in memory at once while the model is fitted.
GROUP_CHARS = 1_000_000
_CLEAN = bytes(i if chr(i).isalnum() or i > 127 or i == 10 else 32 for i in range(256))


def _features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word number and hash of every feature of every word."""
    parts = [(t or "").lower().encode("utf-8", "surrogatepass") + b"\n" for t in texts]
    begin = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    data = ByteHashes(b"".join(parts).translate(_CLEAN))
    starts, ends = data.words()
    owner = np.searchsorted(begin, starts, side="right") - 1
    word = np.arange(len(starts))
    found = [(owner, word, data.of(starts, ends) | np.uint64(1))]
    for size in BEGINNINGS:
        long = ends - starts > size
        found.append((owner[long], word[long], data.of(starts[long], starts[long] + size) & ~np.uint64(1)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


@dataclass
class Severity:
    """Sorted feature hashes, their shared weights and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """P(grade > k) for each text and threshold k."""
        x = np.zeros(len(texts))
        if len(self.features):
            owner, _, hashes = _features(texts)
            at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
            hit = self.features[at] == hashes
            pairs, n = np.unique(owner[hit] * len(self.features) + at[hit], return_counts=True)
            np.add.at(x, pairs // len(self.features), np.log1p(n) * self.weights[pairs % len(self.features)])
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - x[:, None], -50, 50)))


def _frequencies(texts: list[str], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every feature's hash, and how many toxic and how many other texts hold it."""
    found = []
    for part in groups(texts, GROUP_CHARS):
        owner, _, hashes = _features(texts[part])
        own, code = np.unique(hashes, return_inverse=True)
        pairs = np.unique(code * np.int64(len(texts)) + part.start + owner)
        is_toxic = toxic[pairs % len(texts)]
        n = np.bincount(pairs // len(texts), minlength=len(own))
        n_toxic = np.bincount(pairs[is_toxic] // len(texts), minlength=len(own))
        found.append((own, n_toxic.astype(np.int32), (n - n_toxic).astype(np.int32)))
    hashes, n_toxic, n_other = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(hashes)
    begins = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) > 0]))
    return hashes[order][begins], np.add.reduceat(n_toxic[order], begins), np.add.reduceat(n_other[order], begins)


def fit(texts: list[str], toxic: np.ndarray, penalty: float = 2e-3, steps: int = 400) -> Severity:
    """Choose features, grade the toxic texts and fit weights and thresholds (proximal gradient)."""
    never = Severity(np.empty(0, np.uint64), np.empty(0), np.full(GRADES - 1, 20.0))
    toxic = np.asarray(toxic, dtype=bool)
    if not toxic.any():
        return never
    vocabulary, bad, good = _frequencies(texts, toxic)
    share_bad, share_good = (bad + 0.5) / (toxic.sum() + 1), (good + 0.5) / ((~toxic).sum() + 1)
    evidence = np.log(share_bad / share_good) / np.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5))
    marked = np.flatnonzero((bad >= 3) & (share_bad > 4 * share_good) & (evidence > 2))
    chosen = np.sort(vocabulary[marked[np.argsort(-evidence[marked], kind="stable")[:MAX_FEATURES]]])
    if not chosen.size:
        return never
    x, amount = np.zeros((len(texts), len(chosen))), np.zeros(len(texts))
    for part in groups(texts, GROUP_CHARS):
        owner, word, hashes = _features(texts[part])
        at = np.minimum(np.searchsorted(chosen, hashes), len(chosen) - 1)
        hit = chosen[at] == hashes
        np.add.at(x, (part.start + owner[hit], at[hit]), 1)
        _, first = np.unique(word[hit], return_index=True)
        np.add.at(amount, part.start + owner[hit][first], 1)
    x = np.log1p(x)
    thirds = np.quantile(amount[toxic], [i / (GRADES - 1) for i in range(1, GRADES - 1)])
    grade = np.where(toxic, 1 + (amount[:, None] > thirds).sum(axis=1), 0)
    above = grade[:, None] > np.arange(GRADES - 1)
    # Toxic and other texts weigh the same in all.
    weight = np.where(toxic, 0.5 / toxic.sum(), 0.5 / max((~toxic).sum(), 1))[:, None]
    w, thresholds = np.zeros(len(chosen)), np.linspace(1, 3, GRADES - 1)
    rate = 4 / (np.linalg.norm(x * np.sqrt(weight), 2) ** 2 * (GRADES - 1) + 1)
    for _ in range(steps):
        error = weight * (1 / (1 + np.exp(thresholds - (x @ w)[:, None])) - above)
        w = w - rate * (x.T @ error.sum(axis=1))
        w = np.sign(w) * np.maximum(np.abs(w) - rate * penalty, 0)
        thresholds = np.maximum.accumulate(thresholds + 4 * error.sum(axis=0))
    kept = np.abs(w) > 1e-6
    return Severity(chosen[kept], w[kept], thresholds)


def train(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Severity:
    """Fit on a bounded sample of labelled documents; rows without a 0/1 label teach nothing."""
    sample = bounded_sample(labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1)), per_label, "toxic", "doc_id")
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    rows = within_memory(texts, "toxic").toPandas()
    return fit(rows["text"].tolist(), rows["toxic"].to_numpy() == 1)


def severity_of(model: Severity, text: str | Column) -> Column:
    """struct(severity, grade, toxic) of a whole text: expected grade, likeliest grade, grade above 0."""

    @F.pandas_udf("severity double, grade int, toxic boolean")
    def rate(text: pd.Series) -> pd.DataFrame:
        texts = text.tolist()
        found = [model.probabilities(texts[part]) for part in groups(texts)]
        p = np.concatenate(found) if found else np.empty((0, GRADES - 1))
        edges = np.concatenate([np.ones((len(p), 1)), p, np.zeros((len(p), 1))], axis=1)
        return pd.DataFrame({"severity": p.sum(axis=1), "grade": (edges[:, :-1] - edges[:, 1:]).argmax(axis=1),
                             "toxic": p[:, 0] >= 0.5})

    return rate(text)


def rate_severity(documents: DataFrame, model: Severity) -> DataFrame:
    """doc_id, severity (expected grade), grade (0 to 3) and toxic of every document.

    Null and empty texts have no features and are clean; repeated rows are each rated.
    """
    return documents.select("doc_id", severity_of(model, "text").alias("_s")).select("doc_id", "_s.*")
