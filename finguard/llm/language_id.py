"""Language identification with a bidirectional gated recurrent network over bytes.

A text's UTF-8 bytes are cut into successive windows that cover all of it. In each window
one recurrent layer reads forwards and one backwards, and a softmax over both states labels
every byte position; the document's probabilities are the mean over all its positions. The
network is small (``HIDDEN`` units a direction) and is trained here, in numpy, by
backpropagation through time, on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finguard.llm.common import bounded_sample, held_out, within_memory
from finguard.llm.shingles import groups

HIDDEN = 8
WINDOW = 64
#: Windows that run through the network side by side; bounds the working memory.
BATCH = 4096
#: Labelled documents of each language, at most about this many, that a model learns from.
SAMPLE_PER_LANGUAGE = 1000
UNDETERMINED = "und"
_PAD = 256  # an input that stands for "past the end of the text"


class Network:
    """Weights of both directions. Gates are tanh-based: sigmoid(2x) = (1 + tanh x) / 2."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 7):
        rng = np.random.default_rng(seed)
        k = len(languages)
        self.languages = languages
        self.weights = {}
        for side in ("f", "b"):
            self.weights[f"in_{side}"] = rng.normal(0, 0.3, (3 * hidden, 257)).astype(np.float32)
            self.weights[f"rec_{side}"] = rng.normal(0, 0.5 / hidden**0.5, (3 * hidden, hidden)).astype(np.float32)
            self.weights[f"out_{side}"] = rng.normal(0, 0.3, (k, hidden)).astype(np.float32)
        self.weights["bias"] = np.zeros((k, 1), np.float32)

    def states(self, side: str, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Hidden states (position, unit, window) of one direction over ``codes`` (position, window)."""
        w_in, w_rec = self.weights[f"in_{side}"], self.weights[f"rec_{side}"]
        size = w_rec.shape[1]
        steps = range(len(codes)) if side == "f" else range(len(codes) - 1, -1, -1)
        h = np.zeros((size, codes.shape[1]), np.float32)
        out = np.empty((len(codes), *h.shape), np.float32)
        x = np.empty((3 * size, codes.shape[1]), np.float32)
        for t in steps:
            np.take(w_in, codes[t], axis=1, out=x, mode="clip")
            u = w_rec @ h
            gates = u[: 2 * size]
            gates += x[: 2 * size]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= np.float32(0.5)
            reset, update = gates[:size], gates[size:]
            recurrent = u[2 * size :]
            new = reset * recurrent
            new += x[2 * size :]
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((t, h, reset, update, recurrent, new))
            h = np.add(h, update * (new - h), out=out[t])
        return out

    def positions(self, codes: np.ndarray) -> np.ndarray:
        """Language probabilities (position, language, window) of every position."""
        return self._label(self.states("f", codes), self.states("b", codes))

    def _label(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        scores = self.weights["out_f"] @ forward
        scores += self.weights["out_b"] @ backward
        scores += self.weights["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, codes: np.ndarray, truth: np.ndarray) -> tuple[dict, float]:
        """Gradients of the mean cross-entropy over all positions, and that loss."""
        traces: dict[str, list] = {"f": [], "b": []}
        hidden = {side: self.states(side, codes, traces[side]) for side in ("f", "b")}
        p = self._label(hidden["f"], hidden["b"])
        n = p.shape[0] * p.shape[2]
        columns = np.arange(p.shape[2])
        loss = -float(np.log(p[:, truth, columns] + 1e-9).mean())
        p[:, truth, columns] -= 1
        p /= n
        grads = {"bias": p.sum(axis=(0, 2))[:, None]}
        for side in ("f", "b"):
            w_rec, w_out = self.weights[f"rec_{side}"], self.weights[f"out_{side}"]
            size = w_rec.shape[1]
            grads[f"out_{side}"] = np.einsum("tkb,thb->kh", p, hidden[side], optimize=True)
            g_in = np.zeros_like(self.weights[f"in_{side}"]).T.copy()
            g_rec = np.zeros_like(w_rec)
            flow = np.zeros((size, codes.shape[1]), np.float32)
            for t, before, reset, update, recurrent, new in reversed(traces[side]):
                flow = flow + w_out.T @ p[t]
                d_new = flow * update * (1 - new * new)
                d_update = flow * (new - before) * update * (1 - update) * 2
                d_reset = d_new * recurrent * reset * (1 - reset) * 2
                d_x = np.concatenate([d_reset, d_update, d_new])
                d_u = np.concatenate([d_reset, d_update, d_new * reset])
                one_hot = codes[t][None, :] == np.arange(257)[:, None]
                g_in += one_hot.astype(np.float32) @ d_x.T
                g_rec += d_u @ before.T
                flow = flow * (1 - update) + w_rec.T @ d_u
            grads[f"in_{side}"] = g_in.T
            grads[f"rec_{side}"] = g_rec
        return grads, loss

    def document_probabilities(self, texts: list[str | None]) -> np.ndarray:
        """Mean position probabilities (document, language); zeros for an empty text."""
        codes, owner, real = windows(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for begin in range(0, codes.shape[1], BATCH):
            part = slice(begin, begin + BATCH)
            p = self.positions(codes[:, part])
            p *= (np.arange(WINDOW)[:, None] < real[part])[:, None, :]
            np.add.at(total, owner[part], p.sum(axis=0).T)
        return total / np.maximum(np.bincount(owner, weights=real, minlength=len(texts)), 1)[:, None]


def windows(texts: list[str | None], width: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes as windows (position, window), with each window's text and length."""
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.array([len(d) for d in data], dtype=np.int64)
    per_text = -(-sizes // width)
    codes = np.full(int(per_text.sum()) * width, _PAD, np.int16)
    raw = np.frombuffer(b"".join(data), np.uint8)
    shift = np.concatenate([[0], np.cumsum(per_text * width)])[:-1] - np.concatenate([[0], np.cumsum(sizes)])[:-1]
    codes[np.arange(raw.size) + np.repeat(shift, sizes)] = raw
    owner = np.repeat(np.arange(len(texts)), per_text)
    first = np.concatenate([[0], np.cumsum(per_text)])[:-1]
    real = np.minimum(width, sizes[owner] - (np.arange(len(owner)) - first[owner]) * width)
    return np.ascontiguousarray(codes.reshape(-1, width).T).astype(np.intp), owner, real


def fit(texts: list[str], labels: list[str], steps: int = 200, batch: int = 256, seed: int = 7) -> Network:
    """Train on windows drawn from whole texts, every language equally often (Adam)."""
    languages = sorted(set(labels))
    net = Network(languages, seed=seed)
    if len(languages) < 2:
        return net
    codes, owner, real = windows(texts)
    truth = np.array([languages.index(x) for x in labels])[owner]
    pools = [np.flatnonzero((truth == k) & (real > WINDOW // 4)) for k in range(len(languages))]
    pools = [p if p.size else np.flatnonzero(truth == k) for k, p in enumerate(pools)]
    pools = [p for p in pools if p.size]
    rng = np.random.default_rng(seed)
    first = {k: np.zeros_like(v) for k, v in net.weights.items()}
    second = {k: np.zeros_like(v) for k, v in net.weights.items()}
    for step in range(1, steps + 1):
        picked = np.concatenate([rng.choice(p, max(1, batch // len(pools))) for p in pools])
        grads, _ = net.gradients(codes[:, picked], truth[picked])
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
        rate = 0.03 * (1 - 0.9 * step / steps)
        for name, g in grads.items():
            g = g * min(1.0, 1.0 / max(norm, 1e-9))
            first[name] = 0.9 * first[name] + 0.1 * g
            second[name] = 0.99 * second[name] + 0.01 * g * g
            update = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
            net.weights[name] = (net.weights[name] - rate * update).astype(np.float32)
    return net


def train(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Network:
    """Fit a network on a sample of the documents outside the held-out fold.

    Rows without text or language teach nothing. Without any labelled row the network knows
    no language and every text is ``und``.
    """
    known = documents.select("doc_id", "text", "lang").where(
        ~held_out("doc_id") & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    rows = within_memory(bounded_sample(known, per_language, "lang", "doc_id").select("text", "lang"), "lang").toPandas()
    return fit(rows["text"].tolist(), rows["lang"].tolist())


def predict(net: Network, texts: list[str | None]) -> list[tuple[str, float]]:
    """(language, probability) of each whole text; ``und`` (score 0) for null or letterless texts."""
    out = []
    for part in groups(texts):
        if not net.languages:
            out += [(UNDETERMINED, 0.0)] * (part.stop - part.start)
            continue
        p = net.document_probabilities(texts[part])
        best = p.argmax(axis=1)
        for text, k, row in zip(texts[part], best, p, strict=True):
            known = text is not None and any(map(str.isalpha, text))
            out.append((net.languages[k], min(1.0, float(row[k]))) if known else (UNDETERMINED, 0.0))
    return out


def language_of(net: Network) -> Callable[[str | Column], Column]:
    """A column function text -> struct(lang string, score double)."""

    @F.pandas_udf("lang string, score double")
    def label(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(predict(net, text.tolist()), columns=["lang", "score"])

    return label


def identify(documents: DataFrame, net: Network | None = None) -> DataFrame:
    """doc_id, held_out, lang_pred, score of every document; other columns are not read."""
    label = language_of(net or train(documents))
    return documents.select("doc_id", held_out("doc_id").alias("held_out"), label("text").alias("_l")).select(
        "doc_id", "held_out", F.col("_l.lang").alias("lang_pred"), F.col("_l.score").alias("score")
    )
