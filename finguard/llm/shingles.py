"""Hashes of word windows ("shingles") for whole batches of texts at once.

A word is a maximal run of characters other than ASCII white space. A text's shingles are
its windows of ``width`` successive words; a shorter text that has words is one shingle.
All bytes of a batch are hashed in one pass: a word's hash is the difference of two prefix
sums of ``byte * BASE**position`` modulo 2**64, brought back to position 0, so no Python
code runs per word.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Texts are hashed in groups of about this many bytes, which bounds the working memory.
GROUP_BYTES = 500_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, by doubling."""
    out = np.ones(max(n, 1), dtype=np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, 2**64))
        done += more
    return out


class ByteHashes:
    """Hashes of any ranges of ``data``, equal for equal bytes wherever they stand."""

    def __init__(self, data: bytes):
        self.raw = np.frombuffer(data, dtype=np.uint8)
        self._prefix = np.zeros(self.raw.size + 1, dtype=np.uint64)
        np.cumsum((self.raw.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, self.raw.size), out=self._prefix[1:])
        self._back = _powers(_BASE_INVERSE, self.raw.size + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._prefix[ends] - self._prefix[starts]) * self._back[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end positions of the words."""
        inside = np.zeros(self.raw.size + 2, dtype=bool)
        inside[1:-1] = (self.raw != 32) & ((self.raw < 9) | (self.raw > 13))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return edges[0::2], edges[1::2]


def shingle_hashes(texts: list[str | None], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of ``texts`` in text order, and the offsets at which each text's begin.

    Text i owns ``hashes[offsets[i]:offsets[i + 1]]``, repeats included; a null text or one
    without words owns none.
    """
    # Lone surrogates cannot occur in Spark strings; "surrogatepass" keeps other callers safe.
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = ByteHashes(b"\n".join(parts))
    starts, ends = data.words()
    words = data.of(starts, ends)
    begin = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])]).astype(np.int64)
    first = np.searchsorted(starts, begin)
    n_words = np.diff(first)
    counts = np.where(n_words >= width, n_words - width + 1, (n_words > 0).astype(np.int64))
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    if not offsets[-1]:
        return np.empty(0, np.uint64), offsets
    window = np.zeros(len(words), dtype=np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for k in range(width):
        window = window * _STEP + padded[k : k + len(words)]
    at = np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts) + np.repeat(first[:-1], counts)
    hashes = mix(window[at])
    # Shorter texts: the window must not reach into the next text.
    for n in range(1, width):
        short = np.flatnonzero(n_words == n)
        whole = np.full(len(short), n, np.uint64)
        for k in range(n):
            whole = mix(whole * _STEP + words[first[short] + k])
        hashes[offsets[short]] = whole
    return hashes, offsets


def groups(texts: list[str | None], most: int = GROUP_BYTES) -> list[slice]:
    """Successive slices of ``texts`` of about ``most`` characters each (one text at least)."""
    return groups_by_size([len(text or "") for text in texts], most)


def groups_by_size(sizes: list[int], most: int = GROUP_BYTES) -> list[slice]:
    """The same for texts of the given sizes."""
    out, begin, total = [], 0, 0
    for i, size in enumerate(sizes):
        total += size + 1
        if total >= most:
            out.append(slice(begin, i + 1))
            begin, total = i + 1, 0
    if begin < len(sizes):
        out.append(slice(begin, len(sizes)))
    return out
